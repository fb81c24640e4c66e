"""Declared schemas. Nothing in the package infers a schema from data."""

from pyspark.sql import types as T

TRIPS_SCHEMA = T.StructType(
    [
        T.StructField("trip_id", T.StringType()),
        T.StructField("bike_type", T.StringType()),
        T.StructField("started_at", T.TimestampNTZType()),
        T.StructField("ended_at", T.TimestampNTZType()),
        T.StructField("start_station", T.StringType()),
        T.StructField("end_station", T.StringType()),
        T.StructField("start_lat", T.DoubleType()),
        T.StructField("start_lng", T.DoubleType()),
        T.StructField("end_lat", T.DoubleType()),
        T.StructField("end_lng", T.DoubleType()),
        T.StructField("rider_label", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("bike_id", T.StringType()),
        T.StructField("source_year", T.IntegerType()),
    ]
)

TRIPS_COLUMNS = [f.name for f in TRIPS_SCHEMA.fields]

# The fourteen trip fields without the partition column, in export order.
TRIP_FIELDS = TRIPS_COLUMNS[:-1]

LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line", T.StringType()),
    ]
)

STATIONS_SCHEMA = T.StructType(
    [
        T.StructField("station_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lng", T.DoubleType()),
    ]
)

# Years each raw layout covers.
LEGACY_YEARS = (2013, 2019)
MODERN_YEARS = (2020, 2023)
ALL_YEARS = (2013, 2023)

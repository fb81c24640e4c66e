"""The stored trips table: a Parquet table partitioned by ``source_year``.

Analyses read it with partition pruning on ``source_year`` and column pruning
on the Parquet scan, so a one-year job reads one folder and only the columns
it uses. Writes replace whole year partitions, which makes them safe to rerun.
"""

from collections.abc import Iterable
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from spokewise.schema import TRIP_FIELDS, TRIPS_COLUMNS, TRIPS_SCHEMA


def write_trips(trips: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write trips partitioned by year.

    Rows are gathered by year, but a large year is split over many tasks, so
    files have a useful size and no task holds a whole year.
    """
    (
        trips.select(*TRIPS_COLUMNS)
        .hint("rebalance", F.col("source_year"))
        .write.mode(mode)
        .partitionBy("source_year")
        .parquet(path)
    )


def read_trips(spark: SparkSession, path: str) -> DataFrame:
    """The stored trips table with its declared schema, columns in canonical order."""
    return spark.read.schema(TRIPS_SCHEMA).parquet(path).select(*TRIPS_COLUMNS)


def overwrite_trip_years(spark: SparkSession, trips: DataFrame, path: str, years: Iterable[int]) -> DataFrame:
    """Replace the chosen year partitions of a stored table with ``trips`` of those years.

    Years not chosen are left untouched. Partitions are replaced with dynamic
    partition overwrite; a chosen year without new rows is cleared with a
    static-partition overwrite of no rows. Spark removes an old partition just before it
    moves the new one in, so after a stop in that moment a year may be missing until
    the job runs again. Rerunning gives the same table. Returns the table as read back.
    """
    years = sorted({int(y) for y in years})
    if not years:
        return read_trips(spark, path)
    fresh = trips.where(F.col("source_year").isin(*years)).select(*TRIPS_COLUMNS)
    # Rows per year are counted during the write, so the trips are computed once.
    seen = Observation()
    counted = fresh.observe(seen, *[F.count_if(F.col("source_year") == y).alias(str(y)) for y in years])
    counted.hint("rebalance", F.col("source_year")).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy("source_year").parquet(path)
    empty = [y for y in years if not seen.get[str(y)]]
    if empty:
        table = f"spokewise_trips_{uuid.uuid4().hex[:12]}"
        columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in TRIPS_SCHEMA.fields)
        spark.sql(
            f"CREATE TABLE {table} ({columns}) USING parquet PARTITIONED BY (source_year) LOCATION '{path}'"
        )
        nothing = f"{table}_none"
        trips.select(*TRIP_FIELDS).where(F.lit(False)).createOrReplaceTempView(nothing)
        try:
            spark.sql(f"MSCK REPAIR TABLE {table}")
            for y in empty:
                spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION (source_year = {y}) SELECT * FROM {nothing}")
        finally:
            spark.sql(f"DROP TABLE IF EXISTS {table}")
            spark.catalog.dropTempView(nothing)
    return read_trips(spark, path)


def _csv_text(c) -> F.Column:
    needs_quotes = c.contains(",") | c.contains('"')
    return F.when(needs_quotes, F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))).otherwise(c)


def trip_csv_line(trips: DataFrame) -> F.Column:
    """The 14 trip fields as one headerless CSV line (NULL prints as empty)."""
    parts = []
    for name in TRIP_FIELDS:
        c = F.col(name)
        if name in ("started_at", "ended_at"):
            # The plain text of a zone-free time; formatting functions would shift it to the session's zone.
            text = F.replace(c.cast("string"), F.lit(" "), F.lit("T"))
        elif name in ("start_lat", "start_lng", "end_lat", "end_lng", "age"):
            text = c.cast("string")
        else:
            text = _csv_text(c)
        parts.append(F.coalesce(text, F.lit("")))
    return F.concat_ws(",", *parts)


def export_trip_csv(trips: DataFrame, path: str) -> DataFrame:
    """Write trips as headerless 14-field CSV text, one ``source_year=YYYY`` folder per year.

    Returns the written lines as read back: ``(source_year, line)``.
    """
    lines = trips.select("source_year", trip_csv_line(trips).alias("line"))
    lines.hint("rebalance", F.col("source_year")).write.mode("overwrite").partitionBy("source_year").text(path)
    spark = trips.sparkSession
    back = spark.read.text(path)
    return back.select(F.col("source_year").cast("int").alias("source_year"), F.col("value").alias("line"))


def read_trip_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read an export back into trips with the declared 14-field schema."""
    fields = TRIPS_SCHEMA.fields[:-1]
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in fields) + ", source_year int"
    return (
        spark.read.schema(schema)
        .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss")
        .option("escape", '"')
        .csv(path)
        .select(*TRIPS_COLUMNS)
    )

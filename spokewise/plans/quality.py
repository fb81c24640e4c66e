"""Data-quality reports on raw lines and canonical trips.

These jobs answer "what did ingest see and do?": label vocabularies, trips
filed under another year, repeated trip ids, station names that match no
station record or several, per-file reject counts, and a per-year preview.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokewise.operators.relational import first_n_per_group
from spokewise.plans.ingest import (
    LEGACY_PARSED_SQL,
    LEGACY_TRIPS_SQL,
    MODERN_PARSED_SQL,
    STATION_DIMENSION_SQL,
    legacy_fields,
    modern_fields,
    with_trips_sql,
)
from spokewise.schema import TRIPS_COLUMNS


def rider_labels_by_year(trips: DataFrame) -> DataFrame:
    """Distinct raw rider labels per year, NULL included."""
    return trips.select("source_year", "rider_label").distinct()


def late_trips_by_year(trips: DataFrame) -> DataFrame:
    """Trips per (filed year, calendar start year); off-diagonal rows are trips filed late or early."""
    return trips.groupBy("source_year", F.year("started_at").alias("start_year")).agg(
        F.count(F.lit(1)).alias("trips")
    )


def duplicate_trip_ids(trips: DataFrame) -> DataFrame:
    """Trip ids on more than one row: copies, distinct variants and the years they are filed under.

    Ids are counted first; only rows of repeated ids are then compared in full.
    These are reduced to distinct rows before the count per id, so an id with
    very many copies never lands in a single task as raw rows.
    """
    repeated = trips.groupBy("trip_id").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select(F.col("trip_id").alias("_id"))
    rows = trips.join(repeated, F.col("trip_id").eqNullSafe(F.col("_id")), "left_semi")
    variants = rows.groupBy(*TRIPS_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    return variants.groupBy("trip_id").agg(
        F.sum("_copies").alias("copies"),
        F.count(F.lit(1)).alias("variants"),
        F.array_sort(F.collect_set("source_year")).alias("years"),
    )


def unmatched_station_names(legacy_trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Station names on legacy trips that equal no station record name, with start and end counts.

    Trips are reduced to per-name counts first; the anti join then sees one
    row per name.
    """
    ends = legacy_trips.select(
        F.explode(
            F.array(
                F.struct(F.col("start_station").alias("station"), F.lit(1).alias("s"), F.lit(0).alias("e")),
                F.struct(F.col("end_station").alias("station"), F.lit(0).alias("s"), F.lit(1).alias("e")),
            )
        ).alias("x")
    ).select("x.*")
    counts = ends.where(F.col("station").isNotNull()).groupBy("station").agg(
        F.sum("s").cast("bigint").alias("starts"), F.sum("e").cast("bigint").alias("ends")
    )
    names = stations.select(F.col("name").alias("station")).distinct()
    return counts.join(names, "station", "left_anti")


def ambiguous_station_names(stations: DataFrame) -> DataFrame:
    """Names held by two or more station ids, with the ascending ids."""
    grouped = stations.groupBy("name").agg(F.array_sort(F.collect_set("station_id")).alias("station_ids"))
    return grouped.where(F.size("station_ids") >= 2)


HEADER_NAMES = ("trip_id", "ride_id")


def _reject_counts(typed: DataFrame, era: str) -> DataFrame:
    kept = F.col("_fields_ok") & F.col("started_at").isNotNull() & F.col("ended_at").isNotNull()
    is_header: Column = F.coalesce(F.col("trip_id").isin(*HEADER_NAMES), F.lit(False))
    return typed.groupBy("file_name").agg(
        F.lit(era).alias("era"),
        F.first("source_year", ignorenulls=True).alias("source_year"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(kept).alias("kept"),
        F.count_if(~kept & is_header).alias("headers"),
    )


def ingest_rejects_by_file(legacy_lines: DataFrame, modern_lines: DataFrame) -> DataFrame:
    """Per raw trip file: lines read, kept, headers dropped and other lines rejected."""
    counts = _reject_counts(legacy_fields(legacy_lines), "legacy").unionByName(
        _reject_counts(modern_fields(modern_lines), "modern")
    )
    return counts.select(
        "era",
        "file_name",
        F.col("source_year").cast("int").alias("source_year"),
        "lines",
        "kept",
        "headers",
        (F.col("lines") - F.col("kept") - F.col("headers")).alias("rejected"),
    )


def preview_by_year(trips: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` trips of each year by (started_at, trip_id), numbered in ``rank``."""
    first = first_n_per_group(trips, ["source_year"], [F.col("started_at"), F.col("trip_id")], n)
    return first.select("source_year", F.col("rank").cast("int").alias("rank"), *TRIPS_COLUMNS[:-1])


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the quality reports, over the raw line views.

RIDER_LABELS_BY_YEAR_SQL = with_trips_sql("SELECT DISTINCT source_year, rider_label FROM trips")

LATE_TRIPS_BY_YEAR_SQL = with_trips_sql("""
SELECT source_year, CAST(year(started_at) AS INTEGER) AS start_year, CAST(count(*) AS BIGINT) AS trips
FROM trips GROUP BY ALL
""")

DUPLICATE_TRIP_IDS_SQL = with_trips_sql("""
SELECT trip_id, CAST(sum(n) AS BIGINT) AS copies, CAST(count(*) AS BIGINT) AS variants,
       list_sort(list(DISTINCT source_year)) AS years
FROM (SELECT *, count(*) AS n FROM trips GROUP BY ALL) GROUP BY trip_id HAVING sum(n) > 1
""")

UNMATCHED_STATION_NAMES_SQL = f"""
WITH t AS ({LEGACY_TRIPS_SQL}), d AS ({STATION_DIMENSION_SQL})
SELECT station, CAST(sum(s) AS BIGINT) AS starts, CAST(sum(e) AS BIGINT) AS ends FROM (
  SELECT start_station AS station, 1 AS s, 0 AS e FROM t UNION ALL SELECT end_station, 0, 1 FROM t)
WHERE station IS NOT NULL AND station NOT IN (SELECT name FROM d)
GROUP BY station
"""

AMBIGUOUS_STATION_NAMES_SQL = f"""
SELECT name, list_sort(list(station_id)) AS station_ids FROM ({STATION_DIMENSION_SQL})
GROUP BY name HAVING count(*) >= 2
"""

INGEST_REJECTS_BY_FILE_SQL = f"""
SELECT era, file_name, CAST(any_value(source_year) AS INTEGER) AS source_year, CAST(count(*) AS BIGINT) AS lines,
       CAST(sum(CASE WHEN kept THEN 1 ELSE 0 END) AS BIGINT) AS kept,
       CAST(sum(CASE WHEN NOT kept AND trip_id IN ('trip_id', 'ride_id') THEN 1 ELSE 0 END) AS BIGINT) AS headers,
       CAST(count(*) - sum(CASE WHEN kept THEN 1 ELSE 0 END)
            - sum(CASE WHEN NOT kept AND trip_id IN ('trip_id', 'ride_id') THEN 1 ELSE 0 END) AS BIGINT) AS rejected
FROM (SELECT 'legacy' AS era, file_name, source_year, kept, trip_id FROM ({LEGACY_PARSED_SQL})
      UNION ALL
      SELECT 'modern', file_name, source_year, kept, trip_id FROM ({MODERN_PARSED_SQL}))
GROUP BY era, file_name
"""

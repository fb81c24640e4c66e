"""Rider analyses: membership, ages, gender, durations, popular stations.

Every job takes the canonical ``trips`` table (``year`` means ``source_year``)
and returns a small aggregate. Grouping keys are low-cardinality (years, bins,
labels, stations), so each job is a scan with a partial aggregate, one small
shuffle and a final aggregate; hot stations or years never reach a single task
as raw rows. Windows run only over already-aggregated rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokewise.functions.measures import (
    AGE_BIN_EDGES,
    age_bin,
    age_bin_uppers,
    is_casual,
    is_member,
    minutes_rounded,
    rider_class,
    signed_seconds,
    wrapped_seconds,
)
from spokewise.operators.relational import fill_from_spine, top_k
from spokewise.plans.ingest import with_trips_sql
from spokewise.schema import ALL_YEARS, LEGACY_YEARS, MODERN_YEARS


def _years(trips: DataFrame, years: tuple[int, int]) -> DataFrame:
    return trips.where(F.col("source_year").between(years[0], years[1]))


def _count_if(cond) -> F.Column:
    return F.count_if(F.coalesce(cond, F.lit(False)))


def _bin_spine(spark: SparkSession, top: float, edges: Sequence[int] = AGE_BIN_EDGES) -> DataFrame:
    n = len(edges)
    return spark.range(1, n + 1).select(F.col("id").cast("int").alias("age_bin")).select("age_bin", _upper(top, edges))


def _upper(top: float, edges: Sequence[int] = AGE_BIN_EDGES, bin_col: str = "age_bin") -> F.Column:
    uppers = F.array(*[F.lit(int(u)) for u in age_bin_uppers(top, edges)])
    return F.element_at(uppers, F.col(bin_col)).alias("upper")


def _binned(rows: DataFrame, key: str, top: int, value, *extra) -> DataFrame:
    """One aggregate per key and age bin, all bins present: ``(key, *extra, age_bin, value)``.

    ``value`` gives the aggregate for a condition. All bins are columns of one
    aggregate over the rows, turned into rows afterwards, so the trips are read
    once and keys without a trip in a bin need no join.
    """
    own = age_bin("age", top=top)
    bins = [value(own == i) for i in range(1, len(AGE_BIN_EDGES) + 1)]
    wide = rows.groupBy(key).agg(F.array(*bins).alias("_bins"), *extra)
    long = wide.select("*", F.posexplode("_bins").alias("_at", "value")).drop("_bins")
    return long.withColumn("age_bin", F.col("_at") + 1).drop("_at")


def rider_class_by_year(trips: DataFrame, years: tuple[int, int] = ALL_YEARS) -> DataFrame:
    """Casual and member trips per year, both label vocabularies merged."""
    return (
        _years(trips, years)
        .groupBy(F.col("source_year").alias("year"))
        .agg(_count_if(is_casual()).alias("casual_trips"), _count_if(is_member()).alias("member_trips"))
    )


def age_histogram(trips: DataFrame, max_age: int = 100, years: tuple[int, int] = LEGACY_YEARS) -> DataFrame:
    """Trips per age up to ``max_age``; no lower bound, so negative ages stay."""
    return (
        _years(trips, years)
        .where(F.col("age").isNotNull() & (F.col("age") <= max_age))
        .groupBy("age")
        .agg(F.count(F.lit(1)).alias("trips"))
    )


AGE_SEGMENTS = (("<20", None, 20), ("20-39", 20, 40), ("40-64", 40, 65), (">=65", 65, 101))


def age_segment_by_rider_class(trips: DataFrame, years: tuple[int, int] = LEGACY_YEARS) -> DataFrame:
    """Casual and member trips in four left-closed age segments; all four rows always appear."""
    a = F.col("age")
    seg = None
    for label, lo, hi in AGE_SEGMENTS:
        cond = (a < hi) if lo is None else ((a >= lo) & (a < hi))
        seg = F.when(cond, F.lit(label)) if seg is None else seg.when(cond, F.lit(label))
    counts = (
        _years(trips, years)
        .select(seg.alias("segment"), "rider_label")
        .where(F.col("segment").isNotNull())
        .groupBy("segment")
        .agg(_count_if(is_casual()).alias("casual_trips"), _count_if(is_member()).alias("member_trips"))
    )
    spine = trips.sparkSession.createDataFrame([(s[0], i) for i, s in enumerate(AGE_SEGMENTS)], "segment string, _o int")
    return fill_from_spine(spine, counts, ["segment"], ["casual_trips", "member_trips"]).orderBy("_o").drop("_o")


def bike_type_by_rider_class(trips: DataFrame, years: tuple[int, int] = MODERN_YEARS) -> DataFrame:
    """Cross-tabulation of bike type against rider class."""
    return (
        _years(trips, years)
        .where(F.col("bike_type").isNotNull())
        .groupBy("bike_type")
        .agg(_count_if(is_casual()).alias("casual_trips"), _count_if(is_member()).alias("member_trips"))
    )


def bike_type_share(trips: DataFrame, years: tuple[int, int] = MODERN_YEARS) -> DataFrame:
    """Trips per bike type and their share of all typed trips."""
    counts = _years(trips, years).where(F.col("bike_type").isNotNull()).groupBy("bike_type").agg(
        F.count(F.lit(1)).alias("trips")
    )
    # The window runs over one row per bike type.
    return counts.withColumn("share", F.col("trips") / F.sum("trips").over(Window.partitionBy()))


def _round_trip_flags(trips: DataFrame, years: tuple[int, int]) -> DataFrame:
    eligible = (
        F.col("start_station").isNotNull()
        & F.col("end_station").isNotNull()
        & F.col("start_lat").isNotNull()
        & F.col("start_lng").isNotNull()
    )
    return _years(trips, years).where(eligible)


def round_trips_by_year(trips: DataFrame, years: tuple[int, int] = ALL_YEARS) -> DataFrame:
    """Trips ending at their start station among trips with known stations and start position."""
    counts = (
        _round_trip_flags(trips, years)
        .groupBy(F.col("source_year").alias("year"))
        .agg(
            F.count_if(F.col("start_station") == F.col("end_station")).alias("round_trips"),
            F.count(F.lit(1)).alias("eligible_trips"),
        )
    )
    return counts.withColumn("share", F.col("round_trips") / F.col("eligible_trips"))


def round_trip_averages(trips: DataFrame, years_observed: float = 10.25) -> DataFrame:
    """Round trips per year and mean share, both divided by a fixed observed period."""
    return round_trips_by_year(trips).agg(
        (F.sum("round_trips") / F.lit(years_observed)).alias("trips_per_year"),
        (F.sum("share") / F.lit(years_observed)).alias("mean_share"),
    )


def round_trip_locations(
    trips: DataFrame, years: tuple[int, int] = ALL_YEARS, limit: int | None = None, offset: int = 0
) -> DataFrame:
    """Distinct start positions of round trips; with ``limit`` or ``offset`` one page of them, by position."""
    places = (
        _round_trip_flags(trips, years)
        .where(F.col("start_station") == F.col("end_station"))
        .select(F.col("start_lng").alias("lng"), F.col("start_lat").alias("lat"))
        .distinct()
    )
    if limit is None and not offset:
        return places
    page = places.orderBy("lng", "lat").offset(offset)
    return page if limit is None else page.limit(limit)


def age_bin_by_rider_class(trips: DataFrame, years: tuple[int, int] = LEGACY_YEARS, max_age: int = 100) -> DataFrame:
    """Trips per rider class and age bin; the last bin closes at the class's own maximum age.

    The maximum becomes 100 when it is 90 or less, so the last bin is never empty
    of meaning. Every class present gets all 15 bins, zeros included.
    """
    rows = (
        _years(trips, years)
        .where((F.col("age") >= 0) & (F.col("age") <= max_age))
        .select(rider_class().alias("rider_class"), "age")
        .where(F.col("rider_class").isNotNull())
    )
    counts = _binned(rows, "rider_class", max_age, F.count_if, F.max("age").alias("_top"))
    last = F.when(F.col("_top") <= 90, F.lit(100)).otherwise(F.col("_top"))
    return counts.select(
        "rider_class",
        "age_bin",
        F.when(F.col("age_bin") == len(AGE_BIN_EDGES), last).otherwise(_upper(max_age)).cast("int").alias("upper"),
        F.col("value").alias("trips"),
    )


def _by_age_bin(trips: DataFrame, years: tuple[int, int], top: int, aggs: dict) -> DataFrame:
    rows = _years(trips, years).where((F.col("age") >= 0) & (F.col("age") <= top))
    counts = rows.groupBy(age_bin("age", top=top).alias("age_bin")).agg(
        *[expr.alias(name) for name, expr in aggs.items()]
    )
    return _bin_spine(trips.sparkSession, top).join(counts, "age_bin", "left")


def duration_by_age_bin(
    trips: DataFrame, years: tuple[int, int] = LEGACY_YEARS, top: int = 100, wrap: bool = True
) -> DataFrame:
    """Mean trip minutes per age bin, each duration rounded half to even.

    Durations are wrapped to one day; with ``wrap=False`` they keep days and sign.
    """
    out = _by_age_bin(trips, years, top, {"mean_minutes": F.avg(minutes_rounded(wrap))})
    return out.select("age_bin", "upper", "mean_minutes")


def start_hour_by_age_bin(trips: DataFrame, years: tuple[int, int] = LEGACY_YEARS, top: int = 100) -> DataFrame:
    """Arithmetic mean of the start hour (hour + minute / 60) per age bin."""
    minutes = F.hour("started_at") * 60 + F.minute("started_at")
    out = _by_age_bin(trips, years, top, {"_sum": F.sum(minutes), "_n": F.count(minutes)})
    return out.select("age_bin", "upper", (F.col("_sum") / F.col("_n") / 60.0).alias("mean_start_hour"))


def gender_by_age_bin(trips: DataFrame, years: tuple[int, int] = LEGACY_YEARS, top: int = 100) -> DataFrame:
    """Male and female trips per age bin, zeros included."""
    out = _by_age_bin(
        trips,
        years,
        top,
        {"male_trips": F.count_if(F.col("gender") == "Male"), "female_trips": F.count_if(F.col("gender") == "Female")},
    )
    return out.select(
        "age_bin",
        "upper",
        F.coalesce(F.col("male_trips"), F.lit(0)).alias("male_trips"),
        F.coalesce(F.col("female_trips"), F.lit(0)).alias("female_trips"),
    )


def _station_counts(trips: DataFrame, years: tuple[int, int]) -> DataFrame:
    return (
        _years(trips, years)
        .where(F.col("start_station").isNotNull())
        .groupBy("start_station")
        .agg(F.count(F.lit(1)).alias("trips"), F.sum("age").alias("_age_sum"), F.count("age").alias("_aged"))
    )


def top_start_stations(trips: DataFrame, k: int = 10, years: tuple[int, int] = LEGACY_YEARS) -> DataFrame:
    """The ``k`` start stations with most departures, ties by name ascending."""
    counts = _station_counts(trips, years).select("start_station", "trips")
    return top_k(counts, k, [F.desc("trips"), F.asc("start_station")])


def mean_age_by_station(trips: DataFrame, years: tuple[int, int] = LEGACY_YEARS) -> DataFrame:
    """Mean rider age per start station, no age cap."""
    return (
        _years(trips, years)
        .where(F.col("start_station").isNotNull() & F.col("age").isNotNull())
        .groupBy("start_station")
        .agg(F.avg("age").alias("mean_age"))
    )


def top_station_mean_age(trips: DataFrame, k: int = 10, years: tuple[int, int] = LEGACY_YEARS) -> DataFrame:
    """Mean age at the ``k`` most popular start stations; popularity counts trips without an age.

    Popularity and age sums come from one aggregate, so no join is needed.
    """
    counts = _station_counts(trips, years)
    top = top_k(counts, k, [F.desc("trips"), F.asc("start_station")])
    # The window ranks at most k rows.
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("trips"), F.asc("start_station"))))
    return ranked.select(
        F.col("rank").cast("int").alias("rank"),
        "start_station",
        (F.col("_age_sum") / F.col("_aged")).alias("mean_age"),
    )


def _rounded_share(counts: DataFrame, keys: Sequence[str], part: Sequence[str], digits: int) -> DataFrame:
    total = F.sum("_n").over(Window.partitionBy(*part))
    pct = F.bround(F.col("_n") * 100.0 / total, digits)
    return counts.select(*keys, pct.alias("pct")).where(F.col("pct") != 0)


def gender_age_share(trips: DataFrame, digits: int = 2, years: tuple[int, int] = LEGACY_YEARS) -> DataFrame:
    """Percent of all trips by (gender, age), rounded half to even; zero rows dropped.

    The total is a window over the (gender, age) aggregate, a few hundred rows.
    """
    counts = (
        _years(trips, years)
        .where(F.col("gender").isNotNull() & F.col("age").isNotNull())
        .groupBy("gender", "age")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return _rounded_share(counts, ["gender", "age"], [], digits)


def duration_by_year_age_bin(
    trips: DataFrame, years: tuple[int, int] = ALL_YEARS, top: int = 150, wrap: bool = True
) -> DataFrame:
    """Mean minutes per year and age bin; 15 rows per year present, NULL when empty."""
    rows = _years(trips, years).select(F.col("source_year").alias("year"), "age", minutes_rounded(wrap).alias("_minutes"))
    means = _binned(rows, "year", top, lambda own: F.avg(F.when(own, F.col("_minutes"))))
    return means.select("year", "age_bin", _upper(top), F.col("value").alias("mean_minutes"))


def duration_trend(
    trips: DataFrame, years: tuple[int, int] = ALL_YEARS, top: int = 150, wrap: bool = True
) -> DataFrame:
    """Unweighted mean of each year's non-null age-bin means (each bin weighs the same)."""
    means = duration_by_year_age_bin(trips, years, top, wrap)
    return means.groupBy("year").agg(F.avg("mean_minutes").alias("mean_minutes"))


def longest_trips(trips: DataFrame, year: int = 2019, k: int = 20, wrap: bool = True) -> DataFrame:
    """The ``k`` longest trips of a year; ties go to the larger numeric id."""
    seconds = wrapped_seconds() if wrap else signed_seconds()
    rows = trips.where(F.col("source_year") == year).select(
        "trip_id", "started_at", "ended_at", "gender", "age", (seconds / 60.0).alias("minutes")
    )
    return top_k(rows, k, [F.desc("minutes"), F.desc(F.col("trip_id").try_cast("decimal(38,0)"))])


def monthly_trips_by_rider_class(trips: DataFrame) -> DataFrame:
    """Trips per calendar month of the start and rider class, without gaps: months without trips count 0."""
    counts = (
        trips.select(F.trunc("started_at", "month").alias("month"), rider_class().alias("rider_class"))
        .where(F.col("rider_class").isNotNull())
        .groupBy("month")
        .agg(*[F.count_if(F.col("rider_class") == c).alias(c) for c in ("casual", "member")])
    )
    # One row per month from here on: each is followed by the empty months up to the next one.
    after = F.coalesce(F.add_months(F.lead("month").over(Window.orderBy("month")), -1), F.col("month"))
    months = counts.select("*", after.alias("_last")).select(
        "*", F.explode(F.sequence("month", "_last", F.expr("interval 1 month"))).alias("_month")
    )
    own = F.col("_month") == F.col("month")
    pairs = F.array(*[F.struct(F.lit(c).alias("rider_class"), F.when(own, F.col(c)).otherwise(0).alias("trips")) for c in ("casual", "member")])
    return months.select(F.col("_month").alias("month"), F.inline(pairs))


def mean_age_by_year(trips: DataFrame, years: tuple[int, int] = ALL_YEARS) -> DataFrame:
    """Mean of non-null ages per year; NULL for years without ages."""
    return _years(trips, years).groupBy(F.col("source_year").alias("year")).agg(F.avg("age").alias("mean_age"))


def age_share_by_year(trips: DataFrame, years: Sequence[int] = (2013, 2019), digits: int = 1) -> DataFrame:
    """Percent of trips by age within each chosen year; gender must be present."""
    counts = (
        trips.where(F.col("source_year").isin(*years) & F.col("age").isNotNull() & F.col("gender").isNotNull())
        .groupBy(F.col("source_year").alias("year"), "age")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return _rounded_share(counts, ["year", "age"], ["year"], digits)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the rider jobs, over the raw line views.


_CASUAL_SQL = "rider_label IN ('Customer', 'casual')"
_MEMBER_SQL = "rider_label IN ('Subscriber', 'member')"
_WRAPPED_SQL = "((date_diff('second', started_at, ended_at) % 86400) + 86400) % 86400"


def _sql_bin(top: int) -> str:
    whens = " ".join(f"WHEN age <= {u} THEN {i}" for i, u in enumerate(age_bin_uppers(top), start=1))
    return f"CASE WHEN age IS NULL OR age < 0 OR age > {top} THEN NULL {whens} END"


def _sql_uppers(top: int) -> str:
    return "[" + ", ".join(str(int(u)) for u in age_bin_uppers(top)) + "]"


def _sql_count(cond: str) -> str:
    return f"CAST(sum(CASE WHEN {cond} THEN 1 ELSE 0 END) AS BIGINT)"


RIDER_CLASS_BY_YEAR_SQL = with_trips_sql(f"""
SELECT CAST(source_year AS INTEGER) AS year, {_sql_count(_CASUAL_SQL)} AS casual_trips,
       {_sql_count(_MEMBER_SQL)} AS member_trips
FROM trips WHERE source_year BETWEEN 2013 AND 2023 GROUP BY source_year
""")

AGE_HISTOGRAM_SQL = with_trips_sql("""
SELECT age, CAST(count(*) AS BIGINT) AS trips FROM trips
WHERE source_year BETWEEN 2013 AND 2019 AND age IS NOT NULL AND age <= 100 GROUP BY age
""")

AGE_SEGMENT_BY_RIDER_CLASS_SQL = with_trips_sql(f"""
, seg AS (
  SELECT CASE WHEN age < 20 THEN '<20' WHEN age >= 20 AND age < 40 THEN '20-39'
              WHEN age >= 40 AND age < 65 THEN '40-64' WHEN age >= 65 AND age <= 100 THEN '>=65' END AS segment,
         rider_label
  FROM trips WHERE source_year BETWEEN 2013 AND 2019)
SELECT s.segment, {_sql_count(_CASUAL_SQL)} AS casual_trips, {_sql_count(_MEMBER_SQL)} AS member_trips
FROM (VALUES ('<20'), ('20-39'), ('40-64'), ('>=65')) s(segment) LEFT JOIN seg ON seg.segment = s.segment
GROUP BY s.segment
""")

BIKE_TYPE_BY_RIDER_CLASS_SQL = with_trips_sql(f"""
SELECT bike_type, {_sql_count(_CASUAL_SQL)} AS casual_trips, {_sql_count(_MEMBER_SQL)} AS member_trips
FROM trips WHERE source_year BETWEEN 2020 AND 2023 AND bike_type IS NOT NULL GROUP BY bike_type
""")

BIKE_TYPE_SHARE_SQL = with_trips_sql("""
SELECT bike_type, CAST(n AS BIGINT) AS trips, n / sum(n) OVER () AS share FROM (
  SELECT bike_type, count(*) AS n FROM trips
  WHERE source_year BETWEEN 2020 AND 2023 AND bike_type IS NOT NULL GROUP BY bike_type)
""")

_ELIGIBLE_SQL = (
    "start_station IS NOT NULL AND end_station IS NOT NULL AND start_lat IS NOT NULL AND start_lng IS NOT NULL"
)

_ROUND_TRIPS_BODY = f"""
SELECT CAST(source_year AS INTEGER) AS year, {_sql_count("start_station = end_station")} AS round_trips,
       CAST(count(*) AS BIGINT) AS eligible_trips,
       sum(CASE WHEN start_station = end_station THEN 1 ELSE 0 END) / count(*) AS share
FROM trips WHERE source_year BETWEEN 2013 AND 2023 AND {_ELIGIBLE_SQL} GROUP BY source_year
"""

ROUND_TRIPS_BY_YEAR_SQL = with_trips_sql(_ROUND_TRIPS_BODY)

ROUND_TRIP_AVERAGES_SQL = with_trips_sql(f"""
SELECT sum(round_trips) / 10.25 AS trips_per_year, sum(share) / 10.25 AS mean_share FROM ({_ROUND_TRIPS_BODY})
""")

ROUND_TRIP_LOCATIONS_SQL = with_trips_sql(f"""
SELECT DISTINCT start_lng AS lng, start_lat AS lat FROM trips
WHERE source_year BETWEEN 2013 AND 2023 AND {_ELIGIBLE_SQL} AND start_station = end_station
""")

AGE_BIN_BY_RIDER_CLASS_SQL = with_trips_sql(f"""
, r AS (
  SELECT CASE WHEN {_CASUAL_SQL} THEN 'casual' WHEN {_MEMBER_SQL} THEN 'member' END AS rider_class, age
  FROM trips WHERE source_year BETWEEN 2013 AND 2019 AND age BETWEEN 0 AND 100),
c AS (SELECT rider_class, {_sql_bin(100)} AS age_bin, count(*) AS n FROM r
      WHERE rider_class IS NOT NULL GROUP BY ALL),
t AS (SELECT rider_class, max(age) AS top FROM r WHERE rider_class IS NOT NULL GROUP BY rider_class),
g AS (SELECT rider_class, top, CAST(b.range AS INTEGER) AS age_bin FROM t CROSS JOIN range(1, 16) b)
SELECT g.rider_class, g.age_bin,
       CAST(CASE WHEN g.age_bin = 15 THEN CASE WHEN top <= 90 THEN 100 ELSE top END
                 ELSE {_sql_uppers(100)}[g.age_bin] END AS INTEGER) AS upper,
       CAST(coalesce(c.n, 0) AS BIGINT) AS trips
FROM g LEFT JOIN c ON c.rider_class = g.rider_class AND c.age_bin = g.age_bin
""")


def _bin_sql(select: str, top: int = 100) -> str:
    return with_trips_sql(f"""
, b AS (SELECT {_sql_bin(top)} AS age_bin, * FROM trips
        WHERE source_year BETWEEN 2013 AND 2019 AND age BETWEEN 0 AND {top})
SELECT CAST(s.range AS INTEGER) AS age_bin, CAST({_sql_uppers(top)}[s.range] AS INTEGER) AS upper, {select}
FROM range(1, 16) s LEFT JOIN b ON b.age_bin = s.range GROUP BY s.range
""")


DURATION_BY_AGE_BIN_SQL = _bin_sql(f"avg(round_even({_WRAPPED_SQL} / 60.0, 0)) AS mean_minutes")

START_HOUR_BY_AGE_BIN_SQL = _bin_sql("avg(hour(started_at) + minute(started_at) / 60.0) AS mean_start_hour")

_MALE_SQL = "gender = 'Male'"
_FEMALE_SQL = "gender = 'Female'"
GENDER_BY_AGE_BIN_SQL = _bin_sql(f"{_sql_count(_MALE_SQL)} AS male_trips, {_sql_count(_FEMALE_SQL)} AS female_trips")

TOP_START_STATIONS_SQL = with_trips_sql("""
SELECT start_station, CAST(count(*) AS BIGINT) AS trips FROM trips
WHERE source_year BETWEEN 2013 AND 2019 AND start_station IS NOT NULL
GROUP BY start_station ORDER BY trips DESC, start_station LIMIT 10
""")

MEAN_AGE_BY_STATION_SQL = with_trips_sql("""
SELECT start_station, avg(age) AS mean_age FROM trips
WHERE source_year BETWEEN 2013 AND 2019 AND start_station IS NOT NULL AND age IS NOT NULL GROUP BY start_station
""")

TOP_STATION_MEAN_AGE_SQL = with_trips_sql("""
SELECT CAST(row_number() OVER (ORDER BY n DESC, start_station) AS INTEGER) AS rank, start_station, mean_age
FROM (SELECT start_station, count(*) AS n, avg(age) AS mean_age FROM trips
      WHERE source_year BETWEEN 2013 AND 2019 AND start_station IS NOT NULL
      GROUP BY start_station ORDER BY n DESC, start_station LIMIT 10)
""")

GENDER_AGE_SHARE_SQL = with_trips_sql("""
SELECT gender, age, pct FROM (
  SELECT gender, age, round_even(count(*) * 100.0 / sum(count(*)) OVER (), 2) AS pct FROM trips
  WHERE source_year BETWEEN 2013 AND 2019 AND gender IS NOT NULL AND age IS NOT NULL GROUP BY gender, age)
WHERE pct <> 0
""")

_DURATION_BY_YEAR_BIN_CTES = f"""
, b AS (SELECT source_year, {_sql_bin(150)} AS age_bin, started_at, ended_at FROM trips
        WHERE source_year BETWEEN 2013 AND 2023),
m AS (SELECT source_year, age_bin, avg(round_even({_WRAPPED_SQL} / 60.0, 0)) AS mean_minutes
      FROM b WHERE age_bin IS NOT NULL GROUP BY ALL),
g AS (SELECT DISTINCT source_year FROM b),
per_bin AS (
  SELECT CAST(g.source_year AS INTEGER) AS year, CAST(s.range AS INTEGER) AS age_bin,
         CAST({_sql_uppers(150)}[s.range] AS INTEGER) AS upper, m.mean_minutes
  FROM g CROSS JOIN range(1, 16) s LEFT JOIN m ON m.source_year = g.source_year AND m.age_bin = s.range)
"""

DURATION_BY_YEAR_AGE_BIN_SQL = with_trips_sql(f"{_DURATION_BY_YEAR_BIN_CTES} SELECT * FROM per_bin")

DURATION_TREND_SQL = with_trips_sql(
    f"{_DURATION_BY_YEAR_BIN_CTES} SELECT year, avg(mean_minutes) AS mean_minutes FROM per_bin GROUP BY year"
)

LONGEST_TRIPS_SQL = with_trips_sql(f"""
SELECT trip_id, started_at, ended_at, gender, age, {_WRAPPED_SQL} / 60.0 AS minutes FROM trips
WHERE source_year = 2019 ORDER BY minutes DESC, TRY_CAST(trip_id AS DECIMAL(38, 0)) DESC LIMIT 20
""")

MEAN_AGE_BY_YEAR_SQL = with_trips_sql("""
SELECT CAST(source_year AS INTEGER) AS year, avg(age) AS mean_age FROM trips
WHERE source_year BETWEEN 2013 AND 2023 GROUP BY source_year
""")

AGE_SHARE_BY_YEAR_SQL = with_trips_sql("""
SELECT year, age, pct FROM (
  SELECT CAST(source_year AS INTEGER) AS year, age,
         round_even(count(*) * 100.0 / sum(count(*)) OVER (PARTITION BY source_year), 1) AS pct
  FROM trips WHERE source_year IN (2013, 2019) AND age IS NOT NULL AND gender IS NOT NULL
  GROUP BY source_year, age)
WHERE pct <> 0
""")

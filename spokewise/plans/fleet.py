"""Fleet analyses: active bikes, mileage, repairs, purchases and bike types.

Bike ids exist only in legacy years (2013-2019). Mileage comes from signed
ride time at a constant speed; seconds are summed as integers and converted
once, so results do not depend on summation order. The per-bike steps reduce
raw trips to one row per bike-year with a partial aggregate before any
shuffle; the year-level steps then work on a handful of rows. NULL bike ids
form one bike, as an empty id did in the raw logs.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokewise.functions.measures import great_circle_km, signed_seconds
from spokewise.operators.relational import int_spine
from spokewise.plans.ingest import with_trips_sql
from spokewise.schema import LEGACY_YEARS, MODERN_YEARS

SPEED_KMH = 12.0
REPAIR_LIMIT_KM = 10000.0
# Repair and purchase prices in dollars, blended by the electric share of the fleet.
ELECTRIC_SHARE = 0.6
REPAIR_PRICE = {"electric": 80.0, "classic": 60.0}
PURCHASE_PRICE = {"electric": 2000.0, "classic": 1500.0}
PURCHASE_YEARS = 7


def _legacy(trips: DataFrame, years: tuple[int, int] = LEGACY_YEARS) -> DataFrame:
    return trips.where(F.col("source_year").between(years[0], years[1]))


def blended_price(electric_share: float, electric: float, classic: float) -> float:
    return electric_share * electric + (1 - electric_share) * classic


def active_bikes_by_year(trips: DataFrame, years: tuple[int, int] = LEGACY_YEARS) -> DataFrame:
    """Distinct bike ids per year; all NULL ids together count as one bike.

    The distinct count is planned as an aggregate on (year, bike) followed by
    a partial count per year, so a busy year is spread over many tasks.
    """
    return _legacy(trips, years).groupBy(F.col("source_year").alias("year")).agg(
        F.count_distinct(F.coalesce(F.col("bike_id"), F.lit(""))).alias("bikes")
    )


def approx_active_bikes_by_year(trips: DataFrame, rsd: float = 0.01, years: tuple[int, int] = LEGACY_YEARS) -> DataFrame:
    """HyperLogLog++ estimate of distinct bikes per year, for fleets too large for exact counts.

    Sketches merge map-side, so the shuffle carries one sketch per task and
    year. At ``rsd=0.01`` small counts are kept exactly by the sparse encoding.
    """
    return _legacy(trips, years).groupBy(F.col("source_year").alias("year")).agg(
        F.approx_count_distinct(F.coalesce(F.col("bike_id"), F.lit("")), rsd).alias("bikes")
    )


def bike_seconds(trips: DataFrame, years: tuple[int, int] = LEGACY_YEARS) -> DataFrame:
    """Signed ride seconds per (year, bike_id), NULL id as its own group."""
    return _legacy(trips, years).groupBy(F.col("source_year").alias("year"), "bike_id").agg(
        F.sum(signed_seconds()).alias("seconds")
    )


def bike_mileage(trips: DataFrame, speed_kmh: float = SPEED_KMH) -> DataFrame:
    """Kilometres per bike per year at a constant speed: ``seconds * speed / 3600``."""
    return bike_seconds(trips).select("year", "bike_id", (F.col("seconds") * speed_kmh / 3600.0).alias("km"))


def fleet_mileage_by_year(trips: DataFrame, speed_kmh: float = SPEED_KMH) -> DataFrame:
    """Total fleet kilometres per year (the sum of :func:`bike_mileage`)."""
    return _legacy(trips).groupBy(F.col("source_year").alias("year")).agg(
        (F.sum(signed_seconds()) * speed_kmh / 3600.0).alias("km")
    )


def repairs_due(seconds: Column, speed_kmh: float, limit_km: float) -> Column:
    """Whole multiples of ``limit_km`` ridden in ``seconds``, in one division."""
    return F.floor(seconds * speed_kmh / (3600.0 * limit_km))


def yearly_repairs(trips: DataFrame, limit_km: float = REPAIR_LIMIT_KM, speed_kmh: float = SPEED_KMH) -> DataFrame:
    """Repairs per year, mileage restarting each year: sum over bikes of ``floor(km / limit_km)``."""
    return bike_seconds(trips).groupBy("year").agg(
        F.sum(repairs_due(F.col("seconds"), speed_kmh, limit_km)).cast("bigint").alias("repairs")
    )


def cumulative_repairs(trips: DataFrame, limit_km: float = REPAIR_LIMIT_KM, speed_kmh: float = SPEED_KMH) -> DataFrame:
    """Running total of yearly repairs; a negative bike-year total gives negative repairs."""
    # The window runs over one row per year.
    w = Window.orderBy("year").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return yearly_repairs(trips, limit_km, speed_kmh).select(
        "year", F.sum("repairs").over(w).cast("bigint").alias("cumulative_repairs")
    )


def repairs_by_year(trips: DataFrame, limit_km: float = REPAIR_LIMIT_KM, speed_kmh: float = SPEED_KMH) -> DataFrame:
    """First difference of :func:`cumulative_repairs`, the first year minus 0."""
    w = Window.orderBy("year")
    cum = cumulative_repairs(trips, limit_km, speed_kmh)
    return cum.select(
        "year", (F.col("cumulative_repairs") - F.lag("cumulative_repairs", 1, 0).over(w)).cast("bigint").alias("repairs")
    )


def repair_cost_by_year(
    trips: DataFrame,
    electric_share: float = ELECTRIC_SHARE,
    electric: float = REPAIR_PRICE["electric"],
    classic: float = REPAIR_PRICE["classic"],
    limit_km: float = REPAIR_LIMIT_KM,
) -> DataFrame:
    """Repairs per year times the blended repair price."""
    price = blended_price(electric_share, electric, classic)
    return repairs_by_year(trips, limit_km).select("year", (F.col("repairs") * price).alias("cost"))


def mean_repair_cost(trips: DataFrame, limit_km: float = REPAIR_LIMIT_KM, skip_zero_years: bool = True, **prices) -> DataFrame:
    """Total repair cost over the number of years with a non-zero cost (NULL if none)."""
    costs = repair_cost_by_year(trips, limit_km=limit_km, **prices)
    years = F.count_if(F.col("cost") != 0) if skip_zero_years else F.count(F.lit(1))
    return costs.agg(F.try_divide(F.sum("cost"), years.cast("double")).alias("mean_cost"))


def lifetime_repairs_by_year(trips: DataFrame, limit_km: float = REPAIR_LIMIT_KM, speed_kmh: float = SPEED_KMH) -> DataFrame:
    """Repairs per year when each bike's mileage accumulates over its whole life.

    Per bike, lifetime seconds run over its years; repairs due so far are
    floored and differenced against the bike's previous year. The window is
    partitioned by bike over one row per bike-year, so no window partition
    holds more rows than there are years.
    """
    bikes = bike_seconds(trips).withColumn("_bike", F.coalesce(F.col("bike_id"), F.lit("")))
    w = Window.partitionBy("_bike").orderBy("year")
    life = F.sum("seconds").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    due = bikes.select("year", "_bike", repairs_due(life, speed_kmh, limit_km).alias("_due"))
    step = due.select("year", (F.col("_due") - F.lag("_due", 1, 0).over(w)).alias("_new"))
    return step.groupBy("year").agg(F.sum("_new").cast("bigint").alias("repairs"))


def new_bikes_by_month(trips: DataFrame, years: tuple[int, int] = LEGACY_YEARS) -> DataFrame:
    """Bikes counted at the ``yyyy-MM`` month of their first ride."""
    first = _legacy(trips, years).groupBy(F.coalesce(F.col("bike_id"), F.lit("")).alias("_bike")).agg(
        F.min("started_at").alias("_first")
    )
    return first.groupBy(F.date_format("_first", "yyyy-MM").alias("month")).agg(F.count(F.lit(1)).alias("new_bikes"))


def new_bikes_by_year(trips: DataFrame, years: tuple[int, int] = LEGACY_YEARS) -> DataFrame:
    """New bikes per calendar year of first ride; every year of ``years`` appears, 0 when none."""
    per_year = new_bikes_by_month(trips, years).groupBy(F.substring("month", 1, 4).cast("int").alias("year")).agg(
        F.sum("new_bikes").alias("new_bikes")
    )
    spine = int_spine(trips.sparkSession, "year", *years)
    both = spine.join(per_year, "year", "full")
    return both.select("year", F.coalesce(F.col("new_bikes"), F.lit(0)).cast("bigint").alias("new_bikes"))


def mean_purchase_cost(
    trips: DataFrame,
    electric_share: float = ELECTRIC_SHARE,
    electric: float = PURCHASE_PRICE["electric"],
    classic: float = PURCHASE_PRICE["classic"],
    years: int = PURCHASE_YEARS,
    span: tuple[int, int] = LEGACY_YEARS,
) -> DataFrame:
    """Mean new bikes per year over ``years`` and their cost at the blended price."""
    price = blended_price(electric_share, electric, classic)
    per_year = new_bikes_by_year(trips, span).where(F.col("year").between(span[0], span[1]))
    mean = F.coalesce(F.sum("new_bikes"), F.lit(0)) / float(years)
    return per_year.agg(mean.alias("mean_new_bikes")).select("mean_new_bikes", (F.col("mean_new_bikes") * price).alias("mean_cost"))


def bike_type_by_year(trips: DataFrame, years: tuple[int, int] = MODERN_YEARS) -> DataFrame:
    """Trips per bike type per year."""
    t = F.col("bike_type")
    return (
        trips.where(F.col("source_year").between(years[0], years[1]))
        .groupBy(F.col("source_year").alias("year"))
        .agg(
            F.count_if(t == "electric_bike").alias("electric_trips"),
            F.count_if(t == "docked_bike").alias("docked_trips"),
            F.count_if(t == "classic_bike").alias("classic_trips"),
        )
    )


def bike_great_circle_mileage(trips: DataFrame, years: tuple[int, int] = LEGACY_YEARS) -> DataFrame:
    """Kilometres per bike per year along great circles between start and end points.

    Trips without all four coordinates contribute nothing; a bike-year with no
    located trip has NULL km.
    """
    d = great_circle_km(F.col("start_lat"), F.col("start_lng"), F.col("end_lat"), F.col("end_lng"))
    return _legacy(trips, years).groupBy(F.col("source_year").alias("year"), "bike_id").agg(F.sum(d).alias("km"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the fleet jobs, over the raw line views.

_SECONDS_SQL = "date_diff('second', started_at, ended_at)"
_LEGACY_SQL = "source_year BETWEEN 2013 AND 2019"
_BIKE_SECONDS_SQL = f"""
, bike AS (SELECT source_year, bike_id, sum({_SECONDS_SQL}) AS seconds FROM trips WHERE {_LEGACY_SQL}
           GROUP BY source_year, bike_id)
"""
_CUMULATIVE_SQL = f"""{_BIKE_SECONDS_SQL}
, yearly AS (SELECT source_year, sum(floor(seconds * 12.0 / (3600.0 * 10000.0))) AS repairs FROM bike GROUP BY ALL)
, cum AS (SELECT CAST(source_year AS INTEGER) AS year,
                 CAST(sum(repairs) OVER (ORDER BY source_year) AS BIGINT) AS cumulative_repairs FROM yearly)
, rep AS (SELECT year, CAST(cumulative_repairs - lag(cumulative_repairs, 1, 0) OVER (ORDER BY year) AS BIGINT)
                 AS repairs FROM cum)
"""
_NEW_BIKES_SQL = f"""
, first_ride AS (SELECT coalesce(bike_id, '') AS bike, min(started_at) AS first FROM trips WHERE {_LEGACY_SQL}
                 GROUP BY ALL)
, month AS (SELECT strftime(first, '%Y-%m') AS month, CAST(count(*) AS BIGINT) AS new_bikes FROM first_ride GROUP BY ALL)
, per_year AS (
  SELECT CAST(coalesce(y.range, m.year) AS INTEGER) AS year, CAST(coalesce(m.n, 0) AS BIGINT) AS new_bikes
  FROM range(2013, 2020) y
  FULL JOIN (SELECT CAST(left(month, 4) AS INTEGER) AS year, sum(new_bikes) AS n FROM month GROUP BY ALL) m
  ON m.year = y.range)
"""

ACTIVE_BIKES_BY_YEAR_SQL = with_trips_sql(f"""
SELECT CAST(source_year AS INTEGER) AS year, CAST(count(DISTINCT coalesce(bike_id, '')) AS BIGINT) AS bikes
FROM trips WHERE {_LEGACY_SQL} GROUP BY source_year
""")

BIKE_MILEAGE_SQL = with_trips_sql(f"""{_BIKE_SECONDS_SQL}
SELECT CAST(source_year AS INTEGER) AS year, bike_id, seconds * 12.0 / 3600.0 AS km FROM bike
""")

FLEET_MILEAGE_BY_YEAR_SQL = with_trips_sql(f"""
SELECT CAST(source_year AS INTEGER) AS year, sum({_SECONDS_SQL}) * 12.0 / 3600.0 AS km FROM trips
WHERE {_LEGACY_SQL} GROUP BY source_year
""")

CUMULATIVE_REPAIRS_SQL = with_trips_sql(f"{_CUMULATIVE_SQL} SELECT * FROM cum")

REPAIRS_BY_YEAR_SQL = with_trips_sql(f"{_CUMULATIVE_SQL} SELECT * FROM rep")

REPAIR_COST_BY_YEAR_SQL = with_trips_sql(f"{_CUMULATIVE_SQL} SELECT year, repairs * 72.0 AS cost FROM rep")

MEAN_REPAIR_COST_SQL = with_trips_sql(f"""{_CUMULATIVE_SQL}
SELECT sum(repairs * 72.0) / nullif(sum(CASE WHEN repairs * 72.0 <> 0 THEN 1 ELSE 0 END), 0) AS mean_cost FROM rep
""")

LIFETIME_REPAIRS_BY_YEAR_SQL = with_trips_sql(f"""{_BIKE_SECONDS_SQL}
, life AS (SELECT source_year, coalesce(bike_id, '') AS bike,
                  floor(sum(seconds) OVER (PARTITION BY coalesce(bike_id, '') ORDER BY source_year)
                        * 12.0 / (3600.0 * 10000.0)) AS due FROM bike)
, step AS (SELECT source_year, due - coalesce(lag(due) OVER (PARTITION BY bike ORDER BY source_year), 0) AS new
           FROM life)
SELECT CAST(source_year AS INTEGER) AS year, CAST(sum(new) AS BIGINT) AS repairs FROM step GROUP BY source_year
""")

NEW_BIKES_BY_MONTH_SQL = with_trips_sql(f"{_NEW_BIKES_SQL} SELECT * FROM month")

NEW_BIKES_BY_YEAR_SQL = with_trips_sql(f"{_NEW_BIKES_SQL} SELECT * FROM per_year")

MEAN_PURCHASE_COST_SQL = with_trips_sql(f"""{_NEW_BIKES_SQL}
SELECT sum(new_bikes) / 7.0 AS mean_new_bikes, sum(new_bikes) / 7.0 * 1800.0 AS mean_cost FROM per_year
WHERE year BETWEEN 2013 AND 2019
""")

BIKE_TYPE_BY_YEAR_SQL = with_trips_sql("""
SELECT CAST(source_year AS INTEGER) AS year,
       CAST(sum(CASE WHEN bike_type = 'electric_bike' THEN 1 ELSE 0 END) AS BIGINT) AS electric_trips,
       CAST(sum(CASE WHEN bike_type = 'docked_bike' THEN 1 ELSE 0 END) AS BIGINT) AS docked_trips,
       CAST(sum(CASE WHEN bike_type = 'classic_bike' THEN 1 ELSE 0 END) AS BIGINT) AS classic_trips
FROM trips WHERE source_year BETWEEN 2020 AND 2023 GROUP BY source_year
""")

BIKE_GREAT_CIRCLE_MILEAGE_SQL = with_trips_sql(f"""
SELECT CAST(source_year AS INTEGER) AS year, bike_id,
       sum(CASE WHEN c IS NOT NULL THEN 6371.0 * acos(greatest(-1.0, least(1.0, c))) END) AS km
FROM (SELECT source_year, bike_id,
             sin(radians(start_lat)) * sin(radians(end_lat))
             + cos(radians(start_lat)) * cos(radians(end_lat)) * cos(radians(end_lng) - radians(start_lng)) AS c
      FROM trips WHERE {_LEGACY_SQL})
GROUP BY source_year, bike_id
""")

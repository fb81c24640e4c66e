"""Fares, revenue and the cost-and-revenue sheet.

Tariff: $1 to unlock plus $0.42 a minute for electric and docked bikes or
$0.17 for classic ones, over signed trip minutes. Revenue sums are taken in
exact units where possible: minutes are summed as integer seconds and priced
once per group.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokewise.functions.measures import CASUAL_LABELS, Tariff, signed_seconds
from spokewise.operators.relational import top_k
from spokewise.plans import fleet
from spokewise.plans.ingest import with_trips_sql
from spokewise.schema import LEGACY_YEARS, MODERN_YEARS

STATION_PRICE = 10000.0
YEARS_WITH_BIKE_TYPES = 3.25
TARIFF = Tariff()


def _modern(trips: DataFrame, years: tuple[int, int] = MODERN_YEARS) -> DataFrame:
    return trips.where(F.col("source_year").between(years[0], years[1]))


def trip_fares(trips: DataFrame, years: tuple[int, int] = MODERN_YEARS, tariff: Tariff = TARIFF) -> DataFrame:
    """Per-trip fare ledger: signed minutes and ``fee + rate * minutes`` (NULL for unknown bike types)."""
    minutes = signed_seconds() / 60.0
    return _modern(trips, years).select(
        "trip_id",
        "source_year",
        "start_station",
        "bike_type",
        "rider_label",
        minutes.alias("minutes"),
        (F.lit(tariff.unlock_fee) + tariff.per_minute() * minutes).alias("fare"),
    )


def casual_revenue_by_bike_type(
    trips: DataFrame, fee_per_trip: bool = False, years: tuple[int, int] = MODERN_YEARS, tariff: Tariff = TARIFF
) -> DataFrame:
    """Casual revenue per bike type; the unlock fee is charged once per year and type.

    With ``fee_per_trip`` the fee is charged for every trip instead. Unknown
    types pay the classic rate.
    """
    rows = _modern(trips, years).where(
        (F.col("rider_label") == "casual")
        & F.col("bike_type").isNotNull()
        & F.col("started_at").isNotNull()
        & F.col("ended_at").isNotNull()
    )
    per_year = rows.groupBy("source_year", "bike_type").agg(
        F.sum(signed_seconds()).alias("_seconds"), F.count(F.lit(1)).alias("_trips")
    )
    fees = F.col("_trips") * tariff.unlock_fee if fee_per_trip else F.lit(tariff.unlock_fee)
    rate = tariff.per_minute(others=tariff.classic)
    revenue = fees + rate * F.col("_seconds") / 60.0
    return per_year.groupBy("bike_type").agg(F.sum(revenue).alias("revenue"))


def annual_casual_revenue(
    trips: DataFrame, years_observed: float = YEARS_WITH_BIKE_TYPES, tariff: Tariff = TARIFF
) -> DataFrame:
    """Casual revenue over the observed period, per year; 0 without casual trips."""
    return casual_revenue_by_bike_type(trips, tariff=tariff).agg(
        (F.coalesce(F.sum("revenue"), F.lit(0.0)) / years_observed).alias("revenue")
    )


def station_revenue(
    trips: DataFrame, year: int = 2023, labels: tuple[str, ...] | None = None, tariff: Tariff = TARIFF
) -> DataFrame:
    """Pay-per-ride revenue per start station in one year; unknown bike types are dropped."""
    rows = trips.where(
        (F.col("source_year") == year) & F.col("start_station").isNotNull() & tariff.per_minute().isNotNull()
    )
    if labels is not None:
        rows = rows.where(F.col("rider_label").isin(*labels))
    # Per station: trips * fee + sum over rate groups of rate * seconds / 60.
    per_rate = rows.groupBy("start_station", tariff.per_minute().alias("_rate")).agg(
        F.count(F.lit(1)).alias("_trips"), F.sum(signed_seconds()).alias("_seconds")
    )
    money = F.col("_trips") * tariff.unlock_fee + F.col("_rate") * F.col("_seconds") / 60.0
    return per_rate.groupBy("start_station").agg(F.sum(money).alias("revenue"))


def top_station_revenue(trips: DataFrame, year: int = 2023, k: int = 10, tariff: Tariff = TARIFF) -> DataFrame:
    """The ``k`` start stations earning most in a year, all riders, ties by name."""
    return top_k(station_revenue(trips, year, tariff=tariff), k, [F.desc("revenue"), F.asc("start_station")])


def casual_station_revenue(trips: DataFrame, year: int = 2023, k: int = 10, tariff: Tariff = TARIFF) -> DataFrame:
    """As :func:`top_station_revenue`, counting casual riders only."""
    return top_k(station_revenue(trips, year, CASUAL_LABELS, tariff), k, [F.desc("revenue"), F.asc("start_station")])


def _facts(trips: DataFrame, station_year: int) -> DataFrame:
    """What the sheet needs of all trips, read once: ``(fact, year, key, seconds, first)``.

    A trip speaks for its bike, for its bike type if a casual rider paid for it, and for its stations
    in ``station_year``. These facts are summed before anything is shuffled.
    """
    year = F.col("source_year")

    def fact(name: str, when, key):
        return F.when(when, F.struct(F.lit(name).alias("fact"), key.alias("key")))

    station = year == station_year
    facts = F.array_compact(F.array(
        fact("bike", year.between(*LEGACY_YEARS), F.coalesce("bike_id", F.lit(""))),
        fact("type", year.between(*MODERN_YEARS) & (F.col("rider_label") == "casual") & F.col("bike_type").isNotNull(), F.col("bike_type")),
        fact("station", station & F.col("start_station").isNotNull(), F.col("start_station")),
        fact("station", station & F.col("end_station").isNotNull(), F.col("end_station")),
    ))
    rows = trips.select(year.alias("year"), signed_seconds().alias("_seconds"), "started_at", F.explode(facts).alias("_fact"))
    return rows.groupBy("_fact.fact", "year", "_fact.key").agg(F.sum("_seconds").alias("seconds"), F.min("started_at").alias("first"))


def economics_summary(
    trips: DataFrame,
    station_price: float = STATION_PRICE,
    limit_km: float = fleet.REPAIR_LIMIT_KM,
    station_year: int = 2023,
    tariff: Tariff = TARIFF,
) -> DataFrame:
    """One-row sheet: mean yearly repair and purchase costs, station cost, total cost and casual revenue.

    The figures are those of ``mean_repair_cost``, ``mean_purchase_cost``, ``stations_by_year`` and
    ``annual_casual_revenue``, taken from one pass over the trips.
    """
    bike, kind = F.col("fact") == "bike", F.col("fact") == "type"
    # A bike is new in the row of its first ride; it has one row per year.
    earliest = F.row_number().over(Window.partitionBy("fact", "key").orderBy("first", "year")) == 1
    new = bike & F.col("_earliest") & F.year("first").between(*LEGACY_YEARS)
    rates = F.col("key").alias("bike_type")
    priced = _facts(trips, station_year).select("*", rates, earliest.alias("_earliest"))
    by_year = priced.groupBy("year").agg(
        F.sum(F.when(bike, fleet.repairs_due(F.col("seconds"), fleet.SPEED_KMH, limit_km))).alias("repairs"),
        F.count_if(new).alias("new_bikes"),
        F.count_if(F.col("fact") == "station").alias("stations"),
        F.sum(F.when(kind, tariff.unlock_fee + tariff.per_minute(others=tariff.classic) * F.col("seconds") / 60.0)).alias("revenue"),
    )
    repair, purchase = (fleet.blended_price(fleet.ELECTRIC_SHARE, p["electric"], p["classic"]) for p in (fleet.REPAIR_PRICE, fleet.PURCHASE_PRICE))
    years_with_repairs = F.count_if(F.coalesce("repairs", F.lit(0)) != 0).cast("double")
    sheet = by_year.agg(
        F.try_divide(F.sum("repairs") * repair, years_with_repairs).alias("repair_cost"),
        (F.coalesce(F.sum("new_bikes"), F.lit(0)) / float(fleet.PURCHASE_YEARS) * purchase).alias("purchase_cost"),
        (F.coalesce(F.sum("stations"), F.lit(0)) * station_price).alias("station_cost"),
        (F.coalesce(F.sum("revenue"), F.lit(0.0)) / YEARS_WITH_BIKE_TYPES).alias("revenue"),
    )
    total = F.coalesce(F.col("repair_cost"), F.lit(0.0)) + F.col("purchase_cost") + F.col("station_cost")
    return sheet.select("repair_cost", "purchase_cost", "station_cost", total.alias("total_cost"), "revenue")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the money jobs, over the raw line views.

_RATE_SQL = ("CASE WHEN bike_type IN ('electric_bike', 'docked_bike') THEN 0.42 "
             "WHEN bike_type = 'classic_bike' THEN 0.17 END")
_MINUTES_SQL = "date_diff('second', started_at, ended_at) / 60.0"

TRIP_FARES_SQL = with_trips_sql(f"""
SELECT trip_id, CAST(source_year AS INTEGER) AS source_year, start_station, bike_type, rider_label,
       {_MINUTES_SQL} AS minutes, 1.0 + {_RATE_SQL} * ({_MINUTES_SQL}) AS fare
FROM trips WHERE source_year BETWEEN 2020 AND 2023
""")

_CASUAL_REVENUE_SQL = f"""
, casual_year AS (
  SELECT source_year, bike_type, sum(date_diff('second', started_at, ended_at)) / 60.0 AS m FROM trips
  WHERE source_year BETWEEN 2020 AND 2023 AND rider_label = 'casual' AND bike_type IS NOT NULL
    AND started_at IS NOT NULL AND ended_at IS NOT NULL GROUP BY ALL)
, by_type AS (SELECT bike_type, sum(1.0 + coalesce({_RATE_SQL}, 0.17) * m) AS revenue FROM casual_year GROUP BY bike_type)
"""

CASUAL_REVENUE_BY_BIKE_TYPE_SQL = with_trips_sql(f"{_CASUAL_REVENUE_SQL} SELECT * FROM by_type")

ANNUAL_CASUAL_REVENUE_SQL = with_trips_sql(
    f"{_CASUAL_REVENUE_SQL} SELECT coalesce(sum(revenue), 0) / 3.25 AS revenue FROM by_type"
)


def _station_revenue_sql(extra: str) -> str:
    return with_trips_sql(f"""
SELECT start_station, sum(1.0 + {_RATE_SQL} * ({_MINUTES_SQL})) AS revenue FROM trips
WHERE source_year = 2023 AND start_station IS NOT NULL AND ({_RATE_SQL}) IS NOT NULL {extra}
GROUP BY start_station ORDER BY revenue DESC, start_station LIMIT 10
""")


TOP_STATION_REVENUE_SQL = _station_revenue_sql("")

CASUAL_STATION_REVENUE_SQL = _station_revenue_sql("AND rider_label IN ('casual', 'Customer')")

ECONOMICS_SUMMARY_SQL = with_trips_sql(f"""
{fleet._CUMULATIVE_SQL}
{fleet._NEW_BIKES_SQL}
{_CASUAL_REVENUE_SQL}
, sheet AS (
  SELECT (SELECT sum(repairs * 72.0) / nullif(sum(CASE WHEN repairs <> 0 THEN 1 ELSE 0 END), 0) FROM rep)
           AS repair_cost,
         (SELECT sum(new_bikes) / 7.0 * 1800.0 FROM per_year WHERE year BETWEEN 2013 AND 2019) AS purchase_cost,
         (SELECT CAST(count(DISTINCT station) AS DOUBLE) * 10000.0 FROM (
            SELECT start_station AS station FROM trips WHERE source_year = 2023
            UNION ALL SELECT end_station FROM trips WHERE source_year = 2023) WHERE station IS NOT NULL)
           AS station_cost,
         (SELECT coalesce(sum(revenue), 0) / 3.25 FROM by_type) AS revenue)
SELECT repair_cost, purchase_cost, station_cost, coalesce(repair_cost, 0) + purchase_cost + station_cost AS total_cost,
       revenue FROM sheet
""")

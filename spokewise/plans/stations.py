"""Station analyses: network size, route graph, popularity, position, flow and distances.

The route and station jobs look at one year (2023 by default). A single hub
station takes a large share of trips; every job therefore aggregates per
station (or per station pair) with a map-side partial aggregate before any
shuffle or join, so the hub's raw rows never meet in one task.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokewise.functions.measures import planar_metres
from spokewise.operators.communities import communities
from spokewise.operators.components import connected_components
from spokewise.operators.histogram import equal_width_histogram
from spokewise.plans.ingest import with_trips_sql
from spokewise.plans.usage import latest_trips
from spokewise.schema import ALL_YEARS

NETWORK_YEAR = 2023


def stations_by_year(trips: DataFrame, years: tuple[int, int] = ALL_YEARS) -> DataFrame:
    """Distinct non-null station names used at either end of a trip, per year."""
    ends = trips.where(F.col("source_year").between(years[0], years[1])).select(
        F.col("source_year").alias("year"), F.explode(F.array("start_station", "end_station")).alias("station")
    )
    return ends.where(F.col("station").isNotNull()).groupBy("year").agg(F.count_distinct("station").alias("stations"))


def route_edges(trips: DataFrame, year: int = NETWORK_YEAR) -> DataFrame:
    """Distinct undirected station pairs of a year; a round trip gives a self-loop."""
    both = trips.where(
        (F.col("source_year") == year) & F.col("start_station").isNotNull() & F.col("end_station").isNotNull()
    )
    return both.select(
        F.least("start_station", "end_station").alias("station_a"),
        F.greatest("start_station", "end_station").alias("station_b"),
    ).distinct()


def route_degrees(trips: DataFrame, year: int = NETWORK_YEAR) -> DataFrame:
    """Per station: distinct neighbours (loops excluded), loop flag and pendant flag."""
    edges = route_edges(trips, year)
    ends = edges.select(F.col("station_a").alias("station"), F.col("station_b").alias("other")).unionByName(
        edges.select(F.col("station_b").alias("station"), F.col("station_a").alias("other"))
    )
    # A non-loop edge appears once from each side; a loop appears twice from the same side.
    per = ends.groupBy("station").agg(
        F.count_distinct(F.when(F.col("other") != F.col("station"), F.col("other"))).alias("neighbours"),
        F.bool_or(F.col("other") == F.col("station")).alias("has_loop"),
    )
    return per.withColumn("is_pendant", F.col("neighbours") == 1)


def route_components(trips: DataFrame, year: int = NETWORK_YEAR) -> DataFrame:
    """Connected components of the route network: the least station name reachable, and its size."""
    comp = connected_components(route_edges(trips, year), "station_a", "station_b")
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return comp.join(sizes, "component").select(F.col("node").alias("station"), "component", "component_size")


def station_districts(trips: DataFrame, year: int = NETWORK_YEAR) -> DataFrame:
    """Stations grouped so that most rides of a year stay inside a group, each named after its least station.

    Trips are the latest versions with both stations known. They are summed per pair of stations first.
    """
    rides = latest_trips(trips).where(F.col("source_year") == year).dropna(subset=["start_station", "end_station"])
    found = communities(rides.select("start_station", "end_station", F.lit(1).alias("trips")), "start_station", "end_station", "trips")
    return found.select(F.col("node").alias("station"), F.col("community").alias("district"))


def station_modal_bike_type(trips: DataFrame, year: int = NETWORK_YEAR) -> DataFrame:
    """Departures per start station and its most used bike types (all ties, ascending)."""
    rows = trips.where((F.col("source_year") == year) & F.col("start_station").isNotNull())
    counts = rows.groupBy(F.col("start_station").alias("station"), "bike_type").agg(F.count(F.lit(1)).alias("_n"))
    # A station has a handful of bike types.
    typed = F.collect_list(F.when(F.col("bike_type").isNotNull(), F.struct("bike_type", "_n")))
    per = counts.groupBy("station").agg(
        F.sum("_n").alias("trips"), typed.alias("_types"), F.max(F.when(F.col("bike_type").isNotNull(), F.col("_n"))).alias("_most")
    )
    modal = F.filter("_types", lambda t: t["_n"] == F.col("_most"))
    return per.select("station", "trips", F.array_sort(F.transform(modal, lambda t: t["bike_type"])).alias("modal_bike_types"))


def station_popularity_extremes(trips: DataFrame, year: int = NETWORK_YEAR, k: int = 10) -> DataFrame:
    """The ``k`` busiest and ``k`` quietest start stations, ties by name ascending.

    Both ranks run over one row per station; a station may be on both sides.
    """
    ranked = station_modal_bike_type(trips, year).select(
        "*",
        F.row_number().over(Window.orderBy(F.desc("trips"), F.asc("station"))).alias("_top"),
        F.row_number().over(Window.orderBy(F.asc("trips"), F.asc("station"))).alias("_bottom"),
    )
    sides = F.array_compact(F.array(F.when(F.col("_top") <= k, F.lit("top")), F.when(F.col("_bottom") <= k, F.lit("bottom"))))
    return ranked.select(F.explode(sides).alias("side"), "station", "trips", "modal_bike_types")


def station_centroid_distance(trips: DataFrame, year: int = NETWORK_YEAR) -> DataFrame:
    """Per start station: trips, position (separate maxima), the unweighted centre and the distance to it.

    The centre is a window over the per-station rows, so the trips are read once.
    """
    per = (
        trips.where((F.col("source_year") == year) & F.col("start_station").isNotNull())
        .groupBy(F.col("start_station").alias("station"))
        .agg(F.count(F.lit(1)).alias("trips"), F.max("start_lat").alias("lat"), F.max("start_lng").alias("lng"))
    )
    everywhere = Window.partitionBy()
    centre = {c: F.coalesce(F.sum(c).over(everywhere), F.lit(0.0)) / F.count(F.lit(1)).over(everywhere) for c in ("lat", "lng")}
    out = per.select("*", centre["lat"].alias("centre_lat"), centre["lng"].alias("centre_lng"))
    return out.select(
        "station",
        "trips",
        "lat",
        "lng",
        "centre_lat",
        "centre_lng",
        F.hypot(F.col("lat") - F.col("centre_lat"), F.col("lng") - F.col("centre_lng")).alias("distance_deg"),
    )


def weak_stations(trips: DataFrame, year: int = NETWORK_YEAR, departures: int = 1) -> DataFrame:
    """Stations with exactly ``departures`` departures, with position and centre."""
    return station_centroid_distance(trips, year).where(F.col("trips") == departures).select(
        "station", "lat", "lng", "centre_lat", "centre_lng"
    )


def strong_stations(trips: DataFrame, year: int = NETWORK_YEAR, min_trips: int = 3500) -> DataFrame:
    """Stations with at least ``min_trips`` departures; the centre still covers all stations."""
    return station_centroid_distance(trips, year).where(F.col("trips") >= min_trips).select(
        "station", "lat", "lng", "centre_lat", "centre_lng"
    )


def _both_ends(trips: DataFrame) -> DataFrame:
    """``(station, day, departure, arrival)`` for each end of each trip."""

    def end(station: str, at: str, departure: int):
        return F.struct(
            F.col(station).alias("station"), F.to_date(at).alias("day"), F.lit(departure).alias("departure"), F.lit(1 - departure).alias("arrival")
        )

    return trips.select(F.inline(F.array(end("start_station", "started_at", 1), end("end_station", "ended_at", 0))))


def station_net_flow(trips: DataFrame, year: int = NETWORK_YEAR, keep_one_sided: bool = False) -> DataFrame:
    """Departures minus arrivals per station; by default only stations seen at both ends.

    Each trip counts once at either end, in one aggregate per station.
    """
    rows = trips.where(
        (F.col("source_year") == year)
        & F.col("trip_id").isNotNull()
        & F.col("start_station").isNotNull()
        & F.col("end_station").isNotNull()
    )
    flow = _both_ends(rows).groupBy("station").agg(F.sum("departure").alias("departures"), F.sum("arrival").alias("arrivals"))
    if not keep_one_sided:
        flow = flow.where("departures > 0 and arrivals > 0")
    return flow.withColumn("net_outflow", F.col("departures") - F.col("arrivals"))


def station_daily_net_flow(trips: DataFrame) -> DataFrame:
    """Departures minus arrivals per station and day; a trip over midnight counts on two days."""
    rows = trips.dropna(subset=["trip_id", "start_station", "end_station"])
    flow = _both_ends(rows).groupBy("station", "day").agg(F.sum("departure").alias("departures"), F.sum("arrival").alias("arrivals"))
    return flow.withColumn("net_outflow", F.col("departures") - F.col("arrivals"))


def net_flow_histogram(trips: DataFrame, year: int = NETWORK_YEAR, bins: int = 50) -> DataFrame:
    """Equal-width histogram of station net outflow, empty bins kept."""
    hist = equal_width_histogram(station_net_flow(trips, year), "net_outflow", bins, out="stations")
    return hist.select("bin", "lower", "upper", "stations")


def trip_distances(trips: DataFrame) -> DataFrame:
    """Straight-line metres of every trip; NULL without all four coordinates."""
    return trips.select(
        "trip_id",
        "source_year",
        planar_metres(F.col("start_lat"), F.col("start_lng"), F.col("end_lat"), F.col("end_lng")).alias("metres"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the station jobs, over the raw line views.

STATIONS_BY_YEAR_SQL = with_trips_sql("""
SELECT CAST(source_year AS INTEGER) AS year, CAST(count(DISTINCT station) AS BIGINT) AS stations FROM (
  SELECT source_year, start_station AS station FROM trips UNION ALL SELECT source_year, end_station FROM trips)
WHERE station IS NOT NULL AND source_year BETWEEN 2013 AND 2023 GROUP BY source_year
""")

_EDGES_SQL = """
, edges AS (SELECT DISTINCT least(start_station, end_station) AS station_a,
                            greatest(start_station, end_station) AS station_b
            FROM trips WHERE source_year = 2023 AND start_station IS NOT NULL AND end_station IS NOT NULL)
"""

ROUTE_EDGES_SQL = with_trips_sql(f"{_EDGES_SQL} SELECT * FROM edges")

ROUTE_DEGREES_SQL = with_trips_sql(f"""{_EDGES_SQL}
, ends AS (SELECT station_a AS station, station_b AS other FROM edges
           UNION ALL SELECT station_b, station_a FROM edges)
SELECT station, CAST(count(DISTINCT CASE WHEN other <> station THEN other END) AS BIGINT) AS neighbours,
       bool_or(other = station) AS has_loop,
       count(DISTINCT CASE WHEN other <> station THEN other END) = 1 AS is_pendant
FROM ends GROUP BY station
""")

_MODAL_SQL = """
, dep AS (SELECT start_station AS station, bike_type FROM trips WHERE source_year = 2023 AND start_station IS NOT NULL)
, per AS (SELECT station, CAST(count(*) AS BIGINT) AS trips FROM dep GROUP BY station)
, typed AS (SELECT station, bike_type, count(*) AS n FROM dep WHERE bike_type IS NOT NULL GROUP BY ALL)
, best AS (SELECT station, list_sort(list(bike_type)) AS modal_bike_types FROM (
             SELECT *, max(n) OVER (PARTITION BY station) AS top FROM typed) WHERE n = top GROUP BY station)
, modal AS (SELECT per.station, per.trips, coalesce(best.modal_bike_types, CAST([] AS VARCHAR[])) AS modal_bike_types
            FROM per LEFT JOIN best ON best.station = per.station)
"""

STATION_MODAL_BIKE_TYPE_SQL = with_trips_sql(f"{_MODAL_SQL} SELECT * FROM modal")

STATION_POPULARITY_EXTREMES_SQL = with_trips_sql(f"""{_MODAL_SQL}
SELECT * FROM (SELECT 'top' AS side, * FROM modal ORDER BY trips DESC, station LIMIT 10)
UNION ALL
SELECT * FROM (SELECT 'bottom' AS side, * FROM modal ORDER BY trips, station LIMIT 10)
""")

_CENTROID_SQL = """
, per AS (SELECT start_station AS station, CAST(count(*) AS BIGINT) AS trips, max(start_lat) AS lat,
                 max(start_lng) AS lng FROM trips WHERE source_year = 2023 AND start_station IS NOT NULL GROUP BY ALL)
, centre AS (SELECT coalesce(sum(lat), 0) / count(*) AS centre_lat, coalesce(sum(lng), 0) / count(*) AS centre_lng
             FROM per)
, dist AS (SELECT per.*, centre_lat, centre_lng,
                  sqrt((lat - centre_lat) ** 2 + (lng - centre_lng) ** 2) AS distance_deg FROM per, centre)
"""

STATION_CENTROID_DISTANCE_SQL = with_trips_sql(f"{_CENTROID_SQL} SELECT * FROM dist")

WEAK_STATIONS_SQL = with_trips_sql(
    f"{_CENTROID_SQL} SELECT station, lat, lng, centre_lat, centre_lng FROM dist WHERE trips = 1"
)

STRONG_STATIONS_SQL = with_trips_sql(
    f"{_CENTROID_SQL} SELECT station, lat, lng, centre_lat, centre_lng FROM dist WHERE trips >= 3500"
)

_NET_FLOW_SQL = """
, r AS (SELECT * FROM trips WHERE source_year = 2023 AND trip_id IS NOT NULL
        AND start_station IS NOT NULL AND end_station IS NOT NULL)
, flow AS (SELECT d.station, d.departures, a.arrivals, d.departures - a.arrivals AS net_outflow
           FROM (SELECT start_station AS station, CAST(count(*) AS BIGINT) AS departures FROM r GROUP BY ALL) d
           JOIN (SELECT end_station AS station, CAST(count(*) AS BIGINT) AS arrivals FROM r GROUP BY ALL) a
           ON a.station = d.station)
"""

STATION_NET_FLOW_SQL = with_trips_sql(f"{_NET_FLOW_SQL} SELECT * FROM flow")

NET_FLOW_HISTOGRAM_SQL = with_trips_sql(f"""{_NET_FLOW_SQL}
, rng AS (SELECT CASE WHEN min(net_outflow) = max(net_outflow) THEN min(net_outflow) - 0.5
                      ELSE min(net_outflow) END AS lo,
                 CASE WHEN min(net_outflow) = max(net_outflow) THEN max(net_outflow) + 0.5
                      ELSE max(net_outflow) END AS hi
          FROM flow HAVING count(*) > 0)
, binned AS (SELECT least(CAST(floor((net_outflow - lo) * 50 / (hi - lo)) AS INTEGER), 49) AS bin
             FROM flow, rng)
SELECT CAST(b.range AS INTEGER) AS bin, lo + b.range * (hi - lo) / 50 AS lower,
       CASE WHEN b.range = 49 THEN hi ELSE lo + (b.range + 1) * (hi - lo) / 50 END AS upper,
       CAST((SELECT count(*) FROM binned WHERE binned.bin = b.range) AS BIGINT) AS stations
FROM rng, range(0, 50) b
""")

TRIP_DISTANCES_SQL = with_trips_sql("""
SELECT trip_id, CAST(source_year AS INTEGER) AS source_year,
       111000.0 * sqrt(((end_lng - start_lng) * cos(radians((start_lat + end_lat) / 2))) ** 2
                       + (end_lat - start_lat) ** 2) AS metres
FROM trips
""")

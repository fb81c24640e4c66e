"""One entry point per job: ``job(spark, data_dir) -> DataFrame``.

``data_dir`` is a folder holding the raw line tables as Parquet
(``legacy_ride_lines``, ``modern_ride_lines``, ``station_lines``). Each entry
point builds the canonical trips it needs straight from the raw lines as one
lazy plan (an era outside the job's years is not read at all) and runs the
analysis with its default parameters. In production the same analyses run
on the stored trips table instead (:func:`spokewise.sources.trip_store.read_trips`).

Jobs that write (the stored table, exports, streaming) write under the
session's checkpoint folder, in a fresh sub-folder per run.
"""

from pyspark.sql import DataFrame, SparkSession

from spokewise.plans import fleet, forecast, ingest, money, quality, rebalancing, ride_times, riders, station_months, stations, usage
from spokewise.schema import LEGACY_YEARS, MODERN_YEARS
from spokewise.session import new_work_path, written
from spokewise.sources import trip_store
from spokewise.sources.raw_lines import LEGACY_LINES, MODERN_LINES, STATION_LINES, read_named_table, table_path
from spokewise.streaming import trip_stream


def legacy_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_named_table(spark, data_dir, LEGACY_LINES)


def modern_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_named_table(spark, data_dir, MODERN_LINES)


def station_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_named_table(spark, data_dir, STATION_LINES)


def metric_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Planning figures as ``(series, ds, y)``."""
    return spark.read.parquet(table_path(data_dir, "metric_series"))


def trips(spark: SparkSession, data_dir: str, years: tuple[int, int] | None = None) -> DataFrame:
    """Canonical trips from the raw lines of ``data_dir``; of all files, or of those of ``years``."""
    return ingest.canonical_trips(
        legacy_lines(spark, data_dir), modern_lines(spark, data_dir), station_lines(spark, data_dir), years
    )


def _legacy(spark, data_dir):
    return trips(spark, data_dir, LEGACY_YEARS)


def _modern(spark, data_dir):
    return trips(spark, data_dir, MODERN_YEARS)


def _year(spark, data_dir, year=stations.NETWORK_YEAR):
    return trips(spark, data_dir, (year, year))


# Ingest and storage ----------------------------------------------------------


def ingest_legacy_trips(spark, data_dir):
    return ingest.ingest_legacy_trips(legacy_lines(spark, data_dir))


def ingest_modern_trips(spark, data_dir):
    return ingest.ingest_modern_trips(modern_lines(spark, data_dir))


def station_dimension(spark, data_dir):
    return ingest.station_dimension(station_lines(spark, data_dir))


def enrich_coordinates(spark, data_dir):
    return ingest.enrich_coordinates(
        ingest.ingest_legacy_trips(legacy_lines(spark, data_dir)), ingest.station_dimension(station_lines(spark, data_dir))
    )


def unified_trips(spark, data_dir):
    """Build all trips, store them partitioned by year and return the stored table."""
    path = new_work_path(spark, "trips")
    trip_store.write_trips(trips(spark, data_dir), path)
    return trip_store.read_trips(spark, path)


def _stream_source(spark: SparkSession, data_dir: str, table: str) -> trip_stream.Source:
    """Where a line table's files arrive: in the folder that is the table, or as one file among others."""
    path = table_path(data_dir, table)
    first = read_named_table(spark, data_dir, table).select("_metadata.file_path").first()
    return (data_dir, f"{table}.parquet") if first and first[0].endswith(f"/{table}.parquet") else path


def stream_trip_files(spark, data_dir):
    """Stream both trip line tables into a fresh stored table and return it."""
    base = new_work_path(spark, "trips-stream")
    return trip_stream.stream_trip_files(
        spark,
        _stream_source(spark, data_dir, LEGACY_LINES),
        _stream_source(spark, data_dir, MODERN_LINES),
        station_lines(spark, data_dir),
        f"{base}/table",
        f"{base}/checkpoint",
    )


def export_trip_csv(spark, data_dir):
    return trip_store.export_trip_csv(trips(spark, data_dir), new_work_path(spark, "trips-csv"))


def economics_from_raw(spark, data_dir):
    """Raw lines to a stored trips table, then the cost and revenue sheet from the stored table."""
    path = new_work_path(spark, "trips")
    trip_store.write_trips(trips(spark, data_dir), path)
    return money.economics_summary(trip_store.read_trips(spark, path))


# Data quality ----------------------------------------------------------------


def rider_labels_by_year(spark, data_dir):
    return quality.rider_labels_by_year(trips(spark, data_dir))


def late_trips_by_year(spark, data_dir):
    return quality.late_trips_by_year(trips(spark, data_dir))


def duplicate_trip_ids(spark, data_dir):
    return quality.duplicate_trip_ids(trips(spark, data_dir))


def unmatched_station_names(spark, data_dir):
    return quality.unmatched_station_names(ingest_legacy_trips(spark, data_dir), station_dimension(spark, data_dir))


def ambiguous_station_names(spark, data_dir):
    return quality.ambiguous_station_names(station_dimension(spark, data_dir))


def ingest_rejects_by_file(spark, data_dir):
    return quality.ingest_rejects_by_file(legacy_lines(spark, data_dir), modern_lines(spark, data_dir))


def preview_by_year(spark, data_dir):
    return quality.preview_by_year(trips(spark, data_dir))


# Riders ----------------------------------------------------------------------


def rider_class_by_year(spark, data_dir):
    return riders.rider_class_by_year(trips(spark, data_dir))


def age_histogram(spark, data_dir):
    return riders.age_histogram(_legacy(spark, data_dir))


def age_segment_by_rider_class(spark, data_dir):
    return riders.age_segment_by_rider_class(_legacy(spark, data_dir))


def bike_type_by_rider_class(spark, data_dir):
    return riders.bike_type_by_rider_class(_modern(spark, data_dir))


def bike_type_share(spark, data_dir):
    return riders.bike_type_share(_modern(spark, data_dir))


def round_trips_by_year(spark, data_dir):
    return riders.round_trips_by_year(trips(spark, data_dir))


def round_trip_averages(spark, data_dir):
    return riders.round_trip_averages(trips(spark, data_dir))


def round_trip_locations(spark, data_dir):
    return riders.round_trip_locations(trips(spark, data_dir))


def age_bin_by_rider_class(spark, data_dir):
    return riders.age_bin_by_rider_class(_legacy(spark, data_dir))


def duration_by_age_bin(spark, data_dir):
    return riders.duration_by_age_bin(_legacy(spark, data_dir))


def start_hour_by_age_bin(spark, data_dir):
    return riders.start_hour_by_age_bin(_legacy(spark, data_dir))


def gender_by_age_bin(spark, data_dir):
    return riders.gender_by_age_bin(_legacy(spark, data_dir))


def top_start_stations(spark, data_dir):
    return riders.top_start_stations(_legacy(spark, data_dir))


def mean_age_by_station(spark, data_dir):
    return riders.mean_age_by_station(_legacy(spark, data_dir))


def top_station_mean_age(spark, data_dir):
    return riders.top_station_mean_age(_legacy(spark, data_dir))


def gender_age_share(spark, data_dir):
    return riders.gender_age_share(_legacy(spark, data_dir))


def duration_by_year_age_bin(spark, data_dir):
    return riders.duration_by_year_age_bin(trips(spark, data_dir))


def duration_trend(spark, data_dir):
    return riders.duration_trend(trips(spark, data_dir))


def longest_trips(spark, data_dir):
    return riders.longest_trips(_year(spark, data_dir, 2019))


def mean_age_by_year(spark, data_dir):
    return riders.mean_age_by_year(trips(spark, data_dir))


def age_share_by_year(spark, data_dir):
    return riders.age_share_by_year(_legacy(spark, data_dir))


# Fleet -----------------------------------------------------------------------


def active_bikes_by_year(spark, data_dir):
    return fleet.active_bikes_by_year(_legacy(spark, data_dir))


def approx_active_bikes_by_year(spark, data_dir):
    return fleet.approx_active_bikes_by_year(_legacy(spark, data_dir))


def bike_mileage(spark, data_dir):
    return fleet.bike_mileage(_legacy(spark, data_dir))


def fleet_mileage_by_year(spark, data_dir):
    return fleet.fleet_mileage_by_year(_legacy(spark, data_dir))


def cumulative_repairs(spark, data_dir):
    return fleet.cumulative_repairs(_legacy(spark, data_dir))


def repairs_by_year(spark, data_dir):
    return fleet.repairs_by_year(_legacy(spark, data_dir))


def repair_cost_by_year(spark, data_dir):
    return fleet.repair_cost_by_year(_legacy(spark, data_dir))


def mean_repair_cost(spark, data_dir):
    return fleet.mean_repair_cost(_legacy(spark, data_dir))


def lifetime_repairs_by_year(spark, data_dir):
    return fleet.lifetime_repairs_by_year(_legacy(spark, data_dir))


def new_bikes_by_month(spark, data_dir):
    return fleet.new_bikes_by_month(_legacy(spark, data_dir))


def new_bikes_by_year(spark, data_dir):
    return fleet.new_bikes_by_year(_legacy(spark, data_dir))


def mean_purchase_cost(spark, data_dir):
    return fleet.mean_purchase_cost(_legacy(spark, data_dir))


def bike_type_by_year(spark, data_dir):
    return fleet.bike_type_by_year(_modern(spark, data_dir))


def bike_great_circle_mileage(spark, data_dir):
    return fleet.bike_great_circle_mileage(_legacy(spark, data_dir))


# Stations, routes and distances -----------------------------------------------


def stations_by_year(spark, data_dir):
    return stations.stations_by_year(trips(spark, data_dir))


def route_edges(spark, data_dir):
    return stations.route_edges(_year(spark, data_dir))


def route_degrees(spark, data_dir):
    return stations.route_degrees(_year(spark, data_dir))


def route_components(spark, data_dir):
    return stations.route_components(_year(spark, data_dir))


def station_modal_bike_type(spark, data_dir):
    return stations.station_modal_bike_type(_year(spark, data_dir))


def station_popularity_extremes(spark, data_dir):
    return stations.station_popularity_extremes(_year(spark, data_dir))


def station_centroid_distance(spark, data_dir):
    return stations.station_centroid_distance(_year(spark, data_dir))


def weak_stations(spark, data_dir):
    return stations.weak_stations(_year(spark, data_dir))


def strong_stations(spark, data_dir):
    return stations.strong_stations(_year(spark, data_dir))


def station_net_flow(spark, data_dir):
    return stations.station_net_flow(_year(spark, data_dir))


def net_flow_histogram(spark, data_dir):
    return stations.net_flow_histogram(_year(spark, data_dir))


def trip_distances(spark, data_dir):
    return stations.trip_distances(trips(spark, data_dir))


# Money -----------------------------------------------------------------------


def trip_fares(spark, data_dir):
    return money.trip_fares(_modern(spark, data_dir))


def casual_revenue_by_bike_type(spark, data_dir):
    return money.casual_revenue_by_bike_type(_modern(spark, data_dir))


def annual_casual_revenue(spark, data_dir):
    return money.annual_casual_revenue(_modern(spark, data_dir))


def top_station_revenue(spark, data_dir):
    return money.top_station_revenue(_year(spark, data_dir, 2023))


def casual_station_revenue(spark, data_dir):
    return money.casual_station_revenue(_year(spark, data_dir, 2023))


def economics_summary(spark, data_dir):
    return money.economics_summary(trips(spark, data_dir))


# Forecasts -------------------------------------------------------------------


def forecast_rider_class(spark, data_dir):
    return forecast.forecast_rider_class(trips(spark, data_dir, (2013, 2022)))


def forecast_mean_age(spark, data_dir):
    return forecast.forecast_mean_age(trips(spark, data_dir))


def forecast_active_bikes(spark, data_dir):
    return forecast.forecast_active_bikes(_legacy(spark, data_dir))


def forecast_repairs(spark, data_dir):
    return forecast.forecast_repairs(_legacy(spark, data_dir))


def forecast_mileage(spark, data_dir):
    return forecast.forecast_mileage(_legacy(spark, data_dir))


def forecast_seasonal_trend(spark, data_dir):
    return forecast.forecast_seasonal_trend(trips(spark, data_dir))


def forecast_series(spark, data_dir):
    return forecast.forecast_series(metric_series(spark, data_dir))


def forecast_additive(spark, data_dir):
    return forecast.forecast_additive(metric_series(spark, data_dir))


# Use of bikes and links --------------------------------------------------------


def _positionless(spark, data_dir):
    """Trips of both eras without station coordinates, which these jobs do not need."""
    return ingest.canonical_trips(legacy_lines(spark, data_dir), modern_lines(spark, data_dir), None)


def latest_trips(spark, data_dir):
    return usage.latest_trips(_positionless(spark, data_dir))


def route_traffic(spark, data_dir):
    return usage.route_traffic(_positionless(spark, data_dir))


def bike_relocations(spark, data_dir):
    return usage.bike_relocations(_positionless(spark, data_dir))


def peak_bikes_in_use(spark, data_dir):
    return usage.peak_bikes_in_use(_positionless(spark, data_dir))


def station_daily_net_flow(spark, data_dir):
    return stations.station_daily_net_flow(_positionless(spark, data_dir))


def station_districts(spark, data_dir):
    return stations.station_districts(_positionless(spark, data_dir))


def monthly_trips_by_rider_class(spark, data_dir):
    return riders.monthly_trips_by_rider_class(trips(spark, data_dir))


def monthly_bike_stocktake(spark, data_dir):
    return usage.monthly_bike_stocktake(_positionless(spark, data_dir))


def station_idle_days(spark, data_dir):
    return usage.station_idle_days(_positionless(spark, data_dir))


def nearest_station(spark, data_dir):
    return usage.nearest_station(_positionless(spark, data_dir))


def rebalancing_plan(spark, data_dir):
    return rebalancing.rebalancing_plan(trips(spark, data_dir))


def ride_time_percentiles(spark, data_dir):
    """Store the monthly sketches, and take months, quarters and years from them."""
    return ride_times.ride_time_percentiles(written(ride_times.ride_time_sketches(_positionless(spark, data_dir)), "ride-times"))


def refresh_station_months(spark, data_dir):
    """Take the trips of each log generation into a fresh store, one after the other, and return the counts."""
    store = new_work_path(spark, "station-months")
    station_months.add_trips(ingest_legacy_trips(spark, data_dir), store)
    return station_months.add_trips(ingest_modern_trips(spark, data_dir), store)

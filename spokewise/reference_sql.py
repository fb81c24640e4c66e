"""The jobs' results stated in SQL (DuckDB), by job name.

The statements read the raw line tables, registered as views under their names.
"""

from spokewise.plans import fleet, ingest, money, quality, riders, stations

REFERENCE_SQL = {
    "ingest_legacy_trips": ingest.LEGACY_TRIPS_SQL,
    "ingest_modern_trips": ingest.MODERN_TRIPS_SQL,
    "station_dimension": ingest.STATION_DIMENSION_SQL,
    "enrich_coordinates": ingest.ENRICHED_LEGACY_SQL,
    "unified_trips": ingest.UNIFIED_TRIPS_SQL,
    "stream_trip_files": ingest.UNIFIED_TRIPS_SQL,
    "economics_from_raw": money.ECONOMICS_SUMMARY_SQL,
    "rider_labels_by_year": quality.RIDER_LABELS_BY_YEAR_SQL,
    "late_trips_by_year": quality.LATE_TRIPS_BY_YEAR_SQL,
    "duplicate_trip_ids": quality.DUPLICATE_TRIP_IDS_SQL,
    "unmatched_station_names": quality.UNMATCHED_STATION_NAMES_SQL,
    "ambiguous_station_names": quality.AMBIGUOUS_STATION_NAMES_SQL,
    "ingest_rejects_by_file": quality.INGEST_REJECTS_BY_FILE_SQL,
    "rider_class_by_year": riders.RIDER_CLASS_BY_YEAR_SQL,
    "age_histogram": riders.AGE_HISTOGRAM_SQL,
    "age_segment_by_rider_class": riders.AGE_SEGMENT_BY_RIDER_CLASS_SQL,
    "bike_type_by_rider_class": riders.BIKE_TYPE_BY_RIDER_CLASS_SQL,
    "bike_type_share": riders.BIKE_TYPE_SHARE_SQL,
    "round_trips_by_year": riders.ROUND_TRIPS_BY_YEAR_SQL,
    "round_trip_averages": riders.ROUND_TRIP_AVERAGES_SQL,
    "round_trip_locations": riders.ROUND_TRIP_LOCATIONS_SQL,
    "age_bin_by_rider_class": riders.AGE_BIN_BY_RIDER_CLASS_SQL,
    "duration_by_age_bin": riders.DURATION_BY_AGE_BIN_SQL,
    "start_hour_by_age_bin": riders.START_HOUR_BY_AGE_BIN_SQL,
    "gender_by_age_bin": riders.GENDER_BY_AGE_BIN_SQL,
    "top_start_stations": riders.TOP_START_STATIONS_SQL,
    "mean_age_by_station": riders.MEAN_AGE_BY_STATION_SQL,
    "top_station_mean_age": riders.TOP_STATION_MEAN_AGE_SQL,
    "gender_age_share": riders.GENDER_AGE_SHARE_SQL,
    "duration_by_year_age_bin": riders.DURATION_BY_YEAR_AGE_BIN_SQL,
    "duration_trend": riders.DURATION_TREND_SQL,
    "longest_trips": riders.LONGEST_TRIPS_SQL,
    "mean_age_by_year": riders.MEAN_AGE_BY_YEAR_SQL,
    "age_share_by_year": riders.AGE_SHARE_BY_YEAR_SQL,
    "active_bikes_by_year": fleet.ACTIVE_BIKES_BY_YEAR_SQL,
    "bike_mileage": fleet.BIKE_MILEAGE_SQL,
    "fleet_mileage_by_year": fleet.FLEET_MILEAGE_BY_YEAR_SQL,
    "cumulative_repairs": fleet.CUMULATIVE_REPAIRS_SQL,
    "repairs_by_year": fleet.REPAIRS_BY_YEAR_SQL,
    "repair_cost_by_year": fleet.REPAIR_COST_BY_YEAR_SQL,
    "mean_repair_cost": fleet.MEAN_REPAIR_COST_SQL,
    "lifetime_repairs_by_year": fleet.LIFETIME_REPAIRS_BY_YEAR_SQL,
    "new_bikes_by_month": fleet.NEW_BIKES_BY_MONTH_SQL,
    "new_bikes_by_year": fleet.NEW_BIKES_BY_YEAR_SQL,
    "mean_purchase_cost": fleet.MEAN_PURCHASE_COST_SQL,
    "bike_type_by_year": fleet.BIKE_TYPE_BY_YEAR_SQL,
    "bike_great_circle_mileage": fleet.BIKE_GREAT_CIRCLE_MILEAGE_SQL,
    "stations_by_year": stations.STATIONS_BY_YEAR_SQL,
    "route_edges": stations.ROUTE_EDGES_SQL,
    "route_degrees": stations.ROUTE_DEGREES_SQL,
    "station_modal_bike_type": stations.STATION_MODAL_BIKE_TYPE_SQL,
    "station_popularity_extremes": stations.STATION_POPULARITY_EXTREMES_SQL,
    "station_centroid_distance": stations.STATION_CENTROID_DISTANCE_SQL,
    "weak_stations": stations.WEAK_STATIONS_SQL,
    "strong_stations": stations.STRONG_STATIONS_SQL,
    "station_net_flow": stations.STATION_NET_FLOW_SQL,
    "net_flow_histogram": stations.NET_FLOW_HISTOGRAM_SQL,
    "trip_distances": stations.TRIP_DISTANCES_SQL,
    "trip_fares": money.TRIP_FARES_SQL,
    "casual_revenue_by_bike_type": money.CASUAL_REVENUE_BY_BIKE_TYPE_SQL,
    "annual_casual_revenue": money.ANNUAL_CASUAL_REVENUE_SQL,
    "top_station_revenue": money.TOP_STATION_REVENUE_SQL,
    "casual_station_revenue": money.CASUAL_STATION_REVENUE_SQL,
    "economics_summary": money.ECONOMICS_SUMMARY_SQL,
}

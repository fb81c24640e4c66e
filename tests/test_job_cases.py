"""Hand-worked cases for the non-obvious semantics of the analysis jobs."""

import math
import random
from datetime import date, datetime, timedelta

import pytest

from helpers import BASE, trip, trips_df
from spokewise import jobs
from spokewise.functions.measures import Tariff, age_bin, minutes_rounded
from spokewise.plans import fleet, money, quality, riders, stations


def test_wrapped_rounded_minutes(spark):
    rows = [trip(trip_id=str(i), age=30, ended_at=BASE + timedelta(seconds=s)) for i, s in enumerate([-60, 90000, 150, 210])]
    df = trips_df(spark, rows)
    assert [r[0] for r in df.select(minutes_rounded()).collect()] == [1439.0, 60.0, 2.0, 4.0]
    assert [r[0] for r in df.select(minutes_rounded(wrap=False)).collect()] == [-1.0, 1500.0, 2.0, 4.0]


def test_age_bins_and_segments(spark):
    df = spark.createDataFrame([(a,) for a in [-1, 0, 15, 16, 100, 101]], "age int")
    assert [r[0] for r in df.select(age_bin("age")).collect()] == [None, 1, 1, 2, 15, None]
    rows = [trip(trip_id=str(a), age=a, rider_label="Subscriber") for a in [-1, 19, 20, 40, 65, 101]]
    seg = {r.segment: r.member_trips for r in riders.age_segment_by_rider_class(trips_df(spark, rows)).collect()}
    assert seg == {"<20": 2, "20-39": 1, "40-64": 1, ">=65": 1}


def test_duration_trend_is_unweighted(spark):
    rows = [trip(trip_id=str(i), age=25) for i in range(3)]
    rows.append(trip(trip_id="9", age=50, ended_at=BASE + timedelta(minutes=30)))
    (row,) = riders.duration_trend(trips_df(spark, rows)).collect()
    assert row.mean_minutes == 20.0


def test_longest_trip_ties_go_to_larger_numeric_id(spark):
    rows = [trip(trip_id="9"), trip(trip_id="10")]
    out = riders.longest_trips(trips_df(spark, rows), year=2019, k=2).collect()
    assert [r.trip_id for r in out] == ["10", "9"]


def test_fares_and_casual_revenue(spark):
    y = datetime(2023, 2, 1, 8, 0)
    rows = [
        trip(trip_id="a", source_year=2023, start_station="S", bike_type="classic_bike", rider_label="casual",
             started_at=y, ended_at=y + timedelta(minutes=10)),
        trip(trip_id="b", source_year=2023, start_station="S", bike_type="classic_bike", rider_label="casual",
             started_at=y, ended_at=y + timedelta(minutes=20)),
        trip(trip_id="c", source_year=2023, start_station="S", bike_type="electric_bike", rider_label="member",
             started_at=y, ended_at=y + timedelta(minutes=10)),
    ]
    df = trips_df(spark, rows)
    rev = {r.bike_type: r.revenue for r in money.casual_revenue_by_bike_type(df).collect()}
    assert rev == {"classic_bike": pytest.approx(6.10)}
    per_trip = {r.bike_type: r.revenue for r in money.casual_revenue_by_bike_type(df, fee_per_trip=True).collect()}
    assert per_trip == {"classic_bike": pytest.approx(7.10)}
    (top,) = money.top_station_revenue(df).collect()
    assert top.revenue == pytest.approx(12.30)


def test_repairs_restart_yearly_unless_carried(spark):
    rows = [
        trip(trip_id="1", bike_id="b", source_year=2015, started_at=datetime(2015, 3, 1),
             ended_at=datetime(2015, 3, 1) + timedelta(seconds=1_800_000)),
        trip(trip_id="2", bike_id="b", source_year=2016, started_at=datetime(2016, 3, 1),
             ended_at=datetime(2016, 3, 1) + timedelta(seconds=1_800_000)),
    ]
    df = trips_df(spark, rows)
    assert {r.year: r.repairs for r in fleet.repairs_by_year(df).collect()} == {2015: 0, 2016: 0}
    assert {r.year: r.repairs for r in fleet.lifetime_repairs_by_year(df).collect()} == {2015: 0, 2016: 1}


def test_repair_difference_and_mean_cost(spark):
    # Bike-years riding 0, 2, 3 and 0 repair limits of 50 km (15,000 s at 12 km/h each).
    rows = []
    for year, limits in [(2013, 0), (2014, 2), (2015, 3), (2016, 0)]:
        start = datetime(year, 5, 1)
        rows.append(trip(trip_id=str(year), bike_id="b", source_year=year, started_at=start,
                         ended_at=start + timedelta(seconds=15_000 * limits + 60)))
    df = trips_df(spark, rows)
    cum = {r.year: r.cumulative_repairs for r in fleet.cumulative_repairs(df, limit_km=50).collect()}
    assert cum == {2013: 0, 2014: 2, 2015: 5, 2016: 5}
    costs = {r.year: r.cost for r in fleet.repair_cost_by_year(df, limit_km=50).collect()}
    assert costs == {2013: 0.0, 2014: 144.0, 2015: 216.0, 2016: 0.0}
    assert fleet.mean_repair_cost(df, limit_km=50).collect()[0].mean_cost == pytest.approx(180.0)


def test_null_bike_ids_count_as_one_bike(spark):
    rows = [trip(trip_id="1", bike_id="1"), trip(trip_id="2"), trip(trip_id="3")]
    (row,) = fleet.active_bikes_by_year(trips_df(spark, rows)).collect()
    assert row.bikes == 2


def test_route_graph_edges_degrees_and_components(spark):
    y = dict(source_year=2023)
    rows = [
        trip(trip_id="1", start_station="A", end_station="B", **y),
        trip(trip_id="2", start_station="B", end_station="A", **y),
        trip(trip_id="3", start_station="A", end_station="A", **y),
        trip(trip_id="4", start_station="C", end_station=None, **y),
        trip(trip_id="5", start_station="D", end_station="E", **y),
        trip(trip_id="6", start_station="F", end_station="F", **y),
    ]
    df = trips_df(spark, rows)
    assert sorted(tuple(r) for r in stations.route_edges(df).collect()) == [("A", "A"), ("A", "B"), ("D", "E"), ("F", "F")]
    deg = {r.station: (r.neighbours, r.has_loop, r.is_pendant) for r in stations.route_degrees(df).collect()}
    assert deg["A"] == (1, True, True) and deg["B"] == (1, False, True) and deg["F"] == (0, True, False)
    comp = {r.station: (r.component, r.component_size) for r in stations.route_components(df).collect()}
    assert comp == {"A": ("A", 2), "B": ("A", 2), "D": ("D", 2), "E": ("D", 2), "F": ("F", 1)}


def test_modal_bike_types_keep_ties(spark):
    rows = [trip(trip_id=str(i), source_year=2023, start_station="S", bike_type=t)
            for i, t in enumerate(["classic_bike", "classic_bike", "electric_bike", "electric_bike", None])]
    (row,) = stations.station_modal_bike_type(trips_df(spark, rows)).collect()
    assert row.trips == 5 and row.modal_bike_types == ["classic_bike", "electric_bike"]


def test_net_flow_keeps_two_sided_stations(spark):
    pairs = [("A", "B"), ("A", "B"), ("B", "A"), ("A", "C")]
    rows = [trip(trip_id=str(i), source_year=2023, start_station=a, end_station=b) for i, (a, b) in enumerate(pairs)]
    df = trips_df(spark, rows)
    flow = {r.station: r.net_outflow for r in stations.station_net_flow(df).collect()}
    assert flow == {"A": 2, "B": -1}
    full = {r.station: r.net_outflow for r in stations.station_net_flow(df, keep_one_sided=True).collect()}
    assert sum(full.values()) == 0
    hist = stations.net_flow_histogram(df, bins=3).collect()
    assert sum(r.stations for r in hist) == 2 and len(hist) == 3


def test_distances(spark):
    rows = [trip(trip_id="1", bike_id="b", start_lat=41.0, start_lng=-87.0, end_lat=42.0, end_lng=-87.0)]
    df = trips_df(spark, rows)
    (d,) = stations.trip_distances(df).collect()
    assert d.metres == pytest.approx(111000.0)
    (g,) = fleet.bike_great_circle_mileage(df).collect()
    assert g.km == pytest.approx(111.195, abs=1e-3)


def test_economics_sheet_by_hand(spark):
    def ride(i, year, seconds, **kw):
        start = datetime(year, 6, 1)
        return trip(trip_id=str(i), source_year=year, started_at=start, ended_at=start + timedelta(seconds=seconds), **kw)

    rows = [
        ride(1, 2013, 30_000, bike_id="a"),  # 100 km: two repairs at a limit of 50 km
        ride(2, 2014, 15_000, bike_id="a"),  # one repair
        ride(3, 2014, 60, bike_id="b"),
        ride(4, 2023, 600, bike_type="classic_bike", rider_label="casual", start_station="A", end_station="B"),
        ride(5, 2023, 600, bike_type="electric_bike", rider_label="member", start_station="B", end_station="C"),
    ]
    df = trips_df(spark, rows)
    (sheet,) = money.economics_summary(df, limit_km=50).collect()
    # Blended prices: 72 per repair, 1,800 per bike. Casual revenue: 1 + 10 * 0.17 over 3.25 years.
    assert sheet.repair_cost == pytest.approx(3 * 72 / 2)
    assert sheet.purchase_cost == pytest.approx(2 / 7 * 1800)
    assert sheet.station_cost == 30_000.0
    assert sheet.revenue == pytest.approx(2.7 / 3.25)
    assert sheet.total_cost == pytest.approx(108 + 2 / 7 * 1800 + 30_000)
    dear = money.economics_summary(df, tariff=Tariff(unlock_fee=2.0, classic=0.5)).first()
    assert dear.revenue == pytest.approx(7 / 3.25)


def test_preview_keeps_n_rows_of_each_year(spark):
    rows = [trip(trip_id=str(i), source_year=2013 + i % 2) for i in range(20)]
    out = quality.preview_by_year(trips_df(spark, rows), n=3).collect()
    assert sorted(r.source_year for r in out) == [2013] * 3 + [2014] * 3


def test_gender_age_share_by_hand(spark):
    people = [("Male", 30)] * 3 + [("Female", 40)] + [("Male", None), (None, 30)]
    rows = [trip(trip_id=str(i), gender=g, age=a) for i, (g, a) in enumerate(people)]
    assert {(r.gender, r.age): r.pct for r in riders.gender_age_share(trips_df(spark, rows)).collect()} == {("Male", 30): 75.0, ("Female", 40): 25.0}


def test_round_trips_by_hand(spark):
    at = dict(start_lat=41.0, start_lng=-87.0)
    rows = [
        trip(trip_id="1", start_station="A", end_station="A", **at), trip(trip_id="2", start_station="A", end_station="B", **at),
        trip(trip_id="3", start_station="A", end_station="A"), trip(trip_id="4", start_station="B", end_station="B", start_lat=42.0, start_lng=-87.0),
    ]
    df = trips_df(spark, rows)
    assert [tuple(r) for r in riders.round_trips_by_year(df).collect()] == [(2019, 2, 3, pytest.approx(2 / 3))]
    assert len(riders.round_trip_locations(df).collect()) == 2
    assert [tuple(r) for r in riders.round_trip_locations(df, limit=1, offset=1).collect()] == [(-87.0, 42.0)]


def test_age_bins_by_rider_class_by_hand(spark):
    riders_seen = [("Customer", 15), ("Customer", 16), ("Customer", 89), ("Subscriber", 95), ("Dependent", 20)]
    rows = [trip(trip_id=str(i), rider_label=c, age=a) for i, (c, a) in enumerate(riders_seen)]
    out = {(r.rider_class, r.age_bin): (r.upper, r.trips) for r in riders.age_bin_by_rider_class(trips_df(spark, rows)).collect()}
    assert len(out) == 30 and sum(n for _, n in out.values()) == 4
    assert out["casual", 1] == (15, 1) and out["casual", 2] == (18, 1) and out["casual", 14] == (90, 1)
    assert out["casual", 15] == (100, 0) and out["member", 15] == (95, 1)


def test_new_bikes_by_year_by_hand(spark):
    rows = [
        trip(trip_id=str(i), bike_id=b, source_year=y, started_at=datetime(y, 5, 1), ended_at=datetime(y, 5, 2))
        for i, (b, y) in enumerate([("a", 2013), ("a", 2015), ("b", 2015)])
    ]
    found = {r.year: r.new_bikes for r in fleet.new_bikes_by_year(trips_df(spark, rows)).collect()}
    assert found == dict.fromkeys(range(2013, 2020), 0) | {2013: 1, 2015: 1}


def test_station_centre_by_hand(spark):
    y = dict(source_year=2023, start_lng=-87.0)
    rows = [trip(trip_id="1", start_station="A", start_lat=41.0, **y), trip(trip_id="2", start_station="A", start_lat=40.0, **y), trip(trip_id="3", start_station="B", start_lat=43.0, **y)]
    out = {r.station: (r.trips, r.lat, r.centre_lat, r.distance_deg) for r in stations.station_centroid_distance(trips_df(spark, rows)).collect()}
    assert out == {"A": (2, 41.0, 42.0, 1.0), "B": (1, 43.0, 42.0, 1.0)}


def test_monthly_and_daily_series(spark):
    def ride(i, at, end, label):
        return trip(trip_id=i, started_at=at, ended_at=end, rider_label=label, start_station="A", end_station="B")

    rows = [
        ride("1", datetime(2018, 12, 31, 23, 50), datetime(2019, 1, 1, 0, 10), "Customer"),
        ride("2", datetime(2019, 3, 1), datetime(2019, 3, 1, 1), "member"),
        ride("3", datetime(2019, 7, 1), datetime(2019, 7, 1, 1), "Dependent"),
    ]
    df = trips_df(spark, rows)
    months = {(r.month, r.rider_class): r.trips for r in riders.monthly_trips_by_rider_class(df).collect()}
    assert len(months) == 8 and {k: n for k, n in months.items() if n} == {(date(2018, 12, 1), "casual"): 1, (date(2019, 3, 1), "member"): 1}
    flow = {(r.station, r.day): r.net_outflow for r in stations.station_daily_net_flow(df.where("trip_id = '1'")).collect()}
    assert flow == {("A", date(2018, 12, 31)): 1, ("B", date(2019, 1, 1)): -1}

"""Percentiles from merged sketches, against sorted ride times."""

from datetime import date, datetime, timedelta

from helpers import trip, trips_df
from spokewise.plans.ride_times import ride_time_percentiles, ride_time_sketches


def ride(i, month, minutes, station="A", **kw):
    at = datetime(2019, month, 3, 8)
    return trip(**{"trip_id": str(i), "started_at": at, "ended_at": at + timedelta(minutes=minutes), "start_station": station} | kw)


def test_small_groups_are_exact_and_merge(spark):
    rows = [ride(i, 1 + i % 2, i) for i in range(1, 101)]
    # A re-issued trip, and trips that don't count.
    rows += [ride(101, 4, 5), ride(101, 4, 7), ride(102, 4, 9, None), ride(103, 4, 9, ended_at=None), ride(104, 4, -1, "B")]
    found = {(r.span, r.since, r.station): (r.trips, r.minutes) for r in ride_time_percentiles(ride_time_sketches(trips_df(spark, rows))).collect()}
    assert found["month", date(2019, 1, 1), "A"] == (50, [50.0, 90.0, 100.0])
    assert found["quarter", date(2019, 1, 1), "A"] == (100, [50.0, 90.0, 99.0])
    assert found["month", date(2019, 4, 1), "A"] == (1, [7.0] * 3)
    assert found["year", date(2019, 1, 1), "A"][0] == 101 and found["year", date(2019, 1, 1), "B"] == (1, [-1.0] * 3)
    assert len(found) == 9


def test_large_groups_are_close(spark):
    rows = spark.range(60_000).selectExpr("date'2020-01-01' + interval 1 month * (id % 12) as month", "'A' as station", "id * 60 as seconds")
    sketches = rows.selectExpr("to_date(month) as month", "station", "seconds").groupBy("month", "station").agg({"seconds": "kll_sketch_agg_bigint"})
    year = ride_time_percentiles(sketches.toDF("month", "station", "sketch"), ["year"]).first()
    assert year.trips == 60_000 and all(abs(m / 60_000 - rank) < 0.02 for m, rank in zip(year.minutes, (0.5, 0.9, 0.99)))


def test_no_trips(spark):
    assert ride_time_percentiles(ride_time_sketches(trips_df(spark, []))).count() == 0

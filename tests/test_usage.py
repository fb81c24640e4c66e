"""Hand-worked cases for where bikes stand, idle and nearest stations, and counts that are kept current."""

import random
from datetime import date, datetime

from helpers import trip, trips_df
from spokewise.plans import station_months


def ride(i, start, end, a="A", b="B", **kw):
    return trip(trip_id=str(i), started_at=datetime(*start), ended_at=datetime(*end), start_station=a, end_station=b, **kw)


def test_counts_stay_right_for_any_batches(spark, tmp_path):
    def version(i, month, end, station):
        return ride(i, (2019, month, 1, 8), (2019, month, 1, 9, end), station)

    rows = [version(i, 5, 0, "A") for i in range(5)] + [version(7, 5, 0, "A"), version(7, 6, 1, "A"), version(8, 5, 2, None), version(8, 5, 1, "B"), version(9, 5, 1, "B")]
    rows += [trip(start_station="A"), trip(start_station="A"), trip(start_station="B")]
    expected = {(date(2019, 5, 1), "A", 5), (date(2019, 6, 1), "A", 2), (date(2019, 5, 1), "B", 1), (date(2019, 6, 1), "B", 1)}
    for seed in range(2):
        random.Random(seed).shuffle(rows)
        store = str(tmp_path / str(seed))
        for batch in (rows[:6], rows[6:], rows[3:9]):
            counts = station_months.add_trips(trips_df(spark, batch), store)
        assert {tuple(r) for r in counts.collect()} == expected
        assert {tuple(r) for r in station_months.read_station_months(spark, store).collect()} == expected


def test_a_batch_that_stopped_midway_is_given_again(spark, tmp_path):
    store, day = str(tmp_path / "store"), (2019, 5, 1, 8)
    first, second = ([ride(i, day, day, "A")] for i in (1, 2))
    station_months.add_trips(trips_df(spark, first), store)
    # What a stopped batch leaves behind: trips, but no line in the log.
    station_months._keyed(trips_df(spark, second)).write.parquet(f"{store}/batch-000001-stopped/trips")
    counts = station_months.add_trips(trips_df(spark, second), store)
    assert [r.trips for r in counts.collect()] == [2]

"""The daily plan for moving bikes, against hand-worked days and a search through all plans."""

from datetime import date, datetime
from functools import cache
from time import process_time

import numpy as np
from helpers import trip, trips_df
from spokewise.plans.rebalancing import cheapest_moves, rebalancing_plan


def least_cost(cost, spare, need):
    """The least cost of all ways to send one bike after the other."""

    @cache
    def best(spare, need):
        if not any(spare):
            return 0
        i = next(k for k, n in enumerate(spare) if n)
        less = lambda x, k: (*x[:k], x[k] - 1, *x[k + 1 :])
        return min(cost[i][j] + best(less(spare, i), less(need, j)) for j, n in enumerate(need) if n)

    return best(tuple(spare), tuple(need))


def test_moves_cost_the_least_possible():
    rng = np.random.default_rng(5)
    for _ in range(150):
        rows, cols = rng.integers(1, 5, 2)
        total = int(rng.integers(max(rows, cols), 10))
        spare, need = (1 + np.bincount(rng.integers(0, k, total - k), minlength=k) for k in (rows, cols))
        # Few values, so that many plans tie.
        cost = rng.integers(0, 7, (rows, cols)).astype(float)
        moves = cheapest_moves(cost, spare, need)
        assert (moves >= 0).all() and (moves.sum(axis=1) == spare).all() and (moves.sum(axis=0) == need).all()
        assert (moves * cost).sum() == least_cost(cost.tolist(), spare.tolist(), need.tolist())


def ride(i, day, a, b, minutes=10):
    where = {"A": (41.0, -87.0), "B": (41.0, -87.1), "C": (41.1, -87.0)}
    lat, lng = where.get(a, (None, None))
    return trip(trip_id=i, started_at=datetime(2019, 6, day, 23, 55), ended_at=datetime(2019, 6, day + 1, 0, minutes), start_station=a, end_station=b, start_lat=lat, start_lng=lng)


def test_bikes_go_back_where_they_are_missing(spark):
    rows = [ride(str(i), 1, "A", "B") for i in range(3)] + [ride("0", 1, "A", "B", 12)]
    # A day in balance, a round trip, and stations without a position or name.
    rows += [ride("5", 2, "A", "B"), ride("6", 2, "B", "A"), ride("7", 3, "C", "C"), ride("8", 3, "A", "D"), ride("9", 3, "D", "A"), ride("10", 3, None, "A"), ride("11", 3, "A", None)]
    rows += [ride("12", 4, "A", "B"), ride("13", 4, "B", "C")]
    found = sorted(rebalancing_plan(trips_df(spark, rows)).collect())
    assert [r[:4] for r in found] == [(date(2019, 6, 1), "B", "A", 3), (date(2019, 6, 4), "C", "A", 1)]
    assert abs(found[1].metres - 11100) < 1e-6
    assert rebalancing_plan(trips_df(spark, [])).count() == 0


def test_more_bikes_take_no_longer():
    rng = np.random.default_rng(3)
    places = rng.normal(0, 1, (2, 300, 2))
    cost = np.hypot(*(places[0][:, None] - places[1]).transpose(2, 0, 1))
    spare, need = (1 + rng.multinomial(20_000_000, rng.dirichlet(np.ones(300))) for _ in "ab")
    started = process_time()
    moves = cheapest_moves(cost, spare, need)
    assert process_time() - started < 6
    assert (moves >= 0).all() and (moves.sum(axis=1) == spare).all() and (moves.sum(axis=0) == need).all()

"""Communities against the definition of modularity, single moves and a greedy merge, and hand-worked districts."""

from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
from helpers import trip, trips_df
from spokewise.operators import communities as operator
from spokewise.operators.communities import communities
from spokewise.plans.stations import station_districts


def modularity(weights, group):
    n, inside, ends = sum(weights.values()), defaultdict(int), defaultdict(int)
    for (a, b), w in weights.items():
        inside[group[a]] += w * (group[a] == group[b])
        ends[group[a]] += w
        ends[group[b]] += w
    return sum(inside[g] / n - (ends[g] / (2 * n)) ** 2 for g in ends)


def greedy(weights, nodes):
    """Merge the two groups that raise modularity most, until none do."""
    group = {x: x for x in nodes}
    while True:
        merges = [{x: a if g == b else g for x, g in group.items()} for a, b in combinations(sorted(set(group.values())), 2)]
        best = max(merges, key=lambda g: modularity(weights, g), default=group)
        if modularity(weights, best) <= modularity(weights, group):
            return modularity(weights, group)
        group = best


def check(weights, group):
    """No single move helps, groups hang together, and greedy merging is not much better."""
    nodes, found = sorted(group), modularity(weights, group)
    for x in nodes:
        assert all(modularity(weights, group | {x: g}) <= found + 1e-9 for g in {*group.values(), "a new one"})
    for name in set(group.values()):
        members = {x for x in nodes if group[x] == name}
        assert name == min(members)
        reached, size = {name}, 0
        while size < len(reached):
            size = len(reached)
            reached |= {y for pair in weights for y in pair if members.issuperset(pair) and reached & set(pair)}
        assert reached == members
    assert found >= 0.95 * greedy(weights, nodes)


@pytest.mark.parametrize("seed", [1, 2])
def test_no_move_helps(spark, seed):
    rng = np.random.default_rng(seed)
    weights = defaultdict(int)
    for _ in range(120):
        a = int(rng.integers(24))
        b = int(rng.integers(24)) if rng.random() < 0.3 else a // 6 * 6 + int(rng.integers(6))
        if a != b:
            weights[f"s{min(a, b):02}", f"s{max(a, b):02}"] += int(rng.integers(1, 4))
    # Both directions count alike.
    edges = [(a, b, w) if i % 2 else (b, a, w) for i, ((a, b), w) in enumerate(weights.items())]
    found = communities(spark.createDataFrame(edges, "a string, b string, w int"), "a", "b", "w")
    check(weights, {r.node: r.community for r in found.collect()})


def test_hub_and_chain(spark):
    weights = {("hub", f"leaf{i}"): 1 for i in range(12)} | {(f"c{i}", f"c{i + 1}"): 1 for i in range(9)}
    found = communities(spark.createDataFrame([(*k, w) for k, w in weights.items()], "a string, b string, w int"), "a", "b", "w")
    check(weights, {r.node: r.community for r in found.collect()})


@pytest.mark.parametrize("parts", [1, 4])
def test_dense_network_settles_in_few_rounds(spark, monkeypatch, parts):
    rng = np.random.default_rng(5)
    weights = {(f"s{a:02}", f"s{b:02}"): int(rng.integers(1, 30)) for a, b in combinations(range(24), 2)}
    rounds = []
    written = operator.written
    monkeypatch.setattr(operator, "written", lambda df, name: rounds.append(name) or written(df, name))
    if parts > 1:
        monkeypatch.setattr(operator, "NODES_A_PART", 24 // parts)
        monkeypatch.setattr(operator, "PART", 4)
    found = communities(spark.createDataFrame([(*k, w) for k, w in weights.items()], "a string, b string, w int"), "a", "b", "w")
    check(weights, {r.node: r.community for r in found.collect()})
    assert rounds.count("community-moves") <= 10 * parts


def test_districts_of_stations(spark):
    pairs = [("A", "B")] * 3 + [("D", "C")] * 3 + [("B", "C"), ("E", "E"), ("A", None), (None, "F")]
    rows = [trip(trip_id=str(i), source_year=2023, start_station=a, end_station=b) for i, (a, b) in enumerate(pairs)]
    # A trip of another year, and one listed twice.
    rows += [trip(trip_id="x", start_station="A", end_station="G"), rows[6]]
    found = {tuple(r) for r in station_districts(trips_df(spark, rows)).collect()}
    assert found == {("A", "A"), ("B", "A"), ("C", "C"), ("D", "C"), ("E", "E")}
    assert station_districts(trips_df(spark, rows[7:8])).collect() == [("E", "E")]
    assert station_districts(trips_df(spark, [])).count() == 0

from collections import defaultdict

import pytest

from spokewise.llm import mixing
from spokewise.llm.words import count_words
from pyspark.sql import functions as F


def targets(sizes, weights, budget, cap):
    """Water-filling as a loop: clamp what is over its cap, share out the rest again."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    total, fixed, free = budget * sum(sizes.values()), {}, {s for s in sizes if sizes[s]}
    while free:
        unit = (total - sum(fixed.values())) / sum(weight[s] for s in free)
        over = {s for s in free if unit * weight[s] > cap * sizes[s]}
        if not over:
            return fixed | {s: unit * weight[s] for s in free}
        fixed |= {s: cap * sizes[s] for s in over}
        free -= over
    return fixed


def run(df, **kw):
    return mixing.mix_sources(df, count_words(F.col("text")), **kw).collect()


def test_targets_and_amounts(documents):
    rows = [(i, "w " * (1 + i % 37), s) for i, s in enumerate(["big"] * 300 + ["mid"] * 60 + ["tiny"] * 5 + [None] * 20 + ["other"] * 40)]
    rows += [(1000, None, "big"), (1001, "", "empty")]
    found = run(documents(rows))
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in found:
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        assert r.taken <= 2 * r.size
    want = targets(sizes, (3, 1, 2), 1.5, 2)
    for r in found:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(want.get(r.source, 0))
    assert all(abs(taken[s] - want.get(s, 0)) <= 1 for s in sizes)
    assert sorted(found) == sorted(run(documents(rows[::-1])))


def test_caps_below_budget_and_empty_table(documents):
    assert [(r.target, r.taken) for r in run(documents([(1, "a b c")]), budget=5.0)] == [(6.0, 6)]
    assert run(documents([(1, "a")]).where("false")) == []

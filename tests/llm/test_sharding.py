from collections import Counter, defaultdict

from pyspark.sql import functions as F

from spokewise.llm import sharding


def shards_of(df, shards=4):
    return sharding.assign_shards(df.select("doc_id", "text"), F.col("text"), shards=shards).collect()


def check(rows, shards):
    slots = defaultdict(list)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
    assert all(sorted(v) == list(range(len(v))) for v in slots.values())
    counts = [len(slots.get(s, [])) for s in range(shards)]
    assert max(counts) - min(counts) <= 1


def test_even_shards_keep_most_groups_whole(documents):
    rows = [(i, f"text {i // 3}") for i in range(600)]
    found = shards_of(documents(rows))
    check(found, 4)
    homes = defaultdict(set)
    for r in found:
        homes[r["text"]].add(r["shard"])
    assert sum(len(v) > 1 for v in homes.values()) <= 0.2 * len(homes)


def test_each_cut_parts_one_group_at_most(documents):
    # A third of all rows are one group, the others are pairs.
    found = shards_of(documents([(i, "same" if i % 3 == 0 else f"pair {i // 6} {i % 3}") for i in range(12000)]))
    check(found, 4)
    homes = defaultdict(set)
    for r in found:
        homes[r["text"]].add(r["shard"])
    assert sum(len(v) > 1 for t, v in homes.items() if t != "same") <= 3


def test_a_group_larger_than_a_shard_and_repeated_rows(documents):
    rows = [(i, "same") for i in range(50)] + [(100, "x")] * 6 + [(200 + i, None) for i in range(5)]
    found = shards_of(documents(rows))
    check(found, 4)
    assert Counter(r["doc_id"] for r in found) == Counter(r[0] for r in rows)


def test_fewer_rows_than_shards_and_none(documents):
    check(shards_of(documents([(1, "a"), (2, "a")])), 4)
    assert shards_of(documents([(1, "a")]).where("false")) == []

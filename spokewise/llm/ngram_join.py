"""Find groups of near-duplicate texts: an exact Jaccard similarity join on word n-grams.

Two texts link when their sets of hashed n-grams reach the similarity ``threshold``. Such sets
share nearly all members, so after sorting every set by one global order, rare n-grams first, a link
shows already in short prefixes. Signatures taken from these prefixes find the candidates:

* an n-gram that is rare in the corpus is a signature by itself;
* frequent n-grams (from passages that many texts share) are dealt into groups, and every pair
  of them within a group is one signature. A pair says far more than a single frequent n-gram. Prefixes
  are extended by one member per group, so that a linked pair of texts is sure to share a signature.

With at most ``d`` members of a set missing from the other, a prefix works if removing any ``d`` of its members
leaves a signature: its rare members plus, per group, its frequent members less one must exceed ``d``.

Candidates are verified in two steps. A parity sketch, one bit per few n-grams, bounds the difference
of two sets from below and rejects nearly all unlike pairs; the rest are compared in full.

Only groups are asked for, so members of a large group are not paired with each other: per signature, all
texts are first compared with the most typical one. After that, only pairs whose texts are still in
different groups are left to compare. Where a signature stands in a prefix bounds the overlap of two sets, which
settles most of these pairs without a comparison. Texts with equal sets are one from the start.

Sets and n-grams are known by 64-bit hashes.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.llm.words import hashed_words, map_texts, mixed, text_blocks
from spokewise.operators.components import connected_components
from spokewise.session import written

SLOTS = 1 << 20
FREQUENT_LEVEL = 6
MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5, 0x85EBCA77C2B2AE63], dtype=np.uint64)


def shingle_sets(texts: list[bytes], n: int) -> tuple[np.ndarray, np.ndarray]:
    """Sets of hashed word n-grams, one after the other and each in rising order, and where each begins.

    A text with fewer than ``n`` words is one n-gram, one without words has none.
    """
    h, of, _ = hashed_words(texts)
    bounds = np.searchsorted(of, np.arange(len(texts) + 1))
    factors = np.array([MULTIPLIERS[i % 5] + np.uint64(2 * (i // 5)) for i in range(n)], dtype=np.uint64)
    grams = np.zeros(len(h), dtype=np.uint64)
    # A gram that starts near the end of a short text holds only the words left.
    for i in range(n):
        same = of[i:] == of[: len(h) - i]
        grams[: len(h) - i] += np.where(same, h[i:] * factors[i], 0)
    grams = mixed(grams)
    sizes = np.diff(bounds)
    kept = np.arange(len(h)) - np.repeat(bounds[:-1], sizes) < np.repeat(np.maximum(sizes - n + 1, 1), sizes)
    grams, of = grams[kept], of[kept]
    bounds = np.searchsorted(of, np.arange(len(texts) + 1))
    for a, b in zip(bounds, bounds[1:]):
        grams[a:b].sort()
    new = np.ones(len(grams), dtype=bool)
    new[1:] = (grams[1:] != grams[:-1]) | (of[1:] != of[:-1])
    return grams[new], np.searchsorted(of[new], np.arange(len(texts) + 1))


def set_ids(members: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One hash per set."""
    sums = np.append(np.uint64(0), np.cumsum(mixed(members)))
    return mixed(sums[bounds[1:]] - sums[bounds[:-1]] + np.diff(bounds).astype(np.uint64)).view(np.int64)


def least_overlap(n: int, percent: int) -> int:
    """Members that a set of ``n`` shares with any set at the threshold, at least."""
    return -(-n * percent // 100)


def parity_sketches(members: np.ndarray, bounds: np.ndarray) -> list[bytes]:
    """Per set, bits that flip with every member that falls on them; about one bit for one to two members, 256 at least."""
    sizes = np.diff(bounds)
    bits = np.maximum(256, 1 << np.floor(np.log2(np.maximum(sizes, 1))).astype(np.int64))
    ends = np.cumsum(bits)
    at = np.repeat(ends - bits, sizes) + (members % np.repeat(bits, sizes).astype(np.uint64)).astype(np.int64)
    packed = np.packbits((np.bincount(at, minlength=int(ends[-1])) & 1).astype(np.uint8), bitorder="little").tobytes()
    return [packed[(e - b) // 8 : e // 8] for b, e in zip(bits.tolist(), ends.tolist())]


def sketch_allows(a: bytes, b: bytes, n_a: int, n_b: int, percent: int) -> bool:
    """Whether two sets may reach the threshold: their sketches differ in no more bits than the sets may in members."""
    x, y = np.frombuffer(a, dtype=np.uint8), np.frombuffer(b, dtype=np.uint8)
    size = min(len(x), len(y))
    x, y = (np.bitwise_xor.reduce(v.reshape(-1, size), axis=0) for v in (x, y))
    most = (n_a + n_b) * (100 - percent) / (100 + percent)
    return int(np.bitwise_count(x ^ y).sum()) <= most


def signatures(members: np.ndarray, level: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Signatures of one set in rising order, and the largest overlap that each one leaves room for.

    ``level`` tells how frequent each member is in the corpus.
    """
    n = len(members)
    missing = n - least_overlap(n, percent)
    order = np.argsort(level, kind="stable")
    if level[order[missing]] < FREQUENT_LEVEL:
        return members[order[: missing + 1]].view(np.int64), n - np.arange(missing + 1)
    ranked, frequent = members[order], level[order] >= FREQUENT_LEVEL
    found, reach, rare = [], [], 0
    # Sets that link may fall on both sides of a power of two; a set close to it stands in both size classes.
    for size in {n.bit_length(), (n * 100 // percent + 1).bit_length()}:
        salt, groups = np.uint64(size), max(1, (1 << size) * (100 - percent) // 1000)
        group = np.where(frequent, (mixed(ranked) % np.uint64(groups)).astype(np.int64), -1)
        opens = np.zeros(n, dtype=bool)
        seen, first = np.unique(group, return_index=True)
        opens[first[seen >= 0]] = True
        opened = np.cumsum(opens) - opens
        end = int(np.searchsorted(np.cumsum(~opens), missing + 1)) + 1
        rare = max(rare, int(np.count_nonzero(group[:end] < 0)))
        for g in seen[seen >= 0]:
            own = np.flatnonzero(group[:end] == g)
            i, j = np.triu_indices(len(own), 1)
            found.append(mixed(mixed(ranked[own[i]]) + ranked[own[j]] + salt))
            # In the first signature that two sets share, each group opened further up has one common member at most,
            # and the group's own members before and between the two are not common.
            reach.append(n - own[i] + opened[own[i]] - (i > 0) - (j - i - 1))
    found.append(ranked[:rare])
    reach.append(n - np.arange(rare))
    return np.concatenate(found).view(np.int64), np.concatenate(reach)


def _describe(docs: DataFrame, n: int, most: int = 1_000_000) -> DataFrame:
    """``(doc_id, n_shingles, set_id, sketch)`` per text, and rows ``(slot, times)`` for n-grams that repeat in a task.

    ``times`` leaves out n-grams found once among ``most`` of them; a signature that is wrongly held for rare costs time, not results.
    """
    columns = ["doc_id", "n_shingles", "set_id", "sketch", "slot", "times"]

    def repeated(held: list[np.ndarray]) -> pd.DataFrame:
        members, times = np.unique(np.concatenate(held), return_counts=True)
        often = times > 1
        slots = pd.DataFrame({"slot": (members[often] >> np.uint64(44)).astype(np.int64), "times": times[often]})
        return slots.groupby("slot", as_index=False).max().assign(doc_id=0, n_shingles=0, set_id=0, sketch=None)[columns]

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size, counted = [], 0, set()
        for pdf in batches:
            ids = pdf["doc_id"].to_numpy()
            for first, texts in text_blocks(pdf["text"]):
                members, bounds = shingle_sets(texts, n)
                whole = set_ids(members, bounds)
                yield pd.DataFrame({
                    "doc_id": ids[first : first + len(texts)], "n_shingles": np.diff(bounds), "set_id": whole,
                    "sketch": parity_sketches(members, bounds), "slot": -1, "times": 0,
                })
                # Equal sets count once, so that only shared passages make an n-gram frequent.
                sets = pd.Series(whole)
                new = ~(sets.duplicated() | sets.isin(counted)).to_numpy()
                counted.update(whole.tolist())
                held.append(members[np.repeat(new, np.diff(bounds))])
                size += len(held[-1])
                if size >= most:
                    yield repeated(held)
                    held, size, counted = [], 0, set()
        if held:
            yield repeated(held)

    return map_texts(docs, describe, "doc_id long, n_shingles long, set_id long, sketch binary, slot long, times long")


def _postings(docs: DataFrame, n: int, percent: int, levels: np.ndarray) -> DataFrame:
    """``(signature, set_id, n, reach, typical)``, once per task for equal sets; ``typical`` is high for texts made of frequent n-grams."""
    shared = docs.sparkSession.sparkContext.broadcast(levels)

    def post(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: set[int] = set()
        for pdf in batches:
            for _, texts in text_blocks(pdf["text"]):
                members, bounds = shingle_sets(texts, n)
                level = shared.value[(members >> np.uint64(44)).astype(np.int64)]
                sums = np.append(0, np.cumsum(level, dtype=np.int64))
                ids, out, rows = set_ids(members, bounds), [], []
                for i, (set_id, a, b) in enumerate(zip(ids.tolist(), bounds.tolist(), bounds[1:].tolist())):
                    if a < b and set_id not in seen:
                        seen.add(set_id)
                        out.append(signatures(members[a:b], level[a:b], percent))
                        rows.append(i)
                if out:
                    rows = np.repeat(rows, [len(x[0]) for x in out])
                    sizes = np.diff(bounds)
                    typical = 16 * np.diff(sums[bounds]) // np.maximum(sizes, 1)
                    yield pd.DataFrame({
                        "signature": np.concatenate([x[0] for x in out]), "set_id": ids[rows], "n": sizes[rows],
                        "reach": np.concatenate([x[1] for x in out]), "typical": typical[rows],
                    })

    return map_texts(docs.select("text"), post, "signature long, set_id long, n int, reach int, typical int")


def _members_of(docs: DataFrame, ids: DataFrame, n: int, bits: int = 1 << 24) -> DataFrame:
    """``(set_id, members)`` of the documents in ``ids`` ``(doc_id)``.

    A bitmap of fixed size tells tasks which texts to skip, so that only the sets asked for are built and shuffled.
    """
    bit = F.pmod(F.xxhash64("doc_id"), F.lit(bits))
    words = ids.select(F.shiftright(bit, 6).alias("word"), F.expr(f"shiftleft(1L, cast(pmod(xxhash64(doc_id), {bits}) & 63 as int))").alias("bit"))
    found = words.groupBy("word").agg(F.bit_or("bit").alias("bits")).toPandas()
    bitmap = np.zeros(bits // 64, dtype=np.int64)
    bitmap[found["word"].to_numpy(dtype=np.int64)] = found["bits"].to_numpy(dtype=np.int64)
    shared = docs.sparkSession.sparkContext.broadcast(bitmap)

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            at = pdf["bit"].to_numpy()
            pdf = pdf[(shared.value[at >> 6] >> (at & 63)) & 1 == 1]
            ids = pdf["doc_id"].to_numpy()
            for first, texts in text_blocks(list(pdf["text"])):
                members, bounds = shingle_sets(texts, n)
                sets = [members[a:b].view(np.int64) for a, b in zip(bounds, bounds[1:])]
                yield pd.DataFrame({"doc_id": ids[first : first + len(texts)], "set_id": set_ids(members, bounds), "members": sets})

    built = map_texts(docs.select("doc_id", "text", bit.alias("bit")), build, "doc_id long, set_id long, members array<long>")
    return built.join(ids, "doc_id", "left_semi").select("set_id", "members").dropDuplicates(["set_id"])


def _verified(pairs: DataFrame, sets: DataFrame, docs: DataFrame, n: int, percent: int) -> DataFrame:
    """Those of the pairs ``(a, b)`` of set ids that reach the threshold."""

    @F.pandas_udf("boolean")
    def possible(x: pd.Series, y: pd.Series, n_x: pd.Series, n_y: pd.Series) -> pd.Series:
        return pd.Series([sketch_allows(*row, percent) for row in zip(x, y, n_x, n_y)], dtype=bool)

    def sides(pairs: DataFrame, of: DataFrame) -> DataFrame:
        for side in "ab":
            pairs = pairs.join(of.select(*[F.col(c).alias(side if c == "set_id" else f"{c}_{side}") for c in of.columns]), side)
        return pairs

    near = sides(pairs, sets.select("set_id", "n_shingles", "sketch"))
    near = written(near.where(possible("sketch_a", "sketch_b", "n_shingles_a", "n_shingles_b")).select("a", "b"), "near-pairs")
    if near.isEmpty():
        return near
    ends = near.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
    members = written(_members_of(docs, sets.join(ends, "set_id", "left_semi").select("doc_id"), n), "near-sets")
    both = F.size(F.array_intersect("members_a", "members_b"))
    linked = (100 + percent) * both >= percent * (F.size("members_a") + F.size("members_b"))
    return written(sides(near, members).where(linked).select("a", "b"), "near-links")


def group_near_duplicates(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """Groups of texts connected by links, two texts being linked if their sets of word n-grams have a Jaccard similarity of ``percent`` or more.

    ``docs`` needs ``doc_id`` and ``text``. Returns ``(doc_id, n_shingles, component_id)``, one row per row of ``docs``;
    ``component_id`` is the least ``doc_id`` of the group. A text with fewer than ``n`` words is one n-gram; a NULL
    text or one without words is a group of its own. An empty table gives no rows.
    """
    docs = docs.select("doc_id", "text")
    described = written(_describe(docs, n), "near-described")
    rows = described.where("slot < 0").drop("slot", "times")
    often = described.where("slot >= 0").groupBy("slot").agg(F.floor(F.log2(F.sum("times"))).cast("int").alias("level")).toPandas()
    levels = np.zeros(SLOTS, dtype=np.uint8)
    levels[often["slot"].to_numpy(dtype=np.int64)] = often["level"].to_numpy(dtype=np.uint8)
    sets = written(rows.where("n_shingles > 0").dropDuplicates(["set_id"]), "near-distinct")

    postings = written(_postings(docs, n, percent, levels), "near-postings")
    lists = postings.groupBy("signature").agg(F.min("set_id").alias("low"), F.max("set_id").alias("high")).where("low < high")
    shared = written(postings.join(written(lists.select("signature"), "near-lists"), "signature").dropDuplicates(["signature", "set_id"]), "near-shared")
    leads = shared.groupBy("signature").agg(F.max(F.struct("typical", "set_id", "n", "reach")).alias("lead"))
    shared = written(shared.join(written(leads, "near-leads"), "signature"), "near-led")

    def fits(a: str, b: str) -> str:
        return f"least({a}.reach, {b}.reach) * {100 + percent} >= {percent} * ({a}.n + {b}.n)"

    def ordered(x: str, y: str) -> list:
        return [F.least(x, y).alias("a"), F.greatest(x, y).alias("b")]

    first = shared.alias("m").where("set_id != lead.set_id").where(fits("m", "lead")).select(*ordered("set_id", "lead.set_id")).distinct()
    links = _verified(first, sets, docs, n, percent)
    groups = written(connected_components(links, "a", "b"), "near-first-groups")

    def grouped(df: DataFrame, of: str, name: str) -> DataFrame:
        return df.join(groups.select(F.col("node").alias("_node"), F.col("component").alias(name)), F.col(of) == F.col("_node"), "left").withColumn(name, F.coalesce(name, of)).drop("_node")

    # Of two texts in different groups, one at least is not in the group of the typical text.
    placed = written(grouped(grouped(shared.withColumn("lead_id", F.col("lead.set_id")), "set_id", "own"), "lead_id", "main").where("set_id != lead_id").drop("lead", "typical"), "near-placed")
    left = placed.where("own != main").alias("x").join(placed.alias("y"), F.expr(
        f"x.signature = y.signature and x.own != y.own and (y.own = y.main or x.set_id < y.set_id) and {fits('x', 'y')}"
    ))
    second = _verified(left.select(*ordered("x.set_id", "y.set_id")).distinct(), sets, docs, n, percent)
    if second.isEmpty():
        final = groups
    else:
        final = connected_components(second.unionByName(groups.select(F.col("node").alias("a"), F.col("component").alias("b"))), "a", "b")
    final = final.withColumnRenamed("node", "set_id")

    # The least doc_id of each set, then of each group.
    least = rows.where("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("least"))
    least = least.join(final, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    names = written(least, "near-groups")
    names = names.join(names.groupBy("component").agg(F.min("least").alias("component_id")), "component").select("set_id", "component_id")
    whole = rows.where("n_shingles > 0").join(written(names, "near-names"), "set_id").select("doc_id", "n_shingles", "component_id")
    return whole.unionByName(rows.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id")))

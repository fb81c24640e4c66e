"""Text quality: fixed rules, and an isolation forest over the statistics behind them.

One pass over the texts counts words, symbols, repeated lines and repeated passages. Fixed
limits on these settle the plain cases. The forest judges the rest: texts that random splits
of the statistics isolate after few steps are unlike ordinary prose. Its trees grow from all
documents labelled good, if there are any, and its threshold is the one at which no more than
``most_lost`` of these would be dropped. Trees grow level by level: Spark counts the documents
in each node and finds their ranges, from which the next splits are drawn.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.llm.words import map_texts
from spokewise.session import written

BLANKS = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
STATISTICS = "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_lines long, n_upper long, n_marks long"
RATES = ("chars_per_word", "symbols", "dup_lines", "repeat_words", "upper", "marks")


def repeated_words(words: list[bytes], window: int = 3) -> int:
    """Words that lie in a window of three words found twice or more, the first one included."""
    if len(words) <= window:
        return 0
    h = pd.util.hash_array(np.array(words, dtype=object), categorize=False)
    n = len(h) - window + 1
    key = h[:n] * np.uint64(0x9E3779B97F4A7C15) + h[1 : n + 1] * np.uint64(0xC2B2AE3D27D4EB4F) + h[2 : n + 2] * np.uint64(0x165667B19E3779F9)
    order = np.argsort(key, kind="stable")
    same = key[order][1:] == key[order][:-1]
    if not same.any():
        return 0
    starts = order[np.append(same, False) | np.append(False, same)]
    hit = np.zeros(len(h), dtype=bool)
    for i in range(window):
        hit[starts + i] = True
    return int(hit.sum())


def text_statistics(text: str | None) -> tuple[int, ...]:
    """The statistics of one text, in the order of ``STATISTICS``; all 0 for NULL and empty texts."""
    if not text:
        return (0,) * 8
    raw = text.encode("utf-8", "replace")
    words = raw.split()
    lines = [line for line in text.split("\n") if line.strip(BLANKS)]
    codes = np.frombuffer(raw, dtype=np.uint8)
    return (
        len(words),
        len(text) - sum(text.count(c) for c in BLANKS),
        sum(text.count(c) for c in SYMBOLS),
        len(lines) - len(set(lines)),
        repeated_words(words),
        len(lines),
        int(np.count_nonzero((codes >= 65) & (codes <= 90))),
        text.count("!") + text.count("?"),
    )


def with_statistics(docs: DataFrame) -> DataFrame:
    """One row of statistics per row of ``docs``."""

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [(i, *text_statistics(t)) for i, t in zip(batch["doc_id"], batch["text"])]
            yield pd.DataFrame(found, columns=[c.split()[0] for c in STATISTICS.split(", ")])

    return map_texts(docs.select("doc_id", "text"), measure, STATISTICS)


def rates(stats: pd.DataFrame) -> np.ndarray:
    """Statistics relative to the text's length, so that long and short texts compare."""
    words, chars = np.maximum(stats["n_words"], 1), np.maximum(stats["word_chars"], 1)
    columns = (chars / words, stats["n_symbols"] / words, stats["n_dup_lines"] / np.maximum(stats["n_lines"], 1),
               stats["n_repeat_words"] / words, stats["n_upper"] / chars, stats["n_marks"] / words)
    return np.column_stack([np.asarray(c, dtype=np.float64) for c in columns])


def _mean_path(n: np.ndarray) -> np.ndarray:
    """Mean depth at which ``n`` points part in a random tree."""
    n = np.maximum(np.asarray(n, dtype=np.float64), 1)
    return np.where(n > 2, 2 * (np.log(np.maximum(n - 1, 1)) + 0.5772156649) - 2 * (n - 1) / n, np.where(n == 2, 1.0, 0.0))


class IsolationForest:
    """Random trees whose path lengths tell how easily a row is set apart from the rest.

    ``x`` is an array, or a table with the columns ``RATES`` and a random integer ``draw``. Every row grows one tree
    at least, and several if trees would have fewer than ``least`` rows.
    """

    def __init__(self, x: np.ndarray | DataFrame, trees: int = 100, least: int = 256, seed: int = 5):
        rng = np.random.default_rng(seed)
        if isinstance(x, DataFrame):
            rows, *spread = x.agg(F.count(F.lit(1)), *[F.stddev_pop(c) for c in RATES]).first()
        else:
            rows, spread = len(x), x.std(axis=0)
            draw = rng.permutation(rows)
        self.copies = min(trees, -(-trees * least // rows))
        self.rows = rows * self.copies / trees
        self.depth = int(np.ceil(np.log2(min(max(self.rows, 2), least))))
        # A split reaches a little past the rows, else values that no good text has would fall in with the last good one.
        margin = 0.5 * np.array(spread) + 1e-3
        # Complete binary trees: feature and cut of each inner node, path length of each leaf.
        shape = (trees, 2 ** (self.depth + 1) - 1)
        self.feature, self.cut, self.path = np.full(shape, -1), np.zeros(shape), np.zeros(shape)
        for level in range(self.depth + 1):
            place, n, low, high = self._table_ranges(x, level) if isinstance(x, DataFrame) else self._array_ranges(x, draw, level)
            tree, node = np.divmod(place, shape[1])
            self.path[tree, node] = level + _mean_path(n)
            split = (n > 1) & (level < self.depth)
            tree, node, low, high = tree[split], node[split], low[split], high[split]
            f, every = rng.integers(len(margin), size=len(node)), np.arange(len(node))
            self.feature[tree, node] = f
            self.cut[tree, node] = rng.uniform(low[every, f] - margin[f], high[every, f] + margin[f])
            for child in (2 * node + 1, 2 * node + 2)[: 2 * (level < self.depth)]:
                self.path[tree, child] = level + 1

    def _walk(self, x: np.ndarray, tree: np.ndarray) -> np.ndarray:
        """The node of its tree that each row ends in."""
        node, every = np.zeros(len(x), dtype=np.int64), np.arange(len(x))
        for _ in range(self.depth):
            f = self.feature[tree, node]
            node = np.where(f >= 0, 2 * node + 1 + (x[every, f] >= self.cut[tree, node]), node)
        return node

    def _places(self, x: np.ndarray, draw: np.ndarray, level: int) -> np.ndarray:
        """Numbers of the nodes of a level that each row is in, one column per tree that it grows; -1 if it ended before."""
        trees, nodes = self.feature.shape
        found = []
        for i in range(self.copies):
            tree = (draw + i) % trees
            node = self._walk(x, tree)
            found.append(np.where(node >= 2**level - 1, tree * nodes + node, -1))
        return np.column_stack(found)

    def _array_ranges(self, x: np.ndarray, draw: np.ndarray, level: int) -> tuple[np.ndarray, ...]:
        """The nodes of a level, how many rows each has, and the least and greatest values of these."""
        places = self._places(x, draw, level)
        rows = pd.DataFrame(np.repeat(x, self.copies, axis=0)).groupby(places.ravel())
        found = rows.size().index.to_numpy() >= 0
        return tuple(np.asarray(v)[found] for v in (rows.size().index, rows.size(), rows.min(), rows.max()))

    def _table_ranges(self, x: DataFrame, level: int) -> tuple[np.ndarray, ...]:
        """Like ``_array_ranges``; Spark sends one row per node."""

        @F.pandas_udf("array<long>")
        def places(s: pd.DataFrame) -> pd.Series:
            return pd.Series(list(self._places(s[[*RATES]].to_numpy(), s["draw"].to_numpy(), level)))

        rows = x.select(F.explode(places(F.struct("draw", *RATES))).alias("place"), *RATES).where("place >= 0")
        ranges = [f(c).alias(f"{c}_{f.__name__}") for f in (F.min, F.max) for c in RATES]
        found = rows.groupBy("place").agg(F.count(F.lit(1)).alias("n"), *ranges).toPandas().sort_values("place")
        values = found.iloc[:, 2:].to_numpy(dtype=np.float64)
        return found["place"].to_numpy(), found["n"].to_numpy(), values[:, : len(RATES)], values[:, len(RATES) :]

    def score(self, x: np.ndarray) -> np.ndarray:
        """0 to 1; about 0.5 for ordinary rows, more for anomalous ones."""
        total = np.zeros(len(x))
        for tree in range(len(self.path)):
            total += self.path[tree, self._walk(x, np.full(len(x), tree))]
        return 2.0 ** (-total / len(self.path) / max(float(_mean_path(np.array(self.rows))), 1e-9))


def _threshold(scores: DataFrame, most_lost: float) -> float:
    """The least score that no more than a share ``most_lost`` of all rows exceeds."""
    # Scores are rounded, so there are at most 100,001 different ones.
    found = scores.groupBy("anomaly").count().toPandas().sort_values("anomaly")
    above = found["count"].sum() - found["count"].cumsum()
    return float(found["anomaly"][above <= most_lost * found["count"].sum()].iloc[0])


def judge_quality(docs: DataFrame, labels: DataFrame, most_lost: float = 0.01, seed: int = 3) -> DataFrame:
    """Statistics and verdict for every document.

    ``labels`` holds ``(doc_id, quality)`` with 1 for good and 0 for bad texts. All good documents that
    the fixed limits keep grow the forest and set its threshold. Returns the columns of
    ``STATISTICS`` with ``base_failed`` (under 50 words, or over half of them in repeated passages),
    ``anomaly`` and ``kept``. Without good labels the forest has no say. One row per row of ``docs``.
    """
    stats = written(with_statistics(docs), "quality-statistics")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    stats = stats.withColumn("base_failed", failed)
    good = labels.where("quality = 1").select("doc_id").distinct()
    measured = [c.split()[0] for c in STATISTICS.split(", ")][1:]

    @F.pandas_udf(", ".join(f"{c} double" for c in RATES))
    def relative(s: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(rates(s), columns=RATES)

    known = stats.where("not base_failed").join(good, "doc_id")
    draw = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 30)).alias("draw")
    known = written(known.select(draw, relative(F.struct(*measured)).alias("r")).select("draw", "r.*"), "quality-known")
    forest = IsolationForest(known) if len(known.take(2)) > 1 else None

    @F.pandas_udf("double")
    def anomaly(s: pd.DataFrame) -> pd.Series:
        return pd.Series(forest.score(s.to_numpy()).round(5) if forest else np.zeros(len(s)))

    limit = _threshold(known.select(anomaly(F.struct(*RATES)).alias("anomaly")), most_lost) if forest else 1.0
    scored = stats.withColumn("anomaly", anomaly(relative(F.struct(*measured))))
    return scored.withColumn("kept", ~F.col("base_failed") & (F.col("anomaly") <= limit))

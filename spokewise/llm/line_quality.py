"""Judge documents by their lines: a linear-chain conditional random field labels every line good or bad.

A line is described by which kinds of characters it is made of, its length, whether an earlier line repeats, and
the same of the lines before and after it. The chain adds how likely good and bad lines follow each other, so that a
short or odd line takes after its surroundings. Forward and backward sums over the chain give each line's probability
of being good; a document's quality is their mean, weighted by the lines' lengths and calibrated on labelled documents.

Only whole documents are labelled. Lines start out with the label of their document; after each fit, the lines of
bad documents that look good to the model are taken for good, all but the worst one.

Training reads at most ``per_label`` documents of each label. The model is a few dozen numbers that go to all tasks;
scoring is one pass over the texts without a shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.llm.words import IS_BLANK, hash_letters, map_texts, mixed, text_blocks, word_edges

#: Kinds of characters; the last two are all other ASCII signs and all other bytes.
KINDS = ("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t", ".,", "!?", "#*$%&", "|<>{}[]", ";:'\"()-")
KIND_OF = np.where(np.arange(256) < 128, len(KINDS), len(KINDS) + 1)
for _kind, _letters in enumerate(KINDS):
    KIND_OF[np.frombuffer(_letters.encode(), dtype=np.uint8)] = _kind


@dataclass
class Lines:
    """The lines of several texts, one after the other."""

    features: np.ndarray
    sizes: np.ndarray
    first: np.ndarray
    """Whether a line is the first of its text."""


def _repeated_share(raw: np.ndarray, line: np.ndarray, text: np.ndarray, n: int) -> np.ndarray:
    """Share of each line's words that start three words found earlier in the same text."""
    blank = IS_BLANK[raw]
    starts, ends = word_edges(blank)
    at = line[starts]
    words = hash_letters(raw[~blank], ends - starts)
    if len(words) < 3:
        return np.zeros(n)
    triples = mixed(mixed(words[:-2] + text[at[:-2]].astype(np.uint64)) + words[1:-1]) * np.uint64(3) + words[2:]
    order = np.argsort(triples, kind="stable")
    again = order[1:][triples[order[1:]] == triples[order[:-1]]]
    return np.bincount(at[again], minlength=n) / np.maximum(np.bincount(at, minlength=n), 1)


def describe_lines(texts: list[bytes]) -> Lines:
    """Features of every line and of its neighbours. A text without line breaks is one line, an empty text an empty one."""
    raw = np.frombuffer(b"\n".join(texts) + b"\n", dtype=np.uint8)
    ends = np.flatnonzero(raw == 10)
    sizes = np.diff(np.append(-1, ends)) - 1
    line = np.repeat(np.arange(len(ends)), sizes + 1)
    kinds = len(KINDS) + 2
    counts = np.bincount(line * kinds + KIND_OF[raw], minlength=len(ends) * kinds).reshape(-1, kinds)
    # The line break is a sign of its own kind only.
    counts[:, len(KINDS)] -= 1
    first = np.isin(ends - sizes, np.cumsum([0] + [len(t) + 1 for t in texts]))
    # Empty lines between paragraphs are no repeats.
    key, full = np.zeros(len(ends), dtype=np.uint64), np.flatnonzero(sizes)
    key[full] = hash_letters(raw[raw != 10], sizes[full])
    text = np.cumsum(first)
    order = np.lexsort((key, text))
    repeated = np.zeros(len(ends))
    repeated[order[1:]] = (key[order[1:]] == key[order[:-1]]) & (text[order[1:]] == text[order[:-1]])
    repeated *= sizes > 0
    own = np.column_stack([
        np.sqrt(counts / np.maximum(sizes, 1)[:, None]), np.log1p(sizes) / 6, np.log1p(sizes / (counts[:, 3] + 1)) / 3, repeated,
        _repeated_share(raw, line, text, len(ends)),
    ])
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:], after[:-1] = own[:-1], own[1:]
    last = np.append(first[1:], True)
    before[first], after[last] = 0, 0
    return Lines(np.column_stack([own, before, after, first, last, np.ones(len(own))]).astype(np.float32), sizes, first)


def _products(steps: np.ndarray, longest: int) -> np.ndarray:
    """The product of each 2x2 matrix with up to ``longest`` ones before it, scaled; doubling needs few steps for any length.

    The last axis runs along the lines.
    """
    reach = 1
    while reach < longest:
        a, b = steps[..., :-reach], steps[..., reach:]
        steps = np.concatenate([steps[..., :reach], a[:, :1] * b[:1] + a[:, 1:] * b[1:]], axis=2)
        steps /= steps.sum(axis=(0, 1))
        reach *= 2
    return steps


def chain_sums(score: np.ndarray, change: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each line's probability of being good, and the expected number of times that each label follows each.

    ``score`` is a line's own log odds, ``change`` the 2x2 log weights of a label after another.
    """
    good = 1 / (1 + np.exp(-np.clip(score, -30, 30)))
    emit = np.stack([1 - good, good]) + 1e-13
    # A first line forgets what came before it, so that all texts make one chain.
    step = np.where(first, 1.0, np.exp(change)[..., None]) * emit
    step /= step.sum(axis=(0, 1))
    longest = int(np.diff(np.append(np.flatnonzero(first), len(score))).max())
    forward = _products(step, longest)[0]
    after = np.ones_like(step)
    after[..., :-1] = np.where(first[1:], 1.0, step[..., 1:])
    # Read from the end, products run the other way round.
    backward = _products(after[..., ::-1].transpose(1, 0, 2), longest + 1)[0, :, ::-1]
    each = forward * backward
    each /= each.sum(axis=0)
    pairs = forward[:, None, :-1] * step[..., 1:] * backward[None, :, 1:]
    return each[1], (pairs / pairs.sum(axis=(0, 1)))[..., ~first[1:]].sum(axis=2)


@dataclass
class LineModel:
    """Weights of the line features, of label changes, and of the calibration."""

    weights: np.ndarray
    change: np.ndarray
    slope: float = 1.0
    offset: float = 0.0

    @classmethod
    def fit(cls, lines: Lines, good: np.ndarray, share_good: float, rounds: int = 4) -> "LineModel":
        """Fit to texts with labels ``good``, of which ``share_good`` are good in the whole corpus."""
        text = np.cumsum(lines.first) - 1
        labels = good[text].astype(float)
        model = cls(np.zeros(lines.features.shape[1]), np.zeros((2, 2)))
        for _ in range(rounds):
            model._climb(lines, labels)
            found, _ = model.label(lines)
            worst = np.full(len(good), np.inf)
            np.minimum.at(worst, text, found)
            labels = (good[text] | ((found > 0.5) & (found > worst[text]))).astype(float)
        mean = model.means(lines)
        weigh = np.where(good, share_good / max(good.mean(), 1e-9), (1 - share_good) / max(1 - good.mean(), 1e-9))
        x, w = np.column_stack([mean, np.ones(len(mean))]), np.zeros(2)
        for _ in range(50):
            p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
            slopes = (x.T * (weigh * p * (1 - p))) @ x + 0.05 * np.eye(2)
            w += np.linalg.solve(slopes, x.T @ (weigh * (good - p)) - 0.05 * w)
        model.slope, model.offset = float(w[0]), float(w[1])
        return model

    def _climb(self, lines: Lines, labels: np.ndarray, steps: int = 150, hold: float = 1e-4) -> None:
        """Raise the likelihood of the labels by gradient steps with momentum scaled per weight."""
        x, n, size = lines.features, len(labels), self.weights.size
        later = np.flatnonzero(~lines.first)
        seen = np.bincount((2 * labels[later - 1] + labels[later]).astype(int), minlength=4)
        w, speed, square = np.append(self.weights, self.change), np.zeros(size + 4), np.zeros(size + 4)
        for t in range(1, steps + 1):
            found, pairs = chain_sums(x @ w[:size], w[size:].reshape(2, 2), lines.first)
            slope = np.append(x.T @ (labels - found), seen - pairs.ravel()) / n - hold * w
            speed, square = 0.9 * speed + 0.1 * slope, 0.99 * square + 0.01 * slope**2
            w = w + 0.1 * speed / (1 - 0.9**t) / (np.sqrt(square / (1 - 0.99**t)) + 1e-6)
        self.weights, self.change = w[:size], w[size:].reshape(2, 2)

    def label(self, lines: Lines) -> tuple[np.ndarray, np.ndarray]:
        return chain_sums(lines.features @ self.weights, self.change, lines.first)

    def means(self, lines: Lines) -> np.ndarray:
        """Per text, the log odds of its mean line, every line weighing as much as it is long."""
        found, _ = self.label(lines)
        starts, weight = np.flatnonzero(lines.first), lines.sizes + 1.0
        mean = np.add.reduceat(found * weight, starts) / np.add.reduceat(weight, starts)
        return np.log((mean + 1e-3) / (1 - mean + 1e-3))

    def score(self, lines: Lines) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.means(lines) + self.offset, -30, 30)))


@dataclass
class OneLabel:
    """Stands in for a model where fewer than two labels are known."""

    share_good: float

    def score(self, lines: Lines) -> np.ndarray:
        return np.full(int(lines.first.sum()), self.share_good)


def train_line_quality(docs: DataFrame, labels: DataFrame, per_label: int = 500, seed: int = 17) -> LineModel | OneLabel:
    """Fit on ``docs`` (``doc_id``, ``text``) with ``labels`` (``doc_id``, ``quality``: 1 good, 0 bad, NULL unknown).

    About ``per_label`` documents of each label are sampled by a hash of ``doc_id``, and read whole. An id labelled twice counts as
    good if one label says so. With one label only, all texts get the same score: 1 or 0, or 0.5 without any label.
    """
    known = labels.where("quality in (0, 1) and doc_id is not null").groupBy("doc_id").agg((F.max("quality") == 1).alias("good"))
    counts = {r["good"]: r["n"] for r in known.groupBy("good").agg(F.count("*").alias("n")).collect()}
    if len(counts) < 2:
        return OneLabel(float(next(iter(counts), 0.5)))
    draw = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    limit = F.when(F.col("good"), per_label / counts[True]).otherwise(per_label / counts[False])
    # The ids are few by their draw, so that texts need no shuffle to meet them.
    picked = docs.sparkSession.createDataFrame([tuple(r) for r in known.where(draw < limit).collect()], "doc_id long, good boolean")

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for first, texts in text_blocks(pdf["text"], lower=False):
                some = pdf.iloc[first : first + len(texts)]
                lines = [describe_lines([t]) for t in texts]
                yield some[["doc_id", "good"]].assign(features=[x.features.tobytes() for x in lines], sizes=[x.sizes.tobytes() for x in lines])

    sample = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")
    found = map_texts(sample, describe, "doc_id long, good boolean, features binary, sizes binary").toPandas()
    if found["good"].nunique() < 2:
        return OneLabel(float(found["good"].iloc[0]) if len(found) else 0.5)
    found = found.sort_values(["doc_id", "features"])
    sizes = [np.frombuffer(x, dtype=np.int64) for x in found["sizes"]]
    first = np.zeros(sum(len(x) for x in sizes), dtype=bool)
    first[np.cumsum([0] + [len(x) for x in sizes[:-1]])] = True
    features = np.frombuffer(b"".join(found["features"]), dtype=np.float32).reshape(len(first), -1)
    return LineModel.fit(Lines(features, np.concatenate(sizes), first), found["good"].to_numpy(dtype=bool), counts[True] / sum(counts.values()))


def score_lines(docs: DataFrame, model: LineModel | OneLabel) -> DataFrame:
    """``(doc_id, score)`` for every row of ``docs``: how likely its whole text is good, from 0 to 1.

    A NULL text counts as empty, and an empty text as one empty line.
    """

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            ids = pdf["doc_id"]
            for first, texts in text_blocks(pdf["text"], lower=False):
                yield pd.DataFrame({"doc_id": ids.iloc[first : first + len(texts)], "score": model.score(describe_lines(texts))})

    return map_texts(docs.select("doc_id", "text"), score, "doc_id long, score double")

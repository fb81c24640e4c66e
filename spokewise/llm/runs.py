"""Find stretches of a text in which the same words come round again and again.

A run is a stretch of words that repeats with some period at least ``REPEATS`` times and cannot be made longer.
Trying every period on a long text would take time in its square. Instead, string synchronising
sets propose the periods: at each scale 16, 32, 64, ... a hash of the following words selects positions, about
one per stretch of that length, and always the same ones where the same words stand. Inside a run of period
``q`` some selected position therefore has a twin exactly ``q`` words on, with equal words around both. Neighbouring
pairs of equal context propose the period, and comparing the words settles where the run starts and ends.
Highly periodic regions, with periods below the first scale, are found by direct comparison.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from spokewise.llm.words import IS_BLANK, hash_letters, map_texts, mixed, text_blocks, word_edges

LEAST_WORDS = 6
REPEATS = 4
FIRST_SCALE = 16


def _stretches(same: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each stretch of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate(([False], same, [False])).view(np.int8)))
    return edges[::2], edges[1::2]


def _least_ahead(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each value and the ``width`` ones after it; ``width`` is a power of two."""
    least, span = values, 1
    while span < width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    return np.minimum(least[:-1], values[width:])


def _bounds(words: np.ndarray, first: int, last: int, period: int) -> tuple[int, int]:
    """Start and end of the run that repeats with ``period`` from ``first`` up to ``last`` at least."""
    step = period
    while first > 0:
        low = max(first - step, 0)
        wrong = np.flatnonzero(words[low:first] != words[low + period : first + period])
        if len(wrong):
            first = low + int(wrong[-1]) + 1
            break
        first, step = low, 2 * step
    step, end = period, len(words) - period
    while last < end:
        high = min(last + step, end)
        wrong = np.flatnonzero(words[last:high] != words[last + period : high + period])
        if len(wrong):
            last += int(wrong[0])
            break
        last, step = high, 2 * step
    return first, last + period


def find_runs(words: np.ndarray, longest: int) -> np.ndarray:
    """All runs in ``words`` as rows ``(start, end, period)``, by start, then period.

    ``words`` are hashes, of several texts if each ends with a value found nowhere else; ``longest`` bounds the texts' lengths.
    """
    found = []
    for q in range(1, min(FIRST_SCALE, longest // REPEATS + 1)):
        start, end = _stretches(words[:-q] == words[q:])
        end = end + q
        kept = end - start >= max(LEAST_WORDS, REPEATS * q)
        found.append(np.column_stack([start, end, np.full(len(start), q)])[kept])

    block, size, scale = words, 1, FIRST_SCALE
    while REPEATS * scale <= longest:
        while size < scale:
            block, size = mixed(block[:-size] * np.uint64(0x9E3779B97F4A7C15) + block[size:]), 2 * size
        context = mixed(block[:-scale] * np.uint64(0x9E3779B97F4A7C15) + block[scale:])
        # A position is selected if the least block within ``scale`` words of it starts there or at the far end.
        least = _least_ahead(block, scale)
        chosen = np.flatnonzero((least == block[: len(least)]) | (least == block[scale:]))
        order = chosen[np.argsort(context[chosen], kind="stable")]
        apart = np.diff(order)
        twins = (context[order[1:]] == context[order[:-1]]) & (apart >= scale) & (apart < 2 * scale)
        at, period = order[:-1][twins], apart[twins]
        by_place = np.lexsort((at, period))
        at, period = at[by_place], period[by_place]
        # Pairs whose equal contexts touch lie in one run.
        fresh = np.ones(len(at), dtype=bool)
        fresh[1:] = (period[1:] != period[:-1]) | (np.diff(at) > 2 * scale)
        begins = np.flatnonzero(fresh)
        runs = []
        for a, b in zip(begins, np.append(begins[1:], len(at))):
            q = int(period[a])
            start, end = _bounds(words, int(at[a]), int(at[b - 1]) + 2 * scale, q)
            if end - start >= REPEATS * q:
                runs.append((start, end, q))
        found.append(np.array(runs, dtype=np.int64).reshape(-1, 3))
        scale *= 2

    runs = np.concatenate(found) if found else np.zeros((0, 3), dtype=np.int64)
    # Multiples of a period give the same stretch; the least one counts.
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    new = np.ones(len(runs), dtype=bool)
    new[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    runs = runs[new]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _runs_of(texts: list[bytes]) -> list[np.ndarray]:
    """The runs of each text."""
    raw = np.frombuffer(b"\n".join(texts) + b"\n", dtype=np.uint8)
    blank = IS_BLANK[raw]
    starts, ends = word_edges(blank)
    of = np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), starts, side="right")
    sizes = np.bincount(of, minlength=len(texts))
    first = np.cumsum(sizes + 1) - sizes - 1
    words = mixed(np.arange(1, len(of) + len(texts) + 1, dtype=np.uint64))
    words[np.arange(len(of)) + of] = hash_letters(raw[~blank], ends - starts)
    found = find_runs(words, int(sizes.max()))
    cut = np.searchsorted(found[:, 0], np.append(first, len(words)))
    return [found[a:b] - (at, at, 0) for a, b, at in zip(cut, cut[1:], first)]


def collapse_repeats(docs: DataFrame) -> DataFrame:
    """Runs of every text, and the text with each run cut back to its first period.

    ``docs`` needs ``doc_id`` and ``text``. Returns one row per row of ``docs``: ``doc_id``, ``runs`` (``start``, ``length``, ``period``
    in words, by start, then period) and ``collapsed``: the words left, joined by single spaces. A word goes if any
    run contains it after that run's first period. A NULL text has no runs and collapses to an empty one.
    """

    def collapse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            ids = pdf["doc_id"].to_numpy()
            for first, texts in text_blocks(pdf["text"], lower=False):
                runs, kept = _runs_of(texts), []
                for text, own in zip(texts, runs):
                    words = text.split()
                    if len(own):
                        gone = np.zeros(len(words) + 1, dtype=np.int64)
                        np.add.at(gone, own[:, 0] + own[:, 2], 1)
                        np.add.at(gone, own[:, 1], -1)
                        words = [words[i] for i in np.flatnonzero(np.cumsum(gone[:-1]) == 0)]
                    kept.append(b" ".join(words).decode())
                listed = [[(a, b - a, q) for a, b, q in own.tolist()] for own in runs]
                yield pd.DataFrame({"doc_id": ids[first : first + len(texts)], "runs": listed, "collapsed": kept})

    return map_texts(
        docs.select("doc_id", "text"), collapse, "doc_id long, runs array<struct<start:long,length:long,period:long>>, collapsed string"
    )

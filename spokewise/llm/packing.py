"""Pack tokenized documents into training sequences of one length with next to no padding.

Documents are cut into full sequences first; the rest is cut at the last multiple of
``UNIT`` tokens. That leaves only about a hundred different piece lengths, so
the packing is a cutting-stock problem over a short length histogram, whatever
the number of documents.

It is solved by column generation on that histogram. A linear program chooses how often to
use each known pattern (a set of lengths that fits one sequence); its prices go to a knapsack
dynamic program, which finds the best pattern still missing; both alternate until no pattern
pays off. Whole numbers of patterns are taken from the solution, and the few pieces left over by
rounding are packed first-fit, largest first. Pieces are then ranked within their
length, and a rank alone tells which sequence of which pattern takes a piece, so
Spark assigns all pieces in parallel.
"""

import base64
import os
import warnings
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokewise.llm.words import map_texts
from spokewise.session import written

UNIT = 64
RANK_CELLS = 4096
#: The tokenizer's split pattern: contractions, letters, digits, other signs, white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


@lru_cache(maxsize=2)
def _tokenizer(folder: str | None):
    """The byte-level BPE of 50,257 ids; read once per Python worker."""
    import tiktoken

    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in f if line.strip())}
    return tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={"<|endoftext|>": len(ranks)})


@lru_cache(maxsize=2)
def _patient_tokenizer(folder: str | None):
    """The same vocabulary in a slower library, which takes texts of any kind."""
    from tokenizers import Tokenizer

    return Tokenizer.from_file(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def token_ids(text: str | None, folder: str | None = None, end_id: int = 1) -> np.ndarray:
    """The document's ids as little-endian unsigned 32-bit numbers, with ``end_id`` at the end."""
    try:
        ids = _tokenizer(folder).encode_to_numpy(text, allowed_special="all") if text else []
    except ValueError:
        # Its pattern search gives up on very long runs of white space.
        ids = _patient_tokenizer(folder).encode(text, add_special_tokens=False).ids
    return np.append(np.asarray(ids, dtype="<u4"), np.uint32(end_id)).astype("<u4")


def cuts(n: int, length: int, unit: int = UNIT) -> list[int]:
    """Piece boundaries of a document of ``n`` tokens, 0 and ``n`` included."""
    return sorted({*range(0, n, length), n - n % length % unit, n})


def cut_documents(docs: DataFrame, length: int, folder: str | None = None) -> DataFrame:
    """Tokenize whole texts and cut them: one row ``(doc_id, start, length, ids_crc32, doc_tokens)`` per piece."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = token_ids(text, folder)
                at = cuts(len(ids), length)
                out += [(doc_id, a, b - a, zlib.crc32(ids[a:b].tobytes()), len(ids)) for a, b in zip(at, at[1:])]
            yield pd.DataFrame(out, columns=["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    return map_texts(docs.select("doc_id", "text"), cut, PIECES)


def best_pattern(lengths: np.ndarray, prices: np.ndarray, size: int) -> tuple[float, np.ndarray]:
    """The most valuable pattern that fits ``size``, by dynamic programming over the room used."""
    value, choice = np.zeros(size + 1), np.full(size + 1, -1)
    for room in range(1, size + 1):
        fits = np.where(lengths <= room, value[np.maximum(room - lengths, 0)] + prices, -1.0)
        i = int(fits.argmax())
        value[room], choice[room] = (fits[i], i) if fits[i] > value[room - 1] + 1e-12 else (value[room - 1], -1)
    pattern, room = np.zeros(len(lengths)), size
    while room > 0:
        if choice[room] < 0:
            room -= 1
        else:
            pattern[choice[room]] += 1
            room -= int(lengths[choice[room]])
    return float(value[size]), pattern


def solve_patterns(lengths: np.ndarray, counts: np.ndarray, size: int, most_rounds: int = 2000) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (as columns) and how often to use each, so that all pieces are covered with fewest sequences.

    Simplex steps on the current patterns. Stopping at ``most_rounds`` still gives a full, if longer, packing, and a warning.
    """
    patterns = np.diag(size // lengths).astype(float)
    for _ in range(most_rounds):
        use = np.linalg.solve(patterns, counts)
        value, new = best_pattern(lengths, np.linalg.solve(patterns.T, np.ones(len(lengths))), size)
        if value <= 1 + 1e-7:
            break
        change = np.linalg.solve(patterns, new)
        ratio = np.where(change > 1e-9, use / np.where(change > 1e-9, change, 1), np.inf)
        patterns[:, int(ratio.argmin())] = new
    else:
        warnings.warn(f"packing patterns were still improving after {most_rounds} rounds; expect more padding", stacklevel=2)
    return patterns.astype(np.int64), np.linalg.solve(patterns, counts)


def plan_sequences(histogram: dict[int, int], size: int) -> list[tuple[int, int, int, int, int, int]]:
    """Where the pieces of each length go, as rows ``(length, from_rank, per_sequence, sequence, offset, to_rank)``.

    The piece of rank ``r`` in that range lies in sequence ``sequence + (r - from_rank) // per_sequence``.
    """
    lengths = np.array(sorted(x for x, n in histogram.items() if n and x < size), dtype=np.int64)
    used = {int(x): 0 for x in lengths}
    plan, sequence = [], 0

    def place(pattern: dict[int, int], times: int) -> None:
        nonlocal sequence
        offset = 0
        for x, per in pattern.items():
            plan.append((x, used[x], per, sequence, offset, used[x] + per * times))
            used[x] += per * times
            offset += x * per
        sequence += times

    if len(lengths):
        patterns, use = solve_patterns(lengths, np.array([histogram[int(x)] for x in lengths], dtype=float), size)
        for column, times in zip(patterns.T, np.floor(use + 1e-6).astype(np.int64)):
            pattern = {int(x): int(a) for x, a in zip(lengths, column) if a}
            times = min([int(times), *((histogram[x] - used[x]) // a for x, a in pattern.items())])
            if times > 0:
                place(pattern, times)
    rest: list[tuple[int, dict[int, int]]] = []
    for x in sorted(used, reverse=True):
        for _ in range(histogram[x] - used[x]):
            k = next((k for k, (room, _) in enumerate(rest) if room >= x), None)
            if k is None:
                k = len(rest)
                rest.append((size, {}))
            room, pattern = rest[k]
            pattern[x] = pattern.get(x, 0) + 1
            rest[k] = (room - x, pattern)
    for _, pattern in rest:
        place(pattern, 1)
    if histogram.get(size):
        used[size] = 0
        place({size: 1}, histogram[size])
    return plan


def _ranked(pieces: DataFrame) -> DataFrame:
    """Add ``rank``: a gapless number from 0 among the pieces of one length.

    Rows are counted in hashed cells first and ordered only within a cell, so a frequent length is spread over many tasks.
    """
    celled = pieces.withColumn("cell", F.pmod(F.xxhash64("doc_id", "start"), F.lit(RANK_CELLS)))
    along = Window.partitionBy("length").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = celled.groupBy("length", "cell").agg(F.count("*").alias("n")).select("length", "cell", F.coalesce(F.sum("n").over(along), F.lit(0)).alias("first"))
    order = Window.partitionBy("length", "cell").orderBy("doc_id", "start")
    return (
        celled.withColumn("place", F.row_number().over(order) - 1)
        .join(starts, ["length", "cell"])
        .withColumn("rank", F.col("first") + F.col("place"))
        .drop("cell", "place", "first")
    )


def pack_documents(docs: DataFrame, length: int = 2048, folder: str | None = None) -> DataFrame:
    """Pack all texts into sequences of at most ``length`` tokens.

    Returns one row per piece: ``doc_id``, ``start`` (the document's ids before it), ``length``, ``ids_crc32``,
    ``doc_tokens``, ``sequence_id`` and ``offset`` (gapless from 0 in each sequence). Each document ends
    with id 1, so NULL and empty texts are one token. Rows that repeat are packed each; an empty
    table gives no rows. ``folder`` holds the tokenizer's file and defaults to ``TOKENIZER_DIR``.
    """
    pieces = written(cut_documents(docs, length, folder), "pack-pieces")
    histogram = {int(r["length"]): int(r["n"]) for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    plan = np.array(plan_sequences(histogram, length), dtype=np.int64).reshape(-1, 6)
    plan = plan[np.lexsort((plan[:, 1], plan[:, 0]))]
    by_length = {int(x): np.flatnonzero(plan[:, 0] == x) for x in np.unique(plan[:, 0])}

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            row = np.zeros(len(batch), dtype=np.int64)
            sizes, ranks = batch["length"].to_numpy(), batch["rank"].to_numpy()
            for x in np.unique(sizes):
                own, here = by_length[int(x)], sizes == x
                row[here] = own[np.searchsorted(plan[own, 1], ranks[here], side="right") - 1]
            _, first, per, sequence, offset, _ = plan[row].T
            yield batch.drop(columns="rank").assign(
                sequence_id=sequence + (ranks - first) // per, offset=offset + (ranks - first) % per * sizes
            )

    return _ranked(pieces).mapInPandas(place, f"{PIECES}, sequence_id long, offset long")

"""Words as all text operators here understand them: runs of anything but ASCII white space."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

WORD = r"[^\x20\x09-\x0D]+"
GAP = r"[\x20\x09-\x0D]+"

IS_BLANK = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
_RNG = np.random.default_rng(20240607)
_BYTE_VALUES = _RNG.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_PLACE_VALUES = _RNG.integers(1, 2**63, 4096, dtype=np.uint64) | np.uint64(1)


def count_words(text: Column) -> Column:
    """Number of words in ``text``; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers so that all their bits depend on all bits given."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93) ^ (h >> np.uint64(29))


def text_blocks(texts: Sequence[str | None], most_bytes: int = 400_000, lower: bool = True) -> Iterator[tuple[int, list[bytes]]]:
    """Texts in UTF-8, with A-Z lower-cased if ``lower``, in runs of about ``most_bytes``; with the index of each run's first text."""
    first, run, held = 0, [], 0
    for i, text in enumerate(texts):
        raw = text.encode("utf-8", "replace") if text else b""
        if lower:
            raw = raw.lower()
        if run and held + len(raw) > most_bytes:
            yield first, run
            first, run, held = i, [], 0
        run.append(raw)
        held += len(raw)
    if run:
        yield first, run


def hash_letters(letters: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """64-bit hashes of words, given their bytes one after the other and how many each word has."""
    if not len(sizes):
        return np.zeros(0, dtype=np.uint64)
    first = np.cumsum(sizes) - sizes
    place = np.arange(len(letters)) - np.repeat(first, sizes)
    value = _BYTE_VALUES[letters]
    value *= _PLACE_VALUES[place & 4095]
    if sizes.max() > 4096:
        # Place values repeat; the number of the repeat tells such bytes apart.
        value *= mixed((place >> 12).astype(np.uint64)) | np.uint64(1)
    return mixed(np.add.reduceat(value, first) + sizes.astype(np.uint64))


def word_edges(blank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the runs of anything but blanks start and end; the last byte must be blank."""
    edges = np.flatnonzero(np.diff(np.concatenate(([True], blank)).view(np.int8)))
    return edges[::2], edges[1::2]


def hashed_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All words of several texts at once: 64-bit hash, number of its text, and last two letters as a number."""
    raw = np.frombuffer(b"\n".join(texts) + b"\n", dtype=np.uint8)
    blank = IS_BLANK[raw]
    starts, ends = word_edges(blank)
    if not len(starts):
        none = np.zeros(0, dtype=np.uint64)
        return none, none.astype(np.int64), none.astype(np.int64)
    hashes = hash_letters(raw[~blank], ends - starts)
    text_ends = np.cumsum([len(t) + 1 for t in texts])
    last = ends - 1
    last = np.maximum(last - np.isin(raw[last], np.frombuffer(b".,;:!?", dtype=np.uint8)), starts)
    endings = raw[last].astype(np.int64) * 256 + raw[np.maximum(last - 1, starts)]
    return hashes, np.searchsorted(text_ends, starts, side="right"), endings


def map_texts(
    df: DataFrame, function: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame | pa.RecordBatch]], schema: str, rows: int = 256
) -> DataFrame:
    """``mapInPandas`` in runs of at most ``rows`` rows; ``function`` may also yield Arrow batches.

    Spark hands over thousands of rows at a time. Turning only a few of them into Python strings at once keeps a worker's
    memory small where texts are long.
    """
    fields = to_arrow_schema(T.StructType.fromDDL(schema))

    def few_at_once(batches: Iterator[pa.RecordBatch]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, batch.num_rows, rows):
                yield batch.slice(at, rows).to_pandas()
            # Give the batch back before the next one arrives.
            del batch
            pa.default_memory_pool().release_unused()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for out in function(few_at_once(batches)):
            yield out if isinstance(out, pa.RecordBatch) else pa.RecordBatch.from_pandas(out, schema=fields, preserve_index=False)

    return df.mapInArrow(run, schema)

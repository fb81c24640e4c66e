"""Mine collocations: phrases of two and more words that occur together far more often than their parts apart.

Phrases are counted as stripes: each prefix keys an associative counter of the words that follow it. Tasks
build stripes for their own texts, Spark deals them out by prefix and merges them word by word. The
merged stripes hold everything that the rest needs: the counts of all extensions, of the parts into which a
phrase can be cut, and, as the maximum over a stripe, how much of a phrase one longer phrase explains.

Each length takes a pass over the texts, and a phrase is counted only where the two phrases of one word less in it are
frequent. A bitmap of fixed size tells tasks which these are; where it is wrong, it lets a rare phrase
pass, which is then counted for nothing.

Words are known by 64-bit hashes until the phrases to report are settled. Stripes of hot prefixes, which a
thousandth of all words or more start, are cut into segments by the following word, so that no task gets all of one.
"""

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokewise.llm.words import hash_letters, map_texts, mixed, text_blocks, word_edges
from spokewise.session import written

UNKNOWN = "und"
IS_BREAK = np.isin(np.arange(256), np.frombuffer(b".,;:!?\n\x0b\x0c\r", dtype=np.uint8))
IS_BLANK = IS_BREAK | np.isin(np.arange(256), [9, 32])
STRIPES = "lang string, prefix array<long>, segment int, words array<long>, counts array<int>"
#: Segments of a hot stripe, as a power of two.
SEGMENT_BITS = 8
HOT_SHARE = 1000
BITMAP_BITS = 26


@dataclass
class Frequent:
    """The frequent phrases of ``size`` words, as a bitmap, and the places in it of the hot ones, in rising order."""

    size: int
    bitmap: np.ndarray
    hot: np.ndarray

    @classmethod
    def of(cls, phrases: DataFrame, size: int, total: int) -> "Frequent":
        """From ``(lang, phrase, a)``; ``total`` is the number of words in the corpus."""
        bit = F.crc32("lang")
        for i in range(size):
            bit = bit.bitwiseXOR(F.shiftrightunsigned(F.col("phrase")[i], 11 + 7 * i))
        at = phrases.select(bit.bitwiseAND(F.lit((1 << BITMAP_BITS) - 1)).alias("bit"), "a")
        found = at.groupBy(F.shiftright("bit", 6).alias("at")).agg(F.expr("bit_or(shiftleft(1L, cast(bit & 63 as int)))").alias("bits")).toPandas()
        out = np.zeros(1 << (BITMAP_BITS - 6), dtype=np.int64)
        out[found["at"].to_numpy(dtype=np.int64)] = found["bits"].to_numpy(dtype=np.int64)
        # Shares add up to one, so there are few of these.
        hot = [r["bit"] for r in at.where(F.col("a") * HOT_SHARE >= total).select("bit").distinct().collect()]
        return cls(size, out.view(np.uint8), np.sort(np.array(hot, dtype=np.uint64)))

    def places(self, lang: np.ndarray, words: np.ndarray) -> np.ndarray:
        """The place of each phrase of neighbouring words; ``lang`` holds CRC-32 sums."""
        n = max(len(words) - self.size + 1, 0)
        bit = lang[:n]
        for i in range(self.size):
            bit = bit ^ (words[i : i + n] >> np.uint64(11 + 7 * i))
        return bit & np.uint64((1 << BITMAP_BITS) - 1)

    def holds(self, bit: np.ndarray) -> np.ndarray:
        return (self.bitmap[(bit >> np.uint64(3)).astype(np.int64)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 == 1


def stripes(columns: list[np.ndarray], lang: np.ndarray, hot: np.ndarray, names: list[str], texts: pa.Array | None) -> pa.RecordBatch:
    """Count phrases, given word by word in ``columns``, into one row per language, prefix and, if it is ``hot``, segment."""
    *prefix, word = columns
    low = word & np.uint64(0xFFFFFFFF)
    segment = np.where(hot, low >> np.uint64(32 - SEGMENT_BITS), 0).astype(np.int32)
    key = lang.astype(np.uint64)
    for w in prefix:
        key = mixed(key + w)
    order = np.argsort((key << np.uint64(32)) | low)
    changed = np.ones(len(word), dtype=bool)
    changed[1:] = False
    for column in (lang, segment, *prefix):
        column = column[order]
        changed[1:] |= column[1:] != column[:-1]
    new, word = changed.copy(), word[order]
    new[1:] |= word[1:] != word[:-1]
    # Phrases whose sort keys clash may take several rows; merging adds them up.
    each = np.flatnonzero(new)
    first = np.flatnonzero(changed[each])
    at = order[each[first]]
    ends = np.append(first, len(each)).astype(np.int32)
    counts = np.diff(np.append(each, len(order))).astype(np.int32)
    parts = np.stack([w[at] for w in prefix], axis=1).ravel() if prefix else np.zeros(0, dtype=np.uint64)
    columns = {
        "lang": pa.array(names).take(pa.array(lang[at])),
        "prefix": pa.ListArray.from_arrays(np.arange(len(at) + 1, dtype=np.int32) * len(prefix), parts.view(np.int64)),
        "segment": pa.array(segment[at]),
        "words": pa.ListArray.from_arrays(ends, word[each].view(np.int64)),
        "counts": pa.ListArray.from_arrays(ends, counts),
    }
    if texts is not None:
        columns["texts"] = pa.ListArray.from_arrays(ends, texts.take(pa.array(order[each])))
    return pa.RecordBatch.from_pydict(columns)


def _count(docs: DataFrame, frequent: Frequent | None = None, most: int = 1_000_000) -> DataFrame:
    """Stripes of the words in ``docs`` (``lang``, ``text``), with their texts, or of the phrases one word longer than the ``frequent`` ones.

    Tasks add up about ``most`` of them at a time.
    """
    shared = docs.sparkSession.sparkContext.broadcast(frequent) if frequent is not None else None

    def longer(words: np.ndarray, piece: np.ndarray, sums: np.ndarray, lang: np.ndarray) -> tuple[np.ndarray, ...]:
        """The phrases to count, word by word, with their languages and whether their prefixes are hot."""
        known = shared.value
        bit = known.places(sums, words)
        good = known.holds(bit)
        at = np.flatnonzero(good[:-1] & good[1:] & (piece[: -known.size] == piece[known.size :]))
        return *[words[at + i] for i in range(known.size + 1)], lang[at], np.isin(bit[at], known.hot)

    def flush(held: list[tuple], names: list[str]) -> Iterator[pa.RecordBatch]:
        columns = [np.concatenate(x) for x in zip(*held)]
        held.clear()
        if shared:
            *words, lang, hot = columns
            out = stripes(words, lang, hot, names, None)
        else:
            words, lang, letters, sizes = columns
            ends = np.append(0, np.cumsum(sizes)).astype(np.int32)
            named = pa.StringArray.from_buffers(len(sizes), pa.py_buffer(ends), pa.py_buffer(letters))
            out = stripes([words], lang, np.ones(len(words), dtype=bool), names, named)
        for i in range(0, out.num_rows, 50_000):
            yield out.slice(i, 50_000)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pa.RecordBatch]:
        held, size, codes = [], 0, {}
        for pdf in batches:
            langs = np.array([codes.setdefault(x, len(codes)) for x in pdf["lang"]], dtype=np.int32)
            sums = np.array([zlib.crc32(x.encode()) for x in pdf["lang"]], dtype=np.uint64)
            for first, texts in text_blocks(pdf["text"]):
                raw = np.frombuffer(b"\n".join(texts) + b"\n", dtype=np.uint8)
                blank = IS_BLANK[raw]
                starts, ends = word_edges(blank)
                of = first + np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), starts, side="right")
                letters, sizes = raw[~blank], (ends - starts).astype(np.int32)
                words = hash_letters(letters, sizes)
                # Only what is to be counted is held, so that rare phrases of many texts are added up together.
                found = longer(words, np.cumsum(IS_BREAK[raw])[starts], sums[of], langs[of]) if shared else (words, langs[of], letters, sizes)
                if len(found[0]):
                    held.append(found)
                    size += len(found[0])
                if size >= most:
                    yield from flush(held, list(codes))
                    size = 0
        if size:
            yield from flush(held, list(codes))

    return map_texts(docs.select("lang", "text"), count, STRIPES if frequent else f"{STRIPES}, texts array<string>")


def _merged(found: DataFrame, least: int) -> DataFrame:
    """Stripes added up word by word: ``(lang, phrase, a)`` for phrases found ``least`` times or more, and ``texts`` if there are any."""
    keys = ["lang", "prefix", "segment"]
    named = [c for c in found.columns if c == "texts"]
    each = found.repartition(*keys).select(*keys, F.inline(F.arrays_zip("words", "counts", *named)))
    sums = each.groupBy(*keys, "words", *named).agg(F.sum("counts").alias("a")).where(F.col("a") >= least)
    return sums.select("lang", F.concat("prefix", F.array("words")).alias("phrase"), "a", *named)


def _exact(value: Column) -> Column:
    return value.cast("decimal(20,0)")


def mine_phrases(docs: DataFrame, least: int = 30, longest: int = 4, explained: int = 80, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of 2 to ``longest`` words of each language.

    ``docs`` needs ``text`` and ``lang``; a NULL language counts as ``und``, a NULL text as empty. A-Z are lower-cased. Phrases
    do not cross line breaks or any of ``.,;:!?``. A phrase found ``a`` times, ``least`` or more, is cut in two where its parts, found
    ``l`` and ``r`` times, are most frequent (ties: the first such cut); its ``score`` is ``a / (l + r)`` in
    units of 1/2,000,000, rounded down. Phrases go if ``explained`` percent of their occurrences or more lie in one longer phrase.

    Returns ``(lang, rank, phrase, a, l, r, n, score)``, ``n`` being the words of the language; ranks go by score, then
    ``a``, then phrase. Repeated rows count each time; an empty table gives no rows.
    """
    docs = docs.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), "text")
    first = written(_count(docs), "phrase-word-stripes")
    totals = first.groupBy("lang").agg(F.sum(F.aggregate("counts", F.lit(0).cast("long"), lambda a, b: a + b)).alias("n"))
    total = totals.agg(F.sum("n")).first()[0] or 0
    words = written(_merged(first, least), "phrase-words")
    frequent = words.drop("texts")
    counts = frequent
    for size in range(1, longest):
        frequent = written(_merged(_count(docs, Frequent.of(frequent, size, total)), least), "phrase-counts")
        counts = counts.unionByName(frequent)

    size = F.size("phrase")
    candidates = counts.where(size > 1)
    # What a longer phrase explains shows in those with one more word at either end: a phrase in a still longer one is in one of them as often.
    inner = F.array(F.slice("phrase", F.lit(1), size - 1), F.slice("phrase", F.lit(2), size - 1))
    covered = candidates.where(size > 2).select("lang", F.explode(inner).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("most"))
    whole = candidates.join(covered, ["lang", "phrase"], "left").where(
        F.col("most").isNull() | (_exact(F.col("most")) * 100 < _exact(F.col("a")) * explained)
    )
    cuts = whole.select("lang", "phrase", "a", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    cuts = cuts.select("*", F.slice("phrase", F.lit(1), F.col("k")).alias("left"), F.slice("phrase", F.col("k") + 1, size - F.col("k")).alias("right"))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("a").alias(name)), ["lang", side])
    score = F.expr("cast(cast(a as decimal(20,0)) * 2000000 div (cast(l as decimal(20,0)) + r) as long)")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")

    # Ties at the end stay until the texts, which settle them, are known.
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"))
    ahead = scored.withColumn("rank", F.rank().over(best)).where(F.col("rank") <= top).drop("rank")
    each = ahead.select("*", F.posexplode("phrase").alias("at", "word"))
    named = each.join(words.select("lang", F.col("phrase")[0].alias("word"), F.col("texts").alias("text")), ["lang", "word"])
    spelt = named.groupBy("lang", "phrase", "a", "l", "r", "score").agg(F.sort_array(F.collect_list(F.struct("at", "text"))).alias("parts"))
    spelt = spelt.withColumn("phrase", F.array_join("parts.text", " "))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = spelt.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")

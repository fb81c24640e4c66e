"""Order MinHash: document fingerprints that follow edit distance, not only shared content.

A text is seen as its k-mers of words, each numbered by occurrence, so that a repeated
k-mer counts as often as it stands there. A hash deals them into ``SKETCHES`` groups. Each
group selects its two numbered k-mers of least hash, keeps them in
the order in which they stand in the text, and hashes that pair. The fingerprint is the set of these hashes, one per group.
Moving a passage therefore changes a fingerprint although the words stay the same.
(Marcais et al., "Locality-sensitive hashing for the edit distance", 2019; dealing one hash out
to groups replaces the many hash functions there.)

Group, hash and position of a k-mer are packed in one long. Sorting these longs puts repeats of a k-mer
side by side in the order of the text, which numbers them. Repeats are then hashed again together with their number,
and a second sort puts the numbered k-mers of a group together, least hash first.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokewise.llm.words import GAP

SKETCHES = 64
K = 3
POSITION_BITS = 28
HASH_BITS = 29


def with_fingerprint(df: DataFrame, text: Column, name: str) -> DataFrame:
    """Add ``name``: the fingerprint of ``text`` as an array of ints, empty for NULL and for texts without words.

    The top six bits of each int are the group, the rest the hash of its pair.
    """
    words, kmers, first_repeats = f"{name}_words", f"{name}_kmers", f"{name}_first_repeats"
    low = (1 << POSITION_BITS) - 1

    def pack(h: Column, position: Column) -> Column:
        return F.shiftleft(F.shiftrightunsigned(h, 64 - 6 - HASH_BITS), POSITION_BITS).bitwiseOR(position.cast("long"))

    def kmer(i: Column) -> Column:
        return pack(F.xxhash64(*[F.get(F.col(words), i + j) for j in range(K)]), i)

    def repeats(i: Column) -> Column:
        """Whether the k-mer at ``i`` is the one before it again."""
        here, before = F.get(F.col(kmers), i), F.get(F.col(kmers), i - 1)
        return F.coalesce(F.shiftright(here, POSITION_BITS) == F.shiftright(before, POSITION_BITS), F.lit(False))

    def renumbered(first: Column, last: Column) -> Column:
        """The repeats of one k-mer, which stand from ``first`` to ``last``, hashed with their numbers."""
        run = F.slice(F.col(kmers), first + 1, last - first + 1)
        return F.transform(run, lambda x, number: pack(F.xxhash64(F.shiftright(x, POSITION_BITS), number), x.bitwiseAND(F.lit(low))))

    def pair(x: Column, i: Column) -> Column:
        after, before = F.get(F.col(kmers), i + 1), F.get(F.col(kmers), i - 1)
        group = F.shiftright(x, HASH_BITS + POSITION_BITS)
        first = (i == 0) | (F.shiftright(before, HASH_BITS + POSITION_BITS) != group)
        paired = F.shiftright(after, HASH_BITS + POSITION_BITS) == group
        a, b = F.shiftright(x, POSITION_BITS), F.shiftright(after, POSITION_BITS)
        forward = x.bitwiseAND(F.lit(low)) < after.bitwiseAND(F.lit(low))
        hashed = F.when(~F.coalesce(paired, F.lit(False)), F.hash(a)).when(forward, F.hash(a, b)).otherwise(F.hash(b, a))
        return F.when(first, F.shiftleft(group.cast("int"), 26).bitwiseOR(hashed.bitwiseAND(F.lit((1 << 26) - 1))))

    split = F.filter(F.split(F.coalesce(text, F.lit("")), GAP), lambda w: w != "")
    last = F.greatest(F.size(words) - K, F.lit(0))
    packed = F.when(F.size(words) > 0, F.array_sort(F.transform(F.sequence(F.lit(0), last), kmer))).otherwise(F.array().cast("array<bigint>"))
    places = F.when(F.size(kmers) > 0, F.sequence(F.lit(0), F.size(kmers) - 1)).otherwise(F.array().cast("array<int>"))
    last_repeats = F.filter(places, lambda i: repeats(i) & ~repeats(i + 1))
    singles = F.filter(F.col(kmers), lambda x, i: ~repeats(i))
    numbered = F.array_sort(F.concat(singles, F.flatten(F.zip_with(F.col(first_repeats), last_repeats, renumbered))))
    return (
        df.withColumn(words, split)
        .withColumn(kmers, packed)
        .withColumn(first_repeats, F.filter(places, lambda i: repeats(i) & ~repeats(i - 1)))
        .withColumn(kmers, F.when(F.size(first_repeats) > 0, numbered).otherwise(F.col(kmers)))
        .withColumn(name, F.filter(F.transform(F.col(kmers), pair), lambda v: v.isNotNull()))
        .drop(words, kmers, first_repeats)
    )


def as_text(fingerprint: Column) -> Column:
    """Eight hexadecimal digits per group."""
    return F.array_join(F.transform(fingerprint, lambda v: F.lower(F.lpad(F.hex(v.cast("long").bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0"))), "")


def likeness(a: Column, b: Column) -> Column:
    """Part of the groups in which two fingerprints agree, 0 to 1; two empty ones are alike."""
    most = F.greatest(F.size(a), F.size(b))
    return F.when(most == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / most).cast("double")


def range_of(df: DataFrame, key: str, ranges: int) -> Column:
    """The number of the range that holds ``key``, of at most ``ranges`` with about as many rows each."""
    found = df.approxQuantile(key, [i / ranges for i in range(1, ranges)], 0.25 / ranges) if ranges > 1 else []
    limits = sorted({min(int(x), 2**63 - 1) for x in found})
    if not limits:
        return F.lit(0)
    held = F.split(F.lit(",".join(map(str, limits))), ",").cast("array<bigint>")
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(len(limits).bit_length()))])
    # A binary search for how many limits the key reaches.
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.get(held, at + step - 1) <= F.col(key), at + step).otherwise(at))


def with_next(df: DataFrame, key: str, columns: list[str], rows_per_bucket: int = 4096, most_buckets: int = 65536) -> DataFrame:
    """Add ``next_<column>`` from the row with the next lower ``key``; after the lowest comes the highest.

    Keys are cut into ranges of about as many rows each, rows are ordered within a range, and the highest row of
    each range is repeated at the end of the range above. Only these keys, ``most_buckets`` at
    most, pass through the driver and are broadcast. Rows with equal keys follow each other.
    """
    n = df.count()
    if not n:
        return df.select("*", *[F.col(c).alias(f"next_{c}") for c in columns])
    buckets = max(1, min(most_buckets, n // rows_per_bucket))
    bucket = range_of(df, key, buckets)
    tops = sorted(df.groupBy(bucket.alias("b")).agg(F.max(key).alias("top")).collect())
    # The top row of a range also ends the range above it; that of the highest range ends the lowest.
    ends = [(r.top, tops[(i + 1) % len(tops)].b) for i, r in enumerate(tops)]
    ends = F.broadcast(df.sparkSession.createDataFrame(ends, "top bigint, ends bigint"))
    # The plain filter reaches the scan, so nothing else is computed a second time.
    repeated = df.where(F.col(key).isin([r.top for r in tops])).join(ends, F.col(key) == F.col("top")).drop("top")
    both = df.withColumn("range", bucket).withColumn("end", F.lit(0)).unionByName(
        repeated.dropDuplicates([key]).withColumnRenamed("ends", "range").withColumn("end", F.lit(1))
    )
    down = Window.partitionBy("range").orderBy("end", F.col(key).desc())
    return both.select("*", *[F.lead(c).over(down).alias(f"next_{c}") for c in columns]).where("end = 0").drop("range", "end")


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every text and an edited form of it, and tell how alike they are.

    The edited text has its last half replaced by the beginning of the next document, in falling order
    of ``doc_id``; the lowest is followed by the highest. NULL texts count as empty. One row per row of ``docs``.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    texts = with_fingerprint(texts, F.col("text"), "print")
    edited = F.concat(F.expr("left(text, cast(n_chars - n_chars div 2 as int))"), F.expr("left(next_text, cast(n_chars div 2 as int))"))
    out = with_next(texts, "doc_id", ["text", "print"]).withColumn("n_chars", F.length("text").cast("long")).withColumn("edited", edited)
    out = with_fingerprint(out.drop("text", "next_text"), F.col("edited"), "edited_print")
    return out.select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        as_text(F.col("print")).alias("fingerprint"),
        as_text(F.col("edited_print")).alias("edited_fingerprint"),
        likeness(F.col("print"), F.col("edited_print")).alias("near_edited"),
        likeness(F.col("print"), F.col("next_print")).alias("near_next"),
    )

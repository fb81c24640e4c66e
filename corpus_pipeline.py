"""Prepare a text corpus for training: identify languages, drop near duplicates, mask secrets, mix sources, pack sequences.

Each stage takes ``(spark, docs, sf_dir)`` and works on all documents that the one before kept. Its result is
written as Parquet and read again before the next stage starts, so a lost executor costs one stage
at most. All stages but the last return the columns of ``documents``.
"""

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.llm.language_id import UNKNOWN, train_language_id, with_language
from spokewise.llm.mixing import mix_sources
from spokewise.llm.ngram_join import group_near_duplicates
from spokewise.llm.packing import pack_documents
from spokewise.llm.secrets import mask_spans, scan_secrets
from spokewise.llm.words import GAP, WORD, count_words
from spokewise.session import written

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def _numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a key for each row in ``row``, the same at every read; ids may be NULL or repeat.

    Rows of stored tables are known by a 64-bit hash of their file and place in it. Others are written out with a number each.
    """
    try:
        return docs.select(*COLUMNS, F.xxhash64("_metadata.file_path", "_metadata.row_index").alias("row"))
    except AnalysisException:
        return written(docs.select(*COLUMNS, F.monotonically_increasing_id().alias("row")), "numbered")


def _few(rows: DataFrame, name: str, items: Column, most: int = 1_000_000) -> DataFrame:
    """``rows`` written out. With at most ``most`` ``items`` in all they are broadcast, so that a join doesn't shuffle the texts."""
    rows = written(rows, name)
    return F.broadcast(rows) if (rows.agg(F.sum(items)).first()[0] or 0) <= most else rows


def _by_row(docs: DataFrame) -> DataFrame:
    """Numbered ``docs`` with the row numbers in place of the ids."""
    return docs.withColumn("doc_id", F.col("row")).select(*COLUMNS)


def _with_text(docs: DataFrame, text: Column) -> DataFrame:
    """``docs`` with a changed text and its new length."""
    return docs.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Set ``lang`` to the predicted language; texts in no language (NULL, or without a letter) go."""
    found = with_language(docs.select(*COLUMNS), train_language_id(docs))
    return found.where(F.col("lang_pred") != UNKNOWN).withColumn("lang", F.col("lang_pred")).select(*COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the least id of each group of near duplicates (five-word shingles, similarity 0.8)."""
    docs = _numbered(docs)
    groups = written(group_near_duplicates(_by_row(docs), n=5, percent=80), "near-found").select(F.col("doc_id").alias("row"), "component_id")
    # Most rows are alone in their group; only the others need their ids compared. A group is named after one of its rows.
    # No join is on the group, which may hold a large part of all rows.
    others = groups.where("row != component_id")
    named = others.unionByName(others.select(F.col("component_id").alias("row"), "component_id").distinct())
    named = written(named.join(docs.select("row", "doc_id"), "row"), "near-named")
    # A NULL id comes after all others.
    kept = named.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row"))["row"].alias("row"))
    dropped = named.select("row").join(kept, "row", "left_anti")
    return docs.join(_few(dropped, "near-dropped", F.lit(1)), "row", "left_anti").select(*COLUMNS)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Overwrite credentials with asterisks; all documents stay."""
    docs = _numbered(docs)
    spans = scan_secrets(_by_row(docs)).where(F.size("spans") > 0).select(F.col("doc_id").alias("row"), "spans")
    found = docs.join(_few(spans, "mask-spans", F.size("spans")), "row", "left")
    return _with_text(found, F.when(F.col("spans").isNull(), F.col("text")).otherwise(mask_spans(F.col("text"), F.col("spans"))))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and sample documents so that sources reach their weights.

    A document taken twice is two rows. The one in which a source's last pass ends is cut after the words still wanted.
    """
    docs = _numbered(docs)
    # Row numbers depend on where the documents are stored; the mix must not.
    content = docs.select(F.col("row").alias("doc_id"), "source", "text", F.xxhash64("doc_id", "text").alias("content"))
    taken = mix_sources(content, count_words(F.col("text")), order=F.col("content")).select(F.col("doc_id").alias("row"), "size", "taken")
    taken = written(taken.where("taken > 0"), "mix-taken")
    copies = F.explode(F.sequence(F.lit(1), F.ceil(F.col("taken") / F.col("size")).cast("int")))
    found = docs.join(taken, "row").select(*COLUMNS, "size", "taken", copies.alias("copy"))
    left = F.col("taken") - (F.col("copy") - 1) * F.col("size")
    # Each word with the white space before it, so that what stays of a text stays unchanged.
    words = F.regexp_extract_all("text", F.lit(f"(?:{GAP})?{WORD}"), F.lit(0))
    first_words = F.array_join(F.slice(words, F.lit(1), left.cast("int")), "")
    return _with_text(found, F.when(left >= F.col("size"), F.col("text")).otherwise(first_words))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack everything into training sequences, one row per piece."""
    return pack_documents(docs)


STAGES = [
    ("identify_languages", identify_languages),
    ("drop_near_duplicates", drop_near_duplicates),
    ("mask_secrets", mask_secrets),
    ("mix_to_weights", mix_to_weights),
    ("pack_sequences", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name)
    return docs

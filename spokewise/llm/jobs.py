"""Entry points ``(spark, data_dir)`` that run each operator over its whole table with production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.llm import fingerprints, language_id, line_quality, maxent_lm, mixing, ngram_join, packing, phrases, quality, runs, secrets, sharding
from spokewise.llm.words import count_words


def _read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document, with counts per kind and a digest of the pattern matches."""
    found = secrets.scan_secrets(_read(spark, data_dir, "documents"))

    def of(kind: str):
        return F.size(F.filter("base_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", of("assign"), of("access"), of("hex"),
        F.sha2(secrets.listed(F.col("base_spans")), 256).alias("base_sha256"),
        secrets.listed(F.col("spans")).alias("spans"), "n_live", "n_examples",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix of all sources, weighted 3, 1, 2 in turn, takes from each document."""
    return mixing.mix_sources(_read(spark, data_dir, "documents"), count_words(F.col("text")))


def edit_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited form, with their likeness."""
    return fingerprints.fingerprint_edits(_read(spark, data_dir, "documents"))


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """A shard and slot for every document, equal texts together, row counts at most one apart."""
    text = F.coalesce("text", F.lit(""))
    rows = _read(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("text_hash")
    )
    placed = sharding.assign_shards(rows, F.struct("text_hash", "size", "text_crc32"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard")
    )


def training_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens, one row per piece."""
    return packing.pack_documents(_read(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality statistics and verdict of every document."""
    return quality.judge_quality(_read(spark, data_dir, "documents"), _read(spark, data_dir, "labels"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones."""
    docs = _read(spark, data_dir, "documents").select("doc_id", "text", "lang")
    docs = docs.withColumn("held_out", language_id.held_out(F.col("doc_id"), 5))
    model = language_id.train_language_id(docs.where("not held_out"))
    return language_id.with_language(docs.drop("lang"), model).select("doc_id", "held_out", "lang_pred", "score")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their word triples."""
    return ngram_join.group_near_duplicates(_read(spark, data_dir, "documents"), n=3, percent=90)


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probabilities of every document under models that learn from nine tenths of them."""
    docs = _read(spark, data_dir, "documents").select("doc_id", "text")
    test = language_id.held_out(F.col("doc_id"), 10)
    scored = maxent_lm.score_documents(docs, docs.where(~test))
    return scored.select("doc_id", test.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def common_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of two to four words in each language."""
    return phrases.mine_phrases(_read(spark, data_dir, "documents"))


def repeated_runs(docs: DataFrame) -> DataFrame:
    """How many runs each text has, the longest of them, and digests of all runs and of the text without repeats."""
    found = runs.collapse_repeats(docs)
    # The longest run; of equal ones the first, then the one with the least period.
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    rows = F.transform("runs", lambda r: F.concat_ws(",", *[r[c].cast("string") for c in ("start", "length", "period")]))
    lines = F.array_join(F.transform(rows, lambda r: F.concat(r, F.lit("\n"))), "")
    return found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), longest.alias("longest"), lines.alias("lines"), "collapsed").select(
        "doc_id", "n_runs", (-F.col("longest.start")).alias("start"), "longest.length", (-F.col("longest.period")).alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2("lines", 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def line_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How good every document is, learned from the lines of three quarters of the labelled ones."""
    docs, labels = _read(spark, data_dir, "documents"), _read(spark, data_dir, "labels")
    test = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = line_quality.train_line_quality(docs, labels.where(~test))
    scored = line_quality.score_lines(docs, model)
    return scored.select("doc_id", test.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))

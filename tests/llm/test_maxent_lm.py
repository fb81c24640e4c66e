import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from spokewise.llm import maxent_lm


def tokens(text):
    return (text or "").encode().lower().split() + ["end"]


def test_base_scores_match_plain_counts(documents):
    rows = [(i, t) for i, t in enumerate(["the cat sat", "The dog sat\nsat", None, "", "unseen words the", "\u00c9t\u00e9 caf\u00e9 " * 50])]
    df = documents(rows)
    counts = Counter(w for i, t in rows if i != 4 for w in tokens(t))
    n, v = sum(counts.values()), len(counts)
    found = {r.doc_id: r for r in maxent_lm.score_documents(df, df.where("doc_id != 4")).collect()}
    for i, t in rows:
        want = sum(math.log10((counts[w] + 0.1) / (n + 0.1 * (v + 1))) for w in tokens(t))
        r = found[i]
        assert r.base_score == pytest.approx(want) and r.train_tokens == n
        assert (r.n_tokens, r.n_known) == (len(tokens(t)), sum(w in counts for w in tokens(t)))


def test_context_helps_on_held_out_texts(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    test = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    scores = maxent_lm.score_documents(docs.where(test), docs.where(~test))
    base, model, n = scores.agg(F.sum("base_score"), F.sum("score"), F.sum("n_tokens")).first()
    assert model / n > base / n + 0.05


def gain(df):
    scores = maxent_lm.score_documents(df, df)
    base, model, n = scores.agg(F.sum("base_score"), F.sum("score"), F.sum("n_tokens")).first()
    return (model - base) / n


def test_the_word_three_back_counts(documents):
    # In repeats of three random words, the last two tell nothing about the next one.
    assert gain(documents([(i, " ".join("ab"[i >> k & 1] for k in range(3)) + " ") for i in range(8)]).selectExpr("doc_id", "repeat(text, 20000) text")) > 0.05


def test_thirty_frequent_words_have_classes_of_their_own():
    counts = np.arange(30, 0, -1)
    words = np.arange(1, 31)
    known = maxent_lm.Vocabulary(words[: maxent_lm.HEAD], *[counts] * 4)
    assert len(set(maxent_lm.classes_of(words.view(np.uint64), np.full(30, maxent_lm.CLASSES - 1), known))) == 30


def test_empty_tables_and_repeated_rows(documents):
    df = documents([(1, "a b"), (1, "a b")])
    assert maxent_lm.score_documents(df, df).count() == 2
    assert [r.n_known for r in maxent_lm.score_documents(df, df.where("false")).collect()] == [0, 0]
    assert maxent_lm.score_documents(df.where("false"), df).count() == 0

from collections import Counter

import numpy as np
import pytest

from spokewise.llm import quality


def counted(text):
    words = (text or "").encode().split()
    windows = Counter(zip(words, words[1:], words[2:]))
    hit = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if x.encode().split()]
    return (
        len(words), sum(len(w.decode()) for w in words), sum(c in "#*$%&|<>" for c in text or ""), sum(x in lines[:i] for i, x in enumerate(lines)), len(hit),
    )


TEXTS = [None, "", " \n\t", "a", "a b c a b c", "x x x x", "é# $b\n\né# $b\r\né# $b", "same line\nsame line\n\nother\nsame line", "a b\u00a0c d e a b\u00a0c d"]


@pytest.mark.parametrize("text", TEXTS)
def test_statistics_match_plain_counts(text):
    assert quality.text_statistics(text)[:5] == counted(text)


def test_forest_sets_outliers_apart():
    rng = np.random.default_rng(0)
    x = rng.normal(0, 1, (600, 3))
    forest = quality.IsolationForest(x)
    assert forest.score(np.full((1, 3), 8.0))[0] > np.quantile(forest.score(x), 0.99)


def test_junk_goes_and_good_texts_stay(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.01/{t}.parquet") for t in ("documents", "labels"))
    judged = quality.judge_quality(docs, labels).join(labels, "doc_id").where("not base_failed").toPandas()
    kept = judged.groupby("quality")["kept"].mean()
    assert kept[1] > 0.96 and kept[0] < 0.3


def test_no_labels_and_empty_tables(spark, documents):
    none = spark.createDataFrame([], "doc_id long, quality int")
    df = documents([(1, " ".join(f"w{i}" for i in range(60))), (2, None), (3, "word " * 60)])
    assert {r.doc_id: r.kept for r in quality.judge_quality(df, none).collect()} == {1: True, 2: False, 3: False}
    assert quality.judge_quality(df.where("false"), none).count() == 0


def test_every_good_document_counts(spark, documents):
    # Made-up texts: one in fifty good ones is full of symbols, too many to lose.
    texts = [" ".join(f"{'#$%' if i % 50 == 0 else 'w'}{i}x{k}" for k in range(60)) for i in range(3000)]
    df = documents(list(enumerate(texts)))
    labels = df.selectExpr("doc_id", "1 AS quality")
    rates = spark.createDataFrame([(i, *[float(i)] * 6) for i in range(30000)], ["draw", *quality.RATES])
    forest = quality.IsolationForest(rates)
    # Each of 30,000 rows is in one of the 100 trees.
    assert forest.copies == 1 and forest.rows == 300
    kept = quality.judge_quality(df, labels).where("kept").count()
    assert 2970 <= kept <= 3000

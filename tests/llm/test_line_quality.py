import itertools
import zlib

import numpy as np
import pytest

from spokewise.llm import line_quality as lq


def by_enumeration(score, change, first):
    """Probabilities from the sum over all labellings."""
    n = len(score)
    total, good, pairs = 0.0, np.zeros(n), np.zeros((2, 2))
    for labels in itertools.product((0, 1), repeat=n):
        later = [i for i in range(1, n) if not first[i]]
        weight = np.exp(sum(s * y for s, y in zip(score, labels)) + sum(change[labels[i - 1], labels[i]] for i in later))
        total += weight
        good += weight * np.array(labels)
        for i in later:
            pairs[labels[i - 1], labels[i]] += weight
    return good / total, pairs / total


@pytest.mark.parametrize("firsts", [[0], [0, 1, 2], [0, 4], [0, 1, 7]])
def test_chain_sums_match_enumeration(firsts):
    rng = np.random.default_rng(len(firsts))
    first = np.zeros(9, dtype=bool)
    first[firsts] = True
    score, change = rng.normal(0, 2, 9), rng.normal(0, 1, (2, 2))
    found, pairs = lq.chain_sums(score, change, first)
    good, expected = by_enumeration(score, change, first)
    assert np.allclose(found, good) and np.allclose(pairs, expected)


def test_a_text_gets_the_same_lines_alone_and_among_others():
    texts = [b"", b"One line.", b"a b c\n\na b c\na b c d\r\n", "é | x\nSHOUT!!".encode(), b"\n"]
    together = lq.describe_lines(texts)
    alone = [lq.describe_lines([t]) for t in texts]
    assert together.sizes.tolist() == [len(x) for t in texts for x in t.split(b"\n")]
    assert np.allclose(together.features, np.concatenate([x.features for x in alone]))
    assert together.first.sum() == len(texts)


def test_held_out_documents_are_told_apart(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    held_out = {r.doc_id: r.quality for r in labels.collect() if zlib.crc32(str(r.doc_id).encode()) % 4 == 2}
    model = lq.train_line_quality(docs, labels.where("crc32(cast(doc_id as string)) % 4 != 2"))
    scores = {r.doc_id: r.score for r in lq.score_lines(docs, model).collect()}
    assert len(scores) == docs.count() and all(0 <= s <= 1 for s in scores.values())
    right = np.mean([(scores[i] >= 0.7) == (quality == 1) for i, quality in held_out.items()])
    kept = np.mean([scores[i] >= 0.7 for i, quality in held_out.items() if quality == 1])
    assert right > 0.97 and kept > 0.98


def test_odd_rows_and_missing_labels(spark, documents):
    docs = documents([(1, None), (2, ""), (3, "a\n" * 40_000), (4, "x " * 300_000), (4, "x " * 300_000), (None, "a")])
    labels = spark.createDataFrame([(1, 1), (2, None), (3, 1)], "doc_id long, quality int")
    for known, score in ((labels, 1.0), (labels.where("false"), 0.5)):
        assert [r.score for r in lq.score_lines(docs, lq.train_line_quality(docs, known)).collect()] == [score] * 6
    both = spark.createDataFrame([(1, 1), (3, 0), (3, 0), (4, 1)], "doc_id long, quality int")
    found = lq.score_lines(docs, lq.train_line_quality(docs, both)).collect()
    assert len(found) == 6 and all(0 <= r.score <= 1 for r in found)
    assert lq.score_lines(docs.where("false"), lq.train_line_quality(docs.where("false"), both)).count() == 0

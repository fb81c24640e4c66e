import hashlib

from pyspark.sql import functions as F

from spokewise.llm import fingerprints


def likeness(documents, a, b):
    df = documents([(1, a)]).select(F.col("text").alias("a"), F.lit(b).alias("b"))
    df = fingerprints.with_fingerprint(fingerprints.with_fingerprint(df, F.col("a"), "x"), F.col("b"), "y")
    return df.select(fingerprints.likeness(F.col("x"), F.col("y"))).first()[0]


def test_order_matters_and_small_edits_do_not(documents):
    words = [f"w{i}" for i in range(400)]
    text = " ".join(words)
    assert likeness(documents, text, text) == 1.0
    edited = likeness(documents, text, " ".join(words[:200] + ["new"] + words[201:]))
    moved = likeness(documents, text, " ".join(words[200:] + words[:200]))
    assert edited > 0.9 and 0.2 < moved < edited
    assert likeness(documents, text, " ".join(f"v{i}" for i in range(400))) == 0.0


def test_repeats_count_by_occurrence(documents):
    assert likeness(documents, "a b c", "a b c a b c") < 1.0
    passage = " ".join(f"w{i}" for i in range(40)) + " "
    assert likeness(documents, passage * 3, passage * 50) < 0.5
    assert likeness(documents, "a b c " * 50 + "x y z " * 50, "x y z " * 50 + "a b c " * 50) < 0.9
    assert likeness(documents, "", " \n") == 1.0 and likeness(documents, "", "a") == 0.0


def test_edited_texts_follow_falling_ids(documents):
    texts = {5: "fünf " * 9, 900: None, 17: "seventeen", 18: "", 1_000_000: "😀" * 7, -3: "x y z " * 500, 2**63 - 1: "last", -(2**63): "first"}
    found = {r.doc_id: r for r in fingerprints.fingerprint_edits(documents(list(texts.items()))).collect()}
    order = sorted(texts, reverse=True)
    for a, b in zip(order, order[1:] + order[:1]):
        text, after = texts[a] or "", texts[b] or ""
        half = len(text) // 2
        edited = text[: len(text) - half] + after[:half]
        assert (found[a].n_chars, found[a].edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())


def test_many_ranges_agree_with_one(documents):
    df = documents([(i * i, f"t{i}") for i in range(50)]).select("doc_id", "text")
    one, many = (sorted(fingerprints.with_next(df, "doc_id", ["text"], rows_per_bucket=n).collect()) for n in (1000, 3))
    assert one == many and {r.doc_id: r.next_text for r in one} == {i * i: f"t{(i - 1) % 50}" for i in range(50)}
    assert fingerprints.with_next(df.where("false"), "doc_id", ["text"]).count() == 0


def test_one_far_id_leaves_ranges_even(documents):
    df = documents([(i, "t") for i in range(400)] + [(2**62, "far")])
    counts = [r["count"] for r in df.groupBy(fingerprints.range_of(df, "doc_id", 4).alias("range")).count().collect()]
    assert len(counts) == 4 and max(counts) < 150

"""All credentials here are made up for the tests."""

import re
import time

from pyspark.sql import functions as F

from spokewise.llm import secrets

PATTERNS = (
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 6),
    ("access", re.compile("AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile("[0-9a-f]+"), 0, 24),
)
PREFIXED = "ghp_" + "Ab1" * 12


def expected(text):
    spans = [(m.start(), i, k, m.end()) for i, (k, p, g, least) in enumerate(PATTERNS) for m in p.finditer(text or "") if len(m[g]) >= least]
    return [f"{k}:{a}:{b}" for a, _, k, b in sorted(spans)]


def listed(df, column="base_spans"):
    rows = df.select("doc_id", secrets.listed(F.col(column)).alias("s")).collect()
    return {r.doc_id: r.s.split(",") if r.s else [] for r in rows}


def test_positions_match_a_plain_search(documents):
    texts = [
        None, "", "no secrets", 'é😀 token = "abcdef123"  PASSWORD:hunter22, secret=abc secret=abcdef',
        "AKIA" + "Z" * 16 + " AKIAX", "f" * 23 + " " + "0" * 24, "token=" + "a1" * 20, "password=password=abcdefgh", ("x" * 50 + " api_key='q1w2e3r4' ") * 400,
    ]
    found = listed(secrets.scan_secrets(documents(list(enumerate(texts)))))
    assert found == {i: expected(t) for i, t in enumerate(texts)}


def test_widely_held_keys_are_examples(documents):
    rows = [(i, f"see {PREFIXED} here", f"owner{i}") for i in range(3)] + [(9, "mine: " + PREFIXED[::-1].replace("_phg", "") + " ghp_" + "Zz9" * 12, "owner0")]
    result = secrets.scan_secrets(documents(rows))
    spans = listed(result, "spans")
    assert [spans[i] for i in range(3)] == [[]] * 3 and [s.split(":")[0] for s in spans[9]] == ["prefixed"]
    assert {r.doc_id: (r.n_live, r.n_examples) for r in result.collect()} == {0: (0, 1), 1: (0, 1), 2: (0, 1), 9: (1, 0)}


def test_long_logins_and_whole_private_keys(documents):
    line, begin, end = "Ab1+" * 16, "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    headers = "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,0123ABCD\n\n"
    found = [
        f"://{'u' * 70}:{'Zx' * 45}@", "\n".join([begin, *[line] * 3000, end]), f"{begin}\\n{line}\\n{line}\\n{end}",
        f"{begin}\n{headers}{line}\n{end}", f"{begin}\n{headers}{line}", f"{begin}\n{line}",
    ]
    spans = listed(secrets.scan_secrets(documents([(i, f"see {t}, he said") for i, t in enumerate(found)])), "spans")
    kinds = ["url_login"] + ["private_key"] * 5
    assert all(f"{kind}:4:{4 + len(t)}" in spans[i] for i, (kind, t) in enumerate(zip(kinds, found)))


def test_repeated_rows_null_sources_and_empty_tables(documents):
    rows = [(1, "token=abcdefgh", None)] * 2
    assert secrets.scan_secrets(documents(rows)).count() == 2
    assert secrets.scan_secrets(documents(rows).where("false")).count() == 0


def test_masking_keeps_lengths(documents):
    df = documents([(1, "é token=abcdefgh end")])
    joined = df.join(secrets.scan_secrets(df), "doc_id").select(secrets.mask_spans(F.col("text"), F.col("spans")).alias("t"))
    assert joined.first().t == "é " + "*" * 14 + " end"


def test_many_matches_in_one_text_are_quick(spark, documents):
    # Made-up hashes, some of them within assignments.
    text = " ".join(f"é{i:032x}" if i % 3 else f"token={i:032x}" for i in range(100_000))
    df = documents([(1, text), (2, "é")])
    began = time.monotonic()
    spans = secrets.scan_secrets(df)
    masked = {r.doc_id: r.t for r in df.join(spans, "doc_id").select("doc_id", secrets.mask_spans(F.col("text"), F.col("spans")).alias("t")).collect()}
    assert time.monotonic() - began < 60
    assert masked == {1: " ".join("é" + "*" * 32 if i % 3 else "*" * 38 for i in range(100_000)), 2: "é"}
    assert listed(spans)[1] == expected(text)


def test_overlapping_spans_are_masked_whole(documents):
    texts = ["0123456789abcdef01234567api_key=" + "f" * 30 + " é", "secret=AKIA" + "B" * 16 + "AKIA", "a://me:password=abcdefg@host é"]
    df = documents(list(enumerate(texts)))
    found = df.join(secrets.scan_secrets(df), "doc_id").select("doc_id", "text", "spans", secrets.mask_spans(F.col("text"), F.col("spans")).alias("t")).collect()
    for r in found:
        hidden = {i for s in r.spans for i in range(s.start, s.end)}
        assert r.t == "".join("*" if i in hidden else c for i, c in enumerate(r.text)) and hidden

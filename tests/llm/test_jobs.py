"""The columns that the jobs derive from the operators' results, against plain Python over a whole table."""

import hashlib
import re
import zlib
from collections import defaultdict

import pytest

from spokewise.llm import jobs
from test_runs import expected as expected_runs
from test_secrets import expected as expected_secrets


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/odd"


@pytest.fixture(scope="module")
def texts(spark, data_dir):
    return {r.doc_id: r.text for r in spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text").collect()}


def crc(value):
    return zlib.crc32(str(value).encode())


def test_secret_counts_and_digests(spark, data_dir, texts):
    found = {r.doc_id: r for r in jobs.secret_scan(spark, data_dir).collect()}
    assert found.keys() == texts.keys()
    for i, text in texts.items():
        spans, r = expected_secrets(text), found[i]
        assert [r.n_assign, r.n_access, r.n_hex] == [sum(s.startswith(k) for s in spans) for k in ("assign", "access", "hex")]
        assert r.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest() and set(spans) <= {*r.spans.split(","), ""}


def test_run_digests(spark, data_dir, texts):
    found = {r.doc_id: r for r in jobs.repeated_runs(spark.read.parquet(f"{data_dir}/documents.parquet")).collect()}
    for i, text in texts.items():
        runs, left = expected_runs(text)
        a, n, q = min(runs, key=lambda x: (-x[1], x[0], x[2]), default=(None, None, None))
        digests = [hashlib.sha256(x.encode()).hexdigest() for x in ("".join("%d,%d,%d\n" % x for x in runs), left)]
        assert tuple(found[i]) == (i, len(runs), a, n, q, n and 1000 * n // q, *digests)


def test_sizes_of_the_mix(spark, data_dir, texts):
    rows = jobs.source_mix(spark, data_dir).collect()
    assert {r.doc_id: r.size for r in rows} == {i: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in texts.items()}
    targets = defaultdict(set)
    for r in rows:
        targets[r.source_size].add(r.target)
        assert 0 <= r.taken <= 2 * r.size
    assert all(max(t) <= 2 * size for size, t in targets.items())


def test_shards_number_their_rows(spark, data_dir, texts):
    rows = jobs.balanced_shards(spark, data_dir).collect()
    slots = defaultdict(list)
    for r in rows:
        raw = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32, r.law, r.grown_shard) == (len(raw) + 1, zlib.crc32(raw), "rows", None)
        slots[r.shard].append(r.slot)
    assert len(rows) == len(texts) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1 and set(slots) == set(range(16))


def test_held_out_documents(spark, data_dir, texts):
    for job, parts, rest in ((jobs.document_languages, 5, 0), (jobs.line_quality_scores, 4, 2)):
        rows = job(spark, data_dir).collect()
        assert {r.doc_id: r.held_out for r in rows} == {i: crc(i) % parts == rest for i in texts}
        assert all(0 <= r.score <= 1 for r in rows)
    assert all(r.predicted == (r.score >= 0.7) for r in rows)

"""The credential and all texts here are made up for the tests."""

import random

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed, n=120):
    rng = random.Random(seed)
    return " ".join(rng.choice("the house garden river and over quiet evening walked slowly old stone bridge with light".split()) + str(rng.randrange(90)) * (i % 5 == 0) for i in range(n))


@pytest.fixture
def docs(spark):
    texts = [prose(i) for i in range(12)]
    texts += [texts[0], texts[1] + " more", None, "12345 !!", texts[2] + ' token = "a1b2c3d4e5"']
    return spark.createDataFrame([(i, t, "en", f"s{i % 3}", len(t or "")) for i, t in enumerate(texts)], SCHEMA)


def ids(df):
    return sorted(r.doc_id for r in df.collect())


def test_filters_keep_clean_documents(spark, docs):
    known = pipeline.identify_languages(spark, docs, "")
    assert ids(known) == [i for i in range(17) if i not in (14, 15)] and known.columns == pipeline.COLUMNS
    assert ids(pipeline.drop_near_duplicates(spark, known, "")) == list(range(12))
    again = known.unionByName(known.where("doc_id = 5"))
    assert ids(pipeline.drop_near_duplicates(spark, again, "")) == list(range(12))


def test_secrets_are_masked(spark, docs):
    masked = {r.doc_id: r for r in pipeline.mask_secrets(spark, docs, "").collect()}
    before = {r.doc_id: r for r in docs.collect()}
    assert "a1b2c3d4e5" not in masked[16].text and len(masked[16].text) == masked[16].n_chars == before[16].n_chars
    assert all(masked[i] == before[i] for i in range(14))


def test_mix_repeats_and_cuts_documents(spark, docs):
    mixed = pipeline.mix_to_weights(spark, docs.where("text is not null"), "").collect()
    words = {r.doc_id: len(r.text.split()) for r in docs.collect() if r.text}
    assert abs(sum(len(r.text.split()) for r in mixed) - 1.5 * sum(words.values())) <= 3
    assert all(r.n_chars == len(r.text) for r in mixed)


def test_mix_does_not_depend_on_where_documents_are_stored(spark, tmp_path, docs):
    found = []
    for parts in (1, 3):
        docs.repartition(parts).write.parquet(str(tmp_path / f"docs{parts}"))
        mixed = pipeline.mix_to_weights(spark, spark.read.parquet(str(tmp_path / f"docs{parts}")), "")
        found.append(sorted((r.doc_id, r.text or "") for r in mixed.collect()))
    assert found[0] == found[1]


def test_cut_documents_keep_their_line_breaks(spark):
    texts = ["\n" + prose(i).replace(" ", "\n  ") for i in range(5)]
    docs = spark.createDataFrame([(i, t, "en", f"s{i}", len(t)) for i, t in enumerate(texts)], SCHEMA)
    mixed = pipeline.mix_to_weights(spark, docs, "").collect()
    assert all(texts[r.doc_id].startswith(r.text) for r in mixed) and any(r.text != texts[r.doc_id] for r in mixed)


@pytest.mark.parametrize("stored", [False, True])
def test_missing_and_repeated_ids_keep_their_texts(spark, tmp_path, stored):
    texts = [prose(i) for i in range(4)] + [prose(9) + ' token = "a1b2c3d4e5"']
    docs = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in zip([None, None, 7, 7, 7], texts)], SCHEMA)
    if stored:
        docs.repartition(2).write.parquet(str(tmp_path / "docs"))
        docs = spark.read.parquet(str(tmp_path / "docs"))
    assert sorted(r.text for r in pipeline.drop_near_duplicates(spark, docs, "").collect()) == sorted(texts)
    masked = [r.text for r in pipeline.mask_secrets(spark, docs, "").collect()]
    assert set(texts[:4]) < set(masked) and not any("a1b2c3d4e5" in t for t in masked)
    assert {r.text for r in pipeline.mix_to_weights(spark, docs, "").collect()} >= set(texts[:4])


def test_whole_run_and_empty_stages(spark, data_root, docs):
    packed = pipeline.run(spark, f"{data_root}/sf0.001")
    assert packed.count() > 0 and "sequence_id" in packed.columns
    for _, stage in pipeline.STAGES:
        assert stage(spark, docs.where("false"), "").count() == 0

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def documents(spark):
    """Builds a documents table from ``(doc_id, text)`` or ``(doc_id, text, source)`` rows, spread over several partitions."""

    def build(rows, lang=None):
        full = [(r[0], r[1], lang, r[2] if len(r) > 2 else "a", len(r[1] or "")) for r in rows]
        return spark.createDataFrame(full, DOCUMENTS).repartition(3)

    return build


@pytest.fixture(scope="session")
def sample(spark, data_root):
    return spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")

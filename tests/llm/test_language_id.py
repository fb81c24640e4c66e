from pyspark.sql import functions as F

from spokewise.llm import language_id


def test_held_out_accuracy(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    test = language_id.held_out(F.col("doc_id"), 5)
    model = language_id.train_language_id(docs.where(~test))
    found = language_id.with_language(docs.where(test).select("doc_id", "text", F.col("lang").alias("true")), model)
    right, n = found.agg(F.avg((F.col("lang_pred") == F.col("true")).cast("int")), F.count("*")).first()
    assert right > 0.97 and n > 100
    assert found.where("score < 0 or score > 1").count() == 0


def test_texts_without_letters_and_missing_models(documents):
    df = documents([(1, None), (2, ""), (3, "123 !?"), (4, "the house and the garden"), (5, "das haus und der garten"), (6, "\u00bd \u00b2 12 \u2167")], lang="en")
    model = language_id.train_language_id(df)
    assert {r.doc_id: r.lang_pred for r in language_id.with_language(df, model).collect()} == {1: "und", 2: "und", 3: "und", 4: "en", 5: "en", 6: "und"}
    assert language_id.train_language_id(df.where("false")) is None
    clash = df.withColumn("score", F.lit("own")).withColumn("lang_pred", F.lit("own"))
    assert {(r.lang_pred, r.score) for r in language_id.with_language(clash, None).collect()} == {("und", 0.0)}


def test_families_come_first(documents):
    words = {"de": "der die und nicht haus", "nl": "het een en niet huis", "es": "el la y no casa", "pt": "o uma e casa"}
    rows = [(i * 4 + j, " ".join([w] * (3 + i % 5)), lang) for i in range(12) for j, (lang, w) in enumerate(words.items())]
    df = documents(rows).withColumn("lang", F.col("source"))
    model = language_id.train_language_id(df)
    assert model.families.classes == ["germanic", "romance"] and model.languages["germanic"].classes == ["de", "nl"]
    assert language_id.with_language(df, model).where("lang_pred != lang").count() == 0

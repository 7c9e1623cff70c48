import os

from pyspark.sql import functions as F

from bioscope.llm import languages, toxicity
from tests.llm.rows import ODD_TEXTS, documents


def test_languages_on_held_out_documents(spark, release_small):
    docs = spark.read.parquet(os.path.join(release_small, "documents.parquet")).select("doc_id", "lang")
    found = languages.document_languages(spark, release_small).join(docs, "doc_id").where("held_out and lang is not null")
    right = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97


def test_filters_return_every_language_with_a_gram():
    words = {"aa": "abc abd", "bb": "abc xyz", "cc": "xyz"}
    filters = languages.LanguageFilters.fit({k: languages.grams(v).tolist() for k, v in words.items()})
    found = filters.masks[languages.positions(languages.grams("abc"))]
    assert set((found[0] & found[1] & found[2]).ravel().tolist()) == {0b11000000}
    assert filters.predict("xyz xyz abd")[0] == "bb" and filters.predict("12 34 !") == ("und", 0.0)


def test_languages_of_odd_texts(spark):
    docs = documents(spark, ODD_TEXTS, clashing=True)
    nothing = languages.fit(docs.select("text", F.lit(None).cast("string").alias("lang")))
    assert {r.lang_pred for r in languages.identify(docs, nothing, ["doc_id"]).collect()} == {"und"}
    one = languages.fit(docs.select("text", F.lit("xx").alias("lang")))
    got = {r.doc_id: r.lang_pred for r in languages.identify(docs, one, ["doc_id"]).collect()}
    assert got == {i: "xx" if any(c.isalpha() for c in t or "") else "und" for i, t in enumerate(ODD_TEXTS)}


def test_sentences_are_located_from_document_labels(spark):
    # Made-up texts: one harmless-looking word marks the documents labelled toxic.
    texts = [f"The boat {i} is late. {'You absolute vogon!' if i % 4 == 0 else 'You are kind.'} It rains in town {i % 7}." for i in range(400)]
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)] + [(301, None)], "doc_id long, toxic int")
    model = toxicity.fit(docs, labels)
    for r in toxicity.scored(docs.where("doc_id >= 300"), model, ["doc_id", "text"]).collect():
        assert (r.score >= 0.3) == (r.doc_id % 4 == 0)
        assert [r.text[s.start:s.end].strip() for s in r.offending] == (["You absolute vogon"] if r.doc_id % 4 == 0 else [])
    odd = toxicity.scored(documents(spark, ODD_TEXTS, clashing=True), model, ["doc_id"]).collect()
    assert all(0 <= r.score <= 1 for r in odd) and odd[0].score == odd[1].score == 0


def test_unlabelled_documents_give_a_harmless_model(spark):
    docs = documents(spark, ["text"])
    model = toxicity.fit(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert toxicity.scored(docs, model, []).first().score < 0.01


def test_toxic_documents_are_found_on_held_out_ones(spark, release_small):
    folder = os.path.join(os.path.dirname(release_small), "sf0.1")
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet")).where("toxic is not null")
    found = toxicity.document_toxicity(spark, folder).where("held_out").join(labels, "doc_id")
    recall, alarms = found.agg(F.avg(F.when(F.col("toxic") == 1, F.col("predicted"))), F.avg(F.when(F.col("toxic") == 0, F.col("predicted")))).first()
    assert recall > 0.8 and alarms < 0.02

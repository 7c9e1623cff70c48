import os

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_columns_and_take_effect(spark, release_odd):
    docs = spark.read.parquet(os.path.join(release_odd, "documents.parquet"))
    sizes = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = corpus_pipeline.stored(stage(spark, docs, release_odd), "test-stage")
        assert [f.name for f in out.schema] == docs.columns and dict(out.dtypes) == dict(docs.dtypes), name
        docs = out
        sizes.append(docs.count())
    assert sizes[0] > sizes[1] > sizes[2] == sizes[3] > sizes[4] > 0
    last = corpus_pipeline.STAGES[-1][1](spark, docs, release_odd)
    assert all(r.n_tokens == len(r.ids) and r.decoded == (r.text or "") for r in last.collect())


def test_every_stage_takes_an_empty_table(spark, release_odd):
    docs = spark.read.parquet(os.path.join(release_odd, "documents.parquet")).limit(0)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, release_odd).count() == 0, name


def test_stages_take_columns_of_any_name(spark, release_odd):
    docs = spark.read.parquet(os.path.join(release_odd, "documents.parquet"))
    names = ["row", "number", "key", "of", "starts", "copied", "whole", "kept", "kept_text", "fingerprint", "label", "ids", "n_tokens", "decoded", "_input_0"]
    docs = docs.select("*", *[F.lit("own").alias(n) for n in names])
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, release_odd), "test-stage")
        assert docs.columns[-len(names):] == names and docs.where(" or ".join(f"{n} <> 'own'" for n in names)).isEmpty(), name
    last = corpus_pipeline.STAGES[-1][1](spark, docs, release_odd)
    assert len(set(last.columns)) == len(last.columns) and last.where("n_tokens <> size(ids)").isEmpty()

"""An inverted term table: where every English term stands, stored by term.

Terms are dealt to buckets by hash, and each bucket is a folder sorted by term.  A search opens the buckets of its own
terms only and skips, inside them, the row groups of other terms.  Rows carry positions, so phrases need no text.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bioscope.functions.text import analyze_english
from bioscope.operators.phrases import phrase_terms
from bioscope.sources.manifest import commit_manifest, read_manifest

BUCKETS = 256


def _bucket(term: Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(term), F.lit(buckets)).cast("int")


def write_term_index(spark: SparkSession, df: DataFrame, key: str, fields: list[str], path: str, buckets: int = BUCKETS) -> None:
    """Index the ``fields`` of ``df`` as the new content of the index at ``path``; ``key`` is unique in ``df``."""
    number, _ = read_manifest(spark, path)
    folder = f"terms/{uuid.uuid4().hex[:16]}"
    terms = analyze_english(df, key, fields).withColumn("bucket", _bucket(F.col("term"), buckets))
    # Rebalancing splits the bucket of a term that stands in most texts over several files.
    terms.hint("rebalance", "bucket").sortWithinPartitions("bucket", "term", key).write.partitionBy("bucket").parquet(f"{path.rstrip('/')}/{folder}")
    schema = analyze_english(df.limit(0), key, fields).schema
    commit_manifest(spark, path, number, {"key": key, "buckets": buckets, "folder": folder, "schema": schema.jsonValue()})


def search_terms(spark: SparkSession, path: str, query: str, mode: str = "any") -> DataFrame:
    """The keys of the texts that match ``query``, each once.

    ``any`` and ``all`` look for the query's terms anywhere in the indexed fields; ``phrase`` for the terms at the
    distances they have in the query, within one field.  A query without terms matches nothing.
    """
    if mode not in ("any", "all", "phrase"):
        raise ValueError("mode must be 'any', 'all' or 'phrase'")
    _, index = read_manifest(spark, path)
    if not index:
        raise FileNotFoundError(f"no term index in {path}")
    asked = spark.range(1).select(F.inline(phrase_terms(F.lit(query)))).withColumn("bucket", _bucket(F.col("term"), index["buckets"])).collect()
    terms, key = sorted({r.term for r in asked}), index["key"]
    schema = T.StructType.fromJson(index["schema"])
    if not terms:
        return spark.createDataFrame([], schema).select(key)
    stored = spark.read.schema(schema.add("bucket", T.IntegerType())).parquet(f"{path.rstrip('/')}/{index['folder']}")
    rows = stored.where(F.col("bucket").isin(sorted({r.bucket for r in asked})) & F.col("term").isin(terms))
    if mode == "any":
        return rows.select(key).distinct()
    if mode == "all":
        return rows.groupBy(key).agg(F.count_distinct("term").alias("n")).where(F.col("n") == len(terms)).select(key)
    places = F.array(*[F.when(F.col("term") == r.term, F.col("pos") - r.at) for r in asked])
    starts = rows.select(key, "field", "pos", F.explode(F.array_compact(places)).alias("start"))
    return starts.groupBy(key, "field", "start").agg(F.count("*").alias("n")).where(F.col("n") == len(asked)).select(key).distinct()

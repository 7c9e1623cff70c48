"""From raw documents to a tokenised training corpus.

Five stages, each over everything its predecessor kept: drop low-quality documents, keep one of each
group of near duplicates, cut out passages that repeat across the corpus, drop documents that hold
benchmark passages, and encode what is left.  All stages but the last return the columns they were given,
whatever their names.  A NULL text counts as empty, so it goes with the texts that are too short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bioscope.llm import decontamination, quality, repeated_passages, sentencepiece_ids, simhash
from bioscope.llm.tables import stored, table


def keep_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.apply_rules(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return simhash.keep_first(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages that occur more than once; nothing but text is dropped."""
    return repeated_passages.drop_repeats(docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without benchmark passages."""
    return decontamination.without_leaks(docs, table(spark, folder, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with their SentencePiece ids, decoded text and token count; columns of these names are replaced."""
    encoded = sentencepiece_ids.encoded(docs, [c for c in docs.columns if c not in ("n_tokens", "ids", "decoded")])
    ids = F.when(F.col("ids") == "", F.array().cast("array<int>")).otherwise(F.split("ids", ",").cast("array<int>"))
    return encoded.withColumn("ids", ids)


STAGES = [
    ("quality rules", keep_quality),
    ("SimHash near-duplicates", drop_near_duplicates),
    ("substring deduplication", cut_repeats),
    ("benchmark decontamination", drop_leaks),
    ("SentencePiece encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``; each result is stored before the next begins."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-").lower())
    return STAGES[-1][1](spark, docs, folder)

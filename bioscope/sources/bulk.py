"""Load actions (bulk envelopes) and replay of action dumps.

An action names its collection (``index``), a document type, the document id
and the document itself as JSON text.  A dump is JSON lines of actions, each
line an object with ``_index``, ``_type``, ``_id`` and ``_source``; replaying
it keeps, per (index, id), the action that comes last in file order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bioscope.operators.keyed import latest_per_key

DOCUMENT_TYPE = "document"

ACTION_SCHEMA = "_index string, _type string, _id string, _source string"


def bulk_actions(df: DataFrame, collection: str, key: str) -> DataFrame:
    """Wrap each row as ``(index, type, id, source)``; NULL fields kept as null."""
    source = F.to_json(F.struct(*[F.col(c) for c in df.columns]), {"ignoreNullFields": "false"})
    return df.select(
        F.lit(collection).alias("index"),
        F.lit(DOCUMENT_TYPE).alias("type"),
        F.col(key).cast("string").alias("id"),
        source.alias("source"),
    )


def action_lines(actions: DataFrame) -> DataFrame:
    """One JSON text per action, in the dump format (column ``value``)."""
    src = F.parse_json(F.col("source"))
    line = F.to_json(
        F.struct(
            F.col("index").alias("_index"),
            F.col("type").alias("_type"),
            F.col("id").alias("_id"),
            src.alias("_source"),
        )
    )
    return actions.select(line.alias("value"))


def numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the text files at ``path`` with a sort key in file order.

    ``_metadata.file_path`` and ``_metadata.file_block_start`` identify the
    file split a line comes from; within one split lines are read in order,
    so ``monotonically_increasing_id`` (increasing within a task) orders
    them.  Together they order every line as it stands in the dump, without
    relying on how splits are packed into tasks.
    """
    lines = spark.read.text(path)
    return lines.select(
        "value",
        F.struct(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("line"),
        ).alias("seq"),
    )


def replay_dump(spark: SparkSession, path: str, out: str, rejects: str | None = None) -> DataFrame:
    """Reload a dump of actions, keeping the last action per (index, id).

    Writes each index as its own folder (``out/index=<name>/``) and returns
    ``(index, type, id, source)`` read back from ``out``.  Lines that are no
    action, or name no index or id, go to ``rejects`` (default: ``out`` with
    ``-rejects``) as text with a reason.
    """
    lines = numbered_lines(spark, path)
    parsed = lines.select("seq", "value", F.from_json("value", ACTION_SCHEMA).alias("a")).select(
        "seq",
        "value",
        F.col("a._index").alias("index"),
        F.col("a._type").alias("type"),
        F.col("a._id").alias("id"),
        F.col("a._source").alias("source"),
    )
    reason = F.when(F.col("index").isNull(), F.lit("no index")).when(F.col("id").isNull(), F.lit("no id"))
    bad = parsed.select(F.col("value").alias("line"), reason.alias("reason")).where("reason is not null")
    bad.write.mode("errorifexists").parquet(rejects or f"{out.rstrip('/')}-rejects")
    keyed = parsed.where(reason.isNull()).drop("value").withColumn(
        "_k", F.struct("index", "id")
    )
    last = latest_per_key(keyed, "_k", "seq").drop("_k", "seq")
    last.write.mode("overwrite").partitionBy("index").parquet(out)
    # Read back with an explicit schema so index names stay strings even
    # when they look like numbers.
    schema = "type string, id string, source string, index string"
    return spark.read.schema(schema).parquet(out).select("index", "type", "id", "source")

"""Structured Streaming ingestion of activity deliveries.

Deliveries arrive as Parquet files in a folder.  Both jobs use
``foreachBatch`` with the micro-batch id as an idempotency key: a batch replayed
after a restart replaces its earlier, possibly partial, output or is skipped,
so it never counts twice.  Progress lives in the query checkpoint, so
a stopped job resumes at the next batch boundary without loss or doubles.

* :func:`upsert_stream` adds each batch to a log of sorted runs that are merged level by level; the last level
  is the keyed collection (latest ``loaded_at`` wins, whatever the arrival order).  :func:`compact_upserts`
  merges what the collection still lacks.
* :func:`daily_counts_stream` stores per-batch day counts and the distinct
  (day, activity_id) pairs of each batch; :func:`daily_counts` combines them.
  No watermark is used, so no row is dropped for arriving late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bioscope.functions.columns import inactive_flag
from bioscope.functions.schema import source_schema
from bioscope.plans.entities import ACTIVITY_COLUMNS
from bioscope.sources.runs import RUNS_PER_LEVEL, add_run, fold_all, merge_levels


MICROS_PER_DAY = 86_400_000_000


def utc_day(ts) -> "F.Column":
    """UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / MICROS_PER_DAY).cast("int"))


def activity_stream(spark: SparkSession, source: str, files_per_batch: int = 1) -> DataFrame:
    """Streaming frame of activity deliveries from Parquet files.

    ``source`` is a folder of delivery files or a glob such as ``feed/*`` whose
    matches may be folders; new files are picked up in modification order.
    """
    return (
        spark.readStream.schema(source_schema("activities"))
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source)
    )


def _with_flag(df: DataFrame) -> DataFrame:
    cols = [c for c in ACTIVITY_COLUMNS if c not in ("inactive", "data_validity_comment")]
    return df.select(
        *cols,
        inactive_flag(F.col("activity_comment")).alias("inactive"),
        "data_validity_comment",
        "loaded_at",
    )


def _write_batch_partition(df: DataFrame, path: str, batch_id: int) -> None:
    (
        df.withColumn("batch", F.lit(batch_id))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch")
        .parquet(path)
    )


def upsert_stream(
    spark: SparkSession,
    source: str,
    log_path: str,
    checkpoint: str,
    files_per_batch: int = 1,
    available_now: bool = True,
    collection_path: str | None = None,
    runs_per_level: int = RUNS_PER_LEVEL,
) -> StreamingQuery:
    """Start the upsert ingestion; each batch becomes a run of the log.

    With ``collection_path`` the last level of full runs goes to the stored keyed collection, so its readers
    see deliveries while the stream runs.
    """

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        add_run(spark, log_path, _with_flag(batch), "activity_id", "loaded_at", batch_id)
        merge_levels(spark, log_path, collection_path, runs_per_level)

    w = activity_stream(spark, source, files_per_batch).writeStream.foreachBatch(per_batch)
    w = w.option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


def compact_upserts(spark: SparkSession, log_path: str, collection_path: str) -> DataFrame:
    """Merge the runs that the keyed collection lacks into it, and read it back."""
    return fold_all(spark, log_path, collection_path)


def daily_counts_stream(
    spark: SparkSession,
    source: str,
    out: str,
    checkpoint: str,
    files_per_batch: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the per-day arrival counting; partial results land under ``out``."""

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(
            utc_day(F.col("loaded_at")).alias("day"),
            "activity_id",
            inactive_flag(F.col("activity_comment")).alias("inactive"),
        )
        counts = rows.groupBy("day").agg(
            F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("inactive")).alias("n_inactive")
        )
        _write_batch_partition(counts, f"{out}/counts", batch_id)
        _write_batch_partition(rows.select("day", "activity_id").distinct(), f"{out}/ids", batch_id)

    w = activity_stream(spark, source, files_per_batch).writeStream.foreachBatch(per_batch)
    w = w.option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


def daily_counts(spark: SparkSession, out: str) -> DataFrame:
    """Combine the stored partial results: one row per UTC day."""
    counts = spark.read.parquet(f"{out}/counts").groupBy("day").agg(
        F.sum("n_rows").cast("bigint").alias("n_rows"),
        F.sum("n_inactive").cast("bigint").alias("n_inactive"),
    )
    ids = spark.read.parquet(f"{out}/ids").groupBy("day").agg(
        F.countDistinct("activity_id").alias("n_activities")
    )
    return counts.join(ids, "day").select("day", "n_rows", "n_activities", "n_inactive")

"""Keyed collections cut into key ranges, so that an upsert rewrites only the ranges it touches.

Each range is a folder of Parquet files that never change.  The manifest lists the ranges with their lowest key and
their current folder.  An upsert reads the ranges that its keys fall in, writes them anew beside the old ones, and
publishes a manifest that points to the new folders and, for all other ranges, to the files as they were.  Ranges that
grow too large are cut at the quantiles of their keys.

Replaced folders stay for readers that still use them, and for you to delete.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bioscope.operators.keyed import latest_per_key, merge_latest
from bioscope.sources.manifest import commit_manifest, read_manifest

ROWS_PER_RANGE = 2_000_000
#: Below every key.
LOWEST = -(1 << 63)
#: Most ranges that one quantile aggregation cuts.
_CUTS = 10_000


def count_below(value: Column, bounds: list) -> Column:
    """How many of the sorted ``bounds`` are at most ``value``, by binary search; 0 for NULL."""
    if not bounds:
        return F.lit(0)
    held = F.array(*[F.lit(bound) for bound in bounds])
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(len(bounds).bit_length()))])
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(
        F.coalesce(F.get(held, at + step - 1) <= value, F.lit(False)), at + step).otherwise(at))


def range_of(key: Column, lows: list[int]) -> Column:
    """The lowest key of the range that ``key`` falls in; the first range for NULL."""
    return F.element_at(F.array(*[F.lit(low).cast("long") for low in lows]), count_below(key, lows[1:]) + 1)


def quantile_cuts(keys: DataFrame, key: str, pieces: int) -> list[int]:
    """Keys that cut ``keys`` into about ``pieces`` equal parts."""
    if pieces < 2:
        return []
    shares = [i / pieces for i in range(1, min(pieces, _CUTS))]
    found = keys.agg(F.percentile_approx(key, shares, 100 * len(shares) + 10_000).alias("cuts")).first().cuts
    return sorted(set(found or []))


def _write(rows: DataFrame, key: str, lows: list[int], path: str) -> list[dict]:
    """Write ``rows`` by range, each sorted by key, and list the ranges written."""
    spark, folder = rows.sparkSession, f"data/{uuid.uuid4().hex[:16]}"
    placed = rows.withColumn("range_low", range_of(F.col(key), lows))
    placed.repartition("range_low").sortWithinPartitions("range_low", key).write.partitionBy("range_low").parquet(f"{path}/{folder}")
    schema = T.StructType([*rows.schema.fields, T.StructField("range_low", T.LongType())])
    counts = spark.read.schema(schema).parquet(f"{path}/{folder}").groupBy("range_low").count().collect()  # one row per range
    return [{"low": r["range_low"], "folder": f"{folder}/range_low={r['range_low']}", "rows": r["count"]} for r in counts]


def _read(spark: SparkSession, path: str, manifest: dict, ranges: list[dict]) -> DataFrame:
    schema = T.StructType.fromJson(manifest["schema"])
    if not ranges:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{path.rstrip('/')}/{r['folder']}" for r in ranges])


def is_ranged(spark: SparkSession, path: str) -> bool:
    return read_manifest(spark, path)[0] > 0


def rows_held(spark: SparkSession, path: str) -> int:
    """Rows of the collection at ``path``, by its manifest; 0 if there is none."""
    return sum(r["rows"] for r in read_manifest(spark, path)[1].get("ranges", []))


def open_ranges(spark: SparkSession, path: str, low: int | None = None, high: int | None = None) -> DataFrame:
    """The current rows of the collection at ``path``; with ``low`` and ``high`` only keys between them, both included.

    Ranges beyond the limits aren't read.
    """
    _, manifest = read_manifest(spark, path)
    if not manifest:
        raise FileNotFoundError(f"no collection in {path}")
    ranges, key = sorted(manifest["ranges"], key=lambda r: r["low"]), F.col(manifest["key"])
    following = [r["low"] for r in ranges[1:]] + [None]
    kept = [r for r, end in zip(ranges, following) if (high is None or r["low"] <= high) and (low is None or end is None or end > low)]
    rows = _read(spark, path, manifest, kept)
    if low is not None:
        rows = rows.where(key >= low)
    return rows if high is None else rows.where(key <= high)


def write_ranges(spark: SparkSession, rows: DataFrame, key: str, order_by: str, path: str, rows_per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """Write the latest row per ``key`` (a long) as the new content of the collection at ``path``, and read it back.

    Of several rows with one key that with the greatest ``order_by`` stays; rows without a key are dropped.
    """
    number, _ = read_manifest(spark, path)
    keys = rows.where(F.col(key).isNotNull()).select(key)
    lows = [LOWEST, *quantile_cuts(keys, key, -(-keys.count() // rows_per_range))]
    manifest = {"key": key, "order": order_by, "rows_per_range": rows_per_range, "schema": rows.schema.jsonValue(),
                "ranges": _write(latest_per_key(rows, key, order_by), key, lows, path.rstrip("/"))}
    commit_manifest(spark, path, number, manifest)
    return open_ranges(spark, path)


def upsert_ranges(spark: SparkSession, path: str, batch: DataFrame) -> DataFrame:
    """Merge ``batch`` into the collection at ``path``, rewriting only the ranges its keys fall in.

    New keys are inserted, known ones replaced by rows with a greater order value, and nothing is deleted; the same
    batch again changes no row.
    """
    number, manifest = read_manifest(spark, path)
    if not manifest:
        raise FileNotFoundError(f"no collection in {path}")
    key, most = manifest["key"], 2 * manifest["rows_per_range"]
    lows = sorted({LOWEST, *(r["low"] for r in manifest["ranges"])})
    batch = batch.where(F.col(key).isNotNull())
    arrived = dict(batch.groupBy(range_of(F.col(key), lows)).count().collect())  # at most one row per range
    if not arrived:
        return open_ranges(spark, path)
    touched = [r for r in manifest["ranges"] if r["low"] in arrived]
    held = {r["low"]: r["rows"] for r in touched}
    old = _read(spark, path, manifest, touched)
    keys = old.select(key).union(batch.select(key))
    for low, n in arrived.items():
        if n + held.get(low, 0) > most:
            inside = keys.where(range_of(F.col(key), lows) == low).distinct()
            lows = sorted({*lows, *quantile_cuts(inside, key, -(-(n + held.get(low, 0)) // manifest["rows_per_range"]))})
    written = _write(merge_latest(old, batch, key, manifest["order"]), key, lows, path.rstrip("/"))
    kept = [r for r in manifest["ranges"] if r["low"] not in arrived]
    commit_manifest(spark, path, number, manifest | {"ranges": kept + written})
    return open_ranges(spark, path)

"""Loading collections: validation, full refresh, tolerant loads, keyed loads.

A collection is a Parquet dataset written with its declared schema (field
roles travel in the schema metadata).  Every refresh writes a new version beside
the old one, which stays current until the new one is complete.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bioscope.functions.schema import apply_schema, check_schema
from bioscope.sources.files import is_complete, list_dirs
from bioscope.sources.ranges import is_ranged, open_ranges


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Declared columns in declared order, carrying the declared metadata."""
    return df.select(*[F.col(f.name).alias(f.name, metadata=f.metadata) for f in schema.fields])


def _versions(spark: SparkSession, path: str) -> list[str]:
    return [name for name in list_dirs(spark, path) if name.startswith("version-")]


def publish(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as the next version of the collection at ``path`` and read it back.

    The version becomes current when Spark marks its write complete.  If the write fails, or is still
    running, readers keep the version before it.  Earlier versions are never changed or deleted, so a
    plan may read the collection that it replaces.
    """
    last = max([int(name.removeprefix("version-")) for name in _versions(spark, path)], default=0)
    version = f"{path.rstrip('/')}/version-{last + 1:06d}"
    df.write.mode("errorifexists").parquet(version)
    return spark.read.parquet(version)


def has_version(spark: SparkSession, path: str) -> bool:
    """True if a version of the collection at ``path`` is complete."""
    return any(is_complete(spark, f"{path.rstrip('/')}/{name}") for name in _versions(spark, path))


def open_collection(spark: SparkSession, path: str) -> DataFrame:
    """The newest complete version of a collection, in key ranges or not; a plain Parquet folder is read as it is."""
    if is_ranged(spark, path):
        return open_ranges(spark, path)
    versions = _versions(spark, path)
    for name in reversed(versions):
        if is_complete(spark, f"{path.rstrip('/')}/{name}"):
            return spark.read.parquet(f"{path.rstrip('/')}/{name}")
    if versions:
        raise FileNotFoundError(f"no complete version in {path}")
    return spark.read.parquet(path)


def replace_collection(spark: SparkSession, df: DataFrame, path: str, schema: T.StructType) -> DataFrame:
    """Full refresh of the collection at ``path`` with the rows of ``df``.

    The schema is checked before anything is written, and the old rows stay current until the new
    ones are complete (:func:`publish`).  Returns the collection as read back.
    """
    check_schema(df.schema, schema, "new collection rows")
    return publish(spark, conform(df, schema), path)


def validated(
    spark: SparkSession,
    df: DataFrame,
    schema: T.StructType,
    key: str | None,
    scratch: str,
    keep: list[str] | None = None,
) -> DataFrame:
    """Coerce ``df`` to ``schema`` once and keep the result as a written table.

    The written table cuts the lineage: loaded rows, rejected rows and the
    counts are all read from it instead of recomputing the coercion.
    """
    coerced = _coerce_keep(df, schema, key, keep) if keep else apply_schema(df, schema, key)
    path = f"{scratch.rstrip('/')}/validated-{uuid.uuid4().hex[:12]}"
    coerced.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def _coerce_keep(df: DataFrame, schema: T.StructType, key: str | None, keep: list[str]) -> DataFrame:
    extended = T.StructType(
        list(schema.fields) + [df.schema[k] for k in keep if k not in schema.fieldNames()]
    )
    return apply_schema(df, extended, key)


def split_rejects(checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(loaded rows without ``_errors``, rejected rows with ``field`` and ``reason``)."""
    ok = checked.where(F.size("_errors") == 0).drop("_errors")
    bad = checked.where(F.size("_errors") > 0)
    first = F.col("_errors")[0]
    bad = bad.select(
        *[c for c in checked.columns if c != "_errors"],
        F.split(first, ": ", 2)[0].alias("field"),
        F.split(first, ": ", 2)[1].alias("reason"),
        F.array_join("_errors", "; ").alias("errors"),
    )
    return ok, bad


def tolerant_load(
    spark: SparkSession,
    df: DataFrame,
    schema: T.StructType,
    key: str,
    collection_path: str,
    rejects_path: str,
    scratch: str,
) -> DataFrame:
    """Load rows that fit ``schema``, set the rest aside, never stop on a bad row.

    Loaded rows become the next version of ``collection_path``, rejected rows with
    the failing field and reason that of ``rejects_path``.  Returns one row
    ``(success, failed)``; success + failed equals the input row count.
    """
    checked = validated(spark, df, schema, key, scratch)
    ok, bad = split_rejects(checked)
    loaded = publish(spark, ok, collection_path)
    rejected = publish(spark, bad, rejects_path)
    counts = (
        loaded.select(F.lit(1).alias("s"), F.lit(0).alias("f"))
        .unionByName(rejected.select(F.lit(0).alias("s"), F.lit(1).alias("f")))
        .agg(
            F.coalesce(F.sum("s"), F.lit(0)).cast("bigint").alias("success"),
            F.coalesce(F.sum("f"), F.lit(0)).cast("bigint").alias("failed"),
        )
    )
    return counts

"""Release runs: build, stage, validate and load the five collections.

Folder layout under a release root (a shared folder)::

    stage/<release>/<collection>/<attempt>/   staged JSON lines, gzipped (+ _SUCCESS)
    validated/                                 coerced rows with their errors
    collections/<collection>/<version>/        the loaded collections
    rejects/<collection>/                      rejected rows with reasons

Staged rows are the builds *before* load-time coercion (years as numbers,
activities with ``loaded_at``), like documents sent to a search engine; the
load applies the declared schema, so a year outside 1..9999 is a rejected
row rather than a silent NULL.  A stage with its completion marker is reused
by the next run of the same build, which makes a stopped run resumable and a repeated run
reproduce the same collections.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bioscope.functions.schema import COLLECTION_KEYS, COLLECTIONS, collection_schema
from bioscope.operators.keyed import latest_per_key
from bioscope.plans.entities import (
    ACTIVITY_COLUMNS,
    PAPER_COLUMNS,
    Tables,
    activity_rows,
    build_assays,
    build_molecules,
    build_papers,
    build_targets,
)
from bioscope.sources.collections import (
    open_collection,
    publish,
    replace_collection,
    split_rejects,
    tolerant_load,
    validated,
)
from bioscope.sources.export import export_snapshot
from bioscope.sources.jsonl import stage_if_absent
from bioscope.sources.ranges import ROWS_PER_RANGE, upsert_ranges, write_ranges
from bioscope.sources.release import build_name

#: Column that orders re-deliveries of one key, per collection.
ORDER_COLUMNS = {"activities": "loaded_at"}


def preload_builds(tables: Tables) -> dict[str, DataFrame]:
    """The five builds in their staged (pre-coercion) shape."""
    return {
        "activities": activity_rows(tables).select(*ACTIVITY_COLUMNS, "loaded_at"),
        "assays": build_assays(tables),
        "molecules": build_molecules(tables, year_as_date=False),
        "papers": tables["docs"].select(*PAPER_COLUMNS),
        "target": build_targets(tables),
    }


def _keyed(df: DataFrame, name: str) -> DataFrame:
    """One document per key.  Only activities are re-delivered; the other
    builds come from tables unique on their key (and NULL keys were rejected
    at validation), so they need no second pass."""
    if name not in ORDER_COLUMNS:
        return df
    order = ORDER_COLUMNS[name]
    return latest_per_key(df, COLLECTION_KEYS[name], order).drop(order)


def load_collection(
    spark: SparkSession, staged: DataFrame, name: str, root: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Validate staged rows and load them; return (collection, rejects, checked).

    ``checked`` is the written table of coerced staged rows, one per staged
    row, which is cheaper to count than the staged JSON itself.
    """
    key = COLLECTION_KEYS[name]
    schema = collection_schema(name)
    keep = [ORDER_COLUMNS[name]] if name in ORDER_COLUMNS else None
    checked = validated(spark, staged, schema, key, f"{root}/validated", keep)
    ok, bad = split_rejects(checked)
    rejects = publish(spark, bad, f"{root}/rejects/{name}")
    collection = replace_collection(spark, _keyed(ok, name), f"{root}/collections/{name}", schema)
    return collection, rejects, checked


def run_release(
    spark: SparkSession, tables: Tables, root: str, release: str = "release"
) -> DataFrame:
    """Build, stage, validate and load all five collections.

    Returns ``(collection, extracted, loaded, failed, collection_rows)`` per
    collection: ``extracted`` rows were staged, ``failed`` were rejected at
    load (NULL key or a value that does not fit its type), ``loaded`` is the
    rest and ``collection_rows`` the documents kept after keying.
    """
    rows = []
    for name, df in preload_builds(tables).items():
        staged, _ = stage_if_absent(spark, df, f"{root}/stage", release, name, build_name(df))
        collection, rejects, checked = load_collection(spark, staged, name, root)
        rows.append(_counts(name, checked, rejects, collection))
    return _union(rows)


def _counts(name: str, staged: DataFrame, rejects: DataFrame, collection: DataFrame) -> DataFrame:
    parts = (
        staged.select(F.lit(1).alias("e"), F.lit(0).alias("f"), F.lit(0).alias("c"))
        .unionByName(rejects.select(F.lit(0).alias("e"), F.lit(1).alias("f"), F.lit(0).alias("c")))
        .unionByName(
            collection.select(F.lit(0).alias("e"), F.lit(0).alias("f"), F.lit(1).alias("c"))
        )
    )
    sums = parts.agg(
        F.coalesce(F.sum("e"), F.lit(0)).cast("bigint").alias("extracted"),
        F.coalesce(F.sum("f"), F.lit(0)).cast("bigint").alias("failed"),
        F.coalesce(F.sum("c"), F.lit(0)).cast("bigint").alias("collection_rows"),
    )
    return sums.select(
        F.lit(name).alias("collection"),
        "extracted",
        (F.col("extracted") - F.col("failed")).alias("loaded"),
        "failed",
        "collection_rows",
    )


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def resume_release(
    spark: SparkSession, tables: Tables, root: str, release: str = "release"
) -> DataFrame:
    """Finish a stopped run: reuse complete stages, rebuild the others, load all.

    Returns ``(collection, reused, staged_rows)``.  The loaded collections
    equal those of an uninterrupted :func:`run_release`.
    """
    rows = []
    for name, df in preload_builds(tables).items():
        staged, reused = stage_if_absent(spark, df, f"{root}/stage", release, name, build_name(df))
        _, _, checked = load_collection(spark, staged, name, root)
        rows.append(
            checked.agg(F.count(F.lit(1)).alias("staged_rows")).select(
                F.lit(name).alias("collection"), F.lit(reused).alias("reused"), "staged_rows"
            )
        )
    return _union(rows)


def stage_papers(spark: SparkSession, tables: Tables, root: str, release: str) -> DataFrame:
    """Stage the paper collection as JSON lines and return the staged rows."""
    papers = build_papers(tables)
    staged, _ = stage_if_absent(spark, papers, f"{root}/stage", release, "papers-dated", build_name(papers))
    return staged


def load_activities_latest(spark: SparkSession, tables: Tables, root: str, rows_per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """Write the keyed activity collection (latest delivery per id) in key ranges and read it back."""
    return write_ranges(spark, activity_rows(tables), "activity_id", "loaded_at", f"{root}/collections/activities_latest", rows_per_range)


def upsert_activities(spark: SparkSession, collection_path: str, batch: DataFrame) -> DataFrame:
    """Merge a batch of deliveries into the stored keyed activity collection.

    Only the key ranges that the batch touches are rewritten, and readers see the collection before or
    after the batch, never in between.  Re-running the same batch leaves the rows unchanged.
    """
    return upsert_ranges(spark, collection_path, batch)


def tolerant_load_molecules(spark: SparkSession, tables: Tables, root: str) -> DataFrame:
    """Load molecules, skipping rows whose values do not fit; (success, failed)."""
    return tolerant_load(
        spark,
        build_molecules(tables, year_as_date=False),
        collection_schema("molecules"),
        "molregno",
        f"{root}/collections/molecules",
        f"{root}/rejects/molecules",
        f"{root}/scratch",
    )


def quarantine_invalid_papers(spark: SparkSession, tables: Tables, root: str) -> DataFrame:
    """Coerce papers to the declared schema; return quarantined rows with reasons.

    Passing rows are written to the paper collection, quarantined rows (with
    the source year and a reason) beside it.
    """
    docs = tables["docs"].select(*PAPER_COLUMNS)
    checked = validated(spark, docs.withColumn("_year", F.col("year")), collection_schema("papers"),
                        "doc_id", f"{root}/scratch", keep=["_year"])
    ok, bad = split_rejects(checked)
    publish(spark, ok.drop("_year"), f"{root}/collections/papers")
    reason = F.when(F.col("field") == "year", F.lit("year out of range")).otherwise(F.col("reason"))
    return publish(spark, bad.select("doc_id", F.col("_year").alias("year"), reason.alias("reason")), f"{root}/quarantine/papers")


def export_release(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Export the loaded collections of a release root."""
    collections = {n: open_collection(spark, f"{root}/collections/{n}") for n in COLLECTIONS}
    return export_snapshot(spark, collections, out)

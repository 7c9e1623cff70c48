"""Placing documents on shards with a hierarchical weighted hash tree.

A document descends from region to rack to shard.  At every level each child draws ``-ln(u) / weight``
with ``u`` hashed from the document's id and the child's name, and the smallest draw wins.  Children
are chosen in proportion to their weights, and a change of one weight moves documents only into or
out of the subtree whose weight changed; all other draws stay as they were.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from bioscope.llm.tables import table

SHARDS = 40
RACKS_PER_REGION = 5
SHARDS_PER_RACK = 4
#: Documents that are numbered together within a shard.
NUMBERED_TOGETHER = 50_000


def layout(shards: int) -> dict[int, tuple[str, str, float]]:
    """Region, rack and weight of each shard: full racks and regions in order, equal weights.

    A shard that follows full regions opens a region of its own, so it draws documents into itself
    alone.
    """
    per_region = RACKS_PER_REGION * SHARDS_PER_RACK
    return {s: (f"region-{s // per_region}", f"rack-{s // SHARDS_PER_RACK}", 1.0) for s in range(shards)}


def _choose(key: Column, children: dict[str, float]) -> Column:
    """The child with the smallest weighted draw; equal draws go to the smaller name."""
    draws = []
    for name, weight in sorted(children.items()):
        u = (F.shiftrightunsigned(F.xxhash64(key, F.lit(name)), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
        draws.append(F.struct((-F.log(u) / F.lit(weight)).alias("draw"), F.lit(name).alias("child")))
    return F.least(*draws)["child"] if len(draws) > 1 else draws[0]["child"]


def _level(key: Column, parent: Column, tree: dict[str, dict[str, float]]) -> Column:
    out = F.lit(None).cast("string")
    for name, children in sorted(tree.items()):
        out = F.when(parent == name, _choose(key, children)).otherwise(out)
    return out


def placed(docs: DataFrame, shards: dict[int, tuple[str, str, float]], key: str = "doc_id", name: str = "shard") -> DataFrame:
    """``docs`` with the column ``name``: the shard that ``key`` descends to.

    ``shards`` maps each shard to its region, rack and positive weight; parents weigh as much as
    their children together.  Rows with equal keys, NULL included, go to the same shard.
    """
    regions: dict[str, float] = defaultdict(float)
    racks: dict[str, dict[str, float]] = defaultdict(lambda: defaultdict(float))
    leaves: dict[str, dict[str, float]] = defaultdict(dict)
    for shard, (region, rack, weight) in shards.items():
        regions[region] += weight
        racks[region][rack] += weight
        leaves[rack][f"shard-{shard}"] = weight
    id_ = F.coalesce(F.col(key).cast("string"), F.lit(""))
    kept = docs.columns
    d = docs.select(F.struct("*").alias("row"), id_.alias("id"))
    d = d.withColumn("region", _choose(F.col("id"), regions))
    d = d.withColumn("rack", _level(F.col("id"), F.col("region"), racks))
    d = d.withColumn("leaf", _level(F.col("id"), F.col("rack"), leaves))
    return d.select(*[F.col("row")[c].alias(c) for c in kept], F.substring("leaf", 7, 12).cast("int").alias(name))


def numbered(rows: DataFrame, group: str, order: str, together: int = NUMBERED_TOGETHER) -> DataFrame:
    """``rows`` with ``slot``: a gapless number from 0 within each ``group``.

    A group is numbered in blocks of about ``together`` rows, spread by a hash of ``order``; each
    block starts where the rows of earlier blocks end.  So no task holds a whole group.
    """
    blocks = max(1, rows.count() // together)
    d = rows.withColumn("_block", F.pmod(F.xxhash64(order), F.lit(blocks)))
    sizes = d.groupBy(group, "_block").agg(F.count("*").alias("_n"))
    before = Window.partitionBy(group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(group, "_block", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    within = F.row_number().over(Window.partitionBy(group, "_block").orderBy(order))
    d = d.withColumn("_at", within).join(starts, [group, "_block"])
    return d.withColumn("slot", (F.col("_start") + F.col("_at") - 1).cast("long")).drop("_block", "_start", "_at")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document, and where it would be with one more shard."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    both = placed(placed(docs, layout(SHARDS)), layout(SHARDS + 1), name="grown_shard")
    return numbered(both, "shard", "doc_id").select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")

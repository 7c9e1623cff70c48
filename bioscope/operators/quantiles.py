"""Exact and approximate quantiles per group (box plots, medians).

Exact quantiles use linear interpolation at position ``p * (n - 1)`` of the
sorted values.  Rather than holding every value of a group in one
aggregation buffer (or one task), the exact plan first counts each distinct
(group, value) pair (a partial aggregation that shrinks repeated values
map-side), then computes running counts through :func:`global_ranks` (range
partitions plus per-partition offsets, so one huge group is spread over many
tasks), and finally picks, per group, the values at the two ranks
around each position with a partially aggregated ``min``.  Memory per task
stays bounded however large one group is.

The approximate plan builds mergeable KLL sketches per group (salted so a
hot group is merged in parts) for inputs where an exact order is too costly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bioscope.session import shared_root

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def global_ranks(
    counts: DataFrame, groups: Sequence[str], value: str, partitions: int | None = None
) -> DataFrame:
    """Running counts over the sorted distinct values of each group.

    ``counts`` holds ``(*groups, value, _c)`` with one row per distinct
    (group, value).  The rows are range-partitioned on (group, value), so a
    group with a large share of the values is cut into many balanced
    partitions.  Each partition ranks its own rows with a window; the totals
    of the partitions before it (one small row per partition and group) give
    the offset.  Output ``(*groups, value, _cum, _n)``: ``_cum`` counts the
    values up to and including this one, ``_n`` the group's values.
    """
    groups = list(groups)
    spark = counts.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Written once, so that both uses below see the same partition ids.
    ranged = counts.repartitionByRange(n, *[F.col(g) for g in groups], F.col(value)).withColumn(
        "_pid", F.spark_partition_id()
    )
    shared_root(spark)
    ranged = ranged.checkpoint()
    local = Window.partitionBy("_pid", *groups).orderBy(value).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    ranked = ranged.withColumn("_lcum", F.sum("_c").over(local))
    totals = ranged.groupBy("_pid", *groups).agg(F.sum("_c").alias("_t"))
    before = Window.partitionBy(*groups).orderBy("_pid").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = totals.select(
        "_pid",
        *groups,
        F.coalesce(F.sum("_t").over(before), F.lit(0)).alias("_off"),
        F.sum("_t").over(Window.partitionBy(*groups)).alias("_n"),
    )
    return ranked.join(offsets, ["_pid", *groups]).select(
        *groups, value, (F.col("_lcum") + F.col("_off")).alias("_cum"), "_n"
    )


def exact_quantiles(
    df: DataFrame,
    groups: Sequence[str],
    value: str,
    probs: dict[str, float],
) -> DataFrame:
    """Per group (non-null group values) over non-null ``value``:
    ``(*groups, n, min, max, <name> for each prob)``.  Groups with no
    non-null value are absent."""
    groups = list(groups)
    present = F.col(value).isNotNull()
    for g in groups:
        present = present & F.col(g).isNotNull()
    counts = (
        df.where(present)
        .groupBy(*groups, value)
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    ranked = global_ranks(counts, groups, value)
    aggs = [
        F.first("_n").alias("n"),
        F.min(value).alias("min"),
        F.max(value).alias("max"),
    ]
    for name, p in probs.items():
        pos = F.lit(p) * (F.col("_n") - 1)
        lo, hi = F.floor(pos), F.ceil(pos)
        aggs.append(F.min(F.when(F.col("_cum") > lo, F.col(value))).alias(f"_{name}_lo"))
        aggs.append(F.min(F.when(F.col("_cum") > hi, F.col(value))).alias(f"_{name}_hi"))
        aggs.append(F.first(pos - lo).alias(f"_{name}_frac"))
    out = ranked.groupBy(*groups).agg(*aggs)
    cols = [*groups, F.col("n").cast("bigint").alias("n"), "min", "max"]
    for name in probs:
        lo_v, hi_v, frac = F.col(f"_{name}_lo"), F.col(f"_{name}_hi"), F.col(f"_{name}_frac")
        cols.append(
            F.when(frac == 0, lo_v).otherwise(lo_v + frac * (hi_v - lo_v)).alias(name)
        )
    return out.select(*cols)


def box_plot(
    df: DataFrame,
    value: str,
    groups: Sequence[str],
    exact: bool = True,
    k: int = 1000,
    salts: int = 16,
) -> DataFrame:
    """Count, minimum, quartiles and maximum per group.

    Output ``(*groups, n, min, q1, median, q3, max)``.  ``exact=False`` uses
    KLL quantile sketches: each group is split by a hash of the value into
    ``salts`` parts, every part builds a sketch (partially per task), and the
    part sketches are merged per group, so no reducer merges the sketches of
    every task for a hot group.  With ``k = 1000`` a quartile's rank is off by
    about 0.3% of n; each quartile is a value of the group; n, min and max
    stay exact.
    """
    groups = list(groups)
    if exact:
        q = exact_quantiles(df, groups, value, QUARTILES)
        return q.select(*groups, "n", "min", "q1", "median", "q3", "max")
    present = F.col(value).isNotNull()
    for g in groups:
        present = present & F.col(g).isNotNull()
    parts = (
        df.where(present)
        .groupBy(*groups, F.pmod(F.xxhash64(value), F.lit(salts)).alias("_salt"))
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.min(value).alias("_min"),
            F.max(value).alias("_max"),
            F.expr(f"kll_sketch_agg_double({value}, {k})").alias("_sk"),
        )
    )
    merged = parts.groupBy(*groups).agg(
        F.sum("_n").cast("bigint").alias("n"),
        F.min("_min").alias("min"),
        F.max("_max").alias("max"),
        F.expr("kll_merge_agg_double(_sk)").alias("_sk"),
    )
    # A sketch returns the value at rank ceil(p * n).  For a low p that lies up to 1 - p below position
    # p * (n - 1) when p * n is whole; asking for a hair more returns the next, nearer value.
    probs = ", ".join(f"{p + 1e-6 if p < 0.5 else p}D" for p in QUARTILES.values())
    q = F.expr(f"kll_sketch_get_quantile_double(_sk, array({probs}))")
    return merged.select(
        *groups,
        "n",
        "min",
        q[0].alias("q1"),
        q[1].alias("median"),
        q[2].alias("q3"),
        "max",
    )


def exact_median(df: DataFrame, groups: Sequence[str], value: str, name: str = "median") -> DataFrame:
    """Exact interpolated median of non-null ``value`` per group: ``(*groups, name)``."""
    q = exact_quantiles(df, groups, value, {name: 0.5})
    return q.select(*groups, name)

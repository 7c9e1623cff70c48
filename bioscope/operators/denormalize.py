"""Joins and roll-ups that fold related tables into one row per entity.

The pattern throughout is *aggregate children first, then join*: every
one-to-many child is rolled up to one row per parent key before it meets the
parent, so a parent with m synonyms and n indications costs m + n rows, never
m x n.  Aggregations use Spark's partial (map-side) aggregation, so a parent
key that owns a large share of the child rows is combined inside each map
task before the shuffle.

No join carries a hint.  Adaptive execution broadcasts a side whose measured
size is small and splits the partitions of keys that own many rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bioscope.functions.columns import joined_values, sorted_set

def project_columns(df: DataFrame, columns: Sequence) -> DataFrame:
    """Select columns; an item may be a name, a ``(name, alias)`` pair or a Column."""
    out = []
    for c in columns:
        if isinstance(c, tuple):
            out.append(F.col(c[0]).alias(c[1]))
        else:
            out.append(c)
    return df.select(*out)


def lookup_inner(df: DataFrame, lookups: Sequence[tuple[DataFrame, str]]) -> DataFrame:
    """Decode codes through lookup tables, dropping unknown or NULL codes.

    ``lookups`` is a list of ``(table, code_column)``; each table must be
    unique on its code column.  Matching is exact (case and spaces count).
    """
    for dim, on in lookups:
        df = df.join(dim, on, "inner")
    return df


def lookup_left(df: DataFrame, dim: DataFrame, on: str) -> DataFrame:
    """Decode a code through a lookup table, keeping unmatched rows."""
    return df.join(dim, on, "left")


def attach_one(parent: DataFrame, children: Sequence[DataFrame], key: str) -> DataFrame:
    """Left-join optional one-to-one side tables (each unique on ``key``)."""
    for child in children:
        parent = parent.join(child, key, "left")
    return parent


def attach_rollup(
    parent: DataFrame, child: DataFrame, key: str, aggs: Sequence[Column]
) -> DataFrame:
    """Aggregate ``child`` per ``key`` with ``aggs``, then left-join to ``parent``."""
    return parent.join(child.groupBy(key).agg(*aggs), key, "left")


def attach_many(
    parent: DataFrame, children: Sequence[tuple[DataFrame, Sequence[Column]]], key: str
) -> DataFrame:
    """Fold several independent one-to-many children into one row per parent.

    Each child is rolled up on its own before the joins, which gives the same
    sets as joining first and collecting afterwards without the children's
    cross product.
    """
    for child, aggs in children:
        parent = attach_rollup(parent, child, key, aggs)
    return parent


def attach_via_bridge(
    parent: DataFrame,
    bridge: DataFrame,
    child: DataFrame,
    key: str,
    bridge_key: str,
    aggs: Sequence[Column],
    dedupe: Sequence[str] | None = None,
) -> DataFrame:
    """Fold many-to-many children reached through a link table.

    ``bridge`` links ``key`` to ``bridge_key``; ``child`` hangs off
    ``bridge_key``.  With ``dedupe`` the (key, *dedupe) pairs are made
    distinct first, which spreads a parent that owns many links over the
    cluster before the final per-parent roll-up.
    """
    linked = bridge.select(key, bridge_key).join(child, bridge_key, "inner")
    if dedupe:
        linked = linked.select(key, *dedupe).dropDuplicates()
    return parent.join(linked.groupBy(key).agg(*aggs), key, "left")


def merge_columns(
    left: DataFrame, right: DataFrame, on: str, how: str = "left", prefer: str = "left"
) -> DataFrame:
    """Join and keep every column of both sides once.

    Columns present on both sides (other than ``on``) are resolved by
    ``prefer``: ``"left"`` keeps the left value, ``"right"`` the right one,
    and ``"coalesce"`` the right value where it is not NULL.  The join key
    always comes from the left side, so a left row without a match keeps its
    key.
    """
    r = right.alias("_r")
    j = left.alias("_l").join(r, F.col(f"_l.{on}") == F.col(f"_r.{on}"), how)
    cols = [F.col(f"_l.{on}").alias(on)]
    shared = set(left.columns) & set(right.columns)
    for c in left.columns:
        if c == on:
            continue
        if c in shared and prefer == "right":
            cols.append(F.col(f"_r.{c}").alias(c))
        elif c in shared and prefer == "coalesce":
            cols.append(F.coalesce(F.col(f"_r.{c}"), F.col(f"_l.{c}")).alias(c))
        else:
            cols.append(F.col(f"_l.{c}").alias(c))
    cols += [F.col(f"_r.{c}").alias(c) for c in right.columns if c not in shared]
    return j.select(*cols)


def group_concat(df: DataFrame, key: str, columns: Sequence[str], sep: str = "|") -> DataFrame:
    """Per key, each column's non-null values sorted and joined by ``sep``
    (repeats kept); NULL when a group has none."""
    return df.groupBy(key).agg(*[joined_values(c, sep).alias(c) for c in columns])


def group_set(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Per key, each column's sorted distinct non-null values; NULL when none."""
    return df.groupBy(key).agg(*[sorted_set(c).alias(c) for c in columns])


def group_representative(df: DataFrame, key: str, picks: dict[str, str]) -> DataFrame:
    """One value per group for columns that are not aggregated otherwise.

    ``picks`` maps a column to ``"max"`` or ``"min"`` so the choice is
    deterministic (the highest phase, the smallest accession).
    """
    fns = {"max": F.max, "min": F.min}
    return df.groupBy(key).agg(*[fns[how](c).alias(c) for c, how in picks.items()])

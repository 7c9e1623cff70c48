"""Keyed collections: one document per id, later deliveries replacing earlier.

A load keyed by id keeps, for each key, the row with the greatest order value
(for activities: ``loaded_at``).  The winner is chosen with one aggregation of
``max(struct(order, *rest))``: the struct compares on the order column first
and on the remaining columns after it, so exact repeats collapse and ties on
the order value resolve the same way on every run, whatever the file order.
The aggregation is partial, so a key delivered many times is reduced inside
each map task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str, order_by: str | Sequence[str]) -> DataFrame:
    """One row per non-null ``key``: the row with the greatest ``order_by``.

    Rows with a NULL key are dropped (a keyed collection cannot hold them).
    Column order is preserved.
    """
    order = [order_by] if isinstance(order_by, str) else list(order_by)
    rest = [c for c in df.columns if c != key and c not in order]
    packed = F.struct(*[F.col(c) for c in order + rest]).alias("_w")
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.max(packed).alias("_w"))
        .select(*[F.col(key) if c == key else F.col(f"_w.{c}").alias(c) for c in df.columns])
    )


def merge_latest(
    existing: DataFrame, batch: DataFrame, key: str, order_by: str | Sequence[str]
) -> DataFrame:
    """Upsert ``batch`` into ``existing``: per key the greatest ``order_by`` wins.

    A new key is inserted, an existing one is replaced only by a strictly
    greater order value, nothing is deleted, and merging the same batch twice
    changes nothing.
    """
    return latest_per_key(existing.unionByName(batch.select(*existing.columns)), key, order_by)

"""Connected components of large graphs with DataFrame joins.

Uses the alternating *large-star* / *small-star* algorithm of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (SoCC 2014), which converges
in O(log^2 n) rounds of joins and aggregations.  Each round's edge list is
checkpointed to the shared checkpoint folder, so lineage stays short and a
lost executor only costs the current round.  At convergence every node is
linked directly to the smallest node of its component.

Minima are joined by sorting: a checkpoint is estimated by the table it was made
from, which says little about its size, and no machine should hold all nodes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _undirected(edges: DataFrame) -> DataFrame:
    e = edges.select(F.col("a"), F.col("b")).where(F.col("a") != F.col("b"))
    return e.unionByName(e.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    both = _undirected(edges)
    m = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    return (
        both.where(F.col("b") > F.col("a"))
        .join(m.hint("merge"), "a")
        .select(F.col("b").alias("a"), F.col("m").alias("b"))
        .where(F.col("a") != F.col("b"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    oriented = edges.select(
        F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")
    ).where(F.col("u") != F.col("v"))
    m = oriented.groupBy("u").agg(F.min("v").alias("m"))
    j = oriented.join(m.hint("merge"), "u")
    moved = j.select(F.col("v").alias("a"), F.col("m").alias("b")).where(F.col("a") != F.col("b"))
    own = m.select(F.col("u").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(own).distinct()


def component_labels(edges: DataFrame) -> DataFrame:
    """``(node, label)`` for every node on an edge; label = smallest node of its component.

    ``edges`` has columns ``a`` and ``b`` (undirected, repeats allowed).
    """
    e = edges.select("a", "b").where(F.col("a").isNotNull() & F.col("b").isNotNull())
    e = e.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where(
        F.col("a") != F.col("b")
    ).distinct().checkpoint()
    changed = True
    while changed:
        large = _large_star(e).checkpoint()
        small = _small_star(large).checkpoint()
        changed = not (small.exceptAll(e).isEmpty() and e.exceptAll(small).isEmpty())
        e = small
    both = _undirected(e)
    return both.groupBy(F.col("a").alias("node")).agg(
        F.least(F.min("b"), F.col("a")).alias("label")
    ).select("node", "label")

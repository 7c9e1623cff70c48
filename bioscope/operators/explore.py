"""Dashboard aggregations over a collection.

Bucket rules (the search engine's terms buckets): NULL makes no bucket; a
list field counts a document once per distinct element; buckets are ordered
by document count descending, then value ascending (binary, i.e. code point
order).  Top-k cuts run as Spark's ``TakeOrderedAndProject`` (a per-partition
top-k followed by a k-row merge), and a kept value set of at most k rows is
broadcast into the next step: its size is bounded by k, not by the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bioscope.functions.schema import COLLECTION_KEYS
from bioscope.functions.text import english_term_set


def _is_array(df: DataFrame, field: str) -> bool:
    return isinstance(df.schema[field].dataType, T.ArrayType)


def bucket_values(df: DataFrame, field: str, alias: str | None = None) -> Column:
    """Column of bucket values for ``field``: the distinct elements of a list
    (one output row each, via ``explode``) or the scalar value itself."""
    alias = alias or field
    if _is_array(df, field):
        return F.explode(F.array_distinct(F.col(field))).alias(alias)
    return F.col(field).alias(alias)


def ranked_top(df: DataFrame, order: Sequence[Column], k: int, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows of ``df`` in ``order`` with a 1-based ``rank`` (int)."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank, F.row_number().over(Window.orderBy(*order)))


def term_counts(df: DataFrame, field: str, size: int, count: str = "n") -> DataFrame:
    """Top ``size`` values of ``field`` by document count: ``(rank, field, n)``."""
    vals = df.select(bucket_values(df, field)).where(F.col(field).isNotNull())
    counts = vals.groupBy(field).agg(F.count(F.lit(1)).alias(count))
    ranked = ranked_top(counts, [F.col(count).desc(), F.col(field).asc()], size)
    return ranked.select("rank", field, count)


def all_term_counts(df: DataFrame, field: str, count: str = "n") -> DataFrame:
    """Every value of ``field`` with its document count (no top-k cut)."""
    vals = df.select(bucket_values(df, field)).where(F.col(field).isNotNull())
    return vals.groupBy(field).agg(F.count(F.lit(1)).alias(count))


def heatmap(df: DataFrame, x: str, y: str, size_x: int, size_y: int) -> DataFrame:
    """Document count per (x, y) pair over the top values of each axis.

    Each axis is ranked on its own over the whole input; the pair counts are
    then taken over the documents holding a kept value on both axes.  Pairs
    with no document are absent.
    """
    top_x = term_counts(df, x, size_x).select(x)
    top_y = term_counts(df, y, size_y).select(y)
    pairs = (
        df.select(bucket_values(df, x), y)
        .where(F.col(x).isNotNull())
        .join(F.broadcast(top_x), x, "left_semi")
        .select(x, bucket_values(df, y))
        .where(F.col(y).isNotNull())
        .join(F.broadcast(top_y), y, "left_semi")
    )
    return pairs.groupBy(x, y).agg(F.count(F.lit(1)).alias("n"))


def nested_terms(
    df: DataFrame,
    parent: str,
    child: str,
    parent_size: int,
    child_size: int,
    names: tuple[str, str, str, str, str, str] | None = None,
) -> DataFrame:
    """Top parent values, then the top child values within each parent.

    Output: ``(parent, parent_n, parent_rank, child, n, child_rank)``; names
    can be overridden with ``names``.  Parents are counted over all
    documents; child counts are taken within each kept parent and can add up
    to more than the parent's count when the child is a list.  Parents with
    no child value are absent.
    """
    p_name, pn_name, pr_name, c_name, n_name, cr_name = names or (
        parent,
        f"{parent}_n",
        f"{parent}_rank",
        child,
        "n",
        "child_rank",
    )
    parents = term_counts(df, parent, parent_size, count="_pn").select(
        F.col(parent).alias("_p"), "_pn", F.col("rank").alias("_pr")
    )
    per_parent = (
        df.select(bucket_values(df, parent, "_p"), child)
        .where(F.col("_p").isNotNull())
        .join(F.broadcast(parents.select("_p")), "_p", "left_semi")
        .select("_p", bucket_values(df, child, "_c"))
        .where(F.col("_c").isNotNull())
        .groupBy("_p", "_c")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    w = Window.partitionBy("_p").orderBy(F.col("_n").desc(), F.col("_c").asc())
    kept = per_parent.withColumn("_cr", F.row_number().over(w)).where(F.col("_cr") <= child_size)
    return kept.join(F.broadcast(parents), "_p").select(
        F.col("_p").alias(p_name),
        F.col("_pn").alias(pn_name),
        F.col("_pr").alias(pr_name),
        F.col("_c").alias(c_name),
        F.col("_n").alias(n_name),
        F.col("_cr").alias(cr_name),
    )


def percent_breakdown(df: DataFrame, groups: Sequence[str], series: str) -> DataFrame:
    """Each series value's share (percent) of its group's documents.

    Groups and series values must be non-null.  Output ``(*groups, series,
    n, pct)``; ``pct`` sums to 100 within each group.
    """
    groups = list(groups)
    present = F.lit(True)
    for c in groups + [series]:
        present = present & F.col(c).isNotNull()
    counts = (
        df.where(present)
        .groupBy(*groups, series)
        .agg(F.count(F.lit(1)).alias("n"))
    )
    total = F.sum("n").over(Window.partitionBy(*groups))
    return counts.select(*groups, series, "n", (F.lit(100.0) * F.col("n") / total).alias("pct"))


def table_view(
    df: DataFrame,
    sort: Sequence[Column],
    offset: int = 0,
    limit: int = 100,
    columns: Sequence[str] | None = None,
    where: Column | None = None,
    rank: str = "rank",
) -> DataFrame:
    """One page of a data table: rows at sorted positions offset+1..offset+limit.

    ``sort`` must end with the key so the order is total.  ``rank`` is the
    1-based position in the full sorted order (bigint).  Only offset+limit
    rows ever leave the per-partition top-k.
    """
    if where is not None:
        df = df.where(where)
    top = df.orderBy(*sort).limit(offset + limit)
    ranked = top.withColumn(rank, F.row_number().over(Window.orderBy(*sort)).cast("bigint"))
    ranked = ranked.where(F.col(rank) > offset)
    cols = [rank] + list(columns or [c for c in df.columns])
    return ranked.select(*cols)


def keyword_filter(df: DataFrame, conditions: dict[str, Sequence]) -> DataFrame:
    """Keep rows whose keyword fields equal one of the given values exactly.

    ``conditions`` maps a field to its allowed values; a list field matches
    when any element does; NULL never matches; an empty value list sets no
    condition.  All conditions must hold.
    """
    for field, values in conditions.items():
        values = list(values)
        if not values:
            continue
        col = F.col(field)
        if _is_array(df, field):
            elem = df.schema[field].dataType.elementType
            wanted = F.array(*[F.lit(v).cast(elem) for v in values])
            cond = F.coalesce(F.arrays_overlap(col, wanted), F.lit(False))
        else:
            cond = F.coalesce(col.isin(values), F.lit(False))
        df = df.where(cond)
    return df


def time_filter(df: DataFrame, field: str, start, end) -> DataFrame:
    """Rows whose ``field`` lies between ``start`` and ``end``, both inclusive."""
    return df.where(F.col(field).between(F.lit(start), F.lit(end)))


def related_filter(
    df: DataFrame, related: DataFrame, key: str, related_key: str | None = None
) -> DataFrame:
    """Rows of ``df`` whose ``key`` equals ``related_key`` of some ``related`` row.

    A left-semi join: each row of ``df`` appears at most once however many
    related rows it has; NULL keys relate to nothing.  If ``related_key`` is a
    list column, its elements are the references.
    """
    related_key = related_key or key
    if _is_array(related, related_key):
        refs = related.select(F.explode(F.col(related_key)).alias(key))
    else:
        refs = related.select(F.col(related_key).alias(key))
    refs = refs.where(F.col(key).isNotNull()).distinct()
    return df.join(refs, key, "left_semi")


def word_cloud(df: DataFrame, field: str, size: int = 50) -> DataFrame:
    """Top English terms of a text field by number of documents containing them.

    Output ``(rank, term, n)``.  Each document's terms are made distinct in
    place (no shuffle), so only (term, count) pairs cross the network, after
    map-side combining.
    """
    terms = df.select(english_term_set(F.col(field)).alias("term"))
    return term_counts(terms, "term", size)


def row_counts(collections: dict[str, DataFrame]) -> DataFrame:
    """``(collection, rows)``: the exact row count of each frame, 0 when empty."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("collection"), "rows")
        for name, df in collections.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


#: Join edges between collections: (collection, column, collection, column).
#: ``molecules.compound_doc_id`` is a list of paper ids.
RELATIONS = (
    ("activities", "molregno", "molecules", "molregno"),
    ("activities", "assay_id", "assays", "assay_id"),
    ("activities", "doc_id", "papers", "doc_id"),
    ("assays", "tid", "target", "tid"),
    ("assays", "doc_id", "papers", "doc_id"),
    ("molecules", "compound_doc_id", "papers", "doc_id"),
)


def _edge(a: str, b: str) -> tuple[str, str]:
    for x, cx, y, cy in RELATIONS:
        if (x, y) == (a, b):
            return cx, cy
        if (x, y) == (b, a):
            return cy, cx
    raise KeyError(f"no relation between {a} and {b}")


def navigate(collections: dict[str, DataFrame], path: Sequence[str]) -> DataFrame:
    """Rows of the last collection on ``path`` related, hop by hop, to the first.

    ``collections`` maps collection names to (possibly filtered) frames;
    each hop is a left-semi join over the edge in :data:`RELATIONS`, so a row
    appears once however many related rows reach it, and NULL references
    link nothing.  A list-valued reference is exploded on whichever side it
    sits.
    """
    current = collections[path[0]]
    for prev, nxt in zip(path, path[1:]):
        col_prev, col_next = _edge(prev, nxt)
        target = collections[nxt]
        if _is_array(target, col_next):
            key = COLLECTION_KEYS[nxt]
            refs = current.select(F.col(col_prev).alias("_ref")).where(F.col("_ref").isNotNull()).distinct()
            keys = (
                target.select(key, F.explode(F.col(col_next)).alias("_ref"))
                .join(refs, "_ref", "left_semi")
                .select(key)
                .distinct()
            )
            current = target.join(keys, key, "left_semi")
        else:
            current = related_filter(target, current, col_next, col_prev)
    return current

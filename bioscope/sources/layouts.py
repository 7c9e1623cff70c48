"""Collections laid out for how dashboards read them.

* :func:`clustered` puts rows with similar values of several columns next to each other, along a space-filling curve.  A
  filter on any of these columns then skips the files and row groups of other values.
* :func:`write_sorted` cuts a table into sorted ranges and counts them, so :func:`read_page` opens only the ranges
  that a page lies in, however far down it is.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bioscope.operators.explore import table_view
from bioscope.sources.manifest import commit_manifest, read_manifest
from bioscope.sources.ranges import count_below

#: Bits of the curve per column: it tells 2 ** BITS parts of each column's values apart.
BITS = 6
#: Rows that the parts are estimated from.  They shape the layout, never the content.
SAMPLE = 20_000


def _bounds(values: list) -> list:
    """Values that cut a column into 2 ** BITS parts of about equal size, each part at least one value."""
    values = sorted(v for v in values if v is not None and v == v)
    parts = 1 << BITS
    return sorted({values[len(values) * i // parts] for i in range(1, parts)}) if values else []


def curve_position(df: DataFrame, columns: Sequence[str]) -> Column:
    """The place of each row on a curve that visits all combinations of ``columns`` in nearby steps (Z-order)."""
    sample = df.select(*columns).orderBy(F.rand(7)).limit(SAMPLE).collect()
    parts = [count_below(F.col(c), _bounds([row[i] for row in sample])) for i, c in enumerate(columns)]
    named = F.struct(*[part.alias(f"p{i}") for i, part in enumerate(parts)])
    bits = lambda p: [F.shiftleft(F.shiftright(p[f"p{i}"], b).bitwiseAND(1).cast("long"), b * len(columns) + i)
                      for b in range(BITS) for i in range(len(columns))]
    return F.transform(F.array(named), lambda p: sum(bits(p)[1:], bits(p)[0]))[0]


def clustered(df: DataFrame, columns: Sequence[str], files: int | None = None) -> DataFrame:
    """``df`` in the order of :func:`curve_position`, ready to be written; the same rows and columns.

    ``files`` sets how many parts are written (default: as many as Spark finds fit).
    """
    if len(columns) * BITS > 62:
        raise ValueError(f"at most {62 // BITS} columns")
    placed = df.select(F.struct("*").alias("row"), curve_position(df, columns).alias("place"))
    dealt = placed.repartitionByRange(files, "place") if files else placed.repartitionByRange("place")
    return dealt.sortWithinPartitions("place").select("row.*")


def write_sorted(spark: SparkSession, df: DataFrame, sort: Sequence[Column], path: str, ranges: int | None = None) -> None:
    """Write ``df`` as the new content of the table at ``path``, cut into ranges of the order ``sort``.

    ``sort`` must end with the key so the order is total.  ``ranges`` is their number (default: as many as Spark finds fit).
    """
    number, _ = read_manifest(spark, path)
    folder = f"sorted/{uuid.uuid4().hex[:16]}"
    dealt = df.repartitionByRange(ranges, *sort) if ranges else df.repartitionByRange(*sort)
    dealt.withColumn("range", F.spark_partition_id()).sortWithinPartitions("range", *sort).write.partitionBy("range").parquet(
        f"{path.rstrip('/')}/{folder}")
    stored = spark.read.schema(T.StructType([*df.schema.fields, T.StructField("range", T.IntegerType())])).parquet(f"{path.rstrip('/')}/{folder}")
    counts = stored.groupBy("range").count().orderBy("range").collect()  # one row per range
    commit_manifest(spark, path, number, {"schema": df.schema.jsonValue(), "ranges": [
        {"folder": f"{folder}/range={r['range']}", "rows": r["count"]} for r in counts]})


def read_page(spark: SparkSession, path: str, sort: Sequence[Column], offset: int, limit: int) -> DataFrame:
    """``rank`` and all columns of the rows at sorted positions offset+1..offset+limit of a table by :func:`write_sorted`."""
    _, manifest = read_manifest(spark, path)
    if not manifest:
        raise FileNotFoundError(f"no sorted table in {path}")
    schema, inside, before, passed = T.StructType.fromJson(manifest["schema"]), [], 0, 0
    for r in manifest["ranges"]:
        if passed + r["rows"] <= offset:
            before = passed + r["rows"]
        elif passed < offset + limit:
            inside.append(f"{path.rstrip('/')}/{r['folder']}")
        passed += r["rows"]
    rows = spark.read.schema(schema).parquet(*inside) if inside else spark.createDataFrame([], schema)
    return table_view(rows, sort, offset - before, limit).withColumn("rank", F.col("rank") + F.lit(before))

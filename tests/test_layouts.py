"""Layouts for filters, deep pages and repeated exports, on rows that the tests make up."""

from __future__ import annotations

import datetime as dt
import random

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from bioscope.sources import layouts


def test_filters_skip_most_row_groups(spark, tmp_path):
    pick = random.Random(3)
    organisms = [None, "Homo sapiens", "Mus musculus", *[f"Species {i}" for i in range(40)]]
    rows = [(i, pick.choice(organisms), dt.date(pick.randrange(1980, 2020), 1, 1), pick.randrange(10)) for i in range(20_000)]
    df = spark.createDataFrame(rows, "k long, organism string, year date, score long")
    out = layouts.clustered(df, ["organism", "year", "score"], files=64)
    assert out.schema == df.schema
    out.write.parquet(str(tmp_path / "c"))
    assert sorted(map(str, spark.read.parquet(str(tmp_path / "c")).collect())) == sorted(map(str, df.collect()))
    limits = {"organism": ("Mus musculus",) * 2, "year": (dt.date(2001, 1, 1), dt.date(2003, 1, 1)), "score": (7, 7)}
    groups = [pq.read_metadata(f).row_group(0) for f in (tmp_path / "c").glob("*.parquet")]
    assert len(groups) >= 60
    for at, (column, (low, high)) in enumerate(limits.items(), 1):
        stats = [g.column(at).statistics for g in groups]
        read = sum(s.has_min_max and s.min <= high and s.max >= low for s in stats)
        assert read <= 0.5 * len(groups), (column, read)


def test_clustering_takes_nulls_and_empty_tables(spark):
    df = spark.createDataFrame([(None, None), (1, "a"), (1, "a")], "x long, place string")
    assert sorted(map(str, layouts.clustered(df, ["x", "place"]).collect())) == sorted(map(str, df.collect()))
    assert layouts.clustered(df.limit(0), ["x"]).count() == 0


def test_pages_read_only_their_ranges(spark, tmp_path):
    pick = random.Random(4)
    rows = [(i, pick.choice([None, 1.0, 2.0, 3.5, -4.0])) for i in range(3000)]
    df = spark.createDataFrame(rows, "k long, v double")
    sort = [F.col("v").desc_nulls_last(), F.col("k").asc()]
    layouts.write_sorted(spark, df, sort, str(tmp_path), ranges=10)
    expected = sorted(rows, key=lambda r: (r[1] is None, -(r[1] or 0), r[0]))
    for offset, limit in ((0, 5), (290, 40), (1500, 700), (2995, 50), (3000, 10), (9999, 1)):
        page = layouts.read_page(spark, str(tmp_path), sort, offset, limit)
        assert [(r.rank, r.k, r.v) for r in page.orderBy("rank").collect()] == [
            (offset + i + 1, *row) for i, row in enumerate(expected[offset:offset + limit])]
    assert len(layouts.read_page(spark, str(tmp_path), sort, 1500, 10).inputFiles()) <= 2

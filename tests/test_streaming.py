"""Streaming ingestion: restarts, late deliveries and per-day counts."""

from __future__ import annotations

import datetime as dt

from bioscope.functions.schema import source_schema
from bioscope.streaming import activities as stream

UTC = dt.timezone.utc


def _row(aid, value, ts, comment=None):
    return (aid, 10, 20, 30, "=", value, "nM", 1, "IC50", comment, None, ts)


def _deliver(spark, folder, name, rows):
    df = spark.createDataFrame(rows, source_schema("activities"))
    df.coalesce(1).write.parquet(f"{folder}/{name}")


def test_upsert_stream_survives_restart_and_late_rows(spark, tmp_path):
    src, log, ckpt = str(tmp_path / "in"), str(tmp_path / "log"), str(tmp_path / "ckpt")
    feed = src + "/*"
    t1 = dt.datetime(2015, 1, 1, 10, tzinfo=UTC)
    t2 = dt.datetime(2015, 1, 2, 10, tzinfo=UTC)
    _deliver(spark, src, "b1", [_row(1, 5.0, t1), _row(2, 7.0, t1, "Inactive")])
    _deliver(spark, src, "b2", [_row(1, 6.0, t2)])
    stream.upsert_stream(spark, feed, log, ckpt).awaitTermination()
    # Restart with one more file: a late, older version of id 1 and a new id.
    _deliver(spark, src, "b3", [_row(1, 4.0, t1), _row(3, 1.0, t2)])
    stream.upsert_stream(spark, feed, log, ckpt).awaitTermination()
    # A second restart with nothing new must not change anything.
    stream.upsert_stream(spark, feed, log, ckpt).awaitTermination()
    out = stream.compact_upserts(spark, log, str(tmp_path / "coll"))
    got = sorted((r.activity_id, r.standard_value, r.inactive) for r in out.collect())
    assert got == [(1, 6.0, None), (2, 7.0, True), (3, 1.0, None)]


def test_daily_counts_stream(spark, tmp_path):
    src, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    feed = src + "/*"
    d1 = dt.datetime(2014, 3, 1, 23, 59, tzinfo=UTC)
    d2 = dt.datetime(2014, 3, 2, 0, 1, tzinfo=UTC)
    _deliver(spark, src, "b1", [_row(1, 1.0, d1, "not active"), _row(1, 1.0, d1, "not active")])
    stream.daily_counts_stream(spark, feed, out, ckpt).awaitTermination()
    _deliver(spark, src, "b2", [_row(2, 1.0, d2), _row(3, 1.0, d1)])
    stream.daily_counts_stream(spark, feed, out, ckpt).awaitTermination()
    got = sorted(tuple(r) for r in stream.daily_counts(spark, out).collect())
    assert got == [(dt.date(2014, 3, 1), 3, 2, 2), (dt.date(2014, 3, 2), 1, 1, 0)]

"""Keyed collections in key ranges and the levelled log, on rows that the tests make up."""

from __future__ import annotations

import random

import pytest

from bioscope.sources import ranges, runs
from bioscope.sources.collections import open_collection
from bioscope.sources.manifest import commit_manifest, read_manifest

SCHEMA = "k long, seq long, v string"


def best(rows):
    """The row with the greatest order value per key."""
    out = {}
    for row in rows:
        if row[0] is not None and row[1:] > out.get(row[0], (-1,)):
            out[row[0]] = row[1:]
    return sorted((k, *rest) for k, rest in out.items())


def content(df):
    return sorted(map(tuple, df.collect()))


def files(tmp_path):
    return {p: (p.stat().st_mtime_ns, p.stat().st_size) for p in tmp_path.rglob("*.parquet")}


def test_an_upsert_leaves_other_ranges_as_they_were(spark, tmp_path):
    path = str(tmp_path / "c")
    rows = [(k, 1, "old") for k in range(0, 2000, 2)]
    out = ranges.write_ranges(spark, spark.createDataFrame(rows + rows[:50], SCHEMA), "k", "seq", path, rows_per_range=100)
    assert content(out) == best(rows)
    before, (_, manifest) = files(tmp_path), read_manifest(spark, path)
    assert 8 <= len(manifest["ranges"]) <= 12
    batch = [(401, 1, "new"), (400, 2, "changed"), (402, 0, "late"), (None, 5, "no key")]
    for _ in range(2):  # the second time changes nothing
        assert content(ranges.upsert_ranges(spark, path, spark.createDataFrame(batch, SCHEMA))) == best(rows + batch)
    after = files(tmp_path)
    assert {p: s for p, s in after.items() if p in before} == before
    _, changed = read_manifest(spark, path)
    folders = lambda m: {r["folder"] for r in m["ranges"]}
    assert len(folders(manifest) - folders(changed)) == 1 and len(folders(changed) - folders(manifest)) == 1
    assert content(open_collection(spark, path)) == best(rows + batch)


def test_reads_between_keys_skip_ranges(spark, tmp_path):
    path = str(tmp_path / "c")
    ranges.write_ranges(spark, spark.range(-500, 500).selectExpr("id k", "id seq", "'x' v"), "k", "seq", path, rows_per_range=100)
    some = ranges.open_ranges(spark, path, low=-20, high=35)
    assert [r.k for r in some.orderBy("k").collect()] == list(range(-20, 36))
    assert len(some.inputFiles()) < len(ranges.open_ranges(spark, path).inputFiles()) / 2


def test_growing_ranges_are_cut(spark, tmp_path):
    path = str(tmp_path / "c")
    ranges.write_ranges(spark, spark.createDataFrame([(1, 1, "a")], SCHEMA), "k", "seq", path, rows_per_range=50)
    for i in range(1, 4):  # ids that only grow
        ranges.upsert_ranges(spark, path, spark.range(i * 300, i * 300 + 300).selectExpr("id k", "id seq", "'x' v"))
    sizes = [r["rows"] for r in read_manifest(spark, path)[1]["ranges"]]
    assert sum(sizes) == 901 and max(sizes) <= 100
    assert ranges.upsert_ranges(spark, path, spark.createDataFrame([], SCHEMA)).count() == 901


def test_random_batches_equal_one_load(spark, tmp_path):
    pick = random.Random(6)
    everything = []
    path, log = str(tmp_path / "c"), str(tmp_path / "log")
    for n in range(7):
        batch = [(pick.choice([None, *range(-40, 40)]), pick.randrange(50), pick.choice("abc")) for _ in range(60)]
        everything += batch
        for _ in range(1 + n % 2):  # some are delivered again after a restart
            runs.add_run(spark, log, spark.createDataFrame(batch, SCHEMA), "k", "seq", n)
        runs.merge_levels(spark, log, path, runs_per_level=2)
    assert content(runs.fold_all(spark, log, path)) == best(everything)
    assert content(runs.fold_all(spark, log, path)) == best(everything)


def test_merges_read_only_full_levels(spark, tmp_path):
    log = str(tmp_path / "log")
    for n in range(6):
        runs.add_run(spark, log, spark.range(n, n + 3).selectExpr("id k", f"{n}L seq", "'x' v"), "k", "seq", n)
        runs.merge_levels(spark, log, runs_per_level=2)
    assert [r["level"] for r in read_manifest(spark, log)[1]["runs"]] == [2, 1]


def test_two_writers_cannot_both_publish(spark, tmp_path):
    path = str(tmp_path)
    commit_manifest(spark, path, 0, {"a": 1})
    with pytest.raises(RuntimeError, match="another writer"):
        commit_manifest(spark, path, 0, {"a": 2})
    assert read_manifest(spark, path) == (1, {"a": 1})


def test_small_runs_wait_until_they_are_worth_a_rewrite(spark, tmp_path):
    path, log = str(tmp_path / "c"), str(tmp_path / "log")
    ranges.write_ranges(spark, spark.range(100).selectExpr("id k", "0L seq", "'old' v"), "k", "seq", path)
    for n in range(16):
        runs.add_run(spark, log, spark.range(n, n + 3).selectExpr("id k", f"{n + 1}L seq", "'new' v"), "k", "seq", n)
        runs.merge_levels(spark, log, path, runs_per_level=2)
    assert read_manifest(spark, path)[0] == 1
    assert [r["level"] for r in read_manifest(spark, log)[1]["runs"]] == [4]
    assert runs.fold_all(spark, log, path).where("v = 'new'").count() == 18

"""Sources and sinks on small frames: dump scan, envelopes, replay, export, keyed writes."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from bioscope.functions.schema import collection_schema
from bioscope.sources.bulk import action_lines, bulk_actions, replay_dump
from bioscope.sources.export import export_snapshot, read_export
from bioscope.sources.release import read_table


def test_envelopes_and_replay_keep_last(spark, tmp_path):
    df = spark.createDataFrame([(1, "a", ["x", "y"]), (2, None, None)], "tid long, pref_name string, synonyms array<string>")
    actions = bulk_actions(df, "target", "tid")
    got = {r.id: json.loads(r.source) for r in actions.collect()}
    assert got == {"1": {"tid": 1, "pref_name": "a", "synonyms": ["x", "y"]}, "2": {"tid": 2, "pref_name": None, "synonyms": None}}
    later = spark.createDataFrame([("target", "document", "1", '{"tid": 1, "pref_name": "b"}')], "index string, type string, id string, source string")
    dump = str(tmp_path / "dump")
    first = action_lines(actions).withColumn("_o", F.lit(0))
    second = action_lines(later).withColumn("_o", F.lit(1))
    first.unionByName(second).coalesce(1).sortWithinPartitions("_o").drop("_o").write.text(dump)
    out = {r.id: json.loads(r.source) for r in replay_dump(spark, dump, str(tmp_path / "out")).collect()}
    assert out["1"]["pref_name"] == "b" and out["2"]["pref_name"] is None
    assert (tmp_path / "out" / "index=target").is_dir()


def test_export_round_trip(spark, tmp_path):
    schema = collection_schema("target")
    df = spark.createDataFrame([(1, "a", "Homo sapiens", "R1", "SINGLE PROTEIN", ["x"]), (2, None, None, "R2", "CELL-LINE", None)], schema)
    counts = {r.collection: r.rows for r in export_snapshot(spark, {"target": df}, str(tmp_path / "exp")).collect()}
    assert counts == {"target": 2}
    back = read_export(spark, str(tmp_path / "exp" / "target"))
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))
    assert back.schema["synonyms"].metadata["role"] == "keyword"
    settings = json.loads((tmp_path / "exp" / "target" / "settings.json").read_text())
    assert settings["fields"] == {}


def test_read_table_rejects_wrong_types(spark, tmp_path):
    release = tmp_path / "rel"
    spark.createDataFrame([(1, "x")], "record_id string, molregno string").write.parquet(str(release / "compound_records.parquet"))
    try:
        read_table(spark, str(release), "compound_records")
    except ValueError as exc:
        assert "record_id" in str(exc) and "missing column doc_id" in str(exc)
    else:
        raise AssertionError("schema mismatch not detected")


def test_release_reads_written_current_activities(spark, release_small, tmp_path):
    from bioscope.plans import dashboards, release
    from bioscope.sources.release import Release

    t = Release(spark, release_small)
    written = release.load_activities_latest(spark, t, str(tmp_path / "root"))
    path = str(tmp_path / "root" / "collections" / "activities_latest")
    stored = Release(spark, release_small, current_activities=path)
    assert written.count() == stored.current_activities.count()
    a = sorted(map(tuple, dashboards.activity_table_page(t).collect()))
    b = sorted(map(tuple, dashboards.activity_table_page(stored).collect()))
    assert a == b


def test_command_line_lists_and_runs_jobs(spark, release_small, tmp_path, capsys):
    from bioscope.__main__ import main

    main(["list"])
    listed = capsys.readouterr().out
    assert "build_molecules" in listed and "run_release" in listed
    out = str(tmp_path / "cloud")
    main(["assay_type_cloud", release_small, "--out", out])
    rows = spark.read.parquet(out).orderBy("rank").collect()
    assert rows and rows[0]["rank"] == 1 and all(r.n > 0 for r in rows)


def test_second_release_run_reuses_stages_and_matches(spark, release_small, tmp_path):
    from bioscope.plans.release import run_release
    from bioscope.sources.collections import open_collection
    from bioscope.sources.release import Release

    t = Release(spark, release_small)
    root = str(tmp_path / "release")
    first = sorted(map(tuple, run_release(spark, t, root).collect()))
    before = {n: sorted(map(repr, open_collection(spark, f"{root}/collections/{n}").collect())) for n in ("assays", "target")}
    second = sorted(map(tuple, run_release(spark, t, root).collect()))
    after = {n: sorted(map(repr, open_collection(spark, f"{root}/collections/{n}").collect())) for n in ("assays", "target")}
    assert first == second and before == after
    for c, extracted, loaded, failed, rows in first:
        assert loaded + failed == extracted and rows <= loaded
    attempts = list((tmp_path / "release" / "stage" / "release" / "papers").iterdir())
    assert len(attempts) == 1


def test_tolerant_load_keeps_rejects_with_reason(spark, tmp_path):
    from bioscope.functions.schema import collection_schema
    from bioscope.sources.collections import open_collection, tolerant_load

    # Made-up paper rows: one good, one with an impossible year, one without a key.
    rows = [(1, 2016, "t1"), (2, 0, "t2"), (None, 1999, "t3")]
    df = spark.createDataFrame(rows, "doc_id long, year long, title string")
    counts = tolerant_load(
        spark, df, collection_schema("papers"), "doc_id",
        str(tmp_path / "papers"), str(tmp_path / "rejects"), str(tmp_path / "scratch"),
    ).collect()[0]
    assert (counts.success, counts.failed) == (1, 2)
    rejects = {r.title: (r.field, r.reason) for r in open_collection(spark, str(tmp_path / "rejects")).collect()}
    assert rejects == {"t2": ("year", "out of range"), "t3": ("doc_id", "null key")}
    loaded = open_collection(spark, str(tmp_path / "papers")).collect()
    assert [(r.doc_id, str(r.year)) for r in loaded] == [(1, "2016-01-01")]


def test_a_changed_build_is_staged_anew(spark, release_small, tmp_path):
    from bioscope.plans import release
    from bioscope.sources.release import Release, build_name

    t = Release(spark, release_small)
    names = {build_name(df) for df in release.preload_builds(t).values()}
    # Spark numbers columns anew each time.
    assert len(names) == 5 and names == {build_name(df) for df in release.preload_builds(Release(spark, release_small)).values()}
    assert release.stage_papers(spark, t, str(tmp_path), "r").count() > 3
    fewer = {"docs": t["docs"].where("doc_id > 0 and year is null")}
    assert release.stage_papers(spark, fewer, str(tmp_path), "r").count() == fewer["docs"].count()

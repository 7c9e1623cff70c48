"""Fields that no schema declares, on lines that the tests make up."""

import json

import pytest
from pyspark.sql import types as T

from bioscope.sources import discovery
from bioscope.sources.collections import open_collection

DECLARED = T.StructType([T.StructField("k", T.LongType()), T.StructField("tags", T.ArrayType(T.StringType()))])


def staged(spark, path, lines):
    spark.createDataFrame([(x,) for x in lines], "value string").write.text(path)
    return path


def test_types_settle_over_differing_lines(spark, tmp_path):
    lines = [
        '{"k": 1, "whole": 3, "real": 1, "mixed": 7, "one_or_many": "x", "flag": true, "flag_or_number": true, "big": 12345678901234567890}',
        '{"k": 2, "whole": 4.0, "real": 2.50, "mixed": "seven", "one_or_many": ["y", 2, "x"], "flag": false, "flag_or_number": 1}',
        '{"k": 3, "whole": -2e2, "real": -0.0, "nested": {"b": [1]}, "say \\"it\'s\\"": "é", "tags": "t", "Tags": 9, "never": null}',
    ]
    root = str(tmp_path)
    out = discovery.load_documents(spark, staged(spark, f"{root}/stage", lines), DECLARED, f"{root}/c", f"{root}/r")
    rows = {r.k: r.asDict() for r in out.collect()}
    kinds = {f.name: f.dataType.simpleString() for f in out.schema.fields}
    assert kinds == {"k": "bigint", "tags": "array<string>", "Tags_2": "bigint", "big": "double", "flag": "boolean", "flag_or_number": "string",
                     "mixed": "string", "nested": "string", "one_or_many": "array<string>", "real": "double", "say \"it's\"": "string", "whole": "bigint"}
    assert [rows[k]["whole"] for k in (1, 2, 3)] == [3, 4, -200] and [rows[k]["mixed"] for k in (1, 2, 3)] == ["7", "seven", None]
    assert rows[1]["one_or_many"] == ["x"] and sorted(rows[2]["one_or_many"]) == ["2", "x", "y"]
    assert json.loads(rows[3]["nested"]) == {"b": [1]} and rows[3]["tags"] == ["t"] and rows[3]["Tags_2"] == 9
    assert out.schema["mixed"].metadata == {"role": "keyword", "declared": False} and out.schema["whole"].metadata["role"] == "value"
    report = {r.field: (r.type, r.role, r.n_filled, r.n_distinct) for r in discovery.undeclared_report(out).collect()}
    assert report["one_or_many"] == ("array<string>", "keyword", 2, 3) and report["real"] == ("double", "value", 3, 3)
    assert len(report) == 10


def test_a_new_field_arrives_with_the_next_load(spark, tmp_path):
    root = str(tmp_path)
    discovery.load_documents(spark, staged(spark, f"{root}/one", ['{"k": 1}']), DECLARED, f"{root}/c", f"{root}/r")
    assert open_collection(spark, f"{root}/c").columns == ["k", "tags"]
    assert discovery.undeclared_report(open_collection(spark, f"{root}/c")).count() == 0
    discovery.load_documents(spark, staged(spark, f"{root}/two", ['{"k": 1, "grade": "A"}']), DECLARED, f"{root}/c", f"{root}/r")
    assert [tuple(r) for r in open_collection(spark, f"{root}/c").collect()] == [(1, None, "A")]


def test_data_as_field_names_is_refused(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(discovery, "MOST_FIELDS", 3)
    path = staged(spark, str(tmp_path / "stage"), ['{"k": 1, "a": 1, "b": 1, "c": 1, "d": 1}'])
    with pytest.raises(ValueError, match="more than 3"):
        discovery.load_documents(spark, path, DECLARED, str(tmp_path / "c"), str(tmp_path / "r"))

"""Edge cases on small rows built here, including NULLs and repeats."""

from __future__ import annotations

import datetime as dt

import pytest
import regex
from pyspark.sql import functions as F

from bioscope.functions import text
from bioscope.functions.columns import inactive_flag, joined_values, sorted_set, split_multivalue
from bioscope.functions.schema import apply_schema, collection_schema, year_to_date
from bioscope.operators.explore import (
    keyword_filter,
    nested_terms,
    percent_breakdown,
    related_filter,
    table_view,
    term_counts,
)
from bioscope.operators.keyed import latest_per_key, merge_latest
from bioscope.operators.quantiles import box_plot
from bioscope.plans import entities


def test_inactive_flag(spark):
    df = spark.createDataFrame(
        [("Not Active",), ("INACTIVE",), ("Active",), ("not inactive",), (None,), ("Inactivé",), ("not  active",)],
        "c string",
    )
    got = [r[0] for r in df.select(inactive_flag(F.col("c"))).collect()]
    assert got == [True, True, False, True, None, False, False]


def test_split_multivalue(spark):
    df = spark.createDataFrame([("b|a|b",), ("a,b",), ("a|",), (None,), ("|",)], "c string")
    got = [r[0] for r in df.select(split_multivalue(F.col("c"))).collect()]
    assert got == [["a", "b"], ["a,b"], ["", "a"], None, [""]]


def test_group_concat_and_set(spark):
    df = spark.createDataFrame([(1, "b"), (1, "a"), (1, "b"), (1, None), (2, None)], "k int, v string")
    out = {
        r.k: (r.j, r.s)
        for r in df.groupBy("k").agg(joined_values("v").alias("j"), sorted_set("v").alias("s")).collect()
    }
    assert out == {1: ("a|b|b", ["a", "b"]), 2: (None, None)}


def test_year_to_date(spark):
    df = spark.createDataFrame([(2016,), (None,), (0,), (10000,), (1,)], "y long")
    got = [r[0] for r in df.select(year_to_date(F.col("y"))).collect()]
    assert got == [dt.date(2016, 1, 1), None, None, None, dt.date(1, 1, 1)]


def _terms(spark, s):
    df = spark.createDataFrame([(1, s)], "id long, t string")
    return [(r.pos, r.term) for r in text.analyze_english(df, "id", "t").orderBy("pos").collect()]


def test_english_analyzer_cases(spark):
    assert _terms(spark, "The rat's Café inhibitors") == [(1, "rat"), (2, "cafe"), (3, "inhibitors")]
    assert _terms(spark, "IC50 of 3.5 nM, 5-HT2A") == [
        (0, "ic50"), (2, "3.5"), (3, "nm"), (4, "5"), (5, "ht2a")
    ]
    assert _terms(spark, "Not Active") == [(1, "active")]
    assert _terms(spark, "Inactivé") == [(0, "inactive")]
    assert _terms(spark, "Straße Ærø œuvre") == [(0, "strasse"), (1, "aero"), (2, "oeuvre")]
    assert _terms(spark, "target’S") == [(0, "target")]


def test_standard_analyzer(spark):
    df = spark.createDataFrame([(1, "The rat's Café"), (2, "N"), (3, "n")], "id long, t string")
    got = [(r.id, r.pos, r.term) for r in text.analyze_standard(df, "id", "t").orderBy("id", "pos").collect()]
    assert got == [(1, 0, "the"), (1, 1, "rat's"), (1, 2, "café"), (2, 0, "n"), (3, 0, "n")]


def _python_terms(s: str) -> list[tuple[int, str]]:
    """Brute-force English analysis in plain Python, for comparison."""
    out = []
    for pos, tok in enumerate(regex.findall(text.TOKEN_PATTERN, s)):
        tok = regex.sub(text.POSSESSIVE_PATTERN, "", tok).lower()
        tok = tok.translate(str.maketrans(text.FOLD_FROM, text.FOLD_TO))
        for k, v in text.FOLD_EXPAND.items():
            tok = tok.replace(k, v)
        if tok not in text.ENGLISH_STOP_WORDS:
            out.append((pos, tok))
    return out


@pytest.mark.parametrize(
    "s",
    [
        "Déjà vu: the naïve coöperative receptor's IC50 was 3,5 µM; see ref_12 & 5-HT2A/B.",
        "ÀÉÎÕÜ çñ ÿ ß Œ Ø ł đ — 1.2.3 a:b o'clock it’s",
        "__init__ x_y 12;34 foo.bar. end",
    ],
)
def test_english_analyzer_matches_brute_force(spark, s):
    assert _terms(spark, s) == _python_terms(s)


def test_text_match_any_all(spark):
    df = spark.createDataFrame(
        [(1, "Selective kinase", None), (2, None, "potent inhibitor"), (3, "KINASES", "Sélective")],
        "doc_id long, title string, abstract string",
    )
    any_ids = sorted(r[0] for r in text.text_match(df, ["title", "abstract"], "selective inhibitors").select("doc_id").collect())
    assert any_ids == [1, 3]
    all_ids = sorted(r[0] for r in text.text_match(df, ["title", "abstract"], "kinase selective", "all").select("doc_id").collect())
    assert all_ids == [1]
    assert text.text_match(df, ["title", "abstract"], "the of", "any").count() == 0


def test_term_counts_list_and_ties(spark):
    df = spark.createDataFrame(
        [(["kinase", "kinase"],), (["kinase", "assay"],), (None,), (["b"],), (["a"],)], "t array<string>"
    )
    got = [(r["rank"], r.t, r.n) for r in term_counts(df, "t", 3).collect()]
    assert got == [(1, "kinase", 2), (2, "a", 1), (3, "assay", 1)]


def test_percent_breakdown(spark):
    df = spark.createDataFrame([("x", 9), ("x", 9), ("x", 9), ("x", 1), ("x", None)], "g string, s long")
    got = {r.s: r.pct for r in percent_breakdown(df, ["g"], "s").collect()}
    assert got == {9: 75.0, 1: 25.0}


def test_box_plot_exact(spark):
    df = spark.createDataFrame([("a", float(v)) if v is not None else ("a", None) for v in [1, 2, 3, 4, 100, None]], "g string, v double")
    r = box_plot(df, "v", ["g"]).collect()[0]
    assert (r.n, r["min"], r.q1, r.median, r.q3, r["max"]) == (5, 1.0, 2.0, 3.0, 4.0, 100.0)
    df2 = spark.createDataFrame([("a", 1.0), ("a", 2.0), ("a", 2.0), ("a", 10.0)], "g string, v double")
    r2 = box_plot(df2, "v", ["g"]).collect()[0]
    assert (r2.q1, r2.median, r2.q3) == (1.75, 2.0, 4.0)


def test_latest_per_key_and_merge(spark):
    df = spark.createDataFrame([(1, 1, "a"), (1, 2, "b"), (2, 5, "c"), (2, 5, "c")], "k long, seq long, v string")
    got = sorted((r.k, r.seq, r.v) for r in latest_per_key(df, "k", "seq").collect())
    assert got == [(1, 2, "b"), (2, 5, "c")]
    batch = spark.createDataFrame([(1, 1, "old"), (3, 1, "new"), (2, 6, "d")], "k long, seq long, v string")
    merged = sorted((r.k, r.seq, r.v) for r in merge_latest(df, batch, "k", "seq").collect())
    assert merged == [(1, 2, "b"), (2, 6, "d"), (3, 1, "new")]
    again = sorted((r.k, r.seq, r.v) for r in merge_latest(merge_latest(df, batch, "k", "seq"), batch, "k", "seq").collect())
    assert again == merged


def test_apply_schema_rejects(spark):
    df = spark.createDataFrame([(1, "1.5"), (2, "n/a"), (3, None), (None, "2")], "id long, v string")
    schema = collection_schema("activities")
    out = apply_schema(df.withColumnRenamed("id", "activity_id").withColumnRenamed("v", "standard_value"), schema, "activity_id")
    errs = {r.activity_id: r._errors for r in out.collect()}
    assert errs[1] == [] and errs[3] == []
    assert errs[2] == ["standard_value: not a double"]
    assert errs[None] == ["activity_id: null key"]


def test_keyword_filter(spark):
    df = spark.createDataFrame(
        [(1, "Homo sapiens", ["a"]), (2, "homo sapiens", ["b"]), (3, "Homo sapiens ", None), (4, None, ["a"]), (5, "Homo sapiens", None)],
        "tid long, organism string, synonyms array<string>",
    )
    assert sorted(r.tid for r in keyword_filter(df, {"organism": ["Homo sapiens"]}).collect()) == [1, 5]
    both = keyword_filter(df, {"organism": ["Homo sapiens"], "synonyms": ["a", "z"]})
    assert [r.tid for r in both.collect()] == [1]


def test_related_filter_once_and_list_edge(spark):
    mols = spark.createDataFrame([(1,), (2,), (3,)], "molregno long")
    acts = spark.createDataFrame([(1,), (1,), (None,)], "molregno long")
    assert [r.molregno for r in related_filter(mols, acts, "molregno").collect()] == [1]
    papers = spark.createDataFrame([(10,), (20,), (30,)], "doc_id long")
    m = spark.createDataFrame([([10, 20],), ([20],), (None,)], "compound_doc_id array<long>")
    got = sorted(r.doc_id for r in related_filter(papers, m, "doc_id", "compound_doc_id").collect())
    assert got == [10, 20]


def test_table_view_rank_and_offset(spark):
    df = spark.createDataFrame([(i, float(i % 3) if i % 4 else None) for i in range(1, 11)], "k long, v double")
    page = table_view(df, [F.col("v").asc_nulls_last(), F.col("k")], offset=2, limit=3, columns=["k", "v"])
    got = [(r["rank"], r.k) for r in page.collect()]
    full = sorted(range(1, 11), key=lambda i: ((i % 3) if i % 4 else 99, i))
    assert got == [(3, full[2]), (4, full[3]), (5, full[4])]


def test_nested_terms_counts_per_level(spark):
    df = spark.createDataFrame(
        [(4, ["x", "y"]), (4, ["x"]), (1, ["y"]), (1, None), (None, ["z"])], "p long, c array<string>"
    )
    got = sorted(tuple(r) for r in nested_terms(df, "p", "c", 10, 1).collect())
    assert got == [(1, 2, 1, "y", 1, 1), (4, 2, 2, "x", 2, 1)]


def _tables(spark, **frames):
    from bioscope.functions.schema import source_schema

    out = {}
    for name, rows in frames.items():
        out[name] = spark.createDataFrame(rows, source_schema(name))
    return out


def test_molecule_build_folds_children(spark):
    md = [(1, None, "R1", 1, "Small molecule", 0, 0, 0, None, "MOL", 2016, 1), (2, None, "R2", 0, None, 0, 0, 0, None, "MOL", None, 1)]
    props = [(1,) + (None,) * 23]
    ind = [(10, 1, 1, "e1", "t1", "m1", "H1"), (11, 1, 4, "e2", "t2", "m2", "H2"), (12, 1, 2, None, "t2", "m3", "H1")]
    recs = [(1, 1, 100, 7, "k", "[3H]x"), (1, 1, 100, 7, "k", "[3H]x"), (2, 1, 101, 99, "k2", None)]
    t = _tables(spark, molecule_dictionary=md, compound_properties=props, drug_indication=ind, compound_records=recs)
    rows = {r.molregno: r for r in entities.build_molecules(t).collect()}
    assert len(rows) == 2
    one = rows[1]
    assert one.max_phase_for_ind == 4 and one.usan_year == dt.date(2016, 1, 1)
    assert one.mesh_heading == ["H1", "H2"] and one.efo_id == ["e1", "e2"]
    assert one.compound_name == ["[3H]x"] and one.compound_doc_id == [100, 101] and one.compound_src_id == [7, 99]
    two = rows[2]
    assert two.mesh_heading is None and two.compound_name is None and two.max_phase_for_ind is None


def test_target_build_shared_synonym_once(spark):
    td = [(1, "T", "Homo sapiens", "RT1", "SINGLE PROTEIN", 9606), (2, "U", None, "RT2", "CELL-LINE", None)]
    tc = [(1, 1, 100, 0), (2, 1, 200, 0), (3, 1, 200, 0)]
    cs = [(1, 100, "shared", "x"), (2, 200, "shared", "x"), (3, 200, "Other", "x"), (4, 200, None, "x")]
    t = _tables(spark, target_dictionary=td, target_components=tc, component_synonyms=cs)
    rows = {r.tid: r.synonyms for r in entities.build_targets(t).collect()}
    assert rows == {1: ["Other", "shared"], 2: None}


def test_assay_build_drops_unknown_codes(spark):
    base = (None, None, 1, 5, "R", 1, "D", None, None, None, None, None)
    assays = [(1, "B") + base, (2, "b") + base, (3, None) + base]
    t = _tables(spark, assays=assays, assay_type=[("B", "Binding")], relationship_type=[("D", "Direct")])
    assert [r.assay_id for r in entities.build_assays(t).collect()] == [1]


def test_field_roles(spark, release_small):
    from bioscope import jobs

    rows = {(r.collection, r.field): (r.type, r.role, r.declared) for r in jobs.collection_field_roles(spark, release_small).collect()}
    assert rows[("activities", "activity_id")] == ("bigint", "key", True)
    assert rows[("activities", "molregno")] == ("bigint", "value", True)
    assert rows[("activities", "inactive")] == ("boolean", "value", True)
    assert rows[("assays", "description")] == ("string", "english", True)
    assert rows[("assays", "assay_tissue")] == ("string", "keyword", False)
    assert rows[("molecules", "ro3_pass")] == ("string", "standard", True)
    assert rows[("molecules", "compound_src_id")] == ("array<bigint>", "keyword", False)
    assert rows[("molecules", "compound_doc_id")] == ("array<bigint>", "value", True)
    assert rows[("molecules", "usan_year")] == ("date", "value", True)
    assert rows[("target", "synonyms")] == ("array<string>", "keyword", True)
    assert sum(1 for v in rows.values() if not v[2]) == 5
    assert len(rows) == 12 + 16 + 43 + 14 + 6


def test_replace_collection_validates_first(spark, tmp_path):
    from bioscope.functions.schema import collection_schema
    from bioscope.sources.collections import open_collection, replace_collection

    schema = collection_schema("target")
    path = str(tmp_path / "target")
    good = spark.createDataFrame([(1, "a", "b", "c", "d", ["x"])], schema)
    replace_collection(spark, good, path, schema)
    bad = spark.createDataFrame([(1, "a")], "tid string, pref_name string")
    with pytest.raises(ValueError):
        replace_collection(spark, bad, path, schema)
    assert [tuple(r) for r in open_collection(spark, path).collect()] == [(1, "a", "b", "c", "d", ["x"])]
    newer = spark.createDataFrame([(2, "n", None, "r", "t", None)], schema)
    out = replace_collection(spark, newer, path, schema)
    assert [tuple(r) for r in out.collect()] == [(2, "n", None, "r", "t", None)]


def test_connected_components(spark):
    from bioscope.operators.graph import component_labels

    edges = spark.createDataFrame([(1, 2), (2, 3), (5, 4), (6, 6), (7, 8), (8, 3)], "a long, b long")
    got = {r.node: r.label for r in component_labels(edges).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 7: 1, 8: 1, 4: 4, 5: 4}


def test_component_search_sends_no_nodes_to_every_machine(spark):
    from bioscope.operators import graph

    edges = spark.range(9).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    for step in (graph._large_star, graph._small_star):
        plan = step(edges)._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_merge_columns_keeps_parent_key(spark):
    from bioscope.operators.denormalize import merge_columns

    parent = spark.createDataFrame([(1, "a"), (2, "b")], "k long, x string")
    child = spark.createDataFrame([(1, "A", 10)], "k long, x string, y long")
    left = sorted(tuple(r) for r in merge_columns(parent, child, "k").collect())
    assert left == [(1, "a", 10), (2, "b", None)]
    right = sorted(tuple(r) for r in merge_columns(parent, child, "k", prefer="right").collect())
    assert right == [(1, "A", 10), (2, None, None)]


def test_group_helpers_and_counts(spark):
    from bioscope.operators.denormalize import group_concat, group_representative, group_set
    from bioscope.operators.explore import row_counts

    df = spark.createDataFrame([(1, "b", 2), (1, "a", 4), (1, "b", 1), (2, None, None)], "k long, v string, p long")
    assert sorted(tuple(r) for r in group_concat(df, "k", ["v"]).collect()) == [(1, "a|b|b"), (2, None)]
    assert sorted(tuple(r) for r in group_set(df, "k", ["v"]).collect()) == [(1, ["a", "b"]), (2, None)]
    assert sorted(tuple(r) for r in group_representative(df, "k", {"p": "max"}).collect()) == [(1, 4), (2, None)]
    counts = {r.collection: r.rows for r in row_counts({"empty": df.limit(0), "three": df.limit(3)}).collect()}
    assert counts == {"empty": 0, "three": 3}


def test_navigate_both_directions_of_a_list_edge(spark):
    from bioscope.operators.explore import navigate

    mols = spark.createDataFrame([(1, [10, 20]), (2, [20]), (3, None)], "molregno long, compound_doc_id array<long>")
    papers = spark.createDataFrame([(10, "a"), (20, "b"), (30, "c")], "doc_id long, title string")
    forward = navigate({"molecules": mols.where("molregno = 1"), "papers": papers}, ["molecules", "papers"])
    assert sorted(r.doc_id for r in forward.collect()) == [10, 20]
    back = navigate({"papers": papers.where("doc_id = 20"), "molecules": mols}, ["papers", "molecules"])
    assert sorted(r.molregno for r in back.collect()) == [1, 2]


def test_long_mixed_token_is_one_term_and_rare_letters_fold(spark):
    text_ = "a1" * 20_000
    df = spark.createDataFrame([(1, text_), (2, "İzmir ƶ ɓeta")], "k long, t string")
    terms = {(r.k, r.pos): r.term for r in text.analyze_english(df, "k", "t").collect()}
    assert terms == {(1, 0): text_, (2, 0): "izmir", (2, 1): "z", (2, 2): "beta"}


def test_failed_write_keeps_the_old_collection(spark, tmp_path):
    from bioscope.sources.collections import open_collection, publish

    path = str(tmp_path / "collection")
    publish(spark, spark.range(5), path)
    failing = spark.range(100).select(F.when(F.col("id") < 90, F.col("id")).otherwise(F.raise_error(F.lit("stopped"))).cast("long").alias("id"))
    with pytest.raises(Exception, match="stopped"):
        publish(spark, failing, path)
    assert open_collection(spark, path).count() == 5
    publish(spark, spark.range(7), path)
    assert open_collection(spark, path).count() == 7


def test_repeated_release_run_reuses_stages(spark, release_small, release_odd):
    from bioscope.sources.release import release_name

    name = release_name(spark, release_small)
    assert name == release_name(spark, release_small) != release_name(spark, release_odd)

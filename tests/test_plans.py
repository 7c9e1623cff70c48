"""Plan checks: the builds and analyzers stay inside the JVM and never pair all rows."""

from __future__ import annotations

import pytest

from bioscope import jobs

BANNED = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df) -> str:
    mode = df._sc._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


@pytest.mark.parametrize(
    "name",
    [
        "build_activities",
        "build_assays",
        "build_molecules",
        "build_papers",
        "build_targets",
        "english_terms_papers",
        "standard_terms_properties",
        "activity_wide_view",
        "assay_activity_summary",
        "molecule_type_indication_heatmap",
        "paper_abstract_word_cloud",
        "target_component_groups",
    ],
)
def test_no_python_or_cross_product(spark, release_small, name):
    plan = _plan(getattr(jobs, name)(spark, release_small))
    for node in BANNED:
        assert node not in plan, f"{name} plan contains {node}"


def test_scans_are_pruned(spark, release_small):
    df = jobs.paper_title_word_cloud(spark, release_small)
    assert "ReadSchema: struct<title:string>" in _formatted(df)


def test_pushed_filter_reaches_scan(spark, release_small):
    df = jobs.paper_table_page(spark, release_small)
    assert "EqualTo(doc_type,PUBLICATION)" in _formatted(df)


def test_paper_counts_read_only_the_needed_activity_columns(spark, release_small):
    plan = jobs.paper_content_counts(spark, release_small)._jdf.queryExecution().executedPlan().toString()
    scan = next(line for line in plan.splitlines() if "activities.parquet" in line)
    read = scan.split("ReadSchema: struct<")[1].split(">")[0]
    assert {field.split(":")[0] for field in read.split(",")} == {"activity_id", "doc_id", "loaded_at"}


@pytest.mark.parametrize("name", ["molecule_target_pairs", "activity_wide_view"])
def test_activities_of_one_assay_are_joined_unsorted(spark, release_small, name):
    plan = _plan(getattr(jobs, name)(spark, release_small))
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan


def test_pairs_are_dealt_out_before_they_are_counted(spark, release_small):
    plan = _plan(jobs.molecule_target_pairs(spark, release_small))
    assert "REPARTITION_BY_NUM" in plan[:plan.index("ShuffledHashJoin")]

"""Dashboard panels of the five collections, as calls to the explore operators.

Every panel takes ``tables`` (a release mapping) and builds on the entity
builds, so a panel's work grows with the release it reads.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bioscope.functions.columns import link
from bioscope.functions.text import text_match
from bioscope.operators.explore import (
    all_term_counts,
    heatmap,
    keyword_filter,
    navigate,
    nested_terms,
    percent_breakdown,
    table_view,
    term_counts,
    time_filter,
    word_cloud,
)
from bioscope.operators.quantiles import box_plot
from bioscope.plans.entities import (
    Tables,
    build_assays,
    build_molecules,
    build_papers,
    build_targets,
    latest_activities,
)
from bioscope.sources.collections import publish

# --- targets ----------------------------------------------------------------


def target_organism_type_heatmap(tables: Tables) -> DataFrame:
    """Targets per organism (top 20) and target type (top 10)."""
    return heatmap(build_targets(tables), "organism", "target_type", 20, 10)


def target_organism_bubbles(tables: Tables) -> DataFrame:
    """The 20 most frequent organisms by number of targets."""
    return term_counts(build_targets(tables), "organism", 20)


def target_external_links(
    tables: Tables,
    prefix: str = "https://registry.example.org/target/",
    suffix: str = "/",
) -> DataFrame:
    """A link per target built from its registry id and a caller's template."""
    td = tables["target_dictionary"]
    return td.select("tid", "registry_id", link("registry_id", prefix, suffix).alias("link"))


def target_keyword_filter(
    tables: Tables, organisms=("Homo sapiens",), synonyms=()
) -> DataFrame:
    """Targets whose organism (and, if given, a synonym) equals a value exactly."""
    return keyword_filter(
        build_targets(tables), {"organism": list(organisms), "synonyms": list(synonyms)}
    )


def target_table_page(tables: Tables, offset: int = 0, limit: int = 100) -> DataFrame:
    """Target data table page: single proteins by organism, name, then id."""
    t = build_targets(tables)
    return table_view(
        t,
        [
            F.col("organism").asc_nulls_last(),
            F.col("pref_name").asc_nulls_last(),
            F.col("tid").asc(),
        ],
        offset,
        limit,
        ["tid", "organism", "pref_name", "synonyms"],
        where=F.col("target_type") == "SINGLE PROTEIN",
    )


# --- molecules --------------------------------------------------------------


def molecule_type_indication_heatmap(tables: Tables) -> DataFrame:
    """Molecules per molecule type (top 10) and indication heading (top 20)."""
    return heatmap(build_molecules(tables), "molecule_type", "mesh_heading", 10, 20)


def phase_indication_donut(tables: Tables) -> DataFrame:
    """Top 10 headings within each of the top 10 highest phases."""
    return nested_terms(
        build_molecules(tables),
        "max_phase_for_ind",
        "mesh_heading",
        10,
        10,
        names=("phase", "phase_n", "phase_rank", "mesh_heading", "n", "child_rank"),
    )


def source_indication_donut(tables: Tables) -> DataFrame:
    """Top 5 headings within each of the top 10 deposition sources."""
    return nested_terms(
        build_molecules(tables),
        "compound_src_id",
        "mesh_heading",
        10,
        5,
        names=("src_id", "src_n", "src_rank", "mesh_heading", "n", "child_rank"),
    )


def molecule_table_page(tables: Tables, offset: int = 0, limit: int = 100) -> DataFrame:
    """Molecule data table page for molecules with indications: phase, weight, id."""
    m = build_molecules(tables)
    return table_view(
        m,
        [
            F.col("max_phase_for_ind").desc(),
            F.col("full_mwt").asc_nulls_last(),
            F.col("molregno").asc(),
        ],
        offset,
        limit,
        ["molregno", "registry_id", "molecule_type", "max_phase_for_ind", "full_mwt", "mesh_heading"],
        where=F.col("max_phase_for_ind").isNotNull(),
    )


# --- papers -----------------------------------------------------------------


def _paper_cloud(tables: Tables, field: str, size: int = 50) -> DataFrame:
    return word_cloud(build_papers(tables), field, size)


def paper_title_word_cloud(tables: Tables) -> DataFrame:
    """Top 50 English title terms by number of papers containing them."""
    return _paper_cloud(tables, "title")


def paper_abstract_word_cloud(tables: Tables) -> DataFrame:
    """Top 50 English abstract terms by number of papers containing them."""
    return _paper_cloud(tables, "abstract")


def papers_year_range(
    tables: Tables, start=dt.date(2005, 1, 1), end=dt.date(2010, 12, 31)
) -> DataFrame:
    """Papers whose year date lies in a dashboard time range, ends inclusive."""
    # The source's year numbers let the scan skip row groups; the dates decide.
    docs = tables["docs"].where(F.col("year").between(start.year, end.year))
    return time_filter(build_papers({"docs": docs}), "year", start, end).select(
        "doc_id", "year", "journal", "title"
    )


def paper_table_page(tables: Tables, offset: int = 0, limit: int = 100) -> DataFrame:
    """Paper data table page: publications, newest year first, then id."""
    return table_view(
        build_papers(tables),
        [F.col("year").desc_nulls_last(), F.col("doc_id").asc()],
        offset,
        limit,
        ["doc_id", "year", "journal", "title", "authors"],
        where=F.col("doc_type") == "PUBLICATION",
    )


def paper_text_match_any(tables: Tables, query: str = "Selective kinase inhibitors") -> DataFrame:
    """Papers whose title or abstract holds any term of the analysed query."""
    return text_match(build_papers(tables), ["title", "abstract"], query, "any").select("doc_id")


def paper_text_match_all(tables: Tables, query: str = "potent selective kinase") -> DataFrame:
    """Papers whose title and abstract terms together hold every query term."""
    return text_match(build_papers(tables), ["title", "abstract"], query, "all").select("doc_id")


def papers_per_year(tables: Tables) -> DataFrame:
    """Date histogram: papers per publication year and document type."""
    p = build_papers(tables).where(F.col("year").isNotNull())
    return p.groupBy("year", "doc_type").agg(F.count(F.lit(1)).alias("n"))


# --- assays -----------------------------------------------------------------


def assay_score_percent_bars(tables: Tables) -> DataFrame:
    """Each confidence score's share of assays within (assay type, tissue)."""
    return percent_breakdown(
        build_assays(tables), ["assay_type", "assay_tissue"], "confidence_score"
    ).select("assay_type", "assay_tissue", "confidence_score", "n", "pct")


def assay_organism_bubbles(tables: Tables) -> DataFrame:
    """The 20 most frequent assay organisms by number of assays (exact values)."""
    return term_counts(build_assays(tables), "assay_organism", 20)


def assay_description_word_cloud(tables: Tables) -> DataFrame:
    """Top 50 English terms of assay descriptions, by assays containing them."""
    return word_cloud(build_assays(tables), "description", 50)


def assay_type_cloud(tables: Tables) -> DataFrame:
    """Assay type descriptions as whole keywords, all values, by assay count."""
    counts = all_term_counts(build_assays(tables), "assay_desc")
    # One bucket per known assay type code, so the ranked set is as small as
    # the code table.
    order = [F.col("n").desc(), F.col("assay_desc").asc()]
    return counts.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"), "assay_desc", "n"
    )


def assay_table_page(tables: Tables, offset: int = 100, limit: int = 50) -> DataFrame:
    """Assay data table page: by confidence score (NULLs last), then id; rows 101 to 150."""
    return table_view(
        build_assays(tables),
        [F.col("confidence_score").desc_nulls_last(), F.col("assay_id").asc()],
        offset,
        limit,
        ["assay_id", "assay_desc", "assay_organism", "confidence_score", "description"],
    )


# --- activities -------------------------------------------------------------


def activity_order() -> list[Column]:
    """The activity table's order: by value (NULLs last), then id."""
    return [F.asc_nulls_last("standard_value"), F.asc("activity_id")]


def activity_table_rows(tables: Tables) -> DataFrame:
    """All current activities with the columns of the activity data table."""
    columns = ["activity_id", "molregno", "assay_id", "standard_type", "standard_relation", "standard_value", "standard_units", "inactive"]
    return latest_activities(tables, *columns[1:]).select(*columns)


def activity_value_box_plot(tables: Tables) -> DataFrame:
    """Exact box plot of standard values per (standard type, units)."""
    return box_plot(latest_activities(tables, "standard_type", "standard_units", "standard_value"), "standard_value", ["standard_type", "standard_units"])


def activity_value_box_plot_approx(tables: Tables) -> DataFrame:
    """Sketch-based box plot: quartile ranks within about 0.3% of n."""
    return box_plot(
        latest_activities(tables, "standard_type", "standard_units", "standard_value"),
        "standard_value",
        ["standard_type", "standard_units"],
        exact=False,
    )


def activity_table_page(tables: Tables, offset: int = 0, limit: int = 100) -> DataFrame:
    """Activity data table page: current IC50 rows by value (NULLs last), then id."""
    return table_view(
        latest_activities(
            tables, "molregno", "assay_id", "standard_type", "standard_relation", "standard_value", "standard_units",
            "inactive"),
        [F.col("standard_value").asc_nulls_last(), F.col("activity_id").asc()],
        offset,
        limit,
        [
            "activity_id",
            "molregno",
            "assay_id",
            "standard_relation",
            "standard_value",
            "standard_units",
            "inactive",
        ],
        where=F.col("standard_type") == "IC50",
    )


# --- relational navigation --------------------------------------------------


def potent(a: DataFrame, max_nm: float = 100.0) -> DataFrame:
    """Activities measured as IC50 = value nM with value at most ``max_nm``."""
    return a.where(
        (F.col("standard_type") == "IC50")
        & (F.col("standard_relation") == "=")
        & (F.col("standard_units") == "nM")
        & (F.col("standard_value") <= max_nm)
    )


def molecules_with_potent_activity(tables: Tables) -> DataFrame:
    """Molecules related through the activity edge to potent activities."""
    found = navigate(
        {"activities": potent(latest_activities(tables, "molregno", "standard_type", "standard_relation", "standard_units", "standard_value")), "molecules": build_molecules(tables)},
        ["activities", "molecules"],
    )
    return found.select("molregno", "registry_id", "molecule_type")


def targets_of_molecule_type(tables: Tables, molecule_type: str = "Protein") -> DataFrame:
    """Targets reached from molecules of one type via activities and assays."""
    collections = {
        "molecules": tables["molecule_dictionary"].where(F.col("molecule_type") == molecule_type),
        "activities": latest_activities(tables, "molregno", "assay_id").select("molregno", "assay_id"),
        "assays": build_assays(tables).select("assay_id", "tid"),
        "target": build_targets(tables),
    }
    found = navigate(collections, ["molecules", "activities", "assays", "target"])
    return found.select("tid", "pref_name", "organism", "target_type")


def papers_of_therapeutic_molecules(tables: Tables) -> DataFrame:
    """Papers in which therapeutic molecules were recorded (list edge)."""
    collections = {
        "molecules": build_molecules(tables).where(F.col("therapeutic_flag") == 1),
        "papers": build_papers(tables),
    }
    return navigate(collections, ["molecules", "papers"]).select("doc_id", "year", "title")


# --- further panels -----------------------------------------------------------


def activity_comment_word_cloud(tables: Tables) -> DataFrame:
    """Top 50 English terms of current activity comments, by activities containing them."""
    return word_cloud(latest_activities(tables, "activity_comment"), "activity_comment", 50)


def paper_journal_bubbles(tables: Tables) -> DataFrame:
    """The 20 most frequent journals by number of papers."""
    return term_counts(build_papers(tables), "journal", 20)


def assay_confidence_by_target_type(tables: Tables) -> DataFrame:
    """Each confidence score's share of assays within the type of their target.

    Assays without a known target type are left out.  Output
    ``(target_type, confidence_score, n, pct)``; pct sums to 100 per type.
    """
    targets = tables["target_dictionary"].select("tid", "target_type")
    assays = build_assays(tables).select("tid", "confidence_score").join(targets, "tid", "inner")
    return percent_breakdown(assays, ["target_type"], "confidence_score")


def molecule_weight_box_plot(tables: Tables) -> DataFrame:
    """Exact box plot of molecular weight (full_mwt) per molecule type."""
    m = build_molecules(tables).select("molecule_type", "full_mwt")
    return box_plot(m, "full_mwt", ["molecule_type"])


# --- refresh ------------------------------------------------------------------

#: Charts of each dashboard.
CHARTS = {
    "targets": (target_organism_type_heatmap, target_organism_bubbles),
    "molecules": (molecule_type_indication_heatmap, phase_indication_donut, source_indication_donut),
    "papers": (paper_title_word_cloud, paper_abstract_word_cloud),
    "assays": (assay_score_percent_bars, assay_organism_bubbles, assay_description_word_cloud, assay_type_cloud),
    "activities": (activity_value_box_plot,),
}


def refresh_dashboards(spark: SparkSession, tables: Tables, root: str) -> DataFrame:
    """Write the rows of every chart to ``<root>/<chart>`` and report their number and their sum of ``n``.

    A repeated run publishes new versions, which replace the charts once they are complete.
    """
    reports = []
    for dashboard, charts in CHARTS.items():
        for chart in charts:
            written = publish(spark, chart(tables), f"{root}/{chart.__name__}")
            reports.append(written.agg(F.count("*").alias("rows"), F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("total_n")).select(
                F.lit(dashboard).alias("dashboard"), F.lit(chart.__name__).alias("chart"), "rows", "total_n"))
    return reduce(DataFrame.unionByName, reports)

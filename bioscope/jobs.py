"""Runnable jobs: each takes ``(spark, release)`` and returns a DataFrame.

``release`` is the folder holding the release's Parquet tables.  Jobs that
write (staging, loads, exports) put their output in a fresh run folder under
the shared folder named by ``spark.checkpoint.dir`` and return what they read
back from it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bioscope.operators.explore import keyword_filter
from bioscope.plans import changes as c
from bioscope.plans import dashboards as d
from bioscope.plans import entities as e
from bioscope.plans import evidence as ev
from bioscope.plans import potency as po
from bioscope.plans import release as r
from bioscope.plans import reports as rep
from bioscope.session import new_run_path, shared_path
from bioscope.sources.bulk import bulk_actions
from bioscope.sources.collections import has_version, open_collection, publish
from bioscope.sources.layouts import clustered, read_page, write_sorted
from bioscope.sources.manifest import read_manifest
from bioscope.sources.release import Release, build_name, read_table, release_name
from bioscope.sources.term_index import search_terms, write_term_index


def _t(spark: SparkSession, release: str) -> Release:
    return Release(spark, release)


def _over_release(plan: Callable[[Release], DataFrame]) -> Callable[[SparkSession, str], DataFrame]:
    """The job that runs ``plan`` over the tables of a release, under the plan's name and docstring."""

    def job(spark: SparkSession, release: str) -> DataFrame:
        return plan(_t(spark, release))

    job.__name__ = job.__qualname__ = plan.__name__
    job.__doc__ = plan.__doc__
    return job


def _kept(spark: SparkSession, release: str, kind: str, df: DataFrame) -> str:
    """Where something made of ``df`` is kept for later jobs over the same release and build."""
    return shared_path(spark, kind, release_name(spark, release), build_name(df))


# --- builds -----------------------------------------------------------------

build_activities = _over_release(e.build_activities)
build_assays = _over_release(e.build_assays)
build_molecules = _over_release(e.build_molecules)
build_papers = _over_release(e.build_papers)
build_targets = _over_release(e.build_targets)
molecule_synonym_lists = _over_release(ev.molecule_synonym_lists)
compound_source_names = _over_release(ev.compound_source_names)
molecule_structure_fields = _over_release(ev.molecule_structure_fields)
target_accessions = _over_release(ev.target_accessions)


def read_release_table(spark: SparkSession, release: str, table: str = "compound_records") -> DataFrame:
    """One source table of the release, checked against its declared schema first."""
    return read_table(spark, release, table)


# --- release runs and loads -------------------------------------------------


def run_release(spark: SparkSession, release: str) -> DataFrame:
    """Build, stage, validate and load all five collections; a repeated run reuses its stages."""
    return r.run_release(spark, _t(spark, release), shared_path(spark, "releases"), release_name(spark, release))


release_row_counts = _over_release(rep.release_row_counts)


def stage_collection_jsonl(spark: SparkSession, release: str) -> DataFrame:
    """Stage the paper collection as JSON lines and return the staged rows."""
    return r.stage_papers(spark, _t(spark, release), shared_path(spark, "releases"), release_name(spark, release))


def load_activities_latest(spark: SparkSession, release: str) -> DataFrame:
    """Write the keyed activity collection (latest delivery per id) and read it back."""
    return r.load_activities_latest(spark, _t(spark, release), new_run_path(spark, "keyed"))


def tolerant_load_counts(spark: SparkSession, release: str) -> DataFrame:
    """Load molecules, skipping rows whose values do not fit; (success, failed)."""
    return r.tolerant_load_molecules(spark, _t(spark, release), new_run_path(spark, "tolerant"))


def quarantine_invalid_papers(spark: SparkSession, release: str) -> DataFrame:
    """Coerce papers to the declared schema; return quarantined rows with reasons."""
    return r.quarantine_invalid_papers(spark, _t(spark, release), new_run_path(spark, "quarantine"))


def export_snapshot(spark: SparkSession, release: str) -> DataFrame:
    """Run a release, then export its five collections with schema and analyzer settings."""
    root = new_run_path(spark, "export")
    r.run_release(spark, _t(spark, release), root).collect()
    return r.export_release(spark, root, f"{root}/export")


def bulk_action_envelopes(spark: SparkSession, release: str) -> DataFrame:
    """Each target wrapped as a load action that names its collection, type and id."""
    return bulk_actions(e.build_targets(_t(spark, release)), "target", "tid")


# --- dashboards ---------------------------------------------------------------

target_organism_type_heatmap = _over_release(d.target_organism_type_heatmap)
target_organism_bubbles = _over_release(d.target_organism_bubbles)
target_external_links = _over_release(d.target_external_links)
target_keyword_filter = _over_release(d.target_keyword_filter)
target_table_page = _over_release(d.target_table_page)
molecule_type_indication_heatmap = _over_release(d.molecule_type_indication_heatmap)
phase_indication_donut = _over_release(d.phase_indication_donut)
source_indication_donut = _over_release(d.source_indication_donut)
molecule_table_page = _over_release(d.molecule_table_page)
paper_title_word_cloud = _over_release(d.paper_title_word_cloud)
paper_abstract_word_cloud = _over_release(d.paper_abstract_word_cloud)
papers_year_range = _over_release(d.papers_year_range)
paper_table_page = _over_release(d.paper_table_page)
paper_text_match_any = _over_release(d.paper_text_match_any)
paper_text_match_all = _over_release(d.paper_text_match_all)


def paper_phrase_match(spark: SparkSession, release: str, phrase: str = "inhibition of activity") -> DataFrame:
    """Papers whose title or abstract holds a phrase, found through a term index of the release's papers.

    The index is written with the first search and serves all later ones over the same release.
    """
    papers = e.build_papers(_t(spark, release))
    index = _kept(spark, release, "term-index", papers)
    if not read_manifest(spark, index)[0]:
        write_term_index(spark, papers, "doc_id", ["title", "abstract"], index)
    return search_terms(spark, index, phrase, "phrase")


papers_per_year = _over_release(d.papers_per_year)
assay_score_percent_bars = _over_release(d.assay_score_percent_bars)
assay_organism_bubbles = _over_release(d.assay_organism_bubbles)
assay_description_word_cloud = _over_release(d.assay_description_word_cloud)
assay_type_cloud = _over_release(d.assay_type_cloud)
assay_table_page = _over_release(d.assay_table_page)
activity_value_box_plot = _over_release(d.activity_value_box_plot)
activity_value_box_plot_approx = _over_release(d.activity_value_box_plot_approx)
activity_table_page = _over_release(d.activity_table_page)
molecules_with_potent_activity = _over_release(d.molecules_with_potent_activity)
targets_of_molecule_type = _over_release(d.targets_of_molecule_type)
papers_of_therapeutic_molecules = _over_release(d.papers_of_therapeutic_molecules)


def activity_deep_page(spark: SparkSession, release: str, offset: int = 10_000, limit: int = 100) -> DataFrame:
    """A page far down in the table of all current activities, by value and id.

    The table is sorted once per release; each page then opens only the ranges it lies in.
    """
    rows = d.activity_table_rows(_t(spark, release))
    path = _kept(spark, release, "sorted-activities", rows)
    if not read_manifest(spark, path)[0]:
        write_sorted(spark, rows, d.activity_order(), path)
    return read_page(spark, path, d.activity_order(), offset, limit)


def assays_by_filters(spark: SparkSession, release: str, organisms: tuple[str, ...] = ("Homo sapiens",), scores: tuple[int, int] = (7, 8)) -> DataFrame:
    """Assays of given organisms with a confidence score in a range, as the assay dashboard's filters ask.

    The collection is written once per release with rows of similar organism, type and score together, so a filter on any of
    them reads a small part of it.
    """
    assays = e.build_assays(_t(spark, release))
    path = _kept(spark, release, "clustered-assays", assays)
    if not has_version(spark, path):
        publish(spark, clustered(assays, ["assay_organism", "assay_desc", "confidence_score"]), path)
    found = keyword_filter(open_collection(spark, path), {"assay_organism": organisms})
    return found.where(F.col("confidence_score").between(*scores)).select("assay_id", "assay_organism", "assay_desc", "confidence_score")


def refresh_dashboards(spark: SparkSession, release: str) -> DataFrame:
    """Compute every chart of the five dashboards, write its rows, and report what each holds."""
    return d.refresh_dashboards(spark, _t(spark, release), shared_path(spark, "dashboards", release_name(spark, release)))


# --- reports ------------------------------------------------------------------

english_terms_papers = _over_release(rep.english_terms_papers)
english_terms_assays = _over_release(rep.english_terms_assays)
english_terms_activity_comments = _over_release(rep.english_terms_activity_comments)
standard_terms_properties = _over_release(rep.standard_terms_properties)
split_pipe_values = _over_release(rep.split_pipe_values)
compound_name_concat = _over_release(rep.compound_name_concat)


def collection_field_roles(spark: SparkSession, release: str) -> DataFrame:
    """Each field of the five builds with its type, search role and declaration."""
    return rep.collection_field_roles(spark, _t(spark, release))


assay_activity_summary = _over_release(rep.assay_activity_summary)
target_activity_summary = _over_release(rep.target_activity_summary)
molecule_activity_profile = _over_release(rep.molecule_activity_profile)
assay_inactive_rates = _over_release(rep.assay_inactive_rates)
molecule_target_pairs = _over_release(rep.molecule_target_pairs)
activity_duplicate_report = _over_release(rep.activity_duplicate_report)
activity_wide_view = _over_release(rep.activity_wide_view)
indication_molecule_counts = _over_release(rep.indication_molecule_counts)
molecule_type_indication_counts = _over_release(rep.molecule_type_indication_counts)
paper_content_counts = _over_release(rep.paper_content_counts)
dangling_reference_report = _over_release(rep.dangling_reference_report)
target_component_groups = _over_release(rep.target_component_groups)
approx_distinct_molecules_per_target = _over_release(rep.approx_distinct_molecules_per_target)
approx_abstract_top_terms = _over_release(rep.approx_abstract_top_terms)
activity_label_variants = _over_release(rep.activity_label_variants)
activity_comment_word_cloud = _over_release(d.activity_comment_word_cloud)
paper_journal_bubbles = _over_release(d.paper_journal_bubbles)
assay_confidence_by_target_type = _over_release(d.assay_confidence_by_target_type)
molecule_weight_box_plot = _over_release(d.molecule_weight_box_plot)
target_type_potency = _over_release(rep.target_type_potency)
consensus_potency = _over_release(po.consensus_potency)
target_lead_shortlist = _over_release(po.target_lead_shortlist)
paper_molecule_mentions = _over_release(ev.paper_molecule_mentions)
molecule_name_index = _over_release(ev.molecule_name_index)
indication_target_evidence = _over_release(ev.indication_target_evidence)
targets_sharing_molecules = _over_release(ev.targets_sharing_molecules)
activity_release_changes = _over_release(c.activity_release_changes)
collection_field_profile = _over_release(c.collection_field_profile)

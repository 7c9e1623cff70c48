"""The five entity builds: activities, assays, molecules, papers and targets.

Each build takes ``tables``, a mapping from source table name to DataFrame
(a :class:`bioscope.sources.release.Release` or a plain dict), and returns
one lazy plan.  Nothing is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bioscope.functions.columns import inactive_flag, sorted_set
from bioscope.functions.schema import year_to_date
from bioscope.operators.denormalize import attach_many, attach_via_bridge, lookup_inner
from bioscope.operators.keyed import latest_per_key

Tables = Mapping[str, DataFrame]

ACTIVITY_COLUMNS = [
    "molregno",
    "assay_id",
    "activity_id",
    "doc_id",
    "standard_relation",
    "standard_value",
    "standard_units",
    "standard_flag",
    "standard_type",
    "activity_comment",
    "inactive",
    "data_validity_comment",
]


def activity_rows(tables: Tables) -> DataFrame:
    """Delivered activity rows with the ``inactive`` flag and ``loaded_at``."""
    a = tables["activities"]
    return a.select(
        *[c for c in ACTIVITY_COLUMNS if c != "inactive" and c != "data_validity_comment"],
        inactive_flag(F.col("activity_comment")).alias("inactive"),
        "data_validity_comment",
        "loaded_at",
    )


def build_activities(tables: Tables) -> DataFrame:
    """One collection row per delivered measurement, plus ``inactive``.

    ``inactive`` is true when the lower-cased comment contains "not active"
    or "inactive", NULL when there is no comment.  Repeats are kept here;
    :func:`latest_activities` is the keyed view.
    """
    return activity_rows(tables).select(*ACTIVITY_COLUMNS)


def latest_activities(tables: Tables, *columns: str) -> DataFrame:
    """Current activities: per ``activity_id`` the delivery with the latest ``loaded_at``.

    Only ``activity_id``, ``loaded_at`` and ``columns`` are read and shuffled (default: all).  Of
    deliveries that arrived at the same time, the one with the greatest values in ``columns``, taken
    in the collection's order, is current.

    If ``tables`` carries a written keyed collection (``current_activities``),
    that collection is read instead of re-keying the deliveries.
    """
    wanted = [c for c in ACTIVITY_COLUMNS if not columns or c in columns or c == "activity_id"]
    stored = getattr(tables, "current_activities", None)
    if stored is not None:
        return stored.select(*wanted, "loaded_at")
    return latest_per_key(activity_rows(tables).select(*wanted, "loaded_at"), "activity_id", "loaded_at")


def build_assays(tables: Tables) -> DataFrame:
    """Assays whose type and relationship codes are known, with their descriptions.

    Both code tables are unique on their code.
    """
    assays = tables["assays"]
    out = lookup_inner(
        assays,
        [
            (tables["assay_type"].select("assay_type", "assay_desc"), "assay_type"),
            (
                tables["relationship_type"].select("relationship_type", "relationship_desc"),
                "relationship_type",
            ),
        ],
    )
    return out.select(
        "assay_id",
        "assay_type",
        "assay_desc",
        "description",
        "assay_category",
        "tid",
        "confidence_score",
        "registry_id",
        "doc_id",
        "relationship_type",
        "relationship_desc",
        "assay_test_type",
        "assay_organism",
        "assay_strain",
        "assay_tissue",
        "assay_subcellular_fraction",
    )


MOLECULE_DICTIONARY_COLUMNS = [
    "molregno",
    "pref_name",
    "registry_id",
    "therapeutic_flag",
    "molecule_type",
    "chirality",
    "inorganic_flag",
    "polymer_flag",
    "indication_class",
    "structure_type",
    "usan_year",
    "availability_type",
]

PROPERTY_COLUMNS = [
    "acd_logd",
    "acd_logp",
    "acd_most_apka",
    "acd_most_bpka",
    "alogp",
    "aromatic_rings",
    "full_molformula",
    "full_mwt",
    "hba",
    "hba_lipinski",
    "hbd",
    "hbd_lipinski",
    "heavy_atoms",
    "molecular_species",
    "mw_freebase",
    "mw_monoisotopic",
    "num_alerts",
    "num_lipinski_ro5_violations",
    "num_ro5_violations",
    "psa",
    "qed_weighted",
    "ro3_pass",
    "rtb",
]

INDICATION_LISTS = ["efo_id", "efo_term", "mesh_id", "mesh_heading"]
RECORD_LISTS = [
    ("compound_name", "compound_name"),
    ("doc_id", "compound_doc_id"),
    ("src_id", "compound_src_id"),
]


def build_molecules(tables: Tables, year_as_date: bool = True) -> DataFrame:
    """One row per molecule with properties, top phase and distinct lists.

    Properties are one-to-one and joined as they are.  Indications and
    compound records are one-to-many: each is rolled up per ``molregno``
    (sorted distinct non-null values, NULL when none; the largest phase)
    before the join.  All joins are on ``molregno``, so Spark keeps the same
    hash partitioning through the chain.  With ``year_as_date=False`` the
    source ``usan_year`` number is kept (the input of a tolerant load).
    """
    md = tables["molecule_dictionary"].select(*MOLECULE_DICTIONARY_COLUMNS)
    props = tables["compound_properties"].select("molregno", *PROPERTY_COLUMNS)
    ind = tables["drug_indication"]
    rec = tables["compound_records"]
    out = attach_many(
        md.join(props, "molregno", "left"),
        [
            (
                ind,
                [F.max("max_phase_for_ind").alias("max_phase_for_ind")]
                + [sorted_set(c).alias(c) for c in INDICATION_LISTS],
            ),
            (rec, [sorted_set(src).alias(dst) for src, dst in RECORD_LISTS]),
        ],
        "molregno",
    )
    year = year_to_date(F.col("usan_year")) if year_as_date else F.col("usan_year")
    cols = [
        year.alias("usan_year") if c == "usan_year" else F.col(c)
        for c in MOLECULE_DICTIONARY_COLUMNS
    ]
    return out.select(
        *cols,
        *PROPERTY_COLUMNS,
        "max_phase_for_ind",
        *INDICATION_LISTS,
        *[dst for _, dst in RECORD_LISTS],
    )


PAPER_COLUMNS = [
    "doc_id",
    "journal",
    "year",
    "volume",
    "issue",
    "first_page",
    "pubmed_id",
    "last_page",
    "doi",
    "registry_id",
    "title",
    "authors",
    "abstract",
    "doc_type",
]


def build_papers(tables: Tables) -> DataFrame:
    """One row per document, ``year`` turned into 1 January of that year."""
    docs = tables["docs"]
    return docs.select(
        *[year_to_date(F.col(c)).alias(c) if c == "year" else F.col(c) for c in PAPER_COLUMNS]
    )


def build_targets(tables: Tables) -> DataFrame:
    """One row per target with the distinct synonyms of all its components.

    Components reach targets through ``target_components`` (many to many).
    The (tid, synonym) pairs are made distinct before the per-target roll-up,
    so a synonym shared by several components, or a component linked twice,
    counts once, and a target with many components is spread out first.
    """
    td = tables["target_dictionary"].select(
        "tid", "pref_name", "organism", "registry_id", "target_type"
    )
    syn = tables["component_synonyms"].select("component_id", "component_synonym").where(
        F.col("component_synonym").isNotNull()
    )
    return attach_via_bridge(
        td,
        tables["target_components"],
        syn,
        key="tid",
        bridge_key="component_id",
        aggs=[sorted_set("component_synonym").alias("synonyms")],
        dedupe=["component_synonym"],
    ).select("tid", "pref_name", "organism", "registry_id", "target_type", "synonyms")


BUILDS = {
    "activities": build_activities,
    "assays": build_assays,
    "molecules": build_molecules,
    "papers": build_papers,
    "target": build_targets,
}

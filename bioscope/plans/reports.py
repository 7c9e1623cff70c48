"""Summaries, validation reports and term tables over a release.

Counts of distinct values use Spark's two-level distinct aggregation (group
by key and value first), so a key that owns a large share of the rows, such
as a screening assay, is spread over the cluster rather than landing on one
task.  Joins from activities to assays or targets are equi-joins on unique
keys; AQE splits a skewed join partition at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bioscope.functions.columns import non_empty, split_multivalue
from bioscope.functions.schema import (
    collection_schema,
    dynamic_fields,
    field_roles,
    year_to_date,
)
from bioscope.functions.text import analyze_english, analyze_standard, english_term_set
from bioscope.operators.explore import ranked_top, row_counts
from bioscope.operators.graph import component_labels
from bioscope.operators.quantiles import exact_median, exact_quantiles
from bioscope.plans.entities import (
    BUILDS,
    Tables,
    build_assays,
    latest_activities,
)

# --- term tables ------------------------------------------------------------


def english_terms_papers(tables: Tables) -> DataFrame:
    """Term table of paper titles and abstracts: ``(doc_id, field, pos, term)``."""
    return analyze_english(tables["docs"], "doc_id", ["title", "abstract"])


def english_terms_assays(tables: Tables) -> DataFrame:
    """English term table of assay descriptions: (assay_id, pos, term)."""
    return analyze_english(tables["assays"], "assay_id", "description").select(
        "assay_id", "pos", "term"
    )


def english_terms_activity_comments(tables: Tables) -> DataFrame:
    """English term table of current activity comments: (activity_id, pos, term)."""
    return analyze_english(latest_activities(tables, "activity_comment"), "activity_id", "activity_comment").select(
        "activity_id", "pos", "term"
    )


def standard_terms_properties(tables: Tables) -> DataFrame:
    """Standard-analyzer term table of ro3_pass: (molregno, pos, term)."""
    return analyze_standard(tables["compound_properties"], "molregno", "ro3_pass").select(
        "molregno", "pos", "term"
    )


# --- multi-valued text ------------------------------------------------------


def split_pipe_values(tables: Tables) -> DataFrame:
    """Each compound record's name split on '|' into sorted distinct pieces."""
    r = tables["compound_records"]
    return r.select("record_id", "compound_name", split_multivalue(F.col("compound_name")).alias("pieces"))


def compound_name_concat(tables: Tables) -> DataFrame:
    """Each molecule's compound names joined by '|', sorted, repeats kept.

    Repeated names are counted first, so copies of one record travel through
    the shuffle as one (name, count) pair and are expanded only when the
    text is assembled.
    """
    r = tables["compound_records"]
    counted = r.groupBy("molregno", "compound_name").agg(F.count(F.lit(1)).alias("_n"))
    present = F.when(F.col("compound_name").isNotNull(), F.struct("compound_name", "_n"))
    named = counted.groupBy("molregno").agg(
        non_empty(F.sort_array(F.collect_list(present))).alias("_names")
    )
    expanded = F.flatten(
        F.transform("_names", lambda x: F.array_repeat(x["compound_name"], x["_n"].cast("int")))
    )
    return named.select("molregno", F.array_join(expanded, "|").alias("names"))


# --- activity summaries -----------------------------------------------------


def _with_assay_target(tables: Tables, *columns: str) -> DataFrame:
    # One assay can hold a tenth of all activities: a hash join lets them pass by without sorting them.
    assays = tables["assays"].select("assay_id", "tid").hint("shuffle_hash")
    return latest_activities(tables, "assay_id", *columns).join(assays, "assay_id")


def assay_activity_summary(tables: Tables) -> DataFrame:
    """Per assay: current activities, distinct molecules, inactive ones, exact median value."""
    a = latest_activities(tables, "assay_id", "molregno", "inactive", "standard_value")
    counts = a.groupBy("assay_id").agg(
        F.count(F.lit(1)).alias("n_activities"),
        F.countDistinct("molregno").alias("n_molecules"),
        F.count_if(F.col("inactive")).alias("n_inactive"),
    )
    med = exact_median(a, ["assay_id"], "standard_value", "median_value")
    return counts.join(med, "assay_id", "left").select(
        "assay_id", "n_activities", "n_molecules", "n_inactive", "median_value"
    )


def target_activity_summary(tables: Tables) -> DataFrame:
    """Per target: current activities, assays, distinct molecules and inactive activities."""
    j = _with_assay_target(tables, "molregno", "inactive").where(F.col("tid").isNotNull())
    return j.groupBy("tid").agg(
        F.count(F.lit(1)).alias("n_activities"),
        F.countDistinct("assay_id").alias("n_assays"),
        F.countDistinct("molregno").alias("n_molecules"),
        F.count_if(F.col("inactive")).alias("n_inactive"),
    )


def molecule_activity_profile(tables: Tables) -> DataFrame:
    """Per molecule and activity type: measurements, values, min, exact median, max."""
    a = latest_activities(tables, "molregno", "standard_type", "standard_value").where(
        F.col("molregno").isNotNull() & F.col("standard_type").isNotNull()
    )
    counts = a.groupBy("molregno", "standard_type").agg(
        F.count(F.lit(1)).alias("n"), F.count("standard_value").alias("n_values")
    )
    q = exact_quantiles(a, ["molregno", "standard_type"], "standard_value", {"median_value": 0.5})
    return counts.join(
        q.select(
            "molregno",
            "standard_type",
            F.col("min").alias("min_value"),
            "median_value",
            F.col("max").alias("max_value"),
        ),
        ["molregno", "standard_type"],
        "left",
    ).select("molregno", "standard_type", "n", "n_values", "min_value", "median_value", "max_value")


def assay_inactive_rates(tables: Tables) -> DataFrame:
    """Per assay type description: share of commented current activities flagged inactive."""
    a = latest_activities(tables, "assay_id", "inactive").select("assay_id", "inactive")
    assays = build_assays(tables).select("assay_id", "assay_desc")
    out = a.join(assays, "assay_id").groupBy("assay_desc").agg(
        F.count(F.lit(1)).alias("n_activities"),
        F.count("inactive").alias("n_commented"),
        F.count_if(F.col("inactive")).alias("n_inactive"),
    )
    return out.withColumn(
        "inactive_pct",
        F.when(F.col("n_commented") > 0, F.lit(100.0) * F.col("n_inactive") / F.col("n_commented")),
    )


def molecule_target_pairs(tables: Tables) -> DataFrame:
    """Distinct (molecule, target) pairs of current activities with counts and best IC50 nM."""
    j = _with_assay_target(tables, "molregno", "standard_type", "standard_relation", "standard_units", "standard_value").where(F.col("molregno").isNotNull() & F.col("tid").isNotNull())
    nm = (
        (F.col("standard_type") == "IC50")
        & (F.col("standard_relation") == "=")
        & (F.col("standard_units") == "nM")
    )
    # Dealt out first: the task that joins an assay with very many activities would else gather all of its pairs.
    # A given number of parts stays as it is, so that parts don't grow with the input.
    parts = int(j.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pairs = j.select("molregno", "tid", "assay_id", F.when(nm, F.col("standard_value")).alias("nm")).repartition(parts, "molregno", "tid")
    return pairs.groupBy("molregno", "tid").agg(
        F.count(F.lit(1)).alias("n_activities"),
        F.countDistinct("assay_id").alias("n_assays"),
        F.min("nm").alias("best_nm"),
    )


def activity_duplicate_report(tables: Tables) -> DataFrame:
    """Activity ids delivered more than once: exact repeats vs corrections.

    Two hash aggregations and no distinct-count expansion: exact repeats are
    first collapsed to one row per distinct delivery (with its repeat count),
    then the distinct deliveries are summarised per id.  ``value_changed``
    holds when the non-null values differ (min != max) or NULL and non-null
    values are mixed.
    """
    a = tables["activities"]
    versions = a.groupBy(*a.columns).agg(F.count(F.lit(1)).alias("_rows"))
    out = versions.groupBy("activity_id").agg(
        F.sum("_rows").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("n_versions"),
        F.min("loaded_at").alias("first_loaded"),
        F.max("loaded_at").alias("last_loaded"),
        F.min("standard_value").alias("_lo"),
        F.max("standard_value").alias("_hi"),
        F.count("standard_value").alias("_valued"),
    )
    mixed = (F.col("_valued") > 0) & (F.col("_valued") < F.col("n_versions"))
    changed = F.coalesce(F.col("_lo") != F.col("_hi"), F.lit(False)) | mixed
    return out.where(F.col("n_rows") > 1).select(
        "activity_id", "n_rows", "n_versions", "first_loaded", "last_loaded", changed.alias("value_changed")
    )


def activity_wide_view(tables: Tables) -> DataFrame:
    """Each current activity with its assay, target, molecule and paper attributes."""
    a = latest_activities(
        tables, "molregno", "assay_id", "doc_id", "standard_type", "standard_value", "standard_units",
        "inactive").select(
        "activity_id",
        "molregno",
        "assay_id",
        "doc_id",
        "standard_type",
        "standard_value",
        "standard_units",
        "inactive",
    )
    assays = build_assays(tables).select("assay_id", "assay_desc", "confidence_score", "tid")
    targets = tables["target_dictionary"].select(
        "tid", F.col("pref_name").alias("target_pref_name"), "organism", "target_type"
    )
    mols = tables["molecule_dictionary"].select(
        "molregno", "molecule_type", F.col("registry_id").alias("molecule_registry_id")
    )
    docs = tables["docs"].select("doc_id", "journal", year_to_date(F.col("year")).alias("year"))
    # Resolve assay -> target on the (smaller) assay side first, then make one
    # pass of left joins from the activities.  In a hash join the activities pass
    # by unsorted, so an assay that holds a large share of them takes no memory.
    assay_target = assays.join(targets, "tid", "left")
    out = a
    for side, on in ((assay_target, "assay_id"), (mols, "molregno"), (docs, "doc_id")):
        out = out.join(side.hint("shuffle_hash"), on, "left")
    return out.select(
        "activity_id",
        "molregno",
        "assay_id",
        "doc_id",
        "standard_type",
        "standard_value",
        "standard_units",
        "inactive",
        "assay_desc",
        "confidence_score",
        "tid",
        "target_pref_name",
        "organism",
        "target_type",
        "molecule_type",
        "molecule_registry_id",
        "journal",
        "year",
    )


# --- molecules and indications ----------------------------------------------


def indication_molecule_counts(tables: Tables) -> DataFrame:
    """Per indication heading: distinct molecules, highest phase, molecules at phase 4."""
    di = tables["drug_indication"].where(F.col("mesh_heading").isNotNull())
    return di.groupBy("mesh_heading").agg(
        F.countDistinct("molregno").alias("n_molecules"),
        F.max("max_phase_for_ind").alias("max_phase"),
        F.countDistinct(F.when(F.col("max_phase_for_ind") == 4, F.col("molregno"))).alias(
            "n_phase4"
        ),
    )


def molecule_type_indication_counts(tables: Tables) -> DataFrame:
    """Molecules of each type per indication heading, every pair, no top-k."""
    md = tables["molecule_dictionary"].select("molregno", "molecule_type").where(
        F.col("molecule_type").isNotNull()
    )
    di = (
        tables["drug_indication"]
        .select("molregno", "mesh_heading")
        .where(F.col("mesh_heading").isNotNull())
        .dropDuplicates()
    )
    return (
        md.join(di, "molregno", "inner")
        .groupBy("molecule_type", "mesh_heading")
        .agg(F.count(F.lit(1)).alias("n"))
    )


# --- papers -----------------------------------------------------------------


def paper_content_counts(tables: Tables) -> DataFrame:
    """Per paper: current activities, assays, compound records and their molecules citing it."""
    docs = tables["docs"].select("doc_id")
    acts = latest_activities(tables, "doc_id").groupBy("doc_id").agg(F.count(F.lit(1)).alias("n_activities"))
    assays = tables["assays"].groupBy("doc_id").agg(F.count(F.lit(1)).alias("n_assays"))
    recs = tables["compound_records"].groupBy("doc_id").agg(
        F.countDistinct("record_id").alias("n_records"),
        F.countDistinct("molregno").alias("n_molecules"),
    )
    out = docs.join(acts, "doc_id", "left").join(assays, "doc_id", "left").join(recs, "doc_id", "left")
    return out.select(
        "doc_id",
        *[
            F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
            for c in ("n_activities", "n_assays", "n_records", "n_molecules")
        ],
    )


# --- validation -------------------------------------------------------------

#: Cross-table references: (table, column, referenced table, referenced column).
REFERENCES = [
    ("activities", "molregno", "molecule_dictionary", "molregno"),
    ("drug_indication", "molregno", "molecule_dictionary", "molregno"),
    ("compound_records", "molregno", "molecule_dictionary", "molregno"),
    ("compound_properties", "molregno", "molecule_dictionary", "molregno"),
    ("activities", "assay_id", "assays", "assay_id"),
    ("activities", "doc_id", "docs", "doc_id"),
    ("assays", "doc_id", "docs", "doc_id"),
    ("compound_records", "doc_id", "docs", "doc_id"),
    ("assays", "tid", "target_dictionary", "tid"),
    ("target_components", "tid", "target_dictionary", "tid"),
    ("component_synonyms", "component_id", "target_components", "component_id"),
]


def dangling_reference_report(tables: Tables) -> DataFrame:
    """Per reference: rows, NULL references and references to no row.

    Each reference is one aggregation over a left join to the distinct
    referenced keys; the distinct key set is computed once per target table.
    """
    parts = []
    targets: dict[tuple[str, str], DataFrame] = {}
    for table, col, ref_table, ref_col in REFERENCES:
        key = (ref_table, ref_col)
        if key not in targets:
            targets[key] = (
                tables[ref_table]
                .select(F.col(ref_col).alias("_ref"))
                .where(F.col("_ref").isNotNull())
                .distinct()
                .withColumn("_hit", F.lit(True))
            )
        # Counting each reference first keeps a frequent one to a single row in the join.
        src = tables[table].groupBy(F.col(col).alias("_ref")).agg(F.count(F.lit(1)).alias("_n"))
        j = src.join(targets[key], "_ref", "left")
        total = lambda cond: F.coalesce(F.sum(F.when(cond, F.col("_n"))), F.lit(0)).cast("bigint")
        parts.append(
            j.agg(
                total(F.lit(True)).alias("n_rows"),
                total(F.col("_ref").isNull()).alias("n_null"),
                total(F.col("_ref").isNotNull() & F.col("_hit").isNull()).alias("n_dangling"),
            ).select(F.lit(f"{table}.{col}").alias("reference"), "n_rows", "n_null", "n_dangling")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def release_row_counts(tables: Tables) -> DataFrame:
    """True row counts of the five builds, as one union of global counts."""
    return row_counts({name: build(tables) for name, build in BUILDS.items()})


def collection_field_roles(spark: SparkSession, tables: Tables) -> DataFrame:
    """Each field of the five builds with its type, search role and declaration."""
    schemas = {
        name: dynamic_fields(build(tables), collection_schema(name))
        for name, build in BUILDS.items()
    }
    return spark.createDataFrame(
        field_roles(schemas),
        "collection string, field string, type string, role string, declared boolean",
    )


# --- approximate answers for very large inputs -------------------------------


def approx_distinct_molecules_per_target(tables: Tables, lg_k: int = 14) -> DataFrame:
    """Distinct molecules per target from mergeable HLL sketches.

    Each target's molecules go into an HLL sketch (built partially on every
    map task and merged after the shuffle), so memory per target is a few KB
    however many activities it has.  At small counts the sketch keeps exact
    coupons, so counts below a few hundred come out exact.
    """
    j = _with_assay_target(tables, "molregno", "inactive").where(F.col("tid").isNotNull())
    return j.groupBy("tid").agg(
        F.count(F.lit(1)).alias("n_activities"),
        F.hll_sketch_estimate(F.hll_sketch_agg("molregno", lg_k)).alias("n_molecules_est"),
    )


def approx_abstract_top_terms(
    tables: Tables, size: int = 50, max_items: int = 1 << 18, salts: int = 64
) -> DataFrame:
    """Approximate top abstract terms from frequent-items sketches.

    Each paper contributes its distinct abstract terms.  Terms are spread by
    hash over ``salts`` groups and each group builds an ``approx_top_k``
    sketch (partial sketches per task, merged per group), so no single task
    ever merges the sketches of the whole cluster; the ``salts`` group
    sketches, which hold disjoint terms, are then combined once.  A sketch's
    count error is at most about 3.5 / (0.75 * max_items) of the items fed to
    it, i.e. well under 1% of the papers.
    """
    terms = tables["docs"].select(F.explode(english_term_set(F.col("abstract"))).alias("term"))
    grouped = terms.groupBy(F.pmod(F.xxhash64("term"), F.lit(salts)).alias("_salt")).agg(
        F.expr(f"approx_top_k_accumulate(term, {max_items})").alias("_sketch")
    )
    top = grouped.agg(
        F.expr(f"approx_top_k_estimate(approx_top_k_combine(_sketch, {max_items}), {size})").alias(
            "_top"
        )
    )
    items = top.select(F.inline("_top"))
    return ranked_top(
        items.select("item", "count"), [F.col("count").desc(), F.col("item").asc()], size
    ).select("rank", F.col("item").alias("term"), F.col("count").cast("bigint").alias("n_est"))


# --- target graph -----------------------------------------------------------


def target_component_groups(tables: Tables) -> DataFrame:
    """Groups of targets connected through shared components, directly or by chains.

    Each component links its targets as a star around its smallest tid (never
    all pairs), the connected components of those edges are found with
    :func:`bioscope.operators.graph.component_labels`, and every target of
    ``target_dictionary`` gets ``group_id`` (smallest tid in its group) and
    ``group_size``; unlinked targets form groups of one.
    """
    td = tables["target_dictionary"].select("tid")
    links = tables["target_components"].select("tid", "component_id").join(td, "tid", "left_semi")
    hub = links.groupBy("component_id").agg(F.min("tid").alias("hub"))
    edges = links.join(hub, "component_id").select(F.col("tid").alias("a"), F.col("hub").alias("b"))
    labels = component_labels(edges)
    groups = td.join(labels.withColumnRenamed("node", "tid"), "tid", "left").select(
        "tid", F.coalesce(F.col("label"), F.col("tid")).alias("group_id")
    )
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return groups.join(sizes, "group_id").select("tid", "group_id", "group_size")


# --- data quality -----------------------------------------------------------


def activity_label_variants(tables: Tables) -> DataFrame:
    """Spellings of activity types and units that differ only by case or spaces.

    Groups delivered ``standard_type`` and ``standard_units`` values by their
    trimmed, lower-cased form and reports every form written more than one
    way: ``(field, normal_form, variants, n_variants, n_rows)``, variants
    sorted.  Values are only reported, never rewritten, because the
    collections keep labels exactly as delivered.
    """
    a = tables["activities"]
    parts = []
    for field in ("standard_type", "standard_units"):
        counts = (
            a.where(F.col(field).isNotNull())
            .groupBy(F.col(field).alias("value"))
            .agg(F.count(F.lit(1)).alias("_n"))
            .withColumn("normal_form", F.lower(F.trim(F.col("value"))))
        )
        grouped = counts.groupBy("normal_form").agg(
            F.sort_array(F.collect_list("value")).alias("variants"),
            F.count(F.lit(1)).alias("n_variants"),
            F.sum("_n").alias("n_rows"),
        )
        parts.append(
            grouped.where(F.col("n_variants") > 1).select(
                F.lit(field).alias("field"), "normal_form", "variants", "n_variants", "n_rows"
            )
        )
    return parts[0].unionByName(parts[1])


def target_type_potency(tables: Tables) -> DataFrame:
    """Potency of current IC50 measurements per target type.

    Over current activities with standard_type 'IC50', relation '=' and units
    'nM' (exact labels) and a non-null value, joined to their assay's target
    (all assays): per target type, the number of such measurements, distinct
    molecules and the exact median value in nM.
    """
    a = latest_activities(tables, "assay_id", "molregno", "standard_type", "standard_relation", "standard_units", "standard_value").where(
        (F.col("standard_type") == "IC50")
        & (F.col("standard_relation") == "=")
        & (F.col("standard_units") == "nM")
        & F.col("standard_value").isNotNull()
    )
    assays = tables["assays"].select("assay_id", "tid")
    targets = tables["target_dictionary"].select("tid", "target_type")
    j = a.join(assays, "assay_id").join(targets, "tid", "inner")
    j = j.where(F.col("target_type").isNotNull())
    counts = j.groupBy("target_type").agg(
        F.count(F.lit(1)).alias("n_measurements"),
        F.countDistinct("molregno").alias("n_molecules"),
    )
    med = exact_median(j, ["target_type"], "standard_value", "median_nm")
    return counts.join(med, "target_type", "left").select(
        "target_type", "n_measurements", "n_molecules", "median_nm"
    )

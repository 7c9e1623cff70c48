"""Names, sources and evidence that link molecules, targets and diseases.

One-to-many lists follow the entity builds: children are made distinct and rolled up per parent, then
joined, so every parent keeps exactly one row.  A list without values is NULL, never empty.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bioscope.functions.columns import link, sorted_set
from bioscope.operators.denormalize import attach_one, attach_rollup, attach_via_bridge
from bioscope.operators.phrases import phrase_occurrences, phrase_terms
from bioscope.plans.dashboards import potent
from bioscope.plans.entities import Tables, latest_activities


def molecule_synonym_lists(tables: Tables) -> DataFrame:
    """Each molecule with the sorted list of its distinct synonyms, to filter molecules by name."""
    return attach_rollup(tables["molecule_dictionary"].select("molregno"), tables["molecule_synonyms"], "molregno",
                         [sorted_set("synonyms").alias("synonyms")])


def compound_source_names(tables: Tables) -> DataFrame:
    """Each molecule with the descriptions and short names of the sources that deposited its records."""
    deposited = tables["compound_records"].select("molregno", "src_id").distinct()
    return attach_rollup(
        tables["molecule_dictionary"].select("molregno"), deposited.join(tables["source"], "src_id"), "molregno",
        [sorted_set("src_description").alias("compound_source_description"), sorted_set("src_short_name").alias("src_short_name")])


def molecule_structure_fields(tables: Tables) -> DataFrame:
    """Each molecule with its structure text and, for biological drugs, description and chain notation."""
    fields = tables["compound_structures"].select("molregno", "canonical_smiles", "description", "helm_notation")
    return attach_one(tables["molecule_dictionary"].select("molregno"), [fields], "molregno")


def target_accessions(tables: Tables, prefix: str = "https://proteins.example.org/entry/") -> DataFrame:
    """Each target with the protein accessions of its components and a link to the first one's entry."""
    sequences = tables["component_sequences"].where(F.col("accession").isNotNull())
    listed = attach_via_bridge(
        tables["target_dictionary"].select("tid"), tables["target_components"], sequences, key="tid", bridge_key="component_id",
        aggs=[sorted_set("accession").alias("accessions")], dedupe=["accession"])
    first = F.col("accessions")[0]
    return listed.select("tid", "accessions", first.alias("accession"), link(first, prefix).alias("link"))


def molecule_name_index(tables: Tables) -> DataFrame:
    """Every name of every molecule, where it comes from, and how many molecules share it.

    Names are lower-cased and lose spaces at their ends.  A name with ``n_molecules`` above 1 is ambiguous.
    """
    molecules = tables["molecule_dictionary"]
    origins = {"compound_name": tables["compound_records"], "pref_name": molecules, "synonyms": tables["molecule_synonyms"]}
    named = [df.select(F.trim(F.lower(column)).alias("name"), "molregno", F.lit(column).alias("origin")) for column, df in origins.items()]
    names = reduce(DataFrame.unionByName, named).where("name <> ''").groupBy("name", "molregno").agg(sorted_set("origin").alias("origins"))
    names = names.join(molecules.select("molregno"), "molregno", "left_semi")
    shared = names.groupBy("name").agg(F.count("*").alias("n_molecules"))
    return names.join(shared, "name").select("name", "molregno", "origins", "n_molecules")


def paper_molecule_mentions(tables: Tables) -> DataFrame:
    """The molecules that papers write about: every known name that stands in a title or abstract, and how often.

    Names are those of :func:`molecule_name_index`; ``molregno`` is NULL for names that several molecules share.
    """
    known = molecule_name_index(tables).groupBy("name").agg(F.max("n_molecules").alias("n_molecules"), F.min("molregno").alias("molregno"))
    names = known.withColumn("terms", phrase_terms(F.col("name"))).where(F.size("terms") > 0)
    # Names that differ only in marks or stop words are searched once.
    found = phrase_occurrences(tables["docs"], "doc_id", ["title", "abstract"], names.select("terms").distinct())
    mentions = found.groupBy("doc_id", "terms").agg(F.count("*").alias("n_mentions"))
    return mentions.join(names, "terms").select(
        "doc_id", "name", "n_mentions", "n_molecules", F.when(F.col("n_molecules") == 1, F.col("molregno")).alias("molregno"))


def potent_pairs(tables: Tables, max_nm: float = 100.0) -> DataFrame:
    """``molregno, tid, best_nm``: each molecule and target with a current IC50 of at most ``max_nm``."""
    columns = ["molregno", "assay_id", "standard_type", "standard_relation", "standard_units", "standard_value"]
    found = potent(latest_activities(tables, *columns), max_nm).where("molregno is not null")
    # One row per molecule and assay goes into the join, so a large screen is reduced before it.
    best = found.groupBy("molregno", "assay_id").agg(F.min("standard_value").alias("best_nm"))
    assays = tables["assays"].select("assay_id", "tid").where("tid is not null")
    return best.join(assays, "assay_id").groupBy("molregno", "tid").agg(F.min("best_nm").alias("best_nm"))


def indication_target_evidence(tables: Tables) -> DataFrame:
    """Diseases and targets linked by molecules that are studied for the one and potent on the other."""
    studied = tables["drug_indication"].where("mesh_heading is not null").groupBy("molregno", "mesh_heading").agg(
        F.max("max_phase_for_ind").alias("phase"))
    return studied.join(potent_pairs(tables), "molregno").groupBy("mesh_heading", "tid").agg(
        F.count("*").alias("n_molecules"), F.max("phase").alias("max_phase"), F.min("best_nm").alias("best_nm"))


def targets_sharing_molecules(tables: Tables) -> DataFrame:
    """Pairs of targets on which the same molecules are potent, with the overlap of their molecules.

    Molecules with equal target sets are counted first, and each set is paired up once.
    """
    pairs = potent_pairs(tables)
    sets = pairs.groupBy("molregno").agg(F.sort_array(F.collect_set("tid")).alias("tids")).groupBy("tids").agg(F.count("*").alias("n"))
    left = sets.select("tids", "n", F.posexplode("tids").alias("at", "tid_a"))
    both = left.select("tid_a", "n", F.explode(F.slice("tids", F.col("at") + 2, F.size("tids"))).alias("tid_b"))
    shared = both.groupBy("tid_a", "tid_b").agg(F.sum("n").alias("n_shared"))
    each = sets.select(F.explode("tids").alias("tid"), "n").groupBy("tid").agg(F.sum("n").alias("n"))
    out = shared.join(each.select(F.col("tid").alias("tid_a"), F.col("n").alias("n_a")), "tid_a").join(
        each.select(F.col("tid").alias("tid_b"), F.col("n").alias("n_b")), "tid_b")
    overlap = F.col("n_shared") / (F.col("n_a") + F.col("n_b") - F.col("n_shared"))
    return out.select("tid_a", "tid_b", "n_a", "n_b", "n_shared", overlap.alias("overlap"))

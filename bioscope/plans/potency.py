"""Agreed potencies of molecules on targets, and the leads they suggest."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bioscope.operators.quantiles import exact_quantiles
from bioscope.plans.entities import Tables, latest_activities

#: Measurements of potency, and units with their size in nM.
MEASURES = ("IC50", "Ki", "EC50", "Kd")
UNITS = {"nM": 1.0, "nmol/L": 1.0, "uM": 1000.0}


def consensus_potency(tables: Tables) -> DataFrame:
    """One potency in nM per molecule, target and kind of measurement: the median, and how far values lie apart.

    Only exact, finite, positive values of the current activities count.  Types are read in any case and both types
    and units without spaces around them.
    """
    columns = ["molregno", "assay_id", "doc_id", "standard_relation", "standard_value", "standard_units", "standard_flag", "standard_type"]
    kind, unit = F.lower(F.trim("standard_type")), F.trim("standard_units")
    measure, size = F.lit(None).cast("string"), F.lit(None).cast("double")
    for name in MEASURES:
        measure = F.when(kind == name.lower(), name).otherwise(measure)
    for name, nm in UNITS.items():
        size = F.when(unit == name, nm).otherwise(size)
    value = F.col("standard_value")
    rows = latest_activities(tables, *columns).where((F.col("standard_relation") == "=") & (value > 0) & (value < float("inf"))).select(
        "molregno", "assay_id", measure.alias("measure"), (value * size).alias("nm")).where("molregno is not null and measure is not null and nm is not null")
    rows = rows.join(tables["assays"].select("assay_id", "tid").where("tid is not null"), "assay_id")
    by = ["molregno", "tid", "measure"]
    assays = rows.groupBy(*by).agg(F.count_distinct("assay_id").alias("n_assays"))
    return exact_quantiles(rows, by, "nm", {"median_nm": 0.5}).join(assays, by).select(
        *by, F.col("n").alias("n_values"), "n_assays", F.col("min").alias("min_nm"), "median_nm", F.col("max").alias("max_nm"),
        (F.col("max") / F.col("min")).alias("fold"))


def target_lead_shortlist(tables: Tables, size: int = 10, max_nm: float = 100.0) -> DataFrame:
    """For each target its most potent drug-like molecules by median IC50, and how selective each one is.

    ``selectivity`` compares with the molecule's best other target; below 1 it is more potent there.
    """
    potency = consensus_potency(tables).where("measure = 'IC50'").select("molregno", "tid", "median_nm")
    # Medians that differ by rounding only count as equal.
    strength = F.round(F.log("median_nm") * 1e8)
    best = Window.partitionBy("molregno").orderBy("median_nm", "tid")
    two = potency.withColumn("at", F.row_number().over(best)).where("at <= 2").groupBy("molregno").agg(
        F.min(F.when(F.col("at") == 1, F.col("tid"))).alias("best_tid"), F.min(F.when(F.col("at") == 1, F.col("median_nm"))).alias("first_nm"),
        F.min(F.when(F.col("at") == 2, F.col("median_nm"))).alias("second_nm"))
    counts = potency.groupBy("molregno").agg((F.count("*") - 1).alias("n_other_targets"))
    drug_like = tables["compound_properties"].where("num_ro5_violations = 0").select("molregno")
    place = Window.partitionBy("tid").orderBy(strength, "molregno")
    leads = potency.where(F.col("median_nm") <= max_nm * (1 + 1e-9)).join(drug_like, "molregno", "left_semi").withColumn(
        "rank", F.row_number().over(place)).where(F.col("rank") <= size)
    elsewhere = F.when(F.col("tid") == F.col("best_tid"), F.col("second_nm")).otherwise(F.col("first_nm"))
    return leads.join(two, "molregno").join(counts, "molregno").select(
        "tid", "rank", "molregno", "median_nm", "n_other_targets", (elsewhere / F.col("median_nm")).alias("selectivity"))

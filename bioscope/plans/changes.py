"""What a release holds and what changed since the one before."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bioscope.plans.entities import BUILDS, Tables


def _exact(column: str, kind: T.DataType) -> Column:
    """``column`` with one zero, so that values compare as equal exactly if they are."""
    return F.when(F.col(column) == 0, F.lit(0.0)).otherwise(F.col(column)) if isinstance(kind, T.DoubleType) else F.col(column)


def activity_release_changes(tables: Tables, old: str = "2015-01-01", new: str = "2016-01-01") -> DataFrame:
    """Activities that are new or corrected between two release dates (00:00 UTC), with the changed fields.

    A release holds what was delivered before its date.  Of each activity it shows the latest delivery;
    deliveries of the same moment count together, as a set of values per field.
    """
    activities = tables["activities"]
    fields = sorted(f.name for f in activities.schema.fields if f.name not in ("activity_id", "loaded_at"))
    old_date, new_date = (F.lit(f"{date} 00:00:00+00:00").cast("timestamp") for date in (old, new))
    # The struct keeps NULL as a member of the set.
    values = [F.sort_array(F.collect_set(F.struct(_exact(c, activities.schema[c].dataType).alias("v")))).alias(c) for c in fields]
    delivered = activities.where(F.col("loaded_at") < new_date).groupBy("activity_id", "loaded_at").agg(*values)
    version = F.struct("loaded_at", *fields)
    both = delivered.groupBy("activity_id").agg(
        F.max(F.when(F.col("loaded_at") < old_date, version)).alias("old"), F.max(version).alias("new"))
    differing = F.array_compact(F.array(*[F.when(F.col(f"old.{c}") != F.col(f"new.{c}"), F.lit(c)) for c in fields]))
    added = F.col("old").isNull()
    return both.select(
        "activity_id", F.when(added, "added").otherwise("corrected").alias("change"), F.when(~added, differing).alias("changed_fields"),
        F.col("old.loaded_at").alias("old_loaded_at"), F.col("new.loaded_at").alias("new_loaded_at"),
    ).where("changed_fields is null or size(changed_fields) > 0")


def _field_values(name: str, df: DataFrame) -> DataFrame:
    """``collection, field, value, n_rows, n_filled``: a row per value, and one per field to start from.

    A list gives one row that counts it and one for each element.  Long texts are told apart by SHA-256.
    """
    def entry(field: str, value: Column, rows: Column | int, filled: Column | int) -> Column:
        text = value.cast("string")
        short = F.when(F.length(text) < 64, text).otherwise(F.sha2(text, 256))
        parts = {"field": F.lit(field), "value": short, "n_rows": F.lit(rows), "n_filled": F.lit(filled)}
        return F.struct(*[column.alias(label) for label, column in parts.items()])

    def element(field: str, x: Column) -> Column:
        return entry(field, x, 0, 0)

    nothing = F.lit(None).cast("string")
    whole, elements = [], []
    for field in df.schema.fields:
        filled = F.col(field.name).isNotNull().cast("int")
        if isinstance(field.dataType, T.ArrayType):
            whole.append(entry(field.name, nothing, 1, filled))
            present = F.coalesce(field.name, F.array().cast(field.dataType))
            elements.append(F.transform(present, partial(element, field.name)))
        else:
            whole.append(entry(field.name, _exact(field.name, field.dataType), 1, filled))
    rows = df.select(F.inline(F.concat(F.array(*whole), *elements)))
    start = df.sparkSession.range(1).select(F.inline(F.array(*[entry(c, nothing, 0, 0) for c in df.columns])))
    return rows.unionByName(start).select(F.lit(name).alias("collection"), "*")


def collection_field_profile(tables: Tables) -> DataFrame:
    """For every field of the five collections: rows, filled rows and exact number of distinct values.

    Of a list field, the distinct elements count.  Values are grouped before fields, so no task holds
    the values of a field.
    """
    values = reduce(DataFrame.unionByName, [_field_values(name, build(tables)) for name, build in BUILDS.items()])
    grouped = values.groupBy("collection", "field", "value").agg(F.sum("n_rows").alias("n_rows"), F.sum("n_filled").alias("n_filled"))
    return grouped.groupBy("collection", "field").agg(
        F.sum("n_rows").alias("n_rows"), F.sum("n_filled").alias("n_filled"), F.count("value").alias("n_distinct"))

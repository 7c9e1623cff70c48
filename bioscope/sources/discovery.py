"""Staged documents with fields that no schema declares.

Deliveries grow new fields before anybody declares them.  The lines themselves tell which fields there are: every
value is read as a variant, one aggregation settles a type per field that fits all its values, and the
collection keeps the field under that type, searchable by whole values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bioscope.functions.schema import dynamic_fields
from bioscope.sources.collections import publish
from bioscope.sources.jsonl import parsed_lines, read_typed_lines

#: Fields a collection may gain.  Lines with more of them hold data as field names, which no table should follow.
MOST_FIELDS = 2_000


def _is_whole(v: Column, kind: Column) -> Column:
    """True for numbers without a fraction in the range of a long."""
    exact, near = F.try_variant_get(v, "$", "decimal(38,18)"), F.try_variant_get(v, "$", "double")
    inside = F.try_variant_get(v, "$", "bigint").isNotNull()
    return F.coalesce((kind == "BIGINT") | (kind.startswith("DECIMAL") & (exact % 1 == 0) & inside)
                      | ((near == F.floor(near)) & (F.abs(near) < 2.0 ** 63) & ~kind.startswith("DECIMAL")), F.lit(False))


def undeclared_fields(lines: DataFrame, declared: T.StructType) -> DataFrame:
    """``field, type, n_filled`` of every field in the ``fields`` of parsed lines that ``declared`` lacks.

    ``array<string>`` if any value is a list, else ``string`` if any is text or an object or if flags and numbers meet,
    ``boolean`` if all are flags, ``bigint`` if all are whole numbers in that range, else ``double``.  NULLs don't count.
    """
    known = declared.fieldNames()
    values = lines.select(F.explode("fields").alias("field", "v")).where(~F.is_variant_null("v") & ~F.col("field").isin(known))
    values = values.withColumn("kind", F.schema_of_variant("v"))
    number = F.col("kind").rlike("^(BIGINT|DECIMAL|DOUBLE|FLOAT)")
    flag = F.col("kind") == "BOOLEAN"
    found = values.groupBy("field").agg(
        F.count("*").alias("n_filled"), F.max(F.col("kind").startswith("ARRAY")).alias("lists"), F.max(~number & ~flag).alias("text"),
        F.min(flag).alias("all_flags"), F.max(flag).alias("flags"), F.min(F.when(number, _is_whole(F.col("v"), F.col("kind")))).alias("whole"))
    kind = (F.when(F.col("lists"), "array<string>").when(F.col("text"), "string").when(F.col("all_flags"), "boolean")
            .when(F.col("flags"), "string").when(F.col("whole"), "bigint").otherwise("double"))
    return found.select("field", kind.alias("type"), "n_filled")


def column_names(fields: list[str], declared: list[str]) -> dict[str, str]:
    """A column for every field.  Where names differ only in case, later ones get a number behind them."""
    taken, names = {name.lower() for name in declared}, {}
    for field in sorted(fields):
        name, n = field, 1
        while name.lower() in taken:
            n += 1
            name = f"{field}_{n}"
        taken.add(name.lower())
        names[field] = name
    return names


def load_documents(spark: SparkSession, path: str, declared: T.StructType, collection: str, rejects: str) -> DataFrame:
    """Load staged JSON lines with all their fields as the next version of ``collection``, and read it back.

    Undeclared fields follow the declared ones in order of their names, with the type of :func:`undeclared_fields`
    and the default search role; the schema's metadata marks them.  Lines that are no object, or whose
    declared fields hold values of the wrong type, go to ``rejects`` with a reason.
    """
    lines = parsed_lines(spark, path)
    found = {r.field: r.type for r in undeclared_fields(lines, declared).limit(MOST_FIELDS + 1).collect()}
    if len(found) > MOST_FIELDS:
        raise ValueError(f"{path} has more than {MOST_FIELDS} undeclared fields")
    names = column_names(list(found), declared.fieldNames())
    typed, rejected = read_typed_lines(lines, declared, {field: (names[field], found[field]) for field in sorted(found)})
    schema = dynamic_fields(typed, declared)
    publish(spark, rejected, rejects)
    return publish(spark, typed.select(*[F.col(f"`{f.name}`").alias(f.name, metadata=f.metadata) for f in schema.fields]), collection)


def undeclared_report(collection: DataFrame) -> DataFrame:
    """``field, type, role`` of a collection's undeclared fields with the lines that hold them and their distinct values.

    Of a list the distinct elements count.  Values are grouped before fields, so no task holds all values of one.
    """
    added = [f for f in collection.schema.fields if not f.metadata.get("declared", True)]
    if not added:
        return collection.sparkSession.createDataFrame([], "field string, type string, role string, n_filled long, n_distinct long")
    kept = collection.select(*[F.col(f"`{f.name}`").alias(f"v{i}") for i, f in enumerate(added)])

    def one(i: int, value: Column, filled: Column | int) -> Column:
        text = value.cast("string")
        short = F.when(F.length(text) < 64, text).otherwise(F.sha2(text, 256))
        return F.struct(F.lit(i).alias("at"), short.alias("value"), F.lit(filled).cast("int").alias("filled"))

    def elements(i: int, values: Column) -> Column:
        return F.transform(values, lambda x: one(i, x, 0))

    entries = []
    for i, f in enumerate(added):
        column = F.col(f"v{i}")
        if isinstance(f.dataType, T.ArrayType):
            entries.append(F.array(one(i, F.lit(None), column.isNotNull())))
            entries.append(elements(i, F.coalesce(column, F.array().cast(f.dataType))))
        else:
            same = F.when(column == 0, F.lit(0.0)).otherwise(column) if isinstance(f.dataType, T.DoubleType) else column
            entries.append(F.array(one(i, same, column.isNotNull())))
    values = kept.select(F.inline(F.concat(*entries))).groupBy("at", "value").agg(F.sum("filled").alias("filled"))
    counted = values.groupBy("at").agg(F.sum("filled").alias("n_filled"), F.count("value").alias("n_distinct"))
    described = F.create_map(*[x for i, f in enumerate(added) for x in (F.lit(i), F.struct(
        F.lit(f.name).alias("field"), F.lit(f.dataType.simpleString()).alias("type"), F.lit(f.metadata["role"]).alias("role")))])
    return counted.select(described[F.col("at")].alias("d"), "n_filled", "n_distinct").select("d.*", "n_filled", "n_distinct")

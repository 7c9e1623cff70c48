"""Exporting loaded collections as compressed JSON with schema and settings.

Layout per collection::

    <out>/<collection>/data/part-*.json.gz   one JSON object per row
    <out>/<collection>/schema.json           Spark schema (with field roles)
    <out>/<collection>/settings.json         analyzers of the analysed fields

Reading an export back with its schema file gives the collection exactly.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bioscope.functions.schema import ANALYZED_FIELDS, ANALYZER_SETTINGS, FILTER_SETTINGS
from bioscope.sources.files import read_text_file, write_text_file
from bioscope.sources.jsonl import read_jsonl, write_jsonl


def export_collection(spark: SparkSession, df: DataFrame, name: str, out: str) -> str:
    base = f"{out.rstrip('/')}/{name}"
    write_jsonl(df, f"{base}/data")
    write_text_file(spark, f"{base}/schema.json", df.schema.json())
    analyzed = ANALYZED_FIELDS.get(name, {})
    analyzers = {a: ANALYZER_SETTINGS[a] for a in sorted(set(analyzed.values()))}
    used = {f for a in analyzers.values() for f in a["filter"]}
    settings = {
        "analyzers": analyzers,
        "filters": {f: own for f, own in FILTER_SETTINGS.items() if f in used},
        "fields": analyzed,
    }
    write_text_file(spark, f"{base}/settings.json", json.dumps(settings, indent=2, sort_keys=True))
    return base


def read_export(spark: SparkSession, base: str) -> DataFrame:
    """Read one exported collection back with its schema file."""
    schema = T.StructType.fromJson(json.loads(read_text_file(spark, f"{base}/schema.json")))
    return read_jsonl(spark, f"{base}/data", schema)


def export_snapshot(spark: SparkSession, collections: dict[str, DataFrame], out: str) -> DataFrame:
    """Export every collection; one row per collection with the objects written."""
    parts = []
    for name, df in collections.items():
        base = export_collection(spark, df, name, out)
        parts.append(
            spark.read.text(f"{base}/data")
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(name).alias("collection"), "rows")
        )
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result

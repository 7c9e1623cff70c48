"""A log of keyed deliveries, merged level by level.

Every delivery becomes a run: its latest row per key, sorted by key.  When a level holds ``RUNS_PER_LEVEL`` runs
they are merged into one run of the next level, so a row is rewritten once per level and not with every delivery.  The
last level is a collection in key ranges (:mod:`bioscope.sources.ranges`), of which a merge rewrites only what it
touches.  As deliveries can touch every range, runs go there only once they hold a good part of its rows, and are merged
in further levels until then; so the work per row grows with the number of levels, not with that of deliveries.  Whatever the order of arrival, the row with the greatest order value stays.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from bioscope.operators.keyed import latest_per_key
from bioscope.sources.manifest import commit_manifest, read_manifest
from bioscope.sources.ranges import is_ranged, open_ranges, rows_held, upsert_ranges, write_ranges

RUNS_PER_LEVEL = 4
#: Fewest levels of runs above the collection.
LEVELS = 2


def _read(spark: SparkSession, log: str, manifest: dict, runs: list[dict]) -> DataFrame:
    return spark.read.schema(T.StructType.fromJson(manifest["schema"])).parquet(*[f"{log.rstrip('/')}/{r['folder']}" for r in runs])


def _write(rows: DataFrame, key: str, log: str, level: int) -> dict:
    folder = f"runs/level-{level}-{uuid.uuid4().hex[:16]}"
    rows.sortWithinPartitions(key).write.parquet(f"{log.rstrip('/')}/{folder}")
    return {"level": level, "folder": folder}


def add_run(spark: SparkSession, log: str, rows: DataFrame, key: str, order_by: str, number: int) -> None:
    """Add delivery ``number`` to the log; one that it holds already is left out, so replays change nothing."""
    last, manifest = read_manifest(spark, log)
    if manifest and number <= manifest["delivery"]:
        return
    run = _write(latest_per_key(rows, key, order_by), key, log, 0)
    known = manifest or {"key": key, "order": order_by, "schema": rows.schema.jsonValue(), "runs": []}
    commit_manifest(spark, log, last, known | {"delivery": number, "runs": [*known["runs"], run]})


def _fold(spark: SparkSession, log: str, manifest: dict, runs: list[dict], collection: str) -> None:
    """Merge runs into the collection.  Repeating this after a stop changes nothing."""
    rows = _read(spark, log, manifest, runs)
    if is_ranged(spark, collection):
        upsert_ranges(spark, collection, rows)
    else:
        write_ranges(spark, rows, manifest["key"], manifest["order"], collection)


def merge_levels(spark: SparkSession, log: str, collection: str | None = None, runs_per_level: int = RUNS_PER_LEVEL) -> None:
    """Merge every full level into the next one.

    From the last level on, runs go to ``collection`` instead, if there is one and it has at most ``runs_per_level``
    times their rows.
    """
    while True:
        number, manifest = read_manifest(spark, log)
        levels = [r["level"] for r in manifest.get("runs", [])]
        full = [level for level in sorted(set(levels)) if levels.count(level) >= runs_per_level]
        if not full:
            return
        merged = [r for r in manifest["runs"] if r["level"] == full[0]]
        rest = [r for r in manifest["runs"] if r["level"] != full[0]]
        last = collection and full[0] >= LEVELS - 1
        if last and _read(spark, log, manifest, merged).count() * runs_per_level >= rows_held(spark, collection):
            _fold(spark, log, manifest, merged, collection)
        else:
            rows = latest_per_key(_read(spark, log, manifest, merged), manifest["key"], manifest["order"])
            rest.append(_write(rows, manifest["key"], log, full[0] + 1))
        commit_manifest(spark, log, number, manifest | {"runs": rest})


def fold_all(spark: SparkSession, log: str, collection: str) -> DataFrame:
    """Merge all runs that the collection lacks into it, and read it back."""
    number, manifest = read_manifest(spark, log)
    if manifest.get("runs"):
        _fold(spark, log, manifest, manifest["runs"], collection)
        commit_manifest(spark, log, number, manifest | {"runs": []})
    return open_ranges(spark, collection)

"""Numbered manifests: small JSON files that say which files make up a collection.

Data files are written first, under names of their own, and never change.  A collection changes when the manifest
with the next number appears, so readers see it before or after a change, never in between.
"""

from __future__ import annotations

import json

from pyspark.sql import SparkSession

from bioscope.sources.files import exists, list_files, read_text_file, rename, write_text_file

FOLDER = "manifests"


def read_manifest(spark: SparkSession, path: str) -> tuple[int, dict]:
    """Number and content of the newest manifest of the collection at ``path``; (0, {}) if it has none."""
    folder = f"{path.rstrip('/')}/{FOLDER}"
    names = [name for name in list_files(spark, folder) if name.endswith(".json")]
    if not names:
        return 0, {}
    return int(names[-1].removesuffix(".json")), json.loads(read_text_file(spark, f"{folder}/{names[-1]}"))


def commit_manifest(spark: SparkSession, path: str, after: int, content: dict) -> None:
    """Publish ``content`` as the manifest that follows number ``after``.

    Fails if another writer has published that number meanwhile; nothing of it is changed then.
    """
    folder = f"{path.rstrip('/')}/{FOLDER}"
    target = f"{folder}/{after + 1:09d}.json"
    if exists(spark, target):
        raise RuntimeError(f"{path} was changed by another writer; repeat the change on its new state")
    write_text_file(spark, f"{target}.new", json.dumps(content))
    if not rename(spark, f"{target}.new", target):
        raise RuntimeError(f"{path} was changed by another writer; repeat the change on its new state")

"""Reading the tables of a release.

A release is a folder holding one Parquet dataset per source table
(``<release>/<table>.parquet``).  Tables are read with their declared schema:
the file schema (footers only, no rows) is checked first and a missing column
or a column of another type fails the read before any row is touched.
Selecting the declared columns lets Catalyst prune the rest at the scan.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession

from bioscope.functions.schema import SOURCE_TABLES, check_schema, source_schema
from bioscope.sources.collections import open_collection
from bioscope.sources.files import file_states


def table_path(release: str, table: str) -> str:
    return f"{release.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, release: str, table: str) -> DataFrame:
    """One source table of a release, validated against its declared schema."""
    declared = source_schema(table)
    df = spark.read.parquet(table_path(release, table))
    check_schema(df.schema, declared, f"table {table}")
    return df.select(*[f.name for f in declared.fields])


def release_name(spark: SparkSession, release: str) -> str:
    """A name for the release's content: its folder and a digest of its tables' file names, sizes and times."""
    states = [x for table in SOURCE_TABLES for x in file_states(spark, table_path(release, table))]
    digest = hashlib.sha256("\n".join(states).encode()).hexdigest()[:16]
    return f"{release.rstrip('/').rsplit('/', 1)[-1]}-{digest}"


def build_name(df: DataFrame) -> str:
    """A name for how ``df`` is built: a digest of its schema and plan, without the numbers Spark gives to columns.

    Results kept under this name and :func:`release_name` are used again only while neither data nor build change.
    """
    plan = df._jdf.queryExecution().analyzed().toString()
    text = df.schema.simpleString() + re.sub(r"#\d+L?|(?<=[a-z])_\d+", "", plan)
    return hashlib.sha256(text.encode()).hexdigest()[:16]


class Release(Mapping):
    """The source tables of one release, read lazily on first use.

    Behaves as a read-only mapping from table name to ``DataFrame`` so the
    entity builds can take either a ``Release`` or a plain dict of frames.
    ``current_activities`` optionally names a keyed activity collection
    written by ``load_activities_latest`` for the same release.
    """

    def __init__(
        self, spark: SparkSession, location: str, current_activities: str | None = None
    ):
        self.spark = spark
        self.location = location.rstrip("/")
        self._frames: dict[str, DataFrame] = {}
        self._current_path = current_activities
        self._current: DataFrame | None = None

    @property
    def current_activities(self) -> DataFrame | None:
        """The written keyed activity collection, when the release names one.

        Jobs over current activities read it instead of re-keying the raw
        deliveries, which saves one shuffle of the largest table per job.
        """
        if self._current_path is None:
            return None
        if self._current is None:
            self._current = open_collection(self.spark, self._current_path)
        return self._current

    def __getitem__(self, table: str) -> DataFrame:
        if table not in SOURCE_TABLES:
            raise KeyError(table)
        if table not in self._frames:
            self._frames[table] = read_table(self.spark, self.location, table)
        return self._frames[table]

    def __iter__(self) -> Iterator[str]:
        return iter(SOURCE_TABLES)

    def __len__(self) -> int:
        return len(SOURCE_TABLES)

"""Reading corpus tables and cutting long plans at written tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from bioscope import session

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

#: Bytes of a batch that are turned into Python objects at a time.
SLICE_BYTES = 4_000_000


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a corpus folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder under the shared folder and read it back.

    The copy survives lost executors and ends the lineage.  Shuffle files of the finished write are
    released at once, so a job of several steps holds the disk of one step at a time.
    """
    spark = df.sparkSession
    path = session.new_run_path(spark, name)
    before = spark.conf.get(_CLEANUP, "false")
    spark.conf.set(_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def numbered(docs: DataFrame, name: str) -> DataFrame:
    """A stored copy of ``docs``: every row as the struct ``row``, with a ``number`` that no other row has.

    Ids can be NULL or repeat, so only the number tells rows apart; once stored, it stays the same.
    """
    return stored(docs.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("number")), name)


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in pieces of about ``SLICE_BYTES``, so that workers stay small on long texts."""
    for batch in batches:
        rows = max(1, batch.num_rows * SLICE_BYTES // max(1, batch.nbytes))
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def per_text(docs: DataFrame, keep: list[str], compute: Callable[..., dict[str, list]], added: str,
             using: tuple[str, ...] = (), source: str = "text") -> DataFrame:
    """The columns ``keep`` of ``docs`` plus the columns ``added``, computed from batches of texts.

    ``compute`` gets the texts (column ``source``) of a batch, with '' for NULL, then the values of each column
    in ``using``, and returns a list of values for every added column.  The kept columns pass through unchanged,
    whatever their types and NULLs.
    """
    columns = [docs.schema[name] for name in keep]
    added_schema = T.StructType.fromDDL(added)
    kinds = to_arrow_schema(added_schema)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts, *others = [column.to_pylist() for column in batch.columns[len(keep):]]
            values = compute([text or "" for text in texts], *others)
            made = [pa.array(values[field.name], field.type) for field in kinds]
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(keep)], *made], [*keep, *kinds.names])

    free = "_" * max(map(len, keep), default=0)  # longer names than any that is kept
    inputs = [F.col(name).alias(f"{free}_{i}") for i, name in enumerate((source, *using))]
    return docs.select(*keep, *inputs).mapInArrow(scan, T.StructType([*columns, *added_schema.fields]))

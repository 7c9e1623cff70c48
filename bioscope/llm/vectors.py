"""What the operators on embedding vectors share."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def complete(rows: DataFrame, vector: str) -> tuple[DataFrame, int]:
    """The rows whose ``vector`` is complete, and its length.

    NULL vectors drop out, and those with NULL, NaN or infinite entries.  So do vectors of another length than most
    (of equally frequent lengths the greatest counts), as they can't be compared with the rest.
    """
    whole = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    sizes = rows.where(F.col(vector).isNotNull()).groupBy(F.size(vector).alias("size")).count()
    usual = sizes.orderBy(F.desc("count"), F.desc("size")).first()
    size = usual.size if usual else 0
    return rows.where(F.col(vector).isNotNull() & (F.size(vector) == size) & whole), size


def matrix(column: pa.Array, size: int) -> np.ndarray:
    """A list column of an Arrow batch as a matrix with ``size`` columns."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), size)


def binary(arrays: dict[str, list]) -> pa.RecordBatch:
    """A batch of named columns from lists of numpy arrays (as bytes) or of plain values."""
    return pa.RecordBatch.from_pydict({name: [v.tobytes() if isinstance(v, np.ndarray) else v for v in values]
                                       for name, values in arrays.items()})


def element_type(rows: DataFrame, vector: str) -> np.dtype:
    kinds = {T.FloatType: "f4", T.DoubleType: "f8", T.LongType: "i8", T.IntegerType: "i4"}
    return np.dtype(kinds[type(rows.schema[vector].dataType.elementType)])

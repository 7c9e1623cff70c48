"""Nearest neighbours by largest inner product with a permutation index.

Every vector is described by its ``NEAREST`` pivots in order of nearness; vectors that lie together see the pivots in
much the same order.  The index is a table of blocks.  Each block holds inverted files: for every pivot the
vectors that have it among their nearest, with its place in their order.

A search reads the files of a query's own pivots and adds up how well the places agree.  That ranks a block's vectors by
the footrule distance of the two orders, where a pivot that one order lacks counts as last.  The best ``SHARE`` of
every block is compared with the query by inner product.  Queries go out in blocks of bounded size, each against the
whole index; tasks keep only the best so far.

Equal vectors are posted once, with all their ids, so a vector of many copies can't crowd out others.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bioscope.llm.tables import stored, table
from bioscope.llm.vectors import binary, complete, matrix

PIVOTS = 256
NEAREST = 64
#: Part of each block that is compared by inner product, and the fewest vectors.
SHARE = 0.2
FEWEST = 200
BLOCK = 10_000
#: Queries that are sent to the executors at a time.
QUERY_BLOCK = 16_384
#: Rows that pivots are picked from.
SAMPLE = 2_048


class Pivots:
    """Orders of nearest pivots.

    Entries get one more, which brings all vectors to the same length: then the nearest by angle is the one with
    the largest inner product.  Queries get 0 there.
    """

    def __init__(self, sample: np.ndarray, longest: float, count: int, nearest: int):
        self.longest = longest
        self.at = self._even(np.unique(sample, axis=0)[:count])
        self.count, self.nearest = len(self.at), min(nearest, len(self.at))

    def _even(self, vectors: np.ndarray) -> np.ndarray:
        rest = np.sqrt(np.maximum(self.longest ** 2 - np.einsum("ij,ij->i", vectors, vectors), 0))
        return np.column_stack([vectors, rest])

    def orders(self, vectors: np.ndarray, query: bool = False) -> np.ndarray:
        """The nearest pivots of each vector, nearest first; ties go to the smaller pivot."""
        full = np.column_stack([vectors, np.zeros(len(vectors))]) if query else self._even(vectors)
        return np.argsort(-(full @ self.at.T), axis=1, kind="stable")[:, :self.nearest].astype(np.int32)


def index(rows: DataFrame, key: str, vector: str, size: int, pivots: Pivots) -> DataFrame:
    """The index of all ``rows`` as a stored table of blocks."""

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, BLOCK):
                batch = whole.slice(at, BLOCK)
                ids = batch.column(0).to_numpy()
                distinct, owner = np.unique(matrix(batch.column(1), size), axis=0, return_inverse=True)
                by = np.lexsort((ids, owner.ravel()))
                orders = pivots.orders(distinct.astype(np.float64))
                files = np.argsort(orders, axis=None, kind="stable")
                yield binary({
                    "vectors": [distinct.astype(np.float64)], "ids": [ids[by]], "copies": [np.bincount(owner.ravel())],
                    "posted": [(files // pivots.nearest).astype(np.int32)], "places": [(files % pivots.nearest).astype(np.int32)],
                    "sizes": [np.bincount(orders.ravel(), minlength=pivots.count)]})

    columns = ("vectors", "ids", "copies", "posted", "places", "sizes")
    return stored(rows.select(key, vector).mapInArrow(post, ", ".join(f"{c} binary" for c in columns)), "pivot-index")


class Block:
    """One block of the index, opened for searching."""

    def __init__(self, row: dict[str, bytes], size: int, nearest: int):
        self.vectors = np.frombuffer(row["vectors"]).reshape(-1, size)
        self.ids = np.frombuffer(row["ids"], np.int64)
        self.first = np.concatenate([[0], np.cumsum(np.frombuffer(row["copies"], np.int64))])
        ends = np.cumsum(np.frombuffer(row["sizes"], np.int64))[:-1]
        self.posted = np.split(np.frombuffer(row["posted"], np.int32), ends)
        self.places = np.split(np.frombuffer(row["places"], np.int32), ends)
        self.nearest = nearest

    def candidates(self, order: np.ndarray, share: float) -> np.ndarray:
        """The vectors whose pivots stand in the most similar order."""
        n = len(self.vectors)
        wanted = max(FEWEST, round(share * n))
        if wanted >= n:
            return np.arange(n)
        agreement = np.zeros(n, np.int32)  # a constant less half the footrule distance
        for place, pivot in enumerate(order.tolist()):
            agreement[self.posted[pivot]] += self.nearest - np.maximum(self.places[pivot], place)
        return np.argpartition(-agreement, wanted)[:wanted]

    def best(self, query: np.ndarray, own: int, order: np.ndarray, k: int, share: float) -> tuple[np.ndarray, np.ndarray]:
        """Scores and ids of the ``k`` nearest candidates but ``own``."""
        near = self.candidates(order, share)
        scores = np.einsum("ij,j->i", self.vectors[near], query)  # the same sum for a vector wherever it stands
        if len(near) > k + 1:
            enough = scores >= np.partition(scores, -k - 1)[-k - 1]
            near, scores = near[enough], scores[enough]
        # Of equal vectors those with the smallest ids can count, and one may be the query itself.
        copies = [self.ids[self.first[v]:min(self.first[v + 1], self.first[v] + k + 1)] for v in near.tolist()]
        ids, scores = np.concatenate(copies), np.repeat(scores, [len(c) for c in copies])
        ids, scores = ids[ids != own], scores[ids != own]
        by = np.lexsort((ids, -scores))[:k]
        return scores[by], ids[by]


def query_blocks(queries: DataFrame, size: int) -> Iterator[DataFrame]:
    """The rows of ``queries`` in blocks of at most ``size``."""
    rows = stored(queries.withColumn("number", F.monotonically_increasing_id()), "queries")
    parts = rows.groupBy(F.shiftright("number", 33).alias("part")).count().orderBy("part").collect()  # one row per task
    starts, filled = [], size
    for part, count in parts:
        at = 0
        while at < count:
            if filled == size:
                starts.append((part << 33) + at)
                filled = 0
            taken = min(size - filled, count - at)
            at, filled = at + taken, filled + taken
    for low, high in zip(starts, [*starts[1:], 1 << 62]):
        yield rows.where(F.col("number").between(low, high - 1)).drop("number")


def _search(blocks: DataFrame, queries: DataFrame, size: int, pivots: Pivots, k: int, share: float) -> DataFrame:
    """The nearest vectors of one block of queries, found by each task in its part of the index."""
    found = queries.toArrow()
    own, vectors = found.column(0).to_numpy(), matrix(found.column(1).combine_chunks(), size).astype(np.float64)
    shared = blocks.sparkSession.sparkContext.broadcast((own, vectors, pivots.orders(vectors, query=True)))
    nearest = pivots.nearest

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, vectors, orders = shared.value
        scores, ids = np.full((len(own), 2 * k), -np.inf), np.zeros((len(own), 2 * k), np.int64)
        seen = False
        for batch in batches:
            for i in range(batch.num_rows):
                block, seen = Block(batch.slice(i, 1).to_pylist()[0], size, nearest), True
                scores[:, k:] = -np.inf
                for q in range(len(own)):
                    s, v = block.best(vectors[q], own[q], orders[q], k, share)
                    scores[q, k:k + len(s)], ids[q, k:k + len(s)] = s, v
                by = np.lexsort((ids, -scores), axis=1)
                scores, ids = np.take_along_axis(scores, by, 1), np.take_along_axis(ids, by, 1)
        for q in range(0, len(own) if seen else 0, BLOCK):
            held = scores[q:q + BLOCK, :k] > -np.inf
            yield pa.RecordBatch.from_arrays([
                pa.array(np.repeat(own[q:q + BLOCK], held.sum(axis=1))), pa.array(ids[q:q + BLOCK, :k][held]),
                pa.array(scores[q:q + BLOCK, :k][held])], ["query_id", "vec_id", "score"])

    top = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    rows = blocks.mapInArrow(run, "query_id long, vec_id long, score double")
    best = stored(rows.select("query_id", F.row_number().over(top).alias("rank"), "vec_id", "score").where(F.col("rank") <= k), "neighbours")
    shared.destroy()
    return best


def nearest(rows: DataFrame, is_query, k: int = 20, key: str = "vec_id", vector: str = "embedding", share: float = SHARE) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest rows of every row that ``is_query`` selects.

    ``score`` is the inner product in double precision; ties go to the smaller id.  A row isn't its own neighbour; if
    there are fewer than ``k`` others, all are returned.  Vectors that are NULL, zero, incomplete or of an unusual length
    take no part, nor do rows without an id.  ``share`` trades speed for recall; 1 makes the search exact.
    """
    rows, size = complete(rows.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("id"), F.col(vector).alias("vector")), "vector")
    rows = rows.where(F.exists("vector", lambda x: x != 0))
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("vector").toArrow()
    if not sample.num_rows:
        return rows.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    longest = rows.agg(F.max(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double")))).first()[0] ** 0.5
    picked = matrix(sample.column(0).combine_chunks(), size).astype(np.float64)
    pivots = Pivots(picked, longest, PIVOTS, NEAREST)
    blocks = index(rows, "id", "vector", size, pivots)
    found = [_search(blocks, block, size, pivots, k, share) for block in query_blocks(rows.where(is_query(F.col("id"))), QUERY_BLOCK)]
    return reduce(DataFrame.unionByName, found) if found else rows.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding, to judge an embedding space by its neighbourhoods."""
    return nearest(table(spark, folder, "embeddings"), lambda key: key % 20 == 0)

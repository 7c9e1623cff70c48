"""Neighbours and whitening against brute force, on vectors that the tests make up."""

import numpy as np
from pyspark.sql import functions as F

from bioscope.llm import pivot_search, whitening


def frame(spark, vectors, kind="float"):
    rows = [(i, None if v is None else [x if x is None else float(x) for x in v], "own") for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, f"vec_id long, embedding array<{kind}>, id string").withColumn("vector", F.lit("own"))


def exact(vectors, queries, k):
    out = {}
    for q in queries:
        scores = {i: float(np.einsum("ij,j->i", v[None], vectors[q])[0]) for i, v in vectors.items() if i != q}
        out[q] = sorted(scores, key=lambda i: (-scores[i], i))[:k]
    return out


def test_recall_and_copies(spark):
    pick = np.random.default_rng(4)
    points = pick.standard_normal((4000, 24)).astype(np.float32)
    points[pick.choice(4000, 1400, replace=False)] = points[17]  # a third are copies
    points *= pick.uniform(0.8, 1.2, (4000, 1)).astype(np.float32).round(1)
    vectors = {i: v.astype(np.float64) for i, v in enumerate(points)}
    queries = [i for i in vectors if i % 20 == 0]
    wanted = exact(vectors, queries, 20)
    got = {}
    for r in pivot_search.nearest(frame(spark, points.tolist()), lambda key: key % 20 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    assert set(got) == set(queries) and all(len(v) == 20 for v in got.values())
    assert np.mean([len(set(got[q]) & set(wanted[q])) / 20 for q in queries]) >= 0.9
    whole = pivot_search.nearest(frame(spark, points.tolist()), lambda key: key % 400 == 0, k=5, share=1.0).orderBy("query_id", "rank")
    found = {}
    for r in whole.collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    assert found == exact(vectors, [q for q in queries if q % 400 == 0], 5)


def test_odd_vectors_take_no_part(spark):
    nan, inf = float("nan"), float("inf")
    vectors = [[1, 0], [1, 0], None, [0, 0], [nan, 1], [1, inf], [None, 1], [1, 2, 3], [0, 1], [-1, 0], []]
    rows = pivot_search.nearest(frame(spark, vectors), lambda key: key % 4 == 0).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.rank, r.vec_id, r.score) for r in rows] == [
        (0, 1, 1, 1.0), (0, 2, 8, 0.0), (0, 3, 9, -1.0), (8, 1, 0, 0.0), (8, 2, 1, 0.0), (8, 3, 9, 0.0)]
    assert pivot_search.nearest(frame(spark, vectors).limit(0), lambda key: key >= 0).count() == 0


def test_query_blocks_hold_every_query_once(spark):
    rows = spark.range(1000).repartition(7)
    sizes = [{r.id for r in block.collect()} for block in pivot_search.query_blocks(rows, 64)]
    assert max(map(len, sizes)) <= 64 and sum(map(len, sizes)) == 1000 == len(set().union(*sizes))


def whole(spark, vectors):
    return spark.createDataFrame([(i, v, 1) for i, v in enumerate(vectors)], "vec_id long, vector array<long>, component int")


def test_components_equal_a_direct_decomposition(spark):
    pick = np.random.default_rng(5)
    x = np.rint(pick.standard_normal((500, 40)) @ np.diag(np.linspace(90, 3, 40))).astype(np.int64) + 1_000_000
    rows = whitening.whitened(whole(spark, [*x.tolist(), None, [None] * 40, [1, 2]]), count=6).toPandas().sort_values(["vec_id", "component"])
    apart = len(x) * x - x.sum(axis=0)
    values, turn = np.linalg.eigh(np.cov(x.T, bias=True))
    expected = (apart / len(x)) @ turn[:, ::-1][:, :6] / np.sqrt(values[::-1][:6])
    got = rows.whitened.to_numpy().reshape(-1, 6)
    assert np.abs(got * np.sign((got * expected).sum(axis=0)) - expected).max() < 1e-9
    assert [int(v) for v in rows.deviation[rows.component == 1]] == (apart ** 2).sum(axis=1).tolist()
    assert np.allclose(rows.explained[:6], values[::-1][:6] / values.sum()) and rows.identity_error.max() < 1e-9


def test_components_without_variance_are_left_out(spark):
    flat = whitening.whitened(whole(spark, [[5, k % 3, 7] for k in range(30)] * 2)).toPandas()
    assert set(flat.component) == {1} and len(flat) == 60 and flat.n.max() == 60
    assert whitening.whitened(whole(spark, [[5, 5]] * 4)).count() == 0
    assert whitening.whitened(whole(spark, [[5, 5]]).limit(0)).count() == 0


def test_deviations_beyond_long_range_stay_exact():
    apart = np.array([[3 * 10 ** 10, 1], [1, 2]])
    assert [int(v) for v in whitening._squares(apart).to_pylist()] == [9 * 10 ** 20 + 1, 5]

"""Properties: analyzer against a brute-force version, fold-then-join laws, invariance."""

from __future__ import annotations

import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from bioscope.functions import text
from bioscope.functions.columns import sorted_set
from bioscope.operators.denormalize import attach_many
from bioscope.operators.explore import percent_breakdown
from bioscope.plans import entities
from bioscope.sources.release import Release

ALPHABET = "abcXYZ019 .,;:'’_-|éÉßæøŒçñ ü"


def brute_force(s: str) -> list[tuple[int, str]]:
    out = []
    for pos, tok in enumerate(regex.findall(text.TOKEN_PATTERN, s)):
        tok = regex.sub(text.POSSESSIVE_PATTERN, "", tok).lower()
        tok = tok.translate(str.maketrans(text.FOLD_FROM, text.FOLD_TO))
        for k, v in text.FOLD_EXPAND.items():
            tok = tok.replace(k, v)
        if tok not in text.ENGLISH_STOP_WORDS:
            out.append((pos, tok))
    return out


@settings(max_examples=3, deadline=None)
@given(st.lists(st.text(alphabet=ALPHABET, max_size=40), min_size=30, max_size=60))
def test_analyzer_equals_brute_force(spark, texts):
    df = spark.createDataFrame(list(enumerate(texts)), "id long, t string")
    got = {}
    for r in text.analyze_english(df, "id", "t").collect():
        got.setdefault(r.id, []).append((r.pos, r.term))
    for i, s in enumerate(texts):
        assert sorted(got.get(i, [])) == brute_force(s), s


def test_fold_first_equals_join_first(spark):
    parent = spark.createDataFrame([(k,) for k in range(1, 8)], "k long")
    a = spark.createDataFrame([(k % 5, f"a{k % 3}") for k in range(20)] + [(1, None)], "k long, a string")
    b = spark.createDataFrame([(k % 4, f"b{k % 7}") for k in range(30)], "k long, b string")
    folded = attach_many(parent, [(a, [sorted_set("a").alias("a")]), (b, [sorted_set("b").alias("b")])], "k")
    naive = (
        parent.join(a, "k", "left")
        .join(b, "k", "left")
        .groupBy("k")
        .agg(sorted_set("a").alias("a"), sorted_set("b").alias("b"))
    )
    assert sorted(map(tuple, folded.collect())) == sorted(map(tuple, naive.collect()))


def test_percent_shares_sum_to_100(spark, release_small):
    a = entities.build_assays(Release(spark, release_small))
    out = percent_breakdown(a, ["assay_type", "assay_tissue"], "confidence_score")
    sums = out.groupBy("assay_type", "assay_tissue").agg(F.sum("pct").alias("s")).collect()
    assert sums and all(abs(r.s - 100.0) < 1e-9 for r in sums)


def test_builds_do_not_depend_on_partitioning(spark, release_small):
    t = Release(spark, release_small)
    shuffled = {name: t[name].repartition(13) for name in t}
    for build in (entities.build_molecules, entities.build_targets, entities.latest_activities):
        a = sorted(map(repr, build(t).collect()))
        b = sorted(map(repr, build(shuffled).collect()))
        assert a == b


def test_exact_quantiles_when_one_group_spans_partitions(spark):
    import numpy as np

    from bioscope.operators.quantiles import QUARTILES, exact_quantiles, global_ranks

    rng = np.random.default_rng(7)
    hot = [("hot", float(v)) for v in rng.integers(0, 500, 3000)]
    small = [("s1", 5.0), ("s1", 1.0), ("s2", 2.0)]
    df = spark.createDataFrame(hot + small, "g string, v double")
    counts = df.groupBy("g", "v").count().withColumnRenamed("count", "_c")
    pids = global_ranks(counts, ["g"], "v", partitions=8).where("g = 'hot'")
    assert pids.count() == counts.where("g = 'hot'").count()
    got = {r.g: r for r in exact_quantiles(df, ["g"], "v", QUARTILES).collect()}
    for g in ("hot", "s1", "s2"):
        vals = np.array([v for k, v in hot + small if k == g])
        for name, p in QUARTILES.items():
            assert abs(got[g][name] - float(np.percentile(vals, p * 100))) < 1e-9
        assert got[g].n == len(vals)

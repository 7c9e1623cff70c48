"""Term index and phrase search, on texts that the tests make up."""

from __future__ import annotations

import random

import pytest

from bioscope.functions.text import text_match
from bioscope.sources.manifest import read_manifest
from bioscope.sources.term_index import search_terms, write_term_index

WORDS = ["Salt", "of", "Dorva", "the", "kinase", "Café", "inhibitors", "rat's", "in"]


@pytest.fixture(scope="module")
def indexed(spark, tmp_path_factory):
    pick = random.Random(9)
    text = lambda: pick.choice([None, "", " ".join(pick.choices(WORDS, k=pick.randrange(1, 9)))])
    papers = spark.createDataFrame([(i, text(), text()) for i in range(300)], "doc_id long, title string, abstract string")
    path = str(tmp_path_factory.mktemp("index"))
    write_term_index(spark, papers, "doc_id", ["title", "abstract"], path, buckets=16)
    return papers, path


def ids(df):
    return sorted(r.doc_id for r in df.collect())


def holds(text, phrase):
    """Brute force: the phrase's terms at their distances, anything where it has a stop word."""
    clean = lambda w: w.lower().replace("é", "e").removesuffix("'s")
    words, wanted = [clean(w) for w in (text or "").split()], [clean(w) for w in phrase.split()]
    at = [i for i, w in enumerate(wanted) if w not in ("of", "the", "in")]
    return bool(at) and any(all(0 <= s + i - at[0] < len(words) and words[s + i - at[0]] == wanted[i] for i in at) for s in range(len(words)))


@pytest.mark.parametrize("phrase", ["salt of dorva", "Salt dorva", "the kinase", "kinase kinase", "of the", "cafe inhibitors in rat", "unknown"])
def test_phrases_match_brute_force(spark, indexed, phrase):
    papers, path = indexed
    expected = [r.doc_id for r in papers.collect() if holds(r.title, phrase) or holds(r.abstract, phrase)]
    assert ids(search_terms(spark, path, phrase, "phrase")) == sorted(expected)


@pytest.mark.parametrize("mode", ["any", "all"])
def test_index_and_scan_agree(spark, indexed, mode):
    papers, path = indexed
    for query in ("dorva CAFÉ", "rat", "the of", "salt salt kinase"):
        assert ids(search_terms(spark, path, query, mode)) == ids(text_match(papers, ["title", "abstract"], query, mode)), query


def test_a_search_reads_only_its_buckets(spark, indexed):
    _, path = indexed
    plan = search_terms(spark, path, "dorva", "any")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(bucket" in plan and "PushedFilters: [IsNotNull(term), EqualTo(term,dorva)]" in plan


def test_a_new_index_replaces_the_old_one(spark, tmp_path):
    path = str(tmp_path)
    for text in ("old words", "new words"):
        write_term_index(spark, spark.createDataFrame([(1, text)], "k long, t string"), "k", ["t"], path)
    assert search_terms(spark, path, "old").count() == 0 and search_terms(spark, path, "new").count() == 1
    assert read_manifest(spark, path)[0] == 2

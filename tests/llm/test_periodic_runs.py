import random

from pyspark.sql import functions as F

from bioscope.llm import periodic_runs
from tests.llm.rows import ODD_TEXTS, documents


def brute_force(words, min_words=6, min_periods=4):
    """Every stretch by trying all starts and periods."""
    found = {}
    for q in range(1, len(words) // min_periods + 1):
        i = 0
        while i + q < len(words):
            if words[i] != words[i + q]:
                i += 1
                continue
            end = i + q
            while end < len(words) and words[end] == words[end - q]:
                end += 1
            if end - i >= max(min_words, min_periods * q):
                found.setdefault((i, end - i), q)
            i = end - q + 1
    return sorted((start, length, q) for (start, length), q in found.items())


def made_up(pick):
    """Words from a small vocabulary, with repeats in repeats."""
    words = []
    for _ in range(pick.randrange(1, 8)):
        part = pick.choices("abcdefgh"[:pick.randrange(1, 8)], k=pick.randrange(1, 9))
        part = part * pick.randrange(1, 7) + part[:pick.randrange(0, 9)]
        words += part * pick.randrange(1, 6)
    return words


def test_runs_match_brute_force():
    pick = random.Random(11)
    texts = [made_up(pick) for _ in range(700)] + [[], ["a"], ["a"] * 6, ["a"] * 5, list("ab" * 4), list("ab" * 3), ["a"] * 3000]
    got = periodic_runs.text_runs([[w.encode() for w in text] for text in texts])
    for text, runs in zip(texts, got):
        assert sorted(runs) == brute_force(text), text
        assert runs == sorted(runs, key=lambda r: (r[0], r[2]))


def test_other_limits():
    pick = random.Random(12)
    texts = [made_up(pick) for _ in range(200)]
    for min_words, min_periods in ((1, 4), (12, 5), (20, 4)):
        got = periodic_runs.text_runs([[w.encode() for w in text] for text in texts], min_words, min_periods)
        assert [sorted(r) for r in got] == [brute_force(t, min_words, min_periods) for t in texts]


def test_odd_texts_and_names(spark):
    docs = documents(spark, ODD_TEXTS, clashing=True).withColumn("runs", F.lit(1))
    rows = {r.doc_id: r for r in periodic_runs.collapsed(docs, ["doc_id"]).collect()}
    for i, text in enumerate(ODD_TEXTS):
        words = (text or "").encode().split()
        if len(words) < 1000:
            assert [tuple(r) for r in rows[i].runs] == brute_force(words)
    assert [tuple(r) for r in rows[12].runs] == [(0, 30_000, 1)] and rows[12].collapsed_text == "word"
    assert rows[0].collapsed_text == "" and rows[0].strongest is None
    assert periodic_runs.collapsed(docs.limit(0), ["doc_id"]).count() == 0


def test_strongest_run_and_ties(spark):
    texts = ["x " + "a b " * 5 + "y " + "c " * 6, "a " * 8 + "x " + "b " * 8, "none here"]
    rows = {r.doc_id: r for r in periodic_runs.run_report(documents(spark, texts)).collect()}
    assert (rows[0].n_runs, rows[0].start, rows[0].length, rows[0].period, rows[0].exponent_milli) == (2, 12, 6, 1, 6000)
    assert (rows[1].start, rows[1].length) == (0, 8)
    assert (rows[2].n_runs, rows[2].start, rows[2].exponent_milli) == (0, None, None)

import random
import re

import numpy as np

from bioscope.llm import decontamination as d
from tests.llm.rows import ODD_TEXTS, documents


def fewest_edits(passage, text):
    row = [0] * (len(text) + 1)
    for i, a in enumerate(passage, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(row[j - 1] + (a != b), row[j] + 1, new[-1] + 1))
        row = new
    return min(row)


def test_finds_exactly_the_passages_within_the_budget(spark):
    pick = random.Random(11)
    sentence = lambda n: " ".join("".join(pick.choices("abcdefgh", k=pick.randint(2, 7))) for _ in range(n))
    passages = [sentence(n) for n in (3, 8, 15, 30, 40)] + ["tiny", "ab c", "abcdefghij", "the fox jumps over it"]
    texts = list(ODD_TEXTS[:12])
    for k in range(60):  # passages with more and more edits
        edited = list(pick.choice(passages[:5]))
        for _ in range(k // 3):
            edited[pick.randrange(len(edited))] = pick.choice(["", "x", "yz"])
        texts.append(f"{sentence(20)} {''.join(edited).upper() if k % 2 else ''.join(edited)} {sentence(9)}")
    texts += ["TINY house", "so tiny.", "tinyx xtiny", "a tiny", "xab c", "ab\tc", "we abcdXfghij", "abcdXXghij", "the fix jumps  over it", "the foxes jump over them"]
    items = [*passages, passages[1], "tiny", None, ""]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.edits for r in d.leaks(documents(spark, texts, clashing=True), benchmark, ["doc_id"]).collect()}
    expected = {}
    for i, text in enumerate(texts):
        folded = " ".join((text or "").lower().split(" ")).replace("\n", " ").replace("\t", " ")
        for p, passage in enumerate(items[:-2]):
            edits = fewest_edits(passage, folded)
            whole = len(passage) >= d.TINY or re.search(rf"(?<![^\W_]){re.escape(passage)}(?![^\W_])", folded)
            if edits <= int(len(passage) * d.EDIT_SHARE) and whole:
                expected[i, p] = edits
    assert got == expected and len(expected) > 15


def test_blocks_and_empty_tables(spark):
    benchmark = spark.createDataFrame([(i, f"question {i} about the capital of country {i}") for i in range(9)], "item_id long, text string")
    assert len(list(d.passage_blocks(benchmark, chars=100))) > 2
    docs = documents(spark, ["so question 3 about the capital of country 3 it is", "clean", None])
    assert [r.doc_id for r in d.without_leaks(docs, benchmark).orderBy("doc_id").collect()] == [1, 2]
    assert d.without_leaks(docs, benchmark.limit(0)).count() == 3 and d.leaks(docs.limit(0), benchmark, ["doc_id"]).count() == 0


def test_rows_are_dropped_alone_whatever_their_ids(spark):
    question = "what is the capital of the largest country"
    rows = [(None, f"so {question} then"), (None, "clean"), (None, None), (7, question), (7, "clean too"), (8, "clean as well")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = d.without_leaks(docs, spark.createDataFrame([(1, question)], "item_id long, text string"))
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([rows[i] for i in (1, 2, 4, 5)], key=str)


def test_equal_qgrams_have_equal_numbers():
    codes = d.qgrams(d.folded("abcdefghXabcdefgh"))
    assert codes[0] == codes[9] and len(np.unique(codes)) == 9

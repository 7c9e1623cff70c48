import random
from collections import Counter

from bioscope.llm import repeated_passages
from tests.llm.rows import ODD_TEXTS, documents


def brute_force(texts, window):
    words = [(t or "").encode().split() for t in texts]
    counts = Counter(tuple(w[k:k + window]) for w in words for k in range(len(w) - window + 1))
    out = []
    for w in words:
        gone = {k + j for k in range(len(w) - window + 1) if counts[tuple(w[k:k + window])] > 1 for j in range(window)}
        out.append((len(w), len(gone), b" ".join(x for k, x in enumerate(w) if k not in gone).decode()))
    return out


def test_matches_brute_force(spark):
    pick = random.Random(7)
    vocabulary = [f"w{i}" for i in range(300)]
    prose = lambda n: pick.choices(vocabulary, k=n)
    shared = [prose(n) for n in (34, 35, 36, 60, 200)]
    texts = [t for t in ODD_TEXTS if not t or len(t) < 100_000]
    for _ in range(60):  # passages whole, in part, twice in a text, and at either end
        passage = pick.choice(shared)
        cut = pick.randrange(0, len(passage) // 2)
        texts.append("  ".join(prose(pick.randrange(0, 50)) + passage[cut:] + prose(pick.randrange(0, 50)) + passage[:40] * pick.randrange(2)))
    texts += [texts[-1], "again and " * 50]
    docs = documents(spark, texts, clashing=True)
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in repeated_passages.without_repeats(docs, ["doc_id"]).collect()}
    assert [got[i] for i in range(len(texts))] == brute_force(texts, repeated_passages.WINDOW)


def test_cut_documents_keep_their_columns(spark):
    passage = " ".join(f"p{i}" for i in range(50))
    docs = documents(spark, [f"first\n{passage}", f"{passage} second", "short\ntext", None])
    out = repeated_passages.drop_repeats(docs)
    assert out.columns == docs.columns
    assert {r.doc_id: (r.text, r.n_chars) for r in out.collect()} == {0: ("first", 5), 1: ("second", 6), 2: ("short\ntext", 10), 3: (None, 0)}

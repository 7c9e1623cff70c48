"""Small document tables that the tests make up."""

from __future__ import annotations

#: Columns whose names clash with those the jobs add; none of them may be touched.
CLASHING = "doc_id long, text string, row string, words string, key string, shard string, n_words string"


def documents(spark, texts, clashing: bool = False):
    """A documents table from a list of texts, numbered from 0."""
    rows = [(i, text, "en", "made-up", len(text or "")) for i, text in enumerate(texts)]
    if clashing:
        return spark.createDataFrame([(r[0], r[1], "a", "b", "c", "d", None) for r in rows], CLASHING)
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")


#: Made up: empty, blank, odd white space, symbols, repeats and a very long text.
ODD_TEXTS = [
    None, "", " ", "\n\n", "one", "a b c", "a b c a b c a b c", "Ünï cödé wörds 日本 語", "x\x0by\x0cz\r\nx\ty",
    "#*$ %&| <>", "same line\nother\nsame line\n\nsame line", "the the the the the", "word " * 30_000,
    "a b c", "<s> </s> ▁ ▁▁x", "x" * 50_000,
]

"""Quality rules: a table of thresholds compiled into one projection.

Each :class:`Rule` bounds one ratio of a document (length, symbols, stop words, repeated lines).
:func:`verdict` turns a rule table into a single boolean column, so Spark evaluates all rules in one
pass over the text with built-in functions only.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bioscope.llm.tables import table

#: Characters that mark tables, markup and listings rather than prose.
SYMBOLS = "#*$%&|<>"

#: Very frequent function words of the languages the rules are meant for.
STOP_WORDS = {
    "en": "a and are as at be by for from in is it not of on or that the this to was with",
    "de": "auf das dem den der des die ein eine für im in ist mit nicht sich und von zu",
    "fr": "au dans de des du elle en est et il la le les par pas pour que qui sur un une",
    "es": "al con de del el en es la las lo los no para por que se su un una y",
}


@dataclass(frozen=True)
class Rule:
    """A document passes if ``low <= ratio <= high``; an open end is None."""

    ratio: str
    low: float | None = None
    high: float | None = None


#: Ratios are those of :func:`ratios`.
RULES = (
    Rule("words", low=50),
    Rule("chars_per_word", low=2.5, high=15),
    Rule("symbols_per_word", high=0.1),
    Rule("stop_word_share", low=0.02),
    Rule("repeated_line_share", high=0.3),
    Rule("repeated_word_share", high=0.5),
)


def ratios() -> dict[str, Column]:
    """The ratios a rule can bound, over the counts of :func:`measured`."""
    words = F.greatest(F.col("n_words"), F.lit(1))
    return {
        "words": F.col("n_words").cast("double"),
        "chars_per_word": F.col("word_chars") / words,
        "symbols_per_word": F.col("n_symbols") / words,
        "stop_word_share": F.col("n_stop_words") / words,
        # By characters, so that one short line said twice doesn't condemn a text of few lines.
        "repeated_line_share": F.col("dup_line_chars") / F.greatest(F.col("line_chars"), F.lit(1)),
        "repeated_word_share": F.col("n_repeat_words") / words,
    }


def verdict(rules=RULES) -> Column:
    """One boolean column that is true where every rule of the table holds."""
    known = ratios()
    passed = F.lit(True)
    for rule in rules:
        if rule.low is not None:
            passed = passed & (known[rule.ratio] >= F.lit(float(rule.low)))
        if rule.high is not None:
            passed = passed & (known[rule.ratio] <= F.lit(float(rule.high)))
    return passed


def _tail(array: Column, start: int, shorter: int) -> Column:
    """``array`` from the 1-based ``start``, ``shorter`` elements shorter than the whole."""
    return F.slice(array, F.lit(start), F.greatest(F.size(array) - shorter, F.lit(0)))


def _chars(strings: Column | str) -> Column:
    """Characters of all strings of an array."""
    return F.char_length(F.array_join(strings, "")).cast("long")


def measured(docs: DataFrame) -> DataFrame:
    """Counts per document: ``row`` (the input row as a struct) and one long column per count.

    Words are maximal runs without white space.  ``n_repeat_words`` counts the words inside 3-word
    windows that occur at least twice in the document.  A NULL text counts as empty; all counts of
    an empty text are 0.  Rows are independent, so repeated rows give repeated results.
    """
    stop = {w for words in STOP_WORDS.values() for w in words.split()}
    stop = sorted(stop | {w.capitalize() for w in stop})
    text = F.coalesce(F.col("text"), F.lit(""))
    d = docs.select(F.struct("*").alias("row"), text.alias("text"))
    d = d.select(
        "row",
        F.regexp_count("text", F.lit(f"[{SYMBOLS}]")).cast("long").alias("n_symbols"),
        F.array_remove(F.split("text", r"[ \t-\r]+"), "").alias("words"),
        F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^ \t-\r]")).alias("lines"),
    )
    # Windows are told apart by a 64-bit hash, which is ample within one document.
    pairs = F.zip_with(_tail(F.col("words"), 1, 2), _tail(F.col("words"), 2, 2), lambda a, b: F.xxhash64(a, b))
    d = d.select(
        "row", "n_symbols",
        _chars("words").alias("word_chars"),
        F.size("words").cast("long").alias("n_words"),
        F.size(F.filter("words", lambda w: w.isin(stop))).cast("long").alias("n_stop_words"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _chars("lines").alias("line_chars"),
        (_chars("lines") - _chars(F.array_distinct("lines"))).alias("dup_line_chars"),
        F.zip_with(pairs, _tail(F.col("words"), 3, 2), lambda a, b: F.xxhash64(a, b)).alias("windows"),
    )
    counts = ["row", "word_chars", "n_symbols", "n_words", "n_stop_words", "n_lines", "n_dup_lines", "line_chars", "dup_line_chars"]
    # Equal windows are neighbours once sorted; most documents without repeats skip the sort.
    placed = F.sort_array(F.transform("windows", lambda g, i: F.struct(g.alias("g"), i.alias("i"))))
    d = d.select(*counts, F.when(F.size(F.array_distinct("windows")) < F.size("windows"), placed)
                 .otherwise(F.array().cast("array<struct<g:bigint,i:int>>")).alias("placed"))
    twins = F.zip_with(_tail(F.col("placed"), 1, 1), _tail(F.col("placed"), 2, 1),
                       lambda a, b: F.when(a["g"] == b["g"], F.array(a["i"], b["i"])))
    d = d.select(*counts, F.sort_array(F.array_distinct(F.flatten(F.filter(twins, lambda x: x.isNotNull())))).alias("starts"))
    # A repeated window covers three words, or as many as lie before the next repeated one.
    covered = F.zip_with("starts", _tail(F.col("starts"), 2, 1), lambda a, b: F.least(F.lit(3), F.coalesce(b - a, F.lit(3))))
    return d.select(*counts, F.aggregate(covered, F.lit(0), lambda s, x: s + x).cast("long").alias("n_repeat_words"))


def judged(docs: DataFrame, rules=RULES) -> DataFrame:
    """:func:`measured` with ``base_failed`` (too short or mostly repeats) and ``kept``."""
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return measured(docs).withColumn("base_failed", failed).withColumn("kept", ~failed & verdict(rules))


def apply_rules(docs: DataFrame, rules=RULES) -> DataFrame:
    """The documents that pass, with the columns they came with."""
    # The row number keeps the filter above the counts; pushed to the scan it would repeat them for every rule.
    numbered = judged(docs, rules).withColumn("number", F.monotonically_increasing_id())
    return numbered.where(F.col("kept") & (F.col("number") >= 0)).select("row.*")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict for every document, to choose what enters a training corpus."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return judged(docs).select(
        F.col("row.doc_id").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines",
        "n_repeat_words", "base_failed", "kept", "n_stop_words", "n_lines",
    )

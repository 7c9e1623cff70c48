"""Phrases in texts: terms at the same distances from each other as in the phrase.

Texts and phrases pass the English analyzer.  Stop words are dropped but keep their places, so where a phrase has one,
any word may stand in the text.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bioscope.functions.text import english_term, is_stop_word, tokens


def phrase_terms(text: Column) -> Column:
    """The terms of a phrase as structs ``(at, term)``; ``at`` counts words from the first term."""
    placed = F.transform(tokens(text), lambda token, at: F.struct(at.alias("at"), english_term(token).alias("term")))
    kept = F.filter(placed, lambda x: ~is_stop_word(x["term"]))
    return F.transform(kept, lambda x: F.struct((x["at"] - F.get(kept["at"], F.lit(0))).alias("at"), x["term"].alias("term")))


def phrase_occurrences(texts: DataFrame, key: str, fields: list[str], phrases: DataFrame) -> DataFrame:
    """``(key, field, start, terms)``: every place in the ``fields`` of ``texts`` where a phrase stands.

    ``phrases`` has distinct ``terms`` (:func:`phrase_terms`); those without terms occur nowhere.  Each phrase is looked up
    by its rarest term, and the words around are then compared in place, so common words never meet all phrases that hold
    them.  ``key`` is unique in ``texts``.
    """
    analysed = reduce(DataFrame.unionByName, [
        texts.where(F.col(field).isNotNull()).select(key, F.lit(field).alias("field"), F.transform(tokens(field), english_term).alias("words"))
        for field in fields])
    words = analysed.select(key, "field", F.posexplode("words").alias("pos", "term"))
    frequency = words.groupBy("term").agg(F.count("*").alias("n"))
    each = phrases.select("terms", F.inline("terms")).join(frequency, "term", "left")
    rarest = each.groupBy("terms").agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "at", "term")).alias("rarest"))
    found = words.join(rarest.select("terms", "rarest.at", "rarest.term"), "term").select(
        key, "field", (F.col("pos") - F.col("at")).alias("start"), "terms").where("start >= 0")
    around = found.where(F.size("terms") > 1).join(analysed, [key, "field"])
    whole = F.forall("terms", lambda x: F.coalesce(F.get("words", F.col("start") + x["at"]) == x["term"], F.lit(False)))
    return found.where(F.size("terms") == 1).unionByName(around.where(whole).drop("words"))

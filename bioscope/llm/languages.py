"""Language identification with bit-sliced Bloom filters of character n-grams.

Every language has a Bloom filter of the n-grams that are frequent in it.  The filters are stored bit
sliced: one bitmask over all languages per filter position.  ANDing the masks at an n-gram's positions
returns all languages that contain it at once; the number of n-grams per language, corrected for the
filters' false positives, decides.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bioscope.llm.tables import per_text, table

#: Characters per n-gram; three 21-bit code points fit a long.
GRAM = 3
HASHES = 3
#: Labelled documents per language that the filters are fitted on, about.
SAMPLE_PER_LANGUAGE = 4_000
#: An n-gram enters a filter if it makes up this share of a language's n-grams, so a filter holds at
#: most ``1 / MIN_SHARE`` of them.
MIN_SHARE = 5e-5
POSITIONS = 1 << 18


def grams(text: str) -> np.ndarray:
    """Codes of the character n-grams of the lower-cased words, with a space at each word's ends.

    Only letters count; everything else separates words.
    """
    words = "".join(c if c.isalpha() else " " for c in text.lower()) if not text.isascii() else text.lower()
    points = np.frombuffer(f" {words} ".encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
    if text.isascii():
        points[(points < 97) | (points > 122)] = 32
    codes = (points[:-2] << 42) | (points[1:-1] << 21) | points[2:]
    return codes[points[1:-1] != 32]


def positions(codes: np.ndarray) -> np.ndarray:
    """Filter positions of each code: one row per hash function."""
    mixed = codes.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return np.stack([(mixed >> np.uint64(shift)) % np.uint64(POSITIONS) for shift in (0, 20, 40)][:HASHES]).astype(np.int64)


@dataclass
class LanguageFilters:
    """The fitted filters: ``masks[position]`` holds one bit per language."""

    languages: list[str]
    masks: np.ndarray
    false_positives: np.ndarray

    @classmethod
    def fit(cls, frequent: dict[str, list[int]]) -> LanguageFilters:
        languages = sorted(frequent)
        bits = np.zeros((POSITIONS, max(1, len(languages))), np.uint8)
        for k, name in enumerate(languages):
            bits[positions(np.array(frequent[name], np.int64)).ravel(), k] = 1
        return cls(languages, np.packbits(bits, axis=1), bits.mean(axis=0) ** HASHES)

    def predict(self, text: str) -> tuple[str, float]:
        """The language and the corrected share of the text's n-grams that it contains.

        ``('und', 0.0)`` for a text without letters, or if nothing was learned.
        """
        codes = grams(text)
        if not len(codes) or not self.languages:
            return "und", 0.0
        hits = np.zeros(len(self.languages), np.int64)
        for at in range(0, len(codes), 1 << 18):  # long texts in pieces
            found = np.bitwise_and.reduce(self.masks[positions(codes[at:at + (1 << 18)])], axis=0)
            hits += np.unpackbits(found, axis=1, count=len(self.languages)).sum(axis=0, dtype=np.int64)
        share = (hits / len(codes) - self.false_positives) / (1 - self.false_positives)
        best = int(np.argmax(share))
        return self.languages[best], float(min(1.0, max(0.0, share[best])))


def fit(labelled: DataFrame, sample: int = SAMPLE_PER_LANGUAGE) -> LanguageFilters:
    """Fit filters on ``text`` and ``lang`` of a bounded sample of labelled rows.

    About ``sample`` rows per language are drawn at random, with a fixed seed; rows without text or language
    are ignored.  N-grams are counted in Spark, and only frequent ones reach the driver.
    """
    rows = labelled.where("text is not null and lang is not null").select("text", "lang")
    sizes = {r.lang: r["count"] for r in rows.groupBy("lang").count().collect()}  # one row per language
    if not sizes:
        return LanguageFilters.fit({})
    share = F.create_map(*[F.lit(x) for lang, n in sorted(sizes.items()) for x in (lang, min(1.0, sample / n))])
    drawn = rows.where(F.rand(seed=1) < share[F.col("lang")])

    def compute(texts: list[str]) -> dict[str, list]:
        counted = [np.unique(grams(text), return_counts=True) for text in texts]
        return {"grams": [c.tolist() for c, _ in counted], "counts": [n.tolist() for _, n in counted]}

    per_row = per_text(drawn, ["lang"], compute, "grams array<long>, counts array<long>")
    counts = per_row.select("lang", F.inline(F.arrays_zip("grams", "counts"))).groupBy("lang", "grams").agg(F.sum("counts").alias("n"))
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    frequent = counts.join(totals, "lang").where(F.col("n") >= F.greatest(F.lit(1.0), F.col("total") * MIN_SHARE))
    found: dict[str, list[int]] = {}
    for row in frequent.select("lang", "grams").toLocalIterator():
        found.setdefault(row.lang, []).append(row.grams)
    return LanguageFilters.fit(found)


def identify(docs: DataFrame, filters: LanguageFilters, keep: list[str]) -> DataFrame:
    """The columns ``keep`` plus ``lang_pred`` and ``score`` (0 to 1), from the whole text alone.

    A NULL text, or one without letters, is ``und`` with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(filters)  # POSITIONS masks

    def compute(texts: list[str]) -> dict[str, list]:
        found = [shared.value.predict(text) for text in texts]
        return {"lang_pred": [f[0] for f in found], "score": [f[1] for f in found]}

    return per_text(docs, keep, compute, "lang_pred string, score double")


def held_out(key: str, parts: int, part: int) -> Column:
    """True for rows kept out of training: those whose CRC-32 of ``key`` leaves ``part``."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % parts == part, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang", held_out("doc_id", 3, 1).alias("held_out"))
    filters = fit(docs.where(~F.col("held_out")))
    return identify(docs, filters, ["doc_id", "held_out"])

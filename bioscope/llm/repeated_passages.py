"""Removing passages that repeat anywhere in a corpus.

A word goes if a window of ``WINDOW`` consecutive words around it occurs at least twice.  Counting every
window of every text would shuffle the whole corpus several times over, so the search narrows first:

1. Every text names a few of its phrases, chosen by content: the one with the smallest code in each
   window.  Two equal windows choose the same phrase, so a phrase that is named once belongs to no
   repeated passage.  The phrases that recur are confirmed by counting.
2. The recurring phrases go to the texts that named them.  Each run of texts compiles its own shard of
   the automaton (Aho-Corasick) and streams its texts past it to locate every occurrence.
3. Windows around the occurrences are compared exactly, by hash, over the whole corpus.

Texts and windows are told apart by 64-bit hashes.
"""

from __future__ import annotations

import ahocorasick
import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bioscope.llm.tables import per_text, stored, table

WINDOW = 35
#: Words per phrase; a phrase code has ``BITS`` bits of each word's hash.
PHRASE = 12
BITS = 5
#: Characters of text that share one shard of the automaton.
SHARD_CHARS = 2_000_000

_ODD = 0x9E3779B97F4A7C15
_INVERSE = pow(_ODD, -1, 1 << 64)


def word_hashes(text: str) -> np.ndarray:
    """A 64-bit hash of every word; words are runs without white space."""
    words = text.encode().split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def phrase_codes(hashes: np.ndarray) -> np.ndarray:
    """The code of the phrase that starts at each word."""
    symbols = hashes >> np.uint64(64 - BITS)
    codes = np.zeros(max(0, len(hashes) - PHRASE + 1), np.uint64)
    for j in range(PHRASE):
        codes = (codes << np.uint64(BITS)) | symbols[j:len(codes) + j]
    return codes


def named_phrases(text: str, window: int = WINDOW) -> tuple[list[int], list[bool]]:
    """The phrases that a text names, and whether each occurs in it more than once."""
    hashes = word_hashes(text)
    if len(hashes) < window:
        return [], []
    order = phrase_codes(hashes) * np.uint64(_ODD)  # spreads the choice over all phrases
    chosen = np.unique(np.lib.stride_tricks.sliding_window_view(order, window - PHRASE + 1).min(axis=1))
    order.sort()
    times = np.searchsorted(order, chosen, "right") - np.searchsorted(order, chosen, "left")
    return (chosen * np.uint64(_INVERSE)).astype(np.int64).tolist(), (times > 1).tolist()


def window_hashes(hashes: np.ndarray, starts: np.ndarray, window: int) -> np.ndarray:
    """A hash of the words of each window, from one running sum over the text."""
    powers, back = (np.full(len(hashes) + 1, base, np.uint64) for base in (_ODD, _INVERSE))
    powers[0] = back[0] = 1
    powers, back = np.multiply.accumulate(powers), np.multiply.accumulate(back)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * powers[:-1], dtype=np.uint64)])
    return ((sums[starts + window] - sums[starts]) * back[starts]).view(np.int64)


def automaton(phrases: set[int]) -> ahocorasick.Automaton:
    """One shard: every phrase as a string of one letter per word."""
    shard = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
    for code in phrases:
        shard.add_word("".join([chr(65 + (code >> BITS * j & (1 << BITS) - 1)) for j in range(PHRASE - 1, -1, -1)]))
    shard.make_automaton()
    return shard


def candidates(text: str, shard: ahocorasick.Automaton, window: int = WINDOW) -> tuple[list[int], list[int], list[bool], list[int]]:
    """The windows that hold a phrase of the shard.

    Hash and first word of each distinct window, and whether it occurs in the text again; then the first
    words of those further occurrences, which repeat for certain.
    """
    hashes = word_hashes(text)
    letters = ((hashes >> np.uint64(64 - BITS)).astype(np.uint8) + 65).tobytes().decode("latin-1")
    at = np.array([end for end, _ in shard.iter(letters)], np.int64) - PHRASE + 1
    change = np.zeros(len(hashes) + 2, np.int64)
    np.add.at(change, np.maximum(at + PHRASE - window, 0), 1)
    np.add.at(change, at + 1, -1)
    starts = np.flatnonzero(np.cumsum(change)[:max(0, len(hashes) - window + 1)])
    windows, first, times = np.unique(window_hashes(hashes, starts, window), return_index=True, return_counts=True)
    return windows.tolist(), starts[first].tolist(), (times > 1).tolist(), np.delete(starts, first).tolist()


def _located(texts: list[str], phrases: list[list[int]], window: int) -> dict[str, list]:
    out: dict[str, list] = {"windows": [], "starts": [], "again": [], "further": []}
    begin = size = 0
    for end, text in enumerate(texts, 1):
        size += len(text)
        if size >= SHARD_CHARS or end == len(texts):
            shard = automaton({p for own in phrases[begin:end] for p in own})
            for own in texts[begin:end]:
                for values, found in zip(out.values(), candidates(own, shard, window)):
                    values.append(found)
            begin, size = end, 0
    return out


def repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``key`` (a hash of the text), ``copied`` and ``starts`` of every text with repeated windows.

    ``starts`` holds the first words of the windows that also occur elsewhere.  Where the whole text
    occurs more than once, ``copied`` is true and all of its windows repeat.
    """
    keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("key")).where("text is not null")

    def name(texts: list[str]) -> dict[str, list]:
        found = [named_phrases(text, window) for text in texts]
        return {"phrases": [f[0] for f in found], "again": [f[1] for f in found]}

    named = stored(per_text(keyed, ["doc_id", "key"], name, "phrases array<long>, again array<boolean>"), "named-phrases")
    # Copies enter the search once.
    texts = named.where(F.size("phrases") > 0).groupBy("key").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("copies"), F.first("phrases").alias("phrases"), F.first("again").alias("again"))
    texts = stored(texts, "distinct-texts")
    rows = texts.select("key", F.inline(F.arrays_zip(F.col("phrases").alias("phrase"), F.col("again").alias("again"))))
    recurring = rows.groupBy("phrase").agg(F.min("key").alias("a"), F.max("key").alias("b"), F.max("again").alias("again")).where("a <> b or again")
    shared = rows.join(recurring.select("phrase"), "phrase", "left_semi").groupBy("key").agg(F.collect_list("phrase").alias("phrases"))
    dealt = shared.join(texts.select("key", "first_id"), "key").withColumnRenamed("key", "of")
    streamed = keyed.join(dealt, (F.col("key") == F.col("of")) & F.col("doc_id").eqNullSafe(F.col("first_id")))
    found = stored(per_text(streamed, ["key"], lambda texts, phrases: _located(texts, phrases, window),
                            "windows array<long>, starts array<int>, again array<boolean>, further array<int>",
                            using=("phrases",)), "located-phrases")
    places = found.select("key", F.inline(F.arrays_zip(
        F.col("windows").alias("window"), F.col("starts").alias("start"), F.col("again").alias("again"))))
    twice = places.groupBy("window").agg(F.min("key").alias("a"), F.max("key").alias("b"), F.max("again").alias("again")).where("a <> b or again")
    across = places.join(twice.select("window"), "window", "left_semi").select("key", "start")
    inner = across.unionByName(found.select("key", F.explode("further").alias("start"))).groupBy("key").agg(
        F.collect_set("start").alias("starts"))
    copied = texts.where("copies > 1").select("key", F.lit(True).alias("copied"))
    return stored(inner.join(copied, "key", "full").select("key", F.coalesce("copied", F.lit(False)).alias("copied"), "starts"), "repeated-windows")


def remove_words(text: str, starts: list[int] | None, copied: bool | None, window: int = WINDOW) -> tuple[int, int, str]:
    """Number of words, number of removed ones, and the rest joined by single spaces."""
    words = text.encode().split()
    if copied and len(words) >= window:
        return len(words), len(words), ""
    covered = np.zeros(len(words), bool)
    for start in starts or ():
        covered[start:start + window] = True
    gone = int(covered.sum())
    kept = words if not gone else [words[i] for i in np.flatnonzero(~covered).tolist()]
    return len(words), gone, b" ".join(kept).decode()


def without_repeats(docs: DataFrame, keep: list[str], window: int = WINDOW) -> DataFrame:
    """``keep`` plus ``n_words``, ``n_removed`` and ``kept_text`` of every document.

    Every occurrence of a repeated passage goes, the first included, also within one document.  Texts
    shorter than a window stay whole; a NULL text counts as empty; a repeated row is a copy.
    """
    found = repeats(docs, window)
    rows = docs.select(F.struct(*keep).alias("row"), "text", F.xxhash64("text").alias("of"))
    joined = rows.join(found, F.col("of") == F.col("key"), "left")

    def remove(texts: list[str], starts: list, copied: list) -> dict[str, list]:
        rest = [remove_words(*row, window) for row in zip(texts, starts, copied)]
        return {"n_words": [r[0] for r in rest], "n_removed": [r[1] for r in rest], "kept_text": [r[2] for r in rest]}

    rest = per_text(joined, ["row"], remove, "n_words long, n_removed long, kept_text string", using=("starts", "copied"))
    return rest.select("row.*", "n_words", "n_removed", "kept_text")


def drop_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents with repeated passages cut out of ``text``; ``n_chars`` follows where it exists."""
    whole = docs.select("doc_id", "text", F.struct("*").alias("whole"))
    rest = without_repeats(whole, ["whole", "text"], window)
    text = F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("text"))
    new = {"text": text, "n_chars": F.when(F.col("n_removed") > 0, F.char_length(text).cast("long")).otherwise(F.col("whole.n_chars"))
           } if "n_chars" in docs.columns else {"text": text}
    return rest.select(*[new.get(c, F.col("whole")[c]).alias(c) for c in docs.columns])


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages that repeat in the corpus."""
    return without_repeats(table(spark, folder, "documents"), ["doc_id"]).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))

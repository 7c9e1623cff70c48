"""Near-duplicate documents by 64-bit SimHash fingerprints.

Two texts are linked if their fingerprints differ by at most ``bits`` bits.  Cut into ``bits // 2 + 1``
segments, two linked fingerprints must have a segment that differs by one bit at most.  So each
distinct fingerprint is indexed under every one-wildcard variant of every segment, equal variants
are joined, and the join keeps only pairs whose full distance holds.  That is about 64 index rows
per distinct fingerprint, however many segments there are.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bioscope.llm.tables import numbered, per_text, stored, table
from bioscope.operators.graph import component_labels

SHINGLE_WORDS = 4
MAX_BITS = 4
#: Shingles of a long text that are counted at a time.
_BLOCK = 1 << 16


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Majority vote, bit by bit, of the shingles' XXH64 (seed 42); 0 for a text without words.

    A-Z are lower-cased; words are runs without white space.  A text shorter than a shingle is one
    shingle as a whole.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = ends[min(shingle_words, len(words)) - 1:].tolist()
    votes = np.zeros(64, np.int64)
    for at in range(0, len(last), _BLOCK):
        spans = zip(starts[at:at + _BLOCK].tolist(), last[at:at + _BLOCK])
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in spans], dtype="<u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(last), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and signed 64-bit ``fingerprint`` of every document; a NULL text counts as empty."""

    return per_text(docs, ["doc_id"], lambda texts: {"fingerprint": [fingerprint(t, shingle_words) for t in texts]}, "fingerprint long")


def _segments(bits: int) -> list[tuple[int, int]]:
    """(first bit, length) of the segments; one of them differs by one bit at most."""
    cuts = [round(64 * i / (bits // 2 + 1)) for i in range(bits // 2 + 2)]
    return [(a, b - a) for a, b in zip(cuts, cuts[1:])]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _first_shared(difference: Column, bits: int) -> Column:
    """The wildcard bit of the first index entry that two fingerprints share, given their XOR."""
    out = F.lit(None).cast("int")
    for first, length in reversed(_segments(bits)):
        part = difference.bitwiseAND(F.lit(_signed(((1 << length) - 1) << first)))
        # One differing bit is the wildcard itself; equal segments meet at their first bit.
        below = F.bit_count(F.shiftrightunsigned(part, 1) - 1) + 1
        at = F.when(part == 0, F.lit(first)).when(part == 1, F.lit(0)).otherwise(below)
        out = F.when(F.bit_count(part) <= 1, at).otherwise(out)
    return out


def links(prints: DataFrame, bits: int = MAX_BITS) -> DataFrame:
    """Pairs ``a < b`` of distinct fingerprints that differ by at most ``bits`` bits, each once.

    ``prints`` has one row per distinct ``fingerprint``.
    """
    variants = [
        F.struct(F.lit(bit).alias("wildcard"), F.col("fingerprint").bitwiseAND(
            F.lit(_signed((((1 << length) - 1) << first) & ~(1 << bit)))).alias("rest"))
        for first, length in _segments(bits) for bit in range(first, first + length)
    ]
    index = prints.select("fingerprint", F.inline(F.array(*variants)))
    a, b = index.withColumnRenamed("fingerprint", "a"), index.withColumnRenamed("fingerprint", "b")
    difference = F.col("a").bitwiseXOR(F.col("b"))
    near = (F.col("a") < F.col("b")) & (F.bit_count(difference) <= bits)
    # Spark takes the index for as small as the fingerprints it is made from, and would send it whole to every machine.
    pairs = a.alias("l").join(b.alias("r").hint("merge"), (F.col("l.wildcard") == F.col("r.wildcard")) & (F.col("l.rest") == F.col("r.rest"))
                              & near & (F.col("l.wildcard") == _first_shared(difference, bits)))
    return pairs.select("a", "b")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, bits: int = MAX_BITS) -> DataFrame:
    """``doc_id, fingerprint, component_id`` of every document.

    ``component_id`` is the smallest ``doc_id`` that can be reached over links, the document's own
    included.  Copies share a fingerprint and enter the search once, so a group of copies never
    becomes pairs.  Texts without words all have fingerprint 0 and are linked with each other.
    Repeated rows stay repeated; an empty input gives an empty result.
    """
    return grouped(stored(fingerprints(docs, shingle_words), "fingerprints"), bits)


def grouped(prints: DataFrame, bits: int = MAX_BITS) -> DataFrame:
    """``doc_id`` and ``fingerprint`` of ``prints`` with the smallest id that can be reached over links."""
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    # Nodes sort by id, so the smallest node of a component carries the answer.
    nodes = distinct.select("fingerprint", F.struct(F.col("first_id").isNull().alias("unknown"), "first_id", "fingerprint").alias("node"))
    pairs = links(distinct.select("fingerprint"), bits)
    for end in ("a", "b"):
        pairs = pairs.join(nodes.withColumnRenamed("fingerprint", end).hint("merge"), end).drop(end).withColumnRenamed("node", f"node_{end}")
    pairs = stored(pairs.select(F.col("node_a").alias("a"), F.col("node_b").alias("b")), "fingerprint-links")
    linked = component_labels(pairs).select(F.col("node.fingerprint").alias("fingerprint"), F.struct("label.first_id").alias("reached"))
    known = distinct.join(linked.hint("merge"), "fingerprint", "left").select(
        "fingerprint", F.when(F.col("reached").isNull(), F.col("first_id")).otherwise(F.col("reached.first_id")).alias("component_id"))
    return prints.join(known.hint("merge"), "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_first(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, bits: int = MAX_BITS) -> DataFrame:
    """The documents without near duplicates: of each group one row stays, that with the smallest ``doc_id``.

    A row without an id stays only if its whole group has none.
    """
    rows = numbered(docs, "numbered-documents")
    # In order of ids, and unique where ids are NULL or repeat.
    key = F.struct(F.col("row.doc_id").isNull().alias("unknown"), F.col("row.doc_id").alias("id"), "number")
    groups = near_duplicates(rows.select(key.alias("doc_id"), "row.text"), shingle_words, bits)
    first = groups.where("doc_id.number = component_id.number").select("doc_id.number")
    # Packed for a shuffle, the numbers look small enough to pass through the driver to every machine.
    return rows.join(first.hint("merge"), "number", "left_semi").select("row.*")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document, to keep one text of each group."""
    groups = near_duplicates(table(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")

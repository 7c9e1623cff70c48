"""Benchmark passages in documents, by the q-gram lemma and banded alignment.

A passage of ``m`` characters that occurs with at most ``k`` edits shares at least ``m - q + 1 - k * q``
character q-grams with the text, and all of them lie within ``k`` diagonals (text position minus passage
position).  So shared q-grams are counted in overlapping diagonal bands, bands that reach the bound are
kept, and an alignment within the band verifies the edits.

The shorter a passage, the shorter its q-grams must be to leave room for edits.  Passages of a few characters allow no
edits; they count where they stand as whole words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bioscope.llm.tables import numbered, per_text, stored, table

#: Characters per q-gram, and for passages below ``SHORT`` characters.
Q = 8
SHORT_Q = 4
SHORT = 32
#: Shorter passages must stand as they are, as whole words.
TINY = 8
#: Edits allowed per character of a passage.
EDIT_SHARE = 0.1
#: Characters of passages that are searched for in one scan of the documents.
BLOCK_CHARS = 4_000_000
#: Characters whose q-grams are looked up at a time.
_PIECE = 1 << 20
_SEEN_BITS = 22
#: A code point that no text has.
NOTHING = 0xFFFFFFFF

#: Lower-case letters and plain spaces for the first code points; lengths never change.
_FOLD = np.array([32 if chr(i).isspace() else ord(low) if len(low := chr(i).lower()) == 1 else i for i in range(0x250)], np.uint32)


def folded(text: str) -> np.ndarray:
    """Code points, with case and kind of white space ignored."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    return np.where(points < len(_FOLD), _FOLD[np.minimum(points, len(_FOLD) - 1)], points)


def qgrams(points: np.ndarray, q: int = Q) -> np.ndarray:
    """Each q-gram as a number made of one byte per character; equal q-grams have equal numbers."""
    grams = (points ^ (points >> 8)).astype(np.uint8).astype(np.uint64)
    for width in [w for w in (1, 2, 4) if w < q]:  # 4 or 8 characters
        grams = grams[:-width] | (grams[width:] << np.uint64(8 * width))
    return grams


def _slot(grams: np.ndarray) -> np.ndarray:
    return (grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _SEEN_BITS)


def edits_in_bands(passages: list[np.ndarray], text: np.ndarray, lows: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Fewest edits that turn each passage into a part of ``text`` within its band of diagonals.

    Band ``i`` covers the diagonals ``lows[i]`` to ``lows[i] + width - 1``.  Also returns the diagonal on
    which each best alignment ends.  All alignments advance together, one passage character at a time.
    """
    sizes = np.array([len(p) for p in passages])
    reach = np.arange(sizes.max() + width)
    place = lows[:, None] + reach
    part = np.where((place >= 0) & (place < len(text)), text[np.clip(place, 0, len(text) - 1)], NOTHING)
    wanted = np.full((len(passages), sizes.max()), NOTHING - 1, np.uint32)
    for row, passage in zip(wanted, passages):
        row[:len(passage)] = passage
    at = np.arange(width, dtype=np.int32)
    cost = np.zeros((len(passages), width), np.int32)
    for i in range(sizes.max()):
        step = cost + (part[:, i:i + width] != wanted[:, i:i + 1])
        np.minimum(step[:, :-1], cost[:, 1:] + 1, out=step[:, :-1])
        step = np.minimum.accumulate(step - at, axis=1) + at
        cost = np.where((i < sizes)[:, None], step, cost)
    best = cost.argmin(axis=1)
    return cost.min(axis=1), lows + best


@dataclass
class PassageIndex:
    """The q-grams of a block of passages, sorted, with the passage and position of each."""

    ids: list[int]
    passages: list[np.ndarray]
    q: int = Q

    def __post_init__(self) -> None:
        grams = [qgrams(p, self.q) for p in self.passages]
        self.sizes = sizes = np.array([len(p) for p in self.passages])
        self.budget = (sizes * EDIT_SHARE).astype(np.int64)
        self.needed = sizes - self.q + 1 - self.budget * self.q  # at least 1, as q-grams are short enough
        every = np.concatenate(grams)
        order = np.argsort(every, kind="stable")
        self.grams, self.first, self.copies = np.unique(every[order], return_index=True, return_counts=True)
        self.passage = np.repeat(np.arange(len(grams)), [len(g) for g in grams])[order]
        self.offset = np.concatenate([np.arange(len(g)) for g in grams])[order]
        self.seen = np.zeros(1 << _SEEN_BITS, bool)
        self.seen[_slot(self.grams)] = True

    def shared(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Passage and diagonal of every q-gram that the text shares with a passage."""
        passages, diagonals = [], []
        for start in range(0, len(text) - self.q + 1, _PIECE):
            grams = qgrams(text[start:start + _PIECE + self.q - 1], self.q)
            at = np.flatnonzero(self.seen[_slot(grams)])
            place = np.minimum(np.searchsorted(self.grams, grams[at]), len(self.grams) - 1)
            real = self.grams[place] == grams[at]
            at, place = at[real] + start, place[real]
            n = self.copies[place]
            entry = np.repeat(self.first[place] - np.concatenate([[0], np.cumsum(n)[:-1]]), n) + np.arange(n.sum())
            passages.append(self.passage[entry])
            diagonals.append(np.repeat(at, n) - self.offset[entry])
        return np.concatenate(passages), np.concatenate(diagonals)

    def find(self, texts: list[str]) -> list[list[tuple[int, int, int]]]:
        """(passage id, edits, position) of every passage in each text; the best place of each."""
        found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
        # Texts are searched as one, with gaps between them that no budget can bridge.
        gap = np.full(int(self.budget.max()) + self.q + 1, NOTHING, np.uint32)
        points = np.concatenate([x for text in texts for x in (folded(text), gap)])
        starts = np.cumsum([0] + [len(text) + len(gap) for text in texts])
        passage, diagonal = self.shared(points)
        # Bands are two strides wide and start one stride apart, so each q-gram counts in two.
        band = diagonal // (self.budget[passage] + 1)
        shift = len(points) + int(self.sizes.max()) + 2
        keys = passage * (2 * shift) + band + shift
        keys, counts = np.unique(np.concatenate([keys, keys - 1]), return_counts=True)
        keys = keys[counts >= self.needed[keys // (2 * shift)]]
        for few in np.array_split(keys, len(keys) // 256 + 1) if len(keys) else []:
            which = few // (2 * shift)
            lows = (few % (2 * shift) - shift) * (self.budget[which] + 1)
            edits, at = edits_in_bands([self.passages[p] for p in which], points, lows, 2 * (int(self.budget[which].max()) + 1))
            real = edits <= self.budget[which]
            owner = np.searchsorted(starts, at[real] + self.sizes[which[real]] // 2, side="right") - 1
            for doc, p, n, place in zip(owner.tolist(), which[real].tolist(), edits[real].tolist(), at[real].tolist()):
                found[doc].append((self.ids[p], n, max(0, place - int(starts[doc]))))
        return [_best(places) for places in found]


class TinyPassages:
    """Passages of a few characters, found as whole words."""

    def __init__(self, ids: list[int], passages: list[np.ndarray]):
        self.automaton = ahocorasick.Automaton()
        for item, passage in zip(ids, passages):
            text = _as_text(passage)
            self.automaton.add_word(text, [*self.automaton.get(text, []), (item, len(text))])
        self.automaton.make_automaton()

    def find(self, texts: list[str]) -> list[list[tuple[int, int, int]]]:
        """As :meth:`PassageIndex.find`."""
        found = []
        for text in map(_as_text, map(folded, texts)):
            inside = lambda at: 0 <= at < len(text) and text[at].isalnum()
            places = [(item, 0, end - size + 1) for end, items in self.automaton.iter(text) for item, size in items
                      if not (inside(end + 1) and inside(end)) and not (inside(end - size) and inside(end - size + 1))]
            found.append(_best(places))
        return found


def _as_text(points: np.ndarray) -> str:
    return points.astype("<u4").tobytes().decode("utf-32-le", "surrogatepass")


def _best(places: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """The place with the fewest edits for each passage; the first of several."""
    best: dict[int, tuple[int, int, int]] = {}
    for place in sorted(places, key=lambda p: p[1:]):
        best.setdefault(place[0], place)
    return list(best.values())


def pieces(texts: list[str]) -> Iterator[list[str]]:
    """``texts`` in order, in runs of about ``_PIECE`` characters."""
    run, size = [], 0
    for text in texts:
        run.append(text)
        size += len(text)
        if size >= _PIECE:
            yield run
            run, size = [], 0
    if run:
        yield run


def passage_blocks(benchmark: DataFrame, chars: int = BLOCK_CHARS) -> Iterator[PassageIndex | TinyPassages]:
    """Indexes over ``item_id`` and ``text`` of a benchmark, in blocks of bounded size.

    Equal texts are searched for once, under their smallest id; empty ones nowhere.
    """
    texts = benchmark.where("text <> ''").groupBy("text").agg(F.min("item_id").alias("item_id"))
    size = F.char_length("text")
    for some, index in ((size < TINY, TinyPassages), ((size >= TINY) & (size < SHORT), partial(PassageIndex, q=SHORT_Q)), (size >= SHORT, PassageIndex)):
        ids, passages, held = [], [], 0
        for row in texts.where(some).orderBy("item_id", "text").toLocalIterator():
            ids.append(row.item_id)
            passages.append(folded(row.text))
            held += len(row.text)
            if held >= chars:
                yield index(ids, passages)
                ids, passages, held = [], [], 0
        if ids:
            yield index(ids, passages)


def leaks(docs: DataFrame, benchmark: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` of every document that holds a benchmark passage, with ``item_id``, ``edits`` and ``at``.

    One row per document and item, also for items of equal text; ``at`` is the passage's place in the text, give or take the
    edits.  Documents without text hold none; an empty benchmark gives no rows.
    """
    found = []
    for index in passage_blocks(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(index)  # BLOCK_CHARS of passages

        def compute(texts: list[str], shared=shared) -> dict[str, list]:
            found = [places for run in pieces(texts) for places in shared.value.find(run)]
            return {"found": [[dict(zip(("first_id", "edits", "at"), f)) for f in places] for places in found]}

        rows = per_text(docs.select(F.struct(*keep).alias("row"), "text"), ["row"], compute, "found array<struct<first_id:long,edits:int,at:int>>")
        found.append(rows.select("row", F.inline("found")))
    if not found:
        return docs.select(*keep, F.lit(0).cast("long").alias("item_id"), F.lit(0).alias("edits"), F.lit(0).alias("at")).limit(0)
    first = benchmark.groupBy("text").agg(F.min("item_id").alias("same"))
    items = benchmark.join(first, "text").select(F.col("item_id").cast("long").alias("item_id"), "same")
    every = reduce(DataFrame.unionByName, found).join(items.distinct(), F.col("first_id").eqNullSafe(F.col("same")))
    return every.select("row.*", "item_id", "edits", "at")


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark passage, with all their columns; each row is judged alone."""
    rows = numbered(docs, "numbered-documents")
    found = leaks(rows.select("number", "row.text"), benchmark, ["number"])
    dirty = stored(found.select("number").distinct(), "leaking-documents")
    return rows.join(dirty, "number", "left_anti").select("row.*")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark passage, to keep test questions out of training."""
    return leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"), ["doc_id"])

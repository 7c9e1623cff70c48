"""Runs of words that repeat with a fixed period, such as stuck generators and pasted lists.

A run is a stretch of words with smallest period ``q`` that no neighbouring word extends.  If it is long enough
for its period, its first word and the word ``q`` later begin a maximal pair: the same words follow both, and
neither the words before them nor those after the match are equal.  So runs are found as maximal pairs:

1. Only words that begin a phrase which occurs in the text again can belong to such a pair; all others drop out.
2. The rest is sorted by the words that follow, with the length of the match between neighbours.  Walking
   that order builds the tree of LCP intervals bottom-up; each interval keeps the places of its words in order.
3. Where intervals merge, a place meets the nearest places before and after it in the other one.  If their left
   words are of different classes and the match is long enough for the distance, the pair is a run as it stands.

Places that repeat a match within a third of its length lie one period apart, so nearest places suffice.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bioscope.llm.tables import per_text

MIN_WORDS = 6
MIN_PERIODS = 4
#: Places of an interval that share a block; an insertion moves no more than these.
_BLOCK = 1024


class Places:
    """Sorted word numbers in blocks, so that merging stays cheap in very long texts."""

    def __init__(self, first: int):
        self.size, self.lows, self.blocks = 1, [first], [[first]]

    def __iter__(self):
        return (place for block in self.blocks for place in block)

    def around(self, place: int) -> tuple[int | None, int | None]:
        """The nearest places before and after ``place``, which isn't held itself."""
        at = max(0, bisect_left(self.lows, place) - 1)
        block = self.blocks[at]
        i = bisect_left(block, place)
        before = block[i - 1] if i else None
        after = block[i] if i < len(block) else self.lows[at + 1] if at + 1 < len(self.lows) else None
        return before, after

    def add(self, place: int) -> None:
        at = max(0, bisect_left(self.lows, place) - 1)
        block = self.blocks[at]
        insort(block, place)
        self.lows[at] = block[0]
        self.size += 1
        if len(block) > _BLOCK:
            half = len(block) // 2
            self.blocks[at:at + 1] = [block[:half], block[half:]]
            self.lows[at:at + 1] = [block[0], block[half]]


def _phrase_ranks(words: np.ndarray, places: np.ndarray, phrase: int, recurring: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """``places`` and the rank of the phrase at each, in order of its words; only those that recur, if asked."""
    last = len(words) - 1
    ranks = words[places]
    for j in range(1, phrase):
        ranks = np.unique(ranks * (last + 1) + words[np.minimum(places + j, last)], return_inverse=True)[1]
        if recurring:
            often = np.bincount(ranks)[ranks] > 1
            places, ranks = places[often], ranks[often]
    return places, ranks


def sorted_places(words: np.ndarray, phrase: int) -> tuple[np.ndarray, np.ndarray]:
    """Places in the order of the words that follow, and how many words each has in common with the one before it.

    Holds every place whose next ``phrase`` words occur again; matches shorter than that count as 0.  ``words`` has
    a code below its length per word; texts end in codes that occur nowhere else.
    """
    again = _phrase_ranks(words, np.arange(len(words)), phrase, recurring=True)[0]
    if not len(again):
        return again, again
    near = np.zeros(len(words) + phrase + 1, bool)
    for j in range(phrase + 1):  # a match may end where nothing recurs, so the places behind it are ranked too
        near[again + j] = True
    places, codes = _phrase_ranks(words, np.flatnonzero(near[:len(words)]), phrase)
    n = len(places)
    number = np.zeros(len(words), np.int64)  # of each place among these
    number[places] = np.arange(n)
    order = np.argsort(codes, kind="stable")
    change = np.flatnonzero(np.diff(codes[order], prepend=-1))
    rank = np.empty(n, np.int64)
    rank[order] = np.repeat(change, np.diff(change, append=n))
    levels, length = [rank.copy()], phrase
    while True:  # each round doubles the number of words that ranks tell apart
        open_ = np.flatnonzero(np.bincount(rank, minlength=n)[rank[order]] > 1)
        if not len(open_):
            break
        own = order[open_]
        follow = rank[number[places[own] + length]]
        by = np.lexsort((follow, rank[own]))
        own, follow = own[by], follow[by]
        new = np.flatnonzero((np.diff(rank[own], prepend=-1) != 0) | (np.diff(follow, prepend=-1) != 0))
        order[open_] = own
        rank[own] = np.repeat(open_[new], np.diff(new, append=len(own)))
        levels.append(rank.copy())
        length *= 2
    match = np.zeros(n, np.int64)
    a, b = places[order[:-1]], places[order[1:]]
    while levels:
        level = levels.pop()
        same = level[number[a + match[1:]]] == level[number[b + match[1:]]]
        match[1:] += np.where(same, phrase << len(levels), 0)
    match[match < phrase] = 0
    longer = np.flatnonzero(match[1:])
    for _ in range(phrase - 1):
        match[1 + longer] += words[a[longer] + match[1 + longer]] == words[b[longer] + match[1 + longer]]
    return places[order], match


def maximal_pairs(words: np.ndarray, min_words: int = MIN_WORDS, min_periods: int = MIN_PERIODS) -> dict[tuple[int, int], int]:
    """The runs of coded texts: (start, length) and smallest period.

    ``words`` is as for :func:`sorted_places`, with such a code before the first text too.
    """
    shortest = min(max(min_words, min_periods * q) - q for q in range(1, min_words + 1))
    order, match = sorted_places(words, shortest)
    left = words.tolist()
    runs: dict[tuple[int, int], int] = {}

    def meet(a: int, b: int, length: int) -> None:
        period = b - a
        whole = length + period
        if whole >= min_words and whole >= min_periods * period and left[a - 1] != left[b - 1]:
            # A multiple of the period gives the same stretch.
            runs[a, whole] = min(period, runs.get((a, whole), period))

    def merge(one: Places, other: Places, length: int) -> Places:
        if one.size < other.size:
            one, other = other, one
        for place in other:
            before, after = one.around(place)
            if before is not None:
                meet(before, place, length)
            if after is not None:
                meet(place, after, length)
        for place in other:
            one.add(place)
        return one

    open_: list[tuple[int, Places]] = []  # intervals that still grow: match with what comes before, places
    for place, length in zip(order.tolist(), match.tolist()):
        while open_ and open_[-1][0] > length:
            inner, held = open_.pop()
            outer, before = open_.pop()
            open_.append((outer, merge(before, held, inner)))
        if length:
            open_.append((length, Places(place)))
        else:
            open_ = [(0, Places(place))]
    while len(open_) > 1:
        inner, held = open_.pop()
        outer, before = open_.pop()
        open_.append((outer, merge(before, held, inner)))
    return runs


def text_runs(texts: list[list[bytes]], min_words: int = MIN_WORDS, min_periods: int = MIN_PERIODS) -> list[list[tuple[int, int, int]]]:
    """(start, length, period) of all runs of each text, given as words, by start and period."""
    codes: dict[bytes, int] = {}
    parts, begins, at = [], [], 1
    for words in texts:
        codes.clear()
        begins.append(at)
        parts.append([codes.setdefault(w, len(codes)) for w in words])
        at += len(words) + 1
    if at == 1 + len(texts):
        return [[] for _ in texts]
    # Words of different texts get different codes, and every text ends in a code of its own.
    joined = np.empty(at, np.int64)
    joined[0] = 0
    used = 1
    for begin, part in zip(begins, parts):
        end = begin + len(part)
        joined[begin:end] = part
        joined[begin:end] += used
        used += max(part, default=-1) + 1
        joined[end] = used
        used += 1
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    runs = sorted((start, period, length) for (start, length), period in maximal_pairs(joined, min_words, min_periods).items())
    owner = np.searchsorted(begins, [start for start, _, _ in runs], "right") - 1
    for (start, period, length), text in zip(runs, owner.tolist()):
        found[text].append((start - begins[text], length, period))
    return found


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words with only the first period of every run, joined by single spaces."""
    if not runs:
        return b" ".join(words)
    keep = np.ones(len(words), bool)
    for start, length, period in runs:
        keep[start + period:start + length] = False
    return b" ".join([words[i] for i in np.flatnonzero(keep).tolist()])


def strongest(runs: list[tuple[int, int, int]]) -> tuple[int, int, int] | None:
    """The run with most periods; of equals the first, then that with the smallest period."""
    best = None
    for run in runs:
        if best is None or run[1] * best[2] > best[1] * run[2]:
            best = run
    return best


def collapsed(docs: DataFrame, keep: list[str], min_words: int = MIN_WORDS, min_periods: int = MIN_PERIODS) -> DataFrame:
    """``keep`` plus ``runs`` (start, length, period), ``strongest`` and ``collapsed_text`` of every text.

    Words are numbered from 0.  ``runs`` holds every stretch of at least ``min_words`` words and ``min_periods``
    periods.  Texts are judged alone, so repeated rows give repeated results; a NULL or blank text has no runs and
    an empty ``collapsed_text``.
    """

    def compute(texts: list[str]) -> dict[str, list]:
        words = [text.encode().split() for text in texts]
        runs = text_runs(words, min_words, min_periods)
        return {"runs": [[dict(zip(("start", "length", "period"), r)) for r in own] for own in runs],
                "strongest": [best and dict(zip(("start", "length", "period"), best)) for best in map(strongest, runs)],
                "collapsed_text": [collapse(w, r).decode() for w, r in zip(words, runs)]}

    run = "struct<start:long,length:long,period:long>"
    return per_text(docs, keep, compute, f"runs array<{run}>, strongest {run}, collapsed_text string")


def run_report(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, the strongest one, and digests of all runs and of the collapsed text."""
    listed = F.array_join(F.transform("runs", lambda r: F.concat(
        F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    return collapsed(docs, ["doc_id"]).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "strongest.*",
        F.expr("1000 * strongest.length div strongest.period").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed_text", 256).alias("collapsed_sha256"))

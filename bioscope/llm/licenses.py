"""License notices by phrases and by an exact set-similarity join with notice templates.

A block of a text is as many consecutive words as a template has, wherever lines end.  It carries the notice if it
contains at least ``CONTAINMENT`` of the template's distinct words.  Some notices differ in one word that changes what is
allowed; a block must hold the same ``DECIDING`` words as the template.

The join finds every such block without comparing all pairs.  Template words are put in a global
order, rarest in the corpus first.  A block and a template that agree enough must share a word early in
that order (prefix filter), have enough words (length filter) and have enough words left behind the
shared one (positional filter).  Pairs that pass are verified by their full overlap.
"""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bioscope.llm.tables import per_text, stored, table

CONTAINMENT = 0.8

#: Phrases that name a license wherever their words stand in a row, and the label they give.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Words that tell licenses of one family apart.
DECIDING = frozenset("alike commercial derivatives derivs noncommercial noderivatives noderivs share sharealike".split())

#: Terms of Creative Commons licenses in their spellings, and the end of the label they give.
_TERMS = (
    ("", ""), ("-sa", "-ShareAlike"), ("-sa", "-Share Alike"), ("-nc", "-NonCommercial"), ("-nc", "-Non-Commercial"),
    ("-nd", "-NoDerivatives"), ("-nd", "-No Derivatives"), ("-nd", "-NoDerivs"), ("-nd", "-No Derivs"),
    ("-nc-sa", "-NonCommercial-ShareAlike"), ("-nc-sa", "-Non-Commercial-Share Alike"),
    ("-nc-nd", "-NonCommercial-NoDerivatives"), ("-nc-nd", "-NonCommercial-NoDerivs"), ("-nc-nd", "-Non-Commercial-No Derivatives"),
)

#: Opening sentences of common license notices, and the label they give.
TEMPLATES = (
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
            "Public License as published by the Free Software Foundation"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("proprietary", "Copyright. All rights reserved"),
    *((f"cc-by{end}", f"This work is licensed under a Creative Commons Attribution{terms} 4.0 International License") for end, terms in _TERMS),
)

#: Words are runs of digits, letters and characters beyond ASCII, in lower-cased UTF-8.
_CHARS = rb"0-9a-z\x80-\xff"
_WORD = re.compile(rb"[" + _CHARS + rb"]+")
_IN_WORD = np.array([_WORD.match(bytes([b])) is not None for b in range(256)])


def _phrase(words: bytes) -> re.Pattern[bytes]:
    first, *rest = words.split()
    gap = rb"[^" + _CHARS + rb"]+"
    # The look-behind follows the first word, so the search can skip to that word.
    return re.compile(first + rb"(?<![" + _CHARS + rb"]" + first + rb")" + b"".join(gap + w for w in rest) + rb"(?![" + _CHARS + rb"])")


_PHRASES = {label: _phrase(words.encode()) for words, label in PHRASES.items()}


def phrases(text: bytes) -> tuple[int, list[int], list[str]]:
    """Words of a lower-cased text, the word numbers at which phrases start, and their labels."""
    inside = _IN_WORD[np.frombuffer(text, np.uint8)]
    starts = np.flatnonzero(inside & ~np.concatenate([[False], inside[:-1]]))
    found = [(m.start(), label) for label, pattern in _PHRASES.items() for m in pattern.finditer(text)]
    places = np.searchsorted(starts, [at for at, _ in found]).tolist()
    return len(starts), places, sorted({label for _, label in found})


def template_words(templates=TEMPLATES) -> list[tuple[str, int, frozenset[str]]]:
    """Label, number of words and distinct words of every template."""
    split = [(label, [w.decode() for w in _WORD.findall(text.lower().encode())]) for label, text in templates]
    return [(label, len(words), frozenset(words)) for label, words in split]


def blocks(places: list[int], ranks: list[int], n: int, span: int, early: frozenset[int], fewest: int) -> set[tuple[int, ...]]:
    """The template words of all blocks of ``span`` words that hold an early word and at least ``fewest`` distinct ones.

    ``places`` and ``ranks`` give the template words of a text of ``n`` words; only where one enters or leaves does a
    block differ from the one before it.
    """
    found, held = set(), Counter()
    first = begin = end = 0  # early words that are held; template words before the block and before its end
    last = max(0, n - span)
    for start in sorted({0, *[p + 1 for p in places if p < last], *[p - span + 1 for p in places if p >= span]}):
        while end < len(places) and places[end] < start + span:
            held[ranks[end]] += 1
            first += ranks[end] in early
            end += 1
        while begin < end and places[begin] < start:
            gone = ranks[begin]
            first -= gone in early
            held[gone] -= 1
            if not held[gone]:
                del held[gone]
            begin += 1
        if first and len(held) >= fewest:
            found.add(tuple(sorted(held)))
    return found


def global_order(docs: DataFrame, words: frozenset[str]) -> list[str]:
    """``words`` from the rarest to the most frequent in all texts; equal counts in word order."""
    coded = frozenset(w.encode() for w in words)

    def compute(texts: list[str]) -> dict[str, list]:
        counts: Counter[bytes] = Counter()
        for text in texts:
            counts.update(w for w in _WORD.findall(text.encode().lower()) if w in coded)
        # One row of the batch carries its counts.
        own = [{w.decode(): n for w, n in counts.items()}] + [None] * (len(texts) - 1)
        return {"counts": own[:len(texts)]}

    counted = per_text(docs, [], compute, "counts map<string,long>").select(F.explode("counts").alias("word", "n"))
    found = {r.word: r.n for r in counted.groupBy("word").agg(F.sum("n").alias("n")).collect()}  # template words only
    return sorted(words, key=lambda w: (found.get(w, 0), w))


def scanned(docs: DataFrame, keep: list[str], templates=TEMPLATES) -> DataFrame:
    """``keep`` plus the phrases of every text and its blocks that pass the prefix filter.

    ``blocks`` holds the template words of each such block as numbers in the global order.
    """
    order = global_order(docs, frozenset().union(*[words for _, _, words in template_words(templates)]))
    rank = {w.encode(): i for i, w in enumerate(order)}
    index = _index(templates, order)
    spans = {span: (frozenset(r["word"] for r in index if r["span"] == span), min(r["needed"] for r in index if r["span"] == span))
             for span in {r["span"] for r in index}}
    prefixes = [order[i].encode() for i in sorted({r["word"] for r in index})]

    def passing(text: bytes) -> list[dict]:
        if not any(word in text for word in prefixes):
            return []
        words = _WORD.findall(text)
        places = [i for i, w in enumerate(words) if w in rank]
        ranks = [rank[words[i]] for i in places]
        present = set(ranks)
        return [{"span": span, "words": list(block)} for span, (early, fewest) in spans.items()
                if not early.isdisjoint(present) for block in blocks(places, ranks, len(words), span, early, fewest)]

    def compute(texts: list[str]) -> dict[str, list]:
        low = [text.encode().lower() for text in texts]
        found = [phrases(text) for text in low]
        return {"n_words": [f[0] for f in found], "places": [f[1] for f in found], "phrase_labels": [f[2] for f in found],
                "blocks": [passing(text) for text in low]}

    rows = per_text(docs, keep, compute, "n_words long, places array<long>, phrase_labels array<string>, blocks array<struct<span:int,words:array<int>>>")
    return rows.withColumn("order", F.array(*map(F.lit, order)))


def _index(templates, order: list[str]) -> list[dict]:
    """The prefix words of every template with what the filters need."""
    rank = {w: i for i, w in enumerate(order)}
    rows = []
    for label, span, words in template_words(templates):
        ranks = sorted(rank[w] for w in words)
        deciding = sorted(rank[w] for w in words & DECIDING)
        needed = math.ceil(CONTAINMENT * len(ranks) - 1e-9)
        rows += [{"label": label, "span": span, "template": ranks, "deciding": deciding, "needed": needed, "behind": len(ranks) - i, "word": ranks[i]}
                 for i in range(len(ranks) - needed + 1)]
    return rows


def noticed(docs: DataFrame, keep: list[str], templates=TEMPLATES) -> DataFrame:
    """``keep`` plus ``n_words``, ``places``, ``phrase_labels``, ``labels`` and ``score`` of every text.

    ``labels`` joins those of phrases and of templates; ``score`` is 1 with a phrase, else the highest
    containment of a matching template, else 0.  A NULL text counts as empty.
    """
    rows = stored(scanned(docs, keep, templates).withColumn("text_no", F.monotonically_increasing_id()), "license-blocks")
    first = rows.select("order").first()
    order = list(first["order"]) if first else sorted(frozenset().union(*[w for _, _, w in template_words(templates)]))
    index = docs.sparkSession.createDataFrame(
        _index(templates, order), "label string, span int, template array<int>, deciding array<int>, needed int, behind int, word int")
    deciding = F.array(*[F.lit(i) for i, w in enumerate(order) if w in DECIDING]).cast("array<int>")
    found = rows.select("text_no", F.explode("blocks").alias("b")).select("text_no", "b.span", F.col("b.words").alias("block"))
    words = found.select("text_no", "span", "block", F.posexplode("block").alias("at", "word"))
    enough = F.least(F.size("block") - F.col("at"), F.col("behind")) >= F.col("needed")  # length and position
    shared = F.size(F.array_intersect("block", "template"))
    same = F.array_sort(F.array_intersect("block", deciding)) == F.col("deciding")
    matches = words.join(index, ["word", "span"]).where(enough).where((shared >= F.col("needed")) & same).groupBy("text_no").agg(
        F.collect_set("label").alias("found"), F.max(shared / F.size("template")).alias("containment"))
    labels = F.array_sort(F.array_union("phrase_labels", F.coalesce("found", F.array().cast("array<string>"))))
    score = F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce("containment", F.lit(0.0)))
    return rows.join(matches, "text_no", "left").select(
        *keep, "n_words", "places", "phrase_labels", labels.alias("labels"), score.alias("score"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License labels of every document, to decide what may be used for training."""
    return noticed(table(spark, folder, "documents"), ["doc_id"]).select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min("places").alias("first_word"), F.array_max("places").alias("last_word"),
        F.array_join("phrase_labels", ",").alias("base_labels"), F.array_join("labels", ",").alias("labels"), "score")

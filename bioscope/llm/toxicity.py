"""Toxicity by multiple-instance learning: sentence scores learned from document labels.

A document is a bag of sentences and only the document is labelled.  Each sentence gets a logistic
score from its words and their beginnings; a document is toxic if any of its sentences is, so its score is the noisy-or
``1 - prod(1 - p)``.  Fitting that against document labels teaches the model which sentences offend.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bioscope.llm.languages import held_out
from bioscope.llm.tables import per_text, table

#: Labelled documents that the model is fitted on, about.
SAMPLE_DOCUMENTS = 12_000
#: Words of them, sentence by sentence, that the fit holds at most; documents beyond are not sampled.
SAMPLE_WORDS = 40_000_000
#: A word or beginning is a feature if it occurs in this many sampled documents.
MIN_DOCUMENTS = 8
#: Beginnings catch inflected and compound forms that are too rare to be features themselves.
BEGINNING = 5
#: A toxic document counts as much as this many others, as missing one is worse than a false alarm.
TOXIC_WEIGHT = 4.0
STEPS = 120
LEARNING_RATE = 0.2
L2 = 1e-4
#: Sentences that reach this score are reported.
OFFENDING = 0.3

_SENTENCE = re.compile(r"[^.!?\n]+")
_WORD = re.compile(r"[^\W\d_]+")


def sentences(text: str) -> list[tuple[int, int, set[str]]]:
    """Start, end and distinct lower-cased words of every sentence; marks and line ends separate them."""
    return [(m.start(), m.end(), set(_WORD.findall(m[0].lower()))) for m in _SENTENCE.finditer(text)]


def features(word: str) -> tuple[str, ...]:
    """The word, and its beginning with a dash if it is longer than that."""
    return (word, f"{word[:BEGINNING]}-") if len(word) > BEGINNING else (word,)


@dataclass
class ToxicityModel:
    """A bias, the total weight of each known word, and a weight for each beginning of other words."""

    bias: float
    words: dict[str, float]
    beginnings: dict[str, float]

    @classmethod
    def of(cls, bias: float, weights: dict[str, float]) -> ToxicityModel:
        words = {f: sum(weights.get(x, 0.0) for x in features(f)) for f in weights if f[-1] != "-"}
        return cls(bias, words, {f[:-1]: weight for f, weight in weights.items() if f[-1] == "-"})

    def score(self, text: str) -> tuple[float, list[tuple[int, int, float]]]:
        """The document's noisy-or score and (start, end, score) of its offending sentences."""
        clean, found = 0.0, []  # clean: minus the logarithm of the chance that no sentence offends
        known, begun = self.words, self.beginnings
        for start, end, words in sentences(text):
            z = self.bias + sum([known[w] if w in known else begun.get(w[:BEGINNING], 0.0) for w in words])
            z = min(max(z, -50.0), 50.0)
            clean += math.log1p(math.exp(z))
            if (p := 1 / (1 + math.exp(-z))) >= OFFENDING:
                found.append((start, end, p))
        return -math.expm1(-clean), found


def fit_bags(bags: list[tuple[np.ndarray, np.ndarray, int]], words: int) -> tuple[float, np.ndarray]:
    """Bias and word weights that minimise the noisy-or log loss plus an L2 penalty.

    A bag holds the word numbers of a document, how many words each of its sentences has, and the
    document's label.
    """
    lengths = np.concatenate([b[1] for b in bags])
    word = np.concatenate([b[0] for b in bags])
    sentence = np.repeat(np.arange(len(lengths)), lengths)
    document = np.repeat(np.arange(len(bags)), [len(b[1]) for b in bags])
    toxic = np.array([b[2] for b in bags], bool)
    params, mean, square = np.zeros(words + 1), np.zeros(words + 1), np.zeros(words + 1)
    # Start with the share of toxic documents spread over their sentences.
    params[-1] = np.log(max(toxic.mean(), 1e-3) / max(1.0, len(lengths) / len(bags)))
    for step in range(1, STEPS + 1):
        z = params[-1] + np.bincount(sentence, params[word], len(lengths))
        clean = np.bincount(document, np.logaddexp(0, z), len(bags))
        pull = np.where(toxic, -TOXIC_WEIGHT / np.expm1(np.maximum(clean, 1e-9)), 1.0) / len(bags)
        slope = pull[document] / (1 + np.exp(-z))
        grad = np.append(np.bincount(word, slope[sentence], words) + L2 * params[:-1], slope.sum())
        mean = 0.9 * mean + 0.1 * grad  # Adam
        square = 0.999 * square + 0.001 * grad**2
        params -= LEARNING_RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return float(params[-1]), params[:-1]


def fit(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> ToxicityModel:
    """Fit a model on about ``sample`` documents whose ``toxic`` label is known.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``toxic`` (0 or 1).  The labels
    are sampled first, so only the sampled documents are read further.
    """
    known = labels.where("toxic is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    n = known.count()
    drawn = known.where(F.rand(seed=1) < min(1.0, sample / max(n, 1)))
    rows = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")  # about `sample` short rows

    def vocabulary(texts: list[str]) -> dict[str, list]:
        return {"words": [sorted({f for *_, words in sentences(t) for w in words for f in features(w)}) for t in texts]}

    counts = per_text(rows, [], vocabulary, "words array<string>").select(F.explode("words").alias("word")).groupBy("word").count()
    frequent = [r.word for r in counts.where(F.col("count") >= MIN_DOCUMENTS).select("word").collect()]
    number = {w: i for i, w in enumerate(sorted(frequent))}
    shared = docs.sparkSession.sparkContext.broadcast(number)  # bounded by the sample

    def numbered(texts: list[str]) -> dict[str, list]:
        known = shared.value
        bags = [[[known[f] for w in words for f in features(w) if f in known] for *_, words in sentences(t)] for t in texts]
        return {
            "words": [np.array([w for s in bag for w in s], np.int32).tobytes() for bag in bags],
            "lengths": [np.array([len(s) for s in bag], np.int32).tobytes() for bag in bags],
        }

    bags, held = [], 0
    for r in per_text(rows, ["toxic"], numbered, "words binary, lengths binary").toLocalIterator():
        if r.lengths and held < SAMPLE_WORDS:
            bags.append((np.frombuffer(r.words, np.int32), np.frombuffer(r.lengths, np.int32), r.toxic))
            held += len(bags[-1][0])
    if not bags:
        return ToxicityModel.of(-20.0, {})
    bias, weights = fit_bags(bags, len(number))
    return ToxicityModel.of(bias, {w: float(weights[i]) for w, i in number.items()})


def scored(docs: DataFrame, model: ToxicityModel, keep: list[str]) -> DataFrame:
    """The columns ``keep`` plus ``score`` and ``offending``, the sentences that caused it.

    The score depends on the text alone.  A NULL or empty text has no sentences and scores 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # bounded by the sample

    def compute(texts: list[str]) -> dict[str, list]:
        found = [shared.value.score(text) for text in texts]
        return {"score": [f[0] for f in found], "offending": [[dict(zip(("start", "end", "score"), s)) for s in f[1]] for f in found]}

    return per_text(docs, keep, compute, "score double, offending array<struct<start:int,end:int,score:double>>")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document and its offending sentences, learned from three quarters of the labels."""
    docs = table(spark, folder, "documents").select("doc_id", "text", held_out("doc_id", 4, 2).alias("held_out"))
    model = fit(docs.where(~F.col("held_out")), table(spark, folder, "labels"))
    return scored(docs, model, ["doc_id", "held_out"]).select(
        "doc_id", "held_out", "score", (F.col("score") >= 0.3).cast("int").alias("predicted"), "offending")

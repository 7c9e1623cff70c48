"""SentencePiece encoding and decoding over a table of distinct marked words.

SentencePiece marks white space with U+2581.  If no piece has that mark after another character, no
merge can cross from the end of one word to the mark of the next, so a text can be cut before each
mark run and every distinct marked word segmented once.  The texts' ids are then joined back by
position.  The table belongs to a task and is emptied when it reaches a fixed size.  Decoding reads nothing
but the ids.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable
from typing import TypeVar

import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bioscope.llm.tables import per_text, table

MARK = "▁"
_WORD = re.compile(f"{MARK}*[^{MARK}]+|{MARK}+")
#: Characters of distinct words and of their ids that a task keeps at a time.
TABLE_CHARS = 8_000_000
Table = TypeVar("Table")


class WordTable:
    """Encodes texts word by word with one SentencePiece model."""

    def __init__(self, model: bytes, size: int = TABLE_CHARS):
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        names = map(self.pieces.id_to_piece, range(self.pieces.get_piece_size()))
        self.digits = list(map(str, range(self.pieces.get_piece_size())))
        if any(MARK in name.lstrip(MARK) for name in names):
            raise ValueError("pieces of this model cross white-space marks, so words can't be encoded alone")
        self.size, self.used = size, 0
        self.ids: dict[str, str] = {}  # words go without their first mark

    def _learn(self, words: set[str]) -> None:
        """Segment new words."""
        words = sorted(words)
        # The model itself puts one mark before a text.
        found = self.pieces.encode([w.replace(MARK, " ") for w in words], num_threads=1)
        lone = [self.pieces.piece_to_id(MARK)]
        joined = [",".join(map(self.digits.__getitem__, ids or lone)) for ids in found]
        self.used += sum(map(len, words)) + sum(map(len, joined))
        self.ids.update(zip(words, joined))

    def encode(self, text: str) -> tuple[int, str]:
        """Number of ids and comma-joined ids of a text."""
        if not text:
            return 0, ""
        words = text.split(" ")
        if MARK in text or "" in words:  # marks in a row belong to the word behind them
            words = [w[1:] for w in _WORD.findall(MARK + text.replace(" ", MARK))]
        try:
            ids = ",".join(map(self.ids.__getitem__, words))
        except KeyError:
            if self.used > self.size:
                self.ids, self.used = {}, 0
            self._learn({w for w in words if w not in self.ids})
            ids = ",".join(map(self.ids.__getitem__, words))
        return ids.count(",") + 1, ids


class PieceTable:
    """Decodes comma-joined ids with one SentencePiece model."""

    def __init__(self, model: bytes):
        self.pieces = p = sentencepiece.SentencePieceProcessor(model_proto=model)
        # Bytes, unknown and control pieces don't stand for their own names; the library decodes texts with them.
        self.plain = {str(i): p.id_to_piece(i).replace(MARK, " ") for i in range(p.get_piece_size())
                      if not (p.is_byte(i) or p.is_unknown(i) or p.is_control(i) or p.is_unused(i))}

    def decode(self, ids: str) -> str:
        """The text that the ids stand for."""
        if not ids:
            return ""
        each = ids.split(",")
        try:
            text = "".join(map(self.plain.__getitem__, each))
        except KeyError:
            text = ""
        # One space before the first word is the model's own.
        return text[1:] if text[:1] == " " and text[1:2] not in ("", " ") else self.pieces.decode(list(map(int, each)))


def _per_task(docs: DataFrame, model: str | None, kind: Callable[[bytes], Table]) -> Callable[[], Table]:
    """A function that makes a table of the model file once per task."""
    path = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    with open(path, "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())  # one vocabulary file
    tables: list[Table] = []

    def get() -> Table:
        if not tables:
            tables.append(kind(shared.value))
        return tables[0]

    return get


def decoded(rows: DataFrame, keep: list[str], model: str | None = None) -> DataFrame:
    """The columns ``keep`` plus ``decoded``, the text that the column ``ids`` (comma-joined) stands for.

    Only the ids are read, so this also shows what a stored corpus holds.  NULL or no ids give an empty text.
    """
    pieces = _per_task(rows, model, PieceTable)
    return per_text(rows, keep, lambda ids: {"decoded": list(map(pieces().decode, ids))}, "decoded string", source="ids")


def encoded(docs: DataFrame, keep: list[str], model: str | None = None) -> DataFrame:
    """The columns ``keep`` plus ``n_tokens``, ``ids`` (comma-joined) and ``decoded`` of every text.

    Ids equal those of the sentencepiece library for the model file ``model`` (default:
    ``piece_bpe_32k.model`` in the folder TOKENIZER_DIR), without begin and end ids.  ``decoded`` is
    built from the ids alone, as :func:`decoded` does for stored ids.  A NULL or empty text has no ids.
    """
    tables = _per_task(docs, model, lambda file: (WordTable(file), PieceTable(file)))

    def compute(texts: list[str]) -> dict[str, list]:
        words, pieces = tables()
        n, ids = zip(*map(words.encode, texts))
        return {"n_tokens": n, "ids": ids, "decoded": list(map(pieces.decode, ids))}

    return per_text(docs, keep, compute, "n_tokens long, ids string, decoded string")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of ids and decoded text of every document, to verify a tokenised corpus."""
    return encoded(table(spark, folder, "documents"), ["doc_id"]).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))

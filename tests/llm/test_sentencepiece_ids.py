import os
import random

import sentencepiece

from bioscope.llm import sentencepiece_ids
from tests.llm.rows import ODD_TEXTS, documents

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_equals_the_library_on_odd_and_random_texts(spark):
    pieces = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    pick = random.Random(3)
    made_up = ["".join(pick.choices("  ab▁é\n\t\r日\x00.😀thein　\xa0́", k=pick.randrange(40))) for _ in range(3000)]
    texts = [t for t in ODD_TEXTS if not t or len(t) < 200_000] + made_up
    got = {r.doc_id: (r.n_tokens, r.ids, r.decoded) for r in sentencepiece_ids.encoded(documents(spark, texts), ["doc_id"]).collect()}
    for i, text in enumerate(texts):
        ids = pieces.encode(text or "")
        assert got[i] == (len(ids), ",".join(map(str, ids)), pieces.decode(ids)), repr(text)


def test_small_word_table_is_refilled():
    with open(MODEL, "rb") as file:
        words = sentencepiece_ids.WordTable(file.read(), size=3)
    texts = ["one two three four five", "six one seven", "one"]
    pieces = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    assert [words.encode(t)[1] for t in texts] == [",".join(map(str, pieces.encode(t))) for t in texts]


def test_decoding_reads_the_ids_alone(spark):
    pieces = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    texts = ["one two  three", "", " lead", "日本 é😀"]
    stored = [",".join(map(str, pieces.encode(t))) for t in texts] + [None, ",".join(map(str, pieces.encode("two") + pieces.encode("one")))]
    rows = spark.createDataFrame(list(enumerate(stored)), "doc_id long, ids string")
    got = {r.doc_id: r.decoded for r in sentencepiece_ids.decoded(rows, ["doc_id"]).collect()}
    assert [got[i] for i in range(6)] == [*texts, "", "two one"]

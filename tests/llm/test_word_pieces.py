"""Encoding and decoding by tables, against the library on whole texts."""

import hashlib
import os
import random

import numpy as np
import pytest
import sentencepiece

from planar.llm import queries
from planar.llm.word_pieces import PieceTables, decode, encode

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
TEXTS = [
    None, "", " ", "   ", "a", " a", "a ", "  two  spaces   ", "▁marked▁▁word ▁", "tab\tnew\nline\r\n x",
    "\x00 null", "<s> </s> <unk> <0x41>", "é é", "日本語 テキスト　幅", "👩‍👩‍👧 ok", "x" * 5000, "low lower lowest " * 900, " " * 300,
]


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=VOCABULARY)


def documents(spark):
    rows = [(i, t, "clash") for i, t in enumerate(TEXTS)] + [(4, TEXTS[4], None), (None, "low", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string")


def test_every_text_equals_the_library(spark, library):
    encoded = encode(documents(spark), VOCABULARY)
    rows = encoded.collect()
    assert len(rows) == len(TEXTS) + 2
    for row in rows:
        text = "low" if row["doc_id"] is None else TEXTS[row["doc_id"]]
        assert np.frombuffer(row["ids"], "<u4").tolist() == library.encode(text or "", add_bos=True, add_eos=True), text
    for row in decode(encoded, VOCABULARY).collect():
        text = "low" if row["doc_id"] is None else TEXTS[row["doc_id"]]
        assert row["text"] == (text or "").replace("▁", " ")
    assert encode(documents(spark).limit(0), VOCABULARY).count() == 0


def test_random_texts_and_identifiers(library):
    tables, rng = PieceTables(open(VOCABULARY, "rb").read(), limit=20_000), random.Random(3)
    texts = ["".join(rng.choices("ab  th▁eé\n日\U0001f600.", k=rng.randrange(40))) for _ in range(3000)]
    for start in range(0, 3000, 500):  # the table starts anew in between
        part = texts[start : start + 500]
        expected = library.encode(part, add_bos=True, add_eos=True)
        assert [np.frombuffer(ids, "<u4").tolist() for ids in tables.encode(part)] == expected
    # Identifiers in any order, so that bytes need not form letters.
    lists = [[rng.choice([0, 1, 2, rng.randrange(3, 259), rng.randrange(32000)]) for _ in range(rng.randrange(8))] for _ in range(3000)]
    assert tables.decode([np.array(ids, "<u4").tobytes() for ids in lists]) == [library.decode(ids) for ids in lists]
    assert tables.decode([None]) == [None]


def test_query_gives_digests(spark, library, tmp_path):
    documents(spark).where("doc_id IS NOT NULL").distinct().write.parquet(str(tmp_path / "documents.parquet"))
    rows = {r["doc_id"]: r for r in queries.document_pieces(spark, str(tmp_path)).collect()}
    for doc_id, text in enumerate(TEXTS):
        ids = library.encode(text or "", add_bos=True, add_eos=True)
        assert rows[doc_id]["n_tokens"] == len(ids)
        assert rows[doc_id]["ids_sha256"] == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert rows[doc_id]["decoded_sha256"] == hashlib.sha256(library.decode(ids).encode()).hexdigest()

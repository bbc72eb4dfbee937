"""SentencePiece ids against the library, on texts made up for the tests."""

from __future__ import annotations

import os
import random

import pytest

from quarry.llm import sentence_pieces

MODEL = f"{os.environ.get('TOKENIZER_DIR', '')}/piece_bpe_32k.model"
ODD = [
    "", " ", "  ", "\n", "\n\n a\n", "▁", "▁▁x▁", "é\x00� 漢字漢字😀  \n\n x", "<s></s><unk><0x41>", "\t　 a", "a" * 300,
    "word " * 3 + " " * 77 + "x", "ab" * 999, " x\u0085", "éé", "Ünïcödé, straße! 1234567 3.14",
]


def _texts(count):
    rng = random.Random(2)
    parts = ["th", "er", "ing", "é", "ß", "漢", "😀", " ", "  ", "\n", ".", ",", "0", "Q", "\t", "the ", "▁", "\x01", "aa"]
    return ["".join(rng.choices(parts, k=rng.randrange(80))) for _ in range(count)]


def test_merges_equal_the_library():
    model = sentence_pieces.PieceModel(MODEL)
    texts = [*ODD, *_texts(2000)]
    for text, ids in zip(texts, model.encode(texts), strict=True):
        assert ids.tolist() == model.library.encode(text), text
    # The agenda of one long stretch and the words merged side by side give the same.
    for word in ["▁straße", "▁漢字x", "▁▁▁", "ingingthe", "x"]:
        assert model.merge(word) == model.merge_side_by_side([word])[0]


def test_forgotten_words_and_wrong_merges(monkeypatch):
    model = sentence_pieces.PieceModel(MODEL)
    texts = _texts(300)
    wanted = [model.library.encode(text) for text in texts]
    monkeypatch.setattr(sentence_pieces, "_KEPT_WORDS", 50)
    monkeypatch.setattr(sentence_pieces, "_PART_CHARS", 200)
    assert [ids.tolist() for ids in model.encode(texts)] == wanted
    model.known.clear()
    model.places = -model.places
    with pytest.raises(ValueError, match="other ids than the library"):
        list(model.encode(texts))


def test_round_trip(spark):
    library = sentence_pieces.load_model(MODEL).library
    rows = [(i, text, "x") for i, text in enumerate([None, *ODD, *_texts(50), ODD[7]])]
    docs = spark.createDataFrame([*rows, rows[3]], "doc_id int, text string, ids string").repartition(3)
    found = sentence_pieces.decode_pieces(sentence_pieces.encode_pieces(docs, MODEL), MODEL)
    assert found.columns == ["doc_id", "text", "ids", "decoded"]
    result = found.collect()
    assert len(result) == len(rows) + 1
    for row in result:
        assert row.ids == library.encode(row.text or "")
        assert row.decoded == library.decode(row.ids)
    empty = sentence_pieces.encode_pieces(docs.limit(0), MODEL)
    assert sentence_pieces.decode_pieces(empty, MODEL).collect() == []
    without_ids = spark.createDataFrame([(None,)], "ids array<int>")
    assert sentence_pieces.decode_pieces(without_ids, MODEL).first().decoded is None

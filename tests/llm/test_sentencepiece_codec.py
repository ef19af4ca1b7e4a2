"""Parity of the rebuilt tokenizer with the SentencePiece library."""

from __future__ import annotations

import pyarrow as pa
import pytest
import sentencepiece

from trip_analytics.llm import sentencepiece_codec as codec

ODD = ["", " ", "  lead", "a  b   c ", "\n\n a\tb", "<s> </s> <unk> <0x41>", "▁ a▁b", "é漢字😀\u0000z", "x" * 3000]


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=codec.default_model())


def test_same_ids_and_exact_round_trip(spark, small_dir, library):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    texts = {r["doc_id"]: r["text"] or "" for r in docs.select("doc_id", "text").collect()}
    encoded = codec.encode_documents(docs, codec.default_model())
    rows = encoded.collect()
    assert len(rows) == docs.count()
    for row in rows:
        assert row["ids"] == library.encode(texts[row["doc_id"]])
        assert row["n_tokens"] == len(row["ids"]) and row["round_trip"]
    decoded = codec.decode_documents(encoded, codec.default_model()).collect()
    assert {r["doc_id"]: r["text"] for r in decoded} == texts


def test_odd_texts(spark, library):
    docs = spark.createDataFrame([*enumerate(ODD), (None, None)], "ids long, text string")
    rows = codec.encode_documents(docs, codec.default_model(), doc_id="ids").collect()
    assert {r["doc_id"]: r["ids"] for r in rows} == {**dict(enumerate(map(library.encode, ODD))), None: []}
    assert [r["doc_id"] for r in rows if not r["round_trip"]] == [ODD.index("▁ a▁b")]
    assert codec.encode_documents(docs.limit(0), codec.default_model(), doc_id="ids").count() == 0


def test_words_are_forgotten_when_there_are_too_many(library, monkeypatch):
    monkeypatch.setattr(codec, "WORDS_KEPT", 50)
    with open(codec.default_model(), "rb") as f:
        own = codec.Codec(f.read())
    for k in range(0, 300, 60):
        texts = [" ".join(f"word{i} \n  and{i}" for i in range(k, k + 60)) * 40, "", "word1  "]
        assert own.encode(texts) == [library.encode(t) for t in texts]
        assert len(own.known) < 400


def test_check_of_the_round_trip(library):
    with open(codec.default_model(), "rb") as f:
        own = codec.Codec(f.read())
    texts = [*ODD, "\ufffd", "wrong"]
    ids = own.encode(texts[:-1]) + own.encode(["wrongly"])
    found = own.gives_back(pa.array(ids, pa.list_(pa.int32())), pa.array(texts, pa.large_string())).to_pylist()
    assert found == [a == b for a, b in zip(own.decode(ids), texts, strict=True)] and found.count(False) == 2


def test_unigram_model_with_byte_fallback():
    """A small unigram model, written as a model file would be."""

    def message(number, value):
        return bytes([number << 3 | 2, len(value)]) + value

    import struct

    pieces = [("<unk>", 0, 2), ("▁", -3, 1), ("▁ab", -2, 1), ("a", -4, 1), ("b", -4, 1), ("ab", -3, 1)]
    pieces += [(f"<0x{i:02X}>", 0, 6) for i in range(256)]
    data = b"".join(
        message(1, message(1, p.encode()) + b"\x15" + struct.pack("<f", score) + bytes([0x18, kind]))
        for p, score, kind in pieces
    )
    data += message(2, bytes([3 << 3, 1]) + b"\x98\x02\x01")
    own = codec.Codec(data)
    library = sentencepiece.SentencePieceProcessor(model_proto=data)
    for text in ["ab ab", "  ba   abc ", "é"]:
        assert own.encode([text]) == [library.encode(text)]

"""SentencePiece encoding and decoding through the tokenizers library.

A SentencePiece model file is a protobuf message.  Its pieces, scores and
normaliser settings are read here and rebuilt as a tokenizer of the
``tokenizers`` library, which encodes whole batches on several threads.
"""

from __future__ import annotations

import functools
import os
import re
import struct
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

from trip_analytics.llm.words import text_chunks

#: The character that stands for a space inside pieces.
MARKER = "▁"
#: A word of a normalised text with the markers before it.
WORD = re.compile(f"{MARKER}*[^{MARKER}]+|{MARKER}+")
#: Words whose ids a worker keeps; beyond that it starts anew.
WORDS_KEPT = 1 << 19
MODEL_NAME = "piece_bpe_32k.model"

NORMAL, UNKNOWN, USER_DEFINED, BYTE = 1, 2, 4, 6
UNIGRAM, BPE = 1, 2


@dataclass
class PieceModel:
    """What a model file says: pieces with score and type, and how texts are normalised."""

    pieces: list[tuple[str, float, int]] = field(default_factory=list)
    kind: int = UNIGRAM
    byte_fallback: bool = False
    charsmap: bytes = b""
    dummy_prefix: bool = True
    squeeze_spaces: bool = True


def _varint(data: bytes, at: int) -> tuple[int, int]:
    value = shift = 0
    while True:
        byte = data[at]
        value |= (byte & 0x7F) << shift
        at, shift = at + 1, shift + 7
        if byte < 0x80:
            return value, at


def _fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Field numbers and raw values of one protobuf message."""
    at = 0
    while at < len(data):
        key, at = _varint(data, at)
        if key & 7 == 0:
            value, at = _varint(data, at)
        else:
            size = {1: 8, 5: 4}.get(key & 7)
            if size is None:
                size, at = _varint(data, at)
            value, at = data[at : at + size], at + size
        yield key >> 3, value


def parse_model(data: bytes) -> PieceModel:
    """Read the parts of a SentencePiece model that encoding needs."""
    model = PieceModel()
    for number, message in _fields(data):
        if number == 1:
            piece = dict(_fields(message))
            score = struct.unpack("<f", piece[2])[0] if 2 in piece else 0.0
            model.pieces.append((piece[1].decode(), score, piece.get(3, NORMAL)))
        elif number == 2:
            trainer = dict(_fields(message))
            model.kind, model.byte_fallback = trainer.get(3, UNIGRAM), bool(trainer.get(35, 0))
        elif number == 3:
            normaliser = dict(_fields(message))
            model.charsmap = normaliser.get(2, b"")
            model.dummy_prefix = bool(normaliser.get(3, 1))
            model.squeeze_spaces = bool(normaliser.get(4, 1))
    return model


def _merges(model: PieceModel) -> list[tuple[str, str]]:
    """Every way to build a piece from two others, the best-scored piece first."""
    known = {piece for piece, _, kind in model.pieces if kind == NORMAL}
    ranked = sorted((-score, i, piece) for i, (piece, score, kind) in enumerate(model.pieces) if kind == NORMAL)
    return [
        (piece[:k], piece[k:])
        for _, _, piece in ranked
        for k in range(1, len(piece))
        if piece[:k] in known and piece[k:] in known
    ]


def splits_at_spaces(model: PieceModel) -> bool:
    """Whether no piece holds a space after another character, so that words are encoded alone."""
    return not any(MARKER in piece.lstrip(MARKER) for piece, _, kind in model.pieces if kind in (NORMAL, USER_DEFINED))


def build_tokenizer(model: PieceModel) -> Tokenizer:
    """A tokenizer that gives the same ids as the SentencePiece model."""
    unknown = next((i for i, (_, _, kind) in enumerate(model.pieces) if kind == UNKNOWN), None)
    if model.kind == UNIGRAM:
        scored = [(piece, score) for piece, score, _ in model.pieces]
        tokenizer = Tokenizer(models.Unigram(scored, unk_id=unknown, byte_fallback=model.byte_fallback))
    elif model.kind == BPE:
        ids = {piece: i for i, (piece, _, _) in enumerate(model.pieces)}
        name = model.pieces[unknown][0] if unknown is not None else None
        tokenizer = Tokenizer(
            models.BPE(ids, _merges(model), unk_token=name, fuse_unk=True, byte_fallback=model.byte_fallback)
        )
    else:
        raise ValueError(f"only unigram and BPE models can be rebuilt, not type {model.kind}")
    steps = [normalizers.Precompiled(model.charsmap)] if model.charsmap else []
    if model.squeeze_spaces:
        steps += [normalizers.Strip(), normalizers.Replace(Regex(" {2,}"), " ")]
    if model.dummy_prefix:
        steps.append(normalizers.Prepend(MARKER))
    tokenizer.normalizer = normalizers.Sequence([*steps, normalizers.Replace(" ", MARKER)])
    if splits_at_spaces(model):
        tokenizer.pre_tokenizer = pre_tokenizers.Split(Regex(WORD.pattern), "isolated")
    after = [decoders.Strip(" ", 1, 0)] if model.dummy_prefix else []
    tokenizer.decoder = decoders.Sequence(
        [decoders.Replace(MARKER, " "), decoders.ByteFallback(), decoders.Fuse(), *after]
    )
    user_defined = [piece for piece, _, kind in model.pieces if kind == USER_DEFINED]
    if user_defined:
        raise ValueError("models with user-defined pieces can't be rebuilt")
    return tokenizer


class Codec:
    """Encodes and decodes batches of texts with one SentencePiece model.

    Where no piece reaches past a word, each different word is encoded once and its ids
    are kept for later texts.
    """

    def __init__(self, data: bytes, threads: int = 1):
        os.environ["TOKENIZERS_PARALLELISM"] = "true"
        os.environ.setdefault("RAYON_NUM_THREADS", str(threads))
        model = parse_model(data)
        self.tokenizer = build_tokenizer(model)
        plain = model.dummy_prefix and not model.charsmap and not model.squeeze_spaces
        self.normalize = _marked if plain else self.tokenizer.normalizer.normalize_str
        self.words = WORD.findall if splits_at_spaces(model) else lambda text: [text] if text else []
        self.encoder = build_tokenizer(model)  # of words that are normalised and split already
        self.encoder.normalizer, self.encoder.pre_tokenizer = normalizers.Sequence([]), pre_tokenizers.Sequence([])
        self.known: dict[str, list[int]] = {}
        self.prefix = b" " if model.dummy_prefix else b""
        self.pieces = pa.array([_piece_bytes(*p) for p in model.pieces], pa.binary())

    def encode(self, texts: list[str]) -> list[list[int]]:
        if len(self.known) > WORDS_KEPT:
            self.known.clear()
        words = [self.words(self.normalize(t)) for t in texts]
        new = [w for w in dict.fromkeys(chain.from_iterable(words)) if w not in self.known]
        found = self.encoder.encode_batch_fast(new, add_special_tokens=False)
        self.known.update(zip(new, (f.ids for f in found), strict=True))
        return [list(chain.from_iterable(map(self.known.__getitem__, own))) for own in words]

    def decode(self, ids: list[list[int]]) -> list[str]:
        return self.tokenizer.decode_batch(ids, skip_special_tokens=False)

    def gives_back(self, ids: pa.ListArray, texts: pa.Array) -> pa.Array:
        """Whether each list of ids decodes to its text, by comparing the pieces' bytes."""
        pieces = pa.ListArray.from_arrays(ids.offsets, self.pieces.take(ids.values))
        texts = texts.cast(pa.large_binary())
        whole = pc.binary_join_element_wise(pa.scalar(self.prefix, pa.large_binary()), texts, pa.scalar(b"", pa.large_binary()))
        return pc.equal(pc.binary_join(pieces, b"").cast(pa.large_binary()), pc.if_else(pc.equal(texts, b""), texts, whole))


def _marked(text: str) -> str:
    """What the normaliser makes of a text if it only marks spaces; quicker than calling it."""
    return MARKER + text.replace(" ", MARKER) if text else text


def _piece_bytes(piece: str, score: float, kind: int) -> bytes:
    return bytes([int(piece[3:5], 16)]) if kind == BYTE else piece.replace(MARKER, " ").encode()


@functools.lru_cache(maxsize=2)
def _codec(data: bytes, threads: int = 1) -> Codec:
    """One codec for each model in a worker; building one takes half a second."""
    return Codec(data, threads)


def encode_documents(
    docs: DataFrame, model_file: str, doc_id: str = "doc_id", text: str = "text", threads: int = 1
) -> DataFrame:
    """Every text as the model's ids, with a check that they decode to it again.

    Returns ``doc_id``, ``ids``, ``n_tokens`` and ``round_trip``: whether decoding
    gives back the whole text, which only a text holding the space marker itself
    or one that the model's normaliser changes can miss.  Null and empty texts
    have no ids.  The model file is read where this function is called.  Other
    columns are ignored.
    """
    data = Path(model_file).read_bytes()
    rows = docs.select(doc_id, text).toDF("doc_id", "text")
    id_type = rows.schema["doc_id"].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(data, threads)
        for batch in batches:
            for first, piece in text_chunks(batch.column(1)):
                ids = codec.encode(piece.to_pylist())
                sizes = np.array([len(i) for i in ids])
                flat = pa.array(np.fromiter(chain.from_iterable(ids), np.int32, int(sizes.sum())))
                found = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), flat)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(first, len(piece)),
                        found,
                        pa.array(sizes, pa.int64()),
                        codec.gives_back(found, piece),
                    ],
                    ["doc_id", "ids", "n_tokens", "round_trip"],
                )

    return rows.mapInArrow(encode, f"doc_id {id_type}, ids array<int>, n_tokens long, round_trip boolean")


def decode_documents(docs: DataFrame, model_file: str, doc_id: str = "doc_id", ids: str = "ids") -> DataFrame:
    """The text of every list of ids: ``doc_id`` and ``text``.  A null list gives an empty text."""
    data = Path(model_file).read_bytes()
    rows = docs.select(doc_id, ids).toDF("doc_id", "ids")
    id_type = rows.schema["doc_id"].dataType.simpleString()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(data)
        for batch in batches:
            texts = codec.decode([one or [] for one in batch.column(1).to_pylist()])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["doc_id", "text"])

    return rows.mapInArrow(decode, f"doc_id {id_type}, text string")


def default_model() -> str:
    """The model in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_NAME)


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as SentencePiece ids."""
    return encode_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"), default_model())

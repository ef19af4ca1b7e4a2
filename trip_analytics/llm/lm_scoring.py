"""Language-model scores from n-gram counts in a log-frequency Bloom filter.

The model knows the exact count of every word and the quantised count of every
pair of neighbouring words.  Pair counts live in a Bloom filter: a pair whose
count has level q is inserted q times, once with each number from 1 to q, and its
level is found again by asking for 1, 2, ... until an answer is no.

Counts cover the whole corpus, so tables and filter grow with it.  They are cut
into shards of bounded size.  A task holds one shard at a time, whatever their
number.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trip_analytics.llm.links import stored
from trip_analytics.llm.words import Words, gram_hashes, mix, text_chunks

#: Ratio of the counts at neighbouring levels.
LEVEL_RATIO = 2.0
#: Share of the pair's own frequency in a probability; the word's frequency has the rest.
#: Held-out texts score best around this value.
PAIR_WEIGHT = 0.3
#: A slice of the filter has so many bits for the pairs of so many tokens, of which
#: about half are distinct.
SLICE_BITS, SLICE_PAIRS = 1 << 20, 100_000
PROBES = 4
SHARD_BYTES = 16 << 20
#: Tokens that are looked up together.
TOKENS_AT_ONCE = 1 << 20

#: Stands for the end of a text, and for what comes before its first word.
END = np.uint64(0x5851F42D4C957F2D)


def tokens_of(piece: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's words in lower case and its end, and where each text starts."""
    words = Words(piece, lower=True)
    return np.insert(words.hashes(), words.rows[1:], END), words.rows[:-1] + np.arange(len(piece))


def _pairs(tokens: np.ndarray) -> np.ndarray:
    """Hash of each token with the one before; the end of the last text comes before the first word."""
    return gram_hashes(np.append(END, tokens), 2)


def levels_of(counts: np.ndarray) -> np.ndarray:
    """1 for a count of 1, and one more for each further factor of ``LEVEL_RATIO``."""
    return 1 + np.floor(np.log(counts) / np.log(LEVEL_RATIO) + 1e-9).astype(np.int64)


def _places(pairs: np.ndarray, level: int) -> Iterator[np.ndarray]:
    """The bits that stand for a pair at a level within its slice."""
    code = mix(pairs + np.uint64(int(END) * level % 2**64))
    step = (code >> np.uint64(32)) | np.uint64(1)
    for k in range(PROBES):
        yield (code + np.uint64(k) * step) % np.uint64(SLICE_BITS)


def build_slice(pairs: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """A filter slice holding the summed counts of repeated pairs."""
    pairs, which = np.unique(pairs, return_inverse=True)
    levels = levels_of(np.bincount(which, counts))
    bits = np.zeros(SLICE_BITS, bool)
    for level in range(1, levels.max(initial=0) + 1):
        for place in _places(pairs[levels >= level], level):
            bits[place] = True
    return np.packbits(bits, bitorder="little")


def probe(slices: np.ndarray, at: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Levels of pairs, ``at`` telling the slice of each; 0 for a pair that was never counted."""
    levels, asked, level = np.zeros(len(pairs), np.int64), np.arange(len(pairs)), 1
    while len(asked):
        found = np.ones(len(asked), bool)
        for place in _places(pairs[asked], level):
            bits = slices[at[asked], (place >> np.uint64(3)).astype(np.int64)]
            found &= (bits >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
        asked = asked[found]
        levels[asked] = level
        level += 1
    return levels


@dataclass
class NgramModel:
    """Word counts and filter slices in broadcast shards, with the totals of the corpus.

    A word's count is in the shard of its hash modulo their number.  A pair's slice
    is its hash modulo ``n_slices``; shards hold runs of ``per_shard`` slices.
    """

    words: list[Broadcast]
    slices: list[Broadcast]
    n_slices: int
    per_shard: int
    tokens: int
    vocabulary: int

    def word_counts(self, words: np.ndarray) -> np.ndarray:
        distinct, which = np.unique(words, return_inverse=True)
        shard = distinct % np.uint64(len(self.words))
        counts = np.zeros(len(distinct), np.int64)
        for k, broadcast in enumerate(self.words):
            known, known_counts = _loaded(broadcast, keep=len(self.words) == 1)
            mine = np.flatnonzero(shard == k)
            if len(known) and len(mine):
                at = np.minimum(np.searchsorted(known, distinct[mine]), len(known) - 1)
                counts[mine] = np.where(known[at] == distinct[mine], known_counts[at], 0)
        return counts[which]

    def pair_counts(self, pairs: np.ndarray) -> np.ndarray:
        """Least counts of the pairs' levels."""
        at = (pairs % np.uint64(self.n_slices)).astype(np.int64)
        levels = np.zeros(len(pairs), np.int64)
        for k, broadcast in enumerate(self.slices):
            slices = _loaded(broadcast, keep=len(self.slices) == 1)
            mine = np.flatnonzero(at // self.per_shard == k)
            levels[mine] = probe(slices, at[mine] - k * self.per_shard, pairs[mine])
        return np.where(levels > 0, LEVEL_RATIO ** (levels - 1), 0)

    def score(self, tokens: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Known tokens, word-frequency score and model score (log10) of each text."""
        counts = self.word_counts(tokens)
        alone = (counts + 0.5) / (self.tokens + 0.5 * (self.vocabulary + 1))
        before = np.append(self.word_counts(np.array([END])), counts[:-1])
        after = np.minimum(self.pair_counts(_pairs(tokens)) / np.maximum(before, 1), 1)
        # nothing is known of what follows an unseen word, so the word's frequency has it all
        model = np.where(before > 0, (1 - PAIR_WEIGHT) * alone + PAIR_WEIGHT * after, alone)
        return tuple(np.add.reduceat(v, starts) for v in ((counts > 0).astype(np.int64), np.log10(alone), np.log10(model)))


def _loaded(broadcast: Broadcast, keep: bool):
    """A shard's content; a worker that reads several shards keeps none of them."""
    return broadcast.value if keep else broadcast.load_from_path(broadcast._path)


def count_words(texts: DataFrame) -> DataFrame:
    """Count of every word and of the text end: ``word`` (hash), ``n``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = np.concatenate([np.empty(0, np.uint64), *(tokens_of(p)[0] for _, p in text_chunks(batch.column(0)))])
            distinct, counts = np.unique(words, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(distinct.view(np.int64)), pa.array(counts)], ["word", "n"])

    return texts.mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def filter_slices(texts: DataFrame, n_slices: int) -> DataFrame:
    """The log-frequency filter over all neighbouring pairs: ``slice``, ``bits``."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = np.concatenate(
                [np.empty(0, np.uint64), *(_pairs(tokens_of(p)[0]) for _, p in text_chunks(batch.column(0)))]
            )
            pairs, counts = np.unique(pairs, return_counts=True)
            at = pairs % np.uint64(n_slices)
            order = np.argsort(at, kind="stable")
            at, pairs, counts = at[order], pairs[order], counts[order].astype(np.int32)
            cuts = np.flatnonzero(np.diff(at)) + 1
            firsts = np.append(0, cuts)[: len(at)]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(at[firsts].astype(np.int64)),
                    pa.array([p.tobytes() for p in np.split(pairs, cuts)][: len(firsts)], pa.binary()),
                    pa.array([c.tobytes() for c in np.split(counts, cuts)][: len(firsts)], pa.binary()),
                ],
                ["slice", "pairs", "counts"],
            )

    def build(table: pa.Table) -> pa.Table:
        pairs, counts = (
            np.frombuffer(b"".join(table[c].to_pylist()), kind) for c, kind in (("pairs", np.uint64), ("counts", np.int32))
        )
        return pa.table({"slice": table["slice"].slice(0, 1), "bits": [build_slice(pairs, counts).tobytes()]})

    packed = texts.mapInArrow(collect, "slice long, pairs binary, counts binary")
    return packed.groupBy("slice").applyInArrow(build, "slice long, bits binary")


def train(texts: DataFrame) -> NgramModel:
    """Count the words and pairs of all ``texts`` (one column) and broadcast them in shards."""
    context = texts.sparkSession.sparkContext
    counts = stored(count_words(texts), "word-counts")
    tokens, vocabulary = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    n_shards = max(1, -(-vocabulary * 16 // SHARD_BYTES))
    words = []
    for k in range(n_shards):
        # hashes are unsigned, columns are signed: the remainder must agree with numpy's
        shard = F.pmod(F.pmod("word", F.lit(n_shards)) + F.when(F.col("word") < 0, F.lit(2**64 % n_shards)).otherwise(0), F.lit(n_shards))
        part = counts.where(shard == k).toArrow()
        known, n = part["word"].to_numpy().view(np.uint64), part["n"].to_numpy()
        order = np.argsort(known)
        words.append(context.broadcast((known[order], n[order].astype(np.min_scalar_type(n.max(initial=0))))))
    n_slices = max(1, -(-tokens // SLICE_PAIRS))
    per_shard = SHARD_BYTES * 8 // SLICE_BITS
    built = stored(filter_slices(texts, n_slices), "ngram-filter")
    slices = []
    for first in range(0, n_slices, per_shard):
        bits = np.zeros((min(per_shard, n_slices - first), SLICE_BITS // 8), np.uint8)
        for row in built.where(F.col("slice").between(first, first + per_shard - 1)).toLocalIterator():
            bits[row["slice"] - first] = np.frombuffer(row["bits"], np.uint8)
        slices.append(context.broadcast(bits))
    return NgramModel(words, slices, n_slices, per_shard, tokens, vocabulary)


def score_texts(docs: DataFrame, training: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Log10 probability of every text under a model of the ``training`` texts.

    Tokens are the words of a text (runs of anything but ASCII white space, A-Z in
    lower case) and one end.  Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen
    in training), ``train_tokens``, ``base_score`` (from word frequencies alone) and
    ``score``.  Null and empty texts are one end.  Without training texts every
    token is unknown.  Repeated rows are each scored; other columns are ignored.
    """
    model = train(training.select(F.col(text).alias("text")))
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()

    def groups(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Tokens and starts of as many texts as are looked up together."""
        tokens, starts, size = [], [], 0
        for _, piece in text_chunks(texts):
            own, own_starts = tokens_of(piece)
            tokens.append(own)
            starts.append(own_starts + size)
            size += len(own)
            if size >= TOKENS_AT_ONCE:
                yield np.concatenate(tokens), np.concatenate(starts)
                tokens, starts, size = [], [], 0
        if size:
            yield np.concatenate(tokens), np.concatenate(starts)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for tokens, starts in groups(batch.column(1)):
                known, base, own = model.score(tokens, starts)
                sizes = np.diff(np.append(starts, len(tokens)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(done, len(starts)), pa.array(sizes, pa.int64()), pa.array(known)]
                    + [pa.array(np.full(len(starts), model.tokens, np.int64)), pa.array(base), pa.array(own)],
                    ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"],
                )
                done += len(starts)

    schema = f"doc_id {id_type}, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return rows.mapInArrow(score, schema)


def _fold(doc_id: str, folds: int) -> Column:
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of all documents; one fold of five is held out of the counts."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    found = score_texts(docs, docs.where(_fold("doc_id", 5) != 1))
    held_out = F.coalesce(_fold("doc_id", 5) == 1, F.lit(False)).alias("held_out")
    return found.select("doc_id", held_out, "n_tokens", "n_known", "train_tokens", "base_score", "score")

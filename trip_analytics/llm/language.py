"""Language of a text from a small convolutional network over its bytes.

Filters of several widths slide over fixed-length byte windows; the largest
response of each filter in a window feeds a softmax over the languages.  The
network is trained in numpy on a bounded sample of labelled texts and then
applied to all windows of every text, whose probabilities are averaged.
"""

from __future__ import annotations

import random
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trip_analytics.llm.words import TO_LOWER, text_chunks

WINDOW_BYTES = 256
FILTER_WIDTHS = (2, 3, 4)
FILTERS = 8
#: Labelled texts sampled for each language.
TEXTS_PER_LANGUAGE = 1500
#: A longer text is learned from stretches of so many characters, one from each of so many equal parts.
STRETCH_CHARACTERS, STRETCHES = 250, 3
EPOCHS = 12
UNDETERMINED = "und"
#: Buckets, as a power of two, in which the letter triples of a language are counted.
TRIPLE_BITS = 17
#: Triples of usual frequency that are added to each text, so that a few rare words reject no short one.
USUAL_TRIPLES = 32
#: How far from known texts (0) towards shuffled letters (1) a text may lie.
STRANGENESS = 0.6
#: Share of the held-out labelled texts that may be rejected at most.
REJECTED = 0.002
#: Letters that take each other's places in one kind of disguised text.
EXCHANGED_LETTERS = 8
#: Least mean probability at which the network rejects a text as strange; texts of a few words often stay below.
SURELY_STRANGE = 0.9


@dataclass
class ByteNetwork:
    """Filter tables (one of 256 x filters for each offset in each width) and the softmax layer."""

    languages: list[str]
    tables: list[list[np.ndarray]]
    weights: np.ndarray
    bias: np.ndarray

    def features(self, windows: np.ndarray, places: list[np.ndarray] | None = None) -> np.ndarray:
        """Largest response of each filter in each window; where it is goes to ``places``."""
        found = []
        index = np.ascontiguousarray(windows.T).astype(np.intp)  # by position, so that pooling runs over whole rows
        for offsets in self.tables:
            n = len(index) - len(offsets) + 1
            response = np.take(offsets[0], index[:n], axis=0, mode="clip")
            for j, table in enumerate(offsets[1:], 1):
                response += np.take(table, index[j : j + n], axis=0, mode="clip")
            if places is not None:
                places.append(response.argmax(0))
            found.append(np.maximum(response.max(0), 0))
        return np.concatenate(found, 1)

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        scores = features @ self.weights + self.bias
        scores = np.exp(scores - scores.max(1, keepdims=True))
        return scores / scores.sum(1, keepdims=True)


def windows_of(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of each text in rows of ``WINDOW_BYTES``, the last filled with spaces; and the windows of each text."""
    sizes = np.diff(starts)
    counts = -(-sizes // WINDOW_BYTES)
    out = np.full(int(counts.sum()) * WINDOW_BYTES, 0x20, np.uint8)
    shift = np.cumsum(counts * WINDOW_BYTES) - counts * WINDOW_BYTES - starts[:-1]
    out[np.arange(len(data)) + np.repeat(shift, sizes)] = TO_LOWER[data]
    return out.reshape(-1, WINDOW_BYTES), counts


def _chunk_windows(piece: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    offsets = np.frombuffer(piece.buffers()[1], np.int64)[piece.offset : piece.offset + len(piece) + 1]
    buffer = piece.buffers()[2]
    data = np.frombuffer(buffer, np.uint8)[offsets[0] : offsets[-1]] if buffer else np.empty(0, np.uint8)
    return windows_of(data, offsets - offsets[0])


def train(texts: list[str], labels: list[str], epochs: int = EPOCHS, seed: int = 5) -> ByteNetwork:
    """Fit the network to labelled texts by Adam on the cross-entropy of single windows."""
    rng = np.random.default_rng(seed)
    languages = sorted(set(labels))
    pieces = [(first, *_chunk_windows(piece)) for first, piece in text_chunks(pa.array(texts, pa.large_string()))]
    x = np.concatenate([w for _, w, _ in pieces])
    y = np.concatenate(
        [np.repeat([languages.index(v) for v in labels[first : first + len(c)]], c) for first, _, c in pieces]
    )
    net = ByteNetwork(
        languages,
        [[rng.normal(0, 0.3, (256, FILTERS)).astype(np.float32) for _ in range(w)] for w in FILTER_WIDTHS],
        rng.normal(0, 0.1, (FILTERS * len(FILTER_WIDTHS), len(languages))).astype(np.float32),
        np.zeros(len(languages), np.float32),
    )
    values = [t for offsets in net.tables for t in offsets] + [net.weights, net.bias]
    means, squares = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    step = 0
    for _ in range(epochs):
        for batch in np.array_split(rng.permutation(len(x)), max(1, len(x) // 128)):
            step += 1
            places: list[np.ndarray] = []
            features = net.features(x[batch], places)
            error = net.probabilities(features)
            error[np.arange(len(batch)), y[batch]] -= 1
            error /= len(batch)
            back = (error @ net.weights.T) * (features > 0)
            gradients = []
            for k, (offsets, place) in enumerate(zip(net.tables, places, strict=True)):
                part = back[:, k * FILTERS : (k + 1) * FILTERS]
                for j in range(len(offsets)):
                    gradient = np.zeros_like(offsets[j])
                    at = np.take_along_axis(x[batch], place + j, 1)
                    np.add.at(gradient, (at, np.arange(FILTERS)), part)
                    gradients.append(gradient)
            gradients += [features.T @ error, error.sum(0)]
            for value, gradient, mean, square in zip(values, gradients, means, squares, strict=True):
                mean += 0.1 * (gradient - mean)
                square += 0.001 * (gradient**2 - square)
                value -= 0.01 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return net


def predict(net: ByteNetwork | None, texts: pa.Array) -> tuple[list[str], np.ndarray]:
    """The likeliest language of each text over all its windows, and its mean probability in them."""
    languages, scores = [], []
    for _, piece in text_chunks(texts):
        strings = piece.to_pylist()
        best, score = np.zeros(len(strings), int), np.zeros(len(strings))
        if net is not None:
            windows, counts = _chunk_windows(piece)
            filled = np.flatnonzero(counts)
            if len(filled):
                parts = [net.probabilities(net.features(windows[i : i + 512])) for i in range(0, len(windows), 512)]
                firsts = (np.cumsum(counts) - counts)[filled]
                each = np.concatenate(parts).astype(np.float64)
                evidence = np.add.reduceat(np.log(each + 1e-6), firsts, axis=0)
                mean = np.add.reduceat(each, firsts, axis=0) / counts[filled, None]
                best[filled] = evidence.argmax(1)
                score[filled] = np.minimum(mean[np.arange(len(filled)), best[filled]], 1)
        known = [net is not None and any(map(str.isalpha, s)) for s in strings]
        languages += [net.languages[b] if k else UNDETERMINED for b, k in zip(best, known, strict=True)]
        scores.append(np.where(known, score, 0.0))
    return languages, np.concatenate(scores) if scores else np.empty(0)


def stretches(text: Column) -> Column:
    """The whole text if it is short, otherwise a stretch from anywhere in each of its equal parts."""
    part = F.floor(F.length(text) / STRETCHES)
    picked = [
        text.substr(
            (part * k + F.pmod(F.xxhash64(text, F.lit(k)), F.greatest(F.lit(1), part - STRETCH_CHARACTERS + 1)) + 1).cast("int"),
            F.lit(STRETCH_CHARACTERS),
        )
        for k in range(STRETCHES)
    ]
    return F.when(F.length(text) <= STRETCHES * STRETCH_CHARACTERS, text).otherwise(F.concat_ws(" ", *picked))


def labelled_sample(docs: DataFrame, text: Column, label: Column, per_language: int = TEXTS_PER_LANGUAGE) -> list[tuple]:
    """About ``per_language`` texts of each label, long ones as :func:`stretches` from their whole length."""
    rows = docs.select(text.alias("text"), label.alias("label")).where("label IS NOT NULL AND length(text) > 0")
    counts = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    picked = rows.sampleBy("label", {k: min(1.0, per_language / n) for k, n in counts.items()}, seed=11)
    return sorted(map(tuple, picked.select(stretches(F.col("text")), "label").collect()))


def learn(labelled: DataFrame, text: str, label: str) -> ByteNetwork | None:
    """A network trained on a sample of the labelled texts; none if nothing is labelled."""
    sample = labelled_sample(labelled, F.col(text), F.col(label))
    return train(*map(list, zip(*sample, strict=True))) if sample else None


def identify_languages(
    docs: DataFrame, labelled: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "lang"
) -> DataFrame:
    """The language of every text of ``docs``, learned from the ``labelled`` documents.

    Only bytes of a text decide its language.  Returns ``doc_id``, ``lang_pred`` (one
    of the labels learned) and ``score``, the mean probability over the text's
    windows.  A null text, one without a letter, and every text when nothing is
    labelled are ``und`` with score 0.  Repeated rows are each answered; other
    columns are ignored.
    """
    net = learn(labelled, text, label)
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages, scores = predict(net, batch.column(1))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(languages, pa.string()), pa.array(scores, pa.float64())],
                ["doc_id", "lang_pred", "score"],
            )

    return rows.mapInArrow(apply, f"doc_id {id_type}, lang_pred string, score double")


def _triples(piece: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all triples of bytes with two letters or more, other bytes read as spaces; and the text of each."""
    offsets = np.frombuffer(piece.buffers()[1], np.int64)[piece.offset : piece.offset + len(piece) + 1]
    buffer = piece.buffers()[2]
    data = TO_LOWER[np.frombuffer(buffer, np.uint8)[offsets[0] : offsets[-1]]] if buffer else np.empty(0, np.uint8)
    rows = np.repeat(np.arange(len(piece), dtype=np.int32), np.diff(offsets))
    letter = ((data >= 0x61) & (data <= 0x7A)) | (data >= 0x80)
    codes = np.where(letter, data, 0x20).astype(np.uint32)
    letters = letter[:-2].astype(np.int8) + letter[1:-1] + letter[2:]
    whole = np.flatnonzero((letters >= 2) & (rows[:-2] == rows[2:]))
    codes = (codes[whole] << 16) | (codes[whole + 1] << 8) | codes[whole + 2]
    return (codes * np.uint32(0x9E3779B1)) >> np.uint32(32 - TRIPLE_BITS), rows[whole]


@dataclass
class Familiarity:
    """How usual the letter triples of a text are in the learned language that suits it best.

    It tells texts in no learned language apart, whatever the number of languages.
    """

    tables: list[np.ndarray]
    usual: float = 0.0
    least: float = -np.inf

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Mean logarithm of the frequencies of each text's triples."""
        found = []
        for _, piece in text_chunks(texts):
            triples, rows = _triples(piece)
            extra = USUAL_TRIPLES if self.usual else 0
            sums = [np.bincount(rows, table[triples], len(piece)) for table in self.tables]
            counts = np.bincount(rows, minlength=len(piece)) + extra
            found.append((np.max(sums, 0) + extra * self.usual) / np.maximum(counts, 1))
        return np.concatenate(found) if found else np.empty(0)


def familiarity(texts: list[str], labels: list[str], seed: int = 5) -> Familiarity:
    """Count triples in three quarters of the labelled texts, and calibrate on the others.

    The least score lies between the held-out texts and the same texts with the letters
    of each word shuffled, or lower if too many held-out texts miss that.
    """
    out = [zlib.crc32(t.encode()) % 4 == 0 for t in texts]
    held = [t for t, o in zip(texts, out, strict=True) if o] or texts
    tables = []
    for language in sorted(set(labels)):
        own = [(t, o) for t, v, o in zip(texts, labels, out, strict=True) if v == language]
        learned = [t for t, o in own if not o] or [t for t, _ in own]
        counts = np.zeros(1 << TRIPLE_BITS)
        for _, piece in text_chunks(pa.array(learned, pa.large_string())):
            counts += np.bincount(_triples(piece)[0], minlength=len(counts))
        tables.append(np.log((counts + 0.1) / (counts.sum() + 0.1 * len(counts))).astype(np.float32))
    rng = random.Random(seed)
    shuffled = [" ".join("".join(rng.sample(w, len(w))) for w in t.split()) for t in held]
    found = Familiarity(tables)
    clean, strange = found.scores(pa.array(held, pa.large_string())), found.scores(pa.array(shuffled, pa.large_string()))
    if not (clean < 0).any():
        return found
    found.usual = float(np.median(clean[clean < 0]))
    between = found.usual + STRANGENESS * (float(np.median(strange[clean < 0])) - found.usual)
    found.least = min(between, float(np.quantile(found.scores(pa.array(held, pa.large_string())), REJECTED)))
    return found


def disguised(text: str, kind: int, rng: random.Random) -> str:
    """The text in no language: letters shuffled within words (0) or over the text (1), or some exchanged throughout (2)."""
    if kind == 0:
        return " ".join("".join(rng.sample(word, len(word))) for word in text.split())
    letters = [c for c in text.lower() if c.isalpha()]
    if kind == 1:
        rng.shuffle(letters)
        return "".join(letters.pop() if c.isalpha() else c for c in text.lower())
    alphabet = sorted(set(letters))
    some = rng.sample(alphabet, min(EXCHANGED_LETTERS, len(alphabet)))
    return text.lower().translate(str.maketrans("".join(some), "".join(some[1:] + some[:1])))


@dataclass
class LanguageGate:
    """Tells texts in the learned languages from others.

    The network has learned disguised texts as one more class, ``stranger``.  It
    rejects texts that surely belong there, and letter triples judge those that it lets pass.
    Texts too short to fill a window are left to the triples.
    """

    net: ByteNetwork
    stranger: str
    known: Familiarity

    def passes(self, texts: pa.Array) -> np.ndarray:
        languages, scores = predict(self.net, texts)
        names = np.array(languages, object)
        filled = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False) >= WINDOW_BYTES
        rejected = (names == UNDETERMINED) | ((names == self.stranger) & (scores >= SURELY_STRANGE) & filled)
        return ~rejected & (self.known.scores(texts) >= self.known.least)


def language_gate(texts: list[str], labels: list[str], seed: int = 5) -> LanguageGate:
    """Learn what the labelled texts have in common that their disguised copies lack."""
    rng = random.Random(seed)
    strange = [disguised(t, k % 3, rng) for k, t in enumerate(texts)]
    stranger = max(labels) + "?"  # differs from every label
    net = train(texts + strange, labels + [stranger] * len(strange), EPOCHS // 2, seed)
    return LanguageGate(net, stranger, familiarity(texts, labels, seed))


def in_known_languages(docs: DataFrame, labelled: DataFrame, text: str = "text", label: str = "lang") -> DataFrame:
    """The documents whose text is in one of the labelled languages, with all their columns.

    Null and empty texts and those without letters go, and those that the network
    or their letter triples show to be in no labelled language.  When nothing is
    labelled, none is judged and all stay.  Repeated rows share one fate.
    """
    sample = labelled_sample(labelled, F.col(text), F.col(label))
    if not sample:
        return docs
    gate = language_gate(*map(list, zip(*sample, strict=True)))
    place = docs.columns.index(text)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(gate.passes(batch.column(place)), pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)


def fold(doc_id: str, folds: int) -> Column:
    """A stable fold of each document, from the CRC of its id as text."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; one fold of four is never learned from."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    found = identify_languages(docs, docs.where(fold("doc_id", 4) != 2))
    return found.select("doc_id", F.coalesce(fold("doc_id", 4) == 2, F.lit(False)).alias("held_out"), "lang_pred", "score")

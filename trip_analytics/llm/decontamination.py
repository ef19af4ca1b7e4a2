"""Benchmark passages in training documents, found with one Aho-Corasick scan.

Every benchmark item is cut into windows of consecutive words.  The automaton
does not hold the windows, which overlap and would need many states for each
word, but short fragments at regular distances, laid so that every window holds
one.  It reads each document once, as a string of word numbers.  Around each
fragment found, the windows that could hold it are looked up by their hashes.
Matches are word numbers, which are mapped to character offsets of the original
text.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trip_analytics.llm.links import stored
from trip_analytics.llm.words import LOWER_ALNUM, Words, gram_hashes, gram_rows, text_chunks

WINDOW_WORDS = 10
#: Benchmark text that is broadcast and held by one automaton.  It has about two states
#: for each word, of some 70 bytes each.  A larger benchmark takes several passes.
BLOCK_BYTES = 24 << 20
#: Share of a window's words that a fragment has.  Shorter fragments need fewer states
#: and are found more often by chance.
FRAGMENT_SHARE = 0.4

#: A word number is written in digits of so many bits; its first digit has a range of its own.
_DIGIT_BITS = 6

FOUND_SCHEMA = "n_words long, n_hit long, item_ids array<string>, spans array<struct<start: int, end: int>>"


def _words(piece: pa.Array) -> Words:
    return Words(piece, LOWER_ALNUM, lower=True)


class BenchmarkWindows:
    """All windows of some benchmark items, and the automaton that leads to them.

    ``items`` are pairs of id and text.  An item of fewer than ``size`` words is
    one window.  Windows count as equal if 64-bit hashes of their words agree.
    """

    def __init__(self, items: list[tuple[str | None, str | None]], size: int):
        self.size = size
        self.fragment = max(1, round(size * FRAGMENT_SHARE))
        #: Distance of fragments: a window that starts anywhere holds the next one whole.
        self.distance = size - self.fragment + 1
        self.ids = np.array(sorted({i for i, _ in items if i is not None}), object)
        numbers = {one: k for k, one in enumerate(self.ids)}
        owners = np.array([numbers.get(i, -1) for i, _ in items], np.int64)
        pieces = []
        for first, piece in text_chunks(pa.array([text for _, text in items], pa.large_string())):
            words = _words(piece)
            pieces.append((words.rows, words.hashes(), owners[first : first + len(piece)]))
        self.vocabulary = np.unique(np.concatenate([np.empty(0, np.uint64), *(hashes for _, hashes, _ in pieces)]))
        self.digits = max(1, math.ceil(math.log2(len(self.vocabulary) + 1) / _DIGIT_BITS))
        self._index(pieces)
        self.automaton = self._automaton(pieces)

    def _index(self, pieces: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> None:
        """``windows``: for each length, the sorted hashes, where the items of each start, and the items."""
        found: dict[int, list[np.ndarray]] = {}
        for rows, hashes, owners in pieces:
            counts = np.diff(rows)
            for n in np.unique(np.minimum(counts[counts > 0], self.size)).tolist():
                inside = gram_rows(rows, n, len(hashes))
                texts = np.repeat(np.arange(len(counts)), counts)[: len(inside)]
                at = np.flatnonzero(inside & (counts[texts] >= n if n == self.size else counts[texts] == n))
                found.setdefault(n, []).append(np.stack([gram_hashes(hashes, n)[at], owners[texts[at]].astype(np.uint64)]))
        self.windows = {}
        for n, parts in found.items():
            hashes, owners = np.unique(np.concatenate(parts, axis=1), axis=1)
            firsts = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1]))
            self.windows[n] = hashes[firsts], np.append(firsts, len(hashes)), owners.astype(np.int64)

    def _automaton(self, pieces: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> ahocorasick.Automaton | None:
        """Each fragment gives its number of words."""
        if not len(self.vocabulary):
            return None
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for rows, hashes, _ in pieces:
            written = self.written(hashes)
            for first, last in zip(rows[:-1].tolist(), rows[1:].tolist(), strict=True):
                n = min(self.fragment, last - first)
                # an item shorter than a window has one fragment, at its start
                stop = last - n + 1 if last - first >= self.size else min(first + 1, last)
                for at in range(first, stop, self.distance):
                    automaton.add_word(written[at * self.digits : (at + n) * self.digits], n)
        automaton.make_automaton()
        return automaton

    def written(self, hashes: np.ndarray) -> str:
        """Word numbers in digits.  All words that no item holds have number 0."""
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        numbers = np.where(self.vocabulary[at] == hashes, at + 1, 0)
        digits = np.empty((len(hashes), self.digits), np.uint8)
        for k in range(self.digits):
            digits[:, k] = numbers >> (k * _DIGIT_BITS) & ((1 << _DIGIT_BITS) - 1)
        digits[:, 0] += 1 << _DIGIT_BITS
        return digits.tobytes().decode("ascii")

    def matches(self, words: Words) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each length of windows, where they occur and their places in ``windows``."""
        if self.automaton is None or not len(words):
            return
        hashes = words.hashes()
        seeds = np.array([((end + 1) // self.digits - n) for end, n in self.automaton.iter(self.written(hashes))], np.int64)
        if not len(seeds):
            return
        seeds = np.unique(seeds)
        for n, (known, _, _) in self.windows.items():
            starts = seeds
            if n == self.size:
                starts = np.unique(seeds[:, None] - np.arange(self.distance))
            starts = starts[(starts >= 0) & (starts <= len(hashes) - n)]
            starts = starts[gram_rows(words.rows, n, len(hashes))[starts]]
            grams = gram_hashes(hashes, n)[starts]
            at = np.minimum(np.searchsorted(known, grams), len(known) - 1)
            same = known[at] == grams
            if same.any():
                yield n, starts[same], at[same]

    def items_of(self, length: int, places: np.ndarray) -> np.ndarray:
        """Numbers of the items that hold any of these windows; -1 for items without an id."""
        _, firsts, owners = self.windows[length]
        places = np.unique(places)
        return np.unique(np.concatenate([owners[firsts[p] : firsts[p + 1]] for p in places.tolist()]))


def _word_characters(words: Words, row: int) -> tuple[np.ndarray, np.ndarray]:
    """Character offsets in the text at which its words start and end."""
    begin, end = words.text_starts[row], words.text_starts[row + 1]
    characters = np.concatenate([[0], np.cumsum((words.data[begin:end] & 0xC0) != 0x80)])
    mine = slice(words.rows[row], words.rows[row + 1])
    return characters[words.starts[mine] - begin], characters[words.ends[mine] - begin]


def overlaps(
    windows: BenchmarkWindows, texts: pa.Array, earlier: list[tuple[list[str], list[dict]]] | None = None
) -> Iterator[tuple[int, int, list[str], list[dict]]]:
    """Words, words hit, items and hit spans of each text, with what ``earlier`` passes found in it."""
    for first, piece in text_chunks(texts):
        words = _words(piece)
        change = np.zeros(len(words) + 1, np.int64)
        ids: dict[int, set[str]] = {}
        for n, starts, places in windows.matches(words):
            np.add.at(change, starts, 1)
            np.add.at(change, starts + n, -1)
            rows = np.searchsorted(words.rows, starts, "right") - 1  # starts ascend, so rows do
            cuts = np.flatnonzero(np.diff(rows)) + 1
            for row, mine in zip(rows[np.append(0, cuts)].tolist(), np.split(places, cuts), strict=True):
                items = windows.items_of(n, mine)
                ids.setdefault(row, set()).update(windows.ids[items[items >= 0]])
        hit = np.cumsum(change[:-1]) > 0
        for row, n_words in enumerate(words.counts().tolist()):
            old_ids, old_spans = earlier[first + row] if earlier else ((), ())
            if row not in ids and not old_spans:
                yield n_words, 0, [], []
                continue
            mine = hit[words.rows[row] : words.rows[row + 1]]
            begins, ends = _word_characters(words, row)
            for span in old_spans:
                mine[np.searchsorted(begins, span["start"]) : np.searchsorted(begins, span["end"])] = True
            edges = np.flatnonzero(np.diff(np.concatenate([[0], mine.astype(np.int8), [0]]))).reshape(-1, 2)
            spans = [{"start": int(begins[a]), "end": int(ends[b - 1])} for a, b in edges]
            yield n_words, int(mine.sum()), sorted(ids.get(row, set()).union(old_ids)), spans


def _item_blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[Broadcast]:
    """The benchmark's different items in blocks of about ``block_bytes``, one at a time on the driver."""
    items = benchmark.where("text IS NOT NULL").distinct()
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = max(1, math.ceil(total / block_bytes))
    for k in range(n_blocks):
        block = items if n_blocks == 1 else items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == k)
        yield benchmark.sparkSession.sparkContext.broadcast([tuple(row) for row in block.collect()])


_built: dict[str, BenchmarkWindows] = {}


def _windows_of(block: Broadcast, key: str, size: int) -> BenchmarkWindows:
    """The windows of a block, built once by each worker, which holds one block at a time."""
    if key not in _built:
        _built.clear()
        _built[key] = BenchmarkWindows(block.value, size)
    return _built[key]


def _items(benchmark: DataFrame, item_id: str, item_text: str) -> DataFrame:
    return benchmark.select(F.col(item_id).cast("string").alias("item_id"), F.col(item_text).alias("text"))


def benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window_words: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """What each document shares with the benchmark.

    Texts are compared as lower-case words of ASCII letters, digits and all
    non-ASCII characters.  A window is ``window_words`` consecutive words of an
    item, or all words of a shorter item.  Returns one row per document with
    ``doc_id``, ``n_words``, ``n_hit`` (words inside any occurrence of a window),
    ``item_ids`` (distinct, sorted) and ``spans`` (character offsets of the hit
    runs, end exclusive).

    A benchmark of more than ``block_bytes`` is searched block by block, with the
    documents and what was found so far stored in between.

    Null and empty texts have no words and hit nothing.  An item without an id
    still marks words but is not listed.  Repeated documents and items are each
    judged alike; other columns are ignored.
    """
    found = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    id_type = found.schema["doc_id"].dataType.simpleString()
    blocks = list(_item_blocks(_items(benchmark, item_id, item_text), block_bytes))
    for k, block in enumerate(blocks):
        key = uuid.uuid4().hex
        again = k > 0
        kept = ["doc_id", "text"] if k + 1 < len(blocks) else ["doc_id"]  # the last pass needs no text after it

        def describe(
            batches: Iterator[pa.RecordBatch], block=block, key=key, again=again, kept=kept
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                earlier = list(zip(batch["item_ids"].to_pylist(), batch["spans"].to_pylist(), strict=True)) if again else None
                rows = list(overlaps(_windows_of(block, key, window_words), batch["text"], earlier))
                n_words, n_hit, ids, spans = zip(*rows, strict=True) if rows else ((), (), (), ())
                yield pa.RecordBatch.from_arrays(
                    [
                        *(batch[c] for c in kept),
                        pa.array(n_words, pa.int64()),
                        pa.array(n_hit, pa.int64()),
                        pa.array(ids, pa.list_(pa.string())),
                        pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
                    ],
                    [*kept, "n_words", "n_hit", "item_ids", "spans"],
                )

        schema = f"doc_id {id_type}, {'text string, ' if 'text' in kept else ''}{FOUND_SCHEMA}"
        found = (stored(found, "benchmark-overlap") if again else found).mapInArrow(describe, schema)
    return found


def without_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """The documents that hold no window of any benchmark item, with all their columns.

    Documents with a null or empty text stay, and so does every copy of a repeated
    row.  An empty benchmark, or one of null and empty texts, removes nothing.
    """
    place = docs.columns.index(text)
    for k, block in enumerate(_item_blocks(_items(benchmark, item_id, item_text), block_bytes)):
        key = uuid.uuid4().hex

        def keep(batches: Iterator[pa.RecordBatch], block=block, key=key) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                windows = _windows_of(block, key, WINDOW_WORDS)
                clean = [not n_hit for _, n_hit, _, _ in overlaps(windows, batch.column(place))]
                yield batch.filter(pa.array(clean, pa.bool_()))

        docs = (stored(docs, "without-benchmark") if k else docs).mapInArrow(keep, docs.schema)
    return docs


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's overlap with the benchmark: words, words hit, items found."""
    found = benchmark_overlap(
        spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    )
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "spans",
    )

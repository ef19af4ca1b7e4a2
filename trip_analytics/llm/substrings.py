"""Removal of repeated passages by comparison of all word windows.

A window is ``window_words`` consecutive words.  Windows that share a minimiser
(the smallest hash among the short word groups inside them) are equal only if
their minimisers are, so consecutive windows with one minimiser travel together,
as one string, to the bucket of that minimiser.  There, sorting by two 64-bit
hashes of the words brings equal windows together, and every one but the earliest
marks its words.

What keeps buckets small: a map task sends each distinct string once and settles
its later copies itself, and windows around very common passages, whose
minimisers a sample of the texts shows to be hot, travel one by one to buckets
of their own.  The sample decides only where a window is compared.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trip_analytics.llm.words import Words, gram_hashes, gram_rows, mix, text_chunks

WINDOW_WORDS = 20
#: Words of the groups whose hashes compete to be a window's minimiser.
GROUP_WORDS = 3
#: A bucket is compared in memory, so their number follows the bytes of text.  There are
#: at least so many for each shuffle partition of the session, to keep all of them busy.
BUCKET_BYTES, BUCKETS_PER_PARTITION = 8 << 20, 2
#: Buckets that one task compares, one after another, where the session has too few partitions.
BUCKETS_AT_MOST = 16
#: Text that is packed at once.
PACK_BYTES = 12 << 20
#: Texts sampled to find hot minimisers, and the share of them that makes one hot.
SAMPLE_TEXTS = 20_000
HOT_SHARE = 0.002

_POSITION_BITS = np.uint64(24)
_NO_ID = np.iinfo(np.int64).max

PACKED_SCHEMA = "bucket int, packed binary, doc_key long, text_key int, first int, last int"
RANGE_SCHEMA = "doc_key long, text_key int, first int, last int"


def _minimisers(words: Words, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First windows of the super-k-mers, their number of windows and minimisers.

    A super-k-mer is a run of windows of one text with the same occurrence of
    the same minimiser.
    """
    groups = gram_hashes(hashes, GROUP_WORDS)
    places = np.arange(len(groups), dtype=np.uint64) & np.uint64((1 << 24) - 1)
    least = (groups >> _POSITION_BITS << _POSITION_BITS) | places
    width, done = size - GROUP_WORDS + 1, 1
    while done < width:  # minimum over `width` neighbours, by doubling
        step = min(done, width - done)
        least = np.minimum(least[: max(0, len(least) - step)], least[step:])
        done += step
    valid = gram_rows(words.rows, size, len(words))
    least = least[: len(valid)]
    begins = valid.copy()
    begins[1:] &= ~valid[:-1] | (least[1:] != least[:-1])
    firsts = np.flatnonzero(begins)
    stops = np.append(firsts[1:], len(valid))
    ends = np.append(np.flatnonzero(~valid), len(valid))
    stops = np.minimum(stops, ends[np.searchsorted(ends, firsts)])
    return np.stack([firsts, stops - firsts]), least[firsts] >> _POSITION_BITS


def _merged(doc: np.ndarray, text: np.ndarray, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, ...]:
    """Join word ranges of one text that overlap or touch; equal lengths or sorted starts suffice."""
    order = np.lexsort((last, first, text, doc))
    doc, text, first, last = doc[order], text[order], first[order], last[order]
    same = np.zeros(len(doc), bool)
    same[1:] = (doc[1:] == doc[:-1]) & (text[1:] == text[:-1]) & (first[1:] <= last[:-1])
    begins = np.flatnonzero(~same)
    return doc[begins], text[begins], first[begins], np.maximum.reduceat(last, begins) if len(begins) else last


def _ranges_batch(ranges: tuple[np.ndarray, ...]) -> pa.RecordBatch:
    doc, text, first, last = ranges
    return pa.RecordBatch.from_arrays(
        [pa.array(doc, pa.int64()), pa.array(text, pa.int32()), pa.array(first, pa.int32()), pa.array(last, pa.int32())],
        ["doc_key", "text_key", "first", "last"],
    )


def _pieces(texts: pa.Array, size: int, hot: np.ndarray) -> Iterator[tuple]:
    """For each piece of a text column: row, first word, windows, routing hash and string of each super-k-mer."""
    for first_row, piece in text_chunks(texts):
        words = Words(piece)
        hashes = words.hashes()
        (firsts, runs), least = _minimisers(words, hashes, size)
        if not len(firsts):
            continue
        route = mix(least)
        if len(hot):
            is_hot = np.isin(least, hot)
            single = np.repeat(firsts[is_hot], runs[is_hot]) + _counting(runs[is_hot])
            firsts, runs = np.append(firsts[~is_hot], single), np.append(runs[~is_hot], np.ones_like(single))
            route = np.append(route[~is_hot], gram_hashes(hashes, size)[single])
        # the words alone, with one space after each
        kept = np.zeros(len(words.data) + 1, bool)
        inside = np.cumsum(
            np.bincount(words.starts, minlength=len(kept)) - np.bincount(words.ends, minlength=len(kept))
        ).astype(bool)
        kept[:] = inside
        kept[words.ends] = True
        at = np.cumsum(kept) - kept
        data = np.append(words.data, np.uint8(0x20))
        data = np.where(inside, data, np.uint8(0x20))[kept].tobytes()
        begin, end = at[words.starts[firsts]], at[words.ends[firsts + runs + size - 2] - 1] + 1
        strings = [data[a:b] for a, b in zip(begin.tolist(), end.tolist(), strict=True)]
        rows = np.searchsorted(words.rows, firsts, "right") - 1
        yield first_row + rows, firsts - words.rows[rows], runs, route, strings


def _counting(runs: np.ndarray) -> np.ndarray:
    """0, 1, ... for each run length, one after another."""
    return np.arange(runs.sum()) - np.repeat(np.cumsum(runs) - runs, runs)


def _pack(parts: list[np.ndarray], strings: list[bytes]) -> bytes:
    head = np.array([len(parts[0])], np.int64).tobytes()
    return zstandard.ZstdCompressor(level=5).compress(
        head + b"".join(p.tobytes() for p in parts) + b"\n".join(strings)
    )


def _unpack(blob: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, list[bytes]]:
    raw = zstandard.ZstdDecompressor().decompress(blob)
    n, at, parts = int(np.frombuffer(raw, np.int64, 1)[0]), 8, []
    for kind in (np.uint32, np.int64, np.int32, np.int32):
        parts.append(np.frombuffer(raw, kind, n, at))
        at += n * np.dtype(kind).itemsize
    tags, steps, texts, starts = parts
    return tags, np.cumsum(steps), texts, starts, raw[at:].split(b"\n")


def _pack_batch(batch: pa.RecordBatch, size: int, buckets: int, hot: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Super-k-mers of a batch of (doc_key, text_key, text), packed by bucket.

    Of equal strings only the earliest travels; the ranges of the later ones are
    final and go along as they are.
    """
    doc_keys, text_keys = batch.column(0).to_numpy(), batch.column(1).to_numpy()
    found = list(_pieces(batch.column(2), size, hot))
    if not found:
        return
    rows, starts, runs, route = (np.concatenate([f[k] for f in found]) for k in range(4))
    strings = [s for f in found for s in f[4]]
    docs, texts = doc_keys[rows], text_keys[rows]
    codes = pa.array(strings, pa.large_binary()).dictionary_encode().indices.to_numpy()
    order = np.lexsort((starts, docs, codes))
    leads = np.append(True, np.diff(codes[order]) != 0)
    lead = order[np.flatnonzero(leads)[np.cumsum(leads) - 1]]
    later = np.empty(len(order), bool)
    later[order] = (docs[order] != docs[lead]) | (starts[order] != starts[lead])
    ranges = _merged(docs[later], texts[later], starts[later], (starts + runs + size - 1)[later])
    n = len(ranges[0])
    settled = _ranges_batch(ranges)
    yield pa.RecordBatch.from_arrays(
        [pa.array(np.arange(n) % buckets, pa.int32()), pa.nulls(n, pa.binary()), *settled.columns],
        ["bucket", "packed", *settled.schema.names],
    )
    travels = np.flatnonzero(~later)
    bucket = (route % np.uint64(buckets)).astype(np.int64)
    travels = travels[np.lexsort((starts[travels], docs[travels], bucket[travels]))]
    cuts = np.flatnonzero(np.diff(bucket[travels])) + 1
    packed, numbers = [], []
    for part in np.split(travels, cuts):
        if len(part):
            tags = (route[part] >> np.uint64(32)).astype(np.uint32)
            steps = np.diff(docs[part], prepend=0)
            packed.append(_pack([tags, steps, texts[part], starts[part].astype(np.int32)], [strings[i] for i in part]))
            numbers.append(bucket[part[0]])
    n = len(packed)
    yield pa.RecordBatch.from_arrays(
        [pa.array(numbers, pa.int32()), pa.array(packed, pa.binary()), pa.nulls(n, pa.int64())]
        + [pa.nulls(n, pa.int32())] * 3,
        ["bucket", "packed", *settled.schema.names],
    )


def _repeated_in_bucket(blobs: list[bytes], size: int) -> tuple[np.ndarray, ...]:
    """Word ranges covered by windows that start earlier elsewhere in the bucket."""
    parts = [_unpack(b) for b in blobs]
    tags = np.concatenate([p[0] for p in parts])
    _, which, counts = np.unique(tags, return_inverse=True, return_counts=True)
    shared = counts[which] > 1  # a window without an equal minimiser has no equal
    docs, texts, starts = (np.concatenate([p[k] for p in parts])[shared] for k in (1, 2, 3))
    strings = [s for s, keep in zip((s for p in parts for s in p[4]), shared.tolist(), strict=True) if keep]
    found = []
    for first, piece in text_chunks(pa.array(strings, pa.large_binary()).cast(pa.large_string())):
        words = Words(piece)
        hashes = words.hashes()
        at = np.flatnonzero(gram_rows(words.rows, size, len(words)))
        rows = np.searchsorted(words.rows, at, "right") - 1
        second = gram_hashes(hashes[::-1], size)[::-1]
        found.append((gram_hashes(hashes, size)[at], second[at], first + rows, at - words.rows[rows]))
    if not found:
        none = np.empty(0, np.int64)
        return none, none, none, none
    one, two, rows, offset = (np.concatenate([f[k] for f in found]) for k in range(4))
    docs, texts, starts = docs[rows], texts[rows], starts[rows] + offset
    order = np.lexsort((starts, docs, two, one))  # equal windows together, the earliest first
    leads = np.append(True, (np.diff(one[order]) != 0) | (np.diff(two[order]) != 0))
    lead = order[np.flatnonzero(leads)[np.cumsum(leads) - 1]]
    later = order[(docs[order] != docs[lead]) | (starts[order] != starts[lead])]
    return _merged(docs[later], texts[later], starts[later], starts[later] + size)


def _keys(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Documents with their place in the order of ids (null last) and a key that tells apart texts under one id."""
    value = F.col(text)
    return docs.select(
        F.col(doc_id).alias("doc_id"),
        F.coalesce(F.col(doc_id).cast("long"), F.lit(_NO_ID)).alias("doc_key"),
        F.hash(value).alias("text_key"),
        value.alias("text"),
    )


def buckets_and_partitions(text_bytes: int, session_partitions: int) -> tuple[int, int]:
    """How many buckets the windows of so much text are dealt to, and how many partitions hold them."""
    buckets = max(BUCKETS_PER_PARTITION * session_partitions, math.ceil(text_bytes / BUCKET_BYTES))
    return buckets, max(session_partitions, math.ceil(buckets / BUCKETS_AT_MOST))


def hot_minimisers(keyed: DataFrame, size: int, total: int) -> np.ndarray:
    """Minimisers in more than ``HOT_SHARE`` of a bounded sample of the ``total`` texts."""
    sample = keyed.select("text").sample(min(1.0, SAMPLE_TEXTS / max(1, total)), seed=7)

    def minimisers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, piece in text_chunks(batch.column(0)):
                words = Words(piece)
                (firsts, _), least = _minimisers(words, words.hashes(), size)
                rows = np.searchsorted(words.rows, firsts, "right") - 1
                least = least[np.unique(np.stack([least, rows.astype(np.uint64)]), axis=1, return_index=True)[1]]
                values, counts = np.unique(least, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(values.astype(np.int64)), pa.array(counts.astype(np.int64))], ["minimiser", "texts"]
                )

    counts = sample.mapInArrow(minimisers, "minimiser long, texts long").groupBy("minimiser").agg(F.sum("texts").alias("n"))
    least = max(20, HOT_SHARE * min(total, SAMPLE_TEXTS))
    return np.array([r[0] for r in counts.where(F.col("n") >= least).select("minimiser").collect()], np.uint64)


def repeated_ranges(keyed: DataFrame, size: int) -> DataFrame:
    """Word ranges (first, last exclusive) of each text that an earlier window repeats."""
    spark = keyed.sparkSession
    total, text_bytes = keyed.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    session_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    buckets, partitions = buckets_and_partitions(text_bytes, session_partitions)
    hot = hot_minimisers(keyed, size, total)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, piece in text_chunks(batch.column(2), PACK_BYTES):
                yield from _pack_batch(batch.slice(first, len(piece)), size, buckets, hot)

    def compare(table: pa.Table) -> pa.Table:
        done = table.filter(table["packed"].is_null()).select(["doc_key", "text_key", "first", "last"])
        blobs = table["packed"].drop_null().to_pylist()
        if not blobs:
            return done
        return pa.concat_tables([done, pa.Table.from_batches([_ranges_batch(_repeated_in_bucket(blobs, size))])])

    packed = keyed.select("doc_key", "text_key", "text").mapInArrow(pack, PACKED_SCHEMA)
    if partitions > session_partitions:
        packed = packed.repartition(partitions, "bucket")
    return packed.groupBy("bucket").applyInArrow(compare, RANGE_SCHEMA)


def kept_words(text: str | None, ranges: list[dict] | None) -> tuple[int, int, bytes]:
    """Number of words, of removed words, and the others joined by one space."""
    words = (text or "").encode().split()
    if not ranges:
        return len(words), 0, b" ".join(words)
    kept, at = [], 0
    for r in sorted(ranges, key=lambda r: r["first"]):
        kept += words[at : max(at, r["first"])]
        at = max(at, r["last"])
    kept += words[at:]
    return len(words), len(words) - len(kept), b" ".join(kept)


def remove_repeated_passages(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", window_words: int = WINDOW_WORDS, digest: bool = False
) -> DataFrame:
    """Each document without the words that an earlier passage repeats.

    Words are runs of anything but ASCII white space, compared unchanged.  A word
    goes if a window of ``window_words`` words that covers it also starts earlier:
    in a document with a smaller id, or earlier in the same one.  All windows are
    judged on the input.  Returns ``doc_id``, ``n_words``, ``n_removed`` and the
    other words joined by single spaces as ``kept``, or with ``digest`` their
    SHA-256 as ``kept_sha256``.

    Null and empty texts have no words; texts shorter than a window stay whole.
    A null id comes after all others.  Repeated rows of one id and text do not
    count as each other's repeats and get the same result.  Other columns are
    ignored.
    """
    keyed = _keys(docs, doc_id, text)
    ranges = (
        repeated_ranges(keyed, window_words)
        .groupBy("doc_key", "text_key")
        .agg(F.collect_list(F.struct("first", "last")).alias("ranges"))
    )
    id_type = keyed.schema["doc_id"].dataType.simpleString()
    last = "kept_sha256" if digest else "kept"

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, removed, kept = [], [], []
            for one, cut in zip(batch.column(1), batch.column(2), strict=True):
                n, gone, rest = kept_words(one.as_py(), cut.as_py())
                counts.append(n)
                removed.append(gone)
                kept.append(hashlib.sha256(rest).hexdigest() if digest else rest.decode())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                ["doc_id", "n_words", "n_removed", last],
            )

    joined = keyed.join(ranges, ["doc_key", "text_key"], "left").select("doc_id", "text", "ranges")
    return joined.mapInArrow(keep, f"doc_id {id_type}, n_words long, n_removed long, {last} string")


def passages_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's words, how many repeat an earlier passage, and a digest of the rest."""
    return remove_repeated_passages(spark.read.parquet(f"{tables_dir}/documents.parquet"), digest=True)

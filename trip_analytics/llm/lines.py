"""Drop lines that many documents share, such as menus, licences and notices.

Two Bloom filters tell which lines can repeat at all: one holds the lines seen once,
the other those seen again in a further document.  Each task fills a pair of its
own, and pairs are merged slice by slice.  Only lines found in the second filter
travel over the network, where their documents are counted exactly.  A false
positive sends a line in vain and never changes a result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trip_analytics.llm.links import stored
from trip_analytics.llm.words import NON_SPACE, TO_LOWER, span_hashes, text_chunks

#: Documents that must hold a line before it counts as common.
LEAST_DOCUMENTS = 10
#: Bits of a filter for each line, and the most bits it gets (32 MB).  A filter that
#: is full sends more lines to be counted, with the same result.
BITS_PER_LINE, MOST_BITS = 16, 1 << 28
#: Bits that are merged in one piece.
SLICE_BITS = 1 << 16
PROBES = 2
#: Base of the second hash; both together identify a line by 128 bits.
_SECOND_BASE = 0xD6E8FEB86659FD93

KEYED_LINES = "doc_id {id_type}, text_key long, line int, one long, two long, first_here boolean"


def line_spans(data: np.ndarray, text_starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each line's bytes without white space at its ends, and its text.

    A text has one line more than it has line feeds.
    """
    breaks = np.flatnonzero(data == 0x0A)
    texts = len(text_starts) - 1
    of_break = np.searchsorted(text_starts[:-1], breaks, "right") - 1
    after = np.arange(len(breaks)) + of_break + 1  # the line that a break begins
    starts, ends = np.empty(len(breaks) + texts, np.int64), np.empty(len(breaks) + texts, np.int64)
    first = np.arange(texts) + np.searchsorted(breaks, text_starts[:-1])
    starts[first], starts[after] = text_starts[:-1], breaks + 1
    ends[np.append(first[1:], len(starts)) - 1] = text_starts[1:]
    ends[after - 1] = breaks
    solid = np.flatnonzero(NON_SPACE[data])
    begin, stop = np.searchsorted(solid, starts), np.searchsorted(solid, ends)
    filled = stop > begin
    starts[filled], ends[filled] = solid[begin[filled]], solid[stop[filled] - 1] + 1
    ends[~filled] = starts[~filled]
    return starts, ends, np.repeat(np.arange(texts), np.diff(np.append(first, len(starts))))


def _keyed_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashes of every line that is not blank."""
    for batch in batches:
        for first, texts in text_chunks(batch.column(2)):
            offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
            buffer = texts.buffers()[2]
            data = TO_LOWER[np.frombuffer(buffer, np.uint8)[offsets[0] : offsets[-1]] if buffer else np.empty(0, np.uint8)]
            starts, ends, row = line_spans(data, offsets - offsets[0])
            number = np.arange(len(row)) - np.searchsorted(row, row)
            kept = ends > starts
            starts, ends, row, number = starts[kept], ends[kept], row[kept], number[kept]
            one, two = span_hashes(data, starts, ends), span_hashes(data, starts, ends, _SECOND_BASE)
            order = np.lexsort((number, two, one, row))
            again = (np.diff(row[order]) == 0) & (np.diff(one[order]) == 0) & (np.diff(two[order]) == 0)
            first_here = np.ones(len(row), bool)
            first_here[order[1:][again]] = False
            taken = pa.array(row + first)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(taken),
                    batch.column(1).take(taken),
                    pa.array(number.astype(np.int32)),
                    pa.array(one.view(np.int64)),
                    pa.array(two.view(np.int64)),
                    pa.array(first_here),
                ],
                ["doc_id", "text_key", "line", "one", "two", "first_here"],
            )


def _places(keys: np.ndarray, bits: int) -> list[np.ndarray]:
    """The bits of each key in a filter of ``bits`` bits, a power of two."""
    keys, size = keys.view(np.uint64), np.uint64(bits - 1)
    return [(keys >> np.uint64(32 * k) if k else keys) & size for k in range(PROBES)]


def _add(held: np.ndarray, keys: np.ndarray) -> None:
    for place in _places(keys, 8 * len(held)):
        np.bitwise_or.at(held, place >> np.uint64(3), np.uint8(1) << (place & np.uint64(7)).astype(np.uint8))


def _holds(held: np.ndarray, keys: np.ndarray) -> np.ndarray:
    found = np.ones(len(keys), bool)
    for place in _places(keys, 8 * len(held)):
        found &= (held[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & np.uint8(1) == 1
    return found


def repeated_filter(lines: DataFrame, bits: int) -> np.ndarray:
    """A Bloom filter of the keys ``one`` that stand in two rows of ``lines`` at least."""
    size = min(SLICE_BITS, bits) // 8
    schema = "slice int, once binary, twice binary"

    def pairs(table: dict[int, tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        for number, (once, twice) in table.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([number], pa.int32()), pa.array([once.tobytes()]), pa.array([twice.tobytes()])],
                ["slice", "once", "twice"],
            )

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, twice = np.zeros(bits // 8, np.uint8), np.zeros(bits // 8, np.uint8)
        for batch in batches:
            keys, counts = np.unique(batch.column(0).to_numpy(), return_counts=True)
            _add(twice, keys[(counts > 1) | _holds(once, keys)])
            _add(once, keys)
        once, twice = once.reshape(-1, size), twice.reshape(-1, size)
        yield from pairs({int(k): (once[k], twice[k]) for k in np.flatnonzero(once.any(1))})

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for number, *new in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                once, twice = (np.frombuffer(b, np.uint8) for b in new)
                if number in merged:  # what two tasks have seen once has been seen twice
                    before = merged[number]
                    once, twice = before[0] | once, before[1] | twice | (before[0] & once)
                merged[number] = once, twice
        yield from pairs(merged)

    filled = lines.select("one").mapInArrow(fill, schema)
    out = np.zeros((bits // 8 // size, size), np.uint8)
    for row in filled.repartition("slice").mapInArrow(merge, schema).select("slice", "twice").toLocalIterator():
        out[row["slice"]] = np.frombuffer(row["twice"], np.uint8)
    return out.ravel()


def drop_common_lines(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    least_documents: int = LEAST_DOCUMENTS,
    keep_first: bool = False,
) -> DataFrame:
    """Every text without the lines that ``least_documents`` documents or more hold.

    Lines are compared without white space at their ends and without regard to the
    case of A to Z; blank lines stay.  With ``keep_first`` the first such line stays, in the
    document with the smallest id.  At least two documents are asked for.  Returns one row per row of ``docs``: ``doc_id``,
    ``text`` (the lines left, unchanged), ``n_lines`` (before) and ``n_dropped``.

    A null text counts as empty, and an empty one has one blank line.  Each row counts as a
    document, so repeated rows count as often as they occur.  Other columns are ignored.
    """
    if least_documents < 2:
        raise ValueError("a line is common only if two documents hold it")
    spark = docs.sparkSession
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("text_key"), F.col(text).alias("text"))
    schema = KEYED_LINES.format(id_type=rows.schema["doc_id"].dataType.simpleString())
    lines = stored(rows.mapInArrow(_keyed_lines, schema), "lines")
    bits = min(MOST_BITS, 1 << max(10, (BITS_PER_LINE * lines.count()).bit_length()))
    repeated = spark.sparkContext.broadcast(repeated_filter(lines.where("first_here"), bits))

    def suspected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_holds(repeated.value, batch.column(3).to_numpy())))

    suspects = stored(lines.mapInArrow(suspected, schema), "repeated-lines")
    common = suspects.groupBy("one", "two").agg(
        F.count_if("first_here").alias("documents"), F.min(F.struct("doc_id", "text_key", "line")).alias("first")
    )
    common = stored(common.where(F.col("documents") >= least_documents), "common-lines")
    found = suspects.join(common, ["one", "two"])
    if keep_first:
        found = found.where(F.struct("doc_id", "text_key", "line") != F.col("first"))
    dropped = stored(found.groupBy("doc_id", "text_key").agg(F.collect_set("line").alias("dropped")), "dropped-lines")
    same = F.col("r.doc_id").eqNullSafe(F.col("d.doc_id")) & (F.col("r.text_key") == F.col("d.text_key"))
    # the lambda holds the split text, so that it is split once and not for each line
    left = F.transform(
        F.array(F.split("text", "\n", -1)),
        lambda every: F.array_join(
            F.transform(
                F.array_except(F.sequence(F.lit(0), F.size(every) - 1), F.col("dropped")), lambda line: F.get(every, line)
            ),
            "\n",
        ),
    )[0]
    whole = F.coalesce("text", F.lit(""))
    return (
        rows.alias("r")
        .join(dropped.alias("d"), same, "left")
        .select(
            "r.doc_id",
            F.when(F.col("dropped").isNull(), whole).otherwise(left).alias("text"),
            F.size(F.split(whole, "\n", -1)).cast("long").alias("n_lines"),
            F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
        )
    )


def documents_without_common_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines dropped from every document, and a digest of those left."""
    kept = drop_common_lines(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))

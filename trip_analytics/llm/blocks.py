"""Search blocks of records with streams of queries.

A block is a part of the records that one task can hold.  The records of a block
arrive first and are indexed, then the queries sent to it stream past the index.  So
neither the number of records nor that of queries is bound by a task's memory, and
no side is broadcast.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Answers a piece of the queries.
Search = Callable[[pa.Table], pa.RecordBatch]
#: Queries that are answered together at most.
QUERIES_AT_ONCE = 1024


def search_in_blocks(
    records: DataFrame, queries: DataFrame, blocks: int, index: Callable[[pa.Table], Search], schema: str
) -> DataFrame:
    """Run every query of ``queries`` against the records of its block.

    Both sides have a column ``block`` (long, not null), below ``blocks`` in number; other
    columns may differ.  ``index`` takes the records of a block and returns its search.
    """
    both = records.withColumn("asks", F.lit(False)).unionByName(
        queries.withColumn("asks", F.lit(True)), allowMissingColumns=True
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, held, search = None, [], None
        for batch in batches:
            number = batch.column("block").to_numpy()
            asks = batch.column("asks").to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero((np.diff(number) != 0) | (np.diff(asks) != 0)) + 1
            for first, last in zip([0, *cuts], [*cuts, len(number)], strict=True):
                if first == last:
                    continue
                if number[first] != block:
                    block, held, search = number[first], [], None
                piece = batch.slice(first, last - first)
                if not asks[first]:
                    held.append(piece)
                    continue
                if held:
                    search, held = index(pa.Table.from_batches(held)), []
                if search:
                    for k in range(0, len(piece), QUERIES_AT_ONCE):
                        yield search(pa.Table.from_batches([piece.slice(k, QUERIES_AT_ONCE)]))

    # a fixed number, since small blocks take long too and should not be put together
    dealt = both.repartition(max(1, 2 * blocks), "block").sortWithinPartitions("block", "asks")
    return dealt.mapInArrow(run, schema)


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its count."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - counts), counts)


def lists(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The values of a list column in one array, and where each list starts in it (with the end)."""
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(), np.append(0, np.cumsum(flat.value_lengths().to_numpy()))


class Best:
    """The best finds of several queries so far: higher scores first, then smaller ids."""

    #: Score of a place that nothing fills; true scores are higher.
    NONE = -(1 << 62)

    def __init__(self, queries: int, size: int):
        self.scores = np.full((queries, size), self.NONE, np.int64)
        self.ids = np.full((queries, size), np.iinfo(np.int64).max, np.int64)

    def least(self, queries: np.ndarray) -> np.ndarray:
        """The lowest score that can still enter; an equal one needs a smaller id."""
        return self.scores[queries, -1]

    def add(self, queries: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Offer records ``ids`` with a score for each query, ``NONE`` where one is no find."""
        worth = ((scores > self.NONE) & (scores >= self.least(queries)[:, None])).any(1)
        queries, scores = queries[worth], scores[worth]
        if not len(queries):
            return
        scores = np.concatenate([self.scores[queries], scores], 1)
        ids = np.concatenate([self.ids[queries], np.broadcast_to(ids, (len(queries), len(ids)))], 1)
        order = np.lexsort((ids, -scores), axis=-1)[:, : self.scores.shape[1]]
        self.scores[queries] = np.take_along_axis(scores, order, 1)
        self.ids[queries] = np.take_along_axis(ids, order, 1)

    def found(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query, id and score of every find."""
        query, place = np.nonzero(self.scores > self.NONE)
        return query, self.ids[query, place], self.scores[query, place]

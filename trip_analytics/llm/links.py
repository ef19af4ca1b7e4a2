"""Links between similar records that meet in buckets, and their groups.

Similarity joins differ in how they find buckets and compare records.  What
they share is here: cutting large buckets into cells of bounded size, judging
every pair in one bucket only, connecting the links found, and reporting them
per record.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trip_analytics.storage import new_location

#: Records of one bucket that are compared in one piece; a cell holds two such blocks.
BLOCK_ROWS = 512
#: Pairs that are looked at together.
PAIRS_AT_ONCE = 1 << 19

#: Takes a table of records and returns what tells which pairs of its rows are linked.
Judge = Callable[[np.ndarray, np.ndarray], np.ndarray]
Prepare = Callable[[pa.Table], Judge]


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write an intermediate table to the shared folder and read it back.

    Reading it costs no recomputation, also after an executor is lost, and both
    sides of a later join are then shuffled, so that Spark can split hot keys.
    """
    path = new_location(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def shared_buckets(members: DataFrame) -> DataFrame:
    """``members`` (bucket, node) of buckets with more than one node, and their number ``n``."""
    counts = stored(members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1"), "bucket-sizes")
    return members.join(counts, "bucket")


def _pairs(ends: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of all pairs within runs of rows; ``ends`` gives each row the end of its run."""
    rows = np.arange(len(ends))
    partners = ends - rows - 1
    total = np.cumsum(partners)
    first = 0
    while first < len(ends):
        last = max(first + 1, int(np.searchsorted(total, total[first] - partners[first] + PAIRS_AT_ONCE, "right")))
        some = partners[first:last]
        left = np.repeat(rows[first:last], some)
        yield left, left + 1 + np.arange(len(left)) - np.repeat(np.cumsum(some) - some, some)
        first = last


def _linked(cells: pa.Table, prepare: Prepare) -> pa.RecordBatch:
    """For each record of whole cells: the weight linked to it, and the smallest node it reaches there."""
    bucket, cell, block = (cells[c].to_numpy() for c in ("bucket", "cell", "block"))
    blocks, nodes, weights = (cells[c].to_numpy() for c in ("blocks", "node", "weight"))
    starts = np.flatnonzero(np.append(True, (np.diff(bucket) != 0) | (np.diff(cell) != 0)))
    ends = np.repeat(np.append(starts[1:], len(bucket)), np.diff(np.append(starts, len(bucket))))
    one_block = cell // blocks == cell % blocks
    judge, found = prepare(cells), []
    for left, right in _pairs(ends):
        due = one_block[left] | (block[left] != block[right])
        left, right = left[due], right[due]
        linked = judge(left, right)
        found.append((left[linked], right[linked]))
    left, right = (np.concatenate([f[k] for f in found]) for k in (0, 1))
    links, least = np.zeros(len(nodes), np.int64), nodes.copy()
    np.add.at(links, left, weights[right])
    np.add.at(links, right, weights[left])
    while len(left):
        before = least.copy()
        np.minimum.at(least, left, before[right])
        np.minimum.at(least, right, before[left])
        if (least == before).all():
            break
    held = links > 0
    return pa.RecordBatch.from_arrays(
        [pa.array(bucket[held]), pa.array(nodes[held]), pa.array(links[held]), pa.array(least[held])],
        ["bucket", "node", "links", "least"],
    )


def first_meeting(records: pa.Table) -> Judge:
    """Accepts a pair only in the smallest bucket that both records are in, by their ``buckets``."""
    lists = records["buckets"].combine_chunks()
    sizes = np.diff(lists.offsets.to_numpy())
    rows = np.repeat(np.arange(len(records)), sizes)
    ids = lists.flatten().to_numpy()
    current = records["bucket"].to_numpy()
    smaller = ids < current[rows]
    rows, ids = rows[smaller], ids[smaller]
    table = np.full((len(records), np.bincount(rows, minlength=1).max(initial=0)), np.iinfo(np.int64).max)
    firsts = np.searchsorted(rows, np.arange(len(records)))
    table[rows, np.arange(len(rows)) - firsts[rows]] = ids

    def judge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        met = np.zeros(len(left), bool)
        for a in range(table.shape[1]):
            one = table[left, a]
            for b in range(table.shape[1]):
                met |= (one == table[right, b]) & (one < current[left])
        return ~met

    return judge


def links_in_buckets(members: DataFrame, records: DataFrame, prepare: Prepare, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Compare all records that share a bucket.

    ``members`` holds distinct (bucket, node) with the bucket's size ``n``, and
    ``records`` one row per node: ``node``, ``weight`` and what ``prepare`` reads.
    Buckets of more than ``block_rows`` nodes are cut into blocks, and every pair
    of blocks is a cell of its own.  Returns rows of ``bucket``, ``node``, ``links`` (weight of
    the nodes linked to it in some cells) and ``least`` (a node of its group, the
    smallest reached there).  What ``prepare`` returns must accept each pair in one bucket only.
    """
    blocks = F.ceil(F.col("n") / block_rows).cast("long")
    cells = members.select(
        "bucket", "node", blocks.alias("blocks"), F.pmod(F.xxhash64("node"), blocks).alias("block")
    ).withColumn(
        "cell",
        F.explode(
            F.transform(
                F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1),
                lambda other: F.least("block", other) * F.col("blocks") + F.greatest("block", other),
            )
        ),
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None  # a cell may go on in the next batch
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = table if rest is None else pa.concat_tables([rest, table])
            bucket, cell = table["bucket"].to_numpy(), table["cell"].to_numpy()
            cut = int(np.argmax((bucket == bucket[-1]) & (cell == cell[-1]))) if len(table) else 0
            if cut:
                yield _linked(table.slice(0, cut), prepare)
            rest = table.slice(cut)
        if rest is not None and len(rest):
            yield _linked(rest, prepare)

    full = cells.join(records, "node").repartition("bucket", "cell").sortWithinPartitions("bucket", "cell")
    return full.mapInArrow(compare, "bucket long, node long, links long, least long")


def groups_of(edges: DataFrame) -> DataFrame:
    """The smallest node that each node is connected to: ``node``, ``root``.

    ``edges`` holds (node, least) with ``least`` <= ``node``; nodes that are nowhere
    the larger end are their own root and not listed.  First every node keeps its
    smallest neighbour and passes the others on to it, until each has one; then
    these trees are flattened by following two steps at once.
    """
    edges = stored(edges.where("node > least").select("node", "least").distinct(), "edges")
    while edges.groupBy("node").count().where("count > 1").limit(1).count():
        lowest = edges.withColumn("lowest", F.min("least").over(Window.partitionBy("node")))
        passed = lowest.where("least > lowest").select(F.col("least").alias("node"), F.col("lowest").alias("least"))
        kept = lowest.select("node", F.col("lowest").alias("least"))
        edges = stored(kept.unionByName(passed).distinct(), "edges")
    while True:
        above = edges.select(F.col("node").alias("least"), F.col("least").alias("next"))
        jumped = stored(edges.join(above, "least", "left"), "edges")
        edges = jumped.select("node", F.coalesce("next", "least").alias("least"))
        if not jumped.where("next IS NOT NULL").limit(1).count():
            return edges.select("node", F.col("least").alias("root"))


def with_groups(rows: DataFrame, nodes: DataFrame, links: DataFrame, row_id: str) -> DataFrame:
    """Report links and groups for each row.

    ``rows`` holds ``row_id``, ``node`` (null if it can't be linked) and other columns,
    ``nodes`` one row per node with its ``weight`` in rows and smallest row id
    ``first_id``, and ``links`` is what :func:`links_in_buckets` found.  Returns the
    columns of ``rows`` but ``node``, and ``n_links`` (other rows linked, copies
    included), ``component_id`` (the smallest id in the group, its own for a row
    without links), ``kept`` (whether that is the row) and ``root``, a number of the
    group (null for a row that can't be linked).
    """
    links = stored(links, "links")
    totals = links.groupBy("node").agg(F.sum("links").alias("links"))
    placed = stored(
        nodes.select("node", "weight", "first_id")
        .join(totals, "node", "left")
        .join(groups_of(links.select("node", "least")), "node", "left")
        .withColumn("root", F.coalesce("root", "node")),
        "placed",
    )
    firsts = stored(placed.groupBy("root").agg(F.min("first_id").alias("component_id")), "groups")
    reported = stored(
        placed.join(firsts, "root").select(
            "node", "root", (F.col("weight") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), "component_id"
        ),
        "reported",
    )
    others = [c for c in rows.columns if c != "node"]
    found = rows.join(reported, "node", "left")
    component = F.when(F.col("node").isNull(), F.col(row_id)).otherwise(F.col("component_id"))
    return found.select(
        *others,
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.col(row_id).eqNullSafe(component).alias("kept"),
        "root",
    )

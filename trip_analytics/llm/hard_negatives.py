"""Hard negatives for contrastive training: close vectors with another label.

Vectors are kept in a multiway hyperplane tree.  A node has several split points, and
each vector belongs to the nearest one.  Every split point stores how near and how
far the vectors of each sibling subtree are from it.  A search asks for vectors in a
window of scores, which is an annulus around the anchor; a subtree whose stored
ranges don't meet the annulus holds none of them and is left out.  What remains is
compared exactly.

The root of the tree is spread over the cluster: its subtrees, the cells, are cut into
blocks that a task can hold, and each task grows the tree below for its block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trip_analytics.llm.blocks import Best, Search, lists, search_in_blocks
from trip_analytics.llm.links import stored

#: Components are multiplied by this and rounded down, which makes scores whole numbers.
SCALE = 256
#: Positives of an anchor, negatives of each positive, and their scores in percent of it.
POSITIVES, NEGATIVES, LEAST_PERCENT, MOST_PERCENT = 5, 10, 30, 90
#: Vectors of a cell that are aimed at, cells at most, and vectors that one task holds.
CELL_ROWS, MOST_CELLS, BLOCK_ROWS = 4096, 256, 1 << 16
#: Vectors from which the root's split points are chosen.
SAMPLE_ROWS = 4096
#: Split points of a node inside a block, and vectors that are compared without a node.
FANOUT, LEAF_ROWS = 8, 256
#: Products of longer vectors would not be exact.
MOST_SQUARED_LENGTH = 2.0**52
#: Bounds of a window that is open on that side.
LOWEST, HIGHEST = -(1 << 53), 1 << 53


def distances(rows: np.ndarray, points: np.ndarray) -> np.ndarray:
    squared = (rows**2).sum(1)[:, None] + (points**2).sum(1) - 2 * (rows @ points.T)
    return np.sqrt(np.maximum(squared, 0))


def split_points(candidates: np.ndarray, count: int) -> np.ndarray:
    """Up to ``count`` different candidates that lie far from each other, chosen one by one."""
    chosen, nearest = [0], distances(candidates, candidates[:1])[:, 0]
    while len(chosen) < count and nearest.max() > 0:
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, distances(candidates, candidates[chosen[-1:]])[:, 0])
    return candidates[chosen]


class Split:
    """Split points with the range of distances from each to each subtree's vectors."""

    def __init__(self, points: np.ndarray):
        self.points, n = points, len(points)
        self.near, self.far = np.full((n, n), np.inf), np.full((n, n), -np.inf)
        #: Range of the squared lengths in each subtree.
        self.short, self.long = np.full(n, np.inf), np.full(n, -np.inf)

    def place(self, rows: np.ndarray) -> np.ndarray:
        """The subtree of each row; its ranges are widened by them."""
        apart, lengths = distances(rows, self.points), (rows**2).sum(1)
        own = apart.argmin(1)
        for k in np.unique(own):
            inside = apart[own == k]
            self.near[:, k], self.far[:, k] = np.minimum(self.near[:, k], inside.min(0)), np.maximum(self.far[:, k], inside.max(0))
            held = lengths[own == k]
            self.short[k], self.long[k] = min(self.short[k], held.min()), max(self.long[k], held.max())
        return own

    def reached(self, anchors: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """For each anchor and subtree, whether it may hold a score from ``low`` to ``high``."""
        apart, length = distances(anchors, self.points), (anchors**2).sum(1)[:, None]
        # a score fixes the distance, given both lengths
        outer = length + self.long - 2.0 * low[:, None]
        inner = np.sqrt(np.maximum(length + np.where(np.isinf(self.short), 0, self.short) - 2.0 * high[:, None], 0))
        possible = (outer >= 0) & (self.long >= 0)
        outer = np.sqrt(np.maximum(outer, 0))
        slack = 1e-6 * (1 + apart.max() + np.sqrt(max(0, self.long.max())))
        for k in range(len(self.points)):
            mine = apart[:, k, None]
            possible &= self.near[k] <= mine + outer + slack
            possible &= self.far[k] >= np.maximum(mine - outer, inner - mine) - slack
        return possible


class Tree:
    """The tree below one block of a cell."""

    def __init__(self, records: pa.Table):
        values, starts = lists(records["vector"])
        self.rows = values.reshape(len(records), -1) if len(values) else np.zeros((len(records), 0))
        self.ids, self.labels = records["id"].to_numpy(), records["label"].to_numpy()
        #: A node is a leaf's row numbers, or a split and its subtrees.
        self.root: list = [np.arange(len(records)), None, []]
        open_nodes = [self.root]
        while open_nodes:
            node = open_nodes.pop()
            held = node[0]
            if len(held) <= LEAF_ROWS:
                continue
            step = max(1, len(held) // (8 * FANOUT))
            split = Split(split_points(self.rows[held[::step]], FANOUT))
            own = split.place(self.rows[held])
            parts = [held[own == k] for k in range(len(split.points))]
            if len(parts) == 1:  # the candidates are all equal: halves, which have the same ranges
                half = len(held) // 2
                split, parts = None, [held[:half], held[half:]]
            node[:] = None, split, [[part, None, []] for part in parts]
            open_nodes += node[2]

    def search(self, anchors: pa.Table, count: int) -> Best:
        values, _ = lists(anchors["vector"])
        vectors = values.reshape(len(anchors), -1)
        ids, labels, alike = (anchors[c].to_numpy() for c in ("id", "label", "alike"))
        low, high = anchors["low"].to_numpy(), anchors["high"].to_numpy()
        best = Best(len(anchors), count)
        stack = [(self.root, np.arange(len(anchors)))]
        while stack:
            (held, split, children), asks = stack.pop()
            if held is not None:
                if not len(held) or not len(asks):
                    continue
                scores = (vectors[asks] @ self.rows[held].T).astype(np.int64)
                fits = (labels[asks][:, None] == self.labels[held]) == alike[asks][:, None].astype(bool)
                fits &= (scores >= low[asks][:, None]) & (scores <= high[asks][:, None]) & (ids[asks][:, None] != self.ids[held])
                best.add(asks, np.where(fits, scores, Best.NONE), self.ids[held])
                continue
            if split is None:
                stack += [(child, asks) for child in children]
                continue
            reached = split.reached(vectors[asks], np.maximum(low[asks], best.least(asks)), high[asks])
            stack += [(child, asks[reached[:, k]]) for k, child in enumerate(children)]
        return best


def _root(rows: DataFrame, count: int) -> Split:
    """Split points of the root from a bounded sample, with ranges over all rows."""
    sample = rows.select("vector").orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS).toArrow()["vector"]
    cells = min(MOST_CELLS, math.ceil(count / CELL_ROWS))
    root = Split(split_points(lists(sample)[0].reshape(len(sample), -1), cells))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = Split(root.points)
        for batch in batches:
            part.place(lists(batch.column(0))[0].reshape(len(batch), -1))
        point, cell = np.nonzero(part.far >= 0)
        yield pa.RecordBatch.from_arrays(
            [pa.array(x) for x in (point, cell, part.near[point, cell], part.far[point, cell], part.short[cell], part.long[cell])],
            ["point", "cell", "near", "far", "short", "long"],
        )

    parts = rows.select("vector").mapInArrow(measure, "point long, cell long, near double, far double, short double, long double")
    ranges = parts.groupBy("point", "cell").agg(F.min("near"), F.max("far"), F.min("short"), F.max("long"))
    for point, cell, near, far, short, long in ranges.toLocalIterator():
        root.near[point, cell], root.far[point, cell], root.short[cell], root.long[cell] = near, far, short, long
    return root


class SpreadTree:
    """A tree whose root's subtrees are stored as blocks on the cluster."""

    def __init__(self, rows: DataFrame, count: int):
        root = self.root = _root(rows, count)

        def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                cell = distances(lists(batch.column("vector"))[0].reshape(len(batch), -1), root.points).argmin(1)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell)], [*batch.schema.names, "cell"])

        self.rows = stored(rows.mapInArrow(place, "id long, label long, vector array<double>, cell long"), "cells")
        sizes = np.zeros(len(root.points), np.int64)
        for cell, size in self.rows.groupBy("cell").count().toLocalIterator():
            sizes[cell] = size
        blocks = np.maximum(1, -(-sizes // BLOCK_ROWS))
        self.blocks = int(blocks.sum())
        #: First block and number of blocks of a column ``cell``.
        first = F.array(*[F.lit(int(x)).cast("long") for x in np.cumsum(blocks) - blocks])
        many = F.array(*[F.lit(int(x)).cast("long") for x in blocks])
        self.first, self.many = F.get(first, F.col("cell")), F.get(many, F.col("cell"))

    def nearest(self, windows: DataFrame, count: int) -> DataFrame:
        """The ``count`` highest scores in each window: ``anchor_id``, ``window``, ``rank``, ``found_id``, ``score``.

        A window has ``id``, ``window``, ``vector`` and ``label`` of its anchor, ``alike`` (whether labels
        must be equal or differ) and the bounds ``low`` and ``high``.  The anchor's own cell is searched
        first; what it holds raises the lower bound for all others.
        """
        windows = stored(windows, "windows")
        home = stored(self._search(windows, count, at_home=True), "found-at-home")
        order = Window.partitionBy("anchor_id", "window").orderBy(F.col("score").desc(), "found_id")
        at_least = (
            home.withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") == count)
            .select(F.col("anchor_id").alias("id"), "window", F.col("score").alias("reached"))
        )
        raised = windows.join(at_least, ["id", "window"], "left").withColumn("low", F.greatest("low", "reached")).drop("reached")
        every = home.unionByName(self._search(raised, count, at_home=False))
        return every.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)

    def _search(self, windows: DataFrame, count: int, at_home: bool) -> DataFrame:
        root = self.root
        names = ["id", "window", "vector", "label", "alike", "low", "high"]

        def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                vectors = lists(batch.column("vector"))[0].reshape(len(batch), -1)
                home = distances(vectors, root.points).argmin(1)
                if at_home:
                    row, cell = np.arange(len(batch)), home
                else:
                    reached = root.reached(vectors, batch.column("low").to_numpy(), batch.column("high").to_numpy())
                    reached[np.arange(len(batch)), home] = False
                    row, cell = np.nonzero(reached)
                for k in range(0, len(row), 4096):
                    sent = batch.take(pa.array(row[k : k + 4096]))
                    yield pa.RecordBatch.from_arrays([*sent.columns, pa.array(cell[k : k + 4096])], [*names, "cell"])

        schema = "id long, window long, vector array<double>, label long, alike boolean, low long, high long, cell long"
        routed = windows.select(names).mapInArrow(route, schema)
        asked = routed.withColumn("block", F.explode(F.sequence(self.first, self.first + self.many - 1))).drop("cell")
        records = self.rows.withColumn("block", self.first + F.pmod(F.xxhash64("id"), self.many)).drop("cell")

        def index(block: pa.Table) -> Search:
            tree = Tree(block)

            def search(anchors: pa.Table) -> pa.RecordBatch:
                query, ids, scores = tree.search(anchors, count).found()
                asking = [anchors[c].to_numpy()[query] for c in ("id", "window")]
                return pa.RecordBatch.from_arrays(
                    [pa.array(x) for x in (*asking, ids, scores)], ["anchor_id", "window", "found_id", "score"]
                )

            return search

        return search_in_blocks(records, asked, self.blocks, index, "anchor_id long, window long, found_id long, score long")


def hard_negatives(
    vectors: DataFrame,
    anchor: Column,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    least_percent: int = LEAST_PERCENT,
    most_percent: int = MOST_PERCENT,
) -> DataFrame:
    """For each anchor and each of its positives, close vectors with another label.

    ``anchor`` tells which rows are anchors.  An anchor's positives are the rows of its label
    with the highest scores.  A negative scores between ``least_percent`` and ``most_percent``
    of the positive, so that it is hard but hardly a mislabelled positive.  The score is the
    inner product of the vectors after scaling to whole numbers; equal scores are ordered
    by id.  Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``.  The search is exact.

    Rows with a null id or label, and vectors that are null, hold a null or non-finite
    component or are too long for exact products (2**18 in unscaled length) take no part,
    nor do those with another number of components than most.  Of rows that repeat an id, the one with the
    smallest label and vector counts.  A positive score below 0 has no negatives.  Other columns are ignored.
    """
    value = F.col(vector).cast("array<double>")
    rows = vectors.select(
        F.col(vec_id).cast("long").alias("id"), F.col(label).cast("long").alias("label"), value.alias("vector"),
        F.coalesce(anchor, F.lit(False)).alias("anchor"),
    )
    squared = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x * SCALE * SCALE)
    usable = F.col("id").isNotNull() & F.col("label").isNotNull() & (squared < MOST_SQUARED_LENGTH)
    whole = F.transform("vector", lambda x: F.floor(x * SCALE).cast("double"))
    rows = rows.where(usable).withColumn("vector", whole)
    one = F.min(F.struct("label", "vector", "anchor")).alias("row")
    rows = stored(rows.groupBy("id").agg(one).select("id", "row.*"), "vectors")
    sizes = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.col("count").desc(), "size").first()
    if sizes:
        rows = rows.where(F.size("vector") == sizes["size"])
    else:
        sizes = {"count": 0}
    columns = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    if not sizes["count"] or not sizes["size"]:
        return vectors.sparkSession.createDataFrame([], columns)
    tree = SpreadTree(rows.drop("anchor"), sizes["count"])

    anchors = rows.where("anchor").drop("anchor")
    any_score = {"window": F.lit(0).cast("long"), "alike": F.lit(True), "low": F.lit(LOWEST), "high": F.lit(HIGHEST)}
    closest = stored(tree.nearest(anchors.withColumns(any_score), positives), "positives")
    positive = closest.where("score >= 0").select(F.col("anchor_id").alias("id"), F.col("found_id").alias("window"), "score")
    window = {
        "alike": F.lit(False),
        "low": F.expr(f"({least_percent} * score + 99) div 100"),
        "high": F.expr(f"{most_percent} * score div 100"),
    }
    found = tree.nearest(anchors.join(positive, "id").withColumns(window).drop("score"), negatives)
    scores = closest.select("anchor_id", F.col("found_id").alias("window"), F.col("score").alias("positive_score"))
    return found.join(scores, ["anchor_id", "window"]).select(
        "anchor_id", F.col("window").alias("positive_id"), "rank",
        F.col("found_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"),
    )


def embedding_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives of every hundredth stored embedding, with every seventh label moved on by one."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(vectors.withColumn("label", moved), F.col("vec_id") % 100 == 0)

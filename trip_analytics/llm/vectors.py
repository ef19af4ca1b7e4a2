"""Near-duplicate embeddings by counting collisions in one-dimensional projections.

Similar vectors lie close together in almost every one-dimensional projection.
Sorting the projections of one vector shows where it lies far out; vectors that
share several of their most extreme projections meet in a bucket.  There, a
vector's window in each projection is centred on it, the windows that another
vector falls into are counted, and pairs with enough collisions are verified by
their exact cosine.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trip_analytics.llm.links import Judge, Prepare, links_in_buckets, shared_buckets, stored, with_groups

LEAST_COSINE = 0.95
#: So many of a vector's most extreme projections name a bucket.
SHARED = 3
#: Numbers of projections, and how many of the most extreme ones are kept of each vector.
#: In each row, two vectors at cosine 0.95 share ``SHARED`` of them in 99 % of cases.
SCHEMES = ((128, 7), (256, 8), (512, 9), (1024, 9), (2048, 10), (4096, 10), (8192, 11))
#: Unrelated vectors that a vector may be compared with on average.
CHANCE_MEETINGS = 40
#: Projections that are held at once.
PROJECTIONS_AT_ONCE = 1 << 22
#: Projections in which collisions are counted.
COUNTED = 16
#: Share of pairs at the least cosine that may miss the count.
MISSED = 0.001

NODE_SCHEMA = "node long, weight long, first_id long, vector array<double>, ends array<short>, buckets array<long>"


def _projections(dimensions: int, count: int, seed: int) -> np.ndarray:
    return np.random.default_rng([seed, dimensions]).normal(size=(dimensions, count))


def window_and_count(cosine: float) -> tuple[float, int]:
    """Half a window's width, and the collisions that all but ``MISSED`` pairs at ``cosine`` reach."""
    spread = math.sqrt(2 - 2 * cosine)  # of the difference of two projections
    inside = math.erf(2 / math.sqrt(2))  # within two spreads
    missed, least = 0.0, 0
    while True:
        missed += math.comb(COUNTED, least) * inside**least * (1 - inside) ** (COUNTED - least)
        if missed > MISSED:
            return 2 * spread, least
        least += 1


def scheme_for(vectors: int) -> tuple[int, int]:
    """The fewest projections, and extremes kept, with which so many vectors seldom meet by chance."""
    for directions, extremes in SCHEMES:
        if vectors * math.comb(extremes, SHARED) ** 2 <= CHANCE_MEETINGS * math.comb(2 * directions, SHARED):
            break
    return directions, extremes


def extreme_ends(vectors: np.ndarray, directions: int, extremes: int) -> np.ndarray:
    """Sorted numbers of the ends at which each vector lies farthest out; a projection has two ends."""
    lines = _projections(vectors.shape[1], directions, 1)
    found = [np.empty((0, extremes), np.int64)]
    rows = max(1, PROJECTIONS_AT_ONCE // directions)
    for first in range(0, len(vectors), rows):
        far = vectors[first : first + rows] @ lines
        ends = np.argpartition(-np.abs(far), extremes, axis=1)[:, :extremes]
        found.append(np.sort(ends + directions * (np.take_along_axis(far, ends, 1) < 0), axis=1))
    return np.concatenate(found)


def _buckets(ends: np.ndarray, directions: int, dimensions: int) -> np.ndarray:
    """The buckets of each vector: any ``SHARED`` of its ends, as one number together with the dimensions."""
    buckets = []
    for chosen in combinations(range(ends.shape[1]), SHARED):
        number = np.full(len(ends), dimensions, np.int64)
        for k in chosen:
            number = number * (2 * directions) + ends[:, k]
        buckets.append(number)
    return np.stack(buckets, 1)


def _lists(values: np.ndarray) -> pa.Array:
    return pa.FixedSizeListArray.from_arrays(pa.array(values.ravel()), values.shape[1]).cast(
        pa.list_(pa.from_numpy_dtype(values.dtype))
    )


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    return (column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column).flatten().to_numpy().reshape(len(column), -1)


def _preparing(directions: int, extremes: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Scales vectors to length one and adds their extreme ends and buckets."""

    def prepare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pa.Table.from_batches([batch])
            sizes = table["vector"].combine_chunks().value_lengths().to_numpy()
            for size in np.unique(sizes):
                part = table.filter(pa.array(sizes == size))
                raw = _matrix(part["vector"])
                raw = raw / np.abs(raw).max(1, keepdims=True)
                unit = raw / np.linalg.norm(raw, axis=1, keepdims=True)
                ends = extreme_ends(unit, directions, extremes)
                kept = [part[c].combine_chunks() for c in ("node", "weight", "first_id")]
                yield pa.RecordBatch.from_arrays(
                    [*kept, _lists(unit), _lists(ends.astype(np.int16)), _lists(_buckets(ends, directions, int(size)))],
                    ["node", "weight", "first_id", "vector", "ends", "buckets"],
                )

    return prepare


def _comparison(least_cosine: float, directions: int) -> Prepare:
    half, enough = window_and_count(least_cosine)

    def prepare(records: pa.Table) -> Judge:
        ends = _matrix(records["ends"])
        last = records["bucket"].to_numpy() % (2 * directions)
        # the vectors of one bucket have equal lengths, those of a table need not
        lists = records["vector"].combine_chunks()
        sizes = lists.value_lengths().to_numpy()
        place, vectors, lines = np.zeros(len(sizes), np.int64), {}, {}
        for size in np.unique(sizes).tolist():
            rows = np.flatnonzero(sizes == size)
            place[rows] = np.arange(len(rows))
            vectors[size] = _matrix(lists.take(pa.array(rows)))
            lines[size] = vectors[size] @ _projections(size, COUNTED, 2)

        def judge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            linked = np.zeros(len(left), bool)
            for size, own in vectors.items():
                pairs = np.flatnonzero(sizes[left] == size)
                one, two = place[left[pairs]], place[right[pairs]]
                pairs = pairs[(np.abs(lines[size][one] - lines[size][two]) <= half).sum(1) >= enough]
                # a pair belongs to the bucket of the lowest ends that it shares
                mine, other = ends[left[pairs]], ends[right[pairs]]
                shared = sum((mine == other[:, k : k + 1]).sum(1) * (other[:, k] <= last[left[pairs]]) for k in range(ends.shape[1]))
                pairs = pairs[shared == SHARED]
                one, two = place[left[pairs]], place[right[pairs]]
                linked[pairs] = np.einsum("ij,ij->i", own[one], own[two]) >= least_cosine
            return linked

        return judge

    return prepare


def near_duplicate_vectors(
    vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", least_cosine: float = LEAST_COSINE
) -> DataFrame:
    """Link vectors whose cosine is at least ``least_cosine``, in double precision.

    Returns one row per input row: ``vec_id``, ``n_links`` (other rows linked to it
    directly), ``component_id`` (the smallest id it reaches over links) and ``kept``
    (whether that is its own).  Equal vectors are compared once and count as often
    as they occur.  A vector that is null, empty, zero, or holds null or non-finite
    components links with nothing, nor do vectors of different lengths.  Rows may
    repeat an id; a null id is never the smallest.  Other columns are ignored.
    """
    value = F.col(vector).cast("array<double>")
    finite = F.forall(value, lambda x: F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False)))
    usable = finite & F.exists(value, lambda x: x != 0)
    rows = vectors.select(
        F.col(vec_id).cast("long").alias("vec_id"), value.alias("vector"), F.when(usable, F.xxhash64(value)).alias("node")
    )
    distinct = (
        rows.where("node IS NOT NULL")
        .groupBy("node")
        .agg(F.count("*").alias("weight"), F.min("vec_id").alias("first_id"), F.first("vector").alias("vector"))
        .select("node", "weight", "first_id", "vector")
    )
    directions, extremes = scheme_for(vectors.count())
    nodes = stored(distinct.mapInArrow(_preparing(directions, extremes), NODE_SCHEMA), "vectors")
    members = shared_buckets(nodes.select(F.explode("buckets").alias("bucket"), "node"))
    records = nodes.select("node", "weight", "vector", "ends")
    links = links_in_buckets(members, records, _comparison(least_cosine, directions))
    return with_groups(rows.drop("vector"), nodes, links, "vec_id").drop("root")


def embedding_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all stored embeddings."""
    return near_duplicate_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))

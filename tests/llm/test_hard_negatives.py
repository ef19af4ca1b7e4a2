"""Hard negatives against scoring all rows for every anchor."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from trip_analytics.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


def brute_force(rows, is_anchor):
    usable = [
        (i, label, [math.floor(256 * x) for x in v])
        for i, v, label in rows
        if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)
    ]
    ids, labels = (np.array([r[k] for r in usable], np.int64) for k in (0, 1))
    vectors = np.array([r[2] for r in usable], np.int64)
    out = []
    for a in np.flatnonzero([is_anchor(int(i)) for i in ids]):
        scores = vectors @ vectors[a]
        ranked = np.lexsort((ids, -scores))
        ranked = ranked[ranked != a]
        positives = ranked[labels[ranked] == labels[a]][:5]
        others = ranked[labels[ranked] != labels[a]]
        for p in positives:
            s = scores[p]
            fits = others[(30 * s <= 100 * scores[others]) & (100 * scores[others] <= 90 * s)][:10]
            out += [(ids[a], ids[p], k, ids[n], s, scores[n]) for k, n in enumerate(fits, 1)]
    return sorted(tuple(map(int, r)) for r in out)


def found(spark, rows, every):
    vectors = spark.createDataFrame([(*r, "taken") for r in rows], SCHEMA).repartition(3)
    return sorted(map(tuple, hard_negatives.hard_negatives(vectors, F.col("vec_id") % every == 0).collect()))


def clustered(seed, count, dimensions):
    draw = np.random.default_rng(seed)
    centres = draw.normal(size=(12, dimensions))
    near = centres[draw.integers(0, 12, count)] + draw.normal(scale=0.3, size=(count, dimensions))
    near[: count // 4] = near[0]  # a large group of equal vectors
    return [(int(i), v.tolist(), int(k)) for i, v, k in zip(draw.permutation(count), near, draw.integers(0, 4, count), strict=True)]


@pytest.mark.parametrize("dimensions", [2, 16])
def test_random_vectors(spark, monkeypatch, dimensions):
    # small cells, blocks and leaves, so that all parts of the tree take part
    for name, size in {"CELL_ROWS": 200, "BLOCK_ROWS": 150, "LEAF_ROWS": 16, "FANOUT": 4}.items():
        monkeypatch.setattr(hard_negatives, name, size)
    rows = [(i, np.float32(v).tolist(), k) for i, v, k in clustered(dimensions, 1500, dimensions)]
    got = found(spark, rows, 40)
    assert got == brute_force(rows, lambda i: i % 40 == 0) and len(got) > 300


def test_odd_rows(spark):
    rows = [(0, [1.0, 0.0], 1), (1, [1.0, 0.5], 1), (2, [0.5, 0.5], 2), (3, [0.5, 0.5], 3), (4, [0.5, 0.5], None)]
    rows += [(5, None, 2), (6, [None, 0.5], 2), (7, [float("nan"), 0.5], 2), (8, [float("inf"), 0.5], 2), (None, [0.5, 0.5], 2)]
    rows += [(9, [-1.0, 0.0], 1), (10, [0.0, 0.0], 2), (11, [0.75, 0.0], 2)]
    expected = brute_force(rows, lambda i: i % 10 == 0)
    extra = [(12, [0.5], 2), (13, [], 2), (14, [1e30, 1.0], 2), rows[2], rows[0]]  # another size, too long, repeated
    assert found(spark, rows + extra, 10) == expected and expected


@pytest.mark.parametrize("rows", [[], [(0, None, 1)], [(0, [], 1), (1, [], 2)], [(0, [1.0], 1)]])
def test_nothing_to_find(spark, rows):
    assert found(spark, rows, 1) == []


def test_ranges_leave_out_only_what_is_outside():
    rows = np.random.default_rng(3).normal(size=(600, 3))
    rows = np.floor(200 * rows / np.linalg.norm(rows, axis=1, keepdims=True))
    split = hard_negatives.Split(hard_negatives.split_points(rows, 12))
    own = split.place(rows)
    anchors, scores = rows[:50], rows[:50] @ rows.T
    low, high = np.quantile(scores, 0.99, axis=1), scores.max(1)
    reached = split.reached(anchors, low, high)
    wanted = np.zeros_like(reached)
    asks, row = np.nonzero((scores >= low[:, None]) & (scores <= high[:, None]))
    wanted[asks, own[row]] = True
    assert not (wanted & ~reached).any() and reached.mean() < 0.7


def test_stored_embeddings(spark, small_dir):
    stored = spark.read.parquet(f"{small_dir}/embeddings.parquet").select("vec_id", "embedding", "label").collect()
    rows = [(i, v, k if i % 7 or k is None else (k + 1) % 10) for i, v, k in stored]
    got = sorted(map(tuple, hard_negatives.embedding_negatives(spark, small_dir).collect()))
    assert got == brute_force(rows, lambda i: i % 100 == 0) and got

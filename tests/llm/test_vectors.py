"""Near-duplicate vectors against all pairwise cosines."""

from __future__ import annotations

import numpy as np
import pytest

from trip_analytics.llm import links, vectors


def brute_force(rows, least=0.95):
    """Expected (id, links, component) of each row."""
    units = []
    for _, v in rows:
        good = v is not None and len(v) and all(x is not None and np.isfinite(x) for x in v) and any(v)
        units.append(np.array(v, float) / np.linalg.norm(np.array(v, float)) if good else None)
    near = [
        [
            j
            for j, b in enumerate(units)
            if j != i and a is not None and b is not None and len(a) == len(b) and a @ b >= least - 1e-12
        ]
        for i, a in enumerate(units)
    ]
    group = list(range(len(rows)))
    changed = True
    while changed:
        changed = False
        for i, js in enumerate(near):
            low = min([group[i], *(group[j] for j in js)])
            changed |= low != group[i]
            group[i] = low
    ids = {}
    for (vec_id, _), g in zip(rows, group, strict=True):
        if vec_id is not None:
            ids[g] = min(ids.get(g, vec_id), vec_id)
    return sorted(((r[0], len(n), ids.get(g)) for r, n, g in zip(rows, near, group, strict=True)), key=str)


def made_up_vectors():
    rng = np.random.default_rng(3)
    rows = []
    for size in (1, 1, 1, 2, 3, 40, 90):
        centre = rng.normal(size=24)
        rows += [centre + rng.normal(size=24) * 0.12 for _ in range(size)]
    rows = [(i * 13 % 997, v.tolist()) for i, v in enumerate(rows)]
    same = rows[5][1]
    rows += [(1000 + i, same) for i in range(30)] + [(1000, same), (1040, [2 * x for x in same]), (None, same)]
    odd = [None, [], [0.0] * 24, [float("nan")] * 24, [None] * 24, [float("inf")] + [1.0] * 23, [1.0] * 12, [2.0] * 12]
    return rows + [(2000 + i, v) for i, v in enumerate(odd)] + [(None, None)]


def test_equals_brute_force(spark):
    rows = made_up_vectors()
    table = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<double>, node int")
    got = vectors.near_duplicate_vectors(table).collect()
    assert sorted(((r["vec_id"], r["n_links"], r["component_id"]) for r in got), key=str) == brute_force(rows)
    assert all(r["kept"] == (r["vec_id"] == r["component_id"]) for r in got)


def test_large_buckets_are_cut_into_cells(spark, monkeypatch):
    monkeypatch.setattr(links.links_in_buckets, "__defaults__", (16,))
    monkeypatch.setattr(links, "PAIRS_AT_ONCE", 50)
    rows = made_up_vectors()
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = vectors.near_duplicate_vectors(table).collect()
    assert sorted(((r["vec_id"], r["n_links"], r["component_id"]) for r in got), key=str) == brute_force(rows)


def test_large_tables_have_more_projections(spark, monkeypatch):
    assert [vectors.scheme_for(n)[0] for n in (0, 50_000, 1_000_000, 10**8)] == [128, 128, 512, 4096]
    monkeypatch.setattr(vectors, "CHANCE_MEETINGS", 1e-4)
    assert vectors.scheme_for(300)[0] > 128
    rows = made_up_vectors()
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = vectors.near_duplicate_vectors(table).collect()
    assert sorted(((r["vec_id"], r["n_links"], r["component_id"]) for r in got), key=str) == brute_force(rows)


@pytest.mark.parametrize(("directions", "extremes"), vectors.SCHEMES)
def test_close_vectors_share_a_bucket(directions, extremes):
    rng = np.random.default_rng(8)
    one, other = rng.normal(size=(2, 1500, 64))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    other -= (one * other).sum(1, keepdims=True) * one
    other /= np.linalg.norm(other, axis=1, keepdims=True)
    near = 0.95 * one + np.sqrt(1 - 0.95**2) * other
    a, b = (vectors.extreme_ends(v, directions, extremes) for v in (one, near))
    shared = (a[:, :, None] == b[:, None, :]).sum((1, 2))
    assert (shared >= vectors.SHARED).mean() >= 0.98


def test_recall_on_stored_embeddings(spark, medium_dir):
    rows = [tuple(r) for r in spark.read.parquet(f"{medium_dir}/embeddings.parquet").select("vec_id", "embedding").collect()]
    got = vectors.embedding_groups(spark, medium_dir).collect()
    expected = brute_force(rows)
    assert len(got) == len(expected)
    assert sum(r["n_links"] for r in got) >= 0.98 * sum(e[1] for e in expected)


def test_chains_become_one_group(spark):
    chain = [(i + 1, i) for i in range(40)] + [(100, 50), (100, 60), (60, 55), (7, 3)]
    found = links.groups_of(spark.createDataFrame(chain, "node long, least long")).collect()
    roots = {r["node"]: r["root"] for r in found}
    assert roots == {**{i: 0 for i in range(1, 41)}, 100: 50, 60: 50, 55: 50}


def test_empty_table(spark):
    table = spark.createDataFrame([(1, [1.0])], "vec_id long, embedding array<double>").limit(0)
    assert vectors.near_duplicate_vectors(table).count() == 0

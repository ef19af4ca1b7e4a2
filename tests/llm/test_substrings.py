"""Repeated passages against a brute-force comparison of all windows."""

from __future__ import annotations

import hashlib
import random

import pytest

from trip_analytics.llm import substrings

SCHEMA = "doc_id long, text string, n_words string"


def brute_force(rows, size):
    """For each (id, text): words, removed words, digest of the rest."""
    earliest = {}
    texts = sorted({(i is None, i, t) for i, t in rows}, key=lambda x: (x[0], x[1] or 0, x[2] or ""))
    for no_id, i, text in texts:
        words = (text or "").encode().split()
        for k in range(len(words) - size + 1):
            window = tuple(words[k : k + size])
            earliest[window] = min(earliest.get(window, ((no_id, i or 0), k)), ((no_id, i or 0), k))
    out = []
    for i, text in rows:
        words = (text or "").encode().split()
        gone = set()
        for k in range(len(words) - size + 1):
            if earliest[tuple(words[k : k + size])] < ((i is None, i or 0), k):
                gone.update(range(k, k + size))
        rest = b" ".join(w for k, w in enumerate(words) if k not in gone)
        out.append((i, len(words), len(gone), hashlib.sha256(rest).hexdigest()))
    return sorted(out, key=str)


def made_up_rows(seed):
    """Random texts that share passages, with copies, loops and odd rows; made up for this test."""
    rng = random.Random(seed)
    words = ["a", "b", "né", "to", "the", "of", "x-1", "ÜBER", " ", "don't", "end."]
    passage = " ".join(rng.choices(words, k=40))
    rows = []
    for i in range(60):
        text = " ".join(rng.choices(words, k=rng.randrange(60)))
        if i % 3 == 0:
            text += "\n" + passage[rng.randrange(20) :] + "\t " + " ".join(rng.choices(words, k=9))
        rows.append((i * 7 % 61, text))
    rows += [(100, rows[3][1]), (101, rows[3][1]), (101, rows[3][1]), (102, "a b " * 50), (103, "a b " * 30), (104, "a " * 45)]
    return rows + [(105, None), (106, ""), (107, " \n"), (None, rows[6][1]), (108, "one two"), (101, "under one id " * 9)]


@pytest.mark.parametrize("size,seed", [(20, 1), (6, 2)])
def test_equals_brute_force(spark, size, seed):
    rows = made_up_rows(seed)
    docs = spark.createDataFrame([(i, t, "clash") for i, t in rows], SCHEMA).repartition(5)
    got = substrings.remove_repeated_passages(docs, window_words=size, digest=True)
    assert sorted(map(tuple, got.collect()), key=str) == brute_force(rows, size)


def test_buckets_follow_the_text(spark, monkeypatch):
    few, many = (substrings.buckets_and_partitions(n << 30, 200) for n in (1, 1000))
    assert few == (400, 200)
    assert many[0] * substrings.BUCKET_BYTES >= 1000 << 30
    assert many[0] <= many[1] * substrings.BUCKETS_AT_MOST
    monkeypatch.setattr(substrings, "BUCKET_BYTES", 60)
    monkeypatch.setattr(substrings, "BUCKETS_AT_MOST", 4)
    rows = made_up_rows(3)
    docs = spark.createDataFrame([(i, t, "clash") for i, t in rows], SCHEMA)
    got = substrings.remove_repeated_passages(docs, window_words=8, digest=True)
    assert sorted(map(tuple, got.collect()), key=str) == brute_force(rows, 8)


def test_hot_passages_travel_by_window(spark, monkeypatch):
    monkeypatch.setattr(substrings, "HOT_SHARE", 0.0)
    rows = [(i, f"w{i} v{i} " + " ".join(f"p{k}" for k in range(30)) + f" u{i}" * (i % 4)) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(7)
    keyed = substrings._keys(docs, "doc_id", "text")
    assert len(substrings.hot_minimisers(keyed, 20, keyed.count()))
    got = substrings.remove_repeated_passages(docs, digest=True)
    assert sorted(map(tuple, got.collect()), key=str) == brute_force(rows, 20)


def test_kept_text_and_empty_table(spark):
    text = " ".join(f"w{i}" for i in range(25))
    docs = spark.createDataFrame([(1, text), (2, "new " + text + " tail")], "doc_id long, text string")
    got = {r["doc_id"]: r["kept"] for r in substrings.remove_repeated_passages(docs).collect()}
    assert got == {1: text, 2: "new tail"}
    assert substrings.remove_repeated_passages(docs.limit(0)).count() == 0

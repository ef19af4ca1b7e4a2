"""Ranked search against scoring every document for every item."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from trip_analytics.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
UPPER = {c: c + 32 for c in range(65, 91)}


def terms(text: str | None) -> list[str]:
    return TERM.findall((text or "").translate(UPPER))


def brute_force(docs, items, results=10):
    counts = [(i, Counter(terms(t))) for i, t in docs]
    n = sum(1 for _, c in counts if c)
    total = sum(c.total() for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    out = []
    for item, text in items:
        weights = {t: k * math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) for t, k in Counter(terms(text)).items()}
        scored = []
        for i, c in counts:
            m = 25 + 75 * c.total() * n // max(1, total)
            score = sum(w * (1000000000 * c[t] // (1000 * c[t] + 8 * m)) for t, w in weights.items() if t in c)
            if score > 0:
                scored.append((-score, i))
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scored)[:results], 1)]
    return sorted(out)


def found(spark, docs, items, **options):
    documents = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    asked = spark.createDataFrame([(i, t, 0.5) for i, t in items], "item_id long, text string, score double")
    return sorted(map(tuple, ranked_search.best_documents(documents, asked, **options).collect()))


@pytest.mark.parametrize("seed", [1, 2])
def test_random_texts(spark, monkeypatch, seed):
    # small blocks and leaves, so that tries branch and finds are merged
    monkeypatch.setattr(ranked_search, "TERMS_PER_BLOCK", 2000)
    draw = random.Random(seed)
    words = [f"w{i}" for i in range(60)] + ["É", "é", "Ab", "ab", "x-y", "1"]
    odds = [1 / (k + 1) for k in range(len(words))]
    docs = [(i, " ".join(draw.choices(words, odds, k=draw.choice([0, 1, 5, 40, 200])))) for i in range(900)]
    docs += [(i, docs[7][1]) for i in range(900, 1100)]  # a group of copies
    items = [(i, " ".join(draw.choices(words, k=draw.randrange(1, 12)))) for i in range(40)]
    assert found(spark, docs, items) == brute_force(docs, items)


def test_odd_rows(spark):
    docs = [(3, None), (4, ""), (5, "One two"), (2, "one, TWO"), (9, "two " * 3000 + "one"), (1, "- ! ?"), (7, "three")]
    items = [(1, "ONE two one"), (2, None), (3, ""), (4, "nowhere"), (5, "three"), (None, "two")]
    expected = brute_force(docs, items[:-1])
    no_id = [(None, *r[1:]) for r in brute_force(docs, [(0, "two")])]
    got = ranked_search.best_documents(
        spark.createDataFrame(docs, "doc_id long, text string"),
        spark.createDataFrame([*items, items[0]], "item_id long, text string"),
    )
    assert sorted(map(tuple, got.collect()), key=str) == sorted(expected + no_id, key=str)


def test_repeated_documents_and_fewer_results(spark):
    docs = [(1, "a b"), (1, "a b"), (2, "a"), (3, "c"), (4, "c d")]
    assert found(spark, docs, [(0, "a b")], results=2) == brute_force(docs, [(0, "a b")], results=2)


def test_texts_of_one_item_are_joined(spark):
    docs = [(1, "a b"), (2, "a"), (3, "c"), (4, "c d"), (5, "e"), (6, "f")]
    assert found(spark, docs, [(0, "a"), (0, "c")]) == brute_force(docs, [(0, "a c")])


def test_empty_tables(spark):
    assert found(spark, [], [(1, "a")]) == [] and found(spark, [(1, "a")], []) == []


def test_stored_documents(spark, small_dir):
    docs, items = (
        [tuple(r) for r in spark.read.parquet(f"{small_dir}/{t}.parquet").select(i, "text").collect()]
        for t, i in (("documents", "doc_id"), ("benchmark", "item_id"))
    )
    got = sorted(map(tuple, ranked_search.benchmark_matches(spark, small_dir).collect()))
    assert got == brute_force(docs, items) and len(got) > 100

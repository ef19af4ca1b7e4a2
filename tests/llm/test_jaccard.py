"""The Jaccard join against all pairs of documents."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from trip_analytics.llm import jaccard


def grams(text):
    words = (text or "").split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(rows, least=0.8):
    sets = [grams(t) for _, t in rows]
    near = [
        [j for j, b in enumerate(sets) if j != i and a and len(a & b) >= least * len(a | b)] for i, a in enumerate(sets)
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
    for (doc_id, _), g in zip(rows, group, strict=True):
        if doc_id is not None:
            ids[g] = min(ids.get(g, doc_id), doc_id)
    return sorted(((r[0], len(n), ids.get(g)) for r, n, g in zip(rows, near, group, strict=True)), key=str)


def made_up_documents():
    """Texts with near copies, a passage that many share, and odd rows; made up for this test."""
    rng = random.Random(2)
    words = [f"w{i}" for i in range(300)]
    passage = rng.choices(words, k=60)
    rows = []
    for group in range(50):
        base = rng.choices(words, k=rng.randrange(40, 200))
        if group % 2:
            base[10:10] = passage
        for _ in range(rng.choice([1, 1, 2, 5])):
            copy = list(base)
            for _ in range(rng.randrange(3)):
                copy[rng.randrange(len(copy))] = "changed"
            rows.append((len(rows) * 17 % 1009, " ".join(copy)))
    rows += [(2000 + i, rows[0][1] + "\n") for i in range(20)]
    rows += [(3000, "a b"), (3001, "a  b"), (3002, "a"), (3003, None), (3004, ""), (3005, " "), (None, "a b"), (None, None)]
    return rows + [(2000, "one id with another text here"), (None, "only under a null id with some words"), (3006, "a b c d e")]


def results(found):
    return sorted(((r["doc_id"], r["n_links"], r["component_id"]) for r in found), key=str)


def test_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "SMALL_BUCKET", 12)  # so that buckets around the shared passage are split
    rows = made_up_documents()
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, node string").repartition(4)
    found = jaccard.similar_documents(docs).collect()
    expected = brute_force(rows)
    got = results(found)
    assert sum(g == e for g, e in zip(got, expected, strict=True)) >= 0.98 * len(rows)
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in found)


def test_recall_where_buckets_are_split_to_the_end(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "SMALL_BUCKET", 1)
    rows = []
    for pair in range(1000):  # 80 of 100 word sequences shared
        words = [f"w{pair}x{i}" for i in range(104)]
        rows += [(2 * pair, " ".join(words[:84])), (2 * pair + 1, " ".join(words))]
    found = jaccard.similar_documents(spark.createDataFrame(rows, "doc_id long, text string"))
    assert found.where("n_links = 1").count() >= 0.995 * len(rows)


def test_recall_on_stored_documents(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text")
    expected = brute_force([tuple(r) for r in docs.collect()])
    got = results(jaccard.document_groups(spark, small_dir).collect())
    assert [g[0] for g in got] == [e[0] for e in expected]
    assert sum(g == e for g, e in zip(got, expected, strict=True)) >= 0.99 * len(expected)


def test_empty_table(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string").limit(0)
    assert jaccard.similar_documents(docs).count() == 0


def test_one_of_each_group_keeps_columns_of_any_name(spark):
    text = " ".join(f"word{i}" for i in range(60))
    rows = [(2, text, 1, "a"), (1, text + " more", 2, "b"), (3, "other words here", 3, None), (4, None, 4, "d"), (5, " ", 5, "e")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _id int, text_key string").withColumn("no_id", F.lit(True))
    docs = docs.withColumn("document", F.lit(0)).withColumn("_text", F.lit("x")).withColumn("root", F.lit(1))
    kept = jaccard.one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(tuple(r)[:4] for r in kept.collect()) == rows[1:]

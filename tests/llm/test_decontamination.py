"""Benchmark overlap against a brute-force search for every window."""

from __future__ import annotations

import random
import re

import pyarrow as pa
import pytest

from trip_analytics.llm import decontamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def brute_force(docs, items, size):
    out = []
    for doc_id, text in docs:
        words, hit, ids = words_of(text), set(), set()
        for item_id, item in items:
            parts = words_of(item)
            n = min(size, len(parts))
            for k in range(len(parts) - n + 1) if n else ():
                for at in range(len(words) - n + 1):
                    if words[at : at + n] == parts[k : k + n]:
                        hit.update(range(at, at + n))
                        ids.add(item_id)
        out.append((doc_id, len(words), len(hit), sorted(ids - {None})))
    return sorted(out, key=str)


@pytest.mark.parametrize(("block_bytes", "size"), [(1 << 18, 5), (300, 5), (1 << 18, 1), (1 << 18, 2)])
def test_equals_brute_force(spark, block_bytes, size):
    rng = random.Random(4)
    vocabulary = ["A", "b", "C3", "né", "Übung", "x", "the", "of"]
    items = [(f"q{i}", " ".join(rng.choices(vocabulary, k=rng.randrange(1, 14)))) for i in range(25)]
    items += [("q9", "repeated ID of the x"), ("q30", None), ("q31", " ?!"), ("q32", ""), (None, "no id b b b"), ("q3", items[3][1])]
    docs = [(i, ", ".join(rng.choices(vocabulary, k=rng.randrange(80)))) for i in range(40)]
    docs += [(50, "see:\n" + items[3][1].upper().replace(" ", "--") + "!"), (51, None), (52, ""), (52, "no ID b B b"), (None, "x")]
    found = decontamination.benchmark_overlap(
        spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, n_hit int"),
        spark.createDataFrame([(*i, 1) for i in items], "item_id string, text string, doc_id int"),
        window_words=size,
        block_bytes=block_bytes,
    ).collect()
    assert sorted(((r[0], r[1], r[2], r[3]) for r in found), key=str) == brute_force(docs, items, size)


def test_windows_starting_anywhere_in_an_item_are_found():
    item = [f"w{k}" for k in range(40)]
    windows = decontamination.BenchmarkWindows([("long", " ".join(item)), ("nine", " ".join(item[20:29]))], 10)
    docs = [["x", *item[at : at + n], "y"] for at in range(31) for n in (9, 10, 11)]
    found = decontamination.overlaps(windows, pa.array([" ".join(d) for d in docs]))
    assert [(n, hit, ids) for n, hit, ids, _ in found] == [
        row[1:] for d in docs for row in brute_force([(0, " ".join(d))], [("long", " ".join(item)), ("nine", " ".join(item[20:29]))], 10)
    ]


def test_documents_with_benchmark_passages_go(spark):
    rows = [(1, "one two three", 5), (2, "see one, TWO three four", 6), (2, None, 7), (3, "", 8), (3, "", 8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, item_id int")
    items = spark.createDataFrame([("a", "two three four"), ("b", None), ("c", "five")], "item_id string, text string")
    for block_bytes in (1 << 18, 4):
        kept = decontamination.without_benchmark_passages(docs, items, block_bytes=block_bytes)
        assert sorted(map(tuple, kept.collect()), key=str) == sorted((r for r in rows if r[2] != 6), key=str)


def test_spans_are_offsets_of_the_original_text(spark):
    text = 'Où ça? "One  Two\tTHREE, four" et five six'
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    items = spark.createDataFrame([(7, "one two three four"), (8, "six")], "item_id long, text string")
    row = decontamination.benchmark_overlap(docs, items).first()
    assert [text[s["start"] : s["end"]] for s in row["spans"]] == ["One  Two\tTHREE, four", "six"]
    assert row["item_ids"] == ["7", "8"]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(7, "a b")], "item_id long, text string")
    assert decontamination.benchmark_overlap(docs.limit(0), items).count() == 0
    assert decontamination.benchmark_overlap(docs, items.limit(0)).first()["n_hit"] == 0

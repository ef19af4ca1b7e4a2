"""Held-out accuracy of the language network, and its defined results for odd texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from trip_analytics.llm import language


def test_held_out_accuracy(spark, medium_dir):
    found = language.document_languages(spark, medium_dir).where("held_out AND lang_pred <> 'und'")
    labels = spark.read.parquet(f"{medium_dir}/documents.parquet").where("lang IS NOT NULL").select("doc_id", "lang")
    right = found.join(labels, "doc_id").selectExpr("avg(int(lang = lang_pred))", "count(*)").first()
    assert right[1] > 100
    assert right[0] > 0.95


def test_windows_cover_every_byte_once():
    rng = np.random.default_rng(0)
    sizes = [0, 1, 255, 256, 257, 3000, 0, 5]
    texts = ["".join(rng.choice(list("abcdé"), n)) for n in sizes]
    windows, counts = language._chunk_windows(pa.array(texts, pa.large_string()))
    assert counts.tolist() == [-(-len(t.encode()) // 256) for t in texts]
    at = np.cumsum(counts) - counts
    for text, first, n in zip(texts, at, counts, strict=True):
        assert windows[first : first + n].tobytes().rstrip(b" ") == text.encode()


@pytest.mark.parametrize("unlearned", ["de", "en"])
def test_gate_rejects_a_language_that_was_never_learned(spark, medium_dir, unlearned):
    docs = spark.read.parquet(f"{medium_dir}/documents.parquet").where("lang IS NOT NULL AND text RLIKE '[a-zA-Z]'")
    others = docs.where(f"lang <> '{unlearned}'")
    kept = language.in_known_languages(docs, others.where("doc_id % 4 <> 0"))
    strange, known = docs.where(f"lang = '{unlearned}'").count(), others.count()
    assert strange > 100
    stayed = dict(kept.groupBy((kept.lang == unlearned).alias("strange")).count().collect())
    assert stayed.get(True, 0) < 0.05 * strange
    assert stayed[False] >= 0.995 * known


def test_long_texts_are_learned_from_all_parts(spark):
    text = "".join(chr(0x4E00 + i) for i in range(6000))  # every character tells its place
    docs = spark.createDataFrame([(text, "x"), ("short", "x"), (None, "x"), ("", "x")], "text string, label string")
    short, long = sorted((t for t, _ in language.labelled_sample(docs, F.col("text"), F.col("label"))), key=len)
    assert short == "short"
    places = [ord(part[0]) - 0x4E00 for part in long.split(" ")]
    assert [p // 2000 for p in places] == [0, 1, 2]
    assert all(part in text and len(part) == language.STRETCH_CHARACTERS for part in long.split(" "))


def test_odd_texts(spark):
    rows = [(1, "the cat and the hat " * 9, "en", "x"), (2, "der Hund und die Katze " * 9, "de", "x")] * 20
    rows += [(3, None, "en", "x"), (4, "", "de", "x"), (5, "123 --- !?", "en", "x"), (6, "the hat", None, None)]
    rows += [(None, "der Hund und " * 20_000, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score string")
    found = {r["doc_id"]: r for r in language.identify_languages(docs, docs).collect()}
    assert {k: r["lang_pred"] for k, r in found.items()} == {
        1: "en", 2: "de", 3: "und", 4: "und", 5: "und", 6: "en", None: "de",
    }
    assert all(0 <= r["score"] <= 1 for r in found.values())
    unlabelled = language.identify_languages(docs, docs.where("lang = 'none'")).collect()
    assert {(r["lang_pred"], r["score"]) for r in unlabelled} == {("und", 0.0)}
    assert language.identify_languages(docs.limit(0), docs).count() == 0

"""Word counts and base scores exactly, the model's scores on held-out texts."""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from trip_analytics.llm import lm_scoring

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def tokens_of(text):
    lower = "".join(c.lower() if c.isascii() else c for c in text or "")
    return [*WORD.findall(lower), None]


def base_scores(docs, training):
    counts = Counter(t for text in training for t in tokens_of(text))
    total = sum(counts.values())
    below = total + 0.5 * (len(counts) + 1)
    return {
        doc_id: (
            len(tokens_of(text)),
            sum(counts[t] > 0 for t in tokens_of(text)),
            total,
            sum(math.log10((counts[t] + 0.5) / below) for t in tokens_of(text)),
        )
        for doc_id, text in docs
    }


@pytest.mark.parametrize("shard_bytes", [32 << 20, 1 << 17])
def test_counts_equal_brute_force(spark, small_dir, monkeypatch, shard_bytes):
    monkeypatch.setattr(lm_scoring, "SHARD_BYTES", shard_bytes)  # the smaller one makes several shards
    docs = [tuple(r) for r in spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect()]
    expected = base_scores(docs, [t for i, t in docs if zlib.crc32(str(i).encode()) % 5 != 1])
    found = lm_scoring.document_scores(spark, small_dir).collect()
    assert len(found) == len(docs)
    for row in found:
        assert row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 5 == 1)
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == expected[row["doc_id"]][:3]
        assert row["base_score"] == pytest.approx(expected[row["doc_id"]][3])


def test_pairs_help_on_held_out_texts(spark, medium_dir):
    total = lm_scoring.document_scores(spark, medium_dir).where("held_out").selectExpr("sum(score)", "sum(base_score)").first()
    assert total[0] > total[1]


def test_word_frequency_decides_after_an_unseen_word(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, "new")], "doc_id long, text string")
    row = lm_scoring.score_texts(docs.where("doc_id = 2"), docs.where("doc_id = 1")).first()
    # the first word follows a known end of text and forms an unseen pair; the end follows the unseen word
    assert row["score"] == pytest.approx(row["base_score"] + math.log10(1 - lm_scoring.PAIR_WEIGHT))


def test_filter_gives_quantised_counts():
    rng = np.random.default_rng(0)
    pairs = rng.integers(0, 2**63, 60_000, dtype=np.uint64)
    counts = rng.choice([1, 2, 3, 4, 9, 1000], 50_000, p=[0.8, 0.1, 0.04, 0.03, 0.02, 0.01])
    bits = lm_scoring.build_slice(np.append(pairs[:50_000], pairs[:10]), np.append(counts, [5] * 10))[None]
    counts[:10] += 5
    levels = lm_scoring.probe(bits, np.zeros(60_000, np.int64), pairs)
    assert (levels[:50_000] >= lm_scoring.levels_of(counts)).all()
    assert (levels[:50_000] != lm_scoring.levels_of(counts)).mean() < 0.05
    assert (levels[50_000:] > 0).mean() < 0.05


def test_odd_texts(spark):
    rows = [(1, "A b\x0bB  ÉÉ a"), (2, None), (3, ""), (3, ""), (None, "a b"), (4, "new word " * 3)]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, score int")
    expected = base_scores(rows, [t for _, t in rows[:5]])
    found = lm_scoring.score_texts(docs, docs.where("doc_id IS NULL OR doc_id < 4")).collect()
    assert sorted(map(str, (r["doc_id"] for r in found))) == sorted(str(i) for i, _ in rows)
    for row in found:
        got = (row["n_tokens"], row["n_known"], row["train_tokens"], row["base_score"])
        assert got == pytest.approx(expected[row["doc_id"]])
    untrained = lm_scoring.score_texts(docs, docs.limit(0)).collect()
    assert all(r["n_known"] == 0 and math.isfinite(r["score"]) for r in untrained)
    assert lm_scoring.score_texts(docs.limit(0), docs).count() == 0

"""Lines that many documents share, against plain Python."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from trip_analytics.llm import lines

BLANK = " \t\n\v\f\r"
UPPER = {c: c + 32 for c in range(65, 91)}


def expected(texts: list[str | None], least: int) -> list[tuple[str, int, int]]:
    split = [(t or "").split("\n") for t in texts]
    keys = [[x.strip(BLANK).translate(UPPER) for x in one] for one in split]
    held = Counter(k for one in keys for k in set(one) if k)
    out = []
    for one, own in zip(split, keys, strict=True):
        left = [x for x, k in zip(one, own, strict=True) if held[k] < least]
        out.append(("\n".join(left), len(one), len(one) - len(left)))
    return out


def test_odd_texts(spark):
    # invented texts: white space of all kinds, case, accents, blank lines, repeats and nulls
    notice = "All rights reserved."
    texts = [None, "", "\n", "\n\n", notice, f" {notice.upper()}\r\nown line", f"a\n\t{notice}\v\n{notice}\n", "É\nsame", "é\nsame"]
    texts += ["x \nsame", "own\u0000line", "long " * 50_000 + "\nsame\n" + notice, "ends here\n", "ends here"]
    rows = [(i, t, "taken") for i, t in enumerate(texts)] + [(0, None, "taken"), (6, texts[6], "taken")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, dropped string").repartition(3)
    got = lines.drop_common_lines(docs, least_documents=3)
    assert got.columns == ["doc_id", "text", "n_lines", "n_dropped"]
    wanted = [(r[0], *w) for r, w in zip(rows, expected([r[1] for r in rows], 3), strict=True)]
    assert sorted(map(tuple, got.collect())) == sorted(wanted)


@pytest.mark.parametrize("least", [2, 3, 10])
def test_random_texts(spark, least):
    draw = random.Random(least)
    pool = [f"line {i}" for i in range(40)] + ["", " ", "LINE 1 "]
    texts = ["\n".join(draw.choices(pool, range(len(pool), 0, -1), k=draw.randrange(6))) for _ in range(120)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    got = {r.doc_id: tuple(r[1:]) for r in lines.drop_common_lines(docs, least_documents=least).collect()}
    assert [got[i] for i in range(len(texts))] == expected(texts, least)


def test_first_occurrence_stays(spark):
    texts = ["b\nshared\nshared", "shared\nc", "Shared", "c"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.text for r in lines.drop_common_lines(docs, least_documents=2, keep_first=True).collect()}
    assert got == {0: "b\nshared", 1: "c", 2: "", 3: ""}


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert lines.drop_common_lines(docs).collect() == []


def test_a_full_filter_changes_nothing(spark, monkeypatch):
    monkeypatch.setattr(lines, "MOST_BITS", 1 << 10)
    texts = [f"line {i % 700}\nown {i}" for i in range(1400)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.text for r in lines.drop_common_lines(docs, least_documents=2).collect()}
    assert got == {i: f"own {i}" for i in range(1400)}


def test_filter_holds_every_repeated_key(spark):
    keys = np.random.default_rng(1).integers(-(2**62), 2**62, 3000)
    rows = [(int(k),) for k in np.concatenate([keys, keys[:500]])]
    held = lines.repeated_filter(spark.createDataFrame(rows, "one long").repartition(5), 1 << 17)
    found = lines._holds(held, keys)
    assert found[:500].all() and found[500:].mean() < 0.05


def test_line_spans():
    texts = pa.array(["", " a \n\nb", "", "\n", "c"], pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[:6]
    data = np.frombuffer(texts.buffers()[2], np.uint8)
    starts, ends, row = lines.line_spans(data, offsets)
    assert [bytes(data[a:b]).decode() for a, b in zip(starts, ends, strict=True)] == ["", "a", "", "b", "", "", "", "c"]
    assert row.tolist() == [0, 1, 1, 1, 2, 3, 3, 4]


def test_stored_documents(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect()
    wanted = expected([r.text for r in docs], 10)
    got = {r.doc_id: (r.n_lines, r.n_dropped, r.kept_sha256) for r in lines.documents_without_common_lines(spark, small_dir).collect()}
    assert got == {
        r.doc_id: (n, dropped, hashlib.sha256(text.encode()).hexdigest()) for r, (text, n, dropped) in zip(docs, wanted, strict=True)
    }
    assert any(dropped for _, _, dropped in wanted)

"""Token counts of flat files against splitting the whole token run."""

from __future__ import annotations

import random

import numpy as np
import pytest

from trip_analytics.llm import token_files

END = 9


def expected(tokens):
    out, n = [], 0
    for t in tokens:
        if t == END:
            out.append((len(out), n, True))
            n = 0
        else:
            n += 1
    return out + ([(len(out), n, False)] if n else [])


@pytest.mark.parametrize("id_bytes", [2, 4])
def test_documents_across_blocks(spark, tmp_path, id_bytes):
    rng = random.Random(1)
    files = {
        "long": [t for n in (0, 3, 0, 0, 500, 1, 64, 7, 0) for t in [*rng.choices(range(9), k=n), END]],
        "open": [1, 2, END, *[3] * 100],
        "single": [5] * 70,
        "aligned": [*[4] * 31, END] * 5,
        "none": [],
    }
    for name, tokens in files.items():
        (tmp_path / f"{name}.bin").write_bytes(np.array(tokens, token_files.ID_TYPES[id_bytes]).tobytes())
    blocks = token_files.read_token_blocks(spark, str(tmp_path), block_bytes=64)
    assert blocks.count() > 15
    found = token_files.token_counts(blocks, END, id_bytes).collect()
    for name, tokens in files.items():
        rows = sorted((r["position"], r["n_tokens"], r["ended"]) for r in found if r["file"].endswith(f"{name}.bin"))
        assert rows == expected(tokens)


def test_ids_kept_by_the_writer(spark):
    rows = [("a", 0, [1, END, 2], [7]), ("a", 1, [2, 2], []), ("a", 2, [END, END, 3, END], [8, None, 10]), ("b", 5, None, None)]
    rows = [(f, b, None if t is None else bytearray(np.array(t, "<u2").tobytes()), i, "x") for f, b, t, i in rows]
    blocks = spark.createDataFrame(rows, "file string, block int, tokens binary, doc_ids array<long>, n_tokens string")
    found = token_files.token_counts(blocks, END).collect()
    assert sorted((r["position"], r["doc_id"], r["n_tokens"]) for r in found) == [(0, 7, 1), (1, 8, 3), (2, None, 0), (3, 10, 1)]
    assert token_files.token_counts(blocks.limit(0), END).count() == 0

"""The stages of the corpus pipeline on planted documents, made up for this test."""

from __future__ import annotations

import random

import corpus_pipeline
from trip_analytics.llm.links import stored


def planted(spark, tmp_path):
    rng = random.Random(6)
    english, german = "the of and to in that was with for hat".split(), "der die und das ist ein nicht mit von zu".split()

    def prose(words, n=80):
        return " ".join(rng.choice(words) + rng.choice(["", "", "er", "en", "ly" if words is english else "ung"]) for _ in range(n))

    leak = "which river flows through the town that the old bridge of stone was built for"
    clean = [(i, prose(english if i % 2 else german), "en" if i % 2 else "de", f"s{i % 4}", 0) for i in range(60)]
    rows = clean + [
        (100, "12345 --- 67890 " * 5, None, "s1", 0),
        (101, clean[4][1], "de", "s2", 0),
        (102, clean[5][1] + " end", "en", "s2", 0),
        (103, prose(english) + " " + leak + " " + prose(english), "en", "s3", 0),
        (104, prose(english) + " password=hunter2hunter2 " + prose(english), "en", None, 0),
        (105, None, None, None, None),
        (106, prose("ja on ei se joka kaupunki nukkui talo vanha mies juna asema".split()), None, "s1", 0),
        (107, prose("город ещё спал когда поезд прибыл на станцию и никто".split()), None, "s2", 0),
        (None, prose(german), None, "s1", 0),
    ]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return [r[0] for r in clean]


def test_each_decision_takes_effect(spark, tmp_path):
    clean = planted(spark, tmp_path)
    docs, kept, texts = spark.read.parquet(f"{tmp_path}/documents.parquet"), {}, {}
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, str(tmp_path)), name)
        rows = docs.collect()
        kept[name] = {r["doc_id"] for r in rows}
        if name != corpus_pipeline.STAGES[-1][0]:
            assert docs.columns == columns
            texts = {r["doc_id"]: r["text"] for r in rows}
        assert set(clean) | {None, 104} <= kept[name]
    gone = {"identify_language": {100, 105, 106, 107}, "join_near_duplicates": {101, 102}, "remove_benchmark_leaks": {103}}
    before = {*clean, None, *range(100, 108)}
    for name, ids in gone.items():
        assert kept[name] == before - ids
        before -= ids
    assert "hunter2" not in texts[104] and "[SECRET]" in texts[104]
    assert len(rows) == len(kept["encode_texts"]) and all(r["n_tokens"] > 50 for r in rows)


def test_run_on_stored_documents(spark, small_dir):
    encoded = corpus_pipeline.run(spark, small_dir)
    total = spark.read.parquet(f"{small_dir}/documents.parquet").count()
    assert 0.5 * total < encoded.count() <= total

"""Similarity join of documents on the Jaccard index of their word n-grams.

A run gives every set a path of sampled tokens, each the one with the smallest
hash under a function of its own, so that two sets sample the same token with a
probability equal to their similarity.  Sets on one path form a bucket.  Small
buckets are compared by brute force; larger ones are split by the next token.
Independent runs are repeated until a pair at the least similarity is found with
probability ``RECALL``, even if its buckets are split to the end.

Brute force has two steps: short sketches show which sets have a promising
partner in a bucket, and only those sets travel there to be compared.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trip_analytics.llm.links import Judge, Prepare, first_meeting, links_in_buckets, shared_buckets, stored, with_groups
from trip_analytics.llm.words import Words, gram_hashes, gram_rows, mix, text_chunks

GRAM_WORDS = 5
LEAST_SIMILARITY = 0.8
#: Most tokens on a path.
DEPTH = 3
#: Least probability that a pair at the least similarity meets in a bucket, however often buckets are split.
RECALL = 0.999
#: Buckets of so many sets are compared, larger ones are split by the next token.
SMALL_BUCKET = 128

#: Smallest hashes kept as a set's sketch.  Two sets at the least similarity agree in
#: 0.8 of them on average, with a deviation of 0.06.
SKETCH = 48
SKETCH_MARGIN = 0.25

SIGNATURE_SCHEMA = "doc_id long, text_key long, node long, sketch array<short>, path array<long>"
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def runs_needed(similarity: float, recall: float = RECALL) -> int:
    """Independent runs until a pair of this similarity shares a whole path with probability ``recall``."""
    shared = similarity**DEPTH
    return 1 if shared >= recall else math.ceil(math.log(1 - recall) / math.log(1 - shared))


def gram_sets(piece: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-gram hashes of each text, as (row, hash) in order.

    A text of fewer words than an n-gram, but not none, has all its words as one.
    """
    words = Words(piece)
    hashes = words.hashes()
    whole = np.flatnonzero(gram_rows(words.rows, GRAM_WORDS, len(words)))
    rows, grams = np.searchsorted(words.rows, whole, "right") - 1, gram_hashes(hashes, GRAM_WORDS)[whole]
    counts = words.counts()
    short = np.flatnonzero((counts > 0) & (counts < GRAM_WORDS))
    if len(short):
        single = [gram_hashes(hashes[words.rows[i] : words.rows[i + 1]], int(counts[i]))[0] for i in short]
        rows, grams = np.append(rows, short), np.append(grams, np.array(single, np.uint64))
    order = np.lexsort((grams, rows))
    rows, grams = rows[order], grams[order]
    first = np.ones(len(rows), bool)
    first[1:] = (np.diff(rows) != 0) | (np.diff(grams) != 0)
    return rows[first], grams[first]


def set_hashes(rows: np.ndarray, grams: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Size of each text's set, and a hash that equal sets share."""
    sizes = np.bincount(rows, minlength=count)
    total = np.zeros(count, np.uint64)
    filled = np.flatnonzero(sizes)
    if len(filled):
        total[filled] = np.add.reduceat(mix(grams), np.searchsorted(rows, filled))
    return sizes, mix(total + sizes.astype(np.uint64)).view(np.int64)


def smallest_hashes(rows: np.ndarray, grams: np.ndarray, count: int, functions: int = SKETCH) -> np.ndarray:
    """The smallest hash of each text's set under each of several hash functions."""
    least = np.zeros((count, functions), np.uint64)
    filled, starts = np.unique(rows, return_index=True)
    seeds = np.random.default_rng(9).integers(0, 2**63, functions, dtype=np.uint64)
    for k, seed in enumerate(seeds if len(filled) else ()):
        least[filled, k] = np.minimum.reduceat((grams ^ seed) * _FACTOR, starts)
    return mix(least)


def _lists(values: np.ndarray) -> pa.Array:
    ends = pa.array(np.arange(len(values) + 1) * values.shape[1], pa.int32())
    return pa.ListArray.from_arrays(ends, pa.array(values.ravel()))


def _alike(similarity: float) -> Prepare:
    """Accepts pairs whose sketches leave the similarity open, each in one bucket."""

    def prepare(records: pa.Table) -> Judge:
        marks = records["sketch"].combine_chunks().flatten().to_numpy().reshape(-1, SKETCH)
        due = first_meeting(records)

        def judge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            alike = (marks[left] == marks[right]).sum(1) >= (similarity - SKETCH_MARGIN) * SKETCH
            alike[alike] = due(left[alike], right[alike])
            return alike

        return judge

    return prepare


def _signing(runs: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Gives each text's set as a hash, a sketch and the tokens of its paths."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, piece in text_chunks(batch.column(2)):
                rows, grams = gram_sets(piece)
                sizes, nodes = set_hashes(rows, grams, len(piece))
                least = smallest_hashes(rows, grams, len(piece), max(SKETCH, runs * DEPTH))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(first, len(piece)),
                        batch.column(1).slice(first, len(piece)),
                        pa.array(nodes, mask=sizes == 0),
                        _lists((least[:, :SKETCH] & np.uint64(0xFFFF)).astype(np.uint16).view(np.int16)),
                        _lists(np.ascontiguousarray(least[:, : runs * DEPTH]).view(np.int64)),
                    ],
                    ["doc_id", "text_key", "node", "sketch", "path"],
                )

    return sign


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The n-gram sets themselves, each once for a piece of the texts."""
    for batch in batches:
        for _, piece in text_chunks(batch.column(0)):
            rows, grams = gram_sets(piece)
            sizes, nodes = set_hashes(rows, grams, len(piece))
            ends = np.append(0, np.cumsum(sizes))
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(grams.view(np.int64)))
            once = np.unique(nodes, return_index=True)[1]
            once = pa.array(once[sizes[once] > 0])
            yield pa.RecordBatch.from_arrays([pa.array(nodes).take(once), lists.take(once)], ["node", "grams"])


def path_buckets(nodes: DataFrame, runs: int) -> DataFrame:
    """Follow the sampled tokens until buckets are small: (bucket, node, n) of buckets shared by several sets."""
    run = F.explode(F.sequence(F.lit(0), F.lit(runs - 1))).alias("run")
    paths = nodes.select("node", "path", run).select(
        "node", "run", F.slice("path", F.col("run") * DEPTH + 1, F.lit(DEPTH)).alias("path")
    )
    paths = paths.select(F.xxhash64("run", F.col("path")[0]).alias("bucket"), "node", "path")
    done = None
    for depth in range(1, DEPTH + 1):
        sized = stored(shared_buckets(paths), "paths")
        ready = sized if depth == DEPTH else sized.where(F.col("n") <= SMALL_BUCKET)
        done = ready if done is None else done.unionByName(ready)
        if depth < DEPTH:
            longer = F.xxhash64("bucket", F.col("path")[depth]).alias("bucket")
            paths = sized.where(F.col("n") > SMALL_BUCKET).select(longer, "node", "path")
    return done.select("bucket", "node", "n")


def _comparison(similarity: float) -> Prepare:
    def prepare(records: pa.Table) -> Judge:
        lists = records["grams"].combine_chunks()
        ends = lists.offsets.to_numpy()
        ends = ends - ends[0]
        sizes = np.diff(ends)
        values, codes = np.unique(lists.flatten().to_numpy(), return_inverse=True)
        held = np.zeros(len(values), np.int32)
        due = first_meeting(records)

        def judge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            small, large = np.minimum(sizes[left], sizes[right]), np.maximum(sizes[left], sizes[right])
            linked = small >= similarity * large
            linked[linked] = due(left[linked], right[linked])
            pairs = np.flatnonzero(linked)
            cuts = np.flatnonzero(np.diff(left[pairs])) + 1
            for part in np.split(pairs, cuts):  # all partners of one set together
                if len(part):
                    one, others = left[part[0]], right[part]
                    low, high = others.min(), others.max() + 1
                    held[codes[ends[one] : ends[one + 1]]] = 1
                    both = np.add.reduceat(held[codes[ends[low] : ends[high]]], ends[low:high] - ends[low])[others - low]
                    held[codes[ends[one] : ends[one + 1]]] = 0
                    linked[part] = both >= similarity * (sizes[one] + sizes[others] - both)
            return linked

        return judge

    return prepare


def similar_documents(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", least_similarity: float = LEAST_SIMILARITY
) -> DataFrame:
    """Link documents whose sets of five-word sequences have a Jaccard index of ``least_similarity`` or more.

    Words are runs of anything but ASCII white space.  Returns one row per document:
    ``doc_id``, ``n_links`` (other documents linked to it directly), ``component_id``
    (the smallest id it reaches over links), ``kept`` (whether that is its own), ``root``
    (a number of its group, null without words) and ``text_key`` (a hash of the text).
    Equal sets are compared once and count as often as they occur.  Null and empty
    texts link with nothing.  Rows may repeat an id; a null id is never the smallest.
    Other columns are ignored.
    """
    texts = docs.select(
        F.col(doc_id).cast("long").alias("doc_id"), F.xxhash64(text).alias("text_key"), F.col(text).alias("text")
    )
    runs = runs_needed(least_similarity)
    rows = stored(texts.mapInArrow(_signing(runs), SIGNATURE_SCHEMA), "signatures")
    nodes = stored(
        rows.where("node IS NOT NULL")
        .groupBy("node")
        .agg(
            F.count("*").alias("weight"),
            F.min("doc_id").alias("first_id"),
            F.first("sketch").alias("sketch"),
            F.first("path").alias("path"),
        ),
        "sets",
    )
    members = stored(path_buckets(nodes, runs), "members")
    buckets = members.groupBy("node").agg(F.collect_set("bucket").alias("buckets"))
    met = stored(nodes.select("node", "weight", "first_id", "sketch").join(buckets, "node"), "met")
    alike = links_in_buckets(members, met.drop("first_id"), _alike(least_similarity))
    members = stored(shared_buckets(alike.select("bucket", "node").distinct()), "members")
    met = met.drop("sketch").join(members.select("node").distinct(), "node", "left_semi")
    no_id = F.lit(-(2**63))
    # a join by shuffle, so that the cost does not jump where the ids outgrow a broadcast
    wanted = met.select(F.coalesce("first_id", no_id).alias("key")).distinct().hint("merge")
    sets = (
        texts.withColumn("key", F.coalesce("doc_id", no_id))
        .join(wanted, "key", "left_semi")
        .select("text")
        .mapInArrow(_sets, "node long, grams array<long>")
        .dropDuplicates(["node"])
    )
    records = stored(met.drop("first_id").join(sets, "node"), "records")
    links = links_in_buckets(members, records, _comparison(least_similarity))
    return with_groups(rows.drop("sketch", "path"), nodes, links, "doc_id")


def one_of_each_group(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One document of each group of near duplicates, with all its columns.

    The one with the smallest id stays; a null id counts as the largest.  Texts
    without words are in no group and stay.
    """
    found = similar_documents(docs, doc_id, text).where("root IS NOT NULL")
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")
    stay = found.groupBy("root").agg(F.min(order).alias("stay")).select("stay.*")
    has_words = F.coalesce(F.col(text).rlike(r"[^ \t\n\x0B\f\r]"), F.lit(False))
    id_key = F.col(doc_id).cast("long")
    # the document stays in one column, so that its own names can't clash with the keys
    whole = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document")
    worded = docs.where(has_words).select(
        F.col(doc_id).isNull().alias("no_id"), F.coalesce(id_key, F.lit(-1)).alias("doc_id"), F.xxhash64(text).alias("text_key"), whole
    )
    keys = ["no_id", "doc_id", "text_key"]
    chosen = stay.withColumn("doc_id", F.coalesce("doc_id", F.lit(-1)))
    once = worded.join(chosen, keys, "left_semi").dropDuplicates(keys).select("document.*")
    return once.unionByName(docs.where(~has_words))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    found = similar_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return found.select("doc_id", "n_links", "component_id", "kept")

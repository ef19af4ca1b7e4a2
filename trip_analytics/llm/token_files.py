"""Token counts of the documents in flat token files that have no index.

Such a file is one long run of token ids in which every document ends with a
separator id.  Files are read in blocks of fixed size.  Each block is searched
for separators on its own; a prefix scan over the blocks' totals then tells how
many tokens of a block's first document lie in earlier blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trip_analytics.llm.links import stored

BLOCK_BYTES = 1 << 22
#: Numpy type of the ids in a file, by their bytes.
ID_TYPES = {2: "<u2", 4: "<u4"}

SCAN_SCHEMA = "file string, block long, size long, tail long, lengths array<long>, ids array<long>"


def read_token_blocks(spark: SparkSession, path: str, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Flat token files as blocks: ``file``, ``block`` (its number) and ``tokens`` (bytes).

    Spark reads a file as a whole, so a file must fit an executor's memory and
    stay below 2 GB; writers cut their output into such files.
    """
    if block_bytes % 4:
        raise ValueError("a block must hold whole token ids")
    files = spark.read.format("binaryFile").load(path).select(F.col("path").alias("file"), "content", "length")
    last = F.floor(F.greatest(F.col("length") - 1, F.lit(0)) / block_bytes)
    blocks = files.select("file", "content", F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("block"))
    start = (F.col("block") * block_bytes + 1).cast("int")
    return blocks.select("file", "block", F.col("content").substr(start, F.lit(block_bytes)).alias("tokens"))


def token_counts(blocks: DataFrame, separator: int, id_bytes: int = 2) -> DataFrame:
    """Number of tokens of each document in flat token files.

    ``blocks`` holds ``file``, ``block`` (increasing within a file), ``tokens`` and, if
    the writer kept them, ``doc_ids`` of the documents that end in the block.  Returns
    one row per document: ``file``, ``position`` in the file from 0, ``doc_id`` (null
    if unknown), ``n_tokens`` without the separator, and ``ended``: false for tokens
    after a file's last separator.

    A separator right after another is a document of 0 tokens.  Null and empty
    blocks hold nothing.  Blocks of one file must not repeat.
    """
    kind = np.dtype(ID_TYPES[id_bytes])
    unknown = F.array().cast("array<long>")
    ids = F.coalesce(F.col("doc_ids").cast("array<long>"), unknown) if "doc_ids" in blocks.columns else unknown

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, tails, lengths = [], [], []
            for raw in batch.column(2):
                tokens = np.frombuffer(raw.as_buffer() or b"", kind)
                ends = np.flatnonzero(tokens == separator)
                sizes.append(len(tokens))
                tails.append(len(tokens) - (ends[-1] + 1 if len(ends) else 0))
                lengths.append(np.diff(ends, prepend=-1) - 1)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(sizes, pa.int64()), pa.array(tails, pa.int64())]
                + [pa.array(lengths, pa.list_(pa.int64())), batch.column(3)],
                ["file", "block", "size", "tail", "lengths", "ids"],
            )

    rows = blocks.select(F.col("file").cast("string"), F.col("block").cast("long"), "tokens", ids.alias("ids"))
    scanned = stored(rows.mapInArrow(scan, SCAN_SCHEMA), "token-blocks")
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    upto = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, 0)
    totals = (
        scanned.select("file", "block", "size", "tail", F.size("lengths").alias("found"))
        .withColumn("end", F.sum("size").over(upto))
        .withColumn("separated", F.when(F.col("found") > 0, F.col("end") - F.col("tail")))
        .withColumn("carried", F.col("end") - F.col("size") - F.coalesce(F.max("separated").over(earlier), F.lit(0)))
        .withColumn("before", F.coalesce(F.sum("found").over(earlier), F.lit(0)))
    )
    ended = (
        scanned.select("file", "block", F.posexplode(F.arrays_zip("lengths", "ids")).alias("place", "doc"))
        .join(totals.select("file", "block", "carried", "before"), ["file", "block"])
        .select(
            "file",
            (F.col("before") + F.col("place")).alias("position"),
            F.col("doc.ids").alias("doc_id"),
            (F.col("doc.lengths") + F.when(F.col("place") == 0, F.col("carried")).otherwise(0)).alias("n_tokens"),
            F.lit(True).alias("ended"),
        )
    )
    rest = totals.groupBy("file").agg(
        F.sum("found").alias("position"),
        F.lit(None).cast("long").alias("doc_id"),
        (F.max("end") - F.coalesce(F.max("separated"), F.lit(0))).alias("n_tokens"),
        F.lit(False).alias("ended"),
    )
    return ended.unionByName(rest.where("n_tokens > 0"))

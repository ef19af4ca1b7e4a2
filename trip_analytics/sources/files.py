"""File listings and table detail, computed by Spark over the file index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_BINARY_FILE_COLUMNS = {"path", "modificationTime", "length", "content"}


def file_inventory(spark: SparkSession, path: str, recursive: bool = False) -> DataFrame:
    """``path, modificationTime, length`` (plus any partition columns) of the
    data files under ``path``.  File contents are never read; hidden files
    (``_SUCCESS``, ``.crc``) are left out by Spark's file index."""
    reader = spark.read.format("binaryFile")
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    return reader.load(path).drop("content")


def table_detail(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """One row about a stored table: ``format, location, num_files,
    size_in_bytes, last_modified, partition_columns``.

    Partition columns are those Spark discovers from ``name=value`` folders,
    in folder order; empty for an unpartitioned table.
    """
    files = file_inventory(spark, path)
    partition_columns = [c for c in files.columns if c not in _BINARY_FILE_COLUMNS]
    parts = F.array(*[F.lit(c) for c in partition_columns]) if partition_columns else F.array().cast("array<string>")
    return files.agg(
        F.lit(fmt.lower()).alias("format"),
        F.lit(path).alias("location"),
        F.count(F.lit(1)).alias("num_files"),
        F.coalesce(F.sum("length"), F.lit(0)).cast("bigint").alias("size_in_bytes"),
        F.max("modificationTime").alias("last_modified"),
        parts.alias("partition_columns"),
    )


# Target size of one written file: large enough to keep file counts and
# listing costs low on a big table, small enough for one task to sort in memory,
# where trips take about ten times the room.
TARGET_FILE_BYTES = 64 * 1024 * 1024


def file_count_for(spark: SparkSession, df: DataFrame, target_bytes: int = TARGET_FILE_BYTES) -> int | None:
    """How many files a rewrite of ``df`` needs so each holds about
    ``target_bytes``, from the sizes of the files ``df`` reads (listing only;
    Parquet in, Parquet out, so the sizes are comparable).  None when ``df``
    reads no files."""
    paths = df.inputFiles()
    if not paths:
        return None
    size = spark.read.format("binaryFile").load(paths).agg(F.coalesce(F.sum("length"), F.lit(0))).first()[0]
    return max(1, -(-int(size) // target_bytes))

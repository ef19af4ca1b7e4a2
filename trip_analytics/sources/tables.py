"""Writing curated trip tables: plain, time-clustered, per year.

Writes go through Spark's file committer: a task lost mid-write is retried
and only committed task output becomes visible, so a lost executor never
leaves half a table behind.  No writer here reads and overwrites the same
path.

Writers refuse a path that already holds data unless the caller passes
``replace=True``: replacing a table (its rows and schema) removes what was
there, and that is the caller's decision.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trip_analytics.sources.files import file_count_for

TIME_COLUMN = "pickup_datetime"
YEAR_COLUMN = "year"
FILE_COLUMN = "_file"


def _mode(replace: bool) -> str:
    return "overwrite" if replace else "errorifexists"


def write_trips(
    df: DataFrame,
    path: str,
    fmt: str = "parquet",
    max_records_per_file: int | None = None,
    replace: bool = False,
) -> None:
    """Write ``df`` as the table at ``path``; with ``replace`` an existing
    table there is replaced, rows and schema."""
    writer = df.write.format(fmt).mode(_mode(replace))
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    writer.save(path)


def cluster_by_time(
    df: DataFrame, files: int | None = None, column: str = TIME_COLUMN, leading: Sequence[str] = ()
) -> DataFrame:
    """Range-partition ``df`` on ``column`` and sort each partition by it, so
    each output file holds one contiguous time range.

    The number of partitions follows the size of the files that ``df`` reads,
    so that a task sorts about ``TARGET_FILE_BYTES`` of them however large the
    table is.  Where ``files`` allows fewer, each file takes several successive
    partitions after they are sorted.  ``leading`` columns that never fall as
    ``column`` rises can head the sort order, so that a write partitioned by
    them needs no sort of its own.

    A hash of the whole row is the second range key: many rows with one
    equal time (a hot key) can then be split over several files, whose
    ranges meet only at that shared value.  The hash is deterministic, so a
    retried task sees the same split.
    """
    salt = F.xxhash64(*[F.col(f"`{c}`") for c in df.columns])
    needed = file_count_for(df.sparkSession, df)
    per_file = -(-needed // files) if files and needed else 1
    parts = files * per_file if files else needed
    keyed = df.repartitionByRange(*([parts] if parts else []), F.col(column), salt)
    ordered = keyed.sortWithinPartitions(*leading, column)
    if per_file == 1:
        return ordered
    placed = ordered.withColumn(FILE_COLUMN, F.floor(F.spark_partition_id() / per_file).cast("int"))
    return placed.repartitionById(files, F.col(FILE_COLUMN)).drop(FILE_COLUMN)


def write_clustered(
    df: DataFrame,
    path: str,
    files: int | None = None,
    fmt: str = "parquet",
    column: str = TIME_COLUMN,
    replace: bool = False,
) -> None:
    """Write ``df`` to ``path`` as (at most ``files``) time-clustered files."""
    write_trips(cluster_by_time(df, files, column), path, fmt, replace=replace)


def compact(
    spark: SparkSession, src: str, dst: str, files: int | None = None, fmt: str = "parquet", column: str = TIME_COLUMN
) -> DataFrame:
    """Rewrite the table at ``src`` into at most ``files`` files at a new path
    ``dst``, range-clustered on ``column``; returns the new table.  By default
    the number of files follows the table's size."""
    if src.rstrip("/") == dst.rstrip("/"):
        raise ValueError("compaction must write to a new location")
    write_clustered(spark.read.format(fmt).load(src), dst, files, fmt, column)
    return spark.read.format(fmt).load(dst)


def with_year(trips: DataFrame, column: str = TIME_COLUMN) -> DataFrame:
    return trips.withColumn(YEAR_COLUMN, F.year(F.col(column)))


def write_years(
    trips: DataFrame,
    root: str,
    files: int | None = None,
    column: str = TIME_COLUMN,
    fmt: str = "parquet",
    replace: bool = False,
) -> None:
    """Write curated trips as one folder per calendar pickup year under
    ``root`` (``year=2018/``, ``year=2019/``); ``replace`` replaces an
    existing table there.

    Rows are range-partitioned on time first, so each task writes files for
    one or two years instead of every task writing to every year.
    """
    clustered = cluster_by_time(with_year(trips, column), files, column, leading=[YEAR_COLUMN])
    clustered.write.format(fmt).mode(_mode(replace)).partitionBy(YEAR_COLUMN).save(root)


def read_years(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """The yearly tables read back as one table with a ``year`` column."""
    return spark.read.format(fmt).load(root)


def read_year(spark: SparkSession, root: str, year: int, fmt: str = "parquet") -> DataFrame:
    """One year's curated trips; only that year's folder is scanned
    (partition pruning on ``year``)."""
    return read_years(spark, root, fmt).where(F.col(YEAR_COLUMN) == year).drop(YEAR_COLUMN)


def replace_year(trips: DataFrame, root: str, year: int, files: int | None = None, column: str = TIME_COLUMN, fmt: str = "parquet") -> None:
    """Replace only the folder of ``year`` under ``root`` with ``trips`` of
    that year.  Dynamic partition overwrite leaves other years untouched, and
    running it again gives the same table.  Replacing that one folder is the
    purpose of this call."""
    rows = with_year(trips, column).where(F.col(YEAR_COLUMN) == year)
    (
        cluster_by_time(rows, files, column, leading=[YEAR_COLUMN]).write.format(fmt)
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(YEAR_COLUMN)
        .save(root)
    )

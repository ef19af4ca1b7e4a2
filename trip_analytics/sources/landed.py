"""Landed monthly trip files (``yellow_tripdata_YYYY-MM.parquet``).

Monthly files are published one by one, and their column types drift (a
count stored as BIGINT one month and DOUBLE the next), so Parquet schema
merging cannot read them together.  Each group of files with one physical
schema is read on its own and normalised to the canonical types; only then
are the groups unioned.  The number of groups is the number of distinct
schemas, not the number of files.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trip_analytics.operators.normalize import CANONICAL_SCHEMA, LANDED_COLUMNS, curate_trips, normalize_trips
from trip_analytics.sources.files import file_inventory

# File name of a monthly landed file; the month is the publication month.
MONTH_FILE_PATTERN = r"yellow_tripdata_(\d{4})-(\d{2})"

# Footers that are read at the same time.
FOOTERS_AT_ONCE = 16


def _month_key(year: int, month: int) -> int:
    return year * 12 + month - 1


def in_month_range(path: Column, first: str, last: str) -> Column:
    """Whether a landed file path names a publication month in ``[first,
    last]`` (``YYYY-MM``, inclusive)."""
    fy, fm = (int(x) for x in first.split("-"))
    ly, lm = (int(x) for x in last.split("-"))
    year = F.regexp_extract(path, MONTH_FILE_PATTERN, 1)
    month = F.regexp_extract(path, MONTH_FILE_PATTERN, 2)
    key = year.try_cast("int") * 12 + month.try_cast("int") - 1
    return (year != "") & (key >= _month_key(fy, fm)) & (key <= _month_key(ly, lm))


def landed_files(spark: SparkSession, root: str, first: str, last: str) -> DataFrame:
    """``path`` of the data files under ``root`` that belong to a monthly
    landed file published in ``[first, last]`` (``YYYY-MM``)."""
    inv = file_inventory(spark, root, recursive=True).select("path")
    return inv.where(F.col("path").endswith(".parquet") & in_month_range(F.col("path"), first, last))


def file_schemas(spark: SparkSession, paths: list[str]) -> dict[str, StructType]:
    """Each Parquet file's columns as stored.  Spark reads only the footers, whatever the size of
    the files; several are read at a time."""
    with ThreadPoolExecutor(FOOTERS_AT_ONCE) as pool:
        return dict(zip(paths, pool.map(lambda path: spark.read.parquet(path).schema, paths), strict=True))


def read_landed_paths(
    spark: SparkSession,
    paths: list[str],
    names: dict[str, str] = LANDED_COLUMNS,
    start=None,
    end=None,
) -> DataFrame:
    """Canonical trips from the given landed data files: files are grouped by
    physical schema, each group is read and normalised on its own, and the
    groups are unioned.  With ``start`` and ``end`` only pickups in
    ``[start, end)`` are kept, pushed to each group's scan."""
    groups: dict[str, list[str]] = {}
    for path, schema in file_schemas(spark, sorted(paths)).items():
        groups.setdefault(schema.simpleString(), []).append(path)
    out = None
    for group in groups.values():
        raw = spark.read.parquet(*group)
        part = normalize_trips(raw, names) if start is None or end is None else curate_trips(raw, start, end, names)
        out = part if out is None else out.unionByName(part)
    return out


def read_months(
    spark: SparkSession,
    root: str,
    first: str,
    last: str,
    names: dict[str, str] = LANDED_COLUMNS,
    start=None,
    end=None,
) -> DataFrame:
    """Canonical trips from the landed files of ``first`` .. ``last``
    (inclusive, ``YYYY-MM``), each schema group normalised before the union.

    Only the paths and column types of the landed data files come to the driver, to
    plan one scan per distinct schema.
    """
    paths = [r["path"] for r in landed_files(spark, root, first, last).orderBy("path").collect()]
    if not paths:
        raise ValueError(f"no landed files for {first}..{last} under {root}")
    return read_landed_paths(spark, paths, names, start, end)


def month_file_schemas(spark: SparkSession, root: str, names: dict[str, str] = LANDED_COLUMNS) -> DataFrame:
    """``source_file, column, stored_type, target_column, target_type,
    needs_cast``: how each landed monthly file under ``root`` stores its columns,
    and which canonical column each one fills (NULL if none).  A file delivered
    with several types has a row for each."""
    month_file = F.regexp_extract("path", rf"{MONTH_FILE_PATTERN}[^/]*", 0)
    files = file_inventory(spark, root, recursive=True).where(F.col("path").endswith(".parquet") & (month_file != ""))
    names_of = {r["path"]: r["source_file"] for r in files.select("path", month_file.alias("source_file")).collect()}
    columns = {
        (names_of[path], field.name, field.dataType.simpleString().upper())
        for path, schema in file_schemas(spark, list(names_of)).items()
        for field in schema
    }
    stored = spark.createDataFrame(sorted(columns), "source_file string, column string, stored_type string")
    targets = {source.lower(): name for name, source in names.items()}
    used = F.create_map(*[F.lit(x) for pair in targets.items() for x in pair])
    types = F.create_map(*[F.lit(x) for f in CANONICAL_SCHEMA for x in (f.name, f.dataType.simpleString().upper())])
    return (
        stored.withColumn("target_column", F.try_element_at(used, F.lower("column")))
        .withColumn("target_type", F.try_element_at(types, F.col("target_column")))
        .withColumn("needs_cast", F.col("stored_type") != F.col("target_type"))
    )

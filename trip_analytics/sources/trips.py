"""Reading trip tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` stored as ``<root>/<name>.parquet``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Lazy Parquet scan of table ``name`` under ``root``."""
    return spark.read.parquet(table_path(root, name))


def read_raw_trips(spark: SparkSession, uri: str, options: dict[str, str] | None = None) -> DataFrame:
    """Lazy scan of a raw trip feed at any Hadoop file system URI.

    Credentials for object stores belong in the cluster configuration; extra
    reader options (for example ``mergeSchema``) pass through ``options``.
    """
    return spark.read.options(**(options or {})).parquet(uri)


def read_trips(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Scan a stored curated trip table by path."""
    return spark.read.format(fmt).load(path)


def register(df: DataFrame, name: str, cache: bool = False) -> DataFrame:
    """Expose ``df`` to SQL as the temporary view ``name``.

    ``cache`` keeps a small dimension in executor memory across queries; do
    not cache the fact table.
    """
    if cache:
        df = df.cache()
    df.createOrReplaceTempView(name)
    return df

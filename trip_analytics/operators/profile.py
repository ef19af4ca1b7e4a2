"""Column profiles and partition balance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, TimestampNTZType, TimestampType

from trip_analytics.operators.normalize import CANONICAL_SCHEMA, CURATED_TRIPS_SQL


def profile(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per column: ``column, count, mean, stddev, min_number,
    max_number, min_text, max_text``.

    Numeric columns get mean, sample standard deviation (NULL below two
    values) and numeric extremes; text and time columns get their smallest and
    largest value as text (code point order; times as ``yyyy-MM-dd
    HH:mm:ss``).  All statistics come from one aggregate pass.
    """
    columns = columns or df.columns
    types = {f.name: f.dataType for f in df.schema.fields}
    aggs, items = [], []
    null_d = F.lit(None).cast("double")
    null_s = F.lit(None).cast("string")
    for i, name in enumerate(columns):
        c = F.col(f"`{name}`")
        dtype = types[name]
        aggs.append(F.count(c).alias(f"c{i}"))
        if isinstance(dtype, NumericType):
            x = c.cast("double")
            aggs += [
                F.avg(x).alias(f"a{i}"),
                F.stddev_samp(x).alias(f"s{i}"),
                F.min(x).alias(f"lo{i}"),
                F.max(x).alias(f"hi{i}"),
            ]
            stats = [F.col(f"a{i}"), F.col(f"s{i}"), F.col(f"lo{i}"), F.col(f"hi{i}"), null_s, null_s]
        else:
            if isinstance(dtype, (TimestampNTZType, TimestampType)):
                lo = F.date_format(F.min(c), "yyyy-MM-dd HH:mm:ss")
                hi = F.date_format(F.max(c), "yyyy-MM-dd HH:mm:ss")
            else:
                lo, hi = F.min(c.cast("string")), F.max(c.cast("string"))
            aggs += [lo.alias(f"lo{i}"), hi.alias(f"hi{i}")]
            stats = [null_d, null_d, null_d, null_d, F.col(f"lo{i}"), F.col(f"hi{i}")]
        names = ["mean", "stddev", "min_number", "max_number", "min_text", "max_text"]
        items.append(
            F.struct(
                F.lit(name).alias("column"),
                F.col(f"c{i}").alias("count"),
                *[s.alias(n) for s, n in zip(stats, names)],
            )
        )
    return df.agg(*aggs).select(F.inline(F.array(*items)))


def partition_sizes(df: DataFrame) -> DataFrame:
    """``partition_id, rows`` for every non-empty partition of ``df`` as
    scanned, smallest first."""
    return (
        df.groupBy(F.spark_partition_id().alias("partition_id"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .orderBy("rows", "partition_id")
    )


def _profile_row_sql(name: str, kind: str) -> str:
    if kind == "number":
        return (
            f"SELECT '{name}' AS \"column\", count({name}) AS count, avg({name}) AS mean, "
            f"stddev_samp({name}) AS stddev, CAST(min({name}) AS DOUBLE) AS min_number, "
            f"CAST(max({name}) AS DOUBLE) AS max_number, CAST(NULL AS VARCHAR) AS min_text, "
            f"CAST(NULL AS VARCHAR) AS max_text FROM trips"
        )
    if kind == "time":
        lo, hi = f"strftime(min({name}), '%Y-%m-%d %H:%M:%S')", f"strftime(max({name}), '%Y-%m-%d %H:%M:%S')"
    else:
        lo, hi = f"min({name})", f"max({name})"
    return (
        f"SELECT '{name}' AS \"column\", count({name}) AS count, CAST(NULL AS DOUBLE) AS mean, "
        f"CAST(NULL AS DOUBLE) AS stddev, CAST(NULL AS DOUBLE) AS min_number, "
        f"CAST(NULL AS DOUBLE) AS max_number, {lo} AS min_text, {hi} AS max_text FROM trips"
    )


def _kind(dtype) -> str:
    if isinstance(dtype, NumericType):
        return "number"
    if isinstance(dtype, (TimestampNTZType, TimestampType)):
        return "time"
    return "text"


# Reference SQL (DuckDB, over the ``trip_records`` view) of the curated-trip profile.
PROFILE_TRIPS_SQL = CURATED_TRIPS_SQL + "\nUNION ALL\n".join(
    _profile_row_sql(f.name, _kind(f.dataType)) for f in CANONICAL_SCHEMA.fields
)

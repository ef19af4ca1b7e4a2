"""Grouped counts, means, ratios and shares.

All of them are hash aggregates: Spark combines rows inside each task before
the shuffle, so a hot key (one zone holding a third of all trips) costs one
partial row per task, not a skewed partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def row_count(df: DataFrame, name: str = "row_count") -> DataFrame:
    """One row with the number of rows."""
    return df.agg(F.count(F.lit(1)).alias(name))


def count_by(df: DataFrame, keys: Sequence[Column], counted: Column | None = None, name: str = "count") -> DataFrame:
    """Rows per group, or non-NULL values of ``counted`` per group.

    Counting a column rather than rows means a group whose key is NULL shows
    a count of 0 when the counted column is that key.
    """
    measure = F.count(F.lit(1)) if counted is None else F.count(counted)
    return df.groupBy(*keys).agg(measure.alias(name))


def mean_by(df: DataFrame, keys: Sequence[Column], value: Column, name: str) -> DataFrame:
    """Mean of ``value`` per group, NULLs ignored (NULL when the group has none)."""
    return df.groupBy(*keys).agg(F.avg(value).alias(name))


def ratio_of_means(numerator: Column, denominator: Column) -> Column:
    """``100 * mean(numerator) / mean(denominator)``; NULL for a zero denominator."""
    return F.try_divide(F.avg(numerator), F.avg(denominator)) * F.lit(100.0)


def non_negative(df: DataFrame, *columns: str) -> DataFrame:
    """Rows where every named column is ``>= 0``: NULL drops out, zero stays."""
    cond = None
    for name in columns:
        term = F.col(name) >= 0
        cond = term if cond is None else cond & term
    return df.where(cond)


def share_within(df: DataFrame, partition_keys: Sequence[str], value: str, name: str = "share_pct") -> DataFrame:
    """Each row's ``value`` as a percent of the sum of its group.

    Meant for aggregated input (a few rows per group): the window shuffles on
    the group keys only.
    """
    total = F.sum(F.col(value)).over(Window.partitionBy(*partition_keys))
    return df.withColumn(name, F.col(value) * F.lit(100.0) / total)


def trailing_sum(
    daily: DataFrame, date_col: str, value: str, days: int, name: str
) -> DataFrame:
    """Sum of ``value`` over each date and the ``days - 1`` calendar days before it.

    Each daily row is sent to the ``days`` dates it contributes to and summed
    there, then matched back to the dates present.  Missing days count 0.
    This is an ordinary aggregate, so it stays distributed however long the
    series is (a global window would put every date in one task).
    """
    offsets = F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("_offset")
    spread = (
        daily.select(F.col(date_col), F.col(value), offsets)
        .select(F.date_add(F.col(date_col), F.col("_offset")).alias(date_col), F.col(value))
        .groupBy(date_col)
        .agg(F.sum(value).alias(name))
    )
    return daily.join(spread, on=date_col, how="left")

"""Sorts, previews, top-k and per-group ranking."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def preview(df: DataFrame, n: int = 10) -> DataFrame:
    """Any ``n`` rows, in no particular order."""
    return df.limit(n)


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows by ``order``.

    A sort followed by a limit is planned as a single top-k operator: each
    task keeps its best ``k`` rows and only those reach the final merge.
    """
    return df.orderBy(*order).limit(k)


def top_n_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], n: int, rank_col: str = "rank"
) -> DataFrame:
    """Rows ranked 1..n within each group by ``order`` (ties broken by ``order``)."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def argmax_by(
    df: DataFrame, group: Sequence[str], value: str, key: str, extra: dict[str, Column] | None = None
) -> DataFrame:
    """Per group, the ``key`` with the largest ``value``; ties pick the smallest key.

    One aggregate with a struct maximum, so no window and no second shuffle.
    Returns the group columns, ``key``, ``value`` and one column per entry of
    ``extra`` (name to an aggregate over the whole group).
    """
    extra = extra or {}
    best = F.max(F.struct(F.col(value).alias("v"), (-F.col(key)).alias("neg_k")))
    aggregates = [best.alias("_best")] + [agg.alias(name) for name, agg in extra.items()]
    return df.groupBy(*group).agg(*aggregates).select(
        *group,
        (-F.col("_best.neg_k")).alias(key),
        F.col("_best.v").alias(value),
        *extra.keys(),
    )

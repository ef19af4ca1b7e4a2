"""Long-to-wide reshaping and masking of aggregated cells."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def mean_cells(df: DataFrame, row: str, col: str, value: str, name: str) -> DataFrame:
    """Long form of a pivot: mean ``value`` per (row, col) pair.

    Rows with a NULL row or column key are dropped, as a pivot table drops
    them.
    """
    return (
        df.where(F.col(row).isNotNull() & F.col(col).isNotNull())
        .groupBy(row, col)
        .agg(F.avg(value).alias(name))
    )


def mask_below(df: DataFrame, columns: Sequence[str], threshold: float) -> DataFrame:
    """Cells strictly below ``threshold`` become NULL; other rows and cells stay."""
    out = df
    for name in columns:
        c = F.col(f"`{name}`")
        out = out.withColumn(name, F.when(c >= threshold, c))
    return out


def pivot_wide(df: DataFrame, row: str, col: str, value: str, columns: Sequence[str]) -> DataFrame:
    """One row per ``row`` key and one column per value in ``columns``.

    ``columns`` must be given: finding them from the data would cost another
    pass.  Each cell holds the single value of its (row, col) pair, so the
    input should already have one row per pair (see ``mean_cells``).
    """
    return df.groupBy(row).pivot(col, list(columns)).agg(F.first(value))

"""Quantile classes for choropleth maps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def quantile_edges(df: DataFrame, value: str, k: int = 5) -> list[float]:
    """Distinct upper edges of ``k`` quantile classes of ``value``.

    Edge j is the j/k quantile, interpolated linearly at position
    ``(n - 1) * j / k`` of the ascending values; repeated edges are kept once.
    The exact percentile is computed by one aggregate job and only the ``k``
    edges come back to the driver.  Run this on aggregated rows (one per
    zone), not on the fact table: the exact percentile holds the distinct
    values of its input in memory.
    """
    probs = [j / k for j in range(1, k + 1)]
    row = df.agg(F.percentile(F.col(value).cast("double"), probs).alias("edges")).first()
    edges = row["edges"] or []
    distinct: list[float] = []
    for e in edges:
        if e is not None and (not distinct or e != distinct[-1]):
            distinct.append(float(e))
    return distinct


def quantile_classes(df: DataFrame, value: str, k: int = 5) -> DataFrame:
    """Adds ``class`` (number of edges strictly below the value, from 0) and
    ``class_upper`` (the edge at that position)."""
    edges = quantile_edges(df, value, k)
    edge_array = F.array(*[F.lit(e) for e in edges]) if edges else F.array().cast("array<double>")
    v = F.col(value).cast("double")
    klass = F.size(F.filter(edge_array, lambda e: e < v))
    return df.withColumn("class", klass.cast("int")).withColumn(
        "class_upper", F.try_element_at(edge_array, F.col("class") + 1)
    )

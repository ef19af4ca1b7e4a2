"""Joins of aggregated trips to the zone dimensions.

Trips reach zones by id only, and always after aggregation, so the fact side
of every join is already small (one row per zone, route or zone-day).  Spark
broadcasts the dimension if its size in bytes allows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def with_zone_shapes(counts: DataFrame, id_col: str, shapes: DataFrame) -> DataFrame:
    """Inner join of per-zone rows to the zone geometry dimension.

    Ids without a shapes row and zones without rows drop out; an id with two
    shapes rows gives two rows.  ``shapes`` is the output of
    ``load_zone_shapes``.
    """
    return counts.join(shapes, counts[id_col] == shapes["location_id"], "inner")


def with_zone_names(df: DataFrame, id_col: str, lookup: DataFrame, prefix: str) -> DataFrame:
    """Left join adding ``<prefix>_zone`` and ``<prefix>_borough`` by id.

    ``lookup`` is the output of ``load_zone_lookup``; unmatched ids keep NULL.
    """
    dim = lookup.select(
        F.col("location_id").alias(f"_{prefix}_id"),
        F.col("zone").alias(f"{prefix}_zone"),
        F.col("borough").alias(f"{prefix}_borough"),
    )
    return df.join(dim, df[id_col] == dim[f"_{prefix}_id"], "left").drop(f"_{prefix}_id")


def with_route_names(routes: DataFrame, lookup: DataFrame) -> DataFrame:
    """Both ends of each (pickup_location_id, dropoff_location_id) row named."""
    named = with_zone_names(routes, "pickup_location_id", lookup, "pickup")
    return with_zone_names(named, "dropoff_location_id", lookup, "dropoff")

"""Zone dimensions: id to borough and name, and id to WKT geometry.

The zone files are small CSVs published next to the trip data.  They may
arrive as CSV or already as a table; both readers take the columns they need
by name, in any order and letter case, and turn the missing-value markers
``N/A``, ``NA`` and empty text into NULL (the markers pandas reads as
missing).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trip_analytics.functions.numbers import null_markers_to_null
from trip_analytics.operators.normalize import resolve_column


def read_zone_csv(spark: SparkSession, path: str) -> DataFrame:
    """A zone CSV as text columns; quoted WKT with commas stays whole."""
    return (
        spark.read.option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", False)
        .csv(path)
    )


def _text(df: DataFrame, name: str):
    actual, _ = resolve_column(df, name)
    return null_markers_to_null(F.col(f"`{actual}`").cast("string"))


def _id(df: DataFrame, name: str):
    actual, _ = resolve_column(df, name)
    return F.col(f"`{actual}`").try_cast("double").try_cast("bigint")


def load_zone_lookup(zones: DataFrame) -> DataFrame:
    """Zone lookup dimension: ``location_id, borough, zone, service_zone``."""
    return zones.select(
        _id(zones, "LocationID").alias("location_id"),
        _text(zones, "Borough").alias("borough"),
        _text(zones, "Zone").alias("zone"),
        _text(zones, "service_zone").alias("service_zone"),
    )


def load_zone_shapes(shapes: DataFrame) -> DataFrame:
    """Zone geometry dimension: ``location_id, zone, the_geom`` (WKT text).

    A repeated id stays repeated: joins to it repeat the matching row.
    """
    return shapes.select(
        _id(shapes, "LocationID").alias("location_id"),
        _text(shapes, "zone").alias("zone"),
        _text(shapes, "the_geom").alias("the_geom"),
    )


# Reference SQL (DuckDB, over the ``zone_lookup`` and ``zone_shapes`` views).


def _marker_null_sql(c: str) -> str:
    return f"CASE WHEN {c} IN ('N/A', 'NA', '') THEN NULL ELSE {c} END"


LOAD_ZONE_LOOKUP_SQL = f"""
SELECT CAST(LocationID AS BIGINT) AS location_id, {_marker_null_sql('Borough')} AS borough,
       {_marker_null_sql('Zone')} AS zone, {_marker_null_sql('service_zone')} AS service_zone
FROM zone_lookup
"""

LOAD_ZONE_SHAPES_SQL = f"""
SELECT CAST(LocationID AS BIGINT) AS location_id, {_marker_null_sql('zone')} AS zone,
       {_marker_null_sql('the_geom')} AS the_geom
FROM zone_shapes
"""

"""Zone reports: trips per pickup and dropoff zone, with geometry for maps.

Trips are counted per zone id first (a few hundred rows), then joined to the
zone dimension, so the join never touches the fact table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trip_analytics.functions.geometry import wkt_geometry
from trip_analytics.functions.time import trip_date
from trip_analytics.operators.aggregates import count_by
from trip_analytics.operators.classes import quantile_classes
from trip_analytics.operators.joins import with_route_names, with_zone_shapes
from trip_analytics.operators.normalize import CURATED_TRIPS_SQL, pickup_month, resolve_column
from trip_analytics.storage import materialize_small

P = "pickup_datetime"


def _zone_counts(trips: DataFrame, id_col: str, shapes: DataFrame, parse: bool) -> DataFrame:
    counts = count_by(trips.where(F.col(id_col).isNotNull()), [F.col(id_col)], F.col(id_col), "trip_count")
    joined = with_zone_shapes(counts, id_col, shapes)
    geometry = wkt_geometry(F.col("the_geom")) if parse else F.col("the_geom")
    return joined.select(F.col("zone"), F.col(id_col), geometry.alias("geometry"), F.col("trip_count"))


def pickups_by_zone(trips: DataFrame, shapes: DataFrame) -> DataFrame:
    """``zone, pickup_location_id, geometry, trip_count`` with WKT text,
    sorted by id.  ``shapes`` is the output of ``load_zone_shapes``."""
    return _zone_counts(trips, "pickup_location_id", shapes, parse=False).orderBy("pickup_location_id")


def dropoffs_by_zone(trips: DataFrame, shapes: DataFrame) -> DataFrame:
    """``zone, dropoff_location_id, geometry, trip_count`` with WKT text,
    sorted by id."""
    return _zone_counts(trips, "dropoff_location_id", shapes, parse=False).orderBy("dropoff_location_id")


def daily_pickups_by_zone(trips: DataFrame, shapes: DataFrame, year: int = 2018, month: int = 1) -> DataFrame:
    """``zone, pickup_location_id, geometry, trip_count, trip_date``: pickups
    per zone and day within one month, with parsed geometry."""
    in_month = pickup_month(trips, year, month).where(F.col("pickup_location_id").isNotNull())
    counts = count_by(
        in_month,
        [trip_date(P).alias("trip_date"), F.col("pickup_location_id")],
        F.col("pickup_location_id"),
        "trip_count",
    )
    # The WKT is parsed once per zone row before the join, not once per output row.
    parsed = shapes.select("location_id", "zone", wkt_geometry(F.col("the_geom")).alias("geometry"))
    return counts.join(parsed, counts["pickup_location_id"] == parsed["location_id"], "inner").select(
        "zone", "pickup_location_id", "geometry", "trip_count", "trip_date"
    )


def pickup_zone_classes(trips: DataFrame, shapes: DataFrame, k: int = 5) -> DataFrame:
    """Pickup counts per zone with parsed geometry and a quantile ``class``
    (0-based) and ``class_upper`` edge, the data of a choropleth map.  The
    per-zone rows (one per zone) are materialised once, so computing the
    class edges does not scan the trips a second time."""
    rows = materialize_small(_zone_counts(trips, "pickup_location_id", shapes, parse=True))
    return quantile_classes(rows, "trip_count", k)


def dropoff_zone_classes(trips: DataFrame, shapes: DataFrame, k: int = 5) -> DataFrame:
    """Dropoff counts per zone with parsed geometry and quantile classes."""
    rows = materialize_small(_zone_counts(trips, "dropoff_location_id", shapes, parse=True))
    return quantile_classes(rows, "trip_count", k)


def zone_geometry(shapes_raw: DataFrame) -> DataFrame:
    """``object_id, location_id, geometry``: each zone shapes row with its WKT
    parsed.  ``shapes_raw`` is the zone shapes file as read."""
    oid, _ = resolve_column(shapes_raw, "OBJECTID")
    lid, _ = resolve_column(shapes_raw, "LocationID")
    geom, _ = resolve_column(shapes_raw, "the_geom")
    return shapes_raw.select(
        F.col(f"`{oid}`").cast("bigint").alias("object_id"),
        F.col(f"`{lid}`").cast("bigint").alias("location_id"),
        wkt_geometry(F.col(f"`{geom}`")).alias("geometry"),
    )


def borough_flows(trips: DataFrame, lookup: DataFrame) -> DataFrame:
    """``pickup_borough, dropoff_borough, trip_count``: trips between boroughs.

    Trips are first counted per zone pair (at most zones squared rows), then
    the pairs get their boroughs and are summed again.
    """
    pairs = count_by(trips, [F.col("pickup_location_id"), F.col("dropoff_location_id")], name="n")
    named = with_route_names(pairs, lookup)
    return named.groupBy("pickup_borough", "dropoff_borough").agg(F.sum("n").cast("bigint").alias("trip_count"))


# Reference SQL (DuckDB, over the ``trip_records``, ``zone_shapes`` and
# ``zone_lookup`` views).  Zone text markers N/A, NA and empty text are NULL.

def _marker_null(c: str) -> str:
    return f"CASE WHEN {c} IN ('N/A', 'NA', '') THEN NULL ELSE {c} END"


PICKUPS_BY_ZONE_SQL = CURATED_TRIPS_SQL + f"""
, t AS (SELECT pickup_location_id, count(pickup_location_id) AS trip_count
        FROM trips WHERE pickup_location_id IS NOT NULL GROUP BY 1)
SELECT {_marker_null('s.zone')} AS zone, t.pickup_location_id, {_marker_null('s.the_geom')} AS geometry, t.trip_count
FROM t JOIN zone_shapes s ON t.pickup_location_id = CAST(s.LocationID AS DOUBLE)
ORDER BY t.pickup_location_id
"""

DROPOFFS_BY_ZONE_SQL = CURATED_TRIPS_SQL + f"""
, t AS (SELECT dropoff_location_id, count(dropoff_location_id) AS trip_count
        FROM trips WHERE dropoff_location_id IS NOT NULL GROUP BY 1)
SELECT {_marker_null('s.zone')} AS zone, t.dropoff_location_id, {_marker_null('s.the_geom')} AS geometry, t.trip_count
FROM t JOIN zone_shapes s ON t.dropoff_location_id = CAST(s.LocationID AS DOUBLE)
ORDER BY t.dropoff_location_id
"""

BOROUGH_FLOWS_SQL = CURATED_TRIPS_SQL + f"""
, z AS (SELECT CAST(LocationID AS DOUBLE) AS id, {_marker_null('Borough')} AS borough FROM zone_lookup)
SELECT pu.borough AS pickup_borough, dz.borough AS dropoff_borough, count(*) AS trip_count
FROM trips t LEFT JOIN z pu ON t.pickup_location_id = pu.id LEFT JOIN z dz ON t.dropoff_location_id = dz.id
GROUP BY 1, 2
"""

# Counts of ``daily_pickups_by_zone`` with the WKT text in place of the parsed
# geometry (DuckDB here has no WKT reader; the parsing is checked on its own).
DAILY_PICKUPS_BY_ZONE_COUNTS_SQL = CURATED_TRIPS_SQL + f"""
, t AS (
  SELECT pickup_location_id, CAST(pickup_datetime AS DATE) AS trip_date, count(pickup_location_id) AS trip_count
  FROM trips
  WHERE pickup_datetime >= TIMESTAMP '2018-01-01 00:00:00' AND pickup_datetime < TIMESTAMP '2018-02-01 00:00:00'
    AND pickup_location_id IS NOT NULL
  GROUP BY 1, 2
)
SELECT {_marker_null('s.zone')} AS zone, t.pickup_location_id, {_marker_null('s.the_geom')} AS the_geom,
       t.trip_count, t.trip_date
FROM t JOIN zone_shapes s ON t.pickup_location_id = CAST(s.LocationID AS DOUBLE)
"""

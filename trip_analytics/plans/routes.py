"""Origin-destination routes: busiest pairs, full matrix, heatmap cells."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trip_analytics.functions.time import trip_date
from trip_analytics.operators.aggregates import count_by
from trip_analytics.operators.joins import with_route_names
from trip_analytics.operators.normalize import CURATED_TRIPS_SQL, known_zones
from trip_analytics.operators.pivot import mask_below, mean_cells, pivot_wide
from trip_analytics.operators.ranking import top_k
from trip_analytics.storage import materialize_small

PU = "pickup_location_id"
DO = "dropoff_location_id"


# Ids 264 and 265 are the "unknown" zones of the zone lookup.
KNOWN_ZONE_LIMIT = 264


def _both_known() -> Column:
    return F.col(PU).isNotNull() & F.col(DO).isNotNull()


def route_counts(trips: DataFrame) -> DataFrame:
    """``pickup_location_id, dropoff_location_id, trip_count`` for every
    directed pair with both ids known, same-zone pairs included."""
    known = trips.where(_both_known())
    return count_by(known, [F.col(PU), F.col(DO)], F.col(PU), "trip_count")


def route_counts_all(trips: DataFrame, lookup: DataFrame) -> DataFrame:
    """Every directed zone pair with its trip count, zone names and boroughs
    (NULL for ids without a lookup row)."""
    named = with_route_names(route_counts(trips), lookup)
    return named.select(
        "pickup_location_id",
        "dropoff_location_id",
        "pickup_zone",
        "pickup_borough",
        "dropoff_zone",
        "dropoff_borough",
        "trip_count",
    )


def top_routes(trips: DataFrame, lookup: DataFrame, k: int = 100, below: int = KNOWN_ZONE_LIMIT) -> DataFrame:
    """``pickup_location, dropoff_location, trip_count``: the ``k`` busiest
    directed routes between known zones (ids under ``below``).

    Order: count, pickup borough and dropoff borough descending (NULL
    boroughs last), then both ids ascending so the cut at ``k`` is
    deterministic.  Planned as a top-k: no global sort of the routes.
    """
    routes = count_by(known_zones(trips, below), [F.col(PU), F.col(DO)], F.col(PU), "trip_count")
    named = with_route_names(routes, lookup)
    order = [
        F.col("trip_count").desc(),
        F.col("pickup_borough").desc_nulls_last(),
        F.col("dropoff_borough").desc_nulls_last(),
        F.col("pickup_location_id").asc(),
        F.col("dropoff_location_id").asc(),
    ]
    return top_k(named, order, k).select(
        F.col("pickup_zone").alias("pickup_location"),
        F.col("dropoff_zone").alias("dropoff_location"),
        "trip_count",
    )


def route_matrix_long(top: DataFrame, threshold: float = 1000) -> DataFrame:
    """``pickup_location, dropoff_location, mean_trip_count``: heatmap cells of
    the top routes, keyed by zone **name** (two ids may share a name, so
    counts are averaged), masked below ``threshold``."""
    cells = mean_cells(top, "pickup_location", "dropoff_location", "trip_count", "mean_trip_count")
    return mask_below(cells, ["mean_trip_count"], threshold)


def route_matrix(top: DataFrame, threshold: float = 1000) -> DataFrame:
    """Heatmap matrix: one row per pickup zone name, one column per dropoff
    zone name, cells as in ``route_matrix_long``, sorted by pickup name.

    The column names come from the top routes, at most ``k`` of them, so
    collecting them is bounded by ``k``.  The cells are materialised once,
    so finding the names does not scan the trips a second time.
    """
    cells = materialize_small(route_matrix_long(top, threshold))
    names = [r[0] for r in cells.select("dropoff_location").distinct().orderBy("dropoff_location").collect()]
    return pivot_wide(cells, "pickup_location", "dropoff_location", "mean_trip_count", names).orderBy("pickup_location")


def approx_distinct_routes(trips: DataFrame, lg_buckets: int = 14) -> DataFrame:
    """``date, routes``: approximate number of distinct directed zone pairs per
    pickup date, from a HyperLogLog sketch of ``2 ** lg_buckets`` buckets
    (relative error below 1 %).  A date without a known pair has 0."""
    pair = F.when(_both_known(), F.xxhash64(F.col(PU), F.col(DO)))
    return trips.groupBy(trip_date(F.col("pickup_datetime")).alias("date")).agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(pair, lg_buckets)), F.lit(0)).cast("bigint").alias("routes")
    )


# Reference SQL (DuckDB, over the ``trip_records`` and ``zone_lookup`` views).

_ZONES_CTE = """
, z AS (
  SELECT CAST(LocationID AS DOUBLE) AS id,
         CASE WHEN Zone IN ('N/A', 'NA', '') THEN NULL ELSE Zone END AS zone,
         CASE WHEN Borough IN ('N/A', 'NA', '') THEN NULL ELSE Borough END AS borough
  FROM zone_lookup
)
"""

TOP_ROUTES_SQL = CURATED_TRIPS_SQL + _ZONES_CTE + """
, r AS (
  SELECT pickup_location_id, dropoff_location_id, count(*) AS trip_count
  FROM trips WHERE pickup_location_id < 264 AND dropoff_location_id < 264 GROUP BY 1, 2
)
SELECT pu.zone AS pickup_location, dz.zone AS dropoff_location, r.trip_count
FROM r LEFT JOIN z pu ON r.pickup_location_id = pu.id LEFT JOIN z dz ON r.dropoff_location_id = dz.id
ORDER BY r.trip_count DESC, pu.borough DESC NULLS LAST, dz.borough DESC NULLS LAST,
         r.pickup_location_id, r.dropoff_location_id
LIMIT 100
"""

ROUTE_MATRIX_LONG_SQL = f"""
WITH top AS ({TOP_ROUTES_SQL})
SELECT pickup_location, dropoff_location,
       CASE WHEN avg(trip_count) >= 1000 THEN avg(trip_count) END AS mean_trip_count
FROM top WHERE pickup_location IS NOT NULL AND dropoff_location IS NOT NULL
GROUP BY 1, 2
"""

ROUTE_COUNTS_ALL_SQL = CURATED_TRIPS_SQL + _ZONES_CTE + """
, r AS (
  SELECT pickup_location_id, dropoff_location_id, count(*) AS trip_count
  FROM trips WHERE pickup_location_id IS NOT NULL AND dropoff_location_id IS NOT NULL GROUP BY 1, 2
)
SELECT r.pickup_location_id, r.dropoff_location_id, pu.zone AS pickup_zone, pu.borough AS pickup_borough,
       dz.zone AS dropoff_zone, dz.borough AS dropoff_borough, r.trip_count
FROM r LEFT JOIN z pu ON r.pickup_location_id = pu.id LEFT JOIN z dz ON r.dropoff_location_id = dz.id
"""

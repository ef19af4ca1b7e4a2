"""Routes and fares that depart from what their distance predicts."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trip_analytics.functions.geometry import centroid, great_circle_miles, wkt_polygons
from trip_analytics.operators.normalize import CURATED_TRIPS_SQL, DEFAULT_START, known_zones, pickup_range, resolve_column
from trip_analytics.plans.duration import DURATION_SQL, trip_duration
from trip_analytics.storage import materialize_small

PU, DO = "pickup_location_id", "dropoff_location_id"

# Bins of the fare model: half miles and two minutes, the last of each open.
HALF_MILES, TWO_MINUTES = 80, 60
# Trips that the coarser estimate counts for in each bin.
PRIOR_TRIPS = 5


def zone_pair_duration_outliers(trips: DataFrame, top_speed: float = 100.0) -> DataFrame:
    """``pickup_location_id, dropoff_location_id, trips, avg_duration,
    avg_trip_distance, predicted_duration, deviation, score`` per directed
    route, the largest departures first.

    One straight line of duration over distance is fitted to all plausible
    trips.  ``score`` is a route's mean deviation from it in standard errors.
    The fit needs sums over the routes only, so the trips are scanned once.
    """
    seconds, miles = trip_duration(), F.col("trip_distance")
    plausible = (seconds > 0) & (seconds <= 86_400) & (miles > 0) & (miles * 3600.0 / seconds <= top_speed)
    sums = {"x": miles, "y": seconds, "xx": miles * miles, "xy": miles * seconds, "yy": seconds * seconds}
    routes = materialize_small(
        known_zones(trips)
        .where(plausible)
        .groupBy(PU, DO)
        .agg(F.count(F.lit(1)).alias("n"), *[F.sum(v.cast("double")).alias(k) for k, v in sums.items()])
    )
    total = routes.agg(*[F.sum(c).alias(c) for c in ("n", *sums)]).first()
    n = total["n"] or 1
    mean_x, mean_y = (total["x"] or 0) / n, (total["y"] or 0) / n
    var_x = (total["xx"] or 0) / n - mean_x**2
    covariance = (total["xy"] or 0) / n - mean_x * mean_y
    slope = covariance / var_x if var_x > 0 else 0.0
    spread = max(0.0, (total["yy"] or 0) / n - mean_y**2 - slope * covariance) ** 0.5
    predicted = F.lit(mean_y - slope * mean_x) + F.lit(slope) * F.col("avg_trip_distance")
    return (
        routes.select(
            PU, DO, F.col("n").alias("trips"), (F.col("y") / F.col("n")).alias("avg_duration"),
            (F.col("x") / F.col("n")).alias("avg_trip_distance"),
        )
        .withColumn("predicted_duration", predicted)
        .withColumn("deviation", F.col("avg_duration") - F.col("predicted_duration"))
        .withColumn("score", F.try_divide(F.col("deviation") * F.sqrt("trips"), F.lit(spread)))
        .orderBy(F.abs("score").desc())
    )


def zone_centres(shapes_raw: DataFrame) -> DataFrame:
    """``location_id, centre``: area centroid of each zone of the shapes file as
    read.  Of several rows of a zone with an area, the lowest OBJECTID counts."""
    oid, lid, geom = (F.col(f"`{resolve_column(shapes_raw, c)[0]}`") for c in ("OBJECTID", "LocationID", "the_geom"))
    centres = shapes_raw.select(
        lid.cast("double").alias("location_id"), oid.alias("object_id"), centroid(wkt_polygons(geom)).alias("centre")
    )
    return centres.where("centre IS NOT NULL").groupBy("location_id").agg(F.min_by("centre", "object_id").alias("centre"))


def route_detours(trips: DataFrame, shapes_raw: DataFrame) -> DataFrame:
    """``pickup_location_id, dropoff_location_id, trips, median_distance,
    straight_miles, detour`` per directed pair of different zones: the median
    distance driven against the straight line between the zones' centres."""
    centres = zone_centres(shapes_raw)
    routes = (
        trips.where((F.col("trip_distance") > 0) & (F.col(PU) != F.col(DO)))
        .groupBy(PU, DO)
        .agg(F.count(F.lit(1)).alias("trips"), F.median("trip_distance").alias("median_distance"))
    )
    start = centres.select(F.col("location_id").alias(PU), F.col("centre").alias("start"))
    end = centres.select(F.col("location_id").alias(DO), F.col("centre").alias("end"))
    straight = great_circle_miles(F.col("start"), F.col("end"))
    return (
        routes.join(start, PU)
        .join(end, DO)
        .select(PU, DO, "trips", "median_distance", straight.alias("straight_miles"))
        .withColumn("detour", F.when(F.col("straight_miles") > 0, F.col("median_distance") / F.col("straight_miles")))
    )


def _fare_bins() -> dict[str, Column]:
    """What is known of a ride before it is charged, as bins; nothing is NULL."""
    miles, seconds = F.col("trip_distance"), trip_duration()
    return {
        "rate": F.coalesce("rate_code_id", F.lit("")),
        "miles": F.coalesce(F.greatest(F.lit(-1), F.least(F.floor(miles * 2), F.lit(HALF_MILES))), F.lit(-2)).cast("int"),
        "minutes": F.coalesce(F.greatest(F.lit(-1), F.least(F.floor(seconds / 120), F.lit(TWO_MINUTES))), F.lit(-2)).cast("int"),
    }


def fare_estimates(trips: DataFrame, learn_until: str = "2019-01-01", until: str = "2020-01-01") -> DataFrame:
    """``pickup_datetime, dropoff_datetime, pickup_location_id,
    dropoff_location_id, trip_distance, fare_amount, predicted_fare`` of the trips
    from ``learn_until`` on.

    The estimate starts from a fare that is linear in distance and duration, fitted
    to the positive fares of earlier trips.  To it comes the mean departure from
    that fare of earlier trips with the same distance, rate code and duration; where
    there are few of those, it is drawn towards the mean departure of coarser
    bins.  Bins are bounded in number, whatever the trips.
    """
    bins = _fare_bins()
    known = [  # a constant, miles and minutes, within the range of the closed bins
        F.lit(1.0),
        F.least(F.greatest(F.coalesce("trip_distance", F.lit(0.0)), F.lit(0.0)), F.lit(HALF_MILES / 2)),
        F.least(F.greatest(F.coalesce(trip_duration() / 60, F.lit(0.0)), F.lit(0.0)), F.lit(TWO_MINUTES * 2.0)),
    ]
    products = {f"p{i}{j}": (i, j) for i in range(3) for j in range(i, 3)}
    cells = materialize_small(
        pickup_range(trips, DEFAULT_START, learn_until)
        .where("fare_amount > 0")
        .select("fare_amount", *[c.alias(f"x{i}") for i, c in enumerate(known)], *[c.alias(k) for k, c in bins.items()])
        .groupBy(*bins)
        .agg(
            F.count(F.lit(1)).alias("n"),
            *[F.sum(F.col(f"x{i}") * F.col("fare_amount")).alias(f"y{i}") for i in range(3)],
            *[F.sum(F.col(f"x{i}") * F.col(f"x{j}")).alias(name) for name, (i, j) in products.items()],
        )
    )
    closed = F.col("miles").between(0, HALF_MILES - 1) & F.col("minutes").between(0, TWO_MINUTES - 1)
    sums = cells.where(closed).agg(*[F.coalesce(F.sum(c), F.lit(0.0)).alias(c) for c in ("y0", "y1", "y2", *products)]).first()
    matrix = [[sums[f"p{min(i, j)}{max(i, j)}"] for j in range(3)] for i in range(3)]
    weights = np.linalg.lstsq(np.array(matrix), np.array([sums[f"y{i}"] for i in range(3)]), rcond=None)[0].tolist()
    new = pickup_range(trips, learn_until, until).withColumns({f"_{k}": c for k, c in bins.items()})
    departure = F.lit(0.0)
    for keys in (["miles"], ["rate", "miles"], ["rate", "miles", "minutes"]):
        level = "_".join(keys)
        means = cells.groupBy(*[F.col(k).alias(f"_{k}") for k in keys]).agg(
            F.sum(F.col("y0") - sum(F.lit(w) * F.col(f"p0{i}") for i, w in enumerate(weights))).alias(f"_sum_{level}"),
            F.sum("n").alias(f"_n_{level}"),
        )
        new = new.join(means, [f"_{k}" for k in keys], "left")
        total, count = F.coalesce(f"_sum_{level}", F.lit(0.0)), F.coalesce(f"_n_{level}", F.lit(0))
        departure = (total + departure * PRIOR_TRIPS) / (count + PRIOR_TRIPS)
    estimate = F.greatest(F.lit(0.0), sum(F.lit(w) * c for w, c in zip(weights, known, strict=True)) + departure)
    return new.select(
        "pickup_datetime", "dropoff_datetime", PU, DO, "trip_distance", "fare_amount", estimate.alias("predicted_fare")
    )


# Reference SQL (DuckDB, over the ``trip_records`` view).
ZONE_PAIR_DURATION_OUTLIERS_SQL = CURATED_TRIPS_SQL + f"""
, k AS (
  SELECT pickup_location_id AS p, dropoff_location_id AS q, trip_distance AS x, {DURATION_SQL} AS y FROM trips
  WHERE pickup_location_id < 264 AND dropoff_location_id < 264 AND trip_distance > 0
    AND {DURATION_SQL} > 0 AND {DURATION_SQL} <= 86400 AND trip_distance * 3600.0 / {DURATION_SQL} <= 100
)
, f AS (SELECT regr_slope(y, x) AS b, regr_intercept(y, x) AS a FROM k)
, s AS (SELECT sqrt(avg(power(y - a - b * x, 2))) AS s FROM k, f)
, r AS (SELECT p, q, count(*) AS trips, avg(y) AS y, avg(x) AS x FROM k GROUP BY 1, 2)
SELECT p AS pickup_location_id, q AS dropoff_location_id, trips, y AS avg_duration, x AS avg_trip_distance,
       a + b * x AS predicted_duration, y - a - b * x AS deviation, (y - a - b * x) * sqrt(trips) / s AS score
FROM r, f, s ORDER BY abs(score) DESC
"""

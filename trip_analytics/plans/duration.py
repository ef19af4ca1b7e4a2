"""Trip duration and speed.

Duration is whole seconds from pickup to dropoff of the curated (whole-second)
times.  Negative and very long durations are kept in the means, as recorded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trip_analytics.functions.time import duration_seconds, hour_of_day, weekday_name, weekday_number
from trip_analytics.operators.aggregates import mean_by
from trip_analytics.operators.normalize import CURATED_TRIPS_SQL

P = "pickup_datetime"
D = "dropoff_datetime"


def trip_duration() -> Column:
    """Whole seconds from pickup to dropoff of a curated trip."""
    return duration_seconds(F.col(P), F.col(D))


def duration_by_pickup_hour(trips: DataFrame) -> DataFrame:
    """``pickup_hour, trip_duration`` (mean seconds) per hour of pickup."""
    return mean_by(trips, [hour_of_day(P).alias("pickup_hour")], trip_duration(), "trip_duration").orderBy("pickup_hour")


def duration_by_dropoff_hour(trips: DataFrame) -> DataFrame:
    """``dropoff_hour, trip_duration`` per hour of dropoff; trips without a
    dropoff form a NULL hour with a NULL mean."""
    return mean_by(trips, [hour_of_day(D).alias("dropoff_hour")], trip_duration(), "trip_duration").orderBy("dropoff_hour")


def duration_by_weekday(trips: DataFrame) -> DataFrame:
    """``weekday, day_number, trip_duration`` per pickup weekday, Sunday = 1."""
    return mean_by(
        trips, [weekday_name(P).alias("weekday"), weekday_number(P).alias("day_number")], trip_duration(), "trip_duration"
    ).orderBy("day_number")


def duration_by_passengers(trips: DataFrame, below: int = 15) -> DataFrame:
    """``passenger_count, trip_duration`` for party sizes under ``below``;
    NULL sizes drop out, zero stays."""
    return (
        mean_by(trips, [F.col("passenger_count")], trip_duration(), "trip_duration")
        .where(F.col("passenger_count") < below)
        .orderBy("passenger_count")
    )


def duration_by_route(trips: DataFrame) -> DataFrame:
    """``pickup_location_id, dropoff_location_id, trips, avg_duration,
    avg_trip_distance`` for every directed zone pair with both ids known."""
    known = trips.where(F.col("pickup_location_id").isNotNull() & F.col("dropoff_location_id").isNotNull())
    return known.groupBy("pickup_location_id", "dropoff_location_id").agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg(trip_duration()).alias("avg_duration"),
        F.avg("trip_distance").alias("avg_trip_distance"),
    )


def speed_by_hour(trips: DataFrame) -> DataFrame:
    """``hour, trips, mph`` per pickup hour: total miles over total hours of
    trips with a positive duration and a non-negative distance."""
    timed = trips.select(hour_of_day(P).alias("hour"), trip_duration().alias("duration"), F.col("trip_distance"))
    kept = timed.where((F.col("duration") > 0) & (F.col("trip_distance") >= 0))
    return kept.groupBy("hour").agg(
        F.count(F.lit(1)).alias("trips"),
        (F.sum("trip_distance") / (F.sum("duration") / F.lit(3600.0))).alias("mph"),
    )


def approx_duration_quantiles(trips: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """``hour, p50, p90, p99``: approximate duration quantiles per pickup hour.

    A mergeable sketch per group (relative rank error about 1/accuracy), so a
    busy hour costs one small sketch per task.
    """
    q = F.percentile_approx(trip_duration(), [0.5, 0.9, 0.99], accuracy)
    return (
        trips.groupBy(hour_of_day(P).alias("hour"))
        .agg(q.alias("q"))
        .select(
            "hour",
            F.col("q")[0].cast("double").alias("p50"),
            F.col("q")[1].cast("double").alias("p90"),
            F.col("q")[2].cast("double").alias("p99"),
        )
    )


# Reference SQL (DuckDB, over the ``trip_records`` view).

DURATION_SQL = "date_diff('second', pickup_datetime, dropoff_datetime)"

DURATION_BY_PICKUP_HOUR_SQL = CURATED_TRIPS_SQL + f"""
SELECT CAST(hour(pickup_datetime) AS INTEGER) AS pickup_hour, avg({DURATION_SQL}) AS trip_duration
FROM trips GROUP BY 1 ORDER BY 1
"""

DURATION_BY_DROPOFF_HOUR_SQL = CURATED_TRIPS_SQL + f"""
SELECT CAST(hour(dropoff_datetime) AS INTEGER) AS dropoff_hour, avg({DURATION_SQL}) AS trip_duration
FROM trips GROUP BY 1 ORDER BY 1 NULLS FIRST
"""

DURATION_BY_WEEKDAY_SQL = CURATED_TRIPS_SQL + f"""
SELECT dayname(pickup_datetime) AS weekday, CAST(dayofweek(pickup_datetime) + 1 AS INTEGER) AS day_number,
       avg({DURATION_SQL}) AS trip_duration
FROM trips GROUP BY 1, 2 ORDER BY 2
"""

DURATION_BY_PASSENGERS_SQL = CURATED_TRIPS_SQL + f"""
SELECT passenger_count, avg({DURATION_SQL}) AS trip_duration
FROM trips GROUP BY 1 HAVING passenger_count < 15 ORDER BY 1
"""

DURATION_BY_ROUTE_SQL = CURATED_TRIPS_SQL + f"""
SELECT pickup_location_id, dropoff_location_id, count(*) AS trips,
       avg({DURATION_SQL}) AS avg_duration, avg(trip_distance) AS avg_trip_distance
FROM trips WHERE pickup_location_id IS NOT NULL AND dropoff_location_id IS NOT NULL GROUP BY 1, 2
"""

SPEED_BY_HOUR_SQL = CURATED_TRIPS_SQL + f"""
SELECT CAST(hour(pickup_datetime) AS INTEGER) AS hour, count(*) AS trips,
       sum(trip_distance) / (sum({DURATION_SQL}) / 3600.0) AS mph
FROM trips WHERE {DURATION_SQL} > 0 AND trip_distance >= 0 GROUP BY 1
"""

"""Fares, tips, totals and distance over time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trip_analytics.functions.time import duration_seconds, trip_date
from trip_analytics.operators.aggregates import mean_by, non_negative, ratio_of_means
from trip_analytics.operators.normalize import (
    CURATED_TRIPS_SQL,
    DEFAULT_END,
    DEFAULT_START,
    LANDED_COLUMNS,
    pickup_range,
    resolve_column,
)

P = "pickup_datetime"


def _date() -> Column:
    return trip_date(P).alias("date")


def daily_fare(trips: DataFrame) -> DataFrame:
    """``avg_total_amount, date``: mean charged total per day, over trips whose
    total is ``>= 0`` (the charged total, not the metered fare)."""
    kept = non_negative(trips, "total_amount")
    return mean_by(kept, [_date()], F.col("total_amount"), "avg_total_amount").select(
        "avg_total_amount", "date"
    ).orderBy("date")


def daily_tip(trips: DataFrame) -> DataFrame:
    """``avg_tip_amount, date``: mean tip per day over all payment types,
    over trips whose tip is ``>= 0``."""
    kept = non_negative(trips, "tip_amount")
    return mean_by(kept, [_date()], F.col("tip_amount"), "avg_tip_amount").select(
        "avg_tip_amount", "date"
    ).orderBy("date")


def daily_tip_percentage(trips: DataFrame) -> DataFrame:
    """``tip_percentage_of_total_amount, date``: ``100 * mean(tip) /
    mean(total - tip)`` per day, a ratio of means; NULL for a zero
    denominator."""
    kept = non_negative(trips, "tip_amount", "total_amount")
    tip = F.col("tip_amount")
    return (
        kept.groupBy(_date())
        .agg(ratio_of_means(tip, F.col("total_amount") - tip).alias("tip_percentage_of_total_amount"))
        .select("tip_percentage_of_total_amount", "date")
        .orderBy("date")
    )


def daily_distance(trips: DataFrame) -> DataFrame:
    """``avg_trip_distance, date``: mean distance per day, nothing filtered."""
    return mean_by(trips, [_date()], F.col("trip_distance"), "avg_trip_distance").select(
        "avg_trip_distance", "date"
    ).orderBy("date")


def daily_revenue(trips: DataFrame) -> DataFrame:
    """``date, trips, fare_sum, tip_sum, tolls_sum, total_sum`` per day;
    refunds are included, NULLs ignored."""
    return trips.groupBy(_date()).agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("fare_amount").alias("fare_sum"),
        F.sum("tip_amount").alias("tip_sum"),
        F.sum("tolls_amount").alias("tolls_sum"),
        F.sum("total_amount").alias("total_sum"),
    )


def monthly_summary(trips: DataFrame) -> DataFrame:
    """``year, month, trips, total_sum, avg_trip_distance, avg_duration`` per
    pickup month."""
    return trips.groupBy(F.year(P).alias("year"), F.month(P).alias("month")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("total_amount").alias("total_sum"),
        F.avg("trip_distance").alias("avg_trip_distance"),
        F.avg(duration_seconds(F.col(P), F.col("dropoff_datetime"))).alias("avg_duration"),
    )


def approx_fare_quantiles(trips: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """``date, p50, p95``: approximate quantiles of the charged total per day,
    over trips whose total is ``>= 0``."""
    kept = non_negative(trips, "total_amount")
    q = F.percentile_approx(F.col("total_amount"), [0.5, 0.95], accuracy)
    return kept.groupBy(_date()).agg(q.alias("q")).select(
        "date", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95")
    )


def airport_trips_daily(trips: DataFrame, lookup: DataFrame, service_zone: str = "Airports") -> DataFrame:
    """``date, trips, avg_total_amount`` of trips starting or ending in an
    airport zone (lookup rows whose ``service_zone`` is exactly ``Airports``).

    Trips are summed per date and zone pair first, so the joins to the airport
    ids see one row per pair and day, however many trips an airport has.
    """
    airports = (
        lookup.where((F.col("service_zone") == service_zone) & F.col("location_id").isNotNull())
        .select(F.col("location_id").cast("double").alias("airport_id"))
        .distinct()
    )
    total = F.when(F.col("total_amount") >= 0, F.col("total_amount"))
    pairs = trips.groupBy(_date(), "pickup_location_id", "dropoff_location_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(total).alias("total"), F.count(total).alias("charged")
    )
    pu = airports.select(F.col("airport_id").alias("_pu_airport"))
    do = airports.select(F.col("airport_id").alias("_do_airport"))
    flagged = pairs.join(pu, pairs["pickup_location_id"] == pu["_pu_airport"], "left").join(
        do, pairs["dropoff_location_id"] == do["_do_airport"], "left"
    )
    touching = flagged.where(F.col("_pu_airport").isNotNull() | F.col("_do_airport").isNotNull())
    return touching.groupBy("date").agg(
        F.sum("n").alias("trips"), F.try_divide(F.sum("total"), F.sum("charged")).alias("avg_total_amount")
    )


# Reference SQL (DuckDB, over the ``trip_records`` and ``zone_lookup`` views).

DAILY_FARE_SQL = CURATED_TRIPS_SQL + """
SELECT avg(total_amount) AS avg_total_amount, CAST(pickup_datetime AS DATE) AS date
FROM trips WHERE total_amount >= 0 GROUP BY 2 ORDER BY 2
"""

DAILY_TIP_SQL = CURATED_TRIPS_SQL + """
SELECT avg(tip_amount) AS avg_tip_amount, CAST(pickup_datetime AS DATE) AS date
FROM trips WHERE tip_amount >= 0 GROUP BY 2 ORDER BY 2
"""

DAILY_TIP_PERCENTAGE_SQL = CURATED_TRIPS_SQL + """
SELECT avg(tip_amount) / NULLIF(avg(total_amount - tip_amount), 0) * 100.0 AS tip_percentage_of_total_amount,
       CAST(pickup_datetime AS DATE) AS date
FROM trips WHERE tip_amount >= 0 AND total_amount >= 0 GROUP BY 2 ORDER BY 2
"""

DAILY_DISTANCE_SQL = CURATED_TRIPS_SQL + """
SELECT avg(trip_distance) AS avg_trip_distance, CAST(pickup_datetime AS DATE) AS date
FROM trips GROUP BY 2 ORDER BY 2
"""

DAILY_REVENUE_SQL = CURATED_TRIPS_SQL + """
SELECT CAST(pickup_datetime AS DATE) AS date, count(*) AS trips,
       sum(fare_amount) AS fare_sum, sum(tip_amount) AS tip_sum,
       sum(tolls_amount) AS tolls_sum, sum(total_amount) AS total_sum
FROM trips GROUP BY 1
"""

MONTHLY_SUMMARY_SQL = CURATED_TRIPS_SQL + """
SELECT CAST(year(pickup_datetime) AS INTEGER) AS year, CAST(month(pickup_datetime) AS INTEGER) AS month,
       count(*) AS trips, sum(total_amount) AS total_sum, avg(trip_distance) AS avg_trip_distance,
       avg(date_diff('second', pickup_datetime, dropoff_datetime)) AS avg_duration
FROM trips GROUP BY 1, 2
"""

AIRPORT_TRIPS_DAILY_SQL = CURATED_TRIPS_SQL + """
, airports AS (
  SELECT DISTINCT CAST(LocationID AS DOUBLE) AS id FROM zone_lookup WHERE service_zone = 'Airports'
)
SELECT CAST(pickup_datetime AS DATE) AS date, count(*) AS trips,
       avg(CASE WHEN total_amount >= 0 THEN total_amount END) AS avg_total_amount
FROM trips
WHERE pickup_location_id IN (SELECT id FROM airports) OR dropoff_location_id IN (SELECT id FROM airports)
GROUP BY 1
"""


def congestion_surcharge_monthly(landed: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """``year, month, trips, surcharge_reported, surcharged_trips,
    avg_surcharge, surcharge_sum`` per pickup month of landed monthly rows
    (snake_case layout), pickups in ``[start, end)``.

    The congestion surcharge exists only in the landed files (the curated
    table does not carry it); it is NULL before it was introduced, so
    ``surcharge_reported`` counts non-NULL values and ``surcharged_trips``
    the positive ones.
    """
    pickup_name, _ = resolve_column(landed, LANDED_COLUMNS["pickup_datetime"])
    surcharge_name, _ = resolve_column(landed, "congestion_surcharge")
    rows = pickup_range(landed, start, end, column=f"`{pickup_name}`").select(
        F.col(f"`{pickup_name}`").alias("p"), F.col(f"`{surcharge_name}`").try_cast("double").alias("s")
    )
    s = F.col("s")
    return rows.groupBy(F.year("p").alias("year"), F.month("p").alias("month")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.count(s).alias("surcharge_reported"),
        F.count(F.when(s > 0, F.lit(1))).alias("surcharged_trips"),
        F.avg(s).alias("avg_surcharge"),
        F.sum(s).alias("surcharge_sum"),
    )


CONGESTION_SURCHARGE_MONTHLY_SQL = """
SELECT CAST(year(tpep_pickup_datetime) AS INTEGER) AS year, CAST(month(tpep_pickup_datetime) AS INTEGER) AS month,
       count(*) AS trips, count(congestion_surcharge) AS surcharge_reported,
       count(*) FILTER (WHERE congestion_surcharge > 0) AS surcharged_trips,
       avg(congestion_surcharge) AS avg_surcharge, sum(congestion_surcharge) AS surcharge_sum
FROM landed_month_files
WHERE tpep_pickup_datetime >= TIMESTAMP '2018-01-01 00:00:00' AND tpep_pickup_datetime < TIMESTAMP '2019-12-31 00:00:00'
GROUP BY 1, 2
"""

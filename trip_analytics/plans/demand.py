"""Demand: how many trips, when, from where, by whom.

Every function takes curated trips (``operators.normalize.curate_trips``) and
returns an aggregated DataFrame.  Group keys are calendar fields or zone ids,
so partial aggregation shrinks each task's rows to a handful before the
shuffle, however skewed the zones are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trip_analytics.functions.time import hour_of_day, trip_date, weekday_name, weekday_number
from trip_analytics.operators.aggregates import count_by, row_count, share_within, trailing_sum
from trip_analytics.operators.normalize import CURATED_TRIPS_SQL
from trip_analytics.operators.ranking import argmax_by, top_n_per_group

P = "pickup_datetime"
D = "dropoff_datetime"


def trip_row_count(trips: DataFrame) -> DataFrame:
    """One row: ``row_count``, the number of trips."""
    return row_count(trips)


def trip_row_count_sql(trips: DataFrame) -> DataFrame:
    """``trip_row_count`` through Spark SQL over a temporary view."""
    trips.createOrReplaceTempView("curated_trips")
    return trips.sparkSession.sql("SELECT count(*) AS row_count FROM curated_trips")


def trips_by_date(trips: DataFrame) -> DataFrame:
    """``trip_count, date`` per pickup date, sorted by date; missing days are not filled."""
    return (
        count_by(trips, [trip_date(P).alias("date")], P, "trip_count")
        .select("trip_count", "date")
        .orderBy("date")
    )


def trips_by_passengers(trips: DataFrame) -> DataFrame:
    """``passenger_count, trip_count``: non-NULL counts per party size, so the
    NULL group shows 0; no cap on the size."""
    c = F.col("passenger_count")
    return count_by(trips, [c], c, "trip_count").orderBy("passenger_count")


def trips_by_weekday(trips: DataFrame) -> DataFrame:
    """``day, day_number, trip_count`` per pickup weekday, Sunday = 1."""
    return count_by(
        trips, [weekday_name(P).alias("day"), weekday_number(P).alias("day_number")], P, "trip_count"
    ).orderBy("day_number")


def pickups_by_hour(trips: DataFrame) -> DataFrame:
    """``hour, pickups`` per hour of pickup."""
    return count_by(trips, [hour_of_day(P).alias("hour")], P, "pickups").orderBy("hour")


def dropoffs_by_hour(trips: DataFrame) -> DataFrame:
    """``hour, dropoffs`` per hour of dropoff; trips without a dropoff form a
    NULL hour whose count is 0."""
    return count_by(trips, [hour_of_day(D).alias("hour")], D, "dropoffs").orderBy("hour")


def weekday_hour_trips(trips: DataFrame) -> DataFrame:
    """``day_number, day, hour, trip_count``: the weekly demand heatmap."""
    return count_by(
        trips,
        [weekday_number(P).alias("day_number"), weekday_name(P).alias("day"), hour_of_day(P).alias("hour")],
        name="trip_count",
    )


def zone_hourly_pickups(trips: DataFrame) -> DataFrame:
    """``pickup_location_id, hour, pickups`` for every non-NULL pickup zone."""
    return count_by(
        trips.where(F.col("pickup_location_id").isNotNull()),
        [F.col("pickup_location_id"), hour_of_day(P).alias("hour")],
        name="pickups",
    )


def busiest_hour_per_zone(trips: DataFrame) -> DataFrame:
    """``pickup_location_id, hour, pickups, zone_trips``: per pickup zone, the
    hour with most pickups (ties: smallest hour) and all the zone's trips."""
    hourly = zone_hourly_pickups(trips)
    best = argmax_by(
        hourly, ["pickup_location_id"], "pickups", "hour", {"zone_trips": F.sum("pickups")}
    )
    return best.select(
        "pickup_location_id", F.col("hour").cast("int").alias("hour"), "pickups", "zone_trips"
    )


def top_zones_per_day(trips: DataFrame, n: int = 5) -> DataFrame:
    """``date, rank, pickup_location_id, pickups``: the ``n`` busiest pickup
    zones of each day (ties by smaller id)."""
    daily = count_by(
        trips.where(F.col("pickup_location_id").isNotNull()),
        [trip_date(P).alias("date"), F.col("pickup_location_id")],
        name="pickups",
    )
    ranked = top_n_per_group(
        daily, ["date"], [F.col("pickups").desc(), F.col("pickup_location_id").asc()], n
    )
    return ranked.select("date", F.col("rank").cast("int").alias("rank"), "pickup_location_id", "pickups")


def zone_net_flow(trips: DataFrame) -> DataFrame:
    """``location_id, date, pickups, dropoffs, net`` per zone and day.

    Each trip is read once and emits a pickup event and a dropoff event; one
    aggregate then sums both sides, so no join is needed.
    """
    events = trips.select(
        F.inline(
            F.array(
                F.struct(
                    F.col("pickup_location_id").alias("location_id"),
                    trip_date(P).alias("date"),
                    F.lit(1).alias("p"),
                    F.lit(0).alias("d"),
                ),
                F.struct(
                    F.col("dropoff_location_id").alias("location_id"),
                    trip_date(D).alias("date"),
                    F.lit(0).alias("p"),
                    F.lit(1).alias("d"),
                ),
            )
        )
    ).where(F.col("location_id").isNotNull() & F.col("date").isNotNull())
    return (
        events.groupBy("location_id", "date")
        .agg(F.sum("p").cast("bigint").alias("pickups"), F.sum("d").cast("bigint").alias("dropoffs"))
        .withColumn("net", F.col("pickups") - F.col("dropoffs"))
    )


def rate_code_mix(trips: DataFrame) -> DataFrame:
    """``year, month, rate_code_id, trips`` per pickup month and rate code."""
    return count_by(
        trips, [F.year(P).alias("year"), F.month(P).alias("month"), F.col("rate_code_id")], name="trips"
    )


def vendor_daily_share(trips: DataFrame) -> DataFrame:
    """``date, vendor_id, trips, share_pct``: each vendor's percent of a day's trips."""
    daily = count_by(trips, [trip_date(P).alias("date"), F.col("vendor_id")], name="trips")
    return share_within(daily, ["date"], "trips")


def distance_histogram(trips: DataFrame, top: int = 50) -> DataFrame:
    """``bucket, trips`` per one-mile band: ``floor(distance)`` below ``top``,
    ``top`` at or above it, -1 for negative distances, NULL for NULL."""
    d = F.col("trip_distance")
    bucket = (
        F.when(d < 0, F.lit(-1))
        .when(d >= top, F.lit(top))
        .otherwise(F.floor(d).cast("int"))
        .cast("int")
    )
    return count_by(trips, [bucket.alias("bucket")], name="trips")


def daily_counts(trips: DataFrame) -> DataFrame:
    """``date, trips`` per pickup date (unsorted)."""
    return count_by(trips, [trip_date(P).alias("date")], name="trips")


def rolling_7day_trips(trips: DataFrame) -> DataFrame:
    """``date, trips, trips_7d, avg_7d``: each day's trips with the total and
    mean over it and the six calendar days before it."""
    daily = daily_counts(trips)
    return trailing_sum(daily, "date", "trips", 7, "trips_7d").select(
        "date", "trips", "trips_7d", (F.col("trips_7d") / F.lit(7.0)).alias("avg_7d")
    )


def year_over_year_daily(trips: DataFrame, year: int = 2019, lag_days: int = 364) -> DataFrame:
    """``date, trips, trips_prior, change_pct`` for each day of ``year``,
    against the same weekday ``lag_days`` earlier."""
    daily = daily_counts(trips)
    # Each day's count goes to its own date and to the one that compares with it.
    placed = daily.select(
        F.inline(
            F.array(
                F.struct(F.col("date"), F.col("trips"), F.lit(None).cast("bigint").alias("prior")),
                F.struct(
                    F.date_add("date", lag_days).alias("date"),
                    F.lit(None).cast("bigint").alias("trips"),
                    F.col("trips").alias("prior"),
                ),
            )
        )
    ).where(F.year("date") == year)
    compared = placed.groupBy("date").agg(
        F.max("trips").alias("trips"), F.coalesce(F.max("prior"), F.lit(0).cast("bigint")).alias("trips_prior")
    )
    change = F.when(
        F.col("trips_prior") != 0,
        F.lit(100.0) * (F.col("trips") - F.col("trips_prior")) / F.col("trips_prior"),
    )
    return compared.where(F.col("trips").isNotNull()).select(
        "date", "trips", "trips_prior", change.alias("change_pct")
    )


# Reference SQL (DuckDB, over the ``trip_records`` view) for the exact reports.

TRIP_ROW_COUNT_SQL = CURATED_TRIPS_SQL + "SELECT count(*) AS row_count FROM trips"

TRIPS_BY_DATE_SQL = CURATED_TRIPS_SQL + """
SELECT count(pickup_datetime) AS trip_count, CAST(pickup_datetime AS DATE) AS date
FROM trips GROUP BY 2 ORDER BY 2
"""

TRIPS_BY_PASSENGERS_SQL = CURATED_TRIPS_SQL + """
SELECT passenger_count, count(passenger_count) AS trip_count
FROM trips GROUP BY 1 ORDER BY 1 NULLS FIRST
"""

TRIPS_BY_WEEKDAY_SQL = CURATED_TRIPS_SQL + """
SELECT dayname(pickup_datetime) AS day, CAST(dayofweek(pickup_datetime) + 1 AS INTEGER) AS day_number,
       count(pickup_datetime) AS trip_count
FROM trips GROUP BY 1, 2 ORDER BY 2
"""

PICKUPS_BY_HOUR_SQL = CURATED_TRIPS_SQL + """
SELECT CAST(hour(pickup_datetime) AS INTEGER) AS hour, count(pickup_datetime) AS pickups
FROM trips GROUP BY 1 ORDER BY 1
"""

DROPOFFS_BY_HOUR_SQL = CURATED_TRIPS_SQL + """
SELECT CAST(hour(dropoff_datetime) AS INTEGER) AS hour, count(dropoff_datetime) AS dropoffs
FROM trips GROUP BY 1 ORDER BY 1 NULLS FIRST
"""

WEEKDAY_HOUR_TRIPS_SQL = CURATED_TRIPS_SQL + """
SELECT CAST(dayofweek(pickup_datetime) + 1 AS INTEGER) AS day_number, dayname(pickup_datetime) AS day,
       CAST(hour(pickup_datetime) AS INTEGER) AS hour, count(*) AS trip_count
FROM trips GROUP BY 1, 2, 3
"""

ZONE_HOURLY_PICKUPS_SQL = CURATED_TRIPS_SQL + """
SELECT pickup_location_id, CAST(hour(pickup_datetime) AS INTEGER) AS hour, count(*) AS pickups
FROM trips WHERE pickup_location_id IS NOT NULL GROUP BY 1, 2
"""

BUSIEST_HOUR_PER_ZONE_SQL = CURATED_TRIPS_SQL + """
, hourly AS (
  SELECT pickup_location_id, CAST(hour(pickup_datetime) AS INTEGER) AS hour, count(*) AS pickups
  FROM trips WHERE pickup_location_id IS NOT NULL GROUP BY 1, 2
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY pickup_location_id ORDER BY pickups DESC, hour ASC) AS rn,
         sum(pickups) OVER (PARTITION BY pickup_location_id) AS zone_trips
  FROM hourly
)
SELECT pickup_location_id, hour, pickups, CAST(zone_trips AS BIGINT) AS zone_trips FROM ranked WHERE rn = 1
"""

TOP_ZONES_PER_DAY_SQL = CURATED_TRIPS_SQL + """
, daily AS (
  SELECT CAST(pickup_datetime AS DATE) AS date, pickup_location_id, count(*) AS pickups
  FROM trips WHERE pickup_location_id IS NOT NULL GROUP BY 1, 2
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY date ORDER BY pickups DESC, pickup_location_id ASC) AS INTEGER) AS rank
  FROM daily
)
SELECT date, rank, pickup_location_id, pickups FROM ranked WHERE rank <= 5
"""

ZONE_NET_FLOW_SQL = CURATED_TRIPS_SQL + """
, p AS (
  SELECT pickup_location_id AS location_id, CAST(pickup_datetime AS DATE) AS date, count(*) AS pickups
  FROM trips WHERE pickup_location_id IS NOT NULL GROUP BY 1, 2
), d AS (
  SELECT dropoff_location_id AS location_id, CAST(dropoff_datetime AS DATE) AS date, count(*) AS dropoffs
  FROM trips WHERE dropoff_location_id IS NOT NULL AND dropoff_datetime IS NOT NULL GROUP BY 1, 2
)
SELECT coalesce(p.location_id, d.location_id) AS location_id, coalesce(p.date, d.date) AS date,
       coalesce(pickups, 0) AS pickups, coalesce(dropoffs, 0) AS dropoffs,
       coalesce(pickups, 0) - coalesce(dropoffs, 0) AS net
FROM p FULL OUTER JOIN d ON p.location_id = d.location_id AND p.date = d.date
"""

RATE_CODE_MIX_SQL = CURATED_TRIPS_SQL + """
SELECT CAST(year(pickup_datetime) AS INTEGER) AS year, CAST(month(pickup_datetime) AS INTEGER) AS month,
       rate_code_id, count(*) AS trips
FROM trips GROUP BY 1, 2, 3
"""

VENDOR_DAILY_SHARE_SQL = CURATED_TRIPS_SQL + """
, g AS (SELECT CAST(pickup_datetime AS DATE) AS date, vendor_id, count(*) AS trips FROM trips GROUP BY 1, 2)
SELECT date, vendor_id, trips, 100.0 * trips / sum(trips) OVER (PARTITION BY date) AS share_pct FROM g
"""

DISTANCE_HISTOGRAM_SQL = CURATED_TRIPS_SQL + """
SELECT CAST(CASE WHEN trip_distance < 0 THEN -1 WHEN trip_distance >= 50 THEN 50
                 ELSE floor(trip_distance) END AS INTEGER) AS bucket,
       count(*) AS trips
FROM trips GROUP BY 1
"""

ROLLING_7DAY_TRIPS_SQL = CURATED_TRIPS_SQL + """
, daily AS (SELECT CAST(pickup_datetime AS DATE) AS date, count(*) AS trips FROM trips GROUP BY 1)
SELECT a.date, a.trips, CAST(sum(b.trips) AS BIGINT) AS trips_7d, sum(b.trips) / 7.0 AS avg_7d
FROM daily a JOIN daily b ON b.date BETWEEN a.date - INTERVAL 6 DAY AND a.date
GROUP BY a.date, a.trips
"""

YEAR_OVER_YEAR_DAILY_SQL = CURATED_TRIPS_SQL + """
, daily AS (SELECT CAST(pickup_datetime AS DATE) AS date, count(*) AS trips FROM trips GROUP BY 1)
SELECT a.date, a.trips, coalesce(b.trips, 0) AS trips_prior,
       CASE WHEN coalesce(b.trips, 0) = 0 THEN NULL
            ELSE 100.0 * (a.trips - b.trips) / b.trips END AS change_pct
FROM daily a LEFT JOIN daily b ON b.date = CAST(a.date - INTERVAL 364 DAY AS DATE)
WHERE year(a.date) = 2019
"""

"""Per-trip derived fields used across the analyses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trip_analytics.functions.payment import payment_label
from trip_analytics.functions.time import duration_seconds, hour_of_day, trip_date, weekday_name, weekday_number
from trip_analytics.operators.normalize import CURATED_TRIPS_SQL
from trip_analytics.plans.payment import PAYMENT_LABEL_SQL

P = "pickup_datetime"
D = "dropoff_datetime"


def trip_time_fields(trips: DataFrame) -> DataFrame:
    """One row per trip: both times, ``trip_date``, ``pickup_hour``,
    ``dropoff_hour``, ``day_number`` (Sunday = 1), ``day_name``,
    ``duration_seconds`` and ``payment_label``.  A narrow projection: no
    shuffle."""
    return trips.select(
        F.col(P),
        F.col(D),
        trip_date(P).alias("trip_date"),
        hour_of_day(P).alias("pickup_hour"),
        hour_of_day(D).alias("dropoff_hour"),
        weekday_number(P).alias("day_number"),
        weekday_name(P).alias("day_name"),
        duration_seconds(P, D).alias("duration_seconds"),
        payment_label(F.col("payment_type")).alias("payment_label"),
    )


TRIP_TIME_FIELDS_SQL = CURATED_TRIPS_SQL + f"""
SELECT pickup_datetime, dropoff_datetime, CAST(pickup_datetime AS DATE) AS trip_date,
       CAST(hour(pickup_datetime) AS INTEGER) AS pickup_hour, CAST(hour(dropoff_datetime) AS INTEGER) AS dropoff_hour,
       CAST(dayofweek(pickup_datetime) + 1 AS INTEGER) AS day_number, dayname(pickup_datetime) AS day_name,
       date_diff('second', pickup_datetime, dropoff_datetime) AS duration_seconds,
       {PAYMENT_LABEL_SQL.format(c='payment_type')} AS payment_label
FROM trips
"""

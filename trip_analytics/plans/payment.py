"""Payment mix: how trips are paid, and how much is tipped by payment type."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trip_analytics.functions.payment import payment_label
from trip_analytics.functions.time import trip_date
from trip_analytics.operators.aggregates import count_by, non_negative, ratio_of_means, share_within
from trip_analytics.operators.normalize import CURATED_TRIPS_SQL

P = "pickup_datetime"


def payment_mix(trips: DataFrame) -> DataFrame:
    """``trips, date, payment_type`` per pickup date and **raw** payment code.

    Grouping is on the code text as recorded, then each group is labelled, so
    a day can show several ``Voided trip`` rows (code 0, 6, ``CSH``, NULL ...).
    """
    grouped = count_by(trips, [trip_date(P).alias("date"), F.col("payment_type").alias("code")], name="trips")
    return grouped.select("trips", "date", payment_label(F.col("code")).alias("payment_type")).orderBy("date")


def payment_share(trips: DataFrame) -> DataFrame:
    """``date, payment_type, trips, share_pct``: codes merged by label, each
    label's percent of the day's trips."""
    grouped = count_by(
        trips, [trip_date(P).alias("date"), payment_label(F.col("payment_type")).alias("payment_type")], name="trips"
    )
    return share_within(grouped, ["date"], "trips").orderBy("date")


def payment_share_by_month(trips: DataFrame) -> DataFrame:
    """``year, month, payment_type, trips, share_pct`` per pickup month."""
    grouped = count_by(
        trips,
        [F.year(P).alias("year"), F.month(P).alias("month"), payment_label(F.col("payment_type")).alias("payment_type")],
        name="trips",
    )
    return share_within(grouped, ["year", "month"], "trips")


def tip_percentage_by_payment(trips: DataFrame) -> DataFrame:
    """``payment_type, trips, tip_percentage`` over the whole period, for trips
    with non-negative tip and total; a ratio of means whose denominator is
    the amount before tip."""
    kept = non_negative(trips, "tip_amount", "total_amount")
    tip = F.col("tip_amount")
    return kept.groupBy(payment_label(F.col("payment_type")).alias("payment_type")).agg(
        F.count(F.lit(1)).alias("trips"),
        ratio_of_means(tip, F.col("total_amount") - tip).alias("tip_percentage"),
    )


# Reference SQL (DuckDB, over the ``trip_records`` view).

PAYMENT_LABEL_SQL = """CASE TRY_CAST({c} AS INTEGER)
    WHEN 1 THEN 'Credit card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No charge'
    WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown' ELSE 'Voided trip' END"""

PAYMENT_MIX_SQL = CURATED_TRIPS_SQL + f"""
SELECT count(*) AS trips, CAST(pickup_datetime AS DATE) AS date,
       {PAYMENT_LABEL_SQL.format(c='payment_type')} AS payment_type
FROM trips GROUP BY CAST(pickup_datetime AS DATE), trips.payment_type ORDER BY 2
"""

PAYMENT_SHARE_SQL = CURATED_TRIPS_SQL + f"""
, g AS (
  SELECT CAST(pickup_datetime AS DATE) AS date, {PAYMENT_LABEL_SQL.format(c='payment_type')} AS payment_type,
         count(*) AS trips
  FROM trips GROUP BY 1, 2
)
SELECT date, payment_type, trips, 100.0 * trips / sum(trips) OVER (PARTITION BY date) AS share_pct
FROM g ORDER BY date
"""

PAYMENT_SHARE_BY_MONTH_SQL = CURATED_TRIPS_SQL + f"""
, g AS (
  SELECT CAST(year(pickup_datetime) AS INTEGER) AS year, CAST(month(pickup_datetime) AS INTEGER) AS month,
         {PAYMENT_LABEL_SQL.format(c='payment_type')} AS payment_type, count(*) AS trips
  FROM trips GROUP BY 1, 2, 3
)
SELECT year, month, payment_type, trips,
       100.0 * trips / sum(trips) OVER (PARTITION BY year, month) AS share_pct
FROM g
"""

TIP_PERCENTAGE_BY_PAYMENT_SQL = CURATED_TRIPS_SQL + f"""
SELECT {PAYMENT_LABEL_SQL.format(c='payment_type')} AS payment_type, count(*) AS trips,
       avg(tip_amount) / NULLIF(avg(total_amount - tip_amount), 0) * 100.0 AS tip_percentage
FROM trips WHERE tip_amount >= 0 AND total_amount >= 0 GROUP BY 1
"""

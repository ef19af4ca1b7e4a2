"""Demand on public holidays against ordinary days.

Each holiday's trips are compared with the mean of the same weekday one to
four weeks before and after it, leaving out other holidays and days outside
the curated range.  The holiday list is a small reference table joined to the
daily series; all the work is on the daily aggregate.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trip_analytics.operators.normalize import CURATED_TRIPS_SQL, DEFAULT_END, DEFAULT_START
from trip_analytics.plans.demand import daily_counts

# US federal holidays of 2018 and 2019, with the national day of mourning of
# 5 December 2018.
US_HOLIDAYS_2018_2019 = [
    ("2018-01-01", "New Year's Day"),
    ("2018-01-15", "Martin Luther King Jr. Day"),
    ("2018-02-19", "Washington's Birthday"),
    ("2018-05-28", "Memorial Day"),
    ("2018-07-04", "Independence Day"),
    ("2018-09-03", "Labor Day"),
    ("2018-10-08", "Columbus Day"),
    ("2018-11-12", "Veterans Day"),
    ("2018-11-22", "Thanksgiving"),
    ("2018-12-05", "George H. W. Bush Memorial Day"),
    ("2018-12-25", "Christmas Day"),
    ("2019-01-01", "New Year's Day"),
    ("2019-01-21", "Martin Luther King Jr. Day"),
    ("2019-02-18", "Washington's Birthday"),
    ("2019-05-27", "Memorial Day"),
    ("2019-07-04", "Independence Day"),
    ("2019-09-02", "Labor Day"),
    ("2019-10-14", "Columbus Day"),
    ("2019-11-11", "Veterans Day"),
    ("2019-11-28", "Thanksgiving"),
    ("2019-12-25", "Christmas Day"),
]

# Same-weekday neighbours used as the baseline: one to four weeks either side.
BASELINE_OFFSETS = [-28, -21, -14, -7, 7, 14, 21, 28]


def holiday_table(spark: SparkSession, holidays=US_HOLIDAYS_2018_2019) -> DataFrame:
    """``date, holiday`` rows of a holiday list."""
    return spark.createDataFrame(
        [(dt.date.fromisoformat(d), name) for d, name in holidays], "date date, holiday string"
    )


def holiday_demand(
    trips: DataFrame, holidays: DataFrame, start=DEFAULT_START, end=DEFAULT_END
) -> DataFrame:
    """``date, holiday, trips, baseline_trips, ratio_pct`` per holiday in
    ``[start, end)``: its trips (0 if none), the mean trips of its
    same-weekday neighbours (days without trips count 0) and the holiday's
    trips as a percent of that mean (NULL if the mean is 0)."""
    lo, hi = dt.date.fromisoformat(str(start)[:10]), dt.date.fromisoformat(str(end)[:10])
    in_range = (F.col("date") >= F.lit(lo)) & (F.col("date") < F.lit(hi))
    daily = daily_counts(trips)
    # The holiday list is a fixed handful of rows: broadcasting it is bounded.
    days_off = F.broadcast(holidays.where(in_range).select("date", "holiday"))
    neighbours = (
        days_off.select(
            F.col("date").alias("holiday_date"),
            F.explode(F.array(*[F.lit(o) for o in BASELINE_OFFSETS])).alias("offset"),
        )
        .select("holiday_date", F.date_add("holiday_date", F.col("offset")).alias("date"))
        .where(in_range)
        .join(days_off.select("date"), "date", "left_anti")
    )
    baseline = (
        neighbours.join(daily, "date", "left")
        .groupBy("holiday_date")
        .agg(F.avg(F.coalesce(F.col("trips"), F.lit(0))).alias("baseline_trips"))
    )
    own = days_off.join(daily, "date", "left").select(
        "date", "holiday", F.coalesce(F.col("trips"), F.lit(0).cast("bigint")).alias("trips")
    )
    return own.join(baseline, own["date"] == baseline["holiday_date"], "left").select(
        "date",
        "holiday",
        "trips",
        "baseline_trips",
        F.when(F.col("baseline_trips") > 0, F.lit(100.0) * F.col("trips") / F.col("baseline_trips")).alias(
            "ratio_pct"
        ),
    )


def _holiday_values_sql() -> str:
    rows = ", ".join(
        "(DATE '{}', '{}')".format(d, name.replace("'", "''")) for d, name in US_HOLIDAYS_2018_2019
    )
    return f"(VALUES {rows}) AS h(date, holiday)"


# Reference SQL (DuckDB, over the ``trip_records`` view).
HOLIDAY_DEMAND_SQL = CURATED_TRIPS_SQL + f"""
, daily AS (SELECT CAST(pickup_datetime AS DATE) AS date, count(*) AS trips FROM trips GROUP BY 1)
, h AS (SELECT * FROM {_holiday_values_sql()} WHERE date >= DATE '2018-01-01' AND date < DATE '2019-12-31')
, n AS (
  SELECT h.date AS holiday_date, CAST(h.date + INTERVAL (o) DAY AS DATE) AS date
  FROM h, (VALUES {", ".join(f"({o})" for o in BASELINE_OFFSETS)}) AS offs(o)
)
, b AS (
  SELECT n.holiday_date, avg(coalesce(d.trips, 0)) AS baseline_trips
  FROM n LEFT JOIN daily d ON d.date = n.date
  WHERE n.date >= DATE '2018-01-01' AND n.date < DATE '2019-12-31' AND n.date NOT IN (SELECT date FROM h)
  GROUP BY 1
)
SELECT h.date, h.holiday, coalesce(d.trips, 0) AS trips, b.baseline_trips,
       CASE WHEN b.baseline_trips > 0 THEN 100.0 * coalesce(d.trips, 0) / b.baseline_trips END AS ratio_pct
FROM h LEFT JOIN daily d ON d.date = h.date LEFT JOIN b ON b.holiday_date = h.date
"""

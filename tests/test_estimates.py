"""Approximate reports within their error bounds, and the forecast's accuracy."""

from __future__ import annotations

import bisect

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from trip_analytics import jobs
from trip_analytics.functions.time import duration_seconds, hour_of_day


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_approx_distinct_routes_within_five_percent(spark, scale):
    folder = data_dir(scale)
    exact = {
        r.date: r.n
        for r in jobs.curated(spark, folder)
        .groupBy(F.to_date("pickup_datetime").alias("date"))
        .agg(F.count_distinct("pickup_location_id", "dropoff_location_id").alias("n"))
        .collect()
    }
    approx = {r.date: r.routes for r in jobs.approx_distinct_routes(spark, folder).collect()}
    assert approx.keys() == exact.keys() == {r.date for r in jobs.trips_by_date(spark, folder).collect()}
    assert all(abs(approx[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_approx_fare_quantiles_rank_error(spark, medium_dir):
    values: dict = {}
    for r in jobs.curated(spark, medium_dir).select(F.to_date("pickup_datetime").alias("d"), "total_amount").collect():
        if r.total_amount is not None and r.total_amount >= 0:
            values.setdefault(r.d, []).append(r.total_amount)
    rows = jobs.approx_fare_quantiles(spark, medium_dir).collect()
    assert {r.date for r in rows} >= set(values)
    for row in rows:
        xs = sorted(values.get(row.date, []))
        for p, v in ((0.5, row.p50), (0.95, row.p95)) if xs else ():
            at_most, at_least = bisect.bisect_right(xs, v), len(xs) - bisect.bisect_left(xs, v)
            assert at_most >= (p - 0.01) * len(xs) and at_least >= (1 - p - 0.01) * len(xs)


def test_approx_duration_quantiles_rank_error(spark, medium_dir):
    trips = jobs.curated(spark, medium_dir)
    values: dict[int, list[int]] = {}
    for r in trips.select(
        hour_of_day("pickup_datetime").alias("h"), duration_seconds(F.col("pickup_datetime"), F.col("dropoff_datetime")).alias("d")
    ).collect():
        if r.d is not None:
            values.setdefault(r.h, []).append(r.d)
    for row in jobs.approx_duration_quantiles(spark, medium_dir).collect():
        xs = sorted(values[row.hour])
        n = len(xs)
        for p, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            at_most = bisect.bisect_right(xs, v)
            at_least = n - bisect.bisect_left(xs, v)
            assert at_most >= (p - 0.01) * n and at_least >= (1 - p - 0.01) * n


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecast_error(spark, scale):
    folder = data_dir(scale)
    actual = {r.date: r.trip_count for r in jobs.trips_by_date(spark, folder).collect()}
    predicted = {r.date: r.predicted_trips for r in jobs.daily_demand_forecast(spark, folder).collect()}
    assert len(predicted) == 91 and min(predicted.values()) >= 0
    errors = [abs(predicted[d] - actual[d]) / actual[d] for d in predicted if actual.get(d)]
    assert sum(errors) / len(errors) <= 0.20


def test_forecast_learns_from_every_earlier_date(spark):
    from trip_analytics.plans.forecast import forecast_daily_trips

    days = [("2018-01-02 10:00:00",)] * 70 + [("2019-09-24 10:00:00",)] * 7 + [("2019-10-02 10:00:00",)] * 999
    trips = spark.createDataFrame(days, "t string").select(F.col("t").cast("timestamp_ntz").alias("pickup_datetime"))
    without = trips.where("pickup_datetime > '2018-02-01'")
    level = [forecast_daily_trips(t).agg(F.sum("predicted_trips")).first()[0] for t in (trips, without)]
    assert level[0] > level[1] > 0

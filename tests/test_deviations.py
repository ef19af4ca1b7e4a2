"""Detours, fare estimates and the comparison of deliveries."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from trip_analytics import jobs
from trip_analytics.plans.reconcile import reconcile_deliveries


def test_detours_hold_medians_of_their_trips(spark, small_dir):
    values: dict = {}
    for r in jobs.curated(spark, small_dir).select("pickup_location_id", "dropoff_location_id", "trip_distance").collect():
        if (r.trip_distance or 0) > 0:
            values.setdefault((r.pickup_location_id, r.dropoff_location_id), []).append(r.trip_distance)
    rows = jobs.route_detours(spark, small_dir).collect()
    assert len(rows) > 100
    for r in rows:
        xs = sorted(values[r.pickup_location_id, r.dropoff_location_id])
        assert r.trips == len(xs) and r.pickup_location_id != r.dropoff_location_id
        assert r.median_distance == pytest.approx((xs[(len(xs) - 1) // 2] + xs[len(xs) // 2]) / 2)
        assert r.detour is None or math.isclose(r.detour, r.median_distance / r.straight_miles)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_fare_estimates(spark, scale):
    folder = data_dir(scale)
    trips = jobs.curated(spark, folder)
    mean = trips.where("pickup_datetime < '2019-01-01' AND fare_amount > 0").agg(F.avg("fare_amount")).first()[0]
    found = jobs.fare_estimates(spark, folder)
    assert found.count() == trips.where("pickup_datetime >= '2019-01-01'").count()
    assert found.where("predicted_fare IS NULL OR predicted_fare < 0").count() == 0
    error, plain = (
        found.where("fare_amount > 0")
        .agg(F.avg(F.abs(F.col("fare_amount") - F.col("predicted_fare"))), F.avg(F.abs(F.col("fare_amount") - mean)))
        .first()
    )
    assert error <= plain / 3


def test_deliveries_match_copy_by_copy(spark, small_dir):
    trips = jobs.curated(spark, small_dir).limit(3).withColumns({"pub_year": F.lit(2018), "pub_month": F.lit(1)})
    other = trips.withColumn("pub_month", F.lit(2))
    feed = trips.unionByName(trips).unionByName(other)
    files = trips.withColumn("trip_distance", F.when(F.col("trip_distance") != 0, F.col("trip_distance")).otherwise(-0.0))
    rows = {r.pub_month: tuple(r)[2:] for r in reconcile_deliveries(feed, files).collect()}
    assert rows == {1: (6, 3, 3, 3, 0), 2: (3, 0, 0, 3, 0)}


def test_stored_reports_in_one_table(spark, small_dir):
    rows = jobs.reports_from_stored_table(spark, small_dir).collect()
    by_date = {r.bucket: r.value for r in rows if r.report == "trips_by_date"}
    assert by_date == {str(r.date): float(r.trip_count) for r in jobs.trips_by_date(spark, small_dir).collect()}
    assert len({r.report for r in rows}) == 13 and len({(r.report, r.bucket) for r in rows}) == len(rows)

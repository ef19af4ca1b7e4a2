"""Laws that hold whatever the data: totals agree across reports, shares sum
to 100, and the physical split of the input does not change any result."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.helpers import normalized
from trip_analytics import jobs
from trip_analytics.functions.time import duration_seconds, to_whole_second
from trip_analytics.operators.normalize import curate_trips
from trip_analytics.plans import demand, payment, revenue, routes, zones


def test_counts_add_up_to_the_row_count(spark, medium_dir):
    trips = jobs.curated(spark, medium_dir)
    total = demand.trip_row_count(trips).first()[0]
    assert sum(r.trip_count for r in demand.trips_by_date(trips).collect()) == total
    assert sum(r.trip_count for r in demand.trips_by_weekday(trips).collect()) == total
    assert sum(r.pickups for r in demand.pickups_by_hour(trips).collect()) == total
    assert sum(r.trips for r in demand.distance_histogram(trips).collect()) == total
    assert sum(r.trip_count for r in jobs.borough_flows(spark, medium_dir).collect()) == total


def test_shares_sum_to_one_hundred(spark, medium_dir):
    trips = jobs.curated(spark, medium_dir)
    for df, keys in (
        (payment.payment_share(trips), ["date"]),
        (payment.payment_share_by_month(trips), ["year", "month"]),
        (demand.vendor_daily_share(trips), ["date"]),
    ):
        sums = df.groupBy(*keys).agg(F.sum("share_pct").alias("s")).collect()
        assert all(abs(r.s - 100.0) < 1e-9 for r in sums)


def test_results_do_not_depend_on_partitioning(spark, small_dir):
    raw = spark.read.parquet(f"{small_dir}/trip_records.parquet")
    lookup = jobs.zone_lookup(spark, small_dir)
    shapes = jobs.zone_shapes(spark, small_dir)
    one, many = curate_trips(raw.coalesce(1)), curate_trips(raw.repartition(7, "puLocationId"))
    for report in (
        demand.trips_by_date,
        demand.zone_net_flow,
        revenue.daily_revenue,
        lambda t: routes.top_routes(t, lookup),
        lambda t: zones.pickup_zone_classes(t, shapes),
    ):
        assert normalized(report(one).collect()) == normalized(report(many).collect())


_times = st.datetimes(min_value=dt.datetime(1900, 1, 1), max_value=dt.datetime(2100, 1, 1))


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(_times, _times), min_size=1, max_size=20))
def test_wall_clock_truncation_and_duration(spark, pairs):
    df = spark.createDataFrame(pairs, "a timestamp_ntz, b timestamp_ntz")
    wa, wb = to_whole_second(F.col("a")), to_whole_second(F.col("b"))
    rows = df.select(wa.alias("wa"), duration_seconds(wa, wb).alias("d")).collect()
    for (a, b), row in zip(pairs, rows):
        fa, fb = a.replace(microsecond=0), b.replace(microsecond=0)
        assert row.wa == fa
        assert row.d == int((fb - fa).total_seconds())

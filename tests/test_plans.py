"""Physical plans: filters reach the scan, dimensions are broadcast and no
Python runs per row."""

from __future__ import annotations

import contextlib
import io
import re

from trip_analytics import jobs


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_date_range_is_pushed_to_the_scan(spark, small_dir):
    plan = _plan(jobs.trips_by_date(spark, small_dir))
    assert "PushedFilters: [IsNotNull(tpepPickupDateTime), GreaterThanOrEqual(tpepPickupDateTime" in plan


def test_only_needed_columns_are_read(spark, small_dir):
    plan = _plan(jobs.daily_fare(spark, small_dir))
    schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "totalAmount" in schema and "tripDistance" not in schema and "vendorID" not in schema


def test_zone_joins_broadcast_the_dimension(spark, small_dir):
    for df in (jobs.top_routes(spark, small_dir), jobs.pickups_by_zone(spark, small_dir)):
        plan = _plan(df)
        assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
        assert "SortMergeJoin" not in plan


def test_no_python_evaluation(spark, small_dir):
    for job in (jobs.trips_by_date, jobs.zone_geometry_parse, jobs.read_zone_geojson, jobs.top_routes):
        plan = _plan(job(spark, small_dir))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_top_routes_is_a_top_k(spark, small_dir):
    assert "TakeOrderedAndProject" in _plan(jobs.top_routes(spark, small_dir))


def test_hot_keys_are_combined_before_the_shuffle(spark, small_dir):
    # A zone with a third of all trips must cost one partial row per task.
    for job in (jobs.zone_hourly_pickups, jobs.zone_net_flow, jobs.top_routes, jobs.dedupe_raw_trips):
        plan = _plan(job(spark, small_dir))
        details = plan[plan.index("\n(1) "):]
        partial = min(i for i in (details.find("partial_count"), details.find("partial_sum")) if i >= 0)
        exchange = re.search(r"\(\d+\) Exchange", details).start()
        assert partial < exchange


def test_daily_reports_scan_the_trips_once(spark, small_dir):
    for job in (jobs.year_over_year_daily, jobs.daily_demand_forecast):
        assert len(re.findall(r"\n\(\d+\) Scan parquet", _plan(job(spark, small_dir)))) == 1

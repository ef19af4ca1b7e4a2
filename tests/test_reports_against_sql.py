"""Every report with a reference SQL text equals DuckDB's answer on the
same tables (as a multiset, doubles to 9 significant digits)."""

from __future__ import annotations

import os

import pytest

from tests.conftest import duck
from tests.helpers import assert_same_rows
from trip_analytics import jobs
from trip_analytics.operators import normalize, profile, quality
from trip_analytics.plans import (
    demand,
    deviations,
    duration,
    fields,
    fleet,
    holidays,
    ingest,
    payment,
    revenue,
    routes,
    zones,
)
from trip_analytics.sources import zones as zone_files

CASES = [
    (jobs.normalize_raw_trips, normalize.NORMALIZE_TRIPS_SQL),
    (jobs.ingest_trips, ingest.INGEST_TRIPS_SQL),
    (jobs.compact_trips, ingest.INGEST_TRIPS_SQL),
    (jobs.quarantine_bad_trips, ingest.QUARANTINE_BAD_TRIPS_SQL),
    (jobs.write_yearly_tables, ingest.WRITE_YEARLY_TABLES_SQL),
    (jobs.replace_year_partition, ingest.WRITE_YEARLY_TABLES_SQL),
    (jobs.read_year_trips, ingest.READ_YEAR_TRIPS_SQL),
    (jobs.profile_trips, profile.PROFILE_TRIPS_SQL),
    (jobs.cast_loss_report, quality.CAST_LOSS_REPORT_SQL),
    (jobs.trip_quality_report, quality.TRIP_QUALITY_REPORT_SQL),
    (jobs.dedupe_raw_trips, quality.DEDUPE_RAW_TRIPS_SQL),
    (jobs.late_arrival_report, quality.LATE_ARRIVAL_REPORT_SQL),
    (jobs.load_zone_lookup, zone_files.LOAD_ZONE_LOOKUP_SQL),
    (jobs.load_zone_shapes, zone_files.LOAD_ZONE_SHAPES_SQL),
    (jobs.trip_row_count, demand.TRIP_ROW_COUNT_SQL),
    (jobs.trips_by_date, demand.TRIPS_BY_DATE_SQL),
    (jobs.trips_by_passengers, demand.TRIPS_BY_PASSENGERS_SQL),
    (jobs.trips_by_weekday, demand.TRIPS_BY_WEEKDAY_SQL),
    (jobs.pickups_by_hour, demand.PICKUPS_BY_HOUR_SQL),
    (jobs.dropoffs_by_hour, demand.DROPOFFS_BY_HOUR_SQL),
    (jobs.weekday_hour_trips, demand.WEEKDAY_HOUR_TRIPS_SQL),
    (jobs.zone_hourly_pickups, demand.ZONE_HOURLY_PICKUPS_SQL),
    (jobs.busiest_hour_per_zone, demand.BUSIEST_HOUR_PER_ZONE_SQL),
    (jobs.top_zones_per_day, demand.TOP_ZONES_PER_DAY_SQL),
    (jobs.zone_net_flow, demand.ZONE_NET_FLOW_SQL),
    (jobs.rate_code_mix, demand.RATE_CODE_MIX_SQL),
    (jobs.vendor_daily_share, demand.VENDOR_DAILY_SHARE_SQL),
    (jobs.distance_histogram, demand.DISTANCE_HISTOGRAM_SQL),
    (jobs.rolling_7day_trips, demand.ROLLING_7DAY_TRIPS_SQL),
    (jobs.year_over_year_daily, demand.YEAR_OVER_YEAR_DAILY_SQL),
    (jobs.trip_time_fields, fields.TRIP_TIME_FIELDS_SQL),
    (jobs.payment_mix, payment.PAYMENT_MIX_SQL),
    (jobs.payment_share, payment.PAYMENT_SHARE_SQL),
    (jobs.payment_share_by_month, payment.PAYMENT_SHARE_BY_MONTH_SQL),
    (jobs.tip_percentage_by_payment, payment.TIP_PERCENTAGE_BY_PAYMENT_SQL),
    (jobs.duration_by_pickup_hour, duration.DURATION_BY_PICKUP_HOUR_SQL),
    (jobs.duration_by_dropoff_hour, duration.DURATION_BY_DROPOFF_HOUR_SQL),
    (jobs.duration_by_weekday, duration.DURATION_BY_WEEKDAY_SQL),
    (jobs.duration_by_passengers, duration.DURATION_BY_PASSENGERS_SQL),
    (jobs.duration_by_route, duration.DURATION_BY_ROUTE_SQL),
    (jobs.speed_by_hour, duration.SPEED_BY_HOUR_SQL),
    (jobs.daily_fare, revenue.DAILY_FARE_SQL),
    (jobs.daily_tip, revenue.DAILY_TIP_SQL),
    (jobs.daily_tip_percentage, revenue.DAILY_TIP_PERCENTAGE_SQL),
    (jobs.daily_distance, revenue.DAILY_DISTANCE_SQL),
    (jobs.daily_revenue, revenue.DAILY_REVENUE_SQL),
    (jobs.monthly_summary, revenue.MONTHLY_SUMMARY_SQL),
    (jobs.airport_trips_daily, revenue.AIRPORT_TRIPS_DAILY_SQL),
    (jobs.top_routes, routes.TOP_ROUTES_SQL),
    (jobs.route_matrix_long, routes.ROUTE_MATRIX_LONG_SQL),
    (jobs.route_counts_all, routes.ROUTE_COUNTS_ALL_SQL),
    (jobs.pickups_by_zone, zones.PICKUPS_BY_ZONE_SQL),
    (jobs.dropoffs_by_zone, zones.DROPOFFS_BY_ZONE_SQL),
    (jobs.borough_flows, zones.BOROUGH_FLOWS_SQL),
    (jobs.peak_active_trips, fleet.PEAK_ACTIVE_TRIPS_SQL),
    (jobs.zone_pair_duration_outliers, deviations.ZONE_PAIR_DURATION_OUTLIERS_SQL),
    (jobs.holiday_demand, holidays.HOLIDAY_DEMAND_SQL),
    (jobs.congestion_surcharge_monthly, revenue.CONGESTION_SURCHARGE_MONTHLY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_reference_sql(spark, small_dir, duck_small, job, sql):
    assert_same_rows(job(spark, small_dir), duck_small, sql)


@pytest.mark.parametrize(
    "job,sql",
    [
        (jobs.top_routes, routes.TOP_ROUTES_SQL),
        (jobs.payment_mix, payment.PAYMENT_MIX_SQL),
        (jobs.duration_by_dropoff_hour, duration.DURATION_BY_DROPOFF_HOUR_SQL),
        (jobs.profile_trips, profile.PROFILE_TRIPS_SQL),
    ],
    ids=["top_routes", "payment_mix", "duration_by_dropoff_hour", "profile_trips"],
)
def test_report_matches_reference_sql_at_larger_scale(spark, medium_dir, duck_medium, job, sql):
    assert_same_rows(job(spark, medium_dir), duck_medium, sql)


ODD_DIR = os.path.join(os.environ["TEST_DATA_DIR"], "odd")


@pytest.mark.skipif(not os.path.isdir(ODD_DIR), reason="no odd tables beside the scale folders")
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_reference_sql_on_odd_tables(spark, duck_odd, job, sql):
    assert_same_rows(job(spark, ODD_DIR), duck_odd, sql)


@pytest.fixture(scope="module")
def duck_odd():
    return duck(ODD_DIR)

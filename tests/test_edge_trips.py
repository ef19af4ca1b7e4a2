"""Hand-written edge trips with answers worked out by hand.

The eight trips are made up for the test: they sit on the date-range bounds,
carry fractions of a second, a negative and a missing duration, a text
payment code, a missing zone and a daylight-saving night.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.helpers import ts
from trip_analytics.operators.normalize import curate_trips, normalize_trips, pickup_range
from trip_analytics.plans import demand, duration, payment, revenue, routes

RAW_SCHEMA = (
    "vendorID string, tpepPickupDateTime timestamp_ntz, tpepDropoffDateTime timestamp_ntz, "
    "passengerCount int, tripDistance double, puLocationId string, doLocationId string, rateCodeId int, "
    "storeAndFwdFlag string, paymentType string, fareAmount double, extra double, mtaTax double, "
    "improvementSurcharge string, tipAmount double, tollsAmount double, totalAmount double, "
    "puYear int, puMonth int"
)

# (pickup, dropoff, pickup zone, dropoff zone, passengers, payment, tip, total)
EDGE_TRIPS = [
    ("2017-12-31 23:59:59", "2018-01-01 00:10:00", "1", "2", 1, "1", 1.0, 11.0),
    ("2018-01-01 00:00:00.9", "2018-01-01 00:10:00.1", "1", "2", 1, "1", 2.0, 12.0),
    ("2018-01-01 08:00:00", "2018-01-01 07:59:00", "1", "264", None, "6", 0.0, 30.0),
    ("2018-01-01 08:30:00", None, None, "2", 15, None, -1.0, -5.0),
    ("2018-02-01 00:00:00", "2018-02-01 00:05:00", "2", "1", 0, "CSH", 5.0, 5.0),
    ("2018-03-11 01:50:00", "2018-03-11 03:10:00", "2", "1", 2, "2", 0.0, 20.0),
    ("2019-12-30 23:59:59", "2019-12-31 00:09:59", "1", "2", 2, "1", 3.0, 18.0),
    ("2019-12-31 00:00:00", "2019-12-31 00:10:00", "1", "2", 1, "1", 1.0, 11.0),
]


@pytest.fixture(scope="module")
def raw(spark):
    rows = []
    for p, d, pu, do, n, pay, tip, total in EDGE_TRIPS:
        rows.append(
            ("1", ts(p), ts(d) if d else None, n, 1.0, pu, do, 1, "N", pay, total - tip, 0.0, 0.5, "0.3",
             tip, 0.0, total, 2018, 1)
        )
    return spark.createDataFrame(rows, RAW_SCHEMA)


@pytest.fixture(scope="module")
def trips(raw):
    return curate_trips(raw, "2018-01-01", "2019-12-31")


@pytest.fixture(scope="module")
def lookup(spark):
    return spark.createDataFrame(
        [(1, "B1", "Zone 1", "Yellow Zone"), (2, "B2", "Zone 2", "Yellow Zone")],
        "location_id bigint, borough string, zone string, service_zone string",
    )


def test_range_keeps_rows_two_to_seven(trips):
    pickups = sorted(r[0] for r in trips.select("pickup_datetime").collect())
    assert pickups[0] == ts("2018-01-01 00:00:00")
    assert pickups[-1] == ts("2019-12-30 23:59:59")
    assert len(pickups) == 6


def test_month_range_keeps_january(trips):
    assert pickup_range(trips, "2018-01-01", "2018-02-01").count() == 3


def test_fractions_of_a_second_are_dropped(raw):
    row = normalize_trips(raw).where(F.col("tip_amount") == 2.0).first()
    assert row.pickup_datetime == ts("2018-01-01 00:00:00")
    assert row.dropoff_datetime == ts("2018-01-01 00:10:00")


def test_payment_mix_keeps_raw_codes(trips):
    rows = payment.payment_mix(trips).collect()
    day1 = sorted(r.payment_type for r in rows if r.date == dt.date(2018, 1, 1))
    assert day1 == ["Credit card", "Voided trip", "Voided trip"]
    feb = [(r.payment_type, r.trips) for r in rows if r.date == dt.date(2018, 2, 1)]
    assert feb == [("Voided trip", 1)]


def test_payment_share_merges_labels(trips):
    rows = payment.payment_share(trips).where(F.col("date") == dt.date(2018, 1, 1)).collect()
    shares = {r.payment_type: (r.trips, r.share_pct) for r in rows}
    assert shares["Voided trip"][0] == 2
    assert abs(sum(s for _, s in shares.values()) - 100.0) < 1e-9


def test_passenger_counts_keep_null_group_with_zero(trips):
    got = {r.passenger_count: r.trip_count for r in demand.trips_by_passengers(trips).collect()}
    assert got == {None: 0, 0: 1, 1: 1, 2: 2, 15: 1}


def test_top_routes(trips, lookup):
    got = [(r.pickup_location, r.dropoff_location, r.trip_count) for r in routes.top_routes(trips, lookup).collect()]
    assert sorted(got) == [("Zone 1", "Zone 2", 2), ("Zone 2", "Zone 1", 2)]
    # Equal counts: pickup borough descending puts B2 first.
    assert got[0][0] == "Zone 2"


def test_duration_by_pickup_hour(trips):
    got = {r.pickup_hour: r.trip_duration for r in duration.duration_by_pickup_hour(trips).collect()}
    assert got == {0: 450.0, 1: 4800.0, 8: -60.0, 23: 600.0}


def test_duration_by_passengers(trips):
    got = {r.passenger_count: r.trip_duration for r in duration.duration_by_passengers(trips).collect()}
    assert got == {0: 300.0, 1: 600.0, 2: 2700.0}


def test_daily_tip_percentage(trips):
    got = {r.date: r.tip_percentage_of_total_amount for r in revenue.daily_tip_percentage(trips).collect()}
    assert got[dt.date(2018, 1, 1)] == pytest.approx(5.0)
    assert got[dt.date(2018, 2, 1)] is None
    assert got[dt.date(2018, 3, 11)] == 0.0
    assert got[dt.date(2019, 12, 30)] == pytest.approx(20.0)


@pytest.mark.parametrize("zone", ["America/New_York", "Asia/Kolkata", "UTC"])
def test_results_do_not_depend_on_session_time_zone(spark, raw, zone):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        trips = curate_trips(raw)
        got = {r.pickup_hour: r.trip_duration for r in duration.duration_by_pickup_hour(trips).collect()}
        days = {r.day_number for r in demand.trips_by_weekday(trips).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert got == {0: 450.0, 1: 4800.0, 8: -60.0, 23: 600.0}
    # Monday 2018-01-01 and 2019-12-30, Thursday 2018-02-01, Sunday 2018-03-11.
    assert days == {1, 2, 5}


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_text_codes_never_raise(spark, raw, ansi):
    previous = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        rows = payment.payment_mix(curate_trips(raw)).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", previous)
    assert sum(r.trips for r in rows) == 6


def test_wall_clock_arithmetic_in_a_daylight_saving_gap(spark):
    from trip_analytics.functions.time import (
        duration_seconds,
        hour_start,
        to_whole_second,
    )

    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame(
            [(ts("2018-03-11 02:30:00.7"), ts("2018-03-11 03:10:00")),
             (ts("2018-11-04 01:30:00.2"), ts("2018-11-04 01:40:00")),
             (ts("1969-12-31 23:59:59.5"), ts("1970-01-01 00:00:00"))],
            "c timestamp_ntz, d timestamp_ntz",
        )
        w = to_whole_second(F.col("c"))
        rows = df.select(
            w.alias("w"),
            duration_seconds(w, F.col("d")).alias("dur"),
            hour_start(w).alias("hour"),
        ).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert [r.w for r in rows] == [ts("2018-03-11 02:30:00"), ts("2018-11-04 01:30:00"), ts("1969-12-31 23:59:59")]
    assert [r.dur for r in rows] == [2400, 600, 1]
    assert [r.hour for r in rows] == [r.w.replace(minute=0, second=0) for r in rows]


def test_zoned_feed_times_do_not_follow_the_session_zone(spark):
    from trip_analytics.functions.time import to_timestamp_ntz

    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        zoned = spark.sql("SELECT TIMESTAMP '2018-07-01 08:00:00.5Z' AS t")
        kind = zoned.schema["t"].dataType
        row = zoned.select(
            to_timestamp_ntz(F.col("t"), kind).alias("utc"),
            to_timestamp_ntz(F.col("t"), kind, "America/New_York").alias("local"),
        ).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert (row.utc, row.local) == (ts("2018-07-01 08:00:00.5"), ts("2018-07-01 04:00:00.5"))


def test_feed_with_every_column_as_text(spark, raw):
    # The same trips delivered with every column as text.
    text = raw.select([F.col(c).cast("string").alias(c) for c in raw.columns])
    typed = curate_trips(raw).orderBy("pickup_datetime", "tip_amount").collect()
    from_text = curate_trips(text).orderBy("pickup_datetime", "tip_amount").collect()
    assert [tuple(r) for r in from_text] == [tuple(r) for r in typed]
    assert dict(curate_trips(text).dtypes)["pickup_datetime"] == "timestamp_ntz"


def test_raw_names_match_in_any_case_even_in_a_case_sensitive_session(spark, raw):
    shouted = raw.select([F.col(c).alias(c.upper()) for c in raw.columns])
    previous = spark.conf.get("spark.sql.caseSensitive")
    spark.conf.set("spark.sql.caseSensitive", "true")
    try:
        got = curate_trips(shouted).orderBy("pickup_datetime", "tip_amount").collect()
    finally:
        spark.conf.set("spark.sql.caseSensitive", previous)
    expected = curate_trips(raw).orderBy("pickup_datetime", "tip_amount").collect()
    assert [tuple(r) for r in got] == [tuple(r) for r in expected]


def test_preview_rows_come_from_the_input(spark, small_dir):
    from collections import Counter

    from trip_analytics import jobs

    source = Counter(map(tuple, spark.read.parquet(f"{small_dir}/trip_records.parquet").collect()))
    preview = Counter(map(tuple, jobs.preview_raw_trips(spark, small_dir).collect()))
    assert sum(preview.values()) == 10
    assert all(source[row] >= n for row, n in preview.items())

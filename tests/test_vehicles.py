"""Shifts, waits, taxis and levels against plain Python."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from itertools import combinations
from statistics import median

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows
from trip_analytics import jobs
from trip_analytics.plans import fleet
from trip_analytics.plans.breaks import demand_breaks, level_starts, weekly_series


def kept(rows):
    """Distinct trips in whole seconds that last up to a day, by vehicle."""
    trips = defaultdict(list)
    cut = {(r[0], *(t and t.replace(microsecond=0) for t in r[1:3]), *r[3:]) for r in map(tuple, rows)}
    for r in cut:
        if r[1] and r[2] and dt.timedelta(0) < r[2] - r[1] <= dt.timedelta(days=1):
            trips[r[0]].append(r)
    return trips


def shifts(trips):
    """Shifts of one vehicle, by looking at all trips before each one."""
    out = []
    for r in sorted(trips, key=lambda r: (r[1], r[2])):
        if not out or (r[1] - max(t[2] for s in out for t in s)).total_seconds() >= 7200:
            out.append([])
        out[-1].append(r)
    return out


def test_shifts(spark, small_dir):
    rows = spark.read.parquet(f"{small_dir}/vehicle_trips.parquet").collect()
    expected = {}
    for vehicle, trips in kept(rows).items():
        for shift in shifts(trips):
            busy = {(r[1] + dt.timedelta(seconds=k)) for r in shift for k in range(int((r[2] - r[1]).total_seconds()))}
            paid = [r[9] for r in shift if r[9] is not None]
            total = pytest.approx(sum(paid)) if paid else None
            expected[vehicle, shift[0][1]] = (max(r[2] for r in shift), len(shift), len(busy), total)
    got = jobs.driver_shift_estimates(spark, small_dir).collect()
    assert {(r[0], r[1]): tuple(r[2:]) for r in got} == expected and len(got) == len(expected) > 50


def test_waits(spark, small_dir):
    located = jobs.locate_trips(spark, small_dir)
    rows = located.collect()
    assert len(rows) == spark.read.parquet(f"{small_dir}/vehicle_trips.parquet").count()
    waits = defaultdict(list)
    for trips in kept(rows).values():
        for shift in shifts(trips):
            for end in {r[2] for r in shift}:
                if any(r[1] <= end < r[2] for r in shift) or not (later := [r[1] for r in shift if r[1] > end]):
                    continue
                zones = [r[11] for r in shift if r[2] == end and r[11] is not None]
                if zones:
                    waits[min(zones)].append((min(later) - end).total_seconds())
    got = {r.location_id: (r.waits, r.median_wait) for r in jobs.next_fare_wait(spark, small_dir).collect()}
    assert got == {z: (len(w), median(w)) for z, w in waits.items()} and len(got) > 50


def test_least_taxis_equals_sql(spark, small_dir, duck_small):
    assert_same_rows(jobs.least_taxis_per_day(spark, small_dir), duck_small, fleet.LEAST_TAXIS_PER_DAY_SQL)


def matched(trips) -> int:
    """Most trips that can follow another one, by augmenting paths."""
    follows = [[j for j, b in enumerate(trips) if b[0] >= a[1] and b[2] == a[3]] for a in trips]
    before: dict[int, int] = {}

    def place(i, seen) -> bool:
        for j in follows[i]:
            if j not in seen:
                seen.add(j)
                if j not in before or place(before[j], seen):
                    before[j] = i
                    return True
        return False

    return sum(place(i, set()) for i in range(len(trips)))


def test_least_taxis_by_pairing_trips(spark):
    draw = random.Random(4)
    day, rows = dt.datetime(2018, 5, 1), []
    for k in range(120):
        start = draw.randrange(0, 86400, 600)
        rows.append((k % 3, start, start + 600 * draw.randrange(1, 12), draw.randrange(4), draw.randrange(4)))
    at = [(day + dt.timedelta(days=d, seconds=a), day + dt.timedelta(days=d, seconds=b), float(p), float(q)) for d, a, b, p, q in rows]
    schema = "pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, pickup_location_id double, dropoff_location_id double"
    odd = [(at[0][0], at[0][0], 1.0, 1.0), (at[0][0], None, 1.0, 1.0), (*at[0][:2], None, 1.0)]
    got = {r.date: (r.trips, r.least_taxis) for r in fleet.least_taxis_per_day(spark.createDataFrame([*at, *odd], schema)).collect()}
    for d in range(3):
        trips = [(a, b, p, q) for a, b, p, q in at if a.date() == (day + dt.timedelta(days=d)).date()]
        assert got[trips[0][0].date()] == (len(trips), len(trips) - matched(trips))


def cost(values, starts) -> float:
    parts = [values[a:b] for a, b in zip(starts, [*starts[1:], len(values)], strict=True)]
    noise = np.mean(np.diff(values) ** 2) / 2
    return sum(((p - p.mean()) ** 2).sum() for p in parts) + 3 * np.log(len(values)) * noise * (len(parts) - 1)


@pytest.mark.parametrize("seed", range(6))
def test_levels_cost_least(seed):
    draw = np.random.default_rng(seed)
    values = np.repeat(draw.normal(scale=4, size=3), [8, 14, 10]) + draw.normal(size=32)
    ways = [[0, *cuts] for n in range(4) for cuts in combinations(range(8, 25), n) if all(b - a >= 8 for a, b in zip((0, *cuts), (*cuts, 32), strict=True))]
    assert cost(values, level_starts(values)) == pytest.approx(min(cost(values, w) for w in ways))


def test_short_and_constant_series_stay_whole():
    assert level_starts(np.array([1.0] * 9 + [50.0] * 6)) == level_starts(np.full(60, 3.3)) == level_starts(np.array([5.0])) == [0]


def test_weekly_series(spark):
    day = dt.datetime(2018, 1, 1)
    rows = [(day, 1.0, 5.0), (day + dt.timedelta(days=6, hours=23), 1.0, -2.0), (day + dt.timedelta(days=14), 1.0, 7.0)]
    rows += [(dt.datetime(2019, 12, 30), 2.0, 5.0), (day, None, 5.0), (day, 3.0, None)]
    trips = spark.createDataFrame(rows, "pickup_datetime timestamp_ntz, pickup_location_id double, total_amount double")
    got = {(r.location_id, r.measure): (list(r.weeks), list(r["values"])) for r in weekly_series(trips).collect()}
    assert got == {
        (1.0, "trips"): (list(range(104)), [2.0, 0.0, 1.0] + [0.0] * 101),
        (1.0, "total_amount"): ([0, 2], [5.0, 7.0]),
        (3.0, "trips"): (list(range(104)), [1.0] + [0.0] * 103),
    }


def test_stored_trips_and_levels(spark, small_dir):
    trips = jobs.curated(spark, small_dir)
    rows = demand_breaks(trips).collect()
    counted = sum(r.level * r.weeks for r in rows if r.measure == "trips")
    inside = trips.where((F.col("pickup_datetime") < "2019-12-30") & F.col("pickup_location_id").isNotNull()).count()
    assert counted == pytest.approx(inside)
    assert all(r.first_week.weekday() == 0 for r in rows)

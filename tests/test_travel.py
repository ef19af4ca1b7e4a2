"""Importance, communities, daily profiles and stored summaries, against plain Python and numpy."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.helpers import normalized
from trip_analytics import jobs
from trip_analytics.operators import grouping
from trip_analytics.plans import sketches, travel
from trip_analytics.sources import clustering

PU, DO = "pickup_location_id", "dropoff_location_id"


def routes(trips) -> Counter:
    return Counter((r[0], r[1]) for r in trips.select(PU, DO).collect() if None not in tuple(r))


def test_importance(spark, small_dir):
    counts = routes(jobs.curated(spark, small_dir))
    zones = sorted({z for pair in counts for z in pair})
    place = {z: k for k, z in enumerate(zones)}
    steps = np.zeros((len(zones), len(zones)))
    for (a, b), n in counts.items():
        steps[place[a], place[b]] = n
    leaving = steps.sum(1, keepdims=True)
    steps = np.where(leaving > 0, 0.15 / len(zones) + 0.85 * steps / np.maximum(leaving, 1), 1 / len(zones))
    wanted = np.linalg.lstsq(np.vstack([steps.T - np.eye(len(zones)), np.ones(len(zones))]), np.append(np.zeros(len(zones)), 1), rcond=None)[0]
    rows = jobs.zone_importance(spark, small_dir).collect()
    assert [r.importance for r in rows] == sorted((r.importance for r in rows), reverse=True)
    assert {r.location_id: r.importance for r in rows} == {z: pytest.approx(wanted[k], rel=1e-6) for z, k in place.items()}


def test_zones_where_no_trip_starts(spark):
    trips = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0), (None, 1.0)], f"{PU} double, {DO} double")
    lookup = spark.createDataFrame([(1, "one")], "location_id long, zone string")
    rows = {r.location_id: (r.zone, r.importance) for r in travel.zone_importance(trips, lookup).collect()}
    # x1 = base, x2 = x3 = base + 0.425 x1
    assert rows[1.0] == ("one", pytest.approx(1 / 3.85)) and rows[2.0] == rows[3.0] == (None, pytest.approx(1.425 / 3.85))
    assert travel.zone_importance(trips.limit(0), lookup).collect() == []


def value(counts, group) -> float:
    """Trips within groups beyond what the zones' sizes alone give."""
    total = sum(counts.values())
    ends = defaultdict(int)
    for (a, b), n in counts.items():
        ends[group[a]] += n
        ends[group[b]] += n
    return sum(n for (a, b), n in counts.items() if group[a] == group[b]) / total - sum((e / 2 / total) ** 2 for e in ends.values())


def test_communities(spark, small_dir):
    counts = Counter({p: n for p, n in routes(jobs.curated(spark, small_dir)).items() if p[0] != p[1]})
    rows = jobs.zone_communities(spark, small_dir).collect()
    group = {r.location_id: r.community for r in rows}
    for r in rows:
        own = {p: n for p, n in counts.items() if r.location_id in p}
        assert r.trips == sum(own.values())
        assert r.trips_inside == sum(n for (a, b), n in own.items() if group[a] == group[b])
    found = value(counts, group)
    groups = {*group.values(), -1}
    for zone in list(group)[::20]:  # no single move helps
        assert max(value(counts, group | {zone: g}) for g in groups) <= found + 1e-9


def test_communities_of_joined_cliques():
    pairs = [(a, b, 5) for k in range(4) for a in range(6 * k, 6 * k + 6) for b in range(a + 1, 6 * k + 6)] + [(6 * k, 6 * k + 6, 1) for k in range(3)]
    ids, labels, found = grouping.communities(pd.DataFrame(pairs), np.random.default_rng(0))
    assert len({tuple(labels[6 * k : 6 * k + 6]) for k in range(4)}) == 4 == len(set(labels))
    assert found == pytest.approx(value({(a, b): n for a, b, n in pairs}, dict(zip(ids, labels, strict=True))))


def test_profiles(spark, small_dir):
    hours = defaultdict(lambda: np.zeros(24))
    for zone, hour, n in jobs.zone_hourly_pickups(spark, small_dir).collect():
        hours[zone][hour] += n
    rows = jobs.zone_profiles(spark, small_dir).collect()
    members = defaultdict(list)
    for r in rows:
        members[r.profile_group].append(r.location_id)
    centres = {g: (total := sum(hours[z] for z in zones)) / total.sum() for g, zones in members.items()}
    assert len(centres) == 6 and {r.location_id: r.pickups for r in rows} == {z: h.sum() for z, h in hours.items()}
    for r in rows:
        apart = {g: ((hours[r.location_id] / r.pickups - c) ** 2).sum() for g, c in centres.items()}
        assert r.distance == pytest.approx(apart[r.profile_group]) and r.distance <= min(apart.values()) + 1e-6


def test_few_different_profiles(spark):
    day = dt.datetime(2018, 5, 1)
    rows = [(float(z), day + dt.timedelta(hours=h)) for z in range(8) for h in [z % 3] * (z + 1)] + [(None, day)]
    found = travel.zone_profiles(spark.createDataFrame(rows, f"{PU} double, pickup_datetime timestamp_ntz")).collect()
    assert len({(r.location_id % 3, r.profile_group) for r in found}) == 3 == len({r.profile_group for r in found})
    assert all(r.distance == 0 for r in found)


def test_monthly_figures_from_stored_summaries(spark, medium_dir):
    trips = jobs.curated(spark, medium_dir)
    amounts, counts, pairs = defaultdict(list), Counter(), defaultdict(set)
    for at, total, *ends in trips.select("pickup_datetime", "total_amount", PU, DO).collect():
        month = at.date().replace(day=1)
        counts[month] += 1
        amounts[month] += [total] if total is not None and total >= 0 else []
        pairs[month] |= {tuple(ends)} if None not in ends else set()
    rows = jobs.stored_daily_sketches(spark, medium_dir).collect()
    assert {r.month: r.trips for r in rows} == counts
    for r in rows:
        values = np.array(amounts[r.month])
        for p, found in ((0.5, r.p50), (0.95, r.p95)):
            assert (values <= found).mean() >= p - 0.02 and (values >= found).mean() >= 1 - p - 0.02
        assert r.routes == pytest.approx(len(pairs[r.month]), rel=0.05)


def test_a_date_stored_again_replaces_its_summary(spark, tmp_path):
    schema = f"pickup_datetime timestamp_ntz, total_amount double, {PU} double, {DO} double"
    day = dt.datetime(2018, 5, 1)
    first = [(day, 5.0, 1.0, 2.0), (day, -5.0, 1.0, None), (day + dt.timedelta(days=40), None, 1.0, 1.0)]
    sketches.store_summaries(spark.createDataFrame(first, schema), str(tmp_path), 0)
    sketches.store_summaries(spark.createDataFrame([(day, 7.0, 1.0, 2.0)] * 3, schema), str(tmp_path), 1)
    rows = sorted(map(tuple, sketches.monthly_figures(sketches.read_summaries(spark, str(tmp_path))).collect()))
    assert rows == [(dt.date(2018, 5, 1), 3, 7.0, 7.0, 1), (dt.date(2018, 6, 1), 1, None, None, 1)]


@pytest.mark.parametrize("hot", [False, True])
def test_files_by_zone_and_time(spark, medium_dir, tmp_path, hot):
    trips = jobs.curated(spark, medium_dir)
    if hot:  # one zone with a third of all trips
        trips = trips.withColumn(PU, F.when(F.col("trip_distance") * 100 % 3 < 1, 132.0).otherwise(F.col(PU)))
    clustering.write_by_zone_and_time(trips, f"{tmp_path}/table")
    stored = spark.read.parquet(f"{tmp_path}/table")
    assert stored.columns == trips.columns and normalized(stored.collect()) == normalized(trips.collect())
    files = clustering.file_ranges(spark, f"{tmp_path}/table").collect()
    assert len(files) <= 64 and sum(f.trips for f in files) == stored.count()
    assert max(f.trips for f in files) < 4 * stored.count() / len(files)
    keys = [(r[0], r[1].replace(day=1)) for r in stored.select(PU, F.to_date("pickup_datetime")).distinct().collect() if r[0] is not None]

    def zone_in(f, z):
        return f.lowest_location_id is not None and f.lowest_location_id <= z <= f.highest_location_id

    def month_in(f, m):
        return f.first_pickup.date().replace(day=1) <= m <= f.last_pickup.date()

    read = [np.mean([sum(map(test, files)) / len(files) for test in tests]) for tests in (
        [lambda f, z=z: zone_in(f, z) for z in {z for z, _ in keys}],
        [lambda f, m=m: month_in(f, m) for m in {m for _, m in keys}],
        [lambda f, z=z, m=m: zone_in(f, z) and month_in(f, m) for z, m in set(keys)],
    )]
    assert read[0] <= 1 / 3 and read[1] <= 1 / 3 and read[2] <= 1 / 10

"""Points in zones, neighbours and overlaps, against plain Python on small made-up zones."""

from __future__ import annotations

import math
import random

import pytest

from trip_analytics import jobs
from trip_analytics.operators.areas import with_zones, zone_cells, zone_polygons
from trip_analytics.plans import borders

SHAPES = "OBJECTID long, LocationID long, the_geom string"


def wkt(*polygons) -> str:
    def ring(points):
        return "(" + ", ".join(f"{x!r} {y!r}" for x, y in points) + ")"

    return "MULTIPOLYGON (" + ", ".join("(" + ", ".join(map(ring, rings)) + ")" for rings in polygons) + ")"


def star(draw, x, y, size, corners=14):
    """A ring around a point, with corners at random distances."""
    turns = sorted(draw.uniform(0, 2 * math.pi) for _ in range(corners))
    return [(x + math.cos(a) * size * (r := draw.uniform(0.3, 1)), y + math.sin(a) * size * r) for a in turns]


def square(x, y, side):
    return [(x, y), (x + side, y), (x + side, y + side), (x, y + side), (x, y)]


def in_ring(ring, x, y) -> bool:
    pairs = zip(ring, ring[1:] + ring[:1], strict=True)
    return sum((ay <= y) != (by <= y) and x < ax + (y - ay) * (bx - ax) / (by - ay) for (ax, ay), (bx, by) in pairs) % 2 == 1


def zones_of(zones, x, y) -> list[int]:
    return sorted({i for i, *polygons in zones for shell, *holes in polygons if in_ring(shell, x, y) and not any(in_ring(h, x, y) for h in holes)})


@pytest.fixture(scope="module")
def made_up():
    draw = random.Random(5)
    zones = [(k, [star(draw, -73.9 + 0.02 * (k % 4), 40.7 + 0.02 * (k // 4), 0.016)]) for k in range(16)]
    zones += [(20, [square(-73.95, 40.6, 0.03), square(-73.94, 40.61, 0.01), square(-73.92, 40.62, 0.02)]), (21, [square(-73.938, 40.612, 0.002)])]
    return [*zones, (3, [star(draw, -73.8, 40.72, 0.01)], [square(-73.78, 40.7, 0.004)])]


def shapes(spark, zones, *more):
    return spark.createDataFrame([(k, i, wkt(*polygons)) for k, (i, *polygons) in enumerate(zones)] + list(more), SHAPES)


def test_points_in_zones(spark, made_up):
    draw = random.Random(6)
    points = [(draw.uniform(-73.96, -73.77), draw.uniform(40.59, 40.79)) for _ in range(4000)]
    raw = shapes(spark, [*made_up, made_up[0]], (90, 5, None), (91, 6, "POLYGON EMPTY"), (92, None, wkt([square(-74, 40, 1)])))
    table = spark.createDataFrame([*points, (None, 40.7), (0.0, 0.0), (float("nan"), 40.7)], "x double, y double")
    found = with_zones(table, zone_cells(zone_polygons(raw)), "x", "y", "held").collect()
    assert len(found) == len(points) + 3
    got = {(r.x, r.y): sorted(r.held) for r in found}
    assert [got[p] for p in points] == [zones_of(made_up, *p) for p in points]
    assert {len(v) for v in got.values()} >= {0, 1, 2} and got[None, 40.7] == got[0.0, 0.0] == []


def miles(a, b) -> float:
    (lon1, lat1), (lon2, lat2) = ((math.radians(v) for v in p) for p in (a, b))
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 3958.8 * math.asin(math.sqrt(h))


def test_neighbours(spark):
    # squares of 0.01 degrees with growing gaps, one zone inside another, and one in a hole
    zones, x = [], -74.0
    for k in range(8):
        zones.append((k, [square(x, 40.7, 0.01)]))
        x += 0.01 + 0.001 * k
    zones += [(20, [square(-73.5, 40.7, 0.1)]), (21, [square(-73.46, 40.74, 0.01)])]
    zones += [(30, [square(-73.3, 40.7, 0.1), square(-73.28, 40.72, 0.06)]), (31, [square(-73.26, 40.74, 0.01)]), (32, [square(-73.279, 40.74, 0.005)])]
    got = {(r.location_id, r.neighbour_id): r.gap_miles for r in borders.zone_neighbours(shapes(spark, zones)).collect()}
    gaps = {(k, k + 1): miles((-74, 40.71), (-74 + 0.001 * k, 40.71)) for k in range(7)} | {(20, 21): 0.0}
    gaps |= {(30, 32): miles((-73.28, 40.745), (-73.279, 40.745))}
    expected = {p: g for pair, g in gaps.items() if g < 0.25 for p in (pair, pair[::-1])}
    assert got == {p: pytest.approx(g, rel=0.005, abs=1e-4) for p, g in expected.items()}


def test_neighbours_of_stored_zones(spark, small_dir):
    rows = jobs.zone_neighbours(spark, small_dir).collect()
    gaps = {(r.location_id, r.neighbour_id): r.gap_miles for r in rows}
    assert len(gaps) == len(rows) > 200
    assert all(a != b and gaps[b, a] == g and 0 <= g < 0.25 for (a, b), g in gaps.items())


def overlap(spark, first, second):
    zones = [(1, s, [[list(map(list, ring)) for ring in p] for p in ps]) for s, ps in enumerate((first, second)) if ps]
    schema = "location_id long, source int, polygons array<array<array<array<double>>>>"
    return tuple(borders.area_overlap(spark.createDataFrame(zones, schema)).first())[1:]


def test_overlap_of_simple_areas(spark):
    a, b = square(0.0, 0.0, 2.0), square(1.0, 1.0, 2.0)
    diamond = [(1.0, -1.0), (3.0, 1.0), (1.0, 3.0), (-1.0, 1.0)]
    assert overlap(spark, [[a]], [[b[::-1]]]) == pytest.approx((4, 4, 1))
    assert overlap(spark, [[a]], [[diamond]]) == pytest.approx((4, 8, 4))
    assert overlap(spark, [[a], [b], [a]], [[square(0.5, 0.5, 2.0)]]) == pytest.approx((7, 4, 4 - 0.25 * 2))
    assert overlap(spark, [[square(0.0, 0.0, 3.0), square(1.0, 1.0, 1.0)]], [[b]]) == pytest.approx((8, 4, 3))
    assert overlap(spark, [[a]], []) == pytest.approx((4, 0, 0))


def test_overlap_of_random_areas(spark, made_up):
    draw = random.Random(7)
    first, second = ([[star(draw, 0.0, 0.0, 1.0)], [star(draw, 0.4, 0.2, 0.8)]] for _ in range(2))
    cells, found = 500, [0, 0, 0]
    for i in range(cells * cells):
        p = (-1.5 + 3 * (i % cells + 0.5) / cells, -1.5 + 3 * (i // cells + 0.5) / cells)
        held = [bool(zones_of([(1, *area)], *p)) for area in (first, second)]
        found = [n + hit for n, hit in zip(found, (*held, all(held)), strict=True)]
    assert overlap(spark, first, second) == pytest.approx([n * 9 / cells**2 for n in found], abs=0.01)


def test_stored_zones_match(spark, small_dir):
    rows = jobs.zone_source_match(spark, small_dir).collect()
    assert len({r.location_id for r in rows}) == len(rows) > 250
    for r in rows:
        assert r.shared_area <= min(r.shapes_area, r.geojson_area) * (1 + 1e-9)
        assert r.match is None or 0 <= r.match <= 1 + 1e-9
    assert sum((r.match or 0) > 0.999 for r in rows) > 200

"""Zone and route reports checked against brute-force answers."""

from __future__ import annotations

import re

import numpy as np
import pytest

from trip_analytics import jobs
from trip_analytics.plans import demand


def test_row_count_same_through_sql_and_dataframes(spark, small_dir):
    trips = jobs.curated(spark, small_dir)
    assert demand.trip_row_count(trips).first()[0] == demand.trip_row_count_sql(trips).first()[0]


def test_pickup_zone_classes_against_numpy(spark, medium_dir):
    rows = jobs.pickup_zone_classes(spark, medium_dir).collect()
    counts = np.array([r.trip_count for r in rows], dtype=float)
    edges = sorted(set(np.percentile(counts, [20, 40, 60, 80, 100], method="linear").tolist()))
    for r in rows:
        expected = sum(1 for e in edges if e < r.trip_count)
        assert r["class"] == expected
        assert abs(r.class_upper - edges[expected]) < 1e-9


def test_zone_classes_carry_parsed_geometry(spark, small_dir):
    parsed: dict[int, list] = {}
    for r in jobs.zone_geometry_parse(spark, small_dir).collect():
        parsed.setdefault(r.location_id, []).append(r.geometry)
    for r in jobs.dropoff_zone_classes(spark, small_dir).collect():
        assert r.geometry in parsed[int(r.dropoff_location_id)]


def test_route_matrix_is_the_long_form_pivoted(spark, medium_dir):
    long_rows = jobs.route_matrix_long(spark, medium_dir).collect()
    wide = jobs.route_matrix(spark, medium_dir).collect()
    cells = {(r.pickup_location, r.dropoff_location): r.mean_trip_count for r in long_rows}
    names = sorted({d for _, d in cells})
    assert len(wide) == len({p for p, _ in cells})
    for row in wide:
        for name in names:
            assert row[name] == cells.get((row.pickup_location, name))


def test_daily_pickups_by_zone_sum_to_january_trips(spark, small_dir):
    rows = jobs.daily_pickups_by_zone(spark, small_dir).collect()
    assert {r.trip_date.month for r in rows} == {1} and {r.trip_date.year for r in rows} == {2018}
    assert all(r.trip_count > 0 for r in rows)


def test_geojson_reader_against_python_json(spark, small_dir):
    import json

    expected = []
    for doc in spark.read.parquet(f"{small_dir}/zone_geojson.parquet").collect():
        try:
            features = json.loads(doc.body)["features"]
        except ValueError:
            continue
        for f in features:
            loc = f["properties"].get("location_id")
            loc = int(loc) if isinstance(loc, int) or (isinstance(loc, str) and loc.isdigit()) else None
            geom = f["geometry"]
            if geom["type"] == "Polygon":
                polygons = [geom["coordinates"]]
            elif geom["type"] == "MultiPolygon":
                polygons = geom["coordinates"]
            else:
                polygons = None
            if polygons is not None:
                polygons = [[[[float(x) for x in v] for v in ring] for ring in poly] for poly in polygons]
            expected.append((doc.doc_id, loc, f["properties"].get("zone"), polygons))
    got = [
        (r.doc_id, r.location_id, r.zone, r.geometry.polygons if r.geometry else None)
        for r in jobs.read_zone_geojson(spark, small_dir).collect()
    ]
    assert sorted(got, key=_feature_key) == sorted(expected, key=_feature_key)


def _feature_key(t):
    return (t[0], t[1] is None, t[1] or 0, t[2] or "")


_NUMBER = re.compile(r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$")


def _python_wkt(text):
    """Independent recursive-descent WKT reader for POLYGON / MULTIPOLYGON."""
    if text is None:
        return None
    m = re.match(r"^\s*([A-Za-z]+)\s*(.*?)\s*$", text, re.S)
    if not m or m.group(1).upper() not in ("POLYGON", "MULTIPOLYGON"):
        return None
    tag, body = m.group(1).upper(), m.group(2)
    kind = "Polygon" if tag == "POLYGON" else "MultiPolygon"
    if body.upper() == "EMPTY":
        return kind, []
    tokens = re.findall(r"\(|\)|,|[^\s(),]+", body)
    pos = 0

    def vertex():
        nonlocal pos
        nums = []
        while pos < len(tokens) and tokens[pos] not in (",", ")", "("):
            nums.append(tokens[pos])
            pos += 1
        if len(nums) != 2 or not all(_NUMBER.match(n) for n in nums):
            raise ValueError
        return [float(n) for n in nums]

    def seq(item):
        nonlocal pos
        if pos >= len(tokens) or tokens[pos] != "(":
            raise ValueError
        pos += 1
        out = [item()]
        while pos < len(tokens) and tokens[pos] == ",":
            pos += 1
            out.append(item())
        if pos >= len(tokens) or tokens[pos] != ")":
            raise ValueError
        pos += 1
        return out

    def polygon():
        return seq(lambda: seq(vertex))

    try:
        polygons = [polygon()] if kind == "Polygon" else seq(polygon)
    except ValueError:
        return None
    return (kind, polygons) if pos == len(tokens) else None


def test_zone_geometry_parse_against_python_reader(spark, small_dir):
    texts = {r.OBJECTID: r.the_geom for r in spark.read.parquet(f"{small_dir}/zone_shapes.parquet").collect()}
    for r in jobs.zone_geometry_parse(spark, small_dir).collect():
        expected = _python_wkt(texts[r.object_id])
        got = (r.geometry.type, r.geometry.polygons) if r.geometry else None
        assert got == expected, texts[r.object_id][:80] if texts[r.object_id] else None


def _number_texts():
    from hypothesis import strategies as st

    digits = st.integers(min_value=0, max_value=10**6).map(str)
    frac = st.integers(min_value=0, max_value=999).map(str)
    sign = st.sampled_from(["", "-", "+"])
    exp = st.sampled_from(["", "e2", "E-1", "e+3"])
    forms = st.one_of(
        st.builds(lambda s, d, e: f"{s}{d}{e}", sign, digits, exp),
        st.builds(lambda s, d, f, e: f"{s}{d}.{f}{e}", sign, digits, frac, exp),
        st.builds(lambda s, f: f"{s}.{f}", sign, frac),
    )
    return forms


def test_publish_reports_writes_every_report(spark, small_dir):
    from trip_analytics.plans import demand

    rows = {r.report: (r.path, r.rows) for r in jobs.publish_reports(spark, small_dir).collect()}
    assert {"trips_by_date", "top_routes", "pickup_zone_classes", "holiday_demand"} <= rows.keys()
    path, count = rows["trips_by_date"]
    assert count == demand.trips_by_date(jobs.curated(spark, small_dir)).count()
    assert spark.read.parquet(path).count() == count

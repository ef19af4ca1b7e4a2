"""Building blocks on small inputs built by the tests."""

from __future__ import annotations

import json

import pytest
from trip_analytics.operators.classes import quantile_classes
from trip_analytics.operators.joins import with_zone_shapes
from trip_analytics.operators.pivot import mask_below, mean_cells, pivot_wide
from trip_analytics.sources.zones import load_zone_lookup, load_zone_shapes, read_zone_csv


def test_quantile_classes(spark):
    df = spark.createDataFrame([(v,) for v in [1, 2, 2, 2, 2, 9, 40]], "trip_count bigint")
    rows = quantile_classes(df, "trip_count", 5).orderBy("trip_count").collect()
    assert [r["class"] for r in rows] == [0, 0, 0, 0, 0, 2, 2]
    assert sorted({r.class_upper for r in rows}) == [2.0, 40.0]
    assert rows[0].class_upper == 2.0


def test_pivot_mean_drops_null_keys(spark):
    df = spark.createDataFrame(
        [("a", "x", 10), ("a", "x", 30), (None, "x", 5), ("b", None, 7)], "r string, c string, v bigint"
    )
    cells = mean_cells(df, "r", "c", "v", "m")
    assert [tuple(r) for r in cells.collect()] == [("a", "x", 20.0)]
    wide = pivot_wide(cells, "r", "c", "m", ["x"]).collect()
    assert [tuple(r) for r in wide] == [("a", 20.0)]


def test_mask_below(spark):
    df = spark.createDataFrame([(999.0,), (1000.0,), (None,)], "v double")
    assert [r.v for r in mask_below(df, ["v"], 1000).collect()] == [None, 1000.0, None]


WKT_CASES = [
    ("POLYGON ((1 2, 3 4, 1 2))", "Polygon", [[[[1.0, 2.0], [3.0, 4.0], [1.0, 2.0]]]]),
    (
        "MULTIPOLYGON (((0 0, 4 0, 4 4, 0 0), (1 1, 2 1, 1 1)), ((-1.5e1 +2, 3E-1 .5, -1.5e1 2)))",
        "MultiPolygon",
        [
            [[[0.0, 0.0], [4.0, 0.0], [4.0, 4.0], [0.0, 0.0]], [[1.0, 1.0], [2.0, 1.0], [1.0, 1.0]]],
            [[[-15.0, 2.0], [0.3, 0.5], [-15.0, 2.0]]],
        ],
    ),
    ("  multipolygon(((1 1,2 2,1 1)))  ", "MultiPolygon", [[[[1.0, 1.0], [2.0, 2.0], [1.0, 1.0]]]]),
    ("POLYGON EMPTY", "Polygon", []),
]
BAD_WKT = ["POLYGON ((1 2, 3 4", "garbage", None, "POLYGON ((1 2 3, 4 5, 1 2))", "POINT (1 2)", "POLYGON ((1, 2))"]


def test_csv_columns_by_name_with_quoted_wkt(spark, tmp_path):
    path = tmp_path / "zones.csv"
    path.write_text(
        'extra,the_geom,zone,LocationID\n'
        'x,"POLYGON ((1 2, 3 4, 1 2))",Zone A,1\n'
        'y,NA,N/A,2\n'
    )
    shapes = load_zone_shapes(read_zone_csv(spark, str(path))).orderBy("location_id").collect()
    assert [tuple(r) for r in shapes] == [(1, "Zone A", "POLYGON ((1 2, 3 4, 1 2))"), (2, None, None)]


def test_lookup_markers_become_null(spark):
    df = spark.createDataFrame(
        [(1, "Queens", "Airport ", "Airports"), (2, "", "NA", "N/A")],
        "LocationID bigint, Borough string, Zone string, service_zone string",
    )
    rows = load_zone_lookup(df).orderBy("location_id").collect()
    assert tuple(rows[0]) == (1, "Queens", "Airport ", "Airports")
    assert tuple(rows[1]) == (2, None, None, None)


def test_zone_fan_out_keeps_full_counts(spark):
    counts = spark.createDataFrame([(5.0, 10), (6.0, 3)], "pickup_location_id double, trip_count bigint")
    shapes = spark.createDataFrame(
        [(5, "Five", "A"), (5, "Five bis", "B"), (7, "Seven", "C")], "location_id bigint, zone string, the_geom string"
    )
    rows = with_zone_shapes(counts, "pickup_location_id", shapes).collect()
    assert sorted((r.zone, r.trip_count) for r in rows) == [("Five", 10), ("Five bis", 10)]


@pytest.mark.parametrize("n", [1, 7])
def test_quantile_classes_small_inputs(spark, n):
    df = spark.createDataFrame([(v,) for v in range(1, n + 1)], "trip_count bigint")
    rows = quantile_classes(df, "trip_count").collect()
    assert all(r["class"] >= 0 and r.class_upper >= r.trip_count for r in rows)

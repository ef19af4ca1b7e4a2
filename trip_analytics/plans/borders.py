"""Borders of zones: neighbours, and the same zone in two sources."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trip_analytics.operators.areas import polygon_edges, with_zones, zone_cells, zone_polygons
from trip_analytics.plans.zones import zone_geometry
from trip_analytics.sources.geojson import zone_features
from trip_analytics.storage import materialize_small

MILES_PER_DEGREE = 3958.8 * math.pi / 180
#: Edges are cut into pieces of at most so many miles, so that each lies near one cell.
PIECE_MILES = 0.25
#: Columns of longitude into which a zone is cut, so that only edges near each other meet.
STRIPS = 64


def _apart(a: str, b: str, x_miles: Column) -> Column:
    """Squared miles between two edges, 0 if they cross."""
    p, q, r, s = ((F.col(f"{t}.{e}x") * x_miles, F.col(f"{t}.{e}y") * MILES_PER_DEGREE) for t in (a, b) for e in "ab")

    def side(u, v, w) -> Column:
        return (v[0] - u[0]) * (w[1] - u[1]) - (v[1] - u[1]) * (w[0] - u[0])

    def from_point(w, u, v) -> Column:
        dx, dy = v[0] - u[0], v[1] - u[1]
        along = F.greatest(F.lit(0.0), F.least(F.lit(1.0), ((w[0] - u[0]) * dx + (w[1] - u[1]) * dy) / (dx * dx + dy * dy)))
        return F.pow(u[0] + along * dx - w[0], 2) + F.pow(u[1] + along * dy - w[1], 2)

    cross = (side(p, q, r) * side(p, q, s) < 0) & (side(r, s, p) * side(r, s, q) < 0)
    ends = F.least(from_point(p, r, s), from_point(q, r, s), from_point(r, p, q), from_point(s, p, q))
    return F.when(cross, 0.0).otherwise(ends)


def zone_neighbours(shapes_raw: DataFrame, within: float = 0.25) -> DataFrame:
    """``location_id, neighbour_id, gap_miles``: zones less than ``within`` miles apart, in both
    directions.  The gap is 0 where zones touch or overlap.

    Pieces of edges meet in cells of a grid, so each is compared with the pieces near it only.  A zone
    inside another may be far from its border; one corner of each polygon shows that.
    """
    zones = materialize_small(zone_polygons(shapes_raw))
    edges = polygon_edges(zones)
    farthest = edges.agg(F.max(F.greatest(F.abs("ay"), F.abs("by")))).first()[0] or 0.0
    least_x_miles = MILES_PER_DEGREE * max(0.01, math.cos(math.radians(min(90.0, farthest))))
    side = PIECE_MILES + within
    length = F.greatest(F.abs(F.col("bx") - F.col("ax")), F.abs(F.col("by") - F.col("ay"))) * MILES_PER_DEGREE * math.sqrt(2)
    count = F.greatest(F.lit(1), F.ceil(length / PIECE_MILES))

    def at(k: Column, c: str) -> Column:
        return F.col(f"a{c}") + (F.col(f"b{c}") - F.col(f"a{c}")) * k / count

    pieces = edges.withColumn("k", F.explode(F.sequence(F.lit(0).cast("long"), count - 1))).select(
        "location_id", *[at(F.col("k") + step, c).alias(f"{end}{c}") for step, end in ((0, "a"), (1, "b")) for c in "xy"]
    )
    pieces = pieces.where("ax <> bx OR ay <> by").withColumns(
        {
            "column": F.floor((F.col("ax") + F.col("bx")) / 2 * least_x_miles / side),
            "row": F.floor((F.col("ay") + F.col("by")) / 2 * MILES_PER_DEGREE / side),
        }
    )
    pieces = materialize_small(pieces)
    around = F.array(*[F.lit(k) for k in (-1, 0, 1)])
    reach = pieces.withColumn("dx", F.explode(around)).withColumn("dy", F.explode(around)).withColumns(
        {"column": F.col("column") + F.col("dx"), "row": F.col("row") + F.col("dy")}
    )
    near = (F.col("a.column") == F.col("b.column")) & (F.col("a.row") == F.col("b.row"))
    x_miles = F.cos(F.radians((F.col("a.ay") + F.col("b.ay")) / 2)) * MILES_PER_DEGREE
    gaps = (
        reach.alias("a")
        .join(pieces.alias("b"), near & (F.col("a.location_id") < F.col("b.location_id")))
        .groupBy(F.col("a.location_id").alias("one"), F.col("b.location_id").alias("other"))
        .agg(F.sqrt(F.min(_apart("a", "b", x_miles))).alias("gap_miles"))
    )
    corners = zones.select("location_id", F.explode("polygons").alias("p")).select(
        "location_id", F.get(F.get("p", F.lit(0)), F.lit(0)).alias("v")
    )
    corners = corners.select("location_id", F.col("v")[0].alias("x"), F.col("v")[1].alias("y"))
    held = with_zones(corners, zone_cells(zones), "x", "y", "held").select("location_id", F.explode("held").alias("around"))
    inside = held.where("around <> location_id").select(
        F.least("location_id", "around").alias("one"), F.greatest("location_id", "around").alias("other"), F.lit(0.0).alias("gap_miles")
    )
    pairs = gaps.unionByName(inside).groupBy("one", "other").agg(F.min("gap_miles").alias("gap_miles")).where(F.col("gap_miles") < within)
    both = F.array(F.struct("one", "other"), F.struct(F.col("other").alias("one"), F.col("one").alias("other")))
    return pairs.select(F.explode(both).alias("p"), "gap_miles").select(
        F.col("p.one").alias("location_id"), F.col("p.other").alias("neighbour_id"), "gap_miles"
    )


def latest_features(geojson: DataFrame) -> DataFrame:
    """``location_id, polygons`` of the latest zone GeoJSON download that can be read."""
    found = zone_features(geojson).join(geojson.select("doc_id", "fetched_at"), "doc_id")
    latest = found.agg(F.max(F.struct("fetched_at", "doc_id")).alias("latest")).select("latest.doc_id")
    return found.join(latest, "doc_id", "left_semi").select("location_id", F.col("geometry.polygons").alias("polygons"))


def _crossings(edges: DataFrame) -> DataFrame:
    """Where edges of one zone cross: ``location_id, x``."""
    a, b = edges.alias("a"), edges.alias("b")
    same = (F.col("a.location_id") == F.col("b.location_id")) & (F.col("a.strip") == F.col("b.strip"))
    boxes = (
        (F.struct("a.ax", "a.ay", "a.bx", "a.by") < F.struct("b.ax", "b.ay", "b.bx", "b.by"))
        & (F.col("a.ax") < F.col("b.bx"))
        & (F.col("b.ax") < F.col("a.bx"))
        & (F.least("a.ay", "a.by") <= F.greatest("b.ay", "b.by"))
        & (F.least("b.ay", "b.by") <= F.greatest("a.ay", "a.by"))
    )
    slopes = [(F.col(f"{t}.by") - F.col(f"{t}.ay")) / (F.col(f"{t}.bx") - F.col(f"{t}.ax")) for t in "ab"]
    offset = F.col("b.ay") + slopes[1] * (F.col("a.ax") - F.col("b.ax")) - F.col("a.ay")
    x = F.col("a.ax") + F.try_divide(offset, slopes[0] - slopes[1])
    within = (F.col("x") > F.col("low")) & (F.col("x") < F.col("high"))
    met = a.join(b, same & boxes).select(
        "a.location_id", x.alias("x"), F.greatest("a.ax", "b.ax").alias("low"), F.least("a.bx", "b.bx").alias("high")
    )
    return met.where(within).select("location_id", "x")


def area_overlap(zones: DataFrame) -> DataFrame:
    """``location_id, first_area, second_area, shared_area`` of zones in two sources.

    ``zones`` holds ``location_id``, ``source`` (0 or 1) and ``polygons``.  Each zone is swept
    from left to right.  Between two neighbouring corners or crossings no edge begins, ends or crosses
    another, so what is covered changes evenly there, and its mean is what a line through the
    middle covers.  Polygons that overlap count once.
    """
    edges = polygon_edges(zones).where("ax <> bx")
    turned = F.col("ax") > F.col("bx")
    ends = {c: F.when(turned, F.col(o)).otherwise(F.col(c)) for c, o in (("ax", "bx"), ("ay", "by"), ("bx", "ax"), ("by", "ay"))}
    edges = edges.withColumns(ends)
    extent = edges.groupBy("location_id").agg(F.min("ax").alias("west"), F.max("bx").alias("east"))

    def strip(x: str) -> Column:
        return F.least(F.lit(STRIPS - 1), F.floor((F.col(x) - F.col("west")) / (F.col("east") - F.col("west")) * STRIPS))

    placed = edges.join(extent, "location_id").withColumn("strip", F.explode(F.sequence(strip("ax"), strip("bx"))))
    placed = materialize_small(placed)
    borders = extent.select(
        "location_id",
        F.explode(F.transform(F.sequence(F.lit(0), F.lit(STRIPS)), lambda k: F.col("west") + (F.col("east") - F.col("west")) * k / STRIPS)).alias("x"),
    )
    corners = edges.select("location_id", F.explode(F.array("ax", "bx")).alias("x"))
    stops = corners.unionByName(borders).unionByName(_crossings(placed)).distinct()
    slabs = stops.withColumn("end", F.lead("x").over(Window.partitionBy("location_id").orderBy("x"))).where("end > x")
    slabs = slabs.withColumn("middle", (F.col("x") + F.col("end")) / 2).join(extent, "location_id")
    slabs = slabs.select("location_id", "middle", (F.col("end") - F.col("x")).alias("width"), strip("middle").alias("strip"))

    height = F.col("ay") + (F.col("by") - F.col("ay")) * (F.col("middle") - F.col("ax")) / (F.col("bx") - F.col("ax"))
    met = placed.join(slabs, ["location_id", "strip"]).where("ax <= middle AND middle < bx")
    met = met.select("location_id", "middle", "width", "source", "part", "ring", height.alias("y"))
    # going up along the line, each ring is entered and left in turn
    line, up = ["location_id", "middle"], ["y", "part", "ring"]
    turn = F.row_number().over(Window.partitionBy(*line, "source", "part", "ring").orderBy("y")) % 2 * 2 - 1
    polygon = Window.partitionBy(*line, "source", "part").orderBy(*up)
    shell, holes = (F.sum(F.when(c, F.col("turn")).otherwise(0)).over(polygon) for c in (F.col("ring") == 0, F.col("ring") > 0))
    filled = met.withColumn("turn", turn).withColumn("inside", ((shell == 1) & (holes == 0)).cast("int"))
    filled = filled.withColumn("change", F.col("inside") - F.coalesce(F.lag("inside").over(polygon), F.lit(0)))
    every = Window.partitionBy(*line).orderBy("y", "source", "part", "ring")
    first, second = (F.sum(F.when(F.col("source") == s, F.col("change")).otherwise(0)).over(every) > 0 for s in (0, 1))
    spans = filled.select(
        "location_id", ((F.lead("y").over(every) - F.col("y")) * F.col("width")).alias("area"), first.alias("first"), second.alias("second")
    )

    def total(condition: str) -> Column:
        return F.coalesce(F.sum(F.when(F.expr(condition), F.col("area"))), F.lit(0.0))

    return spans.groupBy("location_id").agg(
        total("first").alias("first_area"), total("second").alias("second_area"), total("first AND second").alias("shared_area")
    )


def zone_source_match(shapes_raw: DataFrame, geojson: DataFrame) -> DataFrame:
    """``location_id, shapes_area, geojson_area, shared_area, match``: each zone's area in the shapes
    file and in the latest GeoJSON download, in square degrees, and the share of both together
    that they have in common.  A zone without readable geometry has an area of 0."""
    shapes = zone_geometry(shapes_raw).select("location_id", F.col("geometry.polygons").alias("polygons"), F.lit(0).alias("source"))
    zones = shapes.unionByName(latest_features(geojson).withColumn("source", F.lit(1))).where("location_id IS NOT NULL")
    zones = materialize_small(zones)
    areas = zones.select("location_id").distinct().join(area_overlap(zones.where("polygons IS NOT NULL")), "location_id", "left")
    first, second, shared = (F.coalesce(c, F.lit(0.0)) for c in ("first_area", "second_area", "shared_area"))
    areas = areas.select("location_id", first.alias("shapes_area"), second.alias("geojson_area"), shared.alias("shared_area"))
    together = F.col("shapes_area") + F.col("geojson_area") - F.col("shared_area")
    return areas.withColumn("match", F.when(together > 0, F.col("shared_area") / together))

"""Zones as areas in the longitude/latitude plane: their edges, and which zone holds a point.

An area is given as polygons, whose first ring is the shell and whose others are holes
(see ``functions.geometry``).  Edges are straight lines in the plane, an open ring counts as
closed, and the direction of a ring makes no difference.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trip_analytics.plans.zones import zone_geometry

#: Degrees on a side of the cells that points are looked up by (about 400 m).
CELL_DEGREES = 0.004
#: Room for rounding, in degrees.
SLACK = 1e-9


def zone_polygons(shapes_raw: DataFrame) -> DataFrame:
    """``location_id, polygons`` of every row of the zone shapes file as read that has any."""
    zones = zone_geometry(shapes_raw).select("location_id", F.col("geometry.polygons").alias("polygons"))
    return zones.where(F.col("location_id").isNotNull() & (F.size("polygons") > 0))


def polygon_edges(zones: DataFrame) -> DataFrame:
    """The columns of ``zones`` but ``polygons``, then ``part, ring, ax, ay, bx, by``: one row per edge.

    ``part`` tells polygons apart and ``ring`` is 0 for the shell.  A polygon that a zone has
    twice is taken once."""
    keys = [c for c in zones.columns if c != "polygons"]
    parts = zones.select(*keys, F.explode("polygons").alias("polygon")).distinct()
    rings = parts.select(*keys, F.xxhash64("polygon").alias("part"), F.posexplode("polygon").alias("ring", "points"))
    after = F.concat(F.slice("points", F.lit(2), F.size("points")), F.slice("points", 1, 1))
    edges = rings.where(F.size("points") > 0).select(
        *keys, "part", "ring", F.explode(F.arrays_zip(F.col("points").alias("a"), after.alias("b"))).alias("e")
    )
    ends = {"ax": ("a", 0), "ay": ("a", 1), "bx": ("b", 0), "by": ("b", 1)}
    return edges.select(*keys, "part", "ring", *[F.col(f"e.{p}")[k].alias(c) for c, (p, k) in ends.items()]).where(
        "ax <> bx OR ay <> by"
    )


def _holds(edges: Column, x: Column, y: Column) -> Column:
    """Whether a point is inside the shell and inside no hole: a line from it to the right
    crosses the ring around it an odd number of times."""
    crossed = F.transform(
        F.filter(
            edges,
            lambda e: ((e["ay"] <= y) != (e["by"] <= y))
            & (x < e["ax"] + (y - e["ay"]) * (e["bx"] - e["ax"]) / (e["by"] - e["ay"])),
        ),
        lambda e: e["ring"],
    )

    def decide(rings: Column) -> Column:
        def odd(ring: Column) -> Column:
            return F.size(F.filter(rings, lambda r: r == ring)) % 2 == 1

        return odd(F.lit(0)) & ~F.exists(F.array_distinct(rings), lambda r: (r > 0) & odd(r))

    return F.transform(F.array(crossed), decide)[0]  # the lambda holds the rings crossed, found once


def zone_cells(zones: DataFrame, cell: float = CELL_DEGREES) -> DataFrame:
    """``cell_x, cell_y, areas``: the zones that a cell of the plane touches.

    Most cells lie in one zone as a whole.  The others keep the edges that decide, which are
    those in the cell's own band of latitude and not to its left.
    """

    def cells_of(one: Column, other: Column) -> tuple[Column, Column]:
        return F.floor((F.least(one, other) - SLACK) / cell), F.floor((F.greatest(one, other) + SLACK) / cell)

    edge = F.struct("ring", "ax", "ay", "bx", "by")
    left, right = cells_of(F.col("ax"), F.col("bx"))
    bands = (
        polygon_edges(zones)
        .withColumn("cell_y", F.explode(F.sequence(*cells_of(F.col("ay"), F.col("by")))))
        .groupBy("location_id", "part", "cell_y")
        .agg(F.collect_list(edge).alias("edges"), F.min(left).alias("left"), F.max(right).alias("right"))
        .withColumn("cell_x", F.explode(F.sequence("left", "right")))
    )
    start = F.col("cell_x") * cell
    ahead = F.filter("edges", lambda e: F.greatest(e["ax"], e["bx"]) >= start - SLACK)
    touched = F.exists("ahead", lambda e: F.least(e["ax"], e["bx"]) <= start + cell + SLACK)
    whole = _holds(F.col("ahead"), start + cell / 2, (F.col("cell_y") + 0.5) * cell)
    areas = (
        bands.withColumn("ahead", ahead)
        .withColumn("touched", touched)
        .where(F.col("touched") | whole)
        .select("cell_x", "cell_y", F.struct("location_id", F.when(F.col("touched"), F.col("ahead")).alias("edges")).alias("area"))
    )
    return areas.groupBy("cell_x", "cell_y").agg(F.collect_list("area").alias("areas"))


def with_zones(points: DataFrame, cells: DataFrame, x: str, y: str, name: str, cell: float = CELL_DEGREES) -> DataFrame:
    """``points`` with a column ``name``: the ids of all zones that hold (``x``, ``y``), empty if none does.

    ``cells`` comes from ``zone_cells``.  Points within 1e-9 degrees of an edge may count either way."""
    inside = F.filter("areas", lambda a: a["edges"].isNull() | _holds(a["edges"], F.col(x), F.col(y)))
    found = F.coalesce(F.transform(inside, lambda a: a["location_id"]), F.array().cast("array<bigint>"))
    at = (F.floor(F.col(x) / cell) == F.col("cell_x")) & (F.floor(F.col(y) / cell) == F.col("cell_y"))
    return points.join(cells, at, "left").select(*points.columns, found.alias(name))

"""What trips between zones say about the zones: importance, communities and daily profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trip_analytics.operators import grouping
from trip_analytics.plans.demand import zone_hourly_pickups
from trip_analytics.plans.routes import route_counts
from trip_analytics.storage import materialize_small

PU, DO = "pickup_location_id", "dropoff_location_id"
#: Steps of the random rider that are planned as one job.
STEPS_AT_ONCE = 5
#: Searches for groups that start independently.
STARTS = 16


def zone_importance(trips: DataFrame, lookup: DataFrame, jump: float = 0.15, error: float = 1e-7) -> DataFrame:
    """``location_id, zone, importance``: how often a rider who keeps taking trips ends up in each zone,
    the most important zone first.

    From a zone the rider goes on as its trips do, and with probability ``jump``, or where no trip
    starts, to any zone.  Shares are followed step by step until none can still change by
    more than ``error`` of itself.  Trips are read once, to count routes.
    """
    routes = materialize_small(route_counts(trips))
    leaving = F.sum("trip_count").over(Window.partitionBy(PU))
    follow = materialize_small(routes.select(PU, DO, ((1 - jump) * F.col("trip_count") / leaving).alias("follow")))
    zones = materialize_small(routes.select(F.explode(F.array(PU, DO)).alias("location_id")).distinct())
    count = max(1, zones.count())
    ranks = zones.withColumn("importance", F.lit(1 / count))
    moved = 1.0
    while moved > 0:
        for _ in range(STEPS_AT_ONCE):
            before = ranks.select("location_id", F.col("importance").alias("before"))
            reached = follow.join(before, F.col(PU) == F.col("location_id")).groupBy(F.col(DO).alias("location_id"))
            reached = reached.agg(F.sum(F.col("follow") * F.col("before")).alias("reached"))
            arrived = before.join(reached, "location_id", "left").withColumn("reached", F.coalesce("reached", F.lit(0.0)))
            # who has not followed a trip is spread evenly; one row per zone
            jumped = (1 - F.sum("reached").over(Window.partitionBy(F.lit(0)))) / count
            ranks = arrived.select("location_id", (F.col("reached") + jumped).alias("importance"), "before")
        ranks = materialize_small(ranks)
        change = ranks.agg(F.sum(F.abs(F.col("importance") - F.col("before"))).alias("sum"), F.min("importance").alias("least")).first()
        # all later changes together are at most (1 - jump) / jump times the last one
        left = (change["sum"] or 0.0) * (1 - jump) / jump
        moved = left if left > error * (change["least"] or 0.0) else 0.0
    names = lookup.select("location_id", "zone")
    return ranks.join(names, "location_id", "left").select("location_id", "zone", "importance").orderBy(F.col("importance").desc())


def zone_communities(trips: DataFrame, starts: int = STARTS) -> DataFrame:
    """``location_id, community, trips, trips_inside``: zones grouped so that most trips between different
    zones stay in a group, compared with what the zones' sizes alone would give.

    ``trips`` have an end in the zone, ``trips_inside`` have the other end in its group."""
    ends = F.least(PU, DO).alias("one"), F.greatest(PU, DO).alias("other")
    pairs = materialize_small(trips.where(F.col(PU) != F.col(DO)).groupBy(*ends).agg(F.count(F.lit(1)).alias("trips")))
    groups = grouping.best_grouping(pairs, grouping.communities, starts)
    both = F.array(F.struct("one", "other"), F.struct(F.col("other").alias("one"), F.col("one").alias("other")))
    sides = pairs.select(F.explode(both).alias("p"), "trips")
    own = groups.select(F.col("location_id").alias("own"), F.col("label").alias("community"))
    far = groups.select(F.col("location_id").alias("far"), F.col("label").alias("other_community"))
    placed = sides.join(own, F.col("p.one") == F.col("own")).join(far, F.col("p.other") == F.col("far"))
    inside = F.when(F.col("community") == F.col("other_community"), F.col("trips")).otherwise(0)
    return placed.groupBy(F.col("own").alias("location_id"), F.col("community").cast("bigint").alias("community")).agg(
        F.sum("trips").alias("trips"), F.sum(inside).alias("trips_inside")
    )


def zone_profiles(trips: DataFrame, starts: int = STARTS) -> DataFrame:
    """``location_id, pickups, profile_group, distance``: zones in six groups by the shape of their day.

    A zone's shape is the share of its pickups in each hour, so its size plays no part.  ``distance``
    is that to the shape of all its group's pickups together, squared."""
    hours = materialize_small(
        zone_hourly_pickups(trips).select(F.col("pickup_location_id").alias("location_id"), "hour", "pickups").where("location_id IS NOT NULL")
    )
    groups = grouping.best_grouping(hours, grouping.shapes, starts)
    hour = F.sequence(F.lit(0), F.lit(23))

    def shares(rows: DataFrame, key: str, name: str) -> DataFrame:
        held = rows.groupBy(key, "hour").agg(F.sum("pickups").alias("n")).groupBy(key)
        held = held.agg(F.map_from_entries(F.collect_list(F.struct("hour", "n"))).alias("n"), F.sum("n").alias("pickups"))
        share = F.transform(hour, lambda h: F.coalesce(F.try_element_at("n", h), F.lit(0)) / F.col("pickups"))
        return held.select(key, "pickups", share.alias(name))

    centres = shares(hours.join(groups, "location_id"), "label", "centre").drop("pickups")
    apart = F.aggregate(F.zip_with("shape", "centre", lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda total, x: total + x)
    placed = shares(hours, "location_id", "shape").join(groups, "location_id").join(centres, "label")
    return placed.select("location_id", "pickups", F.col("label").alias("profile_group"), apart.alias("distance"))

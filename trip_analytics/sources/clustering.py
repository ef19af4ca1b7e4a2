"""Storing trips so that reports on one zone, one period or both read few of the files.

Parquet keeps the least and greatest value of each column, and a reader skips a file whose ranges
can't hold what it seeks.  So each file should span few zones and a short time.  Zones are
put in groups of neighbouring ids with about the same number of trips, and each
group's trips are cut by date into files.  A busy zone gets more files, so that no file grows too large.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from trip_analytics.functions.time import trip_date
from trip_analytics.sources.tables import write_trips
from trip_analytics.storage import materialize_small

ZONE, TIME = "pickup_location_id", "pickup_datetime"
FILES = 64


def file_plan(trips: DataFrame, files: int = FILES) -> DataFrame:
    """``zone, date, file``: which of at most ``files`` files takes the trips of each zone and date."""
    groups = max(1, math.isqrt(files))
    days = trips.groupBy(F.col(ZONE).alias("zone"), trip_date(F.col(TIME)).alias("date")).agg(F.count(F.lit(1)).alias("n"))
    days = materialize_small(days)

    def place(order: WindowSpec, total: WindowSpec, parts: Column) -> Column:
        """The part, of ``parts`` equal ones, that holds the middle of a row's trips."""
        middle = F.sum("n").over(order) - F.col("n") / 2
        return F.least(parts - 1, F.floor(middle * parts / F.sum("n").over(total))).cast("int")

    every = Window.partitionBy(F.lit(0))  # a row per zone
    by_zone = days.groupBy("zone").agg(F.sum("n").alias("n"))
    zones = by_zone.select(F.col("zone").alias("member"), place(every.orderBy("zone"), every, F.lit(groups)).alias("group"))
    days = days.join(zones, F.col("zone").eqNullSafe(F.col("member"))).select("zone", "date", "n", "group")
    # one file for each group, and the others by the groups' shares of the trips
    sizes = days.groupBy("group").agg(F.sum("n").alias("n"))
    slices = (F.floor(F.col("n") * (files - groups) / F.sum("n").over(every)) + 1).cast("int")
    sizes = sizes.select("group", slices.alias("slices"))
    sizes = sizes.withColumn("first", (F.sum("slices").over(every.orderBy("group")) - F.col("slices")).cast("int"))
    group = Window.partitionBy("group")
    dated = days.groupBy("group", "date").agg(F.sum("n").alias("n")).join(sizes, "group")
    dated = dated.select("group", "date", (F.col("first") + place(group.orderBy("date"), group, F.col("slices"))).alias("file"))
    return days.join(dated, ["group", "date"]).select("zone", "date", "file")


def write_by_zone_and_time(trips: DataFrame, path: str, files: int = FILES, replace: bool = False) -> None:
    """Write ``trips`` to ``path`` as at most ``files`` files, each with few zones and a short time.

    Rows, columns and values stay as they are.  ``trips`` is read twice, so it should be a stored table."""
    plan = materialize_small(file_plan(trips, files)).alias("plan")
    same = F.col(f"trips.{ZONE}").eqNullSafe(F.col("plan.zone")) & trip_date(F.col(f"trips.{TIME}")).eqNullSafe(F.col("plan.date"))
    placed = trips.alias("trips").join(plan, same, "left").repartitionById(files, F.col("plan.file"))
    write_trips(placed.sortWithinPartitions(f"trips.{ZONE}", f"trips.{TIME}").select("trips.*"), path, replace=replace)


def file_ranges(spark: SparkSession, path: str) -> DataFrame:
    """``file_name, trips, first_pickup, last_pickup, lowest_location_id, highest_location_id`` of each file at ``path``."""
    return spark.read.parquet(path).groupBy(F.col("_metadata.file_name").alias("file_name")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.min(TIME).alias("first_pickup"),
        F.max(TIME).alias("last_pickup"),
        F.min(ZONE).alias("lowest_location_id"),
        F.max(ZONE).alias("highest_location_id"),
    )

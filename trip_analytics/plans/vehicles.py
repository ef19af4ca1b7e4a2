"""Reports on single vehicles: where their trips began and ended, shifts, and waits between fares.

Trips of 2015 name the vehicle and carry coordinates instead of zone ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trip_analytics.functions.time import duration_seconds, to_whole_second
from trip_analytics.operators.areas import with_zones, zone_cells, zone_polygons
from trip_analytics.plans.fleet import DAY_SECONDS
from trip_analytics.storage import materialize_small

#: A vehicle without a passenger for so many seconds has ended its shift.
SHIFT_BREAK_SECONDS = 7200


def locate_trips(trips: DataFrame, shapes_raw: DataFrame, ends: tuple[str, ...] = ("pickup", "dropoff")) -> DataFrame:
    """All rows and columns of ``trips``, with ``pickup_location_id`` and ``dropoff_location_id``: the
    zone that holds each end, the lowest id if several do and NULL if none does."""
    cells = materialize_small(zone_cells(zone_polygons(shapes_raw)))
    for end in ends:
        trips = with_zones(trips, cells, f"{end}_longitude", f"{end}_latitude", f"{end}_location_id").withColumn(
            f"{end}_location_id", F.array_min(f"{end}_location_id").cast("double")
        )
    return trips


def _kept_trips(trips: DataFrame) -> DataFrame:
    """Trips of plausible length in whole seconds, repeated rows once."""
    times = ("pickup_datetime", "dropoff_datetime")
    trips = trips.withColumns({c: to_whole_second(F.col(c)) for c in times}).distinct()
    seconds = duration_seconds(*times)
    return trips.where((seconds > 0) & (seconds <= DAY_SECONDS))


def _in_order() -> Window:
    return Window.partitionBy("vehicle_id").orderBy("pickup_datetime", "dropoff_datetime")


def driver_shift_estimates(trips: DataFrame, pause: int = SHIFT_BREAK_SECONDS) -> DataFrame:
    """``vehicle_id, shift_start, shift_end, trips, occupied_seconds, total_amount`` per shift.

    A trip begins a shift if the vehicle had no passenger for ``pause`` seconds before it.
    Trips may overlap: seconds shared by several count once.
    """
    pickup, dropoff = F.col("pickup_datetime"), F.col("dropoff_datetime")
    before = _in_order().rowsBetween(Window.unboundedPreceding, -1)
    free = duration_seconds("busy_until", pickup)
    kept = _kept_trips(trips).withColumn("busy_until", F.max(dropoff).over(before))
    return (
        kept.withColumn("begins", F.when(free < pause, 0).otherwise(1))
        .withColumn("shift", F.sum("begins").over(_in_order()))
        .withColumn("added", F.greatest(F.lit(0), duration_seconds(F.greatest(pickup, "busy_until"), dropoff)))
        .groupBy("vehicle_id", "shift")
        .agg(
            F.min(pickup).alias("shift_start"),
            F.max(dropoff).alias("shift_end"),
            F.count(F.lit(1)).alias("trips"),
            F.sum("added").alias("occupied_seconds"),
            F.sum("total_amount").alias("total_amount"),
        )
        .drop("shift")
    )


def next_fare_wait(trips: DataFrame, shapes_raw: DataFrame, pause: int = SHIFT_BREAK_SECONDS) -> DataFrame:
    """``location_id, waits, median_wait``: how many seconds vehicles wait for the next passenger
    after a dropoff in each zone, within a shift.

    A wait begins where the last passenger leaves.  If several leave in that second, the
    lowest zone id counts."""
    located = locate_trips(_kept_trips(trips), shapes_raw, ends=("dropoff",))
    # the largest of these ends last, and of those in the zone with the lowest id; NULL comes first
    end = F.struct(F.col("dropoff_datetime").alias("at"), (-F.col("dropoff_location_id")).alias("zone"))
    before = _in_order().rowsBetween(Window.unboundedPreceding, -1)
    waits = located.withColumn("last", F.max(end).over(before)).select(
        (-F.col("last.zone")).alias("location_id"), duration_seconds("last.at", "pickup_datetime").alias("wait")
    )
    waits = waits.where((F.col("wait") > 0) & (F.col("wait") < pause) & F.col("location_id").isNotNull())
    return waits.groupBy("location_id").agg(F.count(F.lit(1)).alias("waits"), F.median("wait").alias("median_wait"))

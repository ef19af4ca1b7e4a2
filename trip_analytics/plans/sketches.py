"""Stored daily summaries of the trips, from which figures of any period follow without the trips.

A summary holds exact counts and two sketches of limited size that can be merged: one gives
quantiles of the amounts charged, the other the number of different routes.  Every store adds a
folder ``load=<n>``, and readers take each date's latest load, so storing a date again replaces
its summary while nothing is deleted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trip_analytics.functions.time import trip_date

LOAD = "load"
#: Size of the quantile sketch, for ranks within 0.7 %, and the base-2 logarithm of the
#: buckets of the route sketch, for counts within 0.8 % as a rule.
QUANTILE_SIZE, ROUTE_BITS = 400, 14


def daily_summaries(trips: DataFrame) -> DataFrame:
    """``date, trips, charged, amounts, routes`` per pickup date; ``charged`` counts the
    amounts of 0 or more, and the last two are sketches."""
    charged = F.when(F.col("total_amount") >= 0, F.col("total_amount"))
    ends = F.col("pickup_location_id"), F.col("dropoff_location_id")
    route = F.when(ends[0].isNotNull() & ends[1].isNotNull(), F.xxhash64(*ends))
    return trips.groupBy(trip_date(F.col("pickup_datetime")).alias("date")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.count(charged).alias("charged"),
        F.kll_sketch_agg_double(charged, QUANTILE_SIZE).alias("amounts"),
        F.hll_sketch_agg(route, ROUTE_BITS).alias("routes"),
    )


def store_summaries(trips: DataFrame, path: str, load: int) -> None:
    """Store the summaries of all dates in ``trips``, which must hold these dates' trips whole.
    ``load`` must be larger than in earlier stores."""
    daily_summaries(trips).write.parquet(f"{path}/{LOAD}={load}")


def read_summaries(spark: SparkSession, path: str) -> DataFrame:
    """The latest summary of every stored date."""
    stored = spark.read.parquet(path)
    latest = stored.groupBy("date").agg(F.max(LOAD).alias(LOAD))
    return stored.join(latest, ["date", LOAD], "left_semi").drop(LOAD)


def summaries_by(summaries: DataFrame, period: Column) -> DataFrame:
    """``trips, p50, p95, routes`` of each ``period`` of dates, from stored summaries alone."""
    merged = summaries.groupBy(period).agg(
        F.sum("trips").alias("trips"),
        F.sum("charged").alias("charged"),
        F.kll_merge_agg_double("amounts").alias("amounts"),
        F.hll_sketch_estimate(F.hll_union_agg("routes")).alias("routes"),
    )
    quantiles = [
        F.when(F.col("charged") > 0, F.kll_sketch_get_quantile_double("amounts", F.lit(p))).alias(name)
        for name, p in (("p50", 0.5), ("p95", 0.95))
    ]
    return merged.select(merged.columns[0], "trips", *quantiles, "routes")


def monthly_figures(summaries: DataFrame) -> DataFrame:
    """``month, trips, p50, p95, routes`` per pickup month."""
    return summaries_by(summaries, F.trunc("date", "month").alias("month"))

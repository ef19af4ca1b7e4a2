"""Comparison of two deliveries of the same trips."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trip_analytics.operators.normalize import CANONICAL_COLUMNS

MONTH = ["pub_year", "pub_month"]


def reconcile_deliveries(feed: DataFrame, files: DataFrame) -> DataFrame:
    """``pub_year, pub_month, feed_trips, file_trips, matched, only_feed,
    only_files`` per publication month.

    Both inputs hold ``pub_year``, ``pub_month`` and the canonical trip columns.
    Trips match if all of them are equal, NULL to NULL, each at most once.  Equal
    trips are counted per delivery before any shuffle, so nothing is joined.
    """
    one, none = F.lit(1).cast("bigint"), F.lit(0).cast("bigint")
    columns = [*MONTH, *CANONICAL_COLUMNS]
    both = feed.select(*columns, one.alias("in_feed"), none.alias("in_files")).unionByName(
        files.select(*columns, none.alias("in_feed"), one.alias("in_files"))
    )
    trips = both.groupBy(*columns).agg(F.sum("in_feed").alias("in_feed"), F.sum("in_files").alias("in_files"))
    months = trips.groupBy(*MONTH).agg(
        F.sum("in_feed").alias("feed_trips"),
        F.sum("in_files").alias("file_trips"),
        F.sum(F.least("in_feed", "in_files")).alias("matched"),
    )
    return months.select(
        *MONTH,
        "feed_trips",
        "file_trips",
        "matched",
        (F.col("feed_trips") - F.col("matched")).alias("only_feed"),
        (F.col("file_trips") - F.col("matched")).alias("only_files"),
    )

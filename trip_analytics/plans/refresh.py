"""Monthly refresh of the stored curated table and its daily report.

Published monthly files are loaded one by one.  Each load adds a folder of its
own, ``month_file=<name>/load=<n>``, to the curated table and to the daily sums,
and readers take the latest load of every file.  A file that is sent again thus
replaces its earlier rows, and late trips change the earlier dates they belong
to, while nothing is deleted and a failed load leaves the last good one in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trip_analytics.functions.time import trip_date
from trip_analytics.operators.normalize import DEFAULT_END, DEFAULT_START, LANDED_COLUMNS, curate_trips
from trip_analytics.sources.files import file_inventory

FILE, LOAD = "month_file", "load"


def daily_sums(trips: DataFrame) -> DataFrame:
    """Per pickup date, the counts and sums from which its report row follows."""
    total = F.when(F.col("total_amount") >= 0, F.col("total_amount"))
    return trips.groupBy(trip_date(F.col("pickup_datetime")).alias("date")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum(total).alias("total"),
        F.count(total).alias("charged"),
        F.sum("trip_distance").alias("distance"),
        F.count("trip_distance").alias("measured"),
    )


def load_month_file(
    spark: SparkSession,
    raw: DataFrame,
    name: str,
    load: int,
    table_path: str,
    report_path: str,
    start=DEFAULT_START,
    end=DEFAULT_END,
    names: dict[str, str] = LANDED_COLUMNS,
) -> None:
    """Add the rows ``raw`` of the monthly file ``name`` to the stored table, then
    bring the stored daily report up to date from there.  ``load`` must be larger
    than in any earlier load of the file."""
    folder = f"{FILE}={name}/{LOAD}={load}"
    curate_trips(raw, start, end, names).write.parquet(f"{table_path}/{folder}")
    daily_sums(spark.read.parquet(f"{table_path}/{folder}")).write.parquet(f"{report_path}/{folder}")


def _latest_loads(spark: SparkSession, path: str) -> DataFrame:
    """The stored rows of every file's latest load, which may have none."""
    newest = file_inventory(spark, path).groupBy(FILE).agg(F.max(LOAD).alias(LOAD))
    return spark.read.parquet(path).join(newest, [FILE, LOAD], "left_semi")


def read_daily_report(spark: SparkSession, report_path: str) -> DataFrame:
    """``date, trips, avg_total_amount, avg_trip_distance`` of the latest load of
    every file.  The stored sums have a row per file and date, so this reads
    little however many trips there are."""
    return _latest_loads(spark, report_path).groupBy("date").agg(
        F.sum("trips").alias("trips"),
        F.try_divide(F.sum("total"), F.sum("charged")).alias("avg_total_amount"),
        F.try_divide(F.sum("distance"), F.sum("measured")).alias("avg_trip_distance"),
    )


def read_refreshed_trips(spark: SparkSession, table_path: str) -> DataFrame:
    """The curated trips of the latest load of every file."""
    return _latest_loads(spark, table_path).drop(FILE, LOAD)

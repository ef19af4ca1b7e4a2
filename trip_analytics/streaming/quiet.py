"""Zones without a pickup for a day or more, reported while trips arrive.

A day never holds a whole quiet spell, so the first and last pickup of each zone and day tell
all spells, in whatever order trips arrive.  These are kept up to date as the stream's state, one
row per zone and day.  After each batch the spells are worked out anew from them, so
that late trips end, shorten or split what was reported before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from trip_analytics.functions.time import trip_date
from trip_analytics.operators.normalize import CURATED_TRIPS_SQL, DEFAULT_END, DEFAULT_START, FEED_COLUMNS, curate_trips
from trip_analytics.sources.files import file_inventory
from trip_analytics.streaming.jobs import BATCH_COLUMN, DEFAULT_FILES_PER_BATCH, _source, _start, latest_per_key

QUIET_HOURS = 24


def days_with_pickups(trips: DataFrame) -> DataFrame:
    """``location_id, date, first, last``: the first and last pickup of each zone and day."""
    pickup = F.col("pickup_datetime")
    known = trips.where(F.col("pickup_location_id").isNotNull())
    return known.groupBy(F.col("pickup_location_id").alias("location_id"), trip_date(pickup).alias("date")).agg(
        F.min(pickup).alias("first"), F.max(pickup).alias("last")
    )


def quiet_spells(days: DataFrame, hours: int = QUIET_HOURS) -> DataFrame:
    """``location_id, quiet_from, quiet_until`` of all spells of ``hours`` (24 or more) without a pickup.

    ``quiet_until`` is NULL if there was none since, while other zones had pickups."""
    following = F.lead("first").over(Window.partitionBy("location_id").orderBy("date"))
    spells = days.select("location_id", F.col("last").alias("quiet_from"), following.alias("quiet_until"))
    latest = days.agg(F.max("last").alias("now"))
    quiet = F.coalesce("quiet_until", "now") >= F.timestamp_add("HOUR", F.lit(hours), F.col("quiet_from"))
    return spells.join(latest, how="cross").where(quiet).drop("now")


def start_quiet_zones(
    spark: SparkSession,
    source: str,
    schema: StructType,
    result_path: str,
    checkpoint: str,
    start=DEFAULT_START,
    end=DEFAULT_END,
    names: dict[str, str] = FEED_COLUMNS,
    files_per_batch: int | None = DEFAULT_FILES_PER_BATCH,
    available_now: bool = True,
    name: str | None = None,
) -> StreamingQuery:
    """Report quiet zones after each batch of raw trips landing under ``source``.

    Batches write the days they changed, then a report of all spells known so far; a
    batch that is replayed replaces its own of both."""
    days = days_with_pickups(curate_trips(_source(spark, source, schema, files_per_batch), start, end, names))

    def write(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        batch.write.mode("overwrite").parquet(f"{result_path}/days/{BATCH_COLUMN}={batch_id}")
        known = latest_per_key(session, f"{result_path}/days", ["location_id", "date"], ["first", "last"])
        quiet_spells(known).write.mode("overwrite").parquet(f"{result_path}/spells/{BATCH_COLUMN}={batch_id}")

    writer = days.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write)
    return _start(writer, available_now, name)


def read_quiet_zones(spark: SparkSession, result_path: str) -> DataFrame:
    """The latest report written by ``start_quiet_zones``."""
    latest = file_inventory(spark, f"{result_path}/spells").agg(F.max(BATCH_COLUMN)).first()[0]
    return spark.read.parquet(f"{result_path}/spells/{BATCH_COLUMN}={latest}")


# Reference SQL (DuckDB, over the ``trip_records`` view): the report after all trips.
QUIET_ZONES_SQL = CURATED_TRIPS_SQL + """
, p AS (
  SELECT pickup_location_id AS location_id, pickup_datetime AS quiet_from,
         lead(pickup_datetime) OVER (PARTITION BY pickup_location_id ORDER BY pickup_datetime) AS quiet_until,
         max(pickup_datetime) OVER () AS latest
  FROM trips WHERE pickup_location_id IS NOT NULL
)
SELECT location_id, quiet_from, quiet_until FROM p
WHERE coalesce(quiet_until, latest) >= quiet_from + INTERVAL 24 HOUR
"""

"""Structured Streaming versions of ingestion and the running counts.

All streams read Parquet files as they land in a folder (a glob such as
``landing/*`` is allowed) with a fixed schema, and keep their progress in a
checkpoint folder on shared storage.  Restarting a stream with the same
checkpoint resumes after the last committed batch: no file is read twice and
none is skipped.

Sinks are restart-safe:

* ingestion appends to a Parquet table through Spark's file sink, whose
  commit log makes each batch land exactly once;
* running counts write each micro-batch's changed rows under
  ``batch_id=<n>`` (replacing that folder if the batch is replayed), and the
  reader keeps the latest value per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from trip_analytics.functions.time import hour_start, trip_date
from trip_analytics.operators.normalize import (
    CURATED_TRIPS_SQL,
    DEFAULT_END,
    DEFAULT_START,
    FEED_COLUMNS,
    LANDED_COLUMNS,
    curate_trips,
)
from trip_analytics.sources.landed import in_month_range, read_landed_paths

BATCH_COLUMN = "batch_id"

# Columns of Spark's binary file source; only ``path`` is ever selected, so
# file contents are not read.
_FILE_LISTING_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"

# Files read per micro-batch: bounds a batch's size when a backlog lands at
# once (a restart after an outage), so each batch stays a normal-sized job.
DEFAULT_FILES_PER_BATCH = 64


def _source(spark: SparkSession, path: str, schema: StructType, files_per_batch: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def _start(writer, available_now: bool, name: str | None):
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def start_trip_ingest(
    spark: SparkSession,
    source: str,
    schema: StructType,
    table_path: str,
    checkpoint: str,
    start=DEFAULT_START,
    end=DEFAULT_END,
    names: dict[str, str] = FEED_COLUMNS,
    files_per_batch: int | None = DEFAULT_FILES_PER_BATCH,
    available_now: bool = True,
    name: str | None = None,
) -> StreamingQuery:
    """Append raw trips landing under ``source`` to the curated table at
    ``table_path``, normalised and range-filtered as in batch ingestion."""
    trips = curate_trips(_source(spark, source, schema, files_per_batch), start, end, names)
    writer = trips.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    return _start(writer.option("path", table_path), available_now, name)


def start_landed_file_ingest(
    spark: SparkSession,
    source: str,
    table_path: str,
    checkpoint: str,
    first: str = "2018-01",
    last: str = "2019-12",
    start=DEFAULT_START,
    end=DEFAULT_END,
    names: dict[str, str] = LANDED_COLUMNS,
    files_per_batch: int | None = DEFAULT_FILES_PER_BATCH,
    available_now: bool = True,
    name: str | None = None,
) -> StreamingQuery:
    """Append landed monthly files to the curated table as they arrive, even
    when their column types differ from file to file.

    The stream carries only the paths of new files (file contents are not
    read by the listing); each micro-batch reads its files with the batch
    reader, one scan per physical schema, normalised before the union, and
    writes them under ``batch_id=<n>`` of ``table_path``.  A replayed batch
    replaces only its own folder, so every file lands once.  Read the table
    back with ``read_batched_table``.
    """
    listing = spark.readStream.format("binaryFile").schema(_FILE_LISTING_SCHEMA).option("pathGlobFilter", "*.parquet")
    if files_per_batch:
        listing = listing.option("maxFilesPerTrigger", files_per_batch)
    paths = listing.load(source).select("path").where(in_month_range(F.col("path"), first, last))

    def write(batch: DataFrame, batch_id: int) -> None:
        files = sorted(r.path for r in batch.collect())
        if files:
            rows = read_landed_paths(spark, files, names, start, end)
            rows.write.mode("overwrite").parquet(f"{table_path}/{BATCH_COLUMN}={batch_id}")

    writer = paths.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return _start(writer, available_now, name)


def read_batched_table(spark: SparkSession, table_path: str) -> DataFrame:
    """A table written one micro-batch folder at a time, without the batch
    column."""
    return spark.read.parquet(table_path).drop(BATCH_COLUMN)


def _versioned_writer(result_path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{result_path}/{BATCH_COLUMN}={batch_id}")

    return write


def latest_per_key(spark: SparkSession, result_path: str, keys: list[str], values: list[str]) -> DataFrame:
    """The newest value of each key across the written micro-batches."""
    latest = [F.max_by(F.col(v), F.col(BATCH_COLUMN)).alias(v) for v in values]
    return spark.read.parquet(result_path).groupBy(*keys).agg(*latest)


def start_trips_by_date(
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
    """Running trip counts per pickup date.  State is one row per date; each
    batch writes the dates it changed."""
    trips = curate_trips(_source(spark, source, schema, files_per_batch), start, end, names)
    counts = trips.groupBy(trip_date(F.col("pickup_datetime")).alias("date")).agg(
        F.count(F.col("pickup_datetime")).alias("trip_count")
    )
    writer = (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_versioned_writer(result_path))
    )
    return _start(writer, available_now, name)


def read_trips_by_date(spark: SparkSession, result_path: str) -> DataFrame:
    """``trip_count, date`` as maintained by ``start_trips_by_date``."""
    return latest_per_key(spark, result_path, ["date"], ["trip_count"]).select("trip_count", "date").orderBy("date")


def start_hourly_zone_pickups(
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
    """Pickups per zone in tumbling one-hour windows of pickup time.

    There is no watermark: a trip with a wrong clock would move it and so drop
    the trips that follow.  The date range bounds the state instead, at one
    count per zone and hour in ``[start, end)``.
    """
    trips = curate_trips(_source(spark, source, schema, files_per_batch), start, end, names)
    known = trips.where(F.col("pickup_location_id").isNotNull())
    counts = known.groupBy(
        hour_start(F.col("pickup_datetime")).alias("window_start"), F.col("pickup_location_id")
    ).agg(F.count(F.lit(1)).alias("pickups"))
    writer = (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_versioned_writer(result_path))
    )
    return _start(writer, available_now, name)


def read_hourly_zone_pickups(spark: SparkSession, result_path: str) -> DataFrame:
    """``window_start, pickup_location_id, pickups`` as maintained by
    ``start_hourly_zone_pickups``."""
    return latest_per_key(spark, result_path, ["window_start", "pickup_location_id"], ["pickups"])


# Reference SQL (DuckDB, over the ``trip_records`` view): the final result of
# the hourly zone stream equals this batch query.
HOURLY_ZONE_PICKUPS_SQL = CURATED_TRIPS_SQL + """
SELECT date_trunc('hour', pickup_datetime) AS window_start, pickup_location_id, count(*) AS pickups
FROM trips WHERE pickup_location_id IS NOT NULL GROUP BY 1, 2
"""

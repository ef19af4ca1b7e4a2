"""Ingestion: raw feeds to the curated, time-clustered trip table.

The curated table is materialised once and every analysis reads it, instead
of re-normalising the raw feed per report.  Rows rejected by the date range
are kept in a quarantine table beside it, so nothing is silently lost.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession

from trip_analytics.operators.normalize import (
    DEFAULT_END,
    DEFAULT_START,
    FEED_COLUMNS,
    CURATED_TRIPS_SQL,
    CURATED_TRIPS_TABLE_SQL,
    LANDED_COLUMNS,
    NORMALIZE_TRIPS_SQL,
    curate_trips,
)
from trip_analytics.operators.quality import rejected_trips
from trip_analytics.sources.files import table_detail
from trip_analytics.sources.landed import read_months
from trip_analytics.sources.tables import write_clustered, write_trips

log = logging.getLogger(__name__)


@dataclass
class IngestResult:
    """The written table, its detail row and its row count."""

    table: DataFrame
    detail: Row
    row_count: int


def quarantine_path(curated_path: str) -> str:
    """Folder of the quarantine table beside a curated table."""
    return curated_path.rstrip("/") + "_quarantine"


def _publish(spark: SparkSession, path: str, fmt: str) -> IngestResult:
    table = spark.read.format(fmt).load(path)
    detail = table_detail(spark, path, fmt).first()
    count = table.count()
    log.info(
        "curated table %s: %d rows, %d files, %d bytes, last changed %s",
        path, count, detail.num_files, detail.size_in_bytes, detail.last_modified,
    )
    return IngestResult(table, detail, count)


def ingest_trips(
    spark: SparkSession,
    raw: DataFrame,
    path: str,
    start=DEFAULT_START,
    end=DEFAULT_END,
    files: int | None = None,
    fmt: str = "parquet",
    names: dict[str, str] = FEED_COLUMNS,
    replace: bool = False,
) -> IngestResult:
    """Normalise ``raw``, keep pickups in ``[start, end)``, and write the rows
    range-clustered on pickup time to ``path`` in at most ``files`` files.
    By default the count follows the input's size, about
    ``TARGET_FILE_BYTES`` per file, so a 100 TB feed is not squeezed into a
    few hundred huge files.  With ``replace`` a rerun replaces the table's
    rows and schema instead of failing on the existing table."""
    write_clustered(curate_trips(raw, start, end, names), path, files, fmt, replace=replace)
    return _publish(spark, path, fmt)


def quarantine_trips(
    spark: SparkSession,
    raw: DataFrame,
    curated_path: str,
    start=DEFAULT_START,
    end=DEFAULT_END,
    fmt: str = "parquet",
    names: dict[str, str] = FEED_COLUMNS,
    replace: bool = False,
) -> DataFrame:
    """Write the normalised rows ingestion rejects, with their ``reason``,
    beside the curated table; returns the quarantine table."""
    path = quarantine_path(curated_path)
    write_trips(rejected_trips(raw, start, end, names), path, fmt, replace=replace)
    return spark.read.format(fmt).load(path)


def ingest_monthly_files(
    spark: SparkSession,
    landing_root: str,
    path: str,
    first: str = "2018-01",
    last: str = "2019-12",
    start=DEFAULT_START,
    end=DEFAULT_END,
    files: int | None = None,
    fmt: str = "parquet",
    names: dict[str, str] = LANDED_COLUMNS,
    replace: bool = False,
) -> IngestResult:
    """Read the landed monthly files of ``first`` .. ``last``, normalise each
    schema group, keep pickups in ``[start, end)`` and write the curated
    table at ``path``."""
    trips = read_months(spark, landing_root, first, last, names, start=start, end=end)
    write_clustered(trips, path, files, fmt, replace=replace)
    return _publish(spark, path, fmt)


# Reference SQL (DuckDB, over views named after the input tables).

INGEST_TRIPS_SQL = CURATED_TRIPS_TABLE_SQL

QUARANTINE_BAD_TRIPS_SQL = """
WITH n AS (""" + NORMALIZE_TRIPS_SQL + """)
SELECT *, CASE WHEN pickup_datetime IS NULL THEN 'missing_pickup'
               WHEN pickup_datetime < TIMESTAMP '2018-01-01 00:00:00' THEN 'before_range'
               ELSE 'after_range' END AS reason
FROM n
WHERE pickup_datetime IS NULL OR pickup_datetime < TIMESTAMP '2018-01-01 00:00:00'
   OR pickup_datetime >= TIMESTAMP '2019-12-31 00:00:00'
"""

INGEST_MONTHLY_FILES_SQL = """
SELECT
  CAST(VendorID AS VARCHAR) AS vendor_id,
  date_trunc('second', tpep_pickup_datetime) AS pickup_datetime,
  date_trunc('second', tpep_dropoff_datetime) AS dropoff_datetime,
  store_and_fwd_flag,
  CASE WHEN RatecodeID = floor(RatecodeID) THEN CAST(CAST(RatecodeID AS BIGINT) AS VARCHAR)
       ELSE CAST(RatecodeID AS VARCHAR) END AS rate_code_id,
  CAST(PULocationID AS DOUBLE) AS pickup_location_id,
  CAST(DOLocationID AS DOUBLE) AS dropoff_location_id,
  CAST(trunc(passenger_count) AS INTEGER) AS passenger_count,
  trip_distance, fare_amount, improvement_surcharge AS extra, mta_tax, tip_amount, tolls_amount, total_amount,
  CAST(payment_type AS VARCHAR) AS payment_type
FROM landed_month_files
WHERE regexp_extract(source_file, 'yellow_tripdata_(\\d{4}-\\d{2})', 1) BETWEEN '2018-01' AND '2019-12'
  AND tpep_pickup_datetime >= TIMESTAMP '2018-01-01 00:00:00'
  AND tpep_pickup_datetime < TIMESTAMP '2019-12-31 00:00:00'
"""

# The daily report after all monthly files are loaded, however often.
MONTHLY_REFRESH_SQL = f"""
WITH t AS ({INGEST_MONTHLY_FILES_SQL})
SELECT CAST(pickup_datetime AS DATE) AS date, count(*) AS trips,
       avg(CASE WHEN total_amount >= 0 THEN total_amount END) AS avg_total_amount,
       avg(trip_distance) AS avg_trip_distance
FROM t GROUP BY 1
"""

WRITE_YEARLY_TABLES_SQL = CURATED_TRIPS_SQL + """
SELECT *, CAST(year(pickup_datetime) AS INTEGER) AS year FROM trips
"""

READ_YEAR_TRIPS_SQL = CURATED_TRIPS_SQL + """
SELECT * FROM trips WHERE year(pickup_datetime) = 2019
"""

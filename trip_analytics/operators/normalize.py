"""From raw trip feeds to the canonical curated trip table.

Two raw layouts are known: the camelCase feed (``vendorID``,
``tpepPickupDateTime`` ...) and the snake_case monthly files (``VendorID``,
``tpep_pickup_datetime`` ...).  Both map onto the same 16 canonical columns
with fixed types.  Raw names are matched case-insensitively, whatever the
session setting, and every conversion is total: bad text becomes NULL and no
row fails.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from trip_analytics.functions.numbers import as_double, as_int, code_text
from trip_analytics.functions.time import to_timestamp_ntz, to_whole_second

CANONICAL_SCHEMA = StructType(
    [
        StructField("vendor_id", StringType()),
        StructField("pickup_datetime", TimestampNTZType()),
        StructField("dropoff_datetime", TimestampNTZType()),
        StructField("store_and_fwd_flag", StringType()),
        StructField("rate_code_id", StringType()),
        StructField("pickup_location_id", DoubleType()),
        StructField("dropoff_location_id", DoubleType()),
        StructField("passenger_count", IntegerType()),
        StructField("trip_distance", DoubleType()),
        StructField("fare_amount", DoubleType()),
        StructField("extra", DoubleType()),
        StructField("mta_tax", DoubleType()),
        StructField("tip_amount", DoubleType()),
        StructField("tolls_amount", DoubleType()),
        StructField("total_amount", DoubleType()),
        StructField("payment_type", StringType()),
    ]
)
CANONICAL_COLUMNS = [f.name for f in CANONICAL_SCHEMA.fields]

# Canonical column -> raw column of the camelCase trip feed.  ``extra`` is
# read from the improvement surcharge; the feed's own ``extra`` is not used.
FEED_COLUMNS = {
    "vendor_id": "vendorID",
    "pickup_datetime": "tpepPickupDateTime",
    "dropoff_datetime": "tpepDropoffDateTime",
    "store_and_fwd_flag": "storeAndFwdFlag",
    "rate_code_id": "rateCodeId",
    "pickup_location_id": "puLocationId",
    "dropoff_location_id": "doLocationId",
    "passenger_count": "passengerCount",
    "trip_distance": "tripDistance",
    "fare_amount": "fareAmount",
    "extra": "improvementSurcharge",
    "mta_tax": "mtaTax",
    "tip_amount": "tipAmount",
    "tolls_amount": "tollsAmount",
    "total_amount": "totalAmount",
    "payment_type": "paymentType",
}

# Canonical column -> raw column of the snake_case monthly files.
LANDED_COLUMNS = {
    "vendor_id": "VendorID",
    "pickup_datetime": "tpep_pickup_datetime",
    "dropoff_datetime": "tpep_dropoff_datetime",
    "store_and_fwd_flag": "store_and_fwd_flag",
    "rate_code_id": "RatecodeID",
    "pickup_location_id": "PULocationID",
    "dropoff_location_id": "DOLocationID",
    "passenger_count": "passenger_count",
    "trip_distance": "trip_distance",
    "fare_amount": "fare_amount",
    "extra": "improvement_surcharge",
    "mta_tax": "mta_tax",
    "tip_amount": "tip_amount",
    "tolls_amount": "tolls_amount",
    "total_amount": "total_amount",
    "payment_type": "payment_type",
}

# The curated table covers 2018 and 2019 pickups.  The end is exclusive:
# 31 December 2019 is left out, as in the published curated table.
DEFAULT_START = "2018-01-01"
DEFAULT_END = "2019-12-31"


def resolve_column(df: DataFrame, name: str) -> tuple[str, DataType]:
    """The actual name and type of ``name`` in ``df``, ignoring letter case."""
    wanted = name.lower()
    matches = [f for f in df.schema.fields if f.name.lower() == wanted]
    if not matches:
        raise ValueError(f"column {name!r} not found among {df.columns}")
    if len(matches) > 1:
        raise ValueError(f"column {name!r} is ambiguous among {df.columns}")
    return matches[0].name, matches[0].dataType


def _converted(c: Column, source: DataType, target: DataType) -> Column:
    if isinstance(target, TimestampNTZType):
        return to_whole_second(to_timestamp_ntz(c, source))
    if isinstance(target, DoubleType):
        return as_double(c, source)
    if isinstance(target, IntegerType):
        return as_int(c, source)
    return code_text(c, source)


def normalize_trips(raw: DataFrame, names: dict[str, str] = FEED_COLUMNS, others: Sequence[Column] = ()) -> DataFrame:
    """The 16 canonical trip columns, in order, from a raw trip layout.

    One output row per input row; nothing is filtered or deduplicated.
    ``names`` maps each canonical column to its raw column; ``others`` of the raw
    columns follow.
    """
    exprs = []
    for field in CANONICAL_SCHEMA.fields:
        raw_name, raw_type = resolve_column(raw, names[field.name])
        exprs.append(_converted(F.col(f"`{raw_name}`"), raw_type, field.dataType).alias(field.name))
    return raw.select(*exprs, *others)


def ntz_literal(value: str | dt.date | dt.datetime) -> Column:
    """A ``TIMESTAMP_NTZ`` literal from text, a date or a datetime."""
    if isinstance(value, dt.datetime):
        value = value.isoformat(sep=" ")
    elif isinstance(value, dt.date):
        value = value.isoformat()
    return F.lit(value).cast("timestamp_ntz")


def whole_second(value: str | dt.date | dt.datetime) -> bool:
    """Whether a range bound has no fraction of a second."""
    if isinstance(value, dt.datetime):
        return value.microsecond == 0
    if isinstance(value, dt.date):
        return True
    return "." not in value


def pickup_range(trips: DataFrame, start, end, column: str = "pickup_datetime") -> DataFrame:
    """Trips whose pickup lies in the half-open range ``[start, end)``."""
    c = F.col(column)
    return trips.where((c >= ntz_literal(start)) & (c < ntz_literal(end)))


def pickup_month(trips: DataFrame, year: int, month: int, column: str = "pickup_datetime") -> DataFrame:
    """Trips picked up in one calendar month: ``[first day, first day of the
    next month)``, so the whole last day is kept and the next month's first
    day is not."""
    nxt_year, nxt_month = (year + 1, 1) if month == 12 else (year, month + 1)
    return pickup_range(trips, dt.date(year, month, 1), dt.date(nxt_year, nxt_month, 1), column)


def known_zones(trips: DataFrame, below: int = 264) -> DataFrame:
    """Trips whose pickup and dropoff zone ids are both known and under
    ``below`` (264 and 265 are the lookup's unknown zones)."""
    return trips.where((F.col("pickup_location_id") < below) & (F.col("dropoff_location_id") < below))


def curate_trips(
    raw: DataFrame,
    start=DEFAULT_START,
    end=DEFAULT_END,
    names: dict[str, str] = FEED_COLUMNS,
) -> DataFrame:
    """Normalised trips with a pickup in ``[start, end)``; NULL pickups drop out.

    When the raw pickup column is already a wall-clock timestamp and both
    bounds are whole seconds, the range is applied to the raw column instead
    of the normalised one.  Dropping fractions of a second cannot move a time
    across a whole-second bound, so the rows are the same; the comparison
    reaches the Parquet scan as a pushed filter (row groups outside the range
    are skipped) and the normalised time is computed only for kept rows.
    """
    raw_name, raw_type = resolve_column(raw, names["pickup_datetime"])
    if isinstance(raw_type, TimestampNTZType) and whole_second(start) and whole_second(end):
        return normalize_trips(pickup_range(raw, start, end, column=f"`{raw_name}`"), names)
    return pickup_range(normalize_trips(raw, names), start, end)


# DuckDB text of the 16 canonical columns over the ``trip_records`` view.
_CANONICAL_SELECT_SQL = """
    vendorID AS vendor_id,
    date_trunc('second', tpepPickupDateTime) AS pickup_datetime,
    date_trunc('second', tpepDropoffDateTime) AS dropoff_datetime,
    storeAndFwdFlag AS store_and_fwd_flag,
    CAST(rateCodeId AS VARCHAR) AS rate_code_id,
    CASE WHEN regexp_full_match(puLocationId, '{n}') THEN TRY_CAST(puLocationId AS DOUBLE) END AS pickup_location_id,
    CASE WHEN regexp_full_match(doLocationId, '{n}') THEN TRY_CAST(doLocationId AS DOUBLE) END AS dropoff_location_id,
    passengerCount AS passenger_count,
    tripDistance AS trip_distance,
    fareAmount AS fare_amount,
    CASE WHEN regexp_full_match(improvementSurcharge, '{n}') THEN TRY_CAST(improvementSurcharge AS DOUBLE) END AS extra,
    mtaTax AS mta_tax,
    tipAmount AS tip_amount,
    tollsAmount AS tolls_amount,
    totalAmount AS total_amount,
    paymentType AS payment_type
""".replace("{n}", r"\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*")

NORMALIZE_TRIPS_SQL = "SELECT" + _CANONICAL_SELECT_SQL + "FROM trip_records"

# DuckDB text of the curated trips (camelCase feed, 2018-01-01 to 2019-12-31
# exclusive), as a CTE named ``trips`` for reference queries over the
# ``trip_records`` view.
CURATED_TRIPS_SQL = """
WITH trips AS (
  SELECT""" + _CANONICAL_SELECT_SQL + """
  FROM trip_records
  WHERE tpepPickupDateTime >= TIMESTAMP '2018-01-01 00:00:00'
    AND tpepPickupDateTime < TIMESTAMP '2019-12-31 00:00:00'
)
"""

CURATED_TRIPS_TABLE_SQL = CURATED_TRIPS_SQL + "SELECT * FROM trips"

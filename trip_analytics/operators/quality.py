"""Data quality: cast losses, plausibility rules, rejected rows, duplicates
and late publication.

Each report is one pass over the data with conditional counts, turned into
rows by ``inline``: a single aggregate job regardless of how many rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from trip_analytics.functions.numbers import as_double
from trip_analytics.functions.time import duration_seconds
from trip_analytics.operators.normalize import (
    CURATED_TRIPS_SQL,
    DEFAULT_END,
    DEFAULT_START,
    FEED_COLUMNS,
    normalize_trips,
    ntz_literal,
    resolve_column,
    whole_second,
)


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def _rows_from_struct_array(agg_row: DataFrame, items: list[Column]) -> DataFrame:
    return agg_row.select(F.inline(F.array(*items)))


# Canonical columns read from feed text as numbers, for the cast-loss report.
TEXT_NUMBER_COLUMNS = ("pickup_location_id", "dropoff_location_id", "extra")


def cast_loss_report(
    raw: DataFrame, columns=TEXT_NUMBER_COLUMNS, names: dict[str, str] = FEED_COLUMNS
) -> DataFrame:
    """``column, source_column, non_null_input, became_null``: per canonical
    column read from text as a number, how many non-NULL texts failed to
    parse (``NV``, ``n/a``, empty text)."""
    aggs = []
    items = []
    for i, col in enumerate(columns):
        src, dtype = resolve_column(raw, names[col])
        c = F.col(f"`{src}`")
        lost = c.isNotNull() & as_double(c, dtype).isNull()
        aggs += [F.count(c).alias(f"n{i}"), _count_if(lost).alias(f"b{i}")]
        items.append(
            F.struct(
                F.lit(col).alias("column"),
                F.lit(src).alias("source_column"),
                F.col(f"n{i}").alias("non_null_input"),
                F.col(f"b{i}").alias("became_null"),
            )
        )
    return _rows_from_struct_array(raw.agg(*aggs), items)


def quality_rules() -> dict[str, Column]:
    """Rule name -> condition for plausibility checks on curated trips."""
    duration = duration_seconds(F.col("pickup_datetime"), F.col("dropoff_datetime"))
    pu, do = F.col("pickup_location_id"), F.col("dropoff_location_id")
    # Ids 264 and 265 are the lookup's "unknown" zones.
    unknown = F.array(F.lit(264.0), F.lit(265.0))
    return {
        "dropoff_missing": F.col("dropoff_datetime").isNull(),
        "negative_duration": duration < 0,
        "long_duration": duration > 86400,
        "passengers_missing": F.col("passenger_count").isNull(),
        "passengers_15_or_more": F.col("passenger_count") >= 15,
        "negative_total": F.col("total_amount") < 0,
        "unknown_zone": F.array_contains(unknown, pu) | F.array_contains(unknown, do),
        "pickup_zone_missing": pu.isNull(),
    }


def trip_quality_report(trips: DataFrame) -> DataFrame:
    """``rule, flagged, trips``: one row per plausibility rule, every rule
    present even when nothing breaks it."""
    rules = quality_rules()
    aggs = [F.count(F.lit(1)).alias("_trips")] + [
        F.coalesce(_count_if(cond), F.lit(0)).alias(f"r{i}") for i, cond in enumerate(rules.values())
    ]
    items = [
        F.struct(F.lit(name).alias("rule"), F.col(f"r{i}").alias("flagged"), F.col("_trips").alias("trips"))
        for i, name in enumerate(rules)
    ]
    return _rows_from_struct_array(trips.agg(*aggs), items)


def rejection_reason(start=DEFAULT_START, end=DEFAULT_END) -> Column:
    """Why ingestion drops a normalised trip, or NULL if it keeps it."""
    p = F.col("pickup_datetime")
    return (
        F.when(p.isNull(), F.lit("missing_pickup"))
        .when(p < ntz_literal(start), F.lit("before_range"))
        .when(p >= ntz_literal(end), F.lit("after_range"))
    )


def rejected_trips(raw: DataFrame, start=DEFAULT_START, end=DEFAULT_END, names: dict[str, str] = FEED_COLUMNS) -> DataFrame:
    """The normalised trips ingestion drops, with a ``reason`` column.

    When the raw pickup is a wall-clock timestamp and the bounds are whole
    seconds, the rejection test is also applied to the raw column; it reaches
    the Parquet scan, so row groups lying wholly inside the range are
    skipped and only rows that can be rejected are normalised.
    """
    raw_name, raw_type = resolve_column(raw, names["pickup_datetime"])
    if isinstance(raw_type, TimestampNTZType) and whole_second(start) and whole_second(end):
        p = F.col(f"`{raw_name}`")
        raw = raw.where(p.isNull() | (p < ntz_literal(start)) | (p >= ntz_literal(end)))
    reason = rejection_reason(start, end)
    return normalize_trips(raw, names).withColumn("reason", reason).where(F.col("reason").isNotNull())


def dedupe_rows(raw: DataFrame, name: str = "copies") -> DataFrame:
    """One row per distinct input row (NULL equal to NULL) with its number of
    copies.  Repeats inside a task are merged before the shuffle."""
    cols = [F.col(f"`{c}`") for c in raw.columns]
    return raw.groupBy(*cols).agg(F.count(F.lit(1)).alias(name))


def late_arrival_report(raw: DataFrame, names: dict[str, str] = FEED_COLUMNS, year_col: str = "puYear", month_col: str = "puMonth") -> DataFrame:
    """``pub_year, pub_month, months_late, trips``: rows per publication month
    and how many months after the pickup month they were published."""
    pickup_name, _ = resolve_column(raw, names["pickup_datetime"])
    y, _ = resolve_column(raw, year_col)
    m, _ = resolve_column(raw, month_col)
    p = F.col(f"`{pickup_name}`")
    late = (F.col(f"`{y}`") * 12 + F.col(f"`{m}`")) - (F.year(p) * 12 + F.month(p))
    return (
        raw.where(p.isNotNull())
        .groupBy(
            F.col(f"`{y}`").cast("int").alias("pub_year"),
            F.col(f"`{m}`").cast("int").alias("pub_month"),
            late.cast("int").alias("months_late"),
        )
        .agg(F.count(F.lit(1)).alias("trips"))
    )



# Reference SQL (DuckDB, over the ``trip_records`` view).

_DECIMAL_SQL = r"\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*"

CAST_LOSS_REPORT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{col}' AS "column", '{src}' AS source_column, count({src}) AS non_null_input,
       count(*) FILTER (WHERE {src} IS NOT NULL AND NOT regexp_full_match({src}, '{_DECIMAL_SQL}')) AS became_null
FROM trip_records"""
    for col, src in [(c, FEED_COLUMNS[c]) for c in TEXT_NUMBER_COLUMNS]
)

TRIP_QUALITY_REPORT_SQL = CURATED_TRIPS_SQL + """
, d AS (SELECT *, date_diff('second', pickup_datetime, dropoff_datetime) AS duration FROM trips)
SELECT rule, flagged, trips FROM (
  SELECT
    count(*) AS trips,
    count(*) FILTER (WHERE dropoff_datetime IS NULL) AS dropoff_missing,
    count(*) FILTER (WHERE duration < 0) AS negative_duration,
    count(*) FILTER (WHERE duration > 86400) AS long_duration,
    count(*) FILTER (WHERE passenger_count IS NULL) AS passengers_missing,
    count(*) FILTER (WHERE passenger_count >= 15) AS passengers_15_or_more,
    count(*) FILTER (WHERE total_amount < 0) AS negative_total,
    count(*) FILTER (WHERE pickup_location_id IN (264, 265) OR dropoff_location_id IN (264, 265)) AS unknown_zone,
    count(*) FILTER (WHERE pickup_location_id IS NULL) AS pickup_zone_missing
  FROM d
) UNPIVOT (flagged FOR rule IN (dropoff_missing, negative_duration, long_duration, passengers_missing,
                                passengers_15_or_more, negative_total, unknown_zone, pickup_zone_missing))
"""

DEDUPE_RAW_TRIPS_SQL = "SELECT *, count(*) AS copies FROM trip_records GROUP BY ALL"

LATE_ARRIVAL_REPORT_SQL = """
SELECT CAST(puYear AS INTEGER) AS pub_year, CAST(puMonth AS INTEGER) AS pub_month,
       CAST((puYear * 12 + puMonth) - (year(tpepPickupDateTime) * 12 + month(tpepPickupDateTime)) AS INTEGER) AS months_late,
       count(*) AS trips
FROM trip_records WHERE tpepPickupDateTime IS NOT NULL GROUP BY 1, 2, 3
"""

"""How many taxis the trips of a day need."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trip_analytics.operators.normalize import CURATED_TRIPS_SQL
from trip_analytics.plans.duration import trip_duration

DAY_SECONDS = 86_400


def peak_active_trips(trips: DataFrame, longest: int = DAY_SECONDS) -> DataFrame:
    """``date, peak_trips, peak_at``: the most trips under way in one second of
    each date, and the first such second.

    A trip is under way from its pickup second up to, but not including, its
    dropoff second.  Trips of no or negative duration and those longer than
    ``longest`` seconds (at most a day) are left out.  A trip past midnight is
    cut there, so every date is summed on its own; starts and ends are netted
    per second first, which leaves at most 86,400 rows of a date.
    """
    pickup, dropoff = F.col("pickup_datetime"), F.col("dropoff_datetime")
    midnight = F.date_add(F.to_date(pickup), 1).cast("timestamp_ntz")
    kept = trips.where((trip_duration() > 0) & (trip_duration() <= longest))

    def change(date, at, by):
        return F.struct(F.to_date(date).alias("date"), at.alias("at"), F.lit(by).alias("change"))

    today = F.array(change(pickup, pickup, 1), change(pickup, F.least(dropoff, midnight), -1))
    tomorrow = F.array(change(midnight, midnight, 1), change(midnight, dropoff, -1))
    changes = kept.select(F.inline(F.when(dropoff > midnight, F.concat(today, tomorrow)).otherwise(today)))
    net = changes.groupBy("date", "at").agg(F.sum("change").alias("change"))
    so_far = Window.partitionBy("date").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    active = net.withColumn("active", F.sum("change").over(so_far))
    first = Window.partitionBy("date").orderBy(F.col("active").desc(), "at")
    return (
        active.withColumn("place", F.row_number().over(first))
        .where("place = 1")
        .select("date", F.col("active").cast("bigint").alias("peak_trips"), F.col("at").alias("peak_at"))
    )


def least_taxis_per_day(trips: DataFrame, longest: int = DAY_SECONDS) -> DataFrame:
    """``date, trips, least_taxis``: the fewest taxis that could have driven the trips picked up on
    each date, if a taxi takes its next passenger where it dropped the last one.

    A zone needs as many taxis of its own as its pickups ever exceed the dropoffs there so
    far; any pairing of dropoffs with later pickups gives the same number.  So running balances per zone
    tell it without pairing trips.  Trips without a zone, of no or negative duration and longer
    than ``longest`` seconds are left out.
    """
    ends = ("pickup", "dropoff")
    kept = trips.where((trip_duration() > 0) & (trip_duration() <= longest)).where(
        " AND ".join(f"{end}_location_id IS NOT NULL" for end in ends)
    )
    moves = [
        F.struct(F.col(f"{end}_location_id").alias("zone"), F.col(f"{end}_datetime").alias("at"), F.lit(by).alias("change"))
        for end, by in zip(ends, (1, -1), strict=True)
    ]
    net = (
        kept.select(F.to_date("pickup_datetime").alias("date"), F.inline(F.array(*moves)))
        .groupBy("date", "zone", "at")
        .agg(F.sum("change").alias("change"), F.count_if(F.col("change") > 0).alias("trips"))
    )
    so_far = Window.partitionBy("date", "zone").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    zones = (
        net.withColumn("missing", F.sum("change").over(so_far))
        .groupBy("date", "zone")
        .agg(F.sum("trips").alias("trips"), F.greatest(F.lit(0), F.max("missing")).alias("taxis"))
    )
    return zones.groupBy("date").agg(F.sum("trips").alias("trips"), F.sum("taxis").alias("least_taxis"))


# Reference SQL (DuckDB, over the ``trip_records`` view).
LEAST_TAXIS_PER_DAY_SQL = CURATED_TRIPS_SQL + """
, k AS (
  SELECT CAST(pickup_datetime AS DATE) AS date, * FROM trips
  WHERE epoch(dropoff_datetime) - epoch(pickup_datetime) > 0 AND epoch(dropoff_datetime) - epoch(pickup_datetime) <= 86400
    AND pickup_location_id IS NOT NULL AND dropoff_location_id IS NOT NULL
)
, e AS (
  SELECT date, pickup_location_id AS zone, pickup_datetime AS moment, 1 AS change FROM k
  UNION ALL SELECT date, dropoff_location_id, dropoff_datetime, -1 FROM k
)
, b AS (
  SELECT date, zone, change, sum(change) OVER (PARTITION BY date, zone ORDER BY moment) AS missing FROM e
)
, z AS (
  SELECT date, zone, count(*) FILTER (change > 0) AS trips, greatest(0, max(missing)) AS taxis FROM b GROUP BY 1, 2
)
SELECT date, CAST(sum(trips) AS BIGINT) AS trips, CAST(sum(taxis) AS BIGINT) AS least_taxis FROM z GROUP BY 1
"""

PEAK_ACTIVE_TRIPS_SQL = CURATED_TRIPS_SQL + """
, k AS (
  SELECT pickup_datetime AS p, dropoff_datetime AS d FROM trips
  WHERE epoch(dropoff_datetime) - epoch(pickup_datetime) > 0
    AND epoch(dropoff_datetime) - epoch(pickup_datetime) <= 86400
)
, s AS (
  SELECT CAST(p AS DATE) AS date, p AS moment FROM k
  UNION SELECT CAST(d AS DATE), date_trunc('day', d) FROM k
    WHERE CAST(d AS DATE) > CAST(p AS DATE) AND d > date_trunc('day', d)
)
, n AS (
  SELECT s.date, s.moment, count(*) AS trips FROM s JOIN k ON k.p <= s.moment AND s.moment < k.d GROUP BY 1, 2
)
SELECT date, trips AS peak_trips, moment AS peak_at FROM n
QUALIFY row_number() OVER (PARTITION BY date ORDER BY trips DESC, moment) = 1
"""

"""Daily demand forecast.

The model is a level times a weekday profile, both learned from every date
before the cutoff.  The level is a mean of the daily counts whose weights
fall off with age, so that it follows slow changes; the profile weighs all
dates alike.  Everything is one aggregate by weekday of the daily series, so
the trips are scanned once and no fitting happens on the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trip_analytics.plans.demand import daily_counts

# Days after which a date counts half as much for the level.
HALF_LIFE_DAYS = 30


def forecast_daily_trips(
    trips: DataFrame,
    train_end: str = "2019-10-01",
    first: str = "2019-10-01",
    last: str = "2019-12-30",
    half_life_days: float = HALF_LIFE_DAYS,
) -> DataFrame:
    """``date, predicted_trips`` for every date in ``[first, last]``, trained
    only on dates before ``train_end``."""
    cutoff = F.lit(dt.date.fromisoformat(train_end))
    weight = F.pow(F.lit(0.5), F.datediff(cutoff, "date") / F.lit(half_life_days))
    weekdays = (
        daily_counts(trips)
        .where(F.col("date") < cutoff)
        .groupBy(F.dayofweek("date").alias("dow"))
        .agg(F.avg("trips").alias("mean"), F.sum(weight * F.col("trips")).alias("recent"), F.sum(weight).alias("weight"))
    )
    # At most seven rows, gathered to scale the weekday means by their own mean.
    model = weekdays.agg(
        (F.sum("recent") / F.sum("weight")).alias("level"),
        F.avg("mean").alias("overall"),
        F.map_from_entries(F.collect_list(F.struct("dow", "mean"))).alias("means"),
    )
    span = F.sequence(F.lit(dt.date.fromisoformat(first)), F.lit(dt.date.fromisoformat(last)))
    dates = model.select(F.explode(span).alias("date"), "*")
    factor = F.coalesce(F.try_element_at("means", F.dayofweek("date")) / F.col("overall"), F.lit(1.0))
    predicted = F.coalesce(F.col("level") * factor, F.lit(0.0))
    return dates.select("date", predicted.cast("double").alias("predicted_trips"))

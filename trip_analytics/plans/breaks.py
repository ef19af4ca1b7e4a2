"""Weeks in which a zone's demand or prices moved to a new level for good."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trip_analytics.operators.normalize import pickup_range

FIRST_WEEK, WEEKS = "2018-01-01", 104
#: Weeks that a level must last, and what a cut must save, in units of the series' noise.
LEAST_WEEKS, PENALTY = 8, 3.0


def level_starts(values: np.ndarray, least: int = LEAST_WEEKS, penalty: float = PENALTY) -> list[int]:
    """Where each period of a series begins, so that it is cut at the least cost.

    The cost is the squared distance of the values from their period's mean, and for
    each cut ``penalty`` * ln(n) times the noise, half the mean squared step.  The best way to cut the first ``k``
    values extends the best way to cut fewer, which prefix sums make cheap to try.
    """
    n = len(values)
    noise = np.mean(np.diff(values) ** 2) / 2 if n > 1 else 0.0
    if n < 2 * least or noise == 0:
        return [0]
    values = values - values.mean()
    sums, squares = (np.append(0, np.cumsum(v)) for v in (values, values**2))
    best, start = np.full(n + 1, np.inf), np.zeros(n + 1, int)
    best[0] = -penalty * np.log(n) * noise  # one cut less than periods
    for end in range(least, n + 1):
        begin = np.arange(0, end - least + 1)
        apart = squares[end] - squares[begin] - (sums[end] - sums[begin]) ** 2 / (end - begin)
        cost = best[begin] + apart + penalty * np.log(n) * noise
        start[end] = begin[cost.argmin()]
        best[end] = cost.min()
    found = [n]
    while found[-1]:
        found.append(int(start[found[-1]]))
    return found[:0:-1]


def weekly_series(trips: DataFrame, first: str = FIRST_WEEK, weeks: int = WEEKS) -> DataFrame:
    """``location_id, measure, weeks, values``: each pickup zone's trips and mean total amount per week.

    A week without trips counts as 0 trips and has no mean amount."""
    end = dt.date.fromisoformat(first) + dt.timedelta(weeks=weeks)
    week = F.floor(F.date_diff(F.to_date("pickup_datetime"), F.lit(first).cast("date")) / 7).cast("int")
    charged = F.when(F.col("total_amount") >= 0, F.col("total_amount"))
    by_week = (
        pickup_range(trips, first, end)
        .where("pickup_location_id IS NOT NULL")
        .groupBy(F.col("pickup_location_id").alias("location_id"), week.alias("week"))
        .agg(F.count(F.lit(1)).cast("double").alias("trips"), F.avg(charged).alias("total_amount"))
    )
    held = by_week.groupBy("location_id").agg(
        F.map_from_entries(F.collect_list(F.struct("week", "trips"))).alias("trips"),
        F.array_sort(F.collect_list(F.when(F.col("total_amount").isNotNull(), F.struct("week", "total_amount")))).alias("charged"),
    )
    every = F.sequence(F.lit(0), F.lit(weeks - 1))
    counted = F.transform(every, lambda w: F.coalesce(F.try_element_at("trips", w), F.lit(0.0)))
    series = [
        F.struct(F.lit("trips").alias("measure"), every.alias("weeks"), counted.alias("values")),
        F.struct(F.lit("total_amount").alias("measure"), F.col("charged.week").alias("weeks"), F.col("charged.total_amount").alias("values")),
    ]
    return held.select("location_id", F.inline(F.array(*series))).where(F.size("weeks") > 0)


def demand_breaks(trips: DataFrame, first: str = FIRST_WEEK, weeks: int = WEEKS) -> DataFrame:
    """``location_id, measure, first_week, weeks, level``: the periods of steady demand and prices of
    each pickup zone, as the Monday of their first week, their length and their mean."""

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for zone, measure, weeks_of, values in frame.itertuples(index=False):
                starts = level_starts(np.asarray(values, float))
                for a, b in zip(starts, [*starts[1:], len(values)], strict=True):
                    rows.append((zone, measure, weeks_of[a], b - a, float(np.mean(values[a:b]))))
            yield pd.DataFrame(rows, columns=["location_id", "measure", "week", "weeks", "level"])

    periods = weekly_series(trips, first, weeks).mapInPandas(
        cut, "location_id double, measure string, week int, weeks int, level double"
    )
    monday = F.date_add(F.lit(first).cast("date"), F.col("week") * 7)
    return periods.select("location_id", "measure", monday.alias("first_week"), "weeks", "level")

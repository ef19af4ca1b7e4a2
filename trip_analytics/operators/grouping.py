"""Groups of zones: those that exchange most trips, and those with days of the same shape.

Both searches work on aggregates that have a row per pair of zones or zone and hour, however
many trips there are.  A search can end in a poor grouping, so it runs from many
starts, each in a Spark task of its own, and the best result counts.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trip_analytics.storage import materialize_small

#: Gains below this are rounding errors.
LEAST_GAIN = 1e-12

#: Takes the aggregates and a source of random numbers; returns ids, their groups and how good they are.
Search = Callable[[pd.DataFrame, np.random.Generator], tuple[np.ndarray, np.ndarray, float]]


def best_grouping(rows: DataFrame, search: Search, starts: int) -> DataFrame:
    """``location_id, label``: the best of ``starts`` runs of ``search`` over all of ``rows``."""
    columns = rows.columns
    every = rows.withColumn("start", F.explode(F.sequence(F.lit(0), F.lit(starts - 1))))

    def run(part: pd.DataFrame) -> pd.DataFrame:
        start = int(part["start"].iloc[0])
        part = part.drop(columns="start").sort_values(columns, ignore_index=True)
        ids, labels, value = search(part, np.random.default_rng(start))
        return pd.DataFrame({"start": start, "value": value, "location_id": ids, "label": labels})

    found = every.repartition(starts, "start").groupBy("start").applyInPandas(
        run, "start int, value double, location_id double, label int"
    )
    found = materialize_small(found)
    best = found.groupBy("start").agg(F.max("value").alias("value")).orderBy(F.col("value").desc(), "start").limit(1)
    return found.join(best, "start", "left_semi").select("location_id", "label")


def _move_nodes(links: np.ndarray, labels: np.ndarray, draw: np.random.Generator) -> np.ndarray:
    """Move single nodes between communities, or to one of their own, as long as that helps."""
    ends, total, n = links.sum(1), links.sum(), len(links)
    labels = np.unique(labels, return_inverse=True)[1]
    held = np.bincount(labels, ends, n)
    moved = True
    while moved:
        moved = False
        for i in draw.permutation(n):
            old = labels[i]
            held[old] -= ends[i]
            toward = np.bincount(labels, links[i], n)
            toward[old] -= links[i, i]
            gain = 2 * (toward - ends[i] * held / total) / total
            free = np.flatnonzero(np.bincount(labels, minlength=n) == 0)
            if len(free):
                gain[free] = -np.inf
                gain[free[0]] = 0.0  # a community of its own
            new = int(gain.argmax())
            if gain[new] > gain[old] + LEAST_GAIN:
                labels[i], moved = new, True
            held[labels[i]] += ends[i]
    return np.unique(labels, return_inverse=True)[1]


def _communities(links: np.ndarray, labels: np.ndarray, draw: np.random.Generator) -> np.ndarray:
    """Move single nodes, then whole communities, until neither helps."""
    while True:
        labels = _move_nodes(links, labels, draw)
        member = np.eye(labels.max() + 1)[labels]
        merged = _move_nodes(member.T @ links @ member, np.arange(member.shape[1]), draw)
        if merged.max() + 1 == member.shape[1]:
            return labels
        labels = merged[labels]


def modularity(links: np.ndarray, labels: np.ndarray) -> float:
    """Share of links inside the groups above what their sizes alone would give."""
    member = np.eye(labels.max() + 1)[labels]
    between = member.T @ links @ member / links.sum()
    return float(np.trace(between) - (between.sum(1) ** 2).sum())


def communities(pairs: pd.DataFrame, draw: np.random.Generator, shakes: int = 30) -> tuple[np.ndarray, np.ndarray, float]:
    """Communities of the undirected graph in ``pairs`` (two ends and a weight).

    After each search some nodes are put anywhere and the search goes on from there."""
    one, other, weight = (pairs.iloc[:, k].to_numpy() for k in range(3))
    ids, place = np.unique(np.concatenate([one, other]), return_inverse=True)
    links = np.zeros((len(ids), len(ids)))
    np.add.at(links, (place[: len(one)], place[len(one) :]), weight)
    links += links.T
    best = _communities(links, np.arange(len(ids)), draw)
    value = modularity(links, best)
    for _ in range(shakes):
        labels = np.where(draw.random(len(ids)) < 0.3, draw.integers(0, best.max() + 1, len(ids)), best)
        labels = _communities(links, labels, draw)
        if (new := modularity(links, labels)) > value + LEAST_GAIN:
            best, value = labels, new
    return ids, best, value


def shapes(hours: pd.DataFrame, draw: np.random.Generator, groups: int = 6, runs: int = 20) -> tuple[np.ndarray, np.ndarray, float]:
    """Groups of ids with alike hourly shares in ``hours`` (id, hour and count), by weighted k-means."""
    ids, place = np.unique(hours.iloc[:, 0].to_numpy(), return_inverse=True)
    counts = np.zeros((len(ids), 24))
    np.add.at(counts, (place, hours.iloc[:, 1].to_numpy(int)), hours.iloc[:, 2].to_numpy())
    weights = counts.sum(1)
    shares = counts / weights[:, None]
    distinct, alike = np.unique(shares, axis=0, return_inverse=True)
    if len(distinct) <= groups:
        return ids, alike.ravel(), 0.0

    def apart(centres: np.ndarray) -> np.ndarray:
        return ((shares[:, None] - centres) ** 2).sum(2)

    best, least = alike.ravel(), np.inf
    for _ in range(runs):
        centres = shares[[draw.choice(len(ids), p=weights / weights.sum())]]
        while len(centres) < groups:  # the farther from the others, the likelier
            odds = weights * apart(centres).min(1)
            centres = np.append(centres, shares[[draw.choice(len(ids), p=odds / odds.sum())]], 0)
        labels = None
        while labels is None or (new != labels).any():
            labels = apart(centres).argmin(1) if labels is None else new
            for k in np.flatnonzero(np.bincount(labels, minlength=groups) == 0):  # an empty group takes the worst fit
                labels[(weights * apart(centres)[np.arange(len(ids)), labels]).argmax()] = k
            member = np.eye(groups)[labels].T
            centres = member @ counts / (member @ weights)[:, None]
            distances = apart(centres)
            new = distances.argmin(1)
            keep = distances[np.arange(len(ids)), labels] <= distances.min(1) + LEAST_GAIN
            new = np.where(keep, labels, new)
        spread = (weights * apart(centres)[np.arange(len(ids)), labels]).sum()
        if spread < least:
            best, least = labels, spread
    return ids, best, -float(least)

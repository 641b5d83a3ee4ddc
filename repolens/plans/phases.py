"""When a repository's mix of activity changed for good."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repolens.plans.events import distinct_events


def cut_phases(counts: np.ndarray) -> list[int]:
    """First rows of the best division of ``counts`` (weeks by types).

    A phase costs twice the negative log-likelihood of its events under its
    own mix; every cut costs the number of types times the log of all events.
    The best division up to each week follows from those up to earlier ones."""
    def spread(x: np.ndarray) -> np.ndarray:
        return x * np.log(np.maximum(x, 1))
    upto = np.vstack([np.zeros(counts.shape[1]), counts.cumsum(axis=0)])
    cut = counts.shape[1] * np.log(counts.sum())
    best, start = np.zeros(len(upto)), np.zeros(len(upto), int)
    for end in range(1, len(upto)):
        phases = upto[end] - upto[:end]
        totals = best[:end] + 2 * (spread(phases.sum(axis=1)) - spread(phases).sum(axis=1)) + cut
        totals[0] -= cut
        start[end] = totals.argmin()
        best[end] = totals[start[end]]
    firsts, end = [], len(counts)
    while end:
        end = int(start[end])
        firsts.append(end)
    return firsts[::-1]


def _phases_of(weeks: pd.DataFrame) -> pd.DataFrame:
    table = weeks.pivot(index="week", columns="type", values="n").fillna(0).sort_index()
    table = table[sorted(table.columns)]
    counts = table.to_numpy(float)
    firsts = cut_phases(counts)
    sums = np.add.reduceat(counts, firsts, axis=0)
    return pd.DataFrame({"repo_id": weeks["repo_id"].iloc[0], "phase_start": [table.index[f] for f in firsts],
                         "n_events": sums.sum(axis=1).astype("int64"), "dominant_event_type": [table.columns[i] for i in sums.argmax(axis=1)]})


def activity_phases(events: DataFrame) -> DataFrame:
    """Each repository's phases: runs of weeks with a steady mix of event
    types, with their events and most frequent type.

    Events are counted by week and type first, so what one task gets of a
    repository is bounded by its age, not by its activity. Weeks start on
    Monday, UTC; weeks without events are skipped; a NULL type is 'unknown'."""
    weeks = distinct_events(events).groupBy(
        "repo_id", F.date_trunc("week", "created_at").cast("date").alias("week"), F.coalesce("type", F.lit("unknown")).alias("type")
    ).agg(F.count(F.lit(1)).alias("n"))
    return weeks.groupBy("repo_id").applyInPandas(_phases_of, "repo_id bigint, phase_start date, n_events bigint, dominant_event_type string")

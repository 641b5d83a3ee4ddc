"""Bursts and silences of the event stream, and the index of similar rows."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from repolens import jobs

START = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
DAY, TICK = dt.timedelta(days=1), dt.timedelta(microseconds=1)


def arrive(spark, folder, rows) -> None:
    """Adds a part file with events ``(id, repo, created_at)`` to the log."""
    schema = "event_id string, repo_id long, type string, actor_login string, created_at timestamp, received_at timestamp, payload string"
    spark.createDataFrame([(i, r, None, "a", at, at, "{}") for i, r, at in rows], schema).coalesce(1).write.mode("append").parquet(f"{folder}/repo_events.parquet")


def test_alerts_come_once_rearm_and_survive_restarts(spark, tmp_path):
    folder = str(tmp_path)

    def alerts():
        return sorted((r.repo_id, r.quiet_since.replace(tzinfo=dt.timezone.utc)) for r in jobs.stream_quiet_alerts(spark, folder).collect())
    arrive(spark, folder, [("a", 1, START), ("b", 2, START), ("b", 2, START), ("c", 3, START), ("d", 9, START + 33 * DAY)])
    assert alerts() == []
    arrive(spark, folder, [("e", 2, START + 29 * DAY + DAY), ("f", 3, START + 30 * DAY + TICK), ("g", 9, START + 34 * DAY + DAY)])
    assert alerts() == [(1, START), (3, START)]
    assert alerts() == [(1, START), (3, START)]
    arrive(spark, folder, [("h", 1, START + 40 * DAY), ("i", 9, START + 80 * DAY)])
    assert alerts() == [(1, START), (1, START + 40 * DAY), (2, START + 30 * DAY), (3, START), (3, START + 30 * DAY + TICK), (9, START + 35 * DAY)]


def test_late_events_join_bursts_and_final_ones_stay(spark, tmp_path):
    folder = str(tmp_path)

    def bursts():
        return sorted((r.repo_id, (r.started_at.replace(tzinfo=dt.timezone.utc) - START) / DAY, r.n_events) for r in jobs.stream_activity_bursts(spark, folder).collect())
    arrive(spark, folder, [("a", 1, START), ("b", 1, START + 1.5 * DAY), ("c", 2, START), ("d", 2, START + DAY), ("d", 2, START + DAY)])
    assert bursts() == [(1, 0, 1), (1, 1.5, 1), (2, 0, 1), (2, 1, 1)]
    arrive(spark, folder, [("e", 1, START + 0.75 * DAY), ("a", 1, START), ("f", 2, START + 9 * DAY)])
    assert bursts() == [(1, 0, 3), (2, 0, 1), (2, 1, 1), (2, 9, 1)]
    arrive(spark, folder, [("g", 2, START + 9.5 * DAY)])
    assert bursts() == [(1, 0, 3), (2, 0, 1), (2, 1, 1), (2, 9, 2)]


def tenth_nearest(vectors: np.ndarray, k: int) -> np.ndarray:
    squares = ((vectors[:, None] - vectors) ** 2).sum(axis=2)
    np.fill_diagonal(squares, np.inf)
    return np.sqrt(np.sort(squares, axis=1)[:, :k])

"""Event activity: the mix of event types and how dense activity is.

Events are first reduced to one row per event id (repeated deliveries), a
shuffle keyed by the id and therefore balanced. Then counts per (repo_id,
type) are built with partial aggregation, so a repository that holds a large
share of the log costs one small buffer per task, never a skewed task.
Entropy is ln N − Σ c·ln c / N, which needs no window over the types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


RATIO_TYPES = ("IssuesEvent", "IssueCommentEvent", "PullRequestEvent",
               "PushEvent", "WatchEvent", "ForkEvent")
PRESENCE_TYPES = ("IssuesEvent", "PullRequestEvent", "IssueCommentEvent")


def distinct_events(events: DataFrame) -> DataFrame:
    """One row per event id; repeated deliveries are identical."""
    return events.dropDuplicates(["event_id"])


def event_type_counts(events: DataFrame) -> DataFrame:
    """``(repo_id, type, c, t0, t1)`` with NULL type read as 'unknown'."""
    ev = distinct_events(events).select(
        "repo_id", F.coalesce("type", F.lit("unknown")).alias("type"), "created_at")
    return ev.groupBy("repo_id", "type").agg(
        F.count(F.lit(1)).alias("c"),
        F.min("created_at").alias("t0"),
        F.max("created_at").alias("t1"))


def _family(counts: DataFrame) -> DataFrame:
    aggs = ["sum(c) AS N", "count(1) AS num_unique_event_types"]
    aggs += [f"sum(CASE WHEN type = '{t}' THEN c ELSE 0 END) AS _n_{t}" for t in RATIO_TYPES]
    aggs += ["min_by(type, named_struct('neg', -c, 'name', type)) AS dominant_event_type",
             "max(c) AS _cmax", "sum(c * ln(CAST(c AS DOUBLE))) AS _clnc",
             "min(t0) AS _t0", "max(t1) AS _t1"]
    return counts.groupBy("repo_id").agg(*[F.expr(a) for a in aggs])


def event_features(events: DataFrame) -> DataFrame:
    """All fifteen event features plus events_per_day, one row per repository."""
    f = _family(event_type_counts(events))
    n = "CAST(N AS DOUBLE)"
    span = "((unix_micros(_t1) - unix_micros(_t0)) / 1000000.0D)"
    cols = ["repo_id", "N AS num_events", "num_unique_event_types"]
    cols += [f"_n_{t} / {n} AS {t}_ratio" for t in RATIO_TYPES]
    cols += ["dominant_event_type", f"_cmax / {n} AS dominant_event_ratio",
             f"greatest(0.0D, ln({n}) - _clnc / {n}) AS event_type_entropy"]
    cols += [f"CASE WHEN _n_{t} > 0 THEN 1 ELSE 0 END AS has_{t}" for t in PRESENCE_TYPES]
    cols += [f"{span} / {n} AS recent_event_density",
             f"CASE WHEN {span} > 0 THEN {n} / ({span} / 86400.0D) END AS events_per_day"]
    return f.selectExpr(*cols)


def event_type_ratios(events: DataFrame) -> DataFrame:
    """Per repository: num_events, six type shares and three presence flags."""
    cols = (["repo_id", "num_events"] + [f"{t}_ratio" for t in RATIO_TYPES]
            + [f"has_{t}" for t in PRESENCE_TYPES])
    return event_features(events).select(*cols)


def event_dominance(events: DataFrame) -> DataFrame:
    """Per repository: number of types, the most frequent type (ties to the
    alphabetically first), its share and the natural-log entropy of the mix."""
    return event_features(events).select(
        "repo_id", "num_unique_event_types", "dominant_event_type",
        "dominant_event_ratio", "event_type_entropy")


def event_density(events: DataFrame) -> DataFrame:
    """Per repository: seconds of span per event, and events per day
    (NULL when all events share one instant)."""
    return event_features(events).select("repo_id", "recent_event_density", "events_per_day")


# Reference SQL (DuckDB) over a ``repo_events`` view.
_EVENTS_CTE = """
WITH e AS (SELECT DISTINCT ON (event_id) repo_id, coalesce(type, 'unknown') AS type, created_at
           FROM repo_events),
c AS (SELECT repo_id, type, count(*) AS c FROM e GROUP BY repo_id, type),
n AS (SELECT repo_id, sum(c) AS n FROM c GROUP BY repo_id)
"""

EVENT_TYPE_RATIOS_SQL = _EVENTS_CTE + """
SELECT c.repo_id, max(n.n)::BIGINT AS num_events,
  sum(CASE WHEN type = 'IssuesEvent' THEN c ELSE 0 END) / max(n.n)::DOUBLE AS IssuesEvent_ratio,
  sum(CASE WHEN type = 'IssueCommentEvent' THEN c ELSE 0 END) / max(n.n)::DOUBLE AS IssueCommentEvent_ratio,
  sum(CASE WHEN type = 'PullRequestEvent' THEN c ELSE 0 END) / max(n.n)::DOUBLE AS PullRequestEvent_ratio,
  sum(CASE WHEN type = 'PushEvent' THEN c ELSE 0 END) / max(n.n)::DOUBLE AS PushEvent_ratio,
  sum(CASE WHEN type = 'WatchEvent' THEN c ELSE 0 END) / max(n.n)::DOUBLE AS WatchEvent_ratio,
  sum(CASE WHEN type = 'ForkEvent' THEN c ELSE 0 END) / max(n.n)::DOUBLE AS ForkEvent_ratio,
  max(CASE WHEN type = 'IssuesEvent' THEN 1 ELSE 0 END)::INT AS has_IssuesEvent,
  max(CASE WHEN type = 'PullRequestEvent' THEN 1 ELSE 0 END)::INT AS has_PullRequestEvent,
  max(CASE WHEN type = 'IssueCommentEvent' THEN 1 ELSE 0 END)::INT AS has_IssueCommentEvent
FROM c JOIN n USING (repo_id) GROUP BY c.repo_id
"""

EVENT_DOMINANCE_SQL = _EVENTS_CTE + """
SELECT c.repo_id, count(*)::BIGINT AS num_unique_event_types,
  arg_min(type, (-c, type)) AS dominant_event_type,
  max(c) / max(n.n)::DOUBLE AS dominant_event_ratio,
  sum((c / n.n::DOUBLE) * ln(n.n::DOUBLE / c)) AS event_type_entropy
FROM c JOIN n USING (repo_id) GROUP BY c.repo_id
"""

EVENT_DENSITY_SQL = """
WITH e AS (SELECT DISTINCT ON (event_id) repo_id, created_at FROM repo_events)
SELECT repo_id,
  (epoch_us(max(created_at)) - epoch_us(min(created_at))) / 1e6 / count(*) AS recent_event_density,
  CASE WHEN max(created_at) > min(created_at)
       THEN count(*) / ((epoch_us(max(created_at)) - epoch_us(min(created_at))) / 1e6 / 86400.0) END
    AS events_per_day
FROM e GROUP BY repo_id
"""

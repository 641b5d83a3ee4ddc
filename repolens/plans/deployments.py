"""Deployment activity per repository."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repolens.functions.patterns import VERSION_REF, matches
from repolens.functions.time import elapsed_days
from repolens.operators.as_of import last_before


def deployment_features(deployments: DataFrame, as_of: str | dt.datetime) -> DataFrame:
    """Per repository with deployments: num_deployments, has_deployments,
    num_unique_refs (non-NULL, exact), tag_based_deployment_ratio (refs that
    look like ``vX.Y.Z``; NULL refs stay in the denominator) and
    deployment_recency_days (whole elapsed days to ``as_of``)."""
    n = F.count(F.lit(1))
    return deployments.groupBy("repo_id").agg(
        n.alias("num_deployments"),
        F.lit(1).alias("has_deployments"),
        F.count_distinct("ref").alias("num_unique_refs"),
        (F.count_if(matches(F.col("ref"), VERSION_REF)) / n).alias("tag_based_deployment_ratio"),
        elapsed_days(F.max("created_at"), as_of).alias("deployment_recency_days"),
    )


def deployment_lead_time(deployments: DataFrame, events: DataFrame) -> DataFrame:
    """Each deployment with the last push before it and the seconds between.

    Repeated deliveries of a push share its time, so they need no dedup."""
    pushes = events.filter("type = 'PushEvent'").select("repo_id", "created_at")
    asked = deployments.select("deployment_id", "repo_id", "created_at")
    lead = (F.unix_micros("created_at") - F.unix_micros("last_push_at")) / 1_000_000
    return last_before(asked, "created_at", pushes, "created_at", "repo_id", "last_push_at").select(
        "deployment_id", "repo_id", "last_push_at", lead.alias("lead_seconds"))


# Reference SQL (DuckDB) over a ``deployments`` view, as of 2026-07-01 UTC.
DEPLOYMENT_FEATURES_SQL = r"""
SELECT repo_id, count(*)::BIGINT AS num_deployments, 1::INT AS has_deployments,
  count(DISTINCT ref)::BIGINT AS num_unique_refs,
  count(*) FILTER (WHERE regexp_matches(ref, '^v[0-9]+\.[0-9]+\.[0-9]+')) / count(*)::DOUBLE
    AS tag_based_deployment_ratio,
  floor((epoch_us(TIMESTAMPTZ '2026-07-01 00:00:00+00') - epoch_us(max(created_at))) / 86400e6)::BIGINT
    AS deployment_recency_days
FROM deployments GROUP BY repo_id
"""

# Over ``deployments`` and ``repo_events`` views.
DEPLOYMENT_LEAD_TIME_SQL = """
WITH p AS (SELECT DISTINCT repo_id, created_at AS pushed_at FROM repo_events WHERE type = 'PushEvent')
SELECT deployment_id, d.repo_id, pushed_at AS last_push_at, (epoch_us(created_at) - epoch_us(pushed_at)) / 1e6 AS lead_seconds
FROM deployments d ASOF LEFT JOIN p ON d.repo_id = p.repo_id AND d.created_at >= p.pushed_at
"""

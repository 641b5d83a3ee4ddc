"""Features read straight from the repository root record."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repolens.functions.time import elapsed_days
from repolens.sources.tables import latest_repos

COUNTS = ["size", "stargazers_count", "forks_count", "subscribers_count",
          "open_issues_count", "network_count"]
FLAGS = ["fork", "has_issues", "has_projects", "has_downloads", "has_wiki",
         "has_pages", "has_discussions", "archived", "disabled", "allow_forking",
         "has_pull_requests"]
TIMES = ["created_at", "updated_at", "pushed_at"]


def popularity_features(repos: DataFrame) -> DataFrame:
    """Per repository, from its latest read: stars, watchers and watchers per
    star (NULL without stars)."""
    r = latest_repos(repos.select("repo_id", "fetched_at", "stargazers_count", "subscribers_count"))
    return r.select(
        "repo_id", "stargazers_count", "subscribers_count",
        F.when(F.col("stargazers_count") != 0,
               F.col("subscribers_count") / F.col("stargazers_count").cast("double"))
         .alias("subscribers_to_stars_ratio"))


def root_features(repos: DataFrame, as_of: str | dt.datetime) -> DataFrame:
    """Per repository, from its latest read: the six counts, eleven flags and
    three times, plus repo_age_days, days_since_update and days_since_push.
    No URL, login or licence column is kept."""
    r = latest_repos(repos.select("repo_id", "fetched_at", *COUNTS, *FLAGS, *TIMES))
    return r.select(
        "repo_id", *COUNTS, *FLAGS, *TIMES,
        elapsed_days(F.col("created_at"), as_of).alias("repo_age_days"),
        elapsed_days(F.col("updated_at"), as_of).alias("days_since_update"),
        elapsed_days(F.col("pushed_at"), as_of).alias("days_since_push"),
    )


# Reference SQL (DuckDB) over a ``repos`` view, as of 2026-07-01 UTC.
POPULARITY_FEATURES_SQL = """
SELECT repo_id, stargazers_count, subscribers_count,
  subscribers_count / nullif(stargazers_count, 0)::DOUBLE AS subscribers_to_stars_ratio
FROM (SELECT * FROM repos QUALIFY row_number() OVER (PARTITION BY repo_id ORDER BY fetched_at DESC) = 1)
"""

ROOT_FEATURES_SQL = """
SELECT repo_id, size, stargazers_count, forks_count, subscribers_count, open_issues_count,
  network_count, fork, has_issues, has_projects, has_downloads, has_wiki, has_pages,
  has_discussions, archived, disabled, allow_forking, has_pull_requests,
  created_at, updated_at, pushed_at,
  floor((epoch_us(TIMESTAMPTZ '2026-07-01 00:00:00+00') - epoch_us(created_at)) / 86400e6)::BIGINT AS repo_age_days,
  floor((epoch_us(TIMESTAMPTZ '2026-07-01 00:00:00+00') - epoch_us(updated_at)) / 86400e6)::BIGINT AS days_since_update,
  floor((epoch_us(TIMESTAMPTZ '2026-07-01 00:00:00+00') - epoch_us(pushed_at)) / 86400e6)::BIGINT AS days_since_push
FROM (SELECT * FROM repos QUALIFY row_number() OVER (PARTITION BY repo_id ORDER BY fetched_at DESC) = 1)
"""

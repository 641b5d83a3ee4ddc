"""Approximate answers with stated error: distinct counts (HyperLogLog++),
quantiles (Greenwald-Khanna) and frequent items.

Each is an aggregate whose partial buffers merge across tasks, so no task
ever holds a group's raw rows and nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repolens.plans.events import distinct_events
from repolens.sources.tables import latest_repos


def approx_distinct_contributors(contributors: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct accounts overall and among bot rows.

    With ``rsd`` 0.01 the standard error is 1%, so a 5% tolerance is five
    standard errors; small counts are exact in the sparse encoding.
    """
    cid = F.col("contributor_id")
    return contributors.agg(
        F.approx_count_distinct(cid, rsd).cast("bigint").alias("est_accounts"),
        F.approx_count_distinct(F.when(F.col("user_type") == "Bot", cid), rsd)
         .cast("bigint").alias("est_bot_accounts"))


def approx_distinct_event_actors(events: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Per repository: estimated distinct actors, exact distinct events.

    Repeated deliveries go first: an exact distinct count beside the sketch
    would make Spark shuffle one sketch per event."""
    return events.select("repo_id", "event_id", "actor_login").distinct().groupBy("repo_id").agg(
        F.approx_count_distinct("actor_login", rsd).cast("bigint").alias("est_actors"),
        F.count(F.lit(1)).alias("n_events"))


def approx_contribution_median(contributors: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per repository: a contribution count whose rank is within 1/accuracy
    of the median's, and the exact contributor count."""
    rows = contributors.dropDuplicates(["repo_id", "pos"])
    x = F.coalesce("contributions", F.lit(0)).cast("bigint")
    return rows.groupBy("repo_id").agg(
        F.percentile_approx(x, 0.5, accuracy).cast("bigint").alias("approx_median"),
        F.count(F.lit(1)).alias("n_contributors"))


def approx_star_quantiles(repos: DataFrame, quantiles=(0.5, 0.9, 0.99, 0.999),
                          accuracy: int = 100_000) -> DataFrame:
    """Star-count quantiles over the latest record of each repository, rank
    error at most 1/accuracy of the count, with the exact count."""
    latest = latest_repos(repos.select("repo_id", "fetched_at", "stargazers_count"))
    qs = list(quantiles)
    agg = latest.agg(F.percentile_approx("stargazers_count", qs, accuracy).alias("v"),
                     F.count(F.lit(1)).alias("n_repos"))
    return agg.select(
        F.posexplode("v").alias("i", "value"), "n_repos").select(
        F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("i") + 1).alias("q"),
        F.col("value").cast("bigint").alias("value"), "n_repos")


def approx_top_event_actors(events: DataFrame, support: float = 0.005) -> DataFrame:
    """Actors behind more than ``support`` of all distinct events, with their
    event counts.

    Counts come from one partially aggregated pass over the deduplicated log
    (a heavy actor costs one counter per task, not a skewed task); the total
    is a one-row aggregate broadcast to the per-actor counts.
    """
    ev = distinct_events(events.select("event_id", "actor_login"))
    counts = ev.groupBy("actor_login").agg(F.count(F.lit(1)).alias("est_events"))
    total = ev.agg(F.count(F.lit(1)).alias("N")).withColumn("_k", F.lit(1))
    j = counts.withColumn("_k", F.lit(1)).join(F.broadcast(total), "_k")
    return j.filter(F.col("est_events") > F.lit(support) * F.col("N")) \
        .select("actor_login", "est_events")

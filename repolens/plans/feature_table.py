"""The repository feature table: one row per repository with its root
features and all 46 family features, and no URL or personal identifier.

Each family is aggregated to one row per repository *before* joining, so the
joins are between tables keyed by repo_id (already hash-partitioned by the
aggregates) and never multiply rows. They merge, so that no table with a row
per repository is broadcast through the driver.

Empty against failed endpoints: a list that was fetched and is empty gives
counts, totals and flags of 0 or false, and NULL ratios, medians, entropies,
times and ``latest_*``/``dominant_*``; a list whose fetch failed (or was not
fetched) leaves the whole family NULL. With stored tables, a repository
without rows in a family is taken as fetched and empty.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repolens.plans.contributors import contributor_features
from repolens.plans.deployments import deployment_features
from repolens.plans.events import event_features
from repolens.plans.languages import language_group_ratios, language_mix_features
from repolens.plans.root import root_features
from repolens.plans.tags import tag_features

# Family name (as its endpoint) -> columns filled with 0 / false when empty.
EMPTY_DEFAULTS = {
    "contributors": {"num_contributors": 0, "total_contributions": 0},
    "languages": {"is_monolingual": False},
    "tags": {"num_tags": 0, "num_major_versions": 0, "num_minor_versions": 0},
    "events": {"num_events": 0, "num_unique_event_types": 0, "has_IssuesEvent": 0,
               "has_PullRequestEvent": 0, "has_IssueCommentEvent": 0},
    "deployments": {"num_deployments": 0, "has_deployments": 0, "num_unique_refs": 0},
}


def family_tables(contributors: DataFrame, languages: DataFrame, tags: DataFrame,
                  events: DataFrame, deployments: DataFrame, groups: DataFrame,
                  as_of: str | dt.datetime) -> dict[str, DataFrame]:
    """Per family, its features keyed by repo_id."""
    langs = language_mix_features(languages).join(
        language_group_ratios(languages, groups), "repo_id", "full_outer")
    return {
        "contributors": contributor_features(contributors),
        "languages": langs,
        "tags": tag_features(tags),
        "events": event_features(events),
        "deployments": deployment_features(deployments, as_of),
    }


def repo_feature_table(repos: DataFrame, contributors: DataFrame, languages: DataFrame,
                       tags: DataFrame, events: DataFrame, deployments: DataFrame,
                       groups: DataFrame, as_of: str | dt.datetime,
                       endpoint_status: DataFrame | None = None) -> DataFrame:
    """One row per repository of ``repos`` (latest read).

    ``endpoint_status`` holds ``(repo_id, endpoint, fetch_status)`` from a
    crawl; without it every family counts as fetched. A family whose
    endpoint did not succeed is NULL throughout. The table carries one
    ``<endpoint>_status`` column per family.
    """
    base = root_features(repos, as_of).withColumn(
        "subscribers_to_stars_ratio",
        F.when(F.col("stargazers_count") != 0,
               F.col("subscribers_count") / F.col("stargazers_count").cast("double")))
    fams = family_tables(contributors, languages, tags, events, deployments, groups, as_of)
    if endpoint_status is not None:
        status = endpoint_status.filter(F.col("endpoint").isin(list(fams))) \
            .groupBy("repo_id").pivot("endpoint", list(fams)).agg(F.first("fetch_status"))
        status = status.select("repo_id", *[F.col(f).alias(f"{f}_status") for f in fams])
        base = base.join(status.hint("merge"), "repo_id", "left")
    else:
        base = base.select("*", *[F.lit("stored").alias(f"{f}_status") for f in fams])
    out = base
    for name, table in fams.items():
        out = out.join(table.hint("merge"), "repo_id", "left")
    family_of = {c: name for name, table in fams.items() for c in table.columns if c != "repo_id"}
    exprs = []
    for c in out.columns:
        name = family_of.get(c)
        if name is None:
            exprs.append(f"`{c}`")
            continue
        value = f"`{c}`"
        default = EMPTY_DEFAULTS[name].get(c)
        if default is not None:
            value = f"coalesce({value}, {str(default).lower()})"
        exprs.append(f"CASE WHEN `{name}_status` IN ('stored', 'success') THEN {value} END AS `{c}`")
    return out.selectExpr(*exprs)

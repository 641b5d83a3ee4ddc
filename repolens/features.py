"""One named job per health feature: ``(spark, data_dir) -> (repo_id, feature)``.

Each selects its column from the family job that computes it, so asking for
one feature costs one family aggregate. The reference SQL of a feature is
its family's SQL narrowed to the same two columns.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from repolens import jobs
from repolens.plans import contributors, deployments, events, languages, root, tags

Job = Callable[[SparkSession, str], DataFrame]

# Feature -> (family job, family reference SQL), in the order the features
# are listed per family.
FAMILIES: dict[str, tuple[Job, str]] = {}
for _name in ["num_contributors", "total_contributions", "top1_contribution_share",
              "top5_contribution_share", "contribution_gini", "median_contributions"]:
    FAMILIES[_name] = (jobs.contributor_features, contributors.CONTRIBUTOR_FEATURES_SQL)
for _name in ["primary_language_ratio", "top2_ratio", "top3_ratio", "entropy", "minor_lang_ratio",
              "is_monolingual"]:
    FAMILIES[_name] = (jobs.language_mix_features, languages.LANGUAGE_MIX_FEATURES_SQL)
for _name in ["infra_ratio", "markup_ratio", "compiled_ratio"]:
    FAMILIES[_name] = (jobs.language_group_ratios, languages.LANGUAGE_GROUP_RATIOS_SQL)
for _name in ["num_tags", "stable_tag_ratio", "prerelease_tag_ratio", "semver_tag_ratio"]:
    FAMILIES[_name] = (jobs.tag_release_ratios, tags.TAG_RELEASE_RATIOS_SQL)
for _name in ["latest_tag_is_stable", "latest_tag_is_prerelease", "num_major_versions",
              "num_minor_versions"]:
    FAMILIES[_name] = (jobs.tag_latest_and_versions, tags.TAG_LATEST_AND_VERSIONS_SQL)
for _name in ["num_events", "IssuesEvent_ratio", "IssueCommentEvent_ratio", "PullRequestEvent_ratio",
              "PushEvent_ratio", "WatchEvent_ratio", "ForkEvent_ratio", "has_IssuesEvent",
              "has_PullRequestEvent", "has_IssueCommentEvent"]:
    FAMILIES[_name] = (jobs.event_type_ratios, events.EVENT_TYPE_RATIOS_SQL)
for _name in ["num_unique_event_types", "dominant_event_type", "dominant_event_ratio",
              "event_type_entropy"]:
    FAMILIES[_name] = (jobs.event_dominance, events.EVENT_DOMINANCE_SQL)
for _name in ["recent_event_density"]:
    FAMILIES[_name] = (jobs.event_density, events.EVENT_DENSITY_SQL)
for _name in ["num_deployments", "has_deployments", "num_unique_refs", "tag_based_deployment_ratio",
              "deployment_recency_days"]:
    FAMILIES[_name] = (jobs.deployment_features, deployments.DEPLOYMENT_FEATURES_SQL)
for _name in ["stargazers_count", "subscribers_count", "subscribers_to_stars_ratio"]:
    FAMILIES[_name] = (jobs.popularity_features, root.POPULARITY_FEATURES_SQL)


def feature_sql(name: str) -> str:
    """DuckDB SQL for one feature: its family's SQL narrowed to two columns."""
    return f"SELECT repo_id, {name} FROM ({FAMILIES[name][1]})"


def _feature_job(name: str) -> Job:
    family = FAMILIES[name][0]

    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return family(spark, data_dir).select("repo_id", name)

    job.__name__ = name
    job.__doc__ = f"``(repo_id, {name})`` from :func:`repolens.jobs.{family.__name__}`."
    return job


num_contributors = _feature_job("num_contributors")
total_contributions = _feature_job("total_contributions")
top1_contribution_share = _feature_job("top1_contribution_share")
top5_contribution_share = _feature_job("top5_contribution_share")
contribution_gini = _feature_job("contribution_gini")
median_contributions = _feature_job("median_contributions")
primary_language_ratio = _feature_job("primary_language_ratio")
top2_ratio = _feature_job("top2_ratio")
top3_ratio = _feature_job("top3_ratio")
entropy = _feature_job("entropy")
minor_lang_ratio = _feature_job("minor_lang_ratio")
infra_ratio = _feature_job("infra_ratio")
markup_ratio = _feature_job("markup_ratio")
is_monolingual = _feature_job("is_monolingual")
compiled_ratio = _feature_job("compiled_ratio")
num_tags = _feature_job("num_tags")
stable_tag_ratio = _feature_job("stable_tag_ratio")
prerelease_tag_ratio = _feature_job("prerelease_tag_ratio")
latest_tag_is_stable = _feature_job("latest_tag_is_stable")
latest_tag_is_prerelease = _feature_job("latest_tag_is_prerelease")
semver_tag_ratio = _feature_job("semver_tag_ratio")
num_major_versions = _feature_job("num_major_versions")
num_minor_versions = _feature_job("num_minor_versions")
num_events = _feature_job("num_events")
num_unique_event_types = _feature_job("num_unique_event_types")
IssuesEvent_ratio = _feature_job("IssuesEvent_ratio")
IssueCommentEvent_ratio = _feature_job("IssueCommentEvent_ratio")
PullRequestEvent_ratio = _feature_job("PullRequestEvent_ratio")
PushEvent_ratio = _feature_job("PushEvent_ratio")
WatchEvent_ratio = _feature_job("WatchEvent_ratio")
ForkEvent_ratio = _feature_job("ForkEvent_ratio")
dominant_event_type = _feature_job("dominant_event_type")
dominant_event_ratio = _feature_job("dominant_event_ratio")
event_type_entropy = _feature_job("event_type_entropy")
has_IssuesEvent = _feature_job("has_IssuesEvent")
has_PullRequestEvent = _feature_job("has_PullRequestEvent")
has_IssueCommentEvent = _feature_job("has_IssueCommentEvent")
recent_event_density = _feature_job("recent_event_density")
num_deployments = _feature_job("num_deployments")
has_deployments = _feature_job("has_deployments")
num_unique_refs = _feature_job("num_unique_refs")
tag_based_deployment_ratio = _feature_job("tag_based_deployment_ratio")
deployment_recency_days = _feature_job("deployment_recency_days")
stargazers_count = _feature_job("stargazers_count")
subscribers_count = _feature_job("subscribers_count")
subscribers_to_stars_ratio = _feature_job("subscribers_to_stars_ratio")

"""Output columns and types of the named jobs: the published interface."""

from __future__ import annotations

import pytest

from repolens import jobs

SCHEMAS = {
    "contributor_features": "repo_id bigint, num_contributors bigint, total_contributions bigint, "
                            "top1_contribution_share double, top5_contribution_share double, "
                            "contribution_gini double, median_contributions double",
    "language_groups": "repo_id bigint, language string, code_size bigint, role string, kind string",
    "language_mix_features": "repo_id bigint, primary_language_ratio double, top2_ratio double, "
                             "top3_ratio double, entropy double, minor_lang_ratio double, "
                             "is_monolingual boolean",
    "language_group_ratios": "repo_id bigint, infra_ratio double, markup_ratio double, compiled_ratio double",
    "tag_release_ratios": "repo_id bigint, num_tags bigint, stable_tag_ratio double, "
                          "prerelease_tag_ratio double, semver_tag_ratio double",
    "tag_latest_and_versions": "repo_id bigint, latest_tag_is_stable boolean, latest_tag_is_prerelease boolean, "
                               "num_major_versions bigint, num_minor_versions bigint",
    "event_type_ratios": "repo_id bigint, num_events bigint, IssuesEvent_ratio double, "
                         "IssueCommentEvent_ratio double, PullRequestEvent_ratio double, PushEvent_ratio double, "
                         "WatchEvent_ratio double, ForkEvent_ratio double, has_IssuesEvent int, "
                         "has_PullRequestEvent int, has_IssueCommentEvent int",
    "event_dominance": "repo_id bigint, num_unique_event_types bigint, dominant_event_type string, "
                       "dominant_event_ratio double, event_type_entropy double",
    "event_density": "repo_id bigint, recent_event_density double, events_per_day double",
    "deployment_features": "repo_id bigint, num_deployments bigint, has_deployments int, num_unique_refs bigint, "
                           "tag_based_deployment_ratio double, deployment_recency_days bigint",
    "popularity_features": "repo_id bigint, stargazers_count bigint, subscribers_count bigint, "
                           "subscribers_to_stars_ratio double",
    "repo_scan": "repo_id bigint, full_name string, root_url string, first_requested_at timestamp, "
                 "n_requests bigint",
    "fetch_repo_roots": "repo_id bigint, root_url string, fetch_status string, status_code int, "
                        "error_type string, fetched_at timestamp",
    "fetch_endpoint_lists": "repo_id bigint, endpoint string, url string, fetch_status string, "
                            "status_code int, error_type string, n_pages bigint",
    "select_keys": "repo_id bigint, rank int, key string, dtype string, value string",
    "merge_fields": "repo_id bigint, position int, key string, is_url boolean, value string",
    "field_counts": "repo_id bigint, n_non_url bigint, n_url bigint",
    "flatten_objects": "repo_id bigint, ord array<int>, path string, key string, dtype string, depth int",
    "flatten_arrays": "url string, page int, idx int, path string, dtype string",
    "expand_links": "repo_id bigint, path string, dtype string, example_value string, fetch_status string, "
                    "depth int, n_children bigint",
    "dedup_links": "url string, n_repos bigint, first_repo_id bigint",
    "daily_event_activity": "repo_id bigint, day date, n_events bigint, n_actors bigint, n_pushes bigint",
    "contributor_reach": "contributor_id bigint, n_repos bigint, total_contributions bigint, is_bot boolean",
    "shared_contributor_pairs": "repo_a bigint, repo_b bigint, n_shared bigint",
    "approx_distinct_contributors": "est_accounts bigint, est_bot_accounts bigint",
    "approx_contribution_median": "repo_id bigint, approx_median bigint, n_contributors bigint",
    "approx_star_quantiles": "q double, value bigint, n_repos bigint",
    "approx_top_event_actors": "actor_login string, est_events bigint",
}


@pytest.mark.parametrize("name", sorted(SCHEMAS))
def test_output_schema(spark, sf0001, name):
    from pyspark.sql.types import _parse_datatype_string
    want = _parse_datatype_string(SCHEMAS[name])
    got = getattr(jobs, name)(spark, sf0001).schema
    assert [(f.name, f.dataType) for f in got.fields] == [(f.name, f.dataType) for f in want.fields]

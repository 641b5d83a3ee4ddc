"""Feature families against independent DuckDB formulas, on the regular
tables and on the odd-row copy (nulls, repeats, repeated keys)."""

from __future__ import annotations

import pytest

from repolens import jobs
from repolens.plans import contributors, deployments, events, languages, root, tags
from tests.compare import assert_same

CASES = [
    ("contributor_features", contributors.CONTRIBUTOR_FEATURES_SQL, ["repo_id"]),
    ("bot_contribution_share", contributors.BOT_CONTRIBUTION_SHARE_SQL, ["repo_id"]),
    ("key_people", contributors.KEY_PEOPLE_SQL, ["repo_id"]),
    ("language_groups", languages.LANGUAGE_GROUPS_SQL, ["repo_id", "language"]),
    ("language_mix_features", languages.LANGUAGE_MIX_FEATURES_SQL, ["repo_id"]),
    ("language_group_ratios", languages.LANGUAGE_GROUP_RATIOS_SQL, ["repo_id"]),
    ("tag_release_ratios", tags.TAG_RELEASE_RATIOS_SQL, ["repo_id"]),
    ("tag_latest_and_versions", tags.TAG_LATEST_AND_VERSIONS_SQL, ["repo_id"]),
    ("event_type_ratios", events.EVENT_TYPE_RATIOS_SQL, ["repo_id"]),
    ("event_dominance", events.EVENT_DOMINANCE_SQL, ["repo_id"]),
    ("event_density", events.EVENT_DENSITY_SQL, ["repo_id"]),
    ("deployment_features", deployments.DEPLOYMENT_FEATURES_SQL, ["repo_id"]),
    ("popularity_features", root.POPULARITY_FEATURES_SQL, ["repo_id"]),
    ("root_features", root.ROOT_FEATURES_SQL, ["repo_id"]),
]


@pytest.mark.parametrize("name,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, sql, key):
    assert assert_same(getattr(jobs, name)(spark, sf001), sql, sf001, key) > 0


@pytest.mark.parametrize("name,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, name, sql, key):
    assert_same(getattr(jobs, name)(spark, odd_dir), sql, odd_dir, key)

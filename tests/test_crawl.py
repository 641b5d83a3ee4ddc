"""Crawl replay and root-entry queries against DuckDB over the same tables."""

from __future__ import annotations

import pytest

from repolens import jobs
from repolens.operators import fields
from repolens.sources import responses
from tests.compare import assert_same

R = responses.RESPONSES_CTE
E = responses.RESPONSES_CTE + fields.ENTRIES_CTE

CASES = [
    ("repo_scan", responses.REPO_SCAN_SQL, ["repo_id"]),
    ("fetch_repo_roots", responses.FETCH_REPO_ROOTS_SQL, ["repo_id"]),
    ("fetch_endpoint_lists", responses.FETCH_ENDPOINT_LISTS_SQL, ["repo_id", "endpoint"]),
    ("select_keys", E + fields.SELECT_KEYS_SQL, ["repo_id", "key"]),
    ("select_nested_keys", R + fields.SELECT_NESTED_KEYS_SQL, ["repo_id"]),
    ("non_url_fields", E + fields.NON_URL_FIELDS_SQL, ["repo_id", "key"]),
    ("url_fields", E + fields.URL_FIELDS_SQL, ["repo_id", "key"]),
    ("merge_fields", E + fields.MERGE_FIELDS_SQL, ["repo_id", "position"]),
    ("field_counts", E + fields.FIELD_COUNTS_SQL, ["repo_id"]),
    ("is_api_url", E + fields.IS_API_URL_SQL, ["repo_id", "key"]),
    ("is_template_url", E + fields.IS_TEMPLATE_URL_SQL, ["repo_id", "key"]),
    ("describe_values", E + fields.DESCRIBE_VALUES_SQL, ["repo_id", "key"]),
    ("drop_paths", E + fields.DROP_PATHS_SQL, ["repo_id", "key"]),
]


@pytest.mark.parametrize("name,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, sql, key):
    assert assert_same(getattr(jobs, name)(spark, sf001), sql, sf001, key) > 0


@pytest.mark.parametrize("name,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, name, sql, key):
    assert_same(getattr(jobs, name)(spark, odd_dir), sql, odd_dir, key)

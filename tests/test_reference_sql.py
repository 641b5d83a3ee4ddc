"""Decoding, link, flattening, snapshot and activity queries against the
DuckDB reference SQL that sits beside their code."""

from __future__ import annotations

import pytest

from repolens import jobs
from repolens.operators import fields, flatten, walk
from repolens.plans import activity, snapshot
from repolens.sources import decode, responses
from tests.compare import assert_same

R = responses.RESPONSES_CTE
RR = responses.RESPONSES_CTE.replace("WITH", "WITH RECURSIVE", 1)
E = responses.RESPONSES_CTE + fields.ENTRIES_CTE

CASES = [
    ("validate_responses", responses.VALIDATE_RESPONSES_SQL, ["url", "page", "fetched_at"]),
    ("endpoint_failure_rates", responses.ENDPOINT_FAILURE_RATES_SQL, ["endpoint"]),
    ("decode_repo_roots", R + decode.DECODE_REPO_ROOTS_SQL, ["repo_id"]),
    ("decode_contributor_pages", R + decode.DECODE_CONTRIBUTOR_PAGES_SQL, ["repo_id", "pos"]),
    ("decode_language_maps", R + decode.DECODE_LANGUAGE_MAPS_SQL, ["repo_id", "language"]),
    ("decode_tag_pages", R + decode.DECODE_TAG_PAGES_SQL, ["repo_id", "pos"]),
    ("decode_event_pages", R + decode.DECODE_EVENT_PAGES_SQL, ["repo_id", "pos"]),
    ("decode_deployment_pages", R + decode.DECODE_DEPLOYMENT_PAGES_SQL, ["repo_id", "pos"]),
    ("link_frontier", E + walk.LINK_FRONTIER_SQL, ["repo_id", "path"]),
    ("dedup_links", R + walk.DEDUP_LINKS_SQL, ["url"]),
    ("expand_links", E + walk.EXPAND_LINKS_SQL, ["repo_id", "path"]),
    ("http_errors", E + walk.HTTP_ERRORS_SQL, ["repo_id", "path"]),
    ("other_errors", E + walk.OTHER_ERRORS_SQL, ["repo_id", "path"]),
    ("flatten_objects", RR + flatten.FLATTEN_OBJECTS_SQL, ["repo_id", "ord"]),
    ("flatten_to_depth", RR + flatten.FLATTEN_TO_DEPTH_SQL, ["repo_id", "ord"]),
    ("flatten_arrays", flatten.FLATTEN_ARRAYS_SQL, ["url", "page", "idx"]),
    ("dedup_repo_snapshot", snapshot.DEDUP_REPO_SNAPSHOT_SQL, ["repo_id"]),
    ("dedup_event_log", snapshot.DEDUP_EVENT_LOG_SQL, ["event_id"]),
    ("refresh_repo_snapshot", R + snapshot.REFRESH_REPO_SNAPSHOT_SQL, ["repo_id"]),
    ("upsert_contributor_lists", R + snapshot.UPSERT_CONTRIBUTOR_LISTS_SQL, ["repo_id", "pos"]),
    ("daily_event_activity", activity.DAILY_EVENT_ACTIVITY_SQL, ["repo_id", "day"]),
    ("contributor_reach", activity.CONTRIBUTOR_REACH_SQL, ["contributor_id"]),
    ("star_surges", activity.STAR_SURGES_SQL, ["repo_id", "day"]),
    ("language_ecosystem_summary", activity.LANGUAGE_ECOSYSTEM_SUMMARY_SQL, ["language"]),
]


@pytest.mark.parametrize("name,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, sql, key):
    assert_same(getattr(jobs, name)(spark, sf001), sql, sf001, key)

"""Indicators and the API profile against plain counting."""

from __future__ import annotations

import json
from collections import Counter, defaultdict

import pytest

from repolens import jobs
from repolens.plans.api_schema import profile_api_schema
from repolens.sources.responses import with_validity

FEATURES = [(1, True, False, 5, 0.1), (2, True, False, 5, None), (3, False, True, 3, 0.1000000001), (4, False, True, 5, 0.3), (5, False, False, 9, None)]


@pytest.fixture(scope="module")
def features(spark):
    return spark.createDataFrame(FEATURES, "repo_id long, archived boolean, has_x boolean, stars int, share double")


def test_job_results_agree_with_the_laws(spark, sf0001):
    strength = jobs.health_indicator_strength(spark, sf0001).collect()
    assert len(strength) > 50 and all(r.auc is None or 0 <= r.auc <= 1 for r in strength)


def test_profile_counts_every_value(spark):
    api = "https://api.codehub.example"
    bodies = {f"{api}/repos/a/b": '{"id": 1, "owner": {"login": "x"}, "topics": ["p", null, 1.5]}', f"{api}/repos/a/c": '{"id": "1", "topics": []}',
              f"{api}/repos/a/b/tags": '[{"commit": {"sha": "s"}}, {"commit": {"sha": null}}]', f"{api}/users/x": "null", f"{api}/x": "true"}
    names = dict(zip(bodies, ["repo", "repo", "tags", "user", "other"]))
    values, responses = Counter(), defaultdict(set)

    def visit(url, path, value):
        key = (names[url], path, type(value).__name__)
        values[key] += 1
        responses[key].add(url)
        for k, v in value.items() if isinstance(value, dict) else []:
            visit(url, f"{path}.{k}", v)
        for v in value if isinstance(value, list) else []:
            visit(url, f"{path}[]", v)
    for url, body in bodies.items():
        visit(url, "$", json.loads(body))
    rows = spark.createDataFrame([(u, 1, 200, b, None, None, None) for u, b in bodies.items()],
                                 "url string, page int, status_code int, body string, error_type string, error_message string, fetched_at timestamp")
    found = {tuple(r)[:3]: tuple(r)[3:] for r in profile_api_schema(with_validity(rows)).collect()}
    assert found == {k: (n, len(responses[k])) for k, n in values.items()}

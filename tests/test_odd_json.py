"""Bodies and payloads that repeat keys or go on after their value, made up
for these tests."""

from __future__ import annotations

import datetime as dt

import pytest

from repolens import jobs

API = "https://api.codehub.example/repos/a/b"
AT = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)
ROOT = ('{"full_name": "old", "size": 1, "owner": {"login": "x", "login": "y", "type": 7}, "size": "2", "full_name": "a/b", '
        f'"tags_url": "{API}/nothing", "tags_url": "{API}/tags", "archived": true, "stargazers_count": 5}}')


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("json"))
    responses = [(API, ROOT, 0), (API, '{"full_name": "cut"} and more', -1), (f"{API}/languages", '{"C": 1, "Go": 2, "C": 30}', 0),
                 (f"{API}/tags", '[{"name": "v1", "name": "v2"}]', 0)]
    schema = "url string, page int, status_code int, body string, error_type string, error_message string, fetched_at timestamp"
    spark.createDataFrame([(u, 1, 200, b, None, None, AT + dt.timedelta(days=d)) for u, b, d in responses], schema).write.parquet(f"{path}/api_responses.parquet")
    spark.createDataFrame([(1, 9, "a/b", AT)], "request_id long, repo_id long, full_name string, requested_at timestamp").write.parquet(f"{path}/crawl_requests.parquet")
    jobs._t(spark, path, "crawl_requests")
    spark.createDataFrame([], "repo_id long, full_name string, archived boolean, stargazers_count long, forks_count long, "
                              "open_issues_count long, fetched_at timestamp").write.parquet(f"{path}/repos.parquet")
    events = [("1", '{"action": "opened", "number": 4}', 0), ("2", '{"action": "closed", "number": 4} trailing', 1), ("3", '{"action": "closed", "number": 4}', 2),
              ("4", '{"action": "opened", "number": 5} x', 0)]
    spark.createDataFrame([(i, 9, "IssuesEvent", "u", AT + dt.timedelta(hours=h), AT, p) for i, p, h in events],
                          "event_id string, repo_id long, type string, actor_login string, created_at timestamp, received_at timestamp, payload string"
                          ).write.parquet(f"{path}/repo_events.parquet")
    return path


def test_last_value_of_a_repeated_key_counts(spark, folder):
    keys = {r.key: (r.dtype, r.value) for r in jobs.select_keys(spark, folder).collect()}
    assert keys["size"] == ("str", "2") and jobs.select_keys(spark, folder).count() == len(keys)
    flat = [(r.path, r.dtype) for r in jobs.flatten_objects(spark, folder).orderBy("ord").collect()]
    assert flat == [("full_name", "str"), ("size", "str"), ("owner", "dict"), ("owner.login", "str"), ("owner.type", "int"), ("tags_url", "str"),
                    ("archived", "bool"), ("stargazers_count", "int")]
    assert {(r.language, r.code_size) for r in jobs.decode_language_maps(spark, folder).collect()} == {("C", 30), ("Go", 2)}
    profile = {(r.endpoint, r.path, r.dtype): r.n_values for r in jobs.profile_api_schema(spark, folder).collect()}
    assert profile["tags", "$[].name", "str"] == 1 and profile["languages", "$.C", "int"] == 1 and ("repo", "$.size", "int") not in profile
    counts = jobs.field_counts(spark, folder).first()
    assert counts.n_url + counts.n_non_url == len(keys)
    assert [r.url for r in jobs.link_frontier(spark, folder).collect()] == [f"{API}/tags"]
    assert jobs.http_errors(spark, folder).isEmpty() and jobs.other_errors(spark, folder).isEmpty()


def test_text_after_a_value_makes_it_no_json(spark, folder):
    history = jobs.repo_history(spark, folder).collect()
    assert [(r.full_name, r.n_reads) for r in history] == [("a/b", 1)]
    found = jobs.issue_turnaround(spark, folder).first()
    assert (found.n_items, found.n_closed, found.median_hours_to_close) == (1, 1, 2.0)


def test_history_of_the_same_reads_is_kept_once(spark, folder):
    assert jobs.repo_history(spark, folder).inputFiles() == jobs.repo_history(spark, folder).inputFiles()

"""The link walk on a small hand-traced document.

The document, URLs and responses below are made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from repolens.operators.flatten import top_level
from repolens.operators.walk import walk
from repolens.sources.responses import effective_responses

API = "https://api.codehub.example"

DOC = ('{"n": 1, "owner": {"login": "a", "url": "API/u"}, "langs": "API/l", "again": "API/l", '
       '"tpl": "API/c{/sha}", "gone": "API/x", "items": "API/i", "nil": "API/z", "topics": ["t", null]}'
       ).replace("API", API)

T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
RESPONSES = [
    (f"{API}/l", 1, 200, '{"Go":3,"C++":1}', None, None, T0),
    (f"{API}/i", 1, 200, '[{"id":1}]', None, None, T0),
    (f"{API}/z", 1, 200, "null", None, None, T0),
    (f"{API}/u", 1, 200, '{"k":1.0}', None, None, T0),
    # an earlier failure that a later fetch replaced
    (f"{API}/l", 1, 502, None, "HTTPError", "HTTPError: 502", T0 - dt.timedelta(hours=1)),
    (f"{API}/x", 1, 404, None, "HTTPError", "HTTPError: 404 Client Error: Not Found", T0),
]

DEPTH1 = [
    ("n", "int", 0, None), ("owner", "dict", 0, None), ("owner.login", "str", 1, None),
    ("owner.url", "str", 1, None), ("langs", "str", 0, None),
    ("langs.__api_fetch__", "dict", 0, "success"), ("langs.__api__.Go", "int", 1, None),
    ("langs.__api__.C++", "int", 1, None), ("again", "str", 0, None), ("tpl", "str", 0, None),
    ("gone", "str", 0, None), ("gone.__api_error__", "error", 0, "failed"),
    ("items", "str", 0, None), ("items.__api_fetch__", "list", 0, "success"),
    ("items.__api__[0]", "dict", 1, None), ("nil", "str", 0, None),
    ("nil.__api_fetch__", "NoneType", 0, "success"), ("topics", "list", 0, None),
    ("topics[0]", "str", 1, None), ("topics[1]", "NoneType", 1, None),
]


@pytest.fixture(scope="module")
def inputs(spark):
    docs = spark.createDataFrame([(7, DOC)], "repo_id bigint, body string")
    responses = spark.createDataFrame(
        RESPONSES, "url string, page int, status_code int, body string, error_type string, "
                   "error_message string, fetched_at timestamp")
    return top_level(docs, ["repo_id"]), effective_responses(responses)


def _run(inputs, depth):
    level0, eff = inputs
    w = walk(level0, eff, max_depth=depth)
    rows = w.rows.orderBy("ord").collect()
    return rows, w.errors.collect()


def test_depth_one_matches_hand_trace(inputs):
    rows, errors = _run(inputs, 1)
    assert [(r.path, r.dtype, r.depth, r.fetch_status) for r in rows] == DEPTH1
    by_path = {r.path: r for r in rows}
    assert by_path["topics[1]"].example_value == "None"
    assert by_path["langs.__api_fetch__"].example_value == f"{API}/l"
    assert by_path["gone.__api_error__"].error_message.startswith("HTTPError: 404")
    assert [(e.path, e.url, e.error_type, e.depth) for e in errors] == [("gone", f"{API}/x", "HTTPError", 0)]


def test_depth_zero_fetches_nothing(inputs):
    rows, errors = _run(inputs, 0)
    assert len(rows) == 9 and not errors
    assert all(r.depth == 0 for r in rows)


def test_depth_two_follows_nested_links(inputs):
    rows, _ = _run(inputs, 2)
    assert len(rows) == 23
    extra = {(r.path, r.dtype, r.depth) for r in rows} - {(p, d, k) for p, d, k, _ in DEPTH1}
    assert extra == {("owner.url.__api_fetch__", "dict", 1), ("owner.url.__api__.k", "float", 2),
                     ("items.__api__[0].id", "int", 2)}


def test_missing_and_undecodable_responses_are_errors(spark):
    doc = spark.createDataFrame(
        [(1, '{"a": "%s/m", "b": "%s/bad", "c": "%s/t"}' % (API, API, API))], "repo_id bigint, body string")
    responses = spark.createDataFrame(
        [(f"{API}/bad", 1, 200, '{"cut": ', None, None, T0),
         (f"{API}/t", 1, None, None, "ReadTimeout", "timed out", T0)],
        "url string, page int, status_code int, body string, error_type string, "
        "error_message string, fetched_at timestamp")
    w = walk(top_level(doc, ["repo_id"]), effective_responses(responses), max_depth=1)
    errs = {e.path: (e.error_type, e.error_message) for e in w.errors.collect()}
    assert errs["a"][0] == "MissingResponse" and errs["a"][1].startswith("MissingResponse: ")
    assert errs["b"][0] == "JSONDecodeError"
    assert errs["c"] == ("ReadTimeout", "ReadTimeout: timed out")
    markers = w.rows.filter(F.col("fetch_status") == "failed").count()
    assert markers == 3


def test_shared_url_is_fetched_for_each_repository(spark, inputs):
    _, eff = inputs
    docs = spark.createDataFrame([(1, '{"a": "%s/l"}' % API), (2, '{"b": "%s/l"}' % API)],
                                 "repo_id bigint, body string")
    rows = walk(top_level(docs, ["repo_id"]), eff, max_depth=1).rows
    assert rows.filter(F.col("key") == "__api_fetch__").count() == 2


def test_walk_resumes_from_stored_levels(spark, inputs, tmp_path):
    level0, eff = inputs
    store = str(tmp_path / "walk")
    # a first run that stops after level 0 leaves that level stored
    walk(level0, eff, max_depth=0, store=store).rows.count()
    stored0 = spark.read.parquet(f"{store}/level=0/nodes").count()
    # the resumed run reuses level 0 as stored, even when handed other input
    other = level0.limit(0)
    resumed = walk(other, eff, max_depth=1, store=store).rows.orderBy("ord").collect()
    assert stored0 == 9
    assert [(r.path, r.dtype, r.depth, r.fetch_status) for r in resumed] == DEPTH1

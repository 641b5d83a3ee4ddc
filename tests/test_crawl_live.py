"""The live crawl through an in-process transport; no network is used."""

from __future__ import annotations

import json
import urllib.request

import pytest

from repolens import jobs
from repolens.sources.responses import effective_responses
from repolens.sources.tables import read_table

API = "https://api.codehub.example"


@pytest.fixture(scope="module")
def stored(spark, sf0001):
    """Stored pages of the test tables, as a transport serves them. One list
    is made longer than a page for the test."""
    rows = effective_responses(read_table(spark, sf0001, "api_responses")).collect()
    pages = {(r.url, r.page): (r.status_code, r.body) for r in rows}
    url = next(r.url for r in rows if r.url.endswith("/contributors") and r.valid and json.loads(r.body))
    people = json.loads(pages[url, 1][1])
    many = [dict(people[0], id=10_000 + i, login=f"made-up-{i}", contributions=1 + i % 7) for i in range(150)]
    return pages | {(url, 1): (200, json.dumps(many[:100])), (url, 2): (200, json.dumps(many[100:]))}


def test_crawl_gives_the_same_health_table_as_replay(spark, sf0001, stored, tmp_path):
    def transport(url, headers, timeout):
        base, _, query = url.partition("?")
        page = int(query.rpartition("page=")[2]) if query else 1
        status, body = stored.get((base, page), (404, None))
        if status is None:
            raise ConnectionError("connection reset by peer")
        return status, body

    live = jobs.crawl_repo_health(spark, sf0001, transport=transport, pause_seconds=0)
    at = jobs._t(spark, sf0001, "api_responses").agg({"fetched_at": "max"}).first()[0]
    rows = [(u, p, s, b if s == 200 else None, None if s == 200 else "HTTPError", None, at) for (u, p), (s, b) in stored.items() if s]
    schema = "url string, page int, status_code int, body string, error_type string, error_message string, fetched_at timestamp"
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "api_responses.parquet"))
    for name in ("crawl_requests", "language_groups"):
        read_table(spark, sf0001, name).write.parquet(str(tmp_path / f"{name}.parquet"))
    replay = jobs.collect_repo_health(spark, str(tmp_path))
    same = [c for c in live.columns if "fetch" not in c]
    got = {r.repo_id: r for r in live.select(*same).collect()}
    want = {r.repo_id: r for r in replay.select(*same).collect()}
    assert got == want and len(got) > 5
    assert any(r.num_contributors == 150 for r in got.values())


def test_failures_become_rows(spark, sf0001):
    def down(url, headers, timeout):
        raise ConnectionError("no route")
    rows = jobs.fetch_urls(spark, sf0001, transport=down, pause_seconds=0).collect()
    assert rows and all(r.status_code is None and r.error_type == "ConnectionError" for r in rows)

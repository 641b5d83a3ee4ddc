"""The link-following crawl and the polite re-crawl, through in-process
transports; no network is used."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from repolens import jobs
from repolens.functions.patterns import API_ROOT
from repolens.operators import fields, walk
from repolens.operators.walk import LINK_KEYS
from repolens.sources import frontier
from repolens.sources import responses as rs

NOW = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)


def is_link(value) -> bool:
    return isinstance(value, str) and value.startswith(API_ROOT) and not ("{" in value and "}" in value)


def strings(value):
    for child in value.values() if isinstance(value, dict) else value if isinstance(value, list) else ():
        yield from strings(child)
    if isinstance(value, str):
        yield value


@pytest.fixture(scope="module")
def served(spark, sf0001) -> dict:
    """Latest stored first page of every URL."""
    return {r.url: r for r in rs.effective_responses(jobs._t(spark, sf0001, "api_responses")).filter("page = 1").collect()}


def test_links_are_found_at_any_depth_and_in_any_spelling(spark):
    tricky = {"a": [f"{API_ROOT}x?q=\"1\"&é=\\", {f"{API_ROOT}key": f"{API_ROOT}value"}], "b": f"see \"{API_ROOT}quoted\", \"{API_ROOT}again\"",
              "c": f"{API_ROOT}{{template}}", "d": [[f"{API_ROOT}only{{open"]], "e": None, "f": f"{API_ROOT}x,\"{API_ROOT}y\""}
    bodies = [json.dumps(tricky), json.dumps(tricky, indent=2).replace("/", "\\/"), json.dumps(f"{API_ROOT}alone"), "[]", "cut {", None]
    rows = spark.createDataFrame(list(enumerate(bodies)), "i int, body string").select("i", frontier.links_in(frontier.F.col("body")).alias("links"))
    found = {r.i: None if r.links is None else set(r.links) for r in rows.collect()}
    expected = {s for s in strings(tricky) if is_link(s)}
    assert len(expected) == 4 and found == {0: expected, 1: expected, 2: {f"{API_ROOT}alone"}, 3: set(), 4: None, 5: None}


def plain_crawl(start: set, served: dict) -> dict:
    found, urls = {}, start
    for number in range(4):
        urls, links = {u for u in urls if u not in found}, set()
        for url in urls:
            r = served.get(url)
            good = bool(r and r.valid)
            found[url] = (number, "pending" if number == 3 else "fetched" if good else "failed")
            if good:
                body = json.loads(r.body)
                links |= {body.get(k) for k in LINK_KEYS if is_link(body.get(k))} if number == 0 else {s for s in strings(body) if is_link(s)}
        urls = links
    return found


def test_stored_versions_answer_one_after_the_other(spark, sf0001):
    book = {r.url: r for r in jobs.polite_recrawl(spark, sf0001).collect()}
    stored = {}
    for r in jobs._t(spark, sf0001, "api_responses").filter("page = 1").select("url", "status_code", "fetched_at").distinct().orderBy("fetched_at").collect():
        stored.setdefault(r.url, []).append(r)
    for url, row in book.items():
        good = [r for r in stored.get(url, [])[:row.n_requests] if r.status_code == 200]
        assert row.state == ("unchanged" if good else "failed" if row.retry_at is None else "waiting")
        assert (row.body_at is not None) == bool(good)

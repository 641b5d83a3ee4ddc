"""Decoding list pages: numbering across pages, non-object elements, wrong
types and refetches. All rows are made up for the test."""

from __future__ import annotations

import datetime as dt

from repolens.sources.decode import decode_contributor_pages, decode_language_maps, decode_repo_roots
from repolens.sources.responses import effective_responses, repo_scan, root_documents

API = "https://api.codehub.example"
T = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)
SCHEMA = ("url string, page int, status_code int, body string, error_type string, "
          "error_message string, fetched_at timestamp")


def _inputs(spark, rows):
    requests = spark.createDataFrame([(1, 7, "o/r", T)], "request_id bigint, repo_id bigint, "
                                                         "full_name string, requested_at timestamp")
    root = (f"{API}/repos/o/r", 1, 200, '{"id": 70, "full_name": "o/r", "size": "12", '
                                        '"fork": false, "created_at": "2020-01-02T03:04:05Z"}', None, None, T)
    return repo_scan(requests), effective_responses(spark.createDataFrame([root] + rows, SCHEMA))


def test_positions_run_across_pages(spark):
    url = f"{API}/repos/o/r/contributors"
    scan, eff = _inputs(spark, [
        (url, 1, 200, '[{"id": 1, "login": "a", "type": "User", "contributions": 5}, 3, '
                      '{"id": 2, "contributions": null}]', None, None, T),
        (url, 2, 200, '[{"id": 3, "login": "c", "type": "Bot", "contributions": 1}]', None, None, T),
        (url, 3, 502, None, "HTTPError", "HTTPError: 502", T),
        # a later refetch of page 2 replaces the earlier one
        (url, 2, 200, '[{"id": 4, "login": "d"}]', None, None, T + dt.timedelta(hours=1)),
    ])
    rows = [(r.pos, r.contributor_id, r.login, r.contributions)
            for r in decode_contributor_pages(scan, eff).orderBy("pos").collect()]
    assert rows == [(0, 1, "a", 5), (2, 2, None, None), (3, 4, "d", None)]


def test_language_sizes_and_wrong_types(spark):
    url = f"{API}/repos/o/r/languages"
    scan, eff = _inputs(spark, [(url, 1, 200, '{"Go Template": 10, "C": 1.5, "Ünï": 3}', None, None, T)])
    got = {r.language: r.code_size for r in decode_language_maps(scan, eff).collect()}
    assert got == {"Go Template": 10, "C": None, "Ünï": 3}


def test_root_record_types(spark):
    scan, eff = _inputs(spark, [])
    r = decode_repo_roots(root_documents(scan, eff)).collect()[0]
    assert (r.repo_id, r.full_name, r.size, r.fork) == (70, "o/r", None, False)
    assert r.created_at == dt.datetime(2020, 1, 2, 3, 4, 5)


def test_page_offsets_match_running_sum(spark):
    from repolens.sources.decode import page_offsets
    # made-up element counts for 3 repositories with up to 40 pages each
    rows = [(r, p, (r * 7 + p * 3) % 5) for r in range(3) for p in range(1, 41) if (r + p) % 6]
    got = {(r.repo_id, r.page): r.offset for r in
           page_offsets(spark.createDataFrame(rows, "repo_id bigint, page int, n int"), block=4).collect()}
    want, run = {}, {}
    for r, p, n in sorted(rows):
        want[(r, p)] = run.get(r, 0)
        run[r] = run.get(r, 0) + n
    assert got == want

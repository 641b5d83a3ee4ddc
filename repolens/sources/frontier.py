"""A crawl that follows links from document to document.

The crawl keeps its frontier: each round is a stored table of URLs that no
earlier round has, and the responses to it are stored in batches. What is
stored is never requested again, so a stopped crawl goes on with the first
batch that is missing. Only requests of a batch that was under way are repeated;
``batch_urls`` bounds them.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repolens.functions.json import is_valid_json
from repolens.functions.patterns import API_ROOT
from repolens.operators import fields, walk
from repolens.session import store_once
from repolens.sources.http import RESPONSE_SCHEMA, fetch_replay
from repolens.sources.responses import RESPONSE_COLUMNS, repo_scan, with_validity
from repolens.sources.tables import latest_by

# Answers a table of URLs with a row of RESPONSE_SCHEMA for each.
Fetch = Callable[[DataFrame], DataFrame]


def links_in(body: Column, api_root: str = API_ROOT) -> Column:
    """Every string value in a JSON text, at any depth, that is a link to
    follow. NULL for a text that is not JSON.

    Written anew by Spark, the text has no spaces between its parts, so a
    value's opening quote follows a colon, a comma or a bracket. Inside a
    string a quote always follows a backslash."""
    plain = F.to_json(F.when(is_valid_json(body), F.try_parse_json(body)))
    value = rf'(?:^|(?<=[:,\[]))("\Q{api_root}\E(?:[^"\\]|\\.)*+")(?!:)'
    quoted = F.regexp_extract_all(plain, F.lit(value), F.lit(1))
    read = F.from_json(F.concat(F.lit("["), F.array_join(quoted, ","), F.lit("]")), "array<string>")
    return F.filter(F.array_distinct(read), lambda url: ~(url.contains("{") & url.contains("}")))


def document_links(responses: DataFrame) -> DataFrame:
    """``(url)``: links found in fetched documents."""
    return responses.filter("status_code = 200").select(F.explode(links_in(F.col("body"))).alias("url"))


def record_links(scan: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Finds the lists that a repository's selected record links to."""
    def find(responses: DataFrame) -> DataFrame:
        documents = with_validity(responses).filter("body_type = 'dict'").select(F.col("url").alias("root_url"), "body", "body_type")
        return walk.root_links(fields.selected_entries(scan.select("repo_id", "root_url").join(documents, "root_url"))).select("url")
    return find


def crawl_links(start: DataFrame, fetch: Fetch, find: list[Callable[[DataFrame], DataFrame]], folder: str,
                batch_urls: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Request the URLs in ``start``, then the links that ``find[0]`` sees in
    the responses, then those of ``find[1]``, and so on. The links that the
    last one finds are recorded, not requested.

    Returns the frontier ``(url, round, state)`` and all responses. ``state``
    is ``fetched`` for a JSON document with status 200, ``pending`` for the
    last round and else ``failed``; a failure does not stop the crawl. A URL
    belongs to the first round that has it and is requested once, whatever
    number of documents link to it. Everything is kept under ``folder``; a
    crawl with the same folder goes on where the last one stopped.
    """
    spark = start.sparkSession
    rounds, answers = [store_once(start.select("url").filter("url IS NOT NULL").distinct(), f"{folder}/frontier/round=0")], []
    for number, links in enumerate(find):
        urls = rounds[-1]
        batches = max(1, -(-urls.count() // batch_urls)) if batch_urls else 1
        for batch in range(batches):
            part = urls.filter(F.pmod(F.xxhash64("url"), F.lit(batches)) == batch)
            answers.append(store_once(fetch(part).select(*RESPONSE_COLUMNS), f"{folder}/responses/round={number}/batch={batch}"))
        seen = reduce(DataFrame.unionByName, rounds)
        found = links(reduce(DataFrame.unionByName, answers[-batches:])).distinct()
        rounds.append(store_once(found.join(seen, "url", "left_anti"), f"{folder}/frontier/round={number + 1}"))
    responses = reduce(DataFrame.unionByName, answers) if answers else spark.createDataFrame([], RESPONSE_SCHEMA)
    outcome = with_validity(responses).filter("page = 1").select("url", F.when(F.col("valid"), "fetched").otherwise("failed").alias("state"))
    asked = reduce(DataFrame.unionByName, [urls.withColumn("round", F.lit(n)) for n, urls in enumerate(rounds)])
    frontier = asked.join(outcome, "url", "left").select(
        "url", "round", F.when(F.col("round") == len(find), "pending").otherwise(F.coalesce("state", F.lit("failed"))).alias("state"))
    return frontier, responses


def stored_answers(api_responses: DataFrame) -> Fetch:
    """Answers requests from stored responses, the latest one of each URL."""
    def fetch(urls: DataFrame) -> DataFrame:
        wanted = api_responses.filter("page = 1").select(*RESPONSE_COLUMNS).join(urls, "url", "left_semi")
        return fetch_replay(urls, latest_by(wanted, ["url", "page"], "fetched_at"))
    return fetch


def live_walk(crawl_requests: DataFrame, fetch: Fetch, folder: str, batch_urls: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Crawl requested repositories: their root documents, the lists these link
    to, and everything that the lists link to. See :func:`crawl_links`."""
    scan = repo_scan(crawl_requests)
    return crawl_links(scan.select(F.col("root_url").alias("url")), fetch, [record_links(scan), document_links, document_links],
                       folder, batch_urls)

"""Crawl requested repositories over HTTP: root documents first, then the
lists that each one links to, page by page. Every stage is stored before the
next one reads it, so nothing is requested twice."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repolens.sources import responses as rs
from repolens.sources.http import fetch_live

PER_PAGE = 100


def crawl(crawl_requests: DataFrame, out: str, **fetching) -> DataFrame:
    """All responses of a crawl, in the schema of stored responses.

    ``out`` is a new folder; ``fetching`` goes to
    :func:`repolens.sources.http.fetch_live` (transport, token, pauses).
    Lists are only requested for repositories whose root document came."""
    scan = rs.repo_scan(crawl_requests)
    roots = fetch_live(scan.select(F.col("root_url").alias("url")), out=f"{out}/roots", **fetching)
    found = rs.root_documents(scan, rs.effective_responses(roots))
    lists = fetch_live(rs.endpoint_urls(found), out=f"{out}/lists", per_page=PER_PAGE, **fetching)
    return roots.unionByName(lists)

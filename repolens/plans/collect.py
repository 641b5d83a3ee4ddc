"""End to end: from the crawl request list and stored responses to a written
repository health table, its fetch errors and the response quarantine."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repolens.operators import fields, walk
from repolens.plans.feature_table import repo_feature_table
from repolens.sources import decode, responses
from repolens.sources.sinks import write_table


@dataclass
class Collected:
    health: DataFrame
    errors: DataFrame
    quarantine: DataFrame


def collect_repo_health(crawl_requests: DataFrame, api_responses: DataFrame,
                        groups: DataFrame, as_of: str | dt.datetime, out: str) -> Collected:
    """Replay the crawl, decode every endpoint, compute the feature table
    with per-endpoint status and write health, errors and quarantine under
    ``out``."""
    _, quarantine = responses.write_validated(responses.classify_responses(api_responses),
                                              f"{out}/responses")
    # every later step reads the effective responses: validate and type each
    # body once, store the result, and read it back for all of them
    eff = write_table(responses.effective_responses(api_responses), f"{out}/effective")
    scan = write_table(responses.repo_scan(crawl_requests), f"{out}/scan")
    roots = responses.root_documents(scan, eff)

    status = responses.fetch_endpoint_lists(scan, eff).select("repo_id", "endpoint", "fetch_status")
    health = repo_feature_table(
        decode.root_records(roots),
        decode.decode_contributor_pages(scan, eff),
        decode.decode_language_maps(scan, eff),
        decode.decode_tag_pages(scan, eff),
        decode.decode_event_pages(scan, eff),
        decode.decode_deployment_pages(scan, eff),
        groups, as_of, endpoint_status=status)
    health = write_table(health, f"{out}/health")

    root_fail = responses.fetch_repo_roots(scan, eff).filter(F.col("fetch_status") == "failed").select(
        "repo_id", F.lit("").alias("path"), F.col("root_url").alias("url"), "error_type",
        F.concat(F.col("error_type"), F.lit(": root document not usable")).alias("error_message"),
        F.lit(-1).alias("depth"))
    link_fail = walk.link_errors(walk.root_links(fields.selected_entries(roots)), eff) \
        .select(*walk.ERROR_COLUMNS)
    errors = write_table(root_fail.unionByName(link_fail), f"{out}/fetch_errors")
    return Collected(health, errors, quarantine)

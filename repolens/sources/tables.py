"""Reading the collected tables and the dedup rules they need.

Every table may carry exact repeats. Each table has a key whose equal rows are
copies, so dedup groups by that key only: hashing a few key columns is far
cheaper than hashing whole rows, and the shuffle stays balanced even when one
repository holds a large share of the rows (the key includes a per-row part).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Columns whose equal values mark copies of one row, per table.
COPY_KEYS = {
    "repos": ["repo_id", "fetched_at"],
    "contributors": ["repo_id", "pos"],
    "repo_languages": ["repo_id", "language"],
    "tags": ["repo_id", "pos"],
    "repo_events": ["event_id"],
    "deployments": ["deployment_id"],
    "crawl_requests": ["request_id"],
    "api_responses": ["url", "page", "fetched_at"],
    "language_groups": ["language"],
}


# Declared schemas of the collected tables (Spark DDL). Reading with a
# declared schema skips footer inference and fixes the types a job relies on.
SCHEMAS = {
    "repos": (
        "repo_id bigint, full_name string, owner struct<login: string, type: string>, "
        "license struct<key: string, name: string, spdx_id: string>, "
        "organization struct<login: string, type: string>, html_url string, homepage string, "
        "fork boolean, has_issues boolean, has_projects boolean, has_downloads boolean, "
        "has_wiki boolean, has_pages boolean, has_discussions boolean, archived boolean, "
        "disabled boolean, allow_forking boolean, has_pull_requests boolean, "
        "created_at timestamp, updated_at timestamp, pushed_at timestamp, size bigint, "
        "stargazers_count bigint, forks_count bigint, subscribers_count bigint, "
        "open_issues_count bigint, network_count bigint, fetched_at timestamp"),
    "contributors": (
        "repo_id bigint, pos int, contributor_id bigint, login string, user_type string, "
        "contributions bigint, fetched_at timestamp"),
    "repo_languages": "repo_id bigint, language string, code_size bigint, fetched_at timestamp",
    "tags": "repo_id bigint, pos int, name string, commit_sha string, fetched_at timestamp",
    "repo_events": (
        "event_id string, repo_id bigint, type string, actor_login string, created_at timestamp, "
        "received_at timestamp, payload string"),
    "deployments": (
        "deployment_id bigint, repo_id bigint, ref string, sha string, environment string, "
        "task string, creator_login string, created_at timestamp, updated_at timestamp"),
    "crawl_requests": "request_id bigint, repo_id bigint, full_name string, requested_at timestamp",
    "api_responses": (
        "url string, page int, status_code int, body string, error_type string, "
        "error_message string, fetched_at timestamp"),
    "language_groups": "language string, role string, kind string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table stored as ``<data_dir>/<name>.parquet``, with its
    declared schema when it has one."""
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    if name in SCHEMAS:
        return spark.read.schema(SCHEMAS[name]).parquet(path)
    return spark.read.parquet(path)


def distinct_by(df: DataFrame, keys: list[str]) -> DataFrame:
    """Drop copies: rows equal on ``keys`` are identical, keep one."""
    return df.dropDuplicates(keys)


def distinct_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table and drop its exact repeats by its copy key."""
    return distinct_by(read_table(spark, data_dir, name), COPY_KEYS[name])


def latest_by(df: DataFrame, key: str | list[str], order: str | Column,
              columns: list[str] | None = None) -> DataFrame:
    """Per key, the row with the greatest ``order`` value.

    Implemented as a ``max_by`` aggregate, so Spark combines partial results
    before the shuffle; a key with many reads costs one buffer, not a sort.
    """
    keys = [key] if isinstance(key, str) else list(key)
    order_col = F.col(order) if isinstance(order, str) else order
    cols = columns or [c for c in df.columns if c not in keys]
    packed = F.expr("struct(" + ", ".join(f"`{c}`" for c in cols) + ")")
    out = df.groupBy(*keys).agg(F.max_by(packed, order_col).alias("_row"))
    return out.selectExpr(*[f"`{k}`" for k in keys], *[f"_row.`{c}` AS `{c}`" for c in cols])


def latest_repos(repos: DataFrame) -> DataFrame:
    """One current record per repository: the read with the greatest fetched_at."""
    return latest_by(repos, "repo_id", "fetched_at")

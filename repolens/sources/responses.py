"""Stored API responses: which response counts, whether it is usable, and
the outcome of each fetch a crawl asked for.

A URL may have been fetched several times; the *effective* response of a
(url, page) is the one with the greatest fetched_at, and rows equal in
(url, page, fetched_at) are copies. A response is *valid* when its status is
200 and its body parses as standard JSON.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repolens.functions.json import is_valid_json, json_type
from repolens.functions.patterns import API_ROOT
from repolens.sources.tables import latest_by

# The lists a repository root links to and a crawl fetches, in link order.
ENDPOINTS = ["contributors", "languages", "tags", "events", "deployments",
             "stargazers", "subscribers"]

RESPONSE_COLUMNS = ["url", "page", "status_code", "body", "error_type",
                    "error_message", "fetched_at"]


def repo_scan(crawl_requests: DataFrame, api_root: str = API_ROOT) -> DataFrame:
    """One root API URL per requested repository.

    The name comes from the earliest request (smallest requested_at, then
    request_id) and is used exactly as stored.
    """
    first = F.struct("requested_at", "request_id")
    out = crawl_requests.groupBy("repo_id").agg(
        F.min_by("full_name", first).alias("full_name"),
        F.min("requested_at").alias("first_requested_at"),
        F.count(F.lit(1)).alias("n_requests"))
    return out.select(
        "repo_id", "full_name",
        F.concat(F.lit(api_root + "repos/"), F.col("full_name")).alias("root_url"),
        "first_requested_at", "n_requests")


def with_validity(responses: DataFrame) -> DataFrame:
    """Add ``valid`` (status 200 and a body that parses as standard JSON) and
    ``body_type``, the JSON type of a valid body. Both come from one parse:
    Spark evaluates the shared ``try_parse_json`` once per row."""
    valid = F.coalesce((F.col("status_code") == 200) & is_valid_json(F.col("body")), F.lit(False))
    return responses.select("*", valid.alias("valid"),
                            F.when(valid, json_type("body")).alias("body_type"))


def effective_responses(api_responses: DataFrame) -> DataFrame:
    """Per (url, page) the latest response, with ``valid``.

    A ``max_by`` aggregate: partial results are combined before the shuffle,
    so a URL fetched many times costs one buffer per task.
    """
    latest = latest_by(api_responses.select(*RESPONSE_COLUMNS), ["url", "page"], "fetched_at")
    return with_validity(latest)


def response_outcomes(api_responses: DataFrame) -> DataFrame:
    """:func:`effective_responses` with NULL for every body: where only the
    outcome matters, bodies are checked where they lie and never shuffled."""
    checked = with_validity(api_responses.select(*RESPONSE_COLUMNS)).withColumn("body", F.lit(None).cast("string"))
    return latest_by(checked, ["url", "page"], "fetched_at")


def failure_type(status_code, error_type, valid):
    """Why a response is not usable: its own error type, else
    'JSONDecodeError' for a status-200 body that does not parse."""
    return F.when(~valid, F.coalesce(error_type, F.when(status_code == 200, F.lit("JSONDecodeError"))))


def fetch_repo_roots(scan: DataFrame, effective: DataFrame) -> DataFrame:
    """Outcome of each requested repository's root fetch, missing ones included."""
    page1 = effective.filter(F.col("page") == 1).select(
        F.col("url").alias("root_url"), "status_code", "error_type", "valid", "fetched_at")
    j = scan.select("repo_id", "root_url").join(page1, "root_url", "left")
    found = F.col("valid").isNotNull()
    valid = F.coalesce(F.col("valid"), F.lit(False))
    return j.select(
        "repo_id", "root_url",
        F.when(valid, "success").otherwise("failed").alias("fetch_status"),
        "status_code",
        F.when(~found, F.lit("MissingResponse"))
         .otherwise(failure_type(F.col("status_code"), F.col("error_type"), valid))
         .alias("error_type"),
        "fetched_at")


def root_documents(scan: DataFrame, effective: DataFrame) -> DataFrame:
    """``(repo_id, full_name, root_url, body, body_type, fetched_at)`` for
    every requested repository whose valid page-1 root response is a JSON
    object."""
    page1 = effective.filter((F.col("page") == 1) & (F.col("body_type") == "dict")).select(
        F.col("url").alias("root_url"), "body", "body_type", "fetched_at")
    return scan.select("repo_id", "full_name", "root_url").join(page1, "root_url")


def endpoint_urls(roots: DataFrame) -> DataFrame:
    """``(repo_id, endpoint, url)``: the seven followed lists of each repository."""
    e = roots.select("repo_id", "root_url",
                     F.posexplode(F.array(*[F.lit(x) for x in ENDPOINTS])).alias("endpoint_pos", "endpoint"))
    return e.select("repo_id", "endpoint_pos", "endpoint",
                    F.concat(F.col("root_url"), F.lit("/"), F.col("endpoint")).alias("url"))


def fetch_endpoint_lists(scan: DataFrame, effective: DataFrame) -> DataFrame:
    """Per successfully fetched repository and followed list: page 1's
    outcome ('success', 'failed' or 'missing') and the number of valid pages."""
    roots = fetch_repo_roots(scan, effective).filter(F.col("fetch_status") == "success")
    by_url = effective.groupBy("url").agg(
        F.count_if("valid").alias("n_pages"),
        F.max(F.when(F.col("page") == 1,
                     F.struct("status_code", "error_type", "valid"))).alias("p1"))
    j = endpoint_urls(roots).join(by_url, "url", "left")
    p1 = F.col("p1")
    status = (F.when(p1.isNull(), "missing")
              .when(p1["valid"], "success").otherwise("failed"))
    return j.select(
        "repo_id", "endpoint", "url", status.alias("fetch_status"),
        p1["status_code"].alias("status_code"),
        failure_type(p1["status_code"], p1["error_type"], p1["valid"]).alias("error_type"),
        F.coalesce(F.col("n_pages"), F.lit(0)).cast("bigint").alias("n_pages"))


def classify_responses(api_responses: DataFrame) -> DataFrame:
    """Every distinct stored response with ``valid``, ``reason`` (NULL when
    usable, else 'no_response', 'http_error' or 'invalid_json') and
    ``superseded`` (a valid response to the same url and page came later).

    The window is per (url, page), whose rows are the few refetches of one
    URL, so it stays small. Bodies are shuffled once, for both steps.
    """
    rows = with_validity(api_responses.select(*RESPONSE_COLUMNS).repartition("url", "page")
                         .dropDuplicates(["url", "page", "fetched_at"]))
    status = F.col("status_code")
    reason = (F.when(status.isNull(), "no_response")
              .when(status != 200, "http_error")
              .when(~F.col("valid"), "invalid_json"))
    last_valid = F.max(F.when(F.col("valid"), F.col("fetched_at"))).over(
        Window.partitionBy("url", "page"))
    return rows.select(*RESPONSE_COLUMNS, "valid", reason.alias("reason"),
                       F.coalesce(last_valid > F.col("fetched_at"), F.lit(False)).alias("superseded"))


def write_validated(classified: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Write classified responses once, partitioned by ``outcome`` ('valid'
    or the quarantine reason), and return ``(clean, quarantine)`` read back.

    One parse and one write serve both tables: the clean table is the
    ``outcome=valid`` partition and the quarantine the other partitions.
    """
    out = classified.withColumn("outcome", F.coalesce(F.col("reason"), F.lit("valid")))
    out.write.partitionBy("outcome").parquet(path)
    stored = classified.sparkSession.read.parquet(path)
    clean = stored.filter(F.col("outcome") == "valid").select(*RESPONSE_COLUMNS)
    held = stored.filter(F.col("outcome") != "valid").select(
        "url", "page", "fetched_at", "status_code", "reason", "superseded")
    return clean, held


# Reference SQL (DuckDB) over ``crawl_requests`` and ``api_responses`` views.
# ``json_valid`` is more lenient than a standard parser (it accepts NaN), which
# does not matter for bodies that are JSON or cut-off text.
RESPONSES_CTE = """
WITH scan AS (
  SELECT repo_id, arg_min(full_name, (requested_at, request_id)) AS full_name,
         min(requested_at) AS first_requested_at, count(*) AS n_requests,
         'https://api.codehub.example/repos/' || arg_min(full_name, (requested_at, request_id)) AS root_url
  FROM crawl_requests GROUP BY repo_id),
eff AS (
  SELECT *, coalesce(status_code = 200 AND body IS NOT NULL AND json_valid(body), false) AS valid
  FROM api_responses
  QUALIFY row_number() OVER (PARTITION BY url, page ORDER BY fetched_at DESC) = 1),
roots AS MATERIALIZED (
  SELECT s.repo_id, s.full_name, s.root_url, e.body, e.fetched_at
  FROM scan s JOIN eff e ON e.url = s.root_url AND e.page = 1
  WHERE CASE WHEN e.valid THEN json_type(e.body) END = 'OBJECT')
"""

REPO_SCAN_SQL = RESPONSES_CTE + """
SELECT repo_id, full_name, root_url, first_requested_at, n_requests::BIGINT AS n_requests FROM scan
"""

FETCH_REPO_ROOTS_SQL = RESPONSES_CTE + """
SELECT s.repo_id, s.root_url,
  CASE WHEN e.valid THEN 'success' ELSE 'failed' END AS fetch_status,
  e.status_code,
  CASE WHEN e.url IS NULL THEN 'MissingResponse'
       WHEN e.valid THEN NULL
       ELSE coalesce(e.error_type, CASE WHEN e.status_code = 200 THEN 'JSONDecodeError' END) END AS error_type,
  e.fetched_at
FROM scan s LEFT JOIN eff e ON e.url = s.root_url AND e.page = 1
"""

FETCH_ENDPOINT_LISTS_SQL = RESPONSES_CTE + """
, ok AS (SELECT s.repo_id, s.root_url FROM scan s JOIN eff e ON e.url = s.root_url AND e.page = 1 WHERE e.valid),
ep AS (SELECT ok.repo_id, x.endpoint, ok.root_url || '/' || x.endpoint AS url
       FROM ok CROSS JOIN (SELECT unnest(['contributors','languages','tags','events','deployments',
                                          'stargazers','subscribers']) AS endpoint) x)
SELECT ep.repo_id, ep.endpoint, ep.url,
  CASE WHEN p1.url IS NULL THEN 'missing' WHEN p1.valid THEN 'success' ELSE 'failed' END AS fetch_status,
  p1.status_code,
  CASE WHEN p1.valid THEN NULL
       ELSE coalesce(p1.error_type, CASE WHEN p1.status_code = 200 THEN 'JSONDecodeError' END) END AS error_type,
  (SELECT count(*) FROM eff e WHERE e.url = ep.url AND e.valid)::BIGINT AS n_pages
FROM ep LEFT JOIN eff p1 ON p1.url = ep.url AND p1.page = 1
"""

VALIDATE_RESPONSES_SQL = """
WITH r AS (
  SELECT DISTINCT ON (url, page, fetched_at) url, page, fetched_at, status_code, body,
    coalesce(status_code = 200 AND body IS NOT NULL AND json_valid(body), false) AS valid
  FROM api_responses)
SELECT url, page, fetched_at, status_code,
  CASE WHEN status_code IS NULL THEN 'no_response' WHEN status_code <> 200 THEN 'http_error'
       ELSE 'invalid_json' END AS reason,
  coalesce((SELECT max(v.fetched_at) FROM r v WHERE v.url = r.url AND v.page = r.page AND v.valid)
           > r.fetched_at, false) AS superseded
FROM r WHERE NOT valid
"""


def endpoint_failure_rates(endpoint_lists: DataFrame) -> DataFrame:
    """Per followed list: repositories whose list was fetched successfully,
    failed or has no stored response, and the share that did not succeed."""
    s = F.col("fetch_status")
    n = F.count(F.lit(1))
    out = endpoint_lists.groupBy("endpoint").agg(
        n.alias("n_repos"),
        F.count_if(s == "success").alias("n_success"),
        F.count_if(s == "failed").alias("n_failed"),
        F.count_if(s == "missing").alias("n_missing"))
    return out.withColumn("failure_share",
                          1.0 - F.col("n_success") / F.col("n_repos").cast("double"))


ENDPOINT_FAILURE_RATES_SQL = FETCH_ENDPOINT_LISTS_SQL.replace(
    "SELECT ep.repo_id, ep.endpoint,", ", lists AS (SELECT ep.repo_id, ep.endpoint,", 1) + """)
SELECT endpoint, count(*)::BIGINT AS n_repos,
  count(*) FILTER (WHERE fetch_status = 'success')::BIGINT AS n_success,
  count(*) FILTER (WHERE fetch_status = 'failed')::BIGINT AS n_failed,
  count(*) FILTER (WHERE fetch_status = 'missing')::BIGINT AS n_missing,
  1.0 - count(*) FILTER (WHERE fetch_status = 'success') / count(*)::DOUBLE AS failure_share
FROM lists GROUP BY endpoint
"""

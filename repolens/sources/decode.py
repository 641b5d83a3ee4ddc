"""Decoding stored response bodies into typed tables.

List endpoints may span pages. For a repository the counted pages are the
valid effective responses whose body is a JSON array; ``pos`` numbers their
elements from 0 in page order, then element order, and only elements that
are JSON objects become rows. Element fields are read from a variant with
type checks, so a value of the wrong JSON type becomes NULL instead of being
coerced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repolens.sources.responses import fetch_repo_roots

_INTEGRAL = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def typed(v: Column, path: str, kind: str) -> Column:
    """Value at JSON ``path`` of variant ``v`` when its JSON type fits ``kind``
    ('string', 'bigint', 'boolean', 'timestamp' or 'text'), else NULL.

    'text' accepts strings and numbers, returned as text; 'timestamp' reads
    ISO-8601 text with a full date and a time as a UTC instant.
    """
    node = F.try_variant_get(v, path, "variant")
    schema = F.schema_of_variant(node)
    if kind == "string":
        return F.when(schema == "STRING", F.try_variant_get(v, path, "string"))
    if kind == "bigint":
        return F.when(schema.isin(*_INTEGRAL), F.try_variant_get(v, path, "bigint"))
    if kind == "boolean":
        return F.when(schema == "BOOLEAN", F.try_variant_get(v, path, "boolean"))
    if kind == "timestamp":
        text = F.try_variant_get(v, path, "string")
        return F.when((schema == "STRING") & text.rlike(r"^\d{4}-\d\d-\d\dT\d\d:\d\d"), F.try_to_timestamp(text))
    if kind == "text":
        return F.when(schema.isin("STRING", *_INTEGRAL) | schema.startswith("DECIMAL"),
                      F.try_variant_get(v, path, "string"))
    raise ValueError(f"unknown kind {kind!r}")


def successful_roots(scan: DataFrame, effective: DataFrame) -> DataFrame:
    """``(repo_id, root_url)`` of repositories whose root fetch succeeded."""
    return (fetch_repo_roots(scan, effective)
            .filter(F.col("fetch_status") == "success").select("repo_id", "root_url"))


def page_offsets(counts: DataFrame, block: int = 1024) -> DataFrame:
    """``(repo_id, page, offset)``: elements on a repository's earlier pages.

    A blocked prefix sum, so no task holds all pages of one repository:
    pages are grouped into blocks of ``block`` consecutive numbers, block
    totals are summed by a window over blocks (pages / block rows per
    repository), and offsets inside a block by a window over at most
    ``block`` pages.
    """
    blocked = counts.withColumn("_b", F.floor(F.col("page") / block))
    totals = blocked.groupBy("repo_id", "_b").agg(F.sum("n").alias("_bn"))
    earlier_blocks = Window.partitionBy("repo_id").orderBy("_b") \
        .rowsBetween(Window.unboundedPreceding, -1)
    block_start = totals.select("repo_id", "_b",
                                F.coalesce(F.sum("_bn").over(earlier_blocks), F.lit(0)).alias("_bs"))
    earlier_pages = Window.partitionBy("repo_id", "_b").orderBy("page") \
        .rowsBetween(Window.unboundedPreceding, -1)
    inside = blocked.select("repo_id", "_b", "page",
                            F.coalesce(F.sum("n").over(earlier_pages), F.lit(0)).alias("_in"))
    return inside.join(block_start, ["repo_id", "_b"]).select(
        "repo_id", "page", (F.col("_bs") + F.col("_in")).alias("offset"))


def list_elements(scan: DataFrame, effective: DataFrame, endpoint: str) -> DataFrame:
    """``(repo_id, pos, e)``: each object element ``e`` (a variant) of the
    counted pages of ``<root_url>/<endpoint>``, numbered across pages.

    Page offsets are a prefix sum of element counts over pages, computed on
    a narrow (repo_id, page, n) table by :func:`page_offsets`. Bodies join last, on
    (url, page), and never pass through a window.
    """
    roots = successful_roots(scan, effective).select(
        "repo_id", F.concat(F.col("root_url"), F.lit("/" + endpoint)).alias("url"))
    pages = effective.filter(F.col("body_type") == "list").select("url", "page", "body")
    counts = roots.join(pages.select("url", "page", F.json_array_length("body").alias("n")), "url")
    offsets = page_offsets(counts.select("repo_id", "page", "n")).join(roots, "repo_id")
    j = offsets.join(pages, ["url", "page"])
    e = j.select("repo_id", "offset",
                 F.posexplode(F.from_json("body", "array<variant>")).alias("idx", "e"))
    e = e.filter(F.substring(F.schema_of_variant("e"), 1, 6) == "OBJECT")
    return e.select("repo_id", (F.col("offset") + F.col("idx")).cast("int").alias("pos"), "e")


def decode_contributor_pages(scan: DataFrame, effective: DataFrame) -> DataFrame:
    """One row per listed contributor: id, login, type and contributions."""
    e = F.col("e")
    return list_elements(scan, effective, "contributors").select(
        "repo_id", "pos",
        F.try_variant_get(e, "$.id", "bigint").alias("contributor_id"),
        F.try_variant_get(e, "$.login", "string").alias("login"),
        F.try_variant_get(e, "$.type", "string").alias("user_type"),
        F.try_variant_get(e, "$.contributions", "bigint").alias("contributions"))


def decode_tag_pages(scan: DataFrame, effective: DataFrame) -> DataFrame:
    """One row per tag with its list position (0 is the newest)."""
    e = F.col("e")
    return list_elements(scan, effective, "tags").select(
        "repo_id", "pos",
        F.try_variant_get(e, "$.name", "string").alias("name"),
        F.try_variant_get(e, "$.commit.sha", "string").alias("commit_sha"))


def decode_event_pages(scan: DataFrame, effective: DataFrame) -> DataFrame:
    """One row per event: id as text, type, actor login and time; no payload."""
    e = F.col("e")
    return list_elements(scan, effective, "events").select(
        "repo_id", "pos",
        typed(e, "$.id", "text").alias("event_id"),
        F.try_variant_get(e, "$.type", "string").alias("type"),
        F.try_variant_get(e, "$.actor.login", "string").alias("actor_login"),
        typed(e, "$.created_at", "timestamp").alias("created_at"))


def decode_deployment_pages(scan: DataFrame, effective: DataFrame) -> DataFrame:
    """One row per deployment: id, ref, environment (text kept exactly) and time."""
    e = F.col("e")
    return list_elements(scan, effective, "deployments").select(
        "repo_id", "pos",
        F.try_variant_get(e, "$.id", "bigint").alias("deployment_id"),
        F.try_variant_get(e, "$.ref", "string").alias("ref"),
        F.try_variant_get(e, "$.environment", "string").alias("environment"),
        typed(e, "$.created_at", "timestamp").alias("created_at"))


def decode_language_maps(scan: DataFrame, effective: DataFrame) -> DataFrame:
    """One row per language key of the page-1 language object, with its
    integer size (NULL when the value is not an integer). Of a repeated key
    the last value counts."""
    roots = successful_roots(scan, effective).select(
        "repo_id", F.concat(F.col("root_url"), F.lit("/languages")).alias("url"))
    page1 = effective.filter((F.col("page") == 1) & (F.col("body_type") == "dict")) \
        .select("url", "body")
    j = roots.join(page1, "url")
    kv = j.withColumn("m", F.map_entries(F.from_json("body", "map<string,variant>"))).selectExpr(
        "repo_id", "inline(transform(array_distinct(m.key), k -> named_struct('language', k, 'v', element_at(filter(m, e -> e.key = k), -1).value)))")
    size = F.when(F.schema_of_variant("v").isin(*_INTEGRAL), F.try_variant_get("v", "$", "bigint"))
    return kv.select("repo_id", "language", size.alias("code_size"))


# Root-record columns: output name, JSON path, kind.
ROOT_COLUMNS = [
    ("repo_id", "$.id", "bigint"),
    ("full_name", "$.full_name", "string"),
    ("owner_login", "$.owner.login", "string"),
    ("owner_type", "$.owner.type", "string"),
    ("license_key", "$.license.key", "string"),
    ("license_spdx_id", "$.license.spdx_id", "string"),
    ("organization_login", "$.organization.login", "string"),
    ("fork", "$.fork", "boolean"),
    ("archived", "$.archived", "boolean"),
    ("has_pull_requests", "$.has_pull_requests", "boolean"),
    ("created_at", "$.created_at", "timestamp"),
    ("updated_at", "$.updated_at", "timestamp"),
    ("pushed_at", "$.pushed_at", "timestamp"),
    ("size", "$.size", "bigint"),
    ("stargazers_count", "$.stargazers_count", "bigint"),
    ("forks_count", "$.forks_count", "bigint"),
    ("subscribers_count", "$.subscribers_count", "bigint"),
    ("open_issues_count", "$.open_issues_count", "bigint"),
    ("network_count", "$.network_count", "bigint"),
]


def decode_repo_roots(roots: DataFrame, columns=ROOT_COLUMNS) -> DataFrame:
    """One typed record per root document; ``repo_id`` is the document's id."""
    parsed = roots.select(F.try_parse_json("body").alias("_v"))
    return parsed.select(*[typed(F.col("_v"), path, kind).alias(name)
                           for name, path, kind in columns])


def root_records(roots: DataFrame) -> DataFrame:
    """Repository records shaped like the stored snapshot (counts, flags,
    times, fetched_at) from crawled root documents; repo_id is the
    requested repository's."""
    from repolens.plans.root import COUNTS, FLAGS, TIMES
    v = F.try_parse_json(F.col("body"))
    cols = ([typed(v, f"$.{c}", "bigint").alias(c) for c in COUNTS]
            + [typed(v, f"$.{c}", "boolean").alias(c) for c in FLAGS]
            + [typed(v, f"$.{c}", "timestamp").alias(c) for c in TIMES])
    return roots.select("repo_id", typed(v, "$.full_name", "string").alias("full_name"),
                        *cols, "fetched_at")


# Reference SQL (DuckDB), appended to ``responses.RESPONSES_CTE``.
def _list_pages_sql(endpoint: str) -> str:
    return f"""
, ok AS (SELECT s.repo_id, s.root_url FROM scan s JOIN eff e ON e.url = s.root_url AND e.page = 1
         WHERE e.valid),
pages AS (
  SELECT ok.repo_id, e.page, e.body, json_array_length(e.body) AS n
  FROM ok JOIN eff e ON e.url = ok.root_url || '/{endpoint}'
  WHERE CASE WHEN e.valid THEN json_type(e.body) END = 'ARRAY'),
off AS (
  SELECT *, coalesce(sum(n) OVER (PARTITION BY repo_id ORDER BY page
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS off
  FROM pages),
el AS (SELECT repo_id, (off + j.key::BIGINT)::INT AS pos, j.value AS e
       FROM off, json_each(off.body) j WHERE j.type = 'OBJECT')
"""


DECODE_CONTRIBUTOR_PAGES_SQL = _list_pages_sql("contributors") + """
SELECT repo_id, pos, TRY_CAST(e->>'$.id' AS BIGINT) AS contributor_id, e->>'$.login' AS login,
  e->>'$.type' AS user_type, TRY_CAST(e->>'$.contributions' AS BIGINT) AS contributions FROM el
"""

DECODE_TAG_PAGES_SQL = _list_pages_sql("tags") + """
SELECT repo_id, pos, e->>'$.name' AS name, e->>'$.commit.sha' AS commit_sha FROM el
"""

DECODE_EVENT_PAGES_SQL = _list_pages_sql("events") + """
SELECT repo_id, pos,
  CASE WHEN json_type(e, '$.id') IN ('VARCHAR', 'UBIGINT', 'BIGINT') THEN e->>'$.id' END AS event_id,
  e->>'$.type' AS type, e->>'$.actor.login' AS actor_login,
  CASE WHEN json_type(e, '$.created_at') = 'VARCHAR' THEN TRY_CAST(e->>'$.created_at' AS TIMESTAMPTZ) END
    AS created_at
FROM el
"""

DECODE_DEPLOYMENT_PAGES_SQL = _list_pages_sql("deployments") + """
SELECT repo_id, pos, TRY_CAST(e->>'$.id' AS BIGINT) AS deployment_id, e->>'$.ref' AS ref,
  e->>'$.environment' AS environment,
  CASE WHEN json_type(e, '$.created_at') = 'VARCHAR' THEN TRY_CAST(e->>'$.created_at' AS TIMESTAMPTZ) END
    AS created_at
FROM el
"""

DECODE_LANGUAGE_MAPS_SQL = """
, ok AS (SELECT s.repo_id, s.root_url FROM scan s JOIN eff e ON e.url = s.root_url AND e.page = 1
         WHERE e.valid),
maps AS (SELECT ok.repo_id, e.body FROM ok JOIN eff e ON e.url = ok.root_url || '/languages' AND e.page = 1
         WHERE CASE WHEN e.valid THEN json_type(e.body) END = 'OBJECT')
SELECT repo_id, j.key AS language,
  CASE WHEN j.type IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(j.value::VARCHAR AS BIGINT) END AS code_size
FROM maps, json_each(maps.body) j
"""


def _typed_sql(path: str, kind: str) -> str:
    t = f"json_type(body, '{path}')"
    v = f"(body->>'{path}')"
    if kind == "string":
        return f"CASE WHEN {t} = 'VARCHAR' THEN {v} END"
    if kind == "bigint":
        return f"CASE WHEN {t} IN ('BIGINT', 'UBIGINT') THEN TRY_CAST({v} AS BIGINT) END"
    if kind == "boolean":
        return f"CASE WHEN {t} = 'BOOLEAN' THEN {v}::BOOLEAN END"
    return f"CASE WHEN {t} = 'VARCHAR' THEN TRY_CAST({v} AS TIMESTAMPTZ) END"


DECODE_REPO_ROOTS_SQL = "SELECT " + ",\n  ".join(
    f"{_typed_sql(path, kind)} AS {name}" for name, path, kind in ROOT_COLUMNS) + "\nFROM roots"

"""The link walk: flatten each repository's record and follow API links,
level by level, into ordered path rows plus a fetch-error table.

Level d holds the nodes at depth d. From it the walk emits one path row per
node, then builds level d + 1 from two sources: the children of its
containers, and the bodies of the links it follows. A link is followed when
``d < max_depth``, it is an API URL and not a template. Within a repository
each URL is followed once: the shallowest occurrence wins, then the earliest
in document order; a failed fetch is not retried.

A followed link gets a marker row at the link's own depth, ``<path>.__api_fetch__``
on success (typed by the body) or ``<path>.__api_error__`` on failure (with a
fetch-error row). A fetched body is walked under ``<path>.__api__`` one level
deeper. ``ord`` orders the rows in pre-order: a link's row, its marker
(``ord + [0]``), then the body's children (``ord + [1, i]``).

All repositories advance together: each level is a handful of narrow
projections plus one join of that level's links with the stored responses.
The driver only loops over depth levels; no data passes through it.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repolens.functions.json import is_valid_json, preview_sql
from repolens.functions.patterns import API_ROOT, is_followable
from repolens.operators.flatten import NODE_COLUMNS, expand
from repolens.session import store_once
from repolens.sources.decode import typed
from repolens.sources.tables import latest_by

PATH_ROW_COLUMNS = ["repo_id", "ord", "path", "key", "dtype", "example_value",
                    "is_api_url", "is_template_url", "fetch_status", "error_message", "depth"]
ERROR_COLUMNS = ["repo_id", "path", "url", "error_type", "error_message", "depth"]

# The endpoint keys of a root record that a depth-one walk follows.
LINK_KEYS = ["contributors_url", "languages_url", "tags_url", "events_url",
             "deployments_url", "stargazers_url", "subscribers_url"]


@dataclass
class Walk:
    """Result of :func:`walk`: ordered path rows and fetch errors."""
    rows: DataFrame
    errors: DataFrame


def node_rows(nodes: DataFrame, api_root: str = API_ROOT) -> DataFrame:
    """Path rows for plain nodes."""
    return nodes.selectExpr(
        "repo_id", "ord", "path", "key", "y AS dtype",
        f"{preview_sql('t', 'y')} AS example_value",
        f"coalesce(y = 'str' AND startswith(t, '{api_root}'), false) AS is_api_url",
        "coalesce(y = 'str' AND contains(t, '{') AND contains(t, '}'), false) AS is_template_url",
        "CAST(NULL AS STRING) AS fetch_status", "CAST(NULL AS STRING) AS error_message",
        "CAST(depth AS INT) AS depth")


def frontier(nodes: DataFrame, followed: DataFrame | None, api_root: str = API_ROOT) -> DataFrame:
    """Links of one level to fetch: first occurrence per (repo_id, url) in
    document order, minus URLs the repository already followed."""
    links = nodes.filter(is_followable(F.col("t"), F.col("y"), api_root)).select(
        "repo_id", "ord", "path", F.col("t").alias("url"), "depth")
    first = Window.partitionBy("repo_id", "url").orderBy("ord")
    links = links.withColumn("_n", F.row_number().over(first)).filter("_n = 1").drop("_n")
    if followed is not None:
        links = links.join(followed, ["repo_id", "url"], "left_anti")
    return links


def link_outcomes(links: DataFrame, effective: DataFrame) -> DataFrame:
    """Each link with its page-1 effective response (or none) and the
    outcome: ``ok``, ``error_type`` and ``error_message``.

    Failures: an HTTP status other than 200 is 'HTTPError' with the stored
    message; no status keeps the stored error type; a status-200 body that is
    NULL or not JSON is 'JSONDecodeError'; no stored row is 'MissingResponse'.
    Every message starts with its type and ': '.
    """
    page1 = effective.filter(F.col("page") == 1).select(
        "url", "status_code", "body", F.col("error_type").alias("_et"),
        F.col("error_message").alias("_em"), "valid", "body_type")
    j = links.join(page1, "url", "left")
    status, found = F.col("status_code"), F.col("valid").isNotNull()
    etype = (F.when(~found, F.lit("MissingResponse"))
             .when(status.isNull(), F.coalesce(F.col("_et"), F.lit("ConnectionError")))
             .when(status != 200, F.lit("HTTPError"))
             .when(~F.col("valid"), F.lit("JSONDecodeError")))
    detail = (F.when(~found, F.concat(F.lit("no stored response for "), F.col("url")))
              .when(status.isNull(), F.coalesce(F.col("_em"), F.lit("no response")))
              .when(status != 200, F.col("_em"))
              .otherwise(F.lit("response body is not valid JSON")))
    prefix = F.concat(etype, F.lit(": "))
    # an HTTP error keeps its stored message; others are prefixed by their type
    message = (F.when(found & status.isNotNull() & (status != 200), F.col("_em"))
               .when(detail.startswith(prefix), detail)
               .otherwise(F.concat(prefix, detail)))
    ok = F.coalesce(F.col("valid"), F.lit(False))
    return j.select("repo_id", "ord", "path", "url", "depth", "body",
                    F.when(ok, F.col("body_type")).alias("body_type"),
                    ok.alias("ok"),
                    F.when(~F.coalesce(F.col("valid"), F.lit(False)), etype).alias("error_type"),
                    F.when(~F.coalesce(F.col("valid"), F.lit(False)), message).alias("error_message"))


def marker_rows(outcomes: DataFrame) -> DataFrame:
    """One marker path row per followed link."""
    return outcomes.selectExpr(
        "repo_id", "concat(ord, array(0)) AS ord",
        "concat(path, CASE WHEN ok THEN '.__api_fetch__' ELSE '.__api_error__' END) AS path",
        "CASE WHEN ok THEN '__api_fetch__' ELSE '__api_error__' END AS key",
        "CASE WHEN ok THEN body_type ELSE 'error' END AS dtype",
        "substr(url, 1, 120) AS example_value", "true AS is_api_url", "false AS is_template_url",
        "CASE WHEN ok THEN 'success' ELSE 'failed' END AS fetch_status",
        "error_message", "CAST(depth AS INT) AS depth")


def error_rows(outcomes: DataFrame) -> DataFrame:
    """One fetch-error row per failed link; the path is the link's own."""
    return outcomes.filter(~F.col("ok")).select(*ERROR_COLUMNS)


def fetched_children(outcomes: DataFrame) -> DataFrame:
    """Top-level children of each fetched body, one level below its link."""
    bodies = outcomes.filter(F.col("ok")).select(
        "repo_id", "ord", "path", F.lit(None).cast("string").alias("key"),
        F.col("body").alias("t"), F.col("body_type").alias("y"), "depth")
    return expand(bodies, ["repo_id"], ord_tail=[1], path_suffix=".__api__")


def _stored(df: DataFrame, store: str | None, name: str) -> DataFrame:
    """Write ``df`` under ``store`` and read it back (a durable lineage cut);
    reuse it when an earlier run already completed it."""
    return df if store is None else store_once(df, f"{store}/{name}")


def walk(level0: DataFrame, effective: DataFrame, max_depth: int = 1,
         api_root: str = API_ROOT, store: str | None = None) -> Walk:
    """Walk nodes ``level0`` (depth 0) to ``max_depth``, following links
    through the stored ``effective`` responses.

    With ``store`` set, every finished level is written there; a rerun over
    the same store resumes after the last finished level.
    """
    nodes = level0.select("repo_id", *NODE_COLUMNS)
    rows, errors = [], []
    followed = None
    for d in range(max_depth + 1):
        nodes = _stored(nodes, store, f"level={d}/nodes")
        rows.append(node_rows(nodes, api_root))
        if d == max_depth:
            break
        links = frontier(nodes, followed, api_root)
        outcomes = _stored(link_outcomes(links, effective), store, f"level={d}/outcomes")
        rows.append(marker_rows(outcomes))
        errors.append(error_rows(outcomes))
        seen = outcomes.select("repo_id", "url")
        followed = seen if followed is None else followed.unionByName(seen)
        containers = nodes.filter(F.col("y").isin("dict", "list"))
        nodes = expand(containers, ["repo_id"]).unionByName(fetched_children(outcomes))
    all_rows = reduce(DataFrame.unionByName, rows).select(*PATH_ROW_COLUMNS)
    if errors:
        all_errors = reduce(DataFrame.unionByName, errors)
    else:
        all_errors = level0.sparkSession.createDataFrame(
            [], "repo_id bigint, path string, url string, error_type string, error_message string, depth int")
    return Walk(all_rows, all_errors)


def record_level0(merged: DataFrame) -> DataFrame:
    """Depth-0 nodes from merged root entries: ``ord = [position]``."""
    return merged.select(
        "repo_id", F.array(F.col("position").cast("int")).alias("ord"),
        F.col("key").alias("path"), "key", "t", "y", F.lit(0).alias("depth"))


# ------------------------------------------------ depth-one link queries

def root_links(entries: DataFrame, api_root: str = API_ROOT) -> DataFrame:
    """``(repo_id, path, url)``: the followable links among the root's
    endpoint keys; a URL repeated within a repository keeps its first key."""
    cand = entries.filter(F.col("key").isin(LINK_KEYS)) \
        .filter(is_followable(F.col("t"), F.col("y"), api_root))
    order = F.array_position(F.array(*[F.lit(k) for k in LINK_KEYS]), F.col("key"))
    first = Window.partitionBy("repo_id", "t").orderBy(order)
    cand = cand.withColumn("_n", F.row_number().over(first)).filter("_n = 1")
    return cand.select("repo_id", F.col("key").alias("path"), F.col("t").alias("url"))


def stored_root_links(api_responses: DataFrame, scan: DataFrame, api_root: str = API_ROOT) -> DataFrame:
    """:func:`root_links` of every requested repository, straight from the
    stored responses: the links are read before the latest response of a URL
    is chosen, so no body is shuffled."""
    v = F.col("v")
    roots = (api_responses.filter((F.col("page") == 1) & F.col("url").rlike(rf"^\Q{api_root}\Erepos/[^/]*/[^/]*$"))
             .withColumn("v", F.when((F.col("status_code") == 200) & is_valid_json(F.col("body")), F.try_parse_json("body"))))
    links = F.array(*[F.struct(F.lit(k).alias("path"), typed(v, f"$.{k}", "string").alias("url")) for k in LINK_KEYS])
    followed = F.filter(F.when(F.schema_of_variant(v).startswith("OBJECT"), links), lambda x: is_followable(x["url"], api_root=api_root))
    latest = latest_by(roots.select(F.col("url").alias("root_url"), "fetched_at", followed.alias("links")), "root_url", "fetched_at")
    found = scan.select("repo_id", "root_url").join(latest, "root_url").select("repo_id", F.posexplode("links").alias("place", "link"))
    return (found.groupBy("repo_id", "link.url").agg(F.min_by("link.path", "place").alias("path")).select("repo_id", "path", "url"))


def expand_links(links: DataFrame, effective: DataFrame) -> DataFrame:
    """Success markers of depth-0 links, with the body's type and size."""
    nodes = links.select("repo_id", F.array().cast("array<int>").alias("ord"),
                         "path", "url", F.lit(0).alias("depth"))
    out = link_outcomes(nodes, effective).filter(F.col("ok"))
    body_type = F.col("body_type")
    n_children = (F.when(body_type == "dict", F.size(F.array_distinct(F.map_keys(F.from_json("body", "map<string,string>")))))
                  .when(body_type == "list", F.json_array_length("body"))
                  .otherwise(F.lit(0))).cast("bigint")
    return out.select(
        "repo_id", F.concat(F.col("path"), F.lit(".__api_fetch__")).alias("path"),
        body_type.alias("dtype"), F.col("url").alias("example_value"),
        F.lit("success").alias("fetch_status"), F.lit(0).alias("depth"),
        n_children.alias("n_children"))


def link_errors(links: DataFrame, effective: DataFrame) -> DataFrame:
    """Fetch errors of depth-0 links, with their failed marker rows:
    ``(repo_id, path, url, error_type, error_message, depth, marker_path)``."""
    nodes = links.select("repo_id", F.array().cast("array<int>").alias("ord"),
                         "path", "url", F.lit(0).alias("depth"))
    out = link_outcomes(nodes, effective).filter(~F.col("ok"))
    return out.select(*ERROR_COLUMNS,
                      F.concat(F.col("path"), F.lit(".__api_error__")).alias("marker_path"))


def failed_markers(errors: DataFrame) -> DataFrame:
    """The failed marker path row of each error of :func:`link_errors`."""
    return errors.selectExpr(
        "repo_id", "marker_path AS path", "'__api_error__' AS key", "'error' AS dtype",
        "substr(url, 1, 120) AS example_value", "true AS is_api_url", "false AS is_template_url",
        "'failed' AS fetch_status", "error_message", "depth")


def dedup_links(nodes: DataFrame, api_root: str = API_ROOT) -> DataFrame:
    """Each distinct followable link found anywhere in the documents, once,
    with the number of repositories holding it and the smallest repo_id."""
    links = nodes.filter(is_followable(F.col("t"), F.col("y"), api_root))
    return links.groupBy(F.col("t").alias("url")).agg(
        F.count_distinct("repo_id").cast("bigint").alias("n_repos"),
        F.min("repo_id").alias("first_repo_id"))


# Reference SQL (DuckDB), appended to ``RESPONSES_CTE + ENTRIES_CTE``.
_LINKS_SQL = """
, cand AS (
  SELECT repo_id, key AS path, value AS url,
    list_position(['contributors_url', 'languages_url', 'tags_url', 'events_url', 'deployments_url',
                   'stargazers_url', 'subscribers_url'], key) AS kpos
  FROM sel
  WHERE list_contains(['contributors_url', 'languages_url', 'tags_url', 'events_url', 'deployments_url',
                       'stargazers_url', 'subscribers_url'], key)
    AND dtype = 'str' AND starts_with(value, 'https://api.codehub.example/')
    AND NOT contains(value, '{') AND NOT contains(value, '}')),
links AS (SELECT repo_id, path, url FROM cand
          QUALIFY row_number() OVER (PARTITION BY repo_id, url ORDER BY kpos) = 1),
lr AS (SELECT l.*, e.url AS rurl, e.status_code, e.body, e.error_type AS et, e.error_message AS em, e.valid
       FROM links l LEFT JOIN eff e ON e.url = l.url AND e.page = 1)
"""

LINK_FRONTIER_SQL = _LINKS_SQL + "SELECT repo_id, path, url FROM links"

EXPAND_LINKS_SQL = _LINKS_SQL + """
, ok AS (SELECT *, json_type(body) AS jt FROM lr WHERE valid)
SELECT repo_id, path || '.__api_fetch__' AS path,
  CASE jt WHEN 'VARCHAR' THEN 'str' WHEN 'BOOLEAN' THEN 'bool' WHEN 'NULL' THEN 'NoneType'
    WHEN 'OBJECT' THEN 'dict' WHEN 'ARRAY' THEN 'list' WHEN 'DOUBLE' THEN 'float' ELSE 'int' END AS dtype,
  url AS example_value, 'success' AS fetch_status, 0 AS depth,
  (CASE jt WHEN 'OBJECT' THEN len(json_keys(body)) WHEN 'ARRAY' THEN json_array_length(body) ELSE 0 END)::BIGINT
    AS n_children
FROM ok
"""

HTTP_ERRORS_SQL = _LINKS_SQL + """
SELECT repo_id, path, url, 'HTTPError' AS error_type, em AS error_message, 0 AS depth
FROM lr WHERE status_code IS NOT NULL AND status_code <> 200
"""

OTHER_ERRORS_SQL = _LINKS_SQL + """
, f AS (
  SELECT repo_id, path, url,
    CASE WHEN rurl IS NULL THEN 'MissingResponse' WHEN status_code IS NULL THEN coalesce(et, 'ConnectionError')
         ELSE 'JSONDecodeError' END AS error_type,
    CASE WHEN rurl IS NULL THEN 'no stored response for ' || url
         WHEN status_code IS NULL THEN coalesce(em, 'no response')
         ELSE 'response body is not valid JSON' END AS detail
  FROM lr WHERE rurl IS NULL OR status_code IS NULL OR (status_code = 200 AND NOT valid))
SELECT repo_id, path, url, error_type,
  CASE WHEN starts_with(detail, error_type || ': ') THEN detail ELSE error_type || ': ' || detail END
    AS error_message, 0 AS depth
FROM f
"""

# Appended to ``RESPONSES_CTE`` alone.
DEDUP_LINKS_SQL = """
SELECT t.value->>'$' AS url, count(DISTINCT r.repo_id)::BIGINT AS n_repos, min(r.repo_id) AS first_repo_id
FROM roots r, json_tree(r.body) t
WHERE t.type = 'VARCHAR' AND starts_with(t.value->>'$', 'https://api.codehub.example/')
  AND NOT contains(t.value->>'$', '{') AND NOT contains(t.value->>'$', '}')
GROUP BY 1
"""

"""Root-record entries: keeping requested keys, splitting URL from non-URL
entries, typing and previewing values.

An *entry* is one top-level key of a repository's root document with its
value text and JSON type. Selection keeps the requested keys in request
order; a requested key that is absent is skipped, a JSON null is kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repolens.functions.json import preview, value_text
from repolens.functions.patterns import contains_http, is_api_url, is_template_url
from repolens.operators.flatten import top_level

# The root keys a collector asks for, in request order. The seven dotted
# names are looked up literally as top-level keys, so they never match.
REQUESTED_KEYS = [
    "fork", "html_url", "homepage",
    "created_at", "updated_at", "pushed_at",
    "size", "stargazers_count", "forks_count", "subscribers_count",
    "open_issues_count", "network_count",
    "has_issues", "has_projects", "has_downloads", "has_wiki", "has_pages",
    "has_discussions", "archived", "disabled", "allow_forking", "has_pull_requests",
    "owner.login", "owner.type", "license.key", "license.name", "license.spdx_id",
    "organization.login", "organization.type",
    "contributors_url", "commits_url", "issues_url", "issue_comment_url",
    "pulls_url", "releases_url", "languages_url", "branches_url", "tags_url",
    "events_url", "issue_events_url", "comments_url", "labels_url",
    "milestones_url", "deployments_url", "stargazers_url", "subscribers_url",
]

# The requested keys that can match a top-level key; rank is the place here.
SELECTED_KEYS = [k for k in REQUESTED_KEYS if "." not in k]

# Nested fields the request meant: output column, parent key, child key.
NESTED_FIELDS = [
    ("owner_login", "owner", "login"),
    ("owner_type", "owner", "type"),
    ("license_key", "license", "key"),
    ("license_name", "license", "name"),
    ("license_spdx_id", "license", "spdx_id"),
    ("organization_login", "organization", "login"),
    ("organization_type", "organization", "type"),
]

# Paths removed from walks: web links, template links and identifiers.
DROP_PATHS = [
    "html_url", "homepage",
    "commits_url", "issues_url", "issue_comment_url", "pulls_url", "releases_url",
    "branches_url", "issue_events_url", "comments_url", "labels_url", "milestones_url",
    "id", "node_id", "gravatar_id",
]


def root_entries(roots: DataFrame) -> DataFrame:
    """``(repo_id, pos, key, t, y)``: every top-level entry of each root document."""
    nodes = top_level(roots, ["repo_id"], type_col="body_type")
    return nodes.select("repo_id", F.element_at("ord", 1).alias("pos"), "key", "t", "y")


def selected_entries(roots: DataFrame, keys: list[str] = SELECTED_KEYS) -> DataFrame:
    """``(repo_id, rank, key, t, y)``: entries whose key is requested, ranked
    by request order. The key list is a literal array, so the lookup is an
    expression on each row, not a join."""
    requested = F.array(*[F.lit(k) for k in keys])
    rank = (F.array_position(requested, F.col("key")) - 1).cast("int")
    e = root_entries(roots).withColumn("rank", rank).filter(F.col("rank") >= 0)
    return e.select("repo_id", "rank", "key", "t", "y")


def select_keys(entries: DataFrame) -> DataFrame:
    """Selected entries with their JSON type and plain value text."""
    return entries.select("repo_id", "rank", "key", F.col("y").alias("dtype"),
                          value_text(F.col("t"), F.col("y")).alias("value"))


def url_flag(entries: DataFrame) -> DataFrame:
    """Add ``is_url``: the value is a string containing 'http'."""
    return entries.withColumn("is_url", contains_http(F.col("t"), F.col("y")))


def non_url_fields(entries: DataFrame) -> DataFrame:
    """Entries whose value is not a string containing 'http'."""
    e = url_flag(entries).filter(~F.col("is_url"))
    return e.select("repo_id", "rank", "key", value_text(F.col("t"), F.col("y")).alias("value"))


def url_fields(entries: DataFrame) -> DataFrame:
    """Entries whose value is a string containing 'http'."""
    e = url_flag(entries).filter(F.col("is_url"))
    return e.select("repo_id", "rank", "key", F.col("t").alias("value"))


def merge_fields(entries: DataFrame) -> DataFrame:
    """All entries, non-URL ones first then URL ones, each by rank, numbered
    from 0 per repository.

    The position is a rank over at most the requested keys per repository,
    so the window is small whatever the data size.
    """
    e = url_flag(entries)
    w = Window.partitionBy("repo_id").orderBy(F.col("is_url"), F.col("rank"))
    return e.select("repo_id", (F.row_number().over(w) - 1).cast("int").alias("position"),
                    "key", "is_url", value_text(F.col("t"), F.col("y")).alias("value"),
                    "t", "y", "rank")


def field_counts(entries: DataFrame) -> DataFrame:
    """Per repository: how many selected entries are URL entries and how many not."""
    e = url_flag(entries)
    return e.groupBy("repo_id").agg(
        F.count_if(~F.col("is_url")).alias("n_non_url"),
        F.count_if(F.col("is_url")).alias("n_url"))


def mark_api_urls(entries: DataFrame) -> DataFrame:
    """Each entry with ``is_api_url``: a string starting with the API root."""
    return entries.select("repo_id", "key", is_api_url(F.col("t"), F.col("y")).alias("is_api_url"))


def mark_template_urls(entries: DataFrame) -> DataFrame:
    """Each entry with ``is_template_url``: a string holding '{' and '}'."""
    return entries.select("repo_id", "key",
                          is_template_url(F.col("t"), F.col("y")).alias("is_template_url"))


def describe_values(entries: DataFrame, width: int = 120) -> DataFrame:
    """Each entry with its JSON type and a ``width``-character preview."""
    return entries.select("repo_id", "key", F.col("y").alias("dtype"),
                          preview(F.col("t"), F.col("y"), width).alias("example_value"))


def drop_paths(entries: DataFrame, paths: list[str] = DROP_PATHS) -> DataFrame:
    """Entries whose whole key is not one of ``paths`` (exact match)."""
    return entries.filter(~F.col("key").isin(paths)).select("repo_id", "rank", "key")


def select_nested_keys(roots: DataFrame) -> DataFrame:
    """The seven nested owner, licence and organization fields per root
    document; a missing or null parent or child, or a non-string child,
    gives NULL. The document is parsed once into a variant."""
    parsed = roots.select("repo_id", F.try_parse_json(F.col("body")).alias("_v"))
    cols = []
    for name, parent, child in NESTED_FIELDS:
        path = f"$.{parent}.{child}"
        node = F.try_variant_get(F.col("_v"), path, "variant")
        is_str = F.substring(F.schema_of_variant(node), 1, 6) == "STRING"
        cols.append(F.when(is_str, F.try_variant_get(F.col("_v"), path, "string")).alias(name))
    return parsed.select("repo_id", *cols)


def _sql_list(items: list[str]) -> str:
    return "[" + ", ".join("'" + k + "'" for k in items) + "]"


# Reference SQL (DuckDB) for the entry queries, built on the root documents
# of :data:`repolens.sources.responses.RESPONSES_CTE`.
ENTRIES_CTE = f"""
, entries AS (
  SELECT r.repo_id, j.key, j.value AS raw, j.type AS jt,
    CASE j.type WHEN 'VARCHAR' THEN 'str' WHEN 'BOOLEAN' THEN 'bool' WHEN 'NULL' THEN 'NoneType'
      WHEN 'OBJECT' THEN 'dict' WHEN 'ARRAY' THEN 'list' WHEN 'DOUBLE' THEN 'float' ELSE 'int' END AS dtype,
    CASE WHEN j.type = 'VARCHAR' THEN json_extract_string(j.value, '$')
         WHEN j.type = 'NULL' THEN NULL ELSE j.value::VARCHAR END AS value
  FROM roots r, json_each(r.body) j),
sel AS (
  SELECT repo_id, (list_position({_sql_list(SELECTED_KEYS)}, key) - 1)::INT AS rank, key, dtype, value,
    coalesce(dtype = 'str' AND contains(value, 'http'), false) AS is_url
  FROM entries WHERE list_contains({_sql_list(SELECTED_KEYS)}, key))
"""

SELECT_KEYS_SQL = "SELECT repo_id, rank, key, dtype, value FROM sel"

NON_URL_FIELDS_SQL = "SELECT repo_id, rank, key, value FROM sel WHERE NOT is_url"

URL_FIELDS_SQL = "SELECT repo_id, rank, key, value FROM sel WHERE is_url"

MERGE_FIELDS_SQL = """
SELECT repo_id, (row_number() OVER (PARTITION BY repo_id ORDER BY is_url, rank) - 1)::INT AS position,
  key, is_url, value FROM sel
"""

FIELD_COUNTS_SQL = """
SELECT repo_id, count(*) FILTER (WHERE NOT is_url)::BIGINT AS n_non_url,
  count(*) FILTER (WHERE is_url)::BIGINT AS n_url FROM sel GROUP BY repo_id
"""

IS_API_URL_SQL = """
SELECT repo_id, key, coalesce(dtype = 'str' AND starts_with(value, 'https://api.codehub.example/'), false)
  AS is_api_url FROM sel
"""

IS_TEMPLATE_URL_SQL = """
SELECT repo_id, key, coalesce(dtype = 'str' AND contains(value, '{') AND contains(value, '}'), false)
  AS is_template_url FROM sel
"""

DESCRIBE_VALUES_SQL = """
SELECT repo_id, key, dtype,
  substr(CASE dtype WHEN 'NoneType' THEN 'None' WHEN 'bool' THEN (CASE value WHEN 'true' THEN 'True' ELSE 'False' END)
         ELSE value END, 1, 120) AS example_value
FROM sel
"""

DROP_PATHS_SQL = f"SELECT repo_id, rank, key FROM sel WHERE NOT list_contains({_sql_list(DROP_PATHS)}, key)"

SELECT_NESTED_KEYS_SQL = """
SELECT repo_id,
""" + ",\n".join(
    f"  CASE WHEN json_type(body, '$.{p}.{c}') = 'VARCHAR' THEN json_extract_string(body, '$.{p}.{c}') END AS {n}"
    for n, p, c in NESTED_FIELDS) + "\nFROM roots"

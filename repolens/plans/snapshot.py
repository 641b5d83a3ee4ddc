"""Keeping the collected tables current: one record per repository, one row
per event, and merging fresh crawls into stored tables.

Merges decide per repository first (a table with one row per repository),
then route whole lists by that decision, so no repository ever mixes rows of
two sources.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repolens.sources.decode import typed


def dedup_repo_snapshot(repos: DataFrame) -> DataFrame:
    """Per repository its latest read, every column kept, plus ``n_reads``,
    the number of distinct reads (fetched_at values)."""
    cols = [c for c in repos.columns if c != "repo_id"]
    latest = F.max_by(F.struct(*cols), "fetched_at")
    out = repos.groupBy("repo_id").agg(latest.alias("_r"),
                                       F.count_distinct("fetched_at").alias("n_reads"))
    return out.select("repo_id", *[F.col("_r")[c].alias(c) for c in cols], "n_reads")


def dedup_event_log(events: DataFrame) -> DataFrame:
    """One row per event id; repeated deliveries are identical copies."""
    return events.dropDuplicates(["event_id"])


def crawled_records(roots: DataFrame) -> DataFrame:
    """``(repo_id, full_name, stargazers_count, archived, fetched_at)`` read
    from crawled root documents; repo_id is the requested repository's."""
    v = F.try_parse_json(F.col("body"))
    return roots.select(
        "repo_id",
        typed(v, "$.full_name", "string").alias("full_name"),
        typed(v, "$.stargazers_count", "bigint").alias("stargazers_count"),
        typed(v, "$.archived", "boolean").alias("archived"),
        "fetched_at")


def refresh_repo_snapshot(repos: DataFrame, roots: DataFrame) -> DataFrame:
    """Upsert crawled root documents into the snapshot: per repository the
    crawl wins when nothing is stored or it is strictly newer; ties keep the
    stored record. ``source`` says which side won."""
    snap = dedup_repo_snapshot(repos.select("repo_id", "full_name", "stargazers_count",
                                            "archived", "fetched_at")).drop("n_reads")
    crawl = crawled_records(roots)
    cols = ["full_name", "stargazers_count", "archived", "fetched_at"]
    j = snap.alias("s").join(crawl.alias("c"), "repo_id", "full_outer")
    crawl_wins = F.col("c.fetched_at").isNotNull() & (
        F.col("s.fetched_at").isNull() | (F.col("c.fetched_at") > F.col("s.fetched_at")))
    return j.select(
        "repo_id",
        *[F.when(crawl_wins, F.col(f"c.{c}")).otherwise(F.col(f"s.{c}")).alias(c) for c in cols],
        F.when(crawl_wins, F.lit("crawl")).otherwise(F.lit("snapshot")).alias("source"))


def upsert_contributor_lists(stored: DataFrame, crawled: DataFrame,
                             crawled_times: DataFrame) -> DataFrame:
    """Replace a repository's stored contributor list by its crawled list
    when the crawl exists and is strictly newer (or nothing is stored).

    ``crawled`` holds decoded rows; ``crawled_times`` one row per repository
    whose crawled list exists, ``(repo_id, crawl_time)``. Lists move whole.
    """
    rows = stored.dropDuplicates(["repo_id", "pos"])
    stored_times = rows.groupBy("repo_id").agg(F.max("fetched_at").alias("stored_time"))
    decide = stored_times.join(crawled_times, "repo_id", "full_outer").select(
        "repo_id",
        F.when(F.col("crawl_time").isNotNull()
               & (F.col("stored_time").isNull() | (F.col("crawl_time") > F.col("stored_time"))),
               F.lit("crawl")).otherwise(F.lit("stored")).alias("source"))
    cols = ["repo_id", "pos", "contributor_id", "login", "contributions"]
    keep_stored = rows.select(*cols).join(decide.filter(F.col("source") == "stored"), "repo_id")
    take_crawl = crawled.select(*cols).join(decide.filter(F.col("source") == "crawl"), "repo_id")
    return keep_stored.unionByName(take_crawl).select(*cols, "source")


# Reference SQL (DuckDB) over the tables; the crawl queries are appended to
# ``responses.RESPONSES_CTE``.
DEDUP_REPO_SNAPSHOT_SQL = """
SELECT repo_id, full_name, stargazers_count, archived, updated_at, fetched_at,
  (SELECT count(DISTINCT r2.fetched_at) FROM repos r2 WHERE r2.repo_id = r.repo_id)::BIGINT AS n_reads
FROM repos r QUALIFY row_number() OVER (PARTITION BY repo_id ORDER BY fetched_at DESC) = 1
"""

DEDUP_EVENT_LOG_SQL = """
SELECT DISTINCT ON (event_id) event_id, repo_id, type, actor_login, created_at, received_at, payload
FROM repo_events
"""

REFRESH_REPO_SNAPSHOT_SQL = """
, snap AS (SELECT repo_id, full_name, stargazers_count, archived, fetched_at FROM repos
           QUALIFY row_number() OVER (PARTITION BY repo_id ORDER BY fetched_at DESC) = 1),
crawl AS (
  SELECT repo_id,
    CASE WHEN json_type(body, '$.full_name') = 'VARCHAR' THEN body->>'$.full_name' END AS full_name,
    CASE WHEN json_type(body, '$.stargazers_count') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(body->>'$.stargazers_count' AS BIGINT) END AS stargazers_count,
    CASE WHEN json_type(body, '$.archived') = 'BOOLEAN' THEN (body->>'$.archived')::BOOLEAN END AS archived,
    fetched_at
  FROM roots),
j AS (SELECT coalesce(s.repo_id, c.repo_id) AS repo_id, s.full_name AS sf, s.stargazers_count AS ss,
             s.archived AS sa, s.fetched_at AS st, c.full_name AS cf, c.stargazers_count AS cs,
             c.archived AS ca, c.fetched_at AS ct,
             c.fetched_at IS NOT NULL AND (s.fetched_at IS NULL OR c.fetched_at > s.fetched_at) AS cw
      FROM snap s FULL OUTER JOIN crawl c ON s.repo_id = c.repo_id)
SELECT repo_id, CASE WHEN cw THEN cf ELSE sf END AS full_name,
  CASE WHEN cw THEN cs ELSE ss END AS stargazers_count, CASE WHEN cw THEN ca ELSE sa END AS archived,
  CASE WHEN cw THEN ct ELSE st END AS fetched_at, CASE WHEN cw THEN 'crawl' ELSE 'snapshot' END AS source
FROM j
"""


def _upsert_sql() -> str:
    from repolens.sources.decode import _list_pages_sql
    return _list_pages_sql("contributors") + """
, ct AS (SELECT ok.repo_id, e.fetched_at AS crawl_time
         FROM ok JOIN eff e ON e.url = ok.root_url || '/contributors' AND e.page = 1 WHERE e.valid),
st AS (SELECT repo_id, max(fetched_at) AS stored_time FROM contributors GROUP BY repo_id),
d AS (SELECT coalesce(st.repo_id, ct.repo_id) AS repo_id,
        CASE WHEN ct.crawl_time IS NOT NULL AND (st.stored_time IS NULL OR ct.crawl_time > st.stored_time)
             THEN 'crawl' ELSE 'stored' END AS source
      FROM st FULL OUTER JOIN ct ON st.repo_id = ct.repo_id),
kept AS (SELECT DISTINCT ON (repo_id, pos) repo_id, pos, contributor_id, login, contributions FROM contributors),
fresh AS (SELECT repo_id, pos, TRY_CAST(e->>'$.id' AS BIGINT) AS contributor_id, e->>'$.login' AS login,
            TRY_CAST(e->>'$.contributions' AS BIGINT) AS contributions FROM el)
SELECT k.*, 'stored' AS source FROM kept k JOIN d USING (repo_id) WHERE d.source = 'stored'
UNION ALL
SELECT f.*, 'crawl' AS source FROM fresh f JOIN d USING (repo_id) WHERE d.source = 'crawl'
"""


UPSERT_CONTRIBUTOR_LISTS_SQL = _upsert_sql()

"""Activity trends and cross-repository summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repolens.plans.events import distinct_events
from repolens.plans.languages import primary_languages
from repolens.sources.tables import latest_repos


def daily_event_activity(events: DataFrame) -> DataFrame:
    """Per repository and UTC day of occurrence: events, distinct actors
    (exact, case-sensitive) and pushes."""
    ev = distinct_events(events).withColumn("day", F.to_date("created_at"))
    return ev.groupBy("repo_id", "day").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count_distinct("actor_login").alias("n_actors"),
        F.count_if(F.col("type") == "PushEvent").alias("n_pushes"))


def contributor_reach(contributors: DataFrame) -> DataFrame:
    """Per contributor account (by id, not login): repositories, total
    contributions and whether any of its rows is a bot."""
    rows = contributors.dropDuplicates(["repo_id", "pos"]).filter(F.col("contributor_id").isNotNull())
    return rows.groupBy("contributor_id").agg(
        F.count_distinct("repo_id").alias("n_repos"),
        F.sum(F.coalesce("contributions", F.lit(0))).cast("bigint").alias("total_contributions"),
        F.max(F.col("user_type") == "Bot").alias("is_bot"))


def language_ecosystem_summary(languages: DataFrame, repos: DataFrame) -> DataFrame:
    """Per primary language: repositories leading with it, their stars and
    the share archived (latest read of each repository)."""
    prim = primary_languages(languages)
    latest = latest_repos(repos.select("repo_id", "fetched_at", "stargazers_count", "archived"))
    j = prim.join(latest, "repo_id")
    return j.groupBy("language").agg(
        F.count(F.lit(1)).alias("n_repos"),
        F.sum("stargazers_count").cast("bigint").alias("total_stars"),
        F.avg(F.col("archived").cast("double")).alias("archived_share"))


def star_surges(events: DataFrame, least: int = 3, spread: float = 3.0, days: int = 28) -> DataFrame:
    """UTC days on which a repository got far more stars than usual: at least
    ``least``, and above the daily mean of the ``days`` before by more than
    ``spread`` times its square root, which is how much rare events vary.

    ``n_single_use`` counts stars of accounts with no other event in the whole
    log. Many of them suggest that stars were bought, so that popularity says
    little. A surge of other accounts rather follows a release or a mention.

    Stars are counted by day first: the window has a row for each day of a
    repository, however many stars it got. Single-use accounts come from one
    partial aggregate per account and carry their day along, so that events
    never join on accounts. Copies of an event leave both ids of an account's
    events equal, so only stars need a dedup."""
    ev = events.select("event_id", "repo_id", "actor_login", "type", F.to_date("created_at").alias("day"))
    stars = distinct_events(ev.filter("type = 'WatchEvent'")).groupBy("repo_id", "day").agg(F.count(F.lit(1)).alias("n_stars"))
    before = Window.partitionBy("repo_id").orderBy(F.unix_date("day")).rangeBetween(-days, -1)
    usual = stars.withColumn("usual_stars", F.coalesce(F.sum("n_stars").over(before), F.lit(0)) / F.lit(float(days)))
    surges = usual.filter((F.col("n_stars") >= least) & (F.col("n_stars") > F.col("usual_stars") + spread * F.sqrt("usual_stars")))
    single = (ev.filter("actor_login IS NOT NULL").groupBy("actor_login")
              .agg(F.min(F.struct("event_id", "repo_id", "day", "type")).alias("only"), F.max("event_id").alias("last"))
              .filter("only.event_id = last AND only.type = 'WatchEvent'").groupBy("only.repo_id", "only.day").agg(F.count(F.lit(1)).alias("n_single_use")))
    return surges.join(single, ["repo_id", "day"], "left").select(
        "repo_id", "day", "n_stars", "usual_stars", F.coalesce("n_single_use", F.lit(0)).alias("n_single_use"))


# Reference SQL (DuckDB) over the tables.
STAR_SURGES_SQL = """
WITH e AS (SELECT DISTINCT ON (event_id) repo_id, actor_login, type, created_at::DATE AS day FROM repo_events),
a AS (SELECT *, count(*) OVER (PARTITION BY actor_login) = 1 AND actor_login IS NOT NULL AS single FROM e),
s AS (SELECT repo_id, day, count(*)::BIGINT AS n_stars, count(*) FILTER (WHERE single)::BIGINT AS n_single_use
      FROM a WHERE type = 'WatchEvent' GROUP BY ALL),
u AS (SELECT s.*, (SELECT coalesce(sum(p.n_stars), 0) FROM s p WHERE p.repo_id = s.repo_id AND p.day < s.day AND p.day >= s.day - 28) / 28.0::DOUBLE
      AS usual_stars FROM s)
SELECT repo_id, day, n_stars, usual_stars, n_single_use FROM u
WHERE n_stars >= 3 AND n_stars > usual_stars + 3 * sqrt(usual_stars)
"""

DAILY_EVENT_ACTIVITY_SQL = """
WITH e AS (SELECT DISTINCT ON (event_id) * FROM repo_events)
SELECT repo_id, CAST(created_at AS DATE) AS day, count(*)::BIGINT AS n_events,
  count(DISTINCT actor_login)::BIGINT AS n_actors,
  count(*) FILTER (WHERE type = 'PushEvent')::BIGINT AS n_pushes
FROM e GROUP BY repo_id, CAST(created_at AS DATE)
"""

CONTRIBUTOR_REACH_SQL = """
WITH c AS (SELECT DISTINCT ON (repo_id, pos) * FROM contributors)
SELECT contributor_id, count(DISTINCT repo_id)::BIGINT AS n_repos,
  sum(coalesce(contributions, 0))::BIGINT AS total_contributions,
  bool_or(coalesce(user_type = 'Bot', false)) AS is_bot
FROM c WHERE contributor_id IS NOT NULL GROUP BY contributor_id
"""

LANGUAGE_ECOSYSTEM_SUMMARY_SQL = """
WITH l AS (SELECT DISTINCT ON (repo_id, language) repo_id, language, code_size
           FROM repo_languages WHERE code_size > 0),
p AS (SELECT repo_id, arg_min(language, (-code_size, language)) AS language FROM l GROUP BY repo_id),
r AS (SELECT repo_id, stargazers_count, archived FROM repos
      QUALIFY row_number() OVER (PARTITION BY repo_id ORDER BY fetched_at DESC) = 1)
SELECT p.language, count(*)::BIGINT AS n_repos, sum(r.stargazers_count)::BIGINT AS total_stars,
  avg(r.archived::INT)::DOUBLE AS archived_share
FROM p JOIN r USING (repo_id) GROUP BY p.language
"""

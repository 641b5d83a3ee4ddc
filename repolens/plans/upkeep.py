"""Repository history, crawl planning and measures of how a project is
tended: turnaround of issues and return of its people."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repolens.functions.json import is_valid_json
from repolens.functions.patterns import API_ROOT
from repolens.plans.events import distinct_events
from repolens.sources.decode import typed
from repolens.sources.responses import repo_scan
from repolens.sources.tables import latest_by

TRACKED = {"full_name": "string", "archived": "boolean", "stargazers_count": "bigint",
           "forks_count": "bigint", "open_issues_count": "bigint"}
# URL of a repository's root document.
ROOT_URL = rf"^\Q{API_ROOT}\Erepos/[^/]*/[^/]*$"


def repo_history(repos: DataFrame, crawl_requests: DataFrame, api_responses: DataFrame) -> DataFrame:
    """One row per version of a repository's record, with the time it held.

    Reads come from the snapshot and from every fetched root document; at
    equal times the snapshot wins. The window covers one repository's reads.
    Fields are read before the join, so no body is shuffled.
    """
    roots = repo_scan(crawl_requests).select("repo_id", F.col("root_url").alias("url"))
    documents = (api_responses.filter((F.col("page") == 1) & (F.col("status_code") == 200) & F.col("url").rlike(ROOT_URL))
                 .filter(is_valid_json(F.col("body"))).withColumn("v", F.try_parse_json("body"))
                 .filter(F.schema_of_variant("v").startswith("OBJECT")))
    fetched = documents.select(
        "url", "fetched_at", F.lit(1).alias("rank"), *[typed(F.col("v"), f"$.{c}", kind).alias(c) for c, kind in TRACKED.items()]
    ).join(roots, "url").drop("url")
    reads = (repos.select("repo_id", "fetched_at", F.lit(0).alias("rank"), *TRACKED).unionByName(fetched)
             .groupBy("repo_id", "fetched_at").agg(F.min_by(F.struct(*TRACKED), "rank").alias("now")))
    order = Window.partitionBy("repo_id").orderBy("fetched_at")
    steps = reads.withColumn("new", F.coalesce(~F.lag("now").over(order).eqNullSafe(F.col("now")), F.lit(True)))
    versions = (steps.withColumn("version", F.sum(F.col("new").cast("int")).over(order)).groupBy("repo_id", "version")
                .agg(F.min("fetched_at").alias("valid_from"), F.first("now").alias("now"), F.count(F.lit(1)).alias("n_reads")))
    until = F.lead("valid_from").over(Window.partitionBy("repo_id").orderBy("version"))
    return versions.select("repo_id", "valid_from", until.alias("valid_to"), "now.*", "n_reads")


def plan_next_crawl(events: DataFrame, repos: DataFrame, **lists: DataFrame) -> DataFrame:
    """Stored records and lists that events have outdated since they were
    fetched, with the URL to request. ``lists`` are tables by part name."""
    tables = {"root": repos, **lists}
    times = reduce(DataFrame.unionByName, [t.groupBy("repo_id").agg(F.max("fetched_at").alias("at")).withColumn("part", F.lit(part))
                                           for part, t in tables.items()])
    stored = times.groupBy("repo_id").agg(*[F.max(F.when(F.col("part") == part, F.col("at"))).alias(part) for part in tables])
    counts = distinct_events(events).select("repo_id", "created_at").join(stored, "repo_id", "left").groupBy("repo_id").agg(*[
        F.struct(F.lit(part).alias("part"), F.max(part).alias("stored_at"),
                 F.count_if(F.col(part).isNull() | (F.col("created_at") > F.col(part))).alias("n_new_events")).alias(part)
        for part in tables])
    names = latest_by(repos, ["repo_id"], "fetched_at", ["full_name"])
    return (counts.select("repo_id", F.inline(F.array(*tables))).filter("n_new_events > 0").join(names, "repo_id", "left")
            .select("repo_id", "part", F.concat(F.lit(f"{API_ROOT}repos/"), "full_name", F.when(F.col("part") == "root", "")
                                                .otherwise(F.concat(F.lit("/"), "part"))).alias("url"), "stored_at", "n_new_events"))


def issue_turnaround(events: DataFrame) -> DataFrame:
    """Per repository, items opened and closed and the median time between,
    for issues and for pull requests. One repository's items are few enough
    for an exact median."""
    v = F.try_parse_json("payload")
    told = events.filter(F.col("type").isin("IssuesEvent", "PullRequestEvent") & is_valid_json(F.col("payload")))
    acts = distinct_events(told).select(
        "repo_id", "type", typed(v, "$.number", "bigint").alias("number"), typed(v, "$.action", "string").alias("action"), "created_at")
    items = acts.filter("number IS NOT NULL").groupBy("repo_id", "type", "number").agg(
        F.expr("min(created_at) FILTER (WHERE action = 'opened')").alias("opened"),
        F.expr("array_sort(collect_set(created_at) FILTER (WHERE action = 'closed'))").alias("closings"))
    closed = F.expr("filter(closings, c -> c >= opened)[0]")
    hours = (F.unix_micros(closed) - F.unix_micros("opened")) / 3_600_000_000
    return items.withColumn("hours", F.when(F.expr("size(filter(closings, c -> c >= opened)) > 0"), hours)).groupBy("repo_id", "type").agg(
        F.count(F.lit(1)).alias("n_items"), F.count("opened").alias("n_opened"), F.count("hours").alias("n_closed"),
        F.percentile("hours", F.lit(0.5)).alias("median_hours_to_close"))


def issue_first_response(events: DataFrame) -> DataFrame:
    """Each opened issue with its first comment by someone else.

    Openings and comments only meet by issue, and only a minimum is kept.
    Repeated deliveries change no minimum, so they need no dedup."""
    v = F.try_parse_json("payload")
    told = events.filter(F.col("type").isin("IssuesEvent", "IssueCommentEvent") & is_valid_json(F.col("payload"))).select(
        "repo_id", "type", "actor_login", "created_at", "event_id", typed(v, "$.action", "string").alias("action"),
        F.when(F.col("type") == "IssuesEvent", typed(v, "$.number", "bigint")).otherwise(typed(v, "$.issue.number", "bigint")).alias("number"))
    told = told.filter("number IS NOT NULL")
    issues = told.filter("type = 'IssuesEvent' AND action = 'opened'").groupBy("repo_id", "number").agg(
        F.min(F.struct("created_at", "event_id", "actor_login")).alias("opening")).select(
        "repo_id", "number", F.col("opening.created_at").alias("opened_at"), F.col("opening.actor_login").alias("author"))
    answers = told.filter("type = 'IssueCommentEvent' AND action = 'created'").select("repo_id", "number", "actor_login", "created_at")
    first = (issues.join(answers, ["repo_id", "number"]).filter("created_at >= opened_at AND NOT actor_login <=> author")
             .groupBy("repo_id", "number").agg(F.min("created_at").alias("first_response_at")))
    hours = (F.unix_micros("first_response_at") - F.unix_micros("opened_at")) / 3_600_000_000
    return issues.join(first, ["repo_id", "number"], "left").select("repo_id", "number", "opened_at", "first_response_at", hours.alias("response_hours"))


def actor_retention(events: DataFrame) -> DataFrame:
    """Per repository and month of first activity, how many newcomers are
    active in each later month."""
    months = events.select("repo_id", "actor_login", F.expr("year(created_at) * 12 + month(created_at) - 1").alias("m")).distinct()
    first = months.groupBy("repo_id", "actor_login").agg(F.collect_set("m").alias("all")).select(
        "repo_id", F.array_min("all").alias("cohort"), F.explode("all").alias("m"))
    active = first.groupBy("repo_id", "cohort", F.expr("m - cohort").alias("months_later")).agg(F.count(F.lit(1)).alias("n_active"))
    size = F.max(F.when(F.col("months_later") == 0, F.col("n_active"))).over(Window.partitionBy("repo_id", "cohort"))
    return active.select("repo_id", F.expr("make_date(cohort DIV 12, cohort % 12 + 1, 1)").alias("cohort_month"),
                         F.col("months_later").cast("int"), "n_active", size.alias("cohort_size"))


# Reference SQL (DuckDB) over the tables' views.
PLAN_NEXT_CRAWL_SQL = f"""
WITH e AS (SELECT DISTINCT ON (event_id) repo_id, created_at FROM repo_events),
stored AS (SELECT repo_id, 'root' AS part, max(fetched_at) AS stored_at FROM repos GROUP BY 1
  UNION ALL SELECT repo_id, 'contributors', max(fetched_at) FROM contributors GROUP BY 1
  UNION ALL SELECT repo_id, 'languages', max(fetched_at) FROM repo_languages GROUP BY 1
  UNION ALL SELECT repo_id, 'tags', max(fetched_at) FROM tags GROUP BY 1),
wanted AS (SELECT DISTINCT repo_id, part FROM e, (VALUES ('root'), ('contributors'), ('languages'), ('tags')) p(part)),
names AS (SELECT repo_id, arg_max(full_name, fetched_at) AS full_name FROM repos GROUP BY 1)
SELECT w.repo_id, w.part, '{API_ROOT}repos/' || full_name || CASE part WHEN 'root' THEN '' ELSE '/' || part END AS url,
  stored_at, (SELECT count(*) FROM e WHERE e.repo_id = w.repo_id AND (stored_at IS NULL OR e.created_at > stored_at)) AS n_new_events
FROM wanted w LEFT JOIN stored USING (repo_id, part) LEFT JOIN names USING (repo_id) WHERE n_new_events > 0
"""

ISSUE_TURNAROUND_SQL = """
WITH e AS (SELECT DISTINCT ON (event_id) repo_id, type, created_at, payload FROM repo_events
  WHERE type IN ('IssuesEvent', 'PullRequestEvent') AND json_valid(payload)),
a AS (SELECT repo_id, type, created_at, (payload->>'$.number')::BIGINT AS number, payload->>'$.action' AS action FROM e
  WHERE json_type(payload, '$.number') IN ('BIGINT', 'UBIGINT')),
o AS (SELECT repo_id, type, number, min(created_at) FILTER (WHERE action = 'opened') AS opened FROM a GROUP BY ALL),
c AS (SELECT o.repo_id, o.type, o.number, any_value(opened) AS opened, min(a.created_at) AS closed FROM o LEFT JOIN a
  ON a.repo_id = o.repo_id AND a.type = o.type AND a.number = o.number AND a.action = 'closed' AND a.created_at >= opened GROUP BY ALL)
SELECT repo_id, type, count(*)::BIGINT AS n_items, count(opened)::BIGINT AS n_opened, count(closed)::BIGINT AS n_closed,
  median((epoch_us(closed) - epoch_us(opened)) / 3600000000.0) AS median_hours_to_close FROM c GROUP BY ALL
"""

ISSUE_FIRST_RESPONSE_SQL = """
WITH e AS (SELECT DISTINCT ON (event_id) * FROM repo_events WHERE type IN ('IssuesEvent', 'IssueCommentEvent') AND json_valid(payload)),
o AS (SELECT repo_id, (payload->>'$.number')::BIGINT AS number, arg_min(actor_login, (created_at, event_id)) AS author, min(created_at) AS opened_at
  FROM e WHERE type = 'IssuesEvent' AND payload->>'$.action' = 'opened' AND json_type(payload, '$.number') IN ('BIGINT', 'UBIGINT') GROUP BY ALL),
a AS (SELECT repo_id, (payload->>'$.issue.number')::BIGINT AS number, actor_login, created_at
  FROM e WHERE type = 'IssueCommentEvent' AND payload->>'$.action' = 'created' AND json_type(payload, '$.issue.number') IN ('BIGINT', 'UBIGINT'))
SELECT o.repo_id, o.number, opened_at, min(created_at) AS first_response_at,
  (epoch_us(min(created_at)) - epoch_us(opened_at)) / 3600000000.0 AS response_hours
FROM o LEFT JOIN a ON a.repo_id = o.repo_id AND a.number = o.number AND created_at >= opened_at AND actor_login IS DISTINCT FROM author
GROUP BY o.repo_id, o.number, opened_at
"""

ACTOR_RETENTION_SQL = """
WITH m AS (SELECT DISTINCT repo_id, actor_login, date_trunc('month', created_at)::DATE AS month FROM repo_events),
f AS (SELECT *, min(month) OVER (PARTITION BY repo_id, actor_login) AS cohort_month FROM m),
n AS (SELECT repo_id, cohort_month, date_diff('month', cohort_month, month)::INT AS months_later, count(*)::BIGINT AS n_active FROM f GROUP BY ALL)
SELECT *, max(n_active) FILTER (WHERE months_later = 0) OVER (PARTITION BY repo_id, cohort_month) AS cohort_size FROM n
"""

REPO_HISTORY_SQL = f"""
WITH scan AS (SELECT repo_id, '{API_ROOT}repos/' || arg_min(full_name, (requested_at, request_id)) AS url FROM crawl_requests GROUP BY 1),
docs AS (SELECT repo_id, fetched_at, body FROM api_responses JOIN scan USING (url)
  WHERE page = 1 AND status_code = 200 AND json_valid(body) AND CASE WHEN json_valid(body) THEN json_type(body) END = 'OBJECT'),
reads AS (SELECT repo_id, fetched_at, 0 AS rank, full_name, archived, stargazers_count, forks_count, open_issues_count FROM repos
  UNION ALL SELECT repo_id, fetched_at, 1, body->>'$.full_name', (body->>'$.archived')::BOOLEAN, (body->>'$.stargazers_count')::BIGINT,
    (body->>'$.forks_count')::BIGINT, (body->>'$.open_issues_count')::BIGINT FROM docs),
r AS (SELECT DISTINCT ON (repo_id, fetched_at) *, concat_ws('|', coalesce(full_name, '-'), coalesce(archived::VARCHAR, '-'),
    coalesce(stargazers_count, -1), coalesce(forks_count, -1), coalesce(open_issues_count, -1)) AS mark
  FROM reads ORDER BY repo_id, fetched_at, rank),
s AS (SELECT *, (mark IS DISTINCT FROM lag(mark) OVER (PARTITION BY repo_id ORDER BY fetched_at))::INT AS new FROM r),
v AS (SELECT *, sum(new) OVER (PARTITION BY repo_id ORDER BY fetched_at) AS version FROM s),
g AS (SELECT repo_id, version, min(fetched_at) AS valid_from, any_value(full_name) AS full_name, any_value(archived) AS archived,
    any_value(stargazers_count) AS stargazers_count, any_value(forks_count) AS forks_count,
    any_value(open_issues_count) AS open_issues_count, count(*)::BIGINT AS n_reads FROM v GROUP BY 1, 2)
SELECT repo_id, valid_from, lead(valid_from) OVER (PARTITION BY repo_id ORDER BY version) AS valid_to,
  full_name, archived, stargazers_count, forks_count, open_issues_count, n_reads FROM g
"""

"""Contributor concentration: how much a repository depends on few people.

Every measure is computed from a per-repository histogram of contribution
counts, ``(repo_id, x) -> c``. Building it is a partially aggregated group-by,
so a repository holding a large share of all contributor rows never lands in
one task as raw rows; the rank-dependent measures (top-5 share, Gini) then run
a window over distinct values only, which stays small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def contributor_histogram(contributors: DataFrame) -> DataFrame:
    """``(repo_id, x, c)``: how many of a repository's contributors made x
    contributions (NULL read as 0). Copies by (repo_id, pos) count once."""
    rows = contributors.dropDuplicates(["repo_id", "pos"])
    return (rows.select("repo_id", F.coalesce("contributions", F.lit(0)).cast("bigint").alias("x"))
                .groupBy("repo_id", "x").agg(F.count(F.lit(1)).alias("c")))


def contributor_features(contributors: DataFrame, top: int = 5) -> DataFrame:
    """Per repository: num_contributors, total_contributions,
    top1_contribution_share, top5_contribution_share, contribution_gini and
    median_contributions.

    Gini uses ((n + 1)·S − 2·Σ k·x_k) / (n·S) with k ranking x descending.
    For a value v held by c contributors with g contributors above it, those
    ranks sum to c·g + c·(c + 1)/2, so ties need no ordering. Shares and Gini
    are NULL when S = 0. The median is exact, averaging the two middle values
    for an even count.
    """
    hist = contributor_histogram(contributors)
    by_repo = Window.partitionBy("repo_id")
    asc = by_repo.orderBy("x").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = (hist
              .withColumn("n_all", F.sum("c").over(by_repo))
              .withColumn("upto", F.sum("c").over(asc)))
    # above: contributors with more than x; their descending ranks sum to
    # c * above + c * (c + 1) / 2. Middle positions (ascending, 1-based) are
    # floor((n + 1) / 2) and floor(n / 2) + 1.
    above = "(n_all - upto)"
    agg = ranked.groupBy("repo_id").agg(*[F.expr(a) for a in [
        "sum(c) AS n",
        "sum(c * x) AS s",
        "max(x) AS mx",
        f"sum(greatest(0, least(c, {top} - {above})) * x) AS top_sum",
        f"sum(x * (c * {above} + c * (c + 1) / 2)) AS kx",
        "min(CASE WHEN upto >= floor((n_all + 1) / 2) THEN x END) AS m_lo",
        "min(CASE WHEN upto >= floor(n_all / 2) + 1 THEN x END) AS m_hi",
    ]])
    sd = "CAST(s AS DOUBLE)"
    return agg.selectExpr(
        "repo_id", "n AS num_contributors", "s AS total_contributions",
        f"CASE WHEN s <> 0 THEN mx / {sd} END AS top1_contribution_share",
        f"CASE WHEN s <> 0 THEN top_sum / {sd} END AS top5_contribution_share",
        f"CASE WHEN s <> 0 THEN ((n + 1) * {sd} - 2 * kx) / (n * {sd}) END AS contribution_gini",
        "(m_lo + m_hi) / 2.0D AS median_contributions")


# Reference SQL (DuckDB) for contributor_features over a ``contributors`` view:
# the textbook rank-based formulas, used by the tests as an independent check.
CONTRIBUTOR_FEATURES_SQL = """
WITH c AS (
  SELECT DISTINCT ON (repo_id, pos) repo_id, COALESCE(contributions, 0) AS x
  FROM contributors),
r AS (
  SELECT repo_id, x, row_number() OVER (PARTITION BY repo_id ORDER BY x DESC) AS k FROM c)
SELECT repo_id,
  count(*)::BIGINT AS num_contributors,
  sum(x)::BIGINT AS total_contributions,
  max(x) / nullif(sum(x), 0)::DOUBLE AS top1_contribution_share,
  sum(CASE WHEN k <= 5 THEN x ELSE 0 END) / nullif(sum(x), 0)::DOUBLE AS top5_contribution_share,
  ((count(*) + 1) * sum(x) - 2 * sum(k * x)) / nullif(count(*) * sum(x), 0)::DOUBLE AS contribution_gini,
  quantile_cont(x, 0.5)::DOUBLE AS median_contributions
FROM r GROUP BY repo_id
"""


def bot_contribution_share(contributors: DataFrame) -> DataFrame:
    """Per repository: contributors and contributions by bots and by
    anonymous accounts, and their shares of the total (NULL when the total
    is 0). High bot shares mean activity that says little about how many
    people keep the project alive."""
    rows = contributors.dropDuplicates(["repo_id", "pos"])
    x = F.coalesce("contributions", F.lit(0)).cast("bigint")
    kind = F.col("user_type")
    agg = rows.groupBy("repo_id").agg(
        F.count(F.lit(1)).alias("num_contributors"),
        F.count_if(kind == "Bot").alias("num_bots"),
        F.count_if(kind == "Anonymous").alias("num_anonymous"),
        F.sum(x).alias("_s"),
        F.sum(F.when(kind == "Bot", x).otherwise(0)).alias("_bot"),
        F.sum(F.when(kind == "Anonymous", x).otherwise(0)).alias("_anon"))
    s = F.col("_s").cast("double")
    return agg.select("repo_id", "num_contributors", "num_bots", "num_anonymous",
                      F.when(F.col("_s") != 0, F.col("_bot") / s).alias("bot_contribution_share"),
                      F.when(F.col("_s") != 0, F.col("_anon") / s).alias("anonymous_contribution_share"))


# Reference SQL (DuckDB) for bot_contribution_share over a ``contributors`` view.
BOT_CONTRIBUTION_SHARE_SQL = """
WITH c AS (SELECT DISTINCT ON (repo_id, pos) repo_id, user_type, COALESCE(contributions, 0) AS x
           FROM contributors)
SELECT repo_id, count(*)::BIGINT AS num_contributors,
  count(*) FILTER (WHERE user_type = 'Bot')::BIGINT AS num_bots,
  count(*) FILTER (WHERE user_type = 'Anonymous')::BIGINT AS num_anonymous,
  sum(CASE WHEN user_type = 'Bot' THEN x ELSE 0 END) / nullif(sum(x), 0)::DOUBLE AS bot_contribution_share,
  sum(CASE WHEN user_type = 'Anonymous' THEN x ELSE 0 END) / nullif(sum(x), 0)::DOUBLE
    AS anonymous_contribution_share
FROM c GROUP BY repo_id
"""


def key_people(contributors: DataFrame) -> DataFrame:
    """Per repository, the smallest number of people who made at least half
    of all contributions, and the share they made. The fewer they are, the
    sooner a project stops when someone leaves.

    Bots are left out, and so are repositories that have nobody else. Without
    contributions nobody is key and the share is NULL. As equal people are
    interchangeable, a window over distinct values is enough."""
    hist = contributor_histogram(contributors.filter("NOT user_type <=> 'Bot'"))
    by_repo = Window.partitionBy("repo_id")
    upto = by_repo.orderBy(F.desc("x")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    left = hist.withColumn("s", F.sum(F.expr("c * x")).over(by_repo)).withColumn("left", F.expr("s + 2 * c * x") - 2 * F.sum(F.expr("c * x")).over(upto))
    key = left.withColumn("key", F.expr("IF(left > 0, least(c, (left + 2 * x - 1) DIV (2 * x)), 0)"))
    return key.groupBy("repo_id").agg(
        F.sum("c").alias("n_people"), F.sum("key").alias("n_key_people"),
        F.expr("IF(max(s) > 0, sum(key * x) / CAST(max(s) AS DOUBLE), NULL)").alias("key_share"))


# Reference SQL (DuckDB) for key_people over a ``contributors`` view.
KEY_PEOPLE_SQL = """
WITH c AS (SELECT DISTINCT ON (repo_id, pos) repo_id, pos, COALESCE(contributions, 0) AS x
           FROM contributors WHERE user_type IS DISTINCT FROM 'Bot'),
r AS (SELECT *, sum(x) OVER (PARTITION BY repo_id) AS s, sum(x) OVER (PARTITION BY repo_id ORDER BY x DESC, pos) - x AS before FROM c)
SELECT repo_id, count(*)::BIGINT AS n_people, count(*) FILTER (WHERE 2 * before < s)::BIGINT AS n_key_people,
  sum(x) FILTER (WHERE 2 * before < s) / nullif(any_value(s), 0)::DOUBLE AS key_share
FROM r GROUP BY repo_id
"""

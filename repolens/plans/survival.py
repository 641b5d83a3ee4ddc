"""How long projects live, from creation to archiving."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repolens.sources.tables import latest_repos


def project_survival(repos: DataFrame) -> DataFrame:
    """Survival curve of each owner type: one row per age in days at which a
    repository was archived.

    A repository counts by its latest record. The time of archiving is not
    recorded; the record's last update stands for it. Repositories that are
    not archived were alive when last seen and leave the curve at that age
    without counting as archived. Counts are made per age, so the windows
    cover one row a day of a project's life.
    """
    end = F.when(F.col("archived"), F.col("updated_at")).otherwise(F.col("fetched_at"))
    lives = latest_repos(repos).select(
        F.col("owner.type").alias("owner_type"), "archived",
        F.floor((F.unix_micros(end) - F.unix_micros("created_at")) / 86_400_000_000).cast("long").alias("age_days")).filter("age_days >= 0")
    ages = lives.groupBy("owner_type", "age_days").agg(F.count(F.lit(1)).alias("n"), F.count_if("archived").alias("n_archived"))
    group = Window.partitionBy("owner_type")
    at_risk = ages.withColumn("n_at_risk", F.sum("n").over(group.orderBy(F.desc("age_days"))))
    kept = 1 - F.col("n_archived") / F.col("n_at_risk")
    return at_risk.filter("n_archived > 0").select(
        "owner_type", "age_days", "n_at_risk", "n_archived", F.product(kept).over(group.orderBy("age_days")).alias("survival"))


# Reference SQL (DuckDB) over a ``repos`` view.
PROJECT_SURVIVAL_SQL = """
WITH r AS (SELECT DISTINCT ON (repo_id) owner.type AS owner_type, archived,
    epoch_us(CASE WHEN archived THEN updated_at ELSE fetched_at END) - epoch_us(created_at) AS us FROM repos ORDER BY repo_id, fetched_at DESC),
l AS (SELECT owner_type, archived, us // 86400000000 AS age_days FROM r WHERE us >= 0),
d AS (SELECT owner_type, age_days, count(*)::BIGINT AS n_archived,
    (SELECT count(*) FROM l WHERE l.owner_type IS NOT DISTINCT FROM a.owner_type AND l.age_days >= a.age_days)::BIGINT AS n_at_risk
  FROM l a WHERE archived GROUP BY owner_type, age_days)
SELECT owner_type, age_days::BIGINT AS age_days, n_at_risk, n_archived,
  product(1 - n_archived / n_at_risk) OVER (PARTITION BY owner_type ORDER BY age_days) AS survival FROM d
"""

"""Language mix: how a repository's code spreads across languages.

After dropping copies a repository has one row per language, so its rows are
bounded by the number of languages that exist; a per-repository window over
them is safe however large the repository is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def distinct_languages(languages: DataFrame) -> DataFrame:
    """One row per (repo_id, language); copies count once."""
    return languages.dropDuplicates(["repo_id", "language"])


def attach_language_groups(languages: DataFrame, groups: DataFrame) -> DataFrame:
    """``(repo_id, language, code_size, role, kind)``.

    The classification is a small dimension; Spark broadcasts it after
    checking its size against ``autoBroadcastJoinThreshold`` and falls back
    to a sort-merge join if it ever grows. Names match exactly and unlisted
    languages keep NULL groups.
    """
    dims = groups.select("language", "role", "kind").dropDuplicates(["language"])
    return (distinct_languages(languages)
            .select("repo_id", "language", "code_size")
            .join(dims, "language", "left")
            .select("repo_id", "language", "code_size", "role", "kind"))


def _shares(languages: DataFrame) -> DataFrame:
    rows = distinct_languages(languages).filter(F.col("code_size") > 0)
    by_repo = Window.partitionBy("repo_id")
    ranked = Window.partitionBy("repo_id").orderBy(F.col("code_size").desc(), F.col("language"))
    return (rows.withColumn("S", F.sum("code_size").over(by_repo))
                .withColumn("k", F.row_number().over(ranked))
                .withColumn("p", F.col("code_size") / F.col("S")))


def language_mix_features(languages: DataFrame, minor_threshold: float = 0.05) -> DataFrame:
    """Per repository with code: primary_language_ratio, top2_ratio,
    top3_ratio, entropy (natural log, not normalised), minor_lang_ratio
    (share of languages each under ``minor_threshold``) and is_monolingual."""
    x, S, k, p = F.col("code_size"), F.col("S"), F.col("k"), F.col("p")
    agg = _shares(languages).groupBy("repo_id").agg(
        F.first("S").alias("S"),
        F.max(x).alias("mx"),
        F.sum(F.when(k <= 2, x).otherwise(0)).alias("t2"),
        F.sum(F.when(k <= 3, x).otherwise(0)).alias("t3"),
        F.sum(p * F.log(1.0 / p)).alias("entropy"),
        F.sum(F.when(p < minor_threshold, x).otherwise(0)).alias("minor"),
        F.count(F.lit(1)).alias("n"),
    )
    S = F.col("S").cast("double")
    return agg.select(
        "repo_id",
        (F.col("mx") / S).alias("primary_language_ratio"),
        (F.col("t2") / S).alias("top2_ratio"),
        (F.col("t3") / S).alias("top3_ratio"),
        F.col("entropy").alias("entropy"),
        (F.col("minor") / S).alias("minor_lang_ratio"),
        (F.col("n") == 1).alias("is_monolingual"),
    )


def language_group_ratios(languages: DataFrame, groups: DataFrame) -> DataFrame:
    """Per repository with code: infra_ratio, markup_ratio and compiled_ratio
    by the fixed classification; unlisted languages stay in the total."""
    rows = attach_language_groups(languages, groups).filter(F.col("code_size") > 0)
    x = F.col("code_size")
    agg = rows.groupBy("repo_id").agg(
        F.sum(x).alias("S"),
        F.sum(F.when(F.col("role") == "infra", x).otherwise(0)).alias("infra"),
        F.sum(F.when(F.col("role") == "markup", x).otherwise(0)).alias("markup"),
        F.sum(F.when(F.col("kind") == "compiled", x).otherwise(0)).alias("compiled"),
    )
    S = F.col("S").cast("double")
    return agg.select("repo_id",
                      (F.col("infra") / S).alias("infra_ratio"),
                      (F.col("markup") / S).alias("markup_ratio"),
                      (F.col("compiled") / S).alias("compiled_ratio"))


def primary_languages(languages: DataFrame) -> DataFrame:
    """``(repo_id, language)``: the language with the largest positive size,
    ties to the alphabetically first name (binary order).

    ``min_by`` over the key (-size, name) is a partial aggregate: no window
    and no sort of a repository's rows."""
    rows = distinct_languages(languages).filter(F.col("code_size") > 0)
    order = F.struct((-F.col("code_size")).alias("neg"), F.col("language").alias("name"))
    return rows.groupBy("repo_id").agg(F.min_by("language", order).alias("language"))


# Reference SQL (DuckDB) over ``repo_languages`` and ``language_groups`` views.
LANGUAGE_GROUPS_SQL = """
SELECT l.repo_id, l.language, l.code_size, g.role, g.kind
FROM (SELECT DISTINCT ON (repo_id, language) repo_id, language, code_size FROM repo_languages) l
LEFT JOIN language_groups g ON g.language = l.language
"""

LANGUAGE_MIX_FEATURES_SQL = """
WITH l AS (
  SELECT DISTINCT ON (repo_id, language) repo_id, language, code_size AS x
  FROM repo_languages WHERE code_size > 0),
r AS (
  SELECT repo_id, x, sum(x) OVER (PARTITION BY repo_id) AS s,
         row_number() OVER (PARTITION BY repo_id ORDER BY x DESC) AS k FROM l)
SELECT repo_id,
  max(x) / max(s)::DOUBLE AS primary_language_ratio,
  sum(CASE WHEN k <= 2 THEN x ELSE 0 END) / max(s)::DOUBLE AS top2_ratio,
  sum(CASE WHEN k <= 3 THEN x ELSE 0 END) / max(s)::DOUBLE AS top3_ratio,
  sum((x / s::DOUBLE) * ln(s::DOUBLE / x)) AS entropy,
  sum(CASE WHEN x / s::DOUBLE < 0.05 THEN x ELSE 0 END) / max(s)::DOUBLE AS minor_lang_ratio,
  count(*) = 1 AS is_monolingual
FROM r GROUP BY repo_id
"""

LANGUAGE_GROUP_RATIOS_SQL = """
WITH l AS (
  SELECT DISTINCT ON (repo_id, language) repo_id, language, code_size AS x
  FROM repo_languages WHERE code_size > 0)
SELECT l.repo_id,
  sum(CASE WHEN g.role = 'infra' THEN x ELSE 0 END) / sum(x)::DOUBLE AS infra_ratio,
  sum(CASE WHEN g.role = 'markup' THEN x ELSE 0 END) / sum(x)::DOUBLE AS markup_ratio,
  sum(CASE WHEN g.kind = 'compiled' THEN x ELSE 0 END) / sum(x)::DOUBLE AS compiled_ratio
FROM l LEFT JOIN language_groups g ON g.language = l.language
GROUP BY l.repo_id
"""

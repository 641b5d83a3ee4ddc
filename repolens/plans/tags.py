"""Release maturity from tag names.

A tag list is ordered newest first, so the newest tag is the smallest list
position. All measures are partial aggregates per repository.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repolens.functions.patterns import PRERELEASE, SEMVER, STABLE, matches, version_part
from repolens.operators.running import running_totals


def classified_tags(tags: DataFrame) -> DataFrame:
    """Distinct (repo_id, pos) tags with stable, prerelease and semver flags
    and canonical major and minor parts."""
    rows = tags.dropDuplicates(["repo_id", "pos"])
    name = F.col("name")
    return rows.select(
        "repo_id", "pos", "name",
        matches(name, STABLE).alias("stable"),
        matches(name, PRERELEASE).alias("prerelease"),
        matches(name, SEMVER).alias("semver"),
        version_part(name, 1).alias("major"),
        version_part(name, 2).alias("minor"),
    )


def tag_release_ratios(tags: DataFrame) -> DataFrame:
    """Per repository: num_tags and the shares of stable, prerelease and
    semantic-version names."""
    t = classified_tags(tags)
    n = F.count(F.lit(1))
    return t.groupBy("repo_id").agg(
        n.alias("num_tags"),
        (F.count_if("stable") / n).alias("stable_tag_ratio"),
        (F.count_if("prerelease") / n).alias("prerelease_tag_ratio"),
        (F.count_if("semver") / n).alias("semver_tag_ratio"),
    )


def tag_latest_and_versions(tags: DataFrame) -> DataFrame:
    """Per repository: whether the newest tag is stable or a prerelease, and
    the number of distinct major and (major, minor) version lines."""
    t = classified_tags(tags)
    line = F.when(F.col("major").isNotNull(), F.concat_ws(".", "major", "minor"))
    return t.groupBy("repo_id").agg(
        F.min_by("stable", "pos").alias("latest_tag_is_stable"),
        F.min_by("prerelease", "pos").alias("latest_tag_is_prerelease"),
        F.count_distinct("major").alias("num_major_versions"),
        F.count_distinct(line).alias("num_minor_versions"),
    )


def version_key(name: str) -> Column:
    """A value that orders version tags as their versions; NULL for others.

    Numbers of any length compare by digits without leading zeros: first by
    how many there are, then as text. A prerelease comes before the plain
    version and any other suffix after it; suffixes compare piece by piece,
    numbers before words, and a longer one after its own beginning."""
    digits = "ltrim('0', {})"
    number = f"named_struct('size', length({digits}), 'digits', {digits})".format
    whole = r"'(?s)^v?(\\d+)\\.(\\d+)\\.(\\d+)(.*)$'"
    parts = [number(*[f"regexp_extract({name}, {whole}, {i})"] * 2) for i in (1, 2, 3)]
    suffix = rf"regexp_replace(regexp_replace(regexp_extract({name}, {whole}, 4), '(?s)\\+.*', ''), '\\s+$', '')"
    early = f"startswith(s, '-') OR s RLIKE '{PRERELEASE}'".replace("\\", "\\\\")
    piece = f"IF(p RLIKE '^[0-9]+$', {number('p', 'p')}, named_struct('size', 2147483647, 'digits', p))"
    tail = (f"transform(array({suffix}), s -> named_struct('kind', CASE WHEN s = '' THEN 1 WHEN {early} THEN 0 ELSE 2 END, "
            f"'pieces', IF(s = '', array(), transform(split(regexp_replace(s, '^[-.]', ''), '[.]'), p -> {piece}))))[0]")
    return F.expr(f"IF({name} RLIKE {whole}, named_struct('major', {parts[0]}, 'minor', {parts[1]}, 'patch', {parts[2]}, 'tail', {tail}), NULL)")


def release_order(tags: DataFrame) -> DataFrame:
    """Each version tag with its place among the repository's versions, from
    the highest; tags of equal versions share a place."""
    versions = tags.dropDuplicates(["repo_id", "pos"]).select("repo_id", "pos", "name", version_key("name").alias("version")).filter("version IS NOT NULL")
    counts = running_totals(versions.groupBy("repo_id", "version").agg(F.count(F.lit(1)).alias("n")), ["repo_id"], [F.desc("version")], {"upto": "n"})
    ranks = counts.select("repo_id", "version", (F.col("upto") - F.col("n") + 1).alias("version_rank"))
    return versions.join(ranks, ["repo_id", "version"]).select("repo_id", "pos", "name", "version_rank")


def tag_features(tags: DataFrame) -> DataFrame:
    """All eight tag features in one aggregate."""
    t = classified_tags(tags)
    n = F.count(F.lit(1))
    line = F.when(F.col("major").isNotNull(), F.concat_ws(".", "major", "minor"))
    return t.groupBy("repo_id").agg(
        n.alias("num_tags"),
        (F.count_if("stable") / n).alias("stable_tag_ratio"),
        (F.count_if("prerelease") / n).alias("prerelease_tag_ratio"),
        F.min_by("stable", "pos").alias("latest_tag_is_stable"),
        F.min_by("prerelease", "pos").alias("latest_tag_is_prerelease"),
        (F.count_if("semver") / n).alias("semver_tag_ratio"),
        F.count_distinct("major").alias("num_major_versions"),
        F.count_distinct(line).alias("num_minor_versions"),
    )


# Reference SQL (DuckDB, RE2) over a ``tags`` view. RE2 has no \z, so the end
# anchor is written as $ without the multi-line flag, which also means the end.
_TAGS_CTE = r"""
WITH t AS (
  SELECT DISTINCT ON (repo_id, pos) repo_id, pos, name,
    coalesce(regexp_matches(name, '^v?[0-9]+\.[0-9]+\.[0-9]+$'), false) AS stable,
    coalesce(regexp_matches(name, '(^|[^a-zA-Z])([dD][eE][vV]|[rR][cC]|[aA][lL][pP][hH][aA]|[bB][eE][tT][aA])([^a-zA-Z]|$)'), false) AS prerelease,
    coalesce(regexp_matches(name, '^v?[0-9]+\.[0-9]+\.[0-9]+'), false) AS semver,
    CASE WHEN regexp_matches(name, '^v?[0-9]+\.[0-9]+\.[0-9]+')
         THEN ltrim(regexp_extract(name, '^v?([0-9]+)\.([0-9]+)\.', 1), '0') END AS major,
    CASE WHEN regexp_matches(name, '^v?[0-9]+\.[0-9]+\.[0-9]+')
         THEN ltrim(regexp_extract(name, '^v?([0-9]+)\.([0-9]+)\.', 2), '0') END AS minor
  FROM tags)
"""

TAG_RELEASE_RATIOS_SQL = _TAGS_CTE + """
SELECT repo_id, count(*)::BIGINT AS num_tags,
  count(*) FILTER (WHERE stable) / count(*)::DOUBLE AS stable_tag_ratio,
  count(*) FILTER (WHERE prerelease) / count(*)::DOUBLE AS prerelease_tag_ratio,
  count(*) FILTER (WHERE semver) / count(*)::DOUBLE AS semver_tag_ratio
FROM t GROUP BY repo_id
"""

TAG_LATEST_AND_VERSIONS_SQL = _TAGS_CTE + """
SELECT repo_id,
  arg_min(stable, pos) AS latest_tag_is_stable,
  arg_min(prerelease, pos) AS latest_tag_is_prerelease,
  count(DISTINCT major)::BIGINT AS num_major_versions,
  count(DISTINCT CASE WHEN major IS NOT NULL THEN major || '.' || minor END)::BIGINT AS num_minor_versions
FROM t GROUP BY repo_id
"""

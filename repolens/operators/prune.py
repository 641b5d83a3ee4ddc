"""Pruning walk path rows: the fixed path filter, keep/aggregate/drop labels,
and the per-repository summaries of a walk.

Rules for labels, first match wins:

* drop: a fixed link, template or id path; any template URL; anything under
  the stargazer or subscriber lists;
* drop: inside a fetched object, anything under ``actor`` and the keys
  ``login``, ``id``, ``node_id``, ``gravatar_id``, ``url`` and ``*_url``;
* aggregate: anything else at or under the contributor, language, tag, event
  and deployment links (the raw rows feed the feature families);
* keep: every other root field (counts, flags, times).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repolens.operators.fields import DROP_PATHS

AGGREGATED_LINKS = ["contributors_url", "languages_url", "tags_url", "events_url",
                    "deployments_url"]
DROPPED_LINKS = ["stargazers_url", "subscribers_url"]
IDENTIFIER_KEYS = ["login", "id", "node_id", "gravatar_id", "url"]
PROFILE_KEYS = IDENTIFIER_KEYS + ["avatar_url", "html_url", "display_login", "email"]


def drop_paths(rows: DataFrame, paths: list[str] = DROP_PATHS) -> DataFrame:
    """Rows whose whole path is not one of ``paths``; nested ids stay."""
    return rows.filter(~F.col("path").isin(paths))


def with_row_index(rows: DataFrame) -> DataFrame:
    """Add ``row_index``: the 0-based place of each row in its repository's
    walk order, taken before any filter so that filtered output has gaps.

    The window covers one repository's walk, which reads one page per link,
    so its size is bounded by the record and its fetched pages.
    """
    w = Window.partitionBy("repo_id").orderBy("ord")
    return rows.withColumn("row_index", (F.row_number().over(w) - 1).cast("bigint"))


def classify_paths(rows: DataFrame) -> DataFrame:
    """Add ``root_key``, ``data_group`` and ``action`` (keep, aggregate, drop)."""
    path, key = F.col("path"), F.col("key")
    root_key = F.regexp_extract(path, r"^([^.\[]+)", 1)
    in_fetched = path.contains(".__api__")
    under_actor = path.rlike(r"\.__api__.*[.\]]actor([.\[]|$)") | path.rlike(r"\.__api__\.actor([.\[]|$)")
    action = (F.when(path.isin(DROP_PATHS) | F.col("is_template_url") | root_key.isin(DROPPED_LINKS), "drop")
              .when(in_fetched & (under_actor | key.isin(IDENTIFIER_KEYS) | key.endswith("_url")), "drop")
              .when(root_key.isin(AGGREGATED_LINKS), "aggregate")
              .otherwise("keep"))
    group = F.when(root_key.isin(AGGREGATED_LINKS + DROPPED_LINKS),
                   F.regexp_replace(root_key, "_url$", "")).otherwise(F.lit("root"))
    return rows.withColumn("root_key", root_key).withColumn("data_group", group) \
        .withColumn("action", action)


def strip_identifiers(classified: DataFrame) -> DataFrame:
    """Rows not labelled drop: no profiles, actors, ids, download links or
    stargazer and subscriber lists.

    The preview of an object or list would repeat the identifiers inside it,
    so containers keep their row and type but lose the preview. So do markers
    of fetches, whose preview is a link. Profile fields of the owner and the
    organization go as well."""
    profile = F.col("path").contains(".") & F.col("key").isin(PROFILE_KEYS)
    bare = F.col("dtype").isin("dict", "list") | F.col("fetch_status").isNotNull()
    return classified.filter((F.col("action") != "drop") & ~F.coalesce(profile, F.lit(False))).withColumns({
        "example_value": F.when(~bare, F.col("example_value")),
        "error_message": F.regexp_extract("error_message", r"^\w+", 0)})


def drop_endpoints(classified: DataFrame) -> DataFrame:
    """After aggregation only root features remain: rows labelled keep."""
    return classified.filter(F.col("action") == "keep")


def walk_summary(rows: DataFrame, errors: DataFrame) -> DataFrame:
    """Per repository: path rows and fetch errors, rows surviving the path
    filter and rows it removed."""
    kept = ~F.col("path").isin(DROP_PATHS)
    r = rows.groupBy("repo_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(kept).alias("n_rows_after_filter"),
        F.count_if(F.col("fetch_status") == "success").alias("n_fetched"),
        F.count_if(F.col("fetch_status") == "failed").alias("n_failed_markers"))
    e = errors.groupBy("repo_id").agg(F.count(F.lit(1)).alias("n_errors"))
    out = r.join(e, "repo_id", "left")
    return out.select("repo_id", "n_rows", F.coalesce("n_errors", F.lit(0)).alias("n_errors"),
                      "n_rows_after_filter",
                      (F.col("n_rows") - F.col("n_rows_after_filter")).alias("n_rows_removed"),
                      "n_fetched", "n_failed_markers")


def head_rows(rows: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` rows of each repository's walk, in walk order."""
    w = Window.partitionBy("repo_id").orderBy("ord")
    first = rows.withColumn("row_index", F.row_number().over(w)).filter(F.col("row_index") <= n)
    return first.withColumn("row_index", (F.col("row_index") - 1).cast("bigint"))

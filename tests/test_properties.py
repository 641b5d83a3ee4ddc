"""Laws the features must obey, and randomized checks against plain-Python
formulas. Generated rows are made up for the test."""

from __future__ import annotations

import math
import statistics

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from repolens import jobs
from repolens.plans.contributors import contributor_features

EPS = 1e-9


def test_feature_laws(spark, sf001):
    for r in jobs.contributor_features(spark, sf001).collect():
        if r.total_contributions:
            assert 0 <= r.top1_contribution_share <= r.top5_contribution_share <= 1 + EPS
            assert -EPS <= r.contribution_gini <= (r.num_contributors - 1) / r.num_contributors + EPS
    for r in jobs.language_mix_features(spark, sf001).collect():
        assert r.primary_language_ratio <= r.top2_ratio + EPS <= r.top3_ratio + 2 * EPS <= 1 + 3 * EPS
        assert -EPS <= r.entropy
    for r in jobs.event_dominance(spark, sf001).collect():
        assert -EPS <= r.event_type_entropy <= math.log(r.num_unique_event_types) + EPS
    for r in jobs.language_group_ratios(spark, sf001).collect():
        assert all(0 <= v <= 1 + EPS for v in (r.infra_ratio, r.markup_ratio, r.compiled_ratio))


def test_feature_table_has_one_row_per_repository(spark, sf001):
    table = jobs.repo_feature_table(spark, sf001)
    n_repos = spark.read.parquet(f"{sf001}/repos.parquet").select("repo_id").distinct().count()
    assert table.count() == n_repos == table.select("repo_id").distinct().count()


def test_results_ignore_partitioning(spark, sf001):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        got = []
        for parts in ("1", "7"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            got.append(sorted(tuple(r) for r in jobs.contributor_features(spark, sf001).collect()))
        assert got[0] == got[1]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_each_failed_marker_has_one_error_row(spark, sf001):
    from repolens.jobs import _walk
    w = _walk(spark, sf001, 1)
    markers = w.rows.filter(F.col("fetch_status") == "failed") \
        .select("repo_id", F.regexp_replace("path", r"\.__api_error__$", "").alias("path"))
    errors = w.errors.select("repo_id", "path")
    assert markers.count() == errors.count()
    assert markers.exceptAll(errors).count() == 0


def _expected(xs):
    n, s = len(xs), sum(xs)
    desc = sorted(xs, reverse=True)
    shares = (None, None, None) if s == 0 else (
        max(xs) / s, sum(desc[:5]) / s,
        ((n + 1) * s - 2 * sum((k + 1) * x for k, x in enumerate(desc))) / (n * s))
    return n, s, shares, float(statistics.median(xs))


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.lists(st.integers(min_value=0, max_value=50), min_size=1, max_size=12),
                min_size=1, max_size=25))
def test_contributor_features_match_formulas(spark, lists):
    rows = [(rid, pos, x) for rid, xs in enumerate(lists) for pos, x in enumerate(xs)]
    df = spark.createDataFrame(rows, "repo_id bigint, pos int, contributions bigint")
    got = {r.repo_id: r for r in contributor_features(df).collect()}
    for rid, xs in enumerate(lists):
        n, s, (top1, top5, gini), median = _expected(xs)
        r = got[rid]
        assert (r.num_contributors, r.total_contributions) == (n, s)
        assert r.median_contributions == median
        for a, b in ((r.top1_contribution_share, top1), (r.top5_contribution_share, top5),
                     (r.contribution_gini, gini)):
            assert (a is None and b is None) or math.isclose(a, b, abs_tol=1e-12)

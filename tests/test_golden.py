"""Feature families on one hand-checked repository and on edge cases.

Language sizes and tag names are those of a public project; contributors,
events and deployments are made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest

from repolens.plans.contributors import contributor_features
from repolens.plans.deployments import deployment_features
from repolens.plans.events import event_features
from repolens.plans.feature_table import repo_feature_table
from repolens.plans.languages import language_group_ratios, language_mix_features
from repolens.plans.root import popularity_features
from repolens.plans.tags import tag_features

UTC = dt.timezone.utc
AS_OF = dt.datetime(2026, 4, 3, tzinfo=UTC)
T0 = dt.datetime(2026, 3, 1, tzinfo=UTC)

LANGS = [("Python", 22152529), ("Cython", 1513595), ("C", 355169), ("HTML", 285657),
         ("Meson", 13824), ("CSS", 9371), ("Go Template", 8725), ("Shell", 3327),
         ("XSLT", 1196), ("C++", 717), ("Smarty", 127)]
TAGS = ("v3.1.0.dev0 v3.0.2 v3.0.1 v3.0.0 v3.0.0rc2 v3.0.0rc1 v3.0.0rc0 v3.0.0.dev0 v2.3.3 v2.3.2 "
        "v2.3.1 v2.3.0 v2.3.0.dev0 v2.2.3 v2.2.2 v2.2.1 v2.2.0 v2.2.0rc0 v2.2.0dev0 v2.2.0.dev0 "
        "v2.1.4 v2.1.3 v2.1.2 v2.1.1 v2.1.0 v2.1.0rc0 v2.1.0.dev0 v2.0.3 v2.0.2 v2.0.1").split()
EVENT_MIX = [("PullRequestEvent", 10), ("IssuesEvent", 5), ("WatchEvent", 4), ("IssueCommentEvent", 4),
             ("PullRequestReviewEvent", 3), ("PullRequestReviewCommentEvent", 2), ("PushEvent", 1),
             ("ForkEvent", 1)]
GROUPS = [("C", "main", "compiled"), ("C++", "main", "compiled"), ("Rust", "main", "compiled"),
          ("Go", "main", "compiled"), ("Java", "main", "compiled"), ("Swift", "main", "compiled"),
          ("Python", "main", "interpreted"), ("JavaScript", "main", "interpreted"),
          ("Ruby", "main", "interpreted"), ("PHP", "main", "interpreted"), ("Shell", "infra", "script"),
          ("Dockerfile", "infra", None), ("HTML", "markup", "markup"), ("CSS", "markup", "markup"),
          ("XSLT", "markup", "markup"), ("Meson", "build", "build"), ("Makefile", "build", "build")]


def _contributors(spark, rid, xs):
    return spark.createDataFrame([(rid, i, 100 + i, x) for i, x in enumerate(xs)],
                                 "repo_id bigint, pos int, contributor_id bigint, contributions bigint")


@pytest.fixture(scope="module")
def golden(spark):
    contributors = _contributors(spark, 1, [50, 20, 10, 10, 5, 5])
    languages = spark.createDataFrame([(1, n, s) for n, s in LANGS], "repo_id bigint, language string, code_size bigint")
    groups = spark.createDataFrame(GROUPS, "language string, role string, kind string")
    tags = spark.createDataFrame([(1, i, n) for i, n in enumerate(TAGS)], "repo_id bigint, pos int, name string")
    kinds = [t for t, c in EVENT_MIX for _ in range(c)]
    events = spark.createDataFrame(
        [(str(900 + i), 1, t, T0 + dt.timedelta(minutes=i)) for i, t in enumerate(kinds)],
        "event_id string, repo_id bigint, type string, created_at timestamp")
    deployments = spark.createDataFrame(
        [(1, "v3.0.2", dt.datetime(2026, 3, 30, 12, tzinfo=UTC)), (1, "v3.0.2", dt.datetime(2026, 3, 1, tzinfo=UTC)),
         (1, "main", dt.datetime(2026, 2, 1, tzinfo=UTC)), (1, "v3.0.0rc1", dt.datetime(2026, 1, 1, tzinfo=UTC))],
        "repo_id bigint, ref string, created_at timestamp")
    return contributors, languages, groups, tags, events, deployments


def _one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0].asDict()


def test_contributors(golden):
    r = _one(contributor_features(golden[0]))
    assert (r["num_contributors"], r["total_contributions"]) == (6, 100)
    assert r["top1_contribution_share"] == pytest.approx(0.5)
    assert r["top5_contribution_share"] == pytest.approx(0.95)
    assert r["contribution_gini"] == pytest.approx(0.45)
    assert r["median_contributions"] == pytest.approx(10.0)


def test_languages(golden):
    _, languages, groups, *_ = golden
    r = _one(language_mix_features(languages))
    assert r["primary_language_ratio"] == pytest.approx(0.909970, abs=1e-6)
    assert r["top2_ratio"] == pytest.approx(0.972145, abs=1e-6)
    assert r["top3_ratio"] == pytest.approx(0.986734, abs=1e-6)
    assert r["entropy"] == pytest.approx(0.384584, abs=1e-6)
    assert r["minor_lang_ratio"] == pytest.approx(0.027855, abs=1e-6)
    assert r["is_monolingual"] is False
    g = _one(language_group_ratios(languages, groups))
    assert g["infra_ratio"] == pytest.approx(0.000137, abs=1e-6)
    assert g["markup_ratio"] == pytest.approx(0.012168, abs=1e-6)
    assert g["compiled_ratio"] == pytest.approx(0.014619, abs=1e-6)


def test_tags(golden):
    r = _one(tag_features(golden[3]))
    assert r["num_tags"] == 30
    assert r["stable_tag_ratio"] == pytest.approx(0.633333, abs=1e-6)
    assert r["prerelease_tag_ratio"] == pytest.approx(0.366667, abs=1e-6)
    assert (r["latest_tag_is_stable"], r["latest_tag_is_prerelease"]) == (False, True)
    assert r["semver_tag_ratio"] == pytest.approx(1.0)
    assert (r["num_major_versions"], r["num_minor_versions"]) == (2, 6)


def test_events(golden):
    r = _one(event_features(golden[4]))
    assert (r["num_events"], r["num_unique_event_types"]) == (30, 8)
    assert r["IssuesEvent_ratio"] == pytest.approx(5 / 30)
    assert r["PullRequestEvent_ratio"] == pytest.approx(10 / 30)
    assert r["dominant_event_type"] == "PullRequestEvent"
    assert r["event_type_entropy"] == pytest.approx(1.839680, abs=1e-6)
    assert (r["has_IssuesEvent"], r["has_PullRequestEvent"], r["has_IssueCommentEvent"]) == (1, 1, 1)
    assert r["recent_event_density"] == pytest.approx(58.0)


def test_deployments(golden):
    r = _one(deployment_features(golden[5], AS_OF))
    assert (r["num_deployments"], r["has_deployments"], r["num_unique_refs"]) == (4, 1, 3)
    assert r["tag_based_deployment_ratio"] == pytest.approx(0.75)
    assert r["deployment_recency_days"] == 3


def test_popularity(spark):
    repos = spark.createDataFrame([(1, 48331, 1105, T0), (2, 0, 3, T0)],
                                  "repo_id bigint, stargazers_count bigint, subscribers_count bigint, fetched_at timestamp")
    rows = {r.repo_id: r for r in popularity_features(repos).collect()}
    assert rows[1].subscribers_to_stars_ratio == pytest.approx(0.022863, abs=1e-6)
    assert rows[2].subscribers_to_stars_ratio is None


def test_contributor_edge_cases(spark):
    one = _one(contributor_features(_contributors(spark, 1, [7])))
    assert (one["top1_contribution_share"], one["contribution_gini"]) == (1.0, 0.0)
    zero = _one(contributor_features(_contributors(spark, 1, [0, 0])))
    assert zero["top1_contribution_share"] is None and zero["contribution_gini"] is None
    four = _one(contributor_features(_contributors(spark, 1, [1, 2, 3, 10])))
    assert four["median_contributions"] == 2.5 and four["top5_contribution_share"] == 1.0


def test_gini_matches_pairwise_definition(spark):
    xs = [5, 0, 3, 3, 9, 1, 1, 1, 12, 4]
    r = _one(contributor_features(_contributors(spark, 1, xs)))
    n, mean = len(xs), sum(xs) / len(xs)
    pairwise = sum(abs(a - b) for a in xs for b in xs) / (2 * n * n * mean)
    assert r["contribution_gini"] == pytest.approx(pairwise)


@pytest.mark.parametrize("name,stable,pre,semver", [
    ("1.2.3", True, False, True), ("v10.0.0", True, False, True),
    ("v1.0.0-RC.1", False, True, True), ("v2.2.0dev0", False, True, True),
    ("v1.2.3.post1", False, False, True), ("v1.2.3b1", False, False, True),
    ("source-drop", False, False, False), ("device-1", False, False, False),
    ("nightly", False, False, False), ("v1.2", False, False, False), ("v1.2.3\n", False, False, True),
])
def test_tag_patterns(spark, name, stable, pre, semver):
    tags = spark.createDataFrame([(1, 0, name)], "repo_id bigint, pos int, name string")
    r = _one(tag_features(tags))
    assert (r["stable_tag_ratio"], r["prerelease_tag_ratio"], r["semver_tag_ratio"]) == \
        (float(stable), float(pre), float(semver))


def test_single_language_and_ties(spark):
    langs = spark.createDataFrame([(1, "Go Template", 10)], "repo_id bigint, language string, code_size bigint")
    groups = spark.createDataFrame(GROUPS, "language string, role string, kind string")
    r = _one(language_mix_features(langs))
    assert r["is_monolingual"] and r["entropy"] == 0.0
    assert _one(language_group_ratios(langs, groups))["compiled_ratio"] == 0.0
    ev = spark.createDataFrame([("1", 1, "B", T0), ("2", 1, "A", T0)],
                               "event_id string, repo_id bigint, type string, created_at timestamp")
    e = _one(event_features(ev))
    assert e["dominant_event_type"] == "A" and e["recent_event_density"] == 0.0
    assert e["events_per_day"] is None


def test_null_ref_counts_in_denominator(spark):
    d = spark.createDataFrame([(1, None, T0), (1, "v1.0.0", T0)], "repo_id bigint, ref string, created_at timestamp")
    r = _one(deployment_features(d, AS_OF))
    assert (r["num_deployments"], r["num_unique_refs"], r["tag_based_deployment_ratio"]) == (2, 1, 0.5)


def test_empty_and_failed_endpoints(spark, golden):
    contributors, languages, groups, tags, events, deployments = golden
    repos = spark.createDataFrame(
        [(r, 10, 1, T0, T0, T0, T0) for r in (1, 2, 3)],
        "repo_id bigint, stargazers_count bigint, subscribers_count bigint, created_at timestamp, "
        "updated_at timestamp, pushed_at timestamp, fetched_at timestamp")
    for c in ["size", "forks_count", "open_issues_count", "network_count"]:
        repos = repos.withColumn(c, repos.stargazers_count)
    for c in ["fork", "has_issues", "has_projects", "has_downloads", "has_wiki", "has_pages",
              "has_discussions", "archived", "disabled", "allow_forking", "has_pull_requests"]:
        repos = repos.withColumn(c, repos.repo_id < 0)
    status = spark.createDataFrame(
        [(r, e, "failed" if (r, e) == (3, "deployments") else "success")
         for r in (1, 2, 3) for e in ["contributors", "languages", "tags", "events", "deployments"]],
        "repo_id bigint, endpoint string, fetch_status string")
    rows = {r.repo_id: r.asDict() for r in repo_feature_table(
        repos, contributors, languages, tags, events, deployments, groups, AS_OF, status).collect()}
    assert len(rows) == 3
    assert rows[1]["num_deployments"] == 4
    assert rows[2]["num_deployments"] == 0 and rows[2]["tag_based_deployment_ratio"] is None
    assert rows[2]["num_contributors"] == 0 and rows[2]["contribution_gini"] is None
    assert rows[3]["num_deployments"] is None and rows[3]["has_deployments"] is None
    assert rows[3]["num_contributors"] == 0

"""Approximate queries against exact counts, and graph operators against
brute force, on the collected tables."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from repolens import jobs
from repolens.operators import graph
from repolens.operators.graph import CONTRIBUTOR_REPO_COMPONENTS_SQL, SHARED_CONTRIBUTOR_PAIRS_SQL
from repolens.sources.tables import read_table
from tests.compare import assert_same, duck


def _within(est, exact, rel, floor_n, floor_abs):
    if exact < floor_n:
        return abs(est - exact) <= floor_abs
    return abs(est - exact) <= rel * exact


def test_approx_distinct_contributors(spark, sf001):
    got = jobs.approx_distinct_contributors(spark, sf001).collect()[0]
    exact = duck("SELECT count(DISTINCT contributor_id) a, count(DISTINCT contributor_id) "
                 "FILTER (WHERE user_type = 'Bot') b FROM contributors", sf001).iloc[0]
    assert _within(got.est_accounts, exact.a, 0.05, 40, 2)
    assert _within(got.est_bot_accounts, exact.b, 0.05, 40, 2)


def test_approx_distinct_event_actors(spark, sf001):
    got = {r.repo_id: r for r in jobs.approx_distinct_event_actors(spark, sf001).collect()}
    exact = duck("SELECT repo_id, count(DISTINCT actor_login) a, count(DISTINCT event_id) n "
                 "FROM repo_events GROUP BY repo_id", sf001)
    assert len(got) == len(exact)
    for r in exact.itertuples():
        assert _within(got[r.repo_id].est_actors, r.a, 0.10, 20, 2)
        assert got[r.repo_id].n_events == r.n


def test_approx_contribution_median_rank(spark, sf001):
    got = {r.repo_id: r for r in jobs.approx_contribution_median(spark, sf001).collect()}
    rows = read_table(spark, sf001, "contributors").dropDuplicates(["repo_id", "pos"]) \
        .select("repo_id", F.coalesce("contributions", F.lit(0)).alias("x")).collect()
    by_repo = {}
    for r in rows:
        by_repo.setdefault(r.repo_id, []).append(r.x)
    for rid, xs in by_repo.items():
        m, n = got[rid].approx_median, len(xs)
        need = math.floor((0.5 - 0.01) * n)
        assert m in xs and got[rid].n_contributors == n
        assert sum(x <= m for x in xs) >= need and sum(x >= m for x in xs) >= need


def test_approx_star_quantiles_rank(spark, sf001):
    got = jobs.approx_star_quantiles(spark, sf001).collect()
    stars = sorted(duck("SELECT stargazers_count s FROM repos QUALIFY row_number() OVER "
                        "(PARTITION BY repo_id ORDER BY fetched_at DESC) = 1", sf001).s)
    n = len(stars)
    assert sorted(r.q for r in got) == [0.5, 0.9, 0.99, 0.999]
    for r in got:
        target = math.ceil(r.q * n)
        ranks = [i + 1 for i, s in enumerate(stars) if s == r.value]
        assert r.n_repos == n and ranks
        assert min(abs(k - target) for k in ranks) <= 0.001 * n + 1e-9


def test_approx_top_event_actors(spark, sf001):
    got = {r.actor_login: r.est_events for r in jobs.approx_top_event_actors(spark, sf001).collect()}
    exact = duck("WITH e AS (SELECT DISTINCT ON (event_id) * FROM repo_events) "
                 "SELECT actor_login, count(*) c, (SELECT count(*) FROM e) n FROM e GROUP BY 1", sf001)
    n = int(exact.n.iloc[0])
    for r in exact.itertuples():
        if r.c > 0.005 * n:
            assert r.actor_login in got
        if r.c < 0.0025 * n:
            assert r.actor_login not in got
        if r.actor_login in got:
            assert abs(got[r.actor_login] - r.c) <= 0.001 * n


def test_shared_pairs_light_and_heavy_paths_agree(spark, sf001):
    contributors = read_table(spark, sf001, "contributors")
    for degree in (1000, 3, 1):
        df = graph.shared_contributor_pairs(contributors, max_light_degree=degree)
        assert_same(df, SHARED_CONTRIBUTOR_PAIRS_SQL, sf001, ["repo_a", "repo_b"])


def test_shared_pairs_shuffle_memberships_only(spark):
    # made-up accounts: 1 to 3 are in all seven repositories, 10 to 16 in one each
    rows = [(repo, pos, account, "User") for repo in range(7) for pos, account in enumerate((1, 2, 3, 10 + repo))]
    c = spark.createDataFrame(rows + rows[:5] + [(None, 0, 1, "User"), (None, 1, 2, "User")],
                              "repo_id bigint, pos int, contributor_id bigint, user_type string")
    for degree, block_rows in ((1000, 2_000_000), (1, 1)):
        df = graph.shared_contributor_pairs(c, max_light_degree=degree, block_rows=block_rows)
        assert sorted(map(tuple, df.collect())) == [(a, b, 3) for a in range(7) for b in range(a + 1, 7)]
    plan = graph.shared_contributor_pairs(c)._jdf.queryExecution().executedPlan().toString()
    exchanges = [line for line in plan.splitlines() if "Exchange" in line]
    assert exchanges and not any("repo_a" in line for line in exchanges)


def test_components_match_transitive_closure(spark, sf001):
    df = jobs.contributor_repo_components(spark, sf001)
    assert_same(df, CONTRIBUTOR_REPO_COMPONENTS_SQL, sf001, ["repo_id"])


def test_components_on_a_chain(spark):
    # made-up accounts linking 1-2, 2-3 and 3-4 into one chain, and 9 alone
    rows = [(1, 0, 10, "User"), (2, 0, 10, "User"), (2, 1, 11, "User"), (3, 0, 11, "User"),
            (3, 1, 12, "User"), (4, 0, 12, "User"), (9, 0, 99, "Bot"), (4, 1, 99, "Bot")]
    c = spark.createDataFrame(rows, "repo_id bigint, pos int, contributor_id bigint, user_type string")
    got = {r.repo_id: (r.component_id, r.component_size)
           for r in graph.contributor_repo_components(c).collect()}
    assert got == {1: (1, 4), 2: (1, 4), 3: (1, 4), 4: (1, 4), 9: (9, 1)}

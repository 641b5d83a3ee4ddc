"""Lead times, answers, release order, activity phases, survival and
centrality against reference SQL or plain versions."""

from __future__ import annotations

import datetime as dt
import itertools
import random
import re

import numpy as np
import pytest

from repolens import jobs, session
from repolens.operators import centrality
from repolens.operators.centrality import central_repositories
from repolens.plans import activity, deployments, phases, survival, tags, upkeep
from tests.compare import assert_same

CASES = [
    ("deployment_lead_time", deployments.DEPLOYMENT_LEAD_TIME_SQL, ["deployment_id"]),
    ("issue_first_response", upkeep.ISSUE_FIRST_RESPONSE_SQL, ["repo_id", "number"]),
    ("project_survival", survival.PROJECT_SURVIVAL_SQL, ["owner_type", "age_days"]),
]


@pytest.mark.parametrize("name,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, sql, key):
    assert_same(getattr(jobs, name)(spark, sf001), sql, sf001, key)


def test_lead_time_equals_a_nested_loop(spark):
    """Pushes on the same instant, on earlier days, in other repositories."""
    rng, start = random.Random(1), dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    times = [start + dt.timedelta(hours=6 * i) for i in range(60)]
    pushes = [(r, rng.choice(["PushEvent", "PushEvent", "WatchEvent", None]), rng.choice(times)) for r in (1, 1, 1, 2, None) for _ in range(9)]
    asked = [(i, rng.choice([1, 2, 3]), rng.choice(times)) for i in range(80)]
    found = deployments.deployment_lead_time(spark.createDataFrame(asked, "deployment_id long, repo_id long, created_at timestamp"),
                                             spark.createDataFrame(pushes, "repo_id long, type string, created_at timestamp"))
    expected = set()
    for i, repo, at in asked:
        last = max((t for r, kind, t in pushes if r == repo and kind == "PushEvent" and t <= at), default=None)
        expected.add((i, repo, last and last.timestamp(), last and (at - last).total_seconds()))
    assert {(r[0], r[1], r[2] and r[2].timestamp(), r[3]) for r in found.collect()} == expected



def plain_version(name: str) -> tuple | None:
    m = re.match(r"v?([0-9]+)\.([0-9]+)\.([0-9]+)(.*)\Z", name, re.S)
    if not m:
        return None
    suffix = re.sub(r"\+.*", "", m[4], flags=re.S).rstrip(" \t\n\r\f\v")
    early = suffix.startswith("-") or re.search(r"(?i)(^|[^a-z])(dev|rc|alpha|beta)([^a-z]|\Z)", suffix)
    return (int(m[1]), int(m[2]), int(m[3])), 1 if not suffix else 0 if early else 2, re.sub(r"^[-.]", "", suffix).split(".") if suffix else []


def precedence(a: tuple, b: tuple) -> int:
    """Compares two versions piece by piece, as semantic versioning says."""
    if a[:2] != b[:2]:
        return -1 if a[:2] < b[:2] else 1
    for x, y in zip(a[2], b[2]):
        number_x, number_y = (bool(re.fullmatch("[0-9]+", p)) for p in (x, y))
        if number_x != number_y:
            return -1 if number_x else 1
        x, y = (int(x), int(y)) if number_x else (x, y)
        if x != y:
            return -1 if x < y else 1
    return (len(a[2]) > len(b[2])) - (len(a[2]) < len(b[2]))


def test_releases_follow_semantic_precedence(spark, sf001):
    made_up = ["1.0.0-alpha", "1.0.0-alpha.1", "1.0.0-alpha.beta", "1.0.0-beta", "v1.0.0-beta.2", "1.0.0-beta.11", "1.0.0-rc.1", "v1.0.0", "1.0.0",
               "1.0.0+build.5", "1.0.0.post1", "1.0.0-RC1", "1.0.0rc2", "1.0.0.dev0", "01.0.0", "10.0.0", "9.99.99", "1.0.123456789012345678901234567890",
               "1.0.99999999999999999999", "nightly", "v1.2", "1.0.0\n", "1.0.0-", "1.0.0-é", "1.0.0-x..y", "1.0.0-007", "1.0.0-7", "x1.0.0", "1.0.0 final"]
    rows = [(1, i, name) for i, name in enumerate(made_up)] + [(1, 3, made_up[3]), (2, 0, "v0.0.1"), (3, 0, None)]
    stored = [tuple(r) for r in jobs._t(spark, sf001, "tags").select("repo_id", "pos", "name").collect()]
    found = tags.release_order(spark.createDataFrame(rows + [(r[0] + 1000, *r[1:]) for r in stored], "repo_id long, pos int, name string"))
    repos = {}
    for repo, pos, name in {*rows, *[(r[0] + 1000, *r[1:]) for r in stored]}:
        if name is not None and plain_version(name):
            repos.setdefault(repo, []).append((pos, name, plain_version(name)))
    expected = {(repo, pos, name, 1 + sum(precedence(other, own) > 0 for _, _, other in listed))
                for repo, listed in repos.items() for pos, name, own in listed}
    assert {tuple(r) for r in found.collect()} == expected


def total_cost(counts: np.ndarray, firsts: tuple) -> float:
    def part(rows):
        c = rows.sum(axis=0)
        return -2 * sum(x * np.log(x / c.sum()) for x in c if x)
    return sum(part(p) for p in np.split(counts, firsts)) + len(firsts) * counts.shape[1] * np.log(counts.sum())


@pytest.mark.parametrize("seed", range(6))
def test_phases_are_the_best_of_all_divisions(seed):
    rng = np.random.default_rng(seed)
    mixes = rng.dirichlet([0.5] * 4, size=3)
    counts = np.array([rng.multinomial(rng.integers(1, 40), mixes[w // 3]) for w in range(9)])
    counts = counts[:, counts.sum(axis=0) > 0]
    every = [cuts for n in range(9) for cuts in itertools.combinations(range(1, 9), n)]
    found = phases.cut_phases(counts.astype(float))
    assert found[0] == 0 and total_cost(counts, tuple(found[1:])) == pytest.approx(min(total_cost(counts, c) for c in every))


def test_planted_shift_is_found_and_steady_projects_have_one_phase(spark, sf001):
    start = dt.datetime(2026, 1, 5, tzinfo=dt.timezone.utc)
    rows = []
    for week in range(12):
        for i in range(30):
            at = start + dt.timedelta(weeks=week, hours=i)
            rows.append((f"s{week}-{i}", 1, "PushEvent" if i % 3 else "IssuesEvent", at))
            rows.append((f"c{week}-{i}", 2, "PushEvent" if (i % 10 > 0) == (week < 7) else None, at))
    events = spark.createDataFrame(rows + rows[:9], "event_id string, repo_id long, type string, created_at timestamp")
    found = {(r.repo_id, r.phase_start, r.n_events, r.dominant_event_type) for r in phases.activity_phases(events).collect()}
    assert found == {(1, start.date(), 360, "PushEvent"), (2, start.date(), 210, "PushEvent"),
                     (2, (start + dt.timedelta(weeks=7)).date(), 150, "unknown")}
    total = jobs._t(spark, sf001, "repo_events").select("event_id").distinct().count()
    assert jobs.activity_phases(spark, sf001).agg({"n_events": "sum"}).first()[0] == total


def test_centrality_equals_a_small_matrix(spark, sf001):
    rows = jobs._t(spark, sf001, "contributors").filter("user_type = 'User' AND contributor_id IS NOT NULL").select("repo_id", "contributor_id").distinct().collect()
    repos, people = (sorted({r[i] for r in rows}) for i in (0, 1))
    member = np.zeros((len(repos), len(people)))
    for repo, person in rows:
        member[repos.index(repo), people.index(person)] = 1
    walk = (member / member.sum(axis=1, keepdims=True)) @ (member / member.sum(axis=0)).T
    exact = np.linalg.solve(np.eye(len(repos)) - 0.85 * walk.T, np.full(len(repos), 0.15 / len(repos)))
    found = {r.repo_id: r for r in jobs.central_repositories(spark, sf001).collect()}
    assert [found[r].centrality for r in repos] == pytest.approx(list(exact), rel=1e-4) and len(found) == len(repos)
    assert [found[r].n_accounts for r in repos] == list(member.sum(axis=1)) and exact.max() > 1.2 / len(repos)
    none = jobs._t(spark, sf001, "contributors").limit(0)
    assert central_repositories(none).isEmpty()


def test_centrality_steps_send_nothing_through_the_driver(spark, monkeypatch):
    # made-up accounts: 1 works on two repositories, 2 on one
    members = spark.createDataFrame([(1, 1, "User"), (2, 1, "User"), (2, 2, "User")], "repo_id long, contributor_id long, user_type string")
    plans = []

    def store(df, job):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return session.store(df, job)
    monkeypatch.setattr(centrality, "store", store)
    assert central_repositories(members).count() == 2
    assert sum("SortMergeJoin" in plan for plan in plans) > 2 and not any("Broadcast" in plan for plan in plans)


def test_star_surges_tell_single_use_accounts(spark):
    """Made-up stars: three a day are usual for one repository, not for
    the other; two of its sudden stars come from accounts seen nowhere else."""
    start, rows = dt.datetime(2026, 1, 1, 12), []
    for day in range(40):
        rows += [(1, f"fan{day}_{i}", "WatchEvent", start + dt.timedelta(days=day)) for i in range(3)]
    rows += [(1, f"fan{day}_{i}", "PushEvent", start) for day in range(40) for i in range(3)]
    sudden = start + dt.timedelta(days=35)
    rows += [(2, who, "WatchEvent", sudden) for who in ("new1", "new2", "fan1_1", None)] + [(2, "new3", "PushEvent", sudden)]
    rows = [(str(i), *r) for i, r in enumerate(rows)]
    events = spark.createDataFrame(rows + rows[-5:], "event_id string, repo_id bigint, actor_login string, type string, created_at timestamp")
    found = {(r.repo_id, r.day): r for r in activity.star_surges(events).collect()}
    # The first days of the steady repository are new to it, too.
    assert all(repo == 2 or day < dt.date(2026, 1, 29) for repo, day in found)
    surge = found[2, sudden.date()]
    assert (surge.n_stars, surge.usual_stars, surge.n_single_use) == (4, 0.0, 2)
    assert activity.star_surges(events.limit(0)).count() == 0

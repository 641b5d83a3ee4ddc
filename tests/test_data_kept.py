"""Nothing gets lost or goes stale: replaced input, late events, long links,
versioned outputs; and identifiers do not survive stripping."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from repolens import jobs
from repolens.functions.json import is_valid_json
from repolens.operators import components, prune
from repolens.operators.components import connected_components
from repolens.operators.walk import node_rows
from repolens.session import error_table, latest_output
from repolens.sources.decode import typed
from repolens.sources.tables import read_table


def bag(df):
    return sorted(map(str, df.collect()))


def copy_tables(spark, source, target, *names, responses=None):
    for name in names:
        df = read_table(spark, source, name)
        (df.filter(responses) if responses is not None and name == "api_responses" else df).write.mode("overwrite").parquet(f"{target}/{name}.parquet")


def test_checkpointed_walk_follows_replaced_input(spark, sf0001, tmp_path):
    names = ("crawl_requests", "api_responses")
    copy_tables(spark, sf0001, tmp_path, *names, responses=F.col("url").endswith("languages") | ~F.col("url").rlike("/[a-z]+$"))
    before = jobs.checkpoint_walk(spark, str(tmp_path)).count()
    copy_tables(spark, sf0001, tmp_path, *names)
    after = jobs.checkpoint_walk(spark, str(tmp_path))
    assert after.count() != before
    assert bag(after) == bag(jobs.walk_documents(spark, str(tmp_path)))


def test_very_late_events_count_and_windows_are_written_once(spark, sf0001, tmp_path):
    events = read_table(spark, sf0001, "repo_events").cache()
    newest = events.agg(F.max("created_at")).first()[0]
    late = events.limit(1).select(*[F.lit("made-up-late").alias(c) if c == "event_id" else F.lit(newest - dt.timedelta(days=10)).alias(c)
                                    if c == "created_at" else F.lit(newest).alias(c) if c == "received_at" else F.col(c) for c in events.columns])
    cuts = [events.filter("received_at < '2025-08-01'"), events.filter("received_at >= '2025-08-01'"), late]
    hourly = set()
    for i, part in enumerate(cuts):
        part.coalesce(1).write.mode("append").parquet(str(tmp_path / "repo_events.parquet"))
        total = jobs.stream_repo_event_counts(spark, str(tmp_path)).agg(F.sum("n_events")).first()[0]
        if i < 2:
            rows = jobs.stream_hourly_event_counts(spark, str(tmp_path)).collect()
            hourly = {tuple(r) for r in rows}
            assert len({tuple(r)[:3] for r in rows}) == len(rows)
    assert total == events.select("event_id").distinct().count() + 1
    want = (events.dropDuplicates(["event_id"]).groupBy("repo_id", "type", F.date_trunc("hour", "created_at").alias("w"))
            .count().collect())
    assert hourly == {tuple(r) for r in want}


def test_long_template_links_are_dropped(spark):
    link = "https://codehub.example/" + "x" * 130 + "{/sha}"
    nodes = spark.createDataFrame([(1, [0], "a_link", "a_link", link, "str", 0)],
                                  "repo_id long, ord array<int>, path string, key string, t string, y string, depth int")
    assert prune.classify_paths(node_rows(nodes)).first().action == "drop"


@pytest.mark.parametrize("depth", [1, 2])
def test_stripped_rows_hold_no_identifier(spark, sf0001, depth):
    rows = prune.strip_identifiers(prune.classify_paths(jobs._walk(spark, sf0001, depth).rows)).collect()
    assert rows
    text = "\n".join(str([r.example_value, r.error_message]) for r in rows)
    assert not re.search(r"\"?(login|node_id|avatar_url|gravatar_id)\"?\s*:|avatars?\.", text)
    assert not [r.path for r in rows if "." in r.path and re.search(r"(login|^id|node_id|avatar_url)$", r.key or "")]


def test_labels_and_endpoints(spark):
    schema = "path string, key string, dtype string, example_value string, is_template_url boolean, fetch_status string"
    rows = [("stargazers_count", "stargazers_count", "int", "3"), ("tags_url", "tags_url", "str", "u"),
            ("tags_url.__api__[0].name", "name", "str", "v1"), ("events_url.__api__[0].actor.login", "login", "str", "x"),
            ("stargazers_url.__api__[0]", None, "dict", "{}"), ("id", "id", "int", "1")]
    labelled = prune.classify_paths(spark.createDataFrame([(*r, False, None) for r in rows], schema))
    assert [r.action for r in labelled.collect()] == ["keep", "aggregate", "aggregate", "drop", "drop", "drop"]
    assert [r.path for r in prune.drop_endpoints(labelled).collect()] == ["stargazers_count"]


def test_summary_and_head_follow_the_walk(spark, sf0001):
    rows = jobs.walk_documents(spark, sf0001).collect()
    by_repo = {}
    for r in sorted(rows, key=lambda r: (r.repo_id, r.ord)):
        by_repo.setdefault(r.repo_id, []).append(r)
    head = {(r.repo_id, r.row_index): r.path for r in jobs.head_rows(spark, sf0001).collect()}
    assert head == {(i, n): r.path for i, part in by_repo.items() for n, r in enumerate(part[:5])}
    for r in jobs.walk_summary(spark, sf0001).collect():
        part = by_repo[r.repo_id]
        assert (r.n_rows, r.n_errors) == (len(part), sum(x.fetch_status == "failed" for x in part))


def test_outputs_have_a_lasting_place(spark, sf0001):
    for _ in range(2):
        jobs.save_walk(spark, sf0001)
        jobs.http_errors(spark, sf0001)
        jobs.validate_responses(spark, sf0001)
    n = jobs.walk_documents(spark, sf0001).count()
    assert spark.read.parquet(latest_output(spark, "walk_documents", "rows")).count() == n
    assert spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(latest_output(spark, "save_walk", "rows")).count() == n
    errors = spark.read.parquet(latest_output(spark, "walk_documents", "errors"))
    assert errors.filter("error_type = 'HTTPError'").count() == jobs.http_errors(spark, sf0001).count()
    clean = spark.read.parquet(latest_output(spark, "validate_responses", "responses")).filter("outcome = 'valid'")
    assert clean.filter("status_code = 200").count() == clean.count() > 0
    once = spark.read.parquet(f"{error_table(spark)}/markers/source=http_errors").groupBy("repo_id", "path", "input").count()
    assert once.filter("count > 1").isEmpty()


def test_health_table_and_clusters(spark, sf0001):
    requested = read_table(spark, sf0001, "crawl_requests").select("repo_id").distinct().count()
    assert 0 < jobs.collect_repo_health(spark, sf0001).count() <= requested
    clusters = jobs.repo_health_clusters(spark, sf0001)
    assert clusters.count() == read_table(spark, sf0001, "repos").select("repo_id").distinct().count()


def test_only_whole_json_texts_are_valid(spark):
    good = ['{"a":1}', " [1, 2] ", "null", '"x"', "1.5", '{"a":1,"a":2}', "[]"]
    bad = ['{"a":1} x', '{"a":1}}', "1 2", "1, 2", "", " ", "{'a':1}", '{"a":', "]", '1,"#end"']
    rows = spark.createDataFrame([(t, True) for t in good] + [(t, False) for t in bad] + [(None, False)], "t string, ok boolean")
    assert rows.filter(is_valid_json(F.col("t")) != F.col("ok")).collect() == []


def test_only_full_times_are_read(spark):
    values = {"2026-01-02T03:04:05Z": True, "2026-01-02T03:04:05+02:00": True, "12:30:00": False, "2025": False, "2025-01-01": False, "x": False}
    rows = spark.createDataFrame([(v,) for v in values], "s string").select(
        "s", typed(F.parse_json(F.concat(F.lit('{"t":"'), "s", F.lit('"}'))), "$.t", "timestamp").alias("t")).collect()
    assert {r.s: r.t is not None for r in rows} == values


def test_long_chains_connect_in_few_rounds(spark, monkeypatch):
    import random
    order = list(range(1000))
    random.Random(1).shuffle(order)
    rounds = []
    store = components.store
    monkeypatch.setattr(components, "store", lambda df, job: rounds.append(job) or store(df, job))
    edges = spark.createDataFrame(list(zip(order, order[1:])) + [(5000, 5001), (7, 7), (None, 3)], "a long, b long")
    found = {r.node: r.component for r in connected_components(edges, "a", "b").collect()}
    assert found == {i: 0 for i in order} | {5000: 5000, 5001: 5000}
    assert len(rounds) <= 15

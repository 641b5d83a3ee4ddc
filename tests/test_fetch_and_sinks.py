"""Live fetching through an in-process transport, CSV sinks and the
resumable walk."""

from __future__ import annotations

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from repolens import jobs
from repolens.plans import models

API = "https://api.codehub.example"


def fake_transport(url, headers, timeout):
    # made-up responses for the test; no network is used
    if url.endswith("/ok"):
        return 200, '{"auth": "%s"}' % ("yes" if "Authorization" in headers else "no")
    if url.endswith("/gone"):
        return 404, "not found"
    raise ConnectionError("connection reset by peer")


def echo_transport(url, headers, timeout):
    # a made-up list that shows the request; its first page is full
    return 200, json.dumps([url] * (2 if "page=1" in url.split("&") else 1))


def test_export_pruned_keeps_pre_filter_index(spark, sf0001):
    out = jobs.export_pruned(spark, sf0001)
    walk = jobs.walk_documents(spark, sf0001)
    assert out.count() == walk.filter(~F.col("path").isin(
        "html_url", "homepage", "commits_url", "issues_url", "issue_comment_url", "pulls_url",
        "releases_url", "branches_url", "issue_events_url", "comments_url", "labels_url",
        "milestones_url", "id", "node_id", "gravatar_id")).count()
    per_repo = out.groupBy("repo_id").agg(F.max("row_index").alias("m"), F.count("*").alias("n")).collect()
    assert any(r.m + 1 > r.n for r in per_repo)  # the filter leaves gaps


def test_save_walk_round_trips(spark, sf0001):
    back = jobs.save_walk(spark, sf0001).orderBy("repo_id", "ord").collect()
    walk = jobs.walk_documents(spark, sf0001).orderBy("repo_id", "ord").collect()
    assert [tuple(r) for r in back] == [tuple(r) for r in walk]


def test_checkpoint_walk_resumes(spark, sf0001):
    first = jobs.checkpoint_walk(spark, sf0001).count()
    assert jobs.checkpoint_walk(spark, sf0001).count() == first


def test_feature_families_are_not_broadcast(spark, sf0001):
    plan = jobs.repo_feature_table(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin [repo_id" in plan and "BroadcastHashJoin [repo_id" not in plan


@pytest.mark.parametrize("fit", [models.repo_health_clusters, models.archived_risk_model])
def test_models_fit_on_checkpointed_features(spark, monkeypatch, fit):
    # made-up repositories
    table = spark.range(9).selectExpr("id AS repo_id", "id % 2 = 0 AS archived").join(
        spark.range(9).selectExpr("id AS repo_id", "id * 2 AS stars"), "repo_id")

    class Fitting(Exception):
        pass

    def stop(pipeline, data):
        raise Fitting(data._jdf.queryExecution().executedPlan().toString())
    monkeypatch.setattr(models.Pipeline, "fit", stop)
    with pytest.raises(Fitting) as plan:
        fit(table, "unused", "unused")
    assert "Scan ExistingRDD" in str(plan.value) and "Join" not in str(plan.value)


def test_archived_model_quality(spark, data_root):
    sf = os.path.join(data_root, "sf0.1")
    if not os.path.isdir(sf):
        return
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    scores = jobs.archived_risk_model(spark, sf).withColumn("label", F.col("archived").cast("double"))
    assert scores.filter((F.col("score") < 0) | (F.col("score") > 1) | F.col("score").isNull()).count() == 0
    assert scores.filter(F.col("repo_id") % 5 != 0).count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label").evaluate(scores)
    assert auc >= 0.70

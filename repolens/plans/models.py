"""Models over the feature table: archived-risk scoring and health clusters.

Both use Spark ML pipelines, so fitting and scoring are distributed and the
fitted pipeline is saved for reuse.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from repolens.session import checkpoint_root

# Never inputs: the label itself and the flag that implies it.
EXCLUDED = {"repo_id", "archived", "disabled"}


def numeric_features(table: DataFrame) -> tuple[DataFrame, list[str]]:
    """Numeric and boolean columns of the feature table as doubles, each
    with a 0/1 missing flag; NULLs become 0 so the flag carries the gap."""
    names = [f.name for f in table.schema.fields
             if f.name not in EXCLUDED
             and isinstance(f.dataType, (T.NumericType, T.BooleanType))]
    cols, inputs = [F.col("repo_id")], []
    for n in names:
        v = F.col(n).cast("double")
        cols.append(F.coalesce(v, F.lit(0.0)).alias(n))
        cols.append(v.isNull().cast("double").alias(f"{n}__missing"))
        inputs += [n, f"{n}__missing"]
    if "archived" in table.columns:
        cols.append(F.col("archived"))
    return table.select(*cols), inputs


def computed_once(data: DataFrame) -> DataFrame:
    """The features, checkpointed and then persisted: fitting passes over them
    many times. Over rows persisted alone, each task of each pass would also
    report to the driver on every join and aggregate that the features came
    from. Persisting first keeps rows in the partitions and order of the joins,
    which decide where k-means starts."""
    context = data.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(checkpoint_root(data.sparkSession))
    joined = data.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return joined.checkpoint().persist(StorageLevel.MEMORY_AND_DISK)
    finally:
        joined.unpersist()


def held_out(repo_id: F.Column) -> F.Column:
    """The evaluation split: one repository in five, by id."""
    return (repo_id % 5) == 0


def archived_risk_model(table: DataFrame, model_path: str, scores_path: str) -> DataFrame:
    """Fit an L2-regularised logistic regression of ``archived`` on standardized
    features of the training split, save it at ``model_path`` and score the
    held-out split, writing ``(repo_id, score, archived)`` to ``scores_path``;
    score is the predicted probability of being archived. Returns the
    written scores.
    """
    data, inputs = numeric_features(table.filter(F.col("archived").isNotNull()))
    data = data.withColumn("label", F.col("archived").cast("double"))
    data = computed_once(data)
    try:
        train = data.filter(~held_out(F.col("repo_id")))
        test = data.filter(held_out(F.col("repo_id")))
        pipeline = Pipeline(stages=[
            VectorAssembler(inputCols=inputs, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(labelCol="label", featuresCol="features", maxIter=20,
                               regParam=0.05, elasticNetParam=0.0),
        ])
        model = pipeline.fit(train)
        model.write().save(model_path)
        scored = model.transform(test)
        out = scored.select("repo_id", vector_to_array("probability")[1].alias("score"), "archived")
        out.write.parquet(scores_path)
    finally:
        data.unpersist()
    return table.sparkSession.read.parquet(scores_path)


def repo_health_clusters(table: DataFrame, model_path: str, out_path: str, k: int = 5,
                         seed: int = 7) -> DataFrame:
    """Cluster repositories by their standardized health features (k-means),
    save the fitted pipeline and write ``(repo_id, cluster)`` plus the
    archived flag for inspection to ``out_path``; returns what was written."""
    data, inputs = numeric_features(table)
    data = computed_once(data)
    try:
        pipeline = Pipeline(stages=[
            VectorAssembler(inputCols=inputs, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            KMeans(featuresCol="features", predictionCol="cluster", k=k, seed=seed, maxIter=15),
        ])
        model = pipeline.fit(data)
        model.write().save(model_path)
        cols = [F.col("repo_id"), F.col("cluster").cast("int").alias("cluster")]
        if "archived" in data.columns:
            cols.append(F.col("archived"))
        model.transform(data).select(*cols).write.parquet(out_path)
    finally:
        data.unpersist()
    return table.sparkSession.read.parquet(out_path)

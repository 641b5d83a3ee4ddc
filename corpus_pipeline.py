"""Prepare a text corpus for training, stage by stage.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents it
keeps; ``run`` writes each result to the shared folder and hands it on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repolens.llm import decontamination, language, mixing, sharding, simhash
from repolens.llm.columns import row_key
from repolens.llm.jobs import MIX_WEIGHTS, read
from repolens.session import store


def _with_key(docs: DataFrame) -> DataFrame:
    """Adds a key that documents share only if id and text agree."""
    return docs.withColumn("document key", row_key(F.col("doc_id"), F.col("text")))


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts that are in none of the corpus languages: NULL texts, texts
    without letters and texts unlike anything in the labelled documents."""
    model = language.train(docs)
    return language.with_language(docs, model, name="found language").filter("`found language`.accepted").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group,
    once even if its row is repeated. NULL ids come last."""
    groups = simhash.near_duplicates(_with_key(docs), ["doc_id", "document key"])
    kept = store(groups.groupBy("component_fingerprint").agg(
        F.expr("min(struct(doc_id IS NULL AS last, doc_id, `document key`))").alias("first")).select("first.document key"), "kept_documents")
    return (_with_key(docs).join(kept, "document key")
            .withColumn("document repeat", F.expr("row_number() OVER (PARTITION BY `document key` ORDER BY doc_id)"))
            .filter("`document repeat` = 1").select(*docs.columns))


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents of which at least a twentieth is benchmark text."""
    found = decontamination.contamination(_with_key(docs), read(spark, data_dir, "benchmark"), ["document key"])
    dropped = store(found.filter(decontamination.is_contaminated()).select("document key").distinct(), "contaminated_documents")
    return _with_key(docs).join(dropped, "document key", "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out whole documents so that sources come near their
    target weights. Documents without words are left out."""
    taken = mixing.mix(_with_key(docs), ["document key"], MIX_WEIGHTS)
    times = store(taken.select("document key", mixing.copies().alias("document copies")).filter("`document copies` > 0")
                  .groupBy("document key").agg(F.max("document copies").alias("document copies")), "document_copies")
    return (_with_key(docs).join(times, "document key")
            .withColumn("document copy", F.explode(F.sequence(F.lit(1), "document copies"))).select(*docs.columns))


def assign_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place every document in one of 16 shards of nearly equal bytes."""
    return sharding.shard_by_bytes(docs)


STAGES = [
    ("language identification", identify_language),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, data_dir), name.replace(" ", "_").replace("-", "_"))
    return docs

"""Corpus jobs over the tables of a data folder: ``(spark, data_dir)`` in, a
DataFrame with the whole result out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repolens.llm import (decontamination, exact_dedup, fill_in_middle, inner_product, language, mixing, pii, sharding,
                          simhash, warc)
from repolens.session import run_folder, store

MIX_WEIGHTS = [3, 1, 2]


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store all web pages as WARC archives without repeated payloads, then
    read the archives back and report each page's record."""
    pages = read(spark, data_dir, "pages")
    folder = run_folder(spark, "warc_archives")
    warc.write_archives(pages, folder, date="2026-07-01T00:00:00Z")
    id_type = pages.schema["page_id"].dataType
    records = store(warc.read_archives(spark, folder).select(
        F.col("record_id").cast(id_type).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast(id_type).alias("refers_to"), "url"), "warc_records")
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"]
    responses = records.filter("record_type = 'response'")
    originals = responses.selectExpr("page_id AS refers_to", "payload_digest", "payload_bytes").distinct()
    revisits = records.filter("record_type = 'revisit'").drop("payload_bytes").join(originals, ["refers_to", "payload_digest"], "left")
    return responses.select(*columns).unionByName(revisits.select(*columns))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of one and a half times the corpus takes from each
    document when its sources weigh 3, 1 and 2 in turn."""
    return mixing.mix(read(spark, data_dir, "documents"), ["doc_id"], MIX_WEIGHTS)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read(spark, data_dir, "documents"), ["doc_id"])


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document consists of benchmark passages."""
    found = decontamination.contamination(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"), ["doc_id"])
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        decontamination.is_contaminated().alias("contaminated"))


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document in 16 shards of nearly equal bytes."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = read(spark, data_dir, "documents").select(
        "doc_id", "text", sharding.byte_size(F.col("text")).alias("size"), F.crc32(text).alias("text_crc32"))
    return sharding.shard_by_bytes(docs).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts and places by kind."""
    found = pii.find_personal_data(read(spark, data_dir, "documents"), ["doc_id"])

    def places(spans: str) -> Column:
        return F.expr(f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.first, s.last)), ',')")
    found = found.withColumn("base", F.expr("filter(spans, s -> s.valid)"))
    return found.select(
        "doc_id", *[F.expr(f"CAST(size(filter(base, s -> s.kind = '{kind}')) AS bigint)").alias(f"n_{kind}") for kind in pii.PATTERNS],
        F.sha2(places("base"), 256).alias("base_sha256"), places("spans").alias("spans"),
        F.expr("CAST(size(filter(spans, s -> s.kind = 'secret')) AS bigint)").alias("n_secret"))


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of equal texts of every document; the newest id stays."""
    groups = exact_dedup.exact_duplicates(read(spark, data_dir, "documents"), ["doc_id"], largest=True)
    return groups.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document. A quarter of the documents, chosen by id,
    is held out of training to measure accuracy."""
    docs = read(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", F.expr("crc32(CAST(doc_id AS string)) % 4 <=> 2").alias("held_out"))
    model = language.train(docs.filter("NOT held_out"))
    return language.with_language(docs.select("doc_id", "held_out", "text"), model).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.accepted")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 largest inner products of every twentieth vector, by id."""
    rows = read(spark, data_dir, "embeddings").select("vec_id", inner_product.quantised(F.col("embedding")).alias("vector"))
    found = inner_product.top_products(rows, F.col("vec_id") % 20 == 0)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def middle_last_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as a fill-in-the-middle example: its cuts, and digests
    of the example and of the text rebuilt from it."""
    done = fill_in_middle.fill_in_middle(read(spark, data_dir, "documents"), ["doc_id"])
    return done.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(fill_in_middle.restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))

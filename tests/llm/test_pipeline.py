"""The stages of the corpus pipeline on a small made-up corpus with NULLs,
repeated rows and columns whose names the stages might use themselves."""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from repolens.llm.simhash import fingerprint_of

BITS = [1 << i for i in range(64)]


@pytest.fixture(scope="module")
def folder(spark, corpus, benchmark, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("pipeline"))
    benchmark.write.parquet(f"{path}/benchmark.parquet")
    return path


@pytest.fixture(scope="module")
def docs(corpus):
    return corpus.selectExpr("*", "'r' AS repeat", "doc_id AS copy", "'c' AS copies", "1.5D AS taken", "'k' AS component_id").cache()


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_keep_columns_and_take_empty_tables(spark, docs, folder, name, stage):
    kept = stage(spark, docs, folder)
    assert set(docs.columns) <= set(kept.columns) and (name == "sharding" or kept.columns == docs.columns)
    given = {tuple(r[c] for c in docs.columns if c not in ("shard", "slot")) for r in docs.collect()}
    rows = kept.collect()
    assert rows and {tuple(r[c] for c in docs.columns if c not in ("shard", "slot")) for r in rows} <= given
    assert all(r.repeat == "r" and r.copy == r.doc_id and r.copies == "c" for r in rows)
    assert stage(spark, docs.limit(0), folder).count() == 0


def test_each_stage_takes_effect(spark, docs, folder, corpus_rows):
    stages = dict(corpus_pipeline.STAGES)
    texts = {r[0]: r[1] for r in corpus_rows}
    spoken = stages["language identification"](spark, docs, folder)
    assert spoken.filter("text IS NULL OR NOT text RLIKE '\\\\p{L}'").isEmpty() and spoken.count() > 0.8 * len(corpus_rows)

    single = stages["near-duplicate removal"](spark, docs, folder).collect()
    repeated = Counter(r.text for r in single)
    assert max(repeated.values()) == 1 and len({r.doc_id for r in single}) == len(single)

    clean = {r.doc_id for r in stages["benchmark decontamination"](spark, docs, folder).collect()}
    copied = next(i for i, t in texts.items() if t and t.startswith("b") and t.count(" ") == 29)
    assert copied not in clean and 3 in clean

    mixed = Counter(r.doc_id for r in stages["source mixing"](spark, docs, folder).collect())
    assert max(mixed.values()) > 1 and set(mixed) < set(texts)

    shards = Counter(r.shard for r in stages["sharding"](spark, docs, folder).collect())
    assert sum(shards.values()) == len(corpus_rows)


def test_near_copies_without_ids_leave_one(spark, folder):
    """Two made-up texts whose fingerprints differ in a bit or two."""
    text = " ".join(f"w{i * 7919 % 10007 * i % 9973}" for i in range(3_000))
    near = f"{text} x x x"
    prints = {fingerprint_of(t.encode(), 3) for t in (text, near)}
    assert len(prints) == 2 and (min(prints) ^ max(prints)) % 2 ** 64 in {a | b for a in BITS for b in BITS}
    docs = spark.createDataFrame([(None, text), (None, near), (None, "something else entirely")], "doc_id bigint, text string")
    kept = {r.text for r in corpus_pipeline.drop_near_duplicates(spark, docs, folder).collect()}
    assert len(kept) == 2 and "something else entirely" in kept

"""The conversation trie, the search for inner products and the
fill-in-the-middle form against plain versions on made-up rows."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from repolens.llm import fill_in_middle, inner_product, prefix_trie


@pytest.fixture(scope="module")
def conversation_rows() -> list[tuple]:
    """Made-up chat turns: shared openings, NULLs, equal conversations, one of
    300 turns, turns that repeat, and one conversation without an id."""
    rng = random.Random(4)
    rows = []
    for c in range(60):
        rows += [(c, t if t else None, "user" if t % 2 == 0 else "assistant", f"{rng.choice('ab')} é") for t in range(rng.randint(1, 12))]
    rows += [(100 + i, t, "user", "again") for i in range(2) for t in range(300 if i else 290)]
    rows += [(200, 1, None, None), (201, 1, "", ""), (202, 1, "use", "r"), (202, 1, "use", "r"), (203, 1, "user", ""), (None, 1, "user", "lost")]
    return rows


def plain_trie(rows: list[tuple], extra: list[int]) -> dict:
    turns = defaultdict(list, {c: [] for c in extra})
    for c, t, role, text in rows:
        if c is not None:
            turns[c].append((t is not None, t or 0, role or "", text or ""))
    members, ends = defaultdict(list), defaultdict(list)
    for c, steps in turns.items():
        steps = tuple(s[2:] for s in sorted(steps))
        ends[steps].append(c)
        for d in range(len(steps) + 1):
            members[steps[:d]].append(c)
    children = Counter(node[:-1] for node in members if node)
    leaves, saved = Counter(), Counter()
    for node, m in members.items():
        for d in range(len(node) + 1):
            leaves[node[:d]] += children[node] == 0
            saved[node[:d]] += (len(m) - 1) * len(node[-1][1]) if node else 0
    return Counter((len(n), min(m), min(members[n[:-1]]) if n else None, len(m), children[n], leaves[n], saved[n],
                    hashlib.sha256(",".join(map(str, sorted(ends[n]))).encode()).hexdigest() if n in ends else None)
                   for n, m in members.items())


@pytest.mark.parametrize("height", [3, 8])
def test_trie_matches_plain_version(spark, conversation_rows, height):
    rows = spark.createDataFrame(conversation_rows, "conv_id long, turn int, role string, text string").repartition(7)
    paths = prefix_trie.conversation_paths(prefix_trie.digest_turns(rows), spark.createDataFrame([(5,), (900,), (None,)], "conv long"))
    digests = prefix_trie.member_digests(prefix_trie.last_nodes(paths))
    found = prefix_trie.prefix_trie(paths, height).join(digests, prefix_trie.NODE, "left").drop("a", "b").collect()
    assert Counter(tuple(r) for r in found) == plain_trie(conversation_rows, [5, 900])


def test_no_conversations_have_no_trie(spark):
    none = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert prefix_trie.prefix_trie(prefix_trie.conversation_paths(prefix_trie.digest_turns(none))).isEmpty()


def plain_products(rows: list[tuple], k: int) -> set:
    vectors = {}
    for i, v in rows:
        if i is not None and v is not None:
            vectors[i] = min(vectors.get(i, v), v)
    found = set()
    for q in (i for i in vectors if i % 5 == 0):
        others = sorted((-sum(a * b for a, b in zip(vectors[q], v)), i) for i, v in vectors.items() if i != q and len(v) == len(vectors[q]))
        found |= {(q, rank, i, -s) for rank, (s, i) in enumerate(others[:k], 1)}
    return found


@pytest.mark.parametrize("spread", [0.01, 3.0])
def test_products_match_plain_version(spark, spread):
    """Similar and very different lengths, tight groups, many equal vectors,
    zeros, other sizes, huge values, repeated ids and NULLs."""
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(6, 8))
    rows = [(i, [int(x) for x in 60 * np.exp(spread * rng.normal()) * (centres[i % 6] + 0.05 * rng.normal(size=8))]) for i in range(400)]
    rows += [(400 + i, rows[7][1]) for i in range(60)] + [(500 + i, [0] * 8) for i in range(12)]
    rows += [(600, [1, 2]), (605, [3, -1]), (610, [2 ** 29, 1, 0]), (611, [2 ** 29 + 1, 1, 1]), (612, [-5, 2 ** 28, 7]), (3, rows[3][1]),
             (20, [9] * 8), (700, None), (None, [1] * 8), (705, [])]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    for chunk_rows, query_rows in ((10_000, 10_000), (64, 30)):
        found = inner_product.top_products(vectors, vectors["vec_id"] % 5 == 0, 7, chunk_rows=chunk_rows, query_rows=query_rows)
        assert {tuple(r) for r in found.collect()} == plain_products(rows, 7)
    assert inner_product.top_products(vectors.limit(0), vectors["vec_id"] % 5 == 0).isEmpty()


def test_steep_thresholds_prune_by_coordinate(monkeypatch):
    """Tight groups: once a query knows its own group, other vectors are
    ruled out by one coordinate, and nothing is lost."""
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(40, 6))
    vectors = np.repeat(centres, 100, 0) + 0.1 * rng.normal(size=(4000, 6))
    vectors = np.rint(1000 * vectors / np.linalg.norm(vectors, axis=1)[:, None])[rng.permutation(4000)]
    used = []
    inner = inner_product._by_coordinate
    monkeypatch.setattr(inner_product, "_by_coordinate", lambda *a: used.append(len(a[0])) or inner(*a))
    monkeypatch.setattr(inner_product, "BUCKET", 500)
    ids = np.arange(4000)
    found = inner_product.best_products(ids[::20], vectors[::20], np.full(200, -np.inf), ids, vectors, 10)
    expected = []
    for q in ids[::20]:
        scores = vectors @ vectors[q]
        scores[q] = -np.inf
        expected += [(q, i, scores[i]) for i in np.lexsort((ids, -scores))[:10]]
    assert {tuple(r) for r in found.T} == set(expected) and sum(used) > 500


def test_quantised_vectors_round_down(spark):
    rows = [([0.5, -0.001],), ([float("nan")],), ([float("-inf"), 1.0],), ([None, 1.0],), (None,), ([],)]
    found = spark.createDataFrame(rows, "v array<float>").select(inner_product.quantised(inner_product.F.col("v")).alias("v"))
    assert [r.v for r in found.collect()] == [[32, -1], None, None, None, None, []]


def plain_form(doc_id: int | None, text: str) -> tuple:
    n, digest = len(text), hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in (0, 8, 16, 24)]
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return doc_id, n, "plain", None, None, text
    if h[3] % 100 < 20:
        return doc_id, n, "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return doc_id, n, "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


def test_middles_match_plain_version(spark, corpus, corpus_rows, nothing):
    texts = [(r[0], r[1]) for r in corpus_rows] + [(1000 + i, t) for i, t in enumerate(
        ["a <P> b", "<", "<S", "<M", "P>S>M>", "é😀" * 50, "\n", "<<P><", "S><M"] * 9)]
    cut = fill_in_middle.fill_in_middle(spark.createDataFrame(texts, "doc_id long, text string"), ["doc_id"])
    found = cut.withColumn("back", fill_in_middle.restored(cut["output"], cut["form"])).collect()
    assert Counter(tuple(r[:6]) for r in found) == Counter(plain_form(i, t or "") for i, t in texts)
    assert Counter(r.back for r in found) == Counter(t or "" for _, t in texts)
    assert fill_in_middle.fill_in_middle(corpus, ["doc_id", "n", "keys"]).count() == len(corpus_rows)
    assert fill_in_middle.fill_in_middle(nothing, ["doc_id"]).count() == 0


def test_long_texts_are_taken_apart_in_steps(monkeypatch):
    monkeypatch.setattr(fill_in_middle, "UNITS_AT_ONCE", 7)
    texts = ["", "é😀x" * 11, "plain", "", "end 😀"]
    first, second = np.array([0, 5, 0, 0, 6]), np.array([0, 20, 5, 0, 6])
    array = pa.array(["skipped é", *texts], pa.large_string()).slice(1)
    found = [p.to_pylist() for p in fill_in_middle._pieces(array, first, second)]
    assert found == [[t[:a] for t, a in zip(texts, first)], [t[a:b] for t, a, b in zip(texts, first, second)],
                     [t[b:] for t, b in zip(texts, second)]]

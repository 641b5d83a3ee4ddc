"""Benchmark decontamination: find benchmark windows inside documents.

A window is ``window_words`` consecutive words of a benchmark item, or a whole
shorter item. The search is a prefix-filtered set join over five-word shingles
with containment one: a document can only hold a window if it holds the
window's rarest shingle, so only that one is joined.
"""

from __future__ import annotations

from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType

from repolens.llm.columns import row_key
from repolens.session import store

SHINGLE = 5
SLOTS = 1 << 24

# Words are runs of ASCII letters, digits and any non-ASCII characters.
SEPARATORS = bytes(range(0x30)) + bytes(range(0x3A, 0x61)) + bytes(range(0x7B, 0x80))
TO_SPACES = bytes.maketrans(SEPARATORS, b" " * len(SEPARATORS))

PASSAGES = pa.list_(pa.struct({"start": pa.int64(), "words": pa.list_(pa.string())}))


def words_of(text: bytes | None) -> list[bytes]:
    """Words of a UTF-8 text with A-Z lower-cased; NULL has none."""
    return (text or b"").lower().translate(TO_SPACES).split()


def _values(texts: pa.Array) -> list[bytes | None]:
    return [x.as_buffer().to_pybytes() if x.is_valid else None for x in texts.cast(pa.large_binary())]


def _slots(words: list[bytes], size: int) -> np.ndarray:
    """Filter slot of every shingle of ``size`` words."""
    codes = np.fromiter(map(crc32, words), np.uint64, len(words))
    total = len(words) - size + 1
    mixed = np.zeros(max(total, 0), np.uint64)
    for i in range(size if total > 0 else 0):
        mixed = (mixed ^ codes[i:i + total]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return (mixed % np.uint64(SLOTS)).astype(np.int64)


@F.arrow_udf(ArrayType(StringType()))
def benchmark_words(texts: pa.Array) -> pa.Array:
    return pa.array([[w.decode() for w in words_of(x)] for x in _values(texts)], pa.list_(pa.string()))


@F.arrow_udf(ArrayType(LongType()))
def benchmark_slots(texts: pa.Array) -> pa.Array:
    found = map(words_of, _values(texts))
    return pa.array([np.unique(_slots(w, min(SHINGLE, len(w)))).tolist() if w else [] for w in found], pa.list_(pa.int64()))


def passages_of(words: list[bytes], known: np.ndarray, runs: dict[int, int]) -> list[dict]:
    """Stretches of a document that may hold a window: consecutive known
    shingles of k words, at least ``runs[k]`` of them."""
    edges = np.zeros(len(words) + 1, np.int64)
    for size, least in runs.items():
        hit = np.concatenate(([False], known[_slots(words, size)], [False]))
        turns = np.flatnonzero(hit[1:] != hit[:-1])
        first, after = turns[::2], turns[1::2]
        long = after - first >= least
        np.add.at(edges, first[long], 1)
        np.add.at(edges, after[long] + size - 1, -1)
    if not edges.any():
        return []
    inside = np.concatenate(([False], np.cumsum(edges)[:-1] > 0, [False]))
    turns = np.flatnonzero(inside[1:] != inside[:-1])
    return [{"start": int(a), "words": [w.decode() for w in words[a:b]]} for a, b in zip(turns[::2], turns[1::2])]


def _document_passages(text: Column, known: Broadcast, runs: dict[int, int]) -> Column:
    kind = pa.struct({"n_words": pa.int64(), "passages": PASSAGES})

    @F.arrow_udf("n_words bigint, passages array<struct<start: bigint, words: array<string>>>")
    def of(texts: pa.Array) -> pa.Array:
        found = map(words_of, _values(texts))
        return pa.array([{"n_words": len(w), "passages": passages_of(w, known.value, runs)} for w in found], kind)
    return of(text)


def _window_table(benchmark: DataFrame, item: str, text: str, window_words: int) -> DataFrame:
    """``(item, window, n)`` for every window; the words of a window are
    joined by spaces."""
    words = benchmark.select(F.col(item).cast("string").alias("item"), benchmark_words(text).alias("w"))
    return store(words.filter("size(w) > 0").selectExpr(
        "item", f"explode(transform(sequence(1, greatest(size(w) - {window_words} + 1, 1)), "
                f"i -> slice(w, i, {window_words}))) AS w")
        .selectExpr("item", "array_join(w, ' ') AS window", "size(w) AS n").distinct(), "benchmark_windows")


def _matches(passages: DataFrame, windows: DataFrame, sizes: list[int], window_words: int) -> DataFrame:
    """``(passage, window, start)`` wherever a window occurs in a passage."""
    near = window_words - 1
    shingles = passages.selectExpr(
        "passage", "copies", "size(words) AS length", "words",
        "inline(flatten(array(" + ", ".join(
            f"transform(IF(size(words) >= {k}, sequence(0, size(words) - {k}), array()), "
            f"p -> struct(p AS at, xxhash64(array_join(slice(words, p + 1, {k}), ' ')) AS shingle))"
            for k in sizes) + ")))").selectExpr(
        "passage", "copies", "length", "at", "shingle",
        f"slice(words, greatest(at - {near}, 0) + 1, {2 * near + 1}) AS around")
    counts = shingles.groupBy("shingle").agg(F.sum("copies").alias("seen"))
    rarest = (windows.select("window", "n").distinct()
              .selectExpr("window", "n", "split(window, ' ') AS w", f"least(n, {SHINGLE}) AS k")
              .selectExpr("window", "n", "posexplode(transform(sequence(1, n - k + 1), "
                          "i -> xxhash64(array_join(slice(w, i, k), ' ')))) AS (offset, shingle)")
              .join(counts, "shingle", "left")
              .groupBy("window", "n")
              .agg(F.expr("min(struct(coalesce(seen, 0) AS seen, offset, shingle))").alias("rare"))
              .selectExpr("window", "n", "rare.offset", "rare.shingle"))
    return (shingles.join(rarest, "shingle")
            .filter("at >= offset AND at - offset + n <= length")
            .filter(f"array_join(slice(around, at - offset - greatest(at - {near}, 0) + 1, n), ' ') = window")
            .selectExpr("passage", "window", "at - offset AS start", "n"))


def contamination(docs: DataFrame, benchmark: DataFrame, keys: list[str], text: str = "text",
                  item: str = "item_id", item_text: str = "text", window_words: int = 13) -> DataFrame:
    """One row per document: ``keys``, ``n_words``, ``n_hit`` (words inside an
    occurring window) and ``items``, the sorted ids of items with occurring
    windows, as strings.

    One pass over the texts compares every shingle with a filter of the
    benchmark's shingles. The filter has a fixed size, whatever the benchmark
    holds; a fuller one only lets more passages through. Equal passages are
    then searched once, however many documents repeat them, and every match
    is confirmed on the words themselves. NULL and empty texts have no words;
    items without words have no windows. Repeated rows stay repeated. With an
    empty benchmark nothing is hit.
    """
    windows = _window_table(benchmark, item, item_text, window_words)
    lengths = [r.n for r in windows.select("n").distinct().collect()]
    runs = {k: min(n for n in lengths if min(n, SHINGLE) == k) - k + 1 for k in {min(n, SHINGLE) for n in lengths}}
    known = np.zeros(SLOTS, bool)
    slots = benchmark.select(F.explode(benchmark_slots(item_text)).alias("slot")).distinct()
    known[slots.toArrow()["slot"].to_numpy()] = True
    found = _document_passages(F.col(text), docs.sparkSession.sparkContext.broadcast(known), runs)
    rows = store(docs.select(F.struct(*keys).alias("keys"), found.alias("found"))
                 .select(F.monotonically_increasing_id().alias("row"), "keys", "found.*"), "document_passages")

    held = rows.select("row", F.inline("passages")).withColumn("passage", row_key(F.array_join("words", " ")))
    distinct = store(held.groupBy("passage").agg(F.first("words").alias("words"), F.count(F.lit(1)).alias("copies")),
                     "distinct_passages")
    matches = store(_matches(distinct, windows, sorted(runs) or [SHINGLE], window_words), "window_matches")
    covered = matches.groupBy("passage").agg(F.expr(
        "size(array_distinct(flatten(collect_set(sequence(start, start + n - 1)))))").alias("n_hit"))
    items = (matches.select("passage", "window").distinct().join(windows, "window")
             .groupBy("passage").agg(F.collect_set("item").alias("items")))
    known_passages = store(covered.join(items, "passage"), "passage_hits")
    hits = (held.select("row", "passage").join(known_passages, "passage").groupBy("row")
            .agg(F.sum("n_hit").alias("n_hit"),
                 F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items")))
    return rows.select("row", "keys", "n_words").join(hits, "row", "left").selectExpr(
        "keys.*", "n_words", "coalesce(n_hit, 0L) AS n_hit", "coalesce(items, array()) AS items")


def is_contaminated() -> Column:
    """At least a twentieth of the document's words lie in benchmark windows."""
    return F.expr("n_hit > 0 AND 20 * n_hit >= n_words")

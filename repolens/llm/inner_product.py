"""Exact search for the largest inner products, in buckets of similar length.

A product is the cosine times both lengths. Once a query knows ``k`` good
answers, a bucket can only improve on them where the cosine reaches a local
threshold: the worst of these answers over both lengths. Buckets are visited
from long vectors to short ones. One that is out of reach is skipped; where the
threshold is high, single coordinates rule out most vectors; where it is low,
only their length does. What remains is multiplied out.

Every query is compared with all vectors, in blocks: no pair of rows is ever a
row of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repolens.session import store

# Rows of one bucket, and the cosine from which coordinates prune well.
BUCKET = 2_048
STEEP = 0.9
# How much further each round of chunks reaches than all before it.
WIDER = 4
# Room for rounding in thresholds; products themselves are exact.
SLACK = 1e-9


def quantised(vector: Column, scale: int = 64) -> Column:
    """Components times ``scale``, rounded down to whole numbers. NULL for a
    NULL vector and for one with a NULL or non-finite component."""
    whole = F.transform(vector, lambda x: x.cast("double"))
    finite = F.forall(whole, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.when(finite, F.transform(whole, lambda x: F.floor(x * scale)))


def _matrix(vectors: pa.Array) -> np.ndarray:
    """Rows of whole numbers; as floats if no product or sum can be rounded."""
    lists = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    rows = lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)
    return rows.astype(np.float64) if rows.size == 0 or np.abs(rows).max() ** 2 * rows.shape[1] < 2 ** 53 else rows


def _attained(scores: np.ndarray, least: np.ndarray, k: int) -> np.ndarray:
    """``least``, raised for queries without one yet to a score that ``k``
    others in the bucket reach."""
    fresh = np.isneginf(least)
    if fresh.any() and scores.shape[1] > k + 1:
        least = least.copy()
        least[fresh] = np.partition(scores[fresh], -(k + 1), axis=1)[:, -(k + 1)]
    return least


class Best:
    """The ``k`` best answers of each query so far: score, then smaller id."""

    def __init__(self, queries: int, k: int):
        self.k = k
        self.rows = np.empty((3, 0), np.int64)
        self.least = np.full(queries, -np.inf)

    def add(self, query: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        rows = np.concatenate([self.rows, np.stack([query, ids, scores.astype(np.int64)])], axis=1)
        rows = rows[:, np.lexsort((rows[1], -rows[2], rows[0]))]
        starts = np.searchsorted(rows[0], rows[0])
        place = np.arange(rows.shape[1]) - starts
        last = rows[:, place == self.k - 1]
        self.least[last[0]] = last[2]
        self.rows = rows[:, place < self.k]


def _by_length(q: np.ndarray, own: np.ndarray, least: np.ndarray, reach: np.ndarray, bucket: np.ndarray,
               lengths: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Products with the vectors that are long enough; they come first."""
    enough = np.searchsorted(-lengths, -reach.min(), "right")
    scores = q @ bucket[:enough].T
    query, at = np.nonzero(scores >= _attained(scores, least, k)[:, None])
    return own[query], at, scores[query, at]


def _by_coordinate(q: np.ndarray, own: np.ndarray, least: np.ndarray, lengths_q: np.ndarray, cosine: np.ndarray,
                   bucket: np.ndarray, unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Products with the vectors whose value lies near the query's own in the
    query's largest coordinate: within a cosine of it, no other can be."""
    order, found = {}, []
    focus = np.abs(q).argmax(axis=1)
    for i, f in enumerate(focus):
        if f not in order:
            by = np.argsort(unit[:, f], kind="stable")
            order[f] = by, unit[by, f]
        by, values = order[f]
        x = q[i, f] / lengths_q[i]
        middle, width = x * cosine[i], np.sqrt(max(0.0, (1 - x * x) * (1 - cosine[i] ** 2))) + SLACK
        # Past these bounds even the pole itself is within reach.
        low = -1.0 if -x >= cosine[i] else middle - width
        high = 1.0 if x >= cosine[i] else middle + width
        near = by[np.searchsorted(values, low - SLACK):np.searchsorted(values, high + SLACK, "right")]
        scores = bucket[near] @ q[i]
        hit = scores >= least[i]
        found.append((np.full(hit.sum(), own[i]), near[hit], scores[hit]))
    return tuple(np.concatenate(part) for part in zip(*found))


def best_products(query_ids: np.ndarray, queries: np.ndarray, least: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
                  k: int) -> np.ndarray:
    """``(query id, id, score)`` of each query's ``k`` best among ``vectors``,
    a query's own id aside. Answers below ``least`` may be missing."""
    lengths = np.sqrt((vectors.astype(np.float64) ** 2).sum(axis=1))
    longest = np.argsort(-lengths, kind="stable")
    ids, vectors, lengths = ids[longest], vectors[longest], lengths[longest]
    lengths_q = np.sqrt((queries.astype(np.float64) ** 2).sum(axis=1))
    best = Best(len(queries), k)
    best.least = least.astype(np.float64)
    for at in range(0, len(ids), BUCKET):
        bucket, sizes = vectors[at:at + BUCKET], lengths[at:at + BUCKET]
        with np.errstate(divide="ignore", invalid="ignore"):
            cosine = np.nan_to_num(best.least / (lengths_q * sizes[0]), nan=0.0) - SLACK
            reach = np.where(best.least > 0, best.least / lengths_q, 0) * (1 - SLACK)
        steep = (cosine >= STEEP) & (cosine <= 1)
        flat = np.flatnonzero(cosine < STEEP)
        found = []
        if len(flat):
            found.append(_by_length(queries[flat], flat, best.least[flat], reach[flat], bucket, sizes, k))
        if steep.any():
            unit = bucket / np.maximum(sizes, 1e-300)[:, None]
            steep = np.flatnonzero(steep)
            found.append(_by_coordinate(queries[steep], steep, best.least[steep], lengths_q[steep], cosine[steep], bucket, unit))
        for query, place, scores in found:
            other = ids[at + place] != query_ids[query]
            best.add(query[other], ids[at + place[other]], scores[other])
    return np.stack([query_ids[best.rows[0]], best.rows[1], best.rows[2]])


def _search(k: int):
    def search(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        if not len(queries) or not len(vectors):
            return pa.table({c: pa.array([], pa.int64()) for c in ("query_id", "id", "score")})
        numbers = (t["id"].to_numpy() for t in (queries, vectors))
        query_ids, ids = numbers
        found = best_products(query_ids, _matrix(queries["vector"]), queries["least"].to_numpy(), ids, _matrix(vectors["vector"]), k)
        return pa.table(dict(zip(("query_id", "id", "score"), found)))
    return search


def _ranked(pairs: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return pairs.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def top_products(vectors: DataFrame, is_query: Column, k: int = 20, id_column: str = "vec_id", vector: str = "vector",
                 chunk_rows: int = 16_384, query_rows: int = 4_096) -> DataFrame:
    """``(query_id, rank, id, score)``: for every row that ``is_query`` the
    ``k`` rows with the largest inner products, ties to the smaller id.

    Vectors are arrays of whole numbers whose products fit in 64 bits; only
    those of the same size are compared. Rows with a NULL id or vector take no
    part. Ids name rows: of rows with the same id the smallest vector counts.
    Of equal vectors only the ``k + 1`` smallest ids can be an answer, so
    copies beyond are no candidates.

    Vectors are sorted by length into chunks of about ``chunk_rows``. The
    longest chunk gives every query its first threshold. Each further round
    visits ``WIDER`` times as many chunks, and only for queries that they can
    still serve, so few answers are returned in vain. A vector is sent once
    per block of ``query_rows`` queries, and a query once per chunk: raise
    both for large tables, as far as a task's memory allows.
    """
    rows = store(vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector).cast("array<bigint>").alias("vector"),
                                F.coalesce(is_query, F.lit(False)).alias("asks"))
                 .filter("id IS NOT NULL AND vector IS NOT NULL").groupBy("id").agg(F.min(F.struct("vector", "asks")).alias("row"))
                 .select("id", "row.*", F.size("row.vector").alias("size"),
                         F.sqrt(F.aggregate("row.vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x)).alias("length")), "products_rows")
    same = Window.partitionBy("vector").orderBy("id")
    candidates = rows.withColumn("copy", F.row_number().over(same)).filter(F.col("copy") <= k + 1)
    chunks = max(1, -(-rows.count() // chunk_rows))
    chunked = store(candidates.select("id", "vector", "size", "length")
                    .repartitionByRange(chunks, "size", F.desc("length"), "id").withColumn("chunk", F.spark_partition_id()), "products_chunks")
    first = Window.partitionBy("size")
    lengths = store(chunked.groupBy("size", "chunk").agg(F.max("length").alias("longest"))
                    .withColumn("place", F.col("chunk") - F.min("chunk").over(first)), "products_lengths")
    places = lengths.agg(F.max("place").alias("last")).first().last or 0
    blocks = max(1, -(-rows.filter("asks").count() // query_rows))
    queries = rows.filter("asks").select("id", "vector", "size", "length", F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block"))

    found = None
    start, end = 0, 1
    while found is None or start <= places:
        turn = lengths.filter(F.col("place").between(start, end - 1))
        if found is None:
            asked = queries.join(turn, "size").withColumn("least", F.lit(float("-inf")))
        else:
            least = found.filter(F.col("rank") == k).selectExpr("query_id AS id", "CAST(score AS double) AS least")
            asked = (queries.join(least, "id", "left").fillna(float("-inf"), ["least"]).join(turn, "size")
                     .filter(F.col("least") <= F.col("length") * F.col("longest") * (1 + SLACK)))
        among = (chunked.join(turn, ["size", "chunk"], "left_semi")
                 .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1).cast("long")))))
        key = ["size", "chunk", "block"]
        more = (asked.select(*key, "id", "vector", "least").groupBy(*key).cogroup(among.select(*key, "id", "vector").groupBy(*key))
                .applyInArrow(_search(k), "query_id bigint, id bigint, score bigint"))
        found = store(_ranked(more if found is None else more.unionByName(found.select(*more.columns)), k), "products_found")
        start, end = end, end * WIDER
    return found.select("query_id", "rank", "id", "score")

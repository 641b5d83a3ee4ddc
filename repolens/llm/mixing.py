"""Mix document sources to target weights with Sainte-Lague apportionment.

Each source is a stream of words: its documents in a seeded random order, cut
into blocks of equal length. Blocks are allotted to sources by the highest
quotients, shard by shard, and each source then supplies its quota as a run of
consecutive blocks from a seeded start, once round or more.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repolens.llm.columns import word_count
from repolens.session import store


def share_out(total: float, weights: list[float], caps: list[float]) -> list[float]:
    """Split ``total`` by weight; what exceeds a cap goes to the others by
    weight until no share is above its cap."""
    shares, left = [0.0] * len(caps), total
    for i in sorted(range(len(caps)), key=lambda i: caps[i] / weights[i]):
        open_weight = sum(weights[j] for j in range(len(caps)) if shares[j] == 0 and caps[j] > 0)
        if caps[i] > 0:
            shares[i] = min(caps[i], left * weights[i] / open_weight)
            left -= shares[i]
    return shares


def apportion(votes: list[float], caps: list[int], seats: int) -> list[int]:
    """Sainte-Lague: each seat goes to the highest ``votes / (2 * won + 1)``
    among those below their cap; the first of equals wins."""
    seats = min(seats, sum(c for v, c in zip(votes, caps) if v > 0))

    def won(price: float) -> list[int]:
        return [min(c, int((v / price + 1) / 2)) for v, c in zip(votes, caps)]

    low, high = 1e-9, 2 * max(votes, default=0) + 1
    for _ in range(100):
        price = (low + high) / 2
        low, high = (price, high) if sum(won(price)) > seats else (low, price)
    quotas = won(high)
    waiting = [(-v / (2 * q + 1), i) for i, (v, q, c) in enumerate(zip(votes, quotas, caps)) if v > 0 and q < c]
    heapq.heapify(waiting)
    for _ in range(seats - sum(quotas)):
        i = heapq.heappop(waiting)[1]
        quotas[i] += 1
        if quotas[i] < caps[i]:
            heapq.heappush(waiting, (-votes[i] / (2 * quotas[i] + 1), i))
    return quotas


def mix(docs: DataFrame, keys: list[str], weights: list[float], text: str = "text", source: str = "source",
        share: float = 1.5, epochs: int = 2, block_words: int = 16, shards: int = 16, seed: int = 7,
        docs_in_order: int = 2_000) -> DataFrame:
    """One row per document: ``keys``, ``size`` in words, ``source_size``, the
    source's ``target``, the words ``taken`` from the document, repeats
    counted, and the ``mix_shard`` that its first taken block goes to.

    Sources in code-point order, NULL last, take ``weights`` in turn. The mix
    has ``share`` times all words; a source gives each word at most ``epochs``
    times. Blocks are small, so even a small source comes within a few words
    of its target; nothing lists single blocks, so their number costs nothing.
    Only the totals per source pass through the driver. Positions in a stream
    come from a prefix sum in two steps, so no task sorts a whole source.
    Documents without words take nothing. Repeated rows each count. Reruns
    over the same rows agree.
    """
    rows = store(docs.select(F.struct(*keys).alias("keys"), F.col(source).cast("string").alias("source"),
                             word_count(F.col(text)).alias("size"),
                             F.xxhash64(F.lit(seed), *keys, F.col(text)).alias("place")), "mix_sizes")
    totals = sorted(rows.groupBy("source").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n")).collect(),
                    key=lambda r: (r.source is None, r.source or ""))
    sizes = [r["size"] for r in totals]
    blocks = [-(-s // block_words) for s in sizes]
    goals = share_out(share * sum(sizes), [weights[i % len(weights)] for i in range(len(sizes))], [float(epochs * s) for s in sizes])
    seats = round(sum(goals) / block_words)
    upto = [apportion(goals, [epochs * b for b in blocks], seats * (k + 1) // shards) for k in range(shards)]
    plan = store(docs.sparkSession.createDataFrame(
        [(r.source, size, goal, max(b, 1), [u[i] for u in upto], -(-r.n // docs_in_order))
         for i, (r, size, goal, b) in enumerate(zip(totals, sizes, goals, blocks))],
        "source string, source_size long, target double, blocks long, quotas array<long>, parts long"), "mix_plan")

    placed = rows.join(plan, rows["source"].eqNullSafe(plan["source"])).select(
        "keys", "size", "place", plan["source"], "source_size", "target", "blocks", "quotas",
        F.expr("pmod(place, parts)").alias("part"))
    parts = placed.groupBy("source", "part").agg(F.sum("size").alias("words")).selectExpr(
        "source AS s", "part AS p", "sum(words) OVER (PARTITION BY source ORDER BY part) - words AS before")
    quota, start = "element_at(quotas, -1)", f"pmod(xxhash64({seed}, source), blocks)"
    taken = f"""size * ({quota} DIV blocks)
        + greatest(0, least(end, {block_words} * (start + extra)) - greatest(end - size, {block_words} * start))
        + greatest(0, least(end, {block_words} * (start + extra - blocks)) - (end - size))"""
    return (placed.join(parts, F.expr("source <=> s AND part = p"))
            .selectExpr("*", "before + sum(size) OVER (PARTITION BY source, part ORDER BY place, keys "
                        "ROWS UNBOUNDED PRECEDING) AS end", f"{start} AS start", f"{quota} % blocks AS extra")
            .selectExpr("*", f"{taken} AS taken", f"pmod((end - size) DIV {block_words} - start, blocks) AS turn")
            .selectExpr("keys.*", "size", "source_size", "target", "taken",
                        "IF(taken > 0, cast(size(filter(quotas, q -> q <= turn)) AS int), NULL) AS mix_shard"))


def copies(size: str = "size", taken: str = "taken") -> Column:
    """Whole copies of a document nearest to the words taken from it."""
    return F.round(F.col(taken) / F.greatest(F.col(size), F.lit(1))).cast("int")

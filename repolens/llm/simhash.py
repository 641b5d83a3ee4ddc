"""Near-duplicate documents by SimHash fingerprints and covering hashing.

A fingerprint has 64 bits, each set when over half of the text's shingle
hashes have it set. Two documents link when their fingerprints differ in at
most two bits. Every table of a covering family hashes the fingerprint under
one bit mask; the masks are built so that any two bits are both left out of
some mask, hence every linked pair shares a bucket in at least one table.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repolens.operators.components import connected_components
from repolens.session import store

MAX_BITS = 2
SHINGLES_AT_ONCE = 1 << 16


def covering_masks(max_bits: int = MAX_BITS, width: int = 64) -> list[int]:
    """``2**(max_bits + 1) - 1`` masks such that any ``max_bits`` positions
    are all zero in at least one of them.

    Position i carries a non-zero vector of ``max_bits + 1`` bits; the mask of
    a non-zero vector v keeps the positions whose vector has an odd inner
    product with v. Any ``max_bits`` vectors have a common orthogonal v.
    """
    vectors = 2 ** (max_bits + 1) - 1
    return [sum(1 << i for i in range(width) if ((i % vectors + 1) & v).bit_count() % 2)
            for v in range(1, vectors + 1)]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def fingerprint_of(text: bytes | None, shingle_words: int) -> int:
    """Signed 64-bit fingerprint of a UTF-8 text; zero if it has no words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        words, shingle_words = [b" ".join(words)], 1
    total = len(words) - shingle_words + 1
    ones = np.zeros(64, np.int64)
    for at in range(0, total, SHINGLES_AT_ONCE):
        part = words[at:at + SHINGLES_AT_ONCE + shingle_words - 1]
        runs = zip(*(part[i:] for i in range(shingle_words)))
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(run), 42) for run in runs], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle_words: int) -> Column:
    """Fingerprint column of a text column; NULL text gives zero."""
    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint_of(x.as_buffer().to_pybytes() if x.is_valid else None, shingle_words)
                         for x in texts.cast(pa.large_binary())], pa.int64())
    return of(text)


def fingerprint_links(prints: DataFrame, crowded: int = 16) -> DataFrame:
    """Links ``(a, b)`` that connect all fingerprints within two bits.

    ``prints`` has distinct longs in column ``fp``. In buckets of up to
    ``crowded`` fingerprints every pair is compared. In larger ones each
    fingerprint names itself and its one-bit neighbours among the bits that
    the mask leaves out: two fingerprints are within two bits exactly if they
    name a common value, so linking all that name a value to the smallest of
    them connects the same fingerprints with a number of rows in proportion
    to the bucket.
    """
    masks = covering_masks()
    tables = F.array(*[F.struct(F.lit(i).alias("t"), F.col("fp").bitwiseAND(F.lit(_signed(m))).alias("key"))
                       for i, m in enumerate(masks)])
    rows = prints.select("fp", F.inline(tables))
    sizes = rows.groupBy("t", "key").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    shared = store(rows.join(sizes, ["t", "key"]), "simhash_buckets")

    few = shared.filter(F.col("n") <= crowded)
    pairs = (few.alias("x").join(few.alias("y"), ["t", "key"])
             .filter(f"x.fp < y.fp AND bit_count(x.fp ^ y.fp) <= {MAX_BITS}")
             .selectExpr("x.fp AS a", "y.fp AS b"))

    free = [F.array(F.lit(0).cast("long"), *[F.lit(_signed(1 << i)) for i in range(64) if not m >> i & 1]) for m in masks]
    named = (shared.filter(F.col("n") > crowded)
             .select("fp", F.explode(F.element_at(F.array(*free), F.col("t") + 1)).alias("bit"))
             .select("fp", F.expr("fp ^ bit").alias("value")).distinct())
    lowest = named.groupBy("value").agg(F.min("fp").alias("a"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    stars = named.join(lowest, "value").filter("a != fp").selectExpr("a", "fp AS b")
    return pairs.unionByName(stars).distinct()


def near_duplicates(docs: DataFrame, keys: list[str], text: str = "text", id_column: str = "doc_id",
                    shingle_words: int = 3) -> DataFrame:
    """One row per document: ``keys``, ``fingerprint`` (16 hex digits),
    ``component_id``, the smallest id reachable over links, and
    ``component_fingerprint``, a fingerprint that tells components apart.

    ``keys`` are columns of ``docs`` to carry along. Texts without words,
    empty or NULL, have fingerprint zero and link like any other. Repeated
    rows stay repeated. A NULL id is never the smallest; a component of only
    NULL ids has a NULL ``component_id``. An empty table gives no rows.
    """
    rows = store(docs.select(F.struct(*keys).alias("keys"), F.col(id_column).alias("id"),
                             fingerprint(F.col(text), shingle_words).alias("fp")), "simhash_fingerprints")
    prints = store(rows.groupBy("fp").agg(F.min("id").alias("id")), "simhash_distinct")
    found = connected_components(fingerprint_links(prints.select("fp")), "a", "b")
    placed = (prints.join(found, prints["fp"] == found["node"], "left")
              .select("fp", "id", F.coalesce("component", "fp").alias("component")))
    lowest = placed.groupBy("component").agg(F.min("id").alias("component_id"))
    groups = store(placed.join(lowest, "component").select("fp", "component_id", "component"), "simhash_groups")
    digits = [F.lower(F.lpad(F.hex(c), 16, "0")).alias(name) for c, name in (("fp", "fingerprint"), ("component", "component_fingerprint"))]
    return rows.join(groups, "fp").select("keys.*", digits[0], "component_id", digits[1])

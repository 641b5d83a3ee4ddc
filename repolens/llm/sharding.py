"""Spread documents over shards of nearly equal bytes by histogram sort.

Rows have a 128-bit sort key: a hash of the text, then a hash of the id. Equal
texts therefore stay together, and a group too large for one shard is cut by
id. Shard boundaries are found by counting, not by sorting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from repolens.session import store

KEY_DIGITS = 32


def byte_size(text: Column) -> Column:
    """UTF-8 bytes of the text plus one for its end; NULL text has none."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def sort_key(text: Column, id_column: Column) -> Column:
    """32 hexadecimal digits, compared as text."""
    return F.concat(*[F.lpad(F.hex(F.xxhash64(c)), 16, "0") for c in (text, id_column)])


def count_ranges(rows: DataFrame, heaviest: float, range_bytes: int) -> tuple[list[Row], dict[int, list[str]]]:
    """Ranges of ``key`` by common prefix, with their exact bytes and rows.

    Starts with 4,096 ranges and splits each that holds more than the share
    ``heaviest`` of all bytes or rows, or more than ``range_bytes``, into 256,
    until none does or it holds copies of a single row. The driver gets one
    count per range: about a million for 100 TB. Also returns the split
    prefixes by their length.
    """
    digits, part, ranges, split = 3, rows, [], {}
    limits = None
    while True:
        found = part.groupBy(F.substring("key", 1, digits).alias("prefix")).agg(
            F.sum("bytes").alias("bytes"), F.count(F.lit(1)).alias("n"),
            (F.min(F.xxhash64("key")) == F.max(F.xxhash64("key"))).alias("one_key")).collect()
        limits = limits or [min(range_bytes, heaviest * sum(r.bytes for r in found)), heaviest * sum(r.n for r in found)]
        heavy = {r.prefix for r in found if not r.one_key and (r.bytes > limits[0] or r.n > limits[1])}
        ranges += [r for r in found if r.prefix not in heavy]
        if not heavy:
            return sorted(ranges), split
        split[digits] = sorted(heavy)
        part = rows.filter(F.substring("key", 1, digits).isin(split[digits]))
        digits = min(digits + 2, KEY_DIGITS)


def shard_by_bytes(docs: DataFrame, shards: int = 16, text: str = "text", id_column: str = "doc_id",
                   tolerance: float = 0.01, range_bytes: int = 1 << 30) -> DataFrame:
    """``docs`` with ``shard`` from 0 and ``slot``, gapless from 0 in a shard.

    Boundaries fall between ranges that hold at most ``tolerance`` of a
    shard's bytes and rows each, or a single longer document, so sizes are
    equal to about that. The rows themselves move once, in ranges of at most
    ``range_bytes``, each sorted by one task. Rows equal in text and id have
    one key and stay in one range. Input columns named ``shard`` or ``slot``
    are replaced; NULL texts and ids are placed like any others; an empty
    table stays empty.
    """
    docs = docs.drop("shard", "slot")
    key, size = sort_key(F.col(text), F.col(id_column)), byte_size(F.col(text))
    ranges, split = count_ranges(store(docs.select(key.alias("key"), size.alias("bytes")), "shard_sizes"), tolerance / shards, range_bytes)
    total, before, filled, places = sum(r.bytes for r in ranges), 0, [0] * shards, []
    for r in ranges:
        shard = min(shards - 1, int((before + r.bytes / 2) * shards / total))
        places.append((r.prefix, shard, filled[shard]))
        before += r.bytes
        filled[shard] += r.n

    prefix = F.substring(key, 1, min(max(split, default=1) + 2, KEY_DIGITS))
    for digits in sorted(split, reverse=True):
        prefix = F.when(F.substring(key, 1, digits).isin(split[digits]), prefix).otherwise(F.substring(key, 1, digits))
    table = store(docs.sparkSession.createDataFrame(places, "`range prefix` string, shard int, `first slot` long"), "shard_ranges")
    return (docs.withColumns({"range prefix": prefix, "range key": key})
            .join(table, "range prefix")
            .withColumn("slot", F.expr("`first slot` + row_number() OVER (PARTITION BY `range prefix` ORDER BY `range key`) - 1"))
            .select(*[F.col(f"`{c}`") for c in docs.columns], "shard", "slot"))

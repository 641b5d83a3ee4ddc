"""Exact duplicates by a tree merge of sorted digest runs.

Every task sorts its digests into a run with one entry per text: the row to keep
and the number of copies. In each round the runs meet in groups of ``FAN_IN``: a
run passes each digest to the member of its group that owns the digest's next
digit, which merges the sorted runs it gets. After the last round each run owns
a digest range and holds one entry for every distinct text in it. A frequent
text is merged at every level, so no task ever gets all its copies.

The row to keep is a struct, which Spark aggregates in sorted order: each round
is a sort, a merge of neighbours, an exchange, and the same again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repolens.llm.columns import ascii_lower
from repolens.session import store

FAN_IN = 16


def merge_runs(entries: DataFrame, levels: int, largest: bool) -> DataFrame:
    """Merge entries ``(run, digest, bytes, check, keep, n)`` over ``levels``
    rounds into one per text. Two entries are the same text only if digest,
    length and an independent 64-bit hash all agree."""
    best = F.max("keep") if largest else F.min("keep")
    for level in range(levels):
        place = FAN_IN ** level
        digit = f"CAST(conv(substring(digest, {level + 1}, 1), 16, 10) AS INT)"
        owner = f"run - (run DIV {place}) % {FAN_IN} * {place} + {digit} * {place}"
        entries = (entries.withColumn("run", F.expr(owner))
                   .groupBy("run", "digest", "bytes", "check").agg(best.alias("keep"), F.sum("n").alias("n")))
    return entries


def exact_duplicates(docs: DataFrame, keys: list[str], text: str = "text", id_column: str = "doc_id",
                     largest: bool = False, levels: int = 2) -> DataFrame:
    """One row per document: ``keys``, ``keep_id`` (the smallest id among equal
    texts, or the largest), ``group_size``, ``text_sha256`` and ``kept``, true
    for exactly one row of each group.

    Texts are equal when identical after lower-casing A-Z, however long; NULL
    equals the empty text. A NULL id is only kept if all ids of its group are
    NULL. Repeated rows count each time, and one of them can stay. An empty
    table gives no rows. ``levels`` rounds merge ``16 ** levels`` runs.
    """
    plain = ascii_lower(F.coalesce(F.col(text), F.lit("")))
    rows = store(docs.select(F.struct(*keys).alias("keys"), F.col(id_column).alias("id"), plain.alias("plain"))
                 .selectExpr("keys", "id", "monotonically_increasing_id() AS row", "sha2(plain, 256) AS digest",
                             "octet_length(plain) AS bytes", "xxhash64(plain) AS check"), "text_digests")
    # NULL sorts first: right for the largest id, not for the smallest.
    last = F.lit(False) if largest else F.col("id").isNull()
    runs = rows.select(F.expr(f"CAST(spark_partition_id() % {FAN_IN ** levels} AS INT)").alias("run"), "digest", "bytes", "check",
                       F.struct(last.alias("last"), "id", "row").alias("keep"), F.lit(1).cast("long").alias("n"))
    groups = store(merge_runs(runs, levels, largest), "text_groups")
    same = ["digest", "bytes", "check"]
    return rows.join(groups, same).selectExpr("keys.*", "keep.id AS keep_id", "n AS group_size", "digest AS text_sha256", "keep.row = row AS kept")

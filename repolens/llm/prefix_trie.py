"""What conversations share: a trie of their first turns.

A node stands for one sequence of turns and all conversations that begin with
it. Totals over a node's subtree are added up by bands of a fixed number of
depths: inside a band every node adds to its ancestors there, so it is copied
at most ``height`` times. The first nodes of all bands then form a trie of
their own, ``height`` times flatter, whose totals are found the same way and
handed back to the ancestors in the band above. The number of rounds grows
with the logarithm of the longest conversation.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repolens.session import store

# A node: its depth and a 128-bit key of the turns that lead to it.
NODE = ["depth", "a", "b"]
ORDER = ["turn", "content", "row"]


def digest_turns(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                 text: str = "text") -> DataFrame:
    """Turns as ``(conv, turn, content, chars)``: a digest of role and text and
    the text's code points. NULL roles and texts are empty."""
    who, said = (F.coalesce(F.col(c), F.lit("")) for c in (role, text))
    return turns.select(F.col(conversation).alias("conv"), F.col(turn).alias("turn"),
                        F.md5(F.concat(F.octet_length(who), F.lit(":"), who, said)).alias("content"),
                        F.char_length(said).cast("long").alias("chars"))


def _in_ranges(turns: DataFrame) -> DataFrame:
    """Turns in order, dealt in ranges: a long conversation covers several."""
    ranged = (turns.filter("conv IS NOT NULL").withColumn("row", F.monotonically_increasing_id())
              .repartitionByRange("conv", *ORDER))
    return store(ranged.withColumn("range", F.spark_partition_id()), "conversation_turns")


def _running(rows: DataFrame, total: Callable[[str], Column], add: Callable[[Column, Column], Column], *columns: str) -> DataFrame:
    """``columns`` replaced by their running totals in each conversation.

    Totals run inside a range; what earlier ranges of the same conversation
    hold comes on top. At most one conversation crosses from a range to the
    next, so these extras have no more rows than there are ranges."""
    earlier = Window.partitionBy("conv").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    extra = (rows.groupBy("conv", "range").agg(*[total(c).alias(c) for c in columns])
             .select("conv", "range", *[total(c).over(earlier).alias(f"earlier {c}") for c in columns])
             .filter(f"`earlier {columns[0]}` IS NOT NULL"))
    here = Window.partitionBy("conv", "range").orderBy(*ORDER).rowsBetween(Window.unboundedPreceding, 0)
    sums = rows.select("*", *[total(c).over(here).alias(f"here {c}") for c in columns]).drop(*columns)
    whole = [add(F.col(f"here {c}"), F.coalesce(f"earlier {c}", F.lit(0))).alias(c) for c in columns]
    kept = [c for c in rows.columns if c not in columns]
    return sums.join(F.broadcast(extra), ["conv", "range"], "left").select(*kept, *whole)


def numbered_turns(turns: DataFrame) -> DataFrame:
    """Adds ``depth``, a turn's place in its conversation from 1. Turns are
    ordered by number, NULL first; ties by content. Turns without a
    conversation are left out."""
    return _running(_in_ranges(turns).withColumn("depth", F.lit(1).cast("long")), F.sum, lambda x, y: x + y, "depth")


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every node on the way of every conversation: ``(conv, depth, a, b)``,
    its parent's key and the code points of its last turn.

    ``conversations (conv)`` may name further ones, which have no turns."""
    steps = numbered_turns(turns).withColumns({
        "own a": F.xxhash64("depth", "content"), "own b": F.xxhash64("content", F.lit("b"), "depth")})
    keyed = _running(store(steps.withColumns({"a": F.col("own a"), "b": F.col("own b")}), "conversation_steps"),
                     F.bit_xor, Column.bitwiseXOR, "a", "b")
    keyed = keyed.select("conv", *NODE, F.col("a").bitwiseXOR(F.col("own a")).alias("parent a"),
                         F.col("b").bitwiseXOR(F.col("own b")).alias("parent b"), "chars")
    everyone = keyed.select("conv") if conversations is None else keyed.select("conv").unionByName(
        conversations.select("conv").filter("conv IS NOT NULL"))
    start = everyone.distinct().selectExpr("conv", "0L AS depth", "0L AS a", "0L AS b", "0L AS `parent a`", "0L AS `parent b`", "0L AS chars")
    return store(keyed.unionByName(start), "conversation_paths")


def subtree_totals(nodes: DataFrame, paths: DataFrame, values: list[str], height: int) -> DataFrame:
    """``(depth, a, b)`` of every node with ``values`` summed over its subtree.

    A node's ancestors are found on the path of one of its members, ``conv``,
    of which a band holds at most ``height`` steps."""
    band = F.floor(F.col("depth") / height)
    steps = paths.select(F.col("conv"), band.alias("band"), F.struct(*NODE).alias("above"))

    def lifted(rows: DataFrame) -> DataFrame:
        return (rows.join(steps, ["conv", "band"]).filter("above.depth <= depth").groupBy("above")
                .agg(*[F.sum(v).alias(v) for v in values]).select("above.*", *values))
    inside = store(lifted(nodes.withColumn("band", band)), "trie_bands")
    if nodes.filter(F.col("depth") >= height).isEmpty():
        return inside
    first = F.col("depth") % height == 0
    flatter = (F.col("depth") / height).cast("long")
    heads = nodes.filter(first).select("conv", *NODE).join(inside, NODE).withColumn("depth", flatter)
    done = subtree_totals(heads, paths.filter(first).withColumn("depth", flatter), values, height)
    carried = (heads.select("conv", *NODE).join(done, NODE).filter("depth > 0")
               .selectExpr("conv", "depth - 1 AS band", f"depth * {height} AS depth", *values))
    return store(inside.unionByName(lifted(carried)).groupBy(*NODE).agg(*[F.sum(v).alias(v) for v in values]), "trie_totals")


def prefix_trie(paths: DataFrame, height: int = 8) -> DataFrame:
    """One row per node of :func:`conversation_paths`: its key ``(depth, a,
    b)``, ``conv`` (smallest member), ``parent_conv``, ``n_convs``,
    ``n_children``, ``n_leaves`` and ``saved_chars``.

    ``n_leaves`` counts childless nodes in the subtree, the node included.
    ``saved_chars`` is what sharing saves there: every node's last turn is
    stored once instead of ``n_convs`` times. Equal conversations share all
    nodes; turns that repeat within one are separate steps. Turns of any
    length count as a whole. Without conversations there are no nodes.
    """
    nodes = store(paths.groupBy(*NODE).agg(
        F.min("conv").alias("conv"), F.count(F.lit(1)).alias("n_convs"), F.max("chars").alias("chars"),
        F.min("parent a").alias("parent a"), F.min("parent b").alias("parent b")), "trie_nodes")
    children = nodes.filter("depth > 0").groupBy(
        F.expr("depth - 1 AS depth"), F.col("parent a").alias("a"), F.col("parent b").alias("b")).agg(F.count(F.lit(1)).alias("n_children"))
    counted = store(nodes.join(children, NODE, "left").fillna(0, ["n_children"]), "trie_counted")
    sums = subtree_totals(counted.selectExpr("conv", *NODE, "CAST(n_children = 0 AS bigint) AS n_leaves",
                                             "(n_convs - 1) * chars AS saved_chars"), paths, ["n_leaves", "saved_chars"], height)
    parents = nodes.filter("conv IS NOT NULL").selectExpr("depth + 1 AS depth", "a AS `parent a`", "b AS `parent b`", "conv AS parent_conv")
    return (counted.join(sums, NODE).join(parents, ["depth", "parent a", "parent b"], "left")
            .select(*NODE, "conv", "parent_conv", "n_convs", "n_children", "n_leaves", "saved_chars"))


def last_nodes(paths: DataFrame) -> DataFrame:
    """``(depth, a, b, conv)``: the node at which each conversation ends."""
    return paths.groupBy("conv").agg(F.max(F.struct(*NODE)).alias("end")).select("end.*", "conv")


def member_digests(ends: DataFrame) -> DataFrame:
    """``(depth, a, b, digest)``: SHA-256 of the comma-joined members of each
    node, in ascending order.

    Members are joined in ranges first, so that a node with very many of them
    costs the task that takes their digest a few long texts, one at a time."""
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = np.stack([batch[c].to_numpy() for c in NODE])
            starts = np.flatnonzero(np.append(True, (keys[:, 1:] != keys[:, :-1]).any(axis=0)))
            lists = pa.ListArray.from_arrays(pa.array(np.append(starts, len(batch)), pa.int32()), batch["conv"].cast(pa.string()))
            yield pa.RecordBatch.from_arrays([*batch.take(pa.array(starts)).columns, pc.binary_join(lists, ",")], [*batch.schema.names, "members"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*[batch[c].to_pylist() for c in [*NODE, "members"]]))
        done = []
        for node, parts in itertools.groupby(rows, lambda row: row[:3]):
            state = hashlib.sha256(next(parts)[3].encode())
            for part in parts:
                state.update(b"," + part[3].encode())
            done.append((*node, state.hexdigest()))
            if len(done) == 10_000:
                yield pa.RecordBatch.from_pylist([dict(zip([*NODE, "digest"], d)) for d in done])
                done = []
        if done:
            yield pa.RecordBatch.from_pylist([dict(zip([*NODE, "digest"], d)) for d in done])

    members = ends.select(*NODE, "conv")
    joined = (members.repartitionByRange(*NODE, "conv").sortWithinPartitions(*NODE, "conv")
              .mapInArrow(join, members.schema.add("members", "string")))
    return (joined.repartition(*NODE).sortWithinPartitions(*NODE, "conv")
            .mapInArrow(digest, "depth bigint, a bigint, b bigint, digest string"))

"""Repository graphs linked by shared human contributor accounts.

The graph is kept bipartite (repository - account) throughout. Repository
pairs are only formed where they are needed, and never shuffled: see
:func:`shared_contributor_pairs`.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repolens.operators.components import connected_components
from repolens.session import store


def human_memberships(contributors: DataFrame) -> DataFrame:
    """Distinct ``(repo_id, contributor_id)`` of human accounts: user_type
    'User' with a non-NULL id; copies by (repo_id, pos) count once."""
    rows = contributors.dropDuplicates(["repo_id", "pos"])
    return (rows.filter((F.col("user_type") == "User") & F.col("contributor_id").isNotNull())
                .select("repo_id", "contributor_id").distinct())


def _counted(min_shared: int, max_light_degree: int, at_once: int = 1 << 20):
    """Counts the accounts shared by repositories of two blocks, or within one,
    for some repositories of the first block at a time."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches)
        block, other, repo, account = (rows[c].to_numpy() for c in ("block", "other", "repo_id", "contributor_id"))
        first, last = block <= other, block >= other
        if not (first.any() and last.any()):
            return
        account = np.unique(account, return_inverse=True)[1]
        near, row = np.unique(repo[first], return_inverse=True)
        far, col = np.unique(repo[last], return_inverse=True)
        # The second block by account: how many repositories, and which.
        degree = np.bincount(account[last], minlength=account.max() + 1)
        start = np.cumsum(degree) - degree
        col = col[np.argsort(account[last], kind="stable")]
        # Sparse rows would make the matrix large and slow.
        heavy = (degree > max_light_degree) & (degree * 16 > len(far))
        popular = np.flatnonzero(heavy)
        dense = np.zeros((len(popular), len(far)), "float32")
        for i, a in enumerate(popular):
            dense[i, col[start[a]:start[a] + degree[a]]] = 1
        order = np.argsort(row, kind="stable")
        row, account = row[order], account[first][order]
        listed = np.where(heavy[account], 0, degree[account])
        # Bounds both the counters and the listed places of a step.
        ends = np.searchsorted(row, np.arange(len(near)), "right")
        steps = (np.cumsum(listed)[ends - 1] + np.arange(len(near)) * len(far)) // at_once
        for low, high in zip(*(np.searchsorted(steps, np.unique(steps), side) for side in ("left", "right"))):
            part = slice(ends[low - 1] if low else 0, ends[high - 1])
            r, a, n = row[part] - low, account[part], listed[part]
            place = np.arange(n.sum()) + np.repeat(start[a] - np.cumsum(n) + n, n)
            shared = np.bincount(np.repeat(r * len(far), n) + col[place], minlength=(high - low) * len(far))
            if len(popular):
                held = np.zeros((high - low, len(popular)), "float32")
                held[r[heavy[a]], np.searchsorted(popular, a[heavy[a]])] = 1
                shared += (held @ dense).ravel().astype("int64")
            found = np.flatnonzero(shared >= min_shared)
            x, y = near[low + found // len(far)], far[found % len(far)]
            once = (x < y) | (block[0] != other[0])
            yield pa.RecordBatch.from_arrays(
                [pa.array(v[once]) for v in (np.minimum(x, y), np.maximum(x, y), shared[found])], ["repo_a", "repo_b", "n_shared"])
    return count


def shared_contributor_pairs(contributors: DataFrame, min_shared: int = 2,
                             max_light_degree: int = 1000, block_rows: int = 2_000_000) -> DataFrame:
    """Pairs ``repo_a < repo_b`` sharing at least ``min_shared`` human accounts.

    Pairs can be far more than memberships, so only memberships are shuffled:
    repositories are dealt into blocks, and each two blocks meet in one task,
    which counts and returns their pairs. There are 16 blocks, more only where
    one would exceed ``block_rows`` memberships; that bounds a task's memory.
    There, accounts in at most ``max_light_degree`` repositories of a block, or
    in few of its repositories, are counted from lists of their repositories,
    popular ones by a matrix product. The answer is exact.
    """
    if min_shared < 2:
        raise ValueError("min_shared must be at least 2")
    members = store(human_memberships(contributors).filter("repo_id IS NOT NULL"), "memberships")
    blocks = max(16, -(-members.count() // block_rows))
    met = (members.withColumn("block", F.expr(f"pmod(xxhash64(repo_id), {blocks})"))
           .withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
           .selectExpr("greatest(block, other) * (greatest(block, other) + 1) div 2 + least(block, other) AS meeting",
                       "block", "other", "repo_id", "contributor_id"))
    return (met.repartition(blocks * (blocks + 1) // 2, "meeting").groupBy("meeting")
            .applyInArrow(_counted(min_shared, max_light_degree), "repo_a bigint, repo_b bigint, n_shared bigint"))


def contributor_repo_components(contributors: DataFrame) -> DataFrame:
    """Connected components of repositories linked by shared human accounts.

    Each account links its repositories to the smallest of them, which
    connects the same repositories with one row per membership.
    """
    members = human_memberships(contributors)
    lowest = members.groupBy("contributor_id").agg(F.min("repo_id").alias("low"))
    found = connected_components(members.join(lowest, "contributor_id"), "repo_id", "low")
    repos = contributors.select("repo_id").distinct()
    labels = store(repos.join(found, repos["repo_id"] == found["node"], "left")
                   .select("repo_id", F.coalesce("component", "repo_id").alias("component_id")), "repo_components")
    sizes = labels.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component_id").select("repo_id", "component_id", "component_size")


# Reference SQL (DuckDB) over a ``contributors`` view: the plain self-join and
# a transitive closure, fine for test-sized data.
_HUMANS_SQL = """
WITH c AS (SELECT DISTINCT ON (repo_id, pos) * FROM contributors),
h AS (SELECT DISTINCT repo_id, contributor_id FROM c
      WHERE user_type = 'User' AND contributor_id IS NOT NULL)
"""

SHARED_CONTRIBUTOR_PAIRS_SQL = _HUMANS_SQL + """
SELECT a.repo_id AS repo_a, b.repo_id AS repo_b, count(*)::BIGINT AS n_shared
FROM h a JOIN h b ON a.contributor_id = b.contributor_id AND a.repo_id < b.repo_id
GROUP BY 1, 2 HAVING count(*) >= 2
"""

CONTRIBUTOR_REPO_COMPONENTS_SQL = """
WITH RECURSIVE c AS (SELECT DISTINCT ON (repo_id, pos) * FROM contributors),
h AS (SELECT DISTINCT repo_id, contributor_id FROM c
      WHERE user_type = 'User' AND contributor_id IS NOT NULL),
nodes AS (SELECT DISTINCT repo_id FROM c),
link AS (SELECT DISTINCT a.repo_id AS x, b.repo_id AS y FROM h a JOIN h b USING (contributor_id)),
reach(x, y) AS (SELECT repo_id, repo_id FROM nodes
                UNION SELECT reach.x, link.y FROM reach JOIN link ON reach.y = link.x),
comp AS (SELECT x AS repo_id, min(y) AS component_id FROM reach GROUP BY x)
SELECT repo_id, component_id, (count(*) OVER (PARTITION BY component_id))::BIGINT AS component_size FROM comp
"""

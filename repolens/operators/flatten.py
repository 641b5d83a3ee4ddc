"""Flattening JSON documents into path rows, level by level.

A *node* row is ``(<id columns>, ord, path, key, t, y, depth)``: ``ord`` lists
the 0-based positions along the path (sorting by it gives document order, a
parent before its children), ``t`` is the value's text and ``y`` its JSON
type name. Each level is one narrow ``posexplode`` of the containers of the
level above, so a document never leaves the task that read it.

Object children get path ``parent.key`` (or ``key`` at the top) and key
``key``; array elements get path ``parent[i]`` and key ``[i]``. Dots inside
keys are not escaped, so paths are not unique; ``ord`` is.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repolens.functions.json import children_sql, json_type

NODE_COLUMNS = ["ord", "path", "key", "t", "y", "depth"]


def expand(parents: DataFrame, id_cols: list[str], ord_tail: list[int] | None = None,
           path_suffix: str = "") -> DataFrame:
    """Children of the container nodes in ``parents``, one level deeper.

    ``ord_tail`` is inserted between the parent's ord and the child position
    and ``path_suffix`` appended to the parent path first (a fetched body is
    walked under ``<link path>.__api__`` with ord ``<link ord> + [1, pos]``).
    The projection is SQL text, which keeps building deep walks cheap.
    """
    ids = [f"`{c}`" for c in id_cols]
    kids = parents.selectExpr(*ids, "ord", "path", "depth",
                              f"posexplode({children_sql('t', 'y')}) AS (pos, kid)")
    base = f"concat(path, '{path_suffix}')" if path_suffix else "path"
    prefix = (f"concat(ord, array({', '.join(str(i) for i in ord_tail)}))" if ord_tail else "ord")
    element = "concat('[', CAST(pos AS STRING), ']')"
    return kids.selectExpr(
        *ids,
        f"concat({prefix}, array(CAST(pos AS INT))) AS ord",
        f"CASE WHEN kid.k IS NULL THEN concat(coalesce({base}, ''), {element}) "
        f"WHEN {base} IS NULL OR {base} = '' THEN kid.k "
        f"ELSE concat({base}, '.', kid.k) END AS path",
        f"coalesce(kid.k, {element}) AS key",
        "kid.t AS t", "kid.y AS y", "CAST(depth + 1 AS INT) AS depth")


def document_roots(docs: DataFrame, id_cols: list[str], text_col: str = "body",
                   type_col: str | None = None) -> DataFrame:
    """A virtual parent node per document (empty path, depth -1), so that
    :func:`expand` yields its top-level children at depth 0. ``type_col``
    names a column already holding the document's JSON type."""
    doc_type = F.col(type_col) if type_col else json_type(text_col)
    return docs.select(
        *id_cols,
        F.array().cast("array<int>").alias("ord"),
        F.lit("").alias("path"),
        F.lit(None).cast("string").alias("key"),
        F.col(text_col).alias("t"),
        doc_type.alias("y"),
        F.lit(-1).alias("depth"))


def top_level(docs: DataFrame, id_cols: list[str], text_col: str = "body",
              type_col: str | None = None) -> DataFrame:
    """Depth-0 nodes: the direct children of each document."""
    return expand(document_roots(docs, id_cols, text_col, type_col), id_cols)


def _containers(level: DataFrame, enter_arrays: bool) -> DataFrame:
    cond = F.col("y") == "dict"
    if enter_arrays:
        cond = cond | (F.col("y") == "list")
    return level.filter(cond)


def flatten(docs: DataFrame, id_cols: list[str], text_col: str = "body",
            max_depth: int | None = None, enter_arrays: bool = True,
            type_col: str | None = None) -> DataFrame:
    """All nodes of each document down to ``max_depth`` (inclusive).

    With ``max_depth=None`` the whole document is flattened: each level is
    checkpointed (cutting lineage so later levels do not re-parse earlier
    ones) and the loop stops at the first level without containers. With a
    bound, the levels form one lazy plan and no action runs here.
    """
    level = top_level(docs, id_cols, text_col, type_col)
    levels = []
    depth = 0
    while True:
        if max_depth is None:
            level = level.checkpoint(eager=True)
        levels.append(level)
        if max_depth is not None and depth >= max_depth:
            break
        parents = _containers(level, enter_arrays)
        if max_depth is None and parents.isEmpty():
            break
        level = expand(parents, id_cols)
        depth += 1
    return reduce(DataFrame.unionByName, levels)


# Reference SQL (DuckDB) over the ``roots`` of ``responses.RESPONSES_CTE``:
# DuckDB's json_tree numbers nodes in document order, and a recursive CTE
# rebuilds paths and positions from the parent links.
_DTYPE_SQL = ("CASE {t} WHEN 'VARCHAR' THEN 'str' WHEN 'BOOLEAN' THEN 'bool' WHEN 'NULL' THEN 'NoneType' "
              "WHEN 'OBJECT' THEN 'dict' WHEN 'ARRAY' THEN 'list' WHEN 'DOUBLE' THEN 'float' ELSE 'int' END")


def _tree_sql(enter_arrays: bool, max_depth: int | None) -> str:
    enter = "('OBJECT', 'ARRAY')" if enter_arrays else "('OBJECT')"
    limit = f"AND rec.depth < {max_depth}" if max_depth is not None else ""
    return f"""
, t AS (SELECT r.repo_id, j.id, j.parent, j.key, j.type FROM roots r, json_tree(r.body) j),
pos AS (SELECT t.*, p.type AS ptype,
               (row_number() OVER (PARTITION BY t.repo_id, t.parent ORDER BY t.id) - 1)::INT AS p
        FROM t JOIN t p ON p.repo_id = t.repo_id AND p.id = t.parent),
rec AS (
  SELECT repo_id, id, key AS path, key, type, [p] AS ord, 0 AS depth FROM pos WHERE parent = 0
  UNION ALL
  SELECT c.repo_id, c.id,
    CASE WHEN c.ptype = 'ARRAY' THEN rec.path || '[' || c.key || ']' ELSE rec.path || '.' || c.key END,
    CASE WHEN c.ptype = 'ARRAY' THEN '[' || c.key || ']' ELSE c.key END,
    c.type, list_append(rec.ord, c.p), rec.depth + 1
  FROM pos c JOIN rec ON c.repo_id = rec.repo_id AND c.parent = rec.id
  WHERE rec.type IN {enter} {limit})
SELECT repo_id, ord, path, key, {_DTYPE_SQL.format(t='type')} AS dtype, depth FROM rec
"""


FLATTEN_OBJECTS_SQL = _tree_sql(enter_arrays=False, max_depth=None)
FLATTEN_TO_DEPTH_SQL = _tree_sql(enter_arrays=True, max_depth=1)

# Over ``api_responses`` alone.
FLATTEN_ARRAYS_SQL = f"""
WITH eff AS (
  SELECT * FROM api_responses
  QUALIFY row_number() OVER (PARTITION BY url, page ORDER BY fetched_at DESC) = 1),
arr AS (SELECT url, page, body FROM eff
        WHERE CASE WHEN status_code = 200 AND body IS NOT NULL AND json_valid(body)
                   THEN json_type(body) END = 'ARRAY')
SELECT url, page, j.key::INT AS idx, '[' || j.key || ']' AS path, {_DTYPE_SQL.format(t='j.type')} AS dtype
FROM arr, json_each(arr.body) j
"""

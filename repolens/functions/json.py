"""JSON typing, text and child enumeration as Spark column expressions.

Documents stay JSON text. Two parses of the same text give what a walk needs:
``map<string,string>`` (or ``array<string>``) keeps the written order and each
child's text, with nested containers as compact JSON; ``map<string,variant>``
(or ``array<variant>``) tells a string ``"1"`` from the number ``1``. Both
parses are built-in expressions; no Python touches the rows.

The expressions are written as SQL text and parsed once, which keeps plan
construction cheap for the deep expression trees the walk builds.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The JSON type names used in path rows, as Python names them.
JSON_TYPES = ("str", "int", "float", "bool", "NoneType", "dict", "list")


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def variant_type_sql(v: str, text: str) -> str:
    """SQL naming the JSON type of variant expression ``v`` written as ``text``.

    A number written with '.', 'e' or 'E' is a float, otherwise an int; the
    variant encoding alone cannot tell (it stores 1.0 as a decimal).
    """
    return (f"CASE WHEN {v} IS NULL OR is_variant_null({v}) THEN 'NoneType' "
            f"ELSE CASE substr(schema_of_variant({v}), 1, 3) "
            f"WHEN 'STR' THEN 'str' WHEN 'BOO' THEN 'bool' WHEN 'OBJ' THEN 'dict' "
            f"WHEN 'ARR' THEN 'list' "
            f"ELSE CASE WHEN {text} RLIKE '[.eE]' THEN 'float' ELSE 'int' END END END")


def is_valid_json(text: Column) -> Column:
    """True when ``text`` parses as standard JSON (the text ``null`` included).

    The built-in parser stops after the first value, so the text is read as
    the first element of a list with an end mark: only if the text is exactly
    one value is the mark the second and last element.
    """
    framed = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"#end"]')))
    return F.coalesce((F.try_variant_get(framed, "$[1]", "string") == "#end") &
                      F.try_variant_get(framed, "$[2]", "variant").isNull(), F.lit(False))


def json_type_sql(text: str) -> str:
    """SQL: JSON type name of the document in column expression ``text``;
    NULL when it is not JSON.

    Once the text is known to parse, its first non-blank character fixes the
    top-level type, so the value is never walked to find it.
    """
    head = f"substr(regexp_replace({text}, '^[ \\t\\r\\n]+', ''), 1, 1)"
    return (f"CASE WHEN try_parse_json({text}) IS NOT NULL THEN CASE {head} "
            f"WHEN '{{' THEN 'dict' WHEN '[' THEN 'list' WHEN '\"' THEN 'str' "
            f"WHEN 't' THEN 'bool' WHEN 'f' THEN 'bool' WHEN 'n' THEN 'NoneType' "
            f"ELSE CASE WHEN {text} RLIKE '[.eE]' THEN 'float' ELSE 'int' END END END")


def json_type(text: Column | str) -> Column:
    """JSON type name of a whole document held as text; NULL if it is not JSON.
    Pass a column name to keep plan construction cheap."""
    if isinstance(text, str):
        return F.expr(json_type_sql(_q(text)))
    v = F.try_parse_json(text)
    head = F.substring(F.schema_of_variant(v), 1, 3)
    return F.when(v.isNotNull(), F.when(F.is_variant_null(v), "NoneType")
                  .when(head == "STR", "str").when(head == "BOO", "bool")
                  .when(head == "OBJ", "dict").when(head == "ARR", "list")
                  .when(F.trim(text).rlike("[.eE]"), "float").otherwise("int"))


def children(text: str, dtype: str) -> Column:
    """Array of ``struct<k, t, y>`` for the direct children of a container.

    ``text`` and ``dtype`` are column names. ``k`` is the object key (NULL for
    array elements), ``t`` the child's text (strings unquoted, numbers in
    the parser's spelling, containers as compact JSON, NULL for null) and ``y`` its JSON
    type name, in written order. Of a key that an object repeats, the last
    value counts, at the place of the first. Scalars give NULL.
    """
    return F.expr(children_sql(text, dtype))


def children_sql(text: str, dtype: str) -> str:
    """SQL text of :func:`children`."""
    t, y = _q(text), _q(dtype)
    obj = (f"zip_with(map_entries(from_json({t}, 'map<string,string>')), "
           f"map_values(from_json({t}, 'map<string,variant>')), "
           f"(e, v) -> named_struct('k', e.key, 't', e.value, 'y', {variant_type_sql('v', 'e.value')}))")
    keys = "array_distinct(transform(o, e -> e.k))"
    obj = (f"transform(array({obj}), o -> CASE WHEN size({keys}) = size(o) THEN o "
           f"ELSE transform({keys}, k -> element_at(filter(o, e -> e.k = k), -1)) END)[0]")
    arr = (f"zip_with(from_json({t}, 'array<string>'), from_json({t}, 'array<variant>'), "
           f"(s, v) -> named_struct('k', CAST(NULL AS STRING), 't', s, 'y', {variant_type_sql('v', 's')}))")
    return f"CASE {y} WHEN 'dict' THEN {obj} WHEN 'list' THEN {arr} END"


def preview_sql(text: str, dtype: str, width: int = 120) -> str:
    """SQL text of :func:`preview` over column names."""
    t, y = _q(text), _q(dtype)
    shown = (f"CASE {y} WHEN 'NoneType' THEN 'None' WHEN 'bool' THEN "
             f"CASE {t} WHEN 'true' THEN 'True' WHEN 'false' THEN 'False' ELSE {t} END ELSE {t} END")
    return f"substr({shown}, 1, {width})"


def preview(text: Column, dtype: Column, width: int = 120) -> Column:
    """Text preview of a value: Python's spelling for booleans and null,
    compact JSON for containers, the first ``width`` code points."""
    shown = (F.when(dtype == "NoneType", F.lit("None"))
             .when((dtype == "bool") & (text == "true"), F.lit("True"))
             .when((dtype == "bool") & (text == "false"), F.lit("False"))
             .otherwise(text))
    return F.substring(shown, 1, width)


def value_text(text: Column, dtype: Column) -> Column:
    """Plain text of a value: strings as is, numbers as written,
    'true'/'false', NULL for null, compact JSON for containers."""
    return F.when(dtype != "NoneType", text)

"""Learn the structure of an API's documents from the responses of a crawl."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repolens.functions.json import children
from repolens.functions.patterns import API_ROOT
from repolens.session import store


def endpoint_of(url: Column, api_root: str = API_ROOT) -> Column:
    """Kind of document behind a URL: 'repo', 'user', a list's name or 'other'."""
    part = F.regexp_extract(url, rf"^\Q{api_root}\Erepos/[^/]+/[^/]+/([^/]+)$", 1)
    return (F.when(url.rlike(rf"^\Q{api_root}\Erepos/[^/]+/[^/]+$"), "repo")
            .when(url.rlike(rf"^\Q{api_root}\Eusers/[^/]+$"), "user").when(part != "", part).otherwise("other"))


def profile_api_schema(effective: DataFrame) -> DataFrame:
    """Per endpoint, path and JSON type: values and responses holding one.

    Documents open one level at a time; each level is stored, and there are
    as many as the deepest document has."""
    nodes = store(effective.filter("valid").select("url", "page", endpoint_of(F.col("url")).alias("endpoint"), F.lit("$").alias("path"),
                                                   F.col("body").alias("t"), F.col("body_type").alias("y")), "api_schema")
    levels = []
    while not nodes.isEmpty():
        levels.append(nodes.groupBy("endpoint", "path", F.col("y").alias("dtype"), "url", "page").agg(F.count(F.lit(1)).alias("n")))
        inside = nodes.filter(F.col("y").isin("dict", "list")).select("url", "page", "endpoint", "path", F.explode(children("t", "y")).alias("c"))
        nodes = store(inside.select("url", "page", "endpoint", F.concat("path", F.coalesce(F.concat(F.lit("."), "c.k"), F.lit("[]"))).alias("path"),
                                    "c.t", "c.y"), "api_schema")
    if not levels:
        levels = [nodes.selectExpr("endpoint", "path", "y AS dtype", "url", "page", "1L AS n")]
    return (reduce(DataFrame.unionByName, levels).groupBy("endpoint", "path", "dtype", "url", "page").agg(F.sum("n").alias("n"))
            .groupBy("endpoint", "path", "dtype").agg(F.sum("n").alias("n_values"), F.count(F.lit(1)).alias("n_responses")))

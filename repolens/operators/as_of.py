"""As-of join: the last moment of one kind before each row of another."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def last_before(rows: DataFrame, time: str, moments: DataFrame, moment: str, key: str, name: str) -> DataFrame:
    """``rows`` with column ``name``: the latest ``moment`` of the same ``key``
    that is not later than ``time``, or NULL.

    Both sides are cut by key and UTC day. Within a day they are merged in
    order of time; what earlier days add is one value a day. So a key with a
    large share of all moments is spread over its days."""
    day = F.floor(F.unix_micros("_at") / 86_400_000_000)
    marks = moments.filter(F.col(key).isNotNull()).select(key, F.col(moment).alias("_at")).filter("_at IS NOT NULL").distinct()
    both = rows.select("*", F.col(time).alias("_at"), F.lit(None).cast("timestamp").alias("_mark"), F.lit(True).alias("_asks")).unionByName(
        marks.select("*", F.col("_at").alias("_mark"), F.lit(False).alias("_asks")), allowMissingColumns=True).withColumn("_day", day)
    earlier = Window.partitionBy(key).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = both.groupBy(key, "_day").agg(F.max("_mark").alias("_last")).select(
        F.col(key).alias("_key"), F.col("_day").alias("_on"), F.max("_last").over(earlier).alias("_before")).filter("_before IS NOT NULL")
    same_day = F.max("_mark").over(Window.partitionBy(key, "_day").orderBy("_at").rangeBetween(Window.unboundedPreceding, Window.currentRow))
    found = both.withColumn("_here", same_day).filter("_asks")
    return found.join(days, (F.col(key) == F.col("_key")) & (F.col("_day") == F.col("_on")), "left").select(
        *[F.col(c) for c in rows.columns], F.coalesce("_here", "_before").alias(name))

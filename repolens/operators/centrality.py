"""Central repositories in the network of people who work on several."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repolens.session import store


def central_repositories(contributors: DataFrame, jump: float = 0.15, tolerance: float = 1e-5, steps_at_once: int = 3) -> DataFrame:
    """``(repo_id, n_accounts, centrality)``: the share of steps that a walker
    spends at each repository.

    From a repository the walker follows one of its accounts to one of the
    account's repositories, or jumps anywhere with probability ``jump``. Only
    accounts with several repositories lead elsewhere, so only their links are
    passed along; steps back to the same repository are solved for directly.
    Sums per account and per repository are partial aggregates. The joins
    merge: a broadcast in each step would send every value through the driver
    again and again. Steps repeat
    until no value moves by more than ``tolerance`` of itself."""
    seats = store(contributors.filter("user_type = 'User' AND contributor_id IS NOT NULL AND repo_id IS NOT NULL")
                  .select("repo_id", F.col("contributor_id").alias("account")).distinct(), "centrality_seats")
    sizes = seats.groupBy("repo_id").agg(F.count(F.lit(1)).alias("n_accounts"))
    reach = seats.groupBy("account").agg(F.count(F.lit(1)).alias("n_repos"))
    n = sizes.count()
    weighed = seats.join(reach.hint("merge"), "account").join(sizes.hint("merge"), "repo_id").withColumn("back", F.lit(1.0) / F.col("n_repos"))
    links = store(weighed.filter("n_repos > 1").select("repo_id", "account", "back", (F.lit(1.0) / F.col("n_accounts")).alias("out")), "centrality_links")
    # The chance to step from a repository to itself, in all and over shared accounts.
    stays = weighed.groupBy("repo_id", "n_accounts").agg(
        (F.sum("back") / F.col("n_accounts")).alias("stay"), (F.sum(F.when(F.col("n_repos") > 1, F.col("back")).otherwise(0.0)) / F.col("n_accounts")).alias("shared"))
    values = store(stays.withColumn("x", F.lit(1.0) / max(n, 1)).withColumn("moved", F.lit(0.0)), "centrality_values")

    def step(values: DataFrame) -> DataFrame:
        met = links.join(values.select("repo_id", "x").hint("merge"), "repo_id").groupBy("account").agg(F.sum(F.col("x") * F.col("out")).alias("met"))
        flows = links.join(met.hint("merge"), "account").groupBy("repo_id").agg(F.sum(F.col("met") * F.col("back")).alias("flow"))
        others = F.coalesce("flow", F.lit(0.0)) - F.col("shared") * F.col("x")
        new = (F.lit(jump / max(n, 1)) + (1 - jump) * others) / (1 - (1 - jump) * F.col("stay"))
        return values.join(flows.hint("merge"), "repo_id", "left").withColumn("new", new).select(
            "repo_id", "n_accounts", "stay", "shared", F.col("new").alias("x"), F.abs(F.col("new") / F.col("x") - 1).alias("moved"))
    while not links.isEmpty():
        for _ in range(steps_at_once):
            values = step(values)
        values = store(values, "centrality_values")
        if values.agg(F.max("moved")).first()[0] <= tolerance:
            break
    return values.select("repo_id", "n_accounts", F.col("x").alias("centrality"))

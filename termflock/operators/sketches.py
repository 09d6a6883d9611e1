"""Approximate aggregations that shuffle fixed-size sketches instead of terms or documents."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode_outer, expr

from termflock.functions.text import split_tokens
from termflock.operators.features import explode_tokens
from termflock.operators.summaries import TOP_TERMS, get_most_frequent_terms
from termflock.plans.checkpoints import checkpoint_with
from termflock.plans.joins import Lookup

# 2^14 HyperLogLog registers give a standard error of about 0.8%.
REGISTER_BITS = 14
# Bounds the count error at 0.035% of a group's tokens.
TRACKED_TERMS = 10_000
# Term sketches are large, so pre-merge each group's sketches across this many tasks.
MERGERS = 256
# Bounds the rank error at 0.1% of a group's size.
QUANTILE_ACCURACY = 1_000


def estimate_vocabulary_growth(docs: DataFrame, period: str) -> DataFrame:
    """Return each ``period``'s token count and its own and cumulative distinct term estimates."""
    # Hash terms first: sketches ignore the empty string, which is a valid term here.
    sketch_sql = (
        f"hll_sketch_agg(IF(term IS NULL, NULL, xxhash64(term)), {REGISTER_BITS})"
    )
    return (
        docs.select(period, explode_outer(split_tokens()).alias("term"))
        .groupBy(period)
        .agg(expr("count(term) AS n_tokens"), expr(f"{sketch_sql} AS sketch"))
        .selectExpr(
            period,
            "n_tokens",
            "hll_sketch_estimate(sketch) AS period_terms",
            f"hll_sketch_estimate(hll_union_agg(sketch) OVER (ORDER BY {period})) AS total_terms",
        )
    )


def estimate_frequent_terms(members: DataFrame, n: int = TOP_TERMS) -> DataFrame:
    """Return each cluster's ``n_tokens`` and its ``n`` most frequent terms with estimated counts.

    A sketch only reports heavy hitters. If there are too few, all remaining terms are tied within
    its error bound, so the result is padded from ``n`` of them, using exact counts.
    """
    max_tracked = max(n, TRACKED_TERMS)
    top_k_sql = f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_tracked}), {n}) AS top"
    all_counted = "aggregate(top, 0L, (total, entry) -> total + entry.count) = n_tokens"
    top_k_df, metrics = checkpoint_with(
        explode_tokens(
            members.selectExpr("*", f"spark_partition_id() % {MERGERS} AS merger")
        )
        .groupBy("cluster", "merger")
        .agg(
            expr("count(*) AS n"),
            expr(f"approx_top_k_accumulate(term, {max_tracked}) AS sketch"),
        )
        .groupBy("cluster")
        .agg(expr("sum(n) AS n_tokens"), expr(top_k_sql))
        .selectExpr("*", f"size(top) = {n} OR {all_counted} AS complete"),
        incomplete="count_if(NOT complete)",
    )
    entries_df = top_k_df.selectExpr("cluster", "n_tokens", "inline(top)")
    counts_df = entries_df.toDF("cluster", "n_tokens", "term", "n")
    if metrics["incomplete"]:
        incomplete_lookup = Lookup(
            top_k_df.where("NOT complete").drop("complete"), "cluster"
        )
        # Spark pushes the rank limit below the shuffle, so only these few terms are shuffled.
        padding_df = (
            explode_tokens(incomplete_lookup.join(members))
            .where("NOT array_contains(top.item, term)")
            .selectExpr(
                "*",
                "dense_rank() OVER (PARTITION BY cluster ORDER BY term DESC) AS place",
            )
            .where(f"place <= {n}")
        )
        counts_df = counts_df.union(
            padding_df.groupBy("cluster", "n_tokens", "term").count()
        )
    return get_most_frequent_terms(counts_df, n)


def estimate_distance_quantiles(
    labelled: DataFrame, quantiles: Mapping[str, float]
) -> DataFrame:
    """Return each cluster's ``size`` and the named approximate quantiles of ``sq_dist``."""
    levels = ", ".join(map(str, quantiles.values()))
    quantiles_sql = (
        f"approx_percentile(sq_dist, array({levels}), {QUANTILE_ACCURACY}) AS estimates"
    )
    quantile_cols = (
        f"estimates[{index}] AS {name}" for index, name in enumerate(quantiles)
    )
    return (
        labelled.groupBy("cluster")
        .agg(expr("count(*) AS size"), expr(quantiles_sql))
        .selectExpr("cluster", "size", *quantile_cols)
    )

"""Find the terms that characterise clusters. ``members`` has ``cluster`` and ``text`` columns."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, explode, expr

from termflock.functions.numeric import WEIGHT_DECIMALS, rounded_sort_key
from termflock.functions.text import hash_bucket, split_tokens
from termflock.operators.features import bag_of_words, explode_tokens
from termflock.operators.summaries import TOP_TERMS
from termflock.plans.joins import Lookup
from termflock.plans.ordering import top_per_group


def count_cluster_terms(members: DataFrame) -> DataFrame:
    """Return term frequency ``n`` and document frequency ``n_docs`` per cluster and ``term``."""
    counts_df = bag_of_words(members).withColumnRenamed("feature", "term")
    return counts_df.groupBy("cluster", "term").agg(
        expr("sum(n) AS n"), expr("count(*) AS n_docs")
    )


def rank_distinctive_terms(members: DataFrame, n: int = TOP_TERMS) -> DataFrame:
    """Rank terms found in a larger share of documents ``inside`` a cluster than ``outside`` it."""
    size_lookup = Lookup(
        members.groupBy("cluster").agg(expr("count(*) AS size")), "cluster"
    )
    doc_freqs_df = (
        members.select("cluster", explode(array_distinct(split_tokens())).alias("term"))
        .groupBy("cluster", "term")
        .agg(expr("count(*) AS holders"))
        .selectExpr("*", "sum(holders) OVER (PARTITION BY term) - holders AS others")
    )
    shares_df = (
        size_lookup.join(doc_freqs_df)
        .withColumn("everyone", size_lookup.table.selectExpr("sum(size)").scalar())
        .selectExpr(
            "cluster",
            "term",
            "holders / size AS inside",
            "coalesce(try_divide(others, everyone - size), 0) AS outside",
        )
    )
    order_by = (
        f"{rounded_sort_key('inside - outside', WEIGHT_DECIMALS)} DESC, term DESC"
    )
    return top_per_group(shares_df.where("inside > outside"), ["cluster"], order_by, n)


def with_bucket_terms(
    cells: DataFrame, members: DataFrame, n_buckets: int, *group_cols: str
) -> DataFrame:
    """Add each hash bucket's most frequent ``term`` and distinct count ``n_terms`` to ``cells``.

    Tokens are counted over the members that match the cell on ``group_cols``.
    """
    cell_lookup = Lookup(cells, *group_cols, "feature")
    tokens_df = explode_tokens(members).withColumn(
        "feature", hash_bucket("term", n_buckets)
    )
    bucket_terms_df = (
        cell_lookup.join(tokens_df, "left_semi")
        .groupBy(*cell_lookup.on, "term")
        .agg(expr("count(*) AS n"))
        .groupBy(*cell_lookup.on)
        .agg(expr("max(struct(n, term)).term AS term"), expr("count(*) AS n_terms"))
    )
    return cell_lookup.join_even(bucket_terms_df)

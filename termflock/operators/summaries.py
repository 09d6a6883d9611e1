"""Compute per-cluster sizes, errors and top terms, and build the nested report.

A ``labelled`` table has a ``cluster`` and a ``sq_dist`` for each document. A ``clusters`` table
lists every ``cluster``, so that empty clusters are also reported.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_append, explode, expr, lit

from termflock.functions.text import split_tokens, trim_trailing_spaces
from termflock.operators.centroids import top_features
from termflock.operators.vectors import Vectors
from termflock.plans.checkpoints import checkpoint
from termflock.plans.ordering import top_per_group

TOP_TERMS = 10
SHARE_TOTAL = 1000


def compute_cluster_totals(labelled: DataFrame, clusters: DataFrame) -> DataFrame:
    """Return each cluster's ``size`` and ``error`` (the sum of squared distances)."""
    padded_df = labelled.select("cluster", "sq_dist").unionByName(
        clusters, allowMissingColumns=True
    )
    return padded_df.groupBy("cluster").agg(
        expr("count(sq_dist) AS size"), expr("coalesce(sum(sq_dist), 0) AS error")
    )


def with_wssse(totals: DataFrame, error: str = "error") -> DataFrame:
    """Add ``wssse``, the sum of the errors, to a table with one row per cluster."""
    return totals.selectExpr("*", f"sum({error}) OVER () AS wssse")


def with_running_error(totals: DataFrame) -> DataFrame:
    """Add the cumulative ``running_error`` in cluster order, and the total ``wssse`` if missing."""
    cumulative_df = totals.selectExpr(
        "*", "sum(error) OVER (ORDER BY cluster) AS running_error"
    )
    return cumulative_df if "wssse" in totals.columns else with_wssse(cumulative_df)


def with_error_shares(totals: DataFrame, total: int = SHARE_TOTAL) -> DataFrame:
    """Add each cluster's error as an integer ``share`` of ``total``.

    Shares are rounded down, and a zero error gets a share of 1. The cluster with the largest error
    is adjusted so that the shares sum to ``total``.
    """
    floor_sql = (
        f"IF(error = 0, 1, floor(error * {total} / sum(error) OVER ())) AS share"
    )
    is_largest = "row_number() OVER (ORDER BY error DESC, cluster) = 1"
    adjusted_sql = f"int(share + IF({is_largest}, {total} - sum(share) OVER (), 0))"
    return totals.selectExpr("*", floor_sql).withColumn("share", expr(adjusted_sql))


def _with_terms(totals: DataFrame, ranked_terms: DataFrame) -> DataFrame:
    agg_exprs = [
        expr(f"max({name}) AS {name}") for name in totals.columns if name != "cluster"
    ]
    entries_df = ranked_terms.selectExpr("cluster", "struct(rank, term) AS entry")
    return (
        totals.unionByName(entries_df, allowMissingColumns=True)
        .groupBy("cluster")
        .agg(*agg_exprs, expr("sort_array(collect_list(entry)).term AS terms"))
    )


def describe_by_weight(
    centres: Vectors, totals: DataFrame, n: int = TOP_TERMS
) -> DataFrame:
    """Add the highest-weighted ``terms`` of each centre; empty clusters get an empty array."""
    ranked_df = top_features(centres, n).withColumnRenamed("feature", "term")
    return _with_terms(totals, ranked_df).withColumn(
        "terms", expr("IF(size > 0, terms, array())")
    )


def aggregate_cluster_counts(labelled: DataFrame, **weights: str) -> DataFrame:
    """Compute token counts, document counts and errors per cluster in one aggregation.

    A row with a ``term`` holds its occurrence count in ``n``. The row with a null term holds the
    document count and total ``error``. Results for disjoint sets of documents are additive.

    Each SQL expression in ``weights`` yields its own pair of columns, prefixed with its name;
    ``n`` overrides the default weight of 1.
    """
    agg_exprs = []
    for name, weight in ({"n": "1"} | weights).items():
        prefix = "" if name == "n" else f"{name}_"
        agg_exprs.append(expr(f"sum({weight}) AS {prefix}n"))
        agg_exprs.append(
            expr(f"sum(IF(term IS NULL, {weight} * sq_dist, 0)) AS {prefix}error")
        )
    terms_df = labelled.withColumn("term", explode(array_append(split_tokens(), None)))
    return terms_df.groupBy("cluster", "term").agg(*agg_exprs)


def describe_cluster_counts(
    counts: DataFrame, clusters: DataFrame, n: int = TOP_TERMS
) -> DataFrame:
    """Return each cluster's ``size``, ``error`` and most frequent ``terms`` from stored counts."""
    doc_counts_df = (
        counts.where("term IS NULL").drop("term").withColumnRenamed("n", "size")
    )
    totals_df = doc_counts_df.unionByName(clusters, allowMissingColumns=True).fillna(0)
    return _with_terms(
        totals_df, get_most_frequent_terms(counts.where("term IS NOT NULL"), n)
    )


def describe_by_count(
    labelled: DataFrame, clusters: DataFrame, n: int = TOP_TERMS
) -> DataFrame:
    """Return each cluster's ``size``, ``error`` and most frequent ``terms`` from labelled texts."""
    return describe_cluster_counts(
        checkpoint(aggregate_cluster_counts(labelled)), clusters, n
    )


def get_most_frequent_terms(counts: DataFrame, n: int = TOP_TERMS) -> DataFrame:
    """Rank each cluster's ``n`` most frequent terms, breaking ties by descending term."""
    return top_per_group(counts, ["cluster"], "n DESC, term DESC", n)


def deduplicate_by_tokens(docs: DataFrame) -> DataFrame:
    """Return one row per distinct token sequence, with its number of ``copies``.

    Other columns are aggregated to their minimum value.
    """
    min_exprs = [F.min(name).alias(name) for name in docs.columns if name != "text"]
    return docs.groupBy(trim_trailing_spaces().alias("text")).agg(
        expr("count(*) AS copies"), *min_exprs
    )


def describe_distinct(
    labelled: DataFrame, clusters: DataFrame, n: int = TOP_TERMS
) -> DataFrame:
    """Summarise labelled, deduplicated texts; only ``n_docs`` and ``wssse`` include duplicates."""
    summary_df = describe_cluster_counts(
        checkpoint(aggregate_cluster_counts(labelled, all="copies")), clusters, n
    )
    return (
        with_wssse(summary_df, "all_error")
        .withColumnRenamed("all_n", "n_docs")
        .drop("all_error")
    )


def nest_report(summaries: DataFrame, algorithm: str, id_offset: int = 0) -> DataFrame:
    """Aggregate summaries into one row: ``algorithm``, ``wssse`` and ``clusters`` sorted by id."""
    wssse_sql = "max(wssse)" if "wssse" in summaries.columns else "sum(error)"
    entry_sql = (
        f"struct(int(cluster + {id_offset}) AS id, bigint(size) AS size, error, terms)"
    )
    return summaries.select(
        lit(algorithm).alias("algorithm"),
        expr(f"coalesce({wssse_sql}, 0) AS wssse"),
        expr(f"sort_array(collect_list({entry_sql})) AS clusters"),
    )


def unnest_report(report: DataFrame) -> DataFrame:
    """Flatten a report to one row per cluster, repeating the report-level columns."""
    entries_df = report.selectExpr("algorithm", "wssse", "inline(clusters)")
    return entries_df.select("id", "algorithm", "size", "error", "wssse", "terms")

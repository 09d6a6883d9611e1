"""Aggregate labelled reviews by business, month and source dataset."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr

from termflock.operators.summaries import compute_cluster_totals

MEAN_STARS = "avg(stars) FILTER (WHERE stars BETWEEN 1 AND 5) AS mean_stars"


def truncate_to_month(reviews: DataFrame) -> DataFrame:
    """Replace ``posted_at`` with ``month_start``, dropping reviews with a null timestamp."""
    dated_df = reviews.where("posted_at IS NOT NULL")
    return dated_df.selectExpr(
        "* EXCEPT (posted_at)", "trunc(date(posted_at), 'month') month_start"
    )


def count_by_category(labelled: DataFrame, businesses: DataFrame) -> DataFrame:
    """Return partial review counts ``n`` by cluster and business ``category``."""
    # Pre-aggregate to avoid join skew: each business has at most one row per cluster.
    counts_df = labelled.groupBy("business_id", "cluster").agg(expr("count(*) AS n"))
    return counts_df.join(businesses, "business_id", "left").select(
        "cluster", "category", "n"
    )


def compute_business_mix(labelled: DataFrame, businesses: DataFrame) -> DataFrame:
    """Return each cluster's review count, share and mean rating within each business."""
    return (
        labelled.where("business_id IS NOT NULL")
        .groupBy("business_id", "cluster")
        .agg(expr("count(*) AS n_reviews"), expr(MEAN_STARS))
        .selectExpr(
            "*", "n_reviews / sum(n_reviews) OVER (PARTITION BY business_id) AS share"
        )
        .join(businesses, "business_id", "left")
        .select(
            "business_id",
            "cluster",
            "business_name",
            "n_reviews",
            "share",
            "mean_stars",
        )
    )


def compute_monthly_trend(labelled: DataFrame, clusters: DataFrame) -> DataFrame:
    """Return every cluster's volume, mean squared distance and rating per month with reviews."""
    metrics_sql = "struct(n_reviews, mean_sq_dist, mean_stars)"
    return (
        truncate_to_month(labelled)
        .groupBy("month_start", "cluster")
        .agg(
            expr("count(*) AS n_reviews"),
            expr("avg(sq_dist) AS mean_sq_dist"),
            expr(MEAN_STARS),
        )
        .groupBy("month_start")
        .agg(
            expr("sum(n_reviews) AS in_month"),
            expr(
                f"map_from_entries(collect_list(struct(cluster, {metrics_sql}))) AS figures"
            ),
        )
        .withColumn(
            "cluster", explode(clusters.selectExpr("collect_list(cluster)").scalar())
        )
        .selectExpr(
            "month_start", "cluster", "in_month", "inline(array(figures[cluster]))"
        )
        .fillna({"n_reviews": 0})
        .selectExpr(
            "month_start",
            "cluster",
            "n_reviews",
            "n_reviews / in_month AS share",
            "mean_sq_dist",
            "mean_stars",
        )
    )


def compute_drift(old: DataFrame, new: DataFrame, clusters: DataFrame) -> DataFrame:
    """Compare each cluster's count, share and mean squared distance between two labelled sets."""

    def compute_metrics(labelled: DataFrame, side: str) -> DataFrame:
        return compute_cluster_totals(labelled, clusters).selectExpr(
            "cluster",
            f"size AS {side}_n",
            f"try_divide(size, sum(size) OVER ()) AS {side}_share",
            f"try_divide(error, size) AS {side}_mean_sq_dist",
        )

    columns = (
        f"{side}_{metric}"
        for metric in ("n", "share", "mean_sq_dist")
        for side in ("old", "new")
    )
    return (
        compute_metrics(old, "old")
        .join(compute_metrics(new, "new"), "cluster")
        .select("cluster", *columns)
    )

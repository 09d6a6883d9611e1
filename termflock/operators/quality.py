"""Clustering quality metrics that avoid pairwise document comparisons."""

from fractions import Fraction
from math import comb

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from termflock.functions.numeric import NOISE_FLOOR, denoised
from termflock.operators.centroids import centroids
from termflock.operators.scoring import Scorer
from termflock.operators.vectors import Vectors
from termflock.plans.joins import Lookup
from termflock.plans.layout import create_local_df

# Centroids closer than this count as the same point.
SAME_POINT_TOLERANCE = 1e-6


def _compute_cluster_stats(members: Vectors) -> tuple[Scorer, Lookup]:
    """Return a centroid scorer and a lookup of each cluster's ``size`` and ``variance``."""
    scorer = Scorer(centroids(members))
    residuals = (
        scorer.residuals(members)
        .select("cluster", denoised("sq_dist"))
        .groupBy("cluster")
    )
    stats = residuals.agg(expr("count(*) AS size"), expr("avg(sq_dist) AS variance"))
    return scorer, Lookup(stats, "cluster")


def compute_silhouette_scores(members: Vectors) -> DataFrame:
    """Compute each cluster's ``size`` and mean ``silhouette`` using squared Euclidean distance.

    The mean squared distance from a point to a cluster's members is its squared distance to their
    centroid plus their variance, so the score is exact and its cost is linear in the member count.
    """
    scorer, stats = _compute_cluster_stats(members)
    points = members.rename("cluster", "own")
    intra_cluster_dist = "try_divide((sq_dist + variance) * size, size - 1)"
    member_distances = (
        stats.join(scorer.distances(points))
        .groupBy(*points.keys)
        .agg(
            expr(f"max({intra_cluster_dist}) FILTER (WHERE cluster = own) AS a"),
            expr("min(sq_dist + variance) FILTER (WHERE cluster != own) AS b"),
        )
    )
    score = (
        f"coalesce(IF(greatest(a, b) < {NOISE_FLOOR}D, 0, (b - a) / greatest(a, b)), 0)"
    )
    return member_distances.groupBy(expr("own AS cluster")).agg(
        expr("count(*) AS size"), expr(f"avg({score}) AS silhouette")
    )


def compute_cluster_separation(members: Vectors) -> DataFrame:
    """Compute the centroid distance ``dist`` and the ``overlap`` for each pair of clusters.

    The overlap is the sum of the two cluster radii divided by ``dist``.
    """
    scorer, stats = _compute_cluster_stats(members)
    radii = stats.hinted.selectExpr("cluster", "sqrt(variance)")
    return (
        scorer.distances(scorer.centres.rename("cluster", "cluster_a"))
        .where("cluster_a < cluster")
        .selectExpr("cluster_a", "cluster AS cluster_b", "sqrt(sq_dist) AS dist")
        .withColumn("dist", denoised("dist", SAME_POINT_TOLERANCE))
        .join(radii.toDF("cluster_a", "radius_a"), "cluster_a")
        .join(radii.toDF("cluster_b", "radius_b"), "cluster_b")
        .selectExpr(
            "cluster_a",
            "cluster_b",
            "dist",
            "try_divide(radius_a + radius_b, dist) AS overlap",
        )
    )


def compare_clusterings(first: DataFrame, second: DataFrame, k: int) -> DataFrame:
    """Return the contingency table of two clusterings, with their ``adjusted_rand`` index.

    Cluster IDs must be in the range 0 to ``k - 1``.
    """
    joined = first.selectExpr("doc_id", "cluster AS first").join(
        second.selectExpr("doc_id", "cluster AS second").hint("merge"), "doc_id"
    )
    counts = np.zeros((k, k), np.int64)
    for row, column, n in joined.groupBy("first", "second").count().collect():
        counts[row, column] = n
    rows, columns = np.indices(counts.shape, np.int32).reshape(2, -1)
    table = create_local_df(
        first.sparkSession, first=rows, second=columns, n=counts.ravel()
    )
    return table.withColumn("adjusted_rand", lit(adjusted_rand_index(counts)))


def adjusted_rand_index(counts: np.ndarray) -> float:
    """Compute a contingency table's adjusted Rand index in exact arithmetic, or 1 if undefined."""
    shared_pairs, first_pairs, second_pairs, total_pairs = (
        sum(comb(n, 2) for n in np.ravel(sizes).tolist())
        for sizes in (counts, counts.sum(axis=1), counts.sum(axis=0), counts.sum())
    )
    expected_pairs = Fraction(first_pairs * second_pairs, total_pairs or 1)
    denominator = Fraction(first_pairs + second_pairs, 2) - expected_pairs
    return float((shared_pairs - expected_pairs) / denominator) if denominator else 1.0


def compute_purity(counts: DataFrame, clusters: DataFrame) -> DataFrame:
    """Compute each cluster's purity and entropy from its member counts ``n`` per ``category``."""
    non_null_filter = "FILTER (WHERE category IS NOT NULL)"
    return (
        counts.unionByName(clusters, allowMissingColumns=True)
        .groupBy("cluster", "category")
        .agg(expr("coalesce(sum(n), 0) AS n"))
        .groupBy("cluster")
        .agg(
            expr("sum(n) AS size"),
            expr(f"sum(n) {non_null_filter} AS n_known"),
            expr(f"min(struct(-n, category, n)) {non_null_filter} AS top"),
            expr(f"sum(n * ln(n)) {non_null_filter} AS n_log_n"),
        )
        .selectExpr(
            "cluster",
            "size",
            "coalesce(n_known, 0) AS n_known",
            "top.category AS top_category",
            "top.n / n_known AS purity",
            "(n_known * ln(n_known) - n_log_n) / n_known AS entropy",
        )
    )

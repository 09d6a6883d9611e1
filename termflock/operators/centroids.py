"""Compute cluster centroids and within-cluster sums of squared errors."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from termflock.functions.numeric import WEIGHT_DECIMALS, denoised, rounded_sort_key
from termflock.operators.vectors import StoredVectors, Vectors
from termflock.plans.checkpoints import checkpoint
from termflock.plans.joins import Lookup
from termflock.plans.ordering import top_per_group


def _cluster_sizes(members: Vectors) -> Lookup:
    return Lookup(
        members.rows.groupBy("cluster").agg(expr("count(*) AS size")), "cluster"
    )


def centroids(members: Vectors) -> Vectors:
    """Return the mean vector and ``size`` of each ``cluster``; missing features count as 0."""
    sizes = _cluster_sizes(members)
    sums = sizes.join(members.sum_by("cluster"))
    means = sums.selectExpr("cluster", "size", "feature", "weight / size AS weight")
    return Vectors(sizes.table, means)


def centroids_with_errors(members: Vectors) -> tuple[Vectors, DataFrame]:
    """Compute the centroids and each cluster's ``size`` and squared ``error`` in one scan.

    Members are never joined to their centroid, so this scales to any number of clusters.
    """
    sizes = _cluster_sizes(members)
    feature_stats = members.cells.groupBy("cluster", "feature").agg(
        expr("count(*) AS n"),
        expr("sum(weight) AS total"),
        expr("var_pop(weight) AS variance"),
    )
    # Sum of squares within the members that have the feature, plus that between them and the rest.
    # Both terms are non-negative, avoiding cancellation in large clusters of near-duplicates.
    error_sql = "n * variance + total * total / n * (size - n) / size AS error"
    cells = sizes.join(feature_stats).selectExpr(
        "cluster", "size", "feature", "total / size weight", error_sql
    )
    checkpointed = Vectors(sizes.table, checkpoint(cells))
    errors = checkpointed.sums(error="error").select(
        "cluster", "size", denoised("error")
    )
    return StoredVectors(checkpointed.rows, checkpointed.cells.drop("error")), errors


def top_features(centres: Vectors, n: int) -> DataFrame:
    """Return each centre's top ``n`` positive cells with a ``rank``; later features win ties."""
    order = f"{rounded_sort_key('weight', WEIGHT_DECIMALS)} DESC, feature DESC"
    return top_per_group(
        centres.cells.where("weight > 0"), [*centres.segment, "cluster"], order, n
    )


def truncate_centres(centres: Vectors, n: int) -> Vectors:
    """Truncate each centre to the ``n`` features that preserve most of its norm."""
    return Vectors(centres.rows, top_features(centres, n).drop("rank"))

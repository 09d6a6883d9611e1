"""Select and sample documents from a corpus or its clusters."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr

from termflock.functions.numeric import DISTANCE_DECIMALS, denoised, rounded_sort_key
from termflock.plans.joins import Lookup
from termflock.plans.ordering import with_row_index, top_per_group

ROUNDED_DISTANCE = rounded_sort_key("sq_dist", DISTANCE_DECIMALS)


def with_texts(labels: DataFrame, docs: DataFrame) -> DataFrame:
    """Join the document ``text`` to per-document results on ``doc_id``."""
    return Lookup(labels, "doc_id").join_even(docs.select("doc_id", "text"))


def first_documents(docs: DataFrame, n: int) -> DataFrame:
    """Return the ``n`` documents with the lowest IDs."""
    return docs.orderBy("doc_id").limit(n)


def largest_cluster(assignments: DataFrame) -> int | None:
    """Return the largest cluster's ID, breaking ties by lowest ID, or None for empty input."""
    largest = (
        assignments.groupBy("cluster").count().orderBy(desc("count"), "cluster").first()
    )
    return largest.cluster if largest else None


def get_cluster_members(assignments: DataFrame, cluster: int | None) -> DataFrame:
    """Return the rows assigned to ``cluster``."""
    return assignments.where(col("cluster") == cluster)


def select_exemplars(residuals: DataFrame, n: int) -> DataFrame:
    """Return the ``n`` members closest to each cluster's centroid, with their ``rank``.

    Ties are broken by lowest ``doc_id``.
    """
    nearest = top_per_group(residuals, ["cluster"], f"{ROUNDED_DISTANCE}, doc_id", n)
    return nearest.withColumn("sq_dist", denoised("sq_dist"))


def find_outliers(residuals: DataFrame, size_divisor: int) -> DataFrame:
    """Return the farthest ``1 / size_divisor`` of each cluster's members, with ``error_fraction``.

    The number of outliers per cluster is unbounded, so ranks come from a global sort that can
    distribute each cluster across multiple tasks.
    """
    sort_keys = ("cluster", expr(ROUNDED_DISTANCE).desc(), "doc_id")
    indexed, _ = with_row_index(residuals, "place", *sort_keys)
    indexed = indexed.withColumn("sq_dist", denoised("sq_dist"))
    cluster_stats = indexed.groupBy("cluster").agg(
        expr("min(place) AS first_place"),
        expr("count(*) AS size"),
        expr("sum(sq_dist) AS error"),
    )
    return (
        Lookup(cluster_stats, "cluster")
        .join(indexed)
        .where(f"(place - first_place) * {size_divisor} < size")
        .selectExpr(
            *residuals.columns,
            "place - first_place + 1 AS rank",
            "try_divide(sq_dist, error) AS error_fraction",
        )
    )


def sample_members(members: DataFrame, n: int, seed: int) -> DataFrame:
    """Deterministically sample ``n`` members per cluster, adding ``rank`` and cluster ``size``."""
    sampled = top_per_group(
        members, ["cluster"], f"xxhash64(doc_id, {seed}), doc_id", n
    )
    return sampled.join(
        members.groupBy("cluster").agg(expr("count(*) AS size")), "cluster"
    )


def sample_documents(
    docs: DataFrame, fraction: float, min_count: int, seed: int
) -> DataFrame:
    """Return a deterministic uniform sample of about ``fraction`` of ``docs``.

    The sample contains at least ``min_count`` documents, if that many exist.
    """
    doc_hash = expr(f"shiftrightunsigned(xxhash64(doc_id, {seed}), 2)")
    lowest_hashes = (
        docs.select(doc_hash.alias("ticket")).orderBy("ticket").limit(min_count)
    )
    min_threshold = lowest_hashes.selectExpr("coalesce(max(ticket), 0)").first()[0]
    return docs.where(doc_hash <= max(min_threshold, int(fraction * 2**62)))

"""Keep cluster ids stable when refitting on an updated corpus."""

from functools import cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from termflock.jobs.clustering import ClusteringResult
from termflock.sources.models import Model

# Optimal matching searches all subsets of ids, so its cost doubles with each additional cluster.
MAX_CLUSTERS = 16


def match_cluster_ids(overlap: np.ndarray) -> list[int]:
    """Match each new cluster to a distinct old id so the most documents keep their cluster id.

    ``overlap[new, old]`` counts the documents in both clusters. Ties are broken by the lowest id
    for the first new cluster, then for the second, and so on.
    """
    if len(overlap) > MAX_CLUSTERS:
        raise ValueError(
            f"numbers can be carried over for at most {MAX_CLUSTERS} clusters"
        )

    @cache
    def find_best_matching(unused_ids: frozenset[int]) -> tuple[int, list[int]]:
        new = len(overlap) - len(unused_ids)
        candidates = (
            (old, *find_best_matching(unused_ids - {old})) for old in unused_ids
        )
        matchings = (
            (cost - overlap[new, old], [old, *rest]) for old, cost, rest in candidates
        )
        return min(matchings, default=(0, []))

    return find_best_matching(frozenset(range(len(overlap))))[1]


def publish_renumbered(
    clustering: ClusteringResult, old_df: DataFrame, output_dir: str
) -> DataFrame:
    """Publish a k-means clustering with its ids matched to the assignments in ``old_df``.

    Returns each ``doc_id`` from either run with its ``old_cluster`` and ``new_cluster``, which are
    null where the document is missing from that run.
    """
    k = clustering.k
    old_df = old_df.selectExpr("doc_id", "cluster AS old_cluster").hint("merge")
    joined_df = clustering.assignments.join(old_df, "doc_id").where(
        col("old_cluster") < k
    )
    overlap = np.zeros((k, k), np.int64)
    for new_id, old_id, n in (
        joined_df.groupBy("cluster", "old_cluster").count().collect()
    ):
        overlap[new_id, old_id] = n
    id_sql = f"array({', '.join(map(str, match_cluster_ids(overlap)))})[cluster]"
    model = Model(
        clustering.weighting, clustering.fit.centres().with_key("cluster", id_sql)
    )
    model.save(
        output_dir,
        assignments=clustering.assignments.withColumn("cluster", expr(id_sql)),
    )
    new_df = old_df.sparkSession.read.parquet(f"{output_dir}/assignments")
    return old_df.join(
        new_df.selectExpr("doc_id", "cluster AS new_cluster"), "doc_id", "full"
    )

"""Deterministic initialisation of k-means centres.

Documents are sampled by hashing the seed and the document id, so the sample does not depend on row
order or partitioning and is stable across task retries.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from termflock.functions.numeric import NOISE_FLOOR
from termflock.operators.kmeans.spaces import open_space
from termflock.operators.scoring import Scorer
from termflock.operators.vectors import Vectors
from termflock.plans.joins import Lookup
from termflock.plans.layout import create_local_df, union_all
from termflock.plans.ordering import top_per_group

DEFAULT_SEED = 20181031


def sample_seeds(vectors: Vectors, runs: Sequence[tuple[int, int]]) -> DataFrame:
    """Sample an initial ``doc_id`` per ``cluster`` for each (k, seed) pair, indexed by ``run``."""
    segment = vectors.segment
    ids = vectors.rows.select("doc_id", *segment)

    def sample_for_seed(seed: int) -> DataFrame:
        k_by_run = {
            run: k for run, (k, run_seed) in enumerate(runs) if run_seed == seed
        }
        sort_key = f"md5(concat('{seed}:', doc_id))"
        max_k = max(k_by_run.values())
        candidates = ids if segment else ids.orderBy(expr(sort_key)).limit(max_k)
        run_structs = ", ".join(
            f"struct({run} AS run, {k} AS k)" for run, k in k_by_run.items()
        )
        return (
            top_per_group(candidates, segment, sort_key, max_k)
            .selectExpr("*", f"inline(array({run_structs}))")
            .where("rank <= k")
            .selectExpr("doc_id", "run", *segment, "rank - 1 AS cluster")
        )

    return union_all(map(sample_for_seed, {seed for _, seed in runs}))


def seed_centres(vectors: Vectors, k: int, seed: int = DEFAULT_SEED) -> Vectors:
    """Sample ``k`` documents without replacement as centres, or all if there are fewer.

    Within each segment, the documents with the smallest MD5 of ``seed:doc_id`` are selected and
    given cluster ids from 0 in that order.
    """
    return vectors.attach(
        Lookup(sample_seeds(vectors, [(k, seed)]).drop("run", "segment"), "doc_id")
    )


def spread_seeds(
    vectors: Vectors, k: int, seed: int = DEFAULT_SEED, scans: int = 3
) -> Vectors:
    """Select up to ``k`` distinct, well-separated documents as centres in a fixed number of scans.

    Implements k-means|| (Bahmani et al., 2012). Each scan samples ``2k`` more candidates in
    proportion to their squared distance from the nearest existing candidate. The candidates are
    then weighted by cluster size and reduced to ``k`` with k-means++.
    """
    doc_ids = [row.doc_id for row in sample_seeds(vectors, [(1, seed)]).collect()]
    if not doc_ids:
        return _as_centres(vectors, doc_ids)
    with open_space(vectors, 1 + 2 * k * scans) as space:
        for scan in range(scans + 1):
            [candidates] = space.seed(
                _build_seed_table(vectors, doc_ids).selectExpr("*", "0 AS run"), 1
            )
            labels = candidates.assignments()
            if scan < scans:
                doc_ids += _sample_by_distance(labels, 2 * k, seed + scan)
        sizes = np.zeros(len(doc_ids))
        for cluster, count in labels.groupBy("cluster").count().collect():
            sizes[cluster] = count
    selected = _reduce_candidates(
        _gaps(_as_centres(vectors, doc_ids), len(doc_ids)), sizes, k, seed
    )
    return _as_centres(vectors, [doc_ids[index] for index in selected])


def _build_seed_table(vectors: Vectors, doc_ids: list[int]) -> DataFrame:
    return create_local_df(
        vectors.rows.sparkSession,
        doc_id=np.array(doc_ids, np.int64),
        cluster=np.arange(len(doc_ids), dtype=np.int32),
    )


def _as_centres(vectors: Vectors, doc_ids: list[int]) -> Vectors:
    seeds_df = broadcast(_build_seed_table(vectors, doc_ids))
    return vectors.rekey(lambda df: df.join(seeds_df, "doc_id")).detach()


def _sample_by_distance(labels: DataFrame, n: int, seed: int) -> list[int]:
    # Taking the n smallest exponential variates with rate sq_dist gives a weighted sample.
    uniform = f"(shiftrightunsigned(xxhash64(doc_id, {seed}), 11) + 0.5D) / {2**53}D"
    eligible_df = labels.where(f"sq_dist >= {NOISE_FLOOR}D")
    sampled_df = eligible_df.orderBy(expr(f"-ln({uniform}) / sq_dist")).limit(n)
    return [row.doc_id for row in sampled_df.collect()]


def _gaps(candidates: Vectors, n: int) -> np.ndarray:
    distances_df = Scorer(candidates).distances(
        candidates.rename("cluster", "candidate")
    )
    sq_dists = np.zeros((n, n))
    for row in distances_df.select("candidate", "cluster", "sq_dist").collect():
        sq_dists[row.candidate, row.cluster] = row.sq_dist
    return np.where(sq_dists < NOISE_FLOOR, 0, sq_dists)


def _reduce_candidates(
    sq_dists: np.ndarray, sizes: np.ndarray, k: int, seed: int
) -> list[int]:
    rng = np.random.default_rng(abs(seed))
    selected: list[int] = []
    weights = sizes
    while len(selected) < k and weights.any():
        selected.append(rng.choice(len(weights), p=weights / weights.sum()))
        weights = sizes * sq_dists[:, selected].min(axis=1)
    return selected

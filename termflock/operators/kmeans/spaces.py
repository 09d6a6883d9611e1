"""Select the corpus layout for k-means based on the measured size of the centres."""

from contextlib import AbstractContextManager, closing

from termflock.operators.blocks import Blocks
from termflock.operators.kmeans.block_space import BlockSpace
from termflock.operators.kmeans.protocol import Space
from termflock.operators.kmeans.routed_space import RoutedSpace
from termflock.operators.kmeans.table_scans import (
    centre_stats_fit_in_memory,
    can_use_blocks,
)
from termflock.operators.kmeans.table_space import JoinSpace
from termflock.operators.matrices import DimensionIndex
from termflock.operators.vectors import Vectors
from termflock.plans.joins import Lookup


def open_space(
    vectors: Vectors,
    k: int,
    *initial_centres: Lookup,
    spherical: bool = False,
    k_of_all_runs: int = 0
) -> AbstractContextManager[Space]:
    """Cache ``vectors`` for k-means with up to ``k`` centres in each run that shares a scan.

    ``initial_centres`` are materialised centres, which may contain features not in the corpus.
    If the dense centres of all runs fit within the collect limit, they are broadcast and collected
    on every iteration. Large vocabularies quickly exceed that limit, in which case the centres are
    sharded across the executors. If a document or the per-centre statistics are too large for one
    task, the centres are stored as a table of cells instead.
    """
    vectors = vectors.keep("doc_id", "segment")
    k_per_pass = max(k, k_of_all_runs)
    if can_use_blocks(vectors):
        dims = DimensionIndex.if_collectable(
            k, k_per_pass, vectors.used_features(), *initial_centres
        )
        if dims is not None:
            return closing(
                BlockSpace(Blocks.pack(vectors, dims), dims, vectors.segment, spherical)
            )
        if centre_stats_fit_in_memory(vectors, k_per_pass):
            return closing(
                RoutedSpace.pack(
                    vectors, k_per_pass, *initial_centres, spherical=spherical
                )
            )
    return closing(JoinSpace(vectors, k_per_pass, spherical))

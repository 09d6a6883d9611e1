"""Bisecting k-means: builds a binary tree of clusters by splitting leaves with 2-means."""

from __future__ import annotations

from contextlib import closing
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, get, lit

from termflock.functions.numeric import (
    DISTANCE_DECIMALS,
    TIE_TOLERANCE,
    denoised,
    rounded_sort_key,
)
from termflock.operators.kmeans.lloyd import (
    DEFAULT_PASSES,
    Fit,
    validate_max_passes,
    run_lloyd_iterations,
)
from termflock.operators.kmeans.protocol import Centres
from termflock.operators.kmeans.spaces import open_space
from termflock.operators.scoring import Scorer
from termflock.operators.vectors import Vectors
from termflock.plans.checkpoints import checkpoint
from termflock.plans.layout import create_local_df, union_all

# Maximum number of concurrent splits assumed when choosing the corpus layout.
SPLITS_PER_SCAN = 16


@dataclass(frozen=True)
class ClusterNode:
    """A cluster in the tree, identified in its source ``fit`` by ``segment`` and ``side``."""

    path: str
    size: int
    fit: Fit
    segment: int
    side: int


@dataclass(frozen=True)
class Tree:
    """A cluster hierarchy. Paths encode the branches from the root as 0 (left) and 1 (right)."""

    nodes: list[ClusterNode]

    @property
    def leaves(self) -> list[ClusterNode]:
        """The leaf nodes, ordered from left to right."""
        paths = {node.path for node in self.nodes}
        leaf_nodes = (node for node in self.nodes if node.path + "0" not in paths)
        return sorted(leaf_nodes, key=lambda node: node.path)

    def assignments(self) -> DataFrame:
        """Return each document's leaf ``cluster`` (zero-based), ``path`` and ``sq_dist``."""
        return union_all(
            _relabel_clusters(fit.assignments(), nodes_by_id).select(
                "doc_id", "cluster", "path", "sq_dist"
            )
            for fit, nodes_by_id in _node_ids_by_fit(self.leaves)
        )

    def centres(self) -> Vectors:
        """Return all node centres keyed by ``path`` and ``cluster``. Leaves get the lowest IDs."""
        leaves = self.leaves
        ordered_nodes = leaves + [node for node in self.nodes if node not in leaves]
        centres_per_fit = [
            fit.assigned_to.vectors().rekey(
                partial(_relabel_clusters, nodes=nodes_by_id)
            )
            for fit, nodes_by_id in _node_ids_by_fit(ordered_nodes)
        ]
        return reduce(Vectors.union, centres_per_fit)


def _node_ids_by_fit(nodes: list[ClusterNode]) -> list[tuple[Fit, dict]]:
    nodes_by_fit: dict[Fit, dict[int, ClusterNode]] = {}
    for node_id, node in enumerate(nodes):
        nodes_by_fit.setdefault(node.fit, {})[node_id] = node
    return list(nodes_by_fit.items())


def _relabel_clusters(table: DataFrame, nodes: dict[int, ClusterNode]) -> DataFrame:
    """Filter a fit's rows to ``nodes`` and replace its cluster IDs with tree node IDs."""
    id_mapping = create_local_df(
        table.sparkSession,
        segment=[node.segment for node in nodes.values()],
        cluster=[node.side for node in nodes.values()],
        number=np.array(list(nodes), np.int32),
        path=[node.path for node in nodes.values()],
    )
    join_keys = [name for name in ("segment", "cluster") if name in table.columns]
    joined = table.join(broadcast(id_mapping), join_keys).drop("segment", "cluster")
    return joined.withColumnRenamed("number", "cluster")


def bisect(
    vectors: Vectors, k: int, max_passes: int = DEFAULT_PASSES, seed: int = 42
) -> Tree:
    """Split the corpus level by level, larger clusters first, into at most ``k`` leaves.

    Splits on the same level share scans as long as their centres fit in task memory. Each split
    starts from a random hyperplane through the cluster mean and updates its two centres up to
    ``max_passes`` times. Only clusters of identical vectors cannot be split.
    """
    validate_max_passes(max_passes)
    with open_space(vectors, 2, k_of_all_runs=min(k, 2 * SPLITS_PER_SCAN)) as space:
        [root_step] = space.step([space.origin()])
    tree = Tree(
        [
            ClusterNode(
                "",
                int(root_step.sizes().sum()),
                Fit(root_step.centres, root_step.centres),
                0,
                0,
            )
        ]
    )
    level, next_level = [node for node in tree.nodes if node.size > 1], []
    while (remaining_splits := k - len(tree.leaves)) > 0 and (level or next_level):
        if not level:
            level, next_level = (
                sorted(next_level, key=lambda node: (-node.size, node.path)),
                [],
            )
        parents = [
            node for node in level[:remaining_splits] if node.fit is level[0].fit
        ]
        parents = parents[: level[0].fit.latest.space.max_splits]
        level = [node for node in level if node not in parents]
        children = _split_nodes(parents, max_passes, seed)
        tree.nodes.extend(children)
        next_level.extend(child for child in children if child.size > 1)
    return tree


def _split_nodes(
    parents: list[ClusterNode], max_passes: int, seed: int, retry: bool = False
) -> list[ClusterNode]:
    """Split the divisible ``parents``, which must share a fit, and return their children.

    In a cluster dominated by duplicates, all members can be so close to a hyperplane through the
    mean that they are assigned to the same side. Such parents are split again with ``retry``,
    using two of their members as the initial centres.
    """
    parent_fit = parents[0].fit
    parent_keys = [(node.segment, node.side) for node in parents]
    initial_centres = parent_fit.assigned_to.split(parent_fit.latest, parent_keys, seed)
    with closing(initial_centres.space):
        # The extra pass only assigns members to the final centres.
        [fit] = run_lloyd_iterations(
            [
                Fit(
                    _select_distant_seeds(initial_centres, seed)
                    if retry
                    else initial_centres
                )
            ],
            max_passes + 1,
        )
    totals = {(row.segment, row.cluster): row for row in fit.totals().collect()}
    children, parents_to_retry = [], []
    for segment, parent in enumerate(parents):
        child_stats = [totals[segment, side] for side in (0, 1)]
        if all(stats.size for stats in child_stats):
            for side, stats in enumerate(child_stats):
                children.append(
                    ClusterNode(parent.path + str(side), stats.size, fit, segment, side)
                )
        elif any(stats.error for stats in child_stats) and not retry:
            parents_to_retry.append(parent)
    return children + (
        _split_nodes(parents_to_retry, max_passes, seed, retry=True)
        if parents_to_retry
        else []
    )


def _select_distant_seeds(initial_centres: Centres, seed: int) -> Centres:
    """Seed each segment with a hash-sampled member and the member farthest from it."""

    def select_seed_docs(centres: Centres, cluster: int, order_expr: str) -> DataFrame:
        top_doc_id = expr(f"max_by(doc_id, struct({order_expr}, doc_id)) AS doc_id")
        seed_docs = centres.assignments().groupBy("segment").agg(top_doc_id)
        return checkpoint(
            seed_docs.selectExpr("*", "0 AS run", f"{cluster} AS cluster")
        )

    sampled_docs = select_seed_docs(initial_centres, 0, f"xxhash64(doc_id, {seed})")
    [sampled_centres] = initial_centres.space.seed(sampled_docs, 1)
    farthest_docs = select_seed_docs(
        sampled_centres, 1, rounded_sort_key("sq_dist", DISTANCE_DECIMALS)
    )
    return initial_centres.space.seed(sampled_docs.union(farthest_docs), 1)[0]


def descend(
    vectors: Vectors, nodes: Vectors, scorer: Scorer | None = None
) -> DataFrame:
    """Assign vectors to leaves of :meth:`Tree.centres` by following the nearer child at each node.

    The traversal is greedy, so it may not reach the globally nearest leaf. Pass ``scorer`` to
    reuse an existing scorer for ``nodes``.
    """
    paths = [row.path for row in sorted(nodes.rows.select("cluster", "path").collect())]
    id_by_path = {path: node_id for node_id, path in enumerate(paths)}
    # Nodes are indexed by ID. A leaf is its own child, so further traversal steps are no-ops.
    left, right = (
        f"array({', '.join(str(id_by_path.get(path + side, id_by_path[path])) for path in paths)})[node]"
        for side in "01"
    )
    is_right_closer = f"sq_dists[{right}] < sq_dists[{left}] * {1 - TIE_TOLERANCE}D"
    levels = f"sequence(0, {max(map(len, paths))})"
    traversal_expr = f"aggregate({levels}, {id_by_path['']}, (node, level) -> IF({is_right_closer}, {right}, {left}))"
    return (
        (scorer or Scorer(nodes))
        .distance_lists(vectors)
        .selectExpr("*", f"{traversal_expr} AS cluster")
        .withColumn("path", get(lit(paths), "cluster"))
        .selectExpr(*vectors.keys, "cluster", "path", "sq_dists[cluster] AS sq_dist")
        .withColumn("sq_dist", denoised("sq_dist"))
    )

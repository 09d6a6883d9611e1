"""Explain why each document is assigned to its cluster rather than the second nearest."""

from contextlib import closing
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, expr

from termflock.functions.numeric import (
    TIE_TOLERANCE,
    WEIGHT_DECIMALS,
    denoised,
    rounded_sort_key,
)
from termflock.functions.sparse import RaggedLayout
from termflock.operators.blocks import Block
from termflock.operators.kmeans.routed_space import RoutedSpace
from termflock.operators.kmeans.table_scans import (
    centre_stats_fit_in_memory,
    can_use_blocks,
)
from termflock.operators.kmeans.tasks import Model
from termflock.operators.matrices import store_centres
from termflock.operators.routed_parts import Bundle
from termflock.operators.scoring import MAX_LISTED, Scorer
from termflock.operators.vectors import Vectors
from termflock.plans.checkpoints import scratch_table
from termflock.plans.joins import Lookup
from termflock.plans.ordering import top_per_group

NEAREST_TWO_SCHEMA = "doc_id bigint, cluster int, runner_up int, sq_dist double, runner_up_sq_dist double"


def explain(vectors: Vectors, centres: Vectors, n_terms: int = 3) -> DataFrame:
    """Return the nearest ``cluster``, ``runner_up`` and top contributing ``terms`` per ``doc_id``.

    Requires at least two centres, numbered from 0; ties go to the lowest cluster id. A term's
    contribution is its weight in the document times its weight difference between the nearest and
    runner-up centres. Terms with the largest positive contributions are listed, with ties broken by
    descending term order. Each task receives centre weights only for its own documents' terms.
    """
    stored_centres = store_centres(centres)
    centres = Vectors.from_padded(stored_centres.table)
    k = centres.rows.count()
    if not (
        k <= MAX_LISTED
        and centre_stats_fit_in_memory(vectors, k)
        and can_use_blocks(vectors)
    ):
        return _explain_by_joins(vectors, centres, n_terms)
    schema = f"{NEAREST_TWO_SCHEMA}, terms array<{vectors.feature_type}>"
    with closing(RoutedSpace.pack(vectors, k, stored_centres)) as space:
        explain_block = partial(_explain_block, n_terms=n_terms)
        explanations = scratch_table(
            space.place(stored_centres).map(explain_block, schema, named=True)
        )
    return explanations.withColumns(
        {c: denoised(c) for c in ("sq_dist", "runner_up_sq_dist")}
    )


def _explain_block(block: Block, model: Model, bundle: Bundle, n_terms: int) -> dict:
    rows = block.rows
    doc_indices = np.arange(len(block.rows))
    sq_dists = model.sq_dists(block)

    def pop_nearest() -> tuple[np.ndarray, np.ndarray]:
        min_sq_dists = sq_dists.min(axis=1, keepdims=True)
        cluster_ids = np.argmax(sq_dists <= min_sq_dists * (1 + TIE_TOLERANCE), axis=1)
        nearest_sq_dists = sq_dists[doc_indices, cluster_ids]
        sq_dists[doc_indices, cluster_ids] = np.inf
        return cluster_ids.astype(np.int32), nearest_sq_dists

    (cluster, sq_dist), (runner_up, runner_up_sq_dist) = pop_nearest(), pop_nearest()
    nearest_weights, runner_up_weights = (
        model.weights[rows.per_cell(ids), rows.dims] for ids in (cluster, runner_up)
    )
    contribs = np.rint(
        rows.weights * (nearest_weights - runner_up_weights) * 10.0**WEIGHT_DECIMALS
    )
    row_indices, dims, contribs = (
        values[contribs > 0]
        for values in (rows.per_cell(doc_indices), rows.dims, contribs)
    )
    dims = dims[np.lexsort((-bundle.feature_ranks[dims], -contribs, row_indices))]
    counts = np.bincount(row_indices, minlength=len(doc_indices))
    top_dims = dims[
        np.arange(len(dims)) - (counts.cumsum() - counts)[row_indices] < n_terms
    ]
    return {
        "doc_id": block.doc_ids,
        "cluster": cluster,
        "runner_up": runner_up,
        "sq_dist": sq_dist,
        "runner_up_sq_dist": runner_up_sq_dist,
        "terms": RaggedLayout(np.minimum(counts, n_terms)).lists(
            bundle.features.take(top_dims)
        ),
    }


def _explain_by_joins(vectors: Vectors, centres: Vectors, n_terms: int) -> DataFrame:
    """Explain using joins when a document, or its distances to all centres, exceeds task memory."""
    scorer = Scorer(centres)
    other_dists_sql = (
        "transform(sq_dists, (sq_dist, number) -> IF(number = cluster, NULL, sq_dist))"
    )
    nearest_two = Lookup(
        scorer.distance_lists(vectors)
        .selectExpr("*", f"{_argmin_sql('sq_dists')} AS cluster")
        .selectExpr("*", f"{other_dists_sql} AS others")
        .selectExpr("*", f"{_argmin_sql('others')} AS runner_up")
        .selectExpr(
            "*",
            "sq_dists[cluster] AS sq_dist",
            "sq_dists[runner_up] AS runner_up_sq_dist",
        )
        .select(
            "doc_id",
            "cluster",
            "runner_up",
            *map(denoised, ["sq_dist", "runner_up_sq_dist"]),
        ),
        "doc_id",
    )
    cluster_ids = range(scorer.clusters.count())
    weights = array(
        *(
            expr(f"sum(IF(cluster = {cluster_id}, weight, 0))")
            for cluster_id in cluster_ids
        )
    )
    weights_by_feature = scorer.centres.cells.groupBy("feature").agg(
        weights.alias("in_centres")
    )
    assigned_vectors = vectors.rekey(nearest_two.join_even).keep(
        "doc_id", "cluster", "runner_up"
    )
    contrib_sql = rounded_sort_key(
        "weight * (in_centres[cluster] - in_centres[runner_up])", WEIGHT_DECIMALS
    )
    contribs = assigned_vectors.join_cells(Lookup(weights_by_feature, "feature"))
    contribs = contribs.selectExpr("doc_id", "feature", f"{contrib_sql} AS pull").where(
        "pull > 0"
    )
    top_terms = (
        top_per_group(contribs, ["doc_id"], "pull DESC, feature DESC", n_terms)
        .groupBy("doc_id")
        .agg(expr("sort_array(collect_list(struct(rank, feature))).feature AS terms"))
    )
    explanations = nearest_two.table.join(top_terms.hint("merge"), "doc_id", "left")
    return explanations.withColumn("terms", coalesce("terms", array()))


def _argmin_sql(array_column: str) -> str:
    is_min = f"value <= array_min({array_column}) * {1 + TIE_TOLERANCE}D"
    return (
        f"int(array_position(transform({array_column}, value -> {is_min}), true) - 1)"
    )

"""Executor-side k-means operations on a single block of documents."""

from typing import NamedTuple

import numpy as np

from termflock.functions.sparse import NearestCentres, nearest
from termflock.operators.blocks import Block

LABEL_SCHEMA = "doc_id bigint, segment int, cluster int, sq_dist double, dot double"
CELL_SCHEMA = "doc_id bigint, dim bigint, weight double"


class Model(NamedTuple):
    """Dense centres with one row (slot) per id in ``clusters``, which is sorted ascending.

    Segments have disjoint dimensions, so one row of ``weights`` holds that cluster id's centre for
    every segment. ``sq_norms`` is indexed by slot and segment, and is infinite for missing centres.
    """

    clusters: np.ndarray
    weights: np.ndarray
    sq_norms: np.ndarray

    @property
    def n_totals(self) -> int:
        """The number of values accumulated for this model in one iteration."""
        return self.weights.size + 2 * self.sq_norms.size

    def nearest(self, block: Block) -> NearestCentres:
        """Find each document's nearest centre within its segment."""
        return nearest(
            block.rows, self.weights, (row[block.segments] for row in self.sq_norms)
        )

    def sq_dists(self, block: Block) -> np.ndarray:
        """Return squared distances to the centres, indexed by document and slot."""
        dots = np.column_stack([block.rows.dot(centre) for centre in self.weights])
        sq_norm_sums = block.rows.sq_norms()[:, None] + self.sq_norms.T[block.segments]
        return np.maximum(sq_norm_sums - 2 * dots, 0)


def split_totals(totals: np.ndarray, models: list[Model]) -> list[tuple]:
    """Split a scan's flat ``totals`` array into views of each model's sums, sizes and errors."""
    shapes = [
        array.shape for m in models for array in (m.weights, m.sq_norms, m.sq_norms)
    ]
    views = np.split(totals, np.prod(shapes, axis=1).cumsum()[:-1])
    views = [view.reshape(shape) for view, shape in zip(views, shapes)]
    return list(zip(views[0::3], views[1::3], views[2::3]))


def add_members(block: Block, models: list[Model], totals: np.ndarray) -> None:
    """Add each document to the totals of its nearest centre in every model."""
    for model, model_totals in zip(models, split_totals(totals, models)):
        add_to_nearest(block, model, *model_totals)


def add_to_nearest(
    block: Block, model: Model, sums: np.ndarray, sizes: np.ndarray, errors: np.ndarray
) -> None:
    """Add each document to its nearest centre's totals. The output arrays must be contiguous."""
    rows = block.rows
    assignments = model.nearest(block)
    cell_indices = rows.per_cell(assignments.slot * model.weights.shape[1]) + rows.dims
    np.add.at(sums.reshape(-1), cell_indices, rows.weights)
    centre_indices = assignments.slot * model.sq_norms.shape[1] + block.segments
    np.add.at(sizes.reshape(-1), centre_indices, 1.0)
    np.add.at(errors.reshape(-1), centre_indices, assignments.sq_dist)


def add_moves(block: Block, models: list[Model], totals: np.ndarray) -> None:
    """Increment ``totals`` by the number of documents that the two models assign differently."""
    before, after = (model.nearest(block).slot for model in models)
    totals += np.count_nonzero(before != after)


def label(block: Block, model: Model) -> dict:
    """Assign each document to its nearest centre and return the ``LABEL_SCHEMA`` columns."""
    assignments = model.nearest(block)
    return {
        "doc_id": block.doc_ids,
        "segment": block.segments,
        "cluster": model.clusters[assignments.slot],
        "sq_dist": assignments.sq_dist,
        "dot": assignments.dot,
    }


def cells_of(block: Block, doc_ids: np.ndarray) -> dict:
    """Return the ``CELL_SCHEMA`` columns for the given documents."""
    doc_ids, _, rows = block.take(np.isin(block.doc_ids, doc_ids))
    return {"doc_id": rows.per_cell(doc_ids), "dim": rows.dims, "weight": rows.weights}


def regroup(block: Block, plan: tuple[Model, np.ndarray, int]) -> Block:
    """Reassign documents to their nearest centre's target segment, dropping those mapped to -1."""
    model, next_segments, dims_per_segment = plan
    targets = next_segments[model.nearest(block).slot, block.segments]
    doc_ids, segments, rows = block._replace(segments=targets).take(targets >= 0)
    dims = rows.per_cell(segments * dims_per_segment) + rows.dims % dims_per_segment
    return Block(doc_ids, segments, rows.renumber(dims))

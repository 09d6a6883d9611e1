"""Vectorised arithmetic on batches of sparse vectors within a task."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from termflock.functions.numeric import TIE_TOLERANCE


class RaggedLayout:
    """Variable-length rows in a flat array, where row ``i`` spans the next ``lengths[i]`` cells."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths
        self._filled = lengths > 0
        self._starts = (np.cumsum(lengths) - lengths)[self._filled]

    def __len__(self) -> int:
        return len(self.lengths)

    def per_cell(self, row_values: np.ndarray) -> np.ndarray:
        """Repeat each row's value for every cell in that row."""
        return np.repeat(row_values, self.lengths)

    def row_sums(self, cell_values: np.ndarray) -> np.ndarray:
        """Sum the cell values in each row."""
        sums = np.zeros(len(self), cell_values.dtype)
        sums[self._filled] = np.add.reduceat(cell_values, self._starts)
        return sums

    def lists(self, values: np.ndarray | pa.Array) -> pa.ListArray:
        """Convert flat cell values to an Arrow column with one list per row."""
        return pa.ListArray.from_arrays(
            np.append(0, self.lengths).cumsum(dtype=np.int32), values
        )


class SparseRows(RaggedLayout):
    """Vectors in compressed sparse row (CSR) form; each cell has a dimension and a weight."""

    def __init__(self, lengths: np.ndarray, dims: np.ndarray, weights: np.ndarray):
        super().__init__(lengths)
        self.dims = dims.astype(np.intp, copy=False)
        self.weights = weights

    def dot(self, dense: np.ndarray) -> np.ndarray:
        """Return each row's dot product with a dense vector."""
        return self.row_sums(dense.take(self.dims) * self.weights)

    def sq_norms(self) -> np.ndarray:
        """Return each row's squared L2 norm."""
        return self.row_sums(self.weights * self.weights)

    def scale_to_unit(self) -> None:
        """L2-normalize each row in place; zero rows are unchanged."""
        norms = np.sqrt(self.sq_norms())
        self.weights /= self.per_cell(np.where(norms > 0, norms, 1))

    def renumber(self, dims: np.ndarray) -> SparseRows:
        """Remap cells to ``dims``, dropping those whose new dimension is negative."""
        valid = dims >= 0
        if valid.all():
            return SparseRows(self.lengths, dims, self.weights)
        return SparseRows(
            self.row_sums(valid.astype(np.intp)), dims[valid], self.weights[valid]
        )

    def take(self, row_mask: np.ndarray) -> SparseRows:
        """Return the rows where ``row_mask`` is true."""
        cell_mask = self.per_cell(row_mask)
        return SparseRows(
            self.lengths[row_mask], self.dims[cell_mask], self.weights[cell_mask]
        )


def count_items(lists: pa.ListArray) -> tuple[SparseRows, pa.Array]:
    """Count the items in each list. Dimensions index into the returned array of distinct items."""
    encoded = lists.flatten().dictionary_encode()
    row_indices = pc.list_parent_indices(lists).to_numpy()
    pairs, counts = np.unique(
        row_indices << 32 | encoded.indices.to_numpy(), return_counts=True
    )
    lengths = np.bincount(pairs >> 32, minlength=len(lists))
    return (
        SparseRows(lengths, pairs & (2**32 - 1), counts.astype(float)),
        encoded.dictionary,
    )


def read_cells(vectors: pa.StructArray) -> tuple[SparseRows, pa.Array]:
    """Convert feature and weight lists to sparse rows and a dictionary, as :func:`count_items`."""
    features, weights = vectors.flatten()
    encoded = features.flatten().dictionary_encode()
    arrays = (features.value_lengths(), encoded.indices, weights.flatten())
    return SparseRows(*(array.to_numpy() for array in arrays)), encoded.dictionary


def write_cells(rows: SparseRows, features: pa.Array) -> pa.StructArray:
    """Invert :func:`read_cells`, sorting each row's features in ascending order."""
    row_indices = rows.per_cell(np.arange(len(rows)))
    order = np.argsort(row_indices << 32 | rank_values(features)[rows.dims])
    columns = (features.take(rows.dims[order]), rows.weights[order])
    return pa.StructArray.from_arrays(
        [rows.lists(c) for c in columns], ["features", "weights"]
    )


def rank_values(distinct_values: pa.Array) -> np.ndarray:
    """Return each value's zero-based ascending rank; strings compare by code point."""
    return np.argsort(pc.sort_indices(distinct_values).to_numpy())


def find_positions(targets: pa.Array, values: pa.Array) -> np.ndarray:
    """Return the index of each target in ``values``, or -1 if it is missing.

    ``targets`` must be distinct and is expected to be much smaller than ``values``.
    """
    matches = pc.index_in(values, value_set=targets).fill_null(len(targets)).to_numpy()
    positions = np.full(len(targets) + 1, -1)
    positions[matches] = np.arange(len(values))
    return positions[:-1]


def feature_hashes(features: pa.Array, seed: int, n: int) -> np.ndarray:
    """Return ``n`` rows of 64-bit hashes, each determined only by the seed, row and feature."""
    salts = np.random.default_rng(abs(seed)).integers(
        2**63, size=(n, 1), dtype=np.uint64
    )
    salted = pd.util.hash_array(features.to_numpy(False), categorize=False) ^ salts
    return pd.util.hash_array(salted.ravel()).reshape(salted.shape)


def feature_noise(features: pa.Array, seed: int, n: int) -> np.ndarray:
    """Scale :func:`feature_hashes` to pseudorandom values in [-1, 1], reproducible in any task."""
    return feature_hashes(features, seed, n).view(np.int64) / 2.0**63


class NearestCentres(NamedTuple):
    """Each row's nearest centre index, with the corresponding squared distance and dot product."""

    slot: np.ndarray
    sq_dist: np.ndarray
    dot: np.ndarray


def nearest(
    rows: SparseRows, centres: Iterable[np.ndarray], sq_norms: Iterable
) -> NearestCentres:
    """Find each row's nearest centre, breaking ties by lowest index.

    ``sq_norms`` gives each centre's squared norm, as a scalar or as one value per row. An infinite
    norm excludes the centre for that row.
    """
    row_sq_norms = rows.sq_norms()
    best_index = np.zeros(len(rows), np.intp)
    best_score = np.full(len(rows), np.inf)
    best_dot = np.zeros(len(rows))
    for index, (centre, sq_norm) in enumerate(zip(centres, sq_norms)):
        dot = rows.dot(centre)
        score = sq_norm - 2 * dot
        is_closer = score + TIE_TOLERANCE * (row_sq_norms + sq_norm) < best_score
        np.copyto(best_index, index, where=is_closer)
        np.copyto(best_score, score, where=is_closer)
        np.copyto(best_dot, dot, where=is_closer)
    return NearestCentres(
        best_index, np.maximum(row_sq_norms + best_score, 0), best_dot
    )


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert the rows of a dense matrix to an Arrow list column."""
    return RaggedLayout(np.full(len(matrix), matrix.shape[1])).lists(matrix.ravel())

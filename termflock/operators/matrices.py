"""Convert between tables of centres and dense matrices that are small enough to broadcast."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from termflock.functions.numeric import NOISE_FLOOR
from termflock.functions.sparse import RaggedLayout, find_positions
from termflock.operators.vectors import Vectors
from termflock.plans.joins import Lookup, get_broadcast_limit, get_collect_limit
from termflock.plans.layout import create_local_df, merge_batches
from termflock.plans.shipping import share

CELLS_PER_ROW = 2**16
FETCH_BYTES = 16 * 2**20


def store_centres(centres: Vectors) -> Lookup:
    """Materialise centres in their :meth:`Vectors.padded` form and measure their size."""
    keys = [*centres.segment, "cluster"]
    padded = centres.padded().select(*keys, "feature", "weight")
    return Lookup(padded, *keys, "feature", as_parquet=True)


def segments_of(table: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Return the ``segment`` column, or zeros if the column is missing."""
    if "segment" in table.column_names:
        return table["segment"].to_numpy()
    return np.zeros(len(table), np.int32)


def keep_top_weights(matrix: np.ndarray, n: int) -> np.ndarray:
    """Zero all but the ``n`` largest entries in each row, keeping ties within ``NOISE_FLOOR``."""
    if n >= matrix.shape[1]:
        return matrix
    threshold = np.partition(matrix, -n)[:, [-n]]
    return np.where(matrix >= threshold - NOISE_FLOOR, matrix, 0)


@dataclass(frozen=True)
class DimensionIndex:
    """Maps (segment, feature) pairs to dimension indices; segments never share a dimension.

    Dimension ``d`` represents ``features[codes[d] % len(features)]`` in segment
    ``codes[d] // len(features)``. ``codes`` is sorted ascending.
    """

    features: pa.Array
    codes: np.ndarray
    n_segments: int

    @classmethod
    def if_small(cls, k: int, *lookups: Lookup) -> DimensionIndex | None:
        """Index the features in ``lookups``, unless ``k`` dense vectors are too big to broadcast."""
        if not all(lookup.small for lookup in lookups):
            return None
        tables = [lookup.local for lookup in lookups]
        features = pa.concat_arrays(
            [table["feature"].combine_chunks() for table in tables]
        )
        segments = np.concatenate([segments_of(table) for table in tables]).astype(
            np.int64
        )
        encoded = features.dictionary_encode()
        indices = encoded.indices.fill_null(-1).to_numpy()
        codes = np.sort(
            pc.unique((segments * len(encoded.dictionary) + indices)[indices >= 0])
        )
        n_segments = int(segments.max(initial=0)) + 1
        if 8 * k * (len(codes) + n_segments) > get_broadcast_limit(
            lookups[0].table.sparkSession
        ):
            return None
        return cls(encoded.dictionary, codes, n_segments)

    @classmethod
    def if_collectable(
        cls, k: int, k_per_pass: int, features: Lookup, *initial_centres: Lookup
    ) -> DimensionIndex | None:
        """Like :meth:`if_small`, unless ``k_per_pass`` dense vectors exceed the collect limit."""
        max_cells = get_collect_limit(features.table.sparkSession) // 8
        if (
            max(
                [
                    k_per_pass * features.n_rows,
                    *(init.n_rows for init in initial_centres),
                ]
            )
            > max_cells
        ):
            return None
        dims = cls.if_small(k, features, *initial_centres)
        return (
            dims if dims is not None and k_per_pass * len(dims) <= max_cells else None
        )

    def __len__(self) -> int:
        return len(self.codes)

    @property
    def by_segment(self) -> RaggedLayout:
        """The contiguous range of dimensions for each segment."""
        boundaries = np.arange(self.n_segments + 1) * len(self.features)
        return RaggedLayout(np.diff(np.searchsorted(self.codes, boundaries)))

    def repeated(self, n_segments: int) -> DimensionIndex:
        """Return an index containing every feature in each of ``n_segments`` segments."""
        return DimensionIndex(
            self.features, np.arange(n_segments * len(self.features)), n_segments
        )

    def find(
        self, dictionary: pa.Array, indices: np.ndarray, segments: np.ndarray
    ) -> np.ndarray:
        """Map each feature ``dictionary[indices]`` to its dimension in its segment; -1 if unknown."""
        feature_indices = find_positions(dictionary, self.features)[indices]
        if self.n_segments == 1:
            return feature_indices
        codes = segments.astype(np.int64) * len(self.features) + feature_indices
        return np.where(feature_indices < 0, -1, np.searchsorted(self.codes, codes))

    def to_matrix(self, centres: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Convert a table of centres to sorted cluster ids and a weight matrix with a row per id."""
        clusters = np.unique(centres["cluster"].to_numpy())
        cells = centres.filter(centres["feature"].is_valid())
        matrix = np.zeros((len(clusters), len(self)))
        matrix.put(self._places(clusters, cells), cells["weight"].to_numpy())
        return clusters, matrix

    def fetch_matrix(self, centres: Vectors) -> tuple[np.ndarray, np.ndarray]:
        """Like :meth:`to_matrix`, for centres that fit on the driver as a matrix but not as cells."""
        clusters = np.unique(centres.rows.toArrow()["cluster"].to_numpy())
        shared_index = share(centres.rows.sparkSession, self)

        def serialise_cells(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in merge_batches(batches, FETCH_BYTES):
                indices = shared_index.value._places(clusters, pa.table(batch))
                weights = batch["weight"].to_numpy()
                yield pa.record_batch(
                    {"at": [indices.tobytes()], "weights": [weights.tobytes()]}
                )

        matrix = np.zeros((len(clusters), len(self)))
        for row in centres.cells.mapInArrow(
            serialise_cells, "at binary, weights binary"
        ).toLocalIterator():
            matrix.put(np.frombuffer(row.at, np.int64), np.frombuffer(row.weights))
        return clusters, matrix

    def _places(self, clusters: np.ndarray, cells: pa.Table) -> np.ndarray:
        encoded = cells["feature"].combine_chunks().dictionary_encode()
        dims = self.find(
            encoded.dictionary, encoded.indices.to_numpy(), segments_of(cells)
        )
        return np.searchsorted(clusters, cells["cluster"]) * len(self) + dims

    def to_cells(
        self, spark: SparkSession, clusters: np.ndarray, matrix: np.ndarray
    ) -> DataFrame:
        """Return a matrix's non-zero entries, keyed by ``segment``, ``cluster`` and ``feature``."""
        slots, dims = np.nonzero(matrix)
        segments, feature_indices = np.divmod(self.codes[dims], len(self.features))
        columns = {
            "segment": segments.astype(np.int32),
            "cluster": clusters[slots],
            "feature": self.features.take(feature_indices),
            "weight": matrix[slots, dims],
        }
        # Sending a few rows of long arrays to the executors is much faster than one row per entry.
        layout = RaggedLayout(
            np.diff(np.arange(0, len(dims), CELLS_PER_ROW), append=len(dims))
        )
        array_columns = {name: layout.lists(values) for name, values in columns.items()}
        return create_local_df(spark, **array_columns).selectExpr(
            "inline(arrays_zip(*))"
        )

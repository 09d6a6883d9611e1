"""Two strategies for scanning a cached corpus against a centres table without a corpus shuffle."""

from collections.abc import Iterable
from typing import NamedTuple, Protocol

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from termflock.operators.distances import PANEL_WIDTH, assign
from termflock.operators.kmeans import tasks
from termflock.operators.routed_parts import Bundle
from termflock.operators.routing import RoutedBlocks, ShardedMatrix
from termflock.operators.vectors import Vectors
from termflock.plans.checkpoints import checkpoint
from termflock.plans.joins import Lookup, SkewSplit, get_broadcast_limit
from termflock.plans.layout import union_all

# Upper bounds on the measured size of one label and of one centre's squared norm.
LABEL_BYTES = 16
NORM_BYTES = 32
# Documents that would exceed this size as a single row stay distributed across tasks as cells.
MAX_ROW_BYTES = 16 * 2**20


def union_runs(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs``, adding a ``run`` column with the index of each row's source DataFrame."""
    return union_all(df.withColumn("run", lit(run)) for run, df in enumerate(dfs))


def can_use_blocks(vectors: Vectors) -> bool:
    """Return whether every document is small enough to be processed by a single task."""
    return vectors.fit_in_rows(
        min(MAX_ROW_BYTES, get_broadcast_limit(vectors.rows.sparkSession))
    )


def centre_stats_fit_in_memory(vectors: Vectors, k: int) -> bool:
    """Return whether the statistics for ``k`` centres per segment fit in one task's memory."""
    max_segment = (
        vectors.rows.selectExpr("max(segment)").first()[0] if vectors.segment else 0
    )
    return NORM_BYTES * k * ((max_segment or 0) + 1) <= get_broadcast_limit(
        vectors.rows.sparkSession
    )


class ModelMetadata(NamedTuple):
    """A :class:`tasks.Model` without its weights, which are the sums divided by ``scales``.

    ``scales`` has one row per row of the sums and one column per segment that owns matrix columns.
    """

    clusters: np.ndarray
    scales: np.ndarray
    sq_norms: np.ndarray

    def model(self, bundle: Bundle, number: int = 0) -> tasks.Model:
        """Build a model from the bundle's sums matrix at index ``number``."""
        return self.fill(bundle.matrix(len(self.scales), number), bundle.owners)

    def fill(self, sums: np.ndarray, owners: np.ndarray) -> tasks.Model:
        """Normalise ``sums`` in place and return a model that uses them as its weights."""
        for row, scales in zip(sums, self.scales):
            row /= scales[owners]
        shape = len(self.clusters), sums.size // max(len(self.clusters), 1)
        return tasks.Model(self.clusters, sums.reshape(shape), self.sq_norms)


class RoutedRun(Protocol):
    """The centres of one run, stored in the given ``rows`` of ``sums``."""

    sums: ShardedMatrix
    rows: np.ndarray
    outline: ModelMetadata


def stack_run_sums(runs: list[RoutedRun]) -> ShardedMatrix:
    """Select and stack the rows for ``runs``, which must share the same sums matrix."""
    rows = np.concatenate([run.rows for run in runs])
    return runs[0].sums.change(lambda matrix, owners: matrix.T.take(rows, axis=1).T)


class RoutedScan:
    """A scan that sends each document bundle only the centre weights for the features it uses."""

    def __init__(self, blocks: RoutedBlocks):
        self._blocks = blocks

    def close(self) -> None:
        self._blocks.close()

    def partial_sums(self, runs: list[RoutedRun]) -> DataFrame:
        """Compute per-bundle cluster sums for all runs, as input to :meth:`RoutedBlocks.merge`.

        The statistics are three equal-sized arrays: sizes, errors, and zeros for the merge to fill.
        """
        metadata = [run.outline for run in runs]
        offsets = np.cumsum([0, *(len(meta.scales) for meta in metadata)])
        spans = list(map(slice, offsets, offsets[1:]))

        def aggregate_bundle(bundle: Bundle) -> tuple[np.ndarray, np.ndarray]:
            matrix = bundle.matrix(offsets[-1])
            models = [
                meta.fill(matrix[span], bundle.owners)
                for meta, span in zip(metadata, spans)
            ]
            sums = np.zeros(matrix.shape)
            sizes, errors, _ = stats = np.zeros(
                (3, offsets[-1], metadata[0].scales.shape[1])
            )
            for block in bundle:
                for model, span in zip(models, spans):
                    tasks.add_to_nearest(
                        block, model, sums[span], sizes[span], errors[span]
                    )
            return sums, stats

        return self._blocks.partial_sums([stack_run_sums(runs)], aggregate_bundle)


class CachedVectors(Vectors):
    """Vectors whose cells are cached once per join key: feature and document id."""

    def __init__(self, vectors: Vectors, k: int):
        stored = vectors.store()
        super().__init__(stored.rows, stored.cells)
        feature_keys = [*self.segment, "feature"]
        panel_bytes = 8 + 8 * min(k, PANEL_WIDTH)
        self.by_feature = SkewSplit.of(self.cells, feature_keys, panel_bytes).persist()
        self.by_document = SkewSplit.of(self.cells, ["doc_id"], LABEL_BYTES).persist()

    def join_cells(self, lookup: Lookup, how: str = "inner") -> DataFrame:
        cached_cells = self.by_feature if "feature" in lookup.on else self.by_document
        return cached_cells.join(lookup.table, how)


class JoinScan:
    """A scan that uses regular joins on the cells. Slower, but supports documents of any size."""

    def __init__(self, vectors: Vectors, k: int, spherical: bool):
        self.vectors = CachedVectors(vectors, k)
        self._spherical = spherical

    def close(self) -> None:
        self.vectors.by_feature.unpersist()
        self.vectors.by_document.unpersist()

    def labels(self, centres: Vectors) -> DataFrame:
        """Return each ``doc_id`` with its nearest ``cluster``, ``sq_dist`` and ``dot``."""
        return assign(self.vectors, centres, by_dot=self._spherical)

    def partial_sums(self, runs: list[Vectors]) -> DataFrame:
        """Return rows that sum to the members' total ``weight`` per ``run``, centre and ``feature``.

        Rows with a null feature sum to the centre's ``size`` and ``error``.
        """
        return union_runs(map(self._member_sums, runs))

    def _member_sums(self, centres: Vectors) -> DataFrame:
        labels = checkpoint(self.labels(centres))
        cells = self.vectors.join_cells(
            Lookup(labels.select("doc_id", "cluster"), "doc_id")
        )
        stats = labels.selectExpr(*centres.keys, "1L AS size", "sq_dist AS error")
        return cells.unionByName(stats, allowMissingColumns=True)

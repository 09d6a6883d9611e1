"""K-means backend for centres that are small enough to collect and broadcast on every pass.

Each pass is a single scan: every task assigns its documents and accumulates per-cluster sums.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from termflock.functions.sparse import feature_noise
from termflock.operators.blocks import Blocks
from termflock.operators.kmeans import tasks
from termflock.operators.kmeans.protocol import (
    SPLIT_PERTURBATION,
    StepResult,
    count_relabelled,
)
from termflock.operators.matrices import DimensionIndex, keep_top_weights, segments_of
from termflock.operators.vectors import Vectors
from termflock.plans.joins import Lookup, get_broadcast_limit, get_collect_limit
from termflock.plans.layout import create_local_df


@dataclass(frozen=True, eq=False)
class BlockSpace:
    """Cached vector blocks and their dimension index."""

    blocks: Blocks
    dims: DimensionIndex
    segment: list[str]
    spherical: bool

    def close(self) -> None:
        self.blocks.close()

    @property
    def max_splits(self) -> int:
        max_bytes = min(
            get_broadcast_limit(self.blocks.spark), get_collect_limit(self.blocks.spark)
        )
        return max(max_bytes // (16 * (len(self.dims.features) + 1)), 1)

    def origin(self) -> BlockCentres:
        weights = np.zeros((1, len(self.dims)))
        return BlockCentres(self, np.zeros(1, np.int32), np.ones((1, 1), bool), weights)

    def seed(self, seed_docs: DataFrame, n_runs: int) -> list[BlockCentres]:
        seed_table = seed_docs.toArrow()
        cells = self.blocks.map(
            seed_table["doc_id"].to_numpy(), tasks.cells_of, tasks.CELL_SCHEMA
        ).toArrow()
        return [
            self._seed(seed_table.filter(pc.field("run") == run), cells)
            for run in range(n_runs)
        ]

    def _seed(self, seed_table: pa.Table, cells: pa.Table) -> BlockCentres:
        clusters = np.unique(seed_table["cluster"].to_numpy())
        cells = cells.join(seed_table, "doc_id", join_type="inner")
        weights = np.zeros((len(clusters), len(self.dims)))
        weights[np.searchsorted(clusters, cells["cluster"]), cells["dim"]] = cells[
            "weight"
        ]
        return self._centres(seed_table, clusters, weights)

    def place(self, stored_centres: Lookup) -> BlockCentres:
        return self._centres(
            stored_centres.local, *self.dims.to_matrix(stored_centres.local)
        )

    def _centres(
        self, centre_table: pa.Table, clusters: np.ndarray, weights: np.ndarray
    ) -> BlockCentres:
        present = np.zeros((len(clusters), self.dims.n_segments), bool)
        present[
            np.searchsorted(clusters, centre_table["cluster"]),
            segments_of(centre_table),
        ] = True
        return BlockCentres(self, clusters.astype(np.int32), present, weights)

    def step(self, runs: list[BlockCentres]) -> list[StepResult]:
        """Advance all runs in one scan, or in batches if they exceed the broadcast limit."""
        n_bytes = sum(run.weights.nbytes for run in runs)
        if len(runs) > 1 and n_bytes > get_broadcast_limit(self.blocks.spark):
            mid = len(runs) // 2
            return self.step(runs[:mid]) + self.step(runs[mid:])
        models = [run.model for run in runs]
        totals = self.blocks.sum(
            models, tasks.add_members, sum(m.n_totals for m in models)
        )
        return [
            run.move(*run_totals)
            for run, run_totals in zip(runs, tasks.split_totals(totals, models))
        ]


@dataclass(frozen=True, eq=False)
class BlockCentres:
    """Dense centres as in :class:`tasks.Model`; ``present`` marks which exist in each segment."""

    space: BlockSpace
    clusters: np.ndarray
    present: np.ndarray
    weights: np.ndarray

    def _sq_norms(self, weights: np.ndarray) -> np.ndarray:
        by_segment = self.space.dims.by_segment
        return np.reshape(
            [by_segment.row_sums(row * row) for row in weights], self.present.shape
        )

    @cached_property
    def model(self) -> tasks.Model:
        """The model that tasks use to assign documents to clusters."""
        # Among centres with equal norms, the nearest is the one with the largest dot product.
        sq_norms = 1.0 if self.space.spherical else self._sq_norms(self.weights)
        return tasks.Model(
            self.clusters, self.weights, np.where(self.present, sq_norms, np.inf)
        )

    def move(
        self, sums: np.ndarray, sizes: np.ndarray, errors: np.ndarray
    ) -> StepResult:
        """Update the centres from the aggregated totals of a pass.

        A centre is unchanged if its cluster is empty or, in spherical mode, sums to zero.
        """
        scales = np.sqrt(self._sq_norms(sums)) if self.space.spherical else sizes
        scales = np.repeat(scales, self.space.dims.by_segment.lengths, axis=1)
        weights = np.divide(sums, scales, out=self.weights.copy(), where=scales > 0)
        cluster_sizes = sizes[self.present].astype(np.int64)
        return StepResult(
            centres=BlockCentres(self.space, self.clusters, self.present, weights),
            totals=partial(self._rows, size=cluster_sizes, error=errors[self.present]),
            sizes=lambda: cluster_sizes,
            wssse=float(errors.sum()),
            sizes_key=sizes.tobytes(),
        )

    def _rows(self, **columns: np.ndarray) -> DataFrame:
        cluster_indices, segments = np.nonzero(self.present)
        keys = {name: segments.astype(np.int32) for name in self.space.segment}
        return create_local_df(
            self.space.blocks.spark,
            **keys,
            cluster=self.clusters[cluster_indices],
            **columns,
        )

    def vectors(self, heaviest: int | None = None) -> Vectors:
        weights = keep_top_weights(self.weights, heaviest) if heaviest else self.weights
        cells = self.space.dims.to_cells(
            self.space.blocks.spark, self.clusters, weights
        )
        rows = self._rows()
        return Vectors(rows, cells.select(*rows.columns, "feature", "weight"))

    def assignments(self) -> DataFrame:
        labels = self.space.blocks.map(self.model, tasks.label, tasks.LABEL_SCHEMA)
        return labels if self.space.segment else labels.drop("segment")

    def count_moves(self, previous: BlockCentres) -> int:
        if len(self.clusters) <= 1:
            return 0
        if 2 * self.weights.nbytes > get_broadcast_limit(self.space.blocks.spark):
            return count_relabelled(previous, self)
        return int(
            self.space.blocks.sum([previous.model, self.model], tasks.add_moves, 1)[0]
        )

    def split(
        self, means: BlockCentres, parents: list[tuple[int, int]], seed: int
    ) -> BlockCentres:
        # Every segment gets a dimension for every feature, so blocks are reindexed in place.
        space = self.space
        n_features = len(space.dims.features)
        segments, clusters = np.array(parents).T
        cluster_indices = np.searchsorted(self.clusters, clusters)
        segment_mapping = np.full(self.present.shape, -1)
        segment_mapping[cluster_indices, segments] = np.arange(len(parents))
        blocks = space.blocks.rewrite(
            (self.model, segment_mapping, n_features), tasks.regroup
        )
        parent_means = means.weights.reshape(*self.present.shape, n_features)[
            cluster_indices, segments
        ]
        offset = (
            SPLIT_PERTURBATION
            * parent_means
            * feature_noise(space.dims.features, seed, 1)
        )
        return BlockCentres(
            BlockSpace(
                blocks, space.dims.repeated(len(parents)), ["segment"], space.spherical
            ),
            clusters=np.arange(2, dtype=np.int32),
            present=np.ones((2, len(parents)), bool),
            weights=np.stack(
                [(parent_means - offset).ravel(), (parent_means + offset).ravel()]
            ),
        )

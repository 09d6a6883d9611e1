"""K-means iterations for large centres, which are kept sharded on the executors.

Only each centre's size, error and norm are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termflock.functions.sparse import feature_noise
from termflock.operators.blocks import Block
from termflock.operators.kmeans import tasks
from termflock.operators.kmeans.protocol import SPLIT_PERTURBATION, StepResult
from termflock.operators.kmeans.table_scans import (
    ModelMetadata,
    RoutedScan,
    stack_run_sums,
)
from termflock.operators.kmeans.table_space import TableSpace
from termflock.operators.matrices import keep_top_weights, segments_of
from termflock.operators.routed_parts import Bundle
from termflock.operators.routing import RoutedBlocks, ShardedMatrix
from termflock.operators.vectors import Vectors
from termflock.plans.checkpoints import scratch_table
from termflock.plans.joins import Lookup
from termflock.plans.layout import create_local_df


class RoutedSpace(TableSpace):
    """A corpus packed into bundles, sized for a total of ``k`` centres per segment across runs.

    Segments created by a split share the same bundles as ``n_lanes`` lanes. Each cluster occupies
    one matrix row per lane, or a single row if there has been no split.
    """

    def __init__(
        self,
        blocks: RoutedBlocks,
        k: int,
        segment: list[str],
        spherical: bool,
        n_lanes: int = 1,
    ):
        super().__init__(RoutedScan(blocks), spherical)
        self.blocks = blocks
        self.k = k
        self.segment = segment
        self.n_lanes = n_lanes
        self.n_segments = n_lanes * blocks.n_segments
        self.max_splits = max(k // 2, 1)

    @classmethod
    def pack(
        cls, vectors: Vectors, k: int, *initial_centres: Lookup, spherical: bool = False
    ) -> RoutedSpace:
        """Cache documents of bounded size, also indexing the features of ``initial_centres``."""
        vectors = vectors.keep("doc_id", "segment")
        blocks = RoutedBlocks(
            vectors, k, *(init.table for init in initial_centres), sparse=True
        )
        return cls(blocks, k, vectors.segment, spherical)

    def origin(self) -> RoutedCentres:
        clusters = np.zeros(1, np.int32)
        sums = self.blocks.from_features(
            lambda features: np.zeros((1, len(features)))
        ).store()
        return self.centres_at(sums, clusters, np.ones((1, 1), bool))

    def seed(self, seeds_df: DataFrame, n_runs: int) -> list[RoutedCentres]:
        seeds, runs, doc_slots, n_slots = seeds_df.toArrow(), [], [], 0
        for run in range(n_runs):
            run_seeds = seeds.filter(pc.field("run") == run)
            clusters, present = self._listed(run_seeds)
            slots = n_slots + np.searchsorted(clusters, run_seeds["cluster"].to_numpy())
            doc_slots.append(
                pa.table(
                    {"doc_id": run_seeds["doc_id"].cast(pa.int64()), "slot": slots}
                )
            )
            runs.append(
                (clusters, present, slice(n_slots, n_slots := n_slots + len(clusters)))
            )
        doc_slots, n_lanes, shape = (
            pa.concat_tables(doc_slots),
            self.n_lanes,
            (n_slots, self.n_segments),
        )

        def copy_seed_vectors(bundle: Bundle) -> tuple:
            matrix = np.zeros((n_slots, n_lanes * len(bundle.owners)))
            for block in bundle:
                if len(
                    cells := pa.table(
                        tasks.cells_of(block, doc_slots["doc_id"].to_numpy())
                    )
                ):
                    cells = cells.join(
                        doc_slots, "doc_id", join_type="inner", use_threads=False
                    )
                    matrix[cells["slot"], cells["dim"]] = cells["weight"]
            return matrix.reshape(n_slots * n_lanes, len(bundle.owners)), np.zeros(
                shape
            )

        sums, sq_norms = self.blocks.merge(
            self.blocks.partial_sums([], copy_seed_vectors),
            n_slots * n_lanes,
            n_slots * self.n_segments,
            measure=partial(_segment_sq_norms, n_owners=self.blocks.n_segments),
            combine=lambda current, incoming: np.where(
                incoming != 0, incoming, current
            ),
        )
        sq_norms, scales = sq_norms.reshape(shape), np.ones(shape)
        return [
            RoutedCentres(
                self, clusters, present, sums, slots, scales[slots], sq_norms[slots]
            )
            for clusters, present, slots in runs
        ]

    def place(self, stored_centres: Lookup) -> RoutedCentres:
        centres = Vectors.from_padded(stored_centres.table)
        clusters, present = self._listed(centres.rows.toArrow())
        return self.centres_at(
            self.blocks.from_cells(centres.cells, clusters), clusters, present
        )

    def centres_at(
        self, matrix: ShardedMatrix, clusters: np.ndarray, present: np.ndarray
    ) -> RoutedCentres:
        """Build centres using every row of ``matrix`` as their weights."""
        sq_norms = matrix.total(
            partial(_segment_sq_norms, n_owners=self.blocks.n_segments), present.size
        )
        stats = np.ones(present.shape), sq_norms.reshape(present.shape)
        return RoutedCentres(
            self, clusters, present, matrix, slice(0, len(clusters)), *stats
        )

    def _listed(self, centre_keys: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        clusters, slots = np.unique(
            centre_keys["cluster"].to_numpy(), return_inverse=True
        )
        present = np.zeros((len(clusters), self.n_segments), bool)
        present[slots, segments_of(centre_keys)] = True
        return clusters.astype(np.int32), present

    def step(self, runs: list[RoutedCentres]) -> list[StepResult]:
        """Run one iteration, sharing a single scan between runs that were seeded together."""
        groups = groupby(runs, key=lambda run: id(run.sums))
        return [step for _, group in groups for step in self._step(list(group))]

    def _step(self, runs: list[RoutedCentres]) -> Iterator[StepResult]:
        present = np.concatenate([run.present for run in runs])
        n_rows = len(present) * self.n_lanes
        n_owners = self.blocks.n_segments

        def compute_stats(matrix: np.ndarray, owners: np.ndarray) -> np.ndarray:
            return np.append(
                np.zeros(2 * n_rows * n_owners),
                _segment_sq_norms(matrix, owners, n_owners),
            )

        partial_sums = self.scan.partial_sums(runs)
        sums, stats = self.blocks.merge(
            partial_sums, n_rows, 3 * present.size, compute_stats
        )
        sizes, errors, sq_norms = stats.reshape(3, *present.shape)
        scales = np.sqrt(sq_norms) if self.spherical else sizes
        # Keep the previous centre if its cluster is empty or, in spherical mode, sums to zero.
        if (unchanged := present & (scales == 0)).any():
            mask = unchanged.reshape(n_rows, n_owners)
            previous = stack_run_sums(runs).change(
                lambda matrix, owners: np.where(mask[:, owners], matrix, 0)
            )
            sums = self.blocks.add(sums, previous)
            sq_norms = np.where(
                unchanged, np.concatenate([run.squares for run in runs]), sq_norms
            )
        scales = np.where(
            scales > 0, scales, np.concatenate([run.scales for run in runs])
        )
        offset = 0
        for run in runs:
            slots = slice(offset, offset := offset + len(run.clusters))
            cluster_sizes = sizes[slots][run.present].astype(np.int64)
            updated = (sums, slots, scales[slots], sq_norms[slots])
            yield StepResult(
                centres=RoutedCentres(self, run.clusters, run.present, *updated),
                totals=partial(
                    run.listed, size=cluster_sizes, error=errors[slots][run.present]
                ),
                sizes=cluster_sizes.copy,
                wssse=float(errors[slots].sum()),
                sizes_key=sizes[slots].tobytes(),
            )


def _segment_sq_norms(
    matrix: np.ndarray, owners: np.ndarray, n_owners: int
) -> np.ndarray:
    """Return the squared norm of each row within each segment."""
    return np.array([np.bincount(owners, row * row, n_owners) for row in matrix], float)


@dataclass(frozen=True, eq=False)
class RoutedCentres:
    """Centres stored unnormalised in ``slots`` of ``sums``; divide by ``scales`` to get weights.

    ``present``, ``scales`` and ``squares`` (the sums' squared norms) are indexed by slot and
    segment.
    """

    space: RoutedSpace
    clusters: np.ndarray
    present: np.ndarray
    sums: ShardedMatrix
    slots: slice
    scales: np.ndarray
    squares: np.ndarray

    @property
    def rows(self) -> np.ndarray:
        """The row indices of these slots in ``sums``."""
        n_lanes = self.space.n_lanes
        return np.arange(self.slots.start * n_lanes, self.slots.stop * n_lanes)

    @property
    def outline(self) -> ModelMetadata:
        """The metadata a task needs, in addition to the sums, to assign documents to clusters."""
        sq_norms = 1.0 if self.space.spherical else self.squares / self.scales**2
        scales = self.scales.reshape(len(self.rows), self.space.blocks.n_segments)
        return ModelMetadata(
            self.clusters, scales, np.where(self.present, sq_norms, np.inf)
        )

    def listed(self, **columns: np.ndarray) -> DataFrame:
        """Return a DataFrame with one row per centre, holding its keys and the given columns."""
        slots, segments = np.nonzero(self.present)
        keys = {name: segments.astype(np.int32) for name in self.space.segment}
        return create_local_df(
            self.space.blocks.spark, **keys, cluster=self.clusters[slots], **columns
        )

    def vectors(self, heaviest: int | None = None) -> Vectors:
        return (
            self._store(heaviest)
            if heaviest and not self.space.segment
            else self._vectors
        )

    @cached_property
    def _vectors(self) -> Vectors:
        return self._store(None)

    def _store(self, heaviest: int | None) -> Vectors:
        scales = self.outline.scales
        n_lanes = self.space.n_lanes

        def compute_weights(sums: np.ndarray, owners: np.ndarray) -> np.ndarray:
            # Update each row in place to avoid copying the whole shard.
            for row, row_scales in zip(sums, scales):
                row /= row_scales[owners]
                if heaviest:
                    row[:] = keep_top_weights(row[None], heaviest)[0]
            return sums

        matrix = stack_run_sums([self]).change(compute_weights)
        cells = self.space.blocks.cells(matrix, self.clusters, n_lanes)
        rows = self.listed()
        return Vectors(
            rows, scratch_table(cells.select(*rows.columns, "feature", "weight"))
        )

    def map(
        self, func: Callable[..., dict], schema: str, named: bool = False
    ) -> DataFrame:
        """Build a lazy DataFrame of the columns ``func(block, model, bundle)`` returns per block."""
        metadata = self.outline

        def map_bundle(bundle: Bundle) -> Iterator[dict]:
            model = metadata.model(bundle)
            return (func(block, model, bundle) for block in bundle)

        return self.space.blocks.map(
            [stack_run_sums([self])], map_bundle, schema, named
        )

    @cached_property
    def _labels(self) -> DataFrame:
        labels = self.map(
            lambda block, model, _: tasks.label(block, model), tasks.LABEL_SCHEMA
        )
        return scratch_table(labels if self.space.segment else labels.drop("segment"))

    def assignments(self) -> DataFrame:
        return self._labels

    def count_moves(self, previous: RoutedCentres) -> int:
        if len(self.clusters) <= 1:
            return 0
        metadata = [previous.outline, self.outline]

        def count_reassigned(bundle: Bundle) -> list[dict]:
            models = [meta.model(bundle, index) for index, meta in enumerate(metadata)]
            n_reassigned = np.zeros(1, np.int64)
            for block in bundle:
                tasks.add_moves(block, models, n_reassigned)
            return [{"moves": n_reassigned}]

        counts = self.space.blocks.map(
            [stack_run_sums([previous]), stack_run_sums([self])],
            count_reassigned,
            "moves bigint",
        )
        return sum(row.moves for row in counts.collect())

    def split(
        self, means: RoutedCentres, parents: list[tuple[int, int]], seed: int
    ) -> RoutedCentres:
        space = self.space
        metadata = self.outline
        n_lanes = len(parents)
        segments, clusters = np.array(parents).T
        slots = np.searchsorted(self.clusters, clusters)
        lanes = np.full(self.present.shape, -1)
        lanes[slots, segments] = np.arange(n_lanes)
        rows = slots * space.n_lanes + segments
        scales = means.scales[slots, segments, None]

        def make_lane_assigner(bundle: Bundle) -> Callable[[Block], np.ndarray]:
            model = metadata.model(bundle)
            return lambda block: lanes[model.nearest(block).slot, block.segments]

        def perturb_centres(features: pa.Array, sums: np.ndarray) -> np.ndarray:
            parent_centres = sums[rows] / scales
            offset = (
                SPLIT_PERTURBATION * parent_centres * feature_noise(features, seed, 1)
            )
            return np.concatenate([parent_centres - offset, parent_centres + offset])

        weights = space.blocks.rewrite(stack_run_sums([means]), perturb_centres)
        blocks = space.blocks.with_lanes(stack_run_sums([self]), make_lane_assigner)
        child_space = RoutedSpace(
            blocks, space.k, ["segment"], space.spherical, n_lanes
        )
        return child_space.centres_at(
            weights, np.arange(2, dtype=np.int32), np.ones((2, n_lanes), bool)
        )

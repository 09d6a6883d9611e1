"""Scan documents against a model sharded by feature, so no process has to hold the full model.

The model has one column per feature. Documents are packed into bundles, and features are
hash-partitioned into shards. During a scan, each shard sends each bundle one row with the columns
that the bundle uses, and receives the bundle's partial sums the same way. A feature is shuffled
once per bundle regardless of its document frequency, so even the most common term causes no skew,
and task memory is bounded by the size of a bundle or a shard.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from copy import copy
from functools import reduce
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from termflock.functions.memory import release_freed_memory
from termflock.functions.packing import pack_matrix, unpack_matrix
from termflock.functions.sparse import matrix_to_list_array
from termflock.operators.matrices import segments_of
from termflock.operators.routed_parts import (
    BLOCK,
    FIGURES,
    LINK,
    MATRIX,
    NAMES,
    MESSAGE_SCHEMA,
    ROUTES,
    Bundle,
    Shard,
    link_shard,
    get_dimension_names,
    factorize_names,
    pack_bundles,
    build_message_batch,
    get_parts,
)
from termflock.operators.vectors import Vectors
from termflock.plans.checkpoints import checkpoint, checkpoint_with, scratch_table
from termflock.plans.joins import get_broadcast_limit

# Larger bundles spread the cost of shuffling each feature over more documents.
MAX_BUNDLE_CELLS = 24 * 2**20
MAX_BUNDLE_DIMS = 3 * 2**19
# A sparse model is cheap to shuffle but dense inside a task, so large bundles only cost memory.
SPARSE_BUNDLE_CELLS = 8 * 2**20
# Each cell needs about 50 bytes of working memory, so limit how many are processed at once.
SPARSE_PIECE_CELLS = 2**16
# The input budget per shard per scan, and the minimum input that justifies a dedicated core.
SHARD_BYTES = 48 * 2**20
MIN_SHARD_BYTES = 2 * 2**20
NAME_BYTES = 64

SHARD_SCHEMA = "target int, routes binary, matrix binary, places array<bigint>, amounts array<double>"

# Maps a shard's matrix and the segment of each of its columns to a new array.
ShardFunction = Callable[[np.ndarray, np.ndarray], np.ndarray]


class ShardedMatrix(NamedTuple):
    """A matrix stored as a table with one row per shard, with ``view`` applied on read."""

    table: DataFrame
    view: ShardFunction = lambda matrix, segments: matrix

    def change(self, func: ShardFunction) -> ShardedMatrix:
        """Return a matrix that lazily applies the column-wise ``func`` on every read."""
        view = self.view
        return ShardedMatrix(
            self.table, lambda matrix, segments: func(view(matrix, segments), segments)
        )

    def store(self) -> ShardedMatrix:
        """Materialize the table so that it no longer depends on cached data."""
        return ShardedMatrix(scratch_table(self.table), self.view)

    def total(self, func: ShardFunction, length: int) -> np.ndarray:
        """Apply ``func`` to each shard and sum the results.

        ``func`` must return ``length`` values that are additive across columns.
        """
        view = self.change(func).view

        def compute_metrics(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for _, _, metrics in _read_shards(batches, view):
                yield pa.record_batch(_build_metric_columns(metrics))

        metrics_df = self.table.mapInArrow(
            compute_metrics, "places array<bigint>, amounts array<double>"
        )
        return _sum_metrics(metrics_df, length)

    def send(self, number: int) -> DataFrame:
        """Build the messages that send each bundle its columns, under model index ``number``."""
        view = self.view

        def build_messages(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for shard_id, shard, matrix in _read_shards(batches, view):
                columns = np.ascontiguousarray(matrix.T)
                for bundle_id in shard.bundles:
                    payload = pack_matrix(
                        columns.take(shard.places(bundle_id), axis=0).T
                    )
                    yield build_message_batch(
                        [(bundle_id, MATRIX + number, shard_id, payload)]
                    )

        return self.table.select("target", "routes", "matrix").mapInArrow(
            build_messages, MESSAGE_SCHEMA
        )


class RoutedBlocks:
    """Cached document bundles, sized to receive ``width`` values for each feature they use.

    Matrices also have columns for features in ``extra_dfs`` that appear in no document.
    Set ``sparse`` if most matrix entries are zero.
    """

    def __init__(
        self, vectors: Vectors, width: int, *extra_dfs: DataFrame, sparse: bool = False
    ):
        self.spark = vectors.rows.sparkSession
        self._segment = vectors.segment
        self._feature_type = vectors.feature_type
        (table, decode), scale, self._unit = vectors.gather_unscaled()
        n_cores = self.spark.sparkContext.defaultParallelism
        max_cells = SPARSE_BUNDLE_CELLS if sparse else MAX_BUNDLE_CELLS
        self._piece_cells = SPARSE_PIECE_CELLS if sparse else MAX_BUNDLE_CELLS
        limits = max_cells, min(
            MAX_BUNDLE_DIMS, get_broadcast_limit(self.spark) // (8 * max(width, 1))
        )

        def pack_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            bundle_ids = count(TaskContext.get().partitionId(), n_cores)
            return pack_bundles(batches, decode, bundle_ids, *limits)

        schema = f"{MESSAGE_SCHEMA}, segments array<int>, features array<{self._feature_type}>"
        packed, stats = checkpoint_with(
            table.coalesce(n_cores).mapInArrow(pack_partition, schema),
            n_bundles="coalesce(max(target), 0) + 1",
            n_segments="coalesce(max(array_max(segments)), 0) + 1",
            n_uses="coalesce(sum(array_size(features)), 0)",
        )
        self._n_bundles = stats["n_bundles"]
        self.n_segments = stats["n_segments"]
        n_bytes = stats["n_uses"] * (8 * width + NAME_BYTES)
        self._n_shards = max(
            n_bytes // SHARD_BYTES, min(n_bytes // MIN_SHARD_BYTES, n_cores), 1
        )

        self._bundle_names = packed.where(f"kind = {NAMES}")
        explode_expr = "posexplode(arrays_zip(segments, features))"
        name_exprs = "col.segments AS segment", "col.features AS feature"
        uses = self._bundle_names.selectExpr("target AS bundle", "part", explode_expr)
        uses = scale(
            uses.selectExpr("bundle", "part + pos AS dim", *name_exprs, "1D AS weight")
        )
        for extra_df in extra_dfs:
            uses = _union_by_name(
                uses, self._typed(extra_df).select(*self._segment, "feature").distinct()
            )
            if self._segment:
                [max_segment] = extra_df.selectExpr("coalesce(max(segment), 0)").first()
                self.n_segments = max(self.n_segments, max_segment + 1)
        all_shards = self.spark.range(0, self._n_shards, 1, 1).selectExpr(
            "int(id) AS target"
        )
        uses = _union_by_name(self._with_shard(uses.fillna(0, "segment")), all_shards)
        linked = checkpoint(
            _apply_grouped(
                _partition_by_target(uses, self._n_shards), link_shard, schema
            )
        )

        self._shard_names = linked.where(f"kind = {NAMES}")
        packed, linked = (
            table.drop("segments", "features") for table in (packed, linked)
        )
        self._stored = packed.where(f"kind = {BLOCK}").union(
            linked.where(f"kind = {LINK}")
        )
        self._routes = linked.where(f"kind = {ROUTES}")
        self._cache(self._stored)

    def _cache(self, bundles: DataFrame) -> None:
        self._bundles = _partition_by_target(bundles, self._n_bundles).persist()
        self._shards = _partition_by_target(self._routes, self._n_shards).persist()
        # Materialize both caches so that Spark knows their partitioning and avoids another shuffle.
        self._bundles.select("target").union(self._shards.select("target")).count()

    def _typed(self, table: DataFrame) -> DataFrame:
        dtypes = {"feature": self._feature_type} | dict.fromkeys(self._segment, "int")
        return table.withColumns(
            {name: col(name).cast(dtype) for name, dtype in dtypes.items()}
        )

    def _with_shard(self, table: DataFrame) -> DataFrame:
        shard_key = ", ".join([*self._segment, "feature"])
        return table.selectExpr(
            "*", f"int(pmod(xxhash64({shard_key}), {self._n_shards})) AS target"
        )

    def close(self) -> None:
        """Unpersist the cached data. The bundles can still be read from their checkpoint."""
        self._bundles.unpersist()
        self._shards.unpersist()

    def map(
        self,
        models: Sequence[ShardedMatrix],
        func: Callable[[Bundle], Iterable],
        schema: str,
        named: bool = False,
    ) -> DataFrame:
        """Return a lazy DataFrame of the batches that ``func(bundle)`` yields for each bundle.

        Each bundle receives its columns of ``models``, plus its feature names if ``named`` is set.
        """
        options = self._unit, self._piece_cells

        def map_bundle(stored: pa.Table, received: pa.Table) -> pa.Table:
            return pa.concat_tables(
                map(pa.table, func(Bundle(stored, received, *options)))
            )

        def map_without_messages(stored: pa.Table) -> pa.Table:
            return map_bundle(stored, stored.slice(0, 0))

        messages = [model.send(model_index) for model_index, model in enumerate(models)]
        if named:
            messages.append(self._bundle_names)
        if not messages:
            return _apply_grouped(self._bundles, map_without_messages, schema)
        return _apply_cogrouped(
            self._bundles,
            _partition_by_target(reduce(_union_by_name, messages), self._n_bundles),
            map_bundle,
            schema,
        )

    def with_lanes(
        self, model: ShardedMatrix, make_assigner: Callable[[Bundle], Callable]
    ) -> RoutedBlocks:
        """Return a copy with documents assigned to lanes by ``make_assigner(bundle)(block)``."""

        def assign_lanes(bundle: Bundle) -> list[pa.RecordBatch]:
            return [build_message_batch(bundle.new_lanes(make_assigner(bundle)))]

        updated = copy(self)
        updated._cache(
            self._stored.union(
                scratch_table(self.map([model], assign_lanes, MESSAGE_SCHEMA))
            )
        )
        return updated

    def partial_sums(
        self,
        models: Sequence[ShardedMatrix],
        agg_fn: Callable[[Bundle], tuple],
        named: bool = False,
    ) -> DataFrame:
        """Build shard messages from the partial sums and metrics returned by ``agg_fn(bundle)``."""
        n_shards = self._n_shards

        def build_messages(bundle: Bundle) -> Iterator[pa.RecordBatch]:
            totals, metrics = agg_fn(bundle)
            payload = pack_matrix(np.reshape(metrics, (1, -1)))
            yield build_message_batch(
                [(bundle.number % n_shards, FIGURES, bundle.number, payload)]
            )
            yield from (build_message_batch([row]) for row in bundle.to_shards(totals))

        return self.map(models, build_messages, MESSAGE_SCHEMA, named)

    def merge(
        self,
        partial_sums: DataFrame,
        n_rows: int,
        n_figures: int,
        measure: ShardFunction | None = None,
        combine: Callable[[np.ndarray, np.ndarray], np.ndarray] = np.add,
        store: Callable[[DataFrame], DataFrame] = scratch_table,
    ) -> tuple[ShardedMatrix, np.ndarray]:
        """Combine and materialize the partial matrices, returning the result and summed metrics.

        If ``measure`` is given, its output for each merged shard is added to the metrics.
        """

        def merge_shard(stored: pa.Table, received: pa.Table) -> pa.Table:
            shard = Shard(stored["arrays"][0])
            columns = np.zeros((len(shard.owners), n_rows))
            for bundle_id, payload in get_parts(received, MATRIX).items():
                indices = shard.places(bundle_id)
                columns[indices] = combine(
                    columns.take(indices, axis=0), unpack_matrix(payload).T
                )
            metrics = (
                measure(columns.T, shard.owners).ravel()
                if measure
                else np.zeros(n_figures)
            )
            for payload in get_parts(received, FIGURES).values():
                metrics += unpack_matrix(payload)[0]
            return _rebuild_shard(stored, columns.T, metrics)

        partitioned_sums = _partition_by_target(partial_sums, self._n_shards)
        stored = store(
            _apply_cogrouped(self._shards, partitioned_sums, merge_shard, SHARD_SCHEMA)
        )
        return ShardedMatrix(stored), _sum_metrics(stored, n_figures)

    def from_features(
        self, column_fn: Callable[[pa.Array], np.ndarray]
    ) -> ShardedMatrix:
        """Build a lazy matrix by calling ``column_fn(features)`` on each shard."""

        def build_shard(stored: pa.Table) -> pa.Table:
            return _rebuild_shard(stored, column_fn(get_dimension_names(stored)[1]))

        return ShardedMatrix(
            _apply_grouped(self._named_shards(), build_shard, SHARD_SCHEMA)
        )

    def from_cells(self, cells: DataFrame, clusters: np.ndarray) -> ShardedMatrix:
        """Materialize ``cells`` as a matrix with one row per cluster.

        ``cells`` must contain only known features, and ``clusters`` must be in ascending order.
        """

        def build_shard(stored: pa.Table, cells: pa.Table) -> pa.Table:
            segments, features = get_dimension_names(stored)
            dims, _, _ = factorize_names(
                np.append(segments, segments_of(cells)),
                pa.concat_arrays([features, *cells["feature"].chunks]),
            )
            matrix = np.zeros((len(clusters), len(features)))
            cluster_indices = np.searchsorted(clusters, cells["cluster"].to_numpy())
            matrix[cluster_indices, dims[len(features) :]] = cells["weight"].to_numpy()
            return _rebuild_shard(stored, matrix)

        cells = _partition_by_target(
            self._with_shard(self._typed(cells)), self._n_shards
        )
        return ShardedMatrix(
            scratch_table(
                _apply_cogrouped(self._named_shards(), cells, build_shard, SHARD_SCHEMA)
            )
        )

    def add(self, first: ShardedMatrix, second: ShardedMatrix) -> ShardedMatrix:
        """Materialize the sum of two matrices."""
        views = first.view, second.view

        def add_shards(left: pa.Table, right: pa.Table) -> pa.Table:
            matrix = sum(map(_read_single_matrix, (left, right), views))
            return _build_shard_row(left["target"][0], left["routes"][0], matrix)

        tables = (
            _partition_by_target(model.table, self._n_shards)
            for model in (first, second)
        )
        return ShardedMatrix(
            scratch_table(_apply_cogrouped(*tables, add_shards, SHARD_SCHEMA))
        )

    def rewrite(
        self, model: ShardedMatrix, func: Callable[..., np.ndarray]
    ) -> ShardedMatrix:
        """Apply ``func(features, matrix)`` to each model shard and materialize the result."""
        view = model.view

        def rewrite_shard(named: pa.Table, stored: pa.Table) -> pa.Table:
            return _rebuild_shard(
                named,
                func(get_dimension_names(named)[1], _read_single_matrix(stored, view)),
            )

        stored = _partition_by_target(model.table, self._n_shards)
        return ShardedMatrix(
            scratch_table(
                _apply_cogrouped(
                    self._named_shards(), stored, rewrite_shard, SHARD_SCHEMA
                )
            )
        )

    def cells(
        self, model: ShardedMatrix, clusters: np.ndarray, n_lanes: int = 1
    ) -> DataFrame:
        """Return the non-zero entries of a matrix that has ``n_lanes`` rows per cluster."""
        view = model.view

        def extract_cells(named: pa.Table, stored: pa.Table) -> pa.Table:
            (segments, features), matrix = get_dimension_names(
                named
            ), _read_single_matrix(stored, view)
            rows, dims = np.nonzero(matrix)
            cluster_indices, lanes = np.divmod(rows.astype(np.int32), n_lanes)
            keys = {
                "segment": segments[dims] + lanes,
                "cluster": clusters[cluster_indices],
            }
            return pa.table(
                keys | {"feature": features.take(dims), "weight": matrix[rows, dims]}
            )

        schema = (
            f"segment int, cluster int, feature {self._feature_type}, weight double"
        )
        return _apply_cogrouped(
            self._named_shards(),
            _partition_by_target(model.table, self._n_shards),
            extract_cells,
            schema,
        )

    def _named_shards(self) -> DataFrame:
        return _partition_by_target(
            _union_by_name(self._shard_names, self._routes), self._n_shards
        )


def _union_by_name(table: DataFrame, other: DataFrame) -> DataFrame:
    return table.unionByName(other, allowMissingColumns=True)


def _partition_by_target(table: DataFrame, n_targets: int) -> DataFrame:
    """Repartition to one partition per ``target``, avoiding the skew of hash partitioning."""
    return table.repartitionById(n_targets, "target").sortWithinPartitions("target")


def _apply_grouped(table: DataFrame, func: Callable, schema: str) -> DataFrame:
    return table.groupBy("target").applyInArrow(
        lambda group: _run_with_cleanup(func, group), schema
    )


def _apply_cogrouped(
    left: DataFrame, right: DataFrame, func: Callable, schema: str
) -> DataFrame:
    groups = left.groupBy("target").cogroup(right.groupBy("target"))
    return groups.applyInArrow(
        lambda first, second: _run_with_cleanup(func, first, second), schema
    )


def _run_with_cleanup(func: Callable, *tables: pa.Table) -> pa.Table:
    # Workers are reused, so release freed pages to keep them out of the next task's peak memory.
    release_freed_memory()
    result = func(*tables)
    release_freed_memory()
    return result


def _read_shards(
    batches: Iterable[pa.RecordBatch], view: ShardFunction
) -> Iterator[tuple]:
    for batch in batches:
        for shard_id, routes, matrix in zip(
            batch["target"], batch["routes"], batch["matrix"]
        ):
            shard = Shard(routes)
            yield shard_id.as_py(), shard, view(unpack_matrix(matrix), shard.owners)


def _read_single_matrix(stored: pa.Table, view: ShardFunction) -> np.ndarray:
    [(_, _, matrix)] = _read_shards(stored.to_batches(), view)
    return matrix


def _rebuild_shard(
    stored: pa.Table, matrix: np.ndarray, metrics: Sequence[float] = ()
) -> pa.Table:
    return _build_shard_row(
        stored["target"][0], get_parts(stored, ROUTES)[0], matrix, metrics
    )


def _build_shard_row(
    number: pa.Scalar,
    routes: pa.Scalar,
    matrix: np.ndarray,
    metrics: Sequence[float] = (),
) -> pa.Table:
    # Store the routes alongside the matrix to avoid a join when sending it to bundles.
    columns = {"target": [number], "routes": [routes], "matrix": [pack_matrix(matrix)]}
    return pa.table(columns | _build_metric_columns(metrics))


def _build_metric_columns(metrics: Sequence[float]) -> dict:
    indices = np.flatnonzero(metrics)[None]
    return {
        "places": matrix_to_list_array(indices),
        "amounts": matrix_to_list_array(np.ravel(metrics)[indices]),
    }


def _sum_metrics(table: DataFrame, length: int) -> np.ndarray:
    exploded = table.selectExpr("inline(arrays_zip(places, amounts))")
    aggregated = (
        exploded.groupBy("places").agg(expr("sum(amounts) AS amounts")).toArrow()
    )
    totals = np.zeros(length)
    totals[aggregated["places"].to_numpy()] = aggregated["amounts"].to_numpy()
    return totals

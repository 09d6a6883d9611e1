"""Documents packed into numeric blocks, for algorithms that scan the corpus many times.

A scan broadcasts a size-checked dense model and runs a NumPy function on each block. Documents are
never shuffled, and no state kept between scans can be lost to an executor failure.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from termflock.functions.packing import narrowed, pack_arrays
from termflock.functions.sparse import SparseRows
from termflock.operators.matrices import DimensionIndex, segments_of
from termflock.operators.vectors import Vectors
from termflock.plans.checkpoints import checkpoint_with
from termflock.plans.joins import get_broadcast_limit, get_collect_limit
from termflock.plans.shipping import share

# Blocks are serialized as raw bytes, so the JVM passes them through without decoding the elements.
BLOCK_SCHEMA = "arrays binary"

SLICE_SCHEMA = "slice int, positions binary, amounts binary"
SLICE_LENGTH = 2**16
BYTES_PER_SUM = 10
MIN_BYTES_PER_TASK = 3 * 2**20
FAN_IN = 64
# Merging adds a stage, which pays off once the partial sums are this many times the collect limit.
MAX_UNMERGED_MODELS = 4


class Block(NamedTuple):
    """The ids, segments and vectors of a batch of a few thousand documents."""

    doc_ids: np.ndarray
    segments: np.ndarray
    rows: SparseRows

    def take(self, mask: np.ndarray) -> Block:
        """Return the documents for which ``mask`` is true."""
        return Block(self.doc_ids[mask], self.segments[mask], self.rows.take(mask))


class Blocks:
    """A checkpointed table with one :class:`Block` per row, cached until it is closed."""

    def __init__(self, table: DataFrame):
        self.spark = table.sparkSession
        self._table, metrics = checkpoint_with(
            table, n_bytes="coalesce(sum(length(arrays)), 0)"
        )
        # Each task returns partial sums as large as the model, so limit the task count by data size.
        n_cores = self.spark.sparkContext.defaultParallelism
        self._n_tasks = min(2 + metrics["n_bytes"] // MIN_BYTES_PER_TASK, n_cores)
        self._per_task = self._table.persist().coalesce(self._n_tasks)

    @classmethod
    def pack(cls, vectors: Vectors, dims: DimensionIndex) -> Blocks:
        """Pack documents into blocks, mapping their features to the indices in ``dims``."""
        table, decode = vectors.keep("doc_id", "segment").gather()
        broadcast_dims = share(table.sparkSession, dims)

        def pack_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            find_dims = broadcast_dims.value.find
            for batch in batches:
                rows, features = decode(batch["vector"])
                segments = segments_of(batch)
                rows = rows.renumber(
                    find_dims(features, rows.dims, rows.per_cell(segments))
                )
                block = Block(batch["doc_id"].to_numpy(), segments, rows)
                yield pa.record_batch(encode_block(block))

        return cls(table.mapInArrow(pack_batches, BLOCK_SCHEMA))

    def close(self) -> None:
        """Unpersist the table. The blocks can still be read from their checkpoint."""
        self._table.unpersist()

    def map(
        self, model: Any, func: Callable[[Block, Any], dict], schema: str
    ) -> DataFrame:
        """Return a lazy DataFrame of the columns that ``func(block, model)`` produces per block."""
        broadcast_model = share(self.spark, model)

        def map_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in decode_blocks(batches):
                yield pa.record_batch(func(block, broadcast_model.value))

        return self._table.mapInArrow(map_blocks, schema)

    def rewrite(self, model: Any, transform: Callable[[Block, Any], Block]) -> Blocks:
        """Return a new table with ``transform(block, model)`` applied to each block."""
        return Blocks(
            self.map(model, lambda *args: encode_block(transform(*args)), BLOCK_SCHEMA)
        )

    def sum(
        self,
        model: Any,
        accumulate: Callable[[Block, Any, np.ndarray], None],
        length: int,
    ) -> np.ndarray:
        """Run ``accumulate(block, model, totals)`` on all blocks and return the ``length`` totals.

        Each task sums its own blocks. Executors then tree-reduce the partial sums in groups of
        ``FAN_IN`` until they are small enough to collect. Each group's slices are partitioned
        across up to ``FAN_IN`` reducers, so a reducer reads about one array's worth of data
        regardless of the number of tasks.
        """
        broadcast_model = share(self.spark, model)

        def sum_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            totals = np.zeros(length)
            for block in decode_blocks(batches):
                accumulate(block, broadcast_model.value, totals)
            yield _to_slices(totals)

        def merge_partial_sums(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            yield _to_slices(_sum_slices(batches, length))

        slices = self._per_task.mapInArrow(sum_blocks, SLICE_SCHEMA)
        n_arrays = self._n_tasks
        tasks_per_array = 1
        max_bytes = min(
            get_broadcast_limit(self.spark),
            MAX_UNMERGED_MODELS * get_collect_limit(self.spark),
        )
        while n_arrays > 1 and n_arrays * length * BYTES_PER_SUM > max_bytes:
            group_sql = f"spark_partition_id() div {tasks_per_array * FAN_IN}"
            tasks_per_array = min(FAN_IN, n_arrays, length // SLICE_LENGTH + 1)
            n_arrays = -(-n_arrays // FAN_IN)
            reducer_id = expr(
                f"int({group_sql} * {tasks_per_array} + slice % {tasks_per_array})"
            )
            partitioned = slices.withColumn("merger", reducer_id)
            partitioned = partitioned.repartitionById(
                n_arrays * tasks_per_array, "merger"
            )
            slices = partitioned.mapInArrow(merge_partial_sums, SLICE_SCHEMA)
        try:
            return _sum_slices(slices.toArrow().to_batches(), length)
        finally:
            broadcast_model.destroy()


def encode_block(block: Block) -> dict[str, list[bytes]]:
    """Serialize a block as a single-row binary column."""
    rows = block.rows
    arrays = (block.doc_ids, block.segments, rows.lengths, rows.dims, rows.weights)
    return {"arrays": [pack_arrays(*map(narrowed, arrays))]}


def decode_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[Block]:
    """Deserialize one block from each row."""
    for batch in batches:
        for value in batch["arrays"]:
            buffer = pa.BufferReader(value.as_buffer())
            doc_ids, segments, *sparse_arrays = (
                np.load(buffer).astype(dtype, copy=False)
                for dtype in (np.int64, np.int32, np.intp, np.intp, np.float64)
            )
            yield Block(doc_ids, segments, SparseRows(*sparse_arrays))


def _to_slices(totals: np.ndarray) -> pa.RecordBatch:
    slices = np.split(totals, range(SLICE_LENGTH, len(totals), SLICE_LENGTH))
    nonzero_positions = [np.flatnonzero(values != 0) for values in slices]
    return pa.record_batch(
        {
            "slice": np.arange(len(slices), dtype=np.int32),
            "positions": [
                positions.astype(np.uint16).tobytes() for positions in nonzero_positions
            ],
            "amounts": [
                values[positions].tobytes()
                for values, positions in zip(slices, nonzero_positions)
            ],
        }
    )


def _sum_slices(batches: Iterable[pa.RecordBatch], length: int) -> np.ndarray:
    totals = np.zeros(length)
    for batch in batches:
        for row in batch.to_pylist():
            view = totals[row["slice"] * SLICE_LENGTH :]
            view[np.frombuffer(row["positions"], np.uint16)] += np.frombuffer(
                row["amounts"]
            )
    return totals

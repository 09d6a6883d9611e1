"""Task-local data structures for a routed corpus: document bundles and feature shards."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import cached_property
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from termflock.functions.memory import release_freed_memory
from termflock.functions.packing import (
    compress_arrays,
    decompress_arrays,
    narrowed,
    pack_arrays,
    pack_matrix,
    unpack_arrays,
    unpack_matrix,
)
from termflock.functions.sparse import SparseRows, find_positions, rank_values
from termflock.operators.blocks import Block
from termflock.operators.matrices import segments_of

# Bundles and shards store and exchange their data as messages, partitioned by target.
MESSAGE_SCHEMA = "target int, kind int, part int, arrays binary"
BLOCK, NAMES, LINK, ROUTES, LANES, FIGURES, MATRIX = range(7)

BLOCK_BYTES = 4 * 2**20
NAMES_PER_ROW = 2**16


def build_message_batch(
    rows: Iterable[tuple], feature_type: pa.DataType | None = None
) -> pa.RecordBatch:
    """Build a record batch of ``MESSAGE_SCHEMA`` rows.

    If ``feature_type`` is given, append null ``segments`` and ``features`` columns.
    """
    fields = {
        "target": pa.int32(),
        "kind": pa.int32(),
        "part": pa.int32(),
        "arrays": pa.binary(),
    }
    rows = list(rows)
    columns = [
        pa.array([row[i] for row in rows], dtype)
        for i, dtype in enumerate(fields.values())
    ]
    batch = pa.record_batch(columns, list(fields))
    if feature_type is None:
        return batch
    batch = batch.append_column("segments", pa.nulls(len(rows), pa.list_(pa.int32())))
    return batch.append_column("features", pa.nulls(len(rows), pa.list_(feature_type)))


def _iter_name_messages(
    target: int, segments: np.ndarray, features: pa.Array
) -> Iterator:
    for start in range(0, len(features), NAMES_PER_ROW):
        batch = build_message_batch([(target, NAMES, start, None)])
        for name, values in {"segments": segments, "features": features}.items():
            values = values[start : start + NAMES_PER_ROW]
            batch = batch.append_column(
                name, pa.ListArray.from_arrays([0, len(values)], values)
            )
        yield batch


class _LazyParts(Mapping):
    """Lazy mapping of part IDs to payloads, since Arrow copies a value's bytes on access."""

    def __init__(self, arrays: pa.ChunkedArray, rows: dict[int, int]):
        self._arrays, self._rows = arrays, rows

    def __getitem__(self, part: int) -> pa.BinaryScalar:
        return self._arrays[self._rows[part]]

    def __iter__(self) -> Iterator[int]:
        return iter(self._rows)

    def __len__(self) -> int:
        return len(self._rows)


def get_parts(table: pa.Table, kind: int) -> Mapping[int, pa.BinaryScalar]:
    """Return the payloads of one message ``kind``, keyed by ``part`` in ascending order."""
    return _LazyParts(table["arrays"], _index_rows_by_part(table, kind))


def _index_rows_by_part(table: pa.Table, kind: int) -> dict[int, int]:
    headers = enumerate(zip(table["kind"].to_pylist(), table["part"].to_pylist()))
    return dict(
        sorted((part, row) for row, (row_kind, part) in headers if row_kind == kind)
    )


def get_dimension_names(table: pa.Table) -> tuple[np.ndarray, pa.Array]:
    """Return the segment and feature of each dimension listed in the ``NAMES`` messages."""
    rows = (table.slice(row, 1) for row in _index_rows_by_part(table, NAMES).values())
    messages = pa.concat_tables([table.slice(0, 0), *rows])
    segments, features = (
        messages[c].combine_chunks().flatten() for c in ("segments", "features")
    )
    return segments.to_numpy(), features


def _factorize_pairs(
    segments: np.ndarray, feature_codes: np.ndarray, features: pa.Array
) -> tuple:
    """Factorize pairs of a segment and ``features[feature_codes]``.

    Return the pair codes, followed by the segments and features of the distinct pairs.
    """
    pairs = pa.array(
        segments.astype(np.int64) << 32 | feature_codes
    ).dictionary_encode()
    return pairs.indices.to_numpy(), *_split_pairs(pairs.dictionary, features)


def _split_pairs(pairs: pa.Array, features: pa.Array) -> tuple[np.ndarray, pa.Array]:
    segments, feature_codes = np.divmod(pairs.to_numpy(), 2**32)
    return segments.astype(np.int32), features.take(feature_codes)


def factorize_names(segments: np.ndarray, features: pa.Array) -> tuple:
    """Encode (segment, feature) pairs as integers in order of first appearance.

    Return the pair codes, followed by the segments and features of the distinct pairs.
    """
    encoded = features.dictionary_encode()
    feature_codes = encoded.indices.to_numpy()
    distinct_features = encoded.dictionary
    release_freed_memory()
    if not segments.any():
        return (
            feature_codes,
            np.zeros(len(distinct_features), np.int32),
            distinct_features,
        )
    return _factorize_pairs(segments, feature_codes, distinct_features)


def _extend_dictionary(
    dictionary: pa.Array, values: pa.Array
) -> tuple[pa.Array, np.ndarray]:
    """Return ``dictionary`` with unseen ``values`` appended, and the index of each value in it.

    ``values`` must be distinct and is expected to be small.
    """
    indices = find_positions(values, dictionary)
    missing = np.flatnonzero(indices < 0)
    indices[missing] = len(dictionary) + np.arange(len(missing))
    return pa.concat_arrays([dictionary, values.take(missing)]), indices


class _IncrementalFactorizer:
    """Incremental :func:`factorize_names` that builds a hash table for one block at a time."""

    def __init__(self, feature_type: pa.DataType):
        self._features = pa.array([], feature_type)
        self._pairs = pa.array([], pa.int64())

    def add(self, segments: np.ndarray, features: pa.Array) -> np.ndarray:
        """Register distinct (segment, feature) pairs and return their codes."""
        encoded = features.dictionary_encode()
        self._features, feature_codes = _extend_dictionary(
            self._features, encoded.dictionary
        )
        pairs = (
            segments.astype(np.int64) << 32 | feature_codes[encoded.indices.to_numpy()]
        )
        self._pairs, dims = _extend_dictionary(self._pairs, pa.array(pairs))
        return dims.astype(np.int32)

    def names(self) -> tuple[np.ndarray, pa.Array]:
        """Return the segment and feature for each code."""
        return _split_pairs(self._pairs, self._features)


class _PackedBlock(NamedTuple):
    """A compressed block and the names of the dimensions it uses."""

    arrays: np.ndarray
    n_cells: int
    segments: np.ndarray
    features: pa.Array


def _pack_blocks(
    batches: Iterable[pa.RecordBatch], decode: Callable
) -> Iterator[_PackedBlock]:
    for batch in batches:
        rows_per_block = len(batch) // (batch.nbytes // BLOCK_BYTES + 1) + 1
        for start in range(0, len(batch), rows_per_block):
            yield _pack_block(batch.slice(start, rows_per_block), decode)


def _pack_block(batch: pa.RecordBatch, decode: Callable) -> _PackedBlock:
    (rows, features), segments = decode(batch["vector"]), segments_of(batch)
    dims, *names = _factorize_pairs(rows.per_cell(segments), rows.dims, features)
    # Counts and relative frequencies have low cardinality, so dictionary-encode them.
    encoded = pa.array(rows.weights).dictionary_encode()
    weights = [rows.weights]
    if len(encoded.dictionary) <= 2**16:
        weights = [encoded.dictionary.to_numpy(), encoded.indices.to_numpy()]
    arrays = (batch["doc_id"].to_numpy(), segments, rows.lengths, dims, *weights)
    return _PackedBlock(compress_arrays(*map(narrowed, arrays)), len(dims), *names)


def pack_bundles(
    batches: Iterable[pa.RecordBatch],
    decode: Callable,
    bundle_ids: Iterable[int],
    max_cells: int,
    max_dims: int,
) -> Iterator[pa.RecordBatch]:
    """Pack documents into bundles, which are groups of blocks that share a dimension index.

    Each block is yielded as soon as it is packed, so a task only keeps the bundle's distinct
    dimension names in memory.
    """
    blocks = _pack_blocks(batches, decode)
    for bundle_id, first_block in zip(bundle_ids, blocks):
        dtype = first_block.features.type
        factorizer = _IncrementalFactorizer(dtype)
        n_cells = 0
        n_dims = 0
        for part, block in enumerate(chain([first_block], blocks)):
            dim_map = factorizer.add(block.segments, block.features)
            yield build_message_batch(
                [(bundle_id, BLOCK, part, pack_arrays(dim_map, block.arrays))], dtype
            )
            n_cells = n_cells + block.n_cells
            n_dims = n_dims + len(block.features)
            if n_cells >= max_cells or n_dims >= max_dims:
                break
        yield from _iter_name_messages(bundle_id, *factorizer.names())
        release_freed_memory()


def link_shard(uses: pa.Table) -> pa.Table:
    """Index a shard's dimensions and build the routing messages for it and its bundles."""
    shard_id = uses["target"][0].as_py()
    has_feature = uses["feature"].is_valid().to_numpy()
    shard_dims, segments, features = factorize_names(
        segments_of(uses)[has_feature], uses["feature"].drop_null().combine_chunks()
    )
    bundle_ids, bundle_dims, factors = (
        uses[name].fill_null(-1).to_numpy()[has_feature]
        for name in ("bundle", "dim", "weight")
    )
    release_freed_memory()
    order = np.argsort(bundle_ids.astype(np.int64) << 32 | shard_dims)[
        np.count_nonzero(bundle_ids < 0) :
    ]
    targets, counts = np.unique(bundle_ids[order], return_counts=True)
    links, deltas = [], []
    for target, rows in zip(targets, np.split(order, counts.cumsum())):
        arrays = (
            bundle_dims[rows],
            narrowed(segments[shard_dims[rows]]),
            narrowed(factors[rows]),
        )
        links.append((target, LINK, shard_id, pack_arrays(*arrays)))
        deltas.append(narrowed(np.diff(shard_dims[rows], prepend=0)))
    routes = (shard_id, ROUTES, 0, pack_arrays(narrowed(segments), targets, *deltas))
    name_messages = _iter_name_messages(shard_id, segments, features)
    return pa.Table.from_batches(
        [build_message_batch([*links, routes], features.type), *name_messages]
    )


class Shard:
    """A partition of the dimensions, with their segments (``owners``) and the bundles using them."""

    def __init__(self, routes: pa.BinaryScalar):
        self.owners, bundle_ids, *deltas = unpack_arrays(routes)
        self._gaps = dict(zip(bundle_ids.tolist(), deltas))
        self.bundles = list(self._gaps)

    def places(self, bundle_id: int) -> np.ndarray:
        """Return the indices of the columns exchanged with a bundle."""
        return self._gaps[bundle_id].cumsum(dtype=np.intp)


def _split_by_cell_count(
    lengths: np.ndarray, n_cells: int
) -> Iterator[tuple[slice, slice]]:
    """Yield document and cell slices of about ``n_cells`` cells, without splitting a document."""
    offsets = np.append(0, lengths.cumsum())
    boundaries = np.r_[
        0, np.flatnonzero(np.diff(offsets[:-1] // n_cells)) + 1, len(lengths)
    ]
    for start, stop in zip(boundaries, boundaries[1:]):
        yield slice(start, stop), slice(offsets[start], offsets[stop])


class Bundle:
    """Blocks that share a dimension index, and the data received from shards for those dimensions.

    Blocks are unpacked one at a time, in chunks of about ``cells_per_chunk`` cells. If documents
    have been assigned to lanes, a document's lane is used as its segment, and each lane has its
    own copy of all dimensions.
    """

    def __init__(
        self, stored: pa.Table, received: pa.Table, unit: bool, cells_per_chunk: int
    ):
        self.number = stored["target"][0].as_py()
        self._received = received
        self._unit = unit
        self._piece_cells = cells_per_chunk
        self._blocks = get_parts(stored, BLOCK)
        self._lanes = get_parts(stored, LANES)
        links = {
            shard_id: unpack_arrays(link)
            for shard_id, link in get_parts(stored, LINK).items()
        }
        offsets = np.cumsum([0, *(len(link[0]) for link in links.values())])
        self._spans = dict(zip(links, map(slice, offsets, offsets[1:])))
        empty = (np.zeros(0, np.intp), np.zeros(0, np.intp), np.zeros(0))
        self._order, self.owners, self._factors = map(
            np.concatenate, zip(empty, *links.values())
        )
        # Reindex dimensions in shard order, dropping any that are not linked to a shard.
        self._dims = np.full(self._order.max(initial=0) + 2, -1)
        self._dims[self._order] = np.arange(len(self._order))

    @cached_property
    def features(self) -> pa.Array:
        """The feature of each dimension. Requires ``NAMES`` messages to have been received."""
        return get_dimension_names(self._received)[1].take(self._order)

    @cached_property
    def feature_ranks(self) -> np.ndarray:
        """The ascending sort rank of each entry in :attr:`features`."""
        return rank_values(self.features)

    def matrix(self, n_rows: int, model_index: int = 0) -> np.ndarray:
        """Assemble this bundle's columns of the received model at ``model_index``."""
        matrix = np.zeros((n_rows, len(self.owners)))
        for shard_id, payload in get_parts(
            self._received, MATRIX + model_index
        ).items():
            matrix[:, self._spans[shard_id]] = unpack_matrix(payload)
        return matrix

    def matrix_from(
        self, n_rows: int, column_fn: Callable[[pa.Array], np.ndarray]
    ) -> np.ndarray:
        """Build this bundle's matrix with ``column_fn(features)``. Requires ``NAMES`` messages."""
        matrix = np.zeros((n_rows, len(self.owners)))
        for start in range(0, len(self.owners), NAMES_PER_ROW):
            span = slice(start, start + NAMES_PER_ROW)
            matrix[:, span] = column_fn(self.features[span])
        return matrix

    def __iter__(self) -> Iterator[Block]:
        return chain.from_iterable(map(self._pieces, self._blocks))

    def _pieces(self, part: int) -> Iterator[Block]:
        dim_map, compressed = unpack_arrays(self._blocks[part])
        doc_ids, segments, lengths, block_dims, weights, *codes = decompress_arrays(
            compressed
        )
        lengths = lengths.astype(np.intp)
        weights = weights.astype(float, copy=False)
        doc_ids = doc_ids.astype(np.int64)
        segments = segments.astype(np.int32)
        if self._lanes:
            segments = unpack_arrays(self._lanes[part])[0].astype(np.int32) - 1
        dim_map = self._dims.take(dim_map, mode="clip")
        for doc_slice, cell_slice in _split_by_cell_count(lengths, self._piece_cells):
            dims = dim_map.take(block_dims[cell_slice])
            values = (
                weights.take(codes[0][cell_slice]) if codes else weights[cell_slice]
            )
            rows = SparseRows(lengths[doc_slice], dims, values).renumber(dims)
            rows.weights *= self._factors.take(rows.dims)
            if self._unit:
                rows.scale_to_unit()
            block = Block(doc_ids[doc_slice], segments[doc_slice], rows)
            yield self._in_lanes(block) if self._lanes else block

    def _in_lanes(self, block: Block) -> Block:
        doc_ids, lanes, rows = block.take(block.segments >= 0)
        rows.dims += rows.per_cell(lanes.astype(np.intp) * len(self.owners))
        return Block(doc_ids, lanes, rows)

    def new_lanes(self, assign_fn: Callable[[Block], np.ndarray]) -> Iterator[tuple]:
        """Yield lane assignment messages from ``assign_fn(block)``; -1 excludes a document."""
        for part in self._blocks:
            lanes = assigned = (
                np.concatenate([assign_fn(block) for block in self._pieces(part)]) + 1
            )
            if self._lanes:
                lanes = unpack_arrays(self._lanes[part])[0].astype(np.intp)
                lanes[lanes > 0] = assigned
            yield self.number, LANES, part, pack_arrays(narrowed(lanes))

    def to_shards(self, totals: np.ndarray) -> Iterator[tuple]:
        """Yield one message per linked shard, containing its columns of ``totals``."""
        for shard_id, span in self._spans.items():
            yield shard_id, MATRIX, self.number, pack_matrix(totals[:, span])

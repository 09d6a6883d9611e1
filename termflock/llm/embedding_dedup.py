"""Cluster near-duplicate embeddings with an exact range join on the unit sphere.

A cosine similarity of at least t corresponds to a distance of at most ``r = sqrt(2 - 2t)``. Each
vector is assigned to the Voronoi cell of its nearest pivot (``home``), and cells are joined
independently. The triangle inequality allows two optimizations:

* If two linked vectors are in different cells, the segment between them crosses the hyperplane
  bisecting their pivots, so one of them is within r / 2 of it. A vector is therefore replicated
  only to cells whose bisecting hyperplane is within that distance (``visits``).
* Vectors within half the threshold angle of their pivot form a clique, the cell's core. Its links
  are counted without pairwise comparisons, so a large cluster of near-duplicates takes linear time.

Large cells are split into slices that are compared pairwise. Tasks return link counts and a
spanning forest rather than the full edge list.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    ceil,
    col,
    count,
    explode,
    expr,
    greatest,
    lit,
    mode,
    monotonically_increasing_id,
    size,
    when,
    xxhash64,
)

from termflock.llm.components import label_components
from termflock.llm.frames import attach
from termflock.llm.kernels.arrays import to_list_array, lengths_to_offsets, pack, unpack
from termflock.llm.kernels.forest import union_components
from termflock.plans.checkpoints import scratch_table, scratch_table_with

# Memory limits, in elements: for the pivot matrix, one slice, and one cosine similarity matrix.
MAX_PIVOT_ELEMENTS = 2**21
SLICE_NUMBERS = 2**20
MAX_MATRIX_ELEMENTS = 2**20
# Minimum size for handling a core separately, since that shuffles the cell's replicas twice.
MIN_CORE_ROWS = 512
# Safety margin applied to every geometric bound, well above floating-point rounding error.
COSINE_TOLERANCE = 1e-7


def find_near_duplicate_vectors(
    vectors: DataFrame, threshold: float = 0.95, cell_rows: int = 4096
) -> DataFrame:
    """Link rows (``vec_id``, ``embedding``) whose float64 cosine similarity is at least ``threshold``.

    Returns one row per input row: ``vec_id``, ``n_links`` to other rows, ``component_id`` (the
    minimum id in its connected component) and ``kept`` (whether that id equals ``vec_id``). About
    one pivot is chosen per ``cell_rows`` vectors; this setting affects only performance.

    Null, empty and zero vectors, and vectors with a null or non-finite element, have no links.
    Vectors of different lengths are never linked. Duplicate rows are linked to each other. A row
    with a null id is linked normally, but never supplies the component id and is not kept. Other
    columns are ignored, and empty input produces empty output.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    is_valid = "forall(embedding, x -> abs(x) < double('inf')) AND exists(embedding, x -> x != 0)"
    rows = vectors.selectExpr(
        "bigint(vec_id)", f"if({is_valid}, embedding, NULL) AS embedding"
    )
    nodes, stats = scratch_table_with(
        rows.where("embedding IS NOT NULL")
        .groupBy("embedding")
        .agg(F.min("vec_id").alias("first_id"), count("*").alias("copies"))
        .withColumn("node", monotonically_increasing_id()),
        n_nodes="count(*)",
    )
    is_float32 = rows.schema["embedding"].dataType.elementType.typeName() == "float"
    space = _CosineSpace(threshold, np.float32 if is_float32 else np.float64)
    pivots = _choose_pivots(nodes, math.ceil(stats["n_nodes"] / cell_rows), space)
    assignments = nodes.select("node", "copies", "embedding").mapInArrow(
        partial(
            _assign_cells, space, vectors.sparkSession.sparkContext.broadcast(pivots)
        ),
        "node long, copies long, length long, vector binary, "
        "home long, in_core boolean, visits array<long>",
    )
    partial_results = scratch_table(_join_cells(scratch_table(assignments), space))
    degrees = partial_results.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    labelled = label_components(
        nodes, partial_results.selectExpr("node AS a", "partner AS b")
    )
    results = rows.join(
        labelled.join(degrees, "node", "left"), "embedding", "left"
    ).selectExpr(
        "vec_id",
        "coalesce(n_links, 0) + coalesce(copies - 1, 0) AS n_links",
        "coalesce(component_id, vec_id) AS component_id",
    )
    return results.withColumn("kept", expr("(vec_id = component_id) IS TRUE"))


@dataclass(frozen=True)
class _CosineSpace:
    threshold: float
    stored_as: type

    @property
    def radius(self) -> float:
        return math.sqrt(2 - 2 * self.threshold + COSINE_TOLERANCE)

    @property
    def core_cosine(self) -> float:
        return math.cos(math.acos(self.threshold) / 2) + COSINE_TOLERANCE


def _choose_pivots(
    nodes: DataFrame, max_pivots: int, space: _CosineSpace
) -> np.ndarray:
    """Sample vectors of the most common length by hash, normalize them and drop near-duplicates."""
    length = nodes.select(mode(size("embedding"), deterministic=True)).first()[0] or 1
    candidates = nodes.where(size("embedding") == length).select("embedding")
    sample = candidates.orderBy(xxhash64("embedding")).limit(
        min(max_pivots, MAX_PIVOT_ELEMENTS // length)
    )
    pivots = _unit(_to_matrix(sample.toArrow()["embedding"].combine_chunks(), length))
    cutoff = min(space.threshold, 0.999)
    first_matches = [
        (pivots[chunk] @ pivots.T >= cutoff).argmax(axis=1)
        for chunk in _chunk_slices(pivots, pivots)
    ]
    return (
        pivots[np.concatenate(first_matches) == np.arange(len(pivots))]
        if first_matches
        else pivots
    )


def _assign_cells(
    space: _CosineSpace, shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lengths = batch["embedding"].value_lengths().to_numpy()
        for length in np.unique(lengths):
            same_length_rows = batch.filter(lengths == length)
            pivots = shared.value
            if pivots.shape[1] != length or not len(pivots):
                pivots = np.eye(1, length)
            for chunk in _chunk_slices(same_length_rows, pivots):
                yield _assign_rows_to_cells(space, pivots, same_length_rows[chunk])


def _assign_rows_to_cells(
    space: _CosineSpace, pivots: np.ndarray, rows: pa.RecordBatch
) -> pa.RecordBatch:
    length = pivots.shape[1]
    vectors = _to_matrix(rows["embedding"], length).astype(space.stored_as)
    cosines = _unit(vectors) @ pivots.T
    home_cells = cosines.argmax(axis=1)
    max_cosines = cosines.max(axis=1)
    pivot_distances = np.sqrt(np.maximum(2 - 2 * pivots[home_cells] @ pivots.T, 0))
    replica_mask = (
        max_cosines[:, None] - cosines
        <= pivot_distances * space.radius / 2 + COSINE_TOLERANCE
    )
    replica_mask[np.arange(len(rows)), home_cells] = False
    return pa.record_batch(
        {
            "node": rows["node"],
            "copies": rows["copies"],
            "length": np.full(len(rows), length),
            "vector": pack(vectors.ravel(), np.arange(len(rows) + 1) * length),
            "home": home_cells,
            "in_core": max_cosines >= space.core_cosine,
            "visits": to_list_array(
                replica_mask.nonzero()[1], lengths_to_offsets(replica_mask.sum(axis=1))
            ),
        }
    )


def _join_cells(assignments: DataFrame, space: _CosineSpace) -> DataFrame:
    """Return partial ``(node, n_links, partner)`` rows, where ``partner`` is in the node's component."""
    members = assignments.withColumn(
        "cell", explode(array_append("visits", col("home")))
    )
    has_core = col("n_core") >= MIN_CORE_ROWS
    n_core = when(has_core, col("n_core")).otherwise(0)

    def count_slices(n_rows):
        return ceil(n_rows * greatest("length", lit(64)) / SLICE_NUMBERS)

    cells = members.groupBy("length", "cell").agg(
        expr("count_if(cell = home) AS n_residents"),
        expr("count_if(cell != home) AS n_visitors"),
        expr("count_if(cell = home AND in_core) AS n_core"),
        expr("sum(copies) FILTER (WHERE cell = home AND in_core) AS core_copies"),
        expr("min(node) FILTER (WHERE cell = home AND in_core) AS core_node"),
    )
    # Slice ids cover the core first, then the cell's other home vectors, then its replicas.
    cells = cells.withColumn("core_end", count_slices(n_core))
    cells = cells.withColumn(
        "home_end", cells.core_end + count_slices(cells.n_residents - n_core)
    )
    cells = cells.withColumn(
        "cell_end", cells.home_end + count_slices(cells.n_visitors)
    )
    slice_expr = """CASE
        WHEN cell != home THEN home_end + pmod(xxhash64(node), cell_end - home_end)
        WHEN in_core AND core_end > 0 THEN pmod(xxhash64(node), core_end)
        ELSE core_end + pmod(xxhash64(node), home_end - core_end) END"""
    members = attach(members, cells, length=col("length"), cell=col("cell"))
    members = members.withColumn("slice", expr(slice_expr))
    start = "if(slice < core_end, core_end, 0)"
    end = "if(slice < home_end, cell_end, home_end)"
    slice_pairs = members.where(f"{start} < {end}").selectExpr(
        "*", f"explode(sequence({start}, {end} - 1)) AS other"
    )
    tiles = slice_pairs.selectExpr(
        *(
            "length",
            "cell",
            "least(slice, other) AS low",
            "greatest(slice, other) AS high",
        ),
        *("slice", "node", "copies", "vector", "home"),
        "if(cell = home, filter(visits, visited -> visited < home), array()) AS earlier_visits",
    )

    def join_tile(tile: pa.Table) -> pa.Table:
        # Sorting makes each component's minimum node its root, so edges have many sources, not one.
        return _join_tile(space, tile.sort_by("node").combine_chunks())

    tile_results = tiles.groupBy("length", "cell", "low", "high").applyInArrow(
        join_tile, "node long, n_links long, partner long"
    )
    core_results = members.where("slice < core_end").selectExpr(
        "node", "core_copies - copies", "core_node"
    )
    return tile_results.union(core_results)


def _join_tile(space: _CosineSpace, tile: pa.Table) -> pa.Table:
    """Compare the home vectors in the tile's low slice with every vector in its high slice."""
    length, low, high = (tile[name][0].as_py() for name in ("length", "low", "high"))
    slices, nodes, copies, home_cells = (
        tile[name].to_numpy() for name in ("slice", "node", "copies", "home")
    )
    vectors = unpack(tile["vector"], space.stored_as)[0].reshape(-1, length)
    left = np.flatnonzero(slices == low)
    right = np.flatnonzero(slices == high)
    # Vectors replicated to each other's cells are compared twice. Count the pair in the lower cell only.
    earlier_cells = tile["earlier_visits"].combine_chunks()
    dedup_keys = (
        earlier_cells.value_parent_indices().to_numpy() << 32
        | earlier_cells.flatten().to_numpy()
    )
    n_links = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    right_vectors = _unit(vectors[right])
    for chunk in _chunk_slices(left, right):
        cosines = (_unit(vectors[left[chunk]]) @ right_vectors.T).ravel()
        candidates = np.flatnonzero(cosines >= space.threshold - COSINE_TOLERANCE)
        if not len(candidates):
            continue
        a = left[chunk][candidates // len(right)]
        b = right[candidates % len(right)]
        is_linked = (
            a < b if low == high else ~np.isin(a << 32 | home_cells[b], dedup_keys)
        )
        for pair in np.flatnonzero(
            is_linked & (cosines[candidates] < space.threshold + COSINE_TOLERANCE)
        ):
            is_linked[pair] = (
                _exact_cosine(vectors[[a[pair], b[pair]]]) >= space.threshold
            )
        a, b = a[is_linked], b[is_linked]
        np.add.at(n_links, np.append(a, b), copies[np.append(b, a)])
        roots = union_components(roots, a, b)
    results = pa.table({"node": nodes, "n_links": n_links, "partner": nodes[roots]})
    return results.filter(n_links > 0)


def _chunk_slices(rows, columns) -> Iterator[slice]:
    chunk_size = max(MAX_MATRIX_ELEMENTS // max(len(columns), 256), 1)
    return (
        slice(start, start + chunk_size) for start in range(0, len(rows), chunk_size)
    )


def _to_matrix(embeddings: pa.Array, length: int) -> np.ndarray:
    return embeddings.flatten().to_numpy().reshape(-1, length)


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale losslessly by a power of two so squares do not overflow or underflow."""
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    return np.ldexp(vectors.astype(np.float64), -exponents)


def _unit(vectors: np.ndarray) -> np.ndarray:
    scaled = _rescale_vectors(vectors)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _exact_cosine(pair: np.ndarray) -> float:
    """Compute cosine similarity with exactly rounded sums, so all tasks agree on borderline pairs."""
    a, b = _rescale_vectors(pair)
    return math.fsum(a * b) / math.sqrt(math.fsum(a * a) * math.fsum(b * b))

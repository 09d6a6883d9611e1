"""Exact self-join of documents on the Jaccard similarity of their word shingles.

1. Deduplicate identical texts into one node each.
2. Partition nodes into cells by size band and by the most frequent shingle in their prefix (see
   :mod:`~termflock.llm.prefixes`). Bands grow geometrically, so linked sets fall in the same or
   adjacent bands. Oversized cells are split into slices to bound memory per task.
3. Build tiles, which are pairs of cells in the same or adjacent bands. A tile contains the nodes
   that share a prefix shingle with the other cell.
4. Filter candidates using bitmap signatures, whose bit counts give an upper bound on overlap.
5. Fetch sorted shingle arrays for the remaining nodes and verify pairs by exact intersection.

Shingles are compared by 64-bit hashes.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    log,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)

from termflock.llm.components import connected_components, label_components
from termflock.llm.frames import attach, text_key
from termflock.llm.kernels import arrays
from termflock.llm.kernels.memory import ScratchMemory
from termflock.llm.kernels.shingles import (
    ShingleSets,
    pairwise_hamming_distances,
    intersection_size,
)
from termflock.llm.prefixes import JaccardSimilarity, find_prefixes
from termflock.plans.checkpoints import scratch_table, scratch_table_with
from termflock.plans.layout import get_unused_column_name

# Target maximum number of nodes and shingles in each slice of a cell.
SLICE_NODES = 1024
SLICE_SHINGLES = 2**21


class JaccardJoin:
    """Find near-duplicate pairs in ``docs`` (``doc_id``, ``text``) and their connected components.

    Results depend only on the text, so duplicate rows get identical results. A row with a null id
    belongs to its text's group but never supplies the component id. Each row with null text or no
    words forms a singleton group. The threshold is inclusive. Texts are never truncated, other
    columns are ignored, and empty input produces empty output.
    """

    def __init__(
        self, docs: DataFrame, similarity: JaccardSimilarity = JaccardSimilarity()
    ):
        self.docs = docs
        self.similarity = similarity
        keyed_docs = docs.select(
            col("doc_id").cast("long"), text_key().alias("text_key"), "text"
        )
        self._rows, corpus_stats = scratch_table_with(
            keyed_docs.selectExpr(
                "doc_id", "text_key", "coalesce(octet_length(text), 0) + 64L AS size"
            ),
            size="coalesce(sum(size), 0)",
        )
        self._repeated, duplicate_stats = scratch_table_with(
            self._rows.groupBy("text_key")
            .agg(F.min("doc_id").alias("first_id"), count("*").alias("n_rows"))
            .where("n_rows > 1"),
            n_texts="count(*)",
        )
        self._texts = self._with_least_id(keyed_docs).selectExpr(
            "text_key", "doc_id first_id", "text"
        )
        # Also deduplicate rows tied on the minimum id, or they would all land in the same tile.
        if (
            self._with_least_id(self._rows).where("n_rows > 1").count()
            > duplicate_stats["n_texts"]
        ):
            self._texts = scratch_table(self._texts.distinct())
        prefixes = find_prefixes(self._texts, corpus_stats["size"], similarity)
        self._nodes = scratch_table(
            prefixes.withColumn("node", monotonically_increasing_id())
        )

    def groups(self) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (its group's minimum id)."""
        labels = self._components().select("text_key", "n_shingles", "component_id")
        return self._rows.join(labels, "text_key").selectExpr(
            "doc_id",
            "n_shingles",
            "if(n_shingles = 0, doc_id, component_id) AS component_id",
        )

    def pairs(self) -> DataFrame:
        """Return ``left_id``, ``right_id`` and ``jaccard`` for each linked pair of distinct texts.

        Each text is identified by its minimum ``doc_id``. Unlike :meth:`groups`, the output grows
        quadratically with the size of a near-duplicate group.
        """
        cells, _ = _assign_slices(self._homes())
        links = self._links(_assign_tiles(cells), spanning=False)
        for endpoint in ("a", "b"):
            id_lookup = self._nodes.selectExpr(
                f"node AS {endpoint}", f"first_id AS {endpoint}_id"
            )
            links = links.join(id_lookup, endpoint)
        id_exprs = [
            "if(a_id > b_id, b_id, a_id) AS left_id",
            "if(a_id > b_id, a_id, b_id) AS right_id",
        ]
        return links.selectExpr(*id_exprs, "jaccard")

    def keep_one_per_group(self) -> DataFrame:
        """Deduplicate to one row per group, keeping the row with the minimum id and all its columns."""
        group_col = get_unused_column_name(self.docs, "group")
        min_id_col = get_unused_column_name(self.docs, "keeper")
        duplicate_groups = (
            self._components()
            .join(self._repeated.select("text_key", "n_rows"), "text_key", "left")
            .where("n_shingles > 0 AND (linked OR n_rows > 1)")
            .selectExpr(
                "text_key", f"root AS {group_col}", f"component_id AS {min_id_col}"
            )
        )
        labelled = attach(self.docs, duplicate_groups, text_key=text_key())
        canonical_docs = labelled.where(
            f"{group_col} IS NOT NULL AND doc_id <=> {min_id_col}"
        )
        deduplicated = labelled.where(f"{group_col} IS NULL").union(
            canonical_docs.dropDuplicates([group_col])
        )
        return deduplicated.drop(group_col, min_id_col)

    def _with_least_id(self, rows: DataFrame) -> DataFrame:
        """Filter to the rows with the minimum id for each text, including ties."""
        joined = attach(rows, self._repeated, text_key=col("text_key"))
        return joined.where("n_rows IS NULL OR doc_id <=> first_id")

    def _components(self) -> DataFrame:
        cells, has_oversized_cells = _assign_slices(self._homes())
        if not has_oversized_cells:
            return label_components(
                self._nodes, self._links(_assign_tiles(cells), spanning=True)
            )
        # Join adjacent slices of oversized cells first. Each large component found gets its own
        # cell, marked ``settled``, whose slices do not need to be compared with each other.
        partial_components = connected_components(
            self._links(_assign_adjacent_tiles(cells), spanning=True)
        )
        cells, _ = _assign_slices(_reassign_cells(cells, partial_components))
        links = self._links(_assign_tiles(cells), spanning=True)
        return label_components(self._nodes, links.union(partial_components))

    def _homes(self) -> DataFrame:
        """Assign a cell key (``home``, ``band``) to each node that shares a prefix shingle."""
        postings = self._nodes.select(
            "node", "n_shingles", explode("prefix").alias("shingle")
        )
        shared_shingles = scratch_table(
            postings.groupBy("shingle").count().where("count > 1")
        )
        # The margin prevents rounding errors from placing linked sets two bands apart.
        band_width = math.log(1.001 / self.similarity.threshold)
        return (
            postings.join(shared_shingles, "shingle")
            .groupBy("node", "n_shingles")
            .agg(
                F.max(struct("count", "shingle"))["shingle"].alias("home"),
                collect_list("shingle").alias("prefix"),
            )
            .withColumn("band", floor(log("n_shingles") / band_width))
            .withColumn("settled", lit(False))
        )

    def _links(self, tiles: DataFrame, spanning: bool) -> DataFrame:
        """Return each tile's edges ``(a, b, jaccard)``, or a star graph per component if ``spanning``."""
        tile_signatures = tiles.join(self._nodes.where("length(signature) > 0"), "node")
        candidates = _map_tiles(
            tile_signatures.select(
                "tile", "side", "node", "text_key", "n_shingles", "signature"
            ),
            partial(_filter_tile_candidates, self.similarity),
            "tile long, side long, node long, text_key binary",
        )
        tile_assignments = collect_list(struct("tile", "side")).alias("seats")
        candidate_nodes = candidates.groupBy("text_key", "node").agg(tile_assignments)
        shingle_sets = attach(
            self._texts, candidate_nodes, "inner", text_key=col("text_key")
        )
        shingle_sets = shingle_sets.select("node", "seats", "text").mapInArrow(
            partial(_add_shingle_sets, self.similarity.width),
            "node long, seats array<struct<tile: long, side: long>>, "
            "n_shingles long, signature binary, shingles binary",
        )
        return _map_tiles(
            shingle_sets.select(
                inline("seats"), "node", "n_shingles", "signature", "shingles"
            ),
            partial(_verify_tile, self.similarity, spanning),
            "a long, b long" if spanning else "a long, b long, jaccard double",
        )


def _assign_slices(assignments: DataFrame) -> tuple[DataFrame, bool]:
    """Add ``slice`` and ``n_slices`` columns, and also return whether any cell was split."""
    assignments = scratch_table(assignments)
    load = greatest(col("n_shingles") / SLICE_SHINGLES, lit(1 / SLICE_NODES))
    slice_counts = assignments.groupBy("home", "band").agg(
        ceil(F.sum(load)).alias("n_slices")
    )
    oversized, stats = scratch_table_with(
        slice_counts.where("n_slices > 1"), n_cells="count(*)"
    )
    cells = attach(assignments, oversized, home=col("home"), band=col("band")).fillna(
        1, ["n_slices"]
    )
    return (
        cells.withColumn("slice", pmod(xxhash64("node"), "n_slices")),
        stats["n_cells"] > 0,
    )


def _reassign_cells(cells: DataFrame, components: DataFrame) -> DataFrame:
    sizes = components.groupBy("root").count()
    large_components = scratch_table(
        sizes.where(col("count") >= SLICE_NODES // 2).select("root")
    )
    return cells.join(
        components.join(large_components, "root"), "node", "left"
    ).selectExpr(
        "node",
        "n_shingles",
        "coalesce(root, home) AS home",
        "prefix",
        "band",
        "root IS NOT NULL AS settled",
    )


def _assign_tiles(cells: DataFrame) -> DataFrame:
    """Assign each node to tiles pairing its cell with cells that share one of its prefix shingles."""
    postings = cells.withColumn("shingle", explode("prefix"))
    other_cell = struct("home", "band", "n_slices").alias("other")
    slice_pairs = (
        postings.join(
            scratch_table(postings.select("shingle", other_cell).distinct()), "shingle"
        )
        .where("abs(band - other.band) <= 1 AND NOT (settled AND home = other.home)")
        .select("node", "home", "band", "slice", "other")
        .distinct()
        .withColumn("other_slice", expr("explode(sequence(0, other.n_slices - 1))"))
    )
    return _assign_tile_sides(
        slice_pairs, xxhash64("other.home", "other.band", "other_slice")
    )


def _assign_adjacent_tiles(cells: DataFrame) -> DataFrame:
    """Assign nodes in oversized cells to tiles pairing their slice with itself and adjacent slices."""
    adjacent_slices = expr(
        "explode(sequence(greatest(slice - 1, 0), least(slice + 1, n_slices - 1)))"
    )
    slice_pairs = cells.where("n_slices > 1").withColumn("other_slice", adjacent_slices)
    return _assign_tile_sides(slice_pairs, xxhash64("home", "band", "other_slice"))


def _assign_tile_sides(slice_pairs: DataFrame, other_key: Column) -> DataFrame:
    """Compute ``tile`` and ``side``, which is 0 for a slice paired with itself and otherwise -1 or 1."""
    slice_key = xxhash64("home", "band", "slice")
    tile = xxhash64(least(slice_key, other_key), greatest(slice_key, other_key))
    side = (slice_key > other_key).cast("long") - (slice_key < other_key).cast("long")
    return slice_pairs.select("node", tile.alias("tile"), side.alias("side"))


def _map_tiles(tiles: DataFrame, tile_fn: Callable, schema: str) -> DataFrame:
    """Apply ``tile_fn`` to the rows of each tile. Most tiles are small, so many share a batch."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        results = (
            out
            for _, tile in groupby(rows, itemgetter("tile"))
            for out in tile_fn(list(tile))
        )
        with ScratchMemory():
            while chunk := list(islice(results, 10_000)):
                yield pa.RecordBatch.from_pylist(chunk)

    return (
        tiles.repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(process_partition, schema)
    )


def _compute_tile_bounds(similarity: JaccardSimilarity, tile: list[dict]):
    """Return both sides' row indices, each pair's required overlap, and its upper bound's slack."""
    sides, sizes = (
        np.array([row[name] for row in tile]) for name in ("side", "n_shingles")
    )
    left = np.flatnonzero(sides <= 0)
    right = np.flatnonzero(sides >= 0)
    size_sums = sizes[left, None] + sizes[right]
    if len(tile) < 2 or not size_sums.size:
        return left, right, size_sums, np.full_like(size_sums, -1)
    signatures = ([tile[idx]["signature"] for idx in side] for side in (left, right))
    min_overlap = similarity.least_overlap(size_sums)
    slack = (size_sums - pairwise_hamming_distances(*signatures)) // 2 - min_overlap
    if not sides.any():
        slack[left[:, None] <= right] = -1
    return left, right, min_overlap, slack


def _filter_tile_candidates(
    similarity: JaccardSimilarity, tile: list[dict]
) -> Iterator[dict]:
    left, right, _, slack = _compute_tile_bounds(similarity, tile)
    is_candidate = slack >= 0
    for idx in {*left[is_candidate.any(axis=1)], *right[is_candidate.any(axis=0)]}:
        yield {name: tile[idx][name] for name in ("tile", "side", "node", "text_key")}


def _verify_tile(
    similarity: JaccardSimilarity, spanning: bool, tile: list[dict]
) -> Iterator[dict]:
    left, right, min_overlap, slack = _compute_tile_bounds(similarity, tile)
    shingle_sets = [np.frombuffer(row["shingles"], np.uint64) for row in tile]
    nodes = np.array([row["node"] for row in tile])
    roots = nodes.copy()
    for row, left_idx in enumerate(left):
        columns = np.flatnonzero((slack[row] >= 0) & (roots[right] != roots[left_idx]))
        columns = columns[np.argsort(-slack[row, columns])]
        while len(columns):
            column, columns = columns[0], columns[1:]
            right_idx = right[column]
            overlap = intersection_size(shingle_sets[left_idx], shingle_sets[right_idx])
            if overlap < min_overlap[row, column]:
                continue
            if spanning:
                low, high = sorted(roots[[left_idx, right_idx]])
                roots[roots == high] = low
                columns = columns[roots[right[columns]] != low]
            else:
                jaccard = overlap / (
                    len(shingle_sets[left_idx]) + len(shingle_sets[right_idx]) - overlap
                )
                yield {"a": nodes[left_idx], "b": nodes[right_idx], "jaccard": jaccard}
    for node, root in zip(nodes[roots != nodes], roots[roots != nodes]):
        yield {"a": node, "b": root}


def _add_shingle_sets(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_text_batches(batches):
        shingle_sets = ShingleSets.of(batch["text"], width)
        yield pa.record_batch(
            {
                "node": batch["node"],
                "seats": batch["seats"],
                "n_shingles": shingle_sets.sizes,
                "signature": shingle_sets.signatures(),
                "shingles": arrays.pack(shingle_sets.hashes, shingle_sets.bounds),
            }
        )

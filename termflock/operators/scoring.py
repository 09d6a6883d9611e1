"""Score documents against fixed cluster centres, choosing the cheapest plan for their size."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, explode, expr, inline

from termflock.functions.sparse import RaggedLayout, SparseRows, nearest, find_positions
from termflock.operators import distances as by_joins
from termflock.operators.features import word_counts
from termflock.operators.matrices import DimensionIndex, store_centres
from termflock.operators.vectors import Vectors
from termflock.plans.checkpoints import checkpoint
from termflock.plans.joins import Lookup, get_broadcast_limit
from termflock.plans.shipping import share

# Maximum number of centres for which a task holds a batch's full distance matrix in memory.
MAX_LISTED = 1024


class CentreMatrix(NamedTuple):
    """Dense matrix of centres, with a trailing zero column for features absent from all of them."""

    clusters: np.ndarray
    weights: np.ndarray
    sq_norms: np.ndarray


class LocalCentres(NamedTuple):
    """Centres in local memory, with one ``weights`` row per cluster in ascending cluster order."""

    dims: DimensionIndex
    clusters: np.ndarray
    weights: np.ndarray


class Scores(NamedTuple):
    """Flattened scores for a batch; vector ``i`` has ``counts[i]`` consecutive entries."""

    counts: np.ndarray
    clusters: np.ndarray
    sq_dists: np.ndarray


class Scorer:
    """Score any number of tables against centres that are materialised and sized once.

    Centres within the broadcast limit are broadcast as a matrix, and scoring runs map-side with
    no shuffle. Otherwise vectors and centres are joined on feature, with the same results.
    Pass ``local_centres`` to avoid collecting centres that are already in memory.
    """

    def __init__(self, centres: Vectors, local_centres: LocalCentres | None = None):
        lookup = store_centres(centres)
        self.centres = Vectors.from_padded(lookup.table)
        self._small = lookup.small
        self._n_clusters, self._shared = 0, None
        if (
            lookup.n_rows
            and not centres.segment
            and (dense := _as_matrix_if_small(lookup, local_centres))
        ):
            self._n_clusters = len(dense[1].clusters)
            self._shared = share(lookup.table.sparkSession, dense)

    @property
    def clusters(self) -> DataFrame:
        """A DataFrame with one row per ``cluster``."""
        return self.centres.rows

    def distances(self, vectors: Vectors) -> DataFrame:
        """Return one row per vector and ``cluster``, with their ``sq_dist``."""
        if self.can_list(vectors):
            return self._map(vectors, _score_all_centres)
        distances_df = by_joins.distances(self._for_joins(vectors), self.centres)
        return distances_df.select(*vectors.keys, "cluster", "sq_dist")

    def distance_lists(self, vectors: Vectors) -> DataFrame:
        """Return one row per vector, with its ``sq_dists`` to all centres in cluster order."""
        if self.can_list(vectors):
            sq_dists = self._scores(vectors, _score_all_centres)["sq_dist"]
            sq_dists_col = explode(array(sq_dists)).alias("sq_dists")
            return vectors.row_form.table.select(*vectors.keys, sq_dists_col)
        sq_dists = expr(
            "sort_array(collect_list(struct(cluster, sq_dist))).sq_dist AS sq_dists"
        )
        return self.distances(vectors).groupBy(*vectors.keys).agg(sq_dists)

    def assign(self, vectors: Vectors) -> DataFrame:
        """Return each vector's nearest ``cluster`` and ``sq_dist``; ties go to the lowest id."""
        if self.can_map(vectors):
            return self._map(vectors, _score_nearest_centre)
        return by_joins.assign(self._for_joins(vectors), self.centres).drop("dot")

    def residuals(self, members: Vectors) -> DataFrame:
        """Return each member's ``sq_dist`` to its assigned centre, which may not be the nearest."""
        if self.can_map(members):
            scored_df = self._map(
                members.rename("cluster", "own"), _score_assigned_centre, "own"
            )
            return scored_df.select(*members.keys, "sq_dist")
        return by_joins.residuals(self._for_joins(members), self.centres)

    def label(self, docs: DataFrame) -> DataFrame:
        """Add ``cluster`` and ``sq_dist`` columns based on the word counts of ``text``."""
        if self._shared is not None:
            labelled_df = self.assign(
                word_counts(docs.selectExpr("*", "text AS _text"))
            )
            return labelled_df.withColumnRenamed("_text", "text")
        keyed_df = checkpoint(
            docs.selectExpr("*", "monotonically_increasing_id() AS _row")
        )
        labels_df = self.assign(word_counts(keyed_df.select("_row", "text")))
        return Lookup(labels_df, "_row").join_even(keyed_df).drop("_row")

    def _for_joins(self, vectors: Vectors) -> Vectors:
        # Joining large centres scans the cells three times, so materialise expensive cells first.
        return vectors if self._small or vectors.row_form else vectors.store()

    def can_map(self, vectors: Vectors) -> bool:
        """Return whether :meth:`assign` avoids a shuffle, so rows can have large key columns."""
        return self._shared is not None and vectors.row_form is not None

    def can_list(self, vectors: Vectors) -> bool:
        """Return whether :meth:`distance_lists` avoids a shuffle."""
        return self.can_map(vectors) and self._n_clusters <= MAX_LISTED

    def _map(
        self, vectors: Vectors, score_fn: Callable[..., Scores], *columns: str
    ) -> DataFrame:
        # Wrap the UDF in a generator so it runs once, however often its result is referenced.
        scores = inline(self._scores(vectors, score_fn, *columns))
        return vectors.row_form.table.select(*vectors.keys, scores)

    def _scores(
        self, vectors: Vectors, score_fn: Callable[..., Scores], *columns: str
    ) -> Column:
        decode = vectors.row_form.decode
        broadcast_centres = self._shared
        cluster_type = self.clusters.schema["cluster"].dataType.simpleString()

        @arrow_udf(f"array<struct<cluster: {cluster_type}, sq_dist: double>>")
        def score_batch(*arrays: pa.Array) -> pa.Array:
            centre_features, matrix = broadcast_centres.value
            rows, features = decode(arrays[0])
            rows = SparseRows(
                rows.lengths,
                find_positions(features, centre_features)[rows.dims],
                rows.weights,
            )
            counts, *values = score_fn(rows, matrix, *arrays[1:])
            return RaggedLayout(counts).lists(
                pa.StructArray.from_arrays(values, ["cluster", "sq_dist"])
            )

        return score_batch("vector", *columns)


def _as_matrix_if_small(
    lookup: Lookup, local_centres: LocalCentres | None
) -> tuple[pa.Array, CentreMatrix] | None:
    """Return the centres' features and dense matrix, or None if over the broadcast limit."""
    local_centres = local_centres or _collect_if_small(lookup)
    if local_centres is None or local_centres.weights.nbytes > get_broadcast_limit(
        lookup.table.sparkSession
    ):
        return None
    dims, clusters, weights = local_centres
    sq_norms = np.square(weights).sum(axis=1)
    return dims.features, CentreMatrix(
        clusters, np.pad(weights, ((0, 0), (0, 1))), sq_norms
    )


def _collect_if_small(lookup: Lookup) -> LocalCentres | None:
    """Collect the centres to the driver, or return None if their matrix is too large.

    A cell takes 8 bytes in the matrix, a quarter of its size as a table row.
    """
    centres = Vectors.from_padded(lookup.table)
    if lookup.small:
        dims = DimensionIndex.if_small(len(lookup.local["cluster"].unique()), lookup)
    elif 8 * lookup.n_rows <= get_broadcast_limit(lookup.table.sparkSession):
        dims = DimensionIndex.if_small(centres.rows.count(), centres.used_features())
    else:
        dims = None
    if dims is None:
        return None
    clusters, weights = (
        dims.to_matrix(lookup.local) if lookup.small else dims.fetch_matrix(centres)
    )
    return LocalCentres(dims, clusters, weights)


def _score_all_centres(rows: SparseRows, matrix: CentreMatrix) -> Scores:
    dots = np.column_stack([rows.dot(centre) for centre in matrix.weights])
    sq_dists = np.maximum(rows.sq_norms()[:, None] + matrix.sq_norms - 2 * dots, 0)
    counts = np.full(len(rows), len(matrix.clusters))
    return Scores(counts, np.tile(matrix.clusters, len(rows)), sq_dists.ravel())


def _score_nearest_centre(rows: SparseRows, matrix: CentreMatrix) -> Scores:
    closest = nearest(rows, matrix.weights, matrix.sq_norms)
    return Scores(
        np.ones(len(rows), int), matrix.clusters[closest.slot], closest.sq_dist
    )


def _score_assigned_centre(
    rows: SparseRows, matrix: CentreMatrix, own: pa.Array
) -> Scores:
    centre_idx = (
        pc.index_in(own, value_set=pa.array(matrix.clusters)).fill_null(-1).to_numpy()
    )
    dots = rows.row_sums(
        matrix.weights[rows.per_cell(centre_idx), rows.dims] * rows.weights
    )
    sq_dists = np.maximum(rows.sq_norms() + matrix.sq_norms[centre_idx] - 2 * dots, 0)
    matched = centre_idx >= 0
    return Scores(
        matched.astype(int), matrix.clusters[centre_idx[matched]], sq_dists[matched]
    )

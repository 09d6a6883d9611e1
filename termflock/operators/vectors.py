"""Sparse vector representation used for both documents and cluster centres."""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, inline

from termflock.functions.sparse import (
    SparseRows,
    find_positions,
    read_cells,
    write_cells,
)
from termflock.plans.checkpoints import scratch_table
from termflock.plans.joins import Lookup, row_size_sql


class RowEncoding(NamedTuple):
    """A table with one row per vector (keys and a ``vector`` column), and that column's decoder."""

    table: DataFrame
    decode: Callable[[pa.Array], tuple[SparseRows, pa.Array]]


class Vectors:
    """Sparse vectors represented as two tables, so that no vector has to fit in a single row.

    ``rows`` lists every vector, including zero vectors, by its key columns: ``doc_id`` for
    documents or ``cluster`` for centres, plus any attributes. ``cells`` has the same columns
    plus a ``feature`` and its ``weight``; missing features have an implicit weight of 0.

    The optional ``segment`` key, numbered consecutively from 0, divides vectors into groups that
    are clustered independently: a document is only compared with centres in the same segment.

    Vectors that are each derived from a single input row also have a ``row_form``, which lets
    operators process whole vectors without a shuffle.
    """

    def __init__(
        self, rows: DataFrame, cells: DataFrame, row_form: RowEncoding | None = None
    ):
        self.rows = rows
        self.cells = cells
        self.row_form = row_form

    @staticmethod
    def from_cells(cells: DataFrame) -> Vectors:
        """Create one vector for each distinct key in ``cells``."""
        return Vectors(cells.drop("feature", "weight").distinct(), cells)

    @staticmethod
    def from_padded(table: DataFrame) -> Vectors:
        """Create vectors from a materialised copy of their :meth:`padded` form."""
        rows = table.where("feature IS NULL").drop("feature", "weight")
        return StoredVectors(rows, table.where("feature IS NOT NULL"))

    @property
    def keys(self) -> list[str]:
        """The identifier and attribute columns of a vector."""
        return self.rows.columns

    @property
    def segment(self) -> list[str]:
        """``["segment"]`` for segmented vectors, otherwise an empty list."""
        return [name for name in self.keys if name == "segment"]

    @property
    def feature_type(self) -> str:
        """The SQL type of the ``feature`` column."""
        return self.cells.schema["feature"].dataType.simpleString()

    def fit_in_rows(self, max_bytes: int) -> bool:
        """Return whether every vector is already row-encoded or fits in a row of ``max_bytes``."""
        if self.row_form:
            return True
        size_expr = F.expr(
            f"sum({row_size_sql(self.cells, ['feature', 'weight'])}) AS size"
        )
        return (
            self.cells.groupBy(*self.keys)
            .agg(size_expr)
            .where(f"size > {max_bytes}")
            .isEmpty()
        )

    def rekey(self, transform: Callable[[DataFrame], DataFrame]) -> Vectors:
        """Apply a transformation that involves only key columns."""
        return Vectors(transform(self.rows), transform(self.cells))

    def where(self, condition: Column | str) -> Vectors:
        """Filter vectors by a ``condition`` on their key columns."""
        return self.rekey(lambda df: df.where(condition))

    def with_key(self, name: str, expr: str) -> Vectors:
        """Add or replace a key column using a SQL expression."""
        return self.rekey(lambda df: df.withColumn(name, F.expr(expr)))

    def rename(self, old: str, new: str) -> Vectors:
        """Rename a key column."""
        return self.rekey(lambda df: df.withColumnRenamed(old, new))

    def keep(self, *keys: str) -> Vectors:
        """Drop all key columns except ``keys``, which must still uniquely identify each vector."""
        drop_cols = [name for name in self.keys if name not in keys]
        return self.rekey(lambda df: df.drop(*drop_cols)) if drop_cols else self

    def attach(self, attributes: Lookup, how: str = "inner") -> Vectors:
        """Join a lookup table, adding its columns to the key columns."""
        return self.rekey(lambda df: attributes.join(df, how))

    def store(self) -> Vectors:
        """Materialise the rows and cells for reuse."""
        return StoredVectors(scratch_table(self.rows), scratch_table(self.cells))

    def detach(self) -> Vectors:
        """Detach a small set of vectors from their corpus, so using them does not collect it."""
        return self

    def union(self, other: Vectors) -> Vectors:
        """Return the union of these vectors and ``other``, matching columns by name."""
        return Vectors(
            self.rows.unionByName(other.rows), self.cells.unionByName(other.cells)
        )

    def join_cells(self, lookup: Lookup, how: str = "inner") -> DataFrame:
        """Join the cells to a per-feature or per-vector lookup table."""
        return lookup.join(self.cells, how)

    def reweigh(self, lookup: Lookup, weight_sql: str, how: str = "inner") -> Vectors:
        """Recompute the weights using a SQL expression over the cells joined to ``lookup``."""
        cells = self.join_cells(lookup, how)
        return Vectors(
            self.rows,
            cells.selectExpr(*self.keys, "feature", f"{weight_sql} AS weight"),
        )

    def renumber(self, id_lookup: Lookup) -> Vectors:
        """Replace each feature with its ``id`` from a lookup table, dropping unmatched features."""
        cells = self.join_cells(id_lookup).selectExpr(
            *self.keys, "id AS feature", "weight"
        )
        if not (self.row_form and id_lookup.small):
            return Vectors(self.rows, cells)
        (table, decode), broadcast_ids = self.row_form, id_lookup.broadcast

        def decode_with_ids(vectors: pa.Array) -> tuple[SparseRows, pa.Array]:
            rows, features = decode(vectors)
            positions = find_positions(features, broadcast_ids.value["feature"])
            dim_mapping = np.where(positions >= 0, np.cumsum(positions >= 0) - 1, -1)
            feature_ids = (
                broadcast_ids.value["id"]
                .take(positions[positions >= 0])
                .combine_chunks()
            )
            return rows.renumber(dim_mapping[rows.dims]), feature_ids

        return Vectors(self.rows, cells, RowEncoding(table, decode_with_ids))

    def sum_by(self, *keys: str) -> DataFrame:
        """Sum the vectors grouped by ``keys`` and return the resulting cells."""
        return self.cells.groupBy(*keys, "feature").agg(F.expr("sum(weight) AS weight"))

    def unit_length(self) -> Vectors:
        """L2-normalise each document vector; zero vectors stay zero."""
        norms_df = self.cells.groupBy("doc_id").agg(
            F.expr("sqrt(sum(weight * weight)) AS length")
        )
        return self.reweigh(
            Lookup(norms_df.where("length > 0"), "doc_id"), "weight / length"
        )

    def padded(self) -> DataFrame:
        """Return the cells plus one null cell per vector, so aggregations include zero vectors."""
        return self.cells.unionByName(self.rows, allowMissingColumns=True)

    def used_features(self) -> Lookup:
        """Return the distinct features, per segment if any. May include a null placeholder."""
        join_keys = [*self.segment, "feature"]
        return Lookup(self.padded().select(*join_keys).distinct(), *join_keys)

    def sums(self, **terms: str) -> DataFrame:
        """Sum each SQL expression over each vector's cells; vectors without cells get 0."""
        agg_exprs = [
            F.expr(f"coalesce(sum({sql}), 0) AS {name}") for name, sql in terms.items()
        ]
        return self.padded().groupBy(*self.keys).agg(*agg_exprs)

    def packed(self) -> DataFrame:
        """Return one row per vector with ascending ``features`` and their ``weights`` as arrays.

        Intended for vectors of bounded size, such as single documents or hashed centres.
        """
        if self.row_form:
            table, decode = self.row_form

            @arrow_udf(f"features array<{self.feature_type}>, weights array<double>")
            def pack(vectors: pa.Array) -> pa.Array:
                return write_cells(*decode(vectors))

            return table.select(*self.keys, inline(array(pack("vector"))))
        cells_sql = "collect_list(IF(feature IS NULL, NULL, struct(feature, weight)))"
        grouped_df = (
            self.padded()
            .groupBy(*self.keys)
            .agg(F.expr(f"sort_array({cells_sql}) AS cells"))
        )
        return grouped_df.selectExpr(
            *self.keys, "cells.feature AS features", "cells.weight AS weights"
        )

    def gather(self) -> RowEncoding:
        """Encode each vector as one row, shuffling if needed. Vectors must be of bounded size."""
        vector_sql = "struct(features, weights) AS vector"
        return self.row_form or RowEncoding(
            self.packed().selectExpr(*self.keys, vector_sql), read_cells
        )

    def gather_unscaled(
        self,
    ) -> tuple[RowEncoding, Callable[[DataFrame], DataFrame], bool]:
        """Like :meth:`gather`, but may defer per-feature scaling and L2 normalisation.

        Also returns a function that applies the scaling to cells without a frequent feature,
        and a flag indicating whether the vectors must then be L2-normalised.
        """
        return self.gather(), lambda cells: cells, False


class StoredVectors(Vectors):
    """Vectors that are already materialised, so :meth:`store` is a no-op."""

    def store(self) -> Vectors:
        return self


class DenseVectors(Vectors):
    """Vectors backed by a numeric array column, with the array index as the feature."""

    def __init__(self, table: DataFrame, column: str):
        self._table = table
        self._column = column
        self._values = f"CAST(`{column}` AS array<double>)"
        self.rows = table.drop(column)

    @cached_property
    def cells(self) -> DataFrame:
        cell_sql = f"posexplode({self._values}) AS (feature, weight)"
        return self._table.selectExpr(*self.keys, cell_sql)

    @property
    def row_form(self) -> RowEncoding:
        features_sql = (
            f"slice(sequence(0, size({self._values})), 1, size({self._values}))"
        )
        vector_sql = (
            f"struct({features_sql} AS features, {self._values} AS weights) AS vector"
        )
        return RowEncoding(self._table.selectExpr(*self.keys, vector_sql), read_cells)

    def rekey(self, transform: Callable[[DataFrame], DataFrame]) -> DenseVectors:
        return DenseVectors(transform(self._table), self._column)

    def used_features(self) -> Lookup:
        max_size_df = self._table.groupBy(*self.segment).agg(
            F.expr(f"max(size({self._values})) AS n")
        )
        features_df = max_size_df.selectExpr(
            "*", "posexplode_outer(array_repeat(0, n)) AS (feature, weight)"
        )
        return Lookup(features_df.drop("n", "weight"), *self.segment, "feature")

    def unit_length(self) -> DenseVectors:
        norm_sql = f"sqrt(aggregate({self._values}, 0D, (total, x) -> total + x * x))"
        norms_sql = f"array_repeat({norm_sql}, size({self._values}))"
        scaled_sql = f"zip_with({self._values}, {norms_sql}, (x, norm) -> IF(norm > 0, x / norm, 0))"
        return DenseVectors(
            self._table.withColumn(self._column, F.expr(scaled_sql)), self._column
        )

"""Models with per-component feature weights (loadings), fitted by repeated scans of the corpus.

A model is a dense matrix with one row per component if it fits the collect limit, and otherwise a
table with one row per shard. Tasks receive a matrix in both cases, and the results are the same.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from termflock.functions.sparse import feature_noise
from termflock.operators.blocks import Block, Blocks
from termflock.operators.matrices import DimensionIndex, keep_top_weights
from termflock.operators.routed_parts import Bundle
from termflock.operators.routing import RoutedBlocks, ShardedMatrix
from termflock.operators.vectors import Vectors
from termflock.plans.checkpoints import RollingCache

# Adds a block's contribution to totals with the model's shape and returns a partial score to sum.
AccumulateFunction = Callable[[Block, np.ndarray, np.ndarray], float]
MatrixFunction = Callable[[np.ndarray], np.ndarray]


class Loadings(Protocol):
    """A model, together with the cached corpus that it is fitted on."""

    def change(self, func: MatrixFunction) -> Loadings:
        """Apply a function that transforms each column (feature) independently."""

    def total(self, func: MatrixFunction) -> np.ndarray:
        """Aggregate with a function whose result is a small 1-D array, additive across columns."""

    def scan(self, accumulate: AccumulateFunction) -> tuple[Loadings, float]:
        """Run ``accumulate(block, model, totals)`` on all blocks and return the totals and score."""

    def map(self, func: Callable[[Block, np.ndarray], dict], schema: str) -> DataFrame:
        """Build a lazy DataFrame of the columns ``func(block, model)`` returns per block."""

    def cells(self, top_n: int) -> DataFrame:
        """Return (``cluster``, ``feature``, ``weight``) for at least each component's ``top_n``."""

    def store(self) -> Loadings:
        """Materialise the model so it can be used after :meth:`close` without another scan."""

    def close(self) -> None:
        """Release the cache. Results stay valid."""


def random_loadings(vectors: Vectors, n_components: int, seed: int) -> Loadings:
    """Cache ``vectors`` and draw ``n_components`` random weights between -1 and 1 per feature."""
    if (
        dims := DimensionIndex.if_collectable(
            n_components, n_components, vectors.used_features()
        )
    ) is not None:
        matrix = feature_noise(dims.features, seed, n_components)
        return DenseLoadings(Blocks.pack(vectors, dims), dims, matrix)
    blocks = RoutedBlocks(vectors.keep("doc_id"), n_components)
    noise = partial(feature_noise, seed=seed, n=n_components)
    return TableLoadings(
        blocks, RollingCache(), blocks.from_features(noise), n_components, noise
    )


@dataclass(frozen=True)
class DenseLoadings:
    """Loadings stored as a dense matrix that is broadcast for each scan."""

    blocks: Blocks
    dims: DimensionIndex
    matrix: np.ndarray

    def change(self, func: MatrixFunction) -> DenseLoadings:
        return replace(self, matrix=func(self.matrix))

    def total(self, func: MatrixFunction) -> np.ndarray:
        return func(self.matrix)

    def scan(self, accumulate: AccumulateFunction) -> tuple[DenseLoadings, float]:
        def accumulate_with_score(
            block: Block, matrix: np.ndarray, totals: np.ndarray
        ) -> None:
            totals[-1] += accumulate(block, matrix, totals[:-1].reshape(matrix.shape))

        totals = self.blocks.sum(
            self.matrix, accumulate_with_score, self.matrix.size + 1
        )
        return replace(self, matrix=totals[:-1].reshape(self.matrix.shape)), totals[-1]

    def map(self, func: Callable[[Block, np.ndarray], dict], schema: str) -> DataFrame:
        return self.blocks.map(self.matrix, func, schema)

    def cells(self, top_n: int) -> DataFrame:
        clusters = np.arange(len(self.matrix), dtype=np.int32)
        matrix = keep_top_weights(self.matrix, top_n)
        return self.dims.to_cells(self.blocks.spark, clusters, matrix).drop("segment")

    def store(self) -> DenseLoadings:
        return self

    def close(self) -> None:
        self.blocks.close()


@dataclass(frozen=True)
class TableLoadings:
    """Loadings sharded across the executors. Each bundle receives only the columns it uses.

    If ``formula`` is set, a scan sends only the feature names and computes the columns from them.
    """

    blocks: RoutedBlocks
    cache: RollingCache
    matrix: ShardedMatrix
    width: int
    formula: Callable[[pa.Array], np.ndarray] | None = None

    def change(self, func: MatrixFunction) -> TableLoadings:
        formula = self.formula
        return replace(
            self,
            matrix=self.matrix.change(lambda matrix, owners: func(matrix)),
            width=len(func(np.zeros((self.width, 0)))),
            formula=formula and (lambda features: func(formula(features))),
        )

    def total(self, func: MatrixFunction) -> np.ndarray:
        result_size = len(func(np.zeros((self.width, 0))))
        return self.matrix.total(lambda matrix, owners: func(matrix), result_size)

    def scan(self, accumulate: AccumulateFunction) -> tuple[TableLoadings, float]:
        n_components, formula = self.width, self.formula

        def aggregate_bundle(bundle: Bundle) -> tuple[np.ndarray, float]:
            matrix = (
                bundle.matrix_from(n_components, formula)
                if formula
                else bundle.matrix(n_components)
            )
            totals = np.zeros(matrix.shape)
            return totals, sum(accumulate(block, matrix, totals) for block in bundle)

        matrices = [] if formula else [self.matrix]
        partial_sums = self.blocks.partial_sums(
            matrices, aggregate_bundle, named=not matrices
        )
        totals, [score] = self.blocks.merge(
            partial_sums, n_components, n_figures=1, store=self.cache.advance
        )
        return replace(self, matrix=totals, formula=None), score

    def map(self, func: Callable[[Block, np.ndarray], dict], schema: str) -> DataFrame:
        n_components = self.width

        def map_bundle(bundle: Bundle) -> Iterator[dict]:
            matrix = bundle.matrix(n_components)
            return (func(block, matrix) for block in bundle)

        return self.blocks.map([self.matrix], map_bundle, schema)

    def cells(self, top_n: int) -> DataFrame:
        pruned = self.matrix.change(
            lambda matrix, owners: keep_top_weights(matrix, top_n)
        )
        return self.blocks.cells(pruned, np.arange(self.width, dtype=np.int32)).drop(
            "segment"
        )

    def store(self) -> TableLoadings:
        return replace(self, matrix=self.matrix.store())

    def close(self) -> None:
        self.cache.close()
        self.blocks.close()

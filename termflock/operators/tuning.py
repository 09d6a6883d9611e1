"""Hyperparameter tuning for k-means: the number of passes, the number of clusters and the seed."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from termflock.operators.kmeans import (
    DEFAULT_PASSES,
    DEFAULT_SEED,
    Fit,
    kmeans,
    kmeans_runs,
)
from termflock.operators.vectors import Vectors
from termflock.plans.layout import create_df_from_rows

# Runs whose errors are within this relative tolerance are treated as tied.
TIE_TOLERANCE = 1e-9


def trace_convergence(
    vectors: Vectors, k: int, max_passes: int = DEFAULT_PASSES, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return the reassignment count ``moved``, ``wssse`` and empty cluster count for each pass."""
    history = []

    def record_pass(fit: Fit) -> None:
        history.append(
            (fit.passes, fit.count_moves(), fit.wssse, np.sum(fit.sizes() == 0))
        )

    kmeans(vectors, k, max_passes, seed, after_pass=record_pass)
    schema = "pass_no int, moved bigint, wssse double, n_empty int"
    return create_df_from_rows(vectors.rows.sparkSession, history, schema)


def sweep_k(
    vectors: Vectors,
    k_values: Sequence[int],
    max_passes: int = DEFAULT_PASSES,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fit every feasible ``k`` using shared scans, and compare WSSSE and min/max cluster sizes."""
    n_docs = vectors.rows.count()
    k_values = [k for k in k_values if k <= n_docs]
    fits = kmeans_runs(vectors, [(k, seed) for k in k_values], max_passes)
    rows = [
        (k, fit.wssse, fit.sizes().min(), fit.sizes().max(), fit.passes)
        for k, fit in zip(k_values, fits)
    ]
    schema = "k int, wssse double, smallest bigint, largest bigint, passes int"
    return create_df_from_rows(vectors.rows.sparkSession, rows, schema)


def select_best_restart(
    vectors: Vectors, k: int, seeds: Sequence[int], max_passes: int = DEFAULT_PASSES
) -> tuple[Fit, DataFrame]:
    """Fit once per seed using shared scans; return the first best fit and per-seed metrics."""
    fits = kmeans_runs(vectors, [(k, seed) for seed in seeds], max_passes)
    min_wssse = min(fit.wssse for fit in fits)
    best_fit = next(fit for fit in fits if fit.wssse <= min_wssse * (1 + TIE_TOLERANCE))
    rows = [
        (seed, fit.wssse, np.sum(fit.sizes() == 1), fit is best_fit)
        for seed, fit in zip(seeds, fits)
    ]
    schema = "seed int, wssse double, n_singletons int, is_best boolean"
    return best_fit, create_df_from_rows(vectors.rows.sparkSession, rows, schema)

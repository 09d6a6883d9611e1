"""Lloyd's algorithm: alternate nearest-centre assignment and centre updates until convergence."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import DataFrame

from termflock.functions.numeric import NOISE_FLOOR, denoised
from termflock.operators.kmeans.protocol import Centres, StepResult
from termflock.operators.kmeans.seeding import DEFAULT_SEED, sample_seeds
from termflock.operators.kmeans.spaces import open_space
from termflock.operators.matrices import store_centres
from termflock.operators.summaries import TOP_TERMS, describe_by_weight
from termflock.operators.vectors import Vectors
from termflock.plans.checkpoints import checkpoint_with
from termflock.plans.joins import Lookup
from termflock.plans.ordering import with_row_index

DEFAULT_PASSES = 20


class Fit:
    """The state of a k-means run after its latest pass.

    Assignments, sizes and errors refer to ``assigned_to``, the centres at the start of the pass.
    ``latest`` holds the updated centres. The two are equal once the run has converged.
    """

    def __init__(
        self, start: Centres, assigned_to: Centres | None = None, passes: int = 0
    ):
        self.latest = start
        self.assigned_to = assigned_to
        self.passes = passes
        self.converged = False
        self._earlier: Centres | None = None
        self._step: StepResult | None = None

    def record(self, step: StepResult) -> None:
        """Record the result of a pass that started from ``latest`` and check for convergence."""
        # Changed cluster sizes imply changed assignments, so most passes can skip count_moves().
        sizes_changed = (
            self._step is not None and step.sizes_key != self._step.sizes_key
        )
        self._earlier, self.assigned_to, self.latest = (
            self.assigned_to,
            self.latest,
            step.centres,
        )
        self._step = step
        self.passes += 1
        self.converged = (
            self._earlier is not None and not sizes_changed and self.count_moves() == 0
        )

    def count_moves(self) -> int:
        """Count the documents reassigned in the latest pass. The first pass counts all of them."""
        if self._earlier is None:
            return int(self.sizes().sum())
        return self.assigned_to.count_moves(self._earlier)

    @property
    def wssse(self) -> float:
        """The within-cluster sum of squared errors."""
        return self._step.wssse if self._step.wssse >= NOISE_FLOOR else 0.0

    def sizes(self) -> np.ndarray:
        """Return the number of documents in each cluster."""
        return self._step.sizes()

    def centres(self) -> Vectors:
        """Return the fitted centres."""
        return self.latest.vectors()

    def totals(self) -> DataFrame:
        """Return the ``size`` and ``error`` of each ``cluster``, including empty clusters."""
        return self._step.totals().withColumn("error", denoised("error"))

    def describe(self, n: int = TOP_TERMS) -> DataFrame:
        """Return :meth:`totals` with each centre's top ``n`` ``terms`` by weight."""
        return describe_by_weight(self.latest.vectors(heaviest=n), self.totals(), n)

    def assignments(self, rescore: bool = False) -> DataFrame:
        """Return each document's ``cluster`` and ``sq_dist``.

        Set ``rescore`` to assign against the fitted centres instead of ``assigned_to``.
        """
        centres = self.latest if rescore else self.assigned_to
        return centres.assignments().withColumn("sq_dist", denoised("sq_dist"))


PassCallback = Callable[[Fit], None]


def run_lloyd_iterations(
    fits: list[Fit], max_passes: int, after_pass: PassCallback | None = None
) -> list[Fit]:
    """Iterate runs that share a space until each converges or reaches ``max_passes``."""
    while active_fits := [
        fit for fit in fits if not fit.converged and fit.passes < max_passes
    ]:
        steps = active_fits[0].latest.space.step([fit.latest for fit in active_fits])
        for fit, step in zip(active_fits, steps):
            fit.record(step)
            if after_pass:
                after_pass(fit)
    return fits


def validate_max_passes(max_passes: int) -> None:
    """Raise ``ValueError`` if ``max_passes`` is less than 1."""
    if max_passes < 1:
        raise ValueError(f"max_passes must be at least 1, not {max_passes}")


def validate_k(k: int, n_docs: int, min_k: int = 1) -> None:
    """Raise ``ValueError`` unless ``k`` is between ``min_k`` and ``n_docs``, inclusive."""
    if not min_k <= k <= n_docs:
        raise ValueError(
            f"k must lie between {min_k} and the {n_docs} documents, not {k}"
        )


def kmeans_runs(
    vectors: Vectors,
    runs: Sequence[tuple[int, int]],
    max_passes: int = DEFAULT_PASSES,
    *,
    spherical: bool = False,
    allow_fewer: bool = False,
    after_pass: PassCallback | None = None,
) -> list[Fit]:
    """Fit one model per (k, seed) in ``runs``, sharing corpus scans across the models.

    ``spherical`` assigns by dot product and L2-normalizes the centres; it expects unit vectors.
    With ``allow_fewer``, having fewer than k documents yields fewer clusters instead of an error.
    Individual segments always behave this way.
    """
    validate_max_passes(max_passes)
    if not runs:
        return []
    k_values = [k for k, _ in runs]
    if min(k_values) < 1:
        raise ValueError(f"k must be at least 1, not {min(k_values)}")
    seed_docs, seed_metrics = checkpoint_with(
        sample_seeds(vectors, runs), n="coalesce(max(cluster) + 1, 0)"
    )
    if not allow_fewer:
        validate_k(max(k_values), seed_metrics["n"])
    with open_space(
        vectors, seed_metrics["n"], spherical=spherical, k_of_all_runs=sum(k_values)
    ) as space:
        initial_centres = space.seed(seed_docs, len(runs))
        return run_lloyd_iterations(
            [Fit(start) for start in initial_centres], max_passes, after_pass
        )


def kmeans(
    vectors: Vectors,
    k: int,
    max_passes: int = DEFAULT_PASSES,
    seed: int = DEFAULT_SEED,
    **options,
) -> Fit:
    """Fit ``k`` clusters, initialized from randomly sampled documents; see :func:`kmeans_runs`."""
    return kmeans_runs(vectors, [(k, seed)], max_passes, **options)[0]


def kmeans_by(
    vectors: Vectors,
    key: str,
    k: int,
    max_passes: int = DEFAULT_PASSES,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fit a separate model per value of ``key``, including null, and return the assignments.

    The fits share scans, and large groups are distributed across tasks like any other corpus.
    """
    distinct_keys = vectors.rows.select(key).dropna().distinct()
    segments = Lookup(with_row_index(distinct_keys, "segment")[0], key)
    null_key_segment = {"segment": segments.n_rows}
    segmented = vectors.attach(segments, "left").rekey(
        lambda df: df.fillna(null_key_segment)
    )
    labels = kmeans(segmented, k, max_passes, seed, allow_fewer=True).assignments()
    return Lookup(segments.table, "segment").join(labels, "left").drop("segment")


def refine(
    vectors: Vectors,
    start: Vectors,
    max_passes: int = DEFAULT_PASSES,
    *,
    previous: Vectors | None = None,
    passes_made: int = 0,
    after_pass: PassCallback | None = None,
) -> Fit:
    """Warm-start k-means from the given centres, preserving their ``cluster`` IDs.

    To resume a run, set ``passes_made`` to its completed pass count and ``previous`` to the
    centres at the start of its last pass.
    """
    validate_max_passes(max_passes - passes_made)
    stored_centres = [
        store_centres(centres) for centres in (start, previous) if centres is not None
    ]
    k = stored_centres[0].table.selectExpr("size(collect_set(cluster))").first()[0]
    if k == 0:
        raise ValueError("there are no centres to start from")
    with open_space(vectors, k, *stored_centres) as space:
        loaded_centres = [space.place(centres) for centres in stored_centres]
        return run_lloyd_iterations(
            [Fit(*loaded_centres, passes=passes_made)], max_passes, after_pass
        )[0]

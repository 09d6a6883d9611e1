"""Interfaces between the k-means algorithms and a corpus prepared for repeated passes."""

from __future__ import annotations

from collections.abc import Callable, Hashable
from dataclasses import dataclass
from typing import Protocol

import numpy as np
from pyspark.sql import DataFrame

from termflock.operators.vectors import Vectors
from termflock.plans.joins import Lookup

# Relative scale of the random offset added to and subtracted from a centre's weights to split it.
SPLIT_PERTURBATION = 1e-4


@dataclass(frozen=True)
class StepResult:
    """The result of assigning every document and then updating the centres.

    ``totals`` builds a DataFrame of each cluster's ``size`` and ``error``, and ``sizes`` fetches
    only the sizes. ``sizes_key`` is equal for two steps whose clusters have the same sizes.
    """

    centres: Centres
    totals: Callable[[], DataFrame]
    sizes: Callable[[], np.ndarray]
    wssse: float
    sizes_key: Hashable


class Centres(Protocol):
    """A set of cluster centres bound to a :class:`Space`."""

    space: Space

    def vectors(self, heaviest: int | None = None) -> Vectors:
        """Return the centres as vectors keyed by ``cluster``.

        If ``heaviest`` is set, features outside a centre's top ``heaviest`` weights may be omitted.
        """

    def assignments(self) -> DataFrame:
        """Return each ``doc_id`` with its nearest ``cluster``, ``sq_dist`` and ``dot``."""

    def count_moves(self, previous: Centres) -> int:
        """Count the documents whose nearest centre differs between ``previous`` and this set."""

    def split(
        self, means: Centres, parents: list[tuple[int, int]], seed: int
    ) -> Centres:
        """Open a space with one segment for the members of each (segment, cluster) parent.

        Returns two centres per segment, created by perturbing the parent's centre in ``means`` in
        opposite directions.
        """


class Space(Protocol):
    """A cached corpus."""

    @property
    def max_splits(self) -> int:
        """The maximum number of parents per :meth:`Centres.split` call."""

    def origin(self) -> Centres:
        """Return a single zero centre for an unsegmented corpus. One pass updates it to the mean."""

    def seed(self, seed_docs: DataFrame, n_runs: int) -> list[Centres]:
        """Use each ``doc_id`` as the initial centre of its ``cluster`` and zero-based ``run``."""

    def place(self, stored_centres: Lookup) -> Centres:
        """Load stored centres, which must have been provided when the space was opened."""

    def step(self, runs: list[Centres]) -> list[StepResult]:
        """Run one pass for each set of centres."""

    def close(self) -> None:
        """Release the cache. Results stay valid, since they derive from checkpoints."""


def count_relabelled(previous: Centres, current: Centres) -> int:
    """Compute :meth:`Centres.count_moves` by joining assignments, so no task needs both models."""
    previous_labels = previous.assignments().selectExpr("doc_id", "cluster AS was")
    return (
        current.assignments()
        .join(previous_labels.hint("merge"), "doc_id")
        .where("cluster != was")
        .count()
    )

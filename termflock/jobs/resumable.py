"""Resumable k-means that writes a checkpoint after every pass."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from termflock.operators.kmeans import (
    DEFAULT_PASSES,
    DEFAULT_SEED,
    Fit,
    kmeans,
    refine,
    seed_centres,
)
from termflock.operators.vectors import Vectors
from termflock.sources.versions import VersionStore


@dataclass(frozen=True)
class KMeansCheckpoint:
    """The saved state of a k-means run, with one version per pass."""

    versions: VersionStore

    @property
    def passes(self) -> int:
        """The number of completed passes."""
        return len(self.versions.numbers)

    @property
    def converged(self) -> bool:
        """Whether the last pass left the assignments unchanged."""
        return self.versions.facts().get("converged", False)

    def centres(self, passes_ago: int = 0) -> Vectors:
        """Load the centres saved ``passes_ago`` passes before the latest one."""
        state = self.versions.read("centres", self.versions.latest - passes_ago)
        return Vectors.from_padded(state.drop("size", "error"))

    def totals(self) -> DataFrame:
        """Return each cluster's ``size`` and ``error`` from the last pass."""
        return Vectors.from_padded(self.versions.read("centres")).rows


def run_resumable_kmeans(
    vectors: Vectors,
    k: int,
    state_dir: str,
    max_passes: int = DEFAULT_PASSES,
    seed: int = DEFAULT_SEED,
) -> KMeansCheckpoint:
    """Start or resume the run in ``state_dir`` until convergence or ``max_passes`` total passes.

    The result matches an uninterrupted run regardless of the number of restarts, and checkpointed
    passes are never recomputed.
    """
    progress = KMeansCheckpoint(VersionStore(vectors.rows.sparkSession, state_dir))
    arguments = {"k": k, "seed": seed}
    if progress.versions.facts().get("arguments", arguments) != arguments:
        raise ValueError(
            f"{state_dir} holds a run with {progress.versions.facts()['arguments']}"
        )

    def save_checkpoint(fit: Fit) -> None:
        state = Vectors(fit.totals().coalesce(1), fit.centres().cells).padded()
        progress.versions.commit(
            {"centres": state}, arguments=arguments, converged=fit.converged
        )

    if progress.passes == 0:
        kmeans(vectors, k, max_passes, seed, after_pass=save_checkpoint)
    elif not progress.converged and progress.passes < max_passes:
        if progress.passes > 1:
            previous_centres = progress.centres(passes_ago=1)
        else:
            previous_centres = seed_centres(vectors, k, seed)
        refine(
            vectors,
            progress.centres(),
            max_passes,
            previous=previous_centres,
            passes_made=progress.passes,
            after_pass=save_checkpoint,
        )
    return progress

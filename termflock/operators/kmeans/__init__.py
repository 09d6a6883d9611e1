"""Distributed k-means on sparse vectors, with results that do not depend on partitioning."""

from termflock.operators.kmeans.bisecting import Tree, bisect, descend
from termflock.operators.kmeans.lloyd import (
    DEFAULT_PASSES,
    Fit,
    kmeans,
    kmeans_by,
    kmeans_runs,
    refine,
)
from termflock.operators.kmeans.seeding import DEFAULT_SEED, seed_centres, spread_seeds

__all__ = [
    "DEFAULT_PASSES",
    "DEFAULT_SEED",
    "Fit",
    "Tree",
    "bisect",
    "descend",
    "kmeans",
    "kmeans_by",
    "kmeans_runs",
    "refine",
    "seed_centres",
    "spread_seeds",
]

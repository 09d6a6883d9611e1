"""Cluster a corpus in one of four modes and report each cluster's size, error and top terms.

====  ================  =================  =====================
mode  features          algorithm          top terms
====  ================  =================  =====================
W     word counts       k-means            by weight in the centre
T     TF-IDF            k-means            by weight in the centre
K     hashed TF-IDF     k-means            by count in the members
B     hashed TF-IDF     bisecting k-means  by count in the members
====  ================  =================  =====================
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from termflock.functions.text import replace_line_breaks
from termflock.operators import summaries
from termflock.operators.features import (
    Weighting,
    fit_counts,
    fit_hashed_tfidf,
    fit_tfidf,
)
from termflock.operators.kmeans import (
    DEFAULT_PASSES,
    DEFAULT_SEED,
    Fit,
    Tree,
    bisect,
    kmeans,
)
from termflock.operators.kmeans.lloyd import validate_k, validate_max_passes
from termflock.plans.joins import Lookup, get_broadcast_limit
from termflock.sources.models import Model
from termflock.sources.reports import write_report
from termflock.sources.text_files import store_corpus

HASHED_SEED = 42
# Size of one assignment row in a lookup table.
LABEL_BYTES = 32


@dataclass(frozen=True)
class ClusteringMode:
    """A combination of feature weighting and clustering algorithm."""

    fit_weighting: Callable[..., Weighting]
    hashed: bool = False
    bisecting: bool = False

    @property
    def least_k(self) -> int:
        """The minimum allowed number of clusters."""
        return 2 if self.hashed else 1

    @property
    def algorithm(self) -> str:
        """The algorithm name used in reports."""
        return "Bisecting K-Means" if self.bisecting else "K-Means"


MODES = {
    "W": ClusteringMode(fit_counts),
    "T": ClusteringMode(fit_tfidf),
    "K": ClusteringMode(fit_hashed_tfidf, hashed=True),
    "B": ClusteringMode(fit_hashed_tfidf, hashed=True, bisecting=True),
}


@dataclass(frozen=True)
class ClusteringResult:
    """A clustered corpus."""

    docs: DataFrame
    n_docs: int
    mode: ClusteringMode
    k: int
    weighting: Weighting
    fit: Fit | Tree

    @cached_property
    def assignments(self) -> DataFrame:
        """The zero-based ``cluster`` and the ``sq_dist`` for each ``doc_id``."""
        if self.mode.hashed and not self.mode.bisecting:
            labels = self.fit.assignments(rescore=True)
        else:
            labels = self.fit.assignments()
        return labels.select("doc_id", "cluster", "sq_dist")

    def model(self) -> Model:
        """Build a model from the weighting and centres for scoring new documents."""
        return Model(self.weighting, self.fit.centres())

    def labelled_texts(self) -> DataFrame:
        """Return the assignments with each document's ``text``."""
        if self.mode.hashed and LABEL_BYTES * self.n_docs > get_broadcast_limit(
            self.docs.sparkSession
        ):
            # Map-side scoring is far cheaper than a shuffle join between texts and assignments.
            model = self.model()
            if model.predicts_in_place(self.docs):
                labelled = model.predict(self.docs.selectExpr("*", "text AS original"))
                return labelled.withColumnRenamed("original", "text")
        return Lookup(self.assignments, "doc_id").join_even(self.docs)

    def describe(self, distinct_docs: bool = False) -> DataFrame:
        """Return the ``size``, ``error`` and ``terms`` of all ``k`` clusters.

        With ``distinct_docs``, duplicate documents count once, except in the overall ``wssse``.
        """
        if not self.mode.hashed and not distinct_docs:
            return self.fit.describe()
        labelled = self.labelled_texts()
        clusters = self.docs.sparkSession.range(0, self.k, 1, 1).selectExpr(
            "int(id) AS cluster"
        )
        if not distinct_docs:
            return summaries.describe_by_count(labelled, clusters)
        summary = summaries.describe_distinct(
            summaries.deduplicate_by_tokens(labelled), clusters
        )
        if self.mode.hashed:
            return summary
        return summaries.describe_by_weight(self.fit.centres(), summary.drop("terms"))

    def report(
        self, distinct_docs: bool = False, size_as_error_share: bool = False
    ) -> DataFrame:
        """Build the single-row report, with one-based cluster ids.

        With ``size_as_error_share``, ``size`` is the cluster's per-mille share of the error
        instead of its member count.
        """
        summary = self.describe(distinct_docs)
        if size_as_error_share:
            summary = summaries.with_error_shares(summary).withColumn(
                "size", col("share")
            )
        return summaries.nest_report(summary, self.mode.algorithm, id_offset=1)

    def publish(self, output_dir: str) -> DataFrame:
        """Overwrite the model and ``assignments`` table in ``output_dir`` and return that table."""
        self.model().save(output_dir, assignments=self.assignments)
        reader = self.docs.sparkSession.read.schema(self.assignments.schema)
        return reader.parquet(f"{output_dir}/assignments")


def find_mode(name: str) -> ClusteringMode:
    """Look up a clustering mode by name, raising ``ValueError`` if it is unknown."""
    if name not in MODES:
        raise ValueError(f"mode must be one of {', '.join(MODES)}, not {name!r}")
    return MODES[name]


def cluster_documents(
    docs: DataFrame,
    mode: str,
    k: int,
    max_passes: int = DEFAULT_PASSES,
    seed: int | None = None,
    n_docs: int | None = None,
) -> ClusteringResult:
    """Cluster a table of ``doc_id`` and ``text``. Pass ``n_docs`` to skip counting its rows.

    Invalid arguments raise ``ValueError`` before fitting starts.
    """
    mode_config = find_mode(mode)
    validate_max_passes(max_passes)
    docs = docs.select("doc_id", "text")
    n_docs = n_docs or docs.count()
    validate_k(k, n_docs, mode_config.least_k)
    if seed is None:
        seed = HASHED_SEED if mode_config.hashed else DEFAULT_SEED
    weighting = mode_config.fit_weighting(docs, n_docs=n_docs)
    vectors = weighting.transform_fitted(docs)
    fit_fn = bisect if mode_config.bisecting else kmeans
    return ClusteringResult(
        docs, n_docs, mode_config, k, weighting, fit_fn(vectors, k, max_passes, seed)
    )


def cluster_text_files(
    spark: SparkSession,
    path: str,
    mode: str,
    k: int,
    max_passes: int,
    output: str,
    **options: bool,
) -> ClusteringResult:
    """Cluster the lines of text files and overwrite the JSON report in ``<output>/report``.

    ``options`` are passed to :meth:`ClusteringResult.report`.
    """
    find_mode(mode)
    validate_max_passes(max_passes)
    docs, n_docs = store_corpus(spark, path)
    clustering = cluster_documents(docs, mode, k, max_passes, n_docs=n_docs)
    write_report(clustering.report(**options), f"{output}/report")
    return clustering


def cluster_table(
    table: DataFrame,
    id_column: str,
    text_column: str,
    mode: str,
    k: int,
    max_passes: int,
    output: str,
    **options: bool,
) -> ClusteringResult:
    """Cluster a table of multi-line texts with unique integer ids.

    Writes the same report as :func:`cluster_text_files`.
    """
    docs = table.select(
        col(id_column).cast("bigint").alias("doc_id"),
        replace_line_breaks(text_column).alias("text"),
    )
    clustering = cluster_documents(docs, mode, k, max_passes)
    write_report(clustering.report(**options), f"{output}/report")
    return clustering

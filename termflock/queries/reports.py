"""End-to-end clustering jobs that write their results."""

from pyspark.sql import DataFrame, SparkSession

from termflock.jobs.clustering import (
    cluster_documents,
    cluster_table,
    cluster_text_files,
)
from termflock.jobs.refit import publish_renumbered
from termflock.jobs.requests import run_requests
from termflock.jobs.resumable import run_resumable_kmeans
from termflock.operators.changes import apply_feed
from termflock.operators.features import word_counts
from termflock.operators.kmeans import DEFAULT_PASSES, DEFAULT_SEED
from termflock.operators.summaries import with_running_error, unnest_report
from termflock.plans.checkpoints import scratch_table
from termflock.plans.layout import repartition_small_scan
from termflock.queries import inputs
from termflock.sources.files import overwrite_table
from termflock.sources.reports import read_report
from termflock.sources.tables import read_table
from termflock.sources.text_files import store_corpus

PASSES_BEFORE_STOP = 3


def _report_on_files(
    spark: SparkSession,
    folder: str,
    mode: str,
    k: int,
    output: str | None,
    **options: bool,
) -> tuple[DataFrame, DataFrame]:
    """Cluster the review files and return the written report's entries and the assignments."""
    output = inputs.resolve_output_folder(spark, output)
    corpus_path = inputs.unpack_review_files(spark, folder)
    clustering = cluster_text_files(
        spark, corpus_path, mode, k, DEFAULT_PASSES, output, **options
    )
    return unnest_report(read_report(spark, f"{output}/report")), clustering.assignments


def _join_assignments(entries: DataFrame, assignments: DataFrame) -> DataFrame:
    labels = assignments.selectExpr("doc_id", "cluster + 1 AS id", "sq_dist")
    return labels.join(entries.hint("broadcast"), "id").selectExpr(
        "doc_id",
        "algorithm",
        "id AS cluster_id",
        "sq_dist",
        "size",
        "error",
        "wssse",
        "terms",
    )


def word_count_kmeans_report(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Cluster the review files by word counts and write the JSON report."""
    entries, _ = _report_on_files(spark, folder, "W", inputs.K, output)
    return entries


def tfidf_kmeans_report(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Cluster the review files by TF-IDF and write the JSON report."""
    entries, _ = _report_on_files(spark, folder, "T", inputs.K, output)
    return entries


def hashed_kmeans_report(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Run hashed k-means on the review files and join each document to its report entry."""
    return _join_assignments(
        *_report_on_files(spark, folder, "K", inputs.HASHED_K, output)
    )


def hashed_bisecting_report(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Run bisecting k-means on the review files and join each document to its report entry."""
    return _join_assignments(
        *_report_on_files(spark, folder, "B", inputs.HASHED_K, output)
    )


def error_share_kmeans_report(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the TF-IDF report on the review files, sizing each cluster by its error share."""
    entries, _ = _report_on_files(
        spark, folder, "T", inputs.K, output, size_as_error_share=True
    )
    return entries


def distinct_hashed_kmeans_report(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the hashed k-means report on the review files, counting duplicate lines once."""
    entries, _ = _report_on_files(
        spark, folder, "K", inputs.HASHED_K, output, distinct_docs=True
    )
    return entries


def fitted_error_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Compute cumulative hashed k-means errors over the distinct lines of the review files.

    The final total equals ``wssse`` minus the error of the duplicate lines.
    """
    docs, n_docs = store_corpus(spark, inputs.unpack_review_files(spark, folder))
    clustering = cluster_documents(docs, "K", inputs.HASHED_K, n_docs=n_docs)
    errors = with_running_error(clustering.describe(distinct_docs=True))
    return errors.selectExpr(
        "cluster + 1 AS id", "size", "error", "running_error", "wssse"
    )


def run_requested_jobs(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Validate user-entered requests and write a report on the review files for each valid one."""
    requests = read_table(spark, folder, "run_requests")
    corpus_path = inputs.unpack_review_files(spark, folder)
    return run_requests(
        requests, corpus_path, inputs.resolve_output_folder(spark, output)
    )


def document_table_report(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Cluster a table of multi-line documents by TF-IDF and write the JSON report."""
    output = inputs.resolve_output_folder(spark, output)
    table = repartition_small_scan(read_table(spark, folder, "documents"), "doc_id")
    cluster_table(table, "doc_id", "text", "T", inputs.K, DEFAULT_PASSES, output)
    return unnest_report(read_report(spark, f"{output}/report"))


def publish_review_clusters(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Fit TF-IDF k-means on the stored reviews and publish the assignments with their model."""
    clustering = cluster_documents(inputs.reviews(spark, folder), "T", inputs.K)
    published = clustering.publish(inputs.resolve_output_folder(spark, output))
    return published.withColumnRenamed("doc_id", "review_id")


def refit_with_stable_ids(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Refit after applying the change feed, preserve cluster IDs, and report reassignments."""
    output = inputs.resolve_output_folder(spark, output)
    old_fit = cluster_documents(inputs.reviews(spark, folder), "T", inputs.K)
    old_labels = overwrite_table(old_fit.assignments, f"{output}/old_assignments")
    stored = old_fit.docs.withColumnRenamed("doc_id", "review_id")
    current = apply_feed(stored, read_table(spark, folder, "review_feed"), "text")
    docs = scratch_table(current.withColumnRenamed("review_id", "doc_id"))
    new_fit = cluster_documents(docs, "T", inputs.K, seed=DEFAULT_SEED + 1)
    return publish_renumbered(new_fit, old_labels, output).withColumnRenamed(
        "doc_id", "review_id"
    )


def resume_kmeans_after_stop(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Stop a word-count k-means fit early, then resume it using only the saved state."""
    progress_folder = f"{inputs.resolve_output_folder(spark, output)}/progress"
    vectors = word_counts(inputs.reviews(spark, folder))
    stopped_at = run_resumable_kmeans(
        vectors, inputs.K, progress_folder, PASSES_BEFORE_STOP
    ).passes
    progress = run_resumable_kmeans(vectors, inputs.K, progress_folder)
    return progress.totals().selectExpr(
        "cluster",
        "size",
        "error",
        f"{progress.passes} AS passes",
        f"{progress.passes - stopped_at} AS resumed_passes",
    )

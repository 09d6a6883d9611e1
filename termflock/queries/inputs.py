"""Load warehouse tables with the schemas that the operators expect."""

from pyspark.sql import DataFrame, SparkSession

from termflock.operators.changes import filter_events
from termflock.operators.features import fit_tfidf
from termflock.operators.vectors import Vectors
from termflock.plans.checkpoints import checkpoint, scratch_path
from termflock.plans.layout import repartition_small_scan
from termflock.sources.tables import read_table
from termflock.sources.text_files import write_text_files

# Default cluster counts for exact and hashed features.
K = 5
HASHED_K = 8


def reviews(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """Read all stored reviews as documents."""
    table = read_table(spark, folder, "reviews")
    return repartition_small_scan(
        table.selectExpr("review_id AS doc_id", *columns, "text"), "doc_id"
    )


def read_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Read the non-null author-assigned topics as ``cluster``."""
    table = read_table(spark, folder, "review_tags").where("topic IS NOT NULL")
    return table.selectExpr("review_id AS doc_id", "topic AS cluster")


def members(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored reviews that have a topic."""
    return reviews(spark, folder).join(read_tags(spark, folder), "doc_id")


def build_member_vectors(
    spark: SparkSession, folder: str, reused: bool = False
) -> Vectors:
    """Build TF-IDF vectors for the tagged reviews, with the IDF fitted on all reviews.

    Set ``reused`` to checkpoint the join of reviews and tags so that it runs only once.
    """
    docs = reviews(spark, folder)
    tagged = docs.join(read_tags(spark, folder), "doc_id")
    return fit_tfidf(docs).transform(checkpoint(tagged) if reused else tagged)


def read_added_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Read the reviews added by the change feed as documents, keyed by event ID."""
    events = filter_events(
        repartition_small_scan(read_table(spark, folder, "review_feed"), "event_id"),
        "add",
    )
    return events.selectExpr("event_id AS doc_id", "text")


def given_centres(spark: SparkSession, folder: str) -> Vectors:
    """Read the analyst-defined word-count centres."""
    table = read_table(spark, folder, "topic_centres")
    return Vectors.from_cells(
        table.selectExpr("topic AS cluster", "term AS feature", "weight")
    )


def unpack_review_files(spark: SparkSession, folder: str) -> str:
    """Unpack the archived review files into a new folder of text files, and return its path."""
    path = scratch_path(spark, "corpus")
    write_text_files(read_table(spark, folder, "review_files"), path)
    return path


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return ``output`` if provided, otherwise a new scratch path."""
    return output or scratch_path(spark, "output")

"""A corpus-wide cluster report, updated incrementally from add, edit and delete events."""

from math import inf

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnotnull, when

from termflock.operators.changes import (
    ChangeSet,
    initial_states,
    get_latest_feed_states,
)
from termflock.operators.scoring import Scorer
from termflock.operators.summaries import (
    describe_cluster_counts,
    nest_report,
    aggregate_cluster_counts,
)
from termflock.operators.vectors import Vectors
from termflock.plans.checkpoints import checkpoint
from termflock.sources.keyed_table import KeyedTable
from termflock.sources.reports import read_report, write_report
from termflock.sources.versions import PART
from termflock.streaming.job import StreamJob

REVIEWS_PER_PART = 1_000_000


class LiveReport(StreamJob):
    """Maintains review assignments and cluster term counts, and writes a report after each batch.

    Each batch adds the term counts of the changed reviews' new texts and subtracts the old ones.
    Unchanged reviews are not relabelled or retokenised. Reviews are range-partitioned by id, so a
    batch reads only the affected partitions, and it writes only the counts that changed.
    """

    def __init__(self, centres: Vectors, folder: str):
        spark = centres.rows.sparkSession
        self._reviews = KeyedTable(spark, folder, "review_id")
        self._tally = KeyedTable(spark, f"{folder}/tally", "cluster", "is_term", "term")
        super().__init__(self._reviews.versions)
        self._scorer = Scorer(centres)
        self._report_path = f"{folder}/report"

    def load(self, reviews: DataFrame) -> None:
        """Bootstrap labels and counts from the initial review snapshot, unless already loaded."""
        if not self._reviews.exists:
            n_partitions = reviews.count() // REVIEWS_PER_PART + 1
            probabilities = [i / n_partitions for i in range(1, n_partitions + 1)]
            cuts = sorted(
                set(
                    reviews.approxQuantile(
                        "review_id", probabilities, 0.1 / n_partitions
                    )
                )
            ) or [0.0]
            labelled = self._scorer.label(initial_states(reviews, "text"))
            self._reviews.upsert(
                _with_range_partition(labelled, cuts).hint("rebalance", PART), cuts=cuts
            )
        if not self._tally.exists:
            self._tally.upsert(
                _fill_null_terms(aggregate_cluster_counts(self._reviews.read()))
            )

    def select(self, stream: DataFrame) -> DataFrame:
        return stream.select(
            "event_id", "review_id", "change_kind", "changed_at", "text"
        )

    def absorb(self, batch_df: DataFrame, batch: int) -> None:
        labelled = self._scorer.label(get_latest_feed_states(batch_df, "text"))
        incoming = checkpoint(
            _with_range_partition(labelled, self.versions.facts(0)["cuts"])
        )
        changes = ChangeSet.between(self._reviews.read_matching(incoming), incoming)
        # Commit the counts first. After a failure between commits, the retry writes only reviews.
        if self._tally.versions.facts().get("batch") != batch:
            deltas = _fill_null_terms(
                aggregate_cluster_counts(changes.signed(), n="sign")
            ).where("n != 0 OR error != 0")
            counts = self._tally.combine(deltas, n="sum", error="sum")
            clamped_error = expr("IF(n > 0, greatest(error, 0), 0)")
            self._tally.upsert(counts.withColumn("error", clamped_error), batch=batch)
        self._reviews.upsert(changes.states.hint("rebalance", PART), batch=batch)

    def publish(self) -> None:
        term = when(col("is_term"), col("term"))
        counts = (
            self._tally.read().where("n > 0").withColumn("term", term).drop("is_term")
        )
        summaries = describe_cluster_counts(counts, self._scorer.clusters)
        write_report(nest_report(summaries, "K-Means"), self._report_path)

    def assignments(self) -> DataFrame:
        """Return the ``cluster`` and ``sq_dist`` of every non-deleted review."""
        return (
            self._reviews.read()
            .where("NOT deleted")
            .select("review_id", "cluster", "sq_dist")
        )

    def result(self) -> DataFrame:
        return read_report(self.versions.spark, self._report_path)


def _with_range_partition(states: DataFrame, cuts: list[float]) -> DataFrame:
    """Add each review's range partition. Ids above the initial load go to the last partition."""
    bucketizer = Bucketizer(
        splits=[-inf, *cuts, inf], inputCol="review_id", outputCol=PART
    )
    return bucketizer.transform(states).withColumn(PART, col(PART).cast("int"))


def _fill_null_terms(counts: DataFrame) -> DataFrame:
    """Add ``is_term`` and replace null terms with empty strings, as null join keys never match."""
    return counts.withColumn("is_term", isnotnull("term")).fillna("", ["term"])

"""Incrementally update a stored corpus and its term statistics from a change feed.

Merges are idempotent: replaying all or part of a feed writes nothing.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_distinct, explode, expr

from termflock.functions.text import split_tokens
from termflock.operators.changes import (
    ChangeSet,
    initial_states,
    get_latest_feed_states,
    get_latest_states,
    unknown_events,
)
from termflock.operators.features import document_frequencies, with_idf
from termflock.plans.checkpoints import checkpoint, checkpoint_with
from termflock.plans.joins import Lookup
from termflock.sources.keyed_table import KeyedTable

REVIEW_COLUMNS = ("business_id", "stars", "text")


class ReviewStore:
    """A review table updated from a change feed, with a quarantine table for unsupported events."""

    def __init__(self, spark: SparkSession, store_dir: str):
        self._states = KeyedTable(spark, f"{store_dir}/reviews", "review_id")
        self._quarantine = KeyedTable(spark, f"{store_dir}/quarantine", "event_id")

    def load(self, reviews: DataFrame) -> None:
        """Load the initial snapshot of ``reviews``, unless the table already exists."""
        if not self._states.exists:
            self._states.upsert(initial_states(reviews, *REVIEW_COLUMNS))

    def merge(self, feed: DataFrame) -> int:
        """Apply ``feed`` and return the number of changed reviews."""
        self._set_aside(unknown_events(feed))
        incoming = checkpoint(get_latest_feed_states(feed, *REVIEW_COLUMNS))
        changes = ChangeSet.between(self._states.read_matching(incoming), incoming)
        if changes.count:
            self._states.upsert(changes.states)
        return changes.count

    def _set_aside(self, events: DataFrame) -> None:
        if not self._quarantine.exists:
            self._quarantine.upsert(events)
            return
        new_events = events.join(
            self._quarantine.read_matching(events), "event_id", "left_anti"
        )
        new_events, metrics = checkpoint_with(new_events, n="count(*)")
        if metrics["n"]:
            self._quarantine.upsert(new_events)

    def reviews(self) -> DataFrame:
        """Return the current reviews, each with the ``last_event_id`` that changed it, if any."""
        return self._states.read().where("NOT deleted").drop("changed_at", "deleted")

    def quarantined(self) -> DataFrame:
        """Return the quarantined events."""
        return self._quarantine.read()


class FrequencyStore:
    """Document frequencies of ``reviews``, maintained incrementally from changed reviews.

    Only changed reviews are stored with the frequencies; a review's original text is looked up in
    ``reviews`` when needed.
    """

    def __init__(self, reviews: DataFrame, store_dir: str):
        self._original = initial_states(reviews, "text")
        self._changed = KeyedTable(reviews.sparkSession, store_dir, "review_id")
        self._versions = self._changed.versions

    def load(self) -> None:
        """Compute initial frequencies over the full corpus, unless the store already exists."""
        if not self._changed.exists:
            tables = {"frequencies": document_frequencies(self._original)}
            self._changed.upsert(
                self._original.limit(0), tables, n_docs=self._original.count()
            )

    def merge(self, feed: DataFrame) -> int:
        """Apply ``feed`` and return the number of changed reviews."""
        incoming = checkpoint(get_latest_feed_states(feed, "text"))
        incoming_ids = Lookup(incoming.select("review_id"), "review_id")
        existing = incoming_ids.join_even(self._original, "left_semi")
        existing = get_latest_states(
            existing.unionByName(self._changed.read_matching(incoming))
        )
        changes = ChangeSet.between(existing, incoming)
        if changes.count:
            signed_changes = changes.signed()
            deltas = signed_changes.select(
                explode(array_distinct(split_tokens())), "sign"
            )
            frequencies = (
                self._versions.read("frequencies").union(deltas).groupBy("feature")
            )
            tables = {
                "frequencies": frequencies.agg(expr("sum(df) AS df")).where("df > 0")
            }
            n_docs_delta = signed_changes.selectExpr("coalesce(sum(sign), 0)").first()[
                0
            ]
            n_docs = self._versions.facts()["n_docs"] + n_docs_delta
            self._changed.upsert(changes.states, tables, n_docs=n_docs)
        return changes.count

    def idf(self, base_version: int = 0) -> DataFrame:
        """Return each feature's current ``df`` and ``idf``, and ``old_df`` at ``base_version``."""
        old = self._versions.read("frequencies", base_version).selectExpr(
            "feature", "df AS old_df"
        )
        combined = old.unionByName(
            self._versions.read("frequencies"), allowMissingColumns=True
        )
        frequencies = combined.groupBy("feature").agg(
            expr("coalesce(sum(old_df), 0) AS old_df"),
            expr("coalesce(sum(df), 0) AS df"),
        )
        return with_idf(frequencies, self._versions.facts()["n_docs"])

"""Process a change feed of added, edited and deleted reviews.

Events may be duplicated or arrive out of order. Each review's state is therefore versioned by the
``changed_at`` and ``last_event_id`` that produced it, and a deleted review keeps a tombstone row so
that an older event cannot restore it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from termflock.plans.checkpoints import checkpoint, checkpoint_with
from termflock.plans.joins import Lookup
from termflock.plans.layout import union_all
from termflock.plans.ordering import top_per_group

CHANGE_KINDS = ("add", "edit", "delete")
LATEST_FIRST_ORDER = "changed_at DESC NULLS LAST, last_event_id DESC"


def filter_events(feed: DataFrame, *kinds: str) -> DataFrame:
    """Return deduplicated events of the given kinds from a batch or streaming DataFrame."""
    return feed.where(col("change_kind").isin(*kinds)).dropDuplicates(["event_id"])


def unknown_events(feed: DataFrame) -> DataFrame:
    """Return deduplicated events whose ``change_kind`` is null or unrecognized."""
    is_known = coalesce(col("change_kind").isin(*CHANGE_KINDS), lit(False))
    return feed.where(~is_known).dropDuplicates(["event_id"])


def initial_states(reviews: DataFrame, *columns: str) -> DataFrame:
    """Convert stored reviews to initial states that any event supersedes."""
    return reviews.selectExpr(
        "review_id",
        *columns,
        "CAST(NULL AS timestamp_ntz) AS changed_at",
        "CAST(NULL AS bigint) AS last_event_id",
        "false AS deleted",
    )


def get_latest_feed_states(feed: DataFrame, *columns: str) -> DataFrame:
    """Return the latest state of each review in the feed."""
    states = feed.where(col("change_kind").isin(*CHANGE_KINDS)).selectExpr(
        "review_id",
        *columns,
        "changed_at",
        "event_id AS last_event_id",
        "change_kind = 'delete' AS deleted",
    )
    return get_latest_states(states)


def apply_feed(reviews: DataFrame, feed: DataFrame, *columns: str) -> DataFrame:
    """Apply the feed's upserts and deletes. Reviews are shuffled only for large change sets."""
    changed = checkpoint(get_latest_feed_states(feed, *columns))
    unchanged = Lookup(changed.select("review_id"), "review_id").join_even(
        reviews, "left_anti"
    )
    dfs = (unchanged, changed.where("NOT deleted"))
    return union_all(df.select("review_id", *columns) for df in dfs)


def get_latest_states(states: DataFrame) -> DataFrame:
    """Return the latest state of each review."""
    return top_per_group(states, ["review_id"], LATEST_FIRST_ORDER, 1).drop("rank")


@dataclass(frozen=True)
class ChangeSet:
    """New review states, each paired with the state it replaces in the ``old`` column."""

    pairs: DataFrame
    count: int

    @classmethod
    def between(cls, current: DataFrame, incoming: DataFrame) -> ChangeSet:
        """Compare two tables with one state per review, ignoring stale or duplicate updates."""
        old_states = current.selectExpr("review_id", "struct(*) AS old").hint("merge")
        is_newer = """old.changed_at IS NULL
            OR struct(changed_at, last_event_id) > struct(old.changed_at, old.last_event_id)"""
        pairs = incoming.join(old_states, "review_id", "left").where(is_newer)
        checkpointed, metrics = checkpoint_with(pairs, n="count(*)")
        return cls(checkpointed, metrics["n"])

    @property
    def states(self) -> DataFrame:
        """The new states, including tombstones."""
        return self.pairs.drop("old")

    def signed(self) -> DataFrame:
        """Return inserted review versions with ``sign`` 1 and retracted ones with ``sign`` -1."""
        insertions = self.states.selectExpr("*", "1 AS sign")
        retractions = self.pairs.selectExpr("old.*", "-1 AS sign")
        return insertions.unionByName(retractions).where("NOT deleted")

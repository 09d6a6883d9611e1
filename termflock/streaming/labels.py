"""Streaming jobs that assign texts to the nearest of a fixed set of word-count centroids."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from termflock.operators.changes import filter_events
from termflock.operators.scoring import Scorer
from termflock.operators.vectors import Vectors
from termflock.sources.keyed_table import KeyedTable
from termflock.sources.versions import VersionStore
from termflock.streaming.job import StreamJob


def _aggregate_totals(labelled: DataFrame, *group_cols: str) -> DataFrame:
    grouped = labelled.groupBy(*group_cols, "cluster")
    return grouped.agg(expr("count(*) AS size"), expr("sum(sq_dist) AS error"))


class LabelEvents(StreamJob):
    """Appends one row per add or edit event, with the review's ``cluster`` and ``sq_dist``."""

    def __init__(self, centres: Vectors, folder: str):
        super().__init__(VersionStore(centres.rows.sparkSession, folder))
        self._label = Scorer(centres).label

    def select(self, stream: DataFrame) -> DataFrame:
        return filter_events(stream, "add", "edit").select(
            "event_id", "review_id", "text"
        )

    def absorb(self, batch_df: DataFrame, batch: int) -> None:
        self.versions.commit(
            {"labels": self._label(batch_df).drop("text")}, batch=batch
        )

    def result(self) -> DataFrame:
        return self.versions.read("labels", *self.versions.numbers)


class SummariseFiles(StreamJob):
    """Appends the per-cluster ``size`` and ``error`` of each incoming text file."""

    def __init__(self, centres: Vectors, folder: str):
        super().__init__(VersionStore(centres.rows.sparkSession, folder))
        self._label = Scorer(centres).label

    def select(self, stream: DataFrame) -> DataFrame:
        return stream.select("file_id", "path", "text")

    def absorb(self, batch_df: DataFrame, batch: int) -> None:
        summaries = _aggregate_totals(self._label(batch_df), "file_id", "path")
        self.versions.commit({"summaries": summaries}, batch=batch)

    def result(self) -> DataFrame:
        return self.versions.read("summaries", *self.versions.numbers)


class DailyVolume(StreamJob):
    """Maintains ``size`` and ``error`` totals of added reviews per ``event_day`` and cluster.

    A late event updates the totals for its event date, with no limit on lateness.
    """

    def __init__(self, centres: Vectors, folder: str):
        self._days = KeyedTable(
            centres.rows.sparkSession, folder, "event_day", "cluster"
        )
        super().__init__(self._days.versions)
        self._label = Scorer(centres).label

    def select(self, stream: DataFrame) -> DataFrame:
        return filter_events(stream, "add").selectExpr(
            "date(changed_at) AS event_day", "text"
        )

    def absorb(self, batch_df: DataFrame, batch: int) -> None:
        batch_totals = _aggregate_totals(self._label(batch_df), "event_day")
        self._days.upsert(
            self._days.combine(batch_totals, size="sum", error="sum"), batch=batch
        )

    def result(self) -> DataFrame:
        return self._days.read()

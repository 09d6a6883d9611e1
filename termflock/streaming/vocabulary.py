"""Vocabulary statistics updated incrementally from the review stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from termflock.operators.changes import filter_events
from termflock.operators.features import bag_of_words, with_idf
from termflock.sources.keyed_table import KeyedTable
from termflock.streaming.job import StreamJob


class TermStatistics(StreamJob):
    """Maintains each term's count ``n``, ``df`` and ``first_day`` across added reviews.

    Each batch upserts only the terms it contains. IDF depends on the total document count, so it
    is computed at read time.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._terms = KeyedTable(spark, folder, "feature")
        super().__init__(self._terms.versions)

    def select(self, stream: DataFrame) -> DataFrame:
        return filter_events(stream, "add").selectExpr(
            "date(changed_at) AS day", "text"
        )

    def absorb(self, batch_df: DataFrame, batch: int) -> None:
        batch_stats = (
            bag_of_words(batch_df)
            .groupBy("feature")
            .agg(
                expr("sum(n) AS n"),
                expr("count(*) AS df"),
                expr("min(day) AS first_day"),
            )
        )
        merged_stats = self._terms.combine(
            batch_stats, n="sum", df="sum", first_day="min"
        )
        n_docs = self.versions.facts().get("n_docs", 0) + batch_df.count()
        self._terms.upsert(merged_stats, batch=batch, n_docs=n_docs)

    def result(self) -> DataFrame:
        return with_idf(self._terms.read(), self.versions.facts()["n_docs"])

"""Online k-means that updates centroids from new reviews without refitting on earlier ones."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from termflock.operators.changes import filter_events
from termflock.operators.scoring import Scorer
from termflock.operators.summaries import aggregate_cluster_counts
from termflock.operators.vectors import Vectors
from termflock.plans.checkpoints import checkpoint
from termflock.plans.joins import Lookup
from termflock.sources.versions import VersionStore
from termflock.streaming.job import StreamJob


class OnlineKMeans(StreamJob):
    """Updates each word-count centroid to the running mean of all reviews assigned to it.

    Reviews are assigned using the centroids as of the start of their arrival month, so the result
    does not depend on micro-batch boundaries within a month. A late review that arrives after a
    newer month has started is treated as part of that newer month.
    """

    def __init__(self, start: Vectors, folder: str):
        super().__init__(VersionStore(start.rows.sparkSession, folder))
        self._start = start.with_key("size", "0L")

    def select(self, stream: DataFrame) -> DataFrame:
        month_expr = "year(received_at) * 100 + month(received_at) AS month"
        return filter_events(stream, "add").selectExpr(month_expr, "text")

    def absorb(self, batch_df: DataFrame, batch: int) -> None:
        months = batch_df.selectExpr("sort_array(collect_set(month))").first()[0]
        for month in months:
            metadata = self.versions.facts()
            if metadata and [batch, month] <= metadata["position"]:
                continue
            if not metadata or month > metadata["open_month"]:
                metadata = {"open_month": month, "opened_at": self.versions.latest}
            month_df = batch_df.where(f"month = {month}")
            new_centres = self._move(
                Scorer(self.centres_at(metadata["opened_at"])).label(month_df)
            )
            completed_batch = batch if month == months[-1] else batch - 1
            metadata = metadata | {"position": [batch, month], "batch": completed_batch}
            self.versions.commit({"centres": new_centres}, **metadata)

    def _move(self, labelled: DataFrame) -> DataFrame:
        """Return the centroids updated with ``labelled``, and their cumulative counts ``n``."""
        counts = aggregate_cluster_counts(labelled).selectExpr(
            "cluster", "term AS feature", "n"
        )
        if self.versions.latest is not None:
            previous = (
                self.versions.read("centres").where("size > 0").select(*counts.columns)
            )
            counts = (
                counts.union(previous)
                .groupBy("cluster", "feature")
                .agg(expr("sum(n) AS n"))
            )
        counts = checkpoint(counts)
        cluster_sizes = counts.where("feature IS NULL").selectExpr(
            "cluster", "n AS size"
        )
        size_lookup = Lookup(cluster_sizes, "cluster")
        means = size_lookup.join(counts).selectExpr(
            "*", "IF(feature IS NULL, NULL, n / size) AS weight"
        )
        empty_clusters = size_lookup.join(self._start.padded(), "left_anti")
        return means.unionByName(empty_clusters, allowMissingColumns=True)

    def centres_at(self, version: int | None) -> Vectors:
        """Return the centroids and their ``size`` at ``version``, or the initial ones if None."""
        if version is None:
            return self._start
        return Vectors.from_padded(self.versions.read("centres", version).drop("n"))

    def result(self) -> DataFrame:
        return self.centres_at(self.versions.latest).cells.where("weight != 0")

"""Base class for streaming jobs with exactly-once processing."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from termflock.plans.checkpoints import checkpoint
from termflock.session import default_settings
from termflock.sources.versions import VersionStore

STREAM_DEFAULTS = {
    # Duplicates may arrive arbitrarily late, so deduplication state is never evicted. RocksDB
    # keeps it on disk instead of on the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # A batch's file paths are already known, so listing them does not need one task per file.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "16",
}


class StreamJob(ABC):
    """Applies micro-batches idempotently to versioned tables.

    On restart, Spark replays the last batch missing from its commit log. Each version records the
    id of the batch it completes, so a batch that was already applied is detected and skipped.
    """

    def __init__(self, versions: VersionStore):
        self.versions = versions

    @abstractmethod
    def select(self, stream: DataFrame) -> DataFrame:
        """Select the rows and columns that the job needs from the stream."""

    @abstractmethod
    def absorb(self, batch_df: DataFrame, batch: int) -> None:
        """Process one micro-batch. Its final commit must include ``batch=batch`` as metadata."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output committed so far."""

    def publish(self) -> None:
        """Refresh any output derived from the committed tables. Runs after every batch."""

    def start(self, stream: DataFrame, **trigger) -> StreamingQuery:
        """Start or restart the job in the background, with the given Spark trigger."""
        writer = (
            self.select(stream)
            .writeStream.foreachBatch(self._on_batch)
            .trigger(**trigger)
        )
        with default_settings(stream.sparkSession, STREAM_DEFAULTS):
            return writer.start(checkpointLocation=f"{self.versions.folder}/_stream")

    def catch_up(self, stream: DataFrame) -> None:
        """Process all available data, then stop. A result exists even if there was no input."""
        self.start(stream, availableNow=True).awaitTermination()
        if "batch" not in self.versions.facts():
            self.absorb(
                stream.sparkSession.createDataFrame([], self.select(stream).schema), -1
            )
            self.publish()

    def _on_batch(self, batch_df: DataFrame, batch: int) -> None:
        # Stateful operators must run exactly once per batch, even for a batch that is skipped.
        batch_df = checkpoint(batch_df)
        if batch > self.versions.facts().get("batch", -1):
            self.absorb(batch_df, batch)
        self.publish()

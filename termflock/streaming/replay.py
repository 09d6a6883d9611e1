"""Backfill a streaming job from historical data, one chunk at a time.

The job is recreated for each chunk and resumes from its persisted state alone, as it would under a
scheduler.
"""

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession

from termflock.sources.tables import SCHEMAS
from termflock.sources.text_files import stream_corpus, write_text_files
from termflock.streaming.job import StreamJob


def stream_feed(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stream review events from a directory of Parquet files."""
    return spark.readStream.schema(SCHEMAS["review_feed"]).parquet(input_dir)


def replay_feed(
    feed: DataFrame,
    input_dir: str,
    job_factory: Callable[[], StreamJob],
    n_chunks: int = 2,
) -> DataFrame:
    """Replay stored events into ``input_dir`` in arrival order and return the job's result."""
    for chunk in _split_into_ranges(feed, "unix_date(date(received_at))", n_chunks):
        chunk.write.mode("append").parquet(input_dir)
        job = job_factory()
        job.catch_up(stream_feed(feed.sparkSession, input_dir))
    return job.result()


def replay_files(
    files: DataFrame,
    input_dir: str,
    job_factory: Callable[[], StreamJob],
    n_chunks: int = 3,
) -> DataFrame:
    """Replay archived text files into ``input_dir`` in id order and return the job's result."""
    for chunk in _split_into_ranges(files, "file_id", n_chunks):
        write_text_files(chunk, input_dir)
        job = job_factory()
        job.catch_up(stream_corpus(files.sparkSession, input_dir))
    return job.result()


def _split_into_ranges(
    df: DataFrame, key_expr: str, n_ranges: int
) -> Iterator[DataFrame]:
    """Split ``df`` on ``key_expr`` into between 1 and ``n_ranges`` ranges of similar size."""
    percentiles = ", ".join(f"{i / n_ranges}D" for i in range(1, n_ranges + 1))
    bounds = (
        df.selectExpr(f"approx_percentile({key_expr}, array({percentiles}))").first()[0]
        or []
    )
    for upper_bound in sorted(set(bounds))[:-1]:
        yield df.where(f"{key_expr} <= {upper_bound}")
        df = df.where(f"{key_expr} > {upper_bound}")
    yield df

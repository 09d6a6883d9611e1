"""Streaming jobs, backfilled from the stored change feed and files."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from termflock.operators.summaries import unnest_report
from termflock.plans.checkpoints import scratch_path
from termflock.queries import inputs, sql
from termflock.sources.tables import read_table
from termflock.streaming.job import StreamJob
from termflock.streaming.labels import DailyVolume, LabelEvents, SummariseFiles
from termflock.streaming.live_report import LiveReport
from termflock.streaming.online_kmeans import OnlineKMeans
from termflock.streaming.replay import replay_feed, replay_files
from termflock.streaming.vocabulary import TermStatistics


def _backfill(
    spark: SparkSession, folder: str, open_job: Callable[[str], StreamJob]
) -> DataFrame:
    work_dir = scratch_path(spark, "stream")
    feed = read_table(spark, folder, "review_feed")
    return replay_feed(
        feed, f"{work_dir}/inbox", partial(open_job, f"{work_dir}/state")
    )


def stream_corpus_files(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise each review file by cluster as it arrives in the input folder."""
    work_dir = scratch_path(spark, "stream")
    open_job = partial(
        SummariseFiles, inputs.given_centres(spark, folder), f"{work_dir}/state"
    )
    summary = replay_files(
        read_table(spark, folder, "review_files"), f"{work_dir}/inbox", open_job
    )
    return summary.selectExpr("file_id", "cluster AS topic", "size", "error")


STREAM_CORPUS_FILES_SQL = f"""
    WITH {sql.labelled_ctes(sql.FILE_LINES)}
    SELECT file_id, topic, count(*) AS size, sum(sq_dist) AS error
    FROM docs_labelled GROUP BY 1, 2"""


def stream_assign_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Label each added or edited review with its nearest centre as it arrives."""
    labels = _backfill(
        spark, folder, partial(LabelEvents, inputs.given_centres(spark, folder))
    )
    return labels.withColumnRenamed("cluster", "topic")


STREAM_ASSIGN_REVIEWS_SQL = f"""
    WITH {sql.labelled_ctes(sql.select_events("add", "edit"))}
    SELECT event_id, review_id, topic, sq_dist FROM docs_labelled"""


def stream_daily_topic_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate added reviews' counts and errors by cluster and event date, including late data."""
    daily = _backfill(
        spark, folder, partial(DailyVolume, inputs.given_centres(spark, folder))
    )
    return daily.withColumnRenamed("cluster", "topic")


STREAM_DAILY_TOPIC_VOLUME_SQL = f"""
    WITH {sql.labelled_ctes(sql.select_events("add"))}
    SELECT changed_at::DATE AS event_day, topic, count(*) AS size, sum(sq_dist) AS error
    FROM docs_labelled GROUP BY 1, 2"""


def stream_term_idf(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the vocabulary and IDF of added reviews, with each term's first-seen date."""
    statistics = _backfill(spark, folder, partial(TermStatistics, spark))
    return statistics.selectExpr("feature AS term", "n", "df", "idf", "first_day")


STREAM_TERM_IDF_SQL = f"""
    WITH {sql.tokenized_ctes(sql.select_events("add"))}
    SELECT term, sum(n)::BIGINT AS n, count(*) AS df,
           ln((SELECT count(*) FROM docs) / count(*)) AS idf, min(changed_at)::DATE AS first_day
    FROM docs JOIN docs_bags USING (doc_id) GROUP BY 1"""


def stream_live_cluster_report(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update the full corpus's cluster report on add, edit and delete events."""
    centres = inputs.given_centres(spark, folder)
    reviews = inputs.reviews(spark, folder).withColumnRenamed("doc_id", "review_id")

    def open_job(state_dir: str) -> LiveReport:
        job = LiveReport(centres, state_dir)
        job.load(reviews)
        return job

    entries = unnest_report(_backfill(spark, folder, open_job))
    return entries.selectExpr("id AS topic", "size", "error", "terms")


STREAM_LIVE_CLUSTER_REPORT_SQL = f"""
    WITH {sql.labelled_ctes(sql.MERGED_DOCS)}, {sql.described("docs_labelled")}
    SELECT * FROM described"""


def stream_online_kmeans(spark: SparkSession, folder: str) -> DataFrame:
    """Update the analyst-defined centres by online k-means on monthly batches of added reviews."""
    cells = _backfill(
        spark, folder, partial(OnlineKMeans, inputs.given_centres(spark, folder))
    )
    return cells.selectExpr("cluster AS topic", "feature AS term", "weight", "size")

"""Check that streaming results are unaffected by batch boundaries, duplicates and restarts."""

from collections import Counter, defaultdict
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from termflock.operators.summaries import unnest_report
from termflock.plans.layout import create_df_from_rows
from termflock.queries import inputs, streams
from termflock.sources import versions
from termflock.sources.tables import read_table
from termflock.sources.text_files import stream_corpus, write_text_files
from termflock.streaming import live_report
from termflock.streaming.labels import DailyVolume, LabelEvents, SummariseFiles
from termflock.streaming.live_report import LiveReport
from termflock.streaming.online_kmeans import OnlineKMeans
from termflock.streaming.replay import stream_feed
from termflock.streaming.vocabulary import TermStatistics
from tests import brute_force as bf
from tests.comparing import assert_same_rows
from tests.corpora import centres as make_centres

# Overlapping batches: one pair delivers the newest events first, the other splits a month in order.
OUT_OF_ORDER_BATCH_FILTERS = [
    "received_at >= '2025-02-10'",
    "received_at < '2025-02-20'",
]
IN_ORDER_BATCH_FILTERS = ["received_at < '2025-02-20'", "received_at >= '2025-02-10'"]


@pytest.fixture
def centres(warehouse):
    return inputs.given_centres(warehouse.spark, warehouse.folder)


@pytest.fixture
def crash(monkeypatch):
    """Return a runner that simulates a crash just before or after a job's first commit."""
    original_write_note = versions.write_note

    def run(job, stream, committed):
        def simulate_crash(*args):
            if committed:
                original_write_note(*args)
            raise OSError("simulated crash")

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="crash"
        ):
            patch.setattr(versions, "write_note", simulate_crash)
            job.catch_up(stream)

    return run


@pytest.fixture
def feed_with_crashes(spark, warehouse, tmp_path, crash):
    def run(create_job, batch_filters):
        input_dir = str(tmp_path / "inbox")
        state_dir = str(tmp_path / "state")
        feed_df = read_table(spark, warehouse.folder, "review_feed")
        for condition, committed in zip(batch_filters, (True, False)):
            feed_df.where(condition).write.mode("append").parquet(input_dir)
            crash(create_job(state_dir), stream_feed(spark, input_dir), committed)
            job = create_job(state_dir)
            job.catch_up(stream_feed(spark, input_dir))
        return job.result()

    return run


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        pytest.param(LabelEvents, streams.STREAM_ASSIGN_REVIEWS_SQL, id="labels"),
        pytest.param(DailyVolume, streams.STREAM_DAILY_TOPIC_VOLUME_SQL, id="volume"),
    ],
)
def test_labelling_jobs(warehouse, centres, feed_with_crashes, job, statement):
    actual_df = feed_with_crashes(partial(job, centres), OUT_OF_ORDER_BATCH_FILTERS)
    assert_same_rows(actual_df.collect(), warehouse.sql(statement).to_pylist())


def test_term_statistics(spark, warehouse, feed_with_crashes):
    actual_df = feed_with_crashes(
        partial(TermStatistics, spark), OUT_OF_ORDER_BATCH_FILTERS
    )
    actual_df = actual_df.select("feature", "n", "df", "idf", "first_day")
    assert_same_rows(
        actual_df.collect(), warehouse.sql(streams.STREAM_TERM_IDF_SQL).to_pylist()
    )


def test_live_report(spark, warehouse, centres, feed_with_crashes):
    def create_job(state_dir):
        job = LiveReport(centres, state_dir)
        job.load(read_table(spark, warehouse.folder, "reviews"))
        return job

    actual_df = unnest_report(
        feed_with_crashes(create_job, OUT_OF_ORDER_BATCH_FILTERS)
    ).drop("algorithm", "wssse")
    expected = warehouse.sql(streams.STREAM_LIVE_CLUSTER_REPORT_SQL).to_pylist()
    assert_same_rows(actual_df.collect(), expected)


def test_small_batch_reads_one_partition_and_writes_only_changed_rows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(live_report, "REVIEWS_PER_PART", 100)
    job = LiveReport(make_centres(spark, {1: {"a": 1}}), str(tmp_path))
    job.load(
        spark.range(1000).selectExpr("id AS review_id", "concat('a word', id) AS text")
    )
    [_, *other_partitions] = sorted((tmp_path / "version=0" / "rows").glob("part=*"))
    assert len(other_partitions) >= 9
    # Corrupt the other partitions so that the batch fails if it reads any of them.
    for file in (
        file for partition in other_partitions for file in partition.glob("part-*")
    ):
        file.write_text("unreadable")

    edit_df = spark.sql(
        "SELECT 1L event_id, 7L review_id, 'edit' change_kind, "
        "TIMESTAMP_NTZ '2025-01-01 00:00:00' changed_at, 'a zebra' text"
    )
    job.absorb(edit_df, batch=0)
    written_df = spark.read.parquet(f"{tmp_path}/tally/version=1/rows")
    assert sorted(written_df.select("term", "n").collect()) == [
        ("word7", 0),
        ("zebra", 1),
    ]
    job.publish()
    [entry] = job.result().first().clusters
    assert (entry.size, entry.error, entry.terms[:2]) == (1000, 1000, ["a", "zebra"])


def test_files_are_summarised_exactly_once(spark, warehouse, centres, tmp_path, crash):
    input_dir = str(tmp_path / "inbox")
    state_dir = str(tmp_path / "state")
    write_text_files(read_table(spark, warehouse.folder, "review_files"), input_dir)
    stream = stream_corpus(spark, input_dir, max_files=4)
    crash(SummariseFiles(centres, state_dir), stream, committed=True)
    job = SummariseFiles(centres, state_dir)
    job.catch_up(stream)
    expected = warehouse.sql(streams.STREAM_CORPUS_FILES_SQL).to_pylist()
    assert_same_rows(job.result().drop("path").collect(), expected)


@pytest.fixture(scope="module")
def followed_centres(warehouse):
    centres = warehouse.given_centres()
    events = warehouse.added()
    texts_by_month = defaultdict(dict)
    for key, event in events.items():
        texts_by_month[event.received_at.year, event.received_at.month][
            key
        ] = event.text
    term_totals = defaultdict(Counter)
    sizes = Counter()
    for month in sorted(texts_by_month):
        bags = bf.counts(texts_by_month[month])
        points = bf.Points(bags, also=centres.values())
        nearest_indices = bf.first_argmin(
            bf.sq_distances(points.matrix, points.dense(centres.values()))
        )
        for bag, centre_index in zip(bags.values(), nearest_indices):
            term_totals[list(centres)[centre_index]].update(bag)
            sizes[list(centres)[centre_index]] += 1
        for topic, term_counts in term_totals.items():
            centres[topic] = {term: n / sizes[topic] for term, n in term_counts.items()}
    return [
        (topic, term, weight, sizes[topic])
        for topic, centre in centres.items()
        for term, weight in centre.items()
        if weight
    ]


def test_online_kmeans(warehouse, followed_centres):
    assert_same_rows(warehouse.run(streams.stream_online_kmeans), followed_centres)


def test_online_kmeans_recovers_from_crash_between_months(
    centres, feed_with_crashes, followed_centres
):
    actual_df = feed_with_crashes(
        partial(OnlineKMeans, centres), IN_ORDER_BATCH_FILTERS
    )
    actual_df = actual_df.select("cluster", "feature", "weight", "size")
    assert_same_rows(actual_df.collect(), followed_centres)


def test_late_review_is_counted_in_current_month(spark, tmp_path):
    job = OnlineKMeans(make_centres(spark, {1: {"a": 1}, 2: {"a": 9}}), str(tmp_path))
    # The late review (five a's) is nearest to cluster 1 with the pre-February centres (2 and 9).
    # After the February update it would be nearest to cluster 2.
    for batch_id, row in enumerate(
        [(202501, "a a"), (202502, "a " * 6), (202501, "a " * 5)]
    ):
        job.absorb(
            create_df_from_rows(spark, [row], "month int, text string"), batch_id
        )
    actual_df = job.result().select("cluster", "weight", "size")
    assert_same_rows(actual_df.collect(), [(1, 3.5, 2), (2, 6.0, 1)])

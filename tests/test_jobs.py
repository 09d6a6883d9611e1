import json

import pytest

from termflock import __main__ as command_line
from termflock.jobs.clustering import cluster_documents, cluster_text_files
from termflock.jobs.feed import FrequencyStore, ReviewStore
from termflock.plans.joins import BROADCAST_LIMIT_KEY
from termflock.queries.feed import MERGE_REVIEW_FEED_SQL, REFRESH_IDF_FROM_FEED_SQL
from termflock.sources.models import Model
from termflock.sources.tables import read_table
from tests.comparing import assert_same_rows
from tests.corpora import SIX_TEXTS, make_documents


@pytest.fixture
def corpus_file(tmp_path):
    path = tmp_path / "corpus.txt"
    path.write_text("\n".join(SIX_TEXTS))
    return str(path)


def list_files(directory):
    return sorted(directory.rglob("*"))


@pytest.mark.parametrize(
    ("mode", "k", "max_passes"),
    [("X", 2, 5), ("w", 2, 5), ("W", 0, 5), ("T", 7, 5), ("K", 1, 5), ("B", 2, 0)],
)
def test_invalid_arguments_write_no_output(
    spark, corpus_file, tmp_path, mode, k, max_passes
):
    with pytest.raises(ValueError):
        cluster_text_files(
            spark, corpus_file, mode, k, max_passes, str(tmp_path / "out")
        )
    assert not (tmp_path / "out").exists()


def test_report_options(spark):
    clustering = cluster_documents(make_documents(spark, SIX_TEXTS), "W", 2)

    def get_entries(**options):
        report = clustering.report(**options).first()
        assert report.wssse == pytest.approx(2)
        return [(entry.terms[0], entry.size, entry.error) for entry in report.clusters]

    assert_same_rows(get_entries(), [("pizza", 3, 2 / 3), ("car", 3, 4 / 3)])
    assert_same_rows(
        get_entries(distinct_docs=True), [("pizza", 2, 5 / 9), ("car", 3, 4 / 3)]
    )
    error_shares = get_entries(size_as_error_share=True)
    assert_same_rows(error_shares, [("pizza", 333, 2 / 3), ("car", 667, 4 / 3)])


def test_report_includes_empty_clusters_when_tree_has_fewer_than_k_leaves(spark):
    report = (
        cluster_documents(make_documents(spark, ["a", "a", "b", "b"]), "B", 4)
        .report()
        .first()
    )
    assert [(entry.id, entry.size) for entry in report.clusters] == [
        (1, 2),
        (2, 2),
        (3, 0),
        (4, 0),
    ]


@pytest.mark.parametrize("mode", ["K", "B"])
def test_describe_is_unchanged_when_labels_exceed_broadcast_limit(
    spark, configure, mode
):
    clustering = cluster_documents(make_documents(spark, SIX_TEXTS * 40), mode, 3)
    expected = clustering.describe().collect()
    configure(BROADCAST_LIMIT_KEY, 2000)
    assert_same_rows(clustering.describe().collect(), expected)


def test_command_line(spark, corpus_file, tmp_path, monkeypatch, capsys):
    monkeypatch.setattr(command_line, "create_session", lambda: spark)
    output_dir = tmp_path / "out"
    for mode, k in (("T", "3"), ("W", "2")):
        command_line.main([corpus_file, mode, k, "20", str(output_dir), "--publish"])
    assert "[pizza, good]" in capsys.readouterr().out
    [report_file] = (output_dir / "report").glob("part-*")
    assert len(json.loads(report_file.read_text())["clusters"]) == 2
    assert_same_rows(
        Model.load(spark, str(output_dir))
        .predict(make_documents(spark, SIX_TEXTS))
        .collect(),
        spark.read.parquet(f"{output_dir}/assignments").collect(),
    )


def test_partially_saved_model_is_rejected_and_overwrite_clears_stale_data(
    spark, tmp_path
):
    docs_df = make_documents(spark, SIX_TEXTS)
    model_dir = str(tmp_path)
    cluster_documents(docs_df, "T", 2).publish(model_dir)
    model = cluster_documents(docs_df, "W", 2).model()
    with pytest.raises(Exception, match="simulated crash"):
        model.save(
            model_dir,
            assignments=docs_df.selectExpr("int(raise_error('simulated crash')) AS n"),
        )
    with pytest.raises(ValueError, match="unfinished"):
        Model.load(spark, model_dir)
    model.save(model_dir)
    assert Model.load(spark, model_dir).weighting.idf is None
    assert spark.read.parquet(f"{model_dir}/idf").isEmpty()


def make_out_of_order_batches(warehouse):
    feed_df = read_table(warehouse.spark, warehouse.folder, "review_feed")
    return feed_df, [
        feed_df.where("month(received_at) >= 2"),
        feed_df.where("month(received_at) <= 2"),
    ]


def test_review_merge_is_order_independent_and_idempotent(spark, warehouse, tmp_path):
    feed_df, batches = make_out_of_order_batches(warehouse)
    for batch_df in batches:
        store = ReviewStore(spark, str(tmp_path))
        store.load(read_table(spark, warehouse.folder, "reviews"))
        assert store.merge(batch_df) > 0
    files_before = list_files(tmp_path)
    assert store.merge(feed_df) == 0 and list_files(tmp_path) == files_before

    assert_same_rows(
        store.reviews().collect(), warehouse.sql(MERGE_REVIEW_FEED_SQL).to_pylist()
    )
    events = warehouse.table("review_feed")
    invalid_ids = {
        e.event_id for e in events if e.change_kind not in ("add", "edit", "delete")
    }
    assert sorted(row.event_id for row in store.quarantined().collect()) == sorted(
        invalid_ids
    )


def test_frequency_refresh_is_order_independent_and_idempotent(
    spark, warehouse, tmp_path
):
    feed_df, batches = make_out_of_order_batches(warehouse)
    for batch_df in batches:
        store = FrequencyStore(
            read_table(spark, warehouse.folder, "reviews"), str(tmp_path)
        )
        store.load()
        assert store.merge(batch_df) > 0
    files_before = list_files(tmp_path)
    assert store.merge(feed_df) == 0 and list_files(tmp_path) == files_before
    assert_same_rows(
        store.idf().collect(), warehouse.sql(REFRESH_IDF_FROM_FEED_SQL).to_pylist()
    )

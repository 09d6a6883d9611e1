"""Tests that queries with no input reviews return empty or zero results, or raise a clear error."""

import pytest

from termflock.queries import (
    corpus,
    fits,
    given_centres,
    groups,
    hashing,
    reports,
    streams,
)
from tests.warehouse import Warehouse, write_tables


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    warehouse_dir = tmp_path_factory.mktemp("empty")
    tables = {
        "topic_centres": [(3, "pizza", 0.5)],
        "run_requests": [(1, "W", "1", "1")],
    }
    return Warehouse(spark, write_tables(warehouse_dir, **tables))


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (corpus.corpus_profile, [(0, 0, 0, 0, 0, 0)]),
        (corpus.count_vectors, []),
        (fits.elbow_sweep, []),
        (fits.split_largest_topic, []),
        (fits.warm_start_kmeans, [(3, "pizza", 0.5, 0, 2)]),
        (given_centres.nested_json_report, [("K-Means", 0.0, [(3, 0, 0.0, [])])]),
        (groups.nearest_centroid_tagging, []),
        (hashing.bisecting_tree_paths, []),
        (reports.run_requested_jobs, [(1, "bad_k", None, None, None, None)]),
        (streams.stream_corpus_files, []),
    ],
)
def test_query_results_on_empty_input(empty, query, expected):
    assert empty.run(query) == expected


def test_fit_raises_with_fewer_documents_than_clusters(empty):
    with pytest.raises(ValueError, match="0 documents"):
        empty.run(reports.publish_review_clusters)

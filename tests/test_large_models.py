"""Models above the collect limit stay on the executors and produce the same results."""

import random
from datetime import datetime

import pytest

from termflock.operators.blocks import Blocks
from termflock.plans.joins import COLLECT_LIMIT_KEY, Lookup
from termflock.plans.layout import create_df_from_rows
from termflock.queries import approximations, fits, hashing, reports
from termflock.sources.tables import SCHEMAS
from tests.comparing import assert_same_rows
from tests.warehouse import generate_topic_text

# Synthetic test data.
TEXTS = [generate_topic_text(random.Random(n), n % 3 + 1) for n in range(14)] + [
    None,
    "",
    " ",
    "é  b",
]
NOON = datetime(2025, 1, 1, 12)
TABLES = {
    "reviews": [(n, n % 7, 3, NOON, text) for n, text in enumerate(TEXTS)],
    "review_files": [(0, "all.txt", "\n".join(text or "" for text in TEXTS))],
    "review_feed": [
        (0, 50, "add", NOON, NOON, 1, 3, f"{TEXTS[0]} unseen"),
        (1, 2, "delete", NOON, NOON, 2, None, None),
    ],
    "businesses": [(n, "shop", f"kind {n % 2}", "town") for n in range(6)],
    "topic_centres": [
        (3, TEXTS[0].split()[0], 1.0),
        (5, "b", 1.0),
        (8, "unseen", 90.0),
    ],
    "documents": list(enumerate(TEXTS)),
}
QUERIES = [
    fits.cross_validate_kmeans,
    fits.elbow_sweep,
    fits.explain_review_clusters,
    approximations.soft_topic_mixtures,
    fits.best_of_restarts,
    hashing.saved_tree_predict,
    hashing.bisecting_tree_paths,
    fits.kmeans_per_category,
    fits.kmeans_convergence_trace,
    reports.hashed_bisecting_report,
    reports.refit_with_stable_ids,
    reports.document_table_report,
    fits.warm_start_kmeans,
    fits.feature_mode_agreement,
    fits.cluster_businesses,
    fits.pruned_vocabulary_kmeans,
    reports.resume_kmeans_after_stop,
    reports.publish_review_clusters,
    fits.spread_seed_selection,
    reports.tfidf_kmeans_report,
]
# These queries broadcast a fitted model or an IDF table once, as their final step.
SERVING = {"saved_tree_predict", "spread_seed_selection"}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("tables")
    for name, rows in TABLES.items():
        create_df_from_rows(spark, rows, SCHEMAS[name]).write.parquet(
            f"{path}/{name}.parquet"
        )
    return str(path)


def refuse(*arguments):
    raise AssertionError("something as large as the vocabulary was collected")


@pytest.mark.parametrize("query", QUERIES)
def test_large_model_is_fitted_without_collecting_to_driver(
    spark, configure, monkeypatch, folder, query
):
    expected_df = query(spark, folder)
    expected_dtypes = expected_df.dtypes
    expected_rows = expected_df.collect()
    configure(COLLECT_LIMIT_KEY, 8)
    monkeypatch.setattr(Blocks, "pack", refuse)
    if query.__name__ not in SERVING:
        monkeypatch.setattr(Lookup, "local", property(refuse))
    actual_df = query(spark, folder)
    assert actual_df.dtypes == expected_dtypes
    assert_same_rows(actual_df.collect(), expected_rows)

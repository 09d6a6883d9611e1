"""Tests for queries that evaluate, explain or refit a TF-IDF model."""

import hashlib
import math
from itertools import permutations

import numpy as np
import pytest

from termflock.jobs.refit import match_cluster_ids
from termflock.queries import feed, fits, hashing, reports
from termflock.sources.models import Model
from tests import brute_force as bf
from tests.comparing import assert_same_rows


def find_max_overlap_permutation(overlap):
    cluster_ids = range(len(overlap))
    return list(
        max(
            permutations(cluster_ids), key=lambda perm: overlap[cluster_ids, perm].sum()
        )
    )


def test_cross_validation(warehouse):
    bags, expected = bf.counts(warehouse.texts()), []
    folds = {key: hashlib.md5(b"fold:%d" % key).digest()[0] % 5 for key in bags}
    for fold in range(5):
        train_bags = {key: bag for key, bag in bags.items() if folds[key] != fold}
        idf = {
            term: math.log(len(train_bags) / df)
            for term, df in bf.document_frequencies(train_bags).items()
        }
        points = bf.Points(bf.tfidf(train_bags))
        test_bags = [bag for key, bag in bags.items() if key not in train_bags]
        test_matrix = points.dense(
            [
                {t: n / bag.total() * idf[t] for t, n in bag.items() if t in idf}
                for bag in test_bags
            ]
        )
        centres = points.kmeans(5).centres
        mean = [points.matrix.mean(axis=0)]
        pairs = [(points.matrix, centres), (test_matrix, centres), (test_matrix, mean)]
        errors = (bf.sq_distances(*pair).min(axis=1).mean() for pair in pairs)
        expected.append((fold, len(test_bags), *errors))
    assert_same_rows(warehouse.run(fits.cross_validate_kmeans), expected)


def test_explain_review_clusters(warehouse):
    points = bf.Points(bf.tfidf(bf.counts(warehouse.texts())))
    expected = []
    centres = points.kmeans(5).centres
    for key, row, sq_dists in zip(
        points.ids, points.matrix, bf.sq_distances(points.matrix, centres)
    ):
        best, second = np.argsort(sq_dists.round(12), kind="stable")[:2]
        terms = points.top_features(
            np.round(row * (centres[best] - centres[second]), 12)
        )[:3]
        expected.append(
            (key, best, second, *map(bf.denoise, sq_dists[[best, second]]), terms)
        )
    assert_same_rows(warehouse.run(fits.explain_review_clusters), expected)


def test_match_cluster_ids_returns_first_max_overlap_permutation():
    for overlap in np.random.default_rng(0).integers(3, size=(50, 4, 4)):
        assert match_cluster_ids(overlap) == find_max_overlap_permutation(overlap)


def test_refit_preserves_cluster_ids(warehouse, tmp_path):
    def fit_predict(texts, seed):
        points = bf.Points(bf.tfidf(bf.counts(texts)))
        return dict(zip(points.ids, points.kmeans(5, seed).labels))

    merged = warehouse.sql(feed.MERGE_REVIEW_FEED_SQL).select(["review_id", "text"])
    old_labels = fit_predict(warehouse.texts(), 20181031)
    new_labels = fit_predict(
        {row["review_id"]: row["text"] for row in merged.to_pylist()}, 20181032
    )
    overlap = np.zeros((5, 5))
    for key in old_labels.keys() & new_labels.keys():
        overlap[new_labels[key], old_labels[key]] += 1
    id_mapping = find_max_overlap_permutation(overlap)
    new_labels = {key: id_mapping[cluster] for key, cluster in new_labels.items()}
    actual = warehouse.run(reports.refit_with_stable_ids, output=tmp_path)
    assert_same_rows(
        actual,
        [
            (key, old_labels.get(key), new_labels.get(key))
            for key in old_labels | new_labels
        ],
    )
    predictions = Model.load(warehouse.spark, tmp_path).predict(
        warehouse.spark.createDataFrame(merged)
    )
    assert {row.review_id: row.cluster for row in predictions.collect()} == new_labels


def test_fitted_error_ledger_excludes_duplicates_from_cluster_errors(warehouse):
    lines = bf.file_lines(warehouse.table("review_files"))
    points = bf.Points(bf.hashed_tfidf(lines))
    run = bf.run_lloyd(points.matrix, points.kmeans(8, seed=42).centres, max_passes=1)
    distinct_ids = list(
        {tuple(bf.tokenize(text)): key for key, text in lines.items()}.values()
    )
    sizes = np.bincount(run.labels[distinct_ids], minlength=8)
    errors = np.bincount(run.labels[distinct_ids], run.scores[distinct_ids], 8)
    assert errors.sum() != pytest.approx(run.wssse)
    expected = zip(range(1, 9), sizes, errors, errors.cumsum(), [run.wssse] * 8)
    assert_same_rows(warehouse.run(reports.fitted_error_ledger), expected)


def test_preview_labelled_vectors(warehouse):
    vectors = bf.hashed_tfidf(warehouse.texts())
    points = bf.Points(vectors)
    run = bf.run_lloyd(points.matrix, points.kmeans(8, seed=42).centres, max_passes=1)
    expected = [
        (
            key,
            *assignment,
            sorted(vectors[key]),
            [vectors[key][b] for b in sorted(vectors[key])],
        )
        for key, *assignment in sorted(run.assignments(points))[:10]
    ]
    assert_same_rows(warehouse.run(hashing.preview_labelled_vectors), expected)

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from termflock.queries import fits
from tests import brute_force as bf
from tests.comparing import assert_same_rows


@pytest.fixture(scope="module")
def bags(warehouse):
    return bf.counts(warehouse.texts())


@pytest.fixture(scope="module")
def weighted(bags):
    return bf.Points(bf.tfidf(bags))


def test_warm_start(warehouse, bags):
    initial_centres = warehouse.given_centres()
    points = bf.Points(bags, also=initial_centres.values())
    run = bf.run_lloyd(points.matrix, points.dense(initial_centres.values()))
    expected = [
        (
            list(initial_centres)[c],
            points.features[d],
            run.centres[c, d],
            run.sizes[c],
            len(run.trace),
        )
        for c, d in zip(*run.centres.nonzero())
    ]
    assert_same_rows(warehouse.run(fits.warm_start_kmeans), expected)


def test_convergence_trace(warehouse, weighted):
    assert_same_rows(
        warehouse.run(fits.kmeans_convergence_trace), weighted.kmeans(5).trace
    )


def test_elbow_sweep(warehouse, weighted):
    runs = {k: weighted.kmeans(k) for k in range(2, 9)}
    assert_same_rows(
        warehouse.run(fits.elbow_sweep),
        [
            (k, run.wssse, min(run.sizes), max(run.sizes), len(run.trace))
            for k, run in runs.items()
        ],
    )


def test_best_of_restarts(warehouse, weighted, tmp_path):
    runs = {seed: weighted.kmeans(5, seed) for seed in range(20181031, 20181035)}
    best_seed = min(runs, key=lambda seed: round(runs[seed].wssse, 8))
    assert_same_rows(
        warehouse.run(fits.best_of_restarts, output=tmp_path),
        [
            (seed, run.wssse, sum(run.sizes == 1), seed == best_seed)
            for seed, run in runs.items()
        ],
    )
    centres = runs[best_seed].centres
    assert_same_rows(
        warehouse.spark.read.parquet(f"{tmp_path}/centres").dropna().collect(),
        [(c, weighted.features[d], centres[c, d]) for c, d in zip(*centres.nonzero())],
    )


def test_spherical_kmeans(warehouse, weighted):
    run = bf.run_lloyd(
        bf.normalize_rows(weighted.matrix),
        bf.normalize_rows(weighted.seeds(5)),
        spherical=True,
    )
    expected = zip(weighted.ids, run.labels, -run.scores)
    assert_same_rows(warehouse.run(fits.unit_length_kmeans), expected)


def test_pruned_vocabulary(warehouse, bags):
    vocabulary = {
        term
        for term, freq in bf.document_frequencies(bags).items()
        if 5 <= freq <= len(bags) / 2
    }
    points = bf.Points(
        {key: {t: bag[t] for t in bag if t in vocabulary} for key, bag in bags.items()}
    )
    summaries = enumerate(points.kmeans(5).described(points))
    assert_same_rows(
        warehouse.run(fits.pruned_vocabulary_kmeans),
        [
            (cluster, size, error, len(vocabulary), terms)
            for cluster, (size, error, terms) in summaries
        ],
    )


def test_kmeans_per_category(warehouse, bags):
    categories = {
        row.business_id: row.category for row in warehouse.table("businesses")
    }
    bags_by_category = defaultdict(dict)
    for review in warehouse.table("reviews"):
        bags_by_category[categories.get(review.business_id)][review.review_id] = bags[
            review.review_id
        ]
    expected = []
    for category, category_bags in bags_by_category.items():
        points = bf.Points(category_bags)
        expected += [
            (key, category, *rest)
            for key, *rest in points.kmeans(5).assignments(points)
        ]
    assert_same_rows(warehouse.run(fits.kmeans_per_category), expected)


def test_split_largest_topic(warehouse, bags):
    topics = warehouse.topics()
    sizes = Counter(topics.values())
    largest_topic = min(sizes, key=lambda topic: (-sizes[topic], topic))
    points = bf.Points(
        {key: bags[key] for key, topic in topics.items() if topic == largest_topic}
    )
    assert_same_rows(
        warehouse.run(fits.split_largest_topic),
        [
            (i, largest_topic, *summary)
            for i, summary in enumerate(points.kmeans(5).described(points))
        ],
    )


def test_cluster_businesses(warehouse, bags):
    bag_by_business = defaultdict(Counter)
    n_reviews = Counter()
    for review in warehouse.table("reviews"):
        if review.business_id is not None:
            bag_by_business[review.business_id].update(bags[review.review_id])
            n_reviews[review.business_id] += 1
    points = bf.Points(bf.tfidf(bag_by_business))
    assert_same_rows(
        warehouse.run(fits.cluster_businesses),
        [
            (key, n_reviews[key], *rest)
            for key, *rest in points.kmeans(5).assignments(points)
        ],
    )


def test_dense_vectors(warehouse):
    rows = warehouse.table("embeddings")
    valid_vectors = {
        row.vec_id: dict(enumerate(row.embedding))
        for row in rows
        if len(row.embedding or []) == 64
        and all(value is not None and math.isfinite(value) for value in row.embedding)
    }
    points = bf.Points(valid_vectors)
    invalid_rows = [
        (row.vec_id, None, None) for row in rows if row.vec_id not in valid_vectors
    ]
    expected = points.kmeans(5).assignments(points) + invalid_rows
    assert_same_rows(warehouse.run(fits.dense_vector_kmeans), expected)


def test_feature_mode_agreement(warehouse, bags, weighted):
    count_labels = bf.Points(bags).kmeans(5).labels
    tfidf_labels = weighted.kmeans(5).labels
    left, right = np.triu_indices(len(count_labels), 1)
    a = count_labels[left] == count_labels[right]
    b = tfidf_labels[left] == tfidf_labels[right]
    expected_index = a.mean() * b.mean()
    adjusted_rand = ((a & b).mean() - expected_index) / (
        (a.mean() + b.mean()) / 2 - expected_index
    )
    contingency_table = Counter(zip(count_labels, tfidf_labels))
    assert_same_rows(
        warehouse.run(fits.feature_mode_agreement),
        [
            (i, j, contingency_table[i, j], adjusted_rand)
            for i in range(5)
            for j in range(5)
        ],
    )


def test_spread_seeds_are_distinct_reviews(warehouse, bags):
    vectors = bf.tfidf(bags)
    rows = warehouse.run(fits.spread_seed_selection)
    assert sorted(row.cluster for row in rows) == [0, 1, 2, 3, 4]
    assert len({(*row.terms, *row.weights) for row in rows}) == 5
    for row in rows:
        assert dict(zip(row.terms, row.weights)) == pytest.approx(
            vectors[row.review_id]
        )

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from termflock.queries import hashing
from tests import brute_force as bf
from tests.comparing import assert_same_rows


@pytest.fixture(scope="module")
def vectors(warehouse):
    return bf.hashed_tfidf(warehouse.texts())


def as_arrays(key, vector):
    return key, sorted(vector), [vector[bucket] for bucket in sorted(vector)]


def read_saved_centres(spark, model_dir, key_col):
    centres = defaultdict(dict)
    for row in spark.read.parquet(f"{model_dir}/centres").collect():
        centres[row[key_col]].update(
            {} if row.feature is None else {row.feature: row.weight}
        )
    return dict(sorted(centres.items()))


def expected_tfidf_with_additions(warehouse):
    stored_texts = warehouse.texts()
    texts = {("reviews", key): text for key, text in stored_texts.items()}
    texts |= {("feed", key): event.text for key, event in warehouse.added().items()}
    return bf.hashed_tfidf(texts, corpus=stored_texts)


def test_term_counts(warehouse):
    bags = bf.hashed_counts(warehouse.texts())
    expected = [
        (key, bucket, n) for key, bag in bags.items() for bucket, n in bag.items()
    ]
    assert_same_rows(warehouse.run(hashing.hashed_term_counts), expected)


def test_bucket_idf(warehouse):
    bags = bf.hashed_counts(warehouse.texts())
    assert_same_rows(
        warehouse.run(hashing.bucket_idf),
        [
            (b, freq, math.log((len(bags) + 1) / (freq + 1)))
            for b, freq in bf.document_frequencies(bags).items()
        ],
    )


def test_hashed_tfidf_vectors(warehouse, vectors):
    expected = [as_arrays(*item) for item in vectors.items()]
    assert_same_rows(warehouse.run(hashing.hashed_tfidf_vectors), expected)


def test_preview_uses_full_corpus_for_idf(warehouse, vectors):
    expected = [as_arrays(key, vectors[key]) for key in sorted(vectors)[:5]]
    assert_same_rows(warehouse.run(hashing.preview_hashed_vectors), expected)


def test_collision_audit(sample):
    term_counts = sum(bf.counts(sample.texts()).values(), Counter())
    expected = []
    for bits in (12, 14, 16, 18, 20):
        bucket_sizes = Counter(bf.bucket(term, bits) for term in term_counts)
        colliding = [
            n
            for term, n in term_counts.items()
            if bucket_sizes[bf.bucket(term, bits)] > 1
        ]
        metrics = (
            len(term_counts),
            len(bucket_sizes),
            len(colliding),
            sum(colliding),
            max(bucket_sizes.values()),
        )
        expected.append((bits, *metrics))
    assert_same_rows(sample.run(hashing.hash_collision_audit), expected)


def test_bucket_names(warehouse, vectors):
    topics = warehouse.topics()
    texts = warehouse.texts()
    bucket_term_counts = defaultdict(Counter)
    for key, topic in topics.items():
        for token in bf.tokenize(texts[key]):
            bucket_term_counts[topic, bf.bucket(token)][token] += 1
    points = bf.Points({key: vectors[key] for key in topics})
    expected = []
    for topic, mean in points.means(topics).items():
        for rank, bucket in enumerate(points.top_features(mean), 1):
            term_counts = bucket_term_counts[topic, bucket]
            _, top_term = max((n, term) for term, n in term_counts.items())
            weight = mean[points.features.index(bucket)]
            expected.append((topic, rank, bucket, weight, top_term, len(term_counts)))
    assert_same_rows(warehouse.run(hashing.name_centroid_buckets), expected)


def test_kmeans_centres(warehouse, vectors):
    points = bf.Points(vectors)
    expected = [
        as_arrays(
            cluster, {b: weight for b, weight in zip(points.features, centre) if weight}
        )
        for cluster, centre in enumerate(points.kmeans(8, seed=42).centres)
    ]
    assert_same_rows(warehouse.run(hashing.hashed_kmeans_centres), expected)


def test_tree_paths(warehouse, vectors):
    rows = warehouse.run(hashing.bisecting_tree_paths)
    paths = {row.review_id: row.path for row in rows}
    leaves = set(paths.values())
    assert len(rows) == len(vectors) and len(leaves) == 8
    assert sum(2 ** -len(leaf) for leaf in leaves) == 1
    assert not any(a != b and b.startswith(a) for a in leaves for b in leaves)

    points = bf.Points(vectors)
    in_nearest_child = np.ones(len(points.ids), bool)
    for depth in range(max(map(len, leaves))):
        means = points.means({key: path[: depth + 1] for key, path in paths.items()})
        sq_dists = dict(zip(means, bf.sq_distances(points.matrix, means.values()).T))
        for i, path in enumerate(paths[key] for key in points.ids):
            if len(path) > depth:
                min_sq_dist = min(sq_dists[path[:depth] + branch][i] for branch in "01")
                in_nearest_child[i] &= (
                    sq_dists[path[: depth + 1]][i] <= min_sq_dist + 1e-9
                )
    assert in_nearest_child.mean() >= 0.9
    assert sum(row.sq_dist for row in rows) == pytest.approx(
        points.fit_of(paths)[1], rel=0.05
    )


def test_saved_model_predicts_nearest_centre(warehouse, tmp_path):
    rows = warehouse.run(hashing.saved_model_predict, output=tmp_path)
    centres = read_saved_centres(warehouse.spark, tmp_path, "cluster")
    assert list(centres) == list(range(8))
    points = bf.Points(expected_tfidf_with_additions(warehouse))
    run = bf.run_lloyd(points.matrix, points.dense(centres.values()), max_passes=1)
    assert_same_rows(rows, [(*key, *rest) for key, *rest in run.assignments(points)])


def test_saved_tree_routes_to_nearest_child(warehouse, tmp_path):
    rows = warehouse.run(hashing.saved_tree_predict, output=tmp_path)
    nodes = read_saved_centres(warehouse.spark, tmp_path, "path")
    leaves = [path for path in nodes if path + "0" not in nodes]
    points = bf.Points(expected_tfidf_with_additions(warehouse))
    expected = []
    for key, row in zip(
        points.ids, bf.sq_distances(points.matrix, points.dense(nodes.values()))
    ):
        sq_dists, path = dict(zip(nodes, row)), ""
        while path not in leaves:
            path = min(path + "0", path + "1", key=sq_dists.get)
        expected.append((*key, leaves.index(path), bf.denoise(sq_dists[path])))
    assert_same_rows(rows, expected)

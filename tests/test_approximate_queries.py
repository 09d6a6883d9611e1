import random
from collections import Counter, defaultdict
from datetime import datetime

import numpy as np
import pytest

from termflock.operators.features import word_counts
from termflock.operators.kmeans import refine
from termflock.queries import approximations, given_centres, inputs
from tests import brute_force as bf
from tests.warehouse import TOPIC_WORDS, Warehouse, generate_topic_text, write_tables


@pytest.fixture(scope="module")
def large_folder(tmp_path_factory):
    """Write enough synthetic reviews and rare terms to make samples and sketches lossy."""
    rng, reviews = random.Random(5), []
    for review_id in range(24_000):
        rare_terms = " ".join(
            f"w{int(2 ** rng.uniform(0, 24))}" for _ in range(rng.randint(0, 20))
        )
        text = f"{generate_topic_text(rng, review_id % 3 + 1)} {rare_terms}"
        reviews.append(
            (review_id, None, None, datetime(2024, review_id % 4 + 1, 1), text)
        )
    return write_tables(
        tmp_path_factory.mktemp("large"),
        reviews=reviews,
        review_tags=[
            (review_id, review_id % 3 + 1) for review_id in range(len(reviews))
        ],
        topic_centres=[
            (topic, term, 1.25) for topic in TOPIC_WORDS for term in TOPIC_WORDS[topic]
        ],
    )


@pytest.fixture
def large(spark, configure, large_folder):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 10_000)
    return Warehouse(spark, large_folder)


@pytest.fixture(params=["warehouse", "large"])
def tables(request):
    """Run a test against both the edge-case dataset and the large dataset."""
    return request.getfixturevalue(request.param)


def held_out_accuracy(clusters, topics):
    """Label clusters by majority vote on half of the tags and return accuracy on the other half."""
    tagged_ids = sorted(topics)
    votes = defaultdict(Counter)
    for key in tagged_ids[0::2]:
        votes[clusters[key]][topics[key]] += 1
    topic_by_cluster = {
        cluster: counts.most_common(1)[0][0] for cluster, counts in votes.items()
    }
    return np.mean(
        [topic_by_cluster.get(clusters[key]) == topics[key] for key in tagged_ids[1::2]]
    )


def majority_share(topics):
    return Counter(topics.values()).most_common(1)[0][1] / len(topics)


def test_vocabulary_growth(tables):
    tokens_by_month = defaultdict(list)
    for review in tables.table("reviews"):
        if review.posted_at:
            tokens_by_month[review.posted_at.date().replace(day=1)] += bf.tokenize(
                review.text
            )
    rows = sorted(tables.run(approximations.approx_vocabulary_growth))
    assert [row.month_start for row in rows] == sorted(tokens_by_month)
    seen_terms = set()
    for row in rows:
        tokens = tokens_by_month[row.month_start]
        seen_terms.update(tokens)
        assert row.n_tokens == len(tokens)
        assert row.month_terms == pytest.approx(len(set(tokens)), rel=0.05)
        assert row.total_terms == pytest.approx(len(seen_terms), rel=0.05)


def test_top_terms(tables):
    texts = tables.texts()
    exact_counts = defaultdict(Counter)
    for key, topic in tables.topics().items():
        exact_counts[topic].update(bf.tokenize(texts[key]))
    rows = sorted(tables.run(approximations.approx_top_terms))
    for topic, counts in exact_counts.items():
        topic_rows = [row for row in rows if row.topic == topic]
        tolerance = counts.total() / 1000
        assert [row.rank for row in topic_rows] == list(
            range(1, min(len(counts), 10) + 1)
        )
        assert topic_rows == sorted(topic_rows, key=lambda row: -row.n_estimate)
        max_omitted_count = max(
            (counts[t] for t in counts.keys() - {r.term for r in topic_rows}), default=0
        )
        for row in topic_rows:
            assert row.n_tokens == counts.total()
            assert abs(row.n_estimate - counts[row.term]) <= tolerance
            assert max_omitted_count <= counts[row.term] + 2 * tolerance


def test_distance_quantiles(tables):
    distances = defaultdict(list)
    for row in tables.sql(given_centres.NEAREST_CENTRE_SQL).to_pylist():
        distances[row["topic"]].append(row["sq_dist"])
    rows = tables.run(approximations.approx_distance_quantiles)
    assert {row.topic: row.size for row in rows} == {
        t: len(d) for t, d in distances.items()
    }
    for row in rows:
        values = np.array(distances[row.topic])
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert estimate in values
            assert np.mean(values < estimate) <= quantile + 0.005
            assert np.mean(values <= estimate) >= quantile - 0.005


def test_sampled_fit_error_is_close_to_full_fit(warehouse):
    initial_centres = warehouse.given_centres()
    points = bf.Points(bf.counts(warehouse.texts()), also=initial_centres.values())
    full_errors = bf.run_lloyd(
        points.matrix, points.dense(initial_centres.values())
    ).scores
    rows = warehouse.run(approximations.sampled_kmeans)
    assert sorted(row.review_id for row in rows) == sorted(points.ids)
    assert {row.topic for row in rows} <= set(initial_centres)
    n_inliers = len(rows) * 99 // 100
    sampled_errors = sorted(row.sq_dist for row in rows)
    assert sum(sampled_errors[:n_inliers]) == pytest.approx(
        sum(sorted(full_errors)[:n_inliers]), rel=0.25
    )


def test_sampled_fit_wssse_is_within_one_percent_on_large_corpus(spark, large):
    vectors = word_counts(inputs.reviews(spark, large.folder))
    full_fit = refine(vectors, inputs.given_centres(spark, large.folder))
    rows = large.run(approximations.sampled_kmeans)
    assert len(rows) == full_fit.sizes().sum()
    assert 1.0001 < sum(row.sq_dist for row in rows) / full_fit.wssse < 1.01


def test_compact_centroid_assignments_agree_with_full_centroids(sample, tmp_path):
    vectors = bf.tfidf(bf.counts(sample.texts()))
    topics = sample.topics()
    points = bf.Points(vectors)
    means = bf.Points(
        {key: vectors[key] for key in topics}, also=vectors.values()
    ).means(topics)
    exact_labels = bf.first_argmin(bf.sq_distances(points.matrix, means.values()))
    actual = dict(sample.run(approximations.compact_centroid_assign, output=tmp_path))
    assert (
        np.mean(
            [actual[key] == list(means)[i] for key, i in zip(points.ids, exact_labels)]
        )
        >= 0.95
    )
    centre_rows = sample.spark.read.parquet(f"{tmp_path}/centres").dropna().collect()
    assert max(Counter(row.cluster for row in centre_rows).values()) <= 1000


def test_projection_preserves_pairwise_distances(warehouse):
    points = bf.Points(bf.tfidf(bf.counts(warehouse.texts())))
    projected_by_id = dict(warehouse.run(approximations.projected_vectors))
    projected = np.array([projected_by_id[key] for key in points.ids])
    assert projected.shape == (len(projected_by_id), 256)
    assert not projected[~points.matrix.any(axis=1)].any()

    def pairwise_sq_distances(matrix):
        dot_products = matrix @ matrix.T
        return (
            dot_products.diagonal()[:, None]
            + dot_products.diagonal()
            - 2 * dot_products
        )

    before = pairwise_sq_distances(points.matrix)
    after = pairwise_sq_distances(projected)
    is_distinct = before > 1e-12
    assert np.all(after[~is_distinct] < 1e-12)
    assert np.mean(np.abs(after[is_distinct] / before[is_distinct] - 1) <= 0.25) >= 0.95


def test_latent_clusters_predict_held_out_tags(sample):
    clusters = {
        r.review_id: r.cluster for r in sample.run(approximations.latent_space_kmeans)
    }
    assert clusters.keys() == sample.texts().keys()
    assert (
        held_out_accuracy(clusters, sample.topics())
        >= majority_share(sample.topics()) + 0.3
    )


def test_topic_mixtures_predict_held_out_tags(sample):
    mixtures = defaultdict(lambda: np.zeros(8))
    terms_by_topic = {}
    for row in sample.run(approximations.soft_topic_mixtures):
        mixtures[row.review_id][row.topic] = row.share
        terms_by_topic[row.topic] = row.terms
    assert mixtures.keys() == sample.texts().keys()
    for shares in mixtures.values():
        assert shares.sum() == pytest.approx(1) and shares.min() >= 0
    vocabulary = set(bf.document_frequencies(bf.counts(sample.texts())))
    assert [
        len(vocabulary.intersection(terms)) for terms in terms_by_topic.values()
    ] == [10] * 8
    dominant_topics = {key: shares.argmax() for key, shares in mixtures.items()}
    assert (
        held_out_accuracy(dominant_topics, sample.topics())
        >= majority_share(sample.topics()) + 0.2
    )

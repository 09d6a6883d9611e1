from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from termflock.queries import groups
from tests import brute_force as bf
from tests.comparing import assert_same_rows


@pytest.fixture(scope="module")
def members(warehouse):
    vectors = bf.tfidf(bf.counts(warehouse.texts()))
    return bf.Points({key: vectors[key] for key in warehouse.topics()})


def test_silhouette_matches_pairwise_definition(warehouse, members):
    labels = np.array(list(warehouse.topics().values()))
    dot_products = members.matrix @ members.matrix.T
    sq_dists = (
        dot_products.diagonal()[:, None] + dot_products.diagonal() - 2 * dot_products
    )
    scores = defaultdict(list)
    for label, row in zip(labels, sq_dists):
        n_other_members = np.sum(labels == label) - 1
        a = row[labels == label].sum() / max(n_other_members, 1)
        b = min(row[labels == other].mean() for other in set(labels) - {label})
        scores[label].append(
            (b - a) / max(a, b) if n_other_members and max(a, b) >= 1e-9 else 0.0
        )
    expected = [
        (topic, len(values), np.mean(values)) for topic, values in scores.items()
    ]
    assert_same_rows(warehouse.run(groups.topic_silhouette), expected)


def test_topic_separation(warehouse, members):
    topics = warehouse.topics()
    labels = np.array(list(topics.values()))
    means = members.means(topics)
    rms_radius = {
        topic: bf.sq_distances(members.matrix[labels == topic], [mean]).mean() ** 0.5
        for topic, mean in means.items()
    }
    expected = []
    for a, b in combinations(means, 2):
        dist = np.linalg.norm(means[a] - means[b])
        expected.append((a, b, dist, (rms_radius[a] + rms_radius[b]) / dist))
    assert_same_rows(warehouse.run(groups.topic_separation), expected)


def test_cluster_samples_are_valid_and_deterministic(warehouse):
    topics = warehouse.topics()
    texts = warehouse.texts()
    sizes = Counter(topics.values())
    rows = warehouse.run(groups.sample_cluster_members)
    assert sorted((row.topic, row.draw) for row in rows) == [
        (topic, n + 1) for topic in sorted(sizes) for n in range(min(sizes[topic], 10))
    ]
    assert len({row.review_id for row in rows}) == len(rows)
    for row in rows:
        key = row.review_id
        assert (row.topic, row.text, row.size) == (
            topics[key],
            texts[key],
            sizes[row.topic],
        )
    assert_same_rows(warehouse.run(groups.sample_cluster_members), rows)


def test_export_removes_stale_topic_partitions(warehouse, tmp_path, configure):
    configure("spark.sql.sources.partitionOverwriteMode", "dynamic")
    (tmp_path / "reviews" / "topic=77").mkdir(parents=True)
    warehouse.run(groups.export_labelled_reviews, output=tmp_path)
    partition_dirs = {path.name for path in (tmp_path / "reviews").glob("topic=*")}
    assert partition_dirs == {f"topic={topic}" for topic in warehouse.topics().values()}

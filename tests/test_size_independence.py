"""Check that memory limits and partition counts affect the execution plan but not the results."""

import random
import re

import numpy as np
import pytest
from pyspark import cloudpickle

from termflock.jobs.clustering import cluster_documents
from termflock.operators import blocks, features
from termflock.operators.kmeans import bisect, kmeans, kmeans_runs, table_scans
from termflock.operators.kmeans.block_space import BlockSpace
from termflock.operators.kmeans.table_space import TableSpace
from termflock.operators.reduction import compute_lsa_coordinates
from termflock.operators.scoring import Scorer
from termflock.operators.topics import fit_topics
from termflock.operators.vectors import Vectors
from termflock.plans.joins import DEFAULT_BROADCAST_LIMIT, BROADCAST_LIMIT_KEY
from tests import brute_force as bf
from tests.comparing import assert_same_rows
from tests.corpora import SIX_TEXTS, make_documents, get_physical_plan
from tests.warehouse import EDGE_CASE_TEXTS, generate_topic_text

SAMPLE_TEXTS = [
    generate_topic_text(random.Random(n), n % 3 + 1) for n in range(60)
] + EDGE_CASE_TEXTS


@pytest.fixture
def assert_same_under(configure):
    def check(config_key, values, compute):
        results = []
        for value in values:
            configure(config_key, value)
            results.append(compute())
        assert_same_rows(*results)

    return check


def test_lsa_coordinates_are_independent_of_broadcast_limit(spark, assert_same_under):
    def compute_coordinates():
        vectors = features.tfidf(make_documents(spark, SAMPLE_TEXTS)).unit_length()
        return compute_lsa_coordinates(vectors, 3, scans=2).collect()

    assert_same_under(
        BROADCAST_LIMIT_KEY, [DEFAULT_BROADCAST_LIMIT, 1000], compute_coordinates
    )


def test_topics_and_convergence_are_independent_of_broadcast_limit(
    spark, assert_same_under
):
    def compute_topics():
        topics = fit_topics(make_documents(spark, SAMPLE_TEXTS), 3, tolerance=0.02)
        assert (
            len(topics.log_likelihoods) < 10
            and min(np.diff(topics.log_likelihoods)) > 0
        )
        terms = [(str(cluster), *words) for cluster, words in topics.terms.collect()]
        return [*topics.mixtures.collect(), *terms, ("history", topics.log_likelihoods)]

    assert_same_under(
        BROADCAST_LIMIT_KEY, [DEFAULT_BROADCAST_LIMIT, 1000], compute_topics
    )


def test_bisecting_tree_is_independent_of_broadcast_limit(spark, assert_same_under):
    def compute_assignments():
        vectors = features.hashed_tfidf(make_documents(spark, SAMPLE_TEXTS[:60]))
        return bisect(vectors, 4, max_passes=1).assignments().collect()

    assert_same_under(
        BROADCAST_LIMIT_KEY, [DEFAULT_BROADCAST_LIMIT, 500], compute_assignments
    )


@pytest.mark.parametrize(
    "limit, space", [(DEFAULT_BROADCAST_LIMIT, BlockSpace), (3000, TableSpace)]
)
def test_bisect_separates_single_variant_from_many_duplicates(
    spark, configure, limit, space
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 10_000)
    words_expr = (
        "array_join(transform(sequence(0, 54), n -> concat(chr(97 + id % 4), n)), ' ')"
    )
    text_expr = f"concat({words_expr}, IF(id < 4, concat(' extra', id), '')) AS text"
    configure(BROADCAST_LIMIT_KEY, limit)
    tree = bisect(
        features.hashed_tfidf(
            spark.range(100_004).selectExpr("id AS doc_id", text_expr)
        ),
        8,
    )
    assert isinstance(tree.leaves[0].fit.latest.space, space)
    assert sorted(leaf.size for leaf in tree.leaves) == [1] * 4 + [25_000] * 4


def test_wide_tree_level_is_split_in_batches_within_broadcast_limit(
    spark, configure, monkeypatch
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 10_000)
    rng = random.Random(0)
    texts = [" ".join(map(str, rng.sample(range(6000), 40))) for _ in range(400)]
    vectors = features.word_counts(make_documents(spark, texts))
    broadcast_sizes = []
    original_share = blocks.share
    expected = bisect(vectors, 64, max_passes=1).assignments().collect()

    def spy_share(spark, value):
        broadcast_sizes.append(len(cloudpickle.dumps(value)))
        return original_share(spark, value)

    monkeypatch.setattr(blocks, "share", spy_share)
    configure(BROADCAST_LIMIT_KEY, 2**20)
    tree = bisect(vectors, 64, max_passes=1)
    assert_same_rows(tree.assignments().collect(), expected)
    assert len(tree.leaves) == 64 and 2**19 < max(broadcast_sizes) <= 2**20


def test_tree_aggregation_matches_brute_force(spark, configure, monkeypatch):
    monkeypatch.setattr(blocks, "FAN_IN", 2)
    monkeypatch.setattr(blocks, "MIN_BYTES_PER_TASK", 1)
    monkeypatch.setattr(blocks, "SLICE_LENGTH", 100)
    configure(BROADCAST_LIMIT_KEY, 6000)
    fit = kmeans(
        features.word_counts(make_documents(spark, SAMPLE_TEXTS).repartition(7)),
        6,
        max_passes=2,
    )
    assert isinstance(fit.latest.space, BlockSpace)
    expected = bf.Points(bf.counts(dict(enumerate(SAMPLE_TEXTS)))).kmeans(
        6, max_passes=2
    )
    assert fit.wssse == pytest.approx(expected.wssse)


@pytest.mark.parametrize("k", [8, 15])
def test_scoring_against_dense_centres_avoids_shuffle(spark, configure, k):
    configure(BROADCAST_LIMIT_KEY, DEFAULT_BROADCAST_LIMIT)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 100_000)
    cells = spark.range(0, k * 2**20, 1, k).selectExpr(
        "int(id >> 20) AS cluster",
        f"int(id % {2**20}) AS feature",
        "((id >> 20) + 1) / 1024 AS weight",
    )
    scorer = Scorer(Vectors(spark.range(k).selectExpr("int(id) AS cluster"), cells))
    docs = spark.range(1).selectExpr("id AS doc_id", "'a' AS text")
    actual_df = scorer.distance_lists(features.word_counts(docs, 2**20))
    assert "Exchange" not in get_physical_plan(actual_df)
    assert actual_df.first().sq_dists == pytest.approx(
        [1 + n * n - n / 512 for n in range(1, k + 1)]
    )


@pytest.mark.parametrize("mode", ["K", "B"])
def test_text_is_never_used_as_key_or_carried_through_explode(spark, configure, mode):
    clustering = cluster_documents(make_documents(spark, SIX_TEXTS), mode, 2)
    configure(BROADCAST_LIMIT_KEY, 16)
    labelled_df = clustering.labelled_texts()
    forbidden_pattern = r"(partitioning\(|keys=|Generate).*(text|original)"
    assert not re.search(forbidden_pattern, get_physical_plan(labelled_df))
    assert_same_rows(
        labelled_df.drop("text").collect(), clustering.assignments.collect()
    )


def test_oversized_document_uses_join_scan_even_with_small_model(spark, monkeypatch):
    monkeypatch.setattr(table_scans, "MAX_ROW_BYTES", 1000)
    texts = make_documents(spark, SAMPLE_TEXTS).selectExpr(
        "greatest(doc_id - 70, 0) AS doc_id", "text"
    )
    fit = kmeans(features.PooledTfIdf(texts), 2, max_passes=1)
    assert (
        isinstance(fit.latest.space.scan, table_scans.JoinScan)
        and fit.sizes().sum() == 6
    )


def test_frequent_terms_are_detected_without_extra_scan(spark, configure):
    configure(BROADCAST_LIMIT_KEY, 2000)
    weighting = features.fit_tfidf(make_documents(spark, SAMPLE_TEXTS))
    unreadable_df = spark.range(1).selectExpr(
        "id AS doc_id", "string(raise_error('read')) AS text"
    )
    plan = get_physical_plan(weighting.transform(unreadable_df).cells)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" in plan


def test_kmeans_runs_share_scans_above_broadcast_limit(
    spark, assert_same_under, monkeypatch
):
    scans = []
    original_partial_sums = table_scans.RoutedScan.partial_sums

    def spy_partial_sums(scan, runs):
        sums = original_partial_sums(scan, runs)
        scans.append(
            (len(runs), get_physical_plan(sums).count("FlatMapCoGroupsInArrow"))
        )
        return sums

    def compute_centres():
        vectors = features.word_counts(make_documents(spark, SAMPLE_TEXTS))
        fits = enumerate(kmeans_runs(vectors, [(2, 1), (4, 2), (3, 3)], max_passes=2))
        return [
            (run, *row, fit.wssse)
            for run, fit in fits
            for row in collect_centre_weights(fit)
        ]

    def collect_centre_weights(fit):
        return fit.centres().cells.select("cluster", "feature", "weight").collect()

    monkeypatch.setattr(table_scans.RoutedScan, "partial_sums", spy_partial_sums)
    assert_same_under(
        BROADCAST_LIMIT_KEY, [DEFAULT_BROADCAST_LIMIT, 1000], compute_centres
    )
    assert scans == [(3, 1), (3, 1)]

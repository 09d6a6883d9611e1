import numpy as np

from termflock.operators import features
from termflock.operators.centroids import centroids, centroids_with_errors
from termflock.operators.scoring import Scorer
from tests import brute_force as bf
from tests.comparing import assert_same_rows
from tests.corpora import SIX_TEXTS, centres, make_documents, members, get_physical_plan
from tests.warehouse import EDGE_CASE_TEXTS


def test_distances_include_non_overlapping_terms_and_zero_vectors(spark, either_plan):
    scorer = Scorer(centres(spark, {-1: {}, 4: {"a": 3, "b": -4}}))
    actual_df = scorer.distances(
        features.word_counts(make_documents(spark, [None, "c c", "a b"]))
    )
    assert_same_rows(
        actual_df.collect(),
        [
            (0, -1, 0.0),
            (0, 4, 25.0),
            (1, -1, 4.0),
            (1, 4, 29.0),
            (2, -1, 2.0),
            (2, 4, 29.0),
        ],
    )


def test_label_breaks_ties_by_lowest_cluster_id_and_keeps_duplicates(
    spark, either_plan
):
    scorer = Scorer(centres(spark, {5: {"a": 2}, 3: {}, 9: {"a": 2}}))
    texts = make_documents(spark, ["a", "a", "a a"]).select("text")
    assert_same_rows(
        scorer.label(texts).collect(), [("a", 3, 1.0)] * 2 + [("a a", 5, 0.0)]
    )


def test_tie_breaking_ignores_floating_point_error(spark, either_plan):
    scorer = Scorer(centres(spark, {0: {"a": 0.1 + 0.2}, 1: {"a": 0.3}}))
    assert scorer.label(make_documents(spark, [None])).first().cluster == 0


def test_assign_handles_more_centres_than_single_aggregation_limit(spark, either_plan):
    scorer = Scorer(centres(spark, {n: {"a": n} for n in range(40)}))
    actual_df = scorer.assign(
        features.word_counts(make_documents(spark, ["a a", "a " * 37]))
    )
    assert_same_rows(actual_df.collect(), [(0, 2, 0.0), (1, 37, 0.0)])


def test_label_returns_nulls_without_centres(spark):
    labelled_df = Scorer(centres(spark, {})).label(make_documents(spark, ["a"]))
    assert labelled_df.collect() == [(0, "a", None, None)]


def test_residuals_of_unit_hashed_vectors_with_unseen_buckets(spark, either_plan):
    texts = dict(enumerate(SIX_TEXTS + EDGE_CASE_TEXTS))
    labels = {key: key % 3 for key in texts}
    points = bf.Points(bf.hashed_tfidf(texts, corpus=dict(enumerate(SIX_TEXTS))))
    points.matrix = bf.normalize_rows(points.matrix)
    means = points.means(labels)
    expected = [
        (n, n % 3, np.square(x - means[n % 3]).sum())
        for n, x in enumerate(points.matrix)
    ]

    weighting = features.fit_hashed_tfidf(make_documents(spark, SIX_TEXTS))
    labelled_df = members(spark, zip(labels.values(), texts.values()))
    vectors = weighting.transform(labelled_df).unit_length()
    assert_same_rows(Scorer(centroids(vectors)).residuals(vectors).collect(), expected)


def test_label_with_small_model_avoids_shuffle_and_evaluates_udf_once(spark):
    scorer = Scorer(centres(spark, {0: {"a": 1}, 1: {"b": 1}}))
    docs = spark.range(5).selectExpr("id AS doc_id", "string(id) AS text")
    plan = get_physical_plan(scorer.label(docs).where("cluster = 1"))
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1


def test_cluster_of_duplicates_has_exactly_zero_error(spark):
    duplicates_df = spark.range(100_000).selectExpr(
        "id AS doc_id", "0 AS cluster", "'a a b' AS text"
    )
    weighting = features.fit_tfidf(make_documents(spark, ["a", "b", *"c" * 1000]))
    _, errors = centroids_with_errors(weighting.transform(duplicates_df))
    assert errors.collect() == [(0, 100_000, 0.0)]

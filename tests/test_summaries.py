import numpy as np
import pytest

from termflock.operators import members as picking
from termflock.operators import summaries
from termflock.operators.features import word_counts
from termflock.operators.quality import (
    adjusted_rand_index,
    compute_cluster_separation,
    compute_silhouette_scores,
)
from termflock.operators.reduction import compute_lsa_coordinates
from termflock.operators.sketches import estimate_frequent_terms
from termflock.operators.terms import with_bucket_terms
from termflock.plans.layout import create_df_from_rows
from tests import brute_force as bf
from tests.comparing import assert_same_rows
from tests.corpora import SIX_TEXTS, centres, make_documents, members, get_physical_plan


@pytest.mark.parametrize(
    ("errors", "shares"),
    [
        ([0, 75.272118, 53.728686, 69.866910, 35.873728], [1, 322, 228, 297, 152]),
        ([3, 0, 1], [749, 1, 250]),
        ([0, 0, 0], [998, 1, 1]),
        ([1, 1, 1], [334, 333, 333]),
    ],
)
def test_error_shares(spark, errors, shares):
    totals_df = create_df_from_rows(
        spark, enumerate(errors), "cluster int, error double"
    )
    assert [
        row.share for row in sorted(summaries.with_error_shares(totals_df).collect())
    ] == shares


def test_tied_terms_sort_descending_and_empty_clusters_have_no_terms(spark):
    cluster_centres = centres(
        spark, {0: {"a": 1, "b": 1, "c": 1, "d": 0, "e": -2}, 1: {"z": 9}}
    )
    labelled_df = members(spark, [(0, "a b c")]).selectExpr("*", "4D AS sq_dist")
    totals_df = summaries.compute_cluster_totals(labelled_df, cluster_centres.rows)
    expected = [(0, 1, 4.0, ["c", "b", "a"]), (1, 0, 0.0, [])]
    assert_same_rows(
        summaries.describe_by_count(labelled_df, cluster_centres.rows).collect(),
        expected,
    )
    assert_same_rows(
        summaries.describe_by_weight(cluster_centres, totals_df).collect(), expected
    )


def test_bucket_with_collisions_is_labelled_with_most_frequent_term(spark):
    cells_df = create_df_from_rows(spark, [(0,)], "feature int")
    result_df = with_bucket_terms(
        cells_df, make_documents(spark, ["a b b c c", "d"]), n_buckets=1
    )
    assert result_df.collect() == [(0, "c", 4)]


def test_outlier_count_is_rounded_up_per_cluster(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    residuals_df = spark.range(301).selectExpr(
        "id AS doc_id",
        "int(id < 201) AS cluster",
        "IF(id < 201, id div 2, 0D) AS sq_dist",
    )
    assert_same_rows(
        picking.find_outliers(residuals_df, 100)
        .select("doc_id", "rank", "error_fraction")
        .collect(),
        [(200, 1, 0.01), (198, 2, 0.0099), (199, 3, 0.0099), (201, 1, None)],
    )


def test_sample_has_requested_size(spark):
    docs_df = spark.range(20_000).toDF("doc_id")
    assert picking.sample_documents(docs_df, 0.01, 1000, seed=1).count() == 1000
    ids = [
        row.doc_id
        for row in picking.sample_documents(docs_df, 0.1, 1000, seed=1).collect()
    ]
    assert len(ids) == pytest.approx(2000, rel=0.1)
    assert np.mean(ids) == pytest.approx(10_000, rel=0.05)


def test_silhouette_score_is_zero_for_single_cluster(spark):
    vectors = word_counts(members(spark, [(1, "a"), (1, "b")]))
    assert compute_silhouette_scores(vectors).collect() == [(1, 2, 0.0)]


def test_overlap_is_null_for_identical_centroids(spark):
    vectors = word_counts(members(spark, [(1, "a a"), (1, None), (2, "a")]))
    assert compute_cluster_separation(vectors).collect() == [(1, 2, 0.0, None)]


def test_adjusted_rand_index():
    assert adjusted_rand_index(np.array([[5, 0], [0, 0]])) == 1
    assert adjusted_rand_index(np.array([[1, 1], [1, 1]])) == -0.5
    assert adjusted_rand_index(np.array([[0, 10**12], [3 * 10**12, 0]])) == 1


def test_frequent_terms_are_returned_even_without_heavy_hitters(spark):
    text_expr = "IF(id % 2 = 0, string(id), concat(id, ' common', id % 20)) AS text"
    labelled_df = spark.range(100_000).selectExpr(
        "id AS doc_id", "int(id % 2) AS cluster", text_expr
    )
    result_df = estimate_frequent_terms(labelled_df)
    pre_shuffle_plan = get_physical_plan(result_df).rpartition(
        "Exchange hashpartitioning"
    )[2]
    assert "dense_rank" in pre_shuffle_plan and "Aggregate" not in pre_shuffle_plan
    rows = result_df.collect()
    assert sorted((row.rank, row.n) for row in rows if row.cluster == 0) == [
        (rank, 1) for rank in range(1, 11)
    ]
    estimates = {row.term: row.n for row in rows if row.cluster == 1}
    assert estimates == {
        f"common{n}": pytest.approx(5000, abs=100) for n in range(1, 20, 2)
    }


def test_lsa_coordinates_match_dense_svd(spark):
    matrix = bf.Points(bf.counts(dict(enumerate(SIX_TEXTS)))).matrix
    u, singular_values, _ = np.linalg.svd(matrix, full_matrices=False)
    rows = sorted(
        compute_lsa_coordinates(
            word_counts(make_documents(spark, SIX_TEXTS)), 2
        ).collect()
    )
    assert np.abs([row.coordinates for row in rows]) == pytest.approx(
        np.abs(u * singular_values)[:, :2]
    )

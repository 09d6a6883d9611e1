import random

import pytest

from termflock.jobs.resumable import run_resumable_kmeans
from termflock.operators.features import (
    fit_pruned_counts,
    hashed_tfidf,
    tfidf,
    word_counts,
)
from termflock.operators.kmeans import (
    bisect,
    descend,
    kmeans,
    kmeans_by,
    kmeans_runs,
    refine,
    spread_seeds,
)
from termflock.operators.kmeans.block_space import BlockSpace
from termflock.operators.kmeans.table_scans import JoinScan, RoutedScan
from termflock.plans.joins import DEFAULT_BROADCAST_LIMIT, BROADCAST_LIMIT_KEY
from tests import brute_force as bf
from tests.comparing import assert_same_rows
from tests.corpora import SIX_TEXTS, centres, make_documents, collect_labels, members
from tests.warehouse import EDGE_CASE_TEXTS, generate_topic_text

SIX_BAGS = bf.counts(dict(enumerate(SIX_TEXTS)))
TEXTS = [
    generate_topic_text(random.Random(n), n % 3 + 1) for n in range(60)
] + EDGE_CASE_TEXTS
BAGS = bf.counts(dict(enumerate(TEXTS)))


def fit_from_seed_documents(spark, first_id, second_id, **options):
    initial_centres = centres(spark, {0: SIX_BAGS[first_id], 1: SIX_BAGS[second_id]})
    return refine(
        word_counts(make_documents(spark, SIX_TEXTS)), initial_centres, **options
    )


def test_worked_example(spark):
    fit = fit_from_seed_documents(spark, 0, 3)
    assert (fit.passes, fit.converged, fit.wssse) == (2, True, pytest.approx(2))
    assert collect_labels(fit.assignments()) == [0, 0, 0, 1, 1, 1]
    assert_same_rows(fit.totals().collect(), [(0, 3, 2 / 3), (1, 3, 4 / 3)])
    assert_same_rows(
        fit.centres().packed().collect(),
        [
            (0, ["good", "pizza"], [1, 5 / 3]),
            (1, ["car", "good", "tire"], [4 / 3, 1, 2 / 3]),
        ],
    )


def test_errors_at_max_passes_use_centres_before_final_update(spark):
    fit = fit_from_seed_documents(spark, 0, 3, max_passes=1)
    assert not fit.converged
    assert_same_rows(fit.totals().collect(), [(0, 3, 1.0), (1, 3, 2.0)])
    assert sum(
        row.sq_dist for row in fit.assignments(rescore=True).collect()
    ) == pytest.approx(2)


@pytest.mark.parametrize("limit", [DEFAULT_BROADCAST_LIMIT, 100, 16])
def test_empty_cluster_retains_centre_and_can_recover(spark, configure, limit):
    configure(BROADCAST_LIMIT_KEY, limit)
    sizes = []
    fit = fit_from_seed_documents(
        spark, 0, 2, after_pass=lambda fit: sizes.append(fit.sizes().tolist())
    )
    assert sizes[0] == [6, 0] and fit.converged
    assert collect_labels(fit.assignments()) == [1, 1, 1, 0, 0, 0]


def test_swapped_assignments_with_unchanged_sizes_do_not_trigger_convergence(spark):
    texts = ["b", None, "a a a a b b b", "a a a b"]
    initial_centres = {0: {"a": 1, "b": 4}, 1: {"a": 3, "b": 0}}
    points = bf.Points(bf.counts(dict(enumerate(texts))))
    run = bf.run_lloyd(points.matrix, points.dense(initial_centres.values()))
    assert run.trace[1][1] == 2

    sizes = []
    fit = refine(
        word_counts(make_documents(spark, texts)),
        centres(spark, initial_centres),
        after_pass=lambda fit: sizes.append(fit.sizes().tolist()),
    )
    assert sizes[0] == sizes[1] and fit.passes == len(run.trace) > 2


@pytest.mark.parametrize("spherical", [False, True])
@pytest.mark.parametrize("scan", [RoutedScan, JoinScan])
def test_fit_is_unchanged_when_centres_exceed_broadcast_limit(
    spark, configure, spherical, scan
):
    # The last document is oversized: stored as cells, it is too large to aggregate into one row.
    texts = [*TEXTS, " ".join(f"rare{n}" for n in range(150))]
    points = bf.Points(bf.tfidf(bf.counts(dict(enumerate(texts)))))
    configure(BROADCAST_LIMIT_KEY, 2000)
    vectors = tfidf(make_documents(spark, texts))
    if spherical:
        points.matrix, vectors = bf.normalize_rows(points.matrix), vectors.unit_length()
    run = points.kmeans(4, max_passes=2, spherical=spherical)
    fit = kmeans(
        vectors.store() if scan is JoinScan else vectors, 4, 2, spherical=spherical
    )

    assert isinstance(fit.latest.space.scan, scan)
    result_df = fit.assignments().selectExpr(
        "doc_id", "cluster", "-dot" if spherical else "sq_dist"
    )
    assert_same_rows(result_df.collect(), zip(points.ids, run.labels, run.scores))
    assert fit.count_moves() == run.trace[-1][1]
    size_estimate = (
        fit.centres().cells._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    assert (
        size_estimate < 10**6
    ), "size estimates that compound from pass to pass stall the planner"


def test_pruned_terms_are_excluded_when_fit_exceeds_broadcast_limit(spark, configure):
    configure(BROADCAST_LIMIT_KEY, 500)
    vocabulary = {
        term
        for term, freq in bf.document_frequencies(BAGS).items()
        if 5 <= freq <= len(BAGS) / 4
    }
    points = bf.Points(
        {key: {t: bag[t] for t in bag if t in vocabulary} for key, bag in BAGS.items()}
    )
    docs_df = make_documents(spark, TEXTS)
    fit = kmeans(
        fit_pruned_counts(docs_df, 5, 0.25).transform(docs_df), 3, max_passes=1
    )
    assert isinstance(fit.latest.space.scan, RoutedScan)
    summaries = points.kmeans(3, max_passes=1).described(points)
    assert_same_rows(
        fit.describe().collect(), [(i, *summary) for i, summary in enumerate(summaries)]
    )


def test_runs_are_batched_to_stay_within_broadcast_limit(spark, configure):
    configure(BROADCAST_LIMIT_KEY, 8000)
    run_params = [(6, seed) for seed in range(3)]
    fits = kmeans_runs(
        word_counts(make_documents(spark, TEXTS).repartition(7)),
        run_params,
        max_passes=3,
    )
    assert isinstance(fits[0].latest.space, BlockSpace)
    expected = [
        bf.Points(BAGS).kmeans(k, seed, max_passes=3).wssse for k, seed in run_params
    ]
    assert [fit.wssse for fit in fits] == pytest.approx(expected)


@pytest.mark.parametrize("limit", [DEFAULT_BROADCAST_LIMIT, 1000, 16])
def test_groups_are_fitted_independently(spark, configure, limit):
    configure(BROADCAST_LIMIT_KEY, limit)
    groups = [None] * 2 + [1] * 38 + [2] * 20 + [3] * 2 + [2] * (len(TEXTS) - 62)
    vectors = word_counts(
        members(spark, zip(groups, TEXTS)).withColumnRenamed("cluster", "kind")
    )
    expected = []
    for group in set(groups):
        points = bf.Points(
            {key: bag for key, bag in BAGS.items() if groups[key] == group}
        )
        expected += [
            (group, *row) for row in points.kmeans(3, max_passes=2).assignments(points)
        ]
    result_df = kmeans_by(vectors, "kind", 3, max_passes=2)
    assert_same_rows(
        result_df.select("kind", "doc_id", "cluster", "sq_dist").collect(), expected
    )


def test_clearing_cache_between_passes_does_not_affect_assignments(spark):
    vectors = word_counts(make_documents(spark, TEXTS))
    fit = kmeans(vectors, 4, after_pass=lambda fit: spark.catalog.clearCache())
    points = bf.Points(BAGS)
    assert_same_rows(
        fit.assignments().drop("dot").collect(), points.kmeans(4).assignments(points)
    )
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()


@pytest.mark.parametrize(("k", "max_passes"), [(0, 5), (7, 5), (2, 0)])
def test_rejects_invalid_arguments(spark, k, max_passes):
    with pytest.raises(ValueError):
        kmeans(word_counts(make_documents(spark, SIX_TEXTS)), k, max_passes)


def test_corpus_without_tokens(spark):
    fit = kmeans(tfidf(make_documents(spark, [None, " ", None])), 2)
    assert fit.totals().collect() == [(0, 3, 0.0), (1, 0, 0.0)]
    assert fit.centres().cells.isEmpty()


def test_bisecting_stops_when_leaves_contain_only_duplicates(spark):
    texts = ["a"] * 9 + ["b b b", "b b b c", None, None]
    tree = bisect(word_counts(make_documents(spark, texts)), 8)
    assert sorted(leaf.size for leaf in tree.leaves) == [1, 1, 2, 9]
    assert {row.sq_dist for row in tree.assignments().collect()} == {0}


@pytest.mark.parametrize("texts", [["a b", "b a"], [None, " "]])
def test_identical_vectors_produce_single_leaf(spark, texts):
    tree = bisect(word_counts(make_documents(spark, texts)), 2)
    assert sorted(tree.assignments().collect()) == [(0, 0, "", 0.0), (1, 0, "", 0.0)]


@pytest.mark.parametrize("limit", [DEFAULT_BROADCAST_LIMIT, 100, 16])
def test_tree_traversal_reproduces_fitted_assignments(spark, configure, limit):
    configure(BROADCAST_LIMIT_KEY, limit)
    vectors = hashed_tfidf(make_documents(spark, SIX_TEXTS))
    tree = bisect(vectors, 3, max_passes=1)
    assert len(tree.leaves) == 3
    assert_same_rows(
        descend(vectors, tree.centres()).collect(), tree.assignments().collect()
    )


def test_spread_seeds_finds_small_distant_clusters(spark):
    texts = ["a " * 30] * 200 + ["b " * 30] * 2 + ["c " * 30]
    seeds = spread_seeds(word_counts(make_documents(spark, texts)), 5)
    assert sorted(row.feature for row in seeds.cells.collect()) == ["a", "b", "c"]


def test_resume_ignores_partial_checkpoint_and_skips_completed_passes(spark, tmp_path):
    vectors = word_counts(make_documents(spark, TEXTS))
    checkpoint_dir = str(tmp_path)
    assert run_resumable_kmeans(vectors, 3, checkpoint_dir, max_passes=1).passes == 1
    first_pass_files = sorted((tmp_path / "version=0" / "centres").iterdir())
    # Simulate a partial checkpoint left by a job killed while saving its second pass.
    (tmp_path / "version=1" / "centres").mkdir(parents=True)
    (tmp_path / "version=1" / "centres" / "part-0.parquet").write_text("torn")

    run = bf.Points(BAGS).kmeans(3)
    for _ in range(2):
        progress = run_resumable_kmeans(vectors, 3, checkpoint_dir)
        assert progress.converged and progress.passes == len(run.trace)
    assert_same_rows(progress.totals().collect(), zip(range(3), run.sizes, run.errors))
    assert sorted((tmp_path / "version=0" / "centres").iterdir()) == first_pass_files
    with pytest.raises(ValueError, match="holds a run"):
        run_resumable_kmeans(vectors, 4, checkpoint_dir)

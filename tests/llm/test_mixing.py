from collections import Counter

import pytest

from termflock.llm.mixing import count_copies, mix_sources, compute_sampling_rates
from termflock.plans.layout import create_df_from_rows
from tests.llm.brute_force import compute_source_targets
from tests.llm.corpus import assert_colliding_columns_preserved, with_colliding_columns

SOURCE_SIZES = {
    "": 40,
    "B": 1000,
    "a": 10,
    "b": 0,
    "é": 300,
    "￿": 90,
    "🙂": 700,
    None: 55,
}


@pytest.mark.parametrize(
    "weights, budget",
    [((3, 1, 2), 1.5), ((3, 1, 2), 5.0), ({"B": 1, None: 1, "unseen": 9}, 0.2)],
)
def test_redistributes_excess_budget_from_capped_sources(spark, weights, budget):
    sizes_df = create_df_from_rows(
        spark, SOURCE_SIZES.items(), "source string, size long"
    )
    source_weights = (
        weights if isinstance(weights, dict) else dict(zip(SOURCE_SIZES, weights * 3))
    )
    expected = compute_source_targets(SOURCE_SIZES, Counter(source_weights), budget, 2)
    rates = compute_sampling_rates(sizes_df, weights, budget, max_rate=2).collect()
    assert {row.source: row.target for row in rates} == pytest.approx(expected)


def test_copy_counts_meet_targets_regardless_of_partitioning(spark, either_plan):
    sizes_df = spark.range(30_000).selectExpr(
        "id AS doc_id",
        "elt(int(id % 3 + 1), 'a', 'b', NULL) AS source",
        "id % 50 AS size",
    )
    rates = compute_sampling_rates(
        sizes_df, {"a": 9, "b": 1, None: 4}, budget=1.25, max_rate=2
    )
    mixed_df = count_copies(sizes_df, rates)
    averages = (
        mixed_df.groupBy("source", "target", "rate").agg({"copies": "avg"}).collect()
    )
    assert {row.source: row.rate for row in averages} == pytest.approx(
        {"a": 2, "b": 0.35, None: 1.4}
    )
    assert all(abs(row[-1] - row.rate) < 0.02 for row in averages)
    assert mixed_df.where("copies NOT IN (floor(rate), ceil(rate))").isEmpty()
    assert mixed_df.exceptAll(count_copies(sizes_df.repartition(5), rates)).isEmpty()
    assert not mixed_df.exceptAll(count_copies(sizes_df, rates, seed=1)).isEmpty()


def test_edge_case_documents_use_source_sampling_rate(spark):
    rows = [
        (1, None, "a"),
        (2, "", "a"),
        (None, "x y", "a"),
        (3, "z", None),
        (3, "z", None),
    ]
    rows += [(4, "w " * 100_000, None), (5, " ", "wordless"), (6, "v", "unwanted")]
    docs = with_colliding_columns(
        create_df_from_rows(spark, rows, "doc_id long, text string, source string")
    )
    mixed_df = mix_sources(docs, {"a": 1, None: 1, "wordless": 1}, budget=9, max_rate=3)
    assert mixed_df.columns == docs.columns
    assert Counter(row[:3] for row in mixed_df.collect()) == Counter(rows[:6] * 3)
    assert_colliding_columns_preserved(mixed_df.collect())

import numpy as np
import pytest

from termflock.llm import embedding_dedup
from termflock.llm.embedding_dedup import find_near_duplicate_vectors
from termflock.plans.layout import create_df_from_rows
from tests.comparing import assert_same_rows
from tests.llm.brute_force import vector_groups
from tests.llm.corpus import with_colliding_columns


def vectors(spark, rows, element_type="float"):
    return create_df_from_rows(
        spark, rows, f"vec_id long, embedding array<{element_type}>"
    ).coalesce(3)


@pytest.mark.parametrize("length, threshold", [(3, 0.99), (8, 0.8)])
def test_pairs_are_counted_once_across_cells_slices_and_cores(
    spark, monkeypatch, length, threshold
):
    monkeypatch.setattr(embedding_dedup, "SLICE_NUMBERS", 64 * 60)
    monkeypatch.setattr(embedding_dedup, "MIN_CORE_ROWS", 20)
    points = np.random.default_rng(length).normal(size=(600, length))
    points[:200] = 1 + points[:200] * np.sqrt(1 - threshold) / 3
    rows = list(enumerate([*points.tolist(), *points[190:230].tolist()]))
    actual_df = find_near_duplicate_vectors(
        vectors(spark, rows), threshold, cell_rows=25
    )
    assert_same_rows(actual_df.collect(), vector_groups(rows, threshold))


def test_handles_edge_case_vectors(spark, beyond_broadcast):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [np.nan, 1.0],
        [-np.inf, 1.0],
    ]
    rows = list(enumerate(invalid_vectors * 2))
    rows += [
        (20, [1.0, 0.0]),
        (20, [1.0, 0.0]),
        (19, [1e-30, -0.0]),
        (None, [3e30, 1.0]),
    ]
    rows += [
        (21, [1.0, 0.0, 0.0]),
        (22, [1.0, 0.1, 0.0]),
        (None, [0.0, 1.0]),
        (23, [-1.0, 0.0]),
    ]
    actual_df = find_near_duplicate_vectors(
        with_colliding_columns(vectors(spark, rows)), cell_rows=1
    )
    assert_same_rows(actual_df.collect(), vector_groups(rows, 0.95))


def test_cosine_similarity_threshold_is_inclusive(spark):
    rows = [(1, [1e300, 0.0]), (2, [3.0, 4.0]), (3, [3.0, -4.000000001])]
    actual_df = find_near_duplicate_vectors(
        vectors(spark, rows, "double"), threshold=0.6
    )
    assert sorted(actual_df.collect()) == [
        (1, 1, 1, True),
        (2, 1, 1, False),
        (3, 0, 3, True),
    ]

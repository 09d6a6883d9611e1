"""Test queries on four synthetic reviews against hand-computed results.

Centre 1 is (a: 2) and centre 2 is (b: 1), so each is assigned two reviews, at squared distances
0 and 1. No reviews are assigned to centre 3.
"""

from datetime import date, datetime
from math import log

import pytest

from termflock.queries import corpus, given_centres, groups
from tests.comparing import assert_same_rows
from tests.warehouse import Warehouse, write_tables

MAY = datetime(2024, 5, 31, 23)
JUNE = datetime(2024, 6, 1)
EXPECTED_ROWS = {
    given_centres.cluster_error_ledger: [
        (1, 2, 1.0, 1.0, 2.0),
        (2, 2, 1.0, 2.0, 2.0),
        (3, 0, 0.0, 2.0, 2.0),
    ],
    given_centres.cluster_category_purity: [
        (1, 2, 2, "bar", 0.5, log(2)),
        (2, 2, 1, "cafe", 1.0, 0.0),
        (3, 0, 0, None, None, None),
    ],
    given_centres.business_topic_mix: [
        (7, 1, "Seven", 1, 0.5, 5.0),
        (7, 2, "Seven", 1, 0.5, None),
        (8, 1, "Eight", 1, 1.0, 2.0),
    ],
    given_centres.monthly_topic_trend: [
        (date(2024, 5, 1), 1, 2, 1.0, 0.5, 3.5),
        (date(2024, 5, 1), 2, 0, 0.0, None, None),
        (date(2024, 5, 1), 3, 0, 0.0, None, None),
        (date(2024, 6, 1), 1, 0, 0.0, None, None),
        (date(2024, 6, 1), 2, 1, 1.0, 0.0, None),
        (date(2024, 6, 1), 3, 0, 0.0, None, None),
    ],
    given_centres.feed_topic_drift: [
        (1, 2, 0, 0.5, 0.0, 0.5, None),
        (2, 2, 1, 0.5, 1.0, 0.5, 3.0),
        (3, 0, 0, 0.0, 0.0, None, None),
    ],
    groups.distinctive_terms: [
        (1, 1, "a", 2 / 3, 0.0),
        (2, 1, "c", 1.0, 0.0),
        (2, 2, "b", 1.0, 1 / 3),
    ],
    corpus.frozen_idf_weights: [(50, ["b", "c"], [log(2) / 2, log(4) / 4], 1)],
    # Topic 1 has the vectors (1, 0), (1, 0) and (0, 1) in units of ln 2; their mean is (2/3, 1/3).
    groups.cluster_exemplars: [
        (1, 1, 1, 2 / 9 * log(2) ** 2, "a a"),
        (1, 2, 2, 2 / 9 * log(2) ** 2, "a a a"),
        (1, 3, 3, 8 / 9 * log(2) ** 2, "b"),
        (2, 1, 4, 0.0, "b c"),
    ],
}


@pytest.fixture(scope="module")
def tiny(spark, tmp_path_factory):
    warehouse_dir = write_tables(
        tmp_path_factory.mktemp("tiny"),
        reviews=[
            (1, 7, 5, MAY, "a a"),
            (2, 8, 2, MAY, "a a a"),
            (3, 7, 0, JUNE, "b"),
            (4, None, 4, None, "b c"),
        ],
        businesses=[(7, "Seven", "cafe", None), (8, "Eight", "bar", None)],
        review_tags=[(1, 1), (2, 1), (3, 1), (4, 2)],
        topic_centres=[(1, "a", 2.0), (2, "b", 1.0), (3, "z", 9.0)],
        review_feed=[(50, 5, "add", JUNE, JUNE, 7, 1, "b b c new")] * 2
        + [(51, 1, "edit", JUNE, JUNE, 7, 1, "a")],
    )
    return Warehouse(spark, warehouse_dir)


@pytest.mark.parametrize("query", EXPECTED_ROWS)
def test_query_returns_expected_rows(tiny, query):
    assert_same_rows(tiny.run(query), EXPECTED_ROWS[query])

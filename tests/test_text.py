import math

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from termflock.functions.sparse import count_items, find_positions
from termflock.functions.text import (
    hash_bucket,
    replace_line_breaks,
    parse_strict_int,
    split_tokens,
)
from termflock.operators import features
from tests import brute_force as bf
from tests.comparing import assert_same_rows
from tests.corpora import SIX_TEXTS, make_documents, get_physical_plan


def assert_column_results(spark, column, cases):
    assert dict(make_documents(spark, cases).select("text", column).collect()) == cases


def test_split_tokens(spark):
    cases = {
        "a b": ["a", "b"],
        " a  B  ": ["", "a", "", "B"],
        "": [""],
        " ": [],
        None: [],
        "a\tb": ["a\tb"],
        "a \n": ["a", "\n"],
    }
    assert_column_results(spark, split_tokens(), cases)
    assert {text: bf.tokenize(text) for text in cases} == cases


def test_hash_bucket(spark):
    cases = {"a": 489554, "ab": 464251, "abc": 183220, "pizza": 814255, "café": 173620}
    assert_column_results(spark, hash_bucket("text"), cases)
    assert {term: bf.bucket(term) for term in cases} == cases


def test_replace_line_breaks(spark):
    assert_column_results(
        spark, replace_line_breaks(), {"a\r\n\nb\rc": "a b c", "a b": "a b", None: None}
    )


def test_parse_strict_int(spark):
    valid = {"+3": 3, "-1": -1, "0000000000002": 2, "2147483647": 2**31 - 1}
    invalid = ["", " 8", "8\n", "8.0", "2e1", "٣", "2147483648", "+", None]
    assert_column_results(
        spark, parse_strict_int("text"), valid | dict.fromkeys(invalid)
    )


def test_unsmoothed_and_smoothed_idf(spark):
    docs_df = make_documents(spark, SIX_TEXTS)
    assert_same_rows(
        features.term_idf(docs_df).select("feature", "idf").collect(),
        [
            ("car", math.log(2)),
            ("good", 0.0),
            ("pizza", math.log(2)),
            ("tire", math.log(3)),
        ],
    )
    smoothed_idf = dict(features.bucket_idf(docs_df).select("feature", "idf").collect())
    expected = {754060: 0.559616, 899864: 0, 814255: 0.559616, 516153: 0.847298}
    assert smoothed_idf == pytest.approx(expected, abs=1e-6)


def test_hash_collisions_sum_term_counts_but_count_each_document_once(spark):
    docs_df = make_documents(spark, ["car car tire good"])
    assert_same_rows(
        features.word_counts(docs_df, 4).cells.collect(), [(0, 0, 3.0), (0, 1, 1.0)]
    )
    assert_same_rows(
        features.document_frequencies(docs_df, 4).collect(), [(0, 1), (1, 1)]
    )


def test_bag_of_words_handles_long_text_without_shuffle(spark):
    text_expr = "array_join(transform(sequence(1, 300000), n -> string(n % 100000 + id)), ' ') AS text"
    bags_df = features.bag_of_words(
        spark.range(1).selectExpr("id AS doc_id", text_expr)
    )
    assert "Exchange" not in get_physical_plan(bags_df)
    assert bags_df.groupBy("n").count().collect() == [(3, 100000)]


@given(st.lists(st.lists(st.sampled_from(["", "a", "b", "é"]), max_size=6), max_size=6))
def test_count_items_on_sliced_array(token_lists):
    sliced = pa.array([["skipped"], *token_lists], pa.list_(pa.string()))[1:]
    rows, items = count_items(sliced)
    for position, item in enumerate(items.to_pylist()):
        assert rows.dot(np.eye(len(items))[position]).tolist() == [
            x.count(item) for x in token_lists
        ]
    assert rows.lengths.tolist() == [len(set(x)) for x in token_lists]


@given(
    st.lists(st.integers(0, 9), unique=True), st.lists(st.integers(0, 9), unique=True)
)
def test_find_positions(values, vocabulary):
    positions = find_positions(
        pa.array(values, pa.int32()), pa.array(vocabulary, pa.int32())
    )
    assert positions.tolist() == [
        vocabulary.index(x) if x in vocabulary else -1 for x in values
    ]

"""Tests that bundles are packed and scanned incrementally, regardless of document count."""

import random
from contextlib import closing
from itertools import count

import numpy as np
import pyarrow as pa
import pytest

from termflock.functions.packing import unpack_arrays
from termflock.functions.sparse import count_items
from termflock.operators import features, routing
from termflock.operators.kmeans import bisect, kmeans
from termflock.operators.routed_parts import (
    BLOCK,
    get_dimension_names,
    pack_bundles,
    get_parts,
)
from termflock.plans.joins import COLLECT_LIMIT_KEY
from tests.comparing import assert_same_rows
from tests.corpora import make_documents
from tests.warehouse import EDGE_CASE_TEXTS, generate_topic_text

UNBOUNDED = 2**40
# Synthetic test data.
TEXTS = (
    [generate_topic_text(random.Random(n), n % 3 + 1) for n in range(20)]
    + EDGE_CASE_TEXTS
    + [None]
)


def make_batch(token_lists, segments):
    vectors = pa.array(token_lists, pa.list_(pa.string()))
    columns = {
        "doc_id": np.arange(len(token_lists)),
        "segment": np.array(segments, np.int32),
    }
    return pa.record_batch(columns | {"vector": vectors})


def test_block_is_emitted_before_next_batch_is_read():
    consumed = []

    def generate_batches():
        for batch_id in range(5):
            consumed.append(batch_id)
            yield make_batch([["a", f"word{batch_id}"]], [0])

    packed = pack_bundles(
        generate_batches(), count_items, count(), UNBOUNDED, UNBOUNDED
    )
    assert [len(consumed) for row in packed if row["kind"][0].as_py() == BLOCK] == [
        1,
        2,
        3,
        4,
        5,
    ]


@pytest.mark.parametrize("segments", [[0, 0], [0, 1], [2, 2]])
def test_blocks_share_one_dimension_index_per_segment_and_term(segments):
    blocks = [
        [["b", "a"], ["a", ""]],
        [None, []],
        [["c", "a"], ["b", "d"]],
        [["d"], ["a"]],
    ]
    batches = [make_batch(docs, segments) for docs in blocks]
    packed = pa.Table.from_batches(
        pack_bundles(batches, count_items, count(), UNBOUNDED, UNBOUNDED)
    )
    segment_ids, terms = get_dimension_names(packed)
    dim_names = list(zip(segment_ids.tolist(), terms.to_pylist()))
    block_pairs = [
        [(s, term) for s, doc in zip(segments, docs) for term in doc or []]
        for docs in blocks
    ]
    assert dim_names == list(dict.fromkeys(sum(block_pairs, [])))
    actual = [
        [dim_names[dim] for dim in unpack_arrays(p)[0]]
        for p in get_parts(packed, BLOCK).values()
    ]
    assert actual == [list(dict.fromkeys(pairs)) for pairs in block_pairs]


def test_sparse_scan_limits_cells_per_chunk(spark):
    text_expr = "concat_ws(' ', CAST(sequence(1, 10000) AS array<string>)) AS text"
    vectors = features.word_counts(
        spark.range(0, 30, 1, 1).selectExpr("id AS doc_id", text_expr)
    )
    with closing(routing.RoutedBlocks(vectors, 2, sparse=True)) as blocks:
        sizes_df = blocks.map(
            [], lambda chunks: [{"n": [len(c.rows.dims) for c in chunks]}], "n bigint"
        )
        sizes = [row.n for row in sizes_df.collect()]
    assert sum(sizes) == 300_000
    assert max(sizes) <= 70_000


@pytest.mark.parametrize("solve", [kmeans, bisect])
def test_chunk_size_does_not_affect_assignments(spark, configure, monkeypatch, solve):
    vectors = features.tfidf(make_documents(spark, TEXTS))
    expected = solve(vectors, 3, 2).assignments().collect()
    configure(COLLECT_LIMIT_KEY, 8)
    monkeypatch.setattr(routing, "SPARSE_PIECE_CELLS", 1, raising=False)
    assert_same_rows(solve(vectors, 3, 2).assignments().collect(), expected)

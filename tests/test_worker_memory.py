"""Test that k-means tasks hold small, compressed bundles in memory regardless of corpus size."""

import random

import numpy as np
import pyarrow as pa
import pytest

from termflock.functions import packing
from termflock.functions.sparse import count_items
from termflock.operators import routed_parts, routing
from termflock.plans.joins import COLLECT_LIMIT_KEY
from termflock.plans.layout import create_df_from_rows
from termflock.queries import fits, reports
from termflock.sources.tables import SCHEMAS
from tests.comparing import assert_same_rows
from tests.warehouse import generate_topic_text

# All rows are synthetic test data.
SAMPLE_TEXTS = [generate_topic_text(random.Random(n), n % 3 + 1) for n in range(7)] + [
    None,
    "",
]
TABLES = {
    "reviews": [(n, 1, 3, None, text) for n, text in enumerate(SAMPLE_TEXTS)],
    "review_files": [
        (0, "all.txt", "".join(f"{text or ''}\n" for text in SAMPLE_TEXTS))
    ],
}
QUERIES = [
    fits.kmeans_convergence_trace,
    reports.publish_review_clusters,
    reports.tfidf_kmeans_report,
]


@pytest.mark.parametrize("length", [0, 1, 2, 1001])
def test_array_compression_round_trip(length):
    arrays = [
        np.arange(length).astype(dtype) for dtype in (np.uint8, np.uint16, np.float64)
    ]
    decompressed = packing.decompress_arrays(packing.compress_arrays(*arrays))
    assert [(a.dtype, a.tolist()) for a in decompressed] == [
        (a.dtype, a.tolist()) for a in arrays
    ]


def test_packed_bundle_uses_under_two_bytes_per_cell():
    token_ids = pa.array(
        (np.random.default_rng(0).zipf(1.3, (4000, 50)) % 3000).tolist()
    )
    batch = pa.record_batch({"doc_id": np.arange(len(token_ids)), "vector": token_ids})
    packed = pa.Table.from_batches(
        routed_parts.pack_bundles([batch], count_items, [0], 1, 1)
    )
    assert packed["arrays"].nbytes < 2 * len(count_items(token_ids)[0].dims)


@pytest.mark.parametrize("query", QUERIES)
def test_kmeans_splits_per_core_data_into_small_bundles(
    spark, configure, monkeypatch, tmp_path, query
):
    for name, rows in TABLES.items():
        create_df_from_rows(spark, rows, SCHEMAS[name]).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    expected = query(spark, str(tmp_path)).collect()
    original_close = routing.RoutedBlocks.close
    docs_per_bundle = []

    def count_and_close(blocks):
        sizes_df = blocks.map(
            [], lambda bundle: [{"n": [sum(len(b.rows) for b in bundle)]}], "n bigint"
        )
        docs_per_bundle.extend(row.n for row in sizes_df.collect())
        original_close(blocks)

    configure(COLLECT_LIMIT_KEY, 8)
    monkeypatch.setattr(routed_parts, "BLOCK_BYTES", 1)
    monkeypatch.setattr(routing, "SPARSE_BUNDLE_CELLS", 0, raising=False)
    monkeypatch.setattr(routing.RoutedBlocks, "close", count_and_close)
    assert_same_rows(query(spark, str(tmp_path)).collect(), expected)
    assert docs_per_bundle == [1] * len(SAMPLE_TEXTS)

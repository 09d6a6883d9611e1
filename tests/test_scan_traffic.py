"""Check that iterating on a sharded dense model does not shuffle or write redundant copies."""

import random

import pytest

from termflock.operators import features, routing
from termflock.operators.reduction import compute_lsa_coordinates
from termflock.plans import checkpoints
from termflock.plans.joins import COLLECT_LIMIT_KEY
from tests.comparing import assert_same_rows
from tests.corpora import make_documents
from tests.warehouse import generate_topic_text

# Synthetic test data.
TEXTS = [generate_topic_text(random.Random(n), n % 3 + 1) for n in range(30)] + [
    None,
    "",
]


@pytest.fixture
def written(monkeypatch):
    """Return a list that records one entry per scratch table write."""
    writes = []
    original_scratch_path = checkpoints.scratch_path
    monkeypatch.setattr(
        checkpoints,
        "scratch_path",
        lambda *args: writes.append(1) or original_scratch_path(*args),
    )
    return writes


def coordinates(spark):
    vectors = features.tfidf(make_documents(spark, TEXTS)).unit_length()
    return compute_lsa_coordinates(vectors, 3, scans=2).collect()


@pytest.mark.parametrize("caches_are_lost", [False, True])
def test_basis_is_sent_once_per_scan_without_checkpointing(
    spark, configure, monkeypatch, written, caches_are_lost
):
    expected = coordinates(spark)
    original_send = routing.ShardedMatrix.send
    send_calls = []

    def spy_send(matrix, index):
        send_calls.append(index)
        if caches_are_lost:
            spark.catalog.clearCache()
        return original_send(matrix, index)

    configure(COLLECT_LIMIT_KEY, 8)
    monkeypatch.setattr(routing.ShardedMatrix, "send", spy_send)
    assert_same_rows(coordinates(spark), expected)
    assert (len(send_calls), len(written)) == (2, 0)


def test_rolling_cache_keeps_only_latest_and_checkpoints_periodically(
    spark, monkeypatch, written
):
    monkeypatch.setattr(checkpoints, "MAX_UNWRITTEN", 2)
    cache = checkpoints.RollingCache()
    dfs = [spark.range(1)]
    for _ in range(7):
        dfs.append(cache.advance(dfs[-1].selectExpr("id + 1 AS id")))
        assert not any(df.storageLevel.useMemory for df in dfs[:-1])
    assert len(written) == 2 and dfs[-1].storageLevel.useMemory
    cache.close()
    assert not dfs[-1].storageLevel.useMemory
    assert dfs[-1].first().id == 7

"""Check that bundling and sharding bound memory per task and data shuffled per scan."""

import random

import numpy as np
import pyarrow as pa

from termflock.functions.packing import pack_matrix, unpack_matrix
from termflock.operators import features, routed_parts, routing
from termflock.operators.reduction import compute_lsa_coordinates
from termflock.plans.joins import BROADCAST_LIMIT_KEY
from tests.comparing import assert_same_rows
from tests.corpora import make_documents
from tests.warehouse import EDGE_CASE_TEXTS, generate_topic_text

TEXTS = [
    generate_topic_text(random.Random(n), n % 3 + 1) for n in range(60)
] + EDGE_CASE_TEXTS


def test_pack_matrix_uses_one_bit_per_zero():
    matrix = np.zeros((8, 10_000))
    matrix[3, ::100] = np.pi
    packed = pack_matrix(matrix)
    assert len(packed) < 12_000
    assert np.array_equal(unpack_matrix(pa.scalar(packed)), matrix)


def test_unit_vectors_are_routed_to_shards_without_exploding(
    spark, configure, monkeypatch
):
    def compute_coordinates():
        vectors = features.tfidf(make_documents(spark, TEXTS)).unit_length()
        return compute_lsa_coordinates(vectors, 3, scans=2).collect()

    expected = compute_coordinates()
    configure(BROADCAST_LIMIT_KEY, 1000)
    monkeypatch.setattr(routed_parts, "BLOCK_BYTES", 1000)
    monkeypatch.setattr(routing, "SHARD_BYTES", 10_000)
    monkeypatch.delattr(features.Weighting, "cells")
    assert_same_rows(compute_coordinates(), expected)

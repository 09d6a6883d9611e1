import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from termflock.llm import commonness, prefixes
from termflock.llm.commonness import (
    REQUEST_SCHEMA,
    ShuffleRoute,
    decode_log_frequencies,
)
from termflock.llm.jaccard import JaccardJoin
from tests.comparing import assert_same_rows
from tests.llm.brute_force import jaccard_groups
from tests.llm.corpus import make_documents, apply_random_edits, prose


@pytest.mark.parametrize(
    "route", [ShuffleRoute(27, 27, 1), ShuffleRoute(25, 5, 2), ShuffleRoute(27, 3, 3)]
)
def test_each_block_receives_global_hash_frequencies(spark, route):
    df = spark.range(4000).selectExpr(
        f"int(pmod(hash(id), {route.n_blocks - 1})) AS block",
        "xxhash64(40000 div (id + 1)) AS key",
    )
    blocks = route.group(df, "block")

    def build_requests(block):
        hashes_and_counts = np.unique(
            block["key"].to_numpy().view(np.uint64), return_counts=True
        )
        return route.ask(block["block"][0].as_py(), *hashes_and_counts)

    def decode_responses(block, responses):
        keys = np.unique(block["key"].to_numpy().view(np.uint64)).view(np.int64)
        return pa.table(
            {"key": keys, "bits": decode_log_frequencies(responses).astype(np.int64)}
        )

    responses = route.answer(blocks.applyInArrow(build_requests, REQUEST_SCHEMA))
    actual = (
        blocks.cogroup(responses)
        .applyInArrow(decode_responses, "key long, bits long")
        .collect()
    )
    totals = Counter(row.key for row in df.collect())
    assert set(actual) == {(key, math.ceil(math.log2(n))) for key, n in totals.items()}


@pytest.mark.parametrize("corpus_bytes", [10**7, 30 * 10**9, 10**12, 10**14])
def test_request_fan_out_is_bounded_for_any_corpus_size(corpus_bytes):
    target_blocks = corpus_bytes // prefixes.BLOCK_BYTES
    route = ShuffleRoute.among(target_blocks)
    assert target_blocks <= route.n_blocks <= 1.03 * target_blocks and route.n_hops <= 2
    hashes = np.unique(
        np.random.default_rng(0).integers(2**64, size=600_000, dtype=np.uint64)
    )
    requests = route.ask(route.n_blocks - 1, hashes, np.ones(len(hashes)))
    assert len(requests) <= commonness.MAX_FAN_OUT
    assert max(requests["bucket"].to_pylist()) < route.n_blocks


def test_jaccard_join_is_exact_with_multi_hop_shuffle(spark, monkeypatch):
    monkeypatch.setattr(commonness, "MAX_FAN_OUT", 4)
    monkeypatch.setattr(prefixes, "BLOCK_BYTES", 1000)
    rng = random.Random(0)
    originals = [prose(rng, 120) for _ in range(10)]
    texts = [
        apply_random_edits(rng, text, n_edits)
        for text in originals
        for n_edits in (0, 1, 2, 3, 6)
    ]
    rows = list(enumerate([*texts, texts[0], None, "", " "]))
    actual = JaccardJoin(make_documents(spark, rows)).groups().collect()
    assert_same_rows(actual, jaccard_groups(rows, 5, 0.8))

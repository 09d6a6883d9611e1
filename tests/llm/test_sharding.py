import random
from collections import Counter
from itertools import groupby

import pytest

from termflock.llm import sharding
from termflock.plans.layout import create_df_from_rows
from tests.llm.brute_force import min_shard_capacity
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    make_documents,
    with_colliding_columns,
)


def assign(spark, rows, n_shards):
    df = create_df_from_rows(
        spark, rows, "doc_id long, size long, group_key long"
    ).coalesce(3)
    assigned = sorted(
        sharding.assign_shards(df, n_shards).collect(), key=lambda row: row[-2:]
    )
    assert sorted(row[:3] for row in assigned) == sorted(rows)
    counts = Counter(row.shard for row in assigned)
    expected_slots = [
        (shard, slot) for shard in range(n_shards) for slot in range(counts[shard])
    ]
    assert [row[-2:] for row in assigned] == expected_slots
    assert len({(row.group_key, row.shard) for row in assigned}) == len(
        {row[2] for row in rows}
    )
    return assigned


def sum_sizes_by(rows, column):
    return tuple(
        sum(row.size for row in group)
        for _, group in groupby(rows, lambda row: row[column])
    )


@pytest.mark.parametrize("fan_out_bits", [2, 10])
def test_minimizes_largest_shard_size(spark, monkeypatch, fan_out_bits):
    monkeypatch.setattr(sharding, "FAN_OUT_BITS", fan_out_bits)
    rng = random.Random(fan_out_bits)
    rows = [(doc_id, rng.randint(1, 99), rng.randrange(150)) for doc_id in range(300)]
    assigned = assign(spark, rows, 7)
    assert [row.group_key for row in assigned] == sorted(row[2] for row in rows)
    assert max(sum_sizes_by(assigned, "shard")) == min_shard_capacity(
        sum_sizes_by(assigned, "group_key"), 7
    )


def test_skewed_group_leaves_other_shards_balanced(spark):
    rows = [(doc_id, 10, min(doc_id, 70)) for doc_id in range(120)]
    assert sum_sizes_by(assign(spark, rows, 8), "shard") == (500, *[100] * 7)


@pytest.mark.parametrize("n_groups", [3, 17])
def test_shards_are_empty_only_with_fewer_groups_than_shards(spark, n_groups):
    assigned = assign(spark, [(doc_id, 5, doc_id) for doc_id in range(n_groups)], 16)
    assert {row.shard for row in assigned} == set(range(min(n_groups, 16)))


def test_edge_case_documents_are_written_exactly_once(spark, tmp_path):
    rows = [
        (1, None),
        (2, None),
        (3, ""),
        (None, "é"),
        (4, "é"),
        (4, "é"),
        (5, "long " * 100_000),
    ]
    docs = with_colliding_columns(make_documents(spark, rows)).selectExpr(
        "*", "'old' AS Shard"
    )
    sharding.write_shards(sharding.shard_documents(docs, 3), str(tmp_path / "shards"))
    written = spark.read.parquet(str(tmp_path / "shards")).collect()
    assert Counter(row[:2] for row in written) == Counter(rows)
    assert len({(row.text, row.shard) for row in written}) == 4
    assert len({(row.shard, row.slot) for row in written}) == len(rows)
    assert_colliding_columns_preserved(written)


def test_heavily_duplicated_rows_are_numbered_across_multiple_tasks(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    docs = spark.range(0, 600, 1, 6).selectExpr("1L AS doc_id", "'same' AS text")
    sharded_df = sharding.shard_documents(docs, 4)
    assert sorted(sharded_df.select("shard", "slot").collect()) == [
        (0, slot) for slot in range(600)
    ]
    assert len(sharded_df.inputFiles()) == 3

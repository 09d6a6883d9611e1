from itertools import accumulate
from types import SimpleNamespace

import pytest

from termflock.plans.checkpoints import get_checkpoint_dir
from termflock.plans.joins import BROADCAST_LIMIT_KEY, Lookup, SkewSplit
from termflock.plans.layout import repartition_small_scan
from termflock.plans.ordering import (
    with_row_index,
    top_per_group,
    with_exclusive_prefix_sum,
)
from tests.comparing import assert_same_rows
from tests.corpora import get_physical_plan


@pytest.fixture
def skewed(spark):
    """Skewed data: a third of the rows have key 0, and many others the unmatched key -1 or null."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 5 = 0 THEN -1 WHEN id % 7 != 0 THEN id END AS key"
    return spark.range(3000).selectExpr("id", key_expr)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_above_broadcast_limit_matches_plain_join(spark, configure, skewed, how):
    configure(BROADCAST_LIMIT_KEY, 1000)
    lookup_df = spark.range(0, 3000, 2).selectExpr(
        "id AS key", "repeat('x', int(id % 9)) AS value"
    )
    lookup = Lookup(lookup_df, "key")
    assert not lookup.small
    assert_same_rows(
        lookup.join(skewed, how).collect(), skewed.join(lookup_df, "key", how).collect()
    )
    assert "Broadcast" not in get_physical_plan(lookup.join_even(skewed, how))
    with pytest.raises(ValueError):
        lookup.local


def test_hot_and_null_keys_are_excluded_from_shuffle(configure, skewed):
    configure(BROADCAST_LIMIT_KEY, 1000)
    split = SkewSplit.of(skewed, ["key"], payload_bytes=16)
    assert sorted(split.hot_keys.collect()) == [(-1,), (0,)]
    assert split.cold.groupBy("key").count().selectExpr("max(count)").first()[0] == 1


def test_long_strings_count_against_broadcast_limit(spark, configure):
    configure(BROADCAST_LIMIT_KEY, 1000)
    assert not Lookup(
        spark.range(1).selectExpr("repeat('x', 2000) AS key"), "key"
    ).small


def test_row_index_and_prefix_sum_span_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    df = spark.range(500).selectExpr("id * 37 % 500 AS value")
    indexed_df, n_rows = with_row_index(df, "number", "value")
    assert n_rows == 500 and indexed_df.rdd.getNumPartitions() > 1
    assert sorted(indexed_df.collect()) == [(n, n) for n in range(500)]
    prefix_sum_df = with_exclusive_prefix_sum(df, "value", "before", "value")
    assert sorted(prefix_sum_df.collect()) == list(
        zip(range(500), accumulate(range(500), initial=0))
    )
    assert "SinglePartition" not in get_physical_plan(prefix_sum_df)


@pytest.mark.parametrize("n", [3, 1200])
def test_top_per_group(spark, n):
    df = spark.range(9000).selectExpr("id % 2 AS side", "id")
    top_df = top_per_group(df, ["side"], "id", n)
    assert_same_rows(top_df.collect(), [(i % 2, i, i // 2 + 1) for i in range(2 * n)])


def test_only_small_scans_are_repartitioned(spark):
    partitioned_df = spark.range(0, 100, 1, 50)
    assert repartition_small_scan(partitioned_df, "id") is partitioned_df
    assert (
        repartition_small_scan(spark.range(0, 100, 1, 1), "id").rdd.getNumPartitions()
        == 3
    )


def test_checkpoints_use_configured_directory(spark):
    assert spark.conf.get("spark.checkpoint.dir") in get_checkpoint_dir(spark)


def test_missing_checkpoint_dir_raises_on_cluster():
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=print
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))

"""Split an ordered corpus into shards, minimizing the size of the largest shard.

Rows are sorted globally so that each atomic group is contiguous. A binary search finds the smallest
capacity at which greedy packing fits every group, which determines the shard boundaries.

The search avoids collecting all groups. It starts from the totals of coarse ranges and assumes that
a range can be split anywhere, which gives a lower bound on the capacity. Spark then subdivides only
the ranges that contain a boundary. Once all boundaries lie between groups, the capacity is both a
lower bound and feasible. Each iteration collects at most 1,024 totals per shard.
"""

from bisect import bisect_left, bisect_right
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    lit,
    octet_length,
    shiftright,
    spark_partition_id,
    struct,
)

from termflock.llm.frames import text_key
from termflock.plans.checkpoints import scratch_table, scratch_table_with
from termflock.plans.ordering import with_row_index

FAN_OUT_BITS = 10


class GroupRange(NamedTuple):
    """A range of consecutive groups whose first row indices differ only in the low ``bits``."""

    first_row: int
    size: int
    n_groups: int
    bits: int


def add_size_and_group_key(docs: DataFrame) -> DataFrame:
    """Add ``size`` (UTF-8 bytes of ``text`` plus one) and a ``group_key`` shared by equal texts."""
    size = coalesce(octet_length("text"), lit(0)).cast("long") + 1
    return docs.withColumns({"size": size, "group_key": text_key()})


def shard_documents(docs: DataFrame, n_shards: int = 16) -> DataFrame:
    """Add ``shard`` and ``slot`` to documents, balancing bytes and keeping equal texts together.

    Null texts form one group and empty texts another; each such row has size 1. See
    :func:`assign_shards` for the other rules.
    """
    rows = add_size_and_group_key(
        docs.select("doc_id", "text", struct(docs.drop("text")["*"]).alias("other"))
    )
    sharded = assign_shards(rows, n_shards)
    column_names = [
        name for name in docs.columns if name.lower() not in ("shard", "slot")
    ]
    columns = [
        col("text") if name == "text" else sharded.other[name].alias(name)
        for name in column_names
    ]
    return sharded.select(*columns, "shard", "slot")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write a new Parquet table partitioned by ``shard``, with each file sorted by ``slot``."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def assign_shards(rows: DataFrame, n_shards: int) -> DataFrame:
    """Add ``shard`` and ``slot`` to rows with ``doc_id``, ``group_key`` and a positive ``size``.

    Groups are sorted by key and their rows by id, nulls first. A group larger than an even share
    sorts first and gets a dedicated shard, so it cannot inflate the capacity of the others. No
    shard is empty unless there are fewer groups than shards. Slots are contiguous from 0, and
    duplicate rows get consecutive slots. Existing ``shard`` and ``slot`` columns are replaced and
    all others are preserved. Empty input produces empty output.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1")
    oversized_keys = _find_oversized_groups(rows, n_shards)
    nested = rows.drop("shard", "slot").select(struct("*").alias("row"))
    # Range partitioning cannot split equal keys, so break ties between duplicates by partition id.
    nested = nested.withColumn("origin", spark_partition_id())
    sort_keys = [
        ~col("row.group_key").isin(oversized_keys),
        "row.group_key",
        "row.doc_id",
        "origin",
    ]
    indexed, n_rows = with_row_index(nested, "number", *sort_keys)
    groups = scratch_table(
        indexed.groupBy("row.group_key").agg(
            F.min("number").alias("first_row"), F.sum("row.size").alias("size")
        )
    )
    is_oversized = col("group_key").isin(oversized_keys)
    starts = sorted(group.first_row for group in groups.where(is_oversized).collect())
    starts += _find_shard_starts(
        groups.where(~is_oversized), n_rows, n_shards - len(oversized_keys)
    )
    assignment_sql = _shard_assignment_sql(list(enumerate(starts or [0])))
    return indexed.selectExpr("row", f"{assignment_sql} AS place").select(
        "row.*", "place.*"
    )


def _find_oversized_groups(rows: DataFrame, n_shards: int) -> list:
    group_sizes, metrics = scratch_table_with(
        rows.groupBy("group_key").agg(F.sum("size").alias("size")), size="sum(size)"
    )
    keys, remaining_size = [], metrics["size"]
    for key, size in group_sizes.orderBy(desc("size"), "group_key").take(n_shards - 1):
        if size * (n_shards - len(keys)) <= remaining_size:
            break
        keys.append(key)
        remaining_size -= size
    return keys


def _find_shard_starts(groups: DataFrame, n_rows: int, n_shards: int) -> list[int]:
    """Return the index of the first row of each shard."""
    max_starts = sorted(
        group.first_row for group in groups.orderBy(desc("first_row")).take(n_shards)
    )
    if len(max_starts) < n_shards:
        return max_starts
    n_levels = -(-n_rows.bit_length() // FAN_OUT_BITS)
    ranges = _split_ranges(groups, {GroupRange(0, 0, 0, n_levels * FAN_OUT_BITS)})
    while True:
        offsets = list(
            accumulate((group_range.size for group_range in ranges), initial=0)
        )
        boundaries = _find_minimax_boundaries(ranges, offsets, n_shards)
        range_indices = [bisect_right(offsets, boundary) - 1 for boundary in boundaries]
        to_split = {
            ranges[i]
            for i, boundary in zip(range_indices, boundaries)
            if offsets[i] != boundary
        }
        if not to_split:
            break
        ranges = sorted([*(set(ranges) - to_split), *_split_ranges(groups, to_split)])
    first_rows = [*(group_range.first_row for group_range in ranges), n_rows]
    # Greedy packing may leave trailing shards empty; fill them with the last groups.
    return [
        min(first_rows[i], max_start) for i, max_start in zip(range_indices, max_starts)
    ]


def _find_minimax_boundaries(
    ranges: list[GroupRange], offsets: list[int], n_shards: int
) -> list[int]:
    """Return the shard boundaries, as byte offsets, at the smallest feasible capacity."""

    def pack_greedily(capacity: int) -> list[int]:
        boundaries = [0]
        for _ in range(n_shards):
            max_offset = boundaries[-1] + capacity
            range_index = bisect_right(offsets, max_offset) - 1
            is_splittable = (
                range_index < len(ranges) and ranges[range_index].n_groups > 1
            )
            boundaries.append(max_offset if is_splittable else offsets[range_index])
        return boundaries

    def is_feasible(capacity: int) -> bool:
        return pack_greedily(capacity)[-1] == offsets[-1]

    return pack_greedily(bisect_left(range(offsets[-1] + 1), True, key=is_feasible))


def _split_ranges(groups: DataFrame, ranges: set[GroupRange]) -> list[GroupRange]:
    subranges = []
    for bits in {group_range.bits for group_range in ranges}:
        prefixes = [
            group_range.first_row >> bits
            for group_range in ranges
            if group_range.bits == bits
        ]
        totals = (
            groups.where(shiftright("first_row", bits).isin(prefixes))
            .groupBy(shiftright("first_row", bits - FAN_OUT_BITS))
            .agg(F.min("first_row"), F.sum("size"), count("*"))
        )
        subranges += [
            GroupRange(*row[1:], bits - FAN_OUT_BITS) for row in totals.collect()
        ]
    return sorted(subranges)


def _shard_assignment_sql(starts: list[tuple[int, int]]) -> str:
    """Build SQL that finds the shard and slot of row ``number`` by binary search on ``starts``."""
    middle = len(starts) // 2
    shard, first_row = starts[middle]
    if not middle:
        return f"struct({shard} AS shard, number - {first_row}L AS slot)"
    left_sql = _shard_assignment_sql(starts[:middle])
    right_sql = _shard_assignment_sql(starts[middle:])
    return f"if(number < {first_row}L, {left_sql}, {right_sql})"

"""Row numbers, prefix sums and top-n selection without moving all rows to a single partition."""

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from termflock.plans.checkpoints import scratch_table
from termflock.plans.layout import get_shuffle_partitions

# Number of low bits that monotonically_increasing_id() uses for the row index within a partition.
POSITION_BITS = 33


def with_row_index(df: DataFrame, output_col: str, *order_by) -> tuple[DataFrame, int]:
    """Add a consecutive zero-based row index, and return the result with its row count.

    Without ``order_by``, rows are indexed in their existing order with no shuffle.
    """
    offset_df, n_rows = _with_partition_offsets(df, order_by, "1")
    index_sql = f"_offset + (_row & {2**POSITION_BITS - 1}) AS {output_col}"
    return offset_df.select(*df.columns, expr(index_sql)), n_rows


def with_exclusive_prefix_sum(
    df: DataFrame, value_col: str, output_col: str, *order_by
) -> DataFrame:
    """Add the sum of the integer column ``value_col`` over all preceding rows by ``order_by``."""
    offset_df, _ = _with_partition_offsets(df, order_by, value_col)
    running_sum = f"sum({value_col}) OVER (PARTITION BY _partition ORDER BY _row)"
    return offset_df.select(
        *df.columns, expr(f"_offset + {running_sum} - {value_col} AS {output_col}")
    )


def _with_partition_offsets(
    df: DataFrame, order_by: tuple, value_sql: str
) -> tuple[DataFrame, int]:
    # Range partition boundaries are sampled, so materialize the rows before computing offsets.
    ordered_df = df.orderBy(*order_by) if order_by else df
    indexed_df = scratch_table(
        ordered_df.selectExpr("*", "monotonically_increasing_id() AS _row")
    )
    indexed_df = indexed_df.selectExpr(
        "*", f"int(shiftright(_row, {POSITION_BITS})) AS _partition"
    )
    totals = dict(
        indexed_df.groupBy("_partition").agg(expr(f"sum({value_sql})")).collect()
    )
    ordered_totals = (
        totals.get(partition, 0) for partition in range(max(totals, default=0) + 1)
    )
    *offsets, grand_total = accumulate(ordered_totals, initial=0)
    offsets_sql = ", ".join(f"{offset}L" for offset in offsets)
    return (
        indexed_df.selectExpr("*", f"array({offsets_sql})[_partition] AS _offset"),
        grand_total,
    )


def top_per_group(
    df: DataFrame, group_cols: list[str], order_by: str, n: int
) -> DataFrame:
    """Return each group's top ``n`` rows by the SQL ``order_by``, with a one-based ``rank``.

    For a small ``n``, Spark applies a window group limit before the shuffle. For a larger one,
    the groups are first salted and limited per salt value, to the same effect.
    """
    spark = df.sparkSession
    if n >= int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        salted_df = df.selectExpr(
            "*", f"pmod(xxhash64(*), {get_shuffle_partitions(spark)}) AS _salt"
        )
        df = _top_n_by_window(salted_df, [*group_cols, "_salt"], order_by, n).drop(
            "_salt", "rank"
        )
    return _top_n_by_window(df, group_cols, order_by, n)


def _top_n_by_window(
    df: DataFrame, group_cols: list[str], order_by: str, n: int
) -> DataFrame:
    partition_sql = f"PARTITION BY {', '.join(group_cols)}" if group_cols else ""
    ranked_df = df.selectExpr(
        "*", f"row_number() OVER ({partition_sql} ORDER BY {order_by}) AS rank"
    )
    return ranked_df.where(f"rank <= {n}")

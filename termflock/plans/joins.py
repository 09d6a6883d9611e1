"""Size-aware broadcast joins and skew handling.

Term frequencies are heavily skewed: a plain shuffle join on the term would send a sizeable part
of the corpus to one task. The same applies to a large cluster or a business with many reviews.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import cached_property

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    DataType,
    StringType,
    StructType,
)

from termflock.plans.checkpoints import checkpoint, checkpoint_with, scratch_table_with
from termflock.plans.layout import persist_by, get_unused_column_name

BROADCAST_LIMIT_KEY = "spark.termflock.broadcastBytes"
DEFAULT_BROADCAST_LIMIT = 256 * 2**20
COLLECT_LIMIT_KEY = "spark.termflock.collectBytes"
DEFAULT_COLLECT_LIMIT = 4 * 2**20


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum size, in bytes, of a table or model that may be broadcast."""
    return int(spark.conf.get(BROADCAST_LIMIT_KEY, str(DEFAULT_BROADCAST_LIMIT)))


def get_collect_limit(spark: SparkSession) -> int:
    """Return the maximum model size, in bytes, to collect and redistribute on every iteration."""
    return int(spark.conf.get(COLLECT_LIMIT_KEY, str(DEFAULT_COLLECT_LIMIT)))


def row_size_sql(df: DataFrame, columns: list[str]) -> str:
    """Build a SQL expression that estimates the in-memory size of one row's ``columns``."""
    return _struct_size_sql({f"`{name}`": df.schema[name].dataType for name in columns})


def _struct_size_sql(fields: dict[str, DataType]) -> str:
    sizes = [f"{8 + 8 * len(fields)}L"]
    for expr, data_type in fields.items():
        if isinstance(data_type, (StringType, BinaryType)):
            sizes.append(f"coalesce(octet_length({expr}) + 8, 0)")
        elif isinstance(data_type, StructType):
            sizes.append(
                _struct_size_sql(
                    {f"{expr}.`{field.name}`": field.dataType for field in data_type}
                )
            )
        elif isinstance(data_type, ArrayType):
            item_size = _struct_size_sql({"item": data_type.elementType})
            sizes.append(
                f"coalesce(aggregate({expr}, 16L, (total, item) -> total + {item_size}), 0)"
            )
        elif not isinstance(data_type, AtomicType):
            raise TypeError(f"cannot measure {expr} of type {data_type.simpleString()}")
    return " + ".join(sizes)


class Lookup:
    """A materialized lookup table with one row per join key, for joins to much larger tables.

    It is ``small`` if its measured size is at most ``share`` of the broadcast limit. ``demand``
    optionally names a column holding each key's row count on the other side of the join, which
    avoids a scan to detect hot keys. That column is excluded from joins. Prefer ``as_parquet`` for
    tables that often have millions of rows.
    """

    def __init__(
        self,
        df: DataFrame,
        *on: str,
        share: float = 1.0,
        demand: str | None = None,
        as_parquet: bool = False,
    ):
        columns = [name for name in df.columns if name != demand]
        payload_cols = [name for name in columns if name not in on]
        self.on = list(on)
        materialize = scratch_table_with if as_parquet else checkpoint_with
        stored_df, metrics = materialize(
            df,
            n_rows="count(*)",
            n_bytes=f"coalesce(sum({row_size_sql(df, columns)}), 0)",
            widest=f"coalesce(max({row_size_sql(df, payload_cols)}), 0)",
        )
        self.table = stored_df.drop(demand) if demand else stored_df
        self._demand = (
            stored_df.select(*on, col(demand).alias("n_rows")) if demand else None
        )
        self.n_rows: int = metrics["n_rows"]
        self._payload_bytes = metrics["widest"]
        self.small: bool = metrics["n_bytes"] <= share * get_broadcast_limit(
            df.sparkSession
        )

    @cached_property
    def local(self) -> pa.Table:
        """The table collected to the driver. Raises ``ValueError`` unless it is ``small``."""
        if not self.small:
            raise ValueError(f"the table exceeds {BROADCAST_LIMIT_KEY}")
        return self.table.toArrow().combine_chunks()

    @cached_property
    def broadcast(self) -> Broadcast:
        """:attr:`local` as a broadcast variable, for use inside Python tasks."""
        return self.table.sparkSession.sparkContext.broadcast(self.local)

    @property
    def hinted(self) -> DataFrame:
        """The table with a broadcast hint if it is ``small``, otherwise a sort-merge join hint."""
        return F.broadcast(self.table) if self.small else self.table.hint("merge")

    def join(self, left_df: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``left_df`` to the lookup table, handling skewed join keys."""
        if self.small:
            return self.join_even(left_df, how)
        return SkewSplit.of(left_df, self.on, self._payload_bytes, self._demand).join(
            self.table, how
        )

    def join_even(self, left_df: DataFrame, how: str = "inner") -> DataFrame:
        """Like :meth:`join`, but skip the hot key scan. Use when ``left_df`` has no key skew."""
        return left_df.join(self.hinted, self.on, how)


@dataclass(frozen=True)
class SkewSplit:
    """A DataFrame split by join key frequency to mitigate skew.

    ``hot`` rows use a broadcast join and are not shuffled. ``cold`` rows have only low-frequency
    keys, so they shuffle evenly.
    """

    on: list[str]
    hot_keys: DataFrame
    hot: DataFrame
    cold: DataFrame

    @classmethod
    def of(
        cls,
        df: DataFrame,
        on: list[str],
        payload_bytes: int,
        demand: DataFrame | None = None,
    ) -> SkewSplit:
        """Split ``df`` for joins to tables that hold up to ``payload_bytes`` per key.

        A key is hot when its fraction of the rows exceeds the fraction of the broadcast limit it
        would use. Row fractions sum to one, so the hot keys and their payloads always fit within
        that limit. ``demand`` holds materialized ``n_rows`` per key and is computed if omitted.
        """
        keys_not_null = " AND ".join(f"`{name}` IS NOT NULL" for name in on)
        if demand is None:
            demand = checkpoint(
                df.where(keys_not_null).groupBy(*on).agg(F.expr("count(*) AS n_rows"))
            )
        total_rows = demand.selectExpr("coalesce(sum(n_rows), 1)").scalar()
        budget_bytes = col("n_rows") / total_rows * get_broadcast_limit(df.sparkSession)
        is_hot = budget_bytes > F.expr(row_size_sql(df, on)) + payload_bytes
        hot_keys = checkpoint(demand.where(is_hot).select(*on))
        flag_col = get_unused_column_name(df, "hot")
        flagged_df = df.join(
            F.broadcast(hot_keys.selectExpr("*", f"true AS {flag_col}")), on, "left"
        )
        is_cold = f"{flag_col} IS NULL AND {keys_not_null}"
        hot_df = flagged_df.where(f"NOT ({is_cold})")
        cold_df = flagged_df.where(is_cold)
        return cls(on, hot_keys, hot_df.drop(flag_col), cold_df.drop(flag_col))

    def join(self, right_df: DataFrame, how: str = "inner") -> DataFrame:
        """Join the hot and cold rows to ``right_df`` separately and union the results."""
        hot_lookup_df = right_df.join(F.broadcast(self.hot_keys), self.on, "left_semi")
        hot_joined_df = self.hot.join(F.broadcast(hot_lookup_df), self.on, how)
        return hot_joined_df.unionByName(
            self.cold.join(right_df.hint("merge"), self.on, how)
        )

    def persist(self) -> SkewSplit:
        """Cache both splits, partitioning ``cold`` by key so joins shuffle only the other side."""
        return replace(
            self, hot=self.hot.persist(), cold=persist_by(self.cold, *self.on)
        )

    def unpersist(self) -> None:
        """Unpersist the hot and cold splits."""
        self.hot.unpersist()
        self.cold.unpersist()

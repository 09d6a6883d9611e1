"""Upserts on plain Parquet, with write cost proportional to change size rather than table size."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, expr

from termflock.plans.checkpoints import checkpoint
from termflock.plans.joins import Lookup
from termflock.plans.ordering import top_per_group
from termflock.sources.versions import PART, VersionStore

# Reads slow down as deltas accumulate, so after this many they are compacted into one.
# If they hold at least twice as many rows as the base, they are merged with it into a new base.
COMPACT_AFTER = 64


class KeyedTable:
    """A merge-on-read table of a base version plus deltas; reads return the latest row per key."""

    def __init__(self, spark: SparkSession, folder: str, *key: str):
        self.versions = VersionStore(spark, folder)
        self.key = list(key)

    @property
    def exists(self) -> bool:
        """Whether any version has been committed."""
        return self.versions.latest is not None

    def upsert(
        self, rows: DataFrame, extra_tables: dict[str, DataFrame] | None = None, **facts
    ) -> None:
        """Upsert ``rows`` (one per key) in one commit with extra tables and ``facts`` metadata."""
        base, *deltas = self._live_versions()
        if len(deltas) >= COMPACT_AFTER:
            existing_rows = self._changed_rows(deltas)
            if self._n_rows(*deltas) >= 2 * self._n_rows(base):
                existing_rows = self.read()
                base = self.versions.latest + 1
            rows = self._overlay(existing_rows, rows)
            deltas = []
        tables = {"rows": rows, **(extra_tables or {})}
        self.versions.commit(tables, base=base, builds_on=deltas, **facts)

    def read(self) -> DataFrame:
        """Read the current snapshot. The base is shuffled only if the deltas are very large."""
        base, *deltas = self._live_versions()
        rows = self.versions.read("rows", base)
        if not deltas:
            return rows
        return self._overlay(rows, self._changed_rows(deltas))

    def read_matching(self, keys_df: DataFrame) -> DataFrame:
        """Read the current rows for the keys in ``keys_df``, which must be unique.

        If ``keys_df`` has the partition column, only the matching partitions are read.
        """
        keys = Lookup(keys_df.select(*self.key), *self.key)
        history = self.versions.read_numbered("rows", *self._live_versions())
        if PART in keys_df.columns:
            history = history.where(
                col(PART).isin(keys_df.agg(collect_set(PART)).first()[0])
            )
        return self._newest(keys.join_even(history, "left_semi"))

    def combine(self, partial: DataFrame, **agg_funcs: str) -> DataFrame:
        """Merge partial aggregates with matching stored rows, using a function per column."""
        if not self.exists:
            return partial
        partial = checkpoint(partial)
        agg_exprs = [
            expr(f"{func}({column}) AS {column}") for column, func in agg_funcs.items()
        ]
        return (
            self.read_matching(partial)
            .unionByName(partial)
            .groupBy(*self.key)
            .agg(*agg_exprs)
        )

    def _live_versions(self) -> list[int]:
        facts = self.versions.facts()
        latest = self.versions.latest or 0
        return sorted({facts.get("base", 0), *facts.get("builds_on", []), latest})

    def _n_rows(self, *versions: int) -> int:
        return self.versions.read("rows", *versions).count()

    def _changed_rows(self, deltas: list[int]) -> DataFrame:
        return self._newest(self.versions.read_numbered("rows", *deltas))

    def _newest(self, history: DataFrame) -> DataFrame:
        return top_per_group(history, self.key, "version DESC", 1).drop(
            "version", "rank"
        )

    def _overlay(self, rows: DataFrame, updates: DataFrame) -> DataFrame:
        keys = Lookup(updates.select(*self.key), *self.key)
        return keys.join_even(rows, "left_anti").unionByName(updates)

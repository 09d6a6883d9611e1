"""K-means iterations for centres of any size, stored as a distributed table."""

from __future__ import annotations

import sys
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, col, expr

from termflock.functions.sparse import feature_noise
from termflock.operators.kmeans.protocol import (
    SPLIT_PERTURBATION,
    StepResult,
    count_relabelled,
)
from termflock.operators.kmeans.table_scans import JoinScan, RoutedScan, union_runs
from termflock.operators.vectors import Vectors
from termflock.plans.checkpoints import checkpoint, checkpoint_with, scratch_table
from termflock.plans.joins import Lookup
from termflock.plans.layout import (
    create_df_from_rows,
    create_local_df,
    map_concurrently,
)


class TableSpace:
    """A corpus whose centres are never collected; ``scan`` distributes them to its partitions."""

    def __init__(self, scan: JoinScan | RoutedScan, spherical: bool):
        self.scan = scan
        self.spherical = spherical

    def close(self) -> None:
        self.scan.close()


class JoinSpace(TableSpace):
    """A corpus stored as cells and partitioned for joins with up to ``k`` centres per segment."""

    max_splits = sys.maxsize

    def __init__(self, vectors: Vectors, k: int, spherical: bool):
        super().__init__(JoinScan(vectors, k, spherical), spherical)
        self.vectors = vectors

    def origin(self) -> TableCentres:
        schema = f"cluster int, feature {self.vectors.feature_type}, weight double"
        padded = create_df_from_rows(
            self.vectors.rows.sparkSession, [(0, None, None)], schema
        )
        return TableCentres(self, Vectors.from_padded(padded))

    def seed(self, seeds_df: DataFrame, n_runs: int) -> list[TableCentres]:
        seeds = self.vectors.attach(
            Lookup(seeds_df.select("doc_id").distinct(), "doc_id")
        ).store()
        seeds = seeds.attach(Lookup(seeds_df.drop("segment"), "doc_id"))
        runs = (
            seeds.where(f"run = {run}").keep("segment", "cluster")
            for run in range(n_runs)
        )
        return [TableCentres(self, centres) for centres in runs]

    def place(self, stored_centres: Lookup) -> TableCentres:
        return TableCentres(self, Vectors.from_padded(stored_centres.table))

    def step(self, runs: list[TableCentres]) -> list[StepResult]:
        tables = [centres.table for centres in runs]
        sums = checkpoint(
            self.scan.partial_sums(tables)
            .unionByName(
                union_runs(table.rows for table in tables), allowMissingColumns=True
            )
            .groupBy("run", *tables[0].keys, "feature")
            .agg(
                *(
                    expr(f"coalesce(sum({c}), 0) AS {c}")
                    for c in ("weight", "size", "error")
                )
            )
        )

        def update_centres(run: int) -> StepResult:
            return runs[run].step_by(sums.where(f"run = {run}").drop("run"))

        return map_concurrently(sums.sparkSession, update_centres, range(len(runs)))


@dataclass(frozen=True, eq=False)
class TableCentres:
    """Centres backed by a materialised table."""

    space: JoinSpace
    table: Vectors

    @cached_property
    def _labels(self) -> DataFrame:
        return checkpoint(self.space.scan.labels(self.table))

    def vectors(self, heaviest: int | None = None) -> Vectors:
        return self.table

    def assignments(self) -> DataFrame:
        return self._labels

    def step_by(self, sums: DataFrame) -> StepResult:
        """Update the centres from the materialised per-cluster ``sums``."""
        keys = self.table.keys
        totals, metrics = checkpoint_with(
            sums.where("feature IS NULL").select(*keys, "size", "error"),
            wssse="coalesce(sum(error), 0)",
            sizes_key=f"bit_xor(xxhash64({', '.join(keys)}, size))",
        )
        updated = self._move(sums.where("weight != 0").drop("size", "error"), totals)
        return StepResult(
            centres=TableCentres(
                self.space, Vectors.from_padded(scratch_table(updated.padded()))
            ),
            totals=lambda: totals,
            sizes=lambda: np.array(
                [row.size for row in sorted(totals.collect())], np.int64
            ),
            **metrics,
        )

    def _move(self, sums: DataFrame, totals: DataFrame) -> Vectors:
        keys = self.table.keys
        if self.space.spherical:
            scales = sums.groupBy(*keys).agg(
                expr("sqrt(sum(weight * weight)) AS scale")
            )
        else:
            scales = totals.selectExpr(*keys, "size AS scale")
        positive_scales = Lookup(scales.where("scale > 0"), *keys)
        updated = Vectors(self.table.rows, sums).reweigh(
            positive_scales, "weight / scale"
        )
        unchanged = self.table.join_cells(positive_scales, "left_anti")
        return Vectors(self.table.rows, updated.cells.unionByName(unchanged))

    def count_moves(self, previous: TableCentres) -> int:
        return count_relabelled(previous, self)

    def split(
        self, means: TableCentres, parents: list[tuple[int, int]], seed: int
    ) -> TableCentres:
        keys = self.table.keys
        segments, clusters = np.array(parents, np.int32).T
        mapping_df = create_local_df(
            self._labels.sparkSession,
            segment=segments,
            cluster=clusters,
            child=np.arange(len(parents), dtype=np.int32),
        )
        mapping_df = broadcast(mapping_df.select(*keys, "child"))

        def rekey_by_child(df: DataFrame) -> DataFrame:
            return df.drop(*keys).withColumnRenamed("child", "segment")

        child_lookup = Lookup(
            self._labels.join(mapping_df, keys).select("doc_id", "child"), "doc_id"
        )
        members = (
            self.space.vectors.attach(child_lookup)
            .rekey(rekey_by_child)
            .rekey(scratch_table)
        )
        child_centres = means.table.rekey(
            lambda df: rekey_by_child(df.join(mapping_df, keys))
        )
        child_centres = child_centres.with_key("cluster", "explode(array(0, 1))")

        @arrow_udf("double")
        def noise(features: pa.Array) -> pa.Array:
            return pa.array(feature_noise(features, seed, 1)[0])

        offset = SPLIT_PERTURBATION * col("weight") * noise("feature")
        weight = col("weight") + (2 * col("cluster") - 1) * offset
        perturbed = Vectors(
            child_centres.rows, child_centres.cells.withColumn("weight", weight)
        )
        return TableCentres(
            JoinSpace(members, 2, self.space.spherical), perturbed.store()
        )

"""Connected components of a distributed graph."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from termflock.llm.kernels.forest import union_components
from termflock.plans.checkpoints import scratch_table, scratch_table_with

EDGES_IN_MEMORY = 2**20


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each ``node`` in the ``(a, b)`` pairs to its ``root``, the lowest node in its component.

    Roots themselves are omitted. Edges point from higher to lower nodes, and each iteration runs
    the two steps of Kiveris et al., "Connected Components in MapReduce and Beyond". First, edges
    are partitioned by source node and each task contracts its edges into stars. Then each edge is
    redirected to its parent's lowest parent. A node's incoming edges never need to be in the same
    partition, however high its in-degree.
    """
    edges = pairs.where("a != b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS parent"
    )
    while True:
        edges_by_node = edges.repartition("node").sortWithinPartitions("node")
        stars = scratch_table(
            edges_by_node.mapInArrow(_contract_edges, "node long, parent long")
        )
        parent_bounds, metrics = scratch_table_with(
            stars.groupBy("node").agg(
                F.min("parent").alias("root"), F.max("parent").alias("last")
            ),
            forks="count_if(root != last)",
        )
        grandparents = parent_bounds.selectExpr("node AS parent", "root")
        if (
            not metrics["forks"]
            and not stars.join(grandparents, "parent", "left_semi").count()
        ):
            return parent_bounds.select("node", "root")
        with_grandparents = stars.join(grandparents, "parent", "left")
        edges = with_grandparents.selectExpr("node", "coalesce(root, parent) AS parent")


def label_components(nodes: DataFrame, pairs: DataFrame) -> DataFrame:
    """Add ``root``, ``linked`` and ``component_id`` to a materialized ``(node, first_id)`` table.

    ``component_id`` is the smallest ``first_id`` in the component. ``linked`` is true when the
    component has more than one node.
    """
    children = connected_components(pairs)
    roots = children.selectExpr("root AS node", "root").distinct()
    members = scratch_table(
        children.union(roots).join(nodes.select("node", "first_id"), "node")
    )
    labels = scratch_table(
        members.groupBy("root").agg(F.min("first_id").alias("component_id"))
    )
    return nodes.join(
        members.drop("first_id").join(labels, "root"), "node", "left"
    ).withColumns(
        {
            "linked": col("root").isNotNull(),
            "root": coalesce("root", "node"),
            "component_id": coalesce("component_id", "first_id"),
        }
    )


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, n_buffered = [], 0
    for batch in batches:
        buffer.append(batch)
        n_buffered += len(batch)
        if n_buffered >= EDGES_IN_MEMORY:
            yield _build_star_edges(buffer)
            # Carry over the last edge in case its node's edges continue in the next batch.
            buffer, n_buffered = [batch[-1:]], 0
    if n_buffered:
        yield _build_star_edges(buffer)


def _build_star_edges(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    edges = pa.Table.from_batches(batches)
    endpoints = np.concatenate([edges["node"].to_numpy(), edges["parent"].to_numpy()])
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    parents = nodes[
        union_components(np.arange(len(nodes)), *node_indices.reshape(2, -1))
    ]
    return pa.record_batch({"node": nodes, "parent": parents}).filter(nodes != parents)

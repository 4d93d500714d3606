"""Connected components of a graph given as an edge list.

Implements the alternating large-star / small-star algorithm of Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014). The edge count never grows, the iteration count is logarithmic in the
length of the longest path, and a node's neighbours are aggregated with ``min`` rather than collected.
Between iterations each task also merges its local edges, which eliminates most iterations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, greatest, least, when

from wattloom.operators.lookup import broadcast_if_small
from wattloom.session import pin


def _merge_within_batches(edges: DataFrame) -> DataFrame:
    """Run union-find within each Arrow batch, linking each node to the smallest node in its local component."""

    # Nested so that it is pickled by value and executors do not need to import the package.
    def union_find(batches):
        import numpy as np
        import pyarrow as pa
        import pyarrow.compute as pc

        for batch in batches:
            nodes = pc.unique(pa.concat_arrays(batch.columns)).sort()
            left, right = (
                pc.index_in(column, nodes).to_numpy() for column in batch.columns
            )
            root = np.arange(len(nodes))
            while (root[left] != root[right]).any():
                np.minimum.at(
                    root,
                    np.maximum(root[left], root[right]),
                    np.minimum(root[left], root[right]),
                )
                while (root != root[root]).any():
                    root = root[root]
            children = np.flatnonzero(root != np.arange(len(nodes)))
            yield pa.record_batch(
                [nodes.take(children), nodes.take(root[children])], schema=batch.schema
            )

    return edges.hint("rebalance", "parent").mapInArrow(union_find, edges.schema)


def _min_parents(edges: DataFrame) -> DataFrame:
    return broadcast_if_small(
        edges.groupBy("node").agg(F.min("parent").alias("smallest"))
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to its parent's smallest parent, if there is one."""
    grandparents = _min_parents(edges).withColumnRenamed("node", "parent")
    return edges.join(grandparents, "parent", "left").select(
        "node", coalesce("smallest", "parent").alias("parent")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep only a node's smallest parent, and link its other parents to that one."""
    child = when(col("parent") == col("smallest"), col("node")).otherwise(col("parent"))
    relinked = edges.join(_min_parents(edges), "node").select(
        child.alias("node"), col("smallest").alias("parent")
    )
    return relinked.distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every child node has exactly one parent and every parent is a root."""
    endpoints = edges.unionByName(
        edges.selectExpr("parent AS node"), allowMissingColumns=True
    )
    not_converged = expr(
        "min(parent) <> max(parent) OR count(parent) BETWEEN 1 AND count(*) - 1"
    )
    return (
        endpoints.groupBy("node")
        .agg(not_converged.alias("unsettled"))
        .filter("unsettled")
        .isEmpty()
    )


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return each ``node`` with its ``root``, the smallest node in its component.

    Roots and isolated nodes are their own root and are omitted from the result.
    """
    parent_edges = edges.filter(col(src_col) != col(dst_col)).select(
        greatest(src_col, dst_col).alias("node"),
        least(src_col, dst_col).alias("parent"),
    )
    parent_edges = pin(_merge_within_batches(parent_edges))
    while not _has_converged(parent_edges):
        parent_edges = pin(
            _merge_within_batches(_small_star(_large_star(parent_edges)))
        )
    return parent_edges.distinct().withColumnRenamed("parent", "root")


def with_component(
    df: DataFrame, node_col: str, components: DataFrame, output_col: str
) -> DataFrame:
    """Add the root of each row's node, from the result of ``connected_components``."""
    roots = broadcast_if_small(components.toDF(node_col, output_col))
    return df.join(roots, node_col, "left").withColumn(
        output_col, coalesce(output_col, node_col)
    )

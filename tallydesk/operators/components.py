"""Connected components by iterative graph contraction."""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallydesk.operators.materialize import checkpoint_to_storage, prepare_for_skew_join
from tallydesk.session import ROWS_PER_SLICE, ship_module_to_executors

ship_module_to_executors(__name__)


def build_star_edges(
    memberships: DataFrame, node: str, group_keys: Sequence[str]
) -> DataFrame:
    """Build edges (`a`, `b`) that connect all nodes with the same `group_keys` values.

    Each node is connected only to the smallest in its group, so a hot key produces one edge per node, not all pairs.
    """
    hubs = prepare_for_skew_join(
        memberships.groupBy(*group_keys).agg(F.min(node).alias("a"))
    )
    return (
        memberships.join(hubs, list(group_keys))
        .select("a", F.col(node).alias("b"))
        .filter("a <> b")
        .distinct()
    )


def with_component(
    nodes: DataFrame, node: str, links: DataFrame, output_column: str
) -> DataFrame:
    """Label each node with its connected component in the graph given by the edge list `links` (`a`, `b`).

    The edges are range-partitioned by id, and each task contracts its partition to one root per local
    component. A node that appears in several partitions connects their roots, and those edges are the input to
    the next pass. Ids of nearby locations sort together, so two or three passes are typical. Roots are chosen
    by a hash that is reseeded on every pass, which keeps the expected number of passes logarithmic for any graph
    (Boegeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    spark = nodes.sparkSession
    links = checkpoint_to_storage(links)
    parents_by_pass = []
    min_partitions = spark.sparkContext.defaultParallelism
    while n_edges := links.count():
        n_partitions = max(
            min_partitions, math.ceil(2 * n_edges / ROWS_PER_SLICE.of(spark))
        )
        roots = _compute_local_roots(links, n_partitions, seed=len(parents_by_pass))
        if n_partitions == 1:
            parents_by_pass.append(
                checkpoint_to_storage(
                    roots.select("node", F.col("root").alias("parent"))
                )
            )
            break
        roots = checkpoint_to_storage(
            roots.withColumn(
                "parent", F.min_by("root", "priority").over(Window.partitionBy("node"))
            )
        )
        parents_by_pass.append(roots.select("node", "parent").distinct())
        links = roots.selectExpr("root AS a", "parent AS b").filter("a <> b").distinct()
        min_partitions = 1

    if not parents_by_pass:
        return nodes.withColumn(output_column, F.col(node))
    labels = parents_by_pass.pop()
    for parents in reversed(parents_by_pass):
        labels = _lookup_parent(parents, "parent", labels, "parent")
    return _lookup_parent(nodes, node, labels, output_column)


def with_component_totals(
    nodes: DataFrame, node: str, links: DataFrame, **aggregates: Column
) -> DataFrame:
    """Add the named aggregates over each node's component, allowing for skew when one component dominates the graph."""
    members = checkpoint_to_storage(with_component(nodes, node, links, "_component"))
    components = members.groupBy("_component").agg(
        *[expr.alias(name) for name, expr in aggregates.items()]
    )
    return members.join(prepare_for_skew_join(components), "_component").drop(
        "_component"
    )


def _lookup_parent(
    df: DataFrame, node: str, parents: DataFrame, output_column: str
) -> DataFrame:
    """Set `output_column` to the parent of `node`, or to the node itself if it has none."""
    parents = parents.select(
        F.col("node").alias(node), F.col("parent").alias("_parent")
    )
    return (
        df.join(prepare_for_skew_join(parents), node, "left")
        .withColumn(output_column, F.coalesce("_parent", node))
        .drop("_parent")
    )


def label_components(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label nodes 0 to `n_nodes - 1` with the smallest node in their component. Runs in memory within a task."""
    root = np.arange(n_nodes)
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root[root] != root).any():
            root = root[root]
    return root


def _find_component_roots(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    batches = list(batches)
    if not batches:
        return
    table = pa.Table.from_batches(batches)
    endpoints = pa.concat_arrays(
        table["a"].chunks + table["b"].chunks
    ).dictionary_encode()
    indices = endpoints.indices.to_numpy()
    priority = np.empty(len(endpoints.dictionary), dtype=np.int64)
    priority[indices] = np.concatenate(
        [table["a_priority"].to_numpy(), table["b_priority"].to_numpy()]
    )
    priority_order = np.argsort(priority)
    root = label_components(
        len(priority), *np.split(np.argsort(priority_order)[indices], 2)
    )
    node_ids = endpoints.dictionary.take(priority_order)
    yield pa.record_batch(
        {
            "node": node_ids,
            "root": node_ids.take(root),
            "priority": priority[priority_order][root],
        }
    )


def _compute_local_roots(links: DataFrame, n_partitions: int, seed: int) -> DataFrame:
    """Partition the edges and map each node to the lowest-priority node reachable within each of its partitions."""
    id_type = links.schema["a"].dataType.simpleString()
    symmetric_edges = links.selectExpr(
        "inline(array(struct(a, b), struct(b AS a, a AS b)))"
    )
    partitioned = (
        symmetric_edges.repartitionByRange(n_partitions, "a", "b")
        if n_partitions > 1
        else links.repartition(1)
    )
    prioritized = partitioned.withColumns(
        {f"{endpoint}_priority": F.xxhash64(F.lit(seed), endpoint) for endpoint in "ab"}
    )
    return prioritized.mapInArrow(
        _find_component_roots, f"node {id_type}, root {id_type}, priority bigint"
    )

"""Verify near-duplicate candidates that share an LSH bucket, without materializing all pairs.

The clusters are identical to those from verifying every pair in every bucket, and no pair is verified twice.

1. Pivot passes. Each text is compared with one pivot, a high-degree member of its buckets. This repeats while it
   resolves enough of the clusters, and merges a group of near-duplicates with about one comparison per text.
2. Tiled comparison. Texts that still share a bucket with another cluster are split into blocks of bounded size.
   Each pair of blocks sharing such a bucket (a tile) goes to one task, which generates candidate pairs locally.
   A text is therefore shuffled once per block rather than once per pair.

Texts that share buckets but are not near-duplicates, such as letters generated from one template, cost one
comparison per pair. That work is distributed across all tasks.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydesk.llm.edit_distance import TextBuffer, split_by_total_size
from tallydesk.llm.edit_embedding import EditEmbedding
from tallydesk.llm.frames import union_all, stored, with_prefix_sum
from tallydesk.operators.components import label_components, with_component
from tallydesk.operators.materialize import (
    create_literal_df,
    checkpoint_to_storage,
    prepare_for_skew_join,
)
from tallydesk.operators.ranking import first_per_key
from tallydesk.session import get_shuffle_partitions

BLOCK_BYTES = 1 << 20

_TEXTS_PER_BLOCK = 256
_BYTES_PER_BUFFER = 2 << 20
# Run another pivot pass only if the last resolved this fraction of clusters, keeping the pass count logarithmic.
_MIN_PROGRESS_RATIO = 0.25
_EDGE_SCHEMA = "a bigint, b bigint"


def find_verified_edges(
    texts: DataFrame, embedding: EditEmbedding, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return edges (`a`, `b`) connecting the near-duplicates among distinct texts, each with a `node` id and `bands`.

    The resulting clusters don't depend on `block_bytes`.
    """
    members = texts.select("node", F.explode(F.array_distinct("bands")).alias("bucket"))
    # Most texts appear only in singleton buckets, so drop them up front to avoid shuffling them in every pass.
    shared_buckets = stored(members.groupBy("bucket").count().filter("count > 1"))
    nodes = stored(
        members.join(shared_buckets, "bucket")
        .groupBy("node")
        .agg(
            F.collect_list("bucket").alias("buckets"),
            F.sum("count").alias("n_neighbours"),
        )
        .withColumns({"label": F.col("node"), "tried": F.array().cast("array<bigint>")})
    )
    texts = stored(texts.select("node", "text").join(nodes, "node", "left_semi"))

    edge_dfs = [create_literal_df(texts.sparkSession, [], _EDGE_SCHEMA)]
    n_clusters, should_continue = nodes.count(), True
    while n_clusters and should_continue:
        pivot_pairs = checkpoint_to_storage(_select_pivots(nodes))
        edge_dfs.append(
            checkpoint_to_storage(_verify_pivots(pivot_pairs, texts, embedding))
        )
        nodes = nodes.join(pivot_pairs.select("node", "pivot"), "node", "left")
        nodes = nodes.withColumn(
            "tried", F.array_compact(F.array_append("tried", F.col("pivot")))
        ).drop("pivot")
        nodes = stored(
            _filter_unresolved_nodes(
                checkpoint_to_storage(
                    with_component(nodes, "label", edge_dfs[-1], "label")
                )
            )
        )
        n_prev_clusters = n_clusters
        n_clusters = nodes.select("label").distinct().count()
        should_continue = (
            _TEXTS_PER_BLOCK < n_clusters <= (1 - _MIN_PROGRESS_RATIO) * n_prev_clusters
        )
    if n_clusters:
        edge_dfs.append(
            checkpoint_to_storage(
                _find_tile_edges(nodes, texts, embedding, block_bytes)
            )
        )
    return union_all(edge_dfs)


def _explode_buckets(nodes: DataFrame, *columns: str) -> DataFrame:
    return nodes.select("node", "label", *columns, F.explode("buckets").alias("bucket"))


def _select_pivots(nodes: DataFrame) -> DataFrame:
    """For each node, select the top-ranked untried `pivot` from its buckets that belongs to another cluster.

    A bucket's pivot is the member with the most neighbours, which in a group of duplicates tends to be the original.
    The ranking is the same across all buckets and passes, so two nodes are never each other's pivot.
    """
    rank = F.struct(
        "n_neighbours", F.col("node").alias("pivot"), F.col("label").alias("a")
    )
    pivots = first_per_key(
        _explode_buckets(nodes, "n_neighbours"),
        ["bucket"],
        [F.desc("n_neighbours"), F.desc("node")],
    )
    return (
        _explode_buckets(nodes, "tried")
        .join(
            prepare_for_skew_join(pivots.select("bucket", rank.alias("best"))), "bucket"
        )
        .filter("best.a <> label AND NOT array_contains(tried, best.pivot)")
        .groupBy("node", F.col("label").alias("b"))
        .agg(F.max("best").alias("best"))
        .select("node", "best.pivot", "best.a", "b")
    )


def _verify_pivots(
    pivot_pairs: DataFrame, texts: DataFrame, embedding: EditEmbedding
) -> DataFrame:
    def verify_pairs(left: pa.Array, right: pa.Array) -> pa.Array:
        sizes = (
            pc.binary_length(left).to_numpy().astype(np.int64)
            + pc.binary_length(right).to_numpy()
        )
        results = []
        for batch in split_by_total_size(
            np.arange(len(left)), sizes, _BYTES_PER_BUFFER
        ):
            buffer = TextBuffer(
                left.take(batch).to_pylist() + right.take(batch).to_pylist()
            )
            results.append(
                embedding.are_near(buffer, *np.arange(2 * len(batch)).reshape(2, -1))
            )
        return pa.array(np.concatenate(results))

    return (
        pivot_pairs.join(texts, "node")
        .join(texts.toDF("pivot", "pivot_text"), "pivot")
        .withColumn(
            "is_near",
            F.arrow_udf(verify_pairs, "boolean").asNondeterministic()(
                "pivot_text", "text"
            ),
        )
        .filter("is_near")
        .select("a", "b")
    )


def _filter_unresolved_nodes(nodes: DataFrame) -> DataFrame:
    """Keep the nodes that share a bucket with another cluster, and prune their other buckets."""
    members = _explode_buckets(nodes)
    mixed_buckets = (
        members.groupBy("bucket")
        .agg((F.min("label") != F.max("label")).alias("is_mixed"))
        .filter("is_mixed")
    )
    unresolved = members.join(
        prepare_for_skew_join(mixed_buckets), "bucket", "left_semi"
    )
    return nodes.drop("buckets").join(
        unresolved.groupBy("node").agg(F.collect_list("bucket").alias("buckets")),
        "node",
    )


def _find_tile_edges(
    nodes: DataFrame, texts: DataFrame, embedding: EditEmbedding, block_bytes: int
) -> DataFrame:
    def verify_tile(tile: pa.Table) -> pa.Table:
        return _find_spanning_edges(tile, *_find_candidate_pairs(tile), embedding)

    min_weight = F.lit(max(1, block_bytes // _TEXTS_PER_BLOCK))
    weights = texts.select(
        "node", F.greatest(F.octet_length("text"), min_weight).alias("weight")
    )
    nodes = stored(_with_block(stored(nodes.join(weights, "node")), block_bytes))
    return (
        _assign_host_blocks(nodes)
        .join(nodes, "node")
        .join(texts, "node")
        .withColumns(
            {"low": F.least("block", "host"), "high": F.greatest("block", "host")}
        )
        # Tiles are compute-heavy for their size, so adaptive query execution must not coalesce these partitions.
        .repartition(get_shuffle_partitions(nodes.sparkSession), "low", "high")
        .groupBy("low", "high")
        .applyInArrow(verify_tile, _EDGE_SCHEMA)
    )


def _with_block(nodes: DataFrame, block_bytes: int) -> DataFrame:
    """Add a `block` column that mostly co-locates texts sharing a bucket and gives large clusters their own blocks.

    Each large cluster forms a group (`crowd`), and the remaining texts are grouped by their largest bucket. Groups
    get consecutive offset ranges sized by weight, each text is hashed to an offset within its group's range, and
    the offsets are split into equal-sized blocks.
    """
    members = _explode_buckets(nodes)
    members_with_counts = members.join(
        prepare_for_skew_join(members.groupBy("bucket").count()), "bucket"
    )
    largest_buckets = first_per_key(
        members_with_counts, ["node"], [F.desc("count"), "bucket"]
    ).select("node", F.col("bucket").alias("home"))
    clusters = nodes.groupBy("label").agg(
        (F.sum("weight") >= block_bytes).alias("is_large")
    )
    group_key = F.xxhash64(
        "is_large", F.when(F.col("is_large"), F.col("label")).otherwise(F.col("home"))
    )
    nodes = checkpoint_to_storage(
        nodes.join(largest_buckets, "node")
        .join(prepare_for_skew_join(clusters), "label")
        .withColumn("crowd", group_key)
    )

    groups = (
        nodes.groupBy("crowd")
        .agg(F.sum("weight").alias("extent"))
        .withColumn("line", F.lit(0))
    )
    n_ranges = F.lit(get_shuffle_partitions(nodes.sparkSession))
    group_offsets = with_prefix_sum(
        groups, "start", F.col("extent"), "line", "crowd", n_ranges
    )
    block = F.expr(f"(start + pmod(xxhash64(node), extent)) div {block_bytes}")
    return nodes.join(prepare_for_skew_join(group_offsets), "crowd").select(
        "node", "label", "buckets", "tried", block.alias("block")
    )


def _assign_host_blocks(nodes: DataFrame) -> DataFrame:
    """Pair each node with every `host`: a block where one of its buckets may have a member of another cluster.

    A shard is the part of one bucket that lies in one block. Shards containing only the bucket's dominant cluster
    never need to be compared with each other, so the cost of a huge cluster with a few outliers is linear in its size.
    """
    members = _explode_buckets(nodes, "block")
    sole_label = F.when(F.min("label") == F.max("label"), F.min("label"))
    shards = members.groupBy("bucket", "block").agg(sole_label.alias("label"))
    shard_counts = shards.filter("label IS NOT NULL").groupBy("bucket", "label").count()
    dominant_labels = shard_counts.groupBy("bucket").agg(
        F.max_by("label", F.struct("count", "label")).alias("main")
    )
    shards = checkpoint_to_storage(
        shards.join(prepare_for_skew_join(dominant_labels), "bucket", "left")
    )

    outlier_shards = shards.filter("label IS NULL OR label <> main").selectExpr(
        "bucket", "block AS host", "label AS other"
    )
    block_pairs = (
        shards.join(outlier_shards, "bucket")
        .filter("coalesce(label <> other, true)")
        .selectExpr(
            "bucket",
            "inline(array(struct(block, host), struct(host AS block, block AS host)))",
        )
        .distinct()
    )
    return (
        members.join(block_pairs, ["bucket", "block"]).select("node", "host").distinct()
    )


def _find_candidate_pairs(tile: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the unverified row pairs, one row from each block, that share a bucket but are in different clusters."""
    is_candidate = np.zeros((len(tile), len(tile)), bool)
    buckets = tile["buckets"].combine_chunks()
    keys = buckets.flatten().to_numpy()
    sort_order = np.argsort(keys)
    parent_rows = pc.list_parent_indices(buckets).to_numpy()[sort_order]
    for rows in np.split(parent_rows, np.flatnonzero(np.diff(keys[sort_order])) + 1):
        if len(rows) > 1:
            is_candidate[rows[:, None], rows] = True

    row_by_node = {node: row for row, node in enumerate(tile["node"].to_pylist())}
    for row, pivots in enumerate(tile["tried"].to_pylist()):
        for pivot in row_by_node.keys() & pivots:
            is_candidate[row, row_by_node[pivot]] = is_candidate[
                row_by_node[pivot], row
            ] = False

    left_idx, right_idx = np.nonzero(np.triu(is_candidate, 1))
    labels, blocks, hosts = (
        tile[name].to_numpy() for name in ("label", "block", "host")
    )
    is_valid = (blocks[left_idx] == hosts[right_idx]) & (
        labels[left_idx] != labels[right_idx]
    )
    return left_idx[is_valid], right_idx[is_valid]


def _find_spanning_edges(
    tile: pa.Table,
    left_idx: np.ndarray,
    right_idx: np.ndarray,
    embedding: EditEmbedding,
) -> pa.Table:
    """Verify pairs in random batches of increasing size, skipping those already connected by earlier batches."""
    buffer = TextBuffer(tile["text"].to_pylist())
    labels, clusters = np.unique(tile["label"].to_numpy(), return_inverse=True)
    root = np.arange(len(labels))
    pending = np.random.default_rng(0).permutation(len(left_idx))
    batch_size = 4 * len(tile)
    while len(pending):
        batch = pending[:batch_size]
        pending = pending[batch_size:]
        matches = batch[embedding.are_near(buffer, left_idx[batch], right_idx[batch])]
        root = label_components(
            len(root),
            root[clusters[left_idx[matches]]],
            root[clusters[right_idx[matches]]],
        )[root]
        pending = pending[
            root[clusters[left_idx[pending]]] != root[clusters[right_idx[pending]]]
        ]
        batch_size *= 8
    merged = np.flatnonzero(root != np.arange(len(root)))
    return pa.table({"a": labels[root[merged]], "b": labels[merged]})

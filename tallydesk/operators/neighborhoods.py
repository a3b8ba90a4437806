"""Spatial imputation: fill missing area values from neighboring areas."""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydesk.operators.materialize import checkpoint_to_storage, prepare_for_skew_join
from tallydesk.operators.ranking import first_per_key
from tallydesk.session import ROWS_PER_SLICE, ship_module_to_executors

ship_module_to_executors(__name__)

# In a valid topology an arc borders at most two areas. Arcs above this limit are treated as dense.
MAX_PAIRED_AREAS_PER_ARC = 8
# Areas on more dense arcs than this fall back to explicit pairs, as arc subsets grow exponentially.
MAX_JOINED_DENSE_ARCS = 8
# With smaller tiles, the extra iterations would outweigh the added parallelism.
_MIN_AREAS_PER_TILE = 256

# Convergence tolerance for floating-point differences caused by summation order.
_ROUNDING_TOLERANCE = 1e-13


@dataclass(frozen=True)
class AdjacencyGraph:
    """Area adjacency graph that stays compact even if an invalid topology puts thousands of areas on one arc.

    Dense arcs are not expanded into pairs. Values are instead summed per `crowd`: the areas on one dense arc,
    or in the intersection of several. Each area combines these sums with alternating `sign`
    (inclusion-exclusion), and `pairs` holds the remaining edges, so each neighbor is counted exactly once.
    """

    pairs: DataFrame  # area_id, neighbor
    crowds: DataFrame | None = None  # area_id, crowd, sign

    @classmethod
    def of(cls, area_arcs: DataFrame) -> Self:
        """Build the graph from distinct (`area_id`, `arc`) rows."""
        arc_density = area_arcs.groupBy("arc").agg(
            (F.count("*") > MAX_PAIRED_AREAS_PER_ARC).alias("is_crowded")
        )
        area_arcs = checkpoint_to_storage(
            area_arcs.join(prepare_for_skew_join(arc_density), "arc")
        )
        sparse_arcs = area_arcs.filter("NOT is_crowded")
        dense_arcs = area_arcs.filter("is_crowded")
        pairs = _join_on_shared_arc(sparse_arcs, sparse_arcs)
        if dense_arcs.isEmpty():
            return cls(checkpoint_to_storage(pairs.distinct()))

        dense_arcs = checkpoint_to_storage(
            dense_arcs.join(_deduplicate_dense_arcs(dense_arcs), "arc", "left_semi")
        )
        arcs_by_area = checkpoint_to_storage(
            dense_arcs.groupBy("area_id").agg(
                F.sort_array(F.collect_list("arc")).alias("arcs")
            )
        )
        eligible_areas = arcs_by_area.filter(F.size("arcs") <= MAX_JOINED_DENSE_ARCS)
        arc_subsets = eligible_areas.selectExpr(
            "*", "explode(sequence(1, shiftleft(1, size(arcs)) - 1)) AS subset"
        ).selectExpr(
            "area_id",
            "filter(arcs, (arc, i) -> getbit(subset, i) = 1) AS crowd",
            "bit_count(subset) % 2 * 2 - 1 AS sign",
        )
        fallback_arcs = dense_arcs.join(eligible_areas, "area_id", "left_anti")
        remaining_pairs = (
            pairs.join(eligible_areas, "area_id", "left")
            .join(eligible_areas.toDF("neighbor", "near_arcs"), "neighbor", "left")
            .filter("arrays_overlap(arcs, near_arcs) IS NOT TRUE")
            .select("area_id", "neighbor")
            .union(_join_on_shared_arc(fallback_arcs, dense_arcs))
            .union(_join_on_shared_arc(dense_arcs, fallback_arcs))
        )
        return cls(
            checkpoint_to_storage(remaining_pairs.distinct()),
            checkpoint_to_storage(arc_subsets),
        )

    def offers(self, source_cells: DataFrame, series_col: str) -> DataFrame:
        """Return the messages that cells with a `value` send to their neighbors: next `ring`, `total` and count `n`."""
        outgoing = source_cells.selectExpr(
            series_col, "area_id", "ring + 1 AS ring", "value AS total", "1L AS n"
        )
        messages = outgoing.join(self.pairs, "area_id").drop("area_id")
        if self.crowds is not None:
            subset_totals = _aggregate_nearest_ring(
                outgoing.join(self.crowds, "area_id"), [series_col, "crowd"]
            )
            signed_exprs = [
                "area_id AS neighbor",
                "ring",
                "sign * total AS total",
                "sign * n AS n",
            ]
            messages = messages.unionByName(
                prepare_for_skew_join(subset_totals)
                .join(self.crowds, "crowd")
                .selectExpr(series_col, *signed_exprs)
            )
        return messages.withColumnRenamed("neighbor", "area_id")


def _deduplicate_dense_arcs(dense_arcs: DataFrame) -> DataFrame:
    """Keep the lowest arc id per distinct set of areas, since arcs with the same areas yield the same edges."""
    hashes = [
        F.sum(F.xxhash64(F.lit(seed), "area_id").cast("decimal(20,0)"))
        for seed in (1, 2)
    ]
    fingerprints = dense_arcs.groupBy("arc").agg(F.array(*hashes).alias("areas"))
    return fingerprints.groupBy("areas").agg(F.min("arc").alias("arc"))


def impute_from_neighbors(
    cells: DataFrame, series_col: str, graph: AdjacencyGraph
) -> DataFrame:
    """Impute null `value`s in cells keyed by (`series_col`, `area_id`), and add each cell's `ring`.

    A cell's ring is its breadth-first search (BFS) distance from the nearest known value, and it takes the
    mean of its neighbors in the previous ring. One Spark job per ring would be slow on a large map, so null
    cells are range-partitioned by id into tiles, and one task runs the whole BFS for a tile. Tiles then
    exchange boundary values and repeat until convergence, costing one iteration per tile crossed, not per ring.
    """
    cells = checkpoint_to_storage(cells)
    cell_key = [series_col, "area_id"]
    known_cells = cells.filter("value IS NOT NULL").withColumn("ring", F.lit(0))
    null_cells = cells.filter("value IS NULL").select(*cell_key)
    tiles, cross_tile_graph = _assign_tiles(
        null_cells.select("area_id").distinct(), graph
    )
    tiled_cells = null_cells.join(tiles, "area_id")
    seed_messages = graph.offers(known_cells, series_col).join(
        null_cells, cell_key, "left_semi"
    )
    if cross_tile_graph is None:
        return known_cells.unionByName(
            _impute_tiles(tiled_cells, seed_messages, series_col)
        )

    tiled_cells = checkpoint_to_storage(tiled_cells)
    seed_messages = checkpoint_to_storage(seed_messages)
    boundary_messages = seed_messages.limit(0)
    while True:
        imputed = checkpoint_to_storage(
            _impute_tiles(
                tiled_cells, seed_messages.unionByName(boundary_messages), series_col
            )
        )
        previous_messages = boundary_messages.select(
            *cell_key, F.struct("ring", "total", "n").alias("before")
        )
        boundary_messages = checkpoint_to_storage(
            _aggregate_nearest_ring(
                cross_tile_graph.offers(
                    imputed.filter("value IS NOT NULL"), series_col
                ),
                cell_key,
            )
        )
        has_converged = F.expr(
            f"ring = before.ring AND n = before.n AND abs(total - before.total) <= n * {_ROUNDING_TOLERANCE}"
        )
        if (
            boundary_messages.join(previous_messages, cell_key, "left")
            .filter(~has_converged.eqNullSafe(True))
            .isEmpty()
        ):
            return known_cells.unionByName(imputed)


def _assign_tiles(
    areas: DataFrame, graph: AdjacencyGraph
) -> tuple[DataFrame, AdjacencyGraph | None]:
    """Return each area's `tile` and in-tile neighbors (`near`), plus the remaining graph, or None if not needed."""
    spark, n_areas = areas.sparkSession, areas.count()
    n_tasks = min(
        spark.sparkContext.defaultParallelism, math.ceil(n_areas / _MIN_AREAS_PER_TILE)
    )
    n_tiles = max(1, n_tasks, math.ceil(n_areas / ROWS_PER_SLICE.of(spark)))
    tiles = checkpoint_to_storage(
        areas.repartitionByRange(n_tiles, "area_id").withColumn(
            "tile", F.spark_partition_id()
        )
    )
    pairs = graph.pairs.join(tiles, "area_id").join(
        tiles.toDF("neighbor", "near_tile"), "neighbor"
    )
    in_tile_neighbors = (
        pairs.filter("tile = near_tile")
        .groupBy("area_id")
        .agg(F.collect_list("neighbor").alias("near"))
    )
    tiles = tiles.join(in_tile_neighbors, "area_id", "left")
    if n_tiles == 1 and graph.crowds is None:
        return tiles, None
    return tiles, replace(
        graph,
        pairs=checkpoint_to_storage(
            pairs.filter("tile <> near_tile").select("area_id", "neighbor")
        ),
    )


def _impute_tiles(
    tiled_cells: DataFrame, messages: DataFrame, series_col: str
) -> DataFrame:
    """Impute each tile independently, seeded by its incoming messages."""
    cell_key = [series_col, "area_id"]
    schema = f"{tiled_cells.select(*cell_key).schema.toNullable().toDDL()}, value double, ring int"
    return (
        tiled_cells.join(_aggregate_nearest_ring(messages, cell_key), cell_key, "left")
        .groupBy(series_col, "tile")
        .applyInArrow(_impute_tile, schema)
    )


def _impute_tile(tile: pa.Table) -> pa.Table:
    """Impute one tile with a BFS vectorized per ring. The first two columns must be the cell key."""
    adjacency_lists = tile["near"].combine_chunks()
    neighbor_indices = (
        pc.index_in(adjacency_lists.flatten(), tile["area_id"].combine_chunks())
        .fill_null(-1)
        .to_numpy()
    )
    degrees = adjacency_lists.value_lengths().fill_null(0).to_numpy()
    end_offsets = degrees.cumsum()
    unreached = np.iinfo(np.int32).max
    rings = tile["ring"].fill_null(unreached).to_numpy().copy()
    totals, counts = (
        tile[name].fill_null(0).to_numpy().copy() for name in ("total", "n")
    )
    is_unvisited = np.ones(len(tile), bool)
    while (ring := rings.min(where=is_unvisited, initial=unreached)) < unreached:
        frontier = np.flatnonzero(rings == ring)
        is_unvisited[frontier] = False
        frontier_degrees = degrees[frontier]
        targets = neighbor_indices[
            np.repeat(
                end_offsets[frontier] - frontier_degrees.cumsum(), frontier_degrees
            )
            + np.arange(frontier_degrees.sum())
        ]
        is_valid_target = (targets >= 0) & is_unvisited[targets]
        contributions = np.repeat(
            totals[frontier] / counts[frontier], frontier_degrees
        )[is_valid_target]
        targets = targets[is_valid_target]
        relaxed_targets = targets[rings[targets] > ring + 1]
        rings[relaxed_targets], totals[relaxed_targets], counts[relaxed_targets] = (
            ring + 1,
            0,
            0,
        )
        np.add.at(totals, targets, contributions)
        np.add.at(counts, targets, 1)
    imputed = tile.select([0, 1]).append_column(
        "value", pa.array(totals / np.maximum(counts, 1), mask=is_unvisited)
    )
    return imputed.append_column("ring", pa.array(rings, pa.int32(), mask=is_unvisited))


def _aggregate_nearest_ring(messages: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Sum the messages in the lowest ring for each key."""
    return first_per_key(_aggregate_by_ring(messages, key_cols), key_cols, ["ring"])


def _aggregate_by_ring(messages: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    return messages.groupBy(*key_cols, "ring").agg(
        F.sum("total").alias("total"), F.sum("n").alias("n")
    )


def _join_on_shared_arc(left_arcs: DataFrame, right_arcs: DataFrame) -> DataFrame:
    pairs = left_arcs.join(
        right_arcs.select("arc", F.col("area_id").alias("neighbor")), "arc"
    )
    return pairs.filter("area_id <> neighbor").select("area_id", "neighbor")

"""Tests for the generic operators against brute-force reference implementations."""

import itertools
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tallydesk.operators.components import build_star_edges, with_component
from tallydesk.operators.materialize import broadcast_if_small, prepare_for_skew_join
from tallydesk.operators.near_matches import fuzzy_join
from tallydesk.operators.neighborhoods import AdjacencyGraph, impute_from_neighbors
from tallydesk.operators.ordering import OrderedGroups, as_of
from tallydesk.operators.ranking import last_per_key, compute_standings
from tests.building import values

SESSION_FIXTURES = ["spark", "strained"]


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("session", SESSION_FIXTURES)
@pytest.mark.parametrize("slicing", ["range", "sequence"])
def test_ordered_groups_match_sequential_scan(session, slicing, request):
    rng = random.Random(1)
    rows = [
        (
            rng.choice("aaab"),
            rng.choice([None, "x", "y"]),
            3 * n,
            rng.choice([None] * 30 + [n]),
        )
        for n in range(300)
    ]
    df = request.getfixturevalue(session).createDataFrame(
        rows, "g string, section string, n long, mark long"
    )
    if slicing == "range":
        groups = OrderedGroups.by_range(df, ["g"], ["section", "n"])
    else:
        groups = OrderedGroups.by_sequence(df, ["g"], ["section", "n"], "n")
    result = (
        groups.with_row_number("number")
        .with_running_total("total", F.col("n"))
        .with_previous("last_mark", F.col("mark"))
        .with_group_size("size")
    )

    expected = []
    sorted_rows = sorted(
        rows, key=lambda row: (row[0], row[1] is None, row[1] or "", row[2])
    )
    for _, group in itertools.groupby(sorted_rows, key=lambda row: row[0]):
        group, total, last_mark = list(group), 0, None
        for row_number, (_, _, n, mark) in enumerate(group, 1):
            total += n
            expected.append((n, row_number, total, last_mark, len(group)))
            last_mark = last_mark if mark is None else mark
    assert values(result.rows, "n", "number", "total", "last_mark", "size") == sorted(
        expected
    )


def test_descending_order_sorts_nulls_last(strained):
    df = strained.range(60).withColumn("votes", F.nullif(F.col("id"), F.lit(7)))
    groups = (
        OrderedGroups.by_range(df, [], ["-votes"])
        .with_row_number("place")
        .with_previous("before", F.col("id"))
    )
    ids = [n for n in range(59, -1, -1) if n != 7] + [7]
    assert values(groups.rows, "place", "id", "before") == list(
        zip(range(1, 61), ids, [None, *ids])
    )


def test_skewed_group_is_split_into_slices_near_size_limit(strained):
    groups = OrderedGroups.by_range(
        strained.range(800).withColumn("g", F.lit("hot")), ["g"], ["id"]
    )
    assert max(values(groups.sliced.groupBy("_slice").count(), "count")) <= 32


@pytest.mark.parametrize("session", SESSION_FIXTURES)
def test_as_of_matches_latest_event_at_or_before_timestamp(session, request):
    spark = request.getfixturevalue(session)
    events_df = spark.createDataFrame([(10,), (10,), (50,)], "event long")
    joined_df = as_of(spark.range(70).toDF("moment"), "moment", events_df, "event")
    assert values(joined_df) == [
        (t, None if t < 10 else 10 if t < 50 else 50) for t in range(70)
    ]


def test_groups_are_reduced_before_first_shuffle(spark):
    df = spark.range(10).withColumn("key", F.col("id") % 2)
    for reduced_df in (
        last_per_key(df, ["key"], "id"),
        compute_standings(df, ["key"], ["id"], ["id"], [F.col("id") > 4]),
    ):
        plan = get_executed_plan(reduced_df)
        assert plan.rindex("Exchange") < plan.index("Partial")


def test_skewed_key_is_split_when_joined_to_its_own_aggregate(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "8")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k"
    )
    df = session.range(100_000, numPartitions=8).withColumn(
        "key", F.least("id", F.lit(1_000))
    )
    joined_df = df.join(prepare_for_skew_join(df.groupBy("key").count()), "key").agg(
        F.sum("id"), F.max("count")
    )
    joined_df.collect()
    assert "skew=true" in get_executed_plan(joined_df)


def test_broadcast_hint_is_added_only_within_size_limit(spark, strained):
    def has_broadcast_hint(session):
        return (
            "broadcast"
            in broadcast_if_small(session.range(5))
            ._jdf.queryExecution()
            .analyzed()
            .toString()
        )

    assert has_broadcast_hint(spark) and not has_broadcast_hint(strained)


def test_few_rows_with_large_strings_are_not_broadcast(spark):
    wide_df = broadcast_if_small(
        spark.range(4).select(
            F.repeat(F.col("id").cast("string"), 3_000_000).alias("text")
        )
    )
    assert "broadcast" not in wide_df._jdf.queryExecution().analyzed().toString()


@pytest.mark.parametrize("session", SESSION_FIXTURES)
def test_connected_components_of_long_path_star_and_isolated_nodes(session, request):
    spark = request.getfixturevalue(session)
    ids = [f"n{number:03d}" for number in range(130)]
    random.Random(2).shuffle(ids)
    path = ids[:80]
    star = ids[80:125]
    isolated = ids[125:]
    edges = [*itertools.pairwise(path), *[(star[0], leaf) for leaf in star[1:]]]
    nodes_df = spark.createDataFrame([(node_id,) for node_id in ids], "id string")
    labeled_df = with_component(
        nodes_df, "id", spark.createDataFrame(edges, "a string, b string"), "component"
    )
    components = values(
        labeled_df.groupBy("component").agg(
            F.sort_array(F.collect_list("id")).alias("ids")
        ),
        "ids",
    )
    assert components == sorted(
        [sorted(path), sorted(star), *[[node_id] for node_id in isolated]]
    )


def test_star_edge_count_is_linear_in_group_size(spark):
    assert (
        build_star_edges(
            spark.range(500).withColumn("place", F.lit("x")), "id", ["place"]
        ).count()
        == 499
    )


def test_fuzzy_join_finds_all_pairs_within_edit_distance(spark):
    rng = random.Random(3)

    def make_words_df(column_name):
        words = {"".join(rng.choices("abc", k=rng.randrange(11))) for _ in range(250)}
        return spark.createDataFrame(
            [("block", word) for word in words], f"block string, {column_name} string"
        )

    left_df = make_words_df("ours")
    right_df = make_words_df("theirs")
    all_pairs_df = left_df.join(right_df, "block").withColumn(
        "n_edits", F.levenshtein("ours", "theirs")
    )
    for max_edits in (0, 1, 3):
        actual_df = fuzzy_join(
            left_df, right_df, ["block"], ("ours", "theirs"), max_edits
        )
        expected_df = all_pairs_df.filter(F.col("n_edits") <= max_edits)
        assert values(actual_df, "ours", "theirs", "n_edits") == values(
            expected_df, "ours", "theirs", "n_edits"
        )


def reference_neighbor_fill(borders, seed_values):
    areas_by_arc = defaultdict(set)
    for area, arc in borders:
        areas_by_arc[arc].add(area)
    neighbors = {
        area: set().union(*[areas for areas in areas_by_arc.values() if area in areas])
        for area, _ in borders
    }
    known = {area: (value, 0) for area, value in seed_values.items()}
    for ring in itertools.count(1):
        neighbor_values = {
            area: [known[n][0] for n in neighbors[area] if n in known]
            for area in neighbors.keys() - known
        }
        frontier = {
            area: (sum(shares) / len(shares), ring)
            for area, shares in neighbor_values.items()
            if shares
        }
        if not frontier:
            return known
        known |= frontier


@pytest.mark.parametrize(
    ("session", "is_crowded"), [("spark", False), ("spark", True), ("strained", True)]
)
def test_neighbor_imputation_matches_breadth_first_reference(
    session, is_crowded, request
):
    spark = request.getfixturevalue(session)
    grid = [(row, column) for row in range(7) for column in range(7)]
    borders = [
        (f"{row}{column}", arc)
        for row, column in grid
        for arc in (
            100 + 10 * row + column,
            101 + 10 * row + column,
            200 + 10 * row + column,
            210 + 10 * row + column,
        )
    ]
    if is_crowded:
        borders += [(f"{row}{column}", 1) for row, column in grid[30:42]]
        borders += [(f"{row}{column}", 2) for row, column in grid[37:]]
        borders += [
            (f"{row}{column}", arc)
            for arc in range(3, 11)
            for row, column in grid[arc + 30 : arc + 39]
        ]
    borders.append(("island", 999))
    seed_values = {
        1: {"00": 0.1, "06": 0.8, "32": 0.4},
        2: {"66": 0.3, "50": 0.6},
        3: {},
    }
    areas = sorted({area for area, _ in borders})
    cells = [
        (series, area, seed_values[series].get(area))
        for series in seed_values
        for area in areas
    ]

    imputed_cells = impute_from_neighbors(
        spark.createDataFrame(cells, "series int, area_id string, value double"),
        "series",
        AdjacencyGraph.of(spark.createDataFrame(borders, "area_id string, arc long")),
    ).collect()
    assert len(imputed_cells) == len(cells)
    expected = {
        series: reference_neighbor_fill(borders, seed_values[series])
        for series in seed_values
    }
    for cell in imputed_cells:
        assert (cell.value, cell.ring) == pytest.approx(
            expected[cell.series].get(cell.area_id, (None, None))
        )


def test_overlapping_high_degree_arcs_are_not_expanded_into_pairs(spark):
    borders_df = spark.range(1800).selectExpr(
        "string(id) AS area_id", "explode(array(-1, -2 - id % 2, id div 9)) AS arc"
    )
    graph = AdjacencyGraph.of(borders_df)
    assert (graph.pairs.count(), graph.crowds.count()) == (0, 7 * 1800)


def test_areas_sharing_many_arcs_form_one_clique_instead_of_pairs(spark):
    borders_df = spark.range(400 * 9).selectExpr(
        "string(id div 9) AS area_id", "id % 9 AS arc"
    )
    graph = AdjacencyGraph.of(borders_df)
    assert (graph.pairs.count(), graph.crowds.count()) == (0, 400)
    cells_df = spark.range(400).selectExpr(
        "0 AS poll", "string(id) AS area_id", "if(id < 2, double(id), NULL) AS value"
    )
    assert {
        (row.ring, row.value)
        for row in impute_from_neighbors(cells_df, "poll", graph).collect()
        if row.ring
    } == {(1, 0.5)}

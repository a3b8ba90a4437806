"""Analyses of the county adjacency graph. Counties are adjacent if their geometries share a boundary arc."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydesk.election import DEM_NOMINEE, GOP_NOMINEE
from tallydesk.operators.components import build_star_edges, with_component_totals
from tallydesk.operators.materialize import checkpoint_to_storage
from tallydesk.operators.neighborhoods import AdjacencyGraph, impute_from_neighbors
from tallydesk.sources import wire_feed
from tallydesk.sources.tables import read_table

_CELL_KEY = ["fetched_at", "area_id"]


def contiguous_leader_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group adjacent counties with the same presidential leader into regions (connected components) for map labels.

    Tied counties and counties without results are excluded from the graph. `region_id` is the region's
    smallest area id, and `region_lead` is its leader's vote margin.
    """
    votes = _aggregate_county_votes(
        wire_feed.read_current_entries(spark, data_dir).filter(
            wire_feed.is_presidential("county")
        )
    )
    margin = F.col("dem_votes") - F.col("gop_votes")
    county_leaders = checkpoint_to_storage(
        votes.filter(margin != 0)
        .join(_read_county_features(spark, data_dir), "area_id", "left_semi")
        .select(
            "area_id",
            F.when(margin > 0, DEM_NOMINEE).otherwise(GOP_NOMINEE).alias("leader"),
            F.abs(margin).alias("lead"),
        )
    )
    edges = build_star_edges(
        _read_county_arcs(spark, data_dir).join(county_leaders, "area_id"),
        "area_id",
        ["arc", "leader"],
    )
    region_aggs = {
        "region_id": F.min("area_id"),
        "n_areas": F.count("*"),
        "region_lead": F.sum("lead"),
    }
    return with_component_totals(county_leaders, "area_id", edges, **region_aggs).drop(
        "lead"
    )


def neighbor_share_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the Democratic share of counties without votes, for every poll.

    Each iteration fills missing shares with the mean of the adjacent counties that already have one.
    `fill_round` is the iteration number, or 0 for an observed share. Unreachable counties remain null.
    """
    records = wire_feed.read_records(spark, data_dir)
    votes = _aggregate_county_votes(
        wire_feed.filter_entries(records, wire_feed.is_presidential("county"))
    )
    two_party_votes = F.col("dem_votes") + F.col("gop_votes")
    observed = votes.filter(two_party_votes > 0).select(
        *_CELL_KEY, (F.col("dem_votes") / two_party_votes).alias("value")
    )
    poll_times = (
        records.select("fetched_at")
        .distinct()
        .agg(F.collect_list("fetched_at"))
        .scalar()
    )
    areas = (
        _read_county_features(spark, data_dir)
        .select("area_id")
        .distinct()
        .withColumn("poll_times", poll_times)
    )
    shares = areas.select(F.explode("poll_times").alias("fetched_at"), "area_id").join(
        observed, _CELL_KEY, "left"
    )
    imputed = impute_from_neighbors(
        shares, "fetched_at", AdjacencyGraph.of(_read_county_arcs(spark, data_dir))
    )
    return imputed.withColumnsRenamed({"value": "dem_share", "ring": "fill_round"})


def _read_county_features(spark: SparkSession, data_dir: str) -> DataFrame:
    features = read_table(spark, data_dir, "map_features")
    return features.filter(
        (F.col("layer") == "counties") & F.col("area_id").isNotNull()
    )


def _read_county_arcs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each county's distinct boundary arcs. A negative index n refers to arc -n-1 in reverse."""
    rings = _read_county_features(spark, data_dir).select(
        "area_id", F.explode("arcs").alias("ring")
    )
    arcs = rings.select("area_id", F.explode("ring").alias("arc")).dropna()
    return arcs.withColumn("arc", F.greatest("arc", F.bitwise_not("arc"))).distinct()


def _aggregate_county_votes(entries: DataFrame) -> DataFrame:
    return (
        entries.withColumnRenamed("fipscode", "area_id")
        .groupBy(*_CELL_KEY)
        .agg(*wire_feed.nominee_vote_aggregates())
    )

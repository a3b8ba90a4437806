"""Reconciliation of the wire feed across reporting levels and against the state feeds."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydesk.election import (
    NATION,
    PRESIDENT,
    PRESIDENT_OFFICE_ID,
    STATE_DEM,
    STATE_GOP,
)
from tallydesk.functions.codes import wire_party
from tallydesk.operators.materialize import broadcast_if_small
from tallydesk.operators.ordering import as_of
from tallydesk.sources import state_feed, wire_feed
from tallydesk.sources.counties import read_counties
from tallydesk.sources.state_feed import COUNTY
from tallydesk.sources.wire_feed import is_at_level


def wire_level_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile county votes with state totals, and state votes with national totals, per poll and candidate.

    `vote_gap` is the upper-level total minus the lower-level sum, or null if the upper level is missing.
    """

    def build_comparison(
        upper: str, lower: str, area: Column, condition: Column
    ) -> Column:
        fields = F.struct(
            F.lit(upper).alias("upper_level"),
            area.alias("area"),
            is_at_level(lower).alias("is_lower"),
        )
        return F.when(condition & is_at_level(upper, lower), fields)

    comparisons = F.array(
        build_comparison("state", "county", F.col("statepostal"), F.lit(True)),
        build_comparison(
            "national", "state", F.lit(NATION), F.col("officename") == PRESIDENT
        ),
    )
    is_lower = F.col("is_lower")
    votes = F.col("votes")
    return (
        wire_feed.read_entries(spark, data_dir)
        .select("fetched_at", "raceid", "candidateid", "votes", F.inline(comparisons))
        .filter(is_lower.isNotNull())
        .groupBy("fetched_at", "upper_level", "area", "raceid", "candidateid")
        .agg(
            F.count_if(is_lower).alias("n_lower"),
            F.sum(F.when(is_lower, votes)).alias("lower_votes"),
            F.sum(F.when(~is_lower, votes)).alias("upper_votes"),
        )
        .filter("n_lower > 0")
        .withColumn("vote_gap", F.col("upper_votes") - F.col("lower_votes"))
    )


def source_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each precinct download's presidential county totals with the wire feed.

    Uses an as-of join to the latest wire poll fetched at or before the download. `wire_votes` is null if the
    county is missing from that poll.
    """
    lines = state_feed.read_lines(spark, data_dir, ["precinct"]).filter(
        F.col("office_id") == PRESIDENT_OFFICE_ID
    )
    records = wire_feed.read_records(spark, data_dir)
    state_feed_totals = (
        state_feed.entries(lines.filter(F.col("county_id_sos").isNotNull()))
        .filter(F.col("party").isin(STATE_DEM, STATE_GOP))
        .groupBy(*COUNTY, "fetched_at", "party")
        .agg(F.sum("votes").alias("precinct_votes"))
        .withColumn("wire_party", wire_party(F.col("party")))
    )
    wire_feed_totals = (
        wire_feed.filter_entries(records, wire_feed.is_presidential("county"))
        .groupBy(
            F.col("fetched_at").alias("wire_at"),
            "fipscode",
            F.col("party").alias("wire_party"),
        )
        .agg(F.sum("votes").alias("wire_votes"))
    )
    as_of_polls = as_of(
        lines,
        "fetched_at",
        records.withColumnRenamed("fetched_at", "wire_at"),
        "wire_at",
    )
    return (
        state_feed_totals.join(broadcast_if_small(as_of_polls), "fetched_at")
        .join(read_counties(spark, data_dir), COUNTY, "left")
        .join(wire_feed_totals, ["wire_at", "fipscode", "wire_party"], "left")
        .select(
            "statepostal",
            "fetched_at",
            "county_id_sos",
            "party",
            "precinct_votes",
            "wire_at",
            "wire_votes",
            (F.col("precinct_votes") - F.col("wire_votes")).alias("vote_gap"),
        )
    )

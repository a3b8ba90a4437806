"""Per-precinct vote aggregates shared by the precinct analyses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydesk.election import (
    PRESIDENT_OFFICE_ID,
    SENATOR_OFFICE_ID,
    STATE_DEM,
    STATE_GOP,
)
from tallydesk.functions.numbers import sum_votes_where
from tallydesk.sources.state_feed import (
    PRECINCT_KEY,
    major_party_vote_aggs,
    read_current_entries,
)


def read_presidential_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_current_entries(spark, data_dir, ["precinct"]).filter(
        F.col("office_id") == PRESIDENT_OFFICE_ID
    )


def read_presidential_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return `dem_votes`, `gop_votes` and `total_votes` by precinct, including precincts with null key columns."""
    entries = read_presidential_entries(spark, data_dir)
    return entries.groupBy(*PRECINCT_KEY).agg(
        *major_party_vote_aggs(), F.sum("votes").alias("total_votes")
    )


def read_reported_precincts(
    spark: SparkSession, data_dir: str, min_votes: int = 1
) -> DataFrame:
    """Filter `read_presidential_votes` to precincts with a complete key and at least `min_votes` votes."""
    return (
        read_presidential_votes(spark, data_dir)
        .dropna(subset=PRECINCT_KEY)
        .filter(F.col("total_votes") >= min_votes)
    )


def compute_ticket_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each precinct's Democratic votes, two-party votes and Democratic share for `president` and `senate`."""
    offices = {"president": PRESIDENT_OFFICE_ID, "senate": SENATOR_OFFICE_ID}
    party = F.col("party")
    office_id = F.col("office_id")
    vote_aggs = [
        sum_votes_where((office_id == code) & party.isin(*parties)).alias(
            f"{office}_{suffix}"
        )
        for office, code in offices.items()
        for suffix, parties in (("dem", [STATE_DEM]), ("votes", [STATE_DEM, STATE_GOP]))
    ]
    return (
        read_current_entries(spark, data_dir, ["precinct"])
        .filter(office_id.isin(*offices.values()))
        .dropna(subset=PRECINCT_KEY)
        .groupBy(*PRECINCT_KEY)
        .agg(*vote_aggs)
        .withColumns(
            {
                f"{office}_share": F.try_divide(f"{office}_dem", f"{office}_votes")
                for office in offices
            }
        )
    )

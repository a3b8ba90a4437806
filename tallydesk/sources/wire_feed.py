"""Read wire service records (`wire_results`) as polls, entries and contests.

A *poll* is one fetch of one election, and is always a full snapshot of all states. A *contest* is one race in
one reporting unit. An *entry* is one candidate in one contest in one poll; if the poll lists the
candidate twice, the later record takes precedence. The *current* poll is the latest one for the general election.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydesk.election import (
    DEM_NOMINEE,
    GENERAL,
    GOP_NOMINEE,
    NATION,
    NATIONAL_CHAMBERS,
    PRESIDENT,
)
from tallydesk.functions.numbers import (
    finite_or_null,
    false_if_null,
    zero_if_null,
    sum_votes_where,
)
from tallydesk.functions.times import timestamp_literal, update_time
from tallydesk.operators.materialize import repartition_for_window
from tallydesk.operators.ranking import last_per_key
from tallydesk.sources.tables import get_latest_fetch_time, read_table

CONTEST_KEY = ["raceid", "reportingunitid"]
CANDIDATE = [*CONTEST_KEY, "candidateid"]
POLL = ["election", "fetched_at"]


def entries(records: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Return each poll's deduplicated entries, adding `votes` (null as 0) and `updated_at`.

    Null flags become false, and fractions that are NaN or infinite become null. Columns listed in
    `within` are added to the deduplication key.
    """
    flags = {
        name: false_if_null(name) for name in ("incumbent", "uncontested", "winner")
    }
    fractions = {
        name: finite_or_null(F.col(name))
        for name in ("votepct", "precinctsreportingpct")
    }
    derived_columns = {
        "votes": zero_if_null("votecount"),
        "updated_at": update_time(F.col("lastupdated")),
    }
    deduplicated = last_per_key(
        repartition_for_window(records, CANDIDATE),
        [*CANDIDATE, *POLL, *within],
        "record_no",
    )
    return deduplicated.withColumns(flags | fractions | derived_columns)


def filter_entries(records: DataFrame, condition: Column) -> DataFrame:
    """Return the entries matching `condition`. Intended for conditions that match few races or reporting units.

    The filter can't run before deduplication, since a later non-matching record still supersedes an earlier
    match. Duplicates share a contest key, however, so the scan can be limited to the key range of matching contests.
    """
    key_range_aggs = [F.struct(F.min(name), F.max(name)) for name in CONTEST_KEY]
    for name, (min_value, max_value) in zip(
        CONTEST_KEY, records.filter(condition).agg(*key_range_aggs).first()
    ):
        records = records.filter(
            F.col(name).between(F.lit(min_value), F.lit(max_value))
        )
    return entries(records).filter(condition)


def get_poll_entries(records: DataFrame, fetched_at: datetime | None) -> DataFrame:
    """Return one poll's entries. The `fetched_at` filter is pushed down, so other polls' files are skipped."""
    return entries(records.filter(F.col("fetched_at") == timestamp_literal(fetched_at)))


def read_records(
    spark: SparkSession, data_dir: str, election: str = GENERAL
) -> DataFrame:
    return read_table(spark, data_dir, "wire_results").filter(
        F.col("election") == election
    )


def read_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the entries from every poll of the general election."""
    return entries(read_records(spark, data_dir))


def read_current_entries(
    spark: SparkSession, data_dir: str, election: str = GENERAL
) -> DataFrame:
    records = read_records(spark, data_dir, election)
    return get_poll_entries(records, get_latest_fetch_time(records))


def rank_order() -> list[Column]:
    """Return the sort order for ranking entries within a contest. Vote ties go to the called winner."""
    return [F.desc("votes"), F.desc("winner"), F.asc("record_no")]


def top_ranked_value(value: Column) -> Column:
    """Return an aggregate that selects `value` from the first entry in `rank_order`."""
    return F.min_by(value, F.struct(-F.col("votes"), ~F.col("winner"), "record_no"))


def is_at_level(*levels: str) -> Column:
    return F.col("unit_level").isin(*levels)


def is_presidential(level: str) -> Column:
    return (F.col("officename") == PRESIDENT) & is_at_level(level)


def chamber_area() -> Column:
    """Return the area a chamber's seats are grouped by: the nation for Congress, otherwise the state."""
    return F.when(F.col("officename").isin(*NATIONAL_CHAMBERS), NATION).otherwise(
        F.col("statepostal")
    )


def nominee_vote_aggregates() -> list[Column]:
    """Return the `dem_votes` and `gop_votes` aggregates for the two major-party presidential nominees."""
    return [
        sum_votes_where(F.col("last_name") == DEM_NOMINEE).alias("dem_votes"),
        sum_votes_where(F.col("last_name") == GOP_NOMINEE).alias("gop_votes"),
    ]

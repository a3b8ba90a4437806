"""Read state result lines (`state_results`) as downloads, entries and races.

A *download* is one fetch of one state's file (its feed), and is always a full snapshot of that file.
An *entry* is one candidate in one race in one download; if a file lists the candidate twice, the later
line takes precedence. The *current* download is the latest one for a state's feed.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallydesk.election import STATE_DEM, STATE_GOP
from tallydesk.functions.numbers import (
    zero_if_null,
    readable_count,
    readable_percent,
    sum_votes_where,
)
from tallydesk.operators.materialize import (
    broadcast_if_small,
    repartition_for_window,
    estimate_size_bytes,
    checkpoint_to_storage,
)
from tallydesk.operators.ranking import last_per_key
from tallydesk.sources.tables import RESULT_FIELDS, filter_latest_fetches, read_table

FEED_KEY = ["statepostal", "feed"]
DOWNLOAD_KEY = [*FEED_KEY, "fetched_at"]
POLL_KEY = ["statepostal", "fetched_at"]
COUNTY = ["statepostal", "county_id_sos"]
PRECINCT_KEY = [*COUNTY, "precinct_id"]
RACE_KEY = [*FEED_KEY, "county_id_sos", "precinct_id", "office_id", "district"]
CANDIDATE_KEY = [*RACE_KEY, "cand_order"]

COUNT_FIELDS = ("precinctsreporting", "precinctstotal", "votecount", "votes_office")

# A response of this many characters or fewer is an error message or a truncated file, not data.
SHORT_DOWNLOAD_BYTES = 100


def cast_numeric_columns(lines: DataFrame) -> DataFrame:
    """Cast the count and percentage columns from strings to numbers; unparseable values become null."""
    parsers = {
        **dict.fromkeys(COUNT_FIELDS, readable_count),
        "votepct": readable_percent,
    }
    return lines.withColumns(
        {name: parsers[name](F.col(name)) for name in lines.columns if name in parsers}
    )


def entries(lines: DataFrame) -> DataFrame:
    """Return each download's deduplicated, typed entries, adding `votes` (`votecount` with null as 0)."""
    deduplicated = last_per_key(
        repartition_for_window(lines, CANDIDATE_KEY),
        [*CANDIDATE_KEY, "fetched_at"],
        "line_no",
    )
    return cast_numeric_columns(deduplicated).withColumn(
        "votes", zero_if_null("votecount")
    )


def get_entry_metrics(lines: DataFrame) -> DataFrame:
    """Return only the keys and numeric columns of `entries`, which allows a hash aggregation with no sort."""
    metric_aggs = [
        F.max_by(name, "line_no").alias(name)
        for name in (*COUNT_FIELDS, "votepct", "line_no")
    ]
    deduplicated = (
        cast_numeric_columns(lines)
        .groupBy(*CANDIDATE_KEY, "fetched_at")
        .agg(*metric_aggs)
    )
    return deduplicated.withColumn("votes", zero_if_null("votecount"))


def get_latest_lines(lines: DataFrame) -> DataFrame:
    """Return the lines from each feed's latest download."""
    return filter_latest_fetches(lines, FEED_KEY)


def read_lines(
    spark: SparkSession, data_dir: str, feeds: Iterable[str] | None = None
) -> DataFrame:
    """Read the lines of every download, optionally filtered to the given feeds."""
    lines = read_table(spark, data_dir, "state_results")
    return lines if feeds is None else lines.filter(F.col("feed").isin(*feeds))


def read_current_entries(
    spark: SparkSession, data_dir: str, feeds: Iterable[str] | None = None
) -> DataFrame:
    return entries(get_latest_lines(read_lines(spark, data_dir, feeds)))


def rank_order() -> list[Column]:
    """Return the sort order for ranking entries within a race."""
    return [F.desc_nulls_last("votecount"), F.asc("line_no")]


def rank_key() -> Column:
    """Return a sort key equivalent to `rank_order`. Negated counts are at most 0, so 1 sorts null counts last."""
    return F.struct(
        F.coalesce(-F.col("votecount"), F.lit(1)).alias("behind"), "line_no"
    )


def major_party_vote_aggs() -> list[Column]:
    """Return aggregate expressions for `dem_votes` and `gop_votes`."""
    return [
        sum_votes_where(F.col("party") == STATE_DEM).alias("dem_votes"),
        sum_votes_where(F.col("party") == STATE_GOP).alias("gop_votes"),
    ]


def race_attributes_agg() -> Column:
    """Return the `facts` aggregate: the seat name and precinct counts from a race's top-ranked entry."""
    return F.min_by(
        F.struct("seatname", "precinctsreporting", "precinctstotal"), rank_key()
    ).alias("facts")


def summarize_downloads(lines: DataFrame) -> DataFrame:
    """Return one row per download, with the feed's previous and next fetch times."""
    feed_window = Window.partitionBy(*FEED_KEY).orderBy("fetched_at")
    adjacent_fetch_times = {
        "previous_at": F.lag("fetched_at").over(feed_window),
        "next_at": F.lead("fetched_at").over(feed_window),
    }
    return lines.select(*DOWNLOAD_KEY).distinct().withColumns(adjacent_fetch_times)


def line_char_count() -> Column:
    """Return the length of the raw line, including delimiters."""
    return F.length(F.concat_ws("", "statepostal", *RESULT_FIELDS)) + len(RESULT_FIELDS)


def download_char_count() -> Column:
    """Return an aggregate for a download's raw text length. Expects distinct lines with a `length` column."""
    return F.sum("length") + F.count("*") - 1


def compute_download_sizes(lines: DataFrame) -> DataFrame:
    """Compute each download's distinct line count (`n_lines`) and raw text length (`n_chars`)."""
    return (
        lines.select(*DOWNLOAD_KEY, "line_no", line_char_count().alias("length"))
        .distinct()
        .groupBy(*DOWNLOAD_KEY)
        .agg(F.count("*").alias("n_lines"), download_char_count().alias("n_chars"))
    )


def filter_complete_downloads(lines: DataFrame) -> DataFrame:
    """Return the keys of downloads longer than `SHORT_DOWNLOAD_BYTES`.

    A few lines exceed the threshold on delimiters alone. A bitmask of line numbers gives a lower bound on the line
    count, which validates nearly every download without shuffling its lines; only the rest are measured exactly.
    """
    line_threshold = (SHORT_DOWNLOAD_BYTES + 1) // (len(RESULT_FIELDS) + 1) + 1
    n_lines_lower_bound = F.bit_count(
        F.bit_or(F.expr("shiftleft(1L, int(pmod(line_no, 61)))"))
    )
    prechecked = checkpoint_to_storage(
        lines.groupBy(*DOWNLOAD_KEY).agg(
            (n_lines_lower_bound >= line_threshold).alias("is_proven")
        )
    )
    unverified = broadcast_if_small(
        prechecked.filter("NOT is_proven"), estimate_size_bytes(prechecked)
    )
    download_sizes = compute_download_sizes(
        lines.join(unverified, DOWNLOAD_KEY, "left_semi")
    )
    above_threshold = download_sizes.filter(F.col("n_chars") > SHORT_DOWNLOAD_BYTES)
    return (
        prechecked.filter("is_proven")
        .select(*DOWNLOAD_KEY)
        .unionByName(above_threshold.select(*DOWNLOAD_KEY))
    )

"""Completeness, freshness and consistency checks for state feed downloads."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallydesk.functions.codes import row_hash
from tallydesk.functions.numbers import false_if_null, zero_if_null
from tallydesk.functions.times import seconds_between
from tallydesk.operators.materialize import (
    broadcast_if_small,
    estimate_size_bytes,
    checkpoint_to_storage,
)
from tallydesk.sources import state_feed
from tallydesk.sources.state_feed import (
    CANDIDATE_KEY,
    DOWNLOAD_KEY,
    FEED_KEY,
    PRECINCT_KEY,
    RACE_KEY,
    read_lines,
)

# Feeds report percentages to two decimals, so allow a rounding error of 0.01.
PERCENT_TOLERANCE = 0.011

# Sketches are exact up to 2**14 distinct values, and have a standard error of 0.8% beyond that.
SKETCH_BITS = 14


def feed_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report completeness and latency metrics for each state's feeds.

    `n_missed` counts the state's polls that were missing the feed. `n_late` counts the lines that landed after
    the feed's next download was fetched. Durations are in seconds.
    """
    lines = read_lines(spark, data_dir)
    downloads = checkpoint_to_storage(state_feed.summarize_downloads(lines))
    poll_counts = downloads.groupBy("statepostal").agg(
        F.count_distinct("fetched_at").alias("n_polls")
    )
    download_stats = (
        lines.select(*DOWNLOAD_KEY, "line_no", "landed_at")
        .distinct()
        .join(
            broadcast_if_small(downloads, estimate_size_bytes(downloads)), DOWNLOAD_KEY
        )
        .groupBy(*DOWNLOAD_KEY, "next_at")
        .agg(
            F.count("*").alias("n_lines"),
            F.count_if(F.col("landed_at") > F.col("next_at")).alias("n_late"),
            F.max("landed_at").alias("complete_at"),
        )
    )
    fetched_at = F.col("fetched_at")
    return (
        download_stats.join(poll_counts, "statepostal")
        .groupBy(*FEED_KEY)
        .agg(
            F.count("*").alias("n_downloads"),
            (F.max("n_polls") - F.count("*")).alias("n_missed"),
            F.max(fetched_at).alias("newest_at"),
            F.max(seconds_between(fetched_at, F.col("next_at"))).alias("longest_gap_s"),
            F.max(seconds_between(fetched_at, F.col("complete_at"))).alias(
                "max_delay_s"
            ),
            F.sum("n_lines").alias("n_lines"),
            F.sum("n_late").alias("n_late"),
        )
    )


def approx_feed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of races, precincts and names by state, by feed, by both and overall.

    The archive is scanned once to build sketches per state and feed, which are then rolled up. Theta sketches
    keep the smallest hashes, so row order and duplicates don't affect the estimates.
    """
    precinct_cols = [F.col(name) for name in PRECINCT_KEY]
    hash_exprs = {
        "approx_races": row_hash(RACE_KEY),
        "approx_precincts": F.when(
            F.concat(*precinct_cols).isNotNull(), F.xxhash64(*precinct_cols)
        ),
        "approx_names": F.when(F.col("full_name").isNotNull(), F.xxhash64("full_name")),
    }
    sketches = (
        read_lines(spark, data_dir)
        .select(*FEED_KEY, *[expr.alias(name) for name, expr in hash_exprs.items()])
        .groupBy(*FEED_KEY)
        .agg(
            F.count("*").alias("n_rows"),
            *[F.theta_sketch_agg(name, SKETCH_BITS).alias(name) for name in hash_exprs]
        )
    )
    rollup_aggs = [
        zero_if_null(F.sum("n_rows")).alias("n_rows"),
        *[
            F.theta_sketch_estimate(F.theta_union_agg(name, SKETCH_BITS)).alias(name)
            for name in hash_exprs
        ],
    ]
    # Compute the grand total separately: unlike a cube, a global aggregate returns a row even for empty input.
    subtotals = sketches.groupingSets(
        [FEED_KEY, ["statepostal"], ["feed"]], *FEED_KEY
    ).agg(*rollup_aggs)
    return subtotals.unionByName(sketches.agg(*rollup_aggs), allowMissingColumns=True)


def race_arithmetic_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag races with inconsistent numbers in each download.

    Checks for unparseable vote counts, a reported total that differs from the sum of the counts, percentages
    that don't match their counts, and invalid precinct counts.
    """
    total = F.col("votes_office")
    reporting = F.col("precinctsreporting")
    n_precincts = F.col("precinctstotal")
    group_key = [*RACE_KEY, "fetched_at"]
    vote_count = F.col("votecount")
    percent = F.col("votepct")
    # Each entry's percentage implies a range of valid totals. A reported total outside any range must violate
    # the highest lower bound or the lowest upper bound, so only those two entries need checking per race.
    lower_bound = 100 * vote_count / (percent + PERCENT_TOLERANCE)
    upper_bound = F.when(
        percent > PERCENT_TOLERANCE,
        F.try_divide(100 * vote_count, percent - PERCENT_TOLERANCE),
    )
    races = (
        state_feed.get_entry_metrics(read_lines(spark, data_dir))
        .groupBy(*group_key)
        .agg(
            F.sum("votes").alias("sum_votes"),
            F.bool_or(vote_count.isNull()).alias("unreadable_count"),
            F.min_by(
                F.struct(total, reporting, n_precincts), state_feed.rank_key()
            ).alias("stated"),
            F.max_by(F.struct(vote_count, percent), lower_bound).alias(
                "starts_highest"
            ),
            F.min_by(F.struct(vote_count, percent), upper_bound).alias("ends_lowest"),
        )
        .select("*", "stated.*")
    )
    percent_errors = [
        F.abs(entry.votepct - F.try_divide(100 * entry.votecount, total))
        for entry in (F.col("starts_highest"), F.col("ends_lowest"))
    ]
    flags = {
        "unreadable_count": F.col("unreadable_count"),
        "total_mismatch": ~total.eqNullSafe(F.col("sum_votes")),
        "pct_mismatch": false_if_null(F.greatest(*percent_errors) > PERCENT_TOLERANCE),
        "bad_precincts": ~false_if_null((n_precincts > 0) & (reporting <= n_precincts)),
    }
    flagged = races.select(
        *group_key,
        "sum_votes",
        total,
        *[flag.alias(name) for name, flag in flags.items()]
    )
    return flagged.filter(" OR ".join(flags))


def vote_drop_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each decrease in a candidate's vote count between downloads, with its recovery time, if any."""
    valid_entries = state_feed.entries(read_lines(spark, data_dir)).filter(
        F.col("votecount").isNotNull()
    )
    window = Window.partitionBy(*CANDIDATE_KEY)
    candidates_with_drops = (
        valid_entries.withColumn(
            "is_drop",
            F.col("votecount") < F.lag("votecount").over(window.orderBy("fetched_at")),
        )
        .withColumn("has_drop", F.bool_or("is_drop").over(window))
        .filter("has_drop")
    )
    # Each array has one element per download, so its size doesn't depend on the size of the election.
    history_agg = F.sort_array(
        F.collect_list(F.struct("fetched_at", "votecount", "full_name"))
    )
    histories = candidates_with_drops.groupBy(*CANDIDATE_KEY).agg(
        history_agg.alias("history")
    )

    def build_drop_alert(current: Column, index: Column) -> Column:
        previous = F.get("history", index - 1)
        recoveries = F.filter(
            "history",
            lambda entry: (entry.fetched_at > current.fetched_at)
            & (entry.votecount >= previous.votecount),
        )
        alert = F.struct(
            current.fetched_at.alias("fetched_at"),
            current.full_name.alias("full_name"),
            current.votecount.alias("votecount"),
            previous.fetched_at.alias("previous_at"),
            previous.votecount.alias("previous_votecount"),
            (previous.votecount - current.votecount).alias("votes_lost"),
            F.get(recoveries, 0).fetched_at.alias("recovered_at"),
        )
        return F.when(current.votecount < previous.votecount, alert)

    return histories.select(
        *CANDIDATE_KEY,
        F.inline(F.array_compact(F.transform("history", build_drop_alert)))
    )

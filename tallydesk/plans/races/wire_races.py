"""Contest standings from the wire feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydesk.operators import verdicts
from tallydesk.operators.materialize import checkpoint_to_storage, prepare_for_skew_join
from tallydesk.operators.ranking import (
    first_per_key,
    top_two_margin,
    compute_standings,
    top_n_per_key,
)
from tallydesk.sources import wire_feed
from tallydesk.sources.tables import filter_latest_fetches, read_table
from tallydesk.sources.wire_feed import CONTEST_KEY, is_at_level, rank_order


def contest_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the leader, runner-up, call status and margin band for each current contest."""
    named_entries = wire_feed.read_current_entries(spark, data_dir).filter(
        F.col("last_name") != ""
    )
    return verdicts.compute_area_standings(
        named_entries, CONTEST_KEY, rank_order()
    ).select(
        *CONTEST_KEY,
        verdicts.leader().alias("leader"),
        F.col("second.last_name").alias("runner_up"),
        verdicts.winner_or_leading().alias("winner_or_leading"),
        verdicts.winner_only().alias("winner_only"),
        top_two_margin("votes").alias("vote_gap"),
        top_two_margin("votepct").alias("winner_margin"),
        verdicts.margin_band().alias("band"),
    )


def closest_races(
    spark: SparkSession, data_dir: str, *, per_office: int = 10
) -> DataFrame:
    """Find potential recounts: the closest races per state and office, ranked by lead as a share of total votes."""
    entry_columns = ["statepostal", "officename", "seatname", "last_name", "votes"]
    entries = wire_feed.read_current_entries(spark, data_dir).filter(
        is_at_level("state")
    )
    entries = checkpoint_to_storage(
        entries.select(*CONTEST_KEY, *entry_columns, "winner", "record_no")
    )
    totals = entries.groupBy(*CONTEST_KEY).agg(
        F.sum("votes").alias("total_votes"), F.bool_or("winner").alias("is_called")
    )
    contests = compute_standings(
        entries, CONTEST_KEY, rank_order(), entry_columns
    ).join(totals, CONTEST_KEY)
    contested_df = contests.filter(
        F.col("second").isNotNull() & (F.col("total_votes") > 0)
    ).select(
        "first.statepostal",
        "first.officename",
        *CONTEST_KEY,
        "first.seatname",
        F.col("first.last_name").alias("leader_name"),
        F.col("second.last_name").alias("runner_up_name"),
        top_two_margin("votes").alias("vote_gap"),
        "total_votes",
        (top_two_margin("votes") / F.col("total_votes")).alias("margin"),
        "is_called",
    )
    office_key = ["statepostal", "officename"]
    closest_df = top_n_per_key(
        contested_df, office_key, ["margin", *CONTEST_KEY], per_office, "place_no"
    )
    return closest_df.select(
        *office_key, "place_no", *contested_df.drop(*office_key).columns
    )


def incumbents_trailing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the incumbents in both elections who are `defeated` (the race is called for a rival) or `trailing`."""
    latest_results = filter_latest_fetches(
        read_table(spark, data_dir, "wire_results"), ["election"]
    )
    contest_key = ["election", *CONTEST_KEY]
    output_columns = [
        *contest_key,
        "candidateid",
        "statepostal",
        "officename",
        "seatname",
        "last_name",
        "party",
    ]
    entries = wire_feed.entries(latest_results).filter(is_at_level("state"))
    entries = checkpoint_to_storage(
        entries.select(*output_columns, "incumbent", "winner", "votes", "record_no")
    )

    # An incumbent ranked first is neither defeated nor trailing, so comparing with the top-ranked entry is enough.
    leaders = first_per_key(
        entries, contest_key, [F.desc("winner"), F.desc("votes"), "record_no"]
    )
    rivals = leaders.select(
        *contest_key, F.struct("last_name", "votes", "winner").alias("rival")
    )
    deficit = F.col("rival.votes") - F.col("votes")
    standing = F.when(F.col("rival.winner"), "defeated").when(deficit > 0, "trailing")
    return (
        entries.filter(F.col("incumbent") & ~F.col("winner"))
        .join(prepare_for_skew_join(rivals), contest_key)
        .withColumns(
            {
                "rival_name": F.col("rival.last_name"),
                "deficit": deficit,
                "standing": standing,
            }
        )
        .dropna(subset="standing")
        .select(*output_columns, "rival_name", "deficit", "standing")
    )

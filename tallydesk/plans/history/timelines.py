"""Time series built from successive polls of the wire feed."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallydesk.election import CHAMBERS, NOMINEES, SENATE_HOLDOVERS, US_SENATE
from tallydesk.functions.codes import map_codes
from tallydesk.functions.numbers import zero_if_null
from tallydesk.functions.times import newsroom_time
from tallydesk.operators.materialize import checkpoint_to_storage, prepare_for_skew_join
from tallydesk.operators.ranking import top_two_margin, has_leader, compute_standings
from tallydesk.sources import wire_feed
from tallydesk.sources.tables import read_table
from tallydesk.sources.wire_feed import (
    CANDIDATE,
    CONTEST_KEY,
    is_at_level,
    rank_order,
    read_entries,
)

_CONTEST_SNAPSHOT_KEY = [*CONTEST_KEY, "fetched_at"]


def reporting_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find when each contest first reported votes and when it reached 50%, 90% and 100% of precincts reporting."""

    def first_fetched_at(condition: Column) -> Column:
        return F.min(F.when(condition, F.col("fetched_at")))

    progress = F.col("progress")
    return (
        read_entries(spark, data_dir)
        .groupBy(*_CONTEST_SNAPSHOT_KEY)
        .agg(
            wire_feed.top_ranked_value(zero_if_null("precinctsreportingpct")).alias(
                "progress"
            ),
            F.sum("votes").alias("votes"),
        )
        .groupBy(*CONTEST_KEY)
        .agg(
            first_fetched_at(F.col("votes") > 0).alias("first_votes_at"),
            first_fetched_at(progress >= 0.5).alias("half_at"),
            first_fetched_at(progress >= 0.9).alias("ninety_at"),
            first_fetched_at(progress >= 1).alias("complete_at"),
            F.max_by(progress, "fetched_at").alias("last_progress"),
        )
    )


def lead_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every poll at which a contest's leader changed. Polls with a tie for first place are ignored."""
    contest_window = Window.partitionBy(*CONTEST_KEY).orderBy("fetched_at")
    return (
        compute_standings(
            read_entries(spark, data_dir),
            _CONTEST_SNAPSHOT_KEY,
            rank_order(),
            ["candidateid", "votes"],
        )
        .filter(has_leader())
        .withColumn("old_candidateid", F.lag("first.candidateid").over(contest_window))
        .filter(F.col("old_candidateid") != F.col("first.candidateid"))
        .select(
            *_CONTEST_SNAPSHOT_KEY,
            F.row_number().over(contest_window).cast("bigint").alias("change_no"),
            "old_candidateid",
            F.col("first.candidateid").alias("new_candidateid"),
            top_two_margin("votes").alias("vote_gap"),
        )
    )


def race_call_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every race call and retraction, with the candidate's lead and share of precincts reporting at that poll."""
    detail_columns = ["statepostal", "officename", "last_name", "votes"]
    entries = read_entries(spark, data_dir).filter(is_at_level("state", "national"))
    entries = checkpoint_to_storage(
        entries.select(
            *CANDIDATE, "fetched_at", "winner", *detail_columns, "precinctsreportingpct"
        )
    )
    top_two = compute_standings(
        entries, _CONTEST_SNAPSHOT_KEY, [F.desc("votes")], ["votes"]
    )
    leader_votes = F.col("first.votes")
    top_opponent_votes = F.when(F.col("votes") < leader_votes, leader_votes).otherwise(
        zero_if_null("second.votes")
    )
    was_called = F.lag("winner", default=False).over(
        Window.partitionBy(*CANDIDATE).orderBy("fetched_at")
    )
    return (
        entries.withColumn("was_called", was_called)
        .filter("winner <> was_called")
        .join(prepare_for_skew_join(top_two), _CONTEST_SNAPSHOT_KEY)
        .select(
            *CANDIDATE,
            "fetched_at",
            F.when(F.col("winner"), "called")
            .otherwise("retracted")
            .alias("event_kind"),
            *detail_columns,
            (F.col("votes") - top_opponent_votes).alias("vote_lead"),
            "precinctsreportingpct",
        )
    )


def electoral_vote_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each nominee's electoral votes per poll, from states called for them and uncalled states they lead."""
    records = wire_feed.read_records(spark, data_dir)
    electoral_votes = read_table(spark, data_dir, "state_votes").withColumnRenamed(
        "abbreviation", "statepostal"
    )
    called_nominee = F.when(
        F.col("winner") & F.col("last_name").isin(*NOMINEES), F.col("last_name")
    )
    state_standings = compute_standings(
        wire_feed.filter_entries(records, wire_feed.is_presidential("state")),
        ["fetched_at", "statepostal"],
        rank_order(),
        ["last_name", "votes"],
        kinds=["winner", called_nominee],
        is_called=F.bool_or("winner"),
        called_nominees=F.collect_set(called_nominee),
    )
    exploded_nominees = F.explode(F.lit(list(NOMINEES)))
    nominee = F.col("last_name")
    is_leading = (F.col("first.last_name") == nominee) & has_leader()
    nominee_totals = (
        state_standings.join(electoral_votes, "statepostal")
        .withColumn("last_name", exploded_nominees)
        .groupBy("fetched_at", nominee)
        .agg(
            F.sum(
                F.when(
                    F.array_contains("called_nominees", nominee), F.col("electvotes")
                )
            ).alias("called_ev"),
            F.sum(F.when(is_leading & ~F.col("is_called"), F.col("electvotes"))).alias(
                "leading_ev"
            ),
        )
    )
    called_ev = F.col("called_ev")
    return (
        records.select("fetched_at")
        .distinct()
        .withColumn("last_name", exploded_nominees)
        .join(nominee_totals, ["fetched_at", "last_name"], "left")
        .fillna(0)
        .withColumn(
            "called_change",
            called_ev
            - F.lag(called_ev).over(Window.partitionBy(nominee).orderBy("fetched_at")),
        )
        .withColumn(
            "has_majority",
            2 * called_ev
            > electoral_votes.agg(zero_if_null(F.sum("electvotes"))).scalar(),
        )
    )


def balance_of_power_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count seats by poll, chamber and party: called, leading in uncalled races, and not up for election."""
    chamber_key = ["fetched_at", "officename", "area"]
    seat_columns = ["officename", "area", "party"]
    entries = (
        read_entries(spark, data_dir)
        .filter(is_at_level("state"))
        .withColumn("area", wire_feed.chamber_area())
    )
    entries = checkpoint_to_storage(
        entries.select(*_CONTEST_SNAPSHOT_KEY, *seat_columns, "winner", "votes")
    )
    leaders = (
        compute_standings(
            entries,
            _CONTEST_SNAPSHOT_KEY,
            [F.desc("winner"), F.desc("votes")],
            [*seat_columns, "winner", "votes"],
        )
        .filter(~F.col("first.winner") & has_leader())
        .select("fetched_at", "first.*", F.lit(True).alias("is_leading"))
    )
    party_counts = (
        entries.unionByName(leaders, allowMissingColumns=True)
        .filter(F.col("officename").isin(*CHAMBERS))
        .groupBy(*chamber_key, F.col("party").alias("own_party"))
        .agg(
            F.count_if("winner").alias("n_called"),
            F.count("is_leading").alias("n_leading"),
        )
    )

    # Expand each Senate row to include the parties with holdover seats, so they appear even without candidates.
    is_senate = F.col("officename") == US_SENATE
    own_party_array = F.array("own_party")
    parties = F.when(
        is_senate, F.array_union(own_party_array, F.lit(list(SENATE_HOLDOVERS)))
    ).otherwise(own_party_array)
    is_own_party = F.col("party") == F.col("own_party")
    n_holdover = F.when(is_senate, map_codes(F.col("party"), SENATE_HOLDOVERS))
    return (
        party_counts.withColumn("party", F.explode(F.array_compact(parties)))
        .groupBy(*chamber_key, "party")
        .agg(
            *[
                zero_if_null(F.sum(F.when(is_own_party, F.col(name)))).alias(name)
                for name in ("n_called", "n_leading")
            ]
        )
        .withColumn("n_holdover", zero_if_null(n_holdover).cast("bigint"))
        .withColumn("n_seats", F.col("n_called") + F.col("n_holdover"))
    )


def outstanding_vote_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each state's outstanding presidential votes and project both nominees' final totals.

    County votes are extrapolated from the share of precincts reporting. Counties with no precincts reporting,
    or more than their total, are left unscaled and counted in `n_unprojected`.
    """
    counties = (
        wire_feed.filter_entries(
            wire_feed.read_records(spark, data_dir), wire_feed.is_presidential("county")
        )
        .groupBy(*_CONTEST_SNAPSHOT_KEY)
        .agg(
            wire_feed.top_ranked_value(
                F.struct("statepostal", "precinctsreporting", "precinctstotal")
            ).alias("first"),
            F.sum("votes").alias("votes"),
            *wire_feed.nominee_vote_aggregates(),
        )
    )
    reporting = F.col("first.precinctsreporting")
    total = F.col("first.precinctstotal").cast("double")
    is_projectable = (reporting > 0) & (reporting <= total)
    scale_factor = F.when(is_projectable, total / reporting).otherwise(1.0)
    outstanding_ratio = F.when(
        is_projectable, (total - reporting) / reporting
    ).otherwise(0.0)
    return counties.groupBy("fetched_at", "first.statepostal").agg(
        F.sum("votes").alias("counted_votes"),
        F.sum(F.col("dem_votes") - F.col("gop_votes")).alias("dem_lead"),
        F.sum(F.col("votes") * outstanding_ratio).alias("outstanding_votes"),
        F.sum(F.col("dem_votes") * scale_factor).alias("projected_dem"),
        F.sum(F.col("gop_votes") * scale_factor).alias("projected_gop"),
        (F.count("*") - F.count_if(is_projectable)).alias("n_unprojected"),
    )


def update_times_local(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last update per state and office in newsroom local time, for every poll of both elections."""
    return (
        wire_feed.entries(read_table(spark, data_dir, "wire_results"))
        .groupBy(*wire_feed.POLL, "statepostal", "officename")
        .agg(
            F.max("updated_at").alias("updated_at"),
            newsroom_time(F.max("updated_at")).alias("updated_text"),
            F.count_if(F.col("updated_at").isNull()).alias("n_unreadable"),
        )
    )

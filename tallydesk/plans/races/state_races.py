"""Race standings from the current state feed downloads."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallydesk.election import DISTRICT_FEEDS
from tallydesk.functions.numbers import sum_votes_where
from tallydesk.functions.seats import is_ballot_question, extract_group
from tallydesk.functions.times import run_label
from tallydesk.operators.materialize import checkpoint_to_storage, prepare_for_skew_join
from tallydesk.operators.ordering import OrderedGroups
from tallydesk.operators.ranking import (
    has_leader,
    last_per_key,
    compute_standings,
    top_n_per_key,
)
from tallydesk.operators.verdicts import EVEN, NO_VOTES
from tallydesk.session import resolve_output_dir
from tallydesk.sinks.documents import JSON, document_name, write_documents
from tallydesk.sources import state_feed
from tallydesk.sources.state_feed import FEED_KEY, RACE_KEY, read_current_entries
from tallydesk.sources.tables import get_default_run_time, read_table

# The seat count in a seat name has at most three digits.
MAX_SEATS = 999


def race_bundles(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    run_time: datetime | None = None
) -> DataFrame:
    """Nest each race's ranked candidates in one record for results pages, and write JSON per state and feed.

    Races are numbered in source file order. Entries without a name are excluded.
    """
    candidate = F.struct("full_name", "party", "votecount", "votepct").alias(
        "candidate"
    )
    ranked_candidate = F.when(
        F.col("full_name") != "",
        F.struct(state_feed.rank_key().alias("rank"), candidate),
    )
    races = (
        read_current_entries(spark, data_dir)
        .groupBy(*RACE_KEY, "fetched_at")
        .agg(
            state_feed.race_attributes_agg(),
            F.min("line_no").alias("first_line"),
            F.sort_array(F.collect_list(ranked_candidate))["candidate"].alias(
                "candidates"
            ),
        )
    )
    numbered_races = (
        OrderedGroups.by_range(races, FEED_KEY, ["first_line"])
        .with_row_number("race_no")
        .rows
    )
    bundles = numbered_races.select(*RACE_KEY, "race_no", "facts.*", "candidates")
    document = document_name(
        "races",
        *map(F.col, FEED_KEY),
        run_label(run_time or get_default_run_time(numbered_races))
    )
    folder = resolve_output_dir(spark, out_dir, "race_bundles")
    write_documents(
        bundles,
        folder,
        JSON,
        name=document,
        position="race_no",
        columns=bundles.columns,
    )
    return bundles


def multi_seat_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify council and school board candidates as `in` (winning a seat), `out`, or `tied` for the last seat.

    The number of seats is parsed from the seat name, e.g. `(Elect 3)`.
    """
    entries = read_current_entries(spark, data_dir, ["local", "school"])
    # Pack the race key into a struct to make the join null-safe.
    entry_columns = ["cand_order", "full_name", "votes"]
    entries = checkpoint_to_storage(
        entries.select(
            F.struct(*RACE_KEY).alias("race"),
            *entry_columns,
            "seatname",
            "votecount",
            "line_no"
        )
    )

    # Compare each entry with two cutoffs: the vote counts at rank n_seats and at rank n_seats + 1.
    seatname = F.first("seatname").over(Window.partitionBy("race").orderBy("place"))
    n_seats, votes = F.col("n_seats"), F.col("votes")
    parsed_seats = extract_group(F.col("seatname"), r"\(Elect (\d{1,3})\)").cast("int")
    cutoffs = (
        top_n_per_key(
            entries, ["race"], state_feed.rank_order(), MAX_SEATS + 1, "place"
        )
        .withColumn("seatname", seatname)
        .filter(~is_ballot_question(F.col("seatname")))
        .groupBy("race", F.coalesce(parsed_seats, F.lit(1)).alias("n_seats"))
        .agg(F.sort_array(F.collect_list(votes), asc=False).alias("best"))
        .withColumns(
            {"last_in": F.get("best", n_seats - 1), "first_out": F.get("best", n_seats)}
        )
        .select("race", n_seats, F.get("best", 0).alias("most"), "last_in", "first_out")
    )
    standing = (
        F.when(F.col("most") == 0, NO_VOTES)
        .when(F.col("first_out").isNull() | (votes > F.col("first_out")), "in")
        .when((n_seats == 0) | (votes < F.col("last_in")), "out")
        .otherwise("tied")
    )
    return entries.join(prepare_for_skew_join(cutoffs), "race").select(
        "race.*", *entry_columns, n_seats, standing.alias("standing")
    )


def ballot_question_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the title and current outcome of each county, city and school ballot question."""
    yes, no = F.col("yes_votes"), F.col("no_votes")
    questions = (
        read_current_entries(spark, data_dir, ["county", "local", "school"])
        .groupBy(*RACE_KEY)
        .agg(
            F.min_by("seatname", state_feed.rank_key()).alias("seatname"),
            sum_votes_where(F.col("full_name") == "YES").alias("yes_votes"),
            sum_votes_where(F.col("full_name") == "NO").alias("no_votes"),
        )
        .filter(is_ballot_question(F.col("seatname")))
        .withColumn(
            "place",
            F.when(F.col("feed") == "county", F.col("county_id_sos")).otherwise(
                F.col("district")
            ),
        )
    )
    outcome = (
        F.when(yes + no == 0, NO_VOTES)
        .when(yes > no, "passing")
        .when(yes < no, "failing")
        .otherwise(EVEN)
    )
    titles = _get_latest_question_titles(read_table(spark, data_dir, "question_lookup"))
    return questions.join(titles, [*FEED_KEY, "office_id", "place"], "left").select(
        *RACE_KEY,
        "question_title",
        yes,
        no,
        F.try_divide(yes, yes + no).alias("yes_share"),
        outcome.alias("outcome")
    )


def _get_latest_question_titles(lookup_df: DataFrame) -> DataFrame:
    """Return the last title by line number for each feed, office and `place` (city, school district or county)."""
    city = F.col("fips_code")
    school = F.col("school_dist_num")
    county = F.when(city.isNull() & school.isNull(), F.col("county_id_sos"))
    place_by_feed = F.create_map(
        F.lit("local"), city, F.lit("school"), school, F.lit("county"), county
    )
    titles = lookup_df.select(
        "statepostal",
        "office_id",
        "line_no",
        "question_title",
        F.explode(place_by_feed).alias("feed", "place"),
    )
    return last_per_key(
        titles.dropna(subset="place"), [*FEED_KEY, "office_id", "place"], "line_no"
    )


def seats_and_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each party's vote share in a chamber with its share of the seats that have a leader."""
    entries = read_current_entries(spark, data_dir, DISTRICT_FEEDS)
    entries = checkpoint_to_storage(entries.select(*RACE_KEY, "party", "votes"))
    party_votes = entries.groupBy(*RACE_KEY, "party").agg(F.sum("votes").alias("votes"))
    leaders = compute_standings(
        entries, RACE_KEY, [F.desc("votes")], ["party", "votes"]
    ).filter(has_leader())
    party_totals = (
        party_votes.unionByName(
            leaders.select(*RACE_KEY, "first.party", F.lit(True).alias("leads")),
            allowMissingColumns=True,
        )
        .groupBy(*FEED_KEY, "party")
        .agg(
            F.count("votes").alias("n_races"),
            F.count("leads").alias("n_led"),
            F.sum("votes").alias("votes"),
        )
    )
    chamber_window = Window.partitionBy(*FEED_KEY)
    return party_totals.withColumns(
        {
            "vote_share": F.try_divide("votes", F.sum("votes").over(chamber_window)),
            "seat_share": F.try_divide("n_led", F.sum("n_led").over(chamber_window)),
        }
    )

"""Plans that combine current results from the wire and state feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydesk.election import DISTRICT_FEEDS, WRITE_IN_PARTY
from tallydesk.functions.codes import party_code, map_codes
from tallydesk.functions.names import bare_name
from tallydesk.functions.seats import extract_group
from tallydesk.operators.materialize import checkpoint_to_storage
from tallydesk.operators.near_matches import fuzzy_join
from tallydesk.operators.ranking import first_per_key
from tallydesk.sources import state_feed, wire_feed


def unified_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the current wire and state entries into a common schema, without deduplicating across sources.

    Vote shares are normalized to fractions of 1 (`votefrac`), and major party codes to `D` and `R`.
    """
    wire_entries = wire_feed.read_current_entries(spark, data_dir).withColumns(
        {
            "origin": F.lit("wire"),
            "seq_no": F.col("record_no"),
            "full_name": F.concat_ws(" ", "first_name", "last_name"),
            "votefrac": F.col("votepct"),
        }
    )
    state_entries = state_feed.read_current_entries(spark, data_dir).withColumns(
        {
            "origin": F.col("feed"),
            "seq_no": F.col("line_no"),
            "officename": F.lit(None).cast("string"),
            "unit_level": F.when(F.col("feed") == "precinct", "precinct").otherwise(
                "statewide"
            ),
            "votefrac": F.col("votepct") / 100,
            "winner": F.lit(False),
            "updated_at": F.col("fetched_at"),
        }
    )
    columns = [
        "origin",
        "statepostal",
        "seq_no",
        "officename",
        "seatname",
        "unit_level",
        "full_name",
        party_code(F.col("party")).alias("party_code"),
        "votecount",
        "votefrac",
        "winner",
        "updated_at",
    ]
    return wire_entries.select(*columns).unionByName(state_entries.select(*columns))


def candidate_name_matching(
    spark: SparkSession, data_dir: str, *, max_edits: int = 3
) -> DataFrame:
    """Fuzzy-match state feed district candidates to wire candidates, so the wire's race calls can be applied.

    Names are compared within the same state, office and district, ignoring nicknames, accents and punctuation.
    The closest match within an edit distance of `max_edits` is used; unmatched candidates get nulls.
    """
    seat_key = ["statepostal", "officename", "district"]
    state_candidates = checkpoint_to_storage(
        state_feed.read_current_entries(spark, data_dir, DISTRICT_FEEDS)
        .filter(
            F.col("full_name").isNotNull() & ~F.col("party").eqNullSafe(WRITE_IN_PARTY)
        )
        .withColumn("officename", map_codes(F.col("feed"), DISTRICT_FEEDS))
        .select(
            *seat_key,
            "feed",
            "line_no",
            "full_name",
            bare_name(F.col("full_name")).alias("state_name")
        )
    )
    wire_candidates = (
        wire_feed.read_current_entries(spark, data_dir)
        .filter(F.col("officename").isin(*DISTRICT_FEEDS.values()))
        .withColumn(
            "district", extract_group(F.col("seatname"), r"District (\d+[A-Z]*)")
        )
        .withColumn("wire_name", bare_name(F.concat_ws(" ", "first_name", "last_name")))
        .select(*seat_key, "wire_name", "record_no", "raceid", "candidateid", "winner")
    )
    matches = fuzzy_join(
        state_candidates.select(*seat_key, "state_name").distinct(),
        first_per_key(wire_candidates, [*seat_key, "wire_name"], ["record_no"]),
        seat_key,
        ("state_name", "wire_name"),
        max_edits,
    )
    best_matches = first_per_key(
        matches, [*seat_key, "state_name"], ["n_edits", "record_no"]
    )
    return state_candidates.join(
        best_matches, [*seat_key, "state_name"], "left"
    ).select(
        "statepostal",
        "feed",
        "line_no",
        "full_name",
        "raceid",
        "candidateid",
        "winner",
        "n_edits",
    )

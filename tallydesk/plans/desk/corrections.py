"""Manual overrides of feed data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydesk.functions.names import has_mojibake
from tallydesk.functions.numbers import false_if_null
from tallydesk.operators.materialize import broadcast_if_small
from tallydesk.sources import state_feed, wire_feed
from tallydesk.sources.overrides import get_latest_overrides, read_overrides


def manual_winner_overrides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply manual race call overrides to the current wire results.

    An `uncall` override retracts the wire's call for a state's race. A `winner` override sets `manual_winner` on
    the named candidate and leaves `winner` unchanged, so pages can distinguish manual calls from wire calls.
    """
    race_key = ["statepostal", "raceid"]
    uncalls = (
        read_overrides(spark, data_dir, "uncall")
        .select(*race_key, F.lit(True).alias("is_uncalled"))
        .distinct()
    )
    winners = get_latest_overrides(
        read_overrides(spark, data_dir, "winner"), "raceid"
    ).select(*race_key, "target_name")
    overrides = broadcast_if_small(uncalls.join(winners, race_key, "full"))
    return (
        wire_feed.read_current_entries(spark, data_dir)
        .join(overrides, race_key, "left")
        .select(
            *wire_feed.CANDIDATE,
            "statepostal",
            "last_name",
            "votecount",
            F.col("winner").alias("wire_winner"),
            (F.col("winner") & F.col("is_uncalled").isNull()).alias("winner"),
            false_if_null(F.col("last_name") == F.col("target_name")).alias(
                "manual_winner"
            ),
        )
    )


def repair_candidate_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply rename overrides to every name in the state feeds, and flag names that still contain mojibake."""
    name_key = ["statepostal", "full_name"]
    renames = get_latest_overrides(
        read_overrides(spark, data_dir, "rename").dropna(subset="new_value"),
        "target_name",
    )
    repaired_name = F.coalesce("new_value", "full_name")
    return (
        state_feed.read_lines(spark, data_dir)
        .filter(F.col("full_name").isNotNull())
        .groupBy(*name_key)
        .agg(F.count_distinct("feed", "fetched_at", "line_no").alias("n_lines"))
        .join(renames.withColumnRenamed("target_name", "full_name"), name_key, "left")
        .select(
            *name_key,
            repaired_name.alias("repaired_name"),
            (repaired_name != F.col("full_name")).alias("was_repaired"),
            has_mojibake(repaired_name).alias("still_garbled"),
            "n_lines",
        )
    )

"""State-level analysis of the presidential race."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallydesk.functions.numbers import false_if_null
from tallydesk.sources import wire_feed
from tallydesk.sources.tables import read_table


def state_swing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each state's Democratic margin with the previous election's, and flag states that flipped."""
    previous_lead = F.col("popular_vote_2016_dem") - F.col("popular_vote_2016_gop")
    margin = F.col("dem_margin")
    previous_margin = F.try_divide(previous_lead, F.col("popular_vote_2016_total"))
    return _compute_state_margins(spark, data_dir).select(
        "statepostal",
        "state_name",
        margin,
        previous_margin.alias("previous_margin"),
        (margin - previous_margin).alias("swing"),
        false_if_null(F.signum(margin) * F.signum(previous_margin) < 0).alias(
            "flipped"
        ),
    )


def tipping_point_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank states from most to least Democratic, and flag where cumulative electoral votes reach a majority."""
    # An unpartitioned window is safe here: there is at most one row per state.
    margin_window = Window.orderBy(F.desc("dem_margin"), "statepostal")
    running_ev = F.sum("electvotes").over(margin_window)
    half_ev = (
        F.sum("electvotes").over(
            margin_window.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
        )
        / 2
    )
    return (
        _compute_state_margins(spark, data_dir)
        .filter("total_votes > 0")
        .select(
            "statepostal",
            F.row_number().over(margin_window).cast("bigint").alias("place_no"),
            "dem_margin",
            "electvotes",
            running_ev.alias("running_ev"),
            (
                (running_ev > half_ev) & (running_ev - F.col("electvotes") <= half_ev)
            ).alias("is_tipping_point"),
        )
    )


def _compute_state_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every state's electoral history, with its current `total_votes` and `dem_margin` where available."""
    vote_totals = (
        wire_feed.read_current_entries(spark, data_dir)
        .filter(wire_feed.is_presidential("state"))
        .groupBy("statepostal")
        .agg(*wire_feed.nominee_vote_aggregates(), F.sum("votes").alias("total_votes"))
        .withColumn(
            "dem_margin",
            F.try_divide(F.col("dem_votes") - F.col("gop_votes"), F.col("total_votes")),
        )
    )
    states = read_table(spark, data_dir, "state_votes").withColumnRenamed(
        "abbreviation", "statepostal"
    )
    return states.join(vote_totals, "statepostal", "left")

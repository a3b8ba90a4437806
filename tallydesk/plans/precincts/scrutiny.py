"""Audit sampling, outlier detection and split-ticket analysis for precincts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydesk.election import STATE_DEM, STATE_GOP
from tallydesk.operators.materialize import broadcast_if_small, checkpoint_to_storage
from tallydesk.operators.ordering import OrderedGroups
from tallydesk.plans.precincts import counts
from tallydesk.session import resolve_output_dir
from tallydesk.sinks.tables import save_table
from tallydesk.sources.state_feed import COUNTY, PRECINCT_KEY

SAMPLE_PERCENT = 3
MIN_SAMPLE_SIZE = 2

# Precincts with fewer two-party votes are too noisy to fit, and states with fewer precincts have too little data.
MIN_VOTES_FOR_FIT = 20
MIN_PRECINCTS_FOR_FIT = 5

# An outlier's absolute residual exceeds both this vote share and this multiple of the state's RMSE.
OUTLIER_SHARE_THRESHOLD = 0.05
OUTLIER_RESIDUAL_THRESHOLD = 3


def precinct_check_sample(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None, seed: int = 2020
) -> DataFrame:
    """Sample 3% of each county's reported precincts (at least two, where available) for a manual audit.

    Precincts are ordered by a hash of the seed and the precinct key, so the sample is deterministic.
    The seed is saved with the sample for reproducibility.
    """
    sort_key = F.sha2(F.to_json(F.array(F.lit(str(seed)), *PRECINCT_KEY)), 256)
    precincts = counts.read_reported_precincts(spark, data_dir).select(
        *PRECINCT_KEY, "total_votes", sort_key.alias("lot")
    )
    n_eligible = F.col("n_eligible")
    sample_size = F.least(
        n_eligible,
        F.greatest(F.lit(MIN_SAMPLE_SIZE), F.ceil(n_eligible * SAMPLE_PERCENT / 100)),
    )
    ordered_precincts = OrderedGroups.by_range(precincts, COUNTY, ["lot"])
    sample = (
        ordered_precincts.with_row_number("draw_no")
        .with_group_size("n_eligible")
        .rows.select(
            *COUNTY,
            "draw_no",
            "precinct_id",
            "total_votes",
            n_eligible,
            sample_size.alias("n_drawn"),
        )
        .filter("draw_no <= n_drawn")
    )
    output_dir = resolve_output_dir(spark, out_dir, "precinct_check_sample")
    return save_table(
        sample.withColumn("seed", F.lit(seed)), f"{output_dir}/sample"
    ).drop("seed")


def precinct_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag likely data entry errors: precincts whose presidential share is far from what their Senate share predicts.

    Fits a separate least-squares regression for each state.
    """
    president_share = F.col("president_share")
    senate_share = F.col("senate_share")
    shares = counts.compute_ticket_shares(spark, data_dir)
    eligible_precincts = shares.filter(
        F.least("president_votes", "senate_votes") >= MIN_VOTES_FOR_FIT
    )
    precincts = checkpoint_to_storage(
        eligible_precincts.select(*PRECINCT_KEY, president_share, senate_share)
    )

    # The residual variance uses the same moments as the coefficients, so one aggregation computes both.
    slope = F.try_divide(
        F.covar_pop(president_share, senate_share), F.var_pop(senate_share)
    )
    residual_variance = F.var_pop(president_share) - slope * F.covar_pop(
        president_share, senate_share
    )
    state_fits = (
        precincts.groupBy("statepostal")
        .agg(
            slope.alias("slope"),
            (F.avg(president_share) - slope * F.avg(senate_share)).alias("intercept"),
            F.sqrt(F.greatest(residual_variance, F.lit(0.0))).alias("typical_residual"),
            (
                (F.count("*") >= MIN_PRECINCTS_FOR_FIT)
                & (F.min(senate_share) < F.max(senate_share))
            ).alias("can_fit"),
        )
        .filter("can_fit")
    )
    expected_share = F.col("intercept") + F.col("slope") * senate_share
    tolerance = F.greatest(
        F.lit(OUTLIER_SHARE_THRESHOLD),
        OUTLIER_RESIDUAL_THRESHOLD * F.col("typical_residual"),
    )
    return precincts.join(broadcast_if_small(state_fits), "statepostal").select(
        *PRECINCT_KEY,
        president_share,
        senate_share,
        expected_share.alias("expected_share"),
        (F.abs(president_share - expected_share) > tolerance).alias("is_outlier"),
    )


def split_ticket_precincts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the precincts that favored one major party for President and the other for U.S. Senate."""
    president_share = F.col("president_share")
    senate_share = F.col("senate_share")
    return (
        counts.compute_ticket_shares(spark, data_dir)
        .filter((president_share - 0.5) * (senate_share - 0.5) < 0)
        .select(
            *PRECINCT_KEY,
            president_share,
            senate_share,
            F.when(president_share > 0.5, STATE_DEM)
            .otherwise(STATE_GOP)
            .alias("president_party"),
            (F.col("president_dem") - F.col("senate_dem")).alias("dem_vote_gap"),
        )
    )

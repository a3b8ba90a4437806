"""Forecast each county's final presidential vote share from partial counts."""

import logging

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallydesk.functions.times import timestamp_literal
from tallydesk.operators.materialize import checkpoint_to_storage
from tallydesk.session import resolve_output_dir
from tallydesk.sinks.tables import save_model, save_table
from tallydesk.sources import wire_feed
from tallydesk.sources.tables import get_latest_fetch_time
from tallydesk.sources.wire_feed import CONTEST_KEY

logger = logging.getLogger(__name__)

# Reporting units whose id ends in one of these are held out of training.
TEST_SET_SUFFIXES = ("1", "3")


def final_share_forecast(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Forecast each county's final Democratic two-party share with a linear regression on partial counts.

    Returns one row per county and poll, excluding the latest poll, whose share is treated as final. The saved `model`
    predicts the remaining change in share, and `scores` compares its test MSE with a no-change baseline.
    """
    output_dir = resolve_output_dir(spark, out_dir, "final_share_forecast")
    counts = checkpoint_to_storage(
        _get_partial_counts(wire_feed.read_records(spark, data_dir))
    )
    labeled_df = counts.withColumns(
        {
            "features": _build_features(),
            "label": F.col("final_share") - F.col("share_now"),
        }
    )
    train_df = labeled_df.filter("NOT is_test")
    if train_df.isEmpty():
        predictions = labeled_df.withColumn("prediction", F.lit(0.0))
    else:
        model = LinearRegression(solver="normal", regParam=1e-3).fit(train_df)
        save_model(model, f"{output_dir}/model")
        predictions = model.transform(labeled_df)

    forecast = predictions.select(
        *CONTEST_KEY,
        "fetched_at",
        "is_test",
        "share_now",
        "final_share",
        _clamp_fraction(F.col("share_now") + F.col("prediction")).alias(
            "predicted_share"
        ),
    )
    metrics = forecast.filter("is_test").agg(
        F.count("*").alias("n_test_rows"),
        F.avg((F.col("predicted_share") - F.col("final_share")) ** 2).alias(
            "model_mse"
        ),
        F.avg((F.col("share_now") - F.col("final_share")) ** 2).alias("baseline_mse"),
    )
    logger.info(
        "final share forecast: %s",
        save_table(metrics, f"{output_dir}/scores").first().asDict(),
    )
    return forecast


def _get_partial_counts(records: DataFrame) -> DataFrame:
    dem_votes = F.col("dem_votes")
    gop_votes = F.col("gop_votes")
    progress = F.coalesce(
        "precinctsreportingpct", F.try_divide("precinctsreporting", "precinctstotal")
    )
    is_final = F.col("fetched_at") == timestamp_literal(get_latest_fetch_time(records))
    return (
        wire_feed.filter_entries(records, wire_feed.is_presidential("county"))
        .groupBy(*CONTEST_KEY, "fetched_at")
        .agg(*wire_feed.nominee_vote_aggregates(), F.max(progress).alias("progress"))
        .filter((dem_votes > 0) & (gop_votes > 0))
        .withColumn("share_now", dem_votes / (dem_votes + gop_votes))
        .withColumn(
            "final_share",
            F.max(F.when(is_final, F.col("share_now"))).over(
                Window.partitionBy(*CONTEST_KEY)
            ),
        )
        .filter(~is_final & F.col("final_share").isNotNull())
        .withColumn(
            "is_test", F.substring("reportingunitid", -1, 1).isin(*TEST_SET_SUFFIXES)
        )
    )


def _build_features() -> Column:
    """Build features for the partisan skew of late ballots and for mean reversion. Both shrink as precincts report."""
    unreported_fraction = 1 - _clamp_fraction(F.coalesce("progress", F.lit(0.5)))
    centered_share = F.col("share_now") - 0.5
    return array_to_vector(
        F.array(
            unreported_fraction, centered_share, unreported_fraction * centered_share
        )
    )


def _clamp_fraction(fraction: Column) -> Column:
    return F.least(F.greatest(fraction, F.lit(0.0)), F.lit(1.0))

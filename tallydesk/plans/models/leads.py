"""Estimate the probability that an early lead holds."""

import logging

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallydesk.functions.numbers import false_if_null
from tallydesk.operators.materialize import broadcast_if_small, checkpoint_to_storage
from tallydesk.operators.ranking import top_two_margin, compute_standings
from tallydesk.session import resolve_output_dir
from tallydesk.sinks.tables import save_model, save_table
from tallydesk.sources import state_feed
from tallydesk.sources.state_feed import FEED_KEY, RACE_KEY

logger = logging.getLogger(__name__)

# States whose code begins with one of these are held out of training.
TEST_SET_INITIALS = ("B", "J", "X")


def lead_holds_classifier(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Predict the probability that a race's leader in an earlier download still leads in the latest one.

    Fits a logistic regression on the vote margin and reporting progress. Saves the model to `model` and
    the area under the ROC curve for the held-out states to `scores`.
    """
    output_dir = resolve_output_dir(spark, out_dir, "lead_holds_classifier")
    early_leads = checkpoint_to_storage(
        _get_early_leads(
            state_feed.read_lines(spark, data_dir).filter(F.col("feed") != "precinct")
        )
    )
    labeled_df = early_leads.withColumns(
        {"features": _build_features(), "label": F.col("lead_held").cast("double")}
    )
    train_df = labeled_df.filter("NOT is_test")
    if train_df.isEmpty():
        predictions = labeled_df.withColumn("hold_probability", F.lit(0.5))
    else:
        model = LogisticRegression(
            family="binomial", regParam=1e-3, maxIter=25, tol=1e-4
        ).fit(train_df)
        save_model(model, f"{output_dir}/model")
        predictions = model.transform(labeled_df).withColumn(
            "hold_probability", vector_to_array("probability")[1]
        )

    _report_test_metrics(predictions.filter("is_test"), f"{output_dir}/scores")
    return predictions.select(
        *RACE_KEY,
        "fetched_at",
        "cand_order",
        "is_test",
        "lead_held",
        "hold_probability",
    )


def _get_early_leads(lines: DataFrame) -> DataFrame:
    """Return one row per race and earlier download with a leader, labeled with whether the lead held."""
    latest_fetch_times = broadcast_if_small(
        lines.groupBy(*FEED_KEY).agg(F.max("fetched_at").alias("newest_at"))
    )
    standings = compute_standings(
        state_feed.get_entry_metrics(lines),
        [*RACE_KEY, "fetched_at"],
        state_feed.rank_order(),
        ["cand_order", "votes", "votes_office", "precinctsreporting", "precinctstotal"],
    )
    has_leader = F.col("second").isNotNull() & (top_two_margin("votes") > 0)
    is_latest = F.col("fetched_at") == F.col("newest_at")
    lead_status = F.struct(has_leader.alias("is_led"), "first.cand_order")
    return (
        standings.join(latest_fetch_times, FEED_KEY)
        .withColumn(
            "ending",
            F.max(F.when(is_latest, lead_status)).over(Window.partitionBy(*RACE_KEY)),
        )
        .filter(has_leader & ~is_latest & F.col("ending").isNotNull())
        .select(
            *RACE_KEY,
            "fetched_at",
            "first.cand_order",
            F.substring("statepostal", 1, 1).isin(*TEST_SET_INITIALS).alias("is_test"),
            false_if_null(F.col("ending") == lead_status).alias("lead_held"),
            F.col("first.votes").alias("leader_votes"),
            F.col("second.votes").alias("runner_up_votes"),
            F.coalesce("first.votes_office", "second.votes_office").alias(
                "stated_total"
            ),
            F.try_divide("first.precinctsreporting", "first.precinctstotal").alias(
                "progress"
            ),
        )
    )


def _build_features() -> Column:
    """Build features for the margin, the unreported fraction, and signs that the actual leader's row is missing."""
    leader_votes = F.col("leader_votes")
    runner_up_votes = F.col("runner_up_votes")
    total_votes = F.greatest("stated_total", leader_votes + runner_up_votes)
    margin = F.sqrt((leader_votes - runner_up_votes) / total_votes)
    unreported_fraction = 1 - F.least(F.coalesce("progress", F.lit(0.5)), F.lit(1.0))
    others_exceed_leader = total_votes - leader_votes - runner_up_votes > leader_votes
    quality_features = [
        leader_votes / total_votes,
        others_exceed_leader.cast("double"),
        F.isnull("cand_order").cast("double"),
    ]
    return array_to_vector(
        F.array(
            margin,
            F.log(leader_votes - runner_up_votes),
            unreported_fraction,
            unreported_fraction * margin,
            *quality_features,
        )
    )


def _report_test_metrics(test_df: DataFrame, path: str) -> None:
    counts = test_df.agg(
        F.count("*").alias("n_test_rows"), F.count_if("lead_held").alias("n_held")
    )
    n_rows, n_held = counts.first()
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="hold_probability")
    auc = evaluator.evaluate(test_df) if 0 < n_held < n_rows else None
    save_table(counts.withColumn("area_under_roc", F.lit(auc).cast("double")), path)
    logger.info(
        "lead holds classifier: area under the ROC curve %s on %d test rows",
        auc,
        n_rows,
    )

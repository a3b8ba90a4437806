"""Election-night loops that publish products as rows arrive in the results tables (see `products`).

Both loops have two options, disabled by default. With `quiet_seconds`, a poll is buffered until it has received no rows
for that long (see `holding`). With `json_arrays`, each JSON product is also served as a single array under `arrays/`.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydesk.election import GENERAL, LOCAL_FEEDS
from tallydesk.plans.publishing.publisher import PUBLISHED
from tallydesk.session import resolve_output_dir
from tallydesk.sources.state_feed import POLL_KEY
from tallydesk.streaming.feeds import follow_feed, open_feed
from tallydesk.streaming.products import LIVE_PRODUCTS, LiveProducts
from tallydesk.streaming.runner import CATCH_UP, Pace, await_all
from tallydesk.streaming.schedule import STATE_POLL_STRIDE


def live_results_loop(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    desk_calls: bool = False,
    stride: int = STATE_POLL_STRIDE,
    quiet_seconds: int | None = None,
    json_arrays: bool = False,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Refresh the three wire products on every poll, and the two state products on every fifth.

    `stride` overrides the interval for the state products. With `desk_calls`, the wire products include the desk's
    decisions, even those that arrive after the polls they apply to. Returns the published versions.
    """
    output_dir = resolve_output_dir(spark, out_dir, "live_results_loop")
    products = LiveProducts(
        spark, data_dir, output_dir, desk_calls, json_arrays, stride
    )
    products.refresh_calls(
        open_feed(spark, data_dir, "wire_results", f"{output_dir}/wire")
    )
    start_stream = partial(
        follow_feed, spark, data_dir, pace=pace, quiet_seconds=quiet_seconds
    )
    await_all(
        start_stream(
            "wire_results",
            f"{output_dir}/wire",
            products.refresh_wire,
            wanted=F.col("election") == GENERAL,
        ),
        start_stream(
            "state_results",
            f"{output_dir}/states",
            products.refresh_states,
            wanted=F.lit(True),
            condense=_prune_unpublished_lines,
        ),
    )
    published = products.log(*LIVE_PRODUCTS).filter(F.col("outcome") == PUBLISHED)
    return published.select("product", "area", "version_at", "n_rows", "is_latest")


def live_state_summary_loop(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    quiet_seconds: int | None = None,
    json_arrays: bool = False,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Refresh each state's court and local summary, publishing only when the counts change.

    With `pace=Pace()`, or `--follow` on the command line, it refreshes every 20 seconds until stopped.
    Returns each poll's outcome and the version being served after it.
    """
    output_dir = resolve_output_dir(spark, out_dir, "live_state_summary_loop")
    products = LiveProducts(spark, data_dir, output_dir, json_arrays=json_arrays)
    start_stream = partial(
        follow_feed, spark, data_dir, pace=pace, quiet_seconds=quiet_seconds
    )
    await_all(
        start_stream(
            "state_results",
            output_dir,
            products.refresh_summary,
            wanted=F.col("feed").isin(*LOCAL_FEEDS),
        )
    )
    log_df = products.log("local_results_summary_publish")
    return log_df.selectExpr(
        "area AS statepostal",
        "version_at AS fetched_at",
        "n_rows",
        "outcome",
        "serving_version",
    )


def _prune_unpublished_lines(lines: DataFrame) -> DataFrame:
    """Reduce each feed that no product publishes to one placeholder line per poll."""
    is_published = F.col("feed").isin(*LOCAL_FEEDS, "precinct")
    placeholders = (
        lines.filter(~is_published)
        .groupBy(*POLL_KEY, "feed")
        .agg(F.min("line_no").alias("line_no"))
    )
    return lines.filter(is_published).unionByName(
        placeholders, allowMissingColumns=True
    )

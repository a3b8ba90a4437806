"""Data quality checks that keep error pages, truncated files and duplicate downloads out of the results."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallydesk.election import LOCAL_FEEDS
from tallydesk.functions.codes import map_codes
from tallydesk.functions.json_text import is_json_array
from tallydesk.functions.numbers import false_if_null
from tallydesk.operators.ordering import OrderedGroups
from tallydesk.sources import downloads
from tallydesk.sources.state_feed import (
    SHORT_DOWNLOAD_BYTES,
    compute_download_sizes,
    read_lines,
)
from tallydesk.sources.tables import read_table


def feed_file_gates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every raw download as `short`, `unexpected`, `unchanged` or `changed`.

    A download that passes the size and format checks is compared with the file's previous valid download,
    identified by `compared_with`. Payloads are compared by SHA-256 digest to avoid shuffling them.
    """
    failure_reason = F.when(downloads.is_short_download(), "short").when(
        ~_has_expected_format(), "unexpected"
    )
    fingerprint = F.struct("file_id", F.sha2("payload", 256).alias("digest"))
    checked_files = (
        read_table(spark, data_dir, "feed_files")
        .withColumns({"n_bytes": downloads.n_bytes(), "failure": failure_reason})
        .withColumn("passed", F.when(F.col("failure").isNull(), fingerprint))
        .select("file_id", "file_name", "fetched_at", "n_bytes", "failure", "passed")
    )
    by_file = OrderedGroups.by_range(
        checked_files, ["file_name"], ["fetched_at", "file_id"]
    )
    change_status = F.when(
        F.col("passed.digest") == F.col("previous.digest"), "unchanged"
    ).otherwise("changed")
    return by_file.with_previous("previous", F.col("passed")).rows.select(
        "file_id",
        "file_name",
        "n_bytes",
        F.coalesce("failure", change_status).alias("outcome"),
        F.when(F.col("failure").isNull(), F.col("previous.file_id")).alias(
            "compared_with"
        ),
    )


def _has_expected_format() -> Column:
    kind, text = F.col("kind"), downloads.utf8_text()
    field_counts = {
        name: len(fields) for name, fields in downloads.DELIMITED_FIELDS.items()
    }
    return false_if_null(
        F.when(
            kind.isin(*field_counts),
            downloads.first_line_field_count() == map_codes(kind, field_counts),
        )
        .when(
            kind == "wire",
            is_json_array(text) & (F.get_json_object(text, "$[0].level") == "state"),
        )
        .otherwise(F.substring("payload", 1, 1) == F.lit(b"{"))
    )


def poll_feed_gates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the completeness of the five court and local feeds in each state poll.

    A missing feed gets a row with zero counts. If any feed fails, the whole poll fails (`poll_ok`).
    """
    poll_key = ["statepostal", "fetched_at"]
    polls = read_lines(spark, data_dir).select(*poll_key).distinct()
    expected_feeds = polls.withColumn("feed", F.explode(F.lit(list(LOCAL_FEEDS))))
    return (
        expected_feeds.join(
            compute_download_sizes(read_lines(spark, data_dir, LOCAL_FEEDS)),
            [*poll_key, "feed"],
            "left",
        )
        .fillna(0, ["n_lines", "n_chars"])
        .withColumn("feed_ok", F.col("n_chars") > SHORT_DOWNLOAD_BYTES)
        .withColumn(
            "poll_ok", F.bool_and("feed_ok").over(Window.partitionBy(*poll_key))
        )
    )

"""Reassemble paginated state feed downloads into complete files."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallydesk.functions.formats import text
from tallydesk.operators.materialize import (
    broadcast_if_small,
    estimate_size_bytes,
    checkpoint_to_storage,
)
from tallydesk.session import resolve_output_dir
from tallydesk.sinks.documents import document_name
from tallydesk.sinks.single_files import write_single_files
from tallydesk.sinks.splicing import Framing
from tallydesk.sources import downloads, night_files
from tallydesk.sources.large_files import read_numbered_lines
from tallydesk.sources.state_feed import DOWNLOAD_KEY, FEED_KEY, SHORT_DOWNLOAD_BYTES
from tallydesk.sources.tables import read_table

_STATE_FILE_FRAMING = Framing("\r\n", "latin-1")


def whole_result_files(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Concatenate the pages of each feed's latest full download into one file in the source format, and read it back.

    Partners and the desk's archive need one file per state and feed, such as `QV_precinct.txt`, regardless of size.
    Uses the last fetch attempt for each page and drops only empty lines. Writes and reads are both distributed.
    Returns typed rows, numbered sequentially per file. Lines without sixteen fields are preserved in `bad_line`.
    """
    output_dir = resolve_output_dir(spark, out_dir, "whole_result_files")
    results = read_table(spark, data_dir, "night_files").filter("kind = 'results'")
    files = night_files.result_page_format().identify(results).filter("reason IS NULL")
    pages = checkpoint_to_storage(_get_latest_pages(files))
    page_payloads = files.select("file_id", "payload").join(
        broadcast_if_small(pages, estimate_size_bytes(pages)), "file_id"
    )
    lines = downloads.explode_text_lines(page_payloads, downloads.latin1_text())
    frame_columns = {
        "names": F.array("document"),
        "head": F.lit(""),
        "tail": F.lit(_STATE_FILE_FRAMING.separator),
    }
    frames = pages.select("document").distinct().withColumns(frame_columns)
    write_single_files(
        frames,
        lines.withColumnsRenamed({"line_no": "position", "line": "text"}),
        output_dir,
        _STATE_FILE_FRAMING,
    )

    written_lines = read_numbered_lines(
        spark,
        [f"{output_dir}/{name}" for (name,) in frames.select("document").collect()],
    )
    lines_with_basename = written_lines.drop("file_id").withColumn(
        "file_name", F.substring_index("file_name", "/", -1)
    )
    return downloads.parse_result_lines(lines_with_basename)


def _get_latest_pages(files: DataFrame) -> DataFrame:
    """Return `file_id`, `document` and `section` for each page's last attempt in its feed's latest full download."""
    latest_attempts = files.groupBy(*DOWNLOAD_KEY, "file_name").agg(
        F.max("file_id").alias("file_id"),
        F.max_by(downloads.n_bytes(), "file_id").alias("n_bytes"),
    )
    feed_window = Window.partitionBy(*FEED_KEY)
    return (
        latest_attempts.withColumn(
            "n_bytes", F.sum("n_bytes").over(Window.partitionBy(*DOWNLOAD_KEY))
        )
        .filter(F.col("n_bytes") > SHORT_DOWNLOAD_BYTES)
        .withColumn("newest", F.max("fetched_at").over(feed_window))
        .filter("fetched_at = newest")
        .select(
            "file_id",
            text(document_name(*map(F.col, FEED_KEY)), ".txt").alias("document"),
            F.row_number().over(feed_window.orderBy("file_name")).alias("section"),
        )
    )

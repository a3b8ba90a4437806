"""Ingest raw downloads into the two result tables that all other jobs read.

Unlike other jobs, these write the `state_results/` and `wire_results/` archives (see `page_archive`) directly into
`out_dir`, so that it can serve as the other jobs' `data_dir`. Files are read from the `night_files` table or, if
`files_dir` is set, from a landing folder into which a fetcher moves each completed file. A retry replaces its page
no matter when it arrives.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydesk.election import GENERAL, GENERAL_DATE
from tallydesk.session import resolve_output_root
from tallydesk.sources import downloads, night_files
from tallydesk.sources.page_archive import PageArchive
from tallydesk.sources.tables import read_table
from tallydesk.streaming.runner import CATCH_UP, Pace, await_all, start_batches


def archive_result_files(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    files_dir: str | None = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Ingest valid lines from state result files into `state_results`, using each page's latest attempt.

    A download's lines are numbered from 1 across its pages.
    """
    files = landing_files(spark, data_dir, files_dir, pace)
    return _archive_stream(
        files, night_files.result_page_format(), "results", out_dir, pace
    )


def archive_wire_files(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    files_dir: str | None = None,
    election: str = GENERAL,
    election_day: str = GENERAL_DATE,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Ingest records from wire files into `wire_results`, using each page's latest attempt.

    The pages of a fetch cycle form one poll, with records numbered from 1 across pages. Malformed files,
    files from other elections and records with missing ID columns are quarantined.
    """
    files = landing_files(spark, data_dir, files_dir, pace)
    return _archive_stream(
        files,
        night_files.wire_page_format(election, election_day),
        f"wire_{election}",
        out_dir,
        pace,
    )


def landing_files(
    spark: SparkSession, data_dir: str, files_dir: str | None, pace: Pace
) -> DataFrame:
    """Stream raw files from `files_dir` if set, otherwise from the `night_files` table."""
    if files_dir:
        return night_files.to_night_files(
            downloads.stream_folder(spark, files_dir, "results", pace.files_per_batch)
        )
    return pace.read(spark, data_dir, "night_files")


def _archive_stream(
    files: DataFrame,
    page_format: night_files.PageFormat,
    stream_name: str,
    out_dir: str | None,
    pace: Pace,
) -> DataFrame:
    spark = files.sparkSession
    output_root = resolve_output_root(spark, out_dir)
    archive = PageArchive(spark, f"{output_root}/{page_format.table}", page_format)
    matching_files = files.filter(F.col("kind") == page_format.kind)
    await_all(
        start_batches(
            matching_files,
            f"{output_root}/_streams/{stream_name}",
            pace,
            lambda batch_df, _: archive.take_in(batch_df),
        )
    )
    return read_table(spark, output_root, page_format.table)

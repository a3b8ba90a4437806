"""Line formatters for agate text, and the writer for agate sheets."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallydesk.functions.formats import text, format_thousands, whole
from tallydesk.functions.numbers import zero_if_null
from tallydesk.functions.times import run_label
from tallydesk.sinks.documents import TEXT, document_name, write_documents

# The page layout system's paragraph style tags and check mark code.
HEADING_TAG = "@Elex_Head1:"
SUBHEADING_TAG = "@Elex_Head2:"
QUESTION = "@Elex_Text_Question:"
NOTE_TAG = "@Elex_Precinct:"
CANDIDATE_TAG = "@Elex_Text_2tabsPlusPct:"
CHECK_MARK = '<saxo:ch value="226 136 154"/>'

SHEET_KEY = ["statepostal", "sheet"]


def precinct_line(reporting: Column, total: Column, fraction: Column) -> Column:
    counts = (
        format_thousands(zero_if_null(reporting)),
        " of ",
        format_thousands(zero_if_null(total)),
    )
    return text(
        NOTE_TAG, *counts, " precincts (", whole(100 * zero_if_null(fraction)), "%)"
    )


def candidate_line(
    name_parts: Sequence[Column], votes: Column, percent: Column, called: Column
) -> Column:
    """Format a candidate's result line. `name_parts` holds the name and its markers; null parts are skipped."""
    check_mark = F.when(called, CHECK_MARK).otherwise("")
    vote_parts = format_thousands(votes), "\t", whole(zero_if_null(percent)), "%"
    return text(
        CANDIDATE_TAG, check_mark, "\t", F.concat_ws("", *name_parts), "\t", *vote_parts
    )


def incumbent_mark(is_incumbent: Column) -> Column:
    return F.when(is_incumbent, " (i)")


def explode_numbered_lines(blocks: DataFrame) -> DataFrame:
    """Explode each block's `lines` array into one row per line, numbered so the block ends at `last_line`."""
    return (
        blocks.withColumn("first_line", F.col("last_line") - F.size("lines") + 1)
        .select(
            *SHEET_KEY, "first_line", F.posexplode("lines").alias("offset", "line_text")
        )
        .select(
            *SHEET_KEY,
            (F.col("first_line") + F.col("offset")).alias("line_no"),
            "line_text"
        )
    )


def sheet_document_name(run_time: datetime) -> Column:
    """Build a sheet's document name, e.g. `agate_QV_us_house_20201104-14-44`."""
    sheet_slug = F.translate(F.lower("sheet"), " .", "_")
    return document_name("agate", F.col("statepostal"), sheet_slug, run_label(run_time))


def write_sheets(lines: DataFrame, folder: str, run_time: datetime) -> None:
    write_documents(
        lines,
        folder,
        TEXT,
        name=sheet_document_name(run_time),
        position="line_no",
        columns=["line_text"],
    )

"""General-election agate sheets, built from each state's current downloads.

Sheets include only contested races, and write-ins only when they lead. Each job writes one document per
state and sheet, named after the sheet and `run_time`, which defaults to the latest download timestamp.
The `problems` table records races excluded because their seat name could not be parsed, and ballot
questions printed without their wording.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydesk.functions.formats import text, whole
from tallydesk.functions.numbers import zero_if_null
from tallydesk.operators.materialize import checkpoint_to_storage
from tallydesk.plans.agate import layouts, typesetting
from tallydesk.plans.agate.layouts import PRECINCT_COUNTS, Layout, compose_sheets
from tallydesk.plans.agate.typesetting import SHEET_KEY
from tallydesk.session import resolve_output_dir
from tallydesk.sinks.documents import INDEX_SUFFIX
from tallydesk.sources import state_feed
from tallydesk.sources.tables import get_default_run_time


def agate_general_export(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    run_time: datetime | None = None
) -> DataFrame:
    """Write all ten general-election agate sheets for every state in a single pass over the results.

    Sheets with no contested races are written blank, so the page layout system gets a complete set. Returns
    one row per state and sheet with its index file name, race count and line count.
    """
    job_dir = resolve_output_dir(spark, out_dir, "agate_general_export")
    sheet_entries = checkpoint_to_storage(
        compose_sheets(spark, data_dir, layouts.ALL, job_dir).select(
            *SHEET_KEY, "race_no", "lines", "last_line"
        )
    )
    feed_lines = state_feed.read_lines(spark, data_dir)
    states = checkpoint_to_storage(
        feed_lines.groupBy("statepostal").agg(F.max("fetched_at").alias("fetched_at"))
    )
    run_time = run_time or get_default_run_time(states)

    sheet_names = [sheet for layout in layouts.ALL for sheet in layout.sheets]
    sheet_counts = sheet_entries.groupBy(*SHEET_KEY).agg(
        F.max("race_no").alias("n_races"), F.max("last_line").alias("n_lines")
    )
    sheets = checkpoint_to_storage(
        states.withColumn("sheet", F.explode(F.lit(sheet_names)))
        .join(sheet_counts, SHEET_KEY, "left")
        .fillna(0)
    )
    placeholder_lines = sheets.filter("n_lines = 0").select(
        *SHEET_KEY, F.lit(1).alias("line_no"), F.lit("").alias("line_text")
    )
    typesetting.write_sheets(
        typesetting.explode_numbered_lines(sheet_entries).unionByName(
            placeholder_lines
        ),
        job_dir,
        run_time,
    )
    file_name = text(typesetting.sheet_document_name(run_time), INDEX_SUFFIX).alias(
        "file_name"
    )
    return sheets.select(*SHEET_KEY, file_name, "n_races", "n_lines")


def agate_legislative_sheets(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    run_time: datetime | None = None
) -> DataFrame:
    """Write the U.S. Senate, U.S. House and both state legislative sheets and return their tagged text lines."""
    sheet_entries = _export_layout(
        spark,
        data_dir,
        layouts.LEGISLATIVE,
        "agate_legislative_sheets",
        out_dir,
        run_time,
    )
    return typesetting.explode_numbered_lines(sheet_entries).withColumnRenamed(
        "sheet", "feed"
    )


def agate_court_sheet(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    run_time: datetime | None = None
) -> DataFrame:
    """Write the sheet of high court and district court races and return one row per listed candidate."""
    sheet_entries = _export_layout(
        spark, data_dir, layouts.COURTS, "agate_court_sheet", out_dir, run_time
    )
    return _select_listing_columns(sheet_entries, "subheading", *PRECINCT_COUNTS)


def agate_county_sheet(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    run_time: datetime | None = None
) -> DataFrame:
    """Write the sheet of metro county races and ballot questions and return one row per listed entry."""
    sheet_entries = _export_layout(
        spark, data_dir, layouts.COUNTIES, "agate_county_sheet", out_dir, run_time
    )
    return _select_listing_columns(sheet_entries, "subheading", *PRECINCT_COUNTS)


def agate_city_sheet(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    run_time: datetime | None = None
) -> DataFrame:
    """Write the sheet of metro mayoral and city council races and return one row per listed candidate."""
    sheet_entries = _export_layout(
        spark, data_dir, layouts.CITIES, "agate_city_sheet", out_dir, run_time
    )
    return _select_listing_columns(sheet_entries, "subheading", "open_seats")


def agate_school_sheet(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    run_time: datetime | None = None
) -> DataFrame:
    """Write the sheet of metro school board races and return one row per listed candidate."""
    sheet_entries = _export_layout(
        spark, data_dir, layouts.SCHOOLS, "agate_school_sheet", out_dir, run_time
    )
    return _select_listing_columns(sheet_entries, "subheading", "open_seats")


def agate_city_question_sheet(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    run_time: datetime | None = None
) -> DataFrame:
    """Write the sheet of metro city ballot questions with their wording and return one row per answer."""
    sheet_entries = _export_layout(
        spark,
        data_dir,
        layouts.CITY_QUESTIONS,
        "agate_city_question_sheet",
        out_dir,
        run_time,
    )
    return _select_listing_columns(sheet_entries, "question")


def agate_school_question_sheet(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    run_time: datetime | None = None
) -> DataFrame:
    """Write the sheet of metro school district questions with their wording and return one row per answer."""
    sheet_entries = _export_layout(
        spark,
        data_dir,
        layouts.SCHOOL_QUESTIONS,
        "agate_school_question_sheet",
        out_dir,
        run_time,
    )
    return _select_listing_columns(sheet_entries, "question")


def _export_layout(
    spark: SparkSession,
    data_dir: str,
    layout: Layout,
    job_name: str,
    out_dir: str | None,
    run_time: datetime | None,
) -> DataFrame:
    job_dir = resolve_output_dir(spark, out_dir, job_name)
    sheet_entries = compose_sheets(spark, data_dir, [layout], job_dir)
    run_time = run_time or get_default_run_time(state_feed.read_lines(spark, data_dir))
    typesetting.write_sheets(
        typesetting.explode_numbered_lines(sheet_entries), job_dir, run_time
    )
    return sheet_entries


def _select_listing_columns(sheet_entries: DataFrame, *race_cols: str) -> DataFrame:
    pct = whole(zero_if_null("votepct")).alias("pct")
    return sheet_entries.select(
        "statepostal",
        "race_no",
        "place_no",
        "heading",
        "show_heading",
        *race_cols,
        "full_name",
        "votes",
        pct
    )

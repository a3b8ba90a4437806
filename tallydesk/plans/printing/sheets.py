"""Two-candidate tables with a total row, written as semicolon-delimited CSV."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallydesk.election import NOMINEES, PRESIDENT, US_SENATE, WIRE_DEM, WIRE_GOP
from tallydesk.functions.formats import dash_if_zero, format_thousands, whole_percent
from tallydesk.functions.numbers import zero_if_null
from tallydesk.operators.ordering import OrderedGroups
from tallydesk.plans.poll_run import EDITION_COL, PollRun
from tallydesk.sinks.documents import SEMICOLON_CSV, write_documents
from tallydesk.sources.wire_feed import is_presidential

SIDES = ("dem", "gop")
TOTAL_LABEL = "Total"


def president_county_sheet(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Write each state's table of the two main presidential candidates' votes by county, with a total row."""
    return write_president_sheets(
        PollRun.start(spark, data_dir, "president_county_sheet", out_dir, run_time)
    )


def senate_county_sheet(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Write each state's table of the major-party U.S. Senate candidates' votes by county, with a total row."""
    return write_senate_sheets(
        PollRun.start(spark, data_dir, "senate_county_sheet", out_dir, run_time)
    )


def electoral_vote_sheet(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Write the table of the two main candidates' electoral and popular votes by state, with a total row."""
    return write_electoral_sheet(
        PollRun.start(spark, data_dir, "electoral_vote_sheet", out_dir, run_time)
    )


def write_president_sheets(run: PollRun) -> DataFrame:
    return _write_county_sheets(
        run, "president_county_sheet", PRESIDENT, "last_name", NOMINEES
    )


def write_senate_sheets(run: PollRun) -> DataFrame:
    return _write_county_sheets(
        run, "senate_county_sheet", US_SENATE, "party", (WIRE_DEM, WIRE_GOP)
    )


def write_electoral_sheet(run: PollRun) -> DataFrame:
    state_names = run.table("state_votes").select(
        F.col("abbreviation").alias("statepostal"), "state_name"
    )
    states = _pivot_by_side(
        run.entries.filter(is_presidential("state")),
        [*run.apart, "statepostal"],
        "last_name",
        NOMINEES,
    )
    sort_cols = ["state_name", "statepostal", "fraction"]
    ordered_states = OrderedGroups.by_range(
        states.join(state_names, "statepostal", "left"), run.apart, sort_cols
    )
    state_rows = ordered_states.with_row_number("row_no").rows.select(
        *run.apart,
        "row_no",
        "statepostal",
        "state_name",
        whole_percent(F.col("fraction")).alias("precinct_pct"),
        *[
            dash_if_zero(F.col(f"{side}.electwon")).alias(f"{side}_electoral")
            for side in SIDES
        ],
        *_vote_cells(),
    )
    electoral_aggs = [
        zero_if_null(F.sum(f"{side}.electwon"))
        .cast("string")
        .alias(f"{side}_electoral")
        for side in SIDES
    ]
    # A null placeholder row ensures that a sheet with no states still gets a total row, without affecting the sums.
    placeholder = run.in_each_edition(
        run.entries.sparkSession.sql("SELECT string(NULL) AS statepostal")
    )
    padded_states = ordered_states.rows.unionByName(
        placeholder, allowMissingColumns=True
    )
    total_rows = padded_states.groupBy(*run.apart).agg(
        *_total_cells("state_name"), *electoral_aggs
    )
    sheet = state_rows.unionByName(total_rows, allowMissingColumns=True)
    _write(sheet, run, run.document("electoral_vote_sheet"))
    return sheet


def get_output_columns(sheets: DataFrame) -> list[str]:
    """Return the columns written to a sheet's output file."""
    return [
        name
        for name in sheets.columns
        if name not in (EDITION_COL, "statepostal", "row_no")
    ]


def _write_county_sheets(
    run: PollRun, product: str, office: str, pivot_col: str, pivot_values: Sequence[str]
) -> DataFrame:
    has_county = F.col("fipscode").isNotNull() & F.col("reportingunitname").isNotNull()
    entries = run.entries.filter((F.col("officename") == office) & has_county)
    entries = entries.withColumnRenamed("reportingunitname", "county")
    sheet_key = [*run.apart, "statepostal"]
    counties = _pivot_by_side(entries, [*sheet_key, "county"], pivot_col, pivot_values)
    ordered_counties = OrderedGroups.by_range(
        counties, sheet_key, ["county", "fraction"]
    )
    county_rows = ordered_counties.with_row_number("row_no").rows.select(
        *sheet_key,
        "row_no",
        "county",
        whole_percent(F.col("fraction")).alias("precinct_pct"),
        *_vote_cells(),
    )
    total_rows = ordered_counties.rows.groupBy(*sheet_key).agg(*_total_cells("county"))
    sheets = county_rows.unionByName(total_rows, allowMissingColumns=True)
    _write(sheets, run, run.document(product, F.col("statepostal")))
    return sheets


def _pivot_by_side(
    entries: DataFrame,
    area_key: Sequence[str],
    pivot_col: str,
    pivot_values: Sequence[str],
) -> DataFrame:
    """Pivot entries into `dem` and `gop` structs, with one row per area and `fraction` of precincts reporting.

    If an area's entries have conflicting fractions, it gets a row for each, and every row counts toward the totals.
    """
    metrics = F.struct("record_no", "votecount", "votepct", "electwon")
    pivoted = entries.groupBy(
        *area_key, F.col("precinctsreportingpct").alias("fraction")
    ).agg(
        *[
            F.max(F.when(F.col(pivot_col) == value, metrics)).alias(side)
            for side, value in zip(SIDES, pivot_values)
        ]
    )
    return pivoted.withColumns(
        {side: F.max(side).over(Window.partitionBy(*area_key)) for side in SIDES}
    )


def _vote_cells() -> list[Column]:
    return [
        column
        for side in SIDES
        for column in (
            format_thousands(f"{side}.votecount").alias(f"{side}_votes"),
            whole_percent(F.col(f"{side}.votepct")).alias(f"{side}_pct"),
        )
    ]


def _total_cells(label_col: str) -> list[Column]:
    vote_aggs = [
        format_thousands(zero_if_null(F.sum(f"{side}.votecount"))).alias(
            f"{side}_votes"
        )
        for side in SIDES
    ]
    return [
        (F.count("statepostal") + 1).alias("row_no"),
        F.lit(TOTAL_LABEL).alias(label_col),
        *vote_aggs,
    ]


def _write(sheets: DataFrame, run: PollRun, document_name: Column) -> None:
    write_documents(
        sheets,
        run.folder,
        SEMICOLON_CSV,
        name=document_name,
        position="row_no",
        columns=get_output_columns(sheets),
    )

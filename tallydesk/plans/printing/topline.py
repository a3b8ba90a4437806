"""Topline report of the election results shown on the front page."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallydesk.election import (
    CHAMBERS,
    NATION,
    NOMINEES,
    PRESIDENT,
    SENATE_HOLDOVERS,
    US_SENATE,
)
from tallydesk.functions.codes import map_codes
from tallydesk.functions.formats import tenths_percent, text, format_thousands
from tallydesk.functions.times import newsroom_time
from tallydesk.operators.materialize import create_literal_df
from tallydesk.operators.ordering import OrderedGroups
from tallydesk.plans.poll_run import PollRun
from tallydesk.sinks.documents import TEXT, write_documents
from tallydesk.sources.wire_feed import is_at_level, chamber_area, is_presidential

NO_WINNERS_MESSAGE = "No winners called yet"

_SECTION_KEY = ["officename", "area"]


def topline_report(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    run_time: datetime | None = None
) -> DataFrame:
    """Write the topline report: the presidential totals, and each chamber's called seats by party.

    U.S. Senate totals include seats that are not up for election, so they reflect the balance of power.
    """
    return write_topline(
        PollRun.start(spark, data_dir, "topline_report", out_dir, run_time)
    )


def write_topline(run: PollRun) -> DataFrame:
    office_no = map_codes(
        F.col("officename"),
        {name: index for index, name in enumerate((PRESIDENT, *CHAMBERS))},
    )
    topline_df = _aggregate_topline(run).withColumns(
        {"office_no": office_no, "is_state": F.col("area") != NATION}
    )
    section = F.struct(*_SECTION_KEY)
    ordered_groups = OrderedGroups.by_range(
        topline_df, run.apart, ["is_state", "area", "office_no", "caption"]
    )
    paragraphs_df = (
        ordered_groups.with_row_number("position")
        .with_previous("previous_section", section)
        .rows
    )
    write_documents(
        paragraphs_df,
        run.folder,
        TEXT,
        name=run.document("topline_report"),
        position="position",
        columns=[
            _format_paragraph(
                opens_section=~section.eqNullSafe(F.col("previous_section"))
            ).alias("text")
        ],
    )
    return ordered_groups.rows.drop("office_no", "is_state")


def _aggregate_topline(run: PollRun) -> DataFrame:
    """Aggregate to one row per section and caption (a presidential candidate or a party with called seats)."""
    office = F.col("officename")
    party = F.col("party")
    is_president = office == PRESIDENT
    is_nominee = is_presidential("national") & F.col("last_name").isin(*NOMINEES)
    is_reported_party = (office != US_SENATE) | party.isin(*SENATE_HOLDOVERS)
    counts_as_seat = (
        F.col("winner") & F.col("lastupdated").isNotNull() & is_reported_party
    )
    entries_df = run.entries.filter(
        is_nominee | (is_at_level("state") & office.isin(*CHAMBERS))
    ).select(
        *run.apart,
        office,
        F.when(is_president, NATION).otherwise(chamber_area()).alias("area"),
        F.when(is_president, F.col("last_name"))
        .when(counts_as_seat, party)
        .alias("caption"),
        F.lit(1).alias("n_seats"),
        "updated_at",
        F.when(
            is_president,
            F.struct("record_no", "updated_at", "electwon", "votes", "votepct"),
        ).alias("nominee"),
    )
    totals_df = (
        entries_df.unionByName(
            run.in_each_edition(_build_holdover_seats(entries_df.sparkSession)),
            allowMissingColumns=True,
        )
        .groupBy(*run.apart, *_SECTION_KEY, "caption")
        .agg(
            F.sum("n_seats").alias("n_seats"),
            *[F.max(name).alias(name) for name in ("updated_at", "nominee")],
        )
    )

    # Entries that don't count as seats are grouped under a null caption, kept only if it is the chamber's only row.
    section_window = Window.partitionBy(*run.apart, *_SECTION_KEY)
    has_caption = F.col("caption").isNotNull()
    updated_at = F.when(is_president, F.min("nominee").over(section_window).updated_at)
    return (
        totals_df.withColumn(
            "updated_at", updated_at.otherwise(F.max("updated_at").over(section_window))
        )
        .withColumn("n_captions", F.count("caption").over(section_window))
        .filter(has_caption | (F.col("n_captions") == 0))
        .select(
            *run.apart,
            *_SECTION_KEY,
            F.coalesce("caption", F.lit(NO_WINNERS_MESSAGE)).alias("caption"),
            F.when(is_president, F.col("nominee.electwon"))
            .when(has_caption, F.col("n_seats"))
            .alias("figure"),
            format_thousands("nominee.votes").alias("popular_votes"),
            tenths_percent(F.col("nominee.votepct")).alias("popular_pct"),
            newsroom_time(F.col("updated_at")).alias("updated"),
        )
    )


def _build_holdover_seats(spark: SparkSession) -> DataFrame:
    rows = [
        (US_SENATE, NATION, party, n_seats)
        for party, n_seats in SENATE_HOLDOVERS.items()
    ]
    return create_literal_df(
        spark, rows, "officename string, area string, caption string, n_seats int"
    )


def _format_paragraph(opens_section: Column) -> Column:
    def format_value(name: str) -> Column:
        return F.coalesce(F.col(name).cast("string"), F.lit("unknown"))

    title = F.concat_ws(
        " ", F.when(F.col("is_state"), F.col("area")), F.upper("officename")
    )
    spacing = F.when(F.col("position") > 1, "\n\n").otherwise("")
    header = text(spacing, title, "\nLast updated: ", format_value("updated"), "\n")
    candidate_text = text(
        F.col("caption"),
        ":\nElectoral votes: ",
        format_value("figure"),
        "\nPopular votes: ",
        format_value("popular_votes"),
        "\nPopular pct: ",
        format_value("popular_pct"),
        "\n",
    )
    party_text = F.concat_ws(": ", "caption", F.col("figure").cast("string"))
    body = F.when(F.col("officename") == PRESIDENT, candidate_text).otherwise(
        party_text
    )
    return F.concat_ws("\n", F.when(opens_section, header), body)

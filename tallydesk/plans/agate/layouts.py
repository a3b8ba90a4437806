"""Lay out the general-election sheets: filter and sort entries, and assign their line numbers."""

import functools
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydesk.election import (
    COURT_FEEDS,
    DISTRICT_FEEDS,
    NONPARTISAN,
    WRITE_IN,
    WRITE_IN_PARTY,
)
from tallydesk.functions.codes import party_code
from tallydesk.functions.formats import text
from tallydesk.operators.materialize import checkpoint_to_storage
from tallydesk.operators.ordering import OrderedGroups
from tallydesk.plans.agate import labels, typesetting
from tallydesk.plans.agate.typesetting import SHEET_KEY
from tallydesk.sinks.tables import save_table
from tallydesk.sources import state_feed
from tallydesk.sources.state_feed import RACE_KEY
from tallydesk.sources.tables import read_table


@dataclass(frozen=True)
class Layout:
    """A sheet format: its output sheets, source feeds and race labelling function."""

    sheets: Sequence[str]
    feeds: Sequence[str]
    label: Callable[[DataFrame, labels.LookupLoader], DataFrame]


_LEGISLATIVE_FEEDS = ("us_senate", *DISTRICT_FEEDS)

LEGISLATIVE = Layout(_LEGISLATIVE_FEEDS, _LEGISLATIVE_FEEDS, labels.legislative)
COURTS = Layout(["courts"], COURT_FEEDS, labels.courts)
COUNTIES = Layout(["counties"], ["county"], labels.counties)
CITIES = Layout(["cities"], ["local"], labels.city_offices)
SCHOOLS = Layout(["schools"], ["school"], labels.school_offices)
CITY_QUESTIONS = Layout(["city_questions"], ["local"], labels.city_questions)
SCHOOL_QUESTIONS = Layout(["school_questions"], ["school"], labels.school_questions)
ALL = (LEGISLATIVE, COURTS, COUNTIES, CITIES, SCHOOLS, CITY_QUESTIONS, SCHOOL_QUESTIONS)

# Question sheets always list Yes before No. County sheets can also contain Yes/No answers, but sort by votes.
_QUESTION_SHEETS = (*CITY_QUESTIONS.sheets, *SCHOOL_QUESTIONS.sheets)
_SHEETS_WITH_ANSWERS = (*COUNTIES.sheets, *_QUESTION_SHEETS)

PRECINCT_COUNTS = ("precinctsreporting", "precinctstotal")

_ENTRY_COLUMNS = (
    "line_no",
    "full_name",
    "party",
    "incumbent",
    "votecount",
    "votes",
    "votepct",
)
_LABEL_COLUMNS = (
    "sheet",
    "section",
    "heading",
    "subheading",
    "question",
    "open_seats",
    "problem",
)


def compose_sheets(
    spark: SparkSession, data_dir: str, layouts: Sequence[Layout], folder: str
) -> DataFrame:
    """Return one row per listed entry, with its race labels, `race_no`, `place_no` and rendered `lines`."""
    entries = state_feed.read_current_entries(
        spark, data_dir, sorted({feed for layout in layouts for feed in layout.feeds})
    )
    # Wrap the race key in a struct so that joins on it are null-safe.
    entries = checkpoint_to_storage(
        entries.select(
            F.struct(*RACE_KEY).alias("race"),
            "fetched_at",
            "seatname",
            *PRECINCT_COUNTS,
            *_ENTRY_COLUMNS,
        )
    )
    races = (
        _aggregate_races(entries)
        if len(layouts) == 1
        else checkpoint_to_storage(_aggregate_races(entries))
    )
    lookups = functools.cache(functools.partial(read_table, spark, data_dir))
    labelled_races = checkpoint_to_storage(
        functools.reduce(
            DataFrame.unionByName,
            [_label_races(races, layout, lookups) for layout in layouts],
        )
    )
    problems = labelled_races.filter("problem IS NOT NULL").select(
        "sheet", *RACE_KEY, "seatname", "problem"
    )
    save_table(problems, f"{folder}/problems")
    return _position_entries(
        entries.select("race", *_ENTRY_COLUMNS), _position_races(labelled_races)
    )


def _aggregate_races(entries: DataFrame) -> DataFrame:
    """Aggregate to one row per race, including its top entry by votes and by descending name."""
    entry = F.struct("line_no", _is_write_in().alias("is_write_in"))
    summaries = entries.groupBy("race", "fetched_at").agg(
        state_feed.race_attributes_agg(),
        F.min_by(entry, state_feed.rank_key()).alias("first_by_votes"),
        F.max_by(entry, F.struct("full_name", -F.col("line_no"))).alias(
            "first_by_name"
        ),
        F.count_if(~_is_write_in()).alias("n_named"),
    )
    return (
        summaries.select("*", "race.*", "facts.*")
        .drop("facts")
        .fillna(0, PRECINCT_COUNTS)
    )


def _label_races(
    races: DataFrame, layout: Layout, lookups: labels.LookupLoader
) -> DataFrame:
    labelled_races = layout.label(
        races.filter(F.col("feed").isin(*layout.feeds)), lookups
    )
    label_exprs = [
        name if name in labelled_races.columns else f"string(NULL) AS {name}"
        for name in _LABEL_COLUMNS
    ]
    return labelled_races.selectExpr(*races.columns, *label_exprs)


def _position_races(labelled_races: DataFrame) -> DataFrame:
    """Return the races to list, each with its header lines (`head`) and ending line number (`last_line`)."""
    first_entry = F.when(_is_question_sheet(), F.col("first_by_name")).otherwise(
        F.col("first_by_votes")
    )
    n_printed = F.col("n_named") + first_entry.is_write_in.cast("int")
    races = labelled_races.withColumns(
        {"first_entry": first_entry.line_no, "n_printed": n_printed}
    )
    order_by = ["section", "office_id", "district", "first_entry"]
    return (
        OrderedGroups.by_range(
            races.filter("heading IS NOT NULL AND n_printed > 1"),
            SHEET_KEY,
            order_by,
            is_pinned=True,
        )
        .with_row_number("race_no")
        .with_previous("previous_heading", F.col("heading"))
        .with_column(
            "show_heading", ~F.col("heading").eqNullSafe(F.col("previous_heading"))
        )
        .with_column("head", _heading_lines())
        .with_running_total("last_line", F.size("head") + F.col("n_printed"))
        .rows.drop(
            "first_by_votes", "first_by_name", "previous_heading", "seatname", "section"
        )
    )


def _position_entries(entries: DataFrame, races: DataFrame) -> DataFrame:
    is_first = F.col("line_no") == F.col("first_entry")
    full_name = F.col("full_name")
    is_answer = F.col("sheet").isin(*_SHEETS_WITH_ANSWERS) & full_name.isin("YES", "NO")
    sheet_entries = (
        entries.join(races, "race")
        .filter(is_first | ~_is_write_in())
        .withColumns(
            {
                "sort_name": F.when(_is_question_sheet(), full_name),
                "sort_votes": F.when(~_is_question_sheet(), F.col("votecount")),
                "full_name": F.when(is_answer, F.initcap(full_name)).otherwise(
                    full_name
                ),
                "head": F.when(is_first, F.col("head")).otherwise(F.array()),
            }
        )
    )
    entries_by_race = OrderedGroups.by_range(
        sheet_entries, [*SHEET_KEY, "race_no"], ["-sort_name", "-sort_votes", "line_no"]
    )
    return entries_by_race.with_row_number("place_no").rows.withColumns(
        {
            "lines": F.array_append("head", _candidate_line()),
            "last_line": F.col("last_line") - F.col("n_printed") + F.col("place_no"),
        }
    )


def _is_write_in() -> Column:
    return F.col("full_name").eqNullSafe(WRITE_IN)


def _is_question_sheet() -> Column:
    return F.col("sheet").isin(*_QUESTION_SHEETS)


def _heading_lines() -> Column:
    reporting, total = map(F.col, PRECINCT_COUNTS)
    lines = F.array(
        F.when(F.col("show_heading"), text(typesetting.HEADING_TAG, F.col("heading"))),
        F.when(
            F.col("subheading") != "",
            text(typesetting.SUBHEADING_TAG, F.col("subheading")),
        ),
        text(typesetting.QUESTION, F.col("question")),
        text(typesetting.NOTE_TAG, "Open seats: ", F.col("open_seats")),
        typesetting.precinct_line(reporting, total, F.try_divide(reporting, total)),
    )
    return F.array_compact(lines)


def _candidate_line() -> Column:
    party = F.col("party")
    party_suffix = F.when(
        ~party.isin(WRITE_IN_PARTY, NONPARTISAN), text(" - ", party_code(party))
    )
    name_parts = (
        F.col("full_name"),
        typesetting.incumbent_mark(F.col("incumbent") == "True"),
        party_suffix,
    )
    return typesetting.candidate_line(
        name_parts, F.col("votes"), F.col("votepct"), called=F.lit(False)
    )

"""Parsing of seat names and ballot question text from the state feeds."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallydesk.election import (
    SPECIAL_DISTRICT_NAME,
    SPECIAL_DISTRICT_TAG,
    STATE_HOUSE,
    STATE_SENATE,
    US_HOUSE,
    US_SENATE,
)

# Seat name patterns, each with an example.
DISTRICT_SEAT_PATTERN = r"(?d)(.*) District (.*)"  # State Senator District 61
COURT_SEAT_PATTERN = r"([A-z ]+) - ([A-z \d]+) (\d+)"  # Judge - 4th District Court 12
LOCAL_SEAT_PATTERN = r"([A-z. \d]+) \(([A-z. #\d]+)\)(?: \(Elect (\d+)\))?"  # Council Member (Velmora) (Elect 2)
QUESTION_NUMBER_PATTERN = r"QUESTION (\d+)"  # CITY QUESTION 1 (Velmora)


def extract_group(text: Column, pattern: str, group: int = 1) -> Column:
    """Extract a capture group from the first match. Return null if there is no match or the group is empty."""
    return F.nullif(F.regexp_extract(text, pattern, group), F.lit(""))


def replace_literals(text: Column, *replacements: tuple[str, str]) -> Column:
    """Apply literal string replacements in order."""
    for old, new in replacements:
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


def is_ballot_question(seatname: Column) -> Column:
    """Check whether a seat is a ballot question. A null name returns null: neither a question nor an office."""
    return seatname.contains("QUESTION")


def unescape_question_body(body: Column) -> Column:
    """Restore the semicolons and bullets that the source file escapes in a question's body."""
    return replace_literals(body, ("^", ";"), ("&bull;", "•"))


def office_class(seatname: Column) -> Column:
    """Map a seat name to its wire office name, falling back to `Question` or `Local`."""
    return (
        F.when(seatname == "U.S. Senator", US_SENATE)
        .when(seatname.contains("U.S. Representative"), US_HOUSE)
        .when(seatname.contains("State Representative"), STATE_HOUSE)
        .when(seatname.contains("State Senator"), STATE_SENATE)
        .when(is_ballot_question(seatname), "Question")
        .otherwise("Local")
    )


def race_school_key(seatname: Column, district: Column) -> Column:
    """Build a race's school district join key, matching `lookup_school_key`."""
    return _school_key(seatname.contains(SPECIAL_DISTRICT_TAG), district)


def lookup_school_key(location_name: Column, school_dist_num: Column) -> Column:
    """Build a lookup row's school district join key, matching `race_school_key`."""
    return _school_key(location_name == SPECIAL_DISTRICT_NAME, school_dist_num)


def _school_key(is_special: Column, district_number: Column) -> Column:
    return F.when(is_special, "special").otherwise(
        F.concat(F.lit("number "), district_number)
    )

"""Assign general-election races to sheets and derive their headings.

Each function takes the current races and returns those that belong on its sheets, adding `sheet` and `heading`
and optionally `subheading`, `question`, `open_seats`, `section` (the leading sort key) and `problem`.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallydesk.election import COURT_FEEDS
from tallydesk.functions import seats
from tallydesk.functions.codes import map_codes
from tallydesk.functions.formats import text
from tallydesk.functions.seats import extract_group, replace_literals
from tallydesk.operators.materialize import prepare_for_skew_join
from tallydesk.operators.ranking import last_per_key
from tallydesk.sources.counties import deduplicate_by_code
from tallydesk.sources.state_feed import COUNTY

UNPARSED_SEAT_REASON = "seat name doesn't parse"
MISSING_WORDING_REASON = "question wording is missing"

# Reads a lookup table by name.
LookupLoader = Callable[[str], DataFrame]


def legislative(races: DataFrame, lookups: LookupLoader) -> DataFrame:
    """Assign one sheet per feed. The heading is the seat name for U.S. Senate races and the district otherwise."""
    seat_name = F.col("seatname")
    heading = F.when(F.col("feed") == "us_senate", seat_name).otherwise(
        extract_group(seat_name, r"(?s).* (District .*)")
    )
    return races.withColumns(
        {"sheet": F.col("feed"), **_heading_if_parsed(heading, heading)}
    )


def courts(races: DataFrame, lookups: LookupLoader) -> DataFrame:
    title, court, seat_no = (
        extract_group(F.col("seatname"), seats.COURT_SEAT_PATTERN, group)
        for group in (1, 2, 3)
    )
    return races.withColumns(
        {
            "sheet": F.lit("courts"),
            "section": map_codes(
                F.col("feed"),
                {feed: str(index) for index, feed in enumerate(COURT_FEEDS)},
            ),
            "subheading": text(
                F.upper(title), " - SEAT ", F.regexp_replace(seat_no, r"^0+(?=\d)", "")
            ),
            **_heading_if_parsed(F.upper(court), court),
        }
    )


def counties(races: DataFrame, lookups: LookupLoader) -> DataFrame:
    subheading = replace_literals(
        F.upper("seatname"),
        ("COUNTY ", ""),
        ("SOIL AND WATER SUPERVISOR DISTRICT", "SOIL AND WATER SUPERVISOR"),
    )
    return races.join(
        deduplicate_by_code(_get_metro_counties(lookups)), COUNTY
    ).withColumns(
        {
            "sheet": F.lit("counties"),
            "section": F.col("county_name"),
            "heading": text(F.upper("county_name"), " COUNTY"),
            "subheading": subheading,
        }
    )


def city_offices(races: DataFrame, lookups: LookupLoader) -> DataFrame:
    def format_subheading(title: Column) -> Column:
        return replace_literals(
            F.upper(title),
            ("COUNCIL MEMBER", "CITY COUNCIL"),
            ("SPECIAL ELECTION FOR", "SPECIAL: "),
        )

    return _label_offices(
        _join_metro_cities(races, lookups), "cities", format_subheading
    )


def school_offices(races: DataFrame, lookups: LookupLoader) -> DataFrame:
    def format_subheading(title: Column) -> Column:
        short_title = replace_literals(
            title, ("School Board Member", ""), ("Special Election for ", "SPECIAL:")
        )
        return F.regexp_replace(
            F.trim(F.upper(short_title)), r"\ASPECIAL:\z", "SPECIAL"
        )

    return _label_offices(
        _join_metro_districts(races, lookups), "schools", format_subheading
    )


def city_questions(races: DataFrame, lookups: LookupLoader) -> DataFrame:
    """Label city ballot questions. If the lookup lists one under several counties, only metro counties are used."""
    metro_cities = _filter_to_metro(lookups("city_lookup"), lookups)
    question_lookup = lookups("question_lookup").join(
        metro_cities, [*COUNTY, "fips_code"], "left_semi"
    )
    return _label_questions(
        _join_metro_cities(races, lookups),
        "city_questions",
        question_lookup,
        "fips_code",
    )


def school_questions(races: DataFrame, lookups: LookupLoader) -> DataFrame:
    metro_races = _join_metro_districts(races, lookups)
    return _label_questions(
        metro_races, "school_questions", lookups("question_lookup"), "school_dist_num"
    )


def _heading_if_parsed(heading: Column, parsed: Column) -> dict[str, Column]:
    return {
        "heading": F.when(parsed.isNotNull(), heading),
        "problem": F.when(parsed.isNull(), UNPARSED_SEAT_REASON),
    }


def _label_offices(
    races: DataFrame, sheet: str, format_subheading: Callable[[Column], Column]
) -> DataFrame:
    seat_name = F.col("seatname")
    title = extract_group(seat_name, seats.LOCAL_SEAT_PATTERN, 1)
    return races.filter(
        seat_name.isNull() | ~seats.is_ballot_question(seat_name)
    ).withColumns(
        {
            "sheet": F.lit(sheet),
            "subheading": format_subheading(title),
            "open_seats": extract_group(seat_name, seats.LOCAL_SEAT_PATTERN, 3),
            **_heading_if_parsed(F.upper("section"), title),
        }
    )


def _label_questions(
    races: DataFrame, sheet: str, question_lookup: DataFrame, district_col: str
) -> DataFrame:
    join_key = ["statepostal", "district", "office_id"]
    question_no = extract_group(F.col("question_num"), seats.QUESTION_NUMBER_PATTERN)
    question_text = text(
        "Question ",
        question_no,
        ": ",
        seats.unescape_question_body(F.col("question_body")),
    )
    latest_questions = last_per_key(
        question_lookup.withColumnRenamed(district_col, "district"), join_key, "line_no"
    )
    return (
        races.filter(seats.is_ballot_question(F.col("seatname")))
        .join(
            latest_questions.select(*join_key, question_text.alias("question")),
            join_key,
            "left",
        )
        .withColumns(
            {
                "sheet": F.lit(sheet),
                "heading": F.upper("section"),
                "problem": F.when(F.col("question").isNull(), MISSING_WORDING_REASON),
            }
        )
    )


def _get_metro_counties(lookups: LookupLoader) -> DataFrame:
    return lookups("county_lookup").filter("metro")


def _filter_to_metro(places: DataFrame, lookups: LookupLoader) -> DataFrame:
    return places.join(_get_metro_counties(lookups), COUNTY, "left_semi")


def _deduplicate_place_names(places: DataFrame, place_key: Column) -> DataFrame:
    """Keep one name (`section`) per place, so places that span counties don't duplicate races in the join."""
    named_places = places.filter(F.col("location_name").isNotNull())
    return prepare_for_skew_join(
        named_places.groupBy("statepostal", place_key).agg(
            F.min_by("location_name", "line_no").alias("section")
        )
    )


def _join_metro_cities(races: DataFrame, lookups: LookupLoader) -> DataFrame:
    city_names = _deduplicate_place_names(
        _filter_to_metro(lookups("city_lookup"), lookups),
        F.col("fips_code").alias("district"),
    )
    cities = city_names.withColumn(
        "section", replace_literals(F.col("section"), ("City of ", ""))
    )
    return races.join(cities, ["statepostal", "district"])


def _join_metro_districts(races: DataFrame, lookups: LookupLoader) -> DataFrame:
    lookup_join_key = seats.lookup_school_key(
        F.col("location_name"), F.col("school_dist_num")
    )
    districts = _deduplicate_place_names(
        _filter_to_metro(lookups("school_lookup"), lookups),
        lookup_join_key.alias("school_key"),
    )
    race_join_key = seats.race_school_key(F.col("seatname"), F.col("district"))
    return races.withColumn("school_key", race_join_key).join(
        districts, ["statepostal", "school_key"]
    )

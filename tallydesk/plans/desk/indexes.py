"""Indexes of ballot questions and seat names."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydesk.election import COURT_FEEDS, DISTRICT_FEEDS
from tallydesk.functions import seats
from tallydesk.functions.codes import composite_key
from tallydesk.operators.ranking import last_per_key
from tallydesk.sources.state_feed import read_lines
from tallydesk.sources.tables import read_table

# One entry per seat name format: (feeds that use it, regex pattern, capture group names).
_SEAT_PATTERNS = (
    (tuple(DISTRICT_FEEDS), seats.DISTRICT_SEAT_PATTERN, ("title", "seat")),
    (COURT_FEEDS, seats.COURT_SEAT_PATTERN, ("title", "body_name", "seat")),
    (
        ("local", "school"),
        seats.LOCAL_SEAT_PATTERN,
        ("title", "body_name", "open_seats"),
    ),
)


def question_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index ballot questions by the lookup key that pages use, keeping the last line per key.

    The key omits the city, so different questions can collide. `n_lines` and `n_bodies` expose these collisions.
    """
    key = ["statepostal", "lookup_key"]
    lookup_key = composite_key(
        F.col("county_id_sos"), F.col("office_id"), F.col("school_dist_num")
    )
    questions = read_table(spark, data_dir, "question_lookup").withColumn(
        "lookup_key", lookup_key
    )
    key_counts = questions.groupBy(*key).agg(
        F.count("*").alias("n_lines"),
        F.count_distinct("question_body").alias("n_bodies"),
    )
    return (
        last_per_key(questions, key, "line_no")
        .join(key_counts, key)
        .select(
            *key,
            "line_no",
            "fips_code",
            "question_num",
            "question_title",
            seats.unescape_question_body(F.col("question_body")).alias("question_text"),
            "n_lines",
            "n_bodies",
        )
    )


def parse_seat_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each distinct seat name into fields, and flag names that can't be parsed for the print sheets."""
    seatname = F.col("seatname")

    def matches_format(feeds: tuple[str, ...], pattern: str) -> Column:
        return F.col("feed").isin(*feeds) & seatname.rlike(pattern)

    def extract_field(name: str) -> Column:
        extract_exprs = [
            F.when(
                matches_format(feeds, pattern),
                F.regexp_extract(seatname, pattern, groups.index(name) + 1),
            )
            for feeds, pattern, groups in _SEAT_PATTERNS
            if name in groups
        ]
        return F.coalesce(*extract_exprs)

    lines = read_lines(
        spark, data_dir, [feed for feeds, _, _ in _SEAT_PATTERNS for feed in feeds]
    )
    return (
        lines.select("feed", "seatname")
        .dropna()
        .distinct()
        .withColumns(
            {name: extract_field(name) for name in ("title", "body_name", "seat")}
        )
        .withColumn("open_seats", F.nullif(extract_field("open_seats"), F.lit("")))
        .withColumn(
            "question_no", seats.extract_group(seatname, seats.QUESTION_NUMBER_PATTERN)
        )
        .withColumn("parse_error", F.col("title").isNull())
    )

"""Primary-election agate sheets, built from the wire feed."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallydesk.election import CHAMBERS, PRIMARY
from tallydesk.functions.codes import party_code
from tallydesk.functions.formats import text
from tallydesk.functions.seats import extract_group
from tallydesk.operators.materialize import checkpoint_to_storage
from tallydesk.operators.ordering import OrderedGroups
from tallydesk.plans.agate import typesetting
from tallydesk.plans.agate.typesetting import SHEET_KEY
from tallydesk.session import resolve_output_dir
from tallydesk.sources import wire_feed
from tallydesk.sources.tables import get_default_run_time

_DISTRICT_PATTERN = r"District (\d+)[A-z]*"


def agate_primary_sheets(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    run_time: datetime | None = None
) -> DataFrame:
    """Render the contested major-party primaries for Congress and the state legislatures as agate text.

    Writes one sheet per state and office and returns their lines. Seats are sorted by district number, with
    Democrats before Republicans. Winners get a check mark and incumbents `(i)`.
    """
    records = wire_feed.read_records(spark, data_dir, PRIMARY)
    poll_time = get_default_run_time(records)
    entries = _get_contested_entries(wire_feed.get_poll_entries(records, poll_time))

    order_by = [
        "district_digits",
        "district_no",
        "seat_record",
        "party",
        "-votes",
        "record_no",
    ]
    contest_key = F.struct("seat", "party")
    lines = typesetting.explode_numbered_lines(
        OrderedGroups.by_range(entries, SHEET_KEY, order_by)
        .with_previous("previous_primary", contest_key)
        .with_column(
            "lines",
            _entry_lines(
                opens_primary=~contest_key.eqNullSafe(F.col("previous_primary"))
            ),
        )
        .with_running_total("last_line", F.size("lines"))
        .rows
    )
    typesetting.write_sheets(
        lines,
        resolve_output_dir(spark, out_dir, "agate_primary_sheets"),
        run_time or poll_time,
    )
    return lines.withColumnRenamed("sheet", "officename")


def _get_contested_entries(entries: DataFrame) -> DataFrame:
    """Return the entries in major-party primaries with more than one candidate, with sort columns added."""
    major_party_entries = checkpoint_to_storage(
        entries.filter(
            wire_feed.is_at_level("state") & F.col("officename").isin(*CHAMBERS)
        )
        .select(
            "statepostal",
            F.col("officename").alias("sheet"),
            F.coalesce(F.nullif("seatname", F.lit("")), "officename").alias("seat"),
            party_code(F.col("party")).alias("party"),
            "record_no",
            "first_name",
            "last_name",
            "incumbent",
            "winner",
            "votes",
            "votepct",
            "precinctsreporting",
            "precinctstotal",
            "precinctsreportingpct",
        )
        .filter(F.col("party").isin("D", "R"))
    )
    seat_key = [*SHEET_KEY, "seat"]
    # Strip leading zeros so that sorting by length, then text, gives numeric order for numbers of any size.
    district_no = F.ltrim(extract_group(F.col("seat"), _DISTRICT_PATTERN), F.lit("0"))
    contested_primaries = (
        major_party_entries.groupBy(*seat_key, "party")
        .agg(F.count("*").alias("n_entries"), F.min("record_no").alias("first_record"))
        .withColumn(
            "seat_record", F.min("first_record").over(Window.partitionBy(*seat_key))
        )
        .filter("n_entries > 1")
        .withColumns(
            {"district_no": district_no, "district_digits": F.length(district_no)}
        )
    )
    return major_party_entries.join(contested_primaries, [*seat_key, "party"])


def _entry_lines(opens_primary: Column) -> Column:
    seat_label = F.coalesce(extract_group(F.col("seat"), _DISTRICT_PATTERN, 0), "seat")
    heading_line = text(typesetting.HEADING_TAG, seat_label, ": ", F.col("party"))
    precinct_line = typesetting.precinct_line(
        F.col("precinctsreporting"),
        F.col("precinctstotal"),
        F.col("precinctsreportingpct"),
    )
    name_parts = (
        F.col("first_name"),
        F.lit(" "),
        F.col("last_name"),
        typesetting.incumbent_mark(F.col("incumbent")),
    )
    candidate_line = typesetting.candidate_line(
        name_parts, F.col("votes"), 100 * F.col("votepct"), F.col("winner")
    )
    return F.when(
        opens_primary, F.array(heading_line, precinct_line, candidate_line)
    ).otherwise(F.array(candidate_line))

"""Zeroed placeholder results files, which pages show while the feeds still contain test data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydesk.election import LOCAL_FEEDS
from tallydesk.operators.ordering import OrderedGroups
from tallydesk.plans.publishing.state_products import (
    JOINED_COLUMNS,
    JOINED_ORDER,
    join_place_lookups,
)
from tallydesk.session import resolve_output_dir
from tallydesk.sinks.documents import (
    CSV,
    JSON,
    FileFormat,
    document_name,
    write_documents,
)
from tallydesk.sources import state_feed, wire_feed
from tallydesk.sources.overrides import with_constant_values
from tallydesk.sources.tables import read_table

ZEROED_VALUES = {
    "votecount": 0,
    "votepct": 0,
    "votes_office": 0,
    "electvotes": 0,
    "winner": False,
    "precinctsreporting": 0,
    "precinctsreportingpct": 0,
}

# Placeholder `lastupdated` timestamp that pages show until the polls close.
TEMPLATE_TIME = "2020-10-30 12:00:00"


def zeroed_results_template(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Write the current wire results as JSON, with counts zeroed and winner flags cleared."""
    columns = [
        *wire_feed.CANDIDATE,
        "officename",
        "seatname",
        "statepostal",
        "unit_level",
        "first_name",
        "last_name",
        "party",
        "votecount",
        "votepct",
        "electvotes",
        "winner",
        "precinctsreporting",
        "precinctstotal",
        "precinctsreportingpct",
        "lastupdated",
    ]
    entries = wire_feed.read_current_entries(spark, data_dir).withColumnRenamed(
        "electwon", "electvotes"
    )
    folder = resolve_output_dir(spark, out_dir, "zeroed_results_template")
    return _write_zeroed_template(
        entries, columns, ["record_no"], folder, JSON, F.lit("zeroed_results")
    )


def zeroed_local_template(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Write each state's current court and local results with counts zeroed, using the live CSV's layout."""
    lines = state_feed.get_latest_lines(
        state_feed.read_lines(spark, data_dir, LOCAL_FEEDS)
    )
    joined = join_place_lookups(
        lines,
        read_table(spark, data_dir, "city_lookup"),
        read_table(spark, data_dir, "school_lookup"),
    )
    folder = resolve_output_dir(spark, out_dir, "zeroed_local_template")
    name = document_name("zeroed_local_results", F.col("statepostal"))
    return _write_zeroed_template(
        joined,
        ["statepostal", "lastupdated", *JOINED_COLUMNS],
        JOINED_ORDER,
        folder,
        CSV,
        name,
    )


def _write_zeroed_template(
    df: DataFrame,
    columns: Sequence[str],
    order_by: Sequence[str],
    folder: str,
    file_format: FileFormat,
    name: Column,
) -> DataFrame:
    zeroed = with_constant_values(df, ZEROED_VALUES).withColumn(
        "lastupdated", F.lit(TEMPLATE_TIME)
    )
    deduplicated = zeroed.select(
        name.alias("document"), *dict.fromkeys([*columns, *order_by])
    ).distinct()
    ordered_groups = OrderedGroups.by_range(deduplicated, ["document"], order_by)
    numbered = ordered_groups.with_row_number("position").rows
    write_documents(
        numbered,
        folder,
        file_format,
        name=F.col("document"),
        position="position",
        columns=columns,
    )
    return ordered_groups.rows.select(*columns)

"""Publishing jobs built from wire feed polls. Any change in a product's output creates a new version.

The three general election products take two flags, both off by default. `desk_calls` applies the desk's
withdrawn calls and adds its `manual_winner` column. `rehearsal` substitutes fixed test values and publishes under
`rehearsal_publish/`, separate from the live output and its log.
"""

from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydesk.election import NATION, PRESIDENT, PRIMARY, US_HOUSE, US_SENATE
from tallydesk.plans.publishing.publisher import VERSION_KEY, Draft, publish
from tallydesk.session import resolve_output_dir, run_concurrently
from tallydesk.sinks.documents import JSON
from tallydesk.sources.overrides import apply_desk_calls, with_constant_values
from tallydesk.sources.tables import read_table
from tallydesk.sources.wire_feed import is_at_level, read_records

_CANDIDATE_COLUMNS = ("first_name", "last_name", "party")
_RESULT_COLUMNS = (
    "votecount",
    "votepct",
    "winner",
    "unit_level",
    "precinctsreporting",
    "precinctstotal",
    "precinctsreportingpct",
    "seatname",
    "fipscode",
)
_REPORTING_UNIT_COLUMNS = ("reportingunitid", "reportingunitname")

# Placeholder values that cannot be mistaken for real results.
REHEARSAL_VALUES = {
    "votecount": 7500,
    "precinctsreporting": 66,
    "precinctsreportingpct": 0.66,
    "lastupdated": "1988-01-01 00:00:00",
}


def wire_national_publish(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    desk_calls: bool = False,
    rehearsal: bool = False
) -> DataFrame:
    """Publish national and state-level results for all non-judicial races as a single national file.

    A poll must start with a national record. Returns the rows of every published version.
    """
    return _publish_one(national_draft, spark, data_dir, out_dir, desk_calls, rehearsal)


def wire_statewide_publish(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    desk_calls: bool = False,
    rehearsal: bool = False
) -> DataFrame:
    """Publish each state's results for all offices except President and Congress.

    A poll must start with a state-level record. Returns the rows of every published version.
    """
    return _publish_one(
        statewide_draft, spark, data_dir, out_dir, desk_calls, rehearsal
    )


def wire_county_publish(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    desk_calls: bool = False,
    rehearsal: bool = False
) -> DataFrame:
    """Publish each state's President and U.S. Senate results, statewide and by county.

    A poll must start with a state-level record. Returns the rows of every published version.
    """
    return _publish_one(county_draft, spark, data_dir, out_dir, desk_calls, rehearsal)


def desk_calls_publish(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Publish the three wire products with the desk's withdrawn calls and manual winners.

    An override takes effect at the first poll after it was entered, so it can trigger a new version on its own,
    while a call it suppresses does not. Returns each candidate's winner flags in every published version.
    """
    records = _read_general_records(spark, data_dir, desk_calls=True)
    base_columns = (
        "raceid",
        "reportingunitid",
        "statepostal",
        "officename",
        "last_name",
        "votecount",
    )
    folder = resolve_output_dir(spark, out_dir, "desk_calls_publish")
    return _publish_all(
        records, folder, *base_columns, "wire_winner", "winner", "manual_winner"
    )


def rehearsal_publish(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Publish the three wire products with fixed test values for a rehearsal, separate from live results.

    Derived columns are not recomputed from the test values. Returns the main columns of every published version.
    """
    records = _read_general_records(spark, data_dir, rehearsal=True)
    base_columns = (
        "statepostal",
        "officename",
        "seatname",
        "unit_level",
        "last_name",
        "party",
    )
    result_columns = (
        "votecount",
        "votepct",
        "winner",
        "precinctsreporting",
        "precinctstotal",
        "precinctsreportingpct",
    )
    return _publish_all(
        records,
        resolve_output_dir(spark, out_dir, "rehearsal_publish"),
        *base_columns,
        *result_columns,
        "lastupdated"
    )


def wire_incumbents_publish(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Publish each state's list of primary incumbents. It has no vote columns, so vote updates don't change it."""
    return publish(
        incumbents_draft(read_records(spark, data_dir, PRIMARY)), out_dir
    ).rows


def wire_uncontested_publish(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Publish each state's list of unopposed primary candidates, with their incumbent flag."""
    return publish(
        uncontested_draft(read_records(spark, data_dir, PRIMARY)), out_dir
    ).rows


def national_draft(records: DataFrame) -> Draft:
    return _build_draft(
        "wire_national_publish",
        records,
        keep=is_at_level("state", "national") & ~F.col("officename").contains("Court"),
        shown=(
            "officename",
            "statepostal",
            *_CANDIDATE_COLUMNS,
            "uncontested",
            "electvotes",
            *_RESULT_COLUMNS,
        ),
        level="national",
    )


def statewide_draft(records: DataFrame) -> Draft:
    office = F.col("officename")
    flag_columns = ("uncontested", "incumbent")
    return _build_draft(
        "wire_statewide_publish",
        records,
        keep=~office.contains(US_HOUSE) & ~office.isin(US_SENATE, PRESIDENT),
        shown=(
            "officename",
            "statepostal",
            *_CANDIDATE_COLUMNS,
            *flag_columns,
            "electvotes",
            *_RESULT_COLUMNS,
            *_REPORTING_UNIT_COLUMNS,
        ),
    )


def county_draft(records: DataFrame) -> Draft:
    return _build_draft(
        "wire_county_publish",
        records,
        keep=is_at_level("state", "county")
        & F.col("officename").isin(PRESIDENT, US_SENATE),
        shown=(
            "officename",
            "statepostal",
            *_CANDIDATE_COLUMNS,
            "uncontested",
            "incumbent",
            *_RESULT_COLUMNS,
            *_REPORTING_UNIT_COLUMNS,
        ),
    )


def incumbents_draft(records: DataFrame) -> Draft:
    return _build_roster_draft("wire_incumbents_publish", records, "incumbent")


def uncontested_draft(records: DataFrame) -> Draft:
    return _build_roster_draft(
        "wire_uncontested_publish", records, "uncontested", "incumbent"
    )


def _read_general_records(
    spark: SparkSession,
    data_dir: str,
    desk_calls: bool = False,
    rehearsal: bool = False,
) -> DataFrame:
    records = read_records(spark, data_dir)
    if desk_calls:
        records = apply_desk_calls(
            records, read_table(spark, data_dir, "desk_overrides")
        )
    return with_constant_values(records, REHEARSAL_VALUES) if rehearsal else records


def _publish_one(
    draft_fn: Callable[[DataFrame], Draft],
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    desk_calls: bool,
    rehearsal: bool,
) -> DataFrame:
    folder = (
        resolve_output_dir(spark, out_dir, "rehearsal_publish")
        if rehearsal
        else out_dir
    )
    return publish(
        draft_fn(_read_general_records(spark, data_dir, desk_calls, rehearsal)), folder
    ).rows


def _publish_all(records: DataFrame, folder: str, *return_columns: str) -> DataFrame:
    def publish_draft(draft: Draft) -> DataFrame:
        published_df = publish(draft, folder).select(
            *VERSION_KEY, "record_no", *return_columns
        )
        return published_df.select(F.lit(draft.product).alias("product"), "*")

    steps = [
        partial(publish_draft, draft_fn(records))
        for draft_fn in (national_draft, statewide_draft, county_draft)
    ]
    return reduce(DataFrame.unionByName, run_concurrently(records.sparkSession, steps))


def _build_roster_draft(
    product: str, records: DataFrame, filter_column: str, *flag_columns: str
) -> Draft:
    return _build_draft(
        product,
        records,
        keep=is_at_level("state", "county") & F.col(filter_column),
        shown=(
            "statepostal",
            "officename",
            *_CANDIDATE_COLUMNS,
            *flag_columns,
            "unit_level",
            "seatname",
            *_REPORTING_UNIT_COLUMNS,
        ),
    )


def _build_draft(
    product: str,
    records: DataFrame,
    keep: Column,
    shown: Sequence[str],
    level: str = "state",
) -> Draft:
    """Build a draft with one file per area at `level`, which is also the required level of the first record."""
    area = F.lit(NATION) if level == "national" else F.col("statepostal")
    records = records.withColumnsRenamed(
        {"fetched_at": "version_at", "electwon": "electvotes"}
    )
    tracked_columns = [
        *shown,
        "lastupdated",
        *(["manual_winner"] if "manual_winner" in records.columns else []),
    ]
    columns = ["version_at", "record_no", *tracked_columns]
    polls = records.withColumn("area", area).select(*VERSION_KEY).distinct()
    return Draft(
        product=product,
        file_format=JSON.compressed(),
        polls=polls.withColumn("reason", F.lit(None).cast("string")),
        rows=records.filter(keep).withColumn("area", area),
        columns=columns,
        order=["record_no"],
        sequence="record_no",
        watched=tracked_columns,
        opening=is_at_level(level),
    )

"""Products built from the state feeds, with one document per state.

A new version is published only when the counts change, compared as raw strings from the feed. A name correction
alone doesn't trigger one. Lookup corrections apply from the next poll onward, so published versions keep their names.

Drafts accept a lookup either as a single table for all polls or as per-poll snapshots keyed by `fetched_at`.
"""

from collections.abc import Callable, Iterable, Sequence
from functools import partial
from typing import NamedTuple
from urllib.parse import quote_plus

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydesk.election import (
    HOME_CITY,
    LOCAL_FEEDS,
    PRESIDENT_OFFICE_ID,
    STATE_DEM,
    STATE_GOP,
    WRITE_IN,
)
from tallydesk.functions.codes import map_codes
from tallydesk.functions.formats import text
from tallydesk.functions.numbers import two_decimal_ratio
from tallydesk.functions.seats import office_class
from tallydesk.plans.publishing.publisher import (
    VERSION_KEY,
    Draft,
    get_publication_log,
    publish,
)
from tallydesk.session import resolve_output_root, run_concurrently
from tallydesk.sinks.documents import CSV, JSON, FileFormat
from tallydesk.sources.counties import deduplicate_by_code
from tallydesk.sources.lookup_versions import (
    LookupSnapshotStore,
    align_lookups_to_polls,
    poll_column,
)
from tallydesk.sources.overrides import get_latest_overrides, read_overrides
from tallydesk.sources.state_feed import (
    COUNTY,
    POLL_KEY,
    PRECINCT_KEY,
    filter_complete_downloads,
    read_lines,
    cast_numeric_columns,
)
from tallydesk.sources.tables import RESULT_FIELDS, read_table

_JOINED_FIELDS = tuple(
    name for name in RESULT_FIELDS if name not in ("precinct_id", "cand_order")
)
JOINED_COLUMNS = (
    "officename",
    "line_no",
    "lookup_line",
    *_JOINED_FIELDS,
    "location_name",
    "precinctsreportingpct",
)
JOINED_ORDER = ("feed_no", "line_no", "lookup_line")

_VOTE_TEXT_COLUMNS = ("votecount_text",)
_VOTE_AND_PRECINCT_TEXT_COLUMNS = ("votecount_text", "reporting_text")
_RESULT_COLUMNS = ("full_name", "party", "votecount", "votepct")
_PRECINCT_COUNTS = ("precinctsreporting", "precinctstotal")
_WIRE_COMPATIBLE_COLUMNS = (
    "votecount",
    "votepct",
    "winner",
    "unit_level",
    *_PRECINCT_COUNTS,
    "precinctsreportingpct",
    "seatname",
    "fipscode",
    "county_id_sos",
)


def local_results_joined_publish(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Publish each state's court and local results as CSV, with city and school district names.

    Write-ins are excluded, and a place that spans counties is listed under each. A poll is rejected if any
    feed is truncated or missing. Returns the rows of every published version.
    """
    return _publish_with_lookups(JOINED, spark, data_dir, out_dir)


def local_results_summary_publish(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Publish each state's court and local results as JSON using the wire feed's schema.

    Pages built for the wire feed can display them unchanged. Uses whichever feeds are available.
    """
    return publish(summary_draft(read_lines(spark, data_dir)), out_dir).rows


def city_results_publish(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    city: str = HOME_CITY,
) -> DataFrame:
    """Publish one city's races as JSON, applying the desk's party overrides to the candidates.

    City ballots are nonpartisan; the feed's original party is preserved as `party_orig`.
    """
    party_overrides_df = get_latest_overrides(
        read_overrides(spark, data_dir, "party"), "target_name"
    )
    return publish(
        city_draft(read_lines(spark, data_dir), party_overrides_df, city), out_dir
    ).rows


def precinct_major_party_publish(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Publish each state's precinct results for the two major parties as CSV, with offices classified."""
    return publish(major_party_draft(read_lines(spark, data_dir)), out_dir).rows


def precinct_president_flat_publish(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Publish the presidential precinct results as flat CSV for the web map, with names and FIPS codes."""
    return _publish_with_lookups(PRESIDENT_FLAT, spark, data_dir, out_dir)


def join_place_lookups(
    lines: DataFrame, cities: DataFrame, schools: DataFrame
) -> DataFrame:
    """Left join court and local lines, excluding write-ins, to the city and school lookups, with one row per match."""
    cities, schools = align_lookups_to_polls([cities, schools], lines)
    places_df = _select_places(cities, "local", "fips_code").unionByName(
        _select_places(schools, "school", "school_dist_num")
    )
    is_matched = F.col("lookup_line").isNotNull()
    return (
        _select_local_rows(
            lines.filter(~F.col("full_name").eqNullSafe(WRITE_IN)), _JOINED_FIELDS
        )
        .join(
            places_df,
            ["statepostal", "feed", "district", *poll_column(places_df)],
            "left",
        )
        .withColumn(
            "county_id_sos",
            F.when(is_matched, F.col("place_county")).otherwise(F.col("county_id_sos")),
        )
    )


def joined_draft(lines: DataFrame, cities: DataFrame, schools: DataFrame) -> Draft:
    return _build_draft(
        "local_results_joined_publish",
        CSV,
        _check_poll_completeness(lines, required_feeds=list(LOCAL_FEEDS)),
        join_place_lookups(lines, cities, schools),
        JOINED_COLUMNS,
        order=JOINED_ORDER,
        opening=F.col("officename") == LOCAL_FEEDS["high_court"],
    )


def summary_draft(lines: DataFrame) -> Draft:
    results_df = _select_local_rows(
        lines, [*_RESULT_COLUMNS, *_PRECINCT_COUNTS, "seatname", "county_id_sos"]
    )
    return _build_draft(
        "local_results_summary_publish",
        JSON,
        _check_poll_completeness(lines),
        _add_wire_defaults(results_df, "statewide"),
        ["officename", "line_no", "full_name", "party", *_WIRE_COMPATIBLE_COLUMNS],
        order=["feed_no", "line_no"],
    )


def city_draft(lines: DataFrame, party_overrides_df: DataFrame, city: str) -> Draft:
    in_city = (F.col("feed") == "local") & F.col("seatname").contains(f"({city})")
    party_lookup_df = party_overrides_df.select(
        "statepostal", F.col("target_name").alias("full_name"), "new_value"
    )
    results_df = (
        _select_local_rows(
            lines.filter(in_city),
            [*_RESULT_COLUMNS, *_PRECINCT_COUNTS, "seatname", "county_id_sos"],
        )
        .join(party_lookup_df, ["statepostal", "full_name"], "left")
        .withColumns(
            {"party_orig": F.col("party"), "party": F.coalesce("new_value", F.lit(""))}
        )
    )
    return _build_draft(
        f"city_results_publish_{quote_plus(city)}",
        JSON,
        _check_poll_completeness(lines),
        _add_wire_defaults(results_df, "local"),
        [
            "line_no",
            "officename",
            "full_name",
            "party_orig",
            "party",
            *_WIRE_COMPATIBLE_COLUMNS,
        ],
    )


def major_party_draft(lines: DataFrame) -> Draft:
    major_party_df = lines.filter(
        (F.col("feed") == "precinct") & F.col("party").isin(STATE_DEM, STATE_GOP)
    )
    passthrough_columns = ("seatname", "office_id", "precinct_id", *_RESULT_COLUMNS)
    results_df = _rows(
        major_party_df, [*passthrough_columns, "county_id_sos"]
    ).withColumn("officename", office_class(F.col("seatname")))
    return _build_draft(
        "precinct_major_party_publish",
        CSV,
        _check_poll_completeness(lines),
        _add_wire_defaults(results_df, "precinct"),
        [
            "line_no",
            "officename",
            *passthrough_columns,
            "winner",
            "unit_level",
            "fipscode",
            "county_id_sos",
        ],
        watched=_VOTE_TEXT_COLUMNS,
    )


def president_flat_draft(
    lines: DataFrame, precincts: DataFrame, counties: DataFrame
) -> Draft:
    presidential_df = lines.filter(
        (F.col("feed") == "precinct") & (F.col("office_id") == PRESIDENT_OFFICE_ID)
    )
    precinct_keys = [*PRECINCT_KEY, *poll_column(precincts)]
    county_keys = [*COUNTY, *poll_column(counties)]
    results_df = (
        _rows(presidential_df, ["county_id_sos", "precinct_id", *_RESULT_COLUMNS])
        .join(
            precincts.select(
                *precinct_keys, "precinct_name", F.col("line_no").alias("lookup_line")
            ),
            precinct_keys,
            "left",
        )
        .join(
            deduplicate_by_code(counties, county_keys).select(
                *county_keys, F.col("fips").alias("county_fips")
            ),
            county_keys,
            "left",
        )
        .withColumns({"officename": F.lit("pres"), "unit_level": F.lit("p")})
    )
    precinct_columns = ("precinct_id", "precinct_name")
    return _build_draft(
        "precinct_president_flat_publish",
        CSV,
        _check_poll_completeness(lines, required_feeds=["precinct"]),
        results_df,
        [
            "line_no",
            "lookup_line",
            "officename",
            *precinct_columns,
            *_RESULT_COLUMNS,
            "unit_level",
            "county_fips",
        ],
        order=["line_no", "lookup_line"],
        watched=_VOTE_TEXT_COLUMNS,
    )


class NamedProduct(NamedTuple):
    """A product whose `draft` function takes the feed lines followed by the tables named in `lookups`."""

    name: str
    draft: Callable[..., Draft]
    lookups: Sequence[str]


JOINED = NamedProduct(
    "local_results_joined_publish", joined_draft, ("city_lookup", "school_lookup")
)
PRESIDENT_FLAT = NamedProduct(
    "precinct_president_flat_publish",
    president_flat_draft,
    ("precinct_lookup", "county_lookup"),
)


def recorded_lookup(
    product: str, name: str, polls: DataFrame, data_dir: str, root: str
) -> DataFrame:
    """Return a point-in-time lookup for a product's polls: snapshots for logged polls, current rows for new ones."""
    spark = polls.sparkSession
    folder = f"{root}/{product}"
    snapshot_store = LookupSnapshotStore(spark, f"{folder}/lookups", name)

    def get_logged_polls(states_df: DataFrame) -> DataFrame:
        return (
            get_publication_log(spark, folder)
            .read(like=states_df.toDF("area"))
            .select(*VERSION_KEY)
            .toDF(*POLL_KEY)
        )

    return snapshot_store.as_of(
        polls, read_table(spark, data_dir, name), get_logged_polls
    )


def _publish_with_lookups(
    product: NamedProduct, spark: SparkSession, data_dir: str, out_dir: str | None
) -> DataFrame:
    root = resolve_output_root(spark, out_dir)
    lines = read_lines(spark, data_dir)
    polls = lines.select(*POLL_KEY).distinct()
    lookup_tasks = [
        partial(recorded_lookup, product.name, name, polls, data_dir, root)
        for name in product.lookups
    ]
    return publish(
        product.draft(lines, *run_concurrently(spark, lookup_tasks)), root
    ).rows


def _rows(lines: DataFrame, fields: Iterable[str]) -> DataFrame:
    """Select `fields` and cast the numeric columns, preserving the raw count strings for change detection."""
    lines = lines.selectExpr(*POLL_KEY, "feed", "line_no", *fields)
    source_fields = {
        "votecount_text": "votecount",
        "reporting_text": "precinctsreporting",
    }
    raw_text_columns = {
        name: F.col(field)
        for name, field in source_fields.items()
        if field in lines.columns
    }
    return cast_numeric_columns(lines.withColumns(raw_text_columns))


def _select_local_rows(lines: DataFrame, fields: Iterable[str]) -> DataFrame:
    feed = F.col("feed")
    return _rows(lines.filter(feed.isin(*LOCAL_FEEDS)), fields).withColumns(
        {
            "feed_no": map_codes(
                feed, {name: index for index, name in enumerate(LOCAL_FEEDS)}
            ),
            "officename": map_codes(feed, LOCAL_FEEDS),
            "precinctsreportingpct": two_decimal_ratio(*map(F.col, _PRECINCT_COUNTS)),
        }
    )


def _add_wire_defaults(df: DataFrame, unit_level: str) -> DataFrame:
    """Add default values for the wire feed columns that state feeds don't provide."""
    return df.withColumns(
        {
            "winner": F.lit(False),
            "unit_level": F.lit(unit_level),
            "fipscode": F.lit(None).cast("string"),
        }
    )


def _select_places(lookup_df: DataFrame, feed: str, code_column: str) -> DataFrame:
    return lookup_df.selectExpr(
        "statepostal",
        *poll_column(lookup_df),
        f"'{feed}' AS feed",
        f"{code_column} AS district",
        "county_id_sos AS place_county",
        "location_name",
        "line_no AS lookup_line",
    )


def _check_poll_completeness(
    lines: DataFrame, required_feeds: Sequence[str] = ()
) -> DataFrame:
    """Return one row per state and poll, with a `reason` listing any required feeds that are truncated or missing."""
    polls = lines.select(*POLL_KEY).distinct()
    if not required_feeds:
        return polls.withColumn("reason", F.lit(None).cast("string"))
    complete_df = filter_complete_downloads(
        lines.filter(F.col("feed").isin(*required_feeds))
    )
    incomplete_feeds = F.array_except(
        F.lit(list(required_feeds)), F.collect_set("feed")
    )
    reason = F.when(
        F.size(incomplete_feeds) > 0,
        text("short or missing: ", F.array_join(incomplete_feeds, ", ")),
    )
    return (
        polls.unionByName(complete_df, allowMissingColumns=True)
        .groupBy(*POLL_KEY)
        .agg(reason.alias("reason"))
    )


def _build_draft(
    product: str,
    file_format: FileFormat,
    polls: DataFrame,
    results_df: DataFrame,
    shown: Sequence[str],
    order: Sequence[str] = ("line_no",),
    watched: Sequence[str] = _VOTE_AND_PRECINCT_TEXT_COLUMNS,
    opening: Column | None = None,
) -> Draft:
    columns = ["statepostal", "lastupdated", *shown]
    versioned_df = results_df.selectExpr(
        "*",
        "statepostal AS area",
        "fetched_at AS version_at",
        "fetched_at AS lastupdated",
    )
    return Draft(
        product=product,
        file_format=file_format.compressed(),
        polls=polls.withColumnsRenamed(
            {"statepostal": "area", "fetched_at": "version_at"}
        ),
        rows=versioned_df.selectExpr(
            *dict.fromkeys([*VERSION_KEY, *columns, *order, *watched])
        ),
        columns=columns,
        order=order,
        sequence="line_no",
        watched=watched,
        opening=opening,
    )

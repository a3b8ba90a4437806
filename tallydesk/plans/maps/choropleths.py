"""Presidential choropleth maps, written as JSON Lines with each area's geometry, outcome and fill color."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydesk.election import DEM_NOMINEE, GOP_NOMINEE, NOMINEES
from tallydesk.functions.codes import map_codes
from tallydesk.operators import verdicts
from tallydesk.operators.ordering import OrderedGroups
from tallydesk.operators.ranking import top_two_margin
from tallydesk.operators.verdicts import (
    EVEN,
    NO_VOTES,
    NO_WINNER,
    compute_area_standings,
)
from tallydesk.plans.poll_run import PollRun
from tallydesk.sinks.documents import JSON, write_documents
from tallydesk.sources.wire_feed import is_presidential, rank_order

# Fill colors for the three maps, keyed by outcome.
WINNER_COLORS = {DEM_NOMINEE: "#115E9B", GOP_NOMINEE: "#AE191C", NO_WINNER: "#CFCFCF"}
LEADER_COLORS = {
    DEM_NOMINEE: "#115E9B",
    GOP_NOMINEE: "#AE191C",
    NO_VOTES: "#F0F0F0",
    EVEN: "#E7E7E7",
}
BAND_COLORS = {
    f"{DEM_NOMINEE}_wide": "#115E9B",
    f"{DEM_NOMINEE}_mid": "#88BBFF",
    f"{DEM_NOMINEE}_narrow": "#BCEDFF",
    f"{GOP_NOMINEE}_wide": "#AE191C",
    f"{GOP_NOMINEE}_mid": "#FF8470",
    f"{GOP_NOMINEE}_narrow": "#FFB59F",
    NO_VOTES: "#CFCFCF",
    EVEN: "#AB8AA7",
}

_GEOMETRY_COLUMNS = ("geom_type", "arcs")


def electoral_map(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Write the state-level map, colored only where a winner has been called.

    States are joined to shapes by name. Unmatched states have a null `feature_no` and are reported separately.
    """
    return write_electoral_map(
        PollRun.start(spark, data_dir, "electoral_map", out_dir, run_time)
    )


def state_county_map(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Write a county map for each state, colored by the leading candidate.

    Counties are joined to shapes by case-insensitive name. Unmatched counties have a null `feature_no` and are
    reported separately. County records repeat the statewide race call, so a call never overrides the county's count.
    """
    return write_state_county_maps(
        PollRun.start(spark, data_dir, "state_county_map", out_dir, run_time)
    )


def national_county_map(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Write the map of all counties that have results, joined on FIPS code and shaded by margin."""
    run = PollRun.start(spark, data_dir, "national_county_map", out_dir, run_time)
    entries = _get_nominee_entries(run, "county").filter(F.col("fipscode").isNotNull())
    counties = compute_area_standings(entries, ["fipscode"], rank_order()).withColumn(
        "band", verdicts.margin_band(True)
    )
    features = _read_layer(
        run, "counties", F.col("area_id").alias("fipscode"), "area_name"
    )
    choropleth = counties.join(features, "fipscode").select(
        "feature_no",
        "fipscode",
        "area_name",
        verdicts.leader().alias("leader"),
        verdicts.winner_or_leading().alias("winner_or_leading"),
        top_two_margin("votepct").alias("winner_margin"),
        "band",
        _fill_color(F.col("band"), BAND_COLORS),
        *_GEOMETRY_COLUMNS,
    )
    return _write(choropleth, run, "national_county_map", "fipscode")


def write_electoral_map(run: PollRun) -> DataFrame:
    state_names = run.table("state_votes").select(
        F.col("abbreviation").alias("statepostal"), "state_name"
    )
    choropleth = (
        compute_area_standings(
            _get_nominee_entries(run, "state"),
            [*run.apart, "statepostal"],
            rank_order(),
        )
        .join(state_names, "statepostal", "left")
        .join(
            _read_layer(run, "states", F.col("area_name").alias("state_name")),
            "state_name",
            "left",
        )
        .select(
            *run.apart,
            "statepostal",
            "feature_no",
            "state_name",
            verdicts.leader().alias("leader"),
            verdicts.winner_or_leading().alias("winner_or_leading"),
            verdicts.winner_only().alias("winner_only"),
            top_two_margin("votepct").alias("winner_margin"),
            _fill_color(verdicts.winner_only(), WINNER_COLORS),
            *_GEOMETRY_COLUMNS,
        )
    )
    return _write(choropleth, run, "electoral_map", "statepostal")


def write_state_county_maps(run: PollRun) -> DataFrame:
    entries = (
        _get_nominee_entries(run, "county")
        .withColumnRenamed("reportingunitname", "county")
        .dropna(subset="county")
    )
    features = _read_layer(
        run, "counties", "statepostal", F.lower("area_name").alias("lower_name")
    )
    choropleth = (
        compute_area_standings(
            entries,
            [*run.apart, "statepostal", "county"],
            [F.desc("votes"), "record_no"],
        )
        .withColumn("lower_name", F.lower("county"))
        .join(features, ["statepostal", "lower_name"], "left")
        .select(
            *run.apart,
            "statepostal",
            "county",
            "feature_no",
            verdicts.leader().alias("leader"),
            verdicts.winner_or_leading(call_overrides_count=False).alias(
                "winner_or_leading"
            ),
            F.round(top_two_margin("votepct"), 2).alias("winner_margin"),
            _fill_color(verdicts.leader(), LEADER_COLORS),
            *_GEOMETRY_COLUMNS,
        )
    )
    return _write(choropleth, run, "state_county_map", "county", per=["statepostal"])


def _get_nominee_entries(run: PollRun, level: str) -> DataFrame:
    return run.entries.filter(
        is_presidential(level) & F.col("last_name").isin(*NOMINEES)
    )


def _read_layer(run: PollRun, layer: str, *columns: Column | str) -> DataFrame:
    return (
        run.table("map_features")
        .filter(F.col("layer") == layer)
        .select("feature_no", *_GEOMETRY_COLUMNS, *columns)
    )


def _fill_color(outcome: Column, colors: Mapping[str, str]) -> Column:
    return map_codes(outcome, colors).alias("fill_color")


def _write(
    areas: DataFrame,
    run: PollRun,
    map_name: str,
    area_column: str,
    per: Sequence[str] = (),
) -> DataFrame:
    """Write one map, or one for each value of `per`. Areas with no matching shape go to a separate report."""
    unmatched_suffix = F.when(F.col("feature_no").isNull(), "without_shape")
    areas = areas.withColumn(
        "document", run.document(map_name, *map(F.col, per), unmatched_suffix)
    )
    ordered_areas = OrderedGroups.by_range(
        areas, ["document"], ["feature_no", area_column]
    )
    write_documents(
        ordered_areas.with_row_number("position").rows,
        run.folder,
        JSON,
        name=F.col("document"),
        position="position",
        columns=areas.drop("document", *run.apart).columns,
    )
    return ordered_areas.rows.drop("document", *_GEOMETRY_COLUMNS)

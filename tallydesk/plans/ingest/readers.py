"""Parse raw downloads, writing malformed input to a `quarantine` table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydesk.functions.json_text import count_numbers, is_json_object
from tallydesk.operators.materialize import checkpoint_to_storage
from tallydesk.session import resolve_output_dir
from tallydesk.sinks.tables import save_table
from tallydesk.sources import topology, wire_files
from tallydesk.sources.downloads import (
    read_downloads,
    read_folder,
    parse_result_downloads,
    explode_text_lines,
    parse_result_lines,
    utf8_text,
)
from tallydesk.sources.large_files import read_numbered_lines
from tallydesk.sources.tables import build_string_schema

WIRE_COLUMNS = (
    "raceid",
    "candidateid",
    "officename",
    "seatname",
    "statepostal",
    "unit_level",
    "fipscode",
    "first_name",
    "last_name",
    "party",
    "incumbent",
    "uncontested",
    "votecount",
    "votepct",
    "electwon",
    "winner",
    "precinctsreporting",
    "precinctstotal",
    "precinctsreportingpct",
    "lastupdated",
)

COUNTY_SCHEMA = build_string_schema(["county_name", "fips", "county_id_sos"])


def read_result_files(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    files_dir: str | None = None,
) -> DataFrame:
    """Parse the states' Latin-1 result files into typed rows.

    Returns one row per non-empty line. Valid lines are stored in `lines`; a line without exactly sixteen fields is
    preserved in `bad_line` and quarantined. Set `files_dir` to read from a directory instead of the download
    archive. Those files are split across tasks, so they can be of any size.
    """
    output_dir = resolve_output_dir(spark, out_dir, "read_result_files")
    if files_dir:
        lines = parse_result_lines(read_numbered_lines(spark, [files_dir]))
    else:
        lines = parse_result_downloads(read_downloads(spark, data_dir, "results"))
    is_valid = F.col("bad_line").isNull()
    valid_lines = save_table(
        lines.filter(is_valid).drop("bad_line"), f"{output_dir}/lines"
    )
    malformed_lines = lines.filter(~is_valid).select(
        "file_id", "file_name", "line_no", "bad_line"
    )
    return valid_lines.unionByName(
        save_table(malformed_lines, f"{output_dir}/quarantine"),
        allowMissingColumns=True,
    ).drop("file_name")


def read_wire_files(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    files_dir: str | None = None,
) -> DataFrame:
    """Parse the wire feed's JSON arrays into typed records.

    A missing or mistyped value affects only that field. A file that isn't a single complete array of objects
    yields no records and is quarantined. Set `files_dir` to read from a directory instead of the archive.
    """
    output_dir = resolve_output_dir(spark, out_dir, "read_wire_files")
    files = (
        read_folder(spark, files_dir, "wire")
        if files_dir
        else read_downloads(spark, data_dir, "wire")
    )
    parsed = wire_files.with_parsed_records(files, WIRE_COLUMNS)
    is_malformed = F.col("records").isNull()
    parsed = checkpoint_to_storage(
        parsed.withColumn("payload", F.when(is_malformed, F.col("payload")))
    )
    save_table(
        parsed.filter(is_malformed).select("file_id", "file_name", "payload"),
        f"{output_dir}/quarantine",
    )
    return save_table(
        wire_files.explode_typed_records(parsed, WIRE_COLUMNS, "file_id"),
        f"{output_dir}/records",
    )


def read_county_files(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Parse the county code lists from JSON Lines, flagging and quarantining malformed lines."""
    output_dir = resolve_output_dir(spark, out_dir, "read_county_files")
    lines = explode_text_lines(read_downloads(spark, data_dir, "county"), utf8_text())
    lines = lines.withColumn("well_formed", is_json_object(F.col("line")))
    malformed_lines = lines.filter("NOT well_formed").select(
        "file_id", "file_name", "line_no", "line"
    )
    save_table(malformed_lines, f"{output_dir}/quarantine")
    county = F.when(F.col("well_formed"), F.from_json("line", COUNTY_SCHEMA))
    return lines.withColumn("county", county).select(
        "file_id", "line_no", "well_formed", "county.*"
    )


def read_map_files(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Flatten the TopoJSON documents into one row per county or state shape, with its id and name."""
    output_dir = resolve_output_dir(spark, out_dir, "read_map_files")
    downloads = read_downloads(spark, data_dir, "topology")
    malformed_files = downloads.filter(~topology.is_json_document()).select(
        "file_id", "file_name", "payload"
    )
    save_table(malformed_files, f"{output_dir}/quarantine")
    shapes = topology.shapes(downloads.filter(topology.is_json_document()))
    return shapes.withColumn("n_arcs", count_numbers(F.col("arcs"))).drop("arcs")

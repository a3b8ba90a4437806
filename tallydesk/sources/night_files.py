"""Parse the raw election night files (`night_files`). Each download consists of pages, ordered by file name.

Example names are `QV/000003/local.txt` (state, page, feed), `QV/000000/city_table.txt` and
`2020-11-03/000017/wire.json` (election day, page). All files in a poll (one fetch cycle) share `fetched_at`.
A retried page has several files with the same name, and the latest attempt takes precedence.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallydesk.election import FEEDS, GENERAL, GENERAL_DATE, NATION
from tallydesk.functions.codes import map_codes
from tallydesk.sources import downloads, state_feed, wire_feed, wire_files
from tallydesk.sources.tables import LOOKUP_FIELDS, RESULT_FIELDS, SCHEMAS

_POLL_METADATA_COLUMNS = ("election", "fetched_at", "record_no", "landed_at")
_RECORD_ID_COLUMNS = (
    "raceid",
    "reportingunitid",
    "candidateid",
    "officename",
    "statepostal",
    "unit_level",
)


@dataclass(frozen=True)
class PageFormat:
    """Configuration for parsing one kind of file into table rows."""

    kind: str
    table: str
    download: Sequence[str]  # Key columns shared by all pages of a download
    number: str  # Column holding the row number within a download
    # Adds the `download` key columns, plus a rejection `reason` for files that belong to no download
    identify: Callable[[DataFrame], DataFrame]
    # Parses files into lines or records with `number_in_file`, plus `reason` and `content` for invalid ones
    parse: Callable[[DataFrame], DataFrame]


def result_page_format() -> PageFormat:
    def with_download_key(files: DataFrame) -> DataFrame:
        feed = F.regexp_extract("file_name", r"([^/]*)\.txt\z", 1)
        return files.withColumns(
            {"feed": feed, "reason": F.when(~feed.isin(*FEEDS), "no feed")}
        )

    parse = partial(_parse_delimited, fields=[None, *RESULT_FIELDS])
    return PageFormat(
        "results",
        "state_results",
        state_feed.DOWNLOAD_KEY,
        "line_no",
        with_download_key,
        parse,
    )


def wire_page_format(
    election: str = GENERAL, election_day: str = GENERAL_DATE
) -> PageFormat:
    def with_download_key(files: DataFrame) -> DataFrame:
        is_other_election = ~F.col("file_name").startswith(f"{election_day}/")
        return files.withColumns(
            {
                "election": F.lit(election),
                "reason": F.when(is_other_election, "another election"),
            }
        )

    return PageFormat(
        "wire",
        "wire_results",
        wire_feed.POLL,
        "record_no",
        with_download_key,
        _parse_wire_records,
    )


def lookup_page_format(kind: str) -> PageFormat:
    def with_null_reason(files: DataFrame) -> DataFrame:
        return files.withColumn("reason", F.lit(None).cast("string"))

    parse = partial(_parse_delimited, fields=LOOKUP_FIELDS[kind])
    return PageFormat(
        kind, f"{kind}_lookup", state_feed.POLL_KEY, "line_no", with_null_reason, parse
    )


def to_night_files(files: DataFrame) -> DataFrame:
    """Map files on disk to the `night_files` schema. Each poll has a timestamped folder, e.g. `20201104T031500`.

    Files outside such a folder use their modification time as `fetched_at`. A stream reads each path only once, so
    retries must go in a subfolder of the poll's folder, e.g. `20201104T031500/retry/QV/000003/local.txt`.
    """
    path = F.col("file_name")
    modified_at = F.col("fetched_at")
    kinds_by_basename = {
        "wire.json": "wire",
        **{f"{kind}_table.txt": kind for kind in LOOKUP_FIELDS},
    }
    kind = map_codes(
        F.substring_index(path, "/", -1), kinds_by_basename, default="results"
    )
    file_name = F.substring_index(path, "/", -3)
    poll_time = F.regexp_replace(
        path, r".*/(\d{4})(\d\d)(\d\d)T(\d\d)(\d\d)(\d\d)/.*", "$1-$2-$3 $4:$5:$6"
    )
    return files.select(
        F.expr(
            "timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01', fetched_at)"
        ).alias("file_id"),
        file_name.alias("file_name"),
        kind.alias("kind"),
        F.when(kind == "wire", NATION)
        .otherwise(F.substring_index(file_name, "/", 1))
        .alias("statepostal"),
        F.coalesce(poll_time.try_cast("timestamp_ntz"), modified_at).alias(
            "fetched_at"
        ),
        modified_at.alias("landed_at"),
        "payload",
    )


def _parse_delimited(files: DataFrame, fields: Sequence[str | None]) -> DataFrame:
    """Split each line into the named fields, with empty values as null. An empty file yields one invalid row."""
    text = F.nullif(downloads.latin1_text(), F.lit(""))
    lines = downloads.explode_text_lines(files, F.coalesce(text, F.lit("(empty file)")))
    is_malformed = F.size("fields") != len(fields)
    field_columns = {
        name: F.nullif(F.get("fields", index), F.lit(""))
        for index, name in enumerate(fields)
        if name
    }
    error_columns = {
        "reason": F.when(is_malformed, "bad line"),
        "content": F.when(is_malformed, F.col("line")),
    }
    split_lines = lines.withColumn("fields", downloads.split_fields(F.col("line")))
    return (
        split_lines.withColumns(field_columns | error_columns)
        .withColumnRenamed("line_no", "number_in_file")
        .drop("line", "fields")
    )


def _parse_wire_records(files: DataFrame) -> DataFrame:
    """Parse wire files into typed records. A file that isn't a JSON array of objects yields one invalid row."""
    columns = [
        name
        for name in StructType.fromDDL(SCHEMAS["wire_results"]).names
        if name not in _POLL_METADATA_COLUMNS
    ]
    parsed = wire_files.with_parsed_records(files, columns).withColumns(
        {
            "broken": F.when(F.col("records").isNull(), downloads.utf8_text()),
            "records": F.coalesce("records", F.array(F.lit(None))),
        }
    )
    passthrough_columns = [
        "file_id",
        "file_name",
        "election",
        "fetched_at",
        "landed_at",
        "broken",
        "record",
    ]
    is_malformed = F.col("record").isNull()
    is_missing_id = F.expr(
        " OR ".join(f"{name} IS NULL" for name in _RECORD_ID_COLUMNS)
    )
    metadata_columns = {
        "number_in_file": F.when(~is_malformed, F.col("record_no")),
        "reason": F.when(is_malformed, "broken file").when(
            is_missing_id, "record without ids"
        ),
        "content": F.when(is_malformed, F.col("broken")).when(
            is_missing_id, F.to_json("record")
        ),
    }
    records = wire_files.explode_typed_records(
        parsed, columns, *passthrough_columns
    ).withColumns(metadata_columns)
    return records.drop("broken", "record", "record_no")

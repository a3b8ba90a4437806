"""Load the states' city, school district, ballot question and precinct lookup tables."""

import logging
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallydesk.functions.codes import composite_key, map_codes
from tallydesk.operators.materialize import checkpoint_to_storage
from tallydesk.operators.ranking import last_per_key
from tallydesk.session import resolve_output_root
from tallydesk.sinks.tables import StoredTable, save_json, save_table
from tallydesk.sources import downloads, night_files
from tallydesk.sources.lookup_versions import VERSION_KEY, LookupHistory
from tallydesk.sources.tables import (
    LOOKUP_FIELDS,
    SCHEMAS,
    read_table,
    write_lookup_if_changed,
)

logger = logging.getLogger(__name__)

# Fields concatenated into the composite lookup key used by the results pages.
LOOKUP_KEY_FIELDS = {
    "question": ("county_id_sos", "office_id", "school_dist_num"),
    "precinct": ("county_id_sos", "precinct_id"),
}


def supporting_tables_load(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Load the four lookups from their downloaded text files, as one JSON table per kind.

    Uses each file's latest download. If it is undersized, falls back to the last usable one, including downloads
    from earlier runs. Lines with the wrong number of fields are quarantined. The lookups are also written directly
    under `out_dir`, so other jobs can read them by using it as their data directory. Returns the current lookup
    rows.
    """
    output_root = resolve_output_root(spark, out_dir)
    output_dir = f"{output_root}/supporting_tables_load"
    usable_downloads = downloads.read_downloads(spark, data_dir, *LOOKUP_FIELDS).filter(
        ~downloads.is_short_download()
    )
    files = _get_latest_usable_downloads(
        usable_downloads,
        StoredTable(
            spark, f"{output_dir}/downloads", SCHEMAS["feed_files"], ["file_name"]
        ),
    )
    file_no = F.row_number().over(
        Window.partitionBy("kind", "statepostal").orderBy("file_name")
    )
    # Files have fewer than 2^31 lines, so these offsets keep line numbers unique across the files of a state's lookup.
    line_offsets = files.select(
        "file_name", F.shiftleft((file_no - 1).cast("bigint"), 31).alias("first_line")
    )
    lines = checkpoint_to_storage(
        downloads.explode_text_lines(
            files.join(line_offsets, "file_name"), downloads.latin1_text()
        )
    )
    lines = lines.withColumn("field_values", downloads.split_fields(F.col("line")))

    kind = F.col("kind")
    is_valid = F.size("field_values") == map_codes(
        kind, {name: len(fields) for name, fields in LOOKUP_FIELDS.items()}
    )
    save_table(
        lines.filter(~is_valid).select("file_id", "file_name", "line_no", "line"),
        f"{output_dir}/quarantine",
    )

    key_exprs = [
        F.when(
            kind == name,
            composite_key(*[_get_lookup_field(name, field) for field in fields]),
        )
        for name, fields in LOOKUP_KEY_FIELDS.items()
    ]
    lookup_key = F.coalesce(*key_exprs).alias("lookup_key")
    valid_lines = lines.filter(is_valid).select(
        "file_name",
        "line_no",
        "kind",
        "statepostal",
        "field_values",
        lookup_key,
        "first_line",
    )
    for name, fields in LOOKUP_FIELDS.items():
        field_columns = [
            _get_lookup_field(name, field).alias(field) for field in fields
        ]
        key_columns = ["lookup_key"] if name in LOOKUP_KEY_FIELDS else []
        lookup_lines = valid_lines.filter(kind == name)
        save_json(
            lookup_lines.select(
                "statepostal", "file_name", "line_no", *field_columns, *key_columns
            ),
            f"{output_dir}/{name}",
        )
        numbered_lines = lookup_lines.select(
            "statepostal", F.expr("first_line + line_no AS line_no"), *field_columns
        )
        write_lookup_if_changed(
            numbered_lines.replace("", None), output_root, f"{name}_lookup"
        )
    return valid_lines.drop("first_line")


def lookup_version_history(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    files_dir: str | None = None,
) -> DataFrame:
    """Store every valid version of each state's four lookups, with its validity interval.

    Reads from `night_files` or the `files_dir` directory; the input may contain only new files. The history is stored
    directly under `out_dir`, where `LookupHistory.as_of` provides point-in-time reads and other jobs find the latest
    version. Failed fetches are logged and leave existing data intact. Returns the lines of every version, with the
    number of fetches that failed while it was current.
    """
    history = LookupHistory(spark, resolve_output_root(spark, out_dir))
    if files_dir:
        history.take_in(
            night_files.to_night_files(
                downloads.read_folder(spark, files_dir, "results")
            )
        )
    else:
        history.take_in(read_table(spark, data_dir, "night_files"))
    if (
        n_failed := reduce(DataFrame.union, map(history.fetches, LOOKUP_FIELDS))
        .filter("has_failed")
        .count()
    ):
        logger.warning(
            "%d fetches of lookups have failed; the last good versions stayed in force",
            n_failed,
        )

    def read_versioned_lines(kind: str) -> DataFrame:
        versions = checkpoint_to_storage(history.versions(kind))
        lines = history.lines(kind, versions.select(*VERSION_KEY)).join(
            versions, VERSION_KEY
        )
        values = F.array(*LOOKUP_FIELDS[kind]).alias("field_values")
        return lines.select(
            F.lit(kind).alias("kind"),
            *VERSION_KEY,
            "valid_to",
            "line_no",
            values,
            "n_failed",
        )

    return reduce(DataFrame.union, map(read_versioned_lines, LOOKUP_FIELDS))


def _get_latest_usable_downloads(
    incoming: DataFrame, stored_table: StoredTable
) -> DataFrame:
    """Return each file's latest usable download across all runs, upserting newer ones into `stored_table`."""
    combined = incoming.withColumn("is_kept", F.lit(False)).unionByName(
        stored_table.read().withColumn("is_kept", F.lit(True))
    )
    latest_downloads = checkpoint_to_storage(
        last_per_key(combined, ["file_name"], "fetched_at", "file_id", "is_kept")
    )
    if not (updates := latest_downloads.filter("NOT is_kept")).isEmpty():
        stored_table.upsert(updates, stored_table.next_batch())
    return latest_downloads


def _get_lookup_field(kind: str, field: str) -> Column:
    return F.get("field_values", LOOKUP_FIELDS[kind].index(field))

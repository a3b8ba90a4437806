"""Schemas and batch and streaming readers for the input tables.

A table is the Parquet file or folder `<data_dir>/<name>.parquet`. A lookup, which is always fully overwritten, may
instead be a stored table at `<data_dir>/<name>`, written by the lookup loading jobs. A results table may instead be
an archive at `<data_dir>/<name>`, built from raw files (see `page_archive`).
"""

from collections.abc import Iterable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tallydesk.functions.times import timestamp_literal
from tallydesk.operators.materialize import (
    broadcast_if_small,
    checkpoint_to_storage,
    estimated_size_agg,
)
from tallydesk.sinks.files import Folder
from tallydesk.sinks.tables import (
    BY_POLL,
    BY_STATE_AND_POLL,
    PartitionedTable,
    StoredTable,
)

# The fields of a state's result file, excluding the leading state field.
RESULT_FIELDS = (
    "county_id_sos",
    "precinct_id",
    "office_id",
    "seatname",
    "district",
    "cand_order",
    "full_name",
    "suffix",
    "incumbent",
    "party",
    "precinctsreporting",
    "precinctstotal",
    "votecount",
    "votepct",
    "votes_office",
)

# The fields of a state's lookup files, by kind of file.
LOOKUP_FIELDS = {
    "city": ("county_id_sos", "county_name", "fips_code", "location_name"),
    "school": ("school_dist_num", "location_name", "county_id_sos", "county_name"),
    "question": (
        "county_id_sos",
        "office_id",
        "fips_code",
        "school_dist_num",
        "question_num",
        "question_title",
        "question_body",
    ),
    "precinct": (
        "county_id_sos",
        "precinct_id",
        "precinct_name",
        "cong_dist",
        "leg_dist",
        "cty_com_dist",
        "jud_dist",
        "soil_dist",
        "mcd_fips",
        "school_dist_num",
    ),
}


def build_string_schema(fields: Iterable[str]) -> str:
    """Build an all-string DDL schema, so that codes keep their leading zeros."""
    return ", ".join(f"`{field}` string" for field in fields)


SCHEMAS = {
    "state_results": f"""
        statepostal string, feed string, fetched_at timestamp_ntz, line_no bigint, landed_at timestamp_ntz,
        {build_string_schema(RESULT_FIELDS)}""",
    "wire_results": """
        election string, fetched_at timestamp_ntz, record_no bigint, landed_at timestamp_ntz, raceid bigint,
        reportingunitid string, candidateid bigint, officename string, seatname string, statepostal string,
        statename string, unit_level string, reportingunitname string, fipscode string, first_name string,
        last_name string, party string, incumbent boolean, uncontested boolean, votecount bigint,
        votepct double, electwon bigint, winner boolean, precinctsreporting bigint, precinctstotal bigint,
        precinctsreportingpct double, lastupdated string""",
    "feed_files": """
        file_id bigint, file_name string, kind string, statepostal string, fetched_at timestamp_ntz,
        payload binary""",
    "night_files": """
        file_id bigint, file_name string, kind string, statepostal string, fetched_at timestamp_ntz,
        landed_at timestamp_ntz, payload binary""",
    **{
        f"{kind}_lookup": f"statepostal string, line_no bigint, {build_string_schema(fields)}"
        for kind, fields in LOOKUP_FIELDS.items()
    },
    "county_lookup": """
        fipscode string, statepostal string, county_id_sos string, county_name string, fips string,
        metro boolean""",
    "state_votes": """
        abbreviation string, state_name string, electvotes bigint, electoral_vote_2016_gop bigint,
        electoral_vote_2016_dem bigint, popular_vote_2016_gop bigint, popular_vote_2016_dem bigint,
        popular_vote_2016_other bigint, popular_vote_2016_total bigint""",
    "map_features": """
        feature_no bigint, layer string, statepostal string, area_id string, area_name string,
        geom_type string, arcs array<array<bigint>>""",
    "desk_overrides": """
        override_id bigint, entered_at timestamp_ntz, kind string, statepostal string, raceid bigint,
        target_name string, new_value string""",
}

# Partitioning used wherever the results tables are stored. A wire poll is one response covering all states.
RESULT_PARTITIONS = {"state_results": BY_STATE_AND_POLL, "wire_results": BY_POLL}


def is_archive(spark: SparkSession, data_dir: str, name: str) -> bool:
    return name in RESULT_PARTITIONS and Folder(spark, data_dir).holds(f"{name}/rows")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    if is_archive(spark, data_dir, name):
        return _open_archive_table(spark, data_dir, name).read()
    if name.endswith("_lookup") and Folder(spark, data_dir).holds(name):
        return StoredTable(spark, f"{data_dir}/{name}", SCHEMAS[name]).read()
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def write_lookup_if_changed(df: DataFrame, data_dir: str, name: str) -> None:
    """Overwrite the named lookup table with `df`, skipping the write if the contents are unchanged."""
    StoredTable(
        df.sparkSession, f"{data_dir}/{name}", SCHEMAS[name]
    ).replace_if_changed(df)


def read_table_stream(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the table as a file stream.

    If an archive replaces rows that were already read, the stream can't retract them; it also emits the replacements.
    """
    # The schema is taken from a batch read so that a wrong path fails instead of waiting forever.
    reader = create_file_stream_reader(
        spark, read_table(spark, data_dir, name).schema, files_per_batch
    )
    if is_archive(spark, data_dir, name):
        return _open_archive_table(spark, data_dir, name).follow(reader)
    if Folder(spark, data_dir).holds(f"{name}.parquet/_spark_metadata"):
        return reader.parquet(f"{data_dir}/{name}.parquet")
    # Unless another stream writes the table, it may be a single file, which can only be streamed via a glob pattern.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def _open_archive_table(
    spark: SparkSession, data_dir: str, name: str
) -> PartitionedTable:
    return PartitionedTable(
        spark, f"{data_dir}/{name}/rows", SCHEMAS[name], RESULT_PARTITIONS[name]
    )


def create_file_stream_reader(
    spark: SparkSession, schema: StructType | str, files_per_batch: int | None
) -> DataStreamReader:
    # By default, Spark skips files modified more than a week before the newest file.
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def get_latest_fetch_time(df: DataFrame) -> datetime | None:
    """Return the latest `fetched_at`, or None if there are no rows."""
    return df.agg(F.max("fetched_at")).first()[0]


def filter_latest_fetches(df: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Return the rows from the latest fetch in each group, such as each state's feed."""
    return rows_of(
        df, df.groupBy(*group_keys).agg(F.max("fetched_at").alias("fetched_at"))
    )


def rows_of(df: DataFrame, fetches: DataFrame) -> DataFrame:
    """Semi-join `df` to `fetches` on all columns of `fetches`, which must include `fetched_at`.

    The earliest fetch time is also pushed down to the scan as a filter, so older files are skipped.
    """
    fetches = checkpoint_to_storage(fetches)
    n_bytes, min_fetched_at = fetches.agg(
        estimated_size_agg(fetches), F.min("fetched_at")
    ).first()
    recent_rows = df.filter(F.col("fetched_at") >= timestamp_literal(min_fetched_at))
    return recent_rows.join(
        broadcast_if_small(fetches, n_bytes), fetches.columns, "left_semi"
    )


def get_default_run_time(df: DataFrame) -> datetime:
    """Return the time used in output file names: the latest fetch, so reruns reuse the names, or now if empty."""
    return get_latest_fetch_time(df) or datetime.now(UTC).replace(tzinfo=None)

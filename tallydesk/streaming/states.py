"""Streaming jobs for the states' result lines and raw files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydesk.functions.numbers import zero_if_null, readable_count
from tallydesk.operators.materialize import checkpoint_to_storage
from tallydesk.session import resolve_output_dir
from tallydesk.sinks.tables import BY_STATE, PartitionedTable, StoredTable
from tallydesk.sources import downloads
from tallydesk.sources.counties import read_counties
from tallydesk.sources.state_feed import COUNTY
from tallydesk.sources.tables import build_string_schema
from tallydesk.streaming.runner import (
    CATCH_UP,
    Pace,
    await_all,
    run_stateful,
    start_batches,
)

_COUNTY_CANDIDATE_KEY = [*COUNTY, "office_id", "district", "cand_order"]
_PRECINCT_CANDIDATE_KEY = [*_COUNTY_CANDIDATE_KEY, "precinct_id"]
_TOTAL_SCHEMA = (
    f"{build_string_schema(_COUNTY_CANDIDATE_KEY)}, votes bigint, n_precincts bigint"
)

_FILE_SCHEMA = "file_name string, file_id bigint, fetched_at timestamp_ntz, n_good bigint, n_bad bigint, votes bigint"
_QUARANTINE_SCHEMA = (
    "file_id bigint, file_name string, reason string, line_no bigint, content string"
)


def stream_county_totals(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Incrementally aggregate precinct lines into county totals for every office.

    Each precinct's latest parseable count is used, even if later downloads omit it. Each batch applies its
    count deltas to the totals, so a correction can lower them.
    """
    output_dir = resolve_output_dir(spark, out_dir, "stream_county_totals")
    latest_counts = (
        pace.read(spark, data_dir, "state_results")
        .withColumn("votes", readable_count(F.col("votecount")))
        .filter((F.col("feed") == "precinct") & F.col("votes").isNotNull())
        .groupBy(*_PRECINCT_CANDIDATE_KEY)
        .agg(F.max(F.struct("fetched_at", "line_no", "votes"))["votes"].alias("votes"))
    )
    counts_table = PartitionedTable(
        spark,
        f"{output_dir}/counts",
        latest_counts.schema,
        BY_STATE,
        _PRECINCT_CANDIDATE_KEY,
    )
    totals_table = PartitionedTable(
        spark, f"{output_dir}/totals", _TOTAL_SCHEMA, BY_STATE, _COUNTY_CANDIDATE_KEY
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Compare keys as structs to make the join null-safe.
        stored_counts = counts_table.read(
            batch_id, like=batch_df.select(*_PRECINCT_CANDIDATE_KEY)
        )
        previous_counts = stored_counts.select(
            F.struct(*_PRECINCT_CANDIDATE_KEY).alias("key"),
            F.col("votes").alias("former"),
        )
        changed_counts = batch_df.join(
            previous_counts, F.struct(*_PRECINCT_CANDIDATE_KEY) == F.col("key"), "left"
        ).drop("key")
        changed_counts = checkpoint_to_storage(
            changed_counts.filter(~F.col("votes").eqNullSafe(F.col("former")))
        )
        deltas = changed_counts.select(
            *_COUNTY_CANDIDATE_KEY,
            (F.col("votes") - zero_if_null("former")).alias("votes"),
            F.col("former").isNull().cast("bigint").alias("n_precincts"),
        )
        totals_table.merge(deltas, batch_id, votes=F.sum, n_precincts=F.sum)
        counts_table.upsert(changed_counts, batch_id)

    run_stateful(latest_counts, output_dir, pace, process_batch)
    enriched_totals = totals_table.read().join(
        read_counties(spark, data_dir), COUNTY, "left"
    )
    return enriched_totals.select(
        *_COUNTY_CANDIDATE_KEY, "county_name", "votes", "n_precincts"
    )


def stream_file_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Ingest result files as they arrive, storing the typed rows of each file's latest valid download in `lines`.

    A download that is too short or has a malformed first line never overwrites existing data. It is written to
    `quarantine`, as are malformed lines from valid downloads. Returns each file's current download with its totals.
    """
    output_dir = resolve_output_dir(spark, out_dir, "stream_file_ingest")
    has_bad_first_line = downloads.first_line_field_count() != len(
        downloads.RESULT_FILE_FIELDS
    )
    downloads_stream = (
        pace.read(spark, data_dir, "feed_files")
        .filter(F.col("kind") == "results")
        .withColumn(
            "reason",
            F.when(downloads.is_short_download(), "too short").when(
                has_bad_first_line, "bad first line"
            ),
        )
    )
    files_table = StoredTable(spark, f"{output_dir}/files", _FILE_SCHEMA, ["file_name"])
    line_schema = (
        downloads.parse_result_downloads(downloads_stream).drop("bad_line").schema
    )
    lines_table = StoredTable(spark, f"{output_dir}/lines", line_schema, ["file_name"])
    quarantine_table = StoredTable(
        spark, f"{output_dir}/quarantine", _QUARANTINE_SCHEMA
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        valid_downloads = batch_df.filter(F.col("reason").isNull())
        parsed_lines = downloads.parse_result_downloads(valid_downloads)
        is_valid_line = F.col("bad_line").isNull()
        invalid_lines = parsed_lines.filter(~is_valid_line).withColumns(
            {"reason": F.lit("bad line"), "content": F.col("bad_line")}
        )
        invalid_downloads = batch_df.filter(F.col("reason").isNotNull()).withColumn(
            "content", downloads.latin1_text()
        )
        quarantine_table.upsert(
            invalid_lines.unionByName(invalid_downloads, allowMissingColumns=True),
            batch_id,
        )

        download_cols = ["file_name", "file_id", "fetched_at"]
        combined_downloads = valid_downloads.select(
            *download_cols, F.lit(True).alias("is_new")
        ).unionByName(
            files_table.read(before=batch_id).select(*download_cols),
            allowMissingColumns=True,
        )
        newer_downloads = checkpoint_to_storage(
            downloads.get_latest_per_file(combined_downloads).filter("is_new")
        )
        parsed_lines = downloads.parse_result_downloads(
            valid_downloads.join(newer_downloads, "file_id", "left_semi")
        )
        lines_table.upsert(parsed_lines.filter(is_valid_line), batch_id)
        file_stats = parsed_lines.groupBy("file_id").agg(
            F.count_if(is_valid_line).alias("n_good"),
            F.count("bad_line").alias("n_bad"),
            zero_if_null(F.sum("votecount")).alias("votes"),
        )
        files_table.upsert(newer_downloads.join(file_stats, "file_id"), batch_id)

    await_all(start_batches(downloads_stream, output_dir, pace, process_batch))
    return files_table.read()

"""Raw downloads (`feed_files`): one row per file fetch, with the file's bytes in `payload`."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydesk.operators.ranking import last_per_key
from tallydesk.sources.state_feed import SHORT_DOWNLOAD_BYTES, cast_numeric_columns
from tallydesk.sources.tables import (
    LOOKUP_FIELDS,
    RESULT_FIELDS,
    create_file_stream_reader,
    read_table,
)

RESULT_FILE_FIELDS = ("statepostal", *RESULT_FIELDS)

# Field names for each kind of `;`-delimited file.
DELIMITED_FIELDS = {"results": RESULT_FILE_FIELDS, **LOOKUP_FIELDS}


def read_downloads(spark: SparkSession, data_dir: str, *kinds: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_files").filter(F.col("kind").isin(*kinds))


def read_folder(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    """Recursively read the files in a folder as downloads of the given kind."""
    return _to_downloads(
        spark.read.load(folder, "binaryFile", recursiveFileLookup=True), kind
    )


def stream_folder(
    spark: SparkSession, folder: str, kind: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream files as they arrive. This is the streaming equivalent of `read_folder`."""
    reader = create_file_stream_reader(
        spark,
        "path string, modificationTime timestamp, length long, content binary",
        files_per_batch,
    )
    return _to_downloads(
        reader.load(folder, "binaryFile", recursiveFileLookup=True), kind
    )


def _to_downloads(files: DataFrame, kind: str) -> DataFrame:
    """Convert files to downloads. `fetched_at` is the modification time; `file_id` hashes the path and that time."""
    modified_micros = F.unix_micros("modificationTime")
    return files.select(
        F.xxhash64("path", modified_micros).alias("file_id"),
        F.col("path").alias("file_name"),
        F.lit(kind).alias("kind"),
        F.lit(None).cast("string").alias("statepostal"),
        F.timestamp_add(
            "MICROSECOND", modified_micros, F.expr("TIMESTAMP_NTZ '1970-01-01'")
        ).alias("fetched_at"),
        F.col("content").alias("payload"),
    )


def get_latest_per_file(downloads: DataFrame) -> DataFrame:
    return last_per_key(downloads, ["file_name"], "fetched_at", "file_id")


def n_bytes() -> Column:
    return F.zeroifnull(F.octet_length("payload")).cast("bigint")


def is_short_download() -> Column:
    return n_bytes() <= SHORT_DOWNLOAD_BYTES


def latin1_text() -> Column:
    return F.decode("payload", "ISO-8859-1")


def utf8_text() -> Column:
    """Decode the payload as UTF-8, substituting the replacement character for invalid bytes."""
    return F.make_valid_utf8(F.col("payload").cast("string"))


def split_fields(line: Column) -> Column:
    """Split a line into fields. Quotes are literal data in these files, so every `;` is a delimiter."""
    return F.split(line, ";")


def first_line_field_count() -> Column:
    return F.size(split_fields(F.substring_index(latin1_text(), "\n", 1)))


def explode_text_lines(downloads: DataFrame, text: Column) -> DataFrame:
    """Explode each download into one row per non-empty `line`. Empty lines still count toward `line_no`."""
    lines = F.split(F.replace(text, F.lit("\r\n"), F.lit("\n")), "\n")
    metadata_columns = [name for name in downloads.columns if name != "payload"]
    return (
        downloads.select(
            *metadata_columns, F.posexplode(lines).alias("line_no", "line")
        )
        .filter(F.col("line") != "")
        .withColumn("line_no", F.col("line_no").cast("bigint") + 1)
    )


def parse_result_lines(lines: DataFrame) -> DataFrame:
    """Parse each result file `line` into typed columns. Lines with the wrong field count are kept in `bad_line`."""
    lines = lines.withColumn("fields", split_fields(F.col("line")))
    is_valid = F.size("fields") == len(RESULT_FILE_FIELDS)
    field_columns = {
        name: F.when(is_valid, F.nullif(F.get("fields", index), F.lit("")))
        for index, name in enumerate(RESULT_FILE_FIELDS)
    }
    parsed = lines.withColumns(
        {**field_columns, "bad_line": F.when(~is_valid, F.col("line"))}
    )
    return cast_numeric_columns(parsed.drop("line", "fields"))


def parse_result_downloads(downloads: DataFrame) -> DataFrame:
    return parse_result_lines(
        explode_text_lines(
            downloads.select("file_id", "file_name", "payload"), latin1_text()
        )
    )

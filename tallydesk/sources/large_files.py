"""Read Latin-1 text files of any size in parallel by input split, preserving their original line numbers.

Spark's text source assigns each line to the split in which it starts. A task can only number lines within its own
split, so the lines are checkpointed, and a prefix sum over the per-split line counts gives each split's offset.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallydesk.operators.materialize import broadcast_if_small, checkpoint_to_storage

_RANGE_KEY = ["file_id", "range_start"]


def read_numbered_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read each non-empty `line` of the files at or under the paths, with its `file_id`, `file_name` and `line_no`.

    Matches `downloads.explode_text_lines` on whole files: lines end in LF or CRLF, and empty lines are counted.
    The only differences are that a leading byte order mark is dropped and a compressed file is decompressed, by one task.
    """
    path = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
    # The text source preserves the raw bytes regardless of encoding.
    lines = checkpoint_to_storage(
        spark.read.text(list(paths), lineSep="\n", recursiveFileLookup=True).select(
            F.xxhash64(path, F.unix_micros("_metadata.file_modification_time")).alias(
                "file_id"
            ),
            F.col("_metadata.file_block_start").alias("range_start"),
            path.alias("file_name"),
            "_metadata.file_size",
            F.monotonically_increasing_id().alias("serial"),
            F.col("value").cast("binary").alias("bytes"),
        )
    )
    file_window = Window.partitionBy("file_id")
    n_preceding_lines = F.sum("n_lines").over(
        file_window.orderBy("range_start")
    ) - F.col("n_lines")
    lacks_trailing_newline = (
        F.sum("n_bytes").over(file_window) == F.col("file_size") + 1
    )
    splits = (
        lines.groupBy(*_RANGE_KEY, "file_size")
        .agg(
            F.expr("count(*) AS n_lines"),
            F.expr("min(serial) AS first"),
            F.expr("sum(length(bytes) + 1) AS n_bytes"),
        )
        .select(
            *_RANGE_KEY,
            (n_preceding_lines + 1 - F.col("first")).alias("shift"),
            F.when(lacks_trailing_newline, F.sum("n_lines").over(file_window)).alias(
                "open_line"
            ),
        )
    )
    line_no = F.col("serial") + F.col("shift")
    content = F.decode("bytes", "ISO-8859-1")
    line = F.when(line_no == F.col("open_line"), content).otherwise(
        F.regexp_replace(content, r"\r\z", "")
    )
    numbered = lines.join(broadcast_if_small(splits), _RANGE_KEY)
    return numbered.select(
        "file_id", "file_name", line_no.alias("line_no"), line.alias("line")
    ).filter("line != ''")

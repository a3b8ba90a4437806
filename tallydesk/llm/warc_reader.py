"""Read WARC files of any size in parallel by verifying the chain of record boundaries.

A task that starts mid-file cannot distinguish a record from a payload that looks like one. Each task therefore
only lists the candidate records in its byte range, along with their successors' offsets. The real records are
those reachable from the start of the file. Pointer jumping finds them in a logarithmic number of steps: first
within each range, then across ranges by joining on offsets. Payloads are never shuffled.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydesk.llm.streams import map_rows
from tallydesk.llm.warc_format import (
    BufferedRangeReader,
    candidates,
    decode_records,
    resolve_uri,
)
from tallydesk.operators.materialize import checkpoint_to_storage, prepare_for_skew_join

_BYTES_PER_TASK = 64 << 20
_RANGE_SCHEMA = "file string, file_size bigint, start bigint, end bigint"
_SCAN_SCHEMA = f"{_RANGE_SCHEMA}, offsets array<bigint>, successors array<bigint>, exits array<bigint>"
# Maps output columns to the WARC header fields they are read from.
_HEADER_FIELDS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "date": "warc-date",
    "url": "warc-target-uri",
    "page_id": "warc-page-id",
    "stated_digest": "warc-payload-digest",
    "refers_to": "warc-refers-to",
}
_RECORD_SCHEMA = f"file string, offset bigint, length bigint, {' string, '.join(_HEADER_FIELDS)} string, payload binary"


def read_warc(
    spark: SparkSession,
    path: str,
    *,
    range_bytes: int = 4 << 20,
    allow_damage: bool = False,
) -> DataFrame:
    """Read the records of all `.warc` and `.warc.gz` files under `path`. An empty directory produces no rows.

    Each row has the record's `file`, `offset` and `length`, the main header fields (null if absent) and the
    `payload`, unmodified except that HTTP headers are stripped. A truncated or corrupt file fails the read
    unless `allow_damage` is set, in which case the records before the corruption are returned.
    """
    listing = spark.read.load(
        path, "binaryFile", pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    files = checkpoint_to_storage(
        listing.selectExpr("path AS file", "length AS file_size").filter(
            "file_size > 0"
        )
    )
    max_file_bytes, total_bytes = files.agg(
        F.zeroifnull(F.max("file_size")), F.zeroifnull(F.sum("file_size"))
    ).first()
    n_tasks = max(
        spark.sparkContext.defaultParallelism, math.ceil(total_bytes / _BYTES_PER_TASK)
    )
    ranges = files.selectExpr(
        "*", f"explode(sequence(0L, file_size - 1, {range_bytes}L)) AS start"
    ).withColumn("end", F.least(F.col("start") + range_bytes, "file_size"))
    scanned = checkpoint_to_storage(
        map_rows(ranges.repartition(n_tasks), _scan_ranges, _SCAN_SCHEMA)
    )

    entries = _entries(
        files, scanned, n_hops=math.ceil(max_file_bytes / range_bytes) - 1
    )
    reachable = scanned.join(
        entries.withColumn("start", F.expr(f"entry - entry % {range_bytes}")),
        ["file", "start"],
    )
    read_ranges = reachable.select(
        "file", "file_size", "end", "entry", "offsets", "successors"
    ).repartition(n_tasks)
    records = map_rows(
        read_ranges, partial(_read_chains, allow_damage=allow_damage), _RECORD_SCHEMA
    )
    return records.withColumn("page_id", F.col("page_id").try_cast("bigint"))


def resolve_revisits(records: DataFrame, **exprs: Column) -> DataFrame:
    """Return one row per response or revisit with `page_id`, `url`, `record_type` and, for revisits, `original_page_id`.

    The named `exprs`, such as the payload, are evaluated on the original response that stores the payload.
    They are null if that response is missing from `records`.
    """
    is_revisit = F.col("record_type") == "revisit"
    captures = checkpoint_to_storage(
        records.filter("record_type IN ('response', 'revisit')").select(
            "page_id",
            "url",
            "record_type",
            F.when(is_revisit, F.col("refers_to"))
            .otherwise(F.col("record_id"))
            .alias("holder"),
            F.struct(
                "page_id", *[expr.alias(name) for name, expr in exprs.items()]
            ).alias("own"),
        )
    )
    originals = (
        captures.filter(~is_revisit).groupBy("holder").agg(F.min("own").alias("held"))
    )
    return captures.join(prepare_for_skew_join(originals), "holder", "left").select(
        "page_id",
        "url",
        "record_type",
        F.when(is_revisit, F.col("held.page_id")).alias("original_page_id"),
        *[f"held.{name}" for name in exprs],
    )


def payload_digest(payload: Column | str) -> Column:
    """Return the payload's SHA-1 digest in uppercase Base32, as used in WARC headers."""
    hex_groups = F.regexp_extract_all(F.sha1(payload), F.lit(".{10}"), 0)
    digits = F.array_join(
        F.transform(hex_groups, lambda group: F.lpad(F.conv(group, 16, 32), 8, "0")), ""
    )
    return F.translate(
        digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    )


def _entries(files: DataFrame, scanned: DataFrame, n_hops: int) -> DataFrame:
    """Find the offsets at which each file's record chain enters a range. Each step doubles the hops covered."""
    reachable = files.selectExpr("file", "0L AS entry")
    hops = (
        scanned.selectExpr(
            "file",
            "file_size",
            "end",
            "inline(arrays_zip(offsets, exits)) AS (entry, exit)",
        )
        .filter("end <= exit AND exit < file_size")
        .select("file", "entry", "exit")
    )
    for step in range(max(n_hops, 0).bit_length()):
        if step == 0:
            hop_targets = (
                hops.selectExpr("file", "exit AS entry").union(reachable).distinct()
            )
            hops = checkpoint_to_storage(
                hops.join(hop_targets, ["file", "entry"], "left_semi")
            )
        else:
            next_hops = hops.selectExpr("file", "entry AS exit", "exit AS further")
            hops = checkpoint_to_storage(
                hops.join(next_hops, ["file", "exit"]).selectExpr(
                    "file", "entry", "further AS exit"
                )
            )
        reachable = checkpoint_to_storage(
            reachable.union(
                reachable.join(hops, ["file", "entry"]).select("file", "exit")
            )
        )
    return reachable


def _successor_indices(offsets: Sequence[int], successors: Sequence[int]) -> np.ndarray:
    """Return each candidate's successor index, or its own index if the successor is not a candidate in this range."""
    next_indices = np.searchsorted(offsets, successors)
    return np.where(
        np.take(offsets, next_indices, mode="clip") == successors,
        next_indices,
        np.arange(len(offsets)),
    )


def _scan_ranges(ranges: Iterator[tuple]) -> Iterator[tuple]:
    """List each range's candidate records and the offset at which each one's chain exits the range or breaks."""
    for uri, file_size, start, end in ranges:
        file_system, path = resolve_uri(uri)
        with file_system.open_input_file(path) as file:
            offsets, successors = (
                np.array([*candidates(file, start, end)], np.int64).reshape(-1, 2).T
            )
        jump = _successor_indices(offsets, successors)
        for _ in range(len(jump).bit_length()):
            jump = jump[jump]
        yield uri, file_size, start, end, offsets.tolist(), successors.tolist(), successors[
            jump
        ].tolist()


def _follow_chain(
    entry: int, offsets: list[int], successors: list[int]
) -> list[tuple[int, int]]:
    """Return (offset, successor) for each candidate reachable from `entry`."""
    if entry not in offsets:
        return []
    is_reachable = np.equal(offsets, entry)
    jump = _successor_indices(offsets, successors)
    for _ in range(len(jump).bit_length()):
        is_reachable[jump[is_reachable]] = True
        jump = jump[jump]
    return [(offsets[i], successors[i]) for i in np.flatnonzero(is_reachable)]


def _read_chains(ranges: Iterator[tuple], allow_damage: bool) -> Iterator[tuple]:
    for uri, file_size, end, entry, offsets, successors in ranges:
        chain = [
            (offset, successor)
            for offset, successor in _follow_chain(entry, offsets, successors)
            if successor <= file_size
        ]
        valid_end = chain[-1][1] if chain else entry
        if valid_end < end and not allow_damage:
            raise ValueError(f"{uri} has no sound record at byte {valid_end}")
        file_system, path = resolve_uri(uri)
        with file_system.open_input_file(path) as file:
            reader = BufferedRangeReader(file, entry, valid_end)
            for offset, successor in chain:
                try:
                    for fields, payload in decode_records(
                        reader.read(offset, successor - offset)
                    ):
                        yield uri, offset, successor - offset, *map(
                            fields.get, _HEADER_FIELDS.values()
                        ), payload
                except ValueError as error:
                    if not allow_damage:
                        raise ValueError(
                            f"{uri} has no sound record at byte {offset}"
                        ) from error

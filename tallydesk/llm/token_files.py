"""Write and read a corpus as Arrow files of fixed-length token sequences (see `token_format`).

Prefix sums over text lengths identify the first document of each file. The keys of those documents are the split
points used to range-partition the corpus. As a result, texts are tokenized once, token ids are shuffled once, and
no other intermediate data is stored.
"""

import uuid
from bisect import bisect_right
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydesk.llm.streams import map_rows
from tallydesk.llm.text import whole_text
from tallydesk.llm.token_format import (
    LAYOUT_FILE,
    TokenFileLayout,
    TokenDataset,
    file_name,
    write_token_file,
)
from tallydesk.llm.token_ids import EncodeFn, TokenIdEncoder, ids_to_binary
from tallydesk.operators.ordering import OrderedGroups
from tallydesk.sinks.files import open_folder

DOCUMENT_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"


def write_token_files(
    docs: DataFrame,
    path: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    *,
    token_ids: TokenIdEncoder | None = None,
    sequence_length: int = 2048,
    sequences_per_batch: int = 256,
    text_bytes_per_file: int = 32 << 20,
    max_files: int = 100_000,
) -> TokenFileLayout:
    """Tokenize each row's full text and write it to a new or empty folder, ordered by ascending integer id.

    A null or empty text produces only the end token, and a very long text can exceed the target file size. Null ids
    sort last, ties are broken by text hash, and duplicate rows are all written. Other columns are ignored, and empty
    input produces no token files. The target file size is raised if needed to stay within `max_files`, which bounds
    the data the driver collects and broadcasts (one short key per file).

    Staged files are renamed only after all tasks succeed, and the layout file is written last. Failed or retried
    tasks therefore leave no partial output, and the layout file marks the folder as complete.
    """
    spark = docs.sparkSession
    token_ids = token_ids or TokenIdEncoder()
    folder = open_folder(spark, path)
    if any(not name.startswith("_staging") for name in folder.names()):
        raise FileExistsError(f"{path} is not empty")
    layout = TokenFileLayout(token_ids.id_bytes, sequence_length, sequences_per_batch)
    rows = docs.select(
        F.col(id_column).cast("bigint").alias("doc_id"),
        whole_text(text_column).alias("text"),
    )
    keyed_df = rows.withColumn("key", _sort_key())
    splitters = _compute_split_keys(keyed_df, text_bytes_per_file, max_files)
    encode_and_assign = partial(
        _encode_and_assign_files,
        encode=token_ids.in_tasks(spark),
        splitters=spark.sparkContext.broadcast(splitters),
    )
    encoded_df = keyed_df.mapInArrow(
        encode_and_assign, "doc_id bigint, key binary, ids binary, file int"
    )
    sorted_df = encoded_df.repartitionById(
        len(splitters) + 1, "file"
    ).sortWithinPartitions("file", "key")

    with folder.staging() as staging, ThreadPoolExecutor(
        folder.concurrent_moves
    ) as pool:
        folder.create(staging)
        write_partition = partial(
            _write_files, folder=f"{folder.uri}/{staging}", layout=layout
        )
        staged_files_df = map_rows(
            sorted_df.select("file", "doc_id", "ids"),
            write_partition,
            "file int, name string, n_tokens bigint",
        )
        files = sorted(staged_files_df.collect())
        list(
            pool.map(
                folder.move,
                [f"{staging}/{file.name}" for file in files],
                map(file_name, range(len(files))),
            )
        )
        layout = replace(layout, tokens_by_file=[file.n_tokens for file in files])
        folder.write_bytes(f"{staging}/{LAYOUT_FILE}", layout.to_json())
        folder.move(f"{staging}/{LAYOUT_FILE}", LAYOUT_FILE)
    return layout


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per document with `doc_id`, `start` (global token offset), `n_tokens` and 32-bit `ids`."""
    folder = open_folder(spark, path)
    n_files = len(
        TokenFileLayout.from_json(folder.read_bytes(LAYOUT_FILE)).tokens_by_file
    )
    file_indices_df = spark.range(n_files, numPartitions=max(1, n_files))
    return file_indices_df.mapInArrow(
        partial(_read_files, folder=folder.uri), DOCUMENT_SCHEMA
    )


def _sort_key() -> Column:
    """Build a binary sort key for the write order. It is unique per row, so duplicates can be split across files."""
    unsigned_id = F.zeroifnull("doc_id").bitwiseXOR(F.lit(-(2**63)))
    key_parts = (unsigned_id, F.xxhash64("text"), F.monotonically_increasing_id())
    hex_parts = [F.lpad(F.hex(part), 16, "0") for part in key_parts]
    return F.unhex(
        F.concat(F.when(F.col("doc_id").isNull(), "01").otherwise("00"), *hex_parts)
    )


def _compute_split_keys(
    keyed_df: DataFrame, bytes_per_file: int, max_files: int
) -> list[bytes]:
    """Return the sorted partition boundaries: the starting key of every file after the first."""
    sizes_df = keyed_df.selectExpr("key", "octet_length(text) + 1L AS size")
    ordered_sizes = OrderedGroups.by_range(sizes_df, [], ["key"])
    total_bytes = ordered_sizes.rows.agg(F.zeroifnull(F.sum("size"))).first()[0]
    target_bytes = max(bytes_per_file, -(-total_bytes // max_files))
    spans_df = ordered_sizes.with_running_total("end", F.col("size")).rows
    boundaries_df = spans_df.filter(
        f"end > size AND pmod(size - end, {target_bytes}L) < size"
    )
    return sorted(bytes(key) for (key,) in boundaries_df.select("key").collect())


def _encode_and_assign_files(
    batches: Iterator[pa.RecordBatch], encode: EncodeFn, splitters: Broadcast
) -> Iterator[pa.RecordBatch]:
    for batch in encode(batches):
        file_indices = [
            bisect_right(splitters.value, key) for key in batch["key"].to_pylist()
        ]
        yield batch.append_column("file", pa.array(file_indices, pa.int32()))


def _write_files(
    rows: Iterator[tuple], folder: str, layout: TokenFileLayout
) -> Iterator[tuple[int, str, int]]:
    for file_index, file_rows in groupby(rows, itemgetter(0)):
        temp_name = uuid.uuid4().hex
        yield file_index, temp_name, write_token_file(
            f"{folder}/{temp_name}", map(itemgetter(1, 2), file_rows), layout
        )


def _read_files(
    numbers: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    dataset = TokenDataset(folder)
    for file_index in (index for batch in numbers for index in batch["id"].to_pylist()):
        for doc_ids, offsets, ids in dataset.documents(file_index):
            packed_ids = ids_to_binary(
                ids.astype("<u4", copy=False), offsets - offsets[0]
            )
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "start": offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": packed_ids,
                }
            )

"""Write ordered rows as named documents.

Regardless of size, a document has an index, `<name>.index.json`, that records `n_rows` and lists its `parts` in read
order, as paths relative to the index. Part files are written by separate tasks and are content-addressed and
immutable. The index is replaced last and atomically, so readers see either the complete old or new version.
"""

import gzip
import json
import posixpath
import uuid
from collections.abc import Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field, replace
from functools import cache, reduce
from itertools import groupby
from operator import itemgetter, xor
from typing import Any, Self
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from tallydesk.functions.codes import row_hash
from tallydesk.operators.materialize import create_empty_df
from tallydesk.session import ROWS_PER_FILE, get_shuffle_partitions
from tallydesk.sinks.files import Folder, open_folder

INDEX_SUFFIX = ".index.json"

Index = dict[str, Any]


@dataclass(frozen=True)
class FileFormat:
    source: str
    extension: str
    options: Mapping[str, str] = field(default_factory=dict)
    is_compressed: bool = False

    def compressed(self) -> Self:
        return replace(self, is_compressed=True)

    def file_name(self, stem: str) -> str:
        return f"{stem}.{self.extension}{'.gz' if self.is_compressed else ''}"


_LOSSLESS_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
_LOSSLESS_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    **_LOSSLESS_TIMESTAMP_OPTIONS,
}

TEXT = FileFormat("text", "txt")
JSON = FileFormat(
    "json", "json", {"ignoreNullFields": "false", **_LOSSLESS_TIMESTAMP_OPTIONS}
)
CSV = FileFormat("csv", "csv", _LOSSLESS_CSV_OPTIONS)
SEMICOLON_CSV = FileFormat("csv", "csv", {**_LOSSLESS_CSV_OPTIONS, "sep": ";"})


def document_name(*segments: Column | str) -> Column:
    """Build a document name by joining literal strings and columns with underscores.

    Column values are percent-encoded to prevent path traversal.
    """
    encoded = [
        (
            F.lit(segment)
            if isinstance(segment, str)
            else F.replace(F.url_encode(segment), F.lit("*"), F.lit("%2A"))
        )
        for segment in segments
    ]
    return F.concat_ws("_", *encoded)


def write_documents(
    rows: DataFrame,
    path: str,
    file_format: FileFormat,
    *,
    name: Column,
    position: Column | str,
    columns: Sequence[Column | str],
) -> None:
    """Write the `columns` of each row to the document identified by `name`, ordered by `position`.

    Positions are 1-based within each document. Writes overwrite an existing document and are idempotent.
    Other files in the directory are not modified. A name may include a subdirectory prefix.
    """
    positioned_df = rows.withColumn(
        "_position", F.col(position) if isinstance(position, str) else position
    )
    part = part_number(rows.sparkSession, F.col("_position"))
    folder = open_folder(rows.sparkSession, path)
    write_indexes(
        folder,
        write_parts(
            positioned_df,
            folder,
            "parts",
            file_format,
            name,
            part,
            ["_position"],
            columns,
        ),
    )


def write_empty_document(
    spark: SparkSession,
    path: str,
    file_format: FileFormat,
    name: str,
    columns: Sequence[str],
) -> None:
    """Write a document with no rows. Its single part file contains only the header, if the format has one."""
    header = (
        file_format.options.get("sep", ",").join(columns) + "\n"
        if "header" in file_format.options
        else ""
    )
    folder = open_folder(spark, path)
    part = file_format.file_name(f"parts/{name}-000001-empty")
    folder.create("parts")
    folder.write_bytes(
        part,
        (
            gzip.compress(header.encode())
            if file_format.is_compressed
            else header.encode()
        ),
    )
    write_indexes(folder, {name: {"n_rows": 0, "checksum": "0", "parts": [part]}})


def content_hash(schema: StructType) -> Column:
    """Hash a row for its document's `checksum`. Empty strings hash as null, since CSV can't distinguish them."""
    return row_hash(
        f"nullif(`{f.name}`, '')" if f.dataType == StringType() else f"`{f.name}`"
        for f in schema
    )


def part_number(spark: SparkSession, position: Column) -> Column:
    return F.floor((position - 1) / ROWS_PER_FILE.of(spark)) + 1


def write_parts(
    rows: DataFrame,
    folder: Folder,
    subfolder: str,
    file_format: FileFormat,
    name: Column,
    part: Column,
    order: Sequence[str],
    columns: Sequence[Column | str],
    *,
    distinct: bool = False,
) -> dict[str, Index]:
    """Write each document's part files to `subfolder`, and return the indexes to be written under `folder`.

    With `distinct`, rows are deduplicated without an additional shuffle.
    """
    sort_keys = {f"_order_{i}": F.col(column) for i, column in enumerate(order)}
    keyed_df = rows.select(
        *columns,
        *[key.alias(alias) for alias, key in sort_keys.items()],
        F.concat_ws("-", name, part).alias("_file"),
        F.xxhash64(name, part).alias("_task"),
    )
    row_checksum = content_hash(StructType(keyed_df.schema.fields[: len(columns)]))
    file_window = Window.partitionBy("_task", "_file")
    # Encode each part's index metadata in the name of its staged partition directory.
    partition_value = F.concat_ws(
        "-",
        F.lower(F.hex(F.bit_xor(F.xxhash64("_content", *sort_keys)).over(file_window))),
        F.hex(F.bit_xor("_content").over(file_window)),
        F.count("*").over(file_window),
        "_file",
    )
    repartitioned_df = keyed_df.repartition(
        get_shuffle_partitions(rows.sparkSession), "_task"
    )
    sorted_df = (
        (repartitioned_df.distinct() if distinct else repartitioned_df)
        .withColumn("_content", row_checksum)
        .withColumn("_file", partition_value)
        .sortWithinPartitions("_file", *map(F.asc_nulls_last, sort_keys))
        .drop("_task", "_content", *sort_keys)
    )
    ensure_dir = cache(folder.create)
    with folder.staging() as staging:

        def commit_part(partition_dir: str) -> tuple[str, int, str, int, int]:
            digest, checksum, n_rows, stem = unquote(
                partition_dir.removeprefix("_file=")
            ).split("-", 3)
            document, part_no = stem.rsplit("-", 1)
            parent_dir, basename = posixpath.split(document)
            target = f"{subfolder}/{file_format.file_name(f'{basename}-{part_no:0>6}-{digest}')}"
            (file,) = folder.names(f"{staging}/{partition_dir}")
            ensure_dir(posixpath.join(parent_dir, subfolder))
            folder.move(
                f"{staging}/{partition_dir}/{file}", posixpath.join(parent_dir, target)
            )
            return document, int(part_no), target, int(n_rows), int(checksum, 16)

        sorted_df.write.partitionBy("_file").options(
            **folder.write_options, **file_format.options
        ).save(
            f"{folder.path}/{staging}",
            file_format.source,
            compression="gzip" if file_format.is_compressed else "none",
            maxRecordsPerFile=0,
        )
        with ThreadPoolExecutor(folder.concurrent_moves) as pool:
            committed_parts = sorted(
                pool.map(
                    commit_part,
                    [
                        entry
                        for entry in folder.names(staging)
                        if entry.startswith("_file=")
                    ],
                )
            )

    indexes = {}
    for document, parts in groupby(committed_parts, itemgetter(0)):
        _, _, targets, counts, checksums = zip(*parts)
        indexes[document] = {
            "n_rows": sum(counts),
            "checksum": f"{reduce(xor, checksums):X}",
            "parts": list(targets),
        }
    return indexes


def write_indexes(folder: Folder, indexes: Mapping[str, Index]) -> None:
    """Write each document's index with its own atomic rename."""
    with folder.staging() as staging, ThreadPoolExecutor(
        folder.concurrent_moves
    ) as pool:

        def commit_index(document: str) -> None:
            staged_path = f"{staging}/{quote(document, safe='%+')}"
            folder.write_bytes(
                staged_path, json.dumps(indexes[document], indent=1).encode()
            )
            folder.move(staged_path, document + INDEX_SUFFIX)

        folder.create(staging)
        list(pool.map(commit_index, indexes))


def read_index(folder: Folder, document: str) -> Index | None:
    """Return the document's index, or None if it is missing or malformed."""
    try:
        return (
            json.loads(folder.read_bytes(name))
            if folder.holds(name := document + INDEX_SUFFIX)
            else None
        )
    except ValueError:
        return None


def read_documents(
    spark: SparkSession,
    path: str,
    file_format: FileFormat,
    schema: StructType,
    names: Iterable[str] | None = None,
    *,
    skip_damaged: bool = False,
) -> DataFrame:
    """Read the named documents (by default, all in the directory), adding each row's source `document` as a column.

    A missing or corrupt part file fails the read, unless `skip_damaged` is set to ignore it.
    """
    folder = open_folder(spark, path)
    if names is None:
        names = [
            name.removesuffix(INDEX_SUFFIX)
            for name in folder.names()
            if name.endswith(INDEX_SUFFIX)
        ]
    indexes = filter(None, (read_index(folder, name) for name in names))
    indexed_parts = [part for index in indexes for part in index["parts"]]
    part_paths = [
        f"{folder.path}/{part}"
        for part in indexed_parts
        if not skip_damaged or folder.holds(part)
    ]
    if not part_paths:
        return create_empty_df(
            spark, StructType(list(schema)).add("document", "string")
        )
    df = _load(spark, part_paths, file_format, schema, ignoreCorruptFiles=skip_damaged)
    # Spark re-encodes percent signs in the file name it reports, so undo the double encoding.
    file_name = F.replace("_metadata.file_name", F.lit("%25"), F.lit("%"))
    return df.withColumn("document", F.regexp_replace(file_name, r"-\d+-[^-]+\z", ""))


def read_parts(
    spark: SparkSession,
    folder: Folder,
    parts: Sequence[str],
    file_format: FileFormat,
    schema: StructType,
) -> DataFrame:
    """Read the given part files losslessly, preserving the distinction between empty strings and nulls.

    Lists the directory once to avoid a Spark listing task per path. A missing or corrupt file fails the read.
    """
    if not parts:
        return create_empty_df(spark, schema)
    if missing := set(parts) - set(folder.names()):
        raise FileNotFoundError(
            f"{folder.path} lacks {len(missing)} listed parts, such as {min(missing)}"
        )
    # Names are percent-encoded, so they contain no glob metacharacters.
    parts_glob = "{" + ",".join(parts) + "}"
    # CSV quotes empty strings but not nulls. Spark distinguishes them if `nullValue` matches no real value.
    options = {
        "pathGlobFilter": parts_glob,
        "mode": "FAILFAST",
        "nullValue": uuid.uuid4().hex,
    }
    return _load(spark, [folder.path], file_format, schema, **options)


def _load(
    spark: SparkSession,
    paths: list[str],
    file_format: FileFormat,
    schema: StructType,
    **options: str | bool,
) -> DataFrame:
    multi_line = file_format.source == "csv"
    return spark.read.load(
        paths,
        file_format.source,
        schema,
        multiLine=multi_line,
        **file_format.options,
        **options,
    )

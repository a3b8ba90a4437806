"""Write ordered fragments to a single file of any size, such as a JSON array, without loading it into one task.

Tasks concatenate and compress slices of the fragments into blocks. A prefix sum over the block sizes gives each
block's offset, and tasks then write the blocks in parallel. On storage without random-access writes, each file's
blocks are streamed sequentially instead. Every file is read back and verified before it is atomically renamed.

Writing returns the files' *segments*: byte ranges with their checksums. Readers don't require them, but they allow
a file to be verified and read in parallel, even if it is compressed.
"""

from concurrent.futures import ThreadPoolExecutor
from functools import partial
from posixpath import dirname

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from tallydesk.operators.materialize import checkpoint_to_storage
from tallydesk.session import ROWS_PER_SLICE, get_shuffle_partitions
from tallydesk.sinks import splicing
from tallydesk.sinks.files import Folder, open_folder
from tallydesk.sinks.splicing import Framing

# One JSON value per line. Line feeds in strings are escaped, so no value can contain the separator.
JSON_ARRAY_FRAMING = Framing(",\n")

SEGMENT_SCHEMA = """
    name string, offset bigint, n_bytes bigint, crc bigint, file_bytes bigint, n_before bigint, n_fragments bigint"""


def write_single_files(
    frames: DataFrame, fragments: DataFrame, path: str, framing: Framing
) -> DataFrame:
    """Write each `document` in `frames` as its `head`, followed by its fragments' `text` and its `tail`.

    Fragments are ordered by `section`, then `position`; both are numeric and may have gaps. Each document is written
    under all of its `names`, in order, overwriting existing files. Returns the segments of each `document`, with
    `name` set to the last of its names.
    """
    spark = frames.sparkSession
    folder = open_folder(spark, path)
    n_partitions = get_shuffle_partitions(spark)
    blocks = checkpoint_to_storage(
        fragments.withColumn(
            "slice", F.expr(f"position div {ROWS_PER_SLICE.of(spark)}")
        )
        .repartition(n_partitions, "document", "section", "slice")
        .sortWithinPartitions("document", "section", "position", "text")
        .select("document", "section", "slice", F.make_valid_utf8("text"))
        .mapInArrow(
            partial(splicing.make_blocks, framing=framing),
            from_arrow_schema(splicing.BLOCK_ARROW_SCHEMA),
        )
    )
    block_metadata = blocks.withColumns(
        {"n_bytes": F.length("content"), "crc": F.crc32("content")}
    ).drop("content")
    by_document = frames.groupBy("document").cogroup(block_metadata.groupBy("document"))
    layout_fn = partial(splicing.lay_out, framing=framing)
    segments = checkpoint_to_storage(
        by_document.applyInArrow(
            layout_fn, from_arrow_schema(splicing.SEGMENT_ARROW_SCHEMA)
        )
    )
    segment_columns = StructType.fromDDL(SEGMENT_SCHEMA).names
    file_segments = segments.select("*", F.posexplode("names").alias("turn", "name"))
    commit_groups = file_segments.groupBy("turn").agg(F.collect_set("name")).collect()

    with folder.staging() as staging_dir, ThreadPoolExecutor(
        folder.concurrent_moves
    ) as pool:
        for subfolder in {
            dirname(name) for _, names in commit_groups for name in names
        }:
            folder.create(subfolder)
            folder.create(f"{staging_dir}/{subfolder}")
        with_content = file_segments.join(
            blocks.select("document", "block", "content"), ["document", "block"], "left"
        )
        _place(
            with_content.select(
                "name", "offset", F.coalesce("glue", "content").alias("content")
            ),
            folder,
            staging_dir,
        )
        if (
            corrupt := with_integrity_check(
                file_segments.select(segment_columns), f"{folder.path}/{staging_dir}"
            )
            .where("NOT is_sound")
            .collect()
        ):
            raise OSError(
                f"{corrupt[0].name} does not read back as it was written, so no file in {path} was replaced"
            )
        for _, names in sorted(commit_groups):
            list(
                pool.map(lambda name: folder.move(f"{staging_dir}/{name}", name), names)
            )
    return segments.withColumn("name", F.element_at("names", -1)).select(
        "document", *segment_columns
    )


def with_integrity_check(segments: DataFrame, path: str) -> DataFrame:
    """Add `is_sound`: true if the segment's file exists, has the expected size, and the segment's checksum matches."""
    check_fn = partial(
        splicing.check_segments, folder=open_folder(segments.sparkSession, path).uri
    )
    return _repartition_segments(segments).mapInArrow(
        check_fn, StructType(list(segments.schema)).add("is_sound", "boolean")
    )


def read_fragments(segments: DataFrame, path: str, framing: Framing) -> DataFrame:
    """Explode each segment into one row per fragment, adding the `text` from the file and a 1-based `fragment_no`.

    The read fails if a file does not pass the integrity check.
    """
    read_fn = partial(
        splicing.read_segments,
        folder=open_folder(segments.sparkSession, path).uri,
        framing=framing,
    )
    schema = (
        StructType(list(segments.schema))
        .add("fragment_no", "long")
        .add("text", "string")
    )
    return _repartition_segments(segments.where("n_fragments > 0")).mapInArrow(
        read_fn, schema
    )


def _repartition_segments(segments: DataFrame) -> DataFrame:
    return segments.repartition(
        get_shuffle_partitions(segments.sparkSession), "name", "offset"
    )


def _place(segments: DataFrame, folder: Folder, staging_dir: str) -> None:
    """Write segments to the staging directory. The blocks are checkpointed, so task retries are idempotent."""
    if folder.writes_in_place:
        repartitioned = _repartition_segments(segments)
        write_fn = splicing.write_in_place
    else:
        repartitioned = segments.repartition("name").sortWithinPartitions(
            "name", "offset"
        )
        write_fn = splicing.write_in_order
    repartitioned.mapInArrow(
        partial(write_fn, folder=f"{folder.uri}/{staging_dir}"), "name string"
    ).collect()

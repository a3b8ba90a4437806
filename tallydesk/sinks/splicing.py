"""Executor-side functions for writing and reading a single file in parallel (see `single_files`).

A file is a sequence of *segments*: blocks of fragments, plus the header, separators and footer around them. In a
compressed file, each segment is deflated independently and ends on a byte boundary, so the segments form a single
gzip member that any browser can read. The member's checksum is computed by combining the segment checksums.
"""

import os
import re
import struct
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs

from tallydesk.session import ship_module_to_executors

ship_module_to_executors(__name__)

BLOCK_ARROW_SCHEMA = pa.schema(
    {
        "document": pa.string(),
        "block": pa.list_(pa.int64()),
        **dict.fromkeys(["n_fragments", "plain_bytes", "plain_crc"], pa.int64()),
        "content": pa.binary(),
    }
)
SEGMENT_ARROW_SCHEMA = pa.schema(
    {
        "document": pa.string(),
        "names": pa.list_(pa.string()),
        "block": pa.list_(pa.int64()),
        "glue": pa.binary(),
        **dict.fromkeys(
            ["offset", "n_bytes", "crc", "file_bytes", "n_before", "n_fragments"],
            pa.int64(),
        ),
    }
)

_BLOCK_BYTES = 4 << 20
# A gzip header with no file name or timestamp (RFC 1952), and the CRC-32 polynomial in reversed bit order.
_GZIP_HEADER = b"\x1f\x8b\x08\x00\x00\x00\x00\x00\x00\xff"
_CRC_POLYNOMIAL = 0xEDB88320


@dataclass(frozen=True)
class Framing:
    """Separator, encoding and compression settings for fragments. Fragments must not contain the `separator`."""

    separator: str
    encoding: str = "utf-8"
    is_compressed: bool = False

    def encode(self, text: str) -> bytes:
        return text.encode(self.encoding)

    def store(self, uncompressed: bytes, flush_mode: int = zlib.Z_SYNC_FLUSH) -> bytes:
        if not self.is_compressed:
            return uncompressed
        compressor = zlib.compressobj(wbits=-zlib.MAX_WBITS)
        return compressor.compress(uncompressed) + compressor.flush(flush_mode)

    def load(self, content: bytes) -> str:
        uncompressed = (
            zlib.decompressobj(-zlib.MAX_WBITS).decompress(content)
            if self.is_compressed
            else content
        )
        return uncompressed.decode(self.encoding)


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop URI to an Arrow file system and path."""
    if uri.startswith(("file:", "/")):
        return fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(quote(re.sub(r"^s3[an]:", "s3:", uri), safe="/:@"))


def crc32_combine(crc1: int, crc2: int, len2: int) -> int:
    """Return the CRC-32 of two concatenated byte strings, computed as crc1 * x^(8 * len2) + crc2 over GF(2)."""
    power = 1 << 23  # x^8
    while len2:
        if len2 & 1:
            crc1 = _gf2_multiply(crc1, power)
        power = _gf2_multiply(power, power)
        len2 = len2 >> 1
    return crc1 ^ crc2


def make_blocks(
    batches: Iterable[pa.RecordBatch], framing: Framing
) -> Iterator[pa.RecordBatch]:
    """Group sorted (document, section, slice, text) rows into blocks of bounded size."""
    for (document, *slice_key), rows in groupby(_rows(batches), itemgetter(0, 1, 2)):
        for index, fragments in enumerate(
            _chunk_fragments(framing.encode(row[3]) for row in rows)
        ):
            uncompressed = framing.encode(framing.separator).join(fragments)
            block = (
                document,
                [*slice_key, index],
                len(fragments),
                len(uncompressed),
                zlib.crc32(uncompressed),
                framing.store(uncompressed),
            )
            yield pa.record_batch([[value] for value in block], BLOCK_ARROW_SCHEMA)


def lay_out(frames: pa.Table, blocks: pa.Table, framing: Framing) -> pa.Table:
    """Compute a document's segment layout from its single `frames` row and its block sizes and checksums."""
    (frame,), segments = frames.to_pylist(), []
    offset = n_before = uncompressed_size = uncompressed_crc = 0

    def add_segment(segment: dict) -> None:
        nonlocal offset, n_before, uncompressed_size, uncompressed_crc
        segments.append({**segment, "offset": offset, "n_before": n_before})
        offset, n_before = (
            offset + segment["n_bytes"],
            n_before + segment["n_fragments"],
        )
        uncompressed_crc = crc32_combine(
            uncompressed_crc, segment["plain_crc"], segment["plain_bytes"]
        )
        uncompressed_size += segment["plain_bytes"]

    def add_framing_segment(uncompressed: bytes, content: bytes) -> None:
        stored = {"glue": content, "n_bytes": len(content), "crc": zlib.crc32(content)}
        add_segment(
            {
                **stored,
                "n_fragments": 0,
                "plain_bytes": len(uncompressed),
                "plain_crc": zlib.crc32(uncompressed),
            }
        )

    header, separator, footer = map(
        framing.encode, (frame["head"], framing.separator, frame["tail"])
    )
    add_framing_segment(
        header, (_GZIP_HEADER if framing.is_compressed else b"") + framing.store(header)
    )
    for index, block in enumerate(sorted(blocks.to_pylist(), key=itemgetter("block"))):
        if index:
            add_framing_segment(separator, framing.store(separator))
        add_segment(block)
    gzip_trailer = struct.pack(
        "<II",
        zlib.crc32(footer, uncompressed_crc),
        (uncompressed_size + len(footer)) % 2**32,
    )
    add_framing_segment(
        footer,
        framing.store(footer, zlib.Z_FINISH)
        + (gzip_trailer if framing.is_compressed else b""),
    )
    file_metadata = {
        "document": frame["document"],
        "names": frame["names"],
        "file_bytes": offset,
    }
    return pa.Table.from_pylist(
        [segment | file_metadata for segment in segments], SEGMENT_ARROW_SCHEMA
    )


def write_in_place(
    batches: Iterable[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    """Write (name, offset, content) rows to files on a mounted disk, concurrently with other tasks."""
    _, path = resolve_filesystem(folder)
    for name, offset, content in _rows(batches):
        with open(
            os.open(f"{path}/{name}", os.O_WRONLY | os.O_CREAT, 0o666), "wb"
        ) as file:
            file.seek(offset)
            file.write(content)
    yield from ()


def write_in_order(
    batches: Iterable[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    """Stream sorted (name, offset, content) rows to files on storage that only supports sequential writes."""
    file_system, path = resolve_filesystem(folder)
    for name, segments in groupby(_rows(batches), itemgetter(0)):
        with file_system.open_output_stream(f"{path}/{name}", compression=None) as file:
            for *_, content in segments:
                file.write(content)
    yield from ()


def check_segments(
    batches: Iterable[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        is_valid = [_read(folder, segment) is not None for segment in batch.to_pylist()]
        yield batch.append_column("is_sound", pa.array(is_valid, pa.bool_()))


def read_segments(
    batches: Iterable[pa.RecordBatch], folder: str, framing: Framing
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_index, segment in enumerate(batch.to_pylist()):
            if (content := _read(folder, segment)) is None:
                raise OSError(f"{folder}/{segment['name']} is not what was written")
            texts = framing.load(content).split(framing.separator)
            fragment_numbers = pa.array(
                range(segment["n_before"] + 1, segment["n_before"] + 1 + len(texts))
            )
            repeated = batch.take([row_index] * len(texts))
            yield repeated.append_column("fragment_no", fragment_numbers).append_column(
                "text", pa.array(texts)
            )


def _read(folder: str, segment: dict) -> bytes | None:
    """Read a segment's bytes. Return None if the file is missing, or on a file size or checksum mismatch."""
    file_system, path = resolve_filesystem(folder)
    try:
        with file_system.open_input_file(f"{path}/{segment['name']}") as file:
            if file.size() != segment["file_bytes"]:
                return None
            content = file.read_at(segment["n_bytes"], segment["offset"])
    except FileNotFoundError:
        return None
    return content if zlib.crc32(content) == segment["crc"] else None


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*[column.to_pylist() for column in batch.columns])


def _chunk_fragments(fragments: Iterable[bytes]) -> Iterator[list[bytes]]:
    block, size = [], 0
    for fragment in fragments:
        block.append(fragment)
        size += len(fragment)
        if size >= _BLOCK_BYTES:
            yield block
            block, size = [], 0
    if block:
        yield block


def _gf2_multiply(a: int, b: int) -> int:
    """Multiply two polynomials over GF(2), modulo the CRC-32 polynomial."""
    product = 0
    for bit in reversed(range(32)):
        if a >> bit & 1:
            product ^= b
        b = b >> 1 ^ (_CRC_POLYNOMIAL if b & 1 else 0)
    return product

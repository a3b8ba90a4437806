"""Encode and decode WARC files (ISO 28500), either uncompressed or with one gzip member per record."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_MAGIC, _GZIP_MAGIC = b"WARC/1.", b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = zlib.MAX_WBITS | 16
_MAX_HEADER_BYTES = 1 << 24
_READ_CHUNK_BYTES = 4096
_HEADER_LINES_PATTERN = re.compile(
    rb"WARC/1\.\d\r\n(?:(?:[\w-]++:|[ \t])[^\r\n]*+\r\n)*+"
)
_UNSAFE_HEADER_CHARS = re.compile(r"[\x00-\x20\x7f]")


class BufferedRangeReader:
    """Random-access file reader that buffers one byte range in memory."""

    def __init__(self, file: pa.NativeFile, start: int, end: int):
        self._file, self._start = file, start
        self._held = file.read_at(end - start, start)

    def read(self, offset: int, n_bytes: int) -> bytes:
        buffer_offset = offset - self._start
        if 0 <= buffer_offset and buffer_offset + n_bytes <= len(self._held):
            return self._held[buffer_offset : buffer_offset + n_bytes]
        return self._file.read_at(n_bytes, offset)


def resolve_uri(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop URI to an Arrow file system and path."""
    if uri.startswith(("file:", "/")):
        return fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(quote(re.sub(r"^s3[an]:", "s3:", uri), safe="/:@"))


def sha1_base32(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def encode_record(
    fields: Mapping[str, object], block: bytes, gzip_level: int | None
) -> bytes:
    """Serialize one record, omitting None fields and escaping values to prevent header injection."""
    lines = [
        f"{name}: {_UNSAFE_HEADER_CHARS.sub(lambda match: quote(match[0]), str(value))}"
        for name, value in {**fields, "Content-Length": len(block)}.items()
        if value is not None
    ]
    record = _BLANK_LINE.join(["\r\n".join(["WARC/1.1", *lines]).encode(), block, b""])
    return (
        record if gzip_level is None else zlib.compress(record, gzip_level, _GZIP_WBITS)
    )


def decode_records(raw_bytes: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields (keyed by lowercase name) and payload. The input is usually one record."""
    content = (
        zlib.decompress(raw_bytes, _GZIP_WBITS)
        if raw_bytes.startswith(_GZIP_MAGIC)
        else raw_bytes
    )
    offset = 0
    while offset < len(content):
        fields, start, end = _parse_header(content, offset) or ({}, 0, 0)
        if not fields or not content.startswith(_BLANK_LINE, end):
            raise ValueError("a record doesn't end where its header says")
        block = content[start:end]
        offset = end + len(_BLANK_LINE)
        is_http = fields.get("content-type", "").startswith("application/http")
        yield fields, block.partition(_BLANK_LINE)[2] if is_http else block


def candidates(file: pa.NativeFile, start: int, end: int) -> Iterator[tuple[int, int]]:
    """Yield the offset of each candidate record in the byte range, along with its successor's offset."""
    is_compressed = file.read_at(len(_GZIP_MAGIC), 0) == _GZIP_MAGIC
    magic, find_successor = (
        (_GZIP_MAGIC, _find_gzip_member_end)
        if is_compressed
        else (_MAGIC, _find_record_end)
    )
    window = BufferedRangeReader(file, start, end + _READ_CHUNK_BYTES)
    for match in re.finditer(
        re.escape(magic), window.read(start, end - start + len(magic) - 1)
    ):
        if successor := find_successor(window, start + match.start()):
            yield start + match.start(), successor


def _parse_header(
    content: bytes, offset: int = 0
) -> tuple[dict[str, str], int, int] | None:
    """Parse the header at `offset` into (fields, block start, block end), or return None if it is invalid."""
    header_match = _HEADER_LINES_PATTERN.match(content, offset)
    if not header_match or not content.startswith(b"\r\n", header_match.end()):
        return None
    pairs = (
        line.partition(":")
        for line in header_match[0].decode(errors="replace").split("\r\n")[1:-1]
    )
    fields = {name.lower(): value.strip(" \t") for name, _, value in pairs}
    if not re.fullmatch("[0-9]{1,18}", fields.get("content-length", "")):
        return None
    return (
        fields,
        header_match.end() + 2,
        header_match.end() + 2 + int(fields["content-length"]),
    )


def _find_record_end(window: BufferedRangeReader, offset: int) -> int | None:
    n_bytes = _READ_CHUNK_BYTES
    while n_bytes <= _MAX_HEADER_BYTES:
        prefix = window.read(offset, n_bytes)
        if header := _parse_header(prefix):
            return offset + header[2] + len(_BLANK_LINE)
        header_match = _HEADER_LINES_PATTERN.match(prefix)
        if (
            len(prefix) < n_bytes
            or not header_match
            or prefix.find(b"\n", header_match.end()) >= 0
        ):
            break
        n_bytes *= 16
    return None


def _find_gzip_member_end(window: BufferedRangeReader, offset: int) -> int | None:
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    prefix = b""
    while not decompressor.eof:
        chunk = window.read(offset, _READ_CHUNK_BYTES)
        try:
            prefix += decompressor.decompress(chunk)[: len(_MAGIC) - len(prefix)]
        except zlib.error:
            return None
        if not chunk or not _MAGIC.startswith(prefix):
            return None
        offset += len(chunk)
    return offset - len(decompressor.unused_data)

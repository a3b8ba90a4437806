"""Write web pages to WARC files, deduplicating identical payloads."""

import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime
from functools import partial
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallydesk.llm.frames import nulls_last_key
from tallydesk.llm.streams import map_rows
from tallydesk.llm.warc_format import (
    REVISIT_PROFILE,
    encode_record,
    resolve_uri,
    sha1_base32,
)
from tallydesk.operators.materialize import broadcast_if_small
from tallydesk.sinks.files import open_folder

_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def write_warc(
    pages: DataFrame,
    path: str,
    id_column: str = "page_id",
    url_column: str = "url",
    payload_column: str = "html",
    *,
    min_revisit_bytes: int = 0,
    gzip_level: int | None = 1,
    captured_at: datetime | None = None,
) -> None:
    """Write one WARC record per row to a new or empty directory, with one file per task.

    Among rows with identical payloads of at least `min_revisit_bytes`, the row with the smallest id is written
    as a response and the rest as revisits of it. Null ids sort last, ties are broken by URL hash, and duplicate
    rows produce duplicate records. The id is stored in `WARC-Page-ID`. A null payload is written as empty and a
    null URL as `about:blank`. Other columns are ignored, and empty input produces an empty directory.

    Files are staged and only renamed once all tasks succeed, so failed or retried tasks leave no partial output.
    Set `gzip_level` to None to disable compression.
    """
    folder = open_folder(pages.sparkSession, path)
    if any(not name.startswith("_") for name in folder.names()):
        raise FileExistsError(f"{path} is not empty")
    hashed_pages = pages.select(
        nulls_last_key(F.col(id_column).cast("bigint"), F.xxhash64(url_column)).alias(
            "page"
        ),
        F.make_valid_utf8(F.coalesce(url_column, F.lit("about:blank"))).alias("url"),
        F.coalesce(F.col(payload_column).cast("binary"), F.lit(b"")).alias("payload"),
    ).withColumn("digest", F.unhex(F.sha2("payload", 256)))
    originals = (
        hashed_pages.filter(F.length("payload") >= min_revisit_bytes)
        .select("digest", F.struct("page", "url").alias("original"))
        .groupBy("digest")
        .agg(F.min("original").alias("original"), F.count("*").alias("n_pages"))
        .filter("n_pages > 1")
    )
    is_revisit = F.col("original.page") != F.col("page")
    records = hashed_pages.join(broadcast_if_small(originals), "digest", "left").select(
        "page.value",
        "url",
        "payload",
        _record_id(F.col("page")).alias("record_id"),
        F.when(is_revisit, _record_id(F.col("original.page"))).alias("original_id"),
        F.col("original.url").alias("original_url"),
    )

    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    with folder.staging() as staging_dir, ThreadPoolExecutor(
        folder.concurrent_moves
    ) as pool:
        folder.create(staging_dir)
        write_partition = partial(
            _write_file,
            folder=f"{folder.uri}/{staging_dir}",
            date=date,
            gzip_level=gzip_level,
        )
        staged_paths = [
            f"{staging_dir}/{name}"
            for (name,) in map_rows(records, write_partition, "name string").collect()
        ]
        extension = "warc" if gzip_level is None else "warc.gz"
        list(
            pool.map(
                folder.move,
                staged_paths,
                [f"pages-{i:06d}.{extension}" for i in range(len(staged_paths))],
            )
        )


def _record_id(page: Column) -> Column:
    """Derive a deterministic record id from the content, so a revisit can reference a record written by another task."""
    return F.md5(F.concat(page.cast("string").cast("binary"), "digest"))


def _write_file(
    records: Iterator[tuple], folder: str, date: str, gzip_level: int | None
) -> Iterator[tuple[str]]:
    if (first_record := next(records, None)) is None:
        return
    name = uuid.uuid4().hex
    file_system, path = resolve_uri(f"{folder}/{name}")
    warcinfo_fields = {
        **_common_fields("warcinfo", name, date),
        "Content-Type": "application/warc-fields",
    }
    with file_system.open_output_stream(
        path, compression=None, buffer_size=1 << 20
    ) as file:
        file.write(
            encode_record(
                warcinfo_fields,
                b"software: tallydesk\r\nformat: WARC File Format 1.1\r\n",
                gzip_level,
            )
        )
        for record in chain([first_record], records):
            file.write(encode_record(*_build_page_record(date, *record), gzip_level))
    yield (name,)


def _build_page_record(
    date: str,
    page_id: int | None,
    url: str,
    payload: bytes,
    record_id: str,
    original_id: str | None,
    original_url: str,
) -> tuple[dict[str, object], bytes]:
    fields = {
        **_common_fields("revisit" if original_id else "response", record_id, date),
        "WARC-Target-URI": url,
        "WARC-Page-ID": page_id,
        "WARC-Payload-Digest": f"sha1:{sha1_base32(payload)}",
        "Content-Type": "application/http;msgtype=response",
    }
    if not original_id:
        return fields, _HTTP_HEADER_TEMPLATE % len(payload) + payload
    revisit_fields = {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": _format_urn(original_id),
        "WARC-Refers-To-Target-URI": original_url,
        "WARC-Refers-To-Date": date,
    }
    return fields | revisit_fields, _HTTP_HEADER_TEMPLATE % len(payload)


def _common_fields(record_type: str, record_id: str, date: str) -> dict[str, object]:
    return {
        "WARC-Type": record_type,
        "WARC-Record-ID": _format_urn(record_id),
        "WARC-Date": date,
    }


def _format_urn(hex_digits: str) -> str:
    return f"<{uuid.UUID(hex_digits, version=3).urn}>"

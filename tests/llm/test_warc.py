"""WARC reader and writer tests. All pages are synthetic, as are the fake records embedded in some of them."""

import base64
import gzip
import hashlib

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from tallydesk.llm import jobs
from tallydesk.llm.warc_format import encode_record, sha1_base32
from tallydesk.llm.warc_reader import payload_digest, read_warc, resolve_revisits
from tallydesk.llm.warc_writer import write_warc
from tests.llm.samples import (
    to_multiset,
    run_reference_query,
    prose,
    table,
    with_colliding_columns,
)

PAGE_SCHEMA = "page_id bigint, url string, html string"


def resource(page_id, payload, gzip_level=None):
    return encode_record(
        {"WARC-Type": "resource", "WARC-Page-ID": page_id}, payload, gzip_level
    )


def test_ignores_records_embedded_in_payloads_regardless_of_split_boundaries(
    spark, out
):
    # An embedded record whose Content-Length makes it end exactly where the enclosing record ends.
    end_aligned = resource(-1, b"tail")[:-4]
    embedded = b"".join(
        resource(-2, prose(30, i).encode(), level)
        for level in (None, 6)
        for i in range(6)
    )
    payloads = [
        b"",
        b"WARC/1.0\r\n" * 50,
        embedded,
        end_aligned,
        b"WARC/1.1\r\nContent-Length: 99999999\r\n\r\n",
        embedded,
    ]
    out.mkdir()
    expected = []
    # Gzip level 0 stores data uncompressed, so embedded gzip members appear verbatim in the file.
    for name, level in (("with space.warc", None), ("stored.warc.gz", 0)):
        content = b""
        for page_id, payload in enumerate(payloads):
            expected.append((name, len(content), page_id, payload))
            content += resource(page_id, payload, level)
        (out / name).write_bytes(content)
    (out / "empty.warc").touch()

    for range_bytes in (397, 1 << 20):
        actual = read_warc(spark, str(out), range_bytes=range_bytes).collect()
        assert to_multiset(
            (row.file.split("/")[-1], row.offset, row.page_id, row.payload)
            for row in actual
        ) == to_multiset(expected)


@pytest.mark.parametrize("gzip_level", [None, 1])
def test_edge_case_pages_round_trip(strained, out, gzip_level):
    fake_record = resource(-1, b"x").decode()
    long_url = "http://example.org/" + "u" * 9000
    rows = [
        (7, "http://example.org/a\r\nWARC-Type: x", fake_record),
        (3, None, fake_record),
        (None, long_url, fake_record),
    ]
    rows += [
        (1, "e", None),
        (2, "e", ""),
        (4, "long", prose(100_000)),
        (5, "é", "😀\r\n\r\n"),
        (5, "é", "😀\r\n\r\n"),
    ]
    pages_df = with_colliding_columns(table(strained, rows, PAGE_SCHEMA))
    write_warc(pages_df, str(out), gzip_level=gzip_level)

    records_df = read_warc(strained, str(out))
    columns = {
        "payload": F.col("payload"),
        "digest": payload_digest("payload"),
        "stated": F.col("stated_digest"),
    }
    actual = resolve_revisits(records_df, **columns).collect()
    original_page_ids = {7: 3, None: 3, 2: 1}
    assert to_multiset(
        (row.page_id, row.payload, row.original_page_id) for row in actual
    ) == to_multiset(
        (page_id, (html or "").encode(), original_page_ids.get(page_id))
        for page_id, _, html in rows
    )
    assert all(
        row.stated == f"sha1:{row.digest}" == f"sha1:{sha1_base32(row.payload)}"
        for row in actual
    )
    assert {
        "about:blank",
        "é",
        long_url,
        "http://example.org/a%0D%0AWARC-Type:%20x",
    } < {row.url for row in actual}

    content = b"".join(file.read_bytes() for file in sorted(out.iterdir()))
    assert (gzip.decompress(content) if gzip_level else content).count(
        fake_record.encode()
    ) == 1
    with pytest.raises(FileExistsError):
        write_warc(pages_df, str(out))


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, out):
    rows = [(1, "u", "abc"), (2, "u", "abc"), (3, "u", "abcd"), (4, "u", "abcd")]
    write_warc(table(spark, rows, PAGE_SCHEMA), str(out), min_revisit_bytes=4)
    assert to_multiset(
        read_warc(spark, str(out)).filter("record_type = 'revisit'").select("page_id")
    ) == to_multiset([(4,)])


def test_truncated_file_raises_unless_allow_damage_is_set(spark, out):
    out.mkdir()
    for name, level in (("cut.warc", None), ("cut.warc.gz", 1)):
        (out / name).write_bytes(
            b"".join(resource(i, prose(50, i).encode(), level) for i in range(3))[:-20]
        )
    assert to_multiset(
        read_warc(spark, str(out), allow_damage=True).select("page_id")
    ) == to_multiset([(0,), (1,)] * 2)
    with pytest.raises(PythonException, match="no sound record"):
        read_warc(spark, str(out)).collect()


def test_archive_pages_matches_reference_sql(spark, sample_dir):
    assert to_multiset(
        jobs.archive_pages(spark, str(sample_dir))
    ) == run_reference_query(jobs.ARCHIVE_PAGES_SQL, sample_dir, "pages")


def read_records_sequentially(path):
    """Yield each record's headers and content block in file order, without searching for record boundaries."""
    with (gzip.open if path.suffix == ".gz" else open)(path, "rb") as stream:
        while version := stream.readline():
            assert version.startswith(b"WARC/1.")
            headers = dict(
                line.decode().rstrip("\r\n").split(": ", 1)
                for line in iter(stream.readline, b"\r\n")
            )
            yield headers, stream.read(int(headers["Content-Length"]))
            assert stream.read(4) == b"\r\n\r\n"


def test_archive_pages_matches_sequential_read(spark, sample_dir, out):
    actual_df = jobs.archive_pages(spark, str(sample_dir), out_dir=str(out))
    records = [
        record
        for path in (out / "archive_pages").glob("*.warc*")
        for record in read_records_sequentially(path)
    ]
    captures = [
        (headers, block) for headers, block in records if "WARC-Page-ID" in headers
    ]
    by_record_id = {
        headers["WARC-Record-ID"]: (headers, block) for headers, block in captures
    }
    html_by_id = {
        page["page_id"]: page["html"] or ""
        for page in pq.read_table(sample_dir / "pages.parquet").to_pylist()
    }

    expected = []
    for headers, _ in captures:
        original_headers, block = by_record_id[
            headers.get("WARC-Refers-To", headers["WARC-Record-ID"])
        ]
        page_id = int(headers["WARC-Page-ID"])
        payload = block.partition(b"\r\n\r\n")[2]
        assert payload == html_by_id[page_id].encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        original_page_id = (
            None
            if original_headers is headers
            else int(original_headers["WARC-Page-ID"])
        )
        expected.append(
            (page_id, len(payload), digest, headers["WARC-Type"], original_page_id)
        )
    assert to_multiset(actual_df) == to_multiset(expected) and len(expected) == len(
        html_by_id
    )

"""Tests for single files that multiple tasks write and read in parallel."""

import gzip
import json
import math
import random
import zlib

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PythonException

from tallydesk.plans import ingest, maps, publishing
from tallydesk.sinks import splicing
from tallydesk.sinks.files import MountedFolder
from tallydesk.sinks.single_files import (
    read_fragments,
    with_integrity_check,
    write_single_files,
)
from tallydesk.sources import downloads
from tallydesk.sources.large_files import read_numbered_lines
from tests.building import SAMPLE_RESULT_FILE, snapshot_file_stats, line, record, values

GZIP_FRAMING = splicing.Framing(",\n", is_compressed=True)


def read_first_gzip_member(path):
    """Parse the file as JSON like a client that reads only the first gzip member, verifying its CRC and length."""
    decompressor = zlib.decompressobj(wbits=31)
    content = decompressor.decompress(path.read_bytes())
    assert decompressor.eof and not decompressor.unused_data
    return json.loads(
        content, parse_constant=lambda name: pytest.fail(f"{name} is not JSON")
    )


@given(st.binary(), st.binary(), st.integers(1, 70_000))
def test_crc32_combine_matches_crc_of_concatenated_bytes(first, second, n_repeats):
    second *= n_repeats
    assert splicing.crc32_combine(
        zlib.crc32(first), zlib.crc32(second), len(second)
    ) == zlib.crc32(first + second)


@pytest.mark.parametrize("in_place", [True, False])
def test_blocks_concatenate_into_one_gzip_member_with_one_json_array(
    strained, out, monkeypatch, in_place
):
    monkeypatch.setattr(MountedFolder, "writes_in_place", in_place)
    frames = strained.sql(
        "SELECT explode(array('full', 'empty')) AS document, '[' AS head, ']' AS tail"
    )
    frames = frames.selectExpr("*", "array('old/' || document, document) AS names")
    fragments = strained.range(200).selectExpr(
        "'full' AS document",
        "id div 150 AS section",
        "id % 150 * 3 - 40 AS position",
        """'"é' || id || '"' AS text""",
    )
    segments = write_single_files(
        frames, fragments.repartition(3), str(out), GZIP_FRAMING
    )
    assert (
        read_first_gzip_member(out / "full")
        == read_first_gzip_member(out / "old/full")
        == [f"é{n}" for n in range(200)]
    )
    assert read_first_gzip_member(out / "empty") == [] and sorted(
        path.name for path in out.iterdir()
    ) == ["empty", "full", "old"]
    assert max(values(segments, "n_fragments")) <= 16
    actual_df = read_fragments(segments, str(out), GZIP_FRAMING)
    assert values(actual_df, "fragment_no", "text") == [
        (n + 1, f'"é{n}"') for n in range(200)
    ]

    # Simulate file corruption.
    content = (out / "full").read_bytes()
    (out / "full").write_bytes(content[:100] + bytes(50) + content[150:])
    assert set(
        values(with_integrity_check(segments, str(out)).filter("NOT is_sound"), "name")
    ) == {"full"}
    with pytest.raises(PythonException, match="not what was written"):
        actual_df.collect()


def test_json_arrays_keep_file_names_and_are_rewritten_only_if_changed_or_corrupt(
    strained, landing, out
):
    def publish():
        return publishing.serve_json_arrays(strained, landing.path, out_dir=str(out))

    name = ' "Zoë",\n]\\ '
    landing.add(
        "wire_results",
        [record(n, name, n, votepct=math.nan) for n in range(60, 0, -1)] * 2,
    )
    landing.add(
        "state_results",
        [line(1, "Ada", "n/a", feed="school"), line(2, "Ben", 3, feed="county")],
    )
    county_df = publish().filter("product = 'wire_county_publish'")
    latest_dir = out / "serve_json_arrays/latest"
    versions_dir = out / "serve_json_arrays/versions"
    county_path = latest_dir / "wire_county_publish_QV.json.gz"
    summary_path = latest_dir / "local_results_summary_publish_QV.json.gz"
    assert set(latest_dir.iterdir()) == {county_path, summary_path}
    assert values(county_df, "element_no", "votecount", "candidate", "out_path") == [
        (n, n, name, str(county_path)) for n in range(1, 61)
    ]
    elements = read_first_gzip_member(county_path)
    assert [element["votecount"] for element in elements] == list(range(1, 61))
    assert {
        "first": None,
        "last": name,
        "level": "state",
        "votepct": None,
    }.items() < elements[0].items()
    assert "record_no" not in elements[0] and "version_at" not in elements[0]
    summary_rows = [
        (row["full_name"], row["votecount"], row["lastupdated"])
        for row in read_first_gzip_member(summary_path)
    ]
    assert summary_rows == [
        ("Ben", 3, "2020-11-04T02:00:00"),
        ("Ada", None, "2020-11-04T02:00:00"),
    ]
    first_version = versions_dir / "wire_county_publish_QV_20201104T020000.json.gz"
    assert first_version.read_bytes() == county_path.read_bytes()

    stats_before = snapshot_file_stats(latest_dir), snapshot_file_stats(versions_dir)
    landing.add(
        "wire_results", [record(1, "Rejected", 9, minute=1, unit_level="county")]
    )
    publish()
    assert (
        snapshot_file_stats(latest_dir),
        snapshot_file_stats(versions_dir),
    ) == stats_before

    original_bytes = summary_path.read_bytes()
    summary_path.write_bytes(gzip.compress(b"[]"))
    landing.add("wire_results", [record(1, "Ek", 9, minute=2)])
    publish()
    assert [row["last"] for row in read_first_gzip_member(county_path)] == [
        "Ek"
    ] and read_first_gzip_member(first_version) == elements
    assert (
        summary_path.read_bytes() == original_bytes
        and len(snapshot_file_stats(versions_dir)) == 3
    )


def test_state_geometry_collection_is_written_in_chunks_to_one_document(
    strained, landing, out
):
    base_feature = {"layer": "counties", "statepostal": "QV", "geom_type": "Polygon"}
    features = [
        {**base_feature, "feature_no": 99 - n, "area_id": str(n), "arcs": [[n, -1]]}
        for n in range(70)
    ]
    landing.add("map_features", features)
    geometries_df = maps.serve_map_collections(strained, landing.path, out_dir=str(out))
    (file,) = (out / "serve_map_collections").iterdir()
    collection = json.loads(file.read_text())
    common_fields = {
        "area_name": None,
        "geom_type": "Polygon",
        "dem_votes": None,
        "gop_votes": None,
    }
    geometries = [
        {"area_id": str(n), "arcs": [[n, -1]], **common_fields}
        for n in reversed(range(70))
    ]
    assert collection == {"type": "GeometryCollection", "geometries": geometries}
    assert values(geometries_df, "geometry_no", "area_id", "n_arcs") == [
        (n + 1, str(69 - n), 2) for n in range(70)
    ]


@pytest.mark.parametrize("range_bytes", [97, 1000])
def test_split_reads_of_large_files_preserve_line_numbers(spark, tmp_path, range_bytes):
    session = spark.newSession()
    rng = random.Random(range_bytes)
    session.conf.set("spark.sql.files.maxPartitionBytes", str(range_bytes))
    # Synthetic content: every kind of line ending, invalid UTF-8, and a line longer than a byte range.
    chunks = [
        b"\n",
        b"\r\n",
        b"\r",
        b"\r\r\n",
        b"\xe9\xff\x85",
        b'";',
        b"x" * 120,
        SAMPLE_RESULT_FILE,
    ]
    folder = tmp_path / "a +b%20"
    folder.mkdir()
    for name, ending in {"closed é.txt": b"\r\n", "open.txt": b"z\r"}.items():
        (folder / name).write_bytes(b"".join(rng.choices(chunks, k=60)) + ending)
    (folder / "empty.txt").touch()

    whole_files_df = downloads.read_folder(spark, str(folder), "results")
    lines_df = read_numbered_lines(session, [str(folder)])
    assert values(lines_df) == values(
        downloads.explode_text_lines(whole_files_df, downloads.latin1_text()),
        *lines_df.columns,
    )
    assert (
        lines_df.filter("file_name LIKE '%open.txt'")
        .selectExpr("spark_partition_id()")
        .distinct()
        .count()
        >= 2
    )
    parsed_df = ingest.read_result_files(session, "unused", files_dir=str(folder))
    assert values(parsed_df) == values(
        downloads.parse_result_downloads(whole_files_df), *parsed_df.columns
    )

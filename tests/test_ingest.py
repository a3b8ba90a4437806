"""Tests for raw file ingestion. Payloads are synthetic, and many are intentionally malformed."""

import json

from tallydesk.plans import ingest
from tallydesk.plans.desk import question_index
from tallydesk.sinks.tables import get_latest_snapshot_path
from tests.building import SAMPLE_RESULT_FILE, download, values


def read_latest_snapshot(spark, path):
    return spark.read.parquet(get_latest_snapshot_path(spark, str(path)))


def test_result_files_preserve_quotes_accents_and_line_numbers(spark, landing, out):
    landing.add(
        "feed_files",
        [download(1, "results", SAMPLE_RESULT_FILE), download(2, "results", None)],
    )
    lines_df = ingest.read_result_files(spark, landing.path, out_dir=str(out))
    assert values(
        lines_df,
        "line_no",
        "statepostal",
        "county_id_sos",
        "full_name",
        "votecount",
        "votes_office",
    ) == [
        (1, "QV", "07", ' Ana "Nita" Núñez', 120, None),
        (3, None, None, None, None, None),
        (4, '"QV', "07", ' Ana "Nita" Núñez', 120, None),
    ]
    assert values(
        read_latest_snapshot(spark, out / "read_result_files/lines"), "line_no"
    ) == [1, 4]
    assert values(
        read_latest_snapshot(spark, out / "read_result_files/quarantine"),
        "file_id",
        "line_no",
        "bad_line",
    ) == [(1, 3, "too;few")]


def test_directory_input_is_parsed_like_archived_files(spark, landing, tmp_path):
    for name, content in {
        "results/QV/local.txt": SAMPLE_RESULT_FILE,
        "wire/poll.json": b'[{"raceid": 7}]',
    }.items():
        (tmp_path / name).parent.mkdir(parents=True)
        (tmp_path / name).write_bytes(content)
    lines_df = ingest.read_result_files(
        spark, landing.path, files_dir=str(tmp_path / "results")
    )
    assert values(lines_df, "line_no") == [1, 3, 4]
    assert values(
        ingest.read_wire_files(spark, landing.path, files_dir=str(tmp_path / "wire")),
        "raceid",
    ) == [7]


def test_wire_reader_nulls_mistyped_values_and_quarantines_malformed_files(
    spark, landing, out
):
    parseable_records = [
        {
            "raceid": 1,
            "votecount": "n/a",
            "winner": 3,
            "votepct": {"a": 1},
            "fipscode": "01003",
            "last": 'Nú"ñez',
        },
        {
            "votecount": 12,
            "winner": True,
            "votepct": 1e-7,
            "electwon": 1.5,
            "note": [{}],
        },
    ]
    malformed = [
        None,
        b"",
        b'{"raceid": 1}',
        b'[{"raceid": 1}',
        b'[{"raceid": 1}] x',
        b"[{}, 5]",
        b"[{}, null]",
    ]
    malformed += [b'[{}, ""]', b"[[{}]]", b'["x", {}]']
    payloads = [json.dumps(parseable_records).encode(), b"[]", *malformed]
    landing.add(
        "feed_files",
        [
            download(file_id, "wire", payload)
            for file_id, payload in enumerate(payloads)
        ],
    )
    records_df = ingest.read_wire_files(spark, landing.path, out_dir=str(out))
    assert values(
        records_df,
        "record_no",
        "votecount",
        "winner",
        "votepct",
        "electwon",
        "fipscode",
        "last_name",
    ) == [
        (1, None, None, None, None, "01003", 'Nú"ñez'),
        (2, 12, True, 1e-7, None, None, None),
    ]
    assert values(
        read_latest_snapshot(spark, out / "read_wire_files/quarantine"), "file_id"
    ) == list(range(2, len(payloads)))


def test_malformed_county_line_does_not_affect_other_lines(spark, landing, out):
    payload = b'{"fips": "001", "county_name": "\xc3\x85re"}\r\n{"fips": "0\xc3\n\n[{}]\n{"fips": 5, "x": 1}'
    landing.add("feed_files", [download(1, "county", payload)])
    lines_df = ingest.read_county_files(spark, landing.path, out_dir=str(out))
    assert values(lines_df, "line_no", "well_formed", "county_name", "fips") == [
        (1, True, "Åre", "001"),
        (2, False, None, None),
        (4, False, None, None),
        (5, True, None, "5"),
    ]
    assert values(
        read_latest_snapshot(spark, out / "read_county_files/quarantine"), "line_no"
    ) == [2, 4]


def test_map_reader_tolerates_missing_and_mistyped_fields(spark, landing, out):
    shapes = [
        {
            "type": "MultiPolygon",
            "id": "01003",
            "arcs": [[[1, -2]], [[3]]],
            "properties": {"NAME": "Ärn", "pop": 4},
        },
        {"id": 7, "properties": {"name": None, "NAME": "Upper"}},
        {"type": "Point", "properties": "none", "arcs": None},
        5,
        {"id": "last", "properties": {"name": "Lower", "NAME": "Upper"}, "arcs": [[]]},
    ]
    document = json.dumps(
        {"objects": {"states": 3, "counties": {"geometries": shapes}}}
    ).encode()
    landing.add(
        "feed_files",
        [download(1, "topology", document), download(2, "topology", document[:-1])],
    )
    shapes_df = ingest.read_map_files(spark, landing.path, out_dir=str(out))
    assert values(
        shapes_df, "shape_no", "area_id", "area_name", "geom_type", "n_arcs"
    ) == [
        (1, "01003", "Ärn", "MultiPolygon", 3),
        (2, "7", "Upper", None, 0),
        (3, None, None, "Point", 0),
        (4, None, None, None, 0),
        (5, "last", "Lower", None, 0),
    ]
    assert values(
        read_latest_snapshot(spark, out / "read_map_files/quarantine"), "file_id"
    ) == [2]


def test_undersized_download_keeps_previous_lookup(spark, landing, out):
    full_payload = (
        f"07;1131;;0011;QUESTION 1;Levy;{'Shall it be? ' * 9}\nwrong;count\n".encode()
    )
    landing.add(
        "feed_files",
        [
            download(1, "question", full_payload),
            download(2, "question", b"550 Try again", minute=5),
        ],
    )
    assert values(
        ingest.supporting_tables_load(spark, landing.path, out_dir=str(out)),
        "lookup_key",
    ) == ["0711310011"]
    questions_df = spark.read.json(
        get_latest_snapshot_path(spark, str(out / "supporting_tables_load/question"))
    )
    assert values(questions_df, "office_id", "fips_code", "question_title") == [
        ("1131", "", "Levy")
    ]
    questions_df.replace("", None).write.parquet(str(out / "question_lookup.parquet"))
    assert values(
        question_index(spark, str(out)), "lookup_key", "line_no", "fips_code"
    ) == [("0711310011", 1, None)]
    assert values(
        read_latest_snapshot(spark, out / "supporting_tables_load/quarantine"), "line"
    ) == ["wrong;count"]


def test_downloads_are_compared_with_last_valid_download(spark, landing):
    payloads = [
        SAMPLE_RESULT_FILE,
        b"x" * 100,
        b"<html>" * 30,
        SAMPLE_RESULT_FILE,
        SAMPLE_RESULT_FILE + b"\n",
    ]
    landing.add(
        "feed_files",
        [
            download(n, "results", payload, minute=n)
            for n, payload in enumerate(payloads)
        ],
    )
    assert values(
        ingest.feed_file_gates(spark, landing.path),
        "file_id",
        "outcome",
        "compared_with",
    ) == [
        (0, "changed", None),
        (1, "short", None),
        (2, "unexpected", None),
        (3, "unchanged", 0),
        (4, "changed", 3),
    ]

"""End-to-end tests from raw files to published products. Payloads are synthetic and some are deliberately malformed."""

import os

import pytest

from tallydesk import streaming
from tallydesk.plans import printing
from tallydesk.sources import night_files
from tallydesk.sources.page_archive import PageArchive
from tallydesk.sources.tables import read_table, write_lookup_if_changed
from tests.building import (
    at,
    county,
    read_document_text,
    download,
    snapshot_file_stats,
    make_result_file,
    list_indexed_versions,
    values,
    make_wire_file,
)


def test_latest_attempt_replaces_page_regardless_of_arrival_order(spark, landing, out):
    def archive_files(*files):
        landing.add(
            "night_files",
            [
                download(file_id, "results", content, file_name=name)
                for file_id, name, content in files
            ],
        )
        return values(
            streaming.archive_result_files(spark, landing.path, out_dir=str(out)),
            "line_no",
            "votecount",
        )

    first_page = "QV/000000/local.txt"
    second_page = "QV/000002/local.txt"
    first_batch = [
        (1, second_page, make_result_file(0, 0)),
        (2, second_page, make_result_file(3, 4)[:-9]),
    ]
    assert archive_files(
        *first_batch, (3, "QV/000000/notes.txt", make_result_file(9))
    ) == [(1, "3")]
    second_batch = [
        (4, second_page, make_result_file(3, 4)),
        (5, first_page, make_result_file(1, 2)),
        (6, first_page, make_result_file(1, 2)),
    ]
    assert archive_files(*second_batch) == [(1, "1"), (2, "2"), (3, "3"), (4, "4")]
    rows_after_retry = [(1, "8"), (2, "3"), (3, "4")]
    assert (
        archive_files(
            (9, first_page, make_result_file(8) + b"\ncut;"),
            (0, second_page, make_result_file(7, 7, 7)),
        )
        == rows_after_retry
    )
    quarantine_df = PageArchive(
        spark, str(out / "state_results"), night_files.result_page_format()
    ).quarantine.read()
    superseded = [
        (file_id, None, "replaced by a later try") for file_id in (0, 1, 2, 5, 6)
    ]
    expected = sorted([*superseded, (3, None, "no feed"), (9, 2, "bad line")])
    assert values(quarantine_df, "file_id", "number_in_file", "reason") == expected


def test_archive_keeps_pages_with_any_name_and_recovers_from_failed_pages_upsert_without_duplicates(
    spark, landing, out, monkeypatch
):
    archive = PageArchive(spark, str(out), night_files.result_page_format())
    page_names = ["03", "100000000", "100000001", "3", "9" * 30, "last"]
    files = [
        download(n, "results", make_result_file(n), 0, f"QV/{page}/local.txt")
        for n, page in enumerate(page_names)
    ]
    landing.add("night_files", files[1::2])
    archive.take_in(read_table(spark, landing.path, "night_files"))
    landing.add("night_files", files[::2])
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(archive.pages, "upsert", lambda *_: 1 / 0)
        archive.take_in(read_table(spark, landing.path, "night_files"))
    archive.take_in(read_table(spark, landing.path, "night_files"))
    assert values(archive.rows.read(), "line_no", "votecount") == [
        (n + 1, str(n)) for n in range(6)
    ]


def test_streams_reading_archive_converge_to_latest_attempt(spark, landing, out):
    def ingest_and_publish(*files):
        landing.add(
            "night_files",
            [download(file_id, "results", *rest) for file_id, *rest in files],
        )
        streaming.archive_result_files(spark, landing.path, out_dir=str(out))
        log_df = streaming.live_state_summary_loop(spark, str(out), out_dir=str(out))
        return values(log_df, "fetched_at", "n_rows", "outcome")

    local_page = "QV/000000/local.txt"
    precinct_page = "QV/000000/precinct.txt"
    ingest_and_publish(
        (1, make_result_file(1, 2), 0, local_page),
        (2, make_result_file(3), 5, local_page),
        (3, make_result_file(9, 9), 0, precinct_page),
    )
    retries = (
        (4, make_result_file(1), 0, local_page),
        (5, b"550 Try again", 5, local_page),
        (6, make_result_file(4), 0, precinct_page),
    )
    assert ingest_and_publish(*retries) == [(at(0), 1, "published")]
    write_lookup_if_changed(
        read_table(spark, landing.path, "county_lookup"), str(out), "county_lookup"
    )
    assert values(streaming.stream_county_totals(spark, str(out)), "votes") == [4]


def test_fetch_cycle_pages_merge_into_one_poll_covering_all_states(spark, landing, out):
    candidate = {"candidateid": 1, "last": "Tervane", "votecount": 5}
    batches = [
        [
            (1, "2020-11-03/000001", make_wire_file("ZZ", candidate)),
            (2, "08-11-2020/000000", make_wire_file("YY", candidate)),
        ],
        [
            (3, "2020-11-03/000000", make_wire_file("QV", {}, candidate)),
            (4, "2020-11-03/000002", b"[{"),
        ],
    ]
    for files in (batches[0], [*batches[1], (5, *batches[0][0][1:])]):
        landing.add(
            "night_files",
            [
                download(file_id, "wire", content, 0, f"{page}/wire.json")
                for file_id, page, content in files
            ],
        )
        records_df = streaming.archive_wire_files(spark, landing.path, out_dir=str(out))
    assert values(records_df, "record_no", "statepostal") == [(1, "QV"), (2, "ZZ")]
    assert values(
        printing.president_county_sheet(spark, str(out)).filter("row_no = 1"),
        "statepostal",
    ) == ["QV", "ZZ"]
    quarantine_df = PageArchive(
        spark, str(out / "wire_results"), night_files.wire_page_format()
    ).quarantine.read()
    assert values(quarantine_df, "file_id", "reason") == [
        (1, "replaced by a later try"),
        (2, "another election"),
        (3, "record without ids"),
        (4, "broken file"),
    ]


def test_publish_from_raw_files_writes_joined_csv_and_agate_idempotently(
    spark, landing, tmp_path, out
):
    raw_dir = tmp_path / "fetched"
    job_dir = out / "publish_from_raw_files"
    files = {
        "20201104T010000/QV/000000/city_table.txt": f"27;Åre;43000;City of Ulm\n{'x' * 99}".encode(
            "latin-1"
        )
    }
    files["20201104T020500/QV/000000/city_table.txt"] = b"550 Try again"
    files["20201104T020000/2020-11-03/000000/wire.json"] = make_wire_file(
        "US", {"candidateid": 1, "level": "national"}
    )
    for poll, votes in (("020000", (1, 2)), ("020500", (1, 2)), ("021000", (4, "n/a"))):
        for feed in ("high_court", "district_court", "county", "local", "school"):
            files[f"20201104T{poll}/QV/000000/{feed}.txt"] = make_result_file(*votes)
    for name, content in files.items():
        (raw_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (raw_dir / name).write_bytes(content)
    landing.add("county_lookup", [county("27", "Åre")])

    def run_pipeline():
        versions_df = streaming.publish_from_raw_files(
            spark, landing.path, out_dir=str(out), files_dir=str(raw_dir)
        )
        tables = ("city_lookup", "state_results/rows", "wire_results/rows")
        table_listings = [
            sorted(os.listdir(job_dir / "tables" / name)) for name in tables
        ]
        return (
            values(versions_df),
            table_listings,
            snapshot_file_stats(job_dir / "local_results_joined_publish/versions"),
        )

    first_run = run_pipeline()
    assert first_run[0] == [
        ("local_results_joined_publish", "QV", at(0), 10, 2, 15, False),
        ("local_results_joined_publish", "QV", at(10), 10, 2, 20, True),
        ("wire_national_publish", "US", at(0), 1, 0, 0, True),
    ]
    joined_path = (
        job_dir / "local_results_joined_publish/latest/local_results_joined_publish_QV"
    )
    assert (
        list_indexed_versions(joined_path) == ["020000", "021000"]
        and read_document_text(joined_path).count("City of Ulm") == 2
    )
    assert "@Elex_Head1:ULM" in read_document_text(
        job_dir / "agate_general_export/agate_QV_cities_20201104-02-10"
    )
    assert run_pipeline() == first_run

    log_df = streaming.live_state_summary_loop(spark, str(job_dir / "tables"))
    expected_outcomes = [
        (at(0), "published"),
        (at(5), "unchanged"),
        (at(10), "published"),
    ]
    assert values(log_df, "fetched_at", "outcome") == expected_outcomes


def test_live_loop_corrects_output_after_retry_late_lookup_and_removed_poll(
    spark, landing, out
):
    def make_results_download(file_id, minute, name="Núñez"):
        content = make_result_file(minute, 1, office="0101", name=name)
        return download(file_id, "results", content, minute, "QV/000000/precinct.txt")

    def make_lookup_download(file_id, minute, name):
        content = f"27;0001;{name};;;;;;;{'0' * 99}".encode()
        return download(
            file_id, "precinct", content, minute, "QV/000000/precinct_table.txt"
        )

    def make_wire_download(file_id, state):
        content = make_wire_file(
            state, {"candidateid": 1, "level": "state", "votecount": 5}
        )
        return download(file_id, "wire", content, 0, "2020-11-03/000000/wire.json")

    def ingest_and_publish(*files):
        landing.add("night_files", files)
        log_df = streaming.live_raw_files_loop(
            spark, landing.path, out_dir=str(out), stride=2
        )
        return values(
            log_df.filter("outcome = 'published'"),
            "area",
            "fetched_at",
            "n_named",
            "votes",
        )

    flat_path = (
        out
        / "live_raw_files_loop/precinct_president_flat_publish/latest/precinct_president_flat_publish_QV"
    )
    first_run = ingest_and_publish(
        make_results_download(1, 0),
        make_results_download(2, 10),
        make_results_download(3, 20),
        make_results_download(4, 30),
        make_lookup_download(5, 5, "Oldtown"),
        make_wire_download(6, "ZZ"),
    )
    assert first_run == [
        ("QV", at(0), 0, 1),
        ("QV", at(20), 2, 21),
        ("ZZ", at(0), 0, 5),
    ]

    # Neither the retry nor the late lookup changes a count, but a single run over all files would publish the new names.
    assert (
        ingest_and_publish(
            make_results_download(7, 20, "Nuñez"),
            make_lookup_download(8, 20, "Newtown"),
            make_lookup_download(9, 31, "Later"),
        )
        == first_run
    )
    assert "Newtown,Nuñez 0,NP,20," in read_document_text(flat_path)

    empty_retry = download(10, "results", None, 10, "QV/000000/precinct.txt")
    assert ingest_and_publish(empty_retry, make_wire_download(11, "YY")) == [
        first_run[0],
        ("QV", at(30), 2, 31),
        ("YY", at(0), 0, 5),
    ]
    assert list_indexed_versions(flat_path) == [
        "020000",
        "023000",
    ] and "Newtown,Núñez 0,NP,30," in read_document_text(flat_path)
    assert (
        list_indexed_versions(
            out
            / "live_raw_files_loop/wire_county_publish/latest/wire_county_publish_ZZ"
        )
        == []
    )

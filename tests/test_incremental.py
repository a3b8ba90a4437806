"""Tests that stateful jobs produce the same result regardless of input order, batching or mid-run failures."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException, StreamingQueryException

from tallydesk import streaming
from tallydesk.plans import history
from tallydesk.sinks.tables import StoredTable
from tests.building import (
    SAMPLE_RESULT_FILE,
    LandingZone,
    at,
    make_county_record,
    download,
    snapshot_file_stats,
    read_document_index,
    read_json_lines,
    line,
    record,
    list_indexed_versions,
    values,
)

ARCHIVE_TABLES = ("state_results", "wire_results", "feed_files", "night_files")
STREAMING_JOBS = streaming.__all__
STATEFUL_JOBS = [
    *STREAMING_JOBS,
    "results_upsert_latest",
    "results_history_intervals",
    "lookup_version_history",
]


def split_into_three_batches(rows, arrival_order):
    if arrival_order == "shuffled":
        rows = random.Random(4).sample(rows, len(rows))
        return rows[0::3], rows[1::3], rows[2::3]
    periods = [(at(-(10**6)), at(100)), (at(100), at(200)), (at(200), at(10**6))]
    return [
        [row for row in rows if start <= row["fetched_at"] < end]
        for start, end in periods
    ]


@pytest.fixture
def stop_at(monkeypatch):
    """Return a function that makes the next upsert to the named table fail."""

    def inject_failure(table_name):
        original_upsert = StoredTable.upsert
        pending_failures = [table_name]

        def failing_upsert(table, df, batch):
            if pending_failures and table._folder.path.endswith(f"/{table_name}"):
                raise InterruptedError(pending_failures.pop())
            original_upsert(table, df, batch)

        monkeypatch.setattr(StoredTable, "upsert", failing_upsert)

    return inject_failure


def test_upsert_recovers_from_partial_failure_without_old_downloads(
    spark, tmp_path, out, stop_at
):
    def run_upsert(landing_name, *lines):
        landing = LandingZone(tmp_path / landing_name)
        landing.add("state_results", lines)
        return history.results_upsert_latest(spark, landing.path, out_dir=str(out))

    run_upsert("first", line(1, "Ada", 1), line(2, "Ben", 1))
    second_download = line(1, "Ada", 5, 10), line(2, "Cy", 1, 10)
    stop_at("table")
    with pytest.raises(InterruptedError):
        run_upsert("second", *second_download)
    truncated_download = line(1, "Ada", 0, 30)
    result_df = run_upsert(
        "third",
        *second_download,
        line(1, "Ada", 6, 20),
        line(2, "Cy", 1, 20),
        truncated_download,
    )
    assert values(
        result_df, "full_name", "votecount", "first_seen_at", "n_updates", "is_removed"
    ) == [
        ("Ada", 6, at(0), 2, False),
        ("Ben", 1, at(0), 0, True),
        ("Cy", 1, at(10), 0, False),
    ]


def test_county_totals_are_idempotent_on_batch_replay(spark, landing, out, stop_at):
    def make_line(precinct, votes, minute):
        return line(
            int(precinct),
            "Ada",
            votes,
            minute,
            feed="precinct",
            county_id_sos="07",
            precinct_id=precinct,
        )

    def run_and_get_totals():
        return values(
            streaming.stream_county_totals(spark, landing.path, out_dir=str(out)),
            "votes",
            "n_precincts",
        )

    landing.add("state_results", [make_line("1", 10, 5), make_line("2", 20, 5)])
    assert run_and_get_totals() == [(30, 2)]
    landing.add(
        "state_results",
        [
            make_line("1", 4, 9),
            make_line("2", "n/a", 9),
            make_line("2", 99, 1),
            make_line("3", 1, 9),
        ],
    )
    stop_at("counts")
    with pytest.raises(StreamingQueryException):
        run_and_get_totals()
    assert run_and_get_totals() == [(25, 3)]


def test_race_call_alerts_once_when_replayed_reissued_and_corrected(
    spark, landing, out, stop_at
):
    def run_and_get_call_times():
        return values(
            streaming.stream_race_calls(spark, landing.path, out_dir=str(out)),
            "called_at",
        )

    landing.add(
        "wire_results",
        [record(1, "Ek", 5, 10, winner=True), record(1, "Ek", 5, 20, winner=False)],
    )
    stop_at("calls")
    with pytest.raises(StreamingQueryException):
        run_and_get_call_times()
    landing.add(
        "wire_results",
        [record(1, "Ek", 5, 30, winner=True), record(1, "Ek", 5, 5, winner=True)],
    )
    assert run_and_get_call_times() == [at(5)]
    assert values(
        spark.read.parquet(str(out / "stream_race_calls/alerts/*")), "called_at"
    ) == [at(10)]


def test_late_update_merges_two_sessions(spark, landing, out):
    def ingest_updates(*minutes):
        times = [
            f"{at(minute).isoformat(timespec='microseconds')}Z" for minute in minutes
        ]
        landing.add(
            "wire_results",
            [
                make_county_record(n, "A", "Ek", 1, lastupdated=t)
                for n, t in enumerate(times)
            ],
        )
        sessions_df = streaming.stream_reporting_sessions(
            spark, landing.path, out_dir=str(out)
        )
        return values(sessions_df, "first_update_at", "last_update_at", "n_updates")

    assert ingest_updates(0, 60, 120.001) == [
        (at(0), at(60), 2),
        (at(120.001), at(120.001), 1),
    ]
    assert ingest_updates(90, 60, 30) == [(at(0), at(120.001), 5)]


def test_only_newer_valid_download_replaces_stored_lines(spark, landing, out):
    def ingest_downloads(*downloads):
        landing.add("feed_files", downloads)
        streaming.stream_file_ingest(spark, landing.path, out_dir=str(out))
        schema = "file_name string, file_id bigint, line_no bigint"
        lines_table = StoredTable(
            spark, str(out / "stream_file_ingest/lines"), schema, ["file_name"]
        )
        return values(lines_table.read(), "file_id", "line_no")

    longer_file = SAMPLE_RESULT_FILE + b"\n" + SAMPLE_RESULT_FILE
    assert ingest_downloads(download(1, "results", longer_file, 10)) == [
        (1, 1),
        (1, 4),
        (1, 5),
        (1, 8),
    ]
    assert (
        len(
            ingest_downloads(
                download(2, "results", SAMPLE_RESULT_FILE, 5),
                download(3, "results", b"550", 20),
            )
        )
        == 4
    )
    assert ingest_downloads(download(4, "results", SAMPLE_RESULT_FILE, 15)) == [
        (4, 1),
        (4, 4),
    ]
    quarantine_df = spark.read.parquet(str(out / "stream_file_ingest/quarantine/*"))
    assert values(quarantine_df.filter("file_id > 2"), "file_id", "reason") == [
        (3, "too short"),
        (4, "bad line"),
    ]


def test_late_row_retracts_version_and_restores_previous(spark, landing, out):
    def ingest_lines(*lines):
        landing.add("state_results", lines)
        log_df = streaming.live_state_summary_loop(
            spark, landing.path, out_dir=str(out)
        )
        return values(log_df, "fetched_at", "outcome")

    product_dir = out / "live_state_summary_loop/local_results_summary_publish"
    ingest_lines(line(1, "Ada", 1), line(2, "Ben", 2), line(1, "Ada", 1, 10))
    assert ingest_lines(line(2, "Ben", 2, 10)) == [
        (at(0), "published"),
        (at(10), "unchanged"),
    ]
    latest_rows = read_json_lines(
        product_dir / "latest/local_results_summary_publish_QV"
    )
    assert [row["lastupdated"] for row in latest_rows] == [
        "2020-11-04T02:00:00.000000"
    ] * 2
    assert list_indexed_versions(
        product_dir / "latest/local_results_summary_publish_QV"
    ) == ["020000"]


def test_late_row_publishes_version_for_next_poll_without_affecting_other_states(
    spark, landing, out
):
    def ingest_lines(*lines):
        landing.add("state_results", lines)
        return streaming.live_state_summary_loop(spark, landing.path, out_dir=str(out))

    product_dir = out / "live_state_summary_loop/local_results_summary_publish"
    other_state_path = product_dir / "latest/local_results_summary_publish_ZZ"
    ingest_lines(
        *[
            line(1, "Ada", 1, minute, statepostal=state)
            for minute in (0, 10)
            for state in ("QV", "ZZ")
        ]
    )
    # Intentionally corrupt the other state's file: any run that reads it would detect and log the corruption.
    (
        other_state_path.parent / read_document_index(other_state_path)["parts"][0]
    ).write_bytes(b"damaged")
    index_stats_before = snapshot_file_stats(product_dir / "latest")[
        f"{other_state_path.name}.index.json"
    ]

    assert (
        values(ingest_lines(line(2, "Ben", 2)).filter("statepostal = 'QV'"), "outcome")
        == ["published"] * 2
    )
    assert list_indexed_versions(
        product_dir / "latest/local_results_summary_publish_QV"
    ) == ["020000", "021000"]
    assert (
        len(read_json_lines(product_dir / "latest/local_results_summary_publish_QV"))
        == 1
    )
    log_df = spark.read.parquet(str(product_dir / "log"), recursiveFileLookup=True)
    assert set(values(log_df.filter("_batch > 0"), "area")) == {"QV"}
    assert (
        snapshot_file_stats(product_dir / "latest")[
            f"{other_state_path.name}.index.json"
        ]
        == index_stats_before
    )


def test_live_loop_builds_state_products_every_fifth_poll_and_retracts_rejected_poll(
    spark, landing, out
):
    def run_and_get_versions():
        versions_df = streaming.live_results_loop(spark, landing.path, out_dir=str(out))
        return values(versions_df, "product", "version_at", "n_rows", "is_latest")

    fields = {"feed": "precinct", "office_id": "0101"}
    lines = [
        line(n, f"Name {n}", minute, minute, **fields)
        for minute in range(12)
        if minute != 2
        for n in (1, 2, 2)
    ]
    landing.add("state_results", [*lines, line(1, "Ada", None, 2, feed="us_house")])
    landing.add(
        "wire_results",
        [
            record(
                2,
                "Ek",
                1,
                officename="U.S. House",
                unit_level="national",
                statepostal="US",
            )
        ],
    )
    flat_versions = [
        ("precinct_president_flat_publish", at(minute), 2, minute == 10)
        for minute in (0, 5, 10)
    ]
    assert run_and_get_versions() == [
        *flat_versions,
        ("wire_national_publish", at(0), 1, True),
    ]

    landing.add("wire_results", [record(1, "Ek", 1, officename="U.S. House")])
    assert run_and_get_versions() == flat_versions
    latest_index = read_document_index(
        out / "live_results_loop/wire_national_publish/latest/wire_national_publish_US"
    )
    assert latest_index == {"n_rows": 0, "parts": [], "versions": []}


def test_upsert_handles_duplicate_late_and_out_of_order_data_without_old_downloads(
    spark, tmp_path, out
):
    def run_upsert(landing_name, *lines):
        landing = LandingZone(tmp_path / landing_name)
        landing.add("state_results", lines)
        result_df = history.results_upsert_latest(spark, landing.path, out_dir=str(out))
        return values(
            result_df,
            "full_name",
            "votecount",
            "first_seen_at",
            "n_updates",
            "is_removed",
        )

    second_download = line(1, "Ada", 5, 20), line(2, "Cy", 1, 20)
    ada = ("Ada", 5, at(10), 1, False)
    ben = ("Ben", 1, at(10), 0, True)
    cy = ("Cy", 1, at(20), 0, False)
    assert run_upsert(
        "both", line(1, "Ada", 1, 10), line(2, "Ben", 1, 10), *second_download
    ) == [ada, ben, cy]
    assert run_upsert("copy", *second_download, second_download[0]) == [ada, ben, cy]
    assert len(list(out.glob("results_upsert_latest/table/*"))) == 1

    older_download = line(1, "Cy", 0, 5), line(2, "Di", 0, 5)
    assert run_upsert("late", line(3, "Ben", 2, 20), *older_download) == [
        ada,
        ("Ben", 2, at(10), 1, False),
        ("Cy", 1, at(5), 1, False),
        ("Di", 0, at(5), 0, True),
    ]
    rewritten_df = spark.read.parquet(
        str(out / "results_upsert_latest/table/000000001-*")
    )
    assert values(rewritten_df, "full_name") == ["Ben", "Cy", "Di"]


def test_intervals_merge_on_late_record_and_split_on_out_of_order_poll_without_old_polls(
    spark, tmp_path, out
):
    def build_intervals(landing_name, *records):
        landing = LandingZone(tmp_path / landing_name)
        landing.add("wire_results", records)
        intervals_df = history.results_history_intervals(
            spark, landing.path, out_dir=str(out)
        )
        return values(intervals_df, "votecount", "valid_from", "valid_to", "n_polls")

    um_interval = (7, at(10), at(20), 1)
    polls = record(1, "Ek", 1, 0), record(1, "Um", 7, 10), record(1, "Ek", 1, 20)
    assert build_intervals("all", *polls) == [
        (1, at(0), at(10), 1),
        (1, at(20), None, 1),
        um_interval,
    ]
    assert build_intervals("late", polls[2], polls[2], record(2, "Ek", 1, 10)) == [
        (1, at(0), None, 3),
        um_interval,
    ]
    assert build_intervals("older", record(1, "Um", 7, 15)) == [
        (1, at(0), at(15), 2),
        (1, at(20), None, 1),
        (*um_interval[:3], 2),
    ]


def test_redelivered_records_do_not_rewrite_stored_results(spark, landing, out):
    for records in (
        [record(1, "Ek", 1), record(2, "Um", None)],
        [record(2, "Um", None), record(1, "Ek", 2, 5)],
    ):
        landing.add("wire_results", records)
        streaming.stream_latest_results(spark, landing.path, out_dir=str(out))
    assert values(
        spark.read.parquet(str(out / "stream_latest_results/latest/000000001-*")),
        "votecount",
    ) == [2]


def test_stream_fails_on_missing_table(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        streaming.stream_latest_results(spark, str(tmp_path))

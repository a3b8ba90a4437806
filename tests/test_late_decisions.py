"""Tests for desk overrides that reach a live loop after the polls they apply to. Overrides are synthetic."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallydesk import streaming
from tallydesk.sinks.tables import StoredTable
from tests.building import (
    LandingZone,
    at,
    download,
    snapshot_file_stats,
    read_json_lines,
    record,
    list_indexed_versions,
    values,
    make_wire_file,
)

COUNTY = "wire_county_publish"


def make_override(override_id, kind, minute, target_name=None, state="QV"):
    target_fields = {"statepostal": state, "raceid": 0, "target_name": target_name}
    return {
        "override_id": override_id,
        "kind": kind,
        "entered_at": at(minute),
        **target_fields,
    }


def clear_overrides(landing):
    for path in Path(landing.path, "desk_overrides.parquet").iterdir():
        pq.write_table(pq.read_table(path).slice(0, 0), path)


def read_indexes(folder):
    """Return the latest indexes by file name. Parts are content-addressed, so equal indexes imply equal files."""
    return {
        path.name: json.loads(path.read_text())
        for path in folder.glob("*/*/latest/*.index.json")
    }


def test_late_overrides_match_single_run_and_do_not_rewrite_other_states(
    spark, landing, tmp_path, out
):
    def run_loop(landing_zone, folder):
        return streaming.live_results_loop(
            spark, landing_zone.path, out_dir=str(folder), desk_calls=True
        )

    units = [
        {"statepostal": "US", "unit_level": "national"},
        {"statepostal": "QV"},
        {"statepostal": "ZZ"},
    ]
    polls = [
        record(n, "Ek", 5, minute, winner=True, **unit)
        for minute in (0, 10, 20)
        for n, unit in enumerate(units)
    ]
    overrides = [
        make_override(1, "uncall", 10),
        make_override(2, "winner", 15, "Ek"),
        make_override(3, "uncall", 21, state="ZZ"),
    ]
    latest_dir = out / "live_results_loop" / COUNTY / "latest"

    landing.add("wire_results", polls)
    assert values(run_loop(landing, out), "area", "version_at") == [
        (area, at(0)) for area in ("QV", "US", "ZZ")
    ]
    stats_before = snapshot_file_stats(latest_dir)[f"{COUNTY}_ZZ.index.json"]
    landing.add("desk_overrides", overrides)
    corrected_rows = values(run_loop(landing, out))
    assert list_indexed_versions(latest_dir / f"{COUNTY}_QV") == [
        "020000",
        "021000",
        "022000",
    ]
    assert [
        (row["winner"], row["manual_winner"])
        for row in read_json_lines(latest_dir / f"{COUNTY}_QV")
    ] == [(False, True)]
    assert snapshot_file_stats(latest_dir)[f"{COUNTY}_ZZ.index.json"] == stats_before

    single_run_landing = LandingZone(tmp_path / "whole")
    single_run_landing.add("wire_results", polls)
    single_run_landing.add("desk_overrides", overrides)
    assert corrected_rows == values(run_loop(single_run_landing, tmp_path / "once"))
    assert read_indexes(out) == read_indexes(tmp_path / "once") != {}


def test_deleting_override_after_failed_run_removes_its_version(
    spark, landing, out, monkeypatch
):
    def run_loop():
        log_df = streaming.live_raw_files_loop(spark, landing.path, out_dir=str(out))
        return values(
            log_df.filter(f"product = '{COUNTY}'"), "fetched_at", "outcome", "n_called"
        )

    content = make_wire_file(
        "QV", {"candidateid": 1, "level": "state", "last": "Ek", "winner": True}
    )
    landing.add(
        "night_files",
        [
            download(n, "wire", content, n, "2020-11-03/000000/wire.json")
            for n in (0, 10)
        ],
    )
    latest_path = out / "live_raw_files_loop" / COUNTY / "latest" / f"{COUNTY}_QV"
    expected_without_overrides = [(at(0), "published", 1), (at(10), "unchanged", 1)]
    assert run_loop() == expected_without_overrides

    landing.add("desk_overrides", [make_override(1, "uncall", 5)])
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(StoredTable, "replace", lambda *_: 1 / 0)
        run_loop()
    assert (
        list_indexed_versions(latest_path) == ["020000", "021000"]
        and not read_json_lines(latest_path)[0]["winner"]
    )

    clear_overrides(landing)
    assert run_loop() == expected_without_overrides
    assert (
        list_indexed_versions(latest_path) == ["020000"]
        and read_json_lines(latest_path)[0]["winner"]
    )

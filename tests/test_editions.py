"""Tests for the print editions scheduled every 15 minutes."""

import pytest

from tallydesk.plans import printing
from tallydesk.sinks.tables import StoredTable
from tests.building import (
    LandingZone,
    at,
    make_county_record,
    read_document_text,
    record,
    values,
)


def poll(minute, dem_votes, opening="national"):
    return [
        record(
            1,
            "Tervane",
            dem_votes,
            minute,
            statepostal="US",
            reportingunitid="US",
            unit_level=opening,
            electwon=3,
        ),
        record(2, "Tervane", dem_votes, minute),
        record(3, "Okravel", 5, minute),
        make_county_record(4, "01001", "Tervane", dem_votes, minute),
        record(
            5,
            "Ek",
            1,
            minute,
            raceid=7,
            officename="State House",
            party="GOP",
            winner=True,
            lastupdated="now",
        ),
    ]


def documents(folder):
    paths = [
        path.with_name(path.name.removesuffix(".index.json"))
        for path in folder.rglob("*.index.json")
    ]
    return {path.relative_to(folder): read_document_text(path) for path in paths}


def test_edition_files_match_bundle_export_of_same_poll(spark, landing, tmp_path, out):
    landing.add("wire_results", [*poll(1, 1000), *poll(15, 2000), *poll(15.001, 3)])
    printing.scheduled_print_runs(spark, landing.path, out_dir=str(out))
    single_poll_landing = LandingZone(tmp_path / "alone")
    single_poll_landing.add("wire_results", poll(15, 2000))
    printing.print_bundle_export(spark, single_poll_landing.path, out_dir=str(out))
    edition = documents(out / "scheduled_print_runs/20201104-02-15")
    assert len(edition) == 6 and edition == documents(
        out / "print_bundle_export/20201104-02-15"
    )


def test_editions_exclude_rejected_polls_and_are_unchanged_by_failures_or_later_polls(
    spark, landing, out, monkeypatch
):
    def run_and_get_dem_totals(**options):
        editions_df = printing.scheduled_print_runs(
            spark, landing.path, out_dir=str(out), **options
        )
        sheets_df = editions_df.filter(
            "product IN ('electoral_vote_sheet', 'president_county_sheet')"
        )
        return [
            (edition, total)
            for edition, _, total in values(
                sheets_df, "edition_at", "product", "dem_total"
            )
        ]

    def get_first_edition_mtimes():
        return {
            path: path.stat().st_mtime_ns
            for path in (out / "scheduled_print_runs/20201104-02-00").rglob("*")
        }

    landing.add("wire_results", [*poll(0, 1000), *poll(20, 2000, opening="county")])
    assert run_and_get_dem_totals(until=at(29)) == [(at(0), 1000)] * 2
    mtimes_before = get_first_edition_mtimes()
    upsert = StoredTable.upsert
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(
            StoredTable,
            "upsert",
            lambda *args: 1 / 0 if "sources" in args[1].columns else upsert(*args),
        )
        run_and_get_dem_totals()
    assert run_and_get_dem_totals() == [
        (at(0), 1000),
        (at(0), 1000),
        (at(30), 1000),
        (at(30), 2000),
    ]
    assert get_first_edition_mtimes() == mtimes_before

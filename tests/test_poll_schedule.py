"""Tests for the state products' publishing schedule when entire polls arrive out of order."""

import json

from tallydesk import streaming
from tallydesk.streaming.products import LiveProducts
from tests.building import (
    LandingZone,
    at,
    snapshot_file_stats,
    read_file_text,
    line,
    values,
)

PRODUCT = "live_results_loop/precinct_president_flat_publish"


def polls(*minutes, state="QV"):
    common_fields = {"feed": "precinct", "office_id": "0101", "statepostal": state}
    return [
        line(n, f"Name {n}", minute // 7, minute, **common_fields)
        for minute in minutes
        for n in (1, 2)
    ]


def served(out_dir):
    """Return the product's indexes and the text of every part file they reference."""
    indexes = {
        path.name: json.loads(path.read_text())
        for path in (out_dir / PRODUCT / "latest").iterdir()
    }
    parts = [
        part
        for index in indexes.values()
        for version in index["versions"]
        for part in version["parts"]
    ]
    return indexes, {
        part: read_file_text(out_dir / PRODUCT / "latest" / part) for part in parts
    }


def test_late_polls_including_earliest_produce_same_log_and_files_as_single_run(
    spark, landing, tmp_path, out
):
    def run_loop(landing_zone, out_dir, lines):
        landing_zone.add("state_results", lines)
        streaming.live_results_loop(spark, landing_zone.path, out_dir=str(out_dir))
        products = LiveProducts(
            spark, landing_zone.path, str(out_dir / "live_results_loop")
        )
        return products.log("precinct_president_flat_publish").drop("slices")

    def get_scheduled_outcomes(log_df):
        return values(
            log_df.filter("area = 'QV' AND outcome != 'skipped'"),
            "version_at",
            "outcome",
        )

    initial_lines = polls(1, *range(3, 12)) + polls(0, 1, state="ZZ")
    assert get_scheduled_outcomes(run_loop(landing, out, initial_lines)) == [
        (at(1), "published"),
        (at(7), "published"),
    ]
    other_state_index = "precinct_president_flat_publish_ZZ.index.json"
    stats_before = snapshot_file_stats(out / PRODUCT / "latest")[other_state_index]
    log_df = run_loop(landing, out, polls(2))
    assert get_scheduled_outcomes(log_df) == [
        (at(1), "published"),
        (at(6), "unchanged"),
        (at(11), "published"),
    ]
    log_df = run_loop(landing, out, polls(0))
    assert get_scheduled_outcomes(log_df) == [
        (at(0), "published"),
        (at(5), "unchanged"),
        (at(10), "published"),
    ]
    assert (
        snapshot_file_stats(out / PRODUCT / "latest")[other_state_index] == stats_before
    )

    single_run_log_df = run_loop(
        LandingZone(tmp_path / "whole"), tmp_path / "once", initial_lines + polls(0, 2)
    )
    assert values(log_df) == values(single_run_log_df) and served(out) == served(
        tmp_path / "once"
    )

"""Tests for lookups that change during election night. Payloads are synthetic, and some are intentionally malformed."""

from tallydesk.operators.materialize import create_literal_df
from tallydesk.plans import ingest, publishing
from tallydesk.sources.lookup_versions import LookupHistory
from tallydesk.sources.tables import read_table
from tests.building import (
    LandingZone,
    at,
    read_document_text,
    download,
    snapshot_file_stats,
    line,
    values,
)


def cities(*names):
    return "".join(f"27;{'Åre ' * 25};43000;{name}\r\n" for name in names).encode(
        "latin-1"
    )


def test_incremental_runs_retain_all_versions_and_support_as_of_lookups(
    spark, tmp_path, out
):
    def load_history(run_name, *files):
        landing = LandingZone(tmp_path / run_name)
        landing.add(
            "night_files",
            [
                download(n, "city", *rest, f"QV/{page}/cities")
                for n, page, *rest in files
            ],
        )
        lines_df = ingest.lookup_version_history(spark, landing.path, out_dir=str(out))
        return values(
            lines_df.selectExpr(
                "valid_from", "valid_to", "line_no", "field_values[3]", "n_failed"
            )
        )

    failed_file = (3, "000000", b"550 Try again", 20)
    first_file = (1, "000001", cities("Old") + b"\nbad;line", 10)
    assert load_history("first", first_file, failed_file) == [
        (at(10), None, 1, "Old", 1)
    ]
    later_files = (
        (4, "000000", cities("", "New"), 30),
        (2, "000000", cities("First"), 10),
        (5, "000000", None, 5),
    )
    expected = [
        (at(10), at(30), 1, "First", 1),
        (at(10), at(30), 2, "Old", 1),
        (at(30), None, 1, None, 0),
        (at(30), None, 2, "New", 0),
    ]
    assert load_history("later", *later_files) == expected
    stored_paths = sorted(out.rglob("*"))
    assert (
        load_history("again", *later_files, failed_file) == expected
        and sorted(out.rglob("*")) == stored_paths
    )

    history = LookupHistory(spark, str(out))
    as_of_keys = [
        (state, at(minute).isoformat())
        for state in ("QV", "ZZ")
        for minute in (9, 10, 29.9, 30)
    ]
    as_of_df = history.as_of(
        "city",
        create_literal_df(
            spark, as_of_keys, "statepostal string, fetched_at timestamp_ntz"
        ),
    )
    expected_names = [(at(10), "Old"), (at(29.9), "Old"), (at(30), "New")]
    assert (
        values(as_of_df.filter("line_no = 2"), "fetched_at", "location_name")
        == expected_names
    )
    assert values(read_table(spark, str(out), "city_lookup"), "location_name") == [
        "New",
        None,
    ]
    assert values(
        history.archives["city"].quarantine.read().filter("file_id = 1"), "content"
    ) == ["bad;line"]


def test_lookup_correction_returns_published_rows_and_preserves_names_in_earlier_polls(
    spark, tmp_path, out
):
    def publish(city_name, *minutes):
        landing = LandingZone(tmp_path / f"{city_name}-{len(minutes)}")
        feeds = ("high_court", "district_court", "county", "local", "school")
        lines = [
            line(n, f"N{n}", minute, minute, feed=feed)
            for minute in minutes
            for feed in feeds
            for n in (1, 2, 3)
        ]
        landing.add("state_results", lines)
        city = {
            "statepostal": "QV",
            "line_no": 1,
            "fips_code": "43000",
            "location_name": city_name,
        }
        landing.add("city_lookup", [city] if city_name else [])
        published_df = publishing.local_results_joined_publish(
            spark, landing.path, out_dir=str(out)
        )
        return values(
            published_df.filter("officename = 'Local' AND line_no = 1"),
            "lastupdated",
            "location_name",
        )

    folder = out / "local_results_joined_publish"
    latest_path = folder / "latest/local_results_joined_publish_QV"
    assert publish("Oldtown", 0) == [(at(0), "Oldtown")]
    first_version_stats = snapshot_file_stats(folder / "versions")
    assert publish("Newtown", 0) == [
        (at(0), "Oldtown")
    ] and "Oldtown" in read_document_text(latest_path)
    assert publish("Newtown", 0, 1) == [
        (at(0), "Oldtown"),
        (at(1), "Newtown"),
    ] and "Newtown" in read_document_text(latest_path)
    assert publish(None, 0, 1, 2) == [
        (at(0), "Oldtown"),
        (at(1), "Newtown"),
        (at(2), None),
    ]
    version_stats = snapshot_file_stats(folder / "versions")
    assert (
        len(version_stats) == 3 and first_version_stats.items() < version_stats.items()
    )


def test_failed_or_partial_fetch_updates_only_successfully_fetched_files(
    spark, tmp_path, out
):
    def load_city_names(run_name, *files):
        landing = LandingZone(tmp_path / run_name)
        landing.add(
            "feed_files",
            [
                download(n, "city", content, n, f"QV/{page}")
                for n, page, content in files
            ],
        )
        loaded_df = ingest.supporting_tables_load(spark, landing.path, out_dir=str(out))
        stored_names = [
            name
            for _, name in values(
                read_table(spark, str(out), "city_lookup"), "line_no", "location_name"
            )
        ]
        assert values(loaded_df.selectExpr("field_values[3]")) == sorted(stored_names)
        return stored_names

    assert load_city_names(
        "first", (5, "a", cities("Ulm", "Aix")), (6, "b", cities("Bern"))
    ) == ["Ulm", "Aix", "Bern"]
    later_files = (
        (7, "a", b"550 Try again"),
        (1, "a", cities("Outdated")),
        (8, "b", cities("Graz")),
    )
    assert load_city_names("later", *later_files) == ["Ulm", "Aix", "Graz"]

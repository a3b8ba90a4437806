import gzip

import pytest

from tallydesk.plans import publishing
from tallydesk.plans.publishing.publisher import get_publication_log
from tallydesk.plans.publishing.serving import ServingStore
from tests.building import (
    at,
    read_document_text,
    snapshot_file_stats,
    read_file_text,
    read_document_index,
    read_json_lines,
    line,
    record,
    list_indexed_versions,
    values,
)


def poll(minute, dem_votes, gop_votes, first_record_no=1, level="state"):
    return [
        record(first_record_no, "Tervane", dem_votes, minute, unit_level=level),
        record(2 * first_record_no, "Okravel", gop_votes, minute),
    ]


@pytest.fixture
def product(spark, landing, out):
    """Return the county product's output directory and a function that publishes it and returns the log."""
    folder = out / "wire_county_publish"

    def publish():
        publishing.wire_county_publish(spark, landing.path, out_dir=str(out))
        return get_publication_log(spark, str(folder)).read()

    return folder, publish


def read_published_votes(folder):
    return [
        entry["votecount"]
        for entry in read_json_lines(folder / "latest/wire_county_publish_QV")
    ]


def test_only_valid_changes_are_versioned_exactly_once(landing, product):
    folder, publish = product
    landing.add(
        "wire_results",
        [
            *poll(0, 1, 2),
            *poll(0, 1, 2),
            *poll(1, 9, 9, level="county"),
            *poll(2, 1, 2, 50),
        ],
    )
    assert values(publish(), "version_at", "outcome", "reason", "is_verified") == [
        (at(0), "published", None, True),
        (at(1), "rejected", "unexpected first row", False),
        (at(2), "unchanged", None, False),
    ]
    version_stats = snapshot_file_stats(folder / "versions")
    latest_stats = snapshot_file_stats(folder / "latest")
    assert [name.partition("-")[0] for name in version_stats] == [
        "wire_county_publish_QV_20201104T020000"
    ]

    landing.add("wire_results", poll(3, 1, 2))
    publish()
    assert (
        snapshot_file_stats(folder / "versions"),
        snapshot_file_stats(folder / "latest"),
    ) == (version_stats, latest_stats)

    landing.add("wire_results", [*poll(4, 2, 1), *poll(5, 1, 2)])
    assert values(publish().filter("outcome = 'published'"), "version_at") == [
        at(0),
        at(4),
        at(5),
    ]
    assert version_stats.items() < snapshot_file_stats(folder / "versions").items()
    assert read_published_votes(folder) == [1, 2]
    assert list_indexed_versions(folder / "latest/wire_county_publish_QV") == [
        "020000",
        "020400",
        "020500",
    ]


def test_retry_after_failure_before_log_write_is_idempotent(
    landing, product, monkeypatch
):
    folder, publish = product
    landing.add("wire_results", [*poll(0, 1, 2), *poll(1, 3, 4)])
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(ServingStore, "faulty_latest", lambda *_: 1 / 0)
        publish()
    assert values(publish(), "outcome") == ["published"] * 2
    assert len(snapshot_file_stats(folder / "versions")) == 2


def test_corrupt_latest_copy_is_detected_then_restored(landing, product):
    folder, publish = product
    landing.add("wire_results", poll(0, 111, 2))
    publish()
    latest_part = (
        folder
        / "latest"
        / read_document_index(folder / "latest/wire_county_publish_QV")["parts"][0]
    )
    latest_part.write_bytes(
        gzip.compress(read_file_text(latest_part).replace(":111,", ":999,").encode())
    )
    assert values(publish(), "is_verified") == [False]
    assert values(publish(), "is_verified") == [True]
    assert read_published_votes(folder) == [111, 2]


def test_change_detection_compares_raw_vote_strings_in_order(spark, landing):
    counts = [
        ("1", "2"),
        ("1", "2"),
        ("2", "1"),
        ("n/a", "1"),
        ("-1", "1"),
        (None, "1"),
        ("1", None),
        ("1", None),
    ]
    landing.add(
        "state_results",
        [
            line(n, f"N{minute}-{n}", text, minute)
            for minute, pair in enumerate(counts)
            for n, text in enumerate(pair)
        ],
    )
    published_df = publishing.local_results_summary_publish(spark, landing.path)
    assert sorted(set(values(published_df, "lastupdated"))) == [
        at(minute) for minute in (0, 2, 3, 4, 5, 6)
    ]


def test_undersized_feed_blocks_joined_product_and_is_named_in_log(spark, landing, out):
    feeds = ["high_court", "district_court", "county", "local", "school"]
    lines = [
        line(n, f"Name {n}", minute, minute, feed=feed)
        for minute in (0, 1)
        for feed in feeds
        for n in (1, 2)
    ]
    landing.add("state_results", lines[:-1])
    publishing.local_results_joined_publish(spark, landing.path, out_dir=str(out))
    folder = out / "local_results_joined_publish"
    assert values(
        get_publication_log(spark, str(folder)).read(), "outcome", "reason"
    ) == [
        ("published", None),
        ("rejected", "short or missing: school"),
    ]
    header, *rows = read_document_text(
        folder / "latest/local_results_joined_publish_QV"
    ).splitlines()
    assert header.startswith("statepostal,lastupdated,officename,line_no,")
    offices = [
        "Supreme and Appeals Court",
        "District Court",
        "County",
        "Local",
        "School",
    ]
    assert [row.split(",")[2] for row in rows[::2]] == offices


def test_non_default_city_publishes_separate_product_with_party_overrides(
    spark, landing, out
):
    city_lines = [line(n, f"N{n}", 1, seatname="Mayor (St. Ülm)") for n in (2, 3)]
    landing.add("state_results", [line(1, "Ada", 1), *city_lines])
    override = {
        "kind": "party",
        "statepostal": "QV",
        "target_name": "N2",
        "entered_at": at(0),
    }
    landing.add(
        "desk_overrides",
        [{**override, "override_id": n, "new_value": f"P{n}"} for n in (2, 1)],
    )
    published_df = publishing.city_results_publish(
        spark, landing.path, out_dir=str(out), city="St. Ülm"
    )
    assert values(published_df, "full_name", "party_orig", "party") == [
        ("N2", "NP", "P2"),
        ("N3", "NP", ""),
    ]
    log_df = get_publication_log(
        spark, str(out / "city_results_publish_St.+%C3%9Clm")
    ).read()
    assert values(log_df, "is_verified") == [True]


def make_override(override_id, kind, minute, target_name=None):
    target_fields = {"statepostal": "QV", "raceid": 0, "target_name": target_name}
    return {
        "override_id": override_id,
        "kind": kind,
        "entered_at": at(minute),
        **target_fields,
    }


def test_desk_overrides_apply_to_latest_copy_from_next_poll(spark, landing, out):
    wire_calls = [None, True, True, False, True, True]
    landing.add(
        "wire_results",
        [
            record(1, "Ek", 5, minute, winner=call)
            for minute, call in enumerate(wire_calls)
        ]
        * 2,
    )
    winner_overrides = [
        make_override(3, "winner", 4, "Ek"),
        make_override(2, "winner", 4, "Other"),
        make_override(4, "winner", 4.5, "EK"),
    ]
    landing.add("desk_overrides", [make_override(1, "uncall", 2), *winner_overrides])
    published_df = publishing.desk_calls_publish(spark, landing.path, out_dir=str(out))
    assert values(
        published_df, "version_at", "wire_winner", "winner", "manual_winner"
    ) == [
        (at(0), None, None, False),
        (at(1), True, True, False),
        (at(2), True, False, False),
        (at(4), True, False, True),
        (at(5), True, False, False),
    ]
    (latest_row,) = read_json_lines(
        out / "desk_calls_publish/wire_county_publish/latest/wire_county_publish_QV"
    )
    assert (
        latest_row["winner"],
        latest_row["manual_winner"],
        "wire_winner" in latest_row,
    ) == (False, False, False)


def test_rehearsal_does_not_modify_live_product(spark, landing, out, product):
    folder, publish = product
    landing.add("wire_results", [*poll(0, 1, None), *poll(1, 3, 4)])
    publish()
    snapshot_before = snapshot_file_stats(folder / "latest"), sorted(
        (folder / "log").iterdir()
    )
    rehearsal_df = publishing.wire_county_publish(
        spark, landing.path, out_dir=str(out), rehearsal=True
    )
    assert (
        values(rehearsal_df, "version_at", "lastupdated")
        == [(at(0), "1988-01-01 00:00:00")] * 2
    )
    assert read_published_votes(out / "rehearsal_publish/wire_county_publish") == [
        7500,
        7500,
    ]
    assert (
        snapshot_file_stats(folder / "latest"),
        sorted((folder / "log").iterdir()),
    ) == snapshot_before


@pytest.mark.parametrize("n_copies", [3, 300])
def test_duplicate_records_are_written_once(strained, landing, out, n_copies):
    first, second = poll(0, 1, 2)
    landing.add("wire_results", [first, *[second] * n_copies])
    assert (
        publishing.wire_county_publish(strained, landing.path, out_dir=str(out)).count()
        == 2
    )
    assert read_published_votes(out / "wire_county_publish") == [1, 2]
    assert values(
        get_publication_log(strained, str(out / "wire_county_publish")).read(),
        "is_verified",
    ) == [True]


# Synthetic names that exercise null handling, quoting, escaping and encoding in the output formats.
EDGE_CASE_NAMES = [
    None,
    "",
    " ",
    '"',
    '""',
    'a "b", c',
    "\\",
    '\\"',
    "a\nb",
    "a\r\nb",
    "a\r",
    "#1",
    "null",
    "\ufeffé😀\t",
]


@pytest.mark.parametrize(
    ("job", "feed"),
    [
        (publishing.precinct_major_party_publish, "precinct"),
        (publishing.local_results_summary_publish, "local"),
    ],
)
def test_returned_rows_round_trip_through_published_files(
    spark, landing, out, job, feed
):
    common_fields = {"feed": feed, "party": "R", "statepostal": "Q{,*"}
    landing.add(
        "state_results",
        [line(n, name, n, **common_fields) for n, name in enumerate(EDGE_CASE_NAMES)],
    )
    published_df = job(spark, landing.path, out_dir=str(out))
    assert values(published_df, "line_no", "full_name") == [*enumerate(EDGE_CASE_NAMES)]
    assert {file.split("/")[-2] for file in published_df.inputFiles()} == {"versions"}


def test_returned_rows_exclude_parts_superseded_by_late_rows(spark, landing, out):
    first, second = poll(0, 1, 2)
    landing.add("wire_results", [first])
    initial_df = publishing.wire_county_publish(spark, landing.path, out_dir=str(out))
    landing.add("wire_results", [second])
    updated_df = publishing.wire_county_publish(spark, landing.path, out_dir=str(out))
    assert (values(initial_df, "votecount"), values(updated_df, "votecount")) == (
        [1],
        [1, 2],
    )


def test_older_version_with_missing_part_is_rewritten(spark, landing, out):
    landing.add("wire_results", [*poll(0, 1, 2), *poll(1, 3, 4)])
    publishing.wire_county_publish(spark, landing.path, out_dir=str(out))
    older_part, newer_part = sorted((out / "wire_county_publish/versions").iterdir())
    older_part.unlink()
    mtime_before = newer_part.stat().st_mtime_ns
    assert values(
        publishing.wire_county_publish(spark, landing.path, out_dir=str(out)),
        "votecount",
    ) == [1, 2, 3, 4]
    assert older_part.exists() and newer_part.stat().st_mtime_ns == mtime_before

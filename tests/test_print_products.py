import json
from pathlib import Path

import pytest

from tallydesk.plans import desk, maps, printing, races
from tests.building import (
    at,
    make_county_record,
    read_document_text,
    download,
    snapshot_file_stats,
    read_file_text,
    read_json_lines,
    line,
    record,
    values,
)

DEM, GOP = "Tervane", "Okravel"


def feature(feature_no, area_id, area_name):
    shape = {"layer": "counties", "geom_type": "Polygon", "arcs": [[feature_no]]}
    return {
        "feature_no": feature_no,
        "statepostal": "QV",
        "area_id": area_id,
        "area_name": area_name,
        **shape,
    }


@pytest.fixture
def two_counties(landing):
    counts = [("A", 0.5, DEM, 1200, 0.6), ("A", 0.5, GOP, 800, 0.4)]
    counts += [("B", 1.0, DEM, 300, 0.125), ("B", 1.0, GOP, 2100, 0.875)]
    records = [
        make_county_record(
            record_no,
            area,
            name,
            votes,
            precinctsreportingpct=reporting_fraction,
            votepct=share,
        )
        for record_no, (area, reporting_fraction, name, votes, share) in enumerate(
            counts
        )
    ]
    landing.add("wire_results", [*records, record(9, DEM, 1500)])
    landing.add("map_features", [feature(1, "A", "a")])
    return landing


def test_county_sheet_file(spark, two_counties, out):
    printing.president_county_sheet(spark, two_counties.path, out_dir=str(out))
    assert read_document_text(
        out / "president_county_sheet/president_county_sheet_QV_20201104-02-00"
    ).splitlines() == [
        "county;precinct_pct;dem_votes;dem_pct;gop_votes;gop_pct",
        "A;50%;1,200;60%;800;40%",
        "B;100%;300;12%;2,100;88%",
        "Total;;1,500;;2,900;",
    ]


def test_topline_report_file(spark, landing, out):
    timestamp_field = {"lastupdated": "2020-11-04T02:05:00.0Z"}
    senate_records = [
        record(
            10 + n,
            f"S{n}",
            1,
            raceid=n + 1,
            officename="U.S. Senate",
            party=party,
            winner=True,
            **timestamp_field,
        )
        for n, party in enumerate(["Dem", "Dem", "GOP", "GOP", "GOP", "Lib"])
    ]
    national_fields = {
        "unit_level": "national",
        "statepostal": "US",
        "votepct": 0.48,
        "electwon": 7,
        **timestamp_field,
    }
    uncalled_record = record(30, "H", 1, officename="State House")
    landing.add(
        "wire_results",
        [record(1, DEM, 1204, **national_fields), *senate_records, uncalled_record],
    )
    printing.topline_report(spark, landing.path, out_dir=str(out))
    report = read_document_text(out / "topline_report/topline_report_20201104-02-00")
    assert [text for text in report.splitlines() if text] == [
        "PRESIDENT",
        "Last updated: Nov  3, 08:05 PM",
        "Tervane:",
        "Electoral votes: 7",
        "Popular votes: 1,204",
        "Popular pct: 48.0%",
        "U.S. SENATE",
        "Last updated: Nov  3, 08:05 PM",
        "Dem: 35",
        "GOP: 33",
        "Ind: 2",
        "QV STATE HOUSE",
        "Last updated: unknown",
        "No winners called yet",
    ]


def test_race_status_for_zero_votes_ties_and_early_calls(spark, landing):
    # Each case: Dem votes, GOP votes, called winner, then the expected national map status and band and state map status.
    cases = {
        "a1": (0, 0, None, "no-votes", "no-votes", "no-votes"),
        "a2": (60, 40, None, f"{DEM}_leader", f"{DEM}_mid", f"{DEM}_leader"),
        "a3": (50, 50, None, "even", "even", "even"),
        "a4": (50, 50, GOP, f"{GOP}_winner", "even", "even"),
        "a5": (0, 0, DEM, f"{DEM}_winner", "no-votes", "no-votes"),
        "a6": (52, 48, GOP, f"{DEM}_leader", f"{DEM}_narrow", f"{DEM}_leader"),
        "a7": (30, 70, GOP, f"{GOP}_winner", f"{GOP}_wide", f"{GOP}_winner"),
    }
    entries = [
        (area, name, votes, case[2])
        for area, case in cases.items()
        for name, votes in zip((DEM, GOP), case)
    ]
    landing.add(
        "wire_results",
        [
            make_county_record(
                record_no,
                area,
                name,
                votes,
                votepct=votes / 100,
                winner=name == called_winner,
            )
            for record_no, (area, name, votes, called_winner) in enumerate(entries)
        ],
    )
    landing.add(
        "map_features",
        [feature(feature_no, area, area) for feature_no, area in enumerate(cases)],
    )
    national_rows = values(
        maps.national_county_map(spark, landing.path),
        "fipscode",
        "winner_or_leading",
        "band",
    )
    assert national_rows == [(area, *case[3:5]) for area, case in cases.items()]
    state_rows = values(
        maps.state_county_map(spark, landing.path), "county", "winner_or_leading"
    )
    assert state_rows == [(area, case[5]) for area, case in cases.items()]
    winner_rows = values(
        races.contest_leaders(spark, landing.path), "reportingunitid", "winner_only"
    )
    assert winner_rows == [
        (area, case[2] or "no-winner") for area, case in cases.items()
    ]


def test_map_files_include_shapes_and_colors_and_report_unmatched_areas(
    spark, two_counties, out
):
    maps.state_county_map(spark, two_counties.path, out_dir=str(out))
    (matched,) = read_json_lines(
        out / "state_county_map/state_county_map_QV_20201104-02-00"
    )
    assert (
        matched["county"],
        matched["arcs"],
        matched["fill_color"],
        matched["winner_margin"],
    ) == ("A", [[1]], "#115E9B", 0.2)
    (unmatched,) = read_json_lines(
        out / "state_county_map/state_county_map_QV_without_shape_20201104-02-00"
    )
    assert unmatched["county"] == "B"


def test_rebuilt_map_document_preserves_top_level_topology_fields(
    spark, two_counties, out
):
    shape = {
        "type": "MultiPolygon",
        "id": "B",
        "arcs": [[[0, -1]]],
        "properties": {"name": "Bee"},
    }
    topology_fields = {
        "type": "Topology",
        "bbox": [0, 0, 1.5, 2],
        "transform": {"scale": [0.01, 1e-9], "translate": [0, -3]},
        "arcs": [[[0, 0], [5, -5]]],
    }
    document = {
        **topology_fields,
        "objects": {"counties": {"geometries": [{**shape, "id": "unknown"}, shape]}},
    }
    valid_file = download(1, "topology", json.dumps(document).encode())
    newer_truncated_file = download(2, "topology", b"{", 9)
    two_counties.add("feed_files", [valid_file, newer_truncated_file])
    maps.rebuild_map_documents(spark, two_counties.path, out_dir=str(out))
    (file,) = out.glob("rebuild_map_documents/documents/*/part-*.json")
    shape_with_leader = {**shape, "properties": {"name": "Bee", "leader": GOP}}
    objects = {
        "counties": {"type": "GeometryCollection", "geometries": [shape_with_leader]}
    }
    assert json.loads(read_file_text(file)) == {
        "file_name": "QV/file",
        **topology_fields,
        "objects": objects,
    }


def test_collections_bundles_and_template_are_written_as_json(spark, two_counties, out):
    two_counties.add(
        "state_results", [line(1, "Ada", 2), line(2, "Ben", 3), line(3, "", 9)]
    )
    for job in (
        maps.pack_map_collections,
        races.race_bundles,
        desk.zeroed_results_template,
    ):
        job(spark, two_counties.path, out_dir=str(out))
    collection = json.loads(
        read_file_text(out / "pack_map_collections/counties_QV_20201104-02-00.json")
    )
    assert (collection["type"], collection["geometries"][0]["dem_votes"]) == (
        "GeometryCollection",
        1200,
    )
    (bundle,) = read_json_lines(out / "race_bundles/races_QV_local_20201104-02-00")
    assert [candidate["full_name"] for candidate in bundle["candidates"]] == [
        "Ben",
        "Ada",
    ]
    template = read_json_lines(out / "zeroed_results_template/zeroed_results")
    assert [entry["votecount"] for entry in template] == [0] * 5


def test_bundle_export_is_idempotent_and_preserves_earlier_runs(
    spark, two_counties, out
):
    def read_contents(folder):
        return {
            path.relative_to(folder): path.read_bytes()
            for path in folder.rglob("*")
            if path.is_file()
        }

    def export(**options):
        return printing.print_bundle_export(
            spark, two_counties.path, out_dir=str(out), **options
        )

    assert values(export(), "product", "file_format", "n_rows") == [
        ("electoral_map", "json", 1),
        ("electoral_vote_sheet", "csv", 2),
        ("president_county_sheet", "csv", 3),
        ("senate_county_sheet", "csv", 0),
        ("state_county_map", "json", 2),
        ("topline_report", "txt", 3),
    ]
    first_run_dir = out / "print_bundle_export/20201104-02-00"
    contents_before = read_contents(first_run_dir)
    assert all("20201104-02-00" in path.name for path in contents_before)
    export()
    assert read_contents(first_run_dir) == contents_before

    stats_before = snapshot_file_stats(first_run_dir / "topline_report")
    assert set(values(export(run_time=at(15)), "run_label")) == {"20201104-02-15"}
    assert snapshot_file_stats(first_run_dir / "topline_report") == stats_before


def test_poll_with_only_court_race_exports_six_readable_products(spark, landing, out):
    landing.add("wire_results", [record(1, "Ek", 5, officename="Supreme Court")])
    manifest = printing.print_bundle_export(
        spark, landing.path, out_dir=str(out)
    ).collect()
    texts = {
        row.product: read_document_text(
            Path(row.out_path, f"{row.product}_{row.run_label}")
        )
        for row in manifest
    }
    assert len(texts) == 6 and texts["electoral_map"] == ""
    assert (
        texts["senate_county_sheet"]
        == "county;precinct_pct;dem_votes;dem_pct;gop_votes;gop_pct\n"
    )

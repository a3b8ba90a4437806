import pytest

from tallydesk.plans import agate
from tallydesk.sinks.tables import get_latest_snapshot_path
from tests.building import (
    LandingZone,
    at,
    county,
    read_document_text,
    line,
    record,
    values,
)


def race(first_line_no, feed, office_id, seatname, district, *entries, **fields):
    race_fields = {
        "feed": feed,
        "office_id": office_id,
        "seatname": seatname,
        "district": district,
        **fields,
    }
    return [
        line(line_no, name, votes, votepct=percent, **race_fields)
        for line_no, (name, votes, percent) in enumerate(entries, first_line_no)
    ]


TWO_CANDIDATES = ("Ada", 3, "60"), ("Ben", 2, "40")
NO_LEADING_RESULTS = ("NO", 7, "87.5"), ("YES", 1, "12.5")


@pytest.fixture(scope="module")
def general_election(tmp_path_factory):
    landing = LandingZone(tmp_path_factory.mktemp("data"))
    council_entries = (
        ("Ana Núñez", 1200, "48.00"),
        ('Bo "Bud" Lee', 100, "40.00"),
        ("WRITE-IN", 30, "12.00"),
    )
    house_rows = race(
        1,
        "state_house",
        "0201",
        "State Representative District 10A",
        "10A",
        *TWO_CANDIDATES,
    )
    house_rows[0] |= {"party": "DFL", "incumbent": "True"}
    house_rows[1] |= {"party": "LIB", "incumbent": "Y"}
    landing.add(
        "state_results",
        [
            *house_rows,
            *race(5, "state_house", "0202", "At Large", "11", *TWO_CANDIDATES),
            *race(
                1,
                "district_court",
                "0001",
                "Judge - 4th District Court 012",
                "04",
                *TWO_CANDIDATES,
            ),
            *race(
                1,
                "high_court",
                "7001",
                "Associate Justice - Supreme Court 4",
                None,
                *TWO_CANDIDATES,
            ),
            *race(
                1,
                "county",
                "0391",
                "County Commissioner District 1",
                "01",
                *TWO_CANDIDATES,
                county_id_sos="27",
            ),
            *race(
                3,
                "county",
                "0391",
                "County Commissioner District 1",
                "01",
                *TWO_CANDIDATES,
                county_id_sos="90",
            ),
            *race(
                1,
                "local",
                "0351",
                "Council Member Ward 6 (Ulm) (Elect 2)",
                "43000",
                *council_entries,
            ),
            *race(
                4,
                "local",
                "0400",
                "Mayor (Ulm)",
                "43000",
                ("Cy Park", 200, "99"),
                ("WRITE-IN", 2, "1"),
            ),
            *race(
                6,
                "local",
                "0401",
                "Clerk (Ulm)",
                "43000",
                ("WRITE-IN", 9, "90"),
                ("Di", 1, "10"),
            ),
            *race(
                8,
                "local",
                "1131",
                "CITY QUESTION 1 (Ulm)",
                "43000",
                *NO_LEADING_RESULTS,
            ),
            *race(10, "local", "0400", "Mayor (Far)", "99000", *TWO_CANDIDATES),
            *race(
                1,
                "school",
                "5000",
                "School Board Member at Large (SSD #1)",
                "0001",
                *TWO_CANDIDATES,
            ),
            *race(
                3,
                "school",
                "5001",
                "School Board Member (ISD #1)",
                "0001",
                *TWO_CANDIDATES,
            ),
            *race(
                5,
                "school",
                "5031",
                "SCHOOL DISTRICT QUESTION 1 (ISD #1)",
                "0001",
                *NO_LEADING_RESULTS,
            ),
        ],
    )
    landing.add(
        "county_lookup",
        [county("27", "Hale"), county("02", "Arn"), county("90", "Far", metro=False)],
    )

    def add_lookup_table(name, fields, *rows):
        landing.add(
            name,
            [
                {"statepostal": "QV", "line_no": n, **dict(zip(fields, row))}
                for n, row in enumerate(rows)
            ],
        )

    add_lookup_table(
        "city_lookup",
        ("county_id_sos", "fips_code", "location_name"),
        *[(county_id, "43000", "City of Ulm") for county_id in ("90", "27", "02")],
        ("90", "99000", "City of Far"),
    )
    add_lookup_table(
        "school_lookup",
        ("county_id_sos", "school_dist_num", "location_name"),
        ("27", "0001", "VELMORA"),
        ("02", "0001", "Arn Lake"),
    )
    add_lookup_table(
        "question_lookup",
        ("county_id_sos", "office_id", "fips_code", "question_num", "question_body"),
        ("27", "1131", "43000", "CITY QUESTION 1 (Ulm)", "Pave^ &bull^ roads?"),
        ("90", "1131", "43000", "CITY QUESTION 1 (Ulm)", "Filed outside the metro"),
    )
    return landing.path


@pytest.fixture(scope="module")
def export(spark, general_election, tmp_path_factory):
    out = tmp_path_factory.mktemp("out")
    manifest = agate.agate_general_export(
        spark, general_election, out_dir=str(out), run_time=at(75)
    ).collect()
    export_dir = out / "agate_general_export"
    texts = [
        read_document_text(export_dir / row.file_name.removesuffix(".index.json"))
        for row in manifest
    ]
    return export_dir, {
        row.sheet: (row, text.splitlines()) for row, text in zip(manifest, texts)
    }


def test_export_writes_ten_sheets_named_by_sheet_and_run_time(export):
    _, sheets = export
    assert len(sheets) == 10
    assert sheets["cities"][0].file_name == "agate_QV_cities_20201104-03-15.index.json"
    assert all(
        row.n_lines == len([text for text in lines if text])
        for row, lines in sheets.values()
    )


def test_city_sheet_prints_contested_metro_races_once(export):
    assert export[1]["cities"][1] == [
        "@Elex_Head1:ULM",
        "@Elex_Head2:CITY COUNCIL WARD 6",
        "@Elex_Precinct:Open seats: 2",
        "@Elex_Precinct:3 of 4 precincts (75%)",
        "@Elex_Text_2tabsPlusPct:\tAna Núñez\t1,200\t48%",
        '@Elex_Text_2tabsPlusPct:\tBo "Bud" Lee\t100\t40%',
        "@Elex_Head2:CLERK",
        "@Elex_Precinct:3 of 4 precincts (75%)",
        "@Elex_Text_2tabsPlusPct:\tWRITE-IN\t9\t90%",
        "@Elex_Text_2tabsPlusPct:\tDi\t1\t10%",
    ]


def test_question_sheet_includes_question_text_and_lists_yes_first(export):
    assert export[1]["city_questions"][1] == [
        "@Elex_Head1:ULM",
        "@Elex_Text_Question:Question 1: Pave; • roads?",
        "@Elex_Precinct:3 of 4 precincts (75%)",
        "@Elex_Text_2tabsPlusPct:\tYes\t1\t12%",
        "@Elex_Text_2tabsPlusPct:\tNo\t7\t88%",
    ]


def test_legislative_candidates_have_party_and_incumbent_labels(export):
    assert export[1]["state_house"][1] == [
        "@Elex_Head1:District 10A",
        "@Elex_Precinct:3 of 4 precincts (75%)",
        "@Elex_Text_2tabsPlusPct:\tAda (i) - D\t3\t60%",
        "@Elex_Text_2tabsPlusPct:\tBen - LIB\t2\t40%",
    ]


def extract_headings(lines):
    return [text.split(":", 1)[1] for text in lines if text.startswith("@Elex_Head")]


def test_court_sheet_lists_high_court_first(export):
    assert extract_headings(export[1]["courts"][1]) == [
        "SUPREME COURT",
        "ASSOCIATE JUSTICE - SEAT 4",
        "4TH DISTRICT COURT",
        "JUDGE - SEAT 12",
    ]


def test_disambiguates_school_districts_with_same_number(export):
    assert extract_headings(export[1]["schools"][1]) == [
        "ARN LAKE",
        "VELMORA",
        "AT LARGE",
    ]


# Expected (heading, {printed name: vote percentage}) for each race, in sheet order.
EXPECTED_LISTINGS = {
    "agate_court_sheet": [
        ("SUPREME COURT", {"Ada": 60, "Ben": 40}),
        ("4TH DISTRICT COURT", {"Ada": 60, "Ben": 40}),
    ],
    "agate_county_sheet": [("HALE COUNTY", {"Ada": 60, "Ben": 40})],
    "agate_city_sheet": [
        ("ULM", {"Ana Núñez": 48, 'Bo "Bud" Lee': 40}),
        ("ULM", {"WRITE-IN": 90, "Di": 10}),
    ],
    "agate_school_sheet": [
        ("ARN LAKE", {"Ada": 60, "Ben": 40}),
        ("VELMORA", {"Ada": 60, "Ben": 40}),
    ],
    "agate_city_question_sheet": [("ULM", {"Yes": 12, "No": 88})],
    "agate_school_question_sheet": [("ARN LAKE", {"Yes": 12, "No": 88})],
}


@pytest.mark.parametrize("job", EXPECTED_LISTINGS)
def test_single_sheet_job_lists_entries_in_print_order(
    job, spark, general_election, request, concurrently
):
    def assert_listing_matches(job):
        listing_df = getattr(agate, job)(spark, general_election)
        assert values(
            listing_df, "race_no", "place_no", "heading", "full_name", "pct"
        ) == [
            (race_no, place_no, heading, *entry)
            for race_no, (heading, entries) in enumerate(EXPECTED_LISTINGS[job], 1)
            for place_no, entry in enumerate(entries.items(), 1)
        ]

    concurrently(request, assert_listing_matches)


def test_standalone_legislative_sheets_match_full_export(
    spark, general_election, export
):
    lines = values(
        agate.agate_legislative_sheets(spark, general_election),
        "feed",
        "line_no",
        "line_text",
    )
    assert lines == [
        ("state_house", *numbered_line)
        for numbered_line in enumerate(export[1]["state_house"][1], 1)
    ]


def test_reports_unparseable_seat_names_and_missing_question_text(spark, export):
    problems_df = spark.read.parquet(
        get_latest_snapshot_path(spark, str(export[0] / "problems"))
    )
    assert values(problems_df, "office_id", "problem") == [
        ("0202", "seat name doesn't parse"),
        ("5031", "question wording is missing"),
    ]


def test_primary_races_are_ordered_by_district_number_and_party(spark, landing, out):
    entries = [
        ("District 10", "GOP", "Ek", 5, {}),
        (
            "District 10",
            "GOP",
            "Fox",
            1500,
            {"winner": True, "incumbent": True, "precinctsreportingpct": 0.125},
        ),
        ("District 10", "Dem", "Unopposed", 9, {}),
        ("District 2B", "DFL", "Gay", None, {}),
        ("District 2B", "Dem", "Hu", None, {"first_name": None}),
    ]
    default_fields = {
        "election": "primary",
        "officename": "State House",
        "first_name": "Al",
        "votepct": 0.5,
    }
    landing.add(
        "wire_results",
        [
            record(
                record_no,
                name,
                votes,
                seatname=seat,
                party=party,
                **default_fields | fields,
            )
            for record_no, (seat, party, name, votes, fields) in enumerate(entries)
        ],
    )
    agate.agate_primary_sheets(spark, landing.path, out_dir=str(out))
    assert read_document_text(
        out / "agate_primary_sheets/agate_QV_state_house_20201104-02-00"
    ).splitlines() == [
        "@Elex_Head1:District 2B: D",
        "@Elex_Precinct:0 of 0 precincts (0%)",
        "@Elex_Text_2tabsPlusPct:\tAl Gay\t0\t50%",
        "@Elex_Text_2tabsPlusPct:\t Hu\t0\t50%",
        "@Elex_Head1:District 10: R",
        "@Elex_Precinct:0 of 0 precincts (12%)",
        '@Elex_Text_2tabsPlusPct:<saxo:ch value="226 136 154"/>\tAl Fox (i)\t1,500\t50%',
        "@Elex_Text_2tabsPlusPct:\tAl Ek\t5\t50%",
    ]

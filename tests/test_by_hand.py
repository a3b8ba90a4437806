"""Small test cases with manually computed results, covering how jobs handle ties, nulls and duplicates.

Every input result row is duplicated, so each case also verifies that identical rows are deduplicated.
"""

from typing import NamedTuple

import pytest

from tallydesk.catalog import get_jobs
from tests.building import (
    LandingZone,
    at,
    county,
    make_county_record,
    line,
    record,
    values,
)

DEM, GOP = "Tervane", "Okravel"


class JobCase(NamedTuple):
    tables: dict[str, list[dict]]
    columns: str
    expected: list


def lines(*rows, **lookups):
    return {"state_results": list(rows) * 2, **lookups}


def records(*rows, **lookups):
    return {"wire_results": list(rows) * 2, **lookups}


def lookup(columns, *rows):
    return [
        {"statepostal": "QV", "line_no": n, **dict(zip(columns.split(), row))}
        for n, row in enumerate(rows, 1)
    ]


def precinct(line_no, name, votes, minute=0, **fields):
    defaults = {
        "feed": "precinct",
        "office_id": "0101",
        "county_id_sos": "07",
        "precinct_id": "1",
        "party": "DFL",
    }
    return line(line_no, name, votes, minute, **defaults | fields)


def make_state_record(state, record_no, name, votes, minute=0, **fields):
    return record(
        record_no,
        name,
        votes,
        minute,
        statepostal=state,
        reportingunitid=state,
        **fields,
    )


def make_precinct_lines(precinct_no, president_votes, senate_votes):
    """Build a precinct's four result lines from the (DFL, R) vote counts for president and Senate."""
    entries = [(office, party) for office in ("0101", "0102") for party in ("DFL", "R")]
    return [
        precinct(
            4 * precinct_no + n,
            party,
            votes,
            precinct_id=str(precinct_no),
            office_id=office,
            party=party,
        )
        for n, ((office, party), votes) in enumerate(
            zip(entries, [*president_votes, *senate_votes])
        )
    ]


def make_overrides(*rows):
    columns = ("kind", "raceid", "target_name", "new_value")
    return [
        {
            "override_id": n,
            "entered_at": at(minute),
            "statepostal": "QV",
            **dict(zip(columns, fields)),
        }
        for n, (minute, *fields) in enumerate(rows)
    ]


def make_congress_record(record_no, first_name, last_name, district=2, **fields):
    seat_fields = {
        "officename": "U.S. House",
        "seatname": f"District {district}",
        "raceid": district,
    }
    return record(
        record_no,
        last_name,
        1,
        first_name=first_name,
        candidateid=record_no,
        **seat_fields,
        **fields,
    )


def make_roster_case(flag_column):
    flagged_fields = {"election": "primary", flag_column: True}
    rows = [record(1, "A", minute, minute, **flagged_fields) for minute in (0, 1, 3)]
    rows += [
        record(2, "B", 1, election="primary"),
        record(1, "C", 1, 2, unit_level="county", **flagged_fields),
    ]
    rows += [
        record(2, "A", 1, 3, **flagged_fields),
        record(1, "D", 1, 4, **{flag_column: True}),
    ]
    return JobCase(
        records(*rows),
        "version_at last_name",
        [(at(0), "A"), (at(3), "A"), (at(3), "A")],
    )


STATE_ROWS = [
    {"abbreviation": state, "electvotes": electoral_votes}
    | dict(
        zip(
            [
                "popular_vote_2016_dem",
                "popular_vote_2016_gop",
                "popular_vote_2016_total",
            ],
            votes_2016,
        )
    )
    for state, electoral_votes, votes_2016 in [
        ("AA", 3, (1, 3, 4)),
        ("BB", 3, (0, 0, 0)),
        ("CC", 4, (3, 1, 4)),
    ]
]
PRESIDENTIAL_RECORDS = [
    *[
        make_state_record("AA", 1, DEM, 9),
        make_state_record("AA", 2, DEM, 3),
        make_state_record("AA", 3, GOP, 1),
    ],
    *[
        make_state_record("BB", 4, DEM, 6),
        make_state_record("BB", 5, GOP, 2),
        make_state_record("CC", 6, DEM, None),
    ],
]
SENATE_FIELDS = {"officename": "U.S. Senate"}
QUESTION = {"seatname": "CITY QUESTION 1 (Ulm)"}
CONGRESS_FIELDS = {"feed": "us_house", "district": "2"}
STATE_SEAT_FIELDS = {"feed": "state_house", "district": "4B"}
WIRE_SEAT_FIELDS = {"officename": "State House", "seatname": "District 4B"}
DISTRICT_COLUMNS = "cong_dist jud_dist leg_dist mcd_fips school_dist_num"
# Counties a, b, c and d are adjacent in that order, e borders only b, and f has no neighbors.
COUNTY_FEATURES = [
    {
        "feature_no": n,
        "layer": "counties",
        "statepostal": "QV",
        "area_id": area,
        "arcs": [ring],
    }
    for n, (area, ring) in enumerate(
        zip("abcdef", [[1, 5], [-2, 5, 2, 4], [2, 3], [3], [4], [9]])
    )
]

CASES = {
    "wire_national_publish": JobCase(
        records(
            *[
                record(1, "A", None, minute, unit_level="national")
                for minute in (0, 1, 3)
            ],
            *[
                record(2, "Judge", minute, minute, officename="Supreme Court")
                for minute in (0, 1)
            ],
            record(1, "A", 5, 2),
            record(2, "A", None, 3, unit_level="national"),
        ),
        "version_at record_no votecount",
        [(at(0), 1, None), (at(3), 1, None), (at(3), 2, None)],
    ),
    "wire_statewide_publish": JobCase(
        records(
            *[
                record(n, "A", votes, n, officename="State House")
                for n, votes in enumerate([None, None, 0])
            ],
            record(9, DEM, 1, 1),
            record(8, "B", 1, 1, officename="U.S. House District 2"),
            record(1, "A", 7, 3, officename="State House", unit_level="district"),
        ),
        "version_at votecount",
        [(at(0), None), (at(2), 0)],
    ),
    "wire_incumbents_publish": make_roster_case("incumbent"),
    "wire_uncontested_publish": make_roster_case("uncontested"),
    "rehearsal_publish": JobCase(
        records(
            record(1, DEM, None),
            record(1, DEM, 5, 1),
            record(1, DEM, 5, 2, winner=True),
        ),
        "product version_at votecount winner",
        [
            ("wire_county_publish", at(0), 7500, None),
            ("wire_county_publish", at(2), 7500, True),
        ],
    ),
    "precinct_major_party_publish": JobCase(
        lines(
            *[
                precinct(1, "A", None, seatname=None),
                precinct(2, "B", 1, party="NP"),
                precinct(1, "Renamed", None, 1),
            ],
            precinct(1, "A", "n/a", 2, seatname="U.S. Senator"),
        ),
        "lastupdated officename votecount",
        [(at(0), "Local", None), (at(2), "U.S. Senate", None)],
    ),
    "precinct_president_flat_publish": JobCase(
        lines(
            *[
                precinct(1, "Ada Ek", 1),
                precinct(2, "Ben Um", None, precinct_id=None),
                precinct(1, "Too short", 9, 1),
            ],
            precinct_lookup=lookup(
                "county_id_sos precinct_id precinct_name",
                ("07", "1", "Old"),
                ("07", "1", "New"),
                ("07", None, "None"),
            ),
            county_lookup=[county("07", "Åre")],
        ),
        "line_no lookup_line precinct_name county_fips",
        [(1, 1, "Old", "007"), (1, 2, "New", "007"), (2, None, None, "007")],
    ),
    "snapshot_diff": JobCase(
        lines(
            *[line(1, "A", 1), line(2, None, "n/a"), line(3, "C", 3), line(4, "E", 5)],
            *[line(1, None, None, 1), line(2, "A", 9, 1), line(3, "A", " 1", 1)],
            *[line(4, "D", 4, 1), line(5, "E", 6, 1)],
        ),
        "cand_order change_kind old_votecount new_votecount",
        [("C", "removed", 3, None), ("D", "added", None, 4), ("E", "changed", 5, 6)],
    ),
    "lead_changes": JobCase(
        records(
            *[
                record(1, "A", votes, minute)
                for minute, votes in enumerate([2, 2, 3, 3, 9])
            ],
            *[
                record(2, "B", votes, minute)
                for minute, votes in enumerate([1, 2, 2, 5, 99])
            ],
            record(3, "B", None, 4),
        ),
        "fetched_at change_no new_candidateid vote_gap",
        [(at(3), 1, ord("B"), 2), (at(4), 2, ord("A"), 9)],
    ),
    "race_call_timeline": JobCase(
        records(
            *[
                record(1, "A", 1, minute, winner=called)
                for minute, called in [(0, True), (2, True), (3, None)]
            ],
            *[
                record(2, "B", 4),
                record(2, "B", 4, 1, winner=True),
                record(3, "B", 4, 1),
            ],
        ),
        "fetched_at last_name event_kind vote_lead",
        [(at(0), "A", "called", -3), (at(3), "A", "retracted", 1)],
    ),
    "reporting_milestones": JobCase(
        records(
            *[
                record(1, "A", n or None, n, precinctsreportingpct=pct)
                for n, pct in enumerate([None, 0.5, 0.9, 0.4])
            ],
            record(2, "B", 1, 1, precinctsreportingpct=1.0),
        ),
        "first_votes_at half_at ninety_at complete_at last_progress",
        [(at(1), at(1), at(2), None, 0.4)],
    ),
    "electoral_vote_timeline": JobCase(
        records(
            *[
                make_state_record("AA", 1, DEM, 2),
                make_state_record("AA", 2, GOP, 2),
                make_state_record("CC", 3, GOP, 1),
            ],
            *[
                make_state_record(state, n, DEM, None, 1, winner=True)
                for n, state in enumerate(["AA", "AA", "BB", "XX"])
            ],
            state_votes=STATE_ROWS,
        ),
        "fetched_at last_name called_ev leading_ev called_change has_majority",
        [
            (at(0), GOP, 0, 4, None, False),
            (at(0), DEM, 0, 0, None, False),
            (at(1), GOP, 0, 0, 0, False),
            (at(1), DEM, 6, 0, 6, True),
        ],
    ),
    "balance_of_power_timeline": JobCase(
        records(
            *[
                record(1, "A", 1, party="Dem", winner=True, **SENATE_FIELDS),
                record(2, "B", 5, party="GOP", **SENATE_FIELDS),
            ],
            *[
                record(3, "C", 2, party="GOP", raceid=2, **SENATE_FIELDS),
                record(4, "D", 2, raceid=2, **SENATE_FIELDS),
            ],
            record(5, "E", 1, party="GOP", raceid=3, **SENATE_FIELDS),
        ),
        "party n_called n_leading n_seats",
        [("Dem", 1, 0, 34), ("GOP", 0, 1, 30), ("Ind", 0, 0, 2)],
    ),
    "outstanding_vote_estimate": JobCase(
        records(
            make_county_record(1, "A", DEM, 10, precinctsreporting=1, precinctstotal=4),
            make_county_record(2, "A", GOP, 10, precinctsreporting=2, precinctstotal=4),
            make_county_record(3, "B", GOP, 7, precinctstotal=4),
        ),
        "counted_votes dem_lead outstanding_votes projected_dem projected_gop n_unprojected",
        [(27, -7, 60.0, 40.0, 47.0, 1)],
    ),
    "update_times_local": JobCase(
        records(
            record(1, "A", 1, lastupdated="2020-11-04T09:00:00.0Z"),
            record(2, "A", 1, lastupdated="2020-11-04T02:05:59.9Z"),
            *[
                record(3, "B", 1, lastupdated="2020-11-31T02:00:00.0Z"),
                record(4, "C", 1),
            ],
        ),
        "updated_text n_unreadable",
        [("Nov  3, 08:05 PM", 2)],
    ),
    "print_editions_as_of": JobCase(
        lines(
            *[precinct(1, "A", 1, 1, landed_at=at(40)), precinct(1, "A", 9, 5)],
            precinct(2, "A", 2, 5, landed_at=at(15)),
            precinct(1, "A", None, 50),
        ),
        "edition_at dem_votes",
        [
            (at(0), None),
            *[(at(m), 2) for m in (15, 30, 45)],
            *[(at(m), 0) for m in range(60, 781, 15)],
        ],
    ),
    "vote_drop_alerts": JobCase(
        lines(
            *[
                line(1, "A", votes, n)
                for n, votes in enumerate([5, 5, "n/a", 3, 4, 5, 9])
            ],
            line(2, "A", 1, 6),
        ),
        "fetched_at previous_at votes_lost recovered_at",
        [(at(3), at(1), 2, at(5)), (at(6), at(5), 4, None)],
    ),
    "race_arithmetic_audit": JobCase(
        lines(
            *[
                line(1, "A", 2, votes_office="4", votepct="50.01"),
                line(2, "B", 2, votes_office="9"),
            ],
            *[
                line(1, "A", 2, 1, votes_office="2", votepct="99.98"),
                line(2, "B", None, 1),
            ],
            line(1, "A", 2, 2, precinctstotal="0"),
        ),
        "fetched_at unreadable_count total_mismatch pct_mismatch bad_precincts",
        [(at(1), True, False, True, False), (at(2), False, True, False, True)],
    ),
    "feed_freshness": JobCase(
        lines(
            *[
                line(1, "A", 1, landed_at=at(3)),
                line(2, "B", 1, landed_at=at(4)),
                line(1, "A", 1, 3),
            ],
            line(1, "A", None, 1, feed="school"),
        ),
        "feed n_downloads n_missed longest_gap_s max_delay_s n_lines n_late",
        [("local", 2, 1, 180.0, 240.0, 3, 1), ("school", 1, 2, None, 6.0, 1, 0)],
    ),
    "lookup_coverage_audit": JobCase(
        lines(
            *[
                line(1, "A", 1),
                line(2, "A", 1),
                line(3, "B", 1, district=None),
                line(4, "C", 1, district="7"),
            ],
            city_lookup=lookup(
                "fips_code", ("43000",), ("43000",), (None,), ("7",), ("07",)
            ),
        ),
        "lookup_name code n_matches n_entries",
        [("city", "43000", 2, 1), ("city", None, 0, 1)],
    ),
    "linked_county_groups": JobCase(
        {
            "county_lookup": [
                county(f"0{n}", "Any", metro=n == 3) for n in range(1, 6)
            ],
            "city_lookup": lookup(
                "fips_code county_id_sos",
                *zip([*"aaa", None, None], "01 02 02 04 05".split()),
            ),
            "school_lookup": lookup(
                "school_dist_num location_name county_id_sos",
                *[("1", "X", "02"), ("1", "Y", "03"), ("1", "VELMORA", "04")],
            ),
        },
        "group_id n_counties touches_metro",
        [*[("01001", 3, True)] * 3, ("01004", 1, False), ("01005", 1, False)],
    ),
    "wire_level_reconciliation": JobCase(
        records(
            *[
                make_county_record(1, "A", DEM, 9),
                make_county_record(2, "A", DEM, 2),
                make_county_record(3, "B", DEM, None),
            ],
            record(4, DEM, 5),
        ),
        "upper_level n_lower lower_votes upper_votes vote_gap",
        [("national", 1, 5, None, None), ("state", 2, 2, 5, 3)],
    ),
    "source_reconciliation": JobCase(
        lines(
            *[precinct(1, "A", 7, minute) for minute in (0, 1, 3)],
            county_lookup=[county("07", "Åre")],
        )
        | records(
            make_county_record(1, "01007", DEM, 5, 1, party="Dem"), record(1, DEM, 5, 2)
        ),
        "fetched_at wire_at wire_votes vote_gap",
        [(at(0), None, None, None), (at(1), at(1), 5, 2), (at(3), at(2), None, None)],
    ),
    "closest_races": JobCase(
        records(
            *[record(1, "A", 4, raceid=2), record(2, "B", 4, raceid=2, winner=True)],
            *[
                record(3, "C", 1, raceid=1),
                record(4, "D", 1, raceid=1),
                record(5, "E", 3),
                record(6, "F", None),
            ],
            *[record(7, "Alone", 1, raceid=3), record(8, "Alone", 2, raceid=3)],
        ),
        "place_no leader_name runner_up_name margin is_called",
        [
            (1, "C", "D", 0.0, False),
            (2, "B", "A", 0.0, True),
            (3, "E", "F", 1.0, False),
        ],
    ),
    "multi_seat_leaders": JobCase(
        lines(
            *[
                line(n, *row, seatname="Council (Elect 2)")
                for n, row in enumerate(zip("AABCD", [0, 5, 3, 3, "n/a"]))
            ],
            line(9, "E", None, office_id="2"),
        ),
        "full_name n_seats standing",
        [
            ("A", 2, "in"),
            ("B", 2, "tied"),
            ("C", 2, "tied"),
            ("D", 2, "out"),
            ("E", 1, "no-votes"),
        ],
    ),
    "ballot_question_outcomes": JobCase(
        lines(
            *[
                line(n, *row, **QUESTION)
                for n, row in enumerate([("YES", 9), ("YES", 2), ("NO", 2), ("Yes", 5)])
            ],
            line(9, "YES", None, district=None, **QUESTION),
            question_lookup=lookup(
                "office_id fips_code question_title",
                *[
                    ("1001", "43000", "Old"),
                    ("1001", "43000", "New"),
                    ("1001", None, "X"),
                ],
            ),
        ),
        "question_title yes_share outcome",
        [("New", 0.5, "even"), (None, None, "no-votes")],
    ),
    "incumbents_trailing": JobCase(
        records(
            *[
                record(1, "Tied", 2, incumbent=True),
                record(2, "B", 9),
                record(3, "B", 2),
            ],
            *[
                record(4, "Behind", None, raceid=1, incumbent=True),
                record(5, "D", 1, raceid=1),
            ],
            *[
                record(6, "Ahead", 5, raceid=2, incumbent=True),
                record(7, "F", 1, raceid=2, winner=True),
            ],
        ),
        "last_name rival_name deficit standing",
        [("Ahead", "F", -4, "defeated"), ("Behind", "D", 1, "trailing")],
    ),
    "seats_and_votes": JobCase(
        lines(
            *[
                line(1, "A", 2, feed="us_house", party="R"),
                line(2, "B", 2, feed="us_house", party=None),
            ],
            *[
                line(n, "C", n, feed="us_house", party="R", district="2")
                for n in (3, 4)
            ],
        ),
        "party n_races n_led vote_share seat_share",
        [("R", 2, 1, 0.75, 1.0), (None, 1, 0, 0.25, 0.0)],
    ),
    "state_swing": JobCase(
        records(*PRESIDENTIAL_RECORDS, state_votes=STATE_ROWS),
        "statepostal dem_margin swing flipped",
        [("AA", 0.5, 1.0, True), ("BB", 0.5, None, False), ("CC", None, None, False)],
    ),
    "tipping_point_state": JobCase(
        records(*PRESIDENTIAL_RECORDS, state_votes=STATE_ROWS),
        "statepostal place_no running_ev is_tipping_point",
        [("AA", 1, 3, False), ("BB", 2, 6, True)],
    ),
    "candidate_name_matching": JobCase(
        lines(
            *[
                line(n, name, 1, **CONGRESS_FIELDS)
                for n, name in enumerate(
                    ['Ana "Nita" Núñez', "Bo Lund", "Cy Oakes", None]
                )
            ],
            line(4, "WRITE-IN", 1, party="WI", **CONGRESS_FIELDS),
        )
        | records(
            *[
                make_congress_record(1, "Ana", "Nunez", winner=True),
                make_congress_record(4, "Cy", "Oakes", district=3),
            ],
            *[
                make_congress_record(3, "Bo", "Land"),
                make_congress_record(2, "Bo", "Lind"),
            ],
        ),
        "line_no candidateid winner n_edits",
        [(0, 1, True, 0), (1, 2, False, 1), (2, None, None, None)],
    ),
    "manual_winner_overrides": JobCase(
        records(
            *[record(1, "A", 5, winner=True), record(2, "B", 4), record(3, None, 1)],
            record(4, "A", 5, winner=True, raceid=1),
            desk_overrides=make_overrides(
                *[(0, "uncall", 0), (1, "uncall", 0), (0, "winner", 1, "a")],
                *[(1, "winner", 0, "A"), (1, "winner", 0, "B"), (0, "winner", 0, "A")],
            ),
        ),
        "raceid last_name wire_winner winner manual_winner",
        [
            *[
                (0, "A", True, False, False),
                (0, "B", False, False, True),
                (0, None, False, False, False),
            ],
            (1, "A", True, True, False),
        ],
    ),
    "parse_seat_names": JobCase(
        lines(
            line(1, "A", 1, seatname="Council Member (Ulm) (Elect 2)"),
            line(2, "B", 1, seatname="CITY QUESTION 3 (Núr)"),
            line(3, "C", 1, seatname=None),
            line(
                1,
                "D",
                1,
                seatname="State Representative District 4B",
                feed="state_house",
            ),
            line(
                1,
                "E",
                1,
                seatname="Judge - 2nd District Court 11",
                feed="district_court",
            ),
        ),
        "title body_name seat open_seats question_no parse_error",
        [
            ("Council Member", "Ulm", None, "2", None, False),
            ("Judge", "2nd District Court", "11", None, None, False),
            ("State Representative", None, "4B", None, None, False),
            (None, None, None, None, "3", True),
        ],
    ),
    # These names are intentionally mis-encoded (mojibake).
    "repair_candidate_names": JobCase(
        lines(
            *[
                line(1, "JosÃ©", 1),
                line(1, "JosÃ©", 1, 1),
                line(2, "RenÃ©", 1),
                line(3, None, 1),
            ],
            desk_overrides=make_overrides(
                *[
                    (0, "rename", None, "JosÃ©", "José"),
                    (1, "rename", None, "JosÃ©", None),
                ],
                *[
                    (2, "rename", None, "José", "Joe"),
                    (3, "rename", None, "RENÃ©", "René"),
                ],
            ),
        ),
        "full_name repaired_name was_repaired still_garbled n_lines",
        [("JosÃ©", "José", True, False, 2), ("RenÃ©", "RenÃ©", False, True, 1)],
    ),
    "zeroed_local_template": JobCase(
        lines(
            *[line(1, "Withdrawn", 9), line(1, "A", 5, 1), line(2, "WRITE-IN", 1, 1)],
            line(3, "B", "n/a", 1, district=None),
            city_lookup=lookup(
                "county_id_sos fips_code location_name",
                ("07", "43000", "Ulm"),
                ("08", "43000", "Ulm"),
            ),
        ),
        "full_name county_id_sos votecount precinctsreporting precinctstotal",
        [("A", "07", 0, 0, 4), ("A", "08", 0, 0, 4), ("B", None, 0, 0, 4)],
    ),
    "unified_results": JobCase(
        lines(
            *[
                line(1, "A", 5, party="DFL", votepct="50"),
                line(2, "A", "n/a", party="DFL", votepct="25"),
            ],
            precinct(1, "B", 3, party=None),
        )
        | records(
            record(1, None, None, party="GOP", votepct=0.5),
            record(2, "C", 2, first_name="Di", winner=True, votepct=float("nan")),
        ),
        "origin seq_no unit_level full_name party_code votecount votefrac winner",
        [
            ("local", 2, "statewide", "A", "D", None, 0.25, False),
            ("precinct", 1, "precinct", "B", None, 3, None, False),
            ("wire", 1, "state", "", "R", None, 0.5, False),
            ("wire", 2, "state", "Di C", None, 2, None, True),
        ],
    ),
    # Without a suffix, each of these lines has 48 characters.
    "poll_feed_gates": JobCase(
        lines(
            *[
                line(1, "A", 1, suffix="é" * 53),
                line(1, "A", 1, suffix="é" * 52, feed="school"),
            ],
            *[line(n, "A", 1, feed="county") for n in (1, 2)],
        ),
        "feed n_lines n_chars feed_ok poll_ok",
        [
            ("county", 2, 97, False, False),
            *[(feed, 0, 0, False, False) for feed in ("district_court", "high_court")],
            *[("local", 1, 101, True, False), ("school", 1, 100, False, False)],
        ],
    ),
    "contiguous_leader_regions": JobCase(
        records(
            *[make_county_record(n, area, DEM, n) for n, area in enumerate("abcd", 1)],
            *[make_county_record(5, "c", GOP, 3), make_county_record(6, "e", GOP, 7)],
            map_features=COUNTY_FEATURES,
        ),
        "area_id leader region_id n_areas region_lead",
        [
            ("a", DEM, "a", 2, 3),
            ("b", DEM, "a", 2, 3),
            ("d", DEM, "d", 1, 4),
            ("e", GOP, "e", 1, 7),
        ],
    ),
    "neighbor_share_fill": JobCase(
        records(
            *[
                make_county_record(1, "a", DEM, 3),
                make_county_record(2, "a", GOP, 1),
                make_county_record(3, "b", DEM, 0),
            ],
            *[make_county_record(4, "c", DEM, 1), make_county_record(5, "c", GOP, 3)],
            map_features=COUNTY_FEATURES,
        ),
        "area_id dem_share fill_round",
        [
            ("a", 0.75, 0),
            ("b", 0.5, 1),
            ("c", 0.25, 0),
            ("d", 0.25, 1),
            ("e", 0.5, 2),
            ("f", None, None),
        ],
    ),
    "precinct_county_rollup": JobCase(
        lines(
            *[precinct(1, "A", 3), precinct(2, "A", 3, precinct_id=None)],
            *[
                precinct(3, "B", "n/a", party=None),
                precinct(4, "B", 2, party=None, county_id_sos="08"),
            ],
            county_lookup=[county("07", "Ash")],
        ),
        "tier county_id_sos party county_name votes vote_share n_precincts",
        [
            *[
                ("county", "07", "DFL", "Ash", 6, 1.0, 2),
                ("county", "07", None, "Ash", 0, 0.0, 1),
            ],
            ("county", "08", None, None, 2, 1.0, 1),
            *[
                ("nation", None, "DFL", None, 6, 0.75, 2),
                ("nation", None, None, None, 2, 0.25, 2),
            ],
            *[
                ("state", None, "DFL", None, 6, 0.75, 2),
                ("state", None, None, None, 2, 0.25, 2),
            ],
        ],
    ),
    "precinct_district_rollup": JobCase(
        lines(
            *[
                precinct(1, "A", 3),
                precinct(2, "B", 1, party="R"),
                precinct(3, "A", None, precinct_id="2"),
            ],
            precinct_lookup=lookup(
                f"county_id_sos precinct_id {DISTRICT_COLUMNS}",
                ("07", "1", *"88888"),
                ("07", "1", *"22222"),
            ),
        ),
        "district_kind district_code dem_votes gop_votes dem_margin",
        [
            (kind, *row)
            for kind in DISTRICT_COLUMNS.split()
            for row in [("2", 3, 1, 0.5), (None, 0, 0, None)]
        ],
    ),
    "precinct_outliers": JobCase(
        lines(
            *make_precinct_lines(10, (20, 0), (5, 15)),
            *[
                row
                for precinct_no in range(11, 22)
                for row in make_precinct_lines(precinct_no, (5, 15), (5, 15))
            ],
            *[
                row
                for precinct_no in range(22, 26)
                for row in make_precinct_lines(precinct_no, (15, 5), (15, 5))
            ],
            *make_precinct_lines(26, (19, 0), (5, 15)),
        ),
        "precinct_id is_outlier",
        [(str(precinct_no), precinct_no == 10) for precinct_no in range(10, 26)],
    ),
    "split_ticket_precincts": JobCase(
        lines(
            *[
                *make_precinct_lines(1, (3, 1), (1, 3)),
                *make_precinct_lines(2, (2, 2), (1, 3)),
            ],
            *[
                *make_precinct_lines(3, ("n/a", 1), (5, 0)),
                *make_precinct_lines(4, (0, 0), (3, 1)),
            ],
        ),
        "precinct_id president_share senate_share president_party dem_vote_gap",
        [("1", 0.75, 0.25, "DFL", 2), ("3", 0.0, 1.0, "R", -5)],
    ),
    "stream_source_comparison": JobCase(
        lines(
            line(1, "A", 10, 30, party="DFL", **STATE_SEAT_FIELDS),
            line(2, "B", "n/a", 30, party="R", **STATE_SEAT_FIELDS),
        )
        | records(
            *[
                record(1, "A", minute, minute, party="Dem", **WIRE_SEAT_FIELDS)
                for minute in (0, 60, 61)
            ],
            *[
                record(1, "A", None, 30, party="Dem", **WIRE_SEAT_FIELDS),
                record(2, "B", 1, 30, party="GOP", **WIRE_SEAT_FIELDS),
            ],
        ),
        "line_no wire_at vote_gap",
        [(1, at(0), 10), (1, at(60), -50)],
    ),
    "stream_update_windows": JobCase(
        records(
            *[
                record(1, name, 1, minute, lastupdated="2020-11-04T02:14:59.9Z")
                for minute, name in enumerate("AB")
            ],
            record(2, "A", 1, raceid=1, lastupdated="2020-11-04T02:15:00.0Z"),
            record(
                1,
                "A",
                1,
                raceid=2,
                lastupdated="2020-11-04T02:15:00.0Z",
                election="primary",
            ),
            record(3, "A", 1, raceid=3, lastupdated="soon"),
        ),
        "window_start window_end n_updates",
        [(at(0), at(15), 1), (at(15), at(30), 2)],
    ),
}


@pytest.mark.parametrize("job", CASES)
def test_job_returns_expected_rows(job, spark, tmp_path_factory, request, concurrently):
    base_dir = tmp_path_factory.getbasetemp()

    def assert_job_output(job):
        tables, columns, expected = CASES[job]
        landing = LandingZone(base_dir / f"by-hand-{job}")
        for table_name, rows in tables.items():
            landing.add(table_name, rows)
        assert (
            values(get_jobs()[job](spark, landing.path), *columns.split()) == expected
        )

    concurrently(request, assert_job_output)

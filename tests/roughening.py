"""Fuzz a dataset by injecting synthetic data quality issues for tests."""

import random
from collections.abc import Sequence
from pathlib import Path

import pyarrow.parquet as pq

from tallydesk.sources.tables import SCHEMAS
from tests.building import LandingZone

_COUNTS = [
    None,
    "",
    "0",
    "0",
    "7",
    "7",
    " 12 ",
    "007",
    "12\n",
    "\t3",
    "-1",
    "+4",
    "1,204",
    "1234567890",
    "٣",
    "2.0",
]
_NAMES = [
    None,
    "",
    " ",
    "WRITE-IN",
    "WRITE-IN",
    "YES",
    "NO",
    'Bo "Bud" Lee',
    "a,b;c\\",
    '"',
    "#1",
    "x\r\ny",
    "JosÃ©",
]
_FRACTIONS = [None, 0.0, 0.125, 0.35, 0.25, 0.5, 0.875, 1.0, float("nan"), float("inf")]
_VOTES = [None, 0, 0, 7, 7, -3, 1_204_000]
_FLAGS = [None, True, False]
_PARTIES = [None, "", "DFL", "R", "Dem", "GOP", "WI", "NP", "Ind"]
_PLACES = [None, "VELMORA", "City of Großtal", "City of City of Ärn", "zeta"]

# Replacement values by table and column. Unlisted columns get null or a value sampled from another row.
_FUZZ_VALUES_BY_TABLE = {
    "state_results": {
        **dict.fromkeys(
            ["precinctsreporting", "precinctstotal", "votecount", "votes_office"],
            _COUNTS,
        ),
        "votepct": [*_COUNTS, "12.5", "13.50", " 0.5 ", "5.", ".5", "1e2", "NaN"],
        "full_name": _NAMES,
        "party": _PARTIES,
        "incumbent": [None, "True", "Y", "true"],
        "seatname": [
            None,
            "District 4",
            " District ",
            "Judge - 4th District Court 007",
            "Soil District A District 9",
            "Special Election for School Board Member (SSD #1) (Elect 02)",
            "Special Election for Council Member (Velmora) (Elect 0)",
            "Mayor (Saint-Éloi) (Elect 1000)",
            "COUNTY QUESTION (Straße)",
        ],
    },
    "wire_results": {
        **dict.fromkeys(
            ["votecount", "electwon", "precinctsreporting", "precinctstotal"], _VOTES
        ),
        **dict.fromkeys(["votepct", "precinctsreportingpct"], _FRACTIONS),
        **dict.fromkeys(["incumbent", "uncontested", "winner"], _FLAGS),
        "first_name": _NAMES,
        "last_name": [*_NAMES, "Tervane", "Okravel"],
        "party": _PARTIES,
        "seatname": [
            None,
            "",
            "At Large",
            "District 010b",
            "District 1A",
            "District 2",
        ],
        "lastupdated": [
            None,
            "2020-11-04T03:15:09Z",
            "2020-02-30T03:15:09.1Z",
            "2020-11-04T03:15:60.0Z",
            "2020-11-04T24:00:00.0Z",
            "2020-11-04T03:15:09.1234567Z",
            "2020-11-01T06:30:00.000001Z",
            "2020-10-04T02:15:00.0Z",
            "2020-11-14T06:00:00.0Z",
            "2020-11-14T07:00:00.0Z",
        ],
    },
    "city_lookup": {"location_name": _PLACES},
    "school_lookup": {"location_name": _PLACES},
    "question_lookup": {"question_body": [None, "", "a^b &bull^ c &bull; d"]},
    "map_features": {"arcs": [None, [], [[]], [None, [None, 77]], [[77, -78]]]},
}

_PROTECTED_COLUMNS = {
    "feed",
    "election",
    "fetched_at",
    "landed_at",
    "line_no",
    "record_no",
    "feature_no",
    "override_id",
}
_NON_NULLABLE_COLUMNS = {
    "statepostal",
    "raceid",
    "reportingunitid",
    "candidateid",
    "officename",
    "unit_level",
    "layer",
    "entered_at",
    "kind",
}
_UNFUZZED_TABLES = {"county_lookup", "state_votes", "feed_files", "night_files"}


def fuzz_tables(source: Path, target: Path, seed: int, rate: float = 0.04) -> str:
    """Copy the tables, corrupting a fraction of values, duplicating some result rows and randomizing row order."""
    rng = random.Random(seed)
    landing = LandingZone(target)
    for table_name in SCHEMAS:
        rows = pq.read_table(source / f"{table_name}.parquet").to_pylist()
        if table_name.endswith("_results"):
            rows = list({tuple(row.values()): row for row in rows}.values())
        if table_name not in _UNFUZZED_TABLES:
            rows = [
                _fuzz_row(
                    row, rows, _FUZZ_VALUES_BY_TABLE.get(table_name, {}), rng, rate
                )
                for row in rows
            ]
        if table_name.endswith("_results"):
            rows += rng.choices(rows, k=len(rows) // 20)
        if table_name == "county_lookup":
            rows += [
                {**row, "fipscode": f"9{row['fipscode']}", "county_name": "Twin"}
                for row in rows[::2]
            ]
        rng.shuffle(rows)
        landing.add(table_name, rows[::2])
        landing.add(table_name, rows[1::2])
    return landing.path


def _fuzz_row(
    row: dict, rows: Sequence[dict], fuzz_values: dict, rng: random.Random, rate: float
) -> dict:
    fuzzed_row = dict(row)
    # Protect statepostal too, since line_no only identifies a row within its state.
    protected_columns = _PROTECTED_COLUMNS | (
        {"statepostal"} if "line_no" in row else set()
    )
    for column in row:
        if column not in protected_columns and rng.random() < rate:
            fallback_values = [
                rng.choice(rows)[column],
                *([] if column in _NON_NULLABLE_COLUMNS else [None]),
            ]
            fuzzed_row[column] = rng.choice(fuzz_values.get(column, fallback_values))
    return fuzzed_row

"""Tests that partitioned tables read and write only the partitions affected by a change."""

from itertools import product, starmap
from pathlib import Path

import pytest

from tallydesk import streaming
from tallydesk.operators.materialize import create_literal_df
from tallydesk.plans import history
from tallydesk.sinks import tables
from tallydesk.sinks.tables import PartitionedTable, Partitioning
from tests.building import count_scanned_files, line, values

SCHEMA = "state string, poll int, votes int"


def rows(spark, *records, schema=SCHEMA):
    return create_literal_df(spark, records, schema)


def test_filtered_read_scans_only_matching_partitions(spark, out):
    table = PartitionedTable(
        spark, str(out), SCHEMA, Partitioning(["state", "poll"]), ["state", "poll"]
    )
    table.upsert(
        rows(
            spark,
            *[(state, poll, 0) for state in ("QV", "ZZ", "YY") for poll in (1, 2)],
        ),
        0,
    )
    table.upsert(rows(spark, ("QV", 2, 7), ("ZZ", 2, 8)), 1)
    table.upsert(rows(spark, ("QV", 2, 99)), 1)
    state_df = table.read(like=rows(spark, ["QV"], schema="state string"))
    poll_df = table.read(like=rows(spark, [1], schema="poll int"))
    assert [count_scanned_files(df) for df in (table.read(), state_df, poll_df)] == [
        8,
        3,
        3,
    ]
    assert values(state_df) == [("QV", 1, 0), ("QV", 2, 7)]
    assert values(
        table.read(before=1, like=state_df.select("state", "poll")), "votes"
    ) == [0, 0]


def test_full_key_scans_one_bucket_and_partial_key_scans_all(spark, out):
    table = PartitionedTable(
        spark,
        str(out),
        SCHEMA,
        Partitioning(["state", "poll"], n_buckets=4),
        ["state", "poll"],
    )
    table.upsert(rows(spark, *[("QV", poll, poll) for poll in range(40)]), 0)
    full_key_df = table.read(
        like=rows(spark, ("QV", 7), schema="state string, poll int")
    )
    partial_key_df = table.read(like=rows(spark, [7], schema="poll int"))
    assert (count_scanned_files(full_key_df), count_scanned_files(partial_key_df)) == (
        1,
        4,
    ) and values(full_key_df) == values(partial_key_df) == [("QV", 7, 7)]


def test_partition_values_stay_distinct_on_collision_and_cannot_escape_table_directory(
    spark, out
):
    table = PartitionedTable(spark, str(out / "table"), SCHEMA, Partitioning(["state"]))
    states = [None, "", "0", "../qv", "QV", "q/v", "é" * 300]
    table.upsert(rows(spark, *[(state, n, 0) for n, state in enumerate(states)]), 0)
    table.revise(
        rows(spark, ("QV", 9, 9)), rows(spark, ["QV"], [None], schema="state string")
    )
    assert values(table.read(), "poll") == [1, 2, 3, 5, 6, 9] and [
        path.name for path in out.iterdir()
    ] == ["table"]
    table.revise(rows(spark), table.read().select("state"))
    assert table.is_empty() and table.read(before=2).count() == 6


@pytest.mark.parametrize(("key", "expected"), [([], [0, 1, 2]), (["state"], [2])])
def test_compaction_rewrites_only_fragmented_partition(
    spark, out, monkeypatch, key, expected
):
    monkeypatch.setattr(tables, "PIECES_PER_PARTITION", 2)
    table = PartitionedTable(spark, str(out), SCHEMA, Partitioning(["state"]), key)
    for batch_id, records in enumerate(
        [[("QV", 0, 0), ("ZZ", 0, 5)], [("QV", 0, 1)], [("QV", 0, 2)]]
    ):
        table.upsert(rows(spark, *records), batch_id)
    assert values(table.read().filter("state = 'QV'"), "votes") == expected and values(
        table.added_in(2), "votes"
    ) == [2]
    batch_ids = sorted(
        Path(file.partition(str(out))[2]).parts[1][:9]
        for file in table.read().inputFiles()
    )
    assert batch_ids == ["000000000", "000000002"]


@pytest.mark.parametrize(
    ("job", "shows_late_row"),
    [
        (streaming.stream_county_totals, "cand_order = 'Name 4'"),
        (streaming.live_results_loop, "n_rows = 4"),
        (history.results_upsert_latest, "full_name = 'Name 4'"),
    ],
)
def test_late_row_does_not_scan_other_state_partitions(
    spark, landing, out, job, shows_late_row
):
    def make_result_line(line_no, minute, state):
        return line(
            line_no,
            f"Name {line_no}",
            minute,
            minute,
            statepostal=state,
            feed="precinct",
            office_id="0101",
        )

    landing.add(
        "state_results",
        starmap(make_result_line, product((1, 2, 3), (0, 9), ("QV", "ZZ"))),
    )
    job(spark, landing.path, out_dir=str(out))
    other_state_files = {
        file: file.read_bytes() for file in out.rglob("_partition=ZZ*/*.parquet")
    }
    # Deliberately corrupt the other state's files so that any scan that opens one fails.
    for file in other_state_files:
        file.write_bytes(b"damaged")
    landing.add("state_results", [make_result_line(4, 0, "QV")])
    result_df = job(spark, landing.path, out_dir=str(out))
    assert len(other_state_files) >= 2 and set(
        out.rglob("_partition=ZZ*/*.parquet")
    ) == set(other_state_files)
    for file, content in other_state_files.items():
        file.write_bytes(content)
    assert result_df.filter(shows_late_row).count() == 1

"""Helpers for comparing a job's output with the result of its reference SQL query."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tallydesk import crosscheck
from tallydesk.sources.tables import SCHEMAS

REFERENCE_QUERIES = crosscheck.load_sql_statements()


def run_sql(statement: str, data_dir: str | Path) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
        return connection.sql(statement).to_arrow_table()


def assert_matches_sql(
    actual_df: DataFrame, job_name: str, data_dir: str | Path
) -> None:
    """Assert that a job's output matches its reference query, ignoring `out_path`, which SQL cannot reproduce."""
    actual_df = actual_df.drop("out_path")
    expected = run_sql(REFERENCE_QUERIES[job_name], data_dir)
    assert actual_df.columns == expected.column_names
    assert_same_rows(actual_df.toArrow().to_pylist(), expected.to_pylist())


def assert_same_rows(actual: Iterable[dict], expected: Iterable[dict]) -> None:
    """Assert that the rows are equal as multisets, within floating-point tolerance."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for got, want in zip(actual, expected):
        assert _values_match(
            got, want
        ), f"of {len(actual)} and {len(expected)} rows:\n got {got}\nwant {want}"
    assert len(actual) == len(expected)


def _sort_key(row: dict) -> str:
    return repr([value for value in row.values() if not isinstance(value, float)])


def _values_match(got: object, want: object) -> bool:
    if isinstance(got, dict) and isinstance(want, dict):
        return got == want or (
            list(got) == list(want)
            and all(_values_match(got[key], want[key]) for key in got)
        )
    if isinstance(got, float) and isinstance(want, float):
        return math.isclose(got, want, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(got) and math.isnan(want)
        )
    return got == want

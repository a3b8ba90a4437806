"""Helpers for building small input tables. All places, names and numbers in the tests are synthetic."""

import gzip
import itertools
import json
import re
from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from tallydesk.sources.tables import SCHEMAS

# A deliberately malformed result file, with a blank line, a line with too few fields and an unmatched quote.
_VALID_LINE = (
    'QV;07;;0351;Mayor (Velmora);43000;0101; Ana "Nita" Núñez;;;NP;3;4; 120 ;48.00;n/a'
)
SAMPLE_RESULT_FILE = f'{_VALID_LINE}\r\n\r\ntoo;few\n"{_VALID_LINE}'.encode("latin-1")

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<array<bigint>>": pa.list_(pa.list_(pa.int64())),
}


def at(minutes: float) -> datetime:
    """Return the timestamp `minutes` after 02:00 UTC on election night."""
    return datetime(2020, 11, 4, 2) + timedelta(minutes=minutes)


class LandingZone:
    """A data directory where every table starts empty and each `add` call appends one Parquet file."""

    def __init__(self, path: Path):
        self.path = str(path)
        self._numbers = itertools.count()
        for name in SCHEMAS:
            Path(self.path, f"{name}.parquet").mkdir(parents=True)
            self.add(name, [])

    def add(self, name: str, rows: Iterable[dict]) -> None:
        fields = re.findall(r"`?(\w+)`? ([\w<>]+)", SCHEMAS[name])
        table = pa.Table.from_pylist(
            list(rows),
            pa.schema([(field, _ARROW_TYPES[dtype]) for field, dtype in fields]),
        )
        pq.write_table(
            table,
            Path(
                self.path, f"{name}.parquet", f"part-{next(self._numbers):04d}.parquet"
            ),
        )


def line(
    line_no: int, name: str | None, votes: int | str | None, minute: float = 0, **fields
) -> dict:
    """Build one line of a state result file. Candidates are identified by name unless `cand_order` is given."""
    return {
        "statepostal": "QV",
        "feed": "local",
        "fetched_at": at(minute),
        "landed_at": at(minute + 0.1),
        "line_no": line_no,
        "office_id": "1001",
        "seatname": "Mayor (Velmora)",
        "district": "43000",
        "cand_order": name,
        "full_name": name,
        "party": "NP",
        "precinctsreporting": "3",
        "precinctstotal": "4",
        "votecount": None if votes is None else str(votes),
        **fields,
    }


def record(
    record_no: int, name: str | None, votes: int | None, minute: float = 0, **fields
) -> dict:
    """Build a state-level wire record for the presidential race. `fields` overrides the defaults."""
    return {
        "election": "general",
        "fetched_at": at(minute),
        "landed_at": at(minute + 0.1),
        "record_no": record_no,
        "raceid": 0,
        "reportingunitid": "state-QV",
        "candidateid": sum(map(ord, name or "")),
        "officename": "President",
        "statepostal": "QV",
        "unit_level": "state",
        "last_name": name,
        "votecount": votes,
        **fields,
    }


def make_county_record(
    record_no: int, fipscode: str, name: str, votes: int, minute: float = 0, **fields
) -> dict:
    unit = {
        "unit_level": "county",
        "reportingunitid": fipscode,
        "fipscode": fipscode,
        "reportingunitname": fipscode,
    }
    return record(record_no, name, votes, minute, **{**unit, **fields})


def download(
    file_id: int,
    kind: str,
    payload: bytes | None,
    minute: float = 0,
    file_name: str = "QV/file",
) -> dict:
    return {
        "file_id": file_id,
        "file_name": file_name,
        "kind": kind,
        "statepostal": "QV",
        "fetched_at": at(minute),
        "landed_at": at(minute + 0.1),
        "payload": payload,
    }


def county(county_id: str, name: str, metro: bool = True) -> dict:
    return {
        "fipscode": f"010{county_id}",
        "statepostal": "QV",
        "county_id_sos": county_id,
        "county_name": name,
        "fips": f"0{county_id}",
        "metro": metro,
    }


def values(df: DataFrame, *columns: str) -> list:
    """Collect the rows as a sorted list of tuples, or of scalars for a single column."""
    rows = [
        row[0] if len(row) == 1 else tuple(row)
        for row in df.select(*columns or df.columns).collect()
    ]
    return sorted(
        rows,
        key=lambda row: [
            (v is None, v) for v in (row if isinstance(row, tuple) else [row])
        ],
    )


def read_file_text(path: Path) -> str:
    content = path.read_bytes()
    return (gzip.decompress(content) if path.suffix == ".gz" else content).decode()


def read_document_index(doc_path: Path) -> dict:
    return json.loads(Path(f"{doc_path}.index.json").read_text())


def read_document_text(doc_path: Path) -> str:
    """Read and concatenate the part files listed in the document's index."""
    return "".join(
        read_file_text(doc_path.parent / part)
        for part in read_document_index(doc_path)["parts"]
    )


def read_json_lines(doc_path: Path) -> list[dict]:
    return [
        json.loads(text) for text in read_document_text(doc_path).split("\n") if text
    ]


def list_indexed_versions(doc_path: Path) -> list[str]:
    """Return the poll time of each version listed in an area's index."""
    return [
        entry["version"].rpartition("T")[2]
        for entry in read_document_index(doc_path)["versions"]
    ]


def snapshot_file_stats(folder: Path) -> dict[str, tuple[int, int]]:
    """Return the inode and modification time of each file in a folder, for detecting rewrites."""
    return {
        path.name: (path.stat().st_ino, path.stat().st_mtime_ns)
        for path in folder.iterdir()
        if path.is_file()
    }


def count_scanned_files(df: DataFrame) -> int:
    """Execute the query and sum Spark's `numFiles` metric over its file scans."""
    df.collect()
    n_files = 0
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        node_type, children = node.getClass().getSimpleName(), node.children()
        stack += [children.apply(i) for i in range(children.size())]
        if node_type == "AdaptiveSparkPlanExec":
            stack.append(node.executedPlan())
        elif node_type.endswith("QueryStageExec"):
            stack.append(node.plan())
        elif node_type == "FileSourceScanExec":
            n_files += node.metrics().apply("numFiles").value()
    return n_files


def make_result_file(
    *votes: int | str, office: str = "1001", name: str = "Núñez"
) -> bytes:
    race = f"QV;27;0001;{office};Mayor (Ulm);43000"
    lines = [
        f"{race};{n};{name} {n};;;NP;3;4;{count};50;99" for n, count in enumerate(votes)
    ]
    return "\r\n".join(lines).encode("latin-1")


def make_wire_file(state: str, *records: dict) -> bytes:
    unit = {
        "level": "county",
        "reportingunitid": state,
        "reportingunitname": "Åre",
        "fipscode": "1",
    }
    defaults = {"raceid": 0, "officename": "President", "statepostal": state, **unit}
    return json.dumps([defaults | overrides for overrides in records]).encode()

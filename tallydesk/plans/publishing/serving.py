"""Serving layer for the files that results pages read.

Each area has one index at a stable path under `latest/`. It is a standard document index that points to the area's
latest version, and its `versions` key lists every published version in the same format. Part files are stored in
`versions/`, named by poll timestamp. Only indexed files are served, so replacing the index publishes
and retracts versions atomically. An area whose versions have all been retracted has no parts.
"""

import posixpath
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallydesk.sinks.documents import (
    FileFormat,
    Index,
    content_hash,
    read_documents,
    read_index,
    read_parts,
    write_indexes,
    write_parts,
)
from tallydesk.sinks.files import open_folder

_EMPTY_INDEX: Index = {"n_rows": 0, "parts": [], "versions": []}


class ServingStore:
    """Manages one product's served files for a set of areas.

    Each version is represented by a Row with `area_document`, `document`, `n_rows` and `rows_digest` fields.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        file_format: FileFormat,
        area_documents: Iterable[str],
    ):
        self._spark, self._format = spark, file_format
        self._root = open_folder(spark, path)
        self._latest = open_folder(spark, f"{path}/latest")
        self._versions = open_folder(spark, f"{path}/versions")
        self._served = {
            name: read_index(self._latest, name) or _EMPTY_INDEX
            for name in area_documents
        }
        self._listed = {
            entry["version"]: entry
            for index in self._served.values()
            for entry in index["versions"]
        }
        self._written: dict[str, Index] = {}

    def has(self, version: Row) -> bool:
        return self._entry(version) is not None

    def lacking(self, versions: Sequence[Row]) -> set[str]:
        """Return the document names of indexed versions that are missing a part file."""
        indexed_versions = list(filter(self.has, versions))
        existing_parts = set(self._versions.names() if indexed_versions else [])
        return {
            version.document
            for version in indexed_versions
            if not existing_parts.issuperset(self._parts(version))
        }

    def file(
        self, df: DataFrame, part: Column, order: Sequence[str], columns: Sequence[str]
    ) -> None:
        """Write one deduplicated version per `document`. Versions are not visible until `serve` is called."""
        self._written |= write_parts(
            df,
            self._root,
            "versions",
            self._format,
            F.col("document"),
            part,
            order,
            columns,
            distinct=True,
        )

    def serve(self, versions: Sequence[Row]) -> None:
        """Update the area indexes to list only `versions` (given oldest first), skipping any not yet written."""
        target_indexes = dict.fromkeys(self._served, _EMPTY_INDEX)
        for version in filter(self.has, versions):
            entry = self._entry(version)
            target_indexes[version.area_document] = {
                **entry,
                "versions": [*target_indexes[version.area_document]["versions"], entry],
            }
        write_indexes(
            self._latest,
            {
                name: index
                for name, index in target_indexes.items()
                if index != self._served[name]
            },
        )

    def rows(self, versions: Sequence[Row], schema: StructType) -> DataFrame:
        """Read the rows of the given stored versions. Part files are immutable, so later runs don't alter the result."""
        parts = [part for version in versions for part in self._parts(version)]
        return read_parts(self._spark, self._versions, parts, self._format, schema)

    def faulty_latest(self, versions: Sequence[Row], schema: StructType) -> list[str]:
        """Read back each area's latest copy and return the documents that fail the row count or checksum check."""
        latest_by_area = {version.area_document: version for version in versions}
        served_df = read_documents(
            self._spark,
            self._latest.path,
            self._format,
            schema,
            latest_by_area,
            skip_damaged=True,
        )
        checksums_df = served_df.groupBy("document").agg(
            F.count("*"), F.hex(F.bit_xor(content_hash(schema)))
        )
        actual = set(map(tuple, checksums_df.collect()))
        expected = [
            (v.document, v.n_rows, self.has(v) and self._entry(v)["checksum"])
            for v in latest_by_area.values()
        ]
        return [fingerprint[0] for fingerprint in expected if fingerprint not in actual]

    def _parts(self, version: Row) -> list[str]:
        return [posixpath.basename(part) for part in self._entry(version)["parts"]]

    def _entry(self, version: Row) -> Index | None:
        metadata = {
            "version": version.document,
            "digest": f"{version.rows_digest % 2**64:016x}",
        }
        if new_entry := self._written.get(version.document):
            return {
                **metadata,
                **new_entry,
                "parts": [f"../{part}" for part in new_entry["parts"]],
            }
        existing_entry = self._listed.get(version.document)
        return (
            existing_entry
            if existing_entry and existing_entry["digest"] == metadata["digest"]
            else None
        )

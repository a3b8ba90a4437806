"""Shared run context for the files generated from one wire poll."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydesk.functions.times import run_label
from tallydesk.session import resolve_output_dir
from tallydesk.sinks.documents import document_name
from tallydesk.sources import wire_feed
from tallydesk.sources.tables import (
    get_default_run_time,
    get_latest_fetch_time,
    read_table,
)

EDITION_COL = "edition"


@dataclass(frozen=True)
class PollRun:
    """The entries of one wire poll, with the output directory and run label for their products.

    A run can also build several `editions` in one batch. In that case, entries and output rows carry their edition's
    label in the `edition` column, and each edition's products are written to separate subdirectories.
    """

    entries: DataFrame
    data_dir: str
    folder: str
    label: str
    has_poll: bool
    editions: Sequence[str] = ()

    @classmethod
    def start(
        cls,
        spark: SparkSession,
        data_dir: str,
        job_name: str,
        out_dir: str | None,
        run_time: datetime | None,
    ) -> Self:
        """Create a run from the latest poll, labeled with that poll's time unless `run_time` is given."""
        records = wire_feed.read_records(spark, data_dir)
        poll_time = get_latest_fetch_time(records)
        label = run_label(run_time or poll_time or get_default_run_time(records))
        output_dir = resolve_output_dir(spark, out_dir, job_name)
        return cls(
            wire_feed.get_poll_entries(records, poll_time),
            data_dir,
            output_dir,
            label,
            poll_time is not None,
        )

    def table(self, name: str) -> DataFrame:
        return read_table(self.entries.sparkSession, self.data_dir, name)

    def document(self, product: str, *area_cols: Column) -> Column:
        """Build a product's document name, such as `senate_county_sheet_QV_20201104-14-35`."""
        if not self.editions:
            return document_name(product, *area_cols, self.label)
        return F.concat_ws(
            "/",
            EDITION_COL,
            F.lit(product),
            document_name(product, *area_cols, F.col(EDITION_COL)),
        )

    @property
    def apart(self) -> list[str]:
        """The columns to add to every grouping key so that editions are processed separately."""
        return [EDITION_COL] if self.editions else []

    def in_each_edition(self, df: DataFrame) -> DataFrame:
        return (
            df.withColumn(EDITION_COL, F.explode(F.lit(list(self.editions))))
            if self.editions
            else df
        )

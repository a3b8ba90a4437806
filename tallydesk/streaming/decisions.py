"""Change detection for the desk's race calls, used to find the published polls that need reprocessing.

A decision is effective from its `entered_at`, but it may reach `desk_overrides` after later polls have been published,
and an editor may update or delete it. Each loop therefore keeps a ledger of the decisions its served files reflect.
A difference from the ledger affects only the polls of that decision's state, from its `entered_at` onward.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydesk.operators.materialize import checkpoint_to_storage
from tallydesk.plans.publishing.publisher import RETRACTED, VERSION_KEY
from tallydesk.sinks.tables import PartitionedTable, StoredTable
from tallydesk.sources.state_feed import POLL_KEY

_DECISION_COLUMNS = [
    "override_id",
    "entered_at",
    "kind",
    "statepostal",
    "raceid",
    "target_name",
]
_LEDGER_SCHEMA = """
    override_id bigint, entered_at timestamp_ntz, kind string, statepostal string, raceid bigint, target_name string,
    is_settled boolean"""


class OverrideDiff(NamedTuple):
    decisions: (
        DataFrame  # snapshot of the desk's calls, so that all products are consistent
    )
    outdated: (
        DataFrame | None
    )  # per-state polls processed with stale decisions, or None if there cannot be any


class DecisionLedger:
    def __init__(self, spark: SparkSession, path: str):
        self._table = StoredTable(spark, path, _LEDGER_SCHEMA)

    @contextmanager
    def review(
        self, overrides: DataFrame, publication_log: PartitionedTable
    ) -> Iterator[OverrideDiff]:
        """Diff the overrides against the ledger. `publication_log` must belong to a product whose areas are states.

        The overrides are committed to the ledger when the block exits successfully. Until then, changes are stored
        as unsettled, so their polls are reprocessed after a restart even if the desk has since reverted them.
        """
        race_calls = overrides.filter("kind IN ('uncall', 'winner')")
        decisions = checkpoint_to_storage(
            race_calls.select(*_DECISION_COLUMNS, F.lit(True).alias("is_settled"))
        )
        ledger_df = self._table.read()
        changes = checkpoint_to_storage(
            decisions.subtract(ledger_df).union(ledger_df.subtract(decisions))
        )
        if changes.isEmpty():
            yield OverrideDiff(decisions, None)
            return
        self._table.upsert(
            changes.withColumn("is_settled", F.lit(False)), self._table.next_batch()
        )
        yield OverrideDiff(
            decisions,
            (
                None
                if publication_log.is_empty()
                else _find_affected_polls(changes, publication_log)
            ),
        )
        self._table.replace(decisions)


def _find_affected_polls(
    changes: DataFrame, publication_log: PartitionedTable
) -> DataFrame:
    earliest_changes = changes.groupBy(F.col("statepostal").alias("area")).agg(
        F.min("entered_at").alias("since")
    )
    polls = publication_log.read(like=earliest_changes.select("area")).filter(
        F.col("outcome") != RETRACTED
    )
    return (
        polls.join(earliest_changes, "area")
        .filter("version_at >= since")
        .select(*VERSION_KEY)
        .toDF(*POLL_KEY)
    )

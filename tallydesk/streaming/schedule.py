"""Scheduling for the state products, which are built on each state's first poll and then every `stride` polls.

Whether a poll is due depends on its rank by fetch time, so a late or retracted poll shifts the schedule for all
later polls. The schedule persists the ranks and identifies the polls affected by a change.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallydesk.functions.numbers import false_if_null
from tallydesk.operators.materialize import checkpoint_to_storage
from tallydesk.sinks.tables import POLLS_BY_STATE, PartitionedTable
from tallydesk.sources.state_feed import POLL_KEY

# The state feeds are rate-limited, so their products are built on every fifth poll only.
STATE_POLL_STRIDE = 5

# A retracted poll keeps its row, with a null `poll_no`.
_SCHEDULE_SCHEMA = "statepostal string, fetched_at timestamp_ntz, poll_no bigint, is_due boolean, basis bigint"


class PollSchedule:
    def __init__(self, spark: SparkSession, path: str, stride: int = STATE_POLL_STRIDE):
        if stride < 1:
            raise ValueError("the stride must be at least 1")
        self._table = PartitionedTable(
            spark, path, _SCHEDULE_SCHEMA, POLLS_BY_STATE, POLL_KEY
        )
        self._stride = stride

    def read(self) -> DataFrame:
        return self._table.read().filter("poll_no IS NOT NULL")

    def plan(
        self,
        changed_polls: DataFrame,
        nonempty_polls: DataFrame,
        extra_states: DataFrame | None = None,
        digest_fn: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Return all polls of the affected states, with updated `poll_no` and `is_due` and a `needs_judging` flag.

        Polls in `changed_polls` that are missing from `nonempty_polls` are treated as retracted. `digest_fn` computes
        `basis`, a digest of each poll's other inputs, and is also applied to the polls of `extra_states`. A poll is
        flagged for reprocessing if its rows changed, if `is_due` changed, or if it is due and its digest changed.
        """
        affected_states = (
            changed_polls.select("statepostal")
            if extra_states is None
            else changed_polls.select("statepostal").union(extra_states)
        )
        stored_polls = self._table.read(like=affected_states).select(
            *POLL_KEY, F.struct("poll_no", "is_due", "basis").alias("was")
        )
        updates = changed_polls.join(
            nonempty_polls.withColumn("has_rows", F.lit(True)), POLL_KEY, "left"
        )
        exists = F.coalesce("has_rows", F.col("was.poll_no").isNotNull())
        rank = F.count_if(exists).over(
            Window.partitionBy("statepostal").orderBy("fetched_at")
        )
        polls = (
            stored_polls.join(
                updates.withColumn("has_rows", false_if_null("has_rows")),
                POLL_KEY,
                "full",
            )
            .withColumn("poll_no", F.when(exists, rank))
            .withColumn(
                "is_due", false_if_null((F.col("poll_no") - 1) % self._stride == 0)
            )
        )
        if digest_fn is None:
            polls = polls.withColumn("basis", F.lit(None).cast("bigint"))
        else:
            polls = checkpoint_to_storage(polls)
            polls = polls.join(
                digest_fn(polls.filter("is_due").select(*POLL_KEY)), POLL_KEY, "left"
            )
        is_unchanged = (
            "has_rows IS NULL AND is_due <=> was.is_due AND basis <=> was.basis"
        )
        return checkpoint_to_storage(
            polls.withColumn("needs_judging", ~F.expr(is_unchanged))
        )

    def store(self, plan: DataFrame) -> None:
        """Persist a plan after it has been applied. If a run stops before this, the next recomputes the same plan."""
        self._table.upsert(
            plan.filter("struct(poll_no, is_due, basis) IS DISTINCT FROM was"),
            self._table.next_batch(),
        )

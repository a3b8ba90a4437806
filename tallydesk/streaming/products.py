"""Incremental refresh of the live products from a feed, limited to the polls affected by a change.

A poll has no end marker, and its last rows may arrive after the next poll. It is therefore reprocessed in full
whenever its rows, due status, lookups or desk calls change. Regardless of how the input is split into batches,
the logs and served files converge to the result of processing it all in one batch.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydesk.election import GENERAL, LOCAL_FEEDS, NATION
from tallydesk.operators.materialize import create_literal_df, checkpoint_to_storage
from tallydesk.plans.publishing import state_products, wire_products
from tallydesk.plans.publishing.arrays import JsonArrayStore, ArraySource
from tallydesk.plans.publishing.publisher import (
    RETRACTED,
    VERSION_KEY,
    Draft,
    get_publication_log,
    publish,
)
from tallydesk.session import run_concurrently
from tallydesk.sinks.tables import PartitionedTable
from tallydesk.sources.lookup_versions import LookupHistory
from tallydesk.sources.overrides import apply_desk_calls
from tallydesk.sources.state_feed import POLL_KEY
from tallydesk.sources.tables import read_table
from tallydesk.streaming.decisions import DecisionLedger
from tallydesk.streaming.feeds import PollFeed
from tallydesk.streaming.schedule import STATE_POLL_STRIDE, PollSchedule

NATIONAL_PRODUCT = "wire_national_publish"
WIRE_STATE_PRODUCTS = ("wire_statewide_publish", "wire_county_publish")
_STATE_PRODUCTS = (state_products.JOINED, state_products.PRESIDENT_FLAT)
LIVE_PRODUCTS = (
    NATIONAL_PRODUCT,
    *WIRE_STATE_PRODUCTS,
    *[product.name for product in _STATE_PRODUCTS],
)

_LOOKUP_KIND_BY_TABLE = {
    "city_lookup": "city",
    "school_lookup": "school",
    "precinct_lookup": "precinct",
}


@dataclass(frozen=True)
class LiveProducts:
    """The products in one output directory. They are published concurrently, so a rejected one blocks no others."""

    spark: SparkSession
    data_dir: str
    folder: str
    desk_calls: bool = False
    json_arrays: bool = False
    stride: int = STATE_POLL_STRIDE
    history: LookupHistory | None = (
        None  # if None, lookups come from the tables in `data_dir`
    )
    newest_lookups: bool = (
        False  # use the history's latest versions for all polls instead of point-in-time versions
    )

    def refresh_wire(self, feed: PollFeed, changed_polls: DataFrame) -> None:
        if not self.desk_calls:
            self._publish_wire(feed, changed_polls)
            return
        ledger = DecisionLedger(self.spark, f"{self.folder}/wire/decisions")
        with ledger.review(
            read_table(self.spark, self.data_dir, "desk_overrides"), self._wire_log
        ) as diff:
            affected_polls = (
                changed_polls
                if diff.outdated is None
                else checkpoint_to_storage(
                    changed_polls.unionByName(diff.outdated).distinct()
                )
            )
            self._publish_wire(feed, affected_polls, diff.decisions)

    def refresh_calls(self, feed: PollFeed) -> None:
        """Apply desk calls that changed while the loop was stopped, without waiting for the next poll."""
        if self.desk_calls and not self._wire_log.is_empty():
            self.refresh_wire(
                feed,
                create_literal_df(
                    self.spark, [], "statepostal string, fetched_at timestamp_ntz"
                ),
            )

    def refresh_states(
        self,
        feed: PollFeed,
        changed_polls: DataFrame,
        states_with_new_lookups: DataFrame | None = None,
    ) -> None:
        schedule = PollSchedule(
            self.spark, f"{self.folder}/states/schedule", self.stride
        )
        plan = schedule.plan(
            changed_polls,
            feed.with_rows(changed_polls),
            states_with_new_lookups,
            self.history and self._lookup_digests,
        )

        def build_draft(
            product: state_products.NamedProduct, polls: DataFrame
        ) -> Draft:
            planned_polls = plan.join(
                polls.toDF(*POLL_KEY), POLL_KEY, "left_semi"
            ).filter("poll_no IS NOT NULL")
            due_polls, skipped_polls = (
                planned_polls.filter(condition).select(*POLL_KEY)
                for condition in ("is_due", "NOT is_due")
            )
            lookup_loaders = [
                partial(self._lookup, product.name, name, due_polls)
                for name in product.lookups
            ]
            draft = product.draft(
                *run_concurrently(
                    self.spark, [partial(feed.rows_of, due_polls), *lookup_loaders]
                )
            )
            return draft.skipping(skipped_polls.toDF(*VERSION_KEY)).covering(polls)

        if not (affected_polls := plan.filter("needs_judging")).isEmpty():
            tasks = [
                partial(self._publish, partial(build_draft, product), affected_polls)
                for product in _STATE_PRODUCTS
            ]
            run_concurrently(self.spark, tasks)
            schedule.store(plan)

    def refresh_summary(self, feed: PollFeed, changed_polls: DataFrame) -> None:
        def build_draft(polls: DataFrame) -> Draft:
            lines = feed.rows_of(polls.toDF(*POLL_KEY)).filter(
                F.col("feed").isin(*LOCAL_FEEDS)
            )
            return state_products.summary_draft(lines).covering(polls)

        if not changed_polls.isEmpty():
            self._publish(build_draft, changed_polls)

    def log(self, *products: str) -> DataFrame:
        """Return the combined publication logs, labeled by `product` and excluding retracted polls."""
        logs = [
            get_publication_log(self.spark, f"{self.folder}/{product}")
            .read()
            .withColumn("product", F.lit(product))
            for product in products
        ]
        return reduce(DataFrame.unionByName, logs).filter(F.col("outcome") != RETRACTED)

    @property
    def _wire_log(self) -> PartitionedTable:
        """The log of a per-state wire product. Either one works, since both record every poll of every state."""
        return get_publication_log(
            self.spark, f"{self.folder}/{WIRE_STATE_PRODUCTS[0]}"
        )

    def _publish_wire(
        self,
        feed: PollFeed,
        affected_polls: DataFrame,
        decisions: DataFrame | None = None,
    ) -> None:
        def build_draft(
            draft_fn: Callable[[DataFrame], Draft], is_national: bool, polls: DataFrame
        ) -> Draft:
            poll_keys = polls.toDF(*POLL_KEY).select(
                "fetched_at" if is_national else POLL_KEY
            )
            records = feed.rows_of(poll_keys).filter(F.col("election") == GENERAL)
            return draft_fn(
                records if decisions is None else apply_desk_calls(records, decisions)
            ).covering(polls)

        if not affected_polls.isEmpty():
            national_polls = affected_polls.withColumn(
                "statepostal", F.lit(NATION)
            ).distinct()
            tasks = [
                partial(
                    self._publish,
                    partial(build_draft, wire_products.national_draft, True),
                    national_polls,
                ),
                partial(
                    self._publish,
                    partial(build_draft, wire_products.statewide_draft, False),
                    affected_polls,
                ),
                partial(
                    self._publish,
                    partial(build_draft, wire_products.county_draft, False),
                    affected_polls,
                ),
            ]
            run_concurrently(self.spark, tasks)

    def _publish(
        self, build_draft: Callable[[DataFrame], Draft], polls: DataFrame
    ) -> None:
        polls = polls.select(*POLL_KEY).toDF(*VERSION_KEY)
        draft = build_draft(polls)
        # Changing a poll can mean that the next poll, previously logged as unchanged, now needs its own version.
        if (missing_versions := publish(draft, self.folder).missing) is not None:
            publish(build_draft(missing_versions), self.folder)
        if self.json_arrays and draft.file_format.source == "json":
            product_dir = f"{self.folder}/{draft.product}"
            log_df = get_publication_log(self.spark, product_dir).read(
                like=polls.select("area")
            )
            JsonArrayStore(self.spark, f"{product_dir}/arrays").serve(
                [ArraySource(draft.product, log_df, build_draft)]
            )

    def _lookup(self, product: str, lookup_name: str, polls: DataFrame) -> DataFrame:
        if self.history is None or lookup_name not in _LOOKUP_KIND_BY_TABLE:
            return state_products.recorded_lookup(
                product, lookup_name, polls, self.data_dir, self.folder
            )
        if self.newest_lookups:
            return self.history.newest(
                _LOOKUP_KIND_BY_TABLE[lookup_name], polls.select("statepostal")
            )
        return self.history.as_of(_LOOKUP_KIND_BY_TABLE[lookup_name], polls)

    def _lookup_digests(self, polls: DataFrame) -> DataFrame:
        return self.history.digests(
            _LOOKUP_KIND_BY_TABLE.values(), polls, self.newest_lookups
        )

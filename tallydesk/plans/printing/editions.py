"""Scheduled print editions: point-in-time snapshots of the published results, every 15 minutes by default."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallydesk.election import (
    CHAMBERS,
    NOMINEES,
    PRESIDENT,
    STATE_HOUSE,
    STATE_SENATE,
    US_SENATE,
    WIRE_DEM,
    WIRE_GOP,
)
from tallydesk.functions.times import ceil_to_period, run_label, timestamp_literal
from tallydesk.operators.materialize import (
    broadcast_if_small,
    create_literal_df,
    checkpoint_to_storage,
)
from tallydesk.plans.poll_run import EDITION_COL, PollRun
from tallydesk.plans.printing.bundle import PRODUCTS, write_empty_product
from tallydesk.plans.publishing import wire_products
from tallydesk.plans.publishing.publisher import (
    PUBLISHED,
    VERSION_KEY,
    Draft,
    get_publication_log,
    publish,
)
from tallydesk.session import resolve_output_dir, run_concurrently
from tallydesk.sinks.tables import StoredTable
from tallydesk.sources import wire_feed
from tallydesk.sources.tables import rows_of

# Maximum number of due editions per batch. Each batch is built as one query plan, grouped by edition.
EDITIONS_PER_BATCH = 24

# `sources` is a digest of the edition's source versions.
_EDITION_LOG_SCHEMA = """
    edition_at timestamp_ntz, product string, n_rows bigint, dem_total bigint, gop_total bigint, sources bigint"""

_COUNTY_LEVEL_PRODUCTS = (
    "state_county_map",
    "president_county_sheet",
    "senate_county_sheet",
)
_STATE_CHAMBERS = (STATE_SENATE, STATE_HOUSE)


def scheduled_print_runs(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    minutes: int = 15,
    until: datetime | None = None,
) -> DataFrame:
    """Build scheduled editions of the six print products from the versions published as of each edition.

    The three wire products are published first, under `published/`, so rejected polls are never printed. Edition
    times are poll times rounded up to a multiple of `minutes`; editions after `until` are skipped. Each edition
    uses the print bundle layout, in a directory named after its time. An edition already in the log is rebuilt only
    if late-arriving rows have changed its source versions. Returns the row count and both parties' totals for each
    edition and product: votes for sheets, areas led for maps, and seats for the topline report.
    """
    output_dir = resolve_output_dir(spark, out_dir, "scheduled_print_runs")
    records = wire_feed.read_records(spark, data_dir)
    builders = (
        wire_products.national_draft,
        wire_products.statewide_draft,
        wire_products.county_draft,
    )
    drafts = [build_draft(records) for build_draft in builders]
    logs = run_concurrently(
        spark,
        [
            partial(_get_published_versions, draft, f"{output_dir}/published")
            for draft in drafts
        ],
    )

    edition_log = StoredTable(
        spark, f"{output_dir}/editions", _EDITION_LOG_SCHEMA, ["edition_at"]
    )
    pending_editions = _build_editions(logs, minutes).join(
        edition_log.read(), ["edition_at", "sources"], "left_anti"
    )
    due_editions = sorted(
        row
        for row in pending_editions.collect()
        if until is None or row.edition_at <= until
    )
    for start in range(0, len(due_editions), EDITIONS_PER_BATCH):
        source_digests = dict(due_editions[start : start + EDITIONS_PER_BATCH])
        summaries = _write_editions(
            list(source_digests), drafts, logs, data_dir, output_dir
        )
        log_rows = [
            (edition.isoformat(), *summary, source_digests[edition])
            for edition, *summary in summaries
        ]
        edition_log.upsert(
            create_literal_df(spark, log_rows, _EDITION_LOG_SCHEMA),
            edition_log.next_batch(),
        )
    return edition_log.read().drop("sources")


def _get_published_versions(draft: Draft, root: str) -> DataFrame:
    publish(draft, root)
    log = get_publication_log(draft.rows.sparkSession, f"{root}/{draft.product}").read()
    return checkpoint_to_storage(
        log.select(
            F.lit(draft.product).alias("product"),
            *VERSION_KEY,
            "outcome",
            "rows_digest",
        )
    )


def _build_editions(logs: Sequence[DataFrame], minutes: int) -> DataFrame:
    """Return each `edition_at` and its `sources` digest, a running XOR where a version's hash replaces its predecessor's."""
    polls = reduce(DataFrame.unionByName, logs)
    version_hash = F.when(
        F.col("outcome") == PUBLISHED,
        F.xxhash64("product", *VERSION_KEY, "rows_digest"),
    )
    preceding_window = (
        Window.partitionBy("product", "area")
        .orderBy("version_at")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    hash_delta = version_hash.bitwiseXOR(
        F.zeroifnull(F.last(version_hash, ignorenulls=True).over(preceding_window))
    )
    deltas = polls.select(
        ceil_to_period(F.col("version_at"), minutes).alias("edition_at"),
        hash_delta.alias("change"),
    )
    edition_deltas = deltas.groupBy("edition_at").agg(
        F.bit_xor("change").alias("change")
    )
    running_digest = F.bit_xor("change").over(Window.orderBy("edition_at"))
    return edition_deltas.select(
        "edition_at", F.zeroifnull(running_digest).alias("sources")
    )


def _write_editions(
    editions: Sequence[datetime],
    drafts: Sequence[Draft],
    logs: Sequence[DataFrame],
    data_dir: str,
    folder: str,
) -> list[tuple]:
    """Write the editions' products and return (edition, product, row count, Democratic total, Republican total) tuples."""
    spark = logs[0].sparkSession
    national_offices = [
        office for office in (PRESIDENT, *CHAMBERS) if office not in _STATE_CHAMBERS
    ]
    offices_per_draft = (national_offices, _STATE_CHAMBERS, (PRESIDENT, US_SENATE))
    tasks = [
        partial(_entries, editions, *source)
        for source in zip(drafts, logs, offices_per_draft)
    ]
    national, statewide, county = run_concurrently(spark, tasks)
    labels = [run_label(edition) for edition in editions]
    run = PollRun(
        national.unionByName(statewide),
        data_dir,
        folder,
        labels[-1],
        has_poll=True,
        editions=labels,
    )

    def write_product(product: str) -> list[tuple]:
        product_df = PRODUCTS[product][0](
            replace(run, entries=county) if product in _COUNTY_LEVEL_PRODUCTS else run
        )
        totals_by_label = {
            label: totals
            for label, *totals in _summarize_editions(product, product_df).collect()
        }
        for label in set(labels) - totals_by_label.keys():
            write_empty_product(
                product_df.drop(EDITION_COL),
                f"{folder}/{label}/{product}",
                product,
                label,
            )
        return [
            (edition, product, *totals_by_label.get(label, (0, 0, 0)))
            for edition, label in zip(editions, labels)
        ]

    return sum(
        run_concurrently(
            spark, [partial(write_product, product) for product in PRODUCTS]
        ),
        [],
    )


def _entries(
    editions: Sequence[datetime], draft: Draft, log: DataFrame, offices: Sequence[str]
) -> DataFrame:
    """Return a product's entries for `offices`, using each area's latest published version as of each `edition`."""
    schedule = [
        F.struct(
            timestamp_literal(edition).alias("at"),
            F.lit(run_label(edition)).alias(EDITION_COL),
        )
        for edition in editions
    ]
    replaced_at = F.lead("version_at").over(
        Window.partitionBy("area").orderBy("version_at")
    )
    versions = log.filter(F.col("outcome") == PUBLISHED).withColumn(
        "replaced_at", replaced_at
    )
    active_versions = checkpoint_to_storage(
        versions.select("*", F.inline(F.array(*schedule)))
        .filter("version_at <= at AND (replaced_at IS NULL OR at < replaced_at)")
        .select("area", F.col("version_at").alias("fetched_at"), EDITION_COL)
    )
    records = draft.rows.withColumnsRenamed(
        {"version_at": "fetched_at", "electvotes": "electwon"}
    )
    entries = wire_feed.entries(
        rows_of(records, active_versions.drop(EDITION_COL).distinct()), within=["area"]
    )
    office_entries = checkpoint_to_storage(
        entries.filter(F.col("officename").isin(*offices))
    )
    return office_entries.join(
        broadcast_if_small(active_versions), ["area", "fetched_at"]
    ).drop("area")


def _summarize_editions(product: str, product_df: DataFrame) -> DataFrame:
    """Return the product's row count and both parties' totals for each edition in which it has rows."""

    def sum_by_edition(df: DataFrame, *value_cols: Column) -> DataFrame:
        return df.groupBy(EDITION_COL).agg(
            *[F.zeroifnull(F.sum(value_col)) for value_col in value_cols]
        )

    if product == "topline_report":
        seats = [
            F.when(F.col("caption") == party, F.col("figure"))
            for party in (WIRE_DEM, WIRE_GOP)
        ]
        return sum_by_edition(product_df, F.lit(1), *seats)
    if product.endswith("_map"):
        return sum_by_edition(
            product_df,
            F.lit(1),
            *[F.when(F.col("leader") == name, 1) for name in NOMINEES],
        )
    sheet_key = (
        [EDITION_COL]
        if product == "electoral_vote_sheet"
        else [EDITION_COL, "statepostal"]
    )
    total_row = F.max(F.struct("row_no", "dem_votes", "gop_votes")).alias("closing")
    votes = [
        F.translate(f"closing.{side}_votes", ",", "").cast("bigint")
        for side in ("dem", "gop")
    ]
    return sum_by_edition(
        product_df.groupBy(*sheet_key).agg(total_row), F.col("closing.row_no"), *votes
    )

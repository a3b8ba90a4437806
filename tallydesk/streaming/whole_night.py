"""End-to-end pipelines from raw downloads to served products.

Files are read from `night_files`, or from the `files_dir` directory. The lookups and both archives are written to the
`tables` subdirectory, which any other job can use as its data directory. A retry, or a late page, poll, lookup or desk
call, reprocesses and republishes only the affected polls, and a rerun ingests only new data.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallydesk.election import NATION
from tallydesk.operators.materialize import checkpoint_to_storage
from tallydesk.plans.agate import agate_general_export
from tallydesk.plans.publishing.publisher import PUBLISHED, COUNT_COLUMNS
from tallydesk.session import resolve_output_dir, run_concurrently
from tallydesk.sources import night_files
from tallydesk.sources.lookup_versions import LookupHistory
from tallydesk.sources.page_archive import PageArchive
from tallydesk.sources.tables import read_table, write_lookup_if_changed
from tallydesk.streaming.archiving import landing_files
from tallydesk.streaming.holding import start_poll_stream
from tallydesk.streaming.products import (
    LIVE_PRODUCTS,
    WIRE_STATE_PRODUCTS,
    LiveProducts,
)
from tallydesk.streaming.runner import CATCH_UP, Pace, await_all
from tallydesk.streaming.schedule import STATE_POLL_STRIDE


def publish_from_raw_files(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    files_dir: str | None = None,
    desk_calls: bool = False,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Load the lookups, archive both feeds, then publish the five live products and the agate sheets.

    This is a backfill: every product is built for every poll, using each state's latest lookups. The sheets are
    exported once the file stream has caught up. Returns the served versions, each with its row count, the number
    of rows named by a lookup, and its vote total.
    """
    output_dir = resolve_output_dir(spark, out_dir, "publish_from_raw_files")
    history = LookupHistory(spark, f"{output_dir}/tables")
    products = LiveProducts(
        spark,
        data_dir,
        output_dir,
        desk_calls,
        stride=1,
        history=history,
        newest_lookups=True,
    )
    _run_file_stream(products, files_dir, pace, quiet_seconds=None)
    agate_general_export(spark, f"{output_dir}/tables", out_dir=output_dir)
    published = products.log(*LIVE_PRODUCTS).filter(F.col("outcome") == PUBLISHED)
    return published.select(
        "product", "area", "version_at", "n_rows", "n_named", "votes", "is_latest"
    )


def live_raw_files_loop(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    files_dir: str | None = None,
    desk_calls: bool = True,
    stride: int = STATE_POLL_STRIDE,
    quiet_seconds: int | None = None,
    json_arrays: bool = False,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Refresh the five live products as raw files arrive, applying desk calls and point-in-time lookups.

    The state products are built on every `stride`-th poll. `quiet_seconds` buffers a poll's files until none has
    arrived for that long, and `json_arrays` also serves each JSON product as a single array. Returns each poll's
    outcome by product and area, with the version being served after it and that version's total, named and called
    row counts and vote total.
    """
    output_dir = resolve_output_dir(spark, out_dir, "live_raw_files_loop")
    history = LookupHistory(spark, f"{output_dir}/tables")
    products = LiveProducts(
        spark, data_dir, output_dir, desk_calls, json_arrays, stride, history
    )
    _run_file_stream(products, files_dir, pace, quiet_seconds)

    log_df = products.log(*LIVE_PRODUCTS).filter(
        ~(F.col("product").isin(*WIRE_STATE_PRODUCTS) & (F.col("area") == NATION))
    )
    version_window = Window.partitionBy("product", "area").orderBy("version_at")
    served_counts = F.last(
        F.when(F.col("outcome") == PUBLISHED, F.struct(*COUNT_COLUMNS)),
        ignorenulls=True,
    ).over(version_window)
    count_exprs = [
        F.zeroifnull(served_counts[name]).alias(name) for name in COUNT_COLUMNS
    ]
    return log_df.select(
        "product",
        "area",
        F.expr("version_at AS fetched_at"),
        "outcome",
        "serving_version",
        *count_exprs,
    )


def _run_file_stream(
    products: LiveProducts, files_dir: str | None, pace: Pace, quiet_seconds: int | None
) -> None:
    spark = products.spark
    tables_dir = f"{products.folder}/tables"
    write_lookup_if_changed(
        read_table(spark, products.data_dir, "county_lookup"),
        tables_dir,
        "county_lookup",
    )
    state_archive, wire_archive = (
        PageArchive(spark, f"{tables_dir}/{page_format.table}", page_format)
        for page_format in (
            night_files.result_page_format(),
            night_files.wire_page_format(),
        )
    )

    def process_wire_files(files: DataFrame) -> None:
        products.refresh_wire(
            wire_archive, checkpoint_to_storage(wire_archive.take_in(files))
        )

    def process_state_files(files: DataFrame) -> None:
        tasks = [
            partial(state_archive.take_in, files),
            partial(products.history.take_in, files),
        ]
        changed_polls, states_with_new_lookups = run_concurrently(spark, tasks)
        products.refresh_states(
            state_archive, checkpoint_to_storage(changed_polls), states_with_new_lookups
        )

    def process_batch(files: DataFrame) -> None:
        run_concurrently(
            spark,
            [partial(process_wire_files, files), partial(process_state_files, files)],
        )

    products.refresh_calls(wire_archive)
    read_stream = partial(
        landing_files, data_dir=products.data_dir, files_dir=files_dir, pace=pace
    )
    await_all(
        start_poll_stream(
            spark,
            read_stream,
            "statepostal",
            f"{products.folder}/files",
            pace,
            quiet_seconds,
            process_batch,
        )
    )

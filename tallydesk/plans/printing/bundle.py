"""Export all print products for one edition in a single job."""

from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydesk.election import CHAMBERS, PRESIDENT
from tallydesk.operators.materialize import create_literal_df, checkpoint_to_storage
from tallydesk.plans.maps import choropleths
from tallydesk.plans.poll_run import PollRun
from tallydesk.plans.printing import sheets, topline
from tallydesk.session import run_concurrently
from tallydesk.sinks.documents import JSON, SEMICOLON_CSV, TEXT, write_empty_document

PRODUCTS = {
    "topline_report": (topline.write_topline, TEXT),
    "electoral_vote_sheet": (sheets.write_electoral_sheet, SEMICOLON_CSV),
    "electoral_map": (choropleths.write_electoral_map, JSON),
    "state_county_map": (choropleths.write_state_county_maps, JSON),
    "president_county_sheet": (sheets.write_president_sheets, SEMICOLON_CSV),
    "senate_county_sheet": (sheets.write_senate_sheets, SEMICOLON_CSV),
}

MANIFEST_SCHEMA = "product string, run_label string, file_format string, n_rows bigint, out_path string"


def print_bundle_export(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Write the six print products to a directory named after the run, and return a manifest.

    The latest poll is read once, so the products are consistent. Reruns are idempotent, and earlier runs'
    directories are not modified. A product with no rows is written as an empty document. If there is no poll,
    nothing is written.
    """
    run = PollRun.start(spark, data_dir, "print_bundle_export", out_dir, run_time)
    run = replace(
        run,
        entries=checkpoint_to_storage(
            run.entries.filter(F.col("officename").isin(PRESIDENT, *CHAMBERS))
        ),
    )
    tasks = [partial(_write_product, run, product) for product in PRODUCTS]
    return create_literal_df(
        spark, run_concurrently(spark, tasks) if run.has_poll else [], MANIFEST_SCHEMA
    )


def write_empty_product(
    template_df: DataFrame, folder: str, product: str, label: str
) -> None:
    _, file_format = PRODUCTS[product]
    write_empty_document(
        template_df.sparkSession,
        folder,
        file_format,
        f"{product}_{label}",
        sheets.get_output_columns(template_df),
    )


def _write_product(run: PollRun, product: str) -> tuple[str, str, str, int, str]:
    write_fn, file_format = PRODUCTS[product]
    output_dir = f"{run.folder}/{run.label}/{product}"
    product_df = write_fn(replace(run, folder=output_dir))
    if not (n_rows := product_df.count()):
        write_empty_product(product_df, output_dir, product, run.label)
    return product, run.label, file_format.extension, n_rows, output_dir

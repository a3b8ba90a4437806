"""Serve JSON products in the format results pages fetch: a single gzipped array at a stable path.

A store's directory contains `latest/<product>_<area>.json.gz`, an identical copy named by poll timestamp in
`versions/`, and the `served` table, which tracks the contents of each latest file.
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydesk.election import HOME_CITY, PRIMARY
from tallydesk.functions.formats import text
from tallydesk.functions.numbers import finite_or_null
from tallydesk.functions.times import format_file_timestamp
from tallydesk.operators.materialize import (
    broadcast_if_small,
    checkpoint_to_storage,
    estimated_size_agg,
)
from tallydesk.plans.publishing import state_products, wire_products
from tallydesk.plans.publishing.publisher import VERSION_KEY, Draft, dry_run_publish
from tallydesk.session import resolve_output_dir, run_concurrently
from tallydesk.sinks.documents import document_name
from tallydesk.sinks.single_files import (
    JSON_ARRAY_FRAMING,
    SEGMENT_SCHEMA,
    read_fragments,
    with_integrity_check,
    write_single_files,
)
from tallydesk.sinks.tables import StoredTable
from tallydesk.sources.overrides import get_latest_overrides, read_overrides
from tallydesk.sources.state_feed import read_lines
from tallydesk.sources.wire_feed import read_records
from tallydesk.sources.wire_files import JSON_KEYS_BY_COLUMN

logger = logging.getLogger(__name__)

_GZIP_JSON_FRAMING = replace(JSON_ARRAY_FRAMING, is_compressed=True)
_PAGE_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss",
}
_INTERNAL_COLUMNS = ("version_at", "record_no", "line_no")

_FILE_KEY = ["product", "area"]
_SERVED_SCHEMA = f"""
    product string, area string, version struct<version_at: timestamp_ntz, rows_digest: bigint>, {SEGMENT_SCHEMA}"""
_ELEMENT_SCHEMA = """
    statepostal string, officename string, seatname string, level string, last string, full_name string, party string,
    votecount bigint, votepct double, winner boolean"""


def serve_json_arrays(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    city: str = HOME_CITY,
) -> DataFrame:
    """Serve the latest version of all seven JSON products as one compressed array per area, at a stable path.

    Polls are evaluated by the same rules as in each product's own job. A file is replaced only if its version has
    changed or it is corrupt. Returns every element read back from the served files, with the values that pages display.
    """
    general_df = read_records(spark, data_dir)
    primary_df = read_records(spark, data_dir, PRIMARY)
    lines = read_lines(spark, data_dir)
    party_overrides_df = get_latest_overrides(
        read_overrides(spark, data_dir, "party"), "target_name"
    )
    drafts = {
        "wire_national_publish": wire_products.national_draft(general_df),
        "wire_statewide_publish": wire_products.statewide_draft(general_df),
        "wire_county_publish": wire_products.county_draft(general_df),
        "wire_incumbents_publish": wire_products.incumbents_draft(primary_df),
        "wire_uncontested_publish": wire_products.uncontested_draft(primary_df),
        "local_results_summary_publish": state_products.summary_draft(lines),
        "city_results_publish": state_products.city_draft(
            lines, party_overrides_df, city
        ),
    }

    def build_source(product: str, draft: Draft) -> ArraySource:
        return ArraySource(
            product, checkpoint_to_storage(dry_run_publish(draft)), lambda _: draft
        )

    store = JsonArrayStore(
        spark, resolve_output_dir(spark, out_dir, "serve_json_arrays")
    )
    store.serve(
        run_concurrently(
            spark, [partial(build_source, *item) for item in drafts.items()]
        )
    )
    return (
        store.elements()
        .withColumn("element", F.from_json("text", _ELEMENT_SCHEMA))
        .selectExpr(
            *_FILE_KEY,
            "element_no",
            "bigint(size(json_object_keys(text))) AS n_keys",
            *[f"element.{key}" for key in ("statepostal", "officename", "seatname")],
            "element.level AS unit_level",
            "coalesce(element.last, element.full_name) AS candidate",
            *[f"element.{key}" for key in ("party", "votecount", "votepct", "winner")],
            "out_path",
        )
    )


class ArraySource(NamedTuple):
    product: str
    log: DataFrame  # publication log for the areas to serve
    draft_of: Callable[
        [DataFrame], Draft
    ]  # returns a draft containing at least the given polls (`area`, `version_at`)


class JsonArrayStore:
    def __init__(self, spark: SparkSession, path: str):
        self._path = path
        self._served = StoredTable(spark, f"{path}/served", _SERVED_SCHEMA, _FILE_KEY)

    def serve(self, sources: Sequence[ArraySource]) -> None:
        """Update each area's file to its latest published version.

        Areas that were never published get no file. Areas whose versions have all been retracted get an empty array.
        """
        latest_df = reduce(DataFrame.unionByName, map(_get_latest_versions, sources))
        integrity_df = with_integrity_check(
            self._served.read(like=latest_df.select(*_FILE_KEY)), self._path
        )
        served_df = integrity_df.groupBy(
            *_FILE_KEY, F.col("version").alias("served")
        ).agg(F.bool_and("is_sound").alias("is_sound"))
        stale_df = checkpoint_to_storage(
            latest_df.join(served_df, _FILE_KEY, "left").filter(
                "version IS DISTINCT FROM served OR NOT is_sound"
            )
        )
        n_bytes, stale_products, n_corrupt = stale_df.agg(
            estimated_size_agg(stale_df),
            F.collect_set("product"),
            F.count_if(~F.col("is_sound")),
        ).first()
        if n_corrupt:
            logger.error(
                "%d served files in %s were not as written, and are replaced",
                n_corrupt,
                self._path,
            )
        if not stale_products:
            return

        framing_df = stale_df.select(
            "document",
            _output_file_names(),
            F.lit("[\n").alias("head"),
            F.lit("\n]\n").alias("tail"),
        )
        element_dfs = [
            _build_array_elements(source, stale_df, n_bytes)
            for source in sources
            if source.product in stale_products
        ]
        segments_df = write_single_files(
            framing_df,
            reduce(DataFrame.unionByName, element_dfs),
            self._path,
            _GZIP_JSON_FRAMING,
        )
        self._served.upsert(
            segments_df.join(stale_df, "document"), self._served.next_batch()
        )

    def elements(self) -> DataFrame:
        """Read each element's `text` from the latest files, with its `product`, `area`, `element_no` and `out_path`."""
        elements_df = read_fragments(
            self._served.read().drop("version"), self._path, _GZIP_JSON_FRAMING
        )
        out_path = text(f"{self._path}/", F.col("name")).alias("out_path")
        return elements_df.select(
            *_FILE_KEY, F.col("fragment_no").alias("element_no"), "text", out_path
        )


def _get_latest_versions(offer: ArraySource) -> DataFrame:
    latest_version = F.max(
        F.when(F.col("is_latest"), F.struct("version_at", "rows_digest"))
    ).alias("version")
    file_metadata = {
        "product": F.lit(offer.product),
        "document": document_name(offer.product, F.col("area")),
    }
    return offer.log.groupBy("area").agg(latest_version).withColumns(file_metadata)


def _output_file_names() -> Column:
    """List the output paths, timestamped copy first, so pages never see a version that hasn't been archived."""
    document = F.col("document")
    timestamp = format_file_timestamp(F.col("version.version_at"))
    versioned_path = F.when(
        timestamp.isNotNull(), text("versions/", document, "_", timestamp, ".json.gz")
    )
    return F.array_compact(
        F.array(versioned_path, text("latest/", document, ".json.gz"))
    ).alias("names")


def _build_array_elements(
    offer: ArraySource, stale_df: DataFrame, n_bytes: int
) -> DataFrame:
    product_files_df = stale_df.filter(
        (F.col("product") == offer.product) & F.col("version").isNotNull()
    )
    versions_df = product_files_df.select("area", "version.version_at", "document")
    draft = offer.draft_of(versions_df.select(*VERSION_KEY))
    output_columns = [name for name in draft.columns if name not in _INTERNAL_COLUMNS]
    dtypes = dict(draft.rows.dtypes)
    values = [
        finite_or_null(F.col(name)) if dtypes[name] == "double" else F.col(name)
        for name in output_columns
    ]
    element = F.struct(
        *[
            value.alias(JSON_KEYS_BY_COLUMN.get(name, name))
            for name, value in zip(output_columns, values)
        ]
    )
    *_, section, position = F.lit(0), *map(F.col, draft.order)
    output_df = draft.rows.join(
        broadcast_if_small(versions_df, n_bytes), VERSION_KEY
    ).select("document", *draft.order, *output_columns)
    fragment_columns = {
        "section": section,
        "position": position,
        "text": F.to_json(element, _PAGE_JSON_OPTIONS),
    }
    return (
        output_df.distinct()
        .withColumns(fragment_columns)
        .select("document", *fragment_columns)
    )

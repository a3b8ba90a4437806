"""Versioned lookups that change during election night, and as-of joins from polls to their effective versions.

A state's version is effective from its `valid_from` until the next version's. Before the first, the lookup is empty.
Versions and polls are unioned into one timeline per state to avoid comparing every poll with every version.
"""

from collections.abc import Callable, Iterable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallydesk.functions.codes import row_hash
from tallydesk.operators.materialize import (
    broadcast_if_small,
    estimate_size_bytes,
    checkpoint_to_storage,
)
from tallydesk.operators.ranking import last_per_key
from tallydesk.session import run_concurrently
from tallydesk.sinks.files import open_folder
from tallydesk.sinks.tables import StoredTable
from tallydesk.sources.night_files import lookup_page_format
from tallydesk.sources.page_archive import PageArchive
from tallydesk.sources.state_feed import POLL_KEY, SHORT_DOWNLOAD_BYTES
from tallydesk.sources.tables import LOOKUP_FIELDS, SCHEMAS, write_lookup_if_changed

VERSION_KEY = ["statepostal", "valid_from"]

_MIN_VALID_FROM = "TIMESTAMP_NTZ '1900-01-01'"


def poll_column(lookup: DataFrame) -> list[str]:
    """Return the extra join key columns for a lookup: `fetched_at` if it has per-poll rows, otherwise none."""
    return ["fetched_at"] if "fetched_at" in lookup.columns else []


def align_lookups_to_polls(
    lookups: Sequence[DataFrame], polls: DataFrame
) -> list[DataFrame]:
    """If any lookup has per-poll rows, expand the others to the same grain."""
    if not any(map(poll_column, lookups)):
        return list(lookups)
    return [
        (
            lookup
            if poll_column(lookup)
            else lookup.join(polls.select(*POLL_KEY).distinct(), "statepostal")
        )
        for lookup in lookups
    ]


def join_versions_as_of(versions: DataFrame, polls: DataFrame) -> DataFrame:
    """As-of join each distinct poll to its effective version, dropping polls that have none."""
    version_starts = versions.select(
        "statepostal",
        F.col("valid_from").alias("fetched_at"),
        F.struct("*").alias("version"),
    )
    timeline = version_starts.unionByName(
        polls.select(*POLL_KEY).distinct(), allowMissingColumns=True
    )
    is_poll = F.col("version").isNull()
    state_window = Window.partitionBy("statepostal")
    effective_version = F.last("version", ignorenulls=True).over(
        state_window.orderBy("fetched_at", is_poll)
    )
    forward_filled = timeline.select(
        "fetched_at", is_poll.alias("is_poll"), effective_version.alias("in_force")
    )
    return forward_filled.filter("is_poll AND in_force IS NOT NULL").select(
        "fetched_at", "in_force.*"
    )


def get_rows_as_of(
    load_rows: Callable[[DataFrame], DataFrame], versions: DataFrame, polls: DataFrame
) -> DataFrame:
    """Return each poll's effective rows, with its `fetched_at`. Only the required versions are passed to `load_rows`."""
    poll_versions = checkpoint_to_storage(
        join_versions_as_of(versions.select(*VERSION_KEY), polls)
    )
    rows = load_rows(poll_versions.select(*VERSION_KEY))
    return rows.join(
        broadcast_if_small(poll_versions, estimate_size_bytes(poll_versions)),
        VERSION_KEY,
    ).drop("valid_from")


class LookupHistory:
    """Fetch history of the four state lookups, ingested from raw files into `<data_dir>/<kind>_lookup_versions/`.

    Each fetch creates a version, unless the total size of its pages is too small; it is then marked failed and ignored.
    Each state's latest version is also written to the unversioned lookup table, for jobs that don't need history.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark, self._data_dir = spark, data_dir
        self.archives = {
            kind: PageArchive(
                spark, f"{data_dir}/{kind}_lookup_versions", lookup_page_format(kind)
            )
            for kind in LOOKUP_FIELDS
        }
        for kind in LOOKUP_FIELDS:
            open_folder(spark, data_dir).create(f"{kind}_lookup")

    def take_in(self, files: DataFrame) -> DataFrame:
        """Ingest new election-night lookup files. Returns the distinct states of all lookup files in the input."""
        files = checkpoint_to_storage(files.filter(F.col("kind").isin(*LOOKUP_FIELDS)))

        def ingest_lookup(kind: str) -> None:
            self.archives[kind].take_in(files)
            write_lookup_if_changed(self.newest(kind), self._data_dir, f"{kind}_lookup")

        if kinds := files.agg(F.collect_set("kind")).first()[0]:
            run_concurrently(
                self._spark, [partial(ingest_lookup, kind) for kind in kinds]
            )
        return files.select("statepostal").distinct()

    def fetches(self, kind: str, states: DataFrame | None = None) -> DataFrame:
        """Return one row per fetch, with `n_bytes`, `has_failed` and the `valid_from` in effect after that fetch."""
        fetches = (
            self.archives[kind]
            .pages.read(like=states)
            .groupBy(*POLL_KEY)
            .agg(
                F.sum("n_bytes").alias("n_bytes"),
                F.expr("bit_xor(xxhash64(fetched_at, file_name, file_id)) digest"),
            )
            .withColumn("has_failed", F.col("n_bytes") <= SHORT_DOWNLOAD_BYTES)
        )
        last_success_at = F.max(F.when(~F.col("has_failed"), F.col("fetched_at")))
        return fetches.withColumn(
            "valid_from",
            last_success_at.over(
                Window.partitionBy("statepostal").orderBy("fetched_at")
            ),
        )

    def versions(self, kind: str, states: DataFrame | None = None) -> DataFrame:
        """Return one row per version, with `valid_to`, its failed fetch count (`n_failed`) and a `digest` of its files."""
        return (
            self.fetches(kind, states)
            .filter("valid_from IS NOT NULL")
            .groupBy(*VERSION_KEY)
            .agg(
                F.count_if("has_failed").alias("n_failed"),
                F.min_by("digest", "fetched_at").alias("digest"),
            )
            .withColumn(
                "valid_to",
                F.lead("valid_from").over(
                    Window.partitionBy("statepostal").orderBy("valid_from")
                ),
            )
        )

    def lines(self, kind: str, versions: DataFrame) -> DataFrame:
        """Read the lines of the given versions (`statepostal`, `valid_from`) without scanning other versions' files."""
        return (
            self.archives[kind]
            .rows_of(versions.toDF(*POLL_KEY))
            .withColumnRenamed("fetched_at", "valid_from")
        )

    def newest(self, kind: str, states: DataFrame | None = None) -> DataFrame:
        versions = self.versions(kind, states).filter("valid_to IS NULL")
        return self.lines(kind, versions.select(*VERSION_KEY)).drop("valid_from")

    def as_of(self, kind: str, polls: DataFrame) -> DataFrame:
        """Return the lookup rows in effect for each state and `fetched_at`, which can be any timestamp."""
        return get_rows_as_of(
            partial(self.lines, kind),
            self.versions(kind, polls.select("statepostal")),
            polls,
        )

    def digests(
        self, kinds: Iterable[str], polls: DataFrame, latest_only: bool = False
    ) -> DataFrame:
        """Return a combined hash (`basis`) for each poll with any of these lookups. It changes when any of them does."""

        def get_poll_digests(kind: str) -> DataFrame:
            versions = self.versions(kind, polls.select("statepostal"))
            if latest_only:
                versions = versions.filter("valid_to IS NULL").withColumn(
                    "valid_from", F.expr(_MIN_VALID_FROM)
                )
            return join_versions_as_of(versions, polls).select(
                *POLL_KEY, F.xxhash64(F.lit(kind), "digest").alias("basis")
            )

        return (
            reduce(DataFrame.union, map(get_poll_digests, kinds))
            .groupBy(*POLL_KEY)
            .agg(F.bit_xor("basis").alias("basis"))
        )


class LookupSnapshotStore:
    """Snapshots of a lookup table that is updated in place, as observed by a data product.

    Each version is stored as its rows plus a header row with their `digest`, so an emptied state still has a version.
    """

    def __init__(self, spark: SparkSession, folder: str, name: str):
        schema = f"{SCHEMAS[name]}, valid_from timestamp_ntz, digest decimal(38,0)"
        self._table = StoredTable(spark, f"{folder}/{name}", schema, VERSION_KEY)

    def as_of(
        self,
        polls: DataFrame,
        current_lookup: DataFrame,
        get_processed_polls: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Record any changes and return the lookup for `polls`. Changes take effect after the state's last processed poll."""
        digests = current_lookup.groupBy("statepostal").agg(
            F.sum(row_hash(current_lookup.columns).cast("decimal(20,0)"))
            .cast("decimal(38,0)")
            .alias("digest")
        )
        if not self._table.next_batch():
            self._record(
                current_lookup.unionByName(digests, True).withColumn(
                    "valid_from", F.expr(_MIN_VALID_FROM)
                )
            )
            return current_lookup

        previous_digests = last_per_key(
            self._heads(), ["statepostal"], "valid_from"
        ).selectExpr("statepostal", "digest AS was")
        compared = digests.join(previous_digests, "statepostal", "full").withColumn(
            "digest", F.zeroifnull("digest")
        )
        changed = checkpoint_to_storage(
            compared.filter("digest != zeroifnull(was)").drop("was")
        )
        if not changed.isEmpty():
            valid_from = F.expr(
                f"coalesce(max(fetched_at) + INTERVAL 1 MICROSECOND, {_MIN_VALID_FROM}) AS valid_from"
            )
            changed_with_polls = changed.join(
                get_processed_polls(changed.select("statepostal")),
                "statepostal",
                "left",
            )
            headers = broadcast_if_small(
                changed_with_polls.groupBy(*changed.columns).agg(valid_from)
            )
            self._record(
                current_lookup.join(headers.drop("digest"), "statepostal").unionByName(
                    headers, True
                )
            )
        if self._table.next_batch() == 1:
            return current_lookup
        return get_rows_as_of(self._rows_of, self._heads(), polls)

    def _record(self, rows: DataFrame) -> None:
        self._table.upsert(rows, self._table.next_batch())

    def _heads(self) -> DataFrame:
        return (
            self._table.read()
            .filter("digest IS NOT NULL")
            .select(*VERSION_KEY, "digest")
        )

    def _rows_of(self, versions: DataFrame) -> DataFrame:
        return self._table.read(like=versions).filter("digest IS NULL").drop("digest")

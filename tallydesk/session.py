"""SparkSession setup tuned for the jobs, and helpers for reading their configuration."""

import logging
import sys
import uuid
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

logger = logging.getLogger(__name__)

T = TypeVar("T")

CHECKPOINT_SETTING = "spark.checkpoint.dir"
OUTPUT_SETTING = "spark.tallydesk.outputDir"
SHARED_MOUNTS_SETTING = "spark.tallydesk.sharedMounts"
WAREHOUSE_SETTING = "spark.sql.warehouse.dir"
STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Repeated snapshots compress to a few bytes per row, so input splits must be small in bytes.
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.files.openCostInBytes": "512k",
    # Capturing the Python call site of every column expression costs more than many of these jobs' stages.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Live jobs reuse the same few hundred generated classes in every batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    STATE_STORE_SETTING: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class RowLimit:
    """A row count threshold at which a job switches execution strategy. It never affects results."""

    setting: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.setting, str(self.default)))


ROWS_PER_SLICE = RowLimit("spark.tallydesk.rowsPerSlice", 250_000)
ROWS_PER_FILE = RowLimit("spark.tallydesk.rowsPerFile", 1_000_000)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. `master` defaults to the one set by spark-submit."""
    builder = SparkSession.builder.appName("tallydesk")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Create a session with the same config plus the `settings` overrides, leaving the original unchanged."""
    session = spark.newSession()
    inherited_conf = session.conf.getAll
    for name, value in {**spark.conf.getAll, **settings}.items():
        if inherited_conf.get(name) != value:
            session.conf.set(name, value)
    return session


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def ship_module_to_executors(module_name: str) -> None:
    """Register a module or package to be pickled by value, so executors don't need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def require_shared_path(spark: SparkSession, path: str) -> None:
    """Raise ValueError for a driver-local path when executors run on other machines."""
    if not _is_shared_path(spark, path):
        path = _qualify_path(spark, path)
        raise ValueError(
            f"executors may not see {path}; if they all mount it, list it in {SHARED_MOUNTS_SETTING}"
        )


def _is_shared_path(spark: SparkSession, path: str) -> bool:
    """Return whether all executors can access the path. A mounted path qualifies if under a configured directory."""
    if spark.sparkContext.master.split("[")[0] == "local" or not (
        path := _qualify_path(spark, path)
    ).startswith("file:"):
        return True
    settings = (CHECKPOINT_SETTING, OUTPUT_SETTING, SHARED_MOUNTS_SETTING)
    configured_dirs = [
        folder
        for setting in settings
        for folder in spark.conf.get(setting, "").split(",")
    ]
    shared_dirs = {
        _qualify_path(spark, folder)
        for folder in [*configured_dirs, spark.sparkContext.getCheckpointDir()]
        if folder
    }
    # Spark's default warehouse directory is not known to be shared, so exclude it.
    warehouse = spark.conf.get(WAREHOUSE_SETTING)
    shared_dirs |= {_qualify_path(spark, warehouse)} - {
        _qualify_path(spark, "spark-warehouse", "file:///")
    }
    return path.startswith(tuple(shared_dirs))


def _qualify_path(spark: SparkSession, path: str, fs_uri: str | None = None) -> str:
    """Return the fully qualified URI of a directory, with a trailing slash."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
    file_system = hadoop_path(fs_uri or path).getFileSystem(
        spark._jsc.hadoopConfiguration()
    )
    return file_system.makeQualified(hadoop_path(path)).toString().rstrip("/") + "/"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory all executors share for intermediate results, by default under the warehouse."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        folder = f"{spark.conf.get(WAREHOUSE_SETTING)}/tallydesk-checkpoints"
        require_shared_path(spark, folder)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_dir(spark: SparkSession) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_dir(spark)}/scratch-{uuid.uuid4().hex}"


def resolve_output_root(spark: SparkSession, out_dir: str | None) -> str:
    """Return `out_dir` if given, otherwise a unique path under the session's output directory.

    That defaults to the warehouse, or to the shared directory if executors may not be able to access the warehouse.
    """
    if out_dir:
        return out_dir.rstrip("/")
    runs_dir = spark.conf.get(OUTPUT_SETTING, None)
    if not runs_dir:
        runs_dir = f"{spark.conf.get(WAREHOUSE_SETTING)}/tallydesk-runs"
        if not _is_shared_path(spark, runs_dir):
            runs_dir = f"{get_shared_dir(spark)}/tallydesk-runs"
            logger.warning(
                "executors may not see the warehouse; without %s, products go to %s",
                OUTPUT_SETTING,
                runs_dir,
            )
    return f"{runs_dir.rstrip('/')}/{uuid.uuid4().hex}"


def resolve_output_dir(spark: SparkSession, out_dir: str | None, job: str) -> str:
    return f"{resolve_output_root(spark, out_dir)}/{job}"


def run_concurrently(spark: SparkSession, steps: Sequence[Callable[[], T]]) -> list[T]:
    """Submit independent steps to Spark concurrently. If one fails, the others still run to completion."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]

"""SparkSession setup and shared scratch storage for intermediate results that must survive executor loss."""

import sys
import tempfile
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

# Write options that skip the `_SUCCESS` marker, for output whose completion is tracked some other way.
NO_SUCCESS_MARKER_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"
}


def build_session(app_name: str = "fleetpulse") -> SparkSession:
    """Get or create a SparkSession. Master, memory and shuffle partitions are left to `spark-submit`."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.forceOptimizeSkewedJoin", "true")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )


def configure_file_io(spark: SparkSession) -> None:
    """Apply the file listing and write settings that can only be configured at session level.

    These settings do not affect results, and values the user has already set are not overridden.
    """
    settings = {
        # Write timestamps with Parquet statistics so that time filters can skip files.
        "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
        # Let AQE coalesce the partitions of a small cached batch, so that it is written as fewer files.
        "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": True,
        # List directories with one task per core rather than one task per directory.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": spark.sparkContext.defaultParallelism,
    }
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def _get_shared_folder(spark: SparkSession) -> str:
    """Return this application's directory under `spark.checkpoint.dir`, which may be unset only in local mode."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not configured_dir and not is_local_mode(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="fleetpulse-"))
    return sc.getCheckpointDir()


def is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path in the shared checkpoint directory."""
    return f"{_get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to the shared directory, preserving its partitioning and ordering."""
    _get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame) -> DataFrame:
    """Write the DataFrame to Parquet in the shared directory and read it back.

    Iterative algorithms use this instead of `checkpoint`: the optimizer sees the table's actual size, whereas a
    checkpoint inherits a size estimate that compounds with every join in every iteration.
    """
    path = scratch_path(rows.sparkSession, "step")
    rows.write.options(**NO_SUCCESS_MARKER_OPTIONS).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def register_pickle_by_value(*module_names: str) -> None:
    """Pickle these modules' functions by value, so that executors do not need this package installed."""
    for name in module_names:
        cloudpickle.register_pickle_by_value(sys.modules[name])


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently, so that one job's straggler tasks do not leave the cluster idle."""
    if len(actions) < 2:
        return [action() for action in actions]
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]

"""SparkSession setup, shared scratch storage and concurrent actions."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_SETTINGS = {
    # Jobs run unattended, so skip the overhead of detailed plan descriptions and Python call site capture.
    "spark.ui.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Joins rely on adaptive query execution (AQE) to split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Response bodies compress about 15x, so even small scans and shuffles benefit from more parallelism.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "4k",
    "spark.sql.files.openCostInBytes": "256k",
    # Listing a few months of date partitions is faster on the driver than with a Spark job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
    # A job generates more classes than the default codegen cache holds, and streams reuse them in every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Streams checkpoint every micro-batch; without cleanup the checkpoint directory would grow without bound.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the recommended settings. Results do not depend on these settings."""
    builder = SparkSession.builder.appName("storetally").config(
        map=RECOMMENDED_SETTINGS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder, which goes with the process.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="storetally-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def qualify_path(spark: SparkSession, folder: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, path = _get_file_system_and_path(spark, folder)
    return fs.makeQualified(path).toString()


def create_folder(spark: SparkSession, folder: str) -> bool:
    """Create a directory on any Hadoop-compatible file system. Return False if it already exists."""
    fs, path = _get_file_system_and_path(spark, folder)
    return not fs.exists(path) and fs.mkdirs(path)


def _get_file_system_and_path(spark: SparkSession, folder: str) -> tuple[Any, Any]:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    # A checkpoint keeps its source's attribute IDs, which can make a join of the two ambiguous; toDF assigns new ones.
    return df.checkpoint().toDF(*df.columns)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently so that straggler tasks do not leave the cluster idle.

    Waits for all actions to finish before raising the first failure, if any.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]

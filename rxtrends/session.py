"""Spark session setup and helpers for checkpointing, partition sizing and concurrent actions.

Every job also runs on an externally created session, regardless of its time zone or ANSI mode.
"""

import tempfile
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from rxtrends.arguments import InvalidArgument

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
# Cap the task count, because Spark tracks a shuffle block for every pair of map and reduce tasks.
MOST_TASKS = 200_000

_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs share many stages. These settings let them reuse generated code without recompiling it.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Streaming queries keep state for every key seen, so use RocksDB to keep it off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create the Spark session. ``master`` defaults to the one set by ``spark-submit``."""
    builder = SparkSession.builder.appName("rxtrends").config(
        map=_SETTINGS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Only local mode defaults to a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise InvalidArgument(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="rxtrends-"))
    return sc.getCheckpointDir()


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory so that it survives executor loss."""
    spark = rows.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_folder(spark))
    return rows.checkpoint()


def compute_num_partitions(spark: SparkSession, amount: int, per_task: int) -> int:
    """Return a partition count that uses every core and keeps each task within ``per_task``.

    The count is capped at ``MOST_TASKS``. Beyond that, tasks get larger and may spill to disk.
    """
    return min(
        max(spark.sparkContext.defaultParallelism, -(-amount // per_task)), MOST_TASKS
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent actions concurrently so that straggler tasks don't leave the cluster idle."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]

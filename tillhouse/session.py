"""Spark session configuration and helpers for running independent Spark jobs concurrently."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import partial
from threading import Lock
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

_ROCKSDB_STATE_STORE = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
# Beyond this many partitions, fetching ever smaller shuffle blocks costs more than letting a task's sort spill.
MAX_PARTITIONS = 100_000
# A sales row is about 30 times larger in task memory than on disk.
_FILE_BYTES_PER_PARTITION = 4 << 20
_shuffle_partitions_lock = Lock()

# Local jobs finish in seconds, so overhead that is negligible on a cluster is worth avoiding.
_LOCAL_MODE_DEFAULTS = {
    # With so few cores, distributing even a few hundred dates across tasks cannot produce many small files.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    # Listing directories on the driver is faster than launching a job to list them.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
    # The default checkpoint file manager spawns several processes for each local file it renames.
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, the one passed to ``spark-submit`` is used."""
    builder = (
        SparkSession.builder.appName("tillhouse")
        .config("spark.sql.session.timeZone", "UTC")
        # A nightly run plans a few hundred stages, many of them similar; the default codegen cache holds 100 entries.
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config(map=dict(settings or {}))
    )
    if master:
        builder = builder.master(master)
    return apply_session_defaults(builder.getOrCreate())


def apply_session_defaults(spark: SparkSession) -> SparkSession:
    """Apply the default settings the jobs are tuned for, without overriding any set by the user."""
    parallelism = str(get_parallelism(spark))
    defaults = {
        "spark.sql.shuffle.partitions": parallelism,
        # Split skewed join partitions even if the downstream aggregation then needs an extra shuffle.
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        # Split as soon as a partition exceeds the typical task size. The walk-in customer alone has 10% of sales.
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        # Prefer a shuffled hash join to a sort-merge join when every partition on one side is small enough.
        "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
        # Sales compress to about 12 bytes per row, so use smaller input splits than the default.
        "spark.sql.files.maxPartitionBytes": "16m",
        "spark.sql.files.openCostInBytes": "512k",
        # A small batch can span hundreds of dates; avoid writing all their files from a single task.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
        # Run partition discovery with one task per core instead of one per directory.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism,
        # Unlike Spark's default INT96, the standard timestamp encoding has statistics for data skipping.
        "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
        # JVM case mapping matches ICU for codes and emails, and avoids several seconds of ICU table initialization.
        "spark.sql.icu.caseMappings.enabled": "false",
        # Streaming state includes every order seen, so store it on disk rather than on the heap.
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_STATE_STORE,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    }
    if is_local(spark):
        defaults |= _LOCAL_MODE_DEFAULTS
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def scale_shuffle_partitions(spark: SparkSession, file_bytes: int) -> None:
    """Increase the initial shuffle partition count, if needed, for a table of the given size on disk.

    Adaptive query execution coalesces small partitions, but does not add any.
    """
    target_partitions = min(file_bytes // _FILE_BYTES_PER_PARTITION, MAX_PARTITIONS)
    with _shuffle_partitions_lock:
        if target_partitions > int(
            spark.conf.get(INITIAL_PARTITIONS, None)
            or spark.conf.get("spark.sql.shuffle.partitions")
        ):
            spark.conf.set(INITIAL_PARTITIONS, str(target_partitions))


def is_local(spark: SparkSession) -> bool:
    """Return True if Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def get_parallelism(spark: SparkSession) -> int:
    """Return the target task count: one per core, or more on a cluster that may still be adding executors."""
    cores = spark.sparkContext.defaultParallelism
    return (
        cores
        if is_local(spark)
        else max(cores, int(spark.conf.get("spark.sql.shuffle.partitions")))
    )


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent jobs concurrently and return their results in order.

    Waits for all jobs to finish before raising the first error, so none is left writing in the background.
    """
    if len(jobs) <= 1:
        return [job() for job in jobs]
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
    return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``job`` concurrently to a small number of items, such as the four sources."""
    return run_concurrently(spark, *(partial(job, item) for item in items))

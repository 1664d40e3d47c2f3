"""Helpers for keeping intermediate results in shared storage so they survive executor loss."""

import itertools
import math
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

_MAX_CONCURRENT_JOBS = 8
_MAX_TASKS = 100_000
_UNKNOWN_SIZE_BYTES = 1 << 50
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory (``spark.checkpoint.dir``), optional only in local mode."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not context.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="panelcast-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/panelcast/{prefix}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Write a reliable checkpoint of a DataFrame so it can be reused without recomputation."""
    get_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


def materialize_with_metrics(
    frame: DataFrame, *metrics: Column
) -> tuple[DataFrame, list]:
    """Run :func:`materialize` and collect aggregate metrics without an extra Spark job."""
    observation = Observation()
    aliased = (metric.alias(f"total_{index}") for index, metric in enumerate(metrics))
    return materialize(frame.observe(observation, *aliased)), list(
        observation.get.values()
    )


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that writes a DataFrame to shared storage and reads it back, for loops.

    The tables go in a temporary directory that is deleted on exit, so materialize any result
    needed afterwards. Unlike a checkpoint, a written table gives the planner accurate size stats.
    """
    scratch_dir = new_scratch_path(spark, "scratch")
    table_ids = itertools.count()

    def save(frame: DataFrame) -> DataFrame:
        path = f"{scratch_dir}/{next(table_ids)}"
        frame.write.parquet(path)
        return spark.read.schema(frame.schema).parquet(path)

    try:
        yield save
    finally:
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(scratch_dir)
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )


def get_full_parallelism(spark: SparkSession) -> int:
    """Return a partition count that fully utilizes the cluster for compute-bound work."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def estimate_num_partitions(frame: DataFrame, bytes_per_task: int) -> int:
    """Estimate a partition count that uses all cores and bounds the input size per task.

    Falls back to :func:`get_full_parallelism` if the size of any input is unknown.
    """
    spark = frame.sparkSession
    inputs = frame._jdf.queryExecution().optimizedPlan().collectLeaves()
    n_bytes = sum(
        int(str(inputs.apply(i).stats().sizeInBytes())) for i in range(inputs.size())
    )
    if n_bytes >= _UNKNOWN_SIZE_BYTES:
        return get_full_parallelism(spark)
    n_tasks = min(math.ceil(n_bytes / bytes_per_task), _MAX_TASKS)
    return max(n_tasks, spark.sparkContext.defaultParallelism)


@contextmanager
def default_setting(spark: SparkSession, key: str, value: int) -> Iterator[None]:
    """Temporarily set a Spark tuning config, unless the session already sets it."""
    if spark.conf.get(key, None) is not None:
        yield
        return
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.unset(key)


def batched_file_listing(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit file listing parallelism. By default, Spark starts one task per path, up to 10,000."""
    n_tasks = 2 * spark.sparkContext.defaultParallelism
    return default_setting(spark, _LISTING_PARALLELISM_KEY, n_tasks)


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark jobs concurrently to improve cluster utilization."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]

"""Spark execution helpers: shared scratch space, checkpointing and concurrent actions."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# The library only reads a directory after its own write has completed, so no _SUCCESS marker is needed.
NO_SUCCESS_MARKER_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"
}


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the cluster's shared checkpoint directory, grouped by application ID."""
    app_id = spark.sparkContext.applicationId
    return f"{_get_checkpoint_dir(spark).rstrip('/')}/wardhouse-{app_id}/{label}-{uuid.uuid4().hex}"


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="wardhouse-"))
    return sc.getCheckpointDir()


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared checkpoint directory, so it survives executor loss.

    This is the cheapest way to reuse a wide DataFrame. It also pins the partitioning and row order.
    """
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(_get_checkpoint_dir(spark))
    return df.checkpoint()


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to shared scratch space as Parquet and read it back.

    More expensive than `checkpoint`, but enables column pruning and gives the optimizer accurate size statistics.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, label)
    df.write.options(**NO_SUCCESS_MARKER_OPTIONS).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate: close to the file size for a scan, and too high without statistics."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def ensure_min_parallelism(df: DataFrame, *key_columns: str) -> DataFrame:
    """Repartition ``df`` if it has fewer partitions than the cluster has cores. Use before expensive per-row work."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if df.rdd.getNumPartitions() >= parallelism
        else df.repartition(parallelism, *key_columns)
    )


def run_concurrently[Result](
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently, so straggler tasks don't leave the cluster idle.

    Waits for all actions to finish before raising the first error, if any.
    """
    with in_background(spark, *actions) as futures:
        return [future.result() for future in futures]


@contextmanager
def in_background[Result](
    spark: SparkSession, *actions: Callable[[], Result]
) -> Iterator[list[Future[Result]]]:
    """Run Spark actions in background threads, yield their futures and wait for them on exit."""
    with ThreadPoolExecutor(len(actions) or 1) as pool:
        yield [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]

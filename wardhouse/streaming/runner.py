"""Run streaming jobs over Parquet files in a landing directory, publishing each micro-batch exactly once."""

from __future__ import annotations

from abc import ABC, abstractmethod
from functools import partial
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, percentile_approx, pmod, when, xxhash64
from pyspark.sql.streaming import StreamingQuery

from wardhouse.functions.dates import timestamp_literal
from wardhouse.model import LOAD_TIMESTAMP, Table
from wardhouse.runtime import new_scratch_path, run_concurrently
from wardhouse.sources.folders import Folder
from wardhouse.sources.store import Draft, TableStore

# Spark keeps one state store per shuffle partition. Daily aggregates need only a few, regardless of cluster size.
_STATE_PARTITIONS = 4


class StreamJob(ABC):
    """Base class defining a streaming job's inputs and how each micro-batch updates a store's tables.

    Jobs with small state, such as one row per day, set `aggregates` and aggregate in `transform`.
    Spark manages that state, and each batch contains the complete result. Per-record state can never
    expire because no job drops late rows, so `write_batch` appends it to a table instead, keeping
    it out of executor memory.
    """

    name: ClassVar[str]
    inputs: ClassVar[tuple[Table, ...]]
    aggregates: ClassVar[bool] = False

    @abstractmethod
    def transform(self, *streams: DataFrame) -> DataFrame:
        """Transform the `inputs` streams into a single output stream."""

    @abstractmethod
    def write_batch(self, store: TableStore, batch_df: DataFrame) -> list[Draft]:
        """Write the batch's changes without publishing them."""


def start(
    job: StreamJob,
    landing_dir: str,
    store: TableStore,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start ``job`` on the files under ``landing_dir/TABLE``, resuming from its checkpoint in the store.

    The query polls for new files every ``trigger_interval`` (e.g. "10 minutes"). By default, it
    processes all available files and stops. Each batch id is published with its rows, so a batch
    that Spark retries after a crash is not applied twice.
    """
    for table in job.inputs:
        Folder(store.spark, f"{landing_dir}/{table.name}").create()
    spark = _create_small_state_session(store.spark) if job.aggregates else store.spark
    reader = spark.readStream.option("recursiveFileLookup", True)
    streams = [
        reader.schema(table.ddl).parquet(f"{landing_dir}/{table.name}")
        for table in job.inputs
    ]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > store.progress.get(job.name, -1):
            store.publish(
                *job.write_batch(store, batch_df), progress={job.name: batch_id}
            )
        else:
            # Spark commits its state store only when the batch is consumed.
            batch_df.write.format("noop").mode("append").save()

    return (
        job.transform(*streams)
        .writeStream.outputMode("complete" if job.aggregates else "append")
        .option("checkpointLocation", f"{store.location}/_checkpoints/{job.name}")
        .trigger(
            **(
                {"processingTime": trigger_interval}
                if trigger_interval
                else {"availableNow": True}
            )
        )
        .foreachBatch(process_batch)
        .start()
    )


def _create_small_state_session(spark: SparkSession) -> SparkSession:
    session = spark.newSession()
    for key, value in spark.conf.getAll.items() - session.conf.getAll.items():
        session.conf.set(key, value)
    session.conf.set("spark.sql.shuffle.partitions", _STATE_PARTITIONS)
    return session


def replay(
    job: StreamJob,
    staging: TableStore,
    store: TableStore,
    num_deliveries: int = 3,
    in_order: bool = True,
) -> None:
    """Backfill a new ``store`` by replaying staged data through ``job``.

    Staged rows are split, unmodified, into ``num_deliveries`` deliveries: by load timestamp if
    ``in_order``, otherwise by a hash of the source file name. The job is restarted for each delivery,
    as it would be by a scheduler.
    """
    spark = store.spark
    landing_dir = new_scratch_path(spark, "landing")
    staged = {
        table: staging.read(table.with_columns(source_file="string"))
        for table in job.inputs
    }
    if in_order:
        delivery_bucket = _time_quantile_bucket(staged[job.inputs[0]], num_deliveries)
    else:
        delivery_bucket = pmod(xxhash64("source_file"), lit(num_deliveries))

    def write_deliveries(table: Table) -> Folder:
        folder = Folder(spark, f"{landing_dir}/_packed/{table.name}")
        df = staged[table].select(*table.columns, delivery_bucket.alias("delivery"))
        df.write.partitionBy("delivery").parquet(folder.location)
        return folder

    delivery_folders = run_concurrently(
        spark, *(partial(write_deliveries, table) for table in job.inputs)
    )
    for delivery_id in range(num_deliveries):
        for table, folder in zip(job.inputs, delivery_folders):
            if f"delivery={delivery_id}" in folder.names():
                folder.move(
                    f"delivery={delivery_id}",
                    f"{landing_dir}/{table.name}/{delivery_id}",
                )
        start(job, landing_dir, store).awaitTermination()


def _time_quantile_bucket(df: DataFrame, num_buckets: int) -> Column:
    """Return each row's bucket index, based on approximate load timestamp quantiles of ``df``. Nulls map to 0."""
    quantiles = percentile_approx(
        LOAD_TIMESTAMP, [i / num_buckets for i in range(num_buckets)], 100
    )
    lower_bounds = df.agg(quantiles).collect()[0][0] or []
    return sum(
        (
            when(col(LOAD_TIMESTAMP) >= timestamp_literal(bound), 1).otherwise(0)
            for bound in lower_bounds[1:]
        ),
        lit(0),
    )

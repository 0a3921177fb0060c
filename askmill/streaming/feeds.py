"""Streaming Parquet file sources and helpers for running jobs on them."""

import uuid
from collections.abc import Callable
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import floor, rand
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from askmill.settings import SEED
from askmill.sources import folders
from askmill.sources.scratch import create_scratch_folder
from askmill.sources.versioned import VersionedTable

MAX_BYTES_PER_BATCH = 256 * 2**30


class StreamingJob(Protocol):
    """Incrementally updates a persisted result from a stream."""

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Return a writer that consumes ``stream_df``, ready to be started."""

    def read(self) -> DataFrame:
        """Return the result as of the last completed batch."""


def read_feed(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    max_bytes: int = MAX_BYTES_PER_BATCH,
) -> DataFrame:
    """Stream Parquet files recursively from ``path`` in size-limited micro-batches."""
    reader = spark.readStream.options(
        recursiveFileLookup=True, maxBytesPerTrigger=max_bytes
    )
    return reader.schema(schema).parquet(path)


def for_each_batch(
    df: DataFrame,
    job_folder: str,
    batch_fn: Callable[[int, DataFrame], None],
    mode: str = "append",
) -> DataStreamWriter:
    """Return a writer that calls ``batch_fn(batch_id, batch_df)``. Retries reuse the batch ID."""
    checkpoint_dir = f"{job_folder}/checkpoint"
    writer = df.writeStream.outputMode(mode).option(
        "checkpointLocation", checkpoint_dir
    )
    return writer.foreachBatch(lambda batch_df, batch_id: batch_fn(batch_id, batch_df))


def process_available_data(writer: DataStreamWriter) -> None:
    """Resume a job from its checkpoint, process all available data, and stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def expire_versions(spark: SparkSession, job_folder: str) -> list[str]:
    """Delete a job's superseded table versions, retaining those needed to retry its last batch.

    Only versions written by this application are deleted. Return the paths of those skipped.
    """
    paths = [f"{job_folder}/{name}" for name in folders.list_names(spark, job_folder)]
    return [
        skipped
        for p in paths
        for skipped in VersionedTable(spark, p, schema="").expire()
    ]


def replay(
    df: DataFrame, job: StreamingJob, deliveries: int = 3, folder: str | None = None
) -> DataFrame:
    """Backfill a job from a static DataFrame and return the job's result.

    Rows are randomly split into ``deliveries`` partitions. For each partition, the job resumes
    from its checkpoint and then stops, like a scheduled run. If ``folder`` is given, the partitions
    are persisted there so that a later call can finish the backfill without duplicating rows.
    """
    spark = df.sparkSession
    folder = folder or create_scratch_folder(spark, "deliveries")
    staging_dir = f"{folder}/staging"
    input_dir = f"{folder}/inbox"
    if not folders.exists(spark, staging_dir):
        temp_dir = f"{staging_dir}-{uuid.uuid4().hex}"
        split_df = df.withColumn("delivery", floor(rand(SEED) * deliveries))
        split_df.write.partitionBy("delivery").parquet(temp_dir, compression="zstd")
        folders.touch(spark, f"{input_dir}/_OPEN")
        folders.move(spark, temp_dir, staging_dir)

    writer = job.writer(read_feed(spark, input_dir, df.schema))
    for delivery_id in range(deliveries):
        if folders.exists(
            spark, partition_dir := f"{staging_dir}/delivery={delivery_id}"
        ):
            folders.move(spark, partition_dir, f"{input_dir}/{delivery_id}")
        process_available_data(writer)
    return job.read()

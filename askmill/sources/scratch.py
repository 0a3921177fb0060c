"""Scratch storage on the cluster's shared file system."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from askmill.sources.folders import resolve_hadoop_path


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    is_local_mode = sc.master.partition("[")[0] == "local"
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    for root in (
        f"{warehouse}/scratch",
        spark._jsc.hadoopConfiguration().get("hadoop.tmp.dir"),
    ):
        file_system, folder = resolve_hadoop_path(spark, root)
        if (is_local_mode or file_system.getScheme() != "file") and file_system.mkdirs(
            folder
        ):
            return root
    raise RuntimeError(
        "Set spark.checkpoint.dir to a folder that every executor can reach"
    )


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty folder that is deleted when the application exits.

    The parent is ``spark.checkpoint.dir`` if set, otherwise the Spark warehouse, falling back to
    ``hadoop.tmp.dir`` if that cannot be created. On a cluster, local fallback paths are skipped.
    """
    path = f"{_shared_root(spark)}/askmill-{purpose}-{uuid.uuid4().hex}"
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return path


def _store(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(f"{folder}/rows")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/rows")


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and return a DataFrame that reads from it.

    Use this for data that several downstream steps read. Unlike a cache, the table survives
    executor loss, truncates the lineage, supports column pruning and has a known size.
    """
    return _store(rows, create_scratch_folder(rows.sparkSession, purpose))


@contextmanager
def temporary_table(rows: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Context manager version of :func:`materialize` that deletes the table on exit."""
    folder = create_scratch_folder(rows.sparkSession, purpose)
    try:
        yield _store(rows, folder)
    finally:
        file_system, hadoop_path = resolve_hadoop_path(rows.sparkSession, folder)
        file_system.delete(hadoop_path, True)
        file_system.cancelDeleteOnExit(hadoop_path)

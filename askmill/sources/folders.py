"""Hadoop file system operations that Spark's readers and writers do not provide."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

# Marker file that Spark writes to an output folder once all task output is committed.
_SUCCESS = "_SUCCESS"

# Output folders created by this application. Only these are eligible for cleanup.
_created_folders: set[str] = set()


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def require_path(spark: SparkSession, path: str, what: str) -> None:
    """Fail fast with a clear error message if an input path does not exist."""
    if not exists(spark, path):
        raise FileNotFoundError(f"Cannot read {what}: {path} does not exist")


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or an empty list if it is missing."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        entry.getPath().getName() for entry in file_system.listStatus(hadoop_path)
    )


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of the files at or under ``path``."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file and any missing parent folders."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.createNewFile(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder within one file system."""
    file_system, source_path = resolve_hadoop_path(spark, source)
    _, target_path = resolve_hadoop_path(spark, target)
    if not file_system.rename(source_path, target_path):
        raise OSError(f"Cannot move {source} to {target}")
    if source in _created_folders:
        _created_folders.remove(source)
        _created_folders.add(target)


def list_part_files(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of the Spark part files in a folder."""
    return [name for name in list_names(spark, folder) if name.startswith("part-")]


def move_part_files(spark: SparkSession, source: str, target: str) -> None:
    """Move all part files from ``source`` to ``target``."""
    for name in list_part_files(spark, source):
        move(spark, f"{source}/{name}", f"{target}/{name}")


def copy_file(spark: SparkSession, source: str, target: str) -> None:
    """Copy a small file to ``target``, overwriting an existing file but never a folder."""
    file_system, target_path = resolve_hadoop_path(spark, target)
    if file_system.isDirectory(target_path):
        raise IsADirectoryError(f"Will not replace the folder {target} by a file")
    hadoop_conf = spark._jsc.hadoopConfiguration()
    copy = spark._jvm.org.apache.hadoop.fs.FileUtil.copy
    copy(
        *resolve_hadoop_path(spark, source),
        file_system,
        target_path,
        False,
        hadoop_conf,
    )


def delete_owned_folders(spark: SparkSession, paths: Iterable[str]) -> list[str]:
    """Delete the folders in ``paths`` that this application created and return those skipped."""
    skipped_paths = []
    for path in paths:
        if path in _created_folders:
            file_system, hadoop_path = resolve_hadoop_path(spark, path)
            file_system.delete(hadoop_path, True)
            _created_folders.remove(path)
        else:
            skipped_paths.append(path)
    return skipped_paths


def _holds_only_spark_output(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    spark_output_filter = spark._jvm.org.apache.hadoop.fs.GlobFilter("{part-*,_*,.*}")
    entries = file_system.listStatus(hadoop_path)
    return len(entries) == len(file_system.listStatus(hadoop_path, spark_output_filter))


def write_output(df: DataFrame, path: str, format: str = "parquet", **options) -> None:
    """Write ``df`` to a folder, with the ``_SUCCESS`` marker that :func:`is_complete` checks.

    Existing Spark output at ``path`` is overwritten. Any other content raises an error, so that a
    wrong path cannot destroy unrelated data.
    """
    spark = df.sparkSession
    if not exists(spark, path):
        _created_folders.add(path)
    elif not _holds_only_spark_output(spark, path):
        raise FileExistsError(f"Will not replace {path}: it is not an earlier output")
    writer = df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    writer.save(path, format, mode="overwrite", **options)


def mark_complete(spark: SparkSession, path: str) -> None:
    """Add a ``_SUCCESS`` marker to a folder whose files were moved in, not written by Spark."""
    touch(spark, f"{path}/{_SUCCESS}")


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the folder has the ``_SUCCESS`` marker of a completed write."""
    return exists(spark, f"{path}/{_SUCCESS}")

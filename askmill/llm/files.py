"""Binary file I/O for Spark tasks, using a folder shared by all executors.

An output folder contains the files and a Parquet manifest that Spark commits last. Readers use the
manifest, so they never see partial output or orphaned files from failed tasks.
"""

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

from askmill.sources import folders

_MANIFEST = "manifest.parquet"


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file. The folder defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def resolve_folder_uri(spark: SparkSession, folder: str) -> str:
    """Resolve a Spark folder path to a fully qualified URI that Arrow can open."""
    file_system, path = folders.resolve_hadoop_path(spark, folder)
    uri = file_system.makeQualified(path).toUri().toASCIIString()
    return uri.replace("s3a://", "s3://", 1)


def create_folder(spark: SparkSession, folder: str) -> str:
    """Create an output folder and return its URI. Raise ``FileExistsError`` if it is not empty."""
    if folders.list_names(spark, folder):
        raise FileExistsError(f"Will not write to {folder}: it is not empty")
    file_system, path = folders.resolve_hadoop_path(spark, folder)
    file_system.mkdirs(path)
    return resolve_folder_uri(spark, folder)


def write_manifest(entries: DataFrame, folder: str) -> None:
    """Trigger the tasks that write the files, and commit their manifest entries."""
    entries.write.parquet(f"{folder}/{_MANIFEST}")


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest of an output folder."""
    return spark.read.parquet(f"{folder}/{_MANIFEST}")


@contextmanager
def publishing(uri: str, name: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it on success, so that task retries are safe."""
    file_system, folder = FileSystem.from_uri(uri)
    temp_path = f"{folder}/.{name}.{uuid.uuid4().hex}"
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    file_system.move(temp_path, f"{folder}/{name}")


def open_file(uri: str, name: str) -> pa.NativeFile:
    """Open a file in the folder at ``uri`` for random-access reads."""
    file_system, folder = FileSystem.from_uri(uri)
    return file_system.open_input_file(f"{folder}/{name}")

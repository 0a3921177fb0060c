"""CSV exports for dashboards and reports.

An export is a folder ``<name>.csv`` of UTF-8 part files, each with a header. Null is written as an
unquoted empty field and the empty string as ``""``, so all values round-trip unchanged.
"""

import uuid
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr, regexp_extract
from pyspark.sql.types import StructType

from askmill.runtime import run_concurrently, log
from askmill.sources import folders
from askmill.sources.csv_files import QUOTING
from askmill.sources.scratch import create_scratch_folder
from askmill.sources.tables import create_small_table

CONFIRMED = "CONFIRMED"
MISSING = "MISSING"

_CSV_OPTIONS = {
    **QUOTING,
    "header": True,
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def export_path(output_dir: str, name: str) -> str:
    """Return the path of the named export under ``output_dir``."""
    return f"{output_dir}/{name}.csv"


def to_single_partition(df: DataFrame, sort_exprs: Sequence[str] = ()) -> DataFrame:
    """Reduce a small DataFrame to one partition, optionally sorted by SQL expressions."""
    if not sort_exprs:
        return df.coalesce(1)
    return df.repartition(1).sortWithinPartitions(*map(expr, sort_exprs))


def export_table(
    df: DataFrame, path: str, single_file: bool = False, sort_exprs: Sequence[str] = ()
) -> None:
    """Write or overwrite an export. Small results can be written as a sorted ``single_file``."""
    df = to_single_partition(df, sort_exprs) if single_file else df
    folders.write_output(df, path, "csv", **_CSV_OPTIONS)


def export_file(single_partition_df: DataFrame, path: str) -> None:
    """Write the result of :func:`to_single_partition` as a standalone CSV file, not a folder."""
    spark = single_partition_df.sparkSession
    staging_dir = f"{create_scratch_folder(spark, 'export')}/rows"
    single_partition_df.write.options(**_CSV_OPTIONS, maxRecordsPerFile=0).csv(
        staging_dir
    )
    (part_file,) = folders.list_part_files(spark, staging_dir)
    folders.copy_file(spark, f"{staging_dir}/{part_file}", path)


def read_export(
    spark: SparkSession, path: str | list[str], schema: StructType | str
) -> DataFrame:
    """Read an export back with its original values preserved."""
    # Spark always reads an unquoted empty field as null, and also any field that equals
    # nullValue. A random nullValue that matches no field preserves "" as the empty string.
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=True, nullValue=uuid.uuid4().hex
    )
    return reader.schema(schema).csv(path)


def export_size(spark: SparkSession, path: str) -> int | None:
    """Return an export's size in bytes, or None if it is missing or incomplete."""
    return (
        folders.size_in_bytes(spark, path) if folders.is_complete(spark, path) else None
    )


def export_manifest(
    spark: SparkSession, output_dir: str, expected: Sequence[str]
) -> DataFrame:
    """List each expected export as ``CONFIRMED``, with its size, or ``MISSING``."""
    sizes = {
        name: export_size(spark, export_path(output_dir, name)) for name in expected
    }
    rows = [
        (name, MISSING if size is None else CONFIRMED, size)
        for name, size in sizes.items()
    ]
    return create_small_table(
        spark, rows, "name string, status string, size_bytes bigint"
    )


def verify_exports(
    spark: SparkSession, output_dir: str, expected: Sequence[str]
) -> None:
    """Log the status of each expected export and raise if any is missing."""
    missing = []
    for name, status, size in export_manifest(spark, output_dir, expected).collect():
        log.info("export %s: %s, %s bytes", name, status, size or 0)
        if status == MISSING:
            missing.append(name)
    if missing:
        raise FileNotFoundError(
            f"Exports missing from {output_dir}: {', '.join(missing)}"
        )


def export_tables(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    output_dir: str,
    sort_orders: Mapping[str, Sequence[str]] | None = None,
) -> dict[str, DataFrame]:
    """Export and verify several tables, and return each one read back from its files.

    Tables listed in ``sort_orders`` must be small; each is written as a single sorted file.
    """
    sort_orders = sort_orders or {}
    paths = {name: export_path(output_dir, name) for name in tables}

    def export(name: str) -> None:
        export_table(
            tables[name], paths[name], name in sort_orders, sort_orders.get(name, ())
        )

    run_concurrently(spark, [partial(export, name) for name in tables])
    verify_exports(spark, output_dir, list(tables))
    return {
        name: read_export(spark, paths[name], tables[name].schema) for name in tables
    }


def export_row_counts(
    spark: SparkSession, output_dir: str, names: Sequence[str]
) -> DataFrame:
    """Return ``(name, row_count)`` for existing exports in one scan. Empty exports are omitted."""
    paths = [export_path(output_dir, name) for name in names]
    export_name = regexp_extract("_metadata.file_path", r"([^/]+)\.csv/[^/]+$", 1)
    records = read_export(spark, paths, "first_field string").select(
        export_name.alias("name")
    )
    return records.groupBy("name").agg(count("*").alias("row_count"))

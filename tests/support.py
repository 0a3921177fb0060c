"""Helpers for building small test inputs and comparing results."""

import csv
import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from askmill.runtime import run_concurrently
from askmill.sources.tables import SCHEMAS, create_small_table
from askmill.sources.versioned import VersionedTable


def make_forum_table(
    spark: SparkSession, table_name: str, rows: list[tuple]
) -> DataFrame:
    """Create a DataFrame with the schema of the named forum table."""
    return create_small_table(spark, rows, SCHEMAS[table_name])


def make_documents(spark: SparkSession, *texts: str) -> DataFrame:
    """Create a DataFrame of documents with sequential IDs starting at 0."""
    return create_small_table(spark, enumerate(texts), "id bigint, text string")


@contextmanager
def session_settings(
    spark: SparkSession, settings: dict[str, object]
) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    previous = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            spark.conf.set(key, value)


@contextmanager
def stop_after_write(table_name: str = "") -> Iterator[None]:
    """Inject and expect a failure after a version of the named table (default: any) is written."""
    original_write = VersionedTable._write

    def write_then_fail(table: VersionedTable, *args: object) -> None:
        original_write(table, *args)
        if table.path.endswith(table_name):
            raise OSError("made-up failure")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="made-up failure"
    ):
        patch.setattr(VersionedTable, "_write", write_then_fail)
        yield


def read_csv_export(output_dir: str | Path, name: str) -> list[dict[str, str]]:
    """Read all records from a CSV export without using Spark."""
    records = []
    for part_path in sorted(Path(output_dir, f"{name}.csv").glob("part-*")):
        with part_path.open(newline="", encoding="utf-8") as csv_file:
            records += csv.DictReader(csv_file)
    return records


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run SQL in DuckDB with the Parquet tables in ``data_dir`` registered as views."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
    return pa.table(connection.sql(sql))


def sorted_rows(table: pa.Table | DataFrame) -> list[tuple]:
    """Return sorted row tuples, rounding floats in the sort key to ignore tiny differences."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    rows = zip(*(column.to_pylist() for column in table.columns), strict=True)

    def sort_key(row: tuple) -> list:
        return [
            (v is not None, round(v, 6) if isinstance(v, float) else v) for v in row
        ]

    return sorted(rows, key=sort_key)


def _same_value(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same_table(actual: DataFrame, expected: pa.Table | DataFrame) -> None:
    """Assert that column names, column types and rows match, ignoring row order."""
    actual = actual.toArrow()
    expected = expected.toArrow() if isinstance(expected, DataFrame) else expected
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for row, expected_row in zip(
        sorted_rows(actual), sorted_rows(expected), strict=True
    ):
        assert row == expected_row or all(
            map(_same_value, row, expected_row)
        ), f"{row} is not {expected_row}"


def assert_query_matches_sql(
    spark: SparkSession, query: Callable, sql: str, data_dirs: list[str]
) -> None:
    """Assert that the Spark query matches the reference SQL for each data directory."""

    def compare_results(data_dir: str) -> None:
        assert_same_table(query(spark, data_dir), run_sql(sql, data_dir))

    run_concurrently(
        spark, [partial(compare_results, data_dir) for data_dir in data_dirs]
    )

"""Infer CSV column types by profiling their values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, count_if, inline, lit, struct, when

from askmill.functions.parsing import parse_integer, parse_utc_time
from askmill.sources.csv_files import split_record


def _infer_narrowest_type(field: Column) -> Column:
    return (
        when(field.isNull(), "null")
        .when(parse_integer(field, "int").isNotNull(), "int")
        .when(parse_integer(field).isNotNull(), "bigint")
        .when(parse_utc_time(field).isNotNull(), "timestamp")
        .otherwise("string")
    )


def _column_profile(col: str) -> Column:
    n_null, n_int, n_bigint, n_timestamp, n_other = (
        count_if(F.col(col) == dtype)
        for dtype in ("null", "int", "bigint", "timestamp", "string")
    )
    n_non_null = count("*") - n_null
    inferred_type = (
        when(n_non_null == 0, "string")
        .when(n_int == n_non_null, "int")
        .when(n_int + n_bigint == n_non_null, "bigint")
        .when(n_timestamp == n_non_null, "timestamp")
        .otherwise("string")
    )
    return struct(
        lit(col).alias("column_name"),
        n_null.alias("n_null"),
        (n_int + n_bigint).alias("n_integer"),
        n_timestamp.alias("n_timestamp"),
        n_other.alias("n_other"),
        inferred_type.alias("inferred_type"),
    )


def infer_column_types(records: DataFrame, header: Sequence[str]) -> DataFrame:
    """Infer each column's type from raw CSV ``record`` rows, with value counts by type.

    Unlike Spark's schema inference, this shows how many values force a column to be a string.
    """
    fields = records.select(split_record(F.col("record"), header).alias("fields"))
    types = fields.select(
        [
            _infer_narrowest_type(F.col("fields")[name.lower()]).alias(name)
            for name in header
        ]
    )
    profiles = types.agg(
        array([_column_profile(name) for name in header]).alias("profiles")
    )
    return profiles.select(inline("profiles"))

"""Strict parsers for CSV fields. Malformed values become null."""

from pyspark.sql import Column
from pyspark.sql.functions import regexp_extract, when

_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_UTC_TIMESTAMP_PATTERN = r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}"
_FRACTIONAL_SECONDS_PATTERN = r"(?:\.[0-9]{1,6})?"


def parse_integer(field: Column, dtype: str = "bigint") -> Column:
    """Parse a decimal integer, returning null if it is malformed or overflows ``dtype``."""
    return when(field.rlike(_INTEGER_PATTERN), field.try_cast(dtype))


def parse_utc_time(field: Column, fractions: bool = False) -> Column:
    """A real time written like ``2021-04-21T05:06:18Z``, whatever the session's time zone."""
    pattern = rf"\A({_UTC_TIMESTAMP_PATTERN}{_FRACTIONAL_SECONDS_PATTERN if fractions else ''})Z\z"
    return regexp_extract(field, pattern, 1).try_cast("timestamp_ntz")

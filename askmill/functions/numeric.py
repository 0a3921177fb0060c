"""Numeric expressions and aggregates that return null instead of raising on degenerate input."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    conv,
    covar_pop,
    length,
    lit,
    log,
    md5,
    stddev_pop,
    substring,
    try_divide,
    when,
)

_HASH_HEX_DIGITS = 13  # 52 bits, exactly representable as a double


def cast_numeric(value: Column, dtype: str) -> Column:
    """Cast to a numeric type, returning null if the cast fails."""
    return value.try_cast(dtype)


def rounded_ratio(total: Column, count: Column, scale: int = 2) -> Column:
    """Return ``total / count`` rounded half away from zero, or null if ``count`` is 0."""
    return F.round(try_divide(total, count), scale)


def rounded_mean(value: Column, scale: int = 2) -> Column:
    """Aggregate: return the mean of the non-null values, rounded half away from zero."""
    return rounded_ratio(F.sum(value), F.count(value), scale)


def sum_or_zero(value: Column) -> Column:
    """Aggregate: return the sum, or 0 if there are no non-null values."""
    return coalesce(F.sum(value), lit(0))


def is_non_constant(value: Column) -> Column:
    """Aggregate: check whether any values differ. Exact, unlike testing for non-zero variance."""
    return F.min(value) < F.max(value)


def pearson(x: Column, y: Column) -> Column:
    """Aggregate: return Pearson's r over non-null pairs, or null if either column is constant."""
    x, y = when(y.isNotNull(), x), when(x.isNotNull(), y)
    r = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    return when(is_non_constant(x) & is_non_constant(y), r)


def inverse_document_frequency(doc_freq: Column, num_docs: Column) -> Column:
    """Return the smoothed IDF of a term that occurs in ``doc_freq`` of ``num_docs`` documents."""
    return log((num_docs + 1) / (doc_freq + 1))


def floor_power_of_two(value: Column) -> Column:
    """Round a positive integer down to the nearest power of two."""
    return F.pow(lit(2), length(F.bin(value)) - 1).cast("int")


def deterministic_uniform(key: Column, seed: int, salt: str) -> Column:
    """Hash the key, seed and salt to a uniform value in [0, 1).

    Unlike ``rand``, the result is stable across repartitioning and task retries, and reproducible
    in any SQL engine with MD5. Different salts give independent draws, so a sample can be split
    without bias.
    """
    digest = md5(concat_ws(":", lit(f"{seed}:{salt}"), key.cast("string")))
    bits = conv(substring(digest, 1, _HASH_HEX_DIGITS), 16, 10).cast("bigint")
    return bits / float(16**_HASH_HEX_DIGITS)

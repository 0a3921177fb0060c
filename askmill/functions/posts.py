"""Columns derived from a post's dates, score and tags."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expm1, format_string, get, log1p, when, year

# Score bucket labels in ascending order, for exploration and score model evaluation respectively.
SCORE_BUCKETS = ("negative", "zero", "low", "high")
REGRESSION_SCORE_BUCKETS = ("0", "1-5", "6-20", "21-100", "100+")


def closed_status(closed_date: Column, sentinel: str = "NA") -> Column:
    """Return ``open`` if ``closed_date`` is null or the sentinel, otherwise ``closed``."""
    return when(closed_date.cast("string") != sentinel, "closed").otherwise("open")


def creation_year(created: Column) -> Column:
    """Extract the year from a UTC ``timestamp_ntz``."""
    return year(created)


def creation_month(created: Column) -> Column:
    """Format a UTC ``timestamp_ntz`` as year and month, e.g. ``2021-04``."""
    month = format_string("%04d-%02d", year(created), F.month(created))
    return when(created.isNotNull(), month)


def primary_tag(tag_list: Column) -> Column:
    """Return the first tag, or null if the array is empty."""
    return get(tag_list, 0)


def score_bucket(score: Column) -> Column:
    """Bucket a score as ``negative``, ``zero``, ``low`` (1 to 10) or ``high`` (over 10 or null)."""
    negative, zero, low, high = SCORE_BUCKETS
    return (
        when(score < 0, negative)
        .when(score == 0, zero)
        .when(score <= 10, low)
        .otherwise(high)
    )


def regression_bucket(score: Column) -> Column:
    """Bucket a score using inclusive bounds. Negative and null scores also map to ``100+``."""
    *bounded_buckets, default_bucket = REGRESSION_SCORE_BUCKETS
    bucket = when(score < 0, default_bucket)
    for name, upper_bound in zip(bounded_buckets, (0, 5, 20, 100), strict=True):
        bucket = bucket.when(score <= upper_bound, name)
    return bucket.otherwise(default_bucket)


def log_score(score: Column) -> Column:
    """Apply ``ln(1 + score)`` to compress the heavy tail. Negative scores become null."""
    return when(score >= 0, log1p(score))


def unlog_score(value: Column) -> Column:
    """Invert :func:`log_score`. The result is not clamped, so it can be slightly negative."""
    return expm1(value)

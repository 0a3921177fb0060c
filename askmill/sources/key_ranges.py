"""Data skipping for looking up a small batch of keys in a large table.

When a table is sorted by key, each Parquet file's min/max statistics cover a narrow key range, so
a range filter can skip most files.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, spark_partition_id

from askmill.sources.scratch import materialize

MAX_RANGES = 16


def materialize_sorted_by_key(df: DataFrame, key: str, purpose: str) -> DataFrame:
    """Materialize ``df`` sorted by ``key``, for repeated lookups across batches."""
    return materialize(df.orderBy(key), purpose)


def build_key_range_filter(batch: DataFrame, key: str) -> Column:
    """Build a predicate from a few ranges of ``key`` that cover every key in ``batch``."""
    key_col = col(key)
    ranges = (
        batch.select(key)
        .repartitionByRange(MAX_RANGES, key)
        .groupBy(spark_partition_id())
        .agg(F.min(key_col), F.max(key_col), bool_or(key_col.isNull()))
        .collect()
    )
    conditions = [
        key_col.between(low, high) for _, low, high, _ in ranges if low is not None
    ]
    conditions += [key_col.isNull() for *_, has_null in ranges if has_null]
    return reduce(or_, conditions, lit(False))

"""Improve parallelism for under-partitioned scans and skewed joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

# Keys with more rows than this are salted across multiple tasks.
ROWS_PER_SALT = 10_000
MAX_SALTS = 4_096

# Only the most frequent keys are salted, to bound the broadcast size. Any key beyond this limit
# accounts for less than 1 / MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 10_000


def spread(df: DataFrame) -> DataFrame:
    """Repartition a file scan to the default parallelism if it would use at most half the cores."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if df.rdd.getNumPartitions() * 2 <= parallelism
        else df
    )


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    join_key: str | Sequence[str],
    spread_by: Column | str,
    how: str = "inner",
    key_sizes: DataFrame | None = None,
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Perform a many-to-one inner or left join of ``df`` to ``lookup``, salting hot keys.

    Rows with a hot key are salted by the hash of ``spread_by``, and the matching lookup row is
    replicated for each salt. Other keys join as usual. ``key_sizes`` holds the row ``count`` per
    key and is computed from ``df`` if omitted; it affects performance but not the result.
    """
    join_keys = [join_key] if isinstance(join_key, str) else list(join_key)
    if key_sizes is None:
        key_sizes = df.groupBy(join_keys).count()
    required_salts = least(ceil(col("count") / rows_per_salt), lit(MAX_SALTS))
    hot_keys = broadcast(
        key_sizes.filter(col("count") > rows_per_salt)
        .orderBy(desc("count"), *join_keys)
        .limit(MAX_HOT_KEYS)
        .select(*join_keys, required_salts.alias("_salts"))
    )
    num_salts = coalesce("_salts", lit(1))

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        return (
            side.join(hot_keys, join_keys, "left")
            .withColumn("_salt", salt)
            .drop("_salts")
        )

    # Null keys never match, so their rows can be distributed across all salts.
    has_null_key = array_contains(array([isnull(name) for name in join_keys]), True)
    num_buckets = when(has_null_key, MAX_SALTS).otherwise(num_salts)
    salted_df = add_salt(df, pmod(xxhash64(spread_by), num_buckets))
    replicated_lookup = add_salt(lookup, explode(sequence(lit(0), num_salts - 1)))
    return salted_df.join(replicated_lookup, [*join_keys, "_salt"], how).drop("_salt")

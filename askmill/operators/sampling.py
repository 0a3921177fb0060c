"""Deterministic sampling and train/test splits, based only on row keys and a seed."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import least, lit, struct, when

from askmill.functions.numeric import deterministic_uniform
from askmill.operators.partitioning import salted_join
from askmill.settings import SEED
from askmill.sources.scratch import materialize

TRAIN = "train"
TEST = "test"


def stratum_fractions(
    df: DataFrame, col: str = "primary_tag", per_class: int = 10_000
) -> DataFrame:
    """Return each class's ``count`` and the ``fraction`` to downsample it to ``per_class`` rows."""
    fraction = least(lit(1.0), per_class / F.col("count"))
    return df.groupBy(col).count().withColumn("fraction", fraction)


def stratified_sample(
    df: DataFrame,
    col: str = "primary_tag",
    per_class: int = 10_000,
    seed: int = SEED,
    key: str = "id",
) -> DataFrame:
    """Sample about ``per_class`` rows from each non-null class, keeping smaller classes in full."""
    # Materialize so Spark has size statistics and can broadcast the strata when there are few.
    strata = materialize(stratum_fractions(df, col, per_class), "strata")
    fractions = strata.select(col, F.col("fraction").alias("_fraction"))
    joined = salted_join(df, fractions, col, spread_by=key, key_sizes=strata)
    is_sampled = deterministic_uniform(F.col(key), seed, "stratified") < F.col(
        "_fraction"
    )
    return joined.filter(is_sampled).select(df.columns)


def capped_sample(
    df: DataFrame, n: int = 100_000, seed: int = SEED, key: str = "id"
) -> DataFrame:
    """Return a uniform sample of ``n`` rows, or all rows if there are at most ``n``.

    Keys must be unique. The rows with the ``n`` lowest random draws are kept. Only draws low enough
    to be candidates are sorted to find the cutoff; the full rows are filtered without a shuffle.
    """
    row_count = df.count()
    if row_count <= n:
        return df
    draw = deterministic_uniform(F.col(key), seed, "capped")
    sort_key = struct(draw.alias("draw"), F.col(key).alias("key"))
    # The probability that fewer than n draws fall below this bound is under 1e-9.
    bound = (n + 8 * math.sqrt(n) + 16) / row_count
    lowest_draws = (
        df.filter(draw < bound)
        .select(sort_key.alias("place"))
        .orderBy("place")
        .limit(n)
    )
    return df.filter(sort_key <= lowest_draws.agg(F.max("place")).scalar())


def train_test_split(
    df: DataFrame, train_fraction: float = 0.8, seed: int = SEED, key: str = "id"
) -> DataFrame:
    """Add a ``split`` column (``train`` or ``test``) that is consistent across jobs."""
    is_train = deterministic_uniform(F.col(key), seed, "split") < train_fraction
    return df.withColumn("split", when(is_train, TRAIN).otherwise(TEST))


def get_train_split(df: DataFrame) -> DataFrame:
    """Return the training set."""
    return df.filter(F.col("split") == TRAIN)


def get_test_split(df: DataFrame) -> DataFrame:
    """Return the test set."""
    return df.filter(F.col("split") == TEST)

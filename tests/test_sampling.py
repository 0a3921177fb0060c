"""Test that samples and splits are correctly sized, unbiased and independent of partitioning and order."""

import math
from collections import Counter

import pytest
from pyspark.sql.functions import col, desc, when

from askmill.operators import sampling
from tests.support import assert_same_table

NUM_ROWS = 20_000


@pytest.fixture(scope="module")
def rows(spark):
    tag = when(col("id") % 400 == 0, "small").when(col("id") % 4 == 0, "middle")
    return spark.range(NUM_ROWS).withColumn("primary_tag", tag.otherwise("large"))


def assert_unbiased(sample):
    lower_half_count = sum(row.id < NUM_ROWS / 2 for row in sample)
    assert abs(lower_half_count - len(sample) / 2) <= 2.5 * math.sqrt(len(sample))


def test_stratified_sample_downsamples_large_classes_and_keeps_small_classes(rows):
    sample = sampling.stratified_sample(rows, per_class=900).collect()
    class_counts = Counter(row.primary_tag for row in sample)
    assert class_counts["small"] == NUM_ROWS // 400
    assert (
        abs(class_counts["middle"] - 900) <= 150
        and abs(class_counts["large"] - 900) <= 150
    )
    assert_unbiased(sample)


@pytest.mark.parametrize("cap", [0, 1, 700, NUM_ROWS - 1, NUM_ROWS, NUM_ROWS + 1])
def test_capped_sample_returns_exact_row_count(rows, cap):
    sample = sampling.capped_sample(rows, cap).collect()
    assert len(set(sample)) == len(sample) == min(cap, NUM_ROWS)
    assert_unbiased(sample)


def test_train_test_ratio_is_preserved_after_sampling(rows):
    split_df = sampling.train_test_split(sampling.capped_sample(rows, 2_500))
    train_count = sampling.get_train_split(split_df).count()
    test_count = sampling.get_test_split(split_df).count()
    assert train_count + test_count == 2_500 and abs(train_count - 2_000) <= 100


@pytest.mark.parametrize(
    "draw",
    [
        lambda df, seed: sampling.stratified_sample(df, per_class=100, seed=seed),
        lambda df, seed: sampling.capped_sample(df, 100, seed),
        lambda df, seed: sampling.train_test_split(df, seed=seed),
    ],
    ids=["stratified", "capped", "split"],
)
def test_sampling_depends_on_seed_not_partitioning_or_row_order(rows, draw):
    shuffled_df = rows.repartition(5).sortWithinPartitions(desc("id"))
    assert_same_table(draw(shuffled_df, 1), draw(rows, 1))
    assert set(draw(rows, 2).collect()) != set(draw(rows, 1).collect())

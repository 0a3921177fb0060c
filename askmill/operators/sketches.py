"""Approximate aggregates from mergeable sketches: one pass, fixed memory, no raw-value shuffle."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    explode_outer,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    lit,
    pmod,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from askmill.functions.text import is_stop_word, tokenize
from askmill.operators.summaries import with_year
from askmill.operators.terms import term_occurrences

# 2**14 registers keep the standard error of distinct counts below 1%.
_HLL_PRECISION = 14

# Every task emits partial sketches, so pre-merge them in this many groups before the final merge.
_MERGE_GROUPS = 256


def _merge_group() -> Column:
    return pmod(spark_partition_id(), lit(_MERGE_GROUPS)).alias("merge_group")


def approx_quantiles(
    df: DataFrame,
    by: str,
    measures: Sequence[str],
    percents: Sequence[int] = (25, 50, 75, 90, 99),
    rank_error: float = 0.0005,
) -> DataFrame:
    """Estimate a quantile ``value`` for each group, measure and percent.

    Each estimate is an observed value whose rank is within ``rank_error`` of the target. Values
    are cast to double and aggregated into KLL sketches, which are exact for small groups and meet
    the error bound with over 99% probability for large ones. An all-null measure produces no rows.
    """
    fractions = lit([percent / 100 for percent in percents])
    k = math.ceil(4 / rank_error)

    def build_sketch(col_name: str) -> Column:
        return kll_sketch_agg_double(col(col_name).cast("double"), k).alias(col_name)

    def estimate_quantiles(col_name: str) -> Column:
        merged = kll_merge_agg_double(col_name, k)
        estimates = kll_sketch_get_quantile_double(merged, fractions)
        typed_estimates = estimates.cast(ArrayType(df.schema[col_name].dataType))
        return when(kll_sketch_get_n_double(merged) > 0, typed_estimates).alias(
            col_name
        )

    per_group = (
        df.select(by, *measures, _merge_group())
        .groupBy(by, "merge_group")
        .agg(count("*").alias("n"), *map(build_sketch, measures))
        .groupBy(by)
        .agg(F.sum("n").alias("n"), *map(estimate_quantiles, measures))
    )
    per_measure = per_group.unpivot([by, "n"], list(measures), "measure", "values")
    quantiles = inline(arrays_zip(lit(list(percents)), "values")).alias(
        "percent", "value"
    )
    return per_measure.select("*", quantiles).select(
        by, "measure", "percent", "n", "value"
    )


def approx_vocabulary_size(corpus: DataFrame, stop_words: Sequence[str]) -> DataFrame:
    """Count term occurrences per year and estimate yearly and cumulative distinct terms.

    The cumulative estimate merges the yearly sketches instead of rescanning earlier years.
    """
    dated = with_year(corpus).filter(col("creationdate").isNotNull())
    tokens = dated.select("year", explode_outer(tokenize(col("text"))).alias("token"))
    is_term = isnotnull("token") & ~is_stop_word(col("token"), stop_words)
    term_hash = when(
        is_term, xxhash64("token")
    )  # Hash first: the sketch ignores empty strings
    yearly_sketches = (
        tokens.select("year", term_hash.alias("term"), _merge_group())
        .groupBy("year", "merge_group")
        .agg(
            count("term").alias("occurrences"),
            hll_sketch_agg("term", _HLL_PRECISION).alias("sketch"),
        )
        .groupBy("year")
        .agg(
            F.sum("occurrences").alias("occurrences"),
            hll_union_agg("sketch").alias("sketch"),
        )
    )
    cumulative_sketch = hll_union_agg("sketch").over(Window.orderBy("year"))
    return yearly_sketches.select(
        "year",
        "occurrences",
        hll_sketch_estimate("sketch").alias("distinct_terms"),
        hll_sketch_estimate(cumulative_sketch).alias("distinct_terms_to_date"),
    )


def approx_frequent_terms(
    documents: DataFrame, stop_words: Sequence[str], one_in: int = 1_000
) -> DataFrame:
    """Find heavy hitters: terms with a relative frequency of at least ``1 / one_in``.

    The result includes every term that meets the threshold and none below half of it. A
    Misra-Gries sketch tracking ``10 * one_in`` terms never underestimates, and overestimates by
    less than 0.27 times the threshold, so filtering at the threshold satisfies both guarantees.
    """
    max_items_tracked = 10 * one_in
    partial_sketches = (
        term_occurrences(documents, stop_words)
        .select("term", _merge_group())
        .groupBy("merge_group")
        .agg(
            expr(f"approx_top_k_accumulate(term, {max_items_tracked})").alias("sketch"),
            count("*").alias("total"),
        )
    )
    # Group by a constant so that empty input returns no rows instead of merging zero sketches.
    merged = partial_sketches.groupBy(lit(True)).agg(
        expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
        F.sum("total").alias("total"),
    )
    top_terms = expr(f"approx_top_k_estimate(sketch, {2 * one_in})")
    estimates = merged.select(
        inline(top_terms).alias("term", "estimated_count"), "total"
    )
    return estimates.filter(col("estimated_count") * one_in >= col("total"))

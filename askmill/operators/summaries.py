"""Summaries of the corpus by score, length, time and status."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    get,
    grouping_id,
    inline,
    lit,
    size,
    stddev_samp,
    struct,
    when,
)

from askmill.functions.numeric import (
    floor_power_of_two,
    pearson,
    rounded_mean,
    rounded_ratio,
)
from askmill.functions.posts import (
    SCORE_BUCKETS,
    closed_status,
    creation_year,
    score_bucket,
)
from askmill.operators.ranking import order_by_category

STRONG_CORRELATION = 0.5
MODERATE_CORRELATION = 0.3


def with_year(posts: DataFrame) -> DataFrame:
    """Add the ``year`` in which each post was created."""
    return posts.withColumn("year", creation_year(col("creationdate")))


def _status() -> Column:
    return closed_status(col("closeddate")).alias("status")


def _score_bucket() -> Column:
    return score_bucket(col("score")).alias("score_bucket")


def question_metadata(corpus: DataFrame) -> DataFrame:
    """Select each question's metadata without reading the text columns."""
    return with_year(corpus).select(
        "id",
        "score",
        "text_length",
        "year",
        _status(),
        _score_bucket(),
        "primary_tag",
        size("tag_list").alias("tag_count"),
    )


def score_distribution(corpus: DataFrame) -> DataFrame:
    """Count questions per score bucket, in ``SCORE_BUCKETS`` order. Empty buckets are omitted."""
    counts = corpus.groupBy(_score_bucket()).count()
    return order_by_category(counts, "score_bucket", SCORE_BUCKETS)


def questions_per_year(corpus: DataFrame) -> DataFrame:
    """Count questions per calendar year, sorted by year. Undated questions get a null year."""
    return with_year(corpus).groupBy("year").count().orderBy("year")


def closed_vs_open(corpus: DataFrame) -> DataFrame:
    """Compute the question count and mean score by status (closed or open)."""
    return corpus.groupBy(_status()).agg(
        count("*").alias("count"), rounded_mean(col("score")).alias("avg_score")
    )


def conditional_counts(df: DataFrame, predicates: Mapping[str, Column]) -> DataFrame:
    """Return one row with the match count of each named predicate, computed in a single pass."""
    return df.agg(
        *(count_if(predicate).alias(name) for name, predicate in predicates.items())
    )


def headline_counts(corpus: DataFrame) -> DataFrame:
    """Return one row of question counts per score bucket and per status, including zeros."""
    has_score = col("score").isNotNull()
    score_predicates = {
        f"n_{name}": has_score & (_score_bucket() == name) for name in SCORE_BUCKETS
    }
    status_predicates = {f"n_{name}": _status() == name for name in ("closed", "open")}
    return conditional_counts(corpus, score_predicates | status_predicates)


def describe_numeric(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Compute each column's count, mean, sample standard deviation, min and max, ignoring nulls."""

    def build_stats_struct(col_name: str) -> Column:
        value = col(col_name).cast("double")
        return struct(
            lit(col_name).alias("measure"),
            count(value).alias("count"),
            avg(value).alias("mean"),
            stddev_samp(value).alias("stddev"),
            F.min(value).alias("min"),
            F.max(value).alias("max"),
        )

    stats = df.agg(
        array([build_stats_struct(col_name) for col_name in cols]).alias("measures")
    )
    return stats.select(inline("measures"))


def length_score_correlation(
    corpus: DataFrame, x: str = "text_length", y: str = "score"
) -> DataFrame:
    """Return one row with the Pearson correlation of two columns and a label for its strength."""
    stats = corpus.agg(
        count("*").alias("n"), pearson(col(x), col(y)).alias("correlation")
    )
    strength = F.abs("correlation")
    return stats.withColumn(
        "interpretation",
        when(strength > STRONG_CORRELATION, "Strong correlation")
        .when(strength > MODERATE_CORRELATION, "Moderate correlation")
        .otherwise("Weak correlation"),
    )


def length_vs_score(corpus: DataFrame, n: int = 10_000) -> DataFrame:
    """Return length and score of the ``n`` questions with the lowest ids, for a scatter plot."""
    return corpus.select("id", "text_length", "score").orderBy("id").limit(n)


def length_score_density(corpus: DataFrame) -> DataFrame:
    """Count questions by power-of-two length bin and score bucket, with shares within each bin."""
    length_bin = floor_power_of_two(col("text_length")).alias("length_from")
    counts = corpus.groupBy(length_bin, _score_bucket()).count()
    length_bin_total = F.sum("count").over(Window.partitionBy("length_from"))
    return counts.withColumn("share", col("count") / length_bin_total)


def tag_year_dashboard(corpus: DataFrame) -> DataFrame:
    """Compute question count, closed count and mean score by primary tag and year, with subtotals.

    ``level`` distinguishes subtotals from rows with a null tag or year. The input is pre-aggregated
    by tag and year because the cube would otherwise expand every question into four rows.
    """
    tag_year_stats = (
        with_year(corpus)
        .groupBy("primary_tag", "year")
        .agg(
            count("*").alias("questions"),
            count_if(_status() == "closed").alias("closed"),
            count("score").alias("scored"),
            F.sum("score").alias("score_sum"),
        )
    )
    totals = tag_year_stats.cube("primary_tag", "year").agg(
        grouping_id().cast("int").alias("summed_over"),
        F.sum("questions").alias("count"),
        F.sum("closed").alias("closed_count"),
        rounded_ratio(F.sum("score_sum"), F.sum("scored")).alias("avg_score"),
    )
    level = get(lit(["tag_year", "tag", "year", "all"]), "summed_over").alias("level")
    return totals.select(
        level, "primary_tag", "year", "count", "closed_count", "avg_score"
    )

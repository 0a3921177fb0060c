"""Exploratory analysis: dashboard summaries of scores, lengths, years, closures and tags."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from askmill.functions.numeric import sum_or_zero
from askmill.functions.posts import log_score
from askmill.operators import sketches, summaries, tag_statistics
from askmill.operators.selection import filter_classes, union_all
from askmill.plans.forum import Forum
from askmill.runtime import run_concurrently, report
from askmill.sources.exports import CONFIRMED

# Builders for the seven results. Each takes the corpus and the raw tags.
RESULTS: dict[str, Callable[[DataFrame, DataFrame], DataFrame]] = {
    "score_distribution": lambda corpus, _: summaries.score_distribution(corpus),
    "top_tags": lambda _, tags: tag_statistics.top_tags(tags),
    "avg_score_by_tag": tag_statistics.avg_score_by_tag,
    "length_vs_score": lambda corpus, _: summaries.length_vs_score(corpus),
    "questions_per_year": lambda corpus, _: summaries.questions_per_year(corpus),
    "top_tags_over_time": tag_statistics.top_tags_over_time,
    "closed_vs_open": lambda corpus, _: summaries.closed_vs_open(corpus),
}
EXPORTS = tuple(RESULTS)

# Column summed for each export's control total. Defaults to "count".
_CONTROL_COLUMNS = {
    "avg_score_by_tag": "num_questions",
    "length_vs_score": "text_length",
}


def explore(forum: Forum) -> dict[str, DataFrame]:
    """Run the exploration job: report stored corpus statistics and export the seven results."""
    corpus = forum.stored_corpus()
    results = {name: build(corpus, forum.tags) for name, build in RESULTS.items()}
    exports, *_ = run_concurrently(
        forum.spark,
        [
            lambda: forum.export_all(results),
            lambda: report(
                "summary", summaries.describe_numeric(corpus, ["score", "text_length"])
            ),
            lambda: report(
                "length and score", summaries.length_score_correlation(corpus)
            ),
        ],
    )
    return exports


def run_exploration(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store and explore the corpus. Return each export's row count and control total as read back."""
    exports = explore(Forum(spark, data_dir, output_dir).store_corpus())
    return union_all(
        df.agg(
            lit(name).alias("name"),
            lit(CONFIRMED).alias("status"),
            count("*").alias("row_count"),
            sum_or_zero(col(_CONTROL_COLUMNS.get(name, "count"))).alias("total"),
        )
        for name, df in exports.items()
    )


def score_distribution(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the number of questions with a negative, zero, low and high score."""
    forum = Forum(spark, data_dir, output_dir)
    return forum.export(
        "score_distribution", summaries.score_distribution(forum.corpus)
    )


def top_tags(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the 50 most frequent tags in the raw tag table."""
    forum = Forum(spark, data_dir, output_dir)
    return forum.export("top_tags", tag_statistics.top_tags(forum.tags))


def avg_score_by_tag(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the mean question score of the 50 tags with the most questions."""
    forum = Forum(spark, data_dir, output_dir)
    scores = tag_statistics.avg_score_by_tag(forum.complete_questions, forum.tags)
    return forum.export("avg_score_by_tag", scores)


def length_vs_score(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the text length and score of 10,000 questions for a scatter plot."""
    forum = Forum(spark, data_dir, output_dir)
    return forum.export("length_vs_score", summaries.length_vs_score(forum.corpus))


def questions_per_year(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the number of questions per calendar year."""
    forum = Forum(spark, data_dir, output_dir)
    return forum.export(
        "questions_per_year", summaries.questions_per_year(forum.corpus)
    )


def top_tags_over_time(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the number of questions per year for each tracked tag."""
    forum = Forum(spark, data_dir, output_dir)
    trends = tag_statistics.top_tags_over_time(forum.complete_questions, forum.tags)
    return forum.export("top_tags_over_time", trends)


def closed_vs_open(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the question count and mean score by status (closed or open)."""
    forum = Forum(spark, data_dir, output_dir)
    return forum.export("closed_vs_open", summaries.closed_vs_open(forum.corpus))


def tag_year_dashboard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export count, closed count and mean score by primary tag and year, with all subtotals."""
    forum = Forum(spark, data_dir, output_dir)
    return forum.export(
        "tag_year_dashboard", summaries.tag_year_dashboard(forum.corpus)
    )


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, mean, stddev, min and max of score, text length and log score."""
    corpus = Forum(spark, data_dir).corpus.withColumn(
        "log_score", log_score(col("score"))
    )
    return summaries.describe_numeric(corpus, ["score", "text_length", "log_score"])


def conditional_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of question counts by score range and by status, including zero counts."""
    return summaries.headline_counts(Forum(spark, data_dir).corpus)


def length_score_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between text length and score over the full corpus."""
    return summaries.length_score_correlation(Forum(spark, data_dir).corpus)


def length_score_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 2D histogram of text length and score, for corpora too large for a scatter plot."""
    return summaries.length_score_density(Forum(spark, data_dir).corpus)


def approx_quantiles_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quantiles of score and text length per class.

    Both distributions are heavy-tailed, so their means are misleading.
    """
    questions = filter_classes(Forum(spark, data_dir).corpus)
    return sketches.approx_quantiles(questions, "primary_tag", ["score", "text_length"])

"""Volume, scores, answers and trends per tag.

The data is heavily skewed toward popular tags, so these operators join on question id and use the
tag only as a grouping key, which lets Spark partially aggregate before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, try_divide, when, zeroifnull

from askmill.functions.numeric import rounded_ratio, sum_or_zero
from askmill.functions.posts import creation_month
from askmill.operators.cleaning import distinct_tags
from askmill.operators.ranking import top_k_rows, top_k_per_group
from askmill.operators.summaries import with_year
from askmill.settings import TRACKED_TAGS
from askmill.sources.scratch import materialize


def tag_counts(tags: DataFrame) -> DataFrame:
    """Count rows per tag, including duplicates. Null tags form one group."""
    return tags.groupBy("tag").count()


def top_tags(tags: DataFrame, n: int = 50) -> DataFrame:
    """Return the ``n`` most used tags, including uses on questions dropped during cleaning."""
    return top_k_rows(tag_counts(tags), "count", n, "tag")


def tag_uses(tags: DataFrame) -> DataFrame:
    """Count rows per question and tag, returning ``(id, tag, uses)``."""
    return tags.groupBy("id", "tag").agg(count("*").alias("uses"))


def tag_scores(corpus: DataFrame, tags: DataFrame) -> DataFrame:
    """Compute the mean score and question count per tag. Duplicate tag rows each count."""
    score, uses = col("score"), col("uses")
    scored_uses = when(score.isNotNull(), uses)
    question_tags = tag_uses(tags).join(corpus.select("id", "score"), "id")
    return question_tags.groupBy("tag").agg(
        rounded_ratio(F.sum(score * uses), F.sum(scored_uses)).alias("avg_score"),
        F.sum(uses).alias("num_questions"),
    )


def avg_score_by_tag(corpus: DataFrame, tags: DataFrame, n: int = 50) -> DataFrame:
    """Return :func:`tag_scores` for the ``n`` tags with the most questions."""
    return top_k_rows(tag_scores(corpus, tags), "num_questions", n, "tag")


def tracked_tags(tags: DataFrame, tracked: Sequence[str] = TRACKED_TAGS) -> DataFrame:
    """Return distinct ``(id, tag)`` rows for the tracked tags, regardless of tag position."""
    return distinct_tags(tags.filter(col("tag").isin(list(tracked))))


def top_tags_over_time(
    corpus: DataFrame, tags: DataFrame, tracked: Sequence[str] = TRACKED_TAGS
) -> DataFrame:
    """Count questions per tracked tag and year in a single pass."""
    tagged_questions = with_year(corpus).join(tracked_tags(tags, tracked), "id")
    return tagged_questions.groupBy("tag", "year").count().orderBy("tag", "year")


def monthly_tag_scores(questions: DataFrame, question_tags: DataFrame) -> DataFrame:
    """Count questions and sum scores per tag and month. Expects distinct ``(id, tag)`` rows."""
    month = creation_month(col("creationdate")).alias("month")
    dated = questions.filter(col("creationdate").isNotNull()).select(
        "id", month, "score"
    )
    return (
        dated.join(question_tags, "id")
        .groupBy("tag", "month")
        .agg(count("*").alias("count"), F.sum("score").alias("score_sum"))
    )


def tag_growth(corpus: DataFrame, tags: DataFrame, n: int = 10) -> DataFrame:
    """Return each year's top ``n`` tags with their question share and year-over-year growth."""
    dated = (
        with_year(corpus).filter(col("creationdate").isNotNull()).select("id", "year")
    )
    dated = materialize(dated, "years")
    counts = dated.join(distinct_tags(tags), "id").groupBy("year", "tag").count()
    prior_year = Window.partitionBy("tag").orderBy("year").rangeBetween(-1, -1)
    yoy_counts = counts.withColumn(
        "previous_count", zeroifnull(F.sum("count").over(prior_year))
    )
    yearly_top_tags = top_k_per_group(yoy_counts, ["year"], "count", n, "tag")
    year_totals = dated.groupBy("year").agg(count("*").alias("year_total"))
    return yearly_top_tags.join(year_totals, "year").select(
        "year",
        "rank",
        "tag",
        "count",
        (col("count") / col("year_total")).alias("share"),
        "previous_count",
        (try_divide("count", "previous_count") - 1).alias("growth"),
    )


def answer_stats_by_tag(
    corpus: DataFrame, tags: DataFrame, answers: DataFrame
) -> DataFrame:
    """Count questions, answered questions and answers per tag, with the mean answer score.

    Answers are pre-aggregated to one row per question to avoid fan-out in the tag join.
    """
    answer_stats = (
        answers.select("id", "parentid", "score")
        .distinct()
        .groupBy(col("parentid").alias("id"))
        .agg(
            count("*").alias("answers"),
            count("score").alias("scored"),
            F.sum("score").alias("score_sum"),
        )
    )
    questions = corpus.select("id").join(answer_stats, "id", "left")
    return (
        questions.join(distinct_tags(tags), "id")
        .groupBy("tag")
        .agg(
            count("*").alias("num_questions"),
            count("answers").alias("num_answered"),
            sum_or_zero(col("answers")).alias("num_answers"),
            rounded_ratio(F.sum("score_sum"), F.sum("scored")).alias(
                "avg_answer_score"
            ),
        )
    )

"""Point-in-time features, computed as of each question's creation time."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, hour, lit, minute, to_date, weekday

from askmill.functions.posts import creation_year
from askmill.operators.partitioning import salted_join
from askmill.operators.running import add_preceding_totals
from askmill.sources.scratch import materialize


def _sum_prior_history(
    questions: DataFrame, key: str, measures: Mapping[str, Column]
) -> DataFrame:
    """Sum ``measures`` over strictly earlier questions for each non-null ``key`` and timestamp.

    Questions are pre-aggregated by timestamp, so ties do not count towards each other and a bulk
    import becomes one row. Each window partition covers one minute of one key, even for hot keys.
    """
    totals = (
        questions.filter(col(key).isNotNull())
        .groupBy(key, "creationdate")
        .agg(*(F.sum(expr).alias(f"now_{name}") for name, expr in measures.items()))
        .withColumn("day", to_date("creationdate"))
        .withColumn("minute", hour("creationdate") * 60 + minute("creationdate"))
    )
    total_cols = {name: col(f"now_{name}") for name in measures}
    history = add_preceding_totals(
        totals, total_cols, [key], ["day", "minute"], ["creationdate"]
    )
    return history.select(key, "creationdate", *measures)


def question_history_features(corpus: DataFrame) -> DataFrame:
    """Build owner history, primary tag history and time features for each dated question.

    Owner features are null if the owner is null, and tag features are null if the tag is null.
    """
    created = col("creationdate")
    dated = corpus.filter(created.isNotNull())
    questions = materialize(
        dated.select("id", "owneruserid", "primary_tag", created, "score"), "asked"
    )
    owner_history = _sum_prior_history(
        questions,
        "owneruserid",
        {"owner_prior_questions": lit(1), "owner_prior_score": col("score")},
    )
    tag_history = _sum_prior_history(
        questions, "primary_tag", {"tag_prior_questions": lit(1)}
    )
    df = questions
    for key, history in (("owneruserid", owner_history), ("primary_tag", tag_history)):
        join_keys = [key, "creationdate"]
        df = salted_join(
            df, history, join_keys, "id", "left", questions.groupBy(join_keys).count()
        )
    return df.select(
        "id",
        "owner_prior_questions",
        "owner_prior_score",
        "tag_prior_questions",
        creation_year(created).alias("year"),
        hour(created).alias("hour"),
        (weekday(created) + 1).alias("weekday"),
    )

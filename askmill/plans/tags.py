"""Tag analytics: rankings, growth, answer statistics, co-occurrence and clustering."""

from pyspark.sql import DataFrame, SparkSession

from askmill.operators import selection, tag_graph, tag_statistics
from askmill.operators.ranking import leaderboard
from askmill.plans.forum import Forum


def tag_score_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 tags by question count in dashboard order (ascending mean score)."""
    forum = Forum(spark, data_dir)
    scores = tag_statistics.tag_scores(forum.complete_questions, forum.tags)
    return leaderboard(
        scores, pick_by="num_questions", sort_by="avg_score", tiebreak="tag"
    )


def questions_with_tag(
    spark: SparkSession, data_dir: str, tag: str = "java"
) -> DataFrame:
    """Return corpus questions with an exact match for ``tag`` anywhere in their tag list."""
    forum = Forum(spark, data_dir)
    matched_df = selection.questions_with_tag(forum.complete_questions, forum.tags, tag)
    return matched_df.select("id", "title", "score", "creationdate", "first_pos")


def tag_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 tags per year with their share of questions and year-over-year growth."""
    forum = Forum(spark, data_dir)
    return tag_statistics.tag_growth(forum.corpus, forum.tags)


def answer_stats_by_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the question, answered question and answer counts and mean answer score per tag."""
    forum = Forum(spark, data_dir)
    answers = forum.table("answers")
    return tag_statistics.answer_stats_by_tag(
        forum.complete_questions, forum.tags, answers
    )


def tag_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the questions in which each tag pair co-occurs, to identify related technologies."""
    forum = Forum(spark, data_dir)
    return tag_graph.tag_cooccurrence(forum.complete_questions, forum.tags)


def tag_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster tags by co-occurrence to help choose class labels."""
    forum = Forum(spark, data_dir)
    return tag_graph.cluster_tags(forum.complete_questions, forum.tags)

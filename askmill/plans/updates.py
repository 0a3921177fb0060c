"""Incremental updates to stored results from a batch of changed questions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, zeroifnull

from askmill.operators.tag_statistics import tag_uses
from askmill.operators.updates import ScoreTotals, merge_into_corpus
from askmill.plans.forum import Forum
from askmill.sources.scratch import materialize


def merge_question_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the corpus, upsert edited, rescored, closed and new questions, and return it."""
    forum = Forum(spark, data_dir, output_dir).store_corpus()
    merge_into_corpus(
        spark, forum.corpus_path, forum.table("question_updates"), forum.tags
    )
    return forum.stored_corpus().select(
        "id", "update_id", "score", "closeddate", "text", "text_length", "tags_string"
    )


def refresh_tag_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write per-tag totals, apply question updates and compare the counts before and after."""
    forum = Forum(spark, data_dir, output_dir)
    question_tags = materialize(tag_uses(forum.tags), "tag-uses")
    totals = ScoreTotals(f"{forum.output_dir}/tag_scores", "tag", question_tags)
    totals.start(forum.questions)
    totals.apply(forum.table("question_updates"))

    # Tags are never deleted, so the current totals include every tag from the initial version.
    initial_counts = totals.read(version=0).selectExpr(
        "tag AS old_tag", "count AS num_before"
    )
    return (
        totals.read()
        .join(initial_counts, col("tag").eqNullSafe(col("old_tag")), "left")
        .select(
            "tag",
            zeroifnull("num_before").alias("num_before"),
            col("count").alias("num_questions"),
            "avg_score",
        )
        .filter(greatest("num_before", "num_questions") > 0)
    )

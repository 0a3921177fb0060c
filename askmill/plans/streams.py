"""Streaming job backfills. Each replays a table as a stream and returns the final result."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from askmill.operators.cleaning import collect_tags, primary_tags, tagged_ids
from askmill.operators.partitioning import salted_join
from askmill.operators.tag_statistics import tracked_tags
from askmill.operators.updates import ScoreTotals
from askmill.plans.classification import train_and_save_classifier
from askmill.plans.forum import Forum
from askmill.plans.ingest import flatten_tag_lists
from askmill.sources.key_ranges import materialize_sorted_by_key
from askmill.streaming.dashboards import CurrentScores, TagTrends, TopTags
from askmill.streaming.feeds import replay
from askmill.streaming.posts import CleanQuestions, TagLists, TagPredictions
from askmill.streaming.text import OnlineTopics, TermFrequencies


def stream_clean_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean incoming questions, join their known tags and append them to a corpus."""
    forum = Forum(spark, data_dir)
    tag_lists = materialize_sorted_by_key(collect_tags(forum.tags), "id", "tag-lists")
    corpus = replay(forum.questions, CleanQuestions(forum.output_dir, tag_lists))
    return corpus.select(
        "id", "creationdate", "score", "text", "text_length", "tags_string"
    )


def stream_tag_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each question's tag list and primary tag as tag rows arrive."""
    forum = Forum(spark, data_dir)
    return flatten_tag_lists(replay(forum.tags, TagLists(spark, forum.output_dir)))


def stream_top_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the top 50 tags by count as tag rows arrive."""
    forum = Forum(spark, data_dir)
    return replay(forum.tags, TopTags(spark, forum.output_dir))


def stream_tag_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update monthly counts and mean scores per tracked tag as questions arrive."""
    forum = Forum(spark, data_dir)
    job = TagTrends(
        forum.output_dir,
        materialize_sorted_by_key(tracked_tags(forum.tags), "id", "tracked-tags"),
    )
    return replay(forum.questions, job)


def stream_closed_vs_open(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update counts and mean scores of closed and open questions as they change."""
    forum = Forum(spark, data_dir)
    tagged = materialize_sorted_by_key(
        tagged_ids(forum.tags), "id", "tagged"
    ).withColumn("uses", lit(1))
    totals = ScoreTotals(forum.output_dir, "status", tagged)
    totals.start(forum.questions)
    return replay(forum.table("question_updates"), CurrentScores(totals))


def stream_term_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update term frequencies, document frequencies and IDF as questions arrive."""
    forum = Forum(spark, data_dir)
    tagged = materialize_sorted_by_key(tagged_ids(forum.tags), "id", "tagged")
    job = TermFrequencies(forum.output_dir, tagged, forum.stop_words.for_classifier)
    return replay(forum.questions, job)


def stream_tag_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use a saved classifier to predict the class of each new or edited question as it arrives."""
    forum = Forum(spark, data_dir)
    job = TagPredictions(
        spark, forum.output_dir, PipelineModel.load(train_and_save_classifier(forum))
    )
    predictions = replay(forum.table("question_updates"), job)
    joined_df = salted_join(
        predictions, primary_tags(forum.tags), "id", "update_id", how="left"
    )
    return joined_df.select("update_id", "id", "primary_tag", "predicted_label")


def stream_topic_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a 10-topic online model on incoming questions and return each topic's top 10 terms."""
    forum = Forum(spark, data_dir)
    tagged = materialize_sorted_by_key(tagged_ids(forum.tags), "id", "tagged")
    stop_words = (
        *forum.stop_words.for_topics,
        "",
    )  # The empty token would dominate every topic
    job = OnlineTopics(TermFrequencies(forum.output_dir, tagged, stop_words))
    return replay(forum.questions, job)

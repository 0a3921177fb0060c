"""Streaming jobs that fail in the middle of a batch resume without losing or duplicating rows."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import collect_set, left, lit

from askmill.models import classifier
from askmill.models.features import Vocabulary, fit_vocabulary_features
from askmill.models.forest import SparseForest
from askmill.models.kernels.sparse import sparse_rows
from askmill.operators import cleaning
from askmill.operators.tag_statistics import tracked_tags
from askmill.operators.terms import tokenize_documents
from askmill.operators.updates import ScoreTotals
from askmill.plans import exploration, exploration_sql, streams, streams_sql
from askmill.plans.forum import Forum
from askmill.settings import VocabularyLimits
from askmill.sources.tables import SCHEMAS
from askmill.streaming.dashboards import CurrentScores, TagTrends, TopTags
from askmill.streaming.feeds import process_available_data, expire_versions, read_feed
from askmill.streaming.posts import CleanQuestions, TagLists, TagPredictions
from askmill.streaming.text import OnlineTopics, TermFrequencies
from tests import forums
from tests.support import (
    assert_same_table,
    make_forum_table,
    run_sql,
    sorted_rows,
    stop_after_write,
    make_documents,
)


class StreamInputDirectory:
    """A streaming source directory to which a test writes the rows of one table."""

    def __init__(self, spark, folder, table_name):
        self.folder = folder / "inbox"
        self.table = table_name
        self.folder.mkdir()
        self.feed = read_feed(spark, str(self.folder), SCHEMAS[table_name])

    def deliver(self, rows):
        filename = f"{len(list(self.folder.iterdir()))}.parquet"
        pq.write_table(forums.arrow_table(self.table, rows), self.folder / filename)


@pytest.fixture
def forum(spark, odd_dir, tmp_path):
    return Forum(spark, odd_dir, str(tmp_path / "job"))


@pytest.fixture
def run_with_failure(spark, tmp_path):
    """Stream a table in two batches, failing the second between write and commit, then restart."""

    def run(job, table_name):
        source = StreamInputDirectory(spark, tmp_path, table_name)
        rows = forums.make_edge_case_tables()[table_name]
        source.deliver(rows[::2])
        process_available_data(job.writer(source.feed))
        assert not job.read().isEmpty()
        source.deliver(rows[1::2])
        with stop_after_write():
            process_available_data(job.writer(source.feed))
        process_available_data(job.writer(source.feed))
        return job.read()

    return run


def test_top_tags(spark, forum, run_with_failure):
    result = run_with_failure(TopTags(spark, forum.output_dir), "question_tags")
    assert_same_table(result, run_sql(streams_sql.STREAM_TOP_TAGS_SQL, forum.data_dir))


def test_tag_reentering_top_n_keeps_full_count_after_old_versions_expire(
    spark, tmp_path
):
    job = TopTags(spark, str(tmp_path / "job"), n=1)
    source = StreamInputDirectory(spark, tmp_path, "question_tags")
    for tags, expected_top_tag in (
        ("aab", ("a", 2)),
        ("c", ("a", 2)),
        ("bb", ("b", 3)),
    ):
        source.deliver([(1, 1, tag) for tag in tags])
        process_available_data(job.writer(source.feed))
        assert expire_versions(spark, job.folder) == []
        assert job.read().collect() == [(1, *expected_top_tag)]
    assert len(list(tmp_path.glob("job/top_tags/*"))) == 2


def test_tag_lists(spark, forum, run_with_failure):
    result = run_with_failure(TagLists(spark, forum.output_dir), "question_tags")
    assert sorted_rows(result) == sorted_rows(cleaning.collect_tags(forum.tags))


def test_tag_trends(forum, run_with_failure):
    result = run_with_failure(
        TagTrends(forum.output_dir, tracked_tags(forum.tags)), "questions"
    )
    assert_same_table(
        result, run_sql(streams_sql.STREAM_TAG_TRENDS_SQL, forum.data_dir)
    )


def test_closed_and_open_totals(forum, run_with_failure):
    members = cleaning.tagged_ids(forum.tags).withColumn("uses", lit(1))
    totals = ScoreTotals(forum.output_dir, "status", members)
    totals.start(forum.questions)
    result = run_with_failure(CurrentScores(totals), "question_updates")
    assert_same_table(
        result, run_sql(streams_sql.STREAM_CLOSED_VS_OPEN_SQL, forum.data_dir)
    )


def test_term_frequencies(forum, run_with_failure):
    job = TermFrequencies(forum.output_dir, cleaning.tagged_ids(forum.tags), ["the"])
    result = run_with_failure(job, "questions")
    assert_same_table(
        result, run_sql(streams_sql.STREAM_TERM_FREQUENCIES_SQL, forum.data_dir)
    )


def test_streaming_predictions_match_batch_predictions(spark, forum, run_with_failure):
    features = fit_vocabulary_features(classifier.class_examples(forum.corpus), [])
    model, _ = classifier.fit_tag_classifier(features, SparseForest(max_depth=2))
    result = run_with_failure(
        TagPredictions(spark, forum.output_dir, model), "question_updates"
    )
    updates = (
        forum.table("question_updates").dropna(subset=["title", "body"]).distinct()
    )
    batch_predictions = classifier.predict_tags(model, cleaning.add_text(updates))
    assert_same_table(result, batch_predictions.select(result.columns))


def test_clean_questions_are_appended_once_when_a_batch_is_replayed(
    spark, forum, tmp_path
):
    job = CleanQuestions(forum.output_dir, cleaning.collect_tags(forum.tags))
    source = StreamInputDirectory(spark, tmp_path, "questions")
    rows = forums.make_edge_case_tables()["questions"]
    source.deliver(rows[::2])
    process_available_data(job.writer(source.feed))
    for commit in list(tmp_path.glob("job/checkpoint/commits/*")):
        commit.unlink()
    source.deliver(rows[1::2])
    process_available_data(job.writer(source.feed))
    assert sorted_rows(job.read()) == sorted_rows(forum.corpus)
    statuses = exploration.explore(forum)["closed_vs_open"]
    assert_same_table(
        statuses, run_sql(exploration_sql.CLOSED_VS_OPEN_SQL, forum.data_dir)
    )


def test_online_topics_count_every_occurrence_across_batches(spark, tmp_path):
    # With a vocabulary size of two, "old" is evicted in the second batch and re-added in the third.
    bodies = [
        "old old kept kept kept",
        "new new new new kept rare",
        "old old old old old",
    ]
    frequencies = TermFrequencies(str(tmp_path), spark.range(3), [""])
    job = OnlineTopics(
        frequencies, k=2, limits=VocabularyLimits(size=2, min_df=2), passes=2
    )
    for id, body in enumerate(bodies):
        job.learn(
            id,
            make_forum_table(
                spark, "questions", [forums.make_question(id, title="", body=body)]
            ),
        )
    word_totals = {word: sum(counts) for word, counts in job.learnt_counts().collect()}
    assert word_totals == pytest.approx({"old": 7, "kept": 4, "new": 4, "rare": 1})
    assert {row.word for row in job.read().collect()} == {"old", "kept"}


def test_online_topics_store_only_out_of_vocabulary_words_as_text(spark, tmp_path):
    frequencies = TermFrequencies(str(tmp_path), spark.range(3), ["The"])
    job = OnlineTopics(frequencies, limits=VocabularyLimits(size=2, min_df=1))
    tokens = tokenize_documents(
        make_documents(spark, "b a the rare a", "", "odd a b odd a b")
    ).coalesce(1)
    vocabulary = Vocabulary.fit(tokens, frequencies.stop_words, job.limits)
    vectorized = job._vectors(tokens, vocabulary).toArrow()
    assert vectorized["words"].to_pylist() == [["rare"], [], ["odd", "odd"]]
    sparse_counts = sparse_rows(vectorized["vector"].combine_chunks())
    assert [part.tolist() for part in sparse_counts] == [
        [2, 0, 2],
        [0, 1, 0, 1],
        [2, 1, 2, 2],
    ]


def test_online_topics_learn_a_new_topic_and_retain_existing_topics(spark, tmp_path):
    rng = random.Random(1)

    def generate_questions(subjects, first_id):
        for id in range(first_id, first_id + 200):
            subject = rng.choice(subjects)
            words = (subject * 3 + letter for letter in rng.choices("abcde", k=30))
            yield forums.make_question(id, title="", body=" ".join(words))

    def get_pure_topic_subjects(job):
        topics = (
            job.read().groupBy("topic_number").agg(collect_set(left("word", lit(1))))
        )
        return {initials[0] for _, initials in topics.collect() if len(initials) == 1}

    frequencies = TermFrequencies(str(tmp_path / "job"), spark.range(400), [""])
    source = StreamInputDirectory(spark, tmp_path, "questions")
    job = OnlineTopics(frequencies, k=6, top_words=3)
    source.deliver(list(generate_questions("xy", 0)))
    process_available_data(job.writer(source.feed))
    assert get_pure_topic_subjects(job) == {"x", "y"}

    source.deliver(list(generate_questions("z", 200)))
    with stop_after_write("topics"):
        process_available_data(job.writer(source.feed))
    before_restart = job.read().toArrow()
    process_available_data(job.writer(source.feed))
    assert_same_table(job.read(), before_restart)
    assert get_pure_topic_subjects(job) == {"x", "y", "z"}


def test_topic_backfill_publishes_ten_topics_with_varied_labels(
    spark, odd_dir, empty_dir
):
    words = streams.stream_topic_model(spark, odd_dir).toPandas()
    assert len(words) == 100 and words.topic_label.nunique() > 1
    assert streams.stream_topic_model(spark, empty_dir).collect() == []

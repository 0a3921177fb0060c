"""Test physical query plans with automatic broadcast joins disabled."""

import re

import pytest

from askmill.models import features, topic_model
from askmill.operators.summaries import question_metadata
from askmill.operators.updates import corpus_changes, merge_into_corpus
from askmill.plans import (
    classification,
    examples,
    exploration,
    ingest,
    tags,
    text,
    topics,
)
from askmill.plans.forum import Forum
from askmill.sources import scratch
from askmill.sources.versioned import VersionedTable
from tests.support import session_settings, sorted_rows, make_documents


@pytest.fixture
def plan_of(spark, capsys, monkeypatch):
    """Yield a function returning a DataFrame's plan, after those of prior scratch writes and actions."""
    original_store = scratch._store
    dataframe_cls = type(spark.range(0))

    def wrap_with_explain(action):
        return lambda df: df.explain("formatted") or action(df)

    for name in ("collect", "count", "toArrow"):
        monkeypatch.setattr(
            dataframe_cls, name, wrap_with_explain(getattr(dataframe_cls, name))
        )

    def explain_and_store(df, folder):
        df.explain("formatted")
        return original_store(df, folder)

    def capture_plans(df):
        df.explain("formatted")
        return capsys.readouterr().out

    monkeypatch.setattr(scratch, "_store", explain_and_store)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        yield capture_plans


def count_body_scans(plan):
    return len(re.findall("ReadSchema: .*body:string", plan))


def get_shuffled_columns(plan):
    exchange_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plan)
    return {
        name for columns in exchange_inputs for name in re.findall(r"(\w+)#", columns)
    }


@pytest.mark.parametrize(
    "query",
    [
        exploration.length_score_density,
        exploration.approx_quantiles_by_class,
        examples.class_distribution,
        examples.index_labels,
        examples.question_history_features,
        ingest.cleaning_funnel,
        ingest.rejected_questions,
        tags.answer_stats_by_tag,
        tags.tag_cooccurrence,
        tags.tag_growth,
    ],
)
def test_summaries_do_not_shuffle_text_or_collect_tag_lists(
    spark, odd_dir, plan_of, query
):
    plan = plan_of(query(spark, odd_dir))
    assert count_body_scans(plan) == 1 and "id" in get_shuffled_columns(plan)
    assert not get_shuffled_columns(plan) & {"title", "body", "body_clean", "text"}
    assert not re.search("collect_list|Python|CartesianProduct|NestedLoop", plan)


@pytest.mark.parametrize(
    "query",
    [
        text.tokenize_questions,
        text.remove_stop_words,
        text.build_vocabulary,
        text.tf_idf,
        text.topic_corpus,
        text.word_embeddings,
        topics.lda_topics,
        topics.lda_topic_coherence,
        text.hashed_term_counts,
        text.distinctive_terms,
        text.class_vocabulary_overlap,
        text.term_score_correlation,
        text.approx_vocabulary_size,
        text.approx_frequent_terms,
    ],
)
def test_text_is_tokenized_once_in_jvm(spark, odd_dir, plan_of, query):
    plan = plan_of(query(spark, odd_dir))
    assert count_body_scans(plan) == plan.count("split(") == 1
    assert not re.search("Python|CartesianProduct|NestedLoop", plan)


def test_scans_use_predicate_pushdown_and_column_pruning(spark, odd_dir, plan_of):
    corpus = Forum(spark, odd_dir).store_corpus().stored_corpus()
    plan = plan_of(tags.questions_with_tag(spark, odd_dir))
    assert "EqualTo(tag,java)" in plan and "IsNotNull(body)" in plan

    (read_schema,) = re.findall("ReadSchema: .*", plan_of(question_metadata(corpus)))
    assert not re.search(r"\b(title|body|body_clean|text):", read_schema)


@pytest.mark.parametrize("query", [text.distinctive_terms, tags.tag_growth])
def test_top_k_per_group_applies_partial_limit_before_shuffle(
    spark, odd_dir, plan_of, query
):
    assert re.search(r"row_number\(\), \d+, Partial", plan_of(query(spark, odd_dir)))


def test_merged_corpus_read_and_diff_do_not_shuffle_bodies(spark, odd_dir, plan_of):
    forum = Forum(spark, odd_dir).store_corpus()
    original_df = forum.stored_corpus()
    merge_into_corpus(
        spark, forum.corpus_path, forum.table("question_updates"), forum.tags
    )
    plan_of(original_df)  # Discard the plans captured during setup
    merged_df = forum.stored_corpus()
    assert not get_shuffled_columns(plan_of(merged_df)) & {"body", "body_clean", "text"}
    assert not re.search(
        r"struct\(.*body, body#", plan_of(corpus_changes(original_df, merged_df))
    )


def test_topic_corpus_counts_terms_in_arrow_batches(spark, odd_dir, plan_of):
    corpus = Forum(spark, odd_dir).store_corpus().stored_corpus().select("id", "text")
    plan = plan_of(topic_model.build_topic_corpus(corpus, []).documents)
    assert "MapInArrow" in plan and "UDF(" not in plan


def test_topic_models_do_not_materialize_token_arrays(spark, odd_dir, plan_of):
    plan = plan_of(topics.lda_topics(spark, odd_dir))
    assert "token_line:string" in plan and not re.search(
        "ReadSchema: .*array<string>", plan
    )


def test_lookup_few_applies_broadcast_semi_joins_before_shuffle(
    spark, tmp_path, plan_of
):
    table = VersionedTable(spark, str(tmp_path), "id bigint, text string", ["id"])
    table.publish(0, make_documents(spark, "a", "b", "c", "d"))
    table.upsert(1, make_documents(spark, "e", "f"))
    table.upsert(2, make_documents(spark, "g"))
    keys = spark.range(3)
    plan_tree = (
        plan_of(table.lookup_few(keys))
        .split("== Physical Plan ==")[-1]
        .split("\n\n")[0]
    )
    assert (
        plan_tree.rpartition("- Exchange")[2].count("BroadcastHashJoin LeftSemi") == 2
    )
    assert sorted_rows(table.lookup_few(keys)) == [(0, "g"), (1, "f"), (2, "c")]
    assert sorted_rows(table.lookup_few(keys, before=2)) == [
        (0, "e"),
        (1, "f"),
        (2, "c"),
    ]


def test_classifiers_do_not_materialize_token_arrays(spark, empty_dir, plan_of):
    plan = plan_of(classification.compare_tag_classifiers(spark, empty_dir))
    assert "token_line:string" in plan and not re.search(
        "ReadSchema: .*array<string>", plan
    )


def test_vocabulary_fitting_does_not_explode_tokens(spark, plan_of):
    plan = plan_of(
        features.fit_vocabulary_features(make_documents(spark, "a b a", "b"), []).rows
    )
    assert "Generate" not in plan and "term" in get_shuffled_columns(plan)

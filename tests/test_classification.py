"""Tests for the tag classifiers, evaluated by accuracy on held-out questions."""

from collections import Counter, defaultdict

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier

from askmill.models import classifier
from askmill.models.features import fit_vocabulary_features
from askmill.models.forest import SparseForest
from askmill.plans import classification, streams
from askmill.plans.examples_sql import TRAIN_TEST_SPLIT_SQL
from askmill.plans.forum import Forum
from askmill.settings import CLASSES
from tests import brute_force
from tests.support import assert_same_table, read_csv_export, run_sql, sorted_rows


@pytest.fixture(scope="module")
def members(sample_dir):
    questions = brute_force.corpus(sample_dir, "english")
    return {row["id"]: row for row in questions if row["primary_tag"] in CLASSES}


@pytest.fixture(scope="module")
def output_dir(tmp_path_factory):
    return str(tmp_path_factory.mktemp("classification"))


@pytest.fixture(scope="module")
def predictions(spark, sample_dir, output_dir):
    return classification.run_classification(spark, sample_dir, output_dir).collect()


def held_out(rows):
    return [row for row in rows if row.split == "test"]


def assert_beats_majority_baseline(rows, prediction_col="predicted_label"):
    majority_count = max(Counter(row.primary_tag for row in rows).values())
    assert sum(
        row[prediction_col] == row.primary_tag for row in rows
    ) >= majority_count + 0.15 * len(rows)


def per_class_recall(rows):
    class_counts = Counter(row.primary_tag for row in rows)
    correct = Counter(
        row.primary_tag for row in rows if row.predicted_label == row.primary_tag
    )
    return [correct[tag] / class_counts[tag] for tag in class_counts]


def test_every_class_question_has_split_label_and_prediction(
    predictions, members, sample_dir
):
    split_by_id = {
        id: split
        for id, _, split in sorted_rows(run_sql(TRAIN_TEST_SPLIT_SQL, sample_dir))
    }
    class_counts = Counter(
        row.primary_tag for row in predictions if row.split == "train"
    )
    labels = sorted(class_counts, key=lambda tag: (-class_counts[tag], tag))
    assert sorted(row.id for row in predictions) == sorted(members)
    predictions_by_text = defaultdict(set)
    for row in predictions:
        assert row.split == split_by_id[row.id]
        assert (
            labels[int(row.label)] == row.primary_tag == members[row.id]["primary_tag"]
        )
        assert labels[int(row.prediction)] == row.predicted_label
        predictions_by_text[members[row.id]["text"]].add(row.prediction)
    assert all(len(predicted) == 1 for predicted in predictions_by_text.values())
    assert_beats_majority_baseline(held_out(predictions))


def test_exports_cover_all_test_rows(predictions, output_dir):
    test_rows = held_out(predictions)
    correct = sum(row.predicted_label == row.primary_tag for row in test_rows)
    assert len(read_csv_export(output_dir, "classification_results")) == len(test_rows)
    accuracy = read_csv_export(output_dir, "classification_metrics")[0]
    assert (accuracy["metric"], float(accuracy["value"])) == (
        "Accuracy",
        correct / len(test_rows),
    )
    matrix = read_csv_export(output_dir, "confusion_matrix")
    assert (
        sum(int(row[row["primary_tag_predicted_label"]]) for row in matrix) == correct
    )
    per_class = read_csv_export(output_dir, "per_class_accuracy")
    assert sum(int(row["total"]) for row in per_class) == len(test_rows)


def test_top_features_are_discriminative(predictions, members, output_dir):
    top_features = read_csv_export(output_dir, "feature_importances")
    importances = [float(row["importance"]) for row in top_features]
    assert [int(row["rank"]) for row in top_features] == list(range(1, 21))
    assert (
        importances == sorted(importances, reverse=True) and 0 < sum(importances) <= 1
    )

    class_counts = Counter(row["primary_tag"] for row in members.values())

    def is_discriminative(word):
        doc_freq = Counter(
            row["primary_tag"] for row in members.values() if word in row["terms"]
        )
        return any(
            n / class_counts[tag] >= 2 * doc_freq.total() / class_counts.total()
            for tag, n in doc_freq.items()
        )

    assert sum(is_discriminative(row["word"]) for row in top_features) >= 15


def test_sparse_and_mllib_forests_rank_class_words_highest(spark, odd_dir):
    features = fit_vocabulary_features(
        classifier.class_examples(Forum(spark, odd_dir).corpus), []
    )
    mllib_model, _ = classifier.fit_tag_classifier(
        features, RandomForestClassifier(seed=1)
    )
    for ranking in (
        classification.feature_importances(spark, odd_dir),
        classifier.feature_importances(spark, mllib_model),
    ):
        words = [word for _, _, word, _ in sorted_rows(ranking)]
        assert len(words) == 20 and all(word.startswith(CLASSES) for word in words[:5])


def test_every_class_meets_minimum_recall_on_large_forum(spark, large_dir):
    recalls = per_class_recall(
        held_out(classification.balanced_tag_classifier(spark, large_dir).collect())
    )
    assert min(recalls) >= 0.6 and sum(recalls) / len(recalls) >= 0.75


def test_balancing_improves_minority_class_recall(spark, sample_dir, predictions):
    rows = classification.balanced_tag_classifier(spark, sample_dir).collect()
    balanced = per_class_recall(held_out(rows))
    baseline = per_class_recall(held_out(predictions))
    assert sum(balanced) > sum(baseline) and min(balanced) > min(baseline)
    assert sum(balanced) / len(balanced) >= 0.6


def test_compared_models_beat_majority_baseline(spark, sample_dir, predictions):
    comparison = classification.compare_tag_classifiers(spark, sample_dir).collect()
    for column in ("forest_label", "hashed_forest_label", "logistic_label"):
        assert_beats_majority_baseline(held_out(comparison), column)
    forest_labels = sorted((row.id, row.forest_label) for row in comparison)
    assert forest_labels == sorted((row.id, row.predicted_label) for row in predictions)


def test_compared_models_beat_majority_baseline_on_large_forum(spark, large_dir):
    test_rows = held_out(
        classification.compare_tag_classifiers(spark, large_dir).collect()
    )
    for column in ("forest_label", "hashed_forest_label", "logistic_label"):
        assert_beats_majority_baseline(test_rows, column)


def test_loaded_model_matches_trained_model_and_scores_all_texts(
    spark, sample_dir, predictions
):
    suggestions = {
        row.id: row for row in classification.suggest_tags(spark, sample_dir).collect()
    }
    questions_with_text = run_sql(
        "SELECT id FROM questions WHERE title || body IS NOT NULL", sample_dir
    )
    assert sorted(suggestions) == sorted(questions_with_text["id"].to_pylist())
    assert all(
        suggestions[row.id].predicted_label == row.predicted_label
        for row in predictions
    )
    for row in suggestions.values():
        assert row.predicted_label in CLASSES and 0.1 <= row.confidence <= 1


def test_stream_predicts_once_per_update_and_beats_baseline(spark, sample_dir):
    rows = streams.stream_tag_predictions(spark, sample_dir).collect()
    sql = "SELECT DISTINCT update_id FROM question_updates WHERE title || body IS NOT NULL"
    expected = run_sql(sql, sample_dir)["update_id"].to_pylist()
    assert sorted(row.update_id for row in rows) == sorted(expected)
    assert_beats_majority_baseline([row for row in rows if row.primary_tag in CLASSES])


def test_model_save_load_round_trip_with_edge_case_texts(spark, odd_dir, tmp_path):
    examples = classifier.class_examples(Forum(spark, odd_dir).corpus)
    features = fit_vocabulary_features(examples, ["the"])
    model, expected_df = classifier.fit_tag_classifier(
        features, SparseForest(max_depth=2)
    )
    model.save(str(tmp_path / "model"))
    actual_df = classifier.predict_tags(
        PipelineModel.load(str(tmp_path / "model")), examples
    )
    assert_same_table(
        actual_df.select("id", "predicted_label"),
        expected_df.select("id", "predicted_label"),
    )


@pytest.mark.parametrize(
    "query",
    [classification.feature_importances, classification.compare_tag_classifiers],
)
def test_empty_forum_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []

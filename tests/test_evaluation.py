"""Tests for the evaluation metrics, using MLlib's evaluators as the reference."""

import math
import random
from collections import Counter

import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator, RegressionEvaluator
from pyspark.sql.functions import col

from askmill.functions.labels import encode_label
from askmill.operators import evaluation
from askmill.sources.tables import create_small_table
from tests.support import sorted_rows

# "c++" is never predicted, "a.b" is never the actual class, and "ios" never appears as either.
CLASSES = ["c#", "c++", "php", "a.b", "ios"]


@pytest.fixture(scope="module")
def guesses():
    rng = random.Random(1)
    return [
        (rng.choice(CLASSES[:3]), rng.choice(["c#", "c#", "php", "a.b"]))
        for _ in range(200)
    ]


@pytest.fixture(scope="module")
def classified(spark, guesses):
    return create_small_table(
        spark, guesses, "primary_tag string, predicted_label string"
    )


def scored(spark, pairs):
    df = create_small_table(spark, pairs, "score int, prediction double")
    return evaluation.with_predicted_score(evaluation.regression_targets(df))


def test_classification_metrics_match_mllib(classified):
    encoded_df = classified.select(
        encode_label(col("primary_tag"), CLASSES).alias("label"),
        encode_label(col("predicted_label"), CLASSES).alias("prediction"),
    )
    expected = [
        MulticlassClassificationEvaluator(metricName=name).evaluate(encoded_df)
        for name in ("accuracy", "f1", "weightedPrecision", "weightedRecall")
    ]
    metrics = dict(evaluation.classification_metrics(classified).collect())
    assert list(metrics) == ["Accuracy", "F1 Score", "Precision", "Recall"]
    assert list(metrics.values()) == pytest.approx(expected)


def test_confusion_matrix_and_grid_include_all_classes(classified, guesses):
    pair_counts = Counter(guesses)
    assert sorted_rows(evaluation.confusion_matrix(classified, CLASSES)) == [
        (actual, *(pair_counts[actual, predicted] for predicted in CLASSES))
        for actual in CLASSES[:3]
    ]
    assert sorted_rows(evaluation.confusion_grid(classified, CLASSES)) == sorted(
        (actual, predicted, row, column, pair_counts[actual, predicted])
        for row, actual in enumerate(CLASSES, 1)
        for column, predicted in enumerate(CLASSES, 1)
    )


def test_per_class_accuracy_is_zero_for_empty_class(classified, guesses):
    rows = {
        row.tag: row
        for row in evaluation.per_class_accuracy(classified, CLASSES).collect()
    }
    correct, total = guesses.count(("c#", "c#")), sum(
        actual == "c#" for actual, _ in guesses
    )
    assert rows["c#"] == ("c#", correct / total, correct, total)
    assert rows["ios"] == ("ios", 0.0, 0, 0)


def test_regression_metrics_match_mllib(spark):
    rng = random.Random(2)
    predictions = scored(
        spark, [(rng.randint(-1, 50), rng.uniform(-1, 3)) for _ in range(200)]
    )
    evaluators = [
        *(
            RegressionEvaluator(labelCol="log_score", metricName=m)
            for m in ("rmse", "r2", "mae")
        ),
        RegressionEvaluator(labelCol="actual_score", predictionCol="predicted_score"),
    ]
    metrics = dict(evaluation.regression_metrics(predictions).collect())
    assert list(metrics.values()) == pytest.approx(
        [e.evaluate(predictions) for e in evaluators]
    )
    assert metrics["R2 Score"] < 0


def test_undefined_metrics_are_null(spark, classified):
    constant_metrics = dict(
        evaluation.regression_metrics(scored(spark, [(6, 1.0)] * 7)).collect()
    )
    assert (
        constant_metrics["R2 Score"] is None and constant_metrics["MAE (log scale)"] > 0
    )
    for metrics in (
        evaluation.regression_metrics(scored(spark, [])),
        evaluation.classification_metrics(classified.limit(0)),
    ):
        assert [row.value for row in metrics.collect()] == [None] * 4


def test_buckets_are_ordered_and_range_covers_targets_and_predictions(spark):
    predictions = scored(
        spark, [(101, 0.0), (6, math.log(2)), (7, math.log(4)), (0, -0.5)]
    )
    assert evaluation.regression_bucket_analysis(predictions).collect() == [
        ("0", 1, 1, 0.0, -0.3935),
        ("6-20", 2, 2, 6.5, 2.0),
        ("100+", 3, 1, 101.0, 0.0),
    ]
    bounds = evaluation.prediction_range(predictions).first()
    assert tuple(bounds) == pytest.approx((4, -0.5, math.log(102), math.log(4)))

"""The classification job and related queries that use the primary tag classifier."""

from datetime import UTC, datetime
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from askmill.models import classifier
from askmill.models.classifier import class_examples, fit_tag_classifier
from askmill.models.features import Fitted, fit_hashed_features, fit_vocabulary_features
from askmill.models.forest import SparseForest
from askmill.operators import cleaning, evaluation
from askmill.operators.partitioning import spread
from askmill.operators.sampling import get_test_split
from askmill.operators.selection import drop_incomplete
from askmill.operators.terms import materialize_token_lines
from askmill.plans.forum import Forum
from askmill.runtime import run_concurrently, report
from askmill.settings import CLASSIFIER_VOCABULARY
from askmill.sources.scratch import materialize

EXPORTS = (
    "classification_metrics",
    "confusion_matrix",
    "per_class_accuracy",
    "feature_importances",
    "classification_results",
)

_EXAMPLE_COLUMNS = ("id", "primary_tag", "split")


def _build_features(forum: Forum) -> Fitted:
    """Build features directly from the raw tables, joining and tokenizing only once."""
    examples = materialize_token_lines(class_examples(forum.text_corpus))
    return fit_vocabulary_features(examples, forum.stop_words.for_classifier)


def classify(forum: Forum, per_class: int | None = None) -> DataFrame:
    """Train a classifier on the stored corpus, evaluate on the test split and export five results.

    The random forest is fitted on all training rows, or on about ``per_class`` rows per class.
    """
    examples = class_examples(forum.stored_corpus(), per_class=per_class)
    features = fit_vocabulary_features(examples, forum.stop_words.for_classifier)
    model, scored_df = fit_tag_classifier(features)
    columns = (*_EXAMPLE_COLUMNS, "label", "prediction", "predicted_label")
    predictions = materialize(scored_df.select(*columns), "predictions")
    test_df = get_test_split(predictions)
    results = (
        evaluation.classification_metrics(test_df),
        evaluation.confusion_matrix(test_df),
        evaluation.per_class_accuracy(test_df),
        classifier.feature_importances(forum.spark, model),
        test_df.select("id", "primary_tag", "predicted_label", "label", "prediction"),
    )
    forum.export_all(dict(zip(EXPORTS, results, strict=True)))
    return predictions


def run_classification(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the corpus, run :func:`classify` and return the train and test predictions."""
    return classify(Forum(spark, data_dir, output_dir).store_corpus())


def feature_importances(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the top 20 terms by random forest feature importance."""
    forum = Forum(spark, data_dir, output_dir)
    model, _ = fit_tag_classifier(_build_features(forum))
    return forum.export(
        "feature_importances", classifier.feature_importances(spark, model)
    )


def balanced_tag_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predictions from a random forest that weights classes equally to offset imbalance.

    Classes are weighted rather than sampled, so no training rows are dropped.
    """
    forum = Forum(spark, data_dir)
    _, scored_df = fit_tag_classifier(
        _build_features(forum), SparseForest(balanced=True)
    )
    predictions = materialize(
        scored_df.select(*_EXAMPLE_COLUMNS, "predicted_label"), "predictions"
    )
    report(
        "balanced forest", evaluation.per_class_accuracy(get_test_split(predictions))
    )
    return predictions


def compare_tag_classifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare vocabulary and hashed-feature forests with logistic regression on the same split."""
    forum = Forum(spark, data_dir)
    stop_words = forum.stop_words.for_classifier
    examples = materialize_token_lines(class_examples(forum.text_corpus))
    vocab_features, hashed_features = run_concurrently(
        spark,
        [
            partial(fit_vocabulary_features, examples, stop_words),
            partial(
                fit_hashed_features, examples, stop_words, CLASSIFIER_VOCABULARY.size
            ),
        ],
    )
    trainers = {
        "forest_label": partial(fit_tag_classifier, vocab_features),
        "hashed_forest_label": partial(fit_tag_classifier, hashed_features),
        "logistic_label": partial(
            fit_tag_classifier, vocab_features, classifier.build_logistic_regression()
        ),
    }
    predictions = examples.select(*_EXAMPLE_COLUMNS)
    for name, fitted in zip(
        trainers, run_concurrently(spark, trainers.values()), strict=True
    ):
        labels = fitted.rows.select("id", col("predicted_label").alias(name))
        predictions = predictions.join(labels, "id")
    predictions = materialize(predictions, "predictions")
    for name in trainers:
        test_df = get_test_split(predictions).withColumn("predicted_label", col(name))
        report(name, evaluation.classification_metrics(test_df))
    return predictions


def train_and_save_classifier(forum: Forum) -> str:
    """Train the forest, save it with its vocabulary, weights and labels, and return its path.

    Each model is saved to its own directory, since running streams may still use earlier models.
    """
    model, _ = fit_tag_classifier(_build_features(forum))
    path = f"{forum.output_dir}/tag_classifier/{datetime.now(UTC):%Y%m%dT%H%M%S.%f}"
    model.save(path)
    return path


def suggest_tags(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train, save and reload a classifier, then predict a class for tagged and untagged questions."""
    forum = Forum(spark, data_dir, output_dir)
    model = PipelineModel.load(train_and_save_classifier(forum))
    posts = cleaning.add_text(
        drop_incomplete(spread(forum.questions), ["title", "body"])
    )
    suggestions = classifier.predict_tags(model, posts.select("id", "text"))
    actual_tags = cleaning.primary_tags(forum.tags)
    return suggestions.join(actual_tags, "id", "left").select(
        "id", "primary_tag", "predicted_label", "confidence"
    )

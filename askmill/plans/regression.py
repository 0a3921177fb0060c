"""The regression job and additional models for predicting question scores."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit

from askmill.models import regressor
from askmill.models.features import (
    count_regression_terms,
    fit_regression_features,
    fit_regression_idf,
)
from askmill.models.regressor import fit_score_regressor, score_examples
from askmill.operators import evaluation
from askmill.operators.history import question_history_features
from askmill.operators.sampling import TRAIN, get_test_split, train_test_split
from askmill.operators.summaries import describe_numeric
from askmill.plans.forum import Forum
from askmill.runtime import run_concurrently, report
from askmill.sources.scratch import materialize

EXPORTS = ("regression_metrics", "regression_predictions", "regression_bucket_analysis")


def _fit_predict_text_model(forum: Forum, examples: DataFrame) -> DataFrame:
    """Fit the text model on the training split of ``examples`` and predict on both splits."""
    features = fit_regression_features(
        train_test_split(examples), forum.stop_words.for_regression
    )
    predictions = fit_score_regressor(features).rows
    return predictions.select("id", "split", "actual_score", "log_score", "prediction")


def regress(forum: Forum) -> DataFrame:
    """Train the regressor on the stored corpus and export three test-set evaluation tables."""
    predictions = _fit_predict_text_model(forum, score_examples(forum.stored_corpus()))
    predictions = materialize(
        evaluation.with_predicted_score(predictions), "predictions"
    )
    report("targets", describe_numeric(predictions, ["actual_score", "log_score"]))
    test_df = get_test_split(predictions)
    results = (
        evaluation.regression_metrics(test_df),
        test_df.select(
            "id", "actual_score", "predicted_score", "log_score", "prediction"
        ),
        evaluation.regression_bucket_analysis(test_df),
    )
    forum.export_all(dict(zip(EXPORTS, results, strict=True)))
    return predictions


def run_regression(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the corpus, run :func:`regress` and return the train and test predictions."""
    return regress(Forum(spark, data_dir, output_dir).store_corpus())


def tune_score_regression(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Tune the regularization strength by cross-validation, refit and evaluate on the test split.

    This distinguishes a weak signal from over-regularization. Returns predictions at every
    strength for training questions, and at the best strength for test questions.
    """
    forum = Forum(spark, data_dir, output_dir)
    examples = train_test_split(score_examples(forum.text_corpus))
    term_counts = count_regression_terms(examples, forum.stop_words.for_regression)
    cv_predictions = regressor.cross_validate(term_counts)
    cv_results = regressor.penalty_selection(cv_predictions)
    best = cv_results.filter("is_best").first()
    reg_param = best.strength if best else regressor.REG_PARAM

    predictions = fit_score_regressor(
        fit_regression_idf(term_counts), penalty=reg_param
    ).rows
    test_df = get_test_split(predictions).select(
        "id", "split", "actual_score", "log_score", "prediction"
    )
    test_df = materialize(test_df.withColumn("strength", lit(reg_param)), "predictions")
    metrics = evaluation.regression_metrics(evaluation.with_predicted_score(test_df))
    forum.export_all({"penalty_selection": cv_results, "regression_metrics": metrics})
    return (
        cv_predictions.withColumn("split", lit(TRAIN))
        .unionByName(test_df, allowMissingColumns=True)
        .join(broadcast(cv_results), "strength")
        .select(
            "id",
            "strength",
            "split",
            "fold",
            "log_score",
            "prediction",
            "cv_rmse",
            "is_best",
        )
    )


def score_term_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the score model to convergence on all examples and return its feature coefficients."""
    forum = Forum(spark, data_dir)
    examples = score_examples(forum.text_corpus)
    features = fit_regression_features(examples, forum.stop_words.for_regression)
    return regressor.score_term_weights(features.rows)


def metadata_score_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict log scores from text, with and without author history, tag popularity and timing."""
    forum = Forum(spark, data_dir)
    examples = score_examples(forum.text_corpus.filter(col("creationdate").isNotNull()))
    text_predictions, history_features = run_concurrently(
        spark,
        [
            partial(_fit_predict_text_model, forum, examples),
            partial(question_history_features, forum.corpus),
        ],
    )
    predictions = regressor.add_history_prediction(text_predictions, history_features)
    for column in ("text_prediction", "full_prediction"):
        test_df = get_test_split(predictions).withColumn("prediction", col(column))
        report(
            column,
            evaluation.regression_metrics(evaluation.with_predicted_score(test_df)),
        )
    return predictions.drop("actual_score")

"""Regression models that predict a question's log score."""

import math
from collections.abc import Sequence
from functools import partial

from pyspark.ml import Pipeline, Transformer
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asinh,
    avg,
    col,
    cos,
    expr,
    floor,
    lit,
    sin,
    sqrt,
    when,
    zeroifnull,
)

from askmill.functions.numeric import deterministic_uniform
from askmill.models.features import Fitted, fit_regression_idf
from askmill.operators.evaluation import regression_targets
from askmill.operators.sampling import TEST, TRAIN, get_test_split, get_train_split
from askmill.operators.selection import union_all
from askmill.runtime import run_concurrently
from askmill.settings import SEED
from askmill.sources.scratch import materialize
from askmill.sources.tables import create_small_table

# Elastic-net regularization strength and L1 ratio of the score model.
REG_PARAM = 0.1
L1_RATIO = 0.5

# Candidate regularization strengths for cross-validation.
REG_PARAM_GRID = (0.01, 0.03, 0.1, 0.3)


def score_examples(corpus: DataFrame) -> DataFrame:
    """Return the questions with a non-negative score, along with their regression targets."""
    targets_df = regression_targets(corpus)
    return targets_df.select("id", "actual_score", "log_score", "text", "text_length")


def _build_elastic_net(penalty: float, l1_ratio: float, **kwargs) -> LinearRegression:
    return LinearRegression(
        labelCol="log_score", regParam=penalty, elasticNetParam=l1_ratio, **kwargs
    )


def _fit_or_zero(
    estimator: LinearRegression | Pipeline, train_df: DataFrame
) -> Transformer:
    """Fit ``estimator``, falling back to a constant ``prediction`` of 0 on empty training data."""
    if train_df.isEmpty():
        return SQLTransformer(statement="SELECT *, 0D AS prediction FROM __THIS__")
    return estimator.fit(train_df)


def fit_score_regressor(
    features: Fitted,
    max_iter: int = 10,
    penalty: float = REG_PARAM,
    l1_ratio: float = L1_RATIO,
) -> Fitted:
    """Fit an elastic net to ``log_score`` on the train split and add its ``prediction`` column."""
    estimator = _build_elastic_net(penalty, l1_ratio, maxIter=max_iter)
    return features.then(_fit_or_zero(estimator, get_train_split(features.rows)))


def cross_validate(
    term_counts: Fitted,
    reg_params: Sequence[float] = REG_PARAM_GRID,
    n_folds: int = 3,
    seed: int = SEED,
) -> DataFrame:
    """Return out-of-fold predictions for each training row at each regularization ``strength``.

    ``term_counts`` is the result of ``count_regression_terms``. IDF is refitted for each ``fold``.
    """
    spark = term_counts.rows.sparkSession
    fold_col = floor(deterministic_uniform(col("id"), seed, "fold") * n_folds).cast(
        "int"
    )
    train_df = get_train_split(term_counts.rows).withColumn("fold", fold_col)

    def fit_fold_features(held_out_fold: int) -> Fitted:
        split_col = when(col("fold") == held_out_fold, TEST).otherwise(TRAIN)
        return fit_regression_idf(
            Fitted(term_counts.model, train_df.withColumn("split", split_col))
        )

    def fit_and_predict(features: Fitted, reg_param: float) -> DataFrame:
        held_out_df = get_test_split(
            fit_score_regressor(features, penalty=reg_param).rows
        )
        strength_col = lit(float(reg_param)).alias("strength")
        return held_out_df.select("id", strength_col, "fold", "log_score", "prediction")

    fold_features = run_concurrently(
        spark, [partial(fit_fold_features, fold) for fold in range(n_folds)]
    )
    tasks = [
        partial(fit_and_predict, features, reg_param)
        for features in fold_features
        for reg_param in reg_params
    ]
    return materialize(union_all(run_concurrently(spark, tasks)), "cross-validation")


def penalty_selection(cv_predictions_df: DataFrame) -> DataFrame:
    """Return each strength's ``cv_rmse`` and ``is_best`` flag. Ties go to the stronger penalty."""
    rmse = sqrt(avg((col("prediction") - col("log_score")) ** 2))
    rmse_rows = cv_predictions_df.groupBy("strength").agg(rmse).collect()
    # Round so that floating-point summation error cannot decide a tie.
    best = min(rmse_rows, key=lambda row: (round(row[1], 12), -row[0]), default=None)
    rows = [(*row, row == best) for row in rmse_rows]
    schema = "strength double, cv_rmse double, is_best boolean"
    return create_small_table(cv_predictions_df.sparkSession, rows, schema)


def score_term_weights(
    features_df: DataFrame, penalty: float = REG_PARAM, l1_ratio: float = L1_RATIO
) -> DataFrame:
    """Fit the score model to convergence on all rows and return each non-constant feature's weight.

    Weights are scaled by their feature's standard deviation so that they are comparable.
    """
    spark = features_df.sparkSession
    schema = "feature_index int, feature_sd double, weight double"
    if features_df.isEmpty():
        return create_small_table(spark, [], schema)
    feature_sd = (
        features_df.select(Summarizer.std(col("features"))).first()[0].toArray()
    )
    model = _build_elastic_net(penalty, l1_ratio, maxIter=1_000, tol=1e-9).fit(
        features_df
    )
    weights = model.coefficients.toArray() * feature_sd
    non_constant = feature_sd.nonzero()[0]
    return create_small_table(
        spark,
        zip(non_constant, feature_sd[non_constant], weights[non_constant], strict=True),
        schema,
    )


def _history_predictors() -> dict[str, Column]:
    """Build history features scaled for a linear model. Missing history is treated as zero."""

    def asinh_or_zero(value: Column) -> Column:
        return zeroifnull(asinh(value))

    def encode_cyclical(name: str, period: int) -> dict[str, Column]:
        angle = col(name) * (2 * math.pi / period)
        return {f"{name}_sine": sin(angle), f"{name}_cosine": cos(angle)}

    questions = col("owner_prior_questions")
    score = col("owner_prior_score")
    return {
        "owner_activity": asinh_or_zero(questions),
        "owner_reputation": asinh_or_zero(score),
        "owner_mean_score": asinh_or_zero(score / (questions + 1)),
        "tag_popularity": asinh_or_zero(col("tag_prior_questions")),
        "calendar_year": col("year"),
        "is_weekend": (col("weekday") > 5).cast("double"),
        **encode_cyclical("hour", 24),
    }


def add_history_prediction(
    predictions_df: DataFrame, history_df: DataFrame
) -> DataFrame:
    """Correct a text model's ``prediction`` by regressing its residuals on history features.

    Outputs ``text_prediction`` and ``full_prediction``. The correction is a ridge regression of the
    training residuals on the history features alone, so any improvement is due to those features.
    """
    predictors = _history_predictors()
    scored_df = predictions_df.withColumnRenamed("prediction", "text_prediction")
    df = (
        scored_df.join(history_df, "id")
        .withColumns(predictors)
        .select(*scored_df.columns, *predictors)
    )
    df = materialize(df, "history").withColumn(
        "error", expr("log_score - text_prediction")
    )
    ridge = LinearRegression(labelCol="error", regParam=0.01, solver="normal")
    assembler = VectorAssembler(inputCols=list(predictors), outputCol="features")
    model = _fit_or_zero(Pipeline(stages=[assembler, ridge]), get_train_split(df))
    corrected = col("text_prediction") + col("prediction")
    return model.transform(df).select(
        *scored_df.columns, corrected.alias("full_prediction")
    )

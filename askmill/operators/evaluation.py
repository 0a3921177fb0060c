"""Classification and regression metrics, each computed in one pass over the predictions.

Classification inputs have the actual ``primary_tag`` and a ``predicted_label``. Regression inputs
have ``actual_score``, ``log_score``, ``prediction`` (of the log score) and ``predicted_score``.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    avg,
    col,
    count,
    count_if,
    greatest,
    inline,
    least,
    lit,
    sqrt,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)

from askmill.functions.numeric import rounded_mean, sum_or_zero, is_non_constant
from askmill.functions.posts import (
    REGRESSION_SCORE_BUCKETS,
    log_score,
    regression_bucket,
    unlog_score,
)
from askmill.operators.ranking import order_by_category
from askmill.operators.selection import filter_score
from askmill.settings import CLASSES
from askmill.sources.tables import create_small_table

# The first column of the wide confusion matrix, following DataFrame.crosstab's naming.
CONFUSION_ROW_LABEL = "primary_tag_predicted_label"


def _metric_rows(df: DataFrame, metrics: Mapping[str, Column]) -> DataFrame:
    """Return one ``(metric, value)`` row per named aggregate, even if ``df`` is empty."""
    values = df.agg(array(*metrics.values()).alias("values"))
    return values.select(
        inline(arrays_zip(lit(list(metrics)), "values")).alias("metric", "value")
    )


def _confusion_counts(predictions: DataFrame) -> DataFrame:
    actual = col("primary_tag")
    predicted = col("predicted_label")
    return predictions.groupBy(
        actual.alias("actual"), predicted.alias("predicted")
    ).count()


def classification_metrics(predictions: DataFrame) -> DataFrame:
    """Compute accuracy and support-weighted F1, precision and recall."""
    predicted_class_total = F.sum("count").over(Window.partitionBy("predicted"))
    cells = _confusion_counts(predictions).withColumn("claimed", predicted_class_total)
    is_correct = col("actual") == col("predicted")
    class_counts = cells.groupBy("actual").agg(
        F.sum("count").alias("size"),
        sum_or_zero(when(is_correct, col("count"))).alias("correct"),
        sum_or_zero(when(is_correct, col("claimed"))).alias("claimed"),
    )
    support = col("size")
    true_positives = col("correct")
    predicted_positives = col("claimed")

    def weighted_average(class_metric: Column) -> Column:
        return F.sum(support * zeroifnull(class_metric)) / F.sum(support)

    accuracy = F.sum(true_positives) / F.sum(support)
    return _metric_rows(
        class_counts,
        {
            "Accuracy": accuracy,
            "F1 Score": weighted_average(
                2 * true_positives / (support + predicted_positives)
            ),
            "Precision": weighted_average(
                try_divide(true_positives, predicted_positives)
            ),
            "Recall": accuracy,  # support-weighted recall equals accuracy
        },
    )


def confusion_matrix(
    predictions: DataFrame, classes: Sequence[str] = CLASSES
) -> DataFrame:
    """Return counts with a row per actual class and a column per predicted class in ``classes``."""
    count_cols = (
        count_if(col("predicted_label") == name).alias(name) for name in classes
    )
    return predictions.groupBy(col("primary_tag").alias(CONFUSION_ROW_LABEL)).agg(
        *count_cols
    )


def with_plain_column_names(matrix: DataFrame) -> DataFrame:
    """Sanitize column names for tools that need identifiers, e.g. ``c#`` becomes ``c_sharp``."""
    return matrix.toDF(
        *(c.replace("#", "_sharp").replace("+", "_plus") for c in matrix.columns)
    )


def confusion_grid(
    predictions: DataFrame, classes: Sequence[str] = CLASSES
) -> DataFrame:
    """Return the zero-filled confusion matrix in long format, with axes in ``classes`` order."""
    axis = list(enumerate(classes, start=1))
    grid = create_small_table(
        predictions.sparkSession,
        [
            (actual, predicted, row, column)
            for row, actual in axis
            for column, predicted in axis
        ],
        "actual string, predicted string, actual_pos int, predicted_pos int",
    )
    grid_counts = grid.join(
        _confusion_counts(predictions), ["actual", "predicted"], "left"
    )
    return grid_counts.fillna({"count": 0})


def per_class_accuracy(
    predictions: DataFrame, classes: Sequence[str] = CLASSES, percent: bool = False
) -> DataFrame:
    """Compute the accuracy for each class, returning zeros for classes with no questions."""
    counts = predictions.groupBy(col("primary_tag").alias("tag")).agg(
        count_if(col("primary_tag") == col("predicted_label")).alias("correct"),
        count("*").alias("total"),
    )
    classes_df = create_small_table(
        predictions.sparkSession, [(name,) for name in classes], "tag string"
    )
    accuracy = zeroifnull(try_divide("correct", "total"))
    percent_cols = [(accuracy * 100).alias("accuracy_percent")] if percent else []
    return (
        classes_df.join(counts, "tag", "left")
        .fillna(0)
        .select("tag", accuracy.alias("accuracy"), *percent_cols, "correct", "total")
    )


def regression_targets(corpus: DataFrame) -> DataFrame:
    """Filter to questions with a non-negative score and add ``actual_score`` and ``log_score``."""
    score = col("score")
    return filter_score(corpus, lo=0).withColumns(
        {"actual_score": score.cast("double"), "log_score": log_score(score)}
    )


def with_predicted_score(predictions: DataFrame) -> DataFrame:
    """Add ``predicted_score`` by converting the log-scale ``prediction`` to the original scale."""
    return predictions.withColumn("predicted_score", unlog_score(col("prediction")))


def regression_metrics(predictions: DataFrame) -> DataFrame:
    """Compute log-scale RMSE, R2 and MAE, and original-scale RMSE. R2 may be negative."""
    actual = col("log_score")
    error = col("prediction") - actual
    score_error = col("predicted_score") - col("actual_score")
    unexplained_variance_ratio = try_divide(avg(error * error), var_pop(actual))
    return _metric_rows(
        predictions,
        {
            "RMSE (log scale)": sqrt(avg(error * error)),
            "R2 Score": when(is_non_constant(actual), 1 - unexplained_variance_ratio),
            "MAE (log scale)": avg(F.abs(error)),
            "RMSE (original scale)": sqrt(avg(score_error * score_error)),
        },
    )


def regression_bucket_analysis(predictions: DataFrame) -> DataFrame:
    """Compute mean actual and predicted scores per actual-score bucket, in ascending order."""
    bucket = regression_bucket(col("actual_score")).alias("score_bucket")
    means = predictions.groupBy(bucket).agg(
        count("*").alias("count"),
        rounded_mean(col("actual_score"), 4).alias("avg_actual"),
        rounded_mean(col("predicted_score"), 4).alias("avg_predicted"),
    )
    ordered = order_by_category(means, "score_bucket", REGRESSION_SCORE_BUCKETS)
    return ordered.select(
        "score_bucket", "position", "count", "avg_actual", "avg_predicted"
    )


def prediction_range(predictions: DataFrame) -> DataFrame:
    """Return the combined range of actual and predicted log scores, for a plot's identity line."""
    return predictions.agg(
        count("*").alias("n"),
        least(F.min("log_score"), F.min("prediction")).alias("min_value"),
        greatest(F.max("log_score"), F.max("prediction")).alias("max_value"),
        F.max("prediction").alias("max_prediction"),
    )

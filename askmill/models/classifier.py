"""Predict a question's primary tag from its text."""

from collections.abc import Sequence

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, IndexToString
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_max, col

from askmill.functions.labels import UNKNOWN_LABEL, encode_label
from askmill.models.features import Fitted, get_vocabulary_terms
from askmill.models.forest import SparseForest, SparseForestModel
from askmill.operators.ranking import rank_terms, top_k_rows
from askmill.operators.sampling import (
    get_test_split,
    stratified_sample,
    train_test_split,
    get_train_split,
)
from askmill.operators.selection import filter_classes
from askmill.settings import CLASSES
from askmill.sources.tables import create_small_table

MAX_CLASSES = 100


def class_examples(
    corpus: DataFrame, classes: Sequence[str] = CLASSES, per_class: int | None = None
) -> DataFrame:
    """Select the questions in ``classes`` and split them into training and test sets.

    ``per_class`` caps the training set at about that many rows per class. All test rows are kept.
    """
    examples = train_test_split(
        filter_classes(corpus, classes).select("id", "primary_tag", "text")
    )
    if per_class is None:
        return examples
    train = stratified_sample(get_train_split(examples), per_class=per_class)
    return train.unionByName(get_test_split(examples))


def build_logistic_regression() -> Estimator:
    """Build a multinomial logistic regression, with L2 regularization for the many rare terms."""
    return LogisticRegression(
        family="multinomial", maxIter=20, regParam=0.1, standardization=False
    )


def fit_tag_classifier(
    features: Fitted, learner: SparseForest | Estimator | None = None
) -> Fitted:
    """Fit a ``primary_tag`` classifier on the training set and append it to the feature pipeline.

    ``learner`` is a :class:`SparseForest` (the default) or any MLlib classifier. Labels are indexed
    by descending frequency in the training set; the rows gain ``label``, ``prediction`` and
    ``predicted_label``. The model is a ``PipelineModel`` that can be saved and applied to any text.
    """
    counts = get_train_split(features.rows).groupBy("primary_tag").count()
    labels = [
        row[0]
        for row in top_k_rows(counts, "count", MAX_CLASSES + 1, "primary_tag").collect()
    ]
    if len(labels) > MAX_CLASSES:
        raise ValueError(f"Cannot learn more than {MAX_CLASSES} classes")
    if learner is None or not labels:  # MLlib estimators fail on empty input
        learner = SparseForest()

    labelled = features.rows.withColumn(
        "label", encode_label(col("primary_tag"), labels)
    )
    label_decoder = IndexToString(
        inputCol="prediction",
        outputCol="predicted_label",
        labels=labels or [UNKNOWN_LABEL],
    )
    return Fitted(features.model, labelled).then(
        learner.fit(get_train_split(labelled)), label_decoder
    )


def predict_tags(model: PipelineModel, posts: DataFrame) -> DataFrame:
    """Add the predicted class of each ``text``, and its probability as ``confidence``."""
    confidence = array_max(vector_to_array(col("probability"))).alias("confidence")
    return model.transform(posts).select(*posts.columns, "predicted_label", confidence)


def feature_importances(
    spark: SparkSession, model: PipelineModel, n: int = 20
) -> DataFrame:
    """Return the top ``n`` words by impurity decrease in a sparse forest or an MLlib tree model."""
    stages = {type(stage): stage for stage in model.stages}
    words = get_vocabulary_terms(stages[CountVectorizerModel])
    if SparseForestModel in stages:
        importances = stages[SparseForestModel].feature_importances(len(words))
    elif tree_models := [
        stage for stage in model.stages if hasattr(stage, "featureImportances")
    ]:
        importances = tree_models[0].featureImportances.toArray()[: len(words)]
    else:
        raise ValueError("Only tree models have feature importances")
    table = create_small_table(
        spark,
        zip(range(len(words)), words, importances.tolist(), strict=True),
        "feature_index int, word string, importance double",
    )
    return rank_terms(table, n, "importance", "feature_index").select(
        "rank", *table.columns
    )

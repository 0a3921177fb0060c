"""Training data preparation: classes, labels, samples, splits, targets and history features."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from askmill.functions.posts import regression_bucket
from askmill.operators import evaluation, history, labels, sampling
from askmill.operators.selection import filter_classes, union_all
from askmill.operators.summaries import with_year
from askmill.plans.forum import Forum
from askmill.sources.scratch import materialize


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count questions per class, with the fraction needed to downsample each class to 10,000."""
    return labels.class_distribution(Forum(spark, data_dir).corpus)


def index_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each question's primary tag as a label index, most frequent first, and decode it."""
    questions = materialize(
        Forum(spark, data_dir).corpus.select("id", "primary_tag"), "classes"
    )
    label_table = labels.label_table(questions)
    return labels.decode_labels(
        labels.index_labels(questions, label_table), label_table
    )


def stratified_sample(
    spark: SparkSession, data_dir: str, sizes: Sequence[int] = (10_000, 110)
) -> DataFrame:
    """Return a deterministic sample of about ``n`` questions per class for each ``n`` in ``sizes``."""
    questions = filter_classes(Forum(spark, data_dir).corpus).select(
        "id", "primary_tag"
    )
    questions = materialize(questions, "classes")
    return union_all(
        sampling.stratified_sample(questions, per_class=n).select(
            lit(n).alias("per_class"), "*"
        )
        for n in sizes
    )


def capped_sample(
    spark: SparkSession, data_dir: str, caps: Sequence[int] = (100_000, 500)
) -> DataFrame:
    """Return a deterministic uniform sample of at most ``cap`` questions for each of ``caps``."""
    questions = materialize(
        Forum(spark, data_dir).corpus.select("id", "score"), "scores"
    )
    return union_all(
        sampling.capped_sample(questions, cap).select(lit(cap).alias("cap"), "*")
        for cap in caps
    )


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each question to train or test using the 80:20 split shared by all models."""
    return sampling.train_test_split(
        with_year(Forum(spark, data_dir).corpus).select("id", "year")
    )


def regression_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the regression targets: non-negative scores with their log score and bucket."""
    bucket = regression_bucket(col("actual_score")).alias("score_bucket")
    targets = evaluation.regression_targets(Forum(spark, data_dir).corpus)
    return targets.select("id", "actual_score", "log_score", bucket)


def question_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return point-in-time owner, tag and calendar features as of each question's creation."""
    return history.question_history_features(Forum(spark, data_dir).corpus)

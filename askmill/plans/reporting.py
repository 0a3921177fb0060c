"""Reshape the five jobs' exports into tables for a report's charts and text."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from askmill.operators import evaluation, topics
from askmill.operators.ranking import leaderboard
from askmill.operators.summaries import length_score_correlation
from askmill.plans.forum import Forum
from askmill.plans.phases import run_jobs
from askmill.plans.topics import DISTRIBUTION_SCHEMA, read_headline
from askmill.sources import exports

# Schemas of the exports that need reshaping. The others can be charted directly.
_SOURCES = {
    "top_tags": "tag string, count bigint",
    "avg_score_by_tag": "tag string, avg_score double, num_questions bigint",
    "length_vs_score": "id bigint, text_length int, score int",
    "classification_results": (
        "id bigint, primary_tag string, predicted_label string, label double, prediction double"
    ),
    "per_class_accuracy": "tag string, accuracy double, correct bigint, total bigint",
    "feature_importances": "rank int, feature_index int, word string, importance double",
    "regression_predictions": (
        "id bigint, actual_score double, predicted_score double, log_score double,"
        " prediction double"
    ),
    "lda_topics": "topic_number int, rank int, topic_label string, word string, weight double",
    "topic_distribution": DISTRIBUTION_SCHEMA,
}


def report_tables(spark: SparkSession, output_dir: str) -> dict[str, DataFrame]:
    """Build the report's bar chart rankings, dense heatmap matrices and summary statistics."""
    exports.verify_exports(spark, output_dir, [*_SOURCES, "lda_k_selection"])

    def read(name: str) -> DataFrame:
        return exports.read_export(
            spark, exports.export_path(output_dir, name), _SOURCES[name]
        )

    def rank_by(df: DataFrame, metric_col: str, label_col: str) -> DataFrame:
        return leaderboard(
            df, pick_by=metric_col, sort_by=metric_col, tiebreak=label_col
        )

    topic_terms = read("lda_topics")
    topic_sizes = read("topic_distribution")
    tag_scores = read("avg_score_by_tag")
    accuracy = read("per_class_accuracy").withColumn(
        "accuracy_percent", col("accuracy") * 100
    )
    return {
        "tag_volume_ranking": rank_by(read("top_tags"), "count", "tag"),
        "tag_score_ranking": leaderboard(
            tag_scores, "num_questions", "avg_score", "tag"
        ),
        "scatter_correlation": length_score_correlation(read("length_vs_score")),
        "confusion_grid": evaluation.confusion_grid(read("classification_results")),
        "class_accuracy_ranking": rank_by(accuracy, "accuracy", "tag"),
        "word_importance_ranking": rank_by(
            read("feature_importances"), "importance", "word"
        ),
        "prediction_range": evaluation.prediction_range(read("regression_predictions")),
        "topic_word_matrix": topics.topic_word_matrix(topic_terms),
        "topic_size_ranking": rank_by(topic_sizes, "count", "dominant_topic"),
        "topic_summary": topics.topic_summary(topic_sizes, topic_terms),
        "topic_headline": read_headline(spark, output_dir),
    }


def export_report(forum: Forum) -> DataFrame:
    """Export :func:`report_tables` to ``report/`` and return a manifest with row counts."""
    spark = forum.spark
    folder = f"{forum.output_dir}/report"
    tables = report_tables(spark, forum.output_dir)
    sort_columns = {
        name: sorted(df.columns, key=lambda column: not column.endswith("position"))
        for name, df in tables.items()
    }
    names = list(exports.export_tables(spark, tables, folder, sort_columns))
    row_counts = exports.export_row_counts(spark, folder, names)
    manifest = exports.export_manifest(spark, folder, names).join(
        row_counts, "name", "left"
    )
    return manifest.fillna({"row_count": 0})


def run_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run any incomplete pipeline jobs, then call :func:`export_report`."""
    forum = Forum(spark, data_dir, output_dir)
    run_jobs(forum, overlap=True)
    return export_report(forum)

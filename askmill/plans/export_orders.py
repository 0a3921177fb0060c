"""Sort orders for exports that stay small regardless of input size.

Each is written as a single file that charting tools can open directly. All other exports are
written in parallel by multiple tasks.
"""

from askmill.settings import CLASSES, TRACKED_TAGS


def _list_position_sql(column: str, values: tuple[str, ...]) -> str:
    return f"array_position(array{values}, {column})"


# SQL sort expressions, ascending with nulls first. An empty tuple preserves the input order.
SMALL_EXPORTS: dict[str, tuple[str, ...]] = {
    "score_distribution": ("position",),
    "top_tags": ("-count", "tag"),
    "avg_score_by_tag": ("-num_questions", "tag"),
    "length_vs_score": ("id",),
    "questions_per_year": ("year",),
    "top_tags_over_time": (_list_position_sql("tag", TRACKED_TAGS), "year"),
    "closed_vs_open": ("status",),
    "classification_metrics": (),
    "confusion_matrix": ("primary_tag_predicted_label",),
    "per_class_accuracy": (_list_position_sql("tag", CLASSES),),
    "feature_importances": ("rank",),
    "regression_metrics": (),
    "regression_bucket_analysis": ("position",),
    "penalty_selection": ("strength",),
    "lda_k_selection": ("k",),
    "lda_topics": ("topic_number", "rank"),
    "topic_distribution": ("dominant_topic",),
}

"""Publish results as plain CSV and Parquet files for external consumers."""

import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    row_number,
)

from askmill.operators.cleaning import collect_tags
from askmill.operators.selection import union_all
from askmill.operators.updates import corpus_changes
from askmill.plans.exploration import RESULTS
from askmill.plans.export_orders import SMALL_EXPORTS
from askmill.plans.forum import Forum
from askmill.runtime import run_concurrently, log
from askmill.sources import exports, folders
from askmill.sources.corpus import (
    CORPUS_COLUMNS,
    CORPUS_SCHEMA,
    corpus_table,
    read_corpus,
    write_corpus,
)
from askmill.sources.key_ranges import materialize_sorted_by_key
from askmill.sources.tables import create_small_table
from askmill.streaming.feeds import replay
from askmill.streaming.posts import CleanQuestions, MergedUpdates

# CSV headers expected by the dashboards. When lowercased, they match the result column names.
DASHBOARD_HEADERS = {
    "score_distribution": ("score_bucket", "count"),
    "top_tags": ("Tag", "count"),
    "avg_score_by_tag": ("Tag", "avg_score", "num_questions"),
    "length_vs_score": ("text_length", "Score"),
    "questions_per_year": ("year", "count"),
    "top_tags_over_time": ("tag", "year", "count"),
    "closed_vs_open": ("status", "count", "avg_score"),
}

# Common schema for all dashboard records: output column -> (data type, source fields).
_RECORD_COLUMNS = {
    "label": ("string", {"score_bucket", "tag", "status"}),
    "year": ("int", {"year"}),
    "count": ("bigint", {"count", "num_questions"}),
    "avg_score": ("double", {"avg_score"}),
    "text_length": ("int", {"text_length"}),
    "score": ("int", {"score"}),
}


def _publish_dashboard_file(name: str, result: DataFrame, folder: str) -> DataFrame:
    """Write one dashboard CSV and return its header and records in file order."""
    spark = result.sparkSession
    path = exports.export_path(folder, name)
    sorted_df = exports.to_single_partition(result, SMALL_EXPORTS[name])
    df = sorted_df.select(
        [col(field.lower()).alias(field) for field in DASHBOARD_HEADERS[name]]
    )
    exports.export_file(df, path)

    folders.require_path(spark, path, f"the dashboard file {name}")
    records = exports.read_export(spark, path, df.schema)
    fields = [
        coalesce(
            *(field for field in df.columns if field.lower() in source_fields),
            lit(None),
        )
        .cast(dtype)
        .alias(column)
        for column, (dtype, source_fields) in _RECORD_COLUMNS.items()
    ]
    return records.withColumn("line", monotonically_increasing_id()).select(
        lit(name).alias("name"),
        lit(spark.read.text(path).first()[0]).alias("header"),
        row_number().over(Window.orderBy("line")).alias("row_no"),
        *fields,
    )


def publish_dashboard_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each exploration result to a single sorted file, ``dashboard/<name>.csv``.

    Returns the records read back from the files, each with its file header and row number.
    """
    forum = Forum(spark, data_dir, output_dir).store_corpus()
    corpus = forum.stored_corpus()
    folder = f"{forum.output_dir}/dashboard"
    write_tasks = [
        partial(_publish_dashboard_file, name, build(corpus, forum.tags), folder)
        for name, build in RESULTS.items()
    ]
    return union_all(run_concurrently(spark, write_tasks))


def publish_corpus(spark: SparkSession, corpus_path: str, folder: str) -> DataFrame:
    """Publish a plain Parquet snapshot of the corpus to ``folder`` and return the changes.

    The snapshot is staged next to ``folder`` and then swapped in, so readers see the previous one
    until the new one is complete. A retry completes an interrupted publish. The changes are written
    to ``<folder>.changes``. Superseded data is deleted if this application wrote it, and logged
    otherwise.
    """
    table = corpus_table(spark, corpus_path)
    table.compact()  # Compact first so the copy reads the merged changes without a shuffle

    staging_path = f"{folder}.next"
    changes_path = f"{folder}.changes"
    previous_df = create_small_table(spark, [], CORPUS_SCHEMA)
    swap_pending = folders.is_complete(spark, staging_path) and not folders.exists(
        spark, folder
    )
    if not (swap_pending and folders.is_complete(spark, changes_path)):
        write_corpus(read_corpus(spark, corpus_path, CORPUS_COLUMNS), staging_path)
        if folders.exists(spark, folder):
            previous_df = spark.read.parquet(folder)
        folders.write_output(
            corpus_changes(previous_df, spark.read.parquet(staging_path)), changes_path
        )

    superseded = []
    if folders.exists(spark, folder):
        superseded.append(f"{folder}.superseded-{uuid.uuid4().hex}")
        folders.move(spark, folder, superseded[0])
    folders.move(spark, staging_path, folder)

    for path in folders.delete_owned_folders(spark, superseded) + table.expire(
        keep_previous=False
    ):
        log.info("%s is superseded and may be removed", path)
    return spark.read.parquet(changes_path)


def publish_live_corpus(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the question stream and publish a snapshot, then merge updates and publish again.

    The exploration results are exported from the second snapshot. Returns the change type (added,
    removed, changed or unchanged) of each question in either snapshot. A rerun with the same output
    directory resumes and uses the existing corpus as the baseline.
    """
    forum = Forum(spark, data_dir, output_dir)
    folder = f"{forum.output_dir}/published_corpus"
    feed_dir = f"{forum.output_dir}/feeds"
    tag_lists = materialize_sorted_by_key(collect_tags(forum.tags), "id", "tag-lists")
    replay(
        forum.questions,
        CleanQuestions(forum.output_dir, tag_lists),
        folder=f"{feed_dir}/new",
    )
    publish_corpus(spark, forum.corpus_path, folder)

    merge_job = MergedUpdates(
        forum.output_dir, materialize_sorted_by_key(forum.tags, "id", "tags")
    )
    replay(
        forum.table("question_updates"),
        merge_job,
        deliveries=2,
        folder=f"{feed_dir}/updates",
    )
    changes = publish_corpus(spark, forum.corpus_path, folder)

    published = spark.read.parquet(folder)
    forum.export_all(
        {name: build(published, forum.tags) for name, build in RESULTS.items()}
    )
    return changes

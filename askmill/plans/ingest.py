"""Ingestion and cleaning of raw data into the stored corpus, with data quality audits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, size

from askmill.operators import cleaning, summaries
from askmill.operators.partitioning import spread
from askmill.operators.profiling import infer_column_types
from askmill.operators.selection import union_all
from askmill.plans.forum import Forum, store_corpus
from askmill.runtime import run_concurrently, report
from askmill.sources import csv_files, folders
from askmill.sources.corpus import read_corpus
from askmill.sources.csv_files import QUESTION_HEADER, RECORD_END, TAG_HEADER
from askmill.sources.scratch import materialize, create_scratch_folder

_FLAT_CORPUS_COLUMNS = (
    "id",
    "owneruserid",
    "creationdate",
    "closeddate",
    "score",
    "title",
    "body",
    "body_clean",
    "text",
    "text_length",
    "tags_string",
)


def build_corpus(questions: DataFrame, tags: DataFrame, path: str) -> DataFrame:
    """Clean and store the corpus, report row counts per stage, and read the corpus back."""
    spark = questions.sparkSession
    run_concurrently(
        spark,
        [
            lambda: store_corpus(questions, tags, path),
            lambda: report("cleaning", cleaning.cleaning_funnel(questions, tags)),
        ],
    )
    return read_corpus(spark, path, _FLAT_CORPUS_COLUMNS)


def clean(forum: Forum) -> DataFrame:
    """Run the cleaning job: write the forum's corpus to its output directory."""
    return build_corpus(forum.questions, forum.tags, forum.corpus_path)


def questions_clean(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and store the corpus: complete, tagged questions with their text and ordered tags."""
    return clean(Forum(spark, data_dir, output_dir))


def _write_question_files(forum: Forum) -> str:
    """Write the raw question records to a directory of CSV files."""
    path = f"{create_scratch_folder(forum.spark, 'delivery')}/questions"
    csv_files.write_record_files(forum.table("question_csv"), QUESTION_HEADER, path)
    return path


def _write_tag_files(forum: Forum) -> str:
    """Write the raw tag records to a directory of CSV files. Record order must be preserved."""
    path = f"{create_scratch_folder(forum.spark, 'delivery')}/tags"
    records = forum.table("tag_csv").repartitionByRange("file_name", "record_no")
    if (
        int(forum.spark.conf.get("spark.sql.shuffle.partitions"))
        > csv_files.MAX_ORDERED_FILES
    ):
        records = records.repartitionByRange(
            csv_files.MAX_ORDERED_FILES, "file_name", "record_no"
        )
    csv_files.write_record_files(records, TAG_HEADER, path)
    return path


def read_question_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw question CSV into typed rows, one per record."""
    return csv_files.read_questions(
        spark, _write_question_files(Forum(spark, data_dir)), RECORD_END
    )


def read_tag_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw tag CSV, numbering each question's tags in line order."""
    return csv_files.read_tags(
        spark, _write_tag_files(Forum(spark, data_dir)), RECORD_END
    )


def ingest_csv_corpus(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and store the corpus from the raw question and tag CSV records."""
    forum = Forum(spark, data_dir, output_dir)

    def parse_questions() -> DataFrame:
        csv_dir = _write_question_files(forum)
        parsed = csv_files.read_questions(spark, csv_dir, RECORD_END, parse_score=False)
        return materialize(parsed, "questions")

    questions, tags = run_concurrently(
        spark,
        [parse_questions, lambda: materialize(read_tag_files(spark, data_dir), "tags")],
    )
    return build_corpus(questions, tags, forum.corpus_path)


def infer_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of each raw CSV column and count its values by type."""
    forum = Forum(spark, data_dir)
    return union_all(
        infer_column_types(forum.table(table), header).select(
            lit(table).alias("source"), "*"
        )
        for table, header in (
            ("question_csv", QUESTION_HEADER),
            ("tag_csv", TAG_HEADER),
        )
    )


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of retained and dropped counts for all cleaning stages, to validate a load."""
    forum = Forum(spark, data_dir)
    return cleaning.cleaning_funnel(forum.questions, forum.tags)


def rejected_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the questions dropped during cleaning, each with its rejection reason."""
    forum = Forum(spark, data_dir)
    return cleaning.rejected_questions(forum.questions, forum.tags)


def flatten_tag_lists(tag_lists: DataFrame) -> DataFrame:
    """Select each id's tag count, tag string and primary tag, dropping the array column."""
    tag_count = size("tag_list").alias("tag_count")
    return tag_lists.select("id", tag_count, "tags_string", "primary_tag")


def collect_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ordered tags and primary tag for each question id."""
    return flatten_tag_lists(cleaning.collect_tags(Forum(spark, data_dir).tags))


def strip_page_html(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip HTML from full web pages with the post cleaner and return the text and its length."""
    pages = Forum(spark, data_dir).table("pages").select("page_id", "html")
    return cleaning.html_to_text(spread(pages), "html")


def answers_clean(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean and store the answers to corpus questions, each with its question's primary tag."""
    forum = Forum(spark, data_dir, output_dir)
    answers = cleaning.answers_clean(forum.table("answers"), forum.corpus)
    path = f"{forum.output_dir}/answers_clean.parquet"
    folders.write_output(answers, path)
    return spark.read.schema(answers.schema).parquet(path)


def question_metadata(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the corpus, then derive each question's year, status, bucket and tags from it."""
    forum = Forum(spark, data_dir, output_dir).store_corpus()
    return summaries.question_metadata(forum.stored_corpus())


def export_tag_question_pairs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export tag rows joined to their corpus questions for dashboards, and read the export back."""
    forum = Forum(spark, data_dir, output_dir)
    pairs = cleaning.tag_question_pairs(forum.tags, forum.complete_questions)
    columns = ("id", "tag_pos", "tag", "creationdate", "score", "title")
    return forum.export("tag_question_pairs", pairs.select(*columns))

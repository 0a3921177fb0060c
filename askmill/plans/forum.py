"""Input tables and output locations for a single run."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from askmill.operators import cleaning
from askmill.operators.partitioning import spread
from askmill.operators.terms import materialize_token_lines, materialize_tokens
from askmill.plans.export_orders import SMALL_EXPORTS
from askmill.sources import csv_files, folders
from askmill.sources.corpus import corpus_path, read_corpus, write_corpus
from askmill.sources.exports import export_tables
from askmill.sources.scratch import materialize, create_scratch_folder, temporary_table
from askmill.sources.stop_words import StopWords
from askmill.sources.tables import has_table, read_table


def store_corpus(questions: DataFrame, tags: DataFrame, path: str) -> None:
    """Clean the questions, join their tags and write the result as the corpus."""
    # CSV input may contain any number of duplicates of one question. Spark splits such a skewed
    # join only if the other side is a materialized table.
    with temporary_table(cleaning.collect_tags(tags), "tag-lists") as tag_lists:
        write_corpus(cleaning.build_full_corpus(spread(questions), tag_lists), path)


class Forum:
    """Access to a forum's input tables in ``data_dir`` and to its output directory.

    Questions and tags are read from the Parquet tables ``questions`` and ``question_tags``, falling
    back to CSV files or directories named ``Questions.csv`` and ``Tags.csv`` if those are missing.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, output_dir: str | None = None
    ) -> None:
        self.spark = spark
        self.data_dir = data_dir
        self._output_dir = output_dir

    @cached_property
    def output_dir(self) -> str:
        return self._output_dir or create_scratch_folder(self.spark, "output")

    def table(self, name: str) -> DataFrame:
        """Read a raw Parquet table by name."""
        return read_table(self.spark, self.data_dir, name)

    @cached_property
    def questions(self) -> DataFrame:
        if path := self._csv_in_place_of("questions", "Questions.csv"):
            parsed = csv_files.read_questions(self.spark, path, parse_score=False)
            return materialize(parsed, "questions")
        return self.table("questions")

    @cached_property
    def tags(self) -> DataFrame:
        if path := self._csv_in_place_of("question_tags", "Tags.csv"):
            return materialize(csv_files.read_tags(self.spark, path), "tags")
        return self.table("question_tags")

    @cached_property
    def stop_words(self) -> StopWords:
        """Stop word lists from ``data_dir`` if present, otherwise the built-in defaults."""
        if has_table(self.spark, self.data_dir, "stop_words"):
            return StopWords.from_table(self.table("stop_words"))
        return StopWords.default()

    @cached_property
    def complete_questions(self) -> DataFrame:
        """Cleaned questions, usable as the corpus when a later tag join drops untagged ones."""
        return cleaning.clean_questions(self.questions)

    @cached_property
    def corpus(self) -> DataFrame:
        """The corpus as a lazy view over the raw tables. Spark prunes unused columns."""
        return cleaning.questions_clean(self.questions, self.tags)

    @cached_property
    def text_corpus(self) -> DataFrame:
        """:attr:`corpus` partitioned across all cores for expensive text processing."""
        return cleaning.questions_clean(spread(self.questions), self.tags)

    def tokenized_corpus(self, *columns: str) -> DataFrame:
        """Materialize the corpus's ``id``, ``tokens`` and ``columns`` for reuse across passes."""
        return materialize_tokens(self.text_corpus.select("id", "text", *columns))

    def token_lines(self, *columns: str) -> DataFrame:
        """Like :meth:`tokenized_corpus`, but with ``token_line`` instead of the array, for models."""
        return materialize_token_lines(self.text_corpus.select("id", "text", *columns))

    @property
    def corpus_path(self) -> str:
        return corpus_path(self.output_dir)

    def store_corpus(self) -> "Forum":
        """Write the corpus to the output directory for downstream jobs."""
        store_corpus(self.questions, self.tags, self.corpus_path)
        return self

    def stored_corpus(self) -> DataFrame:
        """Read the corpus from the output directory. Fails if it is missing or incomplete."""
        return read_corpus(self.spark, self.corpus_path)

    def export(self, name: str, result: DataFrame) -> DataFrame:
        """Export a result as CSV and read it back to avoid recomputing it."""
        return self.export_all({name: result})[name]

    def export_all(self, results: dict[str, DataFrame]) -> dict[str, DataFrame]:
        """Export multiple results at once. See :meth:`export`."""
        return export_tables(self.spark, results, self.output_dir, SMALL_EXPORTS)

    def _csv_in_place_of(self, table: str, csv_name: str) -> str | None:
        path = f"{self.data_dir}/{csv_name}"
        is_table_missing = not has_table(self.spark, self.data_dir, table)
        return path if is_table_missing and folders.exists(self.spark, path) else None

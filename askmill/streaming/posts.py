"""Streaming jobs with one output row per question or update."""

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import inline, lit
from pyspark.sql.streaming import DataStreamWriter

from askmill.models.classifier import predict_tags
from askmill.operators import cleaning
from askmill.operators.selection import drop_incomplete
from askmill.operators.updates import merge_into_corpus
from askmill.sources import folders
from askmill.sources.corpus import (
    CORPUS_COLUMNS,
    append_to_corpus,
    corpus_path,
    read_corpus,
)
from askmill.sources.key_ranges import build_key_range_filter
from askmill.sources.versioned import VersionedTable
from askmill.streaming.feeds import for_each_batch


@dataclass(frozen=True)
class CleanQuestions:
    """Cleans incoming questions, joins their tags and appends them to the corpus in ``folder``.

    ``collected_tags`` is the output of ``collect_tags``. Persist it with
    ``materialize_sorted_by_key`` so that each batch scans only the ID ranges it needs.
    """

    folder: str
    collected_tags: DataFrame

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        # Make the corpus readable as an empty table before the first question arrives.
        folders.mark_complete(
            self.collected_tags.sparkSession, corpus_path(self.folder)
        )
        return for_each_batch(stream_df, self.folder, self.add)

    def add(self, version: int, questions: DataFrame) -> None:
        """Clean a batch of questions and append it to the corpus."""
        tags = self.collected_tags.filter(build_key_range_filter(questions, "id"))
        cleaned_df = cleaning.build_full_corpus(questions, tags)
        append_to_corpus(cleaned_df, corpus_path(self.folder), version)

    def read(self) -> DataFrame:
        spark = self.collected_tags.sparkSession
        return read_corpus(spark, corpus_path(self.folder), CORPUS_COLUMNS)


@dataclass(frozen=True)
class MergedUpdates:
    """Merges incoming question updates into the corpus. Persist ``tags`` sorted by ``id`` first."""

    folder: str
    tags: DataFrame

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        # The merge skips already applied updates, so retries are idempotent without a version.
        return for_each_batch(
            stream_df, f"{self.folder}/merges", lambda _, df: self.merge(df)
        )

    def merge(self, updates: DataFrame) -> None:
        """Apply a batch's inserts, updates and deletes to the corpus."""
        merge_into_corpus(
            self.tags.sparkSession, corpus_path(self.folder), updates, self.tags
        )

    def read(self) -> DataFrame:
        return read_corpus(self.tags.sparkSession, corpus_path(self.folder))


@dataclass(frozen=True)
class TagLists:
    """Maintains each question's ordered tag list from tag rows that may arrive out of order."""

    spark: SparkSession
    folder: str

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return for_each_batch(stream_df, self.folder, self.add)

    def add(self, version: int, tags: DataFrame) -> None:
        """Merge a batch of tag rows into each question's stored tag list."""
        existing_lists = self._table.lookup(cleaning.tagged_ids(tags), before=version)
        existing_tags = existing_lists.select("id", inline("tag_entries"))
        merged_tags = (
            existing_tags.unionByName(tags.withColumn("copies", lit(1)))
            .groupBy("id", "tag_pos", "tag")
            .agg(F.sum("copies").alias("copies"))
        )
        self._table.upsert(version, cleaning.collect_deduplicated_tags(merged_tags))

    def read(self) -> DataFrame:
        return self._table.read().drop("tag_entries")

    @property
    def _table(self) -> VersionedTable:
        schema = (
            "id bigint, tag_list array<string>, tags_string string, primary_tag string,"
            " tag_entries array<struct<tag_pos: int, tag: string, copies: bigint>>"
        )
        return VersionedTable(self.spark, f"{self.folder}/tag_lists", schema, ["id"])


@dataclass(frozen=True)
class TagPredictions:
    """Predicts a label for each incoming question update with text, deduplicated by update ID."""

    spark: SparkSession
    folder: str
    model: PipelineModel

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return for_each_batch(stream_df, self.folder, self.add)

    def add(self, version: int, updates: DataFrame) -> None:
        """Append predictions for updates that do not have one yet."""
        texts = cleaning.add_text(drop_incomplete(updates, ["title", "body"]))
        deduped = texts.select("update_id", "id", "text").dropDuplicates(["update_id"])
        new_df = deduped.join(
            self._table.lookup(deduped, before=version), "update_id", "left_anti"
        )
        self._table.upsert(version, predict_tags(self.model, new_df))

    def read(self) -> DataFrame:
        return self._table.read()

    @property
    def _table(self) -> VersionedTable:
        schema = (
            "update_id bigint, id bigint, predicted_label string, confidence double"
        )
        return VersionedTable(
            self.spark, f"{self.folder}/predictions", schema, ["update_id"]
        )

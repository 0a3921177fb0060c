"""Streaming jobs that maintain dashboard aggregates."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc
from pyspark.sql.streaming import DataStreamWriter

from askmill.functions.numeric import rounded_ratio
from askmill.operators.ranking import number_top_n_rows
from askmill.operators.selection import drop_incomplete
from askmill.operators.tag_statistics import monthly_tag_scores, tag_counts
from askmill.operators.updates import ScoreTotals
from askmill.sources.key_ranges import build_key_range_filter
from askmill.sources.versioned import VersionedTable
from askmill.streaming.feeds import for_each_batch


@dataclass(frozen=True)
class TopTags:
    """Counts incoming tag rows and publishes the top ``n`` tags after each batch."""

    spark: SparkSession
    folder: str
    n: int = 50

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return for_each_batch(
            tag_counts(stream_df), self.folder, self._publish, mode="update"
        )

    def read(self) -> DataFrame:
        return self._table.read()

    def _publish(self, version: int, updates: DataFrame) -> None:
        # Counts never decrease, so an unchanged tag can be in the top n only if it already was.
        previous_top = self._table.read(before=version).drop("rank")
        counts = (
            previous_top.unionByName(updates)
            .groupBy("tag")
            .agg(F.max("count").alias("count"))
        )
        self._table.publish(
            version, number_top_n_rows(counts, [desc("count"), "tag"], self.n, "rank")
        )

    @property
    def _table(self) -> VersionedTable:
        schema = "rank int, tag string, count bigint"
        return VersionedTable(self.spark, f"{self.folder}/top_tags", schema)


@dataclass(frozen=True)
class TagTrends:
    """Maintains monthly counts and mean scores per tag by event time, including late questions.

    ``question_tags`` must have distinct ``(id, tag)`` rows. Persist it with
    ``materialize_sorted_by_key``.
    """

    folder: str
    question_tags: DataFrame

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return for_each_batch(stream_df, self.folder, self.add)

    def add(self, version: int, questions: DataFrame) -> None:
        """Add a batch to the running totals, which have one row per tracked tag and month."""
        tags = self.question_tags.filter(build_key_range_filter(questions, "id"))
        totals = (
            monthly_tag_scores(drop_incomplete(questions), tags)
            .unionByName(self._table.read(before=version))
            .groupBy("tag", "month")
            .agg(*(F.sum(name).alias(name) for name in ("count", "score_sum")))
        )
        self._table.publish(version, totals)

    def read(self) -> DataFrame:
        avg_score = rounded_ratio(col("score_sum"), col("count"))
        return self._table.read().withColumn("avg_score", avg_score).drop("score_sum")

    @property
    def _table(self) -> VersionedTable:
        spark = self.question_tags.sparkSession
        schema = "tag string, month string, count bigint, score_sum bigint"
        return VersionedTable(spark, f"{self.folder}/months", schema)


@dataclass(frozen=True)
class CurrentScores:
    """Applies each batch of question updates to an initialized :class:`ScoreTotals`."""

    totals: ScoreTotals

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        # ScoreTotals skips already applied updates, so retries are idempotent without a version.
        return for_each_batch(
            stream_df, self.totals.path, lambda _, df: self.totals.apply(df)
        )

    def read(self) -> DataFrame:
        return self.totals.read().filter(col("count") > 0)

"""Streaming jobs for term statistics and topic modeling on question text."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, posexplode, transform
from pyspark.sql.streaming import DataStreamWriter

from askmill.functions.numeric import inverse_document_frequency
from askmill.models.features import Vocabulary
from askmill.models.kernels.sparse import PACKED_COUNTS_SCHEMA, known_and_other_terms
from askmill.models.topic_model import expected_mixtures, expected_term_counts
from askmill.operators.cleaning import clean_questions
from askmill.operators.partitioning import spread
from askmill.operators.ranking import rank_terms
from askmill.operators.terms import to_token_lines, select_vocabulary, term_frequencies
from askmill.operators.topics import topic_labels
from askmill.settings import (
    CLASSIFIER_VOCABULARY,
    SEED,
    TOPIC_VOCABULARY,
    VocabularyLimits,
)
from askmill.sources.key_ranges import build_key_range_filter
from askmill.sources.scratch import temporary_table
from askmill.sources.tables import create_small_table
from askmill.sources.versioned import VersionedTable
from askmill.streaming.feeds import for_each_batch

_WORD_COUNTS = "word string, counts array<double>"


@dataclass(frozen=True)
class TermFrequencies:
    """Tracks term and document frequencies for all terms, as rare ones may reach ``min_df`` later.

    Only questions in ``tagged_ids`` are counted. Persist it with ``materialize_sorted_by_key``.
    """

    folder: str
    tagged_ids: DataFrame
    stop_words: Sequence[str]
    min_df: int = CLASSIFIER_VOCABULARY.min_df

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return for_each_batch(stream_df, self.folder, self.add)

    def documents(self, questions: DataFrame) -> DataFrame:
        """Return the ``id`` and cleaned ``text`` of the questions that belong to the corpus."""
        texts = clean_questions(spread(questions)).select("id", "text")
        return texts.join(
            self.tagged_ids.filter(build_key_range_filter(questions, "id")),
            "id",
            "left_semi",
        )

    def add(self, version: int, questions: DataFrame) -> None:
        """Add a batch's term counts to the stored totals."""
        self.add_documents(version, self.documents(questions))

    def add_documents(self, version: int, documents: DataFrame) -> None:
        """Like :meth:`add`, but take the output of :meth:`documents`, optionally tokenized."""
        counts = term_frequencies(documents, self.stop_words)
        with temporary_table(counts, "frequencies") as batch_counts:
            totals = (
                batch_counts.unionByName(
                    self._table.lookup(batch_counts, before=version)
                )
                .groupBy("term")
                .agg(
                    *(F.sum(name).alias(name) for name in ("doc_count", "total_count"))
                )
            )
            self._table.upsert(version, totals)

    def read(self) -> DataFrame:
        counts, term = self._table.read(), col("term")
        num_docs = counts.filter(term.isNull()).select("doc_count").scalar()
        frequent = counts.filter(term.isNotNull() & (col("doc_count") >= self.min_df))
        return frequent.withColumn(
            "idf", inverse_document_frequency(col("doc_count"), num_docs)
        )

    def vocabulary(self, limits: VocabularyLimits) -> Vocabulary:
        """Build the vocabulary from the stored counts without rescanning the questions."""
        return Vocabulary.of(select_vocabulary(self._table.read(), limits))

    @property
    def _table(self) -> VersionedTable:
        spark = self.tagged_ids.sparkSession
        schema = "term string, doc_count bigint, total_count bigint"
        return VersionedTable(spark, f"{self.folder}/frequencies", schema, ["term"])


@dataclass(frozen=True)
class OnlineTopics:
    """Trains a topic model incrementally and publishes its topics after each batch of questions.

    Uses streaming variational Bayes (Broderick et al., 2013): the current topics are the prior
    for the next batch, which adds its expected term counts per topic. MLlib's LDA does not
    support warm starts. With ``retention`` below 1, older batches decay exponentially, allowing
    topics to drift.

    Counts for all terms are persisted in a table with one row per term. A question's topic mixture
    is inferred from the ``limits.size`` most frequent terms so far, and its out-of-vocabulary (OOV)
    terms are allocated by that mixture. No counts are lost when a term enters or leaves the
    vocabulary.
    """

    frequencies: TermFrequencies
    k: int = 10
    limits: VocabularyLimits = TOPIC_VOCABULARY
    passes: int = 5
    retention: float = 1.0
    top_words: int = 10
    seed: int = SEED

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return for_each_batch(stream_df, self.frequencies.folder, self.learn)

    def learn(self, version: int, questions: DataFrame) -> None:
        """Update the previous model with a batch of questions and save it as ``version``."""
        lines = to_token_lines(self.frequencies.documents(questions))
        with temporary_table(lines, "tokens") as tokens:
            self.frequencies.add_documents(version, tokens)
            vocab = self.frequencies.vocabulary(self.limits._replace(min_df=1))
            with temporary_table(self._vectors(tokens, vocab), "counts") as documents:
                with temporary_table(
                    self._credit(version, documents, vocab), "learnt"
                ) as delta:
                    previous = self._faded(
                        self._counts.lookup(delta, before=version), version
                    )
                    totals = self._sum_by_word(delta.unionByName(previous))
                    self._counts.upsert(
                        version, totals.withColumn("version", lit(version))
                    )
        self._publish(version)

    def learnt_counts(self) -> DataFrame:
        """Return each term's expected counts per topic as ``(word, counts)``."""
        return self._faded(self._counts.read(), self._counts.latest_version() or 0)

    def read(self) -> DataFrame:
        return self._topics.read()

    def _vectors(self, tokens: DataFrame, vocab: Vocabulary) -> DataFrame:
        """Encode each question as packed vocabulary counts (``vector``) and OOV ``words``."""
        stop_words = sorted({word.lower() for word in self.frequencies.stop_words})
        vectorize = partial(known_and_other_terms, vocab.terms, stop_words)
        lines = to_token_lines(tokens).select("token_line")
        return lines.mapInArrow(
            vectorize, f"{PACKED_COUNTS_SCHEMA}, words array<string>"
        )

    def _credit(
        self, version: int, documents: DataFrame, vocab: Vocabulary
    ) -> DataFrame:
        """Compute the batch's expected term counts per topic as ``(word, counts)``."""
        if not vocab.terms:  # No terms have been seen yet
            return create_small_table(documents.sparkSession, [], _WORD_COUNTS)
        words = vocab.table.select(col("term").alias("word"))
        stored_counts = self._counts.lookup_few(words, before=version)
        previous = dict(self._faded(stored_counts, version).collect())
        prior = self._prior + np.array(
            [previous.get(term, [0.0] * self.k) for term in vocab.terms]
        )

        # Initialize randomly to break the symmetry between topics.
        delta = np.random.default_rng([self.seed, version]).gamma(
            100, 0.01, prior.shape
        )
        for _ in range(self.passes):
            delta = expected_term_counts(documents, prior + delta)

        vocab_rows = zip(vocab.terms, delta.tolist(), strict=True)
        oov_counts = expected_mixtures(documents, prior + delta).select(
            explode("words").alias("word"), col("mixture").alias("counts")
        )
        return create_small_table(
            documents.sparkSession, vocab_rows, _WORD_COUNTS
        ).unionByName(self._sum_by_word(oov_counts))

    def _publish(self, version: int) -> None:
        """Publish each topic's top words by weight. The full vocabulary limits apply only here."""
        words = self.frequencies.vocabulary(self.limits).table.select(
            col("term").alias("word")
        )
        mass = col("count") + self._prior
        weights = (
            self._faded(
                self._counts.lookup_few(words), self._counts.latest_version() or 0
            )
            .select("word", posexplode("counts").alias("topic_number", "count"))
            .withColumn(
                "weight", mass / F.sum(mass).over(Window.partitionBy("topic_number"))
            )
        )
        top_terms = rank_terms(weights, self.top_words, partition_by=["topic_number"])
        self._topics.publish(version, topic_labels(top_terms))

    def _faded(self, counts: DataFrame, version: int) -> DataFrame:
        decay = F.pow(lit(self.retention), version - col("version"))
        return counts.select(
            "word", transform("counts", lambda n: n * decay).alias("counts")
        )

    def _sum_by_word(self, counts: DataFrame) -> DataFrame:
        sums = [F.sum(col("counts")[topic]) for topic in range(self.k)]
        return counts.groupBy("word").agg(array(sums).alias("counts"))

    @property
    def _prior(self) -> float:
        return 1 / self.k

    @property
    def _counts(self) -> VersionedTable:
        spark = self.frequencies.tagged_ids.sparkSession
        folder = self.frequencies.folder
        schema = f"{_WORD_COUNTS}, version bigint"
        return VersionedTable(spark, f"{folder}/learnt", schema, ["word"])

    @property
    def _topics(self) -> VersionedTable:
        spark = self.frequencies.tagged_ids.sparkSession
        folder = self.frequencies.folder
        schema = (
            "topic_number int, rank int, topic_label string, word string, weight double"
        )
        return VersionedTable(spark, f"{folder}/topics", schema)

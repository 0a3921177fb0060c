"""Latent Dirichlet allocation (LDA): training, topic count selection and inference.

Training uses online variational Bayes (Hoffman, Blei and Bach, 2010) with MLlib's settings and
returns an MLlib model. Each iteration is one Spark aggregation over all documents. Tasks infer
topic mixtures in batches of thousands, which is much cheaper than MLlib's per-document loop.
"""

import math
import time
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.ml.clustering import LDA, LDAModel, LocalLDAModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    arrays_zip,
    arrow_udf,
    col,
    lit,
    posexplode,
    when,
)

from askmill.functions.vectors import vector_to_struct, vector_sum
from askmill.models.features import (
    Vocabulary,
    count_vectors,
    store_count_vectors,
    store_packed_counts,
)
from askmill.models.kernels import mixtures
from askmill.models.kernels.sparse import PACKED_COUNTS_SCHEMA, packed_counts
from askmill.operators.topics import best_k, topic_labels
from askmill.settings import SEED, TOPIC_COUNTS, TOPIC_VOCABULARY, VocabularyLimits
from askmill.sources.tables import create_small_table

# Each task has a fixed cost per iteration: it receives the topic matrix and returns a row per term.
DOCUMENTS_PER_PARTITION = 50_000
MIN_PARTITIONS = 8

# Larger partition counts are rounded up to a multiple of this, which common core counts divide.
PARTITION_STEP = 24

# Shape of the gamma distribution (mean 1) used for random initialization.
_GAMMA_SHAPE = 100.0

SELECTION_SCHEMA = (
    "k int, log_perplexity double, log_likelihood double, training_time_seconds double"
)


class TopicCorpus(NamedTuple):
    """A vocabulary and the materialized documents, with their text replaced by term counts."""

    vocabulary: Vocabulary
    documents: DataFrame


class ModelSelection(NamedTuple):
    """The ``scores`` of all candidate models, and the ``best`` model."""

    scores: DataFrame
    best: LDAModel


def build_topic_corpus(
    documents: DataFrame,
    stop_words: Sequence[str],
    limits: VocabularyLimits = TOPIC_VOCABULARY,
    packed: bool = False,
) -> TopicCorpus:
    """Vectorize ``documents`` once for reuse across models.

    By default, documents get MLlib-compatible ``counts`` vectors. With ``packed``, the counts use
    a format specific to this module that avoids per-token and per-count processing in Spark.
    """
    if packed:
        vocabulary = Vocabulary.fit_in_batches(documents, stop_words, limits)
        return TopicCorpus(vocabulary, store_packed_counts(documents, vocabulary))
    vocabulary = Vocabulary.fit(documents, stop_words, limits)
    return TopicCorpus(vocabulary, store_count_vectors(documents, vocabulary))


def _partition_count(documents: int) -> int:
    required_partitions = math.ceil(documents / DOCUMENTS_PER_PARTITION)
    if required_partitions <= MIN_PARTITIONS:
        return MIN_PARTITIONS
    return math.ceil(required_partitions / PARTITION_STEP) * PARTITION_STEP


@contextmanager
def _cache_deterministic_partitions(documents: DataFrame) -> Iterator[DataFrame]:
    """Yield the cached packed counts, partitioned and sorted by document id.

    A fixed layout keeps floating-point rounding, and thus the topics, independent of the cluster.
    """
    num_partitions = _partition_count(documents.count())
    vectors = _vectors(
        documents.repartition(num_partitions, "id").sortWithinPartitions("id")
    )
    if "counts" in documents.columns:
        vectors = vectors.mapInArrow(packed_counts, PACKED_COUNTS_SCHEMA)
    cached = vectors.persist()
    try:
        yield cached
    finally:
        cached.unpersist()


def _counts_column(documents: DataFrame) -> Column:
    """Return the term counts from either the MLlib ``counts`` or the packed ``vector`` column."""
    return (
        vector_to_struct(col("counts"))
        if "counts" in documents.columns
        else col("vector")
    )


def _vectors(documents: DataFrame) -> DataFrame:
    return documents.select(_counts_column(documents).alias("vector"))


def _build_lda(k: int, max_iter: int = 5, seed: int = SEED) -> LDA:
    params = {"optimizer": "online", "subsamplingRate": 1.0, "featuresCol": "counts"}
    return LDA(k=k, maxIter=max_iter, seed=seed, **params)


def _term_probabilities(term_weights: np.ndarray) -> np.ndarray:
    """Convert Dirichlet parameters (terms x topics) to term probabilities for the E-step."""
    return np.exp(mixtures.dirichlet_expectation(term_weights.T)).T.copy()


def _run_e_step(
    vectors: DataFrame, probabilities: np.ndarray, prior: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute expected counts (terms x topics) and mean log topic proportions in one pass."""
    topic_cols = [f"topic_{i}" for i in range(len(prior))]
    schema = ", ".join(["line bigint", *(f"{name} double" for name in topic_cols)])
    partials = vectors.mapInArrow(
        partial(mixtures.expected_counts, probabilities, prior), schema
    )
    sums = partials.groupBy("line").sum(*topic_cols).toArrow().sort_by("line")
    stats = np.column_stack([column.to_numpy() for column in sums.columns[1:]])
    if not len(stats):
        return np.zeros_like(probabilities), np.zeros_like(prior)
    return stats[:-2], stats[-2] / np.maximum(stats[-1], 1)


def _update_prior(
    prior: np.ndarray, mean_log_proportions: np.ndarray, rate: float
) -> np.ndarray:
    """Apply a damped Newton step to the document-topic prior if the result stays positive."""
    gradient = mean_log_proportions - mixtures.dirichlet_expectation(prior)
    curvature = -mixtures.trigamma(prior)
    shift = (gradient / curvature).sum() / (
        1 / mixtures.trigamma(prior.sum()) + sum(1 / curvature)
    )
    updated_prior = prior - rate * (gradient - shift) / curvature
    return updated_prior if (updated_prior > 0).all() else prior


def _to_lda_model(
    spark: SparkSession, estimator: LDA, term_weights: np.ndarray, prior: np.ndarray
) -> LDAModel:
    """Build an MLlib model from its parameters via the JVM, as PySpark has no such constructor."""
    api = spark._jvm.org.apache.spark
    linalg = api.mllib.linalg
    entries = linalg.Vectors.parse(str(term_weights.T.ravel().tolist())).toArray()
    topics = linalg.Matrices.dense(*term_weights.shape, entries)
    concentration = linalg.Vectors.parse(str(prior.tolist()))
    model = api.mllib.clustering.LocalLDAModel(
        topics, concentration, 1 / len(prior), _GAMMA_SHAPE
    )
    java_model = api.ml.clustering.LocalLDAModel(
        estimator.uid, len(term_weights), model, spark._jsparkSession
    )
    return LocalLDAModel(java_model).copy(estimator.extractParamMap())


def _get_model_parameters(model: LDAModel) -> tuple[np.ndarray, np.ndarray]:
    """Return the model's Dirichlet parameters (terms x topics) and document-topic prior."""
    return model.topicsMatrix().toArray(), model.estimatedDocConcentration().toArray()


def _fit_lda(estimator: LDA, vectors: DataFrame, vocab_size: int) -> LDAModel:
    """Fit a model with the params of ``estimator``, using every document once per iteration."""
    k = estimator.getK()
    rng = np.random.default_rng(estimator.getSeed() % 2**64)
    term_weights = rng.gamma(_GAMMA_SHAPE, 1 / _GAMMA_SHAPE, (vocab_size, k))
    prior = np.full(k, 1 / k)
    for iteration in range(1, estimator.getMaxIter() + 1):
        counts, mean_log_props = _run_e_step(
            vectors, _term_probabilities(term_weights), prior
        )
        rate = (
            estimator.getLearningOffset() + iteration
        ) ** -estimator.getLearningDecay()
        term_weights = (1 - rate) * term_weights + rate * (counts + 1 / k)
        prior = _update_prior(prior, mean_log_props, rate)
    return _to_lda_model(vectors.sparkSession, estimator, term_weights, prior)


def fit_topic_model(
    corpus: TopicCorpus, k: int, max_iter: int = 5, seed: int = SEED
) -> LDAModel:
    """Fit ``k`` topics with online variational Bayes, using the full corpus as each batch."""
    if not corpus.vocabulary.terms:
        # Fit on a dummy row: there are no terms, and the corpus may be empty, which MLlib rejects.
        dummy_df = create_small_table(
            corpus.documents.sparkSession, [("",)], "text string"
        )
        return _build_lda(k, max_iter, seed).fit(
            count_vectors(dummy_df, corpus.vocabulary)
        )
    with _cache_deterministic_partitions(corpus.documents) as counts:
        return _fit_lda(
            _build_lda(k, max_iter, seed), counts, len(corpus.vocabulary.terms)
        )


def topic_model_scores(
    model: LDAModel, counts: DataFrame, token_count: int
) -> tuple[float, float]:
    """Compute the log perplexity and the variational bound on the log likelihood in one pass."""
    term_weights, prior = _get_model_parameters(model)
    vectors = _vectors(counts)
    score_fn = partial(
        mixtures.likelihood_bound, _term_probabilities(term_weights), prior
    )
    ((corpus_bound,),) = (
        vectors.mapInArrow(score_fn, "bound double").agg(F.sum("bound")).collect()
    )
    topic_kl = mixtures.dirichlet_kl_divergence(
        term_weights.T, np.full(len(term_weights), 1 / len(prior))
    )
    bound = (corpus_bound or 0.0) - topic_kl
    return -bound / token_count, bound


def lda_k_selection(
    corpus: TopicCorpus, ks: Sequence[int] = TOPIC_COUNTS
) -> ModelSelection:
    """Fit, score and time a model for each k, and select the one with the lowest perplexity."""
    spark = corpus.documents.sparkSession
    if not corpus.vocabulary.terms:  # perplexity is per term, so no model can be scored
        return ModelSelection(
            create_small_table(spark, [], SELECTION_SCHEMA),
            fit_topic_model(corpus, min(ks)),
        )

    models, rows = {}, []
    with _cache_deterministic_partitions(corpus.documents) as counts:
        for k in ks:
            start_time = time.monotonic()
            models[k] = _fit_lda(_build_lda(k), counts, len(corpus.vocabulary.terms))
            metrics = topic_model_scores(
                models[k], counts, corpus.vocabulary.token_count
            )
            rows.append((k, *metrics, round(time.monotonic() - start_time, 2)))
    scores = create_small_table(spark, rows, SELECTION_SCHEMA)
    return ModelSelection(scores, models[best_k(scores).first()["k"]])


def lda_topics(model: LDAModel, vocabulary: Vocabulary, n: int = 10) -> DataFrame:
    """Return each topic's top ``n`` words: ``(topic_number, rank, topic_label, word, weight)``."""
    entries = posexplode(arrays_zip("termIndices", "termWeights")).alias(
        "place", "entry"
    )
    ranked = (
        model.describeTopics(n)
        .select("topic", entries)
        .select(
            col("topic").alias("topic_number"),
            (col("place") + 1).alias("rank"),
            col("entry.termIndices").alias("term_index"),
            col("entry.termWeights").alias("weight"),
        )
    )
    terms = ranked.join(vocabulary.table, "term_index").withColumnRenamed(
        "term", "word"
    )
    return topic_labels(terms).select(
        "topic_number", "rank", "topic_label", "word", "weight"
    )


def document_topics(model: LDAModel, documents: DataFrame) -> DataFrame:
    """Replace the counts with their sum, ``term_count``, and a topic ``mixture`` array.

    Documents with no vocabulary terms get an all-zero mixture.
    """
    is_packed = "counts" not in documents.columns
    if not is_packed:
        documents = documents.withColumn(
            "term_count", vector_sum(col("counts")).cast("bigint")
        )
    term_weights, prior = _get_model_parameters(model)
    solver = partial(
        mixtures.posterior_shares, _term_probabilities(term_weights), prior
    )
    zeros = array_repeat(lit(0.0), len(prior))
    mixture = when(col("term_count") > 0, col("mixture")).otherwise(zeros)
    result = _with_mixture(documents, solver).withColumn("mixture", mixture)
    return result.drop("vector") if is_packed else result


def _with_mixture(documents: DataFrame, solver: Callable) -> DataFrame:
    mixture_udf = arrow_udf(lambda vectors: solver(vectors), "array<double>")
    return documents.withColumn("mixture", mixture_udf(_counts_column(documents))).drop(
        "counts"
    )


def _e_step_parameters(term_weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the E-step term probabilities and prior for Dirichlet parameters (terms x topics)."""
    k = term_weights.shape[1]
    return _term_probabilities(term_weights), np.full(k, 1 / k)


def infer_topic_mixtures(
    documents: DataFrame, term_weights: np.ndarray, tolerance: float = 1e-4
) -> DataFrame:
    """Replace ``counts`` with the most probable topic ``mixture``, within a relative tolerance.

    ``term_weights`` is a positive matrix (terms x topics); each topic is normalized to sum to 1.
    Documents are independent, so all iterations run in a single pass without a shuffle.
    """
    solver = partial(
        mixtures.most_probable_shares, term_weights / term_weights.sum(0), tolerance
    )
    return _with_mixture(documents, solver)


def expected_mixtures(documents: DataFrame, term_weights: np.ndarray) -> DataFrame:
    """Replace ``counts`` with the expected ``mixture``, given the topics' Dirichlet parameters."""
    solver = partial(mixtures.posterior_shares, *_e_step_parameters(term_weights))
    return _with_mixture(documents, solver)


def expected_term_counts(documents: DataFrame, term_weights: np.ndarray) -> np.ndarray:
    """Compute the expected count of each term per topic across ``documents``.

    ``term_weights`` holds the topics' Dirichlet parameters, and the result has the same shape
    (terms x topics). Adding the result to a prior performs one variational update.
    """
    return _run_e_step(_vectors(documents), *_e_step_parameters(term_weights))[0]

"""Nearest-centroid language identification with multiple centroids per language.

Each text is encoded as an L2-normalized TF-IDF vector over hashed character 1- to 3-grams.
Spherical k-means fits several centroids per language, since a language may use several scripts or
styles. A text is assigned the language of the centroid with the highest cosine similarity, and is
rejected if that similarity is far below what is typical for texts of the same language and length.

Training uses at most ``per_language`` texts per language and runs one task per language.
Prediction processes the full text of every document and requires no shuffle.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    explode,
    lit,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from askmill.llm.batches import (
    SPACE,
    fold,
    from_arrow_lists,
    unique_counts,
    slice_text_batches,
    to_arrow_lists,
)
from askmill.llm.frames import map_text_batches
from askmill.sources.scratch import temporary_table
from askmill.sources.tables import create_small_table

UNDETERMINED = "und"
PER_LANGUAGE = 1_000
CENTROIDS = 4
MIN_CLOSENESS = 0.4

# Each centroid takes 128 KB, and all centroids are shipped to every task.
MAX_LANGUAGES = 256
_FEATURE_BITS = 15
_FEATURES = 1 << _FEATURE_BITS

_GRAM_MULTIPLIER = np.uint32(0x9E3779B1)
_KMEANS_PASSES = 10

# Clusters below this fraction are dropped, as they mostly contain mislabelled texts.
_MIN_CLUSTER_SHARE = 0.08

# Median cosine similarities are stored in log2 length buckets: 1, 2, 4, ... n-grams.
_LENGTH_CLASSES = np.arange(40)

SparseCounts = tuple[np.ndarray, np.ndarray]


def _ngram_counts(texts: pa.Array) -> list[SparseCounts]:
    """Return hashed n-gram features and counts per text. N-grams have no interior spaces."""
    folded = fold(texts, "LM")
    code_points = folded.points
    text_indices = np.repeat(
        np.arange(len(texts), dtype=np.uint32), np.diff(folded.offsets)
    )
    is_letter = code_points != SPACE
    unigrams = code_points * _GRAM_MULTIPLIER
    bigrams = (unigrams[:-1] + code_points[1:]) * _GRAM_MULTIPLIER
    trigrams = (bigrams[:-1] + code_points[2:]) * _GRAM_MULTIPLIER

    def pack_keys(indices: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        return (indices << _FEATURE_BITS) | (hashes >> (32 - _FEATURE_BITS))

    ngram_keys = [
        pack_keys(text_indices, unigrams[1:])[is_letter[1:]],
        pack_keys(text_indices, bigrams),
        pack_keys(text_indices[1:], trigrams)[is_letter[1:-1]],
    ]
    unique_keys, counts = unique_counts(np.concatenate(ngram_keys))
    offsets = (unique_keys >> _FEATURE_BITS).searchsorted(np.arange(len(texts) + 1))
    features = (unique_keys % _FEATURES).astype(np.int32)
    return [
        (features[start:stop], counts[start:stop]) for start, stop in pairwise(offsets)
    ]


def _normalized_tf_idf(
    features: np.ndarray, counts: np.ndarray, idf: np.ndarray
) -> np.ndarray:
    weights = (1 + np.log(counts)) * idf[features]
    return weights / np.sqrt(weights @ weights)


def _sum_vectors(vectors: Iterable[SparseCounts]) -> np.ndarray:
    total = np.zeros(_FEATURES)
    for features, weights in vectors:
        total[features] += weights
    return total


def _spherical_kmeans(vectors: list[SparseCounts], num_clusters: int) -> np.ndarray:
    """Cluster the vectors and return unit-length centroids, one per column."""
    labels = np.arange(len(vectors)) % num_clusters
    for _ in range(_KMEANS_PASSES):
        sizes = np.bincount(labels)
        large_clusters = np.flatnonzero(
            sizes >= min(_MIN_CLUSTER_SHARE * len(vectors), sizes.max())
        )
        sums = np.column_stack(
            [
                _sum_vectors(vectors[i] for i in np.flatnonzero(labels == c))
                for c in large_clusters
            ]
        )
        centroids = sums / np.linalg.norm(sums, axis=0)
        new_labels = np.array(
            [np.argmax(weights @ centroids[f]) for f, weights in vectors]
        )
        if np.array_equal(new_labels, labels):
            break
        labels = new_labels
    return centroids


def _median_cosines_by_length(
    vectors: list[SparseCounts], lengths: np.ndarray
) -> np.ndarray:
    """Return the median leave-one-out cosine similarity to the language mean, per length bucket."""
    total = _sum_vectors(vectors)
    dot_products = np.array(
        [weights @ total[features] for features, weights in vectors]
    )
    cosines = (dot_products - 1) / np.sqrt(
        np.maximum(total @ total - 2 * dot_products + 1, 1)
    )
    buckets = np.log2(lengths).round()
    observed_buckets = np.unique(buckets)
    medians = [np.median(cosines[buckets == bucket]) for bucket in observed_buckets]

    # Similarity grows with length, so enforce monotonicity to cap buckets inflated by duplicates.
    # Below the shortest observed length, extrapolate with the square root of the length.
    monotonic_medians = np.minimum.accumulate(medians[::-1])[::-1]
    log_length_ratio = np.minimum(_LENGTH_CLASSES - observed_buckets[0], 0)
    return np.interp(_LENGTH_CLASSES, observed_buckets, monotonic_medians) * 2 ** (
        log_length_ratio / 2
    )


@dataclass(frozen=True)
class LanguageModel:
    """Centroids (one per column), each with its language and that language's median cosines."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    usual_cosines: np.ndarray

    def classify(self, texts: pa.Array, min_closeness: float) -> dict[str, tuple]:
        """Return the output columns of :func:`identify_languages` for a batch of texts."""
        letter_mask = pc.match_substring_regex(texts, r"\pL").to_pylist()
        predictions = [
            (
                self._nearest(*vector, min_closeness)
                if has_letter
                else (UNDETERMINED, 0.0, True)
            )
            for vector, has_letter in zip(
                _ngram_counts(texts), letter_mask, strict=True
            )
        ]
        columns = zip(*predictions, strict=True)
        return dict(zip(("lang_pred", "score", "rejected"), columns, strict=True))

    def _nearest(
        self, features: np.ndarray, counts: np.ndarray, min_closeness: float
    ) -> tuple:
        if not self.languages:
            return UNDETERMINED, 0.0, False
        cosines = (
            _normalized_tf_idf(features, counts, self.idf) @ self.centroids[features]
        )
        best = cosines.argmax()
        expected_cosine = np.interp(
            np.log2(counts.sum()), _LENGTH_CLASSES, self.usual_cosines[best]
        )
        score = min(float(cosines[best]), 1.0)
        return (
            self.languages[best],
            score,
            bool(score < min_closeness * expected_cosine),
        )


def _sample_ngram_counts(examples: DataFrame, per_language: int) -> DataFrame:
    """Hash-sample up to ``per_language`` distinct texts per language and count their n-grams."""
    labelled = examples.select(col("lang").cast("string"), col("text").cast("string"))
    labelled = labelled.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    labelled = labelled.withColumn("draw", pmod(xxhash64("text"), lit(2**52)) / 2**52)

    sizes = labelled.groupBy("lang").agg(approx_count_distinct("draw"))
    sizes = sizes.limit(MAX_LANGUAGES + 1).collect()
    if len(sizes) > MAX_LANGUAGES:
        raise ValueError(f"A language model holds at most {MAX_LANGUAGES} languages")
    fractions = [(lang, (1.2 * per_language + 20) / size) for lang, size in sizes]
    fractions = create_small_table(
        examples.sparkSession, fractions, "lang string, share double"
    )
    sampled = labelled.join(broadcast(fractions), "lang").filter(
        col("draw") < col("share")
    )

    def count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            features, counts = zip(*_ngram_counts(batch["text"]), strict=True)
            columns = [
                batch["lang"],
                batch["draw"],
                to_arrow_lists(features),
                to_arrow_lists(counts),
            ]
            yield pa.record_batch(columns, ["lang", "draw", "features", "counts"])

    return (
        sampled.mapInArrow(
            count_ngrams,
            "lang string, draw double, features array<int>, counts array<bigint>",
        )
        .dropDuplicates(["lang", "draw"])
        .withColumn(
            "place", row_number().over(Window.partitionBy("lang").orderBy("draw"))
        )
        .filter(col("place") <= per_language)
    )


def fit_language_model(
    examples: DataFrame,
    per_language: int = PER_LANGUAGE,
    num_centroids: int = CENTROIDS,
) -> LanguageModel:
    """Fit up to ``num_centroids`` centroids per ``lang`` on up to ``per_language`` of its texts.

    Rows with a null language or no letters are ignored, and identical texts are deduplicated. The
    model is independent of row order and partitioning.
    """
    with temporary_table(
        _sample_ngram_counts(examples, per_language), "language-sample"
    ) as sample:
        doc_counts = (
            sample.select(explode("features").alias("feature"))
            .groupBy("feature")
            .count()
        )
        doc_counts = doc_counts.toArrow()
        doc_frequencies = np.zeros(_FEATURES)
        doc_frequencies[doc_counts["feature"].to_numpy()] = doc_counts[
            "count"
        ].to_numpy()
        idf = np.log((sample.count() + 1) / (doc_frequencies + 1)) + 1

        def fit_centroids(texts: pa.Table) -> pa.Table:
            texts = texts.sort_by("place")
            features = from_arrow_lists(texts["features"])
            counts = from_arrow_lists(texts["counts"])
            vectors = [
                (f, _normalized_tf_idf(f, c, idf))
                for f, c in zip(features, counts, strict=True)
            ]
            centroids = list(
                _spherical_kmeans(vectors, num_centroids).T.astype(np.float32)
            )
            median_cosines = _median_cosines_by_length(
                vectors, np.array([c.sum() for c in counts])
            )
            return pa.table(
                {
                    "lang": texts["lang"][: len(centroids)],
                    "centroid": to_arrow_lists(centroids),
                    "usual": to_arrow_lists([median_cosines] * len(centroids)),
                }
            )

        schema = "lang string, centroid array<float>, usual array<double>"
        fitted = (
            sample.groupBy("lang")
            .applyInArrow(fit_centroids, schema)
            .toArrow()
            .sort_by("lang")
        )

    def column_to_matrix(name: str, width: int) -> np.ndarray:
        return pc.list_flatten(fitted[name]).to_numpy().reshape(-1, width)

    return LanguageModel(
        idf,
        np.ascontiguousarray(column_to_matrix("centroid", _FEATURES).T),
        fitted["lang"].to_pylist(),
        column_to_matrix("usual", len(_LENGTH_CLASSES)),
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_closeness: float = MIN_CLOSENESS
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``rejected`` columns, computed from ``text`` only.

    ``score`` is the cosine similarity to the nearest centroid, with ties broken by language sort
    order. A text is ``rejected`` if it scores below ``min_closeness`` times the expected similarity
    for its length. Null texts and texts with no letters get ``und`` with score 0 and are rejected.
    A model with no languages predicts ``und`` for every text and rejects only those two cases. All
    rows are preserved, and input columns with the same names as the outputs are overwritten.
    """
    return map_text_batches(
        docs,
        lambda texts: model.classify(texts, min_closeness),
        "lang_pred string, score double, rejected boolean",
    )


def drop_rejected(
    docs: DataFrame, model: LanguageModel, min_closeness: float = MIN_CLOSENESS
) -> DataFrame:
    """Filter out rows rejected by :func:`identify_languages`, preserving the input columns."""
    wrapped = docs.select(struct("*").alias("row"), "text")
    classified = identify_languages(wrapped, model, min_closeness)
    return classified.filter(~col("rejected")).select("row.*")

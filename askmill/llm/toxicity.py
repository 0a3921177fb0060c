"""Detect toxic passages as the maximal scoring segments of a text.

1. Each word is scored by its toxic-versus-clean log-odds under an informative Dirichlet prior
   (Monroe, Colaresi and Quinn, "Fightin' Words", 2008), or by its stem's if larger in magnitude.
   A small per-word penalty gives neutral text a negative drift.
2. One linear scan finds all maximal scoring segments (Ruzzo and Tompa, 1999).
3. Segment scores follow an extreme value distribution: a text of ``n`` words is expected to have
   ``K * n * exp(-slope * score)`` segments that score at least as high by chance (Karlin and
   Altschul, 1990). A passage is significant if this E-value is at most 1. The document score is the
   Gumbel CDF of the summed evidence of all significant passages.

The model is fitted on at most ``per_class`` labelled documents of each class. ``K`` and the slope
are calibrated on out-of-fold scores.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    count_if,
    desc,
    exp,
    greatest,
    lit,
    log,
    pmod,
    xxhash64,
)

from askmill.llm.batches import (
    SPACE,
    fold,
    splitmix64_mix,
    split_words,
    slice_text_batches,
)
from askmill.llm.frames import select_id_and_text, map_text_batches
from askmill.sources.scratch import temporary_table

PER_CLASS = 10_000

# Lexicon size limit. The words with the strongest evidence are kept and shipped to every task.
MAX_WORDS = 100_000

_NUM_FOLDS = 4
_PRIOR_COUNT = 1.0
_INFORMATIVE_WORD_PRIOR = 1e-3
_STEM_LENGTH = 5
_WORD_PENALTY = 0.05
_LABEL_NOISE_RATE = 0.02

# Weaker log-odds mostly reflect language or topic, and would accumulate over a long text.
_MIN_LOG_ODDS = 1.0

_RESULT_SCHEMA = (
    "score double, n_words bigint,"
    " passages array<struct<start: bigint, end: bigint, log_odds: double, e_value: double>>"
)


class Segment(NamedTuple):
    """Words ``first`` to ``last`` (inclusive), with the cumulative scores before and after them."""

    first: int
    last: int
    before: float
    after: float

    @property
    def score(self) -> float:
        """The sum of the word scores in the segment."""
        return self.after - self.before


def maximal_segments(scores: np.ndarray) -> list[Segment]:
    """Find all maximal scoring segments, from left to right, in linear time.

    These are the highest-scoring segment and, recursively, those to its left and right.
    """
    totals = np.concatenate([[0.0], np.cumsum(scores)])
    positive = np.flatnonzero(scores > 0)
    steps = zip(
        positive.tolist(),
        totals[positive].tolist(),
        totals[positive + 1].tolist(),
        strict=True,
    )
    segments: list[Segment] = []
    lower_neighbours: list[int] = []
    for position, before, after in steps:
        first, neighbour = position, len(segments) - 1
        while True:
            while neighbour >= 0 and segments[neighbour].before >= before:
                neighbour = lower_neighbours[neighbour]
            if neighbour < 0 or segments[neighbour].after >= after:
                break
            first, _, before, _ = segments[neighbour]
            merge_start = neighbour
            neighbour = lower_neighbours[neighbour]
            del segments[merge_start:], lower_neighbours[merge_start:]
        segments.append(Segment(first, position, before, after))
        lower_neighbours.append(neighbour)
    return segments


class _Tokens:
    """The lowercased words of a batch of texts, with their source offsets."""

    def __init__(self, texts: pa.Array) -> None:
        self.folded = fold(texts)
        concatenated = pa.array([self.folded.string()], pa.large_string())
        self.distinct, self.codes, _ = split_words(concatenated)
        self.spaces = np.flatnonzero(self.folded.points == SPACE)
        self.offsets = self.spaces.searchsorted(self.folded.offsets - 1)

    def span(self, text_index: int, segment: Segment) -> tuple[int, int]:
        """Return the segment's start and end character offsets in the original text."""
        spaces = self.spaces[self.offsets[text_index] :]
        bounds = np.array([spaces[segment.first] + 1, spaces[segment.last + 1]])
        return tuple(self.folded.origin(text_index, bounds).tolist())


def _stems(words: pa.Array) -> pa.Array:
    """Return prefix stems, e.g. ``idiot*`` for ``idiotic``, or null for words too short to stem."""
    stems = pc.utf8_replace_slice(words, _STEM_LENGTH, 1 << 31, "*")
    return pc.if_else(pc.greater(pc.utf8_length(words), _STEM_LENGTH), stems, None)


@dataclass(frozen=True)
class Lexicon:
    """Words and stems with their log-odds. Out-of-vocabulary terms have log-odds 0."""

    words: pa.Array
    log_odds: np.ndarray

    def _look_up(self, words: pa.Array) -> np.ndarray:
        indices = pc.index_in(words, value_set=self.words).fill_null(-1).to_numpy()
        return np.append(self.log_odds, 0.0)[indices]

    def segments(self, tokens: _Tokens) -> list[list[Segment]]:
        """Return the maximal scoring segments of each text."""
        word_scores = self._look_up(tokens.distinct)
        stem_scores = self._look_up(_stems(tokens.distinct))
        scores = (
            np.where(abs(word_scores) >= abs(stem_scores), word_scores, stem_scores)[
                tokens.codes
            ]
            - _WORD_PENALTY
        )
        return [
            maximal_segments(scores[start:stop])
            for start, stop in pairwise(tokens.offsets)
        ]


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and the parameters of the extreme value distribution of its segment scores."""

    lexicon: Lexicon
    slope: float
    log_k: float

    def assess(self, texts: pa.Array) -> dict[str, list]:
        """Compute the output columns of :func:`score_toxicity` for a batch of texts."""
        tokens = _Tokens(texts)
        lengths = np.diff(tokens.offsets).tolist()
        scores, passages = [], []
        for text_index, segments in enumerate(self.lexicon.segments(tokens)):
            log_baseline = self.log_k + math.log(max(lengths[text_index], 1))
            evidence = [
                self.slope * segment.score - log_baseline for segment in segments
            ]
            significant = [
                (s, e) for s, e in zip(segments, evidence, strict=True) if e >= 0
            ]
            total = sum(e for _, e in significant) or max(evidence, default=-math.inf)
            scores.append(math.exp(-math.exp(-total)))
            passages.append(
                [
                    (*tokens.span(text_index, s), s.score, math.exp(-e))
                    for s, e in significant
                ]
            )
        return {"score": scores, "n_words": lengths, "passages": passages}


def _labelled_sample(docs: DataFrame, labels: DataFrame, per_class: int) -> DataFrame:
    doc_labels = labels.select(
        col("doc_id").cast("bigint"), col("toxic").cast("int")
    ).dropna()
    doc_labels = doc_labels.groupBy("doc_id").agg((F.max("toxic") > 0).alias("toxic"))
    toxic, clean = (
        doc_labels.filter(col("toxic") == label)
        .orderBy(xxhash64("doc_id"))
        .limit(per_class)
        for label in (True, False)
    )
    sample = select_id_and_text(docs).join(broadcast(toxic.union(clean)), "doc_id")
    return (
        sample.groupBy("doc_id", "toxic")
        .agg(F.min("text").alias("text"))
        .select("toxic", "text", pmod(F.hash("text"), lit(_NUM_FOLDS)).alias("fold"))
    )


def _extract_word_contexts(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield every word and stem occurrence with a context hash of the two adjacent words."""
    for batch in slice_text_batches(batches):
        tokens = _Tokens(batch["text"])
        word_bytes = tokens.distinct.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64)
        text_indices = np.repeat(np.arange(len(batch)), np.diff(tokens.offsets))

        # Pad with a zero before and after each text.
        positions = np.arange(len(text_indices)) + text_indices + 1
        padded = np.zeros(len(text_indices) + len(batch) + 1, np.uint64)
        padded[positions] = hashes[tokens.codes]
        contexts = pa.record_batch(
            {
                "context": (
                    splitmix64_mix(padded[positions - 1]) + padded[positions + 1]
                ).astype(np.int32),
                "toxic": batch["toxic"].take(text_indices),
                "folds": (1 << batch["fold"].to_numpy())[text_indices],
            }
        )
        for words in (tokens.distinct, _stems(tokens.distinct)):
            yield contexts.add_column(
                0, "word", words.cast(pa.string()).take(tokens.codes)
            ).drop_null()


def _count_words_by_class(sample: DataFrame) -> DataFrame:
    """Count word occurrences by class, with ``toxic_<f>`` and ``clean_<f>`` excluding fold ``f``.

    Fold ``_NUM_FOLDS`` is empty, so its columns cover the full sample. Occurrences are deduplicated
    by context (the two adjacent words), so copies of a toxic text do not make all its words toxic.
    """
    contexts = (
        sample.mapInArrow(
            _extract_word_contexts, "word string, context int, toxic boolean, folds int"
        )
        .groupBy("word", "context", "toxic")
        .agg(bit_or("folds").alias("folds"))
    )
    class_filters = {"toxic": col("toxic"), "clean": ~col("toxic")}
    return contexts.groupBy("word").agg(
        *(
            count_if(class_filters[name] & (col("folds") != 1 << held_out)).alias(
                f"{name}_{held_out}"
            )
            for name, held_out in product(class_filters, range(_NUM_FOLDS + 1))
        )
    )


def _build_lexicon(
    counts: DataFrame, totals: dict[str, int | None], held_out: int, max_words: int
) -> Lexicon:
    count_cols = f"toxic_{held_out}", f"clean_{held_out}"
    toxic_total, clean_total = (totals[name] for name in count_cols)
    if not (toxic_total and clean_total):
        return Lexicon(pa.array([], pa.large_string()), np.empty(0))
    toxic, clean = map(col, count_cols)
    toxic_share = toxic_total / (toxic_total + clean_total)

    def log_rate(count: Column, share: float) -> Column:
        return log(count / share + _PRIOR_COUNT)

    def log_likelihood_ratio(count: Column, share: float) -> Column:
        return count * log(greatest(count, lit(1)) / ((toxic + clean) * share))

    # Most words are uninformative, so weight log-odds by the probability of being informative.
    evidence = log_likelihood_ratio(toxic, toxic_share) + log_likelihood_ratio(
        clean, 1 - toxic_share
    )
    evidence += math.log(_INFORMATIVE_WORD_PRIOR) - log(toxic + clean) / 2
    log_odds = log_rate(toxic, toxic_share) - log_rate(clean, 1 - toxic_share)
    top_words = (
        counts.filter(toxic + clean > 0)
        .select("word", evidence.alias("evidence"), log_odds.alias("log_odds"))
        .orderBy(desc("evidence"), "word")
        .limit(max_words)
        .select("word", (col("log_odds") / (1 + exp(-col("evidence")))).alias("shrunk"))
        .filter(F.abs("shrunk") >= _MIN_LOG_ODDS)
        .toArrow()
    )
    vocabulary = top_words["word"].cast(pa.large_string()).combine_chunks()
    return Lexicon(vocabulary, top_words["shrunk"].to_numpy())


def _calibrate(sample: DataFrame, lexicons: list[Lexicon]) -> tuple[float, float]:
    """Grid-search the slope and ``log K`` that best predict labels from each text's top segment."""

    def score_out_of_fold(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, 2 << 20):
            for held_out, lexicon in enumerate(lexicons):
                fold_batch = batch.filter(pc.equal(batch["fold"], held_out))
                tokens = _Tokens(fold_batch["text"])
                text_segments = lexicon.segments(tokens)
                best = [
                    max((s.score for s in segments), default=0)
                    for segments in text_segments
                ]
                columns = [
                    fold_batch["toxic"],
                    np.array(best, float),
                    np.diff(tokens.offsets),
                ]
                yield pa.record_batch(columns, ["toxic", "best", "words"])

    scored = sample.mapInArrow(
        score_out_of_fold, "toxic boolean, best double, words bigint"
    )
    histogram = (
        scored.filter(col("best") > 0)
        .groupBy("toxic", F.round(log("best"), 1), F.round(log("words"), 1))
        .count()
    )
    toxic, log_best, log_words, n_texts = np.reshape(
        sorted(histogram.collect()), (-1, 4)
    ).T

    def loss(params: tuple[float, float]) -> float:
        slope, log_k = params
        p_toxic = np.exp(-np.exp(log_k + log_words - slope * np.exp(log_best)))
        p_toxic = _LABEL_NOISE_RATE + (1 - 2 * _LABEL_NOISE_RATE) * p_toxic
        log_loss = -n_texts @ np.log(np.where(toxic > 0, p_toxic, 1 - p_toxic))

        # True log-odds have slope 1, so regularize towards it in case the fit is underdetermined.
        return log_loss + math.log(slope) ** 2 + log_k**2 / 10

    slopes = np.geomspace(0.25, 64, 49).tolist()
    log_ks = np.arange(0, 8, 0.25).tolist()
    return min(product(slopes, log_ks), key=loss)


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    per_class: int = PER_CLASS,
    max_words: int = MAX_WORDS,
) -> ToxicityModel:
    """Fit a model on ``docs`` joined on ``doc_id`` to ``labels``, where ``toxic`` is 1 or 0.

    At most ``per_class`` labels of each class are sampled by hash. Null labels and ids are ignored,
    rows are deduplicated, and a document with conflicting labels is treated as toxic. If either
    class has no examples, the lexicon is empty and every text scores 0. The lexicon keeps up to
    ``max_words`` words and stems with the strongest evidence.
    """
    with temporary_table(
        _labelled_sample(docs, labels, per_class), "toxicity-sample"
    ) as sample:
        with temporary_table(_count_words_by_class(sample), "word-uses") as counts:
            sums = counts.agg(*(F.sum(name).alias(name) for name in counts.columns[1:]))
            totals = sums.first().asDict()
            *fold_lexicons, full_lexicon = (
                _build_lexicon(counts, totals, held_out, max_words)
                for held_out in range(_NUM_FOLDS + 1)
            )
        return ToxicityModel(full_lexicon, *_calibrate(sample, fold_lexicons))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (0 to 1), ``n_words`` and the significant ``passages`` of each full ``text``.

    Each passage holds the character offsets ``start`` (zero-based) and ``end`` (exclusive), its
    ``log_odds`` and its ``e_value``. Texts with no positively scored word, including null and empty
    ones, score 0. All rows are preserved. Output columns overwrite input columns of the same name.
    """
    return map_text_batches(docs, model.assess, _RESULT_SCHEMA, slice_bytes=1 << 20)

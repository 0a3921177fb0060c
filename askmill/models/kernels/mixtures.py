"""Infer the topic mixtures of a batch of documents with the topics held fixed.

``topics`` is a terms-by-topics matrix. Batches have a ``vector`` column of term counts.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from askmill.models.kernels.sparse import (
    rebatch_vectors,
    list_array,
    padded_groups,
    sparse_rows,
)

# A document has converged once the mean absolute change in its variational parameters is below this.
_SETTLED = 1e-3

# Relative tolerance for very long documents, where smaller changes are rounding noise.
_NOISE = 1e-5

# SQUAREM extrapolation saves most of the work, but only plain updates are guaranteed to converge,
# so cap both the number of extrapolations and their step length.
_MAX_LEAPS = 100
_MAX_REACH = 12

# Number of term-topic values that fit in the CPU cache between iterations.
_CELLS_AT_WORK = 400_000

# Number of terms queued per group. Each group ends with only a few stragglers still iterating.
_CELLS_IN_LINE = 1 << 20

# The series below are evaluated at x + 6, where they are accurate to about ten digits.
_SHIFT = 6


def digamma(x: np.ndarray) -> np.ndarray:
    """Compute the derivative of the log-gamma function for positive ``x``."""
    y = x + _SHIFT
    w = 1 / (y * y)
    series = (
        np.log(y) - 0.5 / y - w * (1 / 12 - w * (1 / 120 - w * (1 / 252 - w / 240)))
    )
    return series - sum(1 / (x + offset) for offset in range(_SHIFT))


def trigamma(x: np.ndarray) -> np.ndarray:
    """Compute the derivative of :func:`digamma`."""
    y = x + _SHIFT
    w = 1 / (y * y)
    series = w / 2 + (1 + w * (1 / 6 - w * (1 / 30 - w * (1 / 42 - w / 30)))) / y
    return series + sum(1 / (x + offset) ** 2 for offset in range(_SHIFT))


def log_gamma(x: np.ndarray) -> np.ndarray:
    """Compute the log-gamma function for positive ``x``."""
    y = x + _SHIFT
    w = 1 / (y * y)
    series = (1 / 12 - w * (1 / 360 - w * (1 / 1260 - w / 1680))) / y
    shift_product = math.prod(x + offset for offset in range(_SHIFT))
    return (
        (y - 0.5) * np.log(y)
        - y
        + math.log(math.tau) / 2
        + series
        - np.log(shift_product)
    )


def _exp_digamma(x: np.ndarray) -> np.ndarray:
    """Approximate ``exp(digamma(x))`` to five digits with a third of the arithmetic."""
    y = x + 2.5
    return (y + 1 / (24 * y + 3.7 / y)) * np.exp(-1 / x - 1 / (x + 1) - 1 / (x + 2))


def dirichlet_expectation(alpha: np.ndarray) -> np.ndarray:
    """Compute the expected log proportions of Dirichlet distributions, one per row."""
    return digamma(alpha) - digamma(alpha.sum(axis=-1, keepdims=True))


def dirichlet_kl_divergence(alpha: np.ndarray, prior: np.ndarray) -> float:
    """Sum the Kullback-Leibler divergences of Dirichlet distributions from their ``prior``."""

    def log_beta(parameters: np.ndarray) -> np.ndarray:
        return log_gamma(parameters).sum(axis=-1) - log_gamma(parameters.sum(axis=-1))

    expectation_term = ((alpha - prior) * dirichlet_expectation(alpha)).sum(axis=-1)
    return float((expectation_term + log_beta(prior) - log_beta(alpha)).sum())


def _mixture_term_probabilities(
    term_topics: np.ndarray, topic_weights: np.ndarray
) -> np.ndarray:
    """Compute the weighted sum of each term's topic values, per document and term."""
    return (term_topics @ topic_weights[:, :, None])[:, :, 0] + 1e-100


def _credit(
    term_topics: np.ndarray, counts: np.ndarray, topic_weights: np.ndarray
) -> np.ndarray:
    """Compute the expected number of term occurrences assigned to each topic, per document."""
    return (
        topic_weights
        * (
            (counts / _mixture_term_probabilities(term_topics, topic_weights))[
                :, None, :
            ]
            @ term_topics
        )[:, 0]
    )


def _squarem_extrapolate(
    start: np.ndarray, first: np.ndarray, second: np.ndarray
) -> np.ndarray:
    """Extrapolate from two fixed-point updates (Varadhan and Roland, "SQUAREM", 2008)."""
    first_diff = np.log(first / start)
    second_diff = np.log(second / first) - first_diff
    ratio = (first * first_diff**2).sum(axis=0) / (
        (first * second_diff**2).sum(axis=0) + 1e-20
    )
    step_length = np.sqrt(ratio).clip(1, _MAX_REACH)
    log_update = 2 * (step_length - 1) * first_diff + (step_length**2 - 1) * second_diff
    # Clip the update: more than halving or doubling a weight could eliminate a topic permanently.
    return second * np.exp(log_update.clip(-math.log(2), math.log(2)))


def _update_posteriors(
    topic_terms: np.ndarray, counts: np.ndarray, prior: np.ndarray, gamma: np.ndarray
) -> np.ndarray:
    """Run one update of the variational parameters ``gamma``.

    Each document has a topics-by-terms matrix, a row of ``counts`` and a column of ``gamma``.
    """
    updated = _exp_digamma(gamma)
    normalizer = (updated.T.copy()[:, None, :] @ topic_terms)[:, 0]
    normalizer += 1e-25
    updated *= (
        topic_terms @ np.divide(counts, normalizer, out=normalizer)[:, :, None]
    )[:, :, 0].T
    updated += prior
    return updated


def _infer_posteriors(
    topics: np.ndarray, terms: np.ndarray, counts: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Infer each document's Dirichlet posterior: the E step of Hoffman, Blei and Bach (2010).

    The active set is sized to fit the CPU cache, and each converged document frees its slot for
    the next pending one. Inference runs in single precision; the few documents that exceed the
    extrapolation limit continue in double precision.
    """
    counts = counts.astype(np.float32)
    prior = prior.astype(np.float32)[:, None]
    tolerance = np.maximum(_SETTLED * len(prior), _NOISE * counts.sum(axis=1))
    posteriors = np.ones((len(counts), len(prior)))
    unconverged = np.ones(len(counts), dtype=bool)
    n_slots = _CELLS_AT_WORK // (len(prior) * terms.shape[1] + 1) + 1

    for precision in (np.float32, np.float64):
        active, pending = np.split(np.flatnonzero(unconverged), [n_slots])
        topic_terms = topics.take(terms[active], axis=0).mT.copy()
        active_counts = counts[active]
        gamma = posteriors[active].T.astype(precision, order="C")
        n_extrapolations = np.zeros_like(active)
        while len(active):
            start = _update_posteriors(topic_terms, active_counts, prior, gamma)
            first = _update_posteriors(topic_terms, active_counts, prior, start)
            gamma = second = _update_posteriors(
                topic_terms, active_counts, prior, first
            )
            if precision is np.float32:
                gamma = _squarem_extrapolate(start, first, second)
                n_extrapolations = n_extrapolations + 1
            above_tol = np.abs(second - first).sum(axis=0) > tolerance[active]
            is_active = above_tol & (n_extrapolations <= _MAX_LEAPS)
            free_slots = np.flatnonzero(~is_active)
            posteriors[active[free_slots]], unconverged[active[free_slots]] = (
                second.T[free_slots],
                above_tol[free_slots],
            )

            new_docs = pending[: len(free_slots)]
            pending = pending[len(free_slots) :]
            if len(new_docs):
                slots = free_slots[: len(new_docs)]
                topic_terms[slots] = topics.take(terms[new_docs], axis=0).mT
                active[slots], active_counts[slots] = new_docs, counts[new_docs]
                gamma[:, slots], n_extrapolations[slots], is_active[slots] = (
                    posteriors[new_docs].T,
                    0,
                    True,
                )
            if len(new_docs) < len(free_slots):
                active = active[is_active]
                n_extrapolations = n_extrapolations[is_active]
                gamma = gamma.compress(is_active, axis=1)
                topic_terms = topic_terms[is_active]
                active_counts = active_counts[is_active]
    return posteriors


def _infer_posteriors_by_group(
    topics: np.ndarray, prior: np.ndarray, vectors: pa.StructArray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield ``(doc_indices, terms, counts, posteriors)`` per small group of similar-length documents."""
    # Per-term scaling leaves the posteriors unchanged and keeps values within float32 range.
    scaled_topics = (topics / (topics.max(axis=1, keepdims=True) + 1e-300)).astype(
        np.float32
    )
    for doc_indices, terms, counts in padded_groups(
        sparse_rows(vectors), _CELLS_IN_LINE
    ):
        group = (
            doc_indices,
            terms,
            counts,
            _infer_posteriors(scaled_topics, terms, counts, prior),
        )
        n_chunks = terms.size * len(prior) // _CELLS_AT_WORK + 1
        yield from zip(
            *(np.array_split(array, n_chunks) for array in group), strict=True
        )


def posterior_shares(
    topics: np.ndarray, prior: np.ndarray, vectors: pa.StructArray
) -> pa.ListArray:
    """Return each document's expected topic proportions, or the prior mean if it has no terms."""
    proportions = np.empty((len(vectors), len(prior)))
    for doc_indices, _, _, posteriors in _infer_posteriors_by_group(
        topics, prior, vectors
    ):
        proportions[doc_indices] = posteriors / posteriors.sum(axis=1, keepdims=True)
    return list_array(proportions)


def expected_counts(
    topics: np.ndarray, prior: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the expected count of each term in each topic as ``(line, topic_0, ...)`` rows.

    Two extra rows follow the term rows: the summed expected log proportions of the non-empty
    documents, and the number of those documents.
    """
    totals = np.zeros_like(topics)
    log_proportion_sums = np.zeros_like(prior)
    n_docs = 0
    for vectors in rebatch_vectors(batches):
        for _, terms, counts, posteriors in _infer_posteriors_by_group(
            topics, prior, vectors
        ):
            log_proportions = dirichlet_expectation(posteriors)
            has_terms = counts.any(axis=1)
            log_proportion_sums += log_proportions[has_terms].sum(axis=0)
            n_docs += has_terms.sum()
            topic_weights = np.exp(log_proportions)
            scaled_counts = counts / _mixture_term_probabilities(
                topics.take(terms, axis=0), topic_weights
            )
            flat_terms = terms.ravel().astype(np.intp)
            for topic, topic_weight in enumerate(topic_weights.T):
                weights = (scaled_counts * topic_weight[:, None]).ravel()
                totals[:, topic] += np.bincount(
                    flat_terms, weights, minlength=len(topics)
                )
    stats = np.vstack(
        [totals * topics, log_proportion_sums, np.full_like(prior, n_docs)]
    )
    columns = {f"topic_{index}": column for index, column in enumerate(stats.T)}
    yield pa.record_batch({"line": np.arange(len(stats)), **columns})


def likelihood_bound(
    topics: np.ndarray, prior: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield ``bound``, the documents' contribution to the evidence lower bound (ELBO)."""
    bound = 0.0
    for vectors in rebatch_vectors(batches):
        for _, terms, counts, posteriors in _infer_posteriors_by_group(
            topics, prior, vectors
        ):
            term_probs = _mixture_term_probabilities(
                topics.take(terms, axis=0), np.exp(dirichlet_expectation(posteriors))
            )
            bound += (counts * np.log(term_probs)).sum() - dirichlet_kl_divergence(
                posteriors, prior
            )
    yield pa.record_batch({"bound": [bound]})


def _solve_mixtures_newton(
    term_topics: np.ndarray, counts: np.ndarray, tolerance: float
) -> np.ndarray:
    """Maximise ``sum(count * ln(mixture probability)) + sum(ln(proportion))`` over the simplex.

    Subtracting ``(terms + topics) * sum(proportion)`` gives an unconstrained problem with the same
    optimum. It is self-concordant, so damped Newton steps converge from any starting point, and
    the Newton decrement bounds the relative error of every proportion.
    """
    n_topics = term_topics.shape[2]
    smoothed_totals = counts.sum(axis=1, keepdims=True) + n_topics
    proportions = np.full((len(counts), n_topics), 1 / n_topics)
    for _ in range(10):  # Warm start: cheap EM steps get close to the optimum.
        proportions = (1 + _credit(term_topics, counts, proportions)) / smoothed_totals

    active = np.arange(len(counts))
    while len(active):
        current = proportions[active]
        gradient = (
            1
            + _credit(term_topics, counts, current)
            - smoothed_totals[active] * current
        )
        scaled = (
            term_topics
            * (np.sqrt(counts) / _mixture_term_probabilities(term_topics, current))[
                :, :, None
            ]
        )
        curvature = scaled.mT @ scaled * current[:, :, None] * current[:, None, :]
        step = np.linalg.solve(curvature + np.eye(n_topics), gradient[:, :, None])[
            :, :, 0
        ]
        decrement = np.sqrt(np.abs((gradient * step).sum(axis=1)))
        proportions[active] = current * (1 + step / (1 + decrement[:, None]))
        above_tol = decrement > tolerance
        active = active[above_tol]
        term_topics = term_topics[above_tol]
        counts = counts[above_tol]
    return proportions / proportions.sum(axis=1, keepdims=True)


def most_probable_shares(
    topics: np.ndarray, tolerance: float, vectors: pa.StructArray
) -> pa.ListArray:
    """Return each document's MAP topic proportions, with add-one smoothing per topic."""
    proportions = np.empty((len(vectors), topics.shape[1]))
    for doc_indices, terms, counts in padded_groups(sparse_rows(vectors)):
        proportions[doc_indices] = _solve_mixtures_newton(
            topics[terms], counts, tolerance
        )
    return list_array(proportions)

"""Brute-force reference implementations of logic that SQL cannot express, for small test inputs."""

import math
import re
import struct
from collections import Counter

import numpy as np

from askmill.plans.corpus_sql import CORPUS
from tests.support import run_sql


def tokens(text: str) -> list[str]:
    """Lowercase the text, split on each whitespace character and drop trailing empty tokens."""
    parts = re.split(r"[ \t\n\x0b\f\r]", text.lower())
    while parts and not parts[-1]:
        parts.pop()
    return parts


def corpus(data_dir: str, *stop_word_lists: str) -> list[dict]:
    """Load the corpus questions, adding ``terms``: their tokens after stop word removal."""
    stop_word_rows = run_sql("FROM stop_words", data_dir).to_pylist()
    stop_words = {
        row["word"] for row in stop_word_rows if row["word_list"] in stop_word_lists
    }
    questions = run_sql(f"WITH {CORPUS} FROM corpus", data_dir).to_pylist()
    return [
        {
            **row,
            "terms": [
                token for token in tokens(row["text"]) if token not in stop_words
            ],
        }
        for row in questions
    ]


def murmur3(data: bytes, seed: int = 42) -> int:
    """Compute the 32-bit x86 MurmurHash3 of ``data``."""

    def rotate_left(x: int, bits: int) -> int:
        x &= 0xFFFFFFFF
        return (x << bits | x >> (32 - bits)) & 0xFFFFFFFF

    def mix_block(block: int) -> int:
        return rotate_left(block * 0xCC9E2D51, 15) * 0x1B873593 & 0xFFFFFFFF

    aligned_length = len(data) // 4 * 4
    state = seed
    for (block,) in struct.iter_unpack("<I", data[:aligned_length]):
        state = (
            rotate_left(state ^ mix_block(block), 13) * 5 + 0xE6546B64
        ) & 0xFFFFFFFF
    state ^= mix_block(int.from_bytes(data[aligned_length:], "little")) ^ len(data)
    state = (state ^ state >> 16) * 0x85EBCA6B & 0xFFFFFFFF
    state = (state ^ state >> 13) * 0xC2B2AE35 & 0xFFFFFFFF
    return state ^ state >> 16


def bucket_counts(terms: list[str], num_buckets: int = 16_384) -> Counter:
    """Count term occurrences per hash bucket."""
    return Counter(murmur3(term.encode()) % num_buckets for term in terms)


def regression_features(questions: list[dict]) -> dict[tuple[int, int], float]:
    """Return the score model's non-zero features, keyed by question ID and feature index."""
    counts = {row["id"]: bucket_counts(row["terms"]) for row in questions}
    doc_freq = Counter(bucket for buckets in counts.values() for bucket in buckets)
    features = {(row["id"], 16_384): float(len(row["text"])) for row in questions}
    for id, buckets in counts.items():
        for bucket, count in buckets.items():
            if 3 <= doc_freq[bucket] < len(counts):
                features[id, bucket] = count * math.log(
                    (len(counts) + 1) / (doc_freq[bucket] + 1)
                )
    return features


def elastic_net(x: np.ndarray, y: np.ndarray, l1: float, l2: float) -> np.ndarray:
    """Minimize ``MSE / 2 + l1 * sum(|w|) + l2 * sum(w * w)`` by coordinate descent.

    The columns of ``x`` must be centered.
    """
    weights = np.zeros(x.shape[1])
    residuals = y - y.mean()
    columns = x.T.copy()
    while True:
        max_step = 0.0
        for j in np.flatnonzero(
            (weights != 0) | (np.abs(columns @ residuals) / len(y) > l1)
        ):
            variance = columns[j] @ columns[j] / len(y)
            rho = columns[j] @ residuals / len(y) + variance * weights[j]
            step = (
                np.sign(rho) * max(abs(rho) - l1, 0) / (variance + 2 * l2) - weights[j]
            )
            weights[j] += step
            residuals -= step * columns[j]
            max_step = max(max_step, abs(step))
        if max_step < 1e-7:
            return weights


def topic_shares(counts: np.ndarray, topics: np.ndarray) -> np.ndarray:
    """Estimate a document's MAP topic mixture by EM, given a term-by-topic probability matrix."""
    topics = topics[counts > 0]
    counts = counts[counts > 0]
    mixture = np.full(topics.shape[1], 1 / topics.shape[1])
    while True:
        updated = 1 + mixture * (counts / (topics @ mixture) @ topics)
        updated /= updated.sum()
        if np.abs(updated / mixture - 1).max() < 1e-10:
            return updated
        mixture = updated


def component_roots(edges: list[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    roots = {node: node for edge in edges for node in edge}
    while any(roots[a] != roots[b] for a, b in edges):
        for a, b in edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return roots

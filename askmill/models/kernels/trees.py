"""Route sparse, non-negative rows through the trees of a random forest and choose splits."""

import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from askmill.models.kernels.sparse import (
    SparseRows,
    list_array,
    pack_rows,
    sparse_rows,
    unpack_rows,
)

BINS_PER_DOUBLING = 4
NO_FEATURE = -1
UNREACHABLE_BIN = 256

_ROWS_PER_BLOCK = 2_048


class Trees(NamedTuple):
    """A forest stored as arrays indexed by node. The first ``n_trees`` nodes are the roots.

    A row goes to node ``left + 1`` if its bin for ``feature`` is at least ``min_bin``, and to
    node ``left`` otherwise. A leaf points to itself.
    """

    n_trees: int
    feature: np.ndarray
    min_bin: np.ndarray
    left: np.ndarray


def bin_values(values: np.ndarray) -> np.ndarray:
    """Map values to log-scale bins 1 to 255, which need no fitting pass. Zero maps to bin 0."""
    with np.errstate(divide="ignore"):
        scaled = np.floor(np.log2(values) * BINS_PER_DOUBLING) + 128
    return (np.clip(scaled, 1, 255) * (values > 0)).astype(np.uint8)


def bootstrap_counts(keys: np.ndarray, n_trees: int, rate: float) -> np.ndarray:
    """Return Poisson bootstrap counts per row and tree, determined by the rows' hashed keys."""
    # One step of the SplitMix64 generator per tree.
    x = (
        keys.view(np.uint64)[:, None]
        + np.arange(n_trees, dtype=np.uint64) * 0x9E3779B97F4A7C15
    )
    x = (x ^ (x >> 30)) * 0xBF58476D1CE4E5B9
    x = (x ^ (x >> 27)) * 0x94D049BB133111EB
    cdf = np.cumsum([math.exp(-rate) * rate**n / math.factorial(n) for n in range(15)])
    return np.searchsorted(cdf, (x >> 11) / 2.0**53).astype(np.int32)


def _bin_vectors(vectors: pa.StructArray) -> SparseRows:
    rows = sparse_rows(vectors)
    return rows._replace(values=bin_values(rows.values))


def prepared_rows(
    n_trees: int, subsample: float, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace ``key`` and ``vector`` with each row's packed ``features``, ``bins`` and ``draws``.

    These are the same at every tree depth.
    """
    for batch in batches:
        rows = _bin_vectors(batch["vector"])
        draws = bootstrap_counts(batch["key"].to_numpy(), n_trees, subsample)
        packed = {
            "features": pack_rows(rows.lengths, rows.indices.astype(np.int32)),
            "bins": pack_rows(rows.lengths, rows.values),
            "draws": pack_rows(np.full(len(batch), n_trees), draws.astype(np.uint8)),
        }
        yield pa.record_batch(
            {"label": batch["label"], "width": batch["width"], **packed}
        )


def route_to_leaves(
    trees: Trees, rows: SparseRows, row_indices: np.ndarray, tree_indices: np.ndarray
) -> np.ndarray:
    """Return the leaf reached by each (row, tree) pair. The values in ``rows`` must be binned."""
    n_rows = len(rows.lengths)
    split_features, column_of_node = np.unique(trees.feature, return_inverse=True)
    n_split_features = len(split_features)
    column_of_feature = np.full(
        max(split_features[-1], rows.indices.max(initial=0)) + 2, n_split_features
    )
    column_of_feature[split_features] = np.arange(n_split_features)

    bins = np.zeros((n_rows, n_split_features + 1), dtype=np.uint8)
    row_of_entry = np.repeat(np.arange(n_rows), rows.lengths)
    bins[row_of_entry, column_of_feature.take(rows.indices)] = rows.values

    row_offsets = row_indices * bins.shape[1]
    node = tree_indices
    while True:
        goes_right = bins.take(
            row_offsets + column_of_node.take(node)
        ) >= trees.min_bin.take(node)
        previous = node
        node = trees.left.take(node) + goes_right
        if np.array_equal(previous, node):
            return node


def vote(
    trees: Trees, class_shares: np.ndarray, vectors: pa.StructArray
) -> pa.ListArray:
    """Average each row's leaf class probabilities over all trees (soft voting)."""
    votes = np.zeros((len(vectors), class_shares.shape[1]))
    for start in range(0, len(vectors), _ROWS_PER_BLOCK):
        block = vectors.slice(start, _ROWS_PER_BLOCK)
        leaves = route_to_leaves(
            trees, _bin_vectors(block), *np.indices((len(block), trees.n_trees))
        )
        votes[start : start + _ROWS_PER_BLOCK] = class_shares.take(leaves, axis=0).mean(
            axis=1
        )
    return list_array(votes)


def split_evidence(
    trees: Trees,
    subset_of_node: np.ndarray,
    subset_of_feature: np.ndarray,
    n_classes: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield ``(node, feature, bin, label, draws)`` split statistics from :func:`prepared_rows`.

    A node may split on the features in its subset; finalized nodes have subset -1. One row is
    emitted per non-zero value of a candidate feature. Rows with ``NO_FEATURE`` hold node totals.
    """

    def build_stats_batch(*columns: np.ndarray) -> pa.RecordBatch:
        arrays = [column.astype(np.int32) for column in np.broadcast_arrays(*columns)]
        return pa.record_batch(
            arrays, names=["node", "feature", "bin", "label", "draws"]
        )

    n_subsets = int(max(subset_of_node.max(), subset_of_feature.max(initial=0))) + 1
    for batch in batches:
        totals = np.zeros(len(subset_of_node) * n_classes)
        for start in range(0, len(batch), _ROWS_PER_BLOCK):
            block = batch.slice(start, _ROWS_PER_BLOCK)
            (_, bins), (_, draws) = (
                unpack_rows(block[name], np.uint8) for name in ("bins", "draws")
            )
            rows = SparseRows(*unpack_rows(block["features"], np.int32), bins)

            # A sample is an in-bag (row, tree) pair that reaches a node that can still split.
            in_bag = np.flatnonzero(draws > 0)
            row_indices, tree_indices = np.divmod(in_bag, trees.n_trees)
            node = route_to_leaves(trees, rows, row_indices, tree_indices)
            can_split = subset_of_node.take(node) >= 0
            row_indices = row_indices[can_split]
            node = node[can_split]
            draws = draws.take(in_bag[can_split])
            label = block["label"].to_numpy().take(row_indices)
            totals += np.bincount(
                node * n_classes + label, draws, minlength=len(totals)
            )

            row_offsets = np.repeat(np.arange(len(block)) * n_subsets, rows.lengths)
            sample, entry = _matching_index_pairs(
                row_indices * n_subsets + subset_of_node.take(node),
                row_offsets + subset_of_feature.take(rows.indices),
                len(block) * n_subsets,
            )
            feature = rows.indices[entry]
            yield build_stats_batch(
                node[sample], feature, bins[entry], label[sample], draws[sample]
            )
        nonzero = np.flatnonzero(totals)
        yield build_stats_batch(
            nonzero // n_classes, NO_FEATURE, 0, nonzero % n_classes, totals[nonzero]
        )


def _matching_index_pairs(
    left: np.ndarray, right: np.ndarray, n_keys: int
) -> tuple[np.ndarray, np.ndarray]:
    """Inner-join two arrays of keys below ``n_keys`` and return the matching index pairs."""
    key_mask = np.zeros(n_keys, dtype=bool)
    key_mask[left] = True
    right_matches = np.flatnonzero(key_mask.take(right))
    right_matches = right_matches[np.argsort(right[right_matches], kind="stable")]
    sorted_keys = right[right_matches]
    key_mask[sorted_keys] = False
    left_matches = np.flatnonzero(~key_mask.take(left))
    start, end = (
        np.searchsorted(sorted_keys, left[left_matches], side)
        for side in ("left", "right")
    )
    n_matches = end - start
    positions = np.arange(n_matches.sum()) + np.repeat(
        end - np.cumsum(n_matches), n_matches
    )
    return np.repeat(left_matches, n_matches), right_matches[positions]


def _weighted_gini_purity(class_weights: np.ndarray) -> np.ndarray:
    """Compute ``total weight * (1 - Gini impurity)`` for each row."""
    return (class_weights**2).sum(axis=1) / np.maximum(
        class_weights.sum(axis=1), 1e-300
    )


def _run_starts(*sorted_columns: np.ndarray) -> np.ndarray:
    """Return, for each position, the start index of its run of equal values."""
    is_run_start = np.any(
        [np.diff(column, prepend=column[0]) for column in sorted_columns], axis=0
    )
    return np.maximum.accumulate(np.arange(len(is_run_start)) * is_run_start)


def choose_splits(
    class_weights: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Choose each node's best split by Gini ``gain``, given all of its aggregated statistics.

    ``total`` and ``right`` are the class weights of the node and of its rows at or above ``bin``.
    Rows without the feature need no statistics: they are the remainder of the total.
    """
    if not (batches := list(batches)):
        return
    sort_keys = [("node", "ascending"), ("feature", "ascending"), ("bin", "descending")]
    columns = pa.Table.from_batches(batches).sort_by(sort_keys).columns
    node, feature, bins, label, draws = (column.to_numpy() for column in columns)
    group_starts, group_ids = np.unique(
        _run_starts(node, feature, bins), return_inverse=True
    )
    node = node[group_starts]
    feature = feature[group_starts]
    bins = bins[group_starts]
    counts = np.zeros((len(node), len(class_weights)), dtype=np.int64)
    counts[group_ids, label] = draws

    cumulative = counts.cumsum(axis=0)
    right = (
        cumulative - (cumulative - counts)[_run_starts(node, feature)]
    ) * class_weights
    node_starts = _run_starts(node)
    total = counts[node_starts] * class_weights
    gain = (
        _weighted_gini_purity(right)
        + _weighted_gini_purity(total - right)
        - _weighted_gini_purity(total)
    )

    best = np.lexsort((-gain, node))[np.unique(node_starts)]
    split = {
        "node": node[best],
        "feature": feature[best],
        "bin": bins[best],
        "gain": gain[best],
    }
    weights = {"total": list_array(total[best]), "right": list_array(right[best])}
    yield pa.record_batch(split | weights)

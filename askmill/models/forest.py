"""A random forest for wide, sparse, non-negative features such as term weights.

MLlib's forest converts every row to a dense array: 128 KB for 32,768 terms, of which a question has
about sixty. Here rows stay sparse, so time and memory scale with the number of non-zero entries.

All trees are grown together, one level per Spark job (Panda et al., "PLANET", 2009). Tasks route
their rows through the current trees; Spark sums the class counts per node, feature and bin and
picks each node's best Gini split; only those splits are collected to the driver. Bootstrap sampling
is keyed on the row id and counts are integers, so the forest is deterministic regardless of
partitioning and task retries.
"""

import math
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.ml import Transformer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit, xxhash64

from askmill.functions.vectors import argmax, vector_to_struct, vector_size
from askmill.models.kernels.trees import (
    NO_FEATURE,
    UNREACHABLE_BIN,
    Trees,
    choose_splits,
    prepared_rows,
    split_evidence,
    vote,
)
from askmill.settings import SEED
from askmill.sources.scratch import temporary_table

_PREPARED_SCHEMA = "label int, width int, features binary, bins binary, draws binary"
_HISTOGRAM_SCHEMA = "node int, feature int, bin int, label int, draws int"
_SPLIT_SCHEMA = "node int, feature int, bin int, gain double, total array<double>, right array<double>"

# A per-row impurity decrease below this threshold is floating-point rounding error.
_MIN_GAIN = 1e-12


class Node(NamedTuple):
    """A tree node's class weights and, for internal nodes, its split and impurity decrease."""

    class_weights: list[float]
    left: int
    feature: int = NO_FEATURE
    min_bin: int = UNREACHABLE_BIN
    gain: float = 0.0


def _nodes_to_trees(n_trees: int, nodes: list[Node]) -> Trees:
    feature, min_bin, left = np.array(
        [(n.feature, n.min_bin, n.left) for n in nodes]
    ).T.copy()
    return Trees(n_trees, feature, min_bin, left)


class SparseForestModel(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Pipeline stage that computes ``probability`` and ``prediction`` from ``features``."""

    numTrees = Param(Params._dummy(), "numTrees", "number of trees")
    nodeFields = Param(
        Params._dummy(), "nodeFields", "the fields of every node, roots first"
    )

    @classmethod
    def of(cls, n_trees: int, nodes: list[Node]) -> "SparseForestModel":
        model = cls()
        model.set(model.numTrees, n_trees)
        model.set(model.nodeFields, nodes)
        return model

    @property
    def nodes(self) -> list[Node]:
        return [Node(*fields) for fields in self.getOrDefault(self.nodeFields)]

    def feature_importances(self, n_features: int) -> np.ndarray:
        """Return each feature's fraction of the forest's total decrease in Gini impurity."""
        gains = np.zeros(n_features)
        for node in self.nodes:
            if node.feature != NO_FEATURE:
                gains[node.feature] += node.gain
        return gains / (gains.sum() or 1)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        nodes = self.nodes
        weights = np.array([node.class_weights for node in nodes], dtype=float)
        probs = weights / weights.sum(axis=1, keepdims=True)
        predict = partial(
            vote, _nodes_to_trees(self.getOrDefault(self.numTrees), nodes), probs
        )
        predict_udf = arrow_udf(lambda vectors: predict(vectors), "array<double>")
        return (
            dataset.withColumn("_votes", predict_udf(vector_to_struct(col("features"))))
            .withColumn("probability", array_to_vector(col("_votes")))
            .withColumn("prediction", argmax(col("_votes")).cast("double"))
            .drop("_votes")
        )


def _find_best_splits(histograms: DataFrame, class_weights: list[float]) -> DataFrame:
    """Merge the partial histograms and pick each node's best split.

    The size of a node's merged histogram is bounded by its number of bins.
    """
    merged = histograms.groupBy("node", "feature", "bin", "label").agg(
        F.sum("draws").alias("draws")
    )
    select_splits = partial(choose_splits, np.array(class_weights))
    return merged.repartition("node").mapInArrow(select_splits, _SPLIT_SCHEMA)


@dataclass(frozen=True)
class SparseForest:
    """Trains a :class:`SparseForestModel` from ``id``, ``label`` and ``features``.

    Each tree uses a bootstrap sample of ``subsample`` times the row count, and each node a random
    subset of about sqrt(n_features) features. With ``balanced``, classes have equal total weight.
    """

    n_trees: int = 50
    max_depth: int = 10
    subsample: float = 0.8
    balanced: bool = False
    seed: int = SEED

    def fit(self, train: DataFrame) -> SparseForestModel:
        """Train the forest. ``train`` is materialized once, then scanned for each tree level."""
        rows = train.select(
            xxhash64("id", lit(self.seed)).alias("key"),
            col("label").cast("int"),
            vector_to_struct(col("features")).alias("vector"),
            vector_size(col("features")).alias("width"),
        )
        prepare = partial(prepared_rows, self.n_trees, self.subsample)
        with temporary_table(
            rows.mapInArrow(prepare, _PREPARED_SCHEMA), "forest-rows"
        ) as prepared:
            nodes = self._grow(prepared.drop("width"), *self._measure(prepared))
        return SparseForestModel.of(self.n_trees, nodes)

    def _grow(
        self, rows: DataFrame, class_weights: list[float], n_features: int
    ) -> list[Node]:
        rng = np.random.default_rng(self.seed)
        n_subsets = max(1, math.isqrt(n_features))
        nodes = [Node([1.0] * len(class_weights), root) for root in range(self.n_trees)]
        active_nodes = list(range(self.n_trees))
        for _ in range(self.max_depth):
            # Split the features into new random subsets, and assign one to each active node.
            feature_to_subset = (rng.permutation(n_features) % n_subsets).astype(
                np.int16
            )
            node_to_subset = np.full(len(nodes), -1, dtype=np.int16)
            node_to_subset[active_nodes] = rng.integers(
                n_subsets, size=len(active_nodes)
            )
            build_histograms = partial(
                split_evidence,
                _nodes_to_trees(self.n_trees, nodes),
                node_to_subset,
                feature_to_subset,
                len(class_weights),
            )
            splits = _find_best_splits(
                rows.mapInArrow(build_histograms, _HISTOGRAM_SCHEMA), class_weights
            )
            active_nodes = self._apply(sorted(splits.collect()), nodes)
            if not active_nodes:
                break
        return nodes

    def _measure(self, rows: DataFrame) -> tuple[list[float], int]:
        """Return the per-row weight of each class and the number of features."""
        class_stats = rows.groupBy("label").agg(F.count("*"), F.max("width")).collect()
        class_counts = {label: count for label, count, _ in class_stats} or {0: 1}
        max_count = max(class_counts.values())
        weights = [
            max_count / class_counts.get(label, max_count) if self.balanced else 1.0
            for label in range(max(class_counts) + 1)
        ]
        return weights, max((width for _, _, width in class_stats), default=1)

    @staticmethod
    def _apply(splits: list, nodes: list[Node]) -> list[int]:
        """Apply the splits with enough gain to ``nodes``; return the indices of impure children."""
        impure_nodes = []
        for node_id, feature, min_bin, gain, total, right in splits:
            if gain <= _MIN_GAIN * sum(total):
                nodes[node_id] = Node(total, left=node_id)
                continue
            nodes[node_id] = Node(total, len(nodes), feature, min_bin, gain)
            left = [
                weight - right_weight
                for weight, right_weight in zip(total, right, strict=True)
            ]
            for class_weights in (left, right):
                if max(class_weights) < sum(class_weights):
                    impure_nodes.append(len(nodes))
                nodes.append(Node(class_weights, left=len(nodes)))
        return impure_nodes

"""Tests for the sparse forest: comparisons with brute force and MLlib, and model persistence."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.linalg import Vectors
from pyspark.sql.functions import lit, xxhash64

from askmill.models.forest import SparseForest, SparseForestModel
from askmill.models.kernels import trees
from askmill.models.kernels.trees import NO_FEATURE, bin_values, bootstrap_counts
from askmill.sources.scratch import materialize


@pytest.fixture(scope="module")
def dense():
    """Counts of 60 terms and labels for three imbalanced classes, each with five frequent terms."""
    rng = np.random.default_rng(1)
    labels = rng.choice(3, size=3_000, p=[0.7, 0.2, 0.1])
    rates = np.where(np.arange(60) // 5 == labels[:, None], 0.5, 0.08)
    return rng.poisson(rates) * rng.uniform(0.5, 3, size=60), labels


def make_examples(spark, x, labels):
    rows = [
        (
            id,
            float(label),
            Vectors.sparse(len(row), {j: v for j, v in enumerate(row) if v}),
        )
        for id, (row, label) in enumerate(zip(x.tolist(), labels, strict=True))
    ]
    return materialize(spark.createDataFrame(rows, ["id", "label", "features"]), "test")


@pytest.fixture(scope="module")
def examples(spark, dense):
    return make_examples(spark, *dense)


def weighted_gini_impurity(labels, weights):
    class_weights = np.bincount(labels, weights, minlength=3)
    return class_weights.sum() - (class_weights**2).sum() / max(
        class_weights.sum(), 1e-12
    )


def test_bootstrap_counts_are_independent_poisson_samples():
    keys = np.random.default_rng(2).integers(-(2**63), 2**63, size=50_000)
    counts = bootstrap_counts(keys, n_trees=3, rate=0.8)
    np.testing.assert_allclose(counts.mean(axis=0), 0.8, atol=0.02)
    np.testing.assert_allclose(np.cov(counts.T), 0.8 * np.eye(3), atol=0.03)


@pytest.mark.parametrize("balanced", [False, True])
def test_splits_maximize_gain_and_probabilities_match_leaf_votes(
    spark, dense, balanced
):
    x, labels = (
        dense[0][:, [0, 5, 10]],
        dense[1],
    )  # With only three features, each node considers all
    df = make_examples(spark, x, labels).coalesce(1)
    estimator = SparseForest(n_trees=2, max_depth=3, balanced=balanced)
    model = estimator.fit(df)

    keys = (
        df.orderBy("id")
        .select(xxhash64("id", lit(estimator.seed)))
        .toArrow()[0]
        .to_numpy()
    )
    class_counts = np.bincount(labels)
    row_weights = (class_counts.max() / class_counts)[labels] if balanced else 1
    bins = bin_values(x)
    nodes = model.nodes
    votes = np.zeros((len(x), 3))

    def check_subtree(node, node_mask, weights):
        def split_gain(right_mask):
            parent = weights * node_mask
            right = weights * node_mask * right_mask
            child_impurity = weighted_gini_impurity(
                labels, right
            ) + weighted_gini_impurity(labels, parent - right)
            return weighted_gini_impurity(labels, parent) - child_impurity

        np.testing.assert_allclose(
            node.class_weights, np.bincount(labels, weights * node_mask)
        )
        if node.feature == NO_FEATURE:
            votes[node_mask] += np.divide(
                node.class_weights, 2 * sum(node.class_weights)
            )
            return
        best_gain = max(
            split_gain(column >= threshold)
            for column in bins.T
            for threshold in np.unique(column)
        )
        right_mask = bins[:, node.feature] >= node.min_bin
        assert node.gain == pytest.approx(best_gain) == split_gain(right_mask)
        check_subtree(nodes[node.left], node_mask & ~right_mask, weights)
        check_subtree(nodes[node.left + 1], node_mask & right_mask, weights)

    for root, sample_counts in zip(
        nodes, bootstrap_counts(keys, 2, estimator.subsample).T, strict=False
    ):
        check_subtree(root, np.ones(len(x), dtype=bool), sample_counts * row_weights)
    assert len(nodes) > 20
    predictions = model.transform(df).orderBy("id").select("probability").collect()
    np.testing.assert_allclose(
        [row.probability.toArray() for row in predictions], votes
    )


def test_accuracy_and_feature_importances_are_comparable_to_mllib(examples):
    train_df = examples.filter("id < 2000")
    test_df = examples.filter("id >= 2000")
    sparse_model = SparseForest().fit(train_df)
    mllib_model = RandomForestClassifier(
        numTrees=50, maxDepth=10, subsamplingRate=0.8, seed=1
    ).fit(train_df)

    def accuracy(model):
        return model.transform(test_df).filter("label = prediction").count() / 1_000

    assert accuracy(sparse_model) >= max(accuracy(mllib_model) - 0.02, 0.8)
    importances = sparse_model.feature_importances(60)
    assert importances.sum() == pytest.approx(1)
    assert (
        np.corrcoef(importances, mllib_model.featureImportances.toArray())[0, 1] > 0.95
    )


def test_model_is_independent_of_partitioning_and_round_trips(examples, tmp_path):
    estimator = SparseForest(n_trees=5, max_depth=3, balanced=True)
    estimator.fit(examples.repartition(5)).save(str(tmp_path / "forest"))
    loaded = SparseForestModel.load(str(tmp_path / "forest"))
    assert loaded.nodes == estimator.fit(examples.coalesce(1)).nodes


def test_predicts_single_row_with_all_zero_features(spark):
    df = make_examples(spark, np.zeros((1, 4)), [0])
    assert SparseForest().fit(df).transform(df).first().prediction == 0


def test_split_histograms_from_prepared_rows_match_brute_force(dense):
    x, labels = dense
    keys = np.arange(len(x))
    subset_by_node = [3, -1, 3, 0]
    subset_by_feature = np.arange(60) % 7
    vectors = [{"indices": np.flatnonzero(row), "values": row[row > 0]} for row in x]
    columns = {"key": keys, "label": labels, "width": [60] * len(x), "vector": vectors}
    prepared = trees.prepared_rows(4, 0.8, [pa.record_batch(columns)])
    roots = trees.Trees(
        4, np.full(4, NO_FEATURE), np.full(4, trees.UNREACHABLE_BIN), np.arange(4)
    )
    actual, expected = Counter(), Counter()
    batches = trees.split_evidence(
        roots, np.array(subset_by_node), subset_by_feature, 3, prepared
    )
    for *histogram_key, sample_counts in zip(
        *pa.Table.from_batches(batches).to_pydict().values(), strict=True
    ):
        actual[tuple(histogram_key)] += sample_counts

    sample_counts = bootstrap_counts(keys, 4, 0.8)
    bins = bin_values(x)
    for node in (0, 2, 3):
        for row, label in enumerate(labels):
            expected[node, NO_FEATURE, 0, label] += sample_counts[row, node]
            for feature in np.flatnonzero(
                x[row] * (subset_by_feature == subset_by_node[node])
            ):
                expected[node, feature, bins[row, feature], label] += sample_counts[
                    row, node
                ]
    assert actual == expected

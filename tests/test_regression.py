"""Test score regression for held-out quality, synthetic signal recovery and optimal weights."""

import math
import random

import numpy as np
import pytest

from askmill.models.features import fit_regression_features
from askmill.models.regressor import fit_score_regressor
from askmill.operators.sampling import get_test_split, train_test_split
from askmill.plans import regression
from askmill.sources.tables import create_small_table
from tests import brute_force, forums
from tests.support import read_csv_export


def rank_correlation(predictions, prediction_col):
    return predictions[prediction_col].rank().corr(predictions.log_score.rank())


def mean_squared_error(predictions, prediction_col):
    return ((predictions[prediction_col] - predictions.log_score) ** 2).mean()


def load_eligible_rows(data_dir):
    return [
        row
        for row in brute_force.corpus(data_dir, "english", "domain")
        if row["score"] >= 0
    ]


def test_regression_predicts_all_eligible_questions_and_exports_test_split(
    spark, sample_dir, tmp_path
):
    predictions = regression.run_regression(spark, sample_dir, str(tmp_path)).toPandas()
    train = predictions[predictions.split == "train"]
    test = predictions[predictions.split == "test"]
    assert sorted(predictions.id) == sorted(
        row["id"] for row in load_eligible_rows(sample_dir)
    )
    np.testing.assert_allclose(
        predictions.predicted_score, np.expm1(predictions.prediction)
    )
    assert abs(train.prediction.mean() - train.log_score.mean()) <= 0.05
    assert rank_correlation(test, "prediction") >= 0.1

    assert len(read_csv_export(tmp_path, "regression_predictions")) == len(test)
    rmse = float(read_csv_export(tmp_path, "regression_metrics")[0]["value"])
    assert rmse == pytest.approx(math.sqrt(mean_squared_error(test, "prediction")))
    buckets = read_csv_export(tmp_path, "regression_bucket_analysis")
    assert sum(int(row["count"]) for row in buckets) == len(test)


def test_cross_validation_selects_penalty_that_beats_mean_baseline(
    spark, sample_dir, tmp_path
):
    predictions = regression.tune_score_regression(
        spark, sample_dir, str(tmp_path)
    ).toPandas()
    train = predictions[predictions.split == "train"]
    test = predictions[predictions.split == "test"]
    assert sorted(predictions[predictions.is_best].id) == sorted(
        row["id"] for row in load_eligible_rows(sample_dir)
    )
    assert set(train.groupby("id").size()) == {4} and set(train.fold) == {0, 1, 2}
    assert test.fold.isna().all() and test.is_best.all()

    rmse_by_strength = {
        strength: math.sqrt(mean_squared_error(group, "prediction"))
        for strength, group in train.groupby("strength")
    }
    np.testing.assert_allclose(
        predictions.cv_rmse, predictions.strength.map(rmse_by_strength)
    )
    assert set(test.strength) == {min(rmse_by_strength, key=rmse_by_strength.get)}
    assert min(rmse_by_strength.values()) < 0.98 * train.log_score.std()
    exported_cv_rmse = [
        float(row["cv_rmse"]) for row in read_csv_export(tmp_path, "penalty_selection")
    ]
    assert exported_cv_rmse == pytest.approx(list(rmse_by_strength.values()))
    rmse = float(read_csv_export(tmp_path, "regression_metrics")[0]["value"])
    assert rmse == pytest.approx(math.sqrt(mean_squared_error(test, "prediction")))


def test_cross_validation_returns_no_rows_for_empty_input(spark, empty_dir):
    assert regression.tune_score_regression(spark, empty_dir).isEmpty()


def test_regressor_recovers_synthetic_signal_from_raw_text(spark):
    rng = random.Random(1)
    texts = [" ".join(rng.sample(["gold", *"abcdefgh"], 4)) for _ in range(300)]
    rows = [(id, text, 9, 1.0 + 2 * ("gold" in text)) for id, text in enumerate(texts)]
    schema = "id bigint, text string, text_length int, log_score double"
    examples = train_test_split(create_small_table(spark, rows, schema))
    model, _ = fit_score_regressor(fit_regression_features(examples, []))
    test = (
        model.transform(get_test_split(examples))
        .select("log_score", "prediction")
        .toPandas()
    )
    assert mean_squared_error(test, "prediction") < 0.05 * test.log_score.var()


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_term_weights_match_reference_elastic_net_solution(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    questions = load_eligible_rows(data_dir)
    row_index_by_id = {row["id"]: i for i, row in enumerate(questions)}
    x = np.zeros((len(questions), 16_385))
    for (id, feature_index), value in brute_force.regression_features(
        questions
    ).items():
        x[row_index_by_id[id], feature_index] = value
    y = np.log1p([row["score"] for row in questions])
    nonconstant_indices = np.flatnonzero(np.ptp(x, axis=0))
    x = x[:, nonconstant_indices]
    feature_std = x.std(axis=0, ddof=1)
    expected_weights = brute_force.elastic_net(
        (x - x.mean(axis=0)) / feature_std, y, 0.05, 0.025 / y.std(ddof=1)
    )

    actual = (
        regression.score_term_weights(spark, data_dir)
        .orderBy("feature_index")
        .toPandas()
    )
    assert (
        list(actual.feature_index) == list(nonconstant_indices)
        and expected_weights.any()
    )
    np.testing.assert_allclose(actual.feature_sd, feature_std)
    np.testing.assert_allclose(actual.weight, expected_weights, atol=5e-4)


def test_history_features_improve_on_text_only_model(spark, large_dir):
    predictions = regression.metadata_score_regression(spark, large_dir).toPandas()
    expected_ids = [
        row["id"] for row in load_eligible_rows(large_dir) if row["creationdate"]
    ]
    assert sorted(predictions.id) == sorted(expected_ids)
    test = predictions[predictions.split == "test"]
    assert mean_squared_error(test, "full_prediction") < mean_squared_error(
        test, "text_prediction"
    )
    assert rank_correlation(test, "full_prediction") >= 0.1


def test_constant_scores_give_zero_weights_and_exact_predictions(spark, tmp_path):
    questions = [
        forums.make_question(id, 3, body="word " * id, owner=None) for id in range(9)
    ]
    tables = {
        "questions": questions,
        "question_tags": [(id, 1, None) for id in range(9)],
    }
    data_dir = forums.write_forum(tmp_path, tables)
    assert list(regression.score_term_weights(spark, data_dir).toPandas().weight) == [
        0,
        0,
    ]
    predictions = regression.metadata_score_regression(spark, data_dir).toPandas()
    np.testing.assert_allclose(
        predictions[["text_prediction", "full_prediction"]], math.log(4)
    )


@pytest.mark.parametrize(
    "query", [regression.score_term_weights, regression.metadata_score_regression]
)
def test_query_returns_no_rows_for_empty_input(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []

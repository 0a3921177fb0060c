"""Test language identification on held-out documents and synthetic languages."""

import random

import numpy as np
import pytest

from askmill.llm import language_id, queries
from askmill.llm.language_id import fit_language_model, identify_languages
from askmill.sources.tables import create_small_table
from tests.llm.corpora import (
    documents,
    generate_text,
    read_rows,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def examples(spark):
    """Build training data where "two" uses two scripts and one short text is a third of the rows."""
    rng = random.Random(1)
    rows = [
        (label, generate_text(rng, rng.randint(2, 200), lang))
        for label, lang in (("one", "aa"), ("two", "bb"), ("two", "cc"))
        for _ in range(100)
    ]
    rows += [("one", "kaki")] * 150 + [
        (None, "unlabelled"),
        ("three", None),
        ("three", "123"),
    ]
    return with_conflicting_columns(
        create_small_table(spark, rows, "lang string, text string")
    )


@pytest.fixture(scope="module")
def model(examples):
    return fit_language_model(examples, per_language=80)


def predict_languages(spark, model, texts):
    predictions = identify_languages(
        documents(spark, list(enumerate(texts))), model
    ).orderBy("doc_id")
    return predictions.select("lang_pred", "rejected", "score").collect()


def test_fits_separate_centroid_per_script(spark, model):
    rng = random.Random(2)
    predictions = predict_languages(
        spark, model, [generate_text(rng, 300, lang) for lang in ("aa", "bb", "cc")]
    )
    assert [row[:2] for row in predictions] == [
        ("one", False),
        ("two", False),
        ("two", False),
    ]
    assert all(0.9 < row.score <= 1 for row in predictions)


def test_rejects_unknown_languages_but_accepts_short_texts(spark, model):
    unknown = [
        "the quick brown fox jumps over the lazy dog " * 9,
        "これは日本語の文章です",
    ]
    predictions = predict_languages(spark, model, [*unknown, "Tuma!", "лядо"])
    assert [row.rejected for row in predictions] == [True, True, False, False]
    assert {row.lang_pred for row in predictions} <= {"one", "two"}


def test_handles_edge_case_texts(spark, model):
    rng = random.Random(3)
    long_text = (
        generate_text(rng, 20, "aa")
        + " 1234" * 200_000
        + generate_text(rng, 5_000, "cc")
    )
    predictions = predict_languages(
        spark, model, [None, "", " 12 + ½ 😀 \u0301", long_text, "KUTA", "kuta"]
    )
    assert predictions[:3] == [("und", True, 0.0)] * 3
    assert predictions[3][:2] == ("two", False) and predictions[4] == predictions[5]


def test_model_is_independent_of_partitioning(examples, model):
    refitted = fit_language_model(examples.repartition(5), per_language=80)
    assert refitted.languages == model.languages and set(model.languages) == {
        "one",
        "two",
    }
    np.testing.assert_array_equal(refitted.centroids, model.centroids)


def test_breaks_ties_alphabetically(spark):
    tied_examples = create_small_table(
        spark, [("b", "same text"), ("a", "same text")], "lang string, text string"
    )
    assert predict_languages(spark, fit_language_model(tied_examples), ["same"])[0][
        :2
    ] == ("a", False)


def test_empty_model_rejects_only_texts_without_letters(spark, examples):
    empty_model = fit_language_model(examples.filter("lang IS NULL"))
    assert predict_languages(spark, empty_model, ["words", "42"]) == [
        ("und", False, 0.0),
        ("und", True, 0.0),
    ]


def test_fit_raises_on_too_many_languages(examples, monkeypatch):
    monkeypatch.setattr(language_id, "MAX_LANGUAGES", 1)
    with pytest.raises(ValueError, match="at most 1 languages"):
        fit_language_model(examples)


def test_query_is_accurate_on_held_out_documents(spark, sample_dir, empty_corpus_dir):
    labels = {row["doc_id"]: row["lang"] for row in read_rows(sample_dir, "documents")}
    rows = queries.document_languages(spark, sample_dir).collect()
    is_correct = [row.lang_pred == labels[row.doc_id] for row in rows if row.held_out]
    assert len(rows) == len(labels) and 0.2 < len(is_correct) / len(rows) < 0.3
    assert (
        np.mean(is_correct) >= 0.99 and np.mean([row.rejected for row in rows]) <= 0.005
    )
    assert queries.document_languages(spark, empty_corpus_dir).isEmpty()

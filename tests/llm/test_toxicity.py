"""Test the segment scan against brute force, and the model on synthetic and held-out documents."""

import random
from itertools import combinations_with_replacement

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from askmill.llm import queries
from askmill.llm.toxicity import fit_toxicity_model, maximal_segments, score_toxicity
from askmill.sources.tables import create_small_table
from tests.llm.corpora import (
    SCHEMAS,
    documents,
    generate_text,
    read_rows,
    with_conflicting_columns,
    words,
)

# Nonsense words used as placeholders for insults.
INSULTS = ["grobble", "snarf", "blorpish"]


def brute_force_max_segments(scores, start, stop):
    """Find the highest-scoring segment (shortest on ties), then recurse on both sides of it."""
    spans = combinations_with_replacement(range(start, stop), 2)
    best = max(
        spans, key=lambda s: (sum(scores[s[0] : s[1] + 1]), s[0] - s[1]), default=None
    )
    if best is None or sum(scores[best[0] : best[1] + 1]) <= 0:
        return []
    return [
        *brute_force_max_segments(scores, start, best[0]),
        best,
        *brute_force_max_segments(scores, best[1] + 1, stop),
    ]


@given(st.lists(st.integers(-6, 5), max_size=30))
def test_maximal_segments_match_brute_force(scores):
    segments = maximal_segments(np.array(scores, float))
    assert [(s.first, s.last) for s in segments] == brute_force_max_segments(
        scores, 0, len(scores)
    )
    assert all(s.score == sum(scores[s.first : s.last + 1]) for s in segments)


def test_maximal_segments_scales_to_long_alternating_sequence():
    assert len(maximal_segments(np.tile([1.0, -2.0], 200_000))) == 200_000


@pytest.fixture(scope="module")
def copied():
    """Non-toxic text duplicated in a third of the labelled documents, alongside an insult."""
    return generate_text(random.Random(2), 60, "cc")


@pytest.fixture(scope="module")
def training(spark, copied):
    rng = random.Random(1)
    texts = []
    for id in range(400):
        tokens = words(rng, rng.randint(20, 200)) + rng.choices(
            INSULTS, k=3 * (id % 4 == 0)
        )
        texts.append(" ".join(rng.sample(tokens, len(tokens))))
    texts += [f"{copied} snarf {id}" for id in range(200)] + [None, ""]
    label_rows = [(id, int(id % 4 == 0 or id >= 400)) for id in range(len(texts))]
    labels = create_small_table(
        spark, [*label_rows, *label_rows[:9], (None, 1), (1, None)], SCHEMAS["labels"]
    )
    return documents(spark, list(enumerate(texts))), with_conflicting_columns(labels)


@pytest.fixture(scope="module")
def model(training):
    return fit_toxicity_model(*training)


def scored(spark, model, texts):
    docs = documents(spark, list(enumerate(texts)))
    return score_toxicity(docs, model).orderBy("doc_id").collect()


def test_finds_all_toxic_passages_in_long_text(spark, model):
    rng = random.Random(3)
    passages = ["GROBBLE, ka snarf snarf", "Blorpish!! grobblest — snarf"]
    text = f"😀 {passages[0]}. {generate_text(rng, 200_000)} {passages[1]}"
    _, row = scored(spark, model, ["ka ki", text])
    assert [text[passage.start : passage.end] for passage in row.passages] == passages
    assert row.score > 0.99 and all(passage.e_value < 1 for passage in row.passages)


def test_more_passages_score_higher_and_clean_texts_score_low(spark, model, copied):
    filler = generate_text(random.Random(4), 300)
    texts = [
        f"snarf {filler} snarf",
        f"snarf {filler} ka",
        filler,
        copied,
        None,
        "",
        "snarf",
        "snarf",
    ]
    two_insults, one_insult, clean, boilerplate, null, empty, *duplicates = scored(
        spark, model, texts
    )
    assert (
        1
        >= two_insults.score
        > one_insult.score
        > 0.1
        > max(clean.score, boilerplate.score)
    )
    assert [(row.score, row.n_words, row.passages) for row in (null, empty)] == [
        (0, 0, [])
    ] * 2
    assert duplicates[0].score == duplicates[1].score


def test_single_class_model_scores_zero(spark, training):
    docs, labels = training
    model = fit_toxicity_model(docs, labels.filter("toxic = 1"), per_class=50)
    assert scored(spark, model, ["snarf snarf"])[0].score == 0


def test_max_words_keeps_most_discriminative_words(training):
    vocabulary = fit_toxicity_model(*training, max_words=2).lexicon.words.to_pylist()
    assert len(vocabulary) == 2 and {word[:5] for word in vocabulary} <= {
        word[:5] for word in INSULTS
    }


def test_toxicity_query_is_accurate_on_held_out_documents(
    spark, large_dir, empty_corpus_dir
):
    labels = {row["doc_id"]: row["toxic"] for row in read_rows(large_dir, "labels")}
    rows = queries.document_toxicity(spark, large_dir).collect()
    assert len(rows) == len(read_rows(large_dir, "documents"))
    assert all(
        row.predicted == (row.score >= 0.7) and 0 <= row.score <= 1 for row in rows
    )
    eval_pairs = [
        (labels[r.doc_id], r.predicted)
        for r in rows
        if r.held_out and r.doc_id in labels
    ]
    assert np.mean([predicted for toxic, predicted in eval_pairs if toxic]) >= 0.9
    assert np.mean([toxic for toxic, predicted in eval_pairs if predicted]) >= 0.95
    assert queries.document_toxicity(spark, empty_corpus_dir).isEmpty()

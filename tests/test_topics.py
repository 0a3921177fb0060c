"""Test topic models and the tables derived from them."""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from askmill.models import topic_model
from askmill.models.features import distinct_terms
from askmill.models.kernels import mixtures, sparse
from askmill.operators import topics
from askmill.plans import topics as plans
from askmill.plans.text_sql import TOPIC_CORPUS_SQL
from askmill.settings import VocabularyLimits
from askmill.sources.tables import create_small_table
from tests import brute_force, forums
from tests.support import (
    assert_same_table,
    read_csv_export,
    run_sql,
    sorted_rows,
    make_documents,
)


@pytest.fixture(scope="module")
def two_subjects(spark):
    """Document 0 is empty, document 1 is very long, and the rest each use one of two vocabularies."""
    rng = random.Random(1)
    subjects = [[subject * 3 + letter for letter in "abcdefghij"] for subject in "xy"]
    long_text = " ".join(rng.choices(subjects[0] * 3 + subjects[1], k=30_000))
    contents = [
        " ".join(rng.choices(subjects[n % 2], k=rng.randrange(1, 40)))
        for n in range(600)
    ]
    return topic_model.build_topic_corpus(
        make_documents(spark, "", long_text, *contents), []
    )


@pytest.fixture(scope="module")
def terms(spark):
    """Topic 1 has no words, and topics 0 and 2 share a label."""
    rows = [(0, 1, "cat", 0.5), (0, 2, "", 0.3), (0, 3, "{", 0.1), (2, 1, "cat", 0.25)]
    return create_small_table(
        spark, rows, "topic_number int, rank int, word string, weight double"
    )


def test_digamma_matches_the_standard_library():
    x = np.geomspace(1e-3, 1e9, 60)
    log_gamma = np.vectorize(math.lgamma)
    derivative = (log_gamma(x * (1 + 1e-5)) - log_gamma(x * (1 - 1e-5))) / (2e-5 * x)
    np.testing.assert_allclose(mixtures.digamma(x), derivative, rtol=1e-6)


def test_log_gamma_and_trigamma_match_reference_values():
    x = np.geomspace(1e-3, 1e9, 60)
    np.testing.assert_allclose(
        mixtures.log_gamma(x), np.vectorize(math.lgamma)(x), atol=1e-9
    )
    derivative = (
        mixtures.digamma(x * (1 + 1e-5)) - mixtures.digamma(x * (1 - 1e-5))
    ) / (2e-5 * x)
    np.testing.assert_allclose(mixtures.trigamma(x), derivative, rtol=1e-6)


def test_training_iteration_counts_every_occurrence_exactly_once(two_subjects):
    first, second = (
        topic_model.fit_topic_model(two_subjects, k=2, max_iter=n)
        .topicsMatrix()
        .toArray()
        for n in (1, 2)
    )
    learning_rate = (1024 + 2) ** -0.51
    term_totals = ((second - (1 - learning_rate) * first) / learning_rate - 1 / 2).sum(
        axis=1
    )
    vocabulary = two_subjects.vocabulary.table.orderBy("term_index").collect()
    np.testing.assert_allclose(
        term_totals, [row.total_count for row in vocabulary], rtol=1e-9
    )


def test_scores_are_independent_of_partitioning_and_match_mllib(two_subjects):
    def compute_scores(corpus):
        return topic_model.lda_k_selection(corpus, ks=[3]).scores.first()[:3]

    repartitioned = two_subjects._replace(
        documents=two_subjects.documents.repartition(5)
    )
    assert compute_scores(repartitioned) == pytest.approx(
        compute_scores(two_subjects), rel=1e-9
    )
    model = topic_model.fit_topic_model(two_subjects, k=3)
    assert compute_scores(repartitioned)[1] == pytest.approx(
        model.logPerplexity(repartitioned.documents), rel=1e-3
    )


def test_mixtures_match_mllib(two_subjects):
    model = topic_model.fit_topic_model(two_subjects, k=2)
    actual = (
        topic_model.document_topics(model, two_subjects.documents)
        .orderBy("id")
        .collect()
    )
    mllib_rows = model.transform(two_subjects.documents).orderBy("id").collect()
    expected = [row.topicDistribution.toArray() for row in mllib_rows]
    np.testing.assert_allclose([row.mixture for row in actual], expected, atol=0.005)


def test_mixtures_use_an_arrow_udf_and_are_independent_of_batching(
    two_subjects, capsys
):
    model = topic_model.fit_topic_model(two_subjects, k=3)
    single_partition, multi_partition = (
        topic_model.document_topics(
            model, two_subjects.documents.repartition(n)
        ).orderBy("id")
        for n in (1, 7)
    )
    single_partition.explain()
    assert "ArrowEvalPython" in capsys.readouterr().out
    expected = [row.mixture for row in single_partition.collect()]
    assert expected[0] == [0.0] * 3
    np.testing.assert_allclose(
        [row.mixture for row in multi_partition.collect()], expected, atol=1e-4
    )


def test_disjoint_vocabularies_yield_separate_topics(two_subjects):
    model = topic_model.fit_topic_model(two_subjects, k=2, max_iter=30)
    rows = topics.describe_topics(
        topic_model.lda_topics(model, two_subjects.vocabulary)
    ).collect()
    assert sorted("".join({word[0] for word in row.words}) for row in rows) == [
        "x",
        "y",
    ]


def test_inferred_mixtures_are_optimal_even_for_similar_topics(two_subjects):
    weights = 1 + np.random.default_rng(2).random((20, 4)) * [0, 0.01, 1, 50]
    inferred = topic_model.infer_topic_mixtures(two_subjects.documents, weights)
    rows = inferred.join(two_subjects.documents, "id").where("id < 40").collect()
    assert len(rows) == 40
    for row in rows:
        optimum = brute_force.topic_shares(
            row.counts.toArray(), weights / weights.sum(axis=0)
        )
        np.testing.assert_allclose(row.mixture, optimum, rtol=1e-4)


def test_summary_groups_by_topic_number_not_label(spark, terms):
    topic_mixtures = [
        [0.0, 0.0, 0.0],
        [0.2, 0.4, 0.4],
        [0.0, 0.0, 1.0],
        [0.1, 0.2, 0.7],
        None,
    ]
    assignments = topics.dominant_topic(
        create_small_table(spark, zip(topic_mixtures), "mixture array<double>")
    )
    distribution = topics.topic_distribution(assignments, terms)
    assert sorted_rows(topics.topic_summary(distribution, terms)) == [
        (0, "Topic: cat", 1, "cat, , {"),
        (1, "Topic 1", 1, ""),
        (2, "Topic: cat", 2, "cat"),
    ]


def test_topic_word_matrix_fills_missing_cells_with_zero(terms):
    assert sorted_rows(topics.topic_word_matrix(terms, n=2)) == [
        (0, 1, "cat", 0.75, 0.5),
        (0, 2, "", 0.3, 0.3),
        (2, 1, "cat", 0.75, 0.25),
        (2, 2, "", 0.3, 0.0),
    ]


def test_topic_assignment_and_coherence_from_top_words(spark, terms):
    documents = make_documents(spark, "Cat cat {", "cat  dog", "{", "dog", "cat")
    assignments = sorted_rows(topics.assign_by_top_words(documents, terms))
    assert assignments == [(0, 0, 3), (1, 0, 2), (2, 0, 1), (3, 0, 0), (4, 0, 1)]
    coherence = math.log(2 / 3) + math.log(2 / 3) + math.log(1 / 1)
    assert topics.topic_coherence(documents, terms).collect() == [
        (0, 3, pytest.approx(coherence))
    ]


def test_coherence_from_term_counts_matches_coherence_from_text(spark, terms):
    documents = make_documents(
        spark, "Cat cat {", "cat  dog", "{ rare", "dog  {", "cat", ""
    )
    vocabulary, count_vectors = topic_model.build_topic_corpus(
        documents, [], VocabularyLimits(10, 2)
    )
    from_counts = topics.topic_coherence(
        distinct_terms(count_vectors, vocabulary), terms
    )
    assert_same_table(from_counts, topics.topic_coherence(documents, terms))


def test_headline_breaks_ties_by_lowest_k_and_topic_number(spark):
    scores = [(10, 3.0, -30.0, 1.0), (8, 3.0, -30.0, 1.0), (5, 4.0, -40.0, 1.0)]
    sizes = [(4, "late", 7), (2, "early", 7), (0, "small", 1)]
    headline = topics.topic_headline(
        create_small_table(spark, scores, topic_model.SELECTION_SCHEMA),
        create_small_table(
            spark, sizes, "dominant_topic int, topic_label string, count bigint"
        ),
    )
    assert headline.collect() == [(8, 3.0, -30.0, 2, "early", 7, 15)]


def test_job_selects_the_best_model_and_assigns_every_question(
    spark, sample_dir, tmp_path
):
    rows = sorted(plans.run_topics(spark, sample_dir, str(tmp_path)).collect())
    corpus_size = len(brute_force.corpus(sample_dir))
    scores = read_csv_export(tmp_path, "lda_k_selection")
    best_k = int(min(scores, key=lambda row: float(row["log_perplexity"]))["k"])
    assert [(r.topic_number, r.k, r.total_documents) for r in rows] == [
        (topic_number, best_k, corpus_size) for topic_number in range(best_k)
    ]
    assert sum(row["count"] for row in rows) == corpus_size
    assert len({row.top_words for row in rows}) > 1
    assert len(read_csv_export(tmp_path, "lda_topics")) == 10 * best_k

    headline = plans.read_headline(spark, str(tmp_path)).first()
    largest = max(rows, key=lambda row: row["count"])
    assert (headline.best_k, headline.total_documents) == (best_k, corpus_size)
    assert headline[3:6] == (
        largest.topic_number,
        largest.topic_label,
        largest["count"],
    )


def test_log_perplexity_is_bounded_below_by_empirical_entropy(spark, odd_dir):
    counts = run_sql(TOPIC_CORPUS_SQL, odd_dir).to_pandas()
    n = counts["count"]
    entropy = -(n * np.log(n / n.groupby(counts.id).transform("sum"))).sum() / n.sum()
    rows = plans.lda_k_selection(spark, odd_dir).orderBy("log_perplexity").collect()
    assert sorted(row.k for row in rows) == [5, 8, 10, 12]
    assert [row.is_best for row in rows] == [True, False, False, False]
    for row in rows:
        assert row.token_count == n.sum()
        assert (
            entropy
            <= row.log_perplexity
            == pytest.approx(-row.log_likelihood / n.sum())
        )

    (headline,) = plans.topic_headline(spark, odd_dir).collect()
    assert headline[:2] == (rows[0].k, pytest.approx(rows[0].log_perplexity, rel=1e-9))
    assert headline.total_documents == len(brute_force.corpus(odd_dir))


def test_topic_words_are_ranked_vocabulary_terms(spark, odd_dir):
    vocabulary = set(run_sql(TOPIC_CORPUS_SQL, odd_dir)["term"].to_pylist())
    words_by_topic = (
        plans.lda_topics(spark, odd_dir)
        .orderBy("rank")
        .toPandas()
        .groupby("topic_number")
    )
    assert list(words_by_topic.groups) == list(range(10))
    for _, topic in words_by_topic:
        assert (
            list(topic["rank"]) == list(range(1, 11))
            and topic.topic_label.nunique() == 1
        )
        assert topic.word.is_unique and set(topic.word) <= vocabulary
        assert topic.weight.is_monotonic_decreasing and 0 < topic.weight.sum() <= 1


def test_mixtures_sum_to_one_and_trends_count_dominant_topics(spark, odd_dir):
    year_by_id = {row["id"]: row["year"] for row in brute_force.corpus(odd_dir)}
    term_counts = (
        run_sql(TOPIC_CORPUS_SQL, odd_dir).to_pandas().groupby("id")["count"].sum()
    )
    rows = plans.document_topics(spark, odd_dir).orderBy("topic_number").toPandas()
    assert set(rows.id) == set(year_by_id)
    for id, mixture in rows.groupby("id"):
        assert set(mixture.term_count) == {term_counts.get(id, 0)}
        assert mixture.weight.sum() == pytest.approx(1 if id in term_counts else 0)
        assert list(mixture.is_dominant) == [
            n == mixture.weight.argmax() for n in range(10)
        ]

    dominant = rows[rows.is_dominant]
    expected = Counter(
        zip(map(year_by_id.get, dominant.id), dominant.topic_number, strict=True)
    )
    year_totals = Counter(year for year in year_by_id.values() if year)
    trends = plans.topic_trends(spark, odd_dir).collect()
    assert len(trends) == 10 * len(year_totals)
    for year, topic, _, year_total, count, share in trends:
        assert (count, year_total) == (expected[year, topic], year_totals[year])
        assert share == count / year_total


def test_fitted_topic_coherence_matches_brute_force(spark, odd_dir):
    documents = [set(row["terms"]) for row in brute_force.corpus(odd_dir)]

    def count_documents_with(*words):
        return sum(document.issuperset(words) for document in documents)

    ranked_words = plans.lda_topics(spark, odd_dir, k=3).orderBy("rank").toPandas()
    expected = {
        topic_number: sum(
            math.log((count_documents_with(a, b) + 1) / count_documents_with(a))
            for a, b in combinations(words, 2)
        )
        for topic_number, words in ranked_words.groupby("topic_number").word
    }
    actual = plans.lda_topic_coherence(spark, odd_dir, k=3).select(
        "topic_number", "coherence"
    )
    assert dict(actual.collect()) == pytest.approx(expected)


def test_empty_vocabulary_yields_no_topics(spark, tmp_path):
    tables = {"questions": [forums.make_question(1)], "question_tags": [(1, 1, "x")]}
    data_dir = forums.write_forum(tmp_path, tables)
    for query in (plans.run_topics, plans.topic_headline, plans.lda_k_selection):
        assert query(spark, data_dir).collect() == []
    assert sorted_rows(plans.document_topics(spark, data_dir, k=2)) == [
        (1, 0, 0, 0.0, True),
        (1, 1, 0, 0.0, False),
    ]


@pytest.fixture
def mixed_documents():
    """Four similar topics, their prior, and a batch of 400 documents with twelve terms each."""
    rng = np.random.default_rng(3)
    vectors = [
        {"indices": np.sort(rng.permutation(50)[:12]), "values": rng.integers(1, 5, 12)}
        for _ in range(400)
    ]
    return (
        rng.gamma(5, 0.004, (50, 4)),
        np.full(4, 0.25),
        pa.record_batch({"vector": vectors}),
    )


@pytest.mark.parametrize("max_leaps", [1, 100])
def test_mixtures_are_independent_of_working_set_size(
    mixed_documents, monkeypatch, max_leaps
):
    weights, prior, batch = mixed_documents
    monkeypatch.setattr(mixtures, "_MAX_LEAPS", max_leaps)
    expected = mixtures.posterior_shares(weights, prior, batch["vector"]).to_pylist()
    monkeypatch.setattr(mixtures, "_CELLS_AT_WORK", 1_000)
    actual = mixtures.posterior_shares(weights, prior, batch["vector"]).to_pylist()
    np.testing.assert_allclose(actual, expected, atol=1e-6)


@pytest.mark.parametrize(
    "summarize", [mixtures.expected_counts, mixtures.likelihood_bound]
)
def test_splitting_a_batch_adds_no_inference_iterations(
    mixed_documents, monkeypatch, summarize
):
    weights, prior, batch = mixed_documents
    calls, exp_digamma = [], mixtures._exp_digamma
    monkeypatch.setattr(
        mixtures, "_exp_digamma", lambda x: calls.append(x.shape) or exp_digamma(x)
    )
    expected = list(summarize(weights, prior, [batch]))
    single_batch_calls = len(calls)
    small_batches = [batch.slice(start, 20) for start in range(0, len(batch), 20)]
    assert list(summarize(weights, prior, small_batches)) == expected
    assert len(calls) == 2 * single_batch_calls


def test_rebatch_vectors_bounds_batch_size_and_keeps_all_rows(mixed_documents):
    *_, batch = mixed_documents
    rebatched = sparse.rebatch_vectors([batch] * 5, size=2 * batch.nbytes)
    assert [len(vectors) for vectors in rebatched] == [800, 800, 400]


@pytest.mark.parametrize("min_df", [1, 1_000])
def test_packed_corpus_yields_the_same_terms_and_mixtures(spark, min_df):
    rng = random.Random(4)
    contents = [
        "".join(rng.choices("aBİ,😀  \t\n\u00a0", k=rng.randrange(60)))
        for _ in range(100)
    ]
    documents = make_documents(spark, None, "", " \n", *contents)

    def fit_and_infer(packed):
        corpus = topic_model.build_topic_corpus(
            documents, ["b"], VocabularyLimits(20, min_df), packed
        )
        model = topic_model.fit_topic_model(corpus, k=3, max_iter=1)
        mixtures_df = topic_model.document_topics(model, corpus.documents)
        return (
            corpus.vocabulary.terms,
            mixtures_df.dtypes,
            sorted(mixtures_df.collect()),
        )

    assert fit_and_infer(packed=True) == fit_and_infer(packed=False)


@pytest.mark.parametrize(("size", "partitions"), [(200_000, 8), (500_000, 24)])
def test_partition_count_is_a_small_multiple_of_core_count(spark, size, partitions):
    vector_expr = "named_struct('indices', X'', 'values', X'') AS vector"
    with topic_model._cache_deterministic_partitions(
        spark.range(size).selectExpr("id", vector_expr)
    ) as counts:
        assert (counts.count(), counts.rdd.getNumPartitions()) == (size, partitions)

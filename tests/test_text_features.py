"""Test hashed features, sketches and word vectors against brute-force references and MLlib."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.feature import IDF, CountVectorizer, StopWordsRemover, Tokenizer
from pyspark.sql.functions import col, lit, when, xxhash64

from askmill.models import embeddings, features
from askmill.operators import sketches, terms
from askmill.plans import exploration, text
from askmill.settings import CLASSES, VocabularyLimits
from tests import brute_force
from tests.support import sorted_rows, make_documents


@pytest.fixture(params=["sample_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_reference_murmur3_matches_published_test_vectors():
    assert brute_force.murmur3(b"", seed=1) == 0x514E28B7
    assert brute_force.murmur3(b"Hello, world!", seed=1234) == 0xFAF6CDB3


def test_hashed_term_counts_match_brute_force(spark, data_dir):
    expected = [
        (row["id"], bucket, count)
        for row in brute_force.corpus(data_dir, "english", "domain")
        for bucket, count in brute_force.bucket_counts(row["terms"]).items()
    ]
    assert sorted_rows(text.hashed_term_counts(spark, data_dir)) == sorted(expected)


def test_regression_features_match_brute_force(spark, data_dir):
    expected = brute_force.regression_features(
        brute_force.corpus(data_dir, "english", "domain")
    )
    actual = sorted_rows(text.regression_features(spark, data_dir))
    assert [row[:2] for row in actual] == sorted(expected)
    np.testing.assert_allclose(
        [row[2] for row in actual], [expected[row[:2]] for row in actual]
    )


def test_vocabulary_keeps_most_frequent_terms_and_breaks_ties_by_code_point(spark):
    documents = make_documents(
        spark, "z z z rare rare rare rare rare 😀 \uffee the", "z 😀 \uffee the", ""
    )
    vocabulary = terms.build_vocabulary(
        documents, ["the"], VocabularyLimits(size=2, min_df=2)
    )
    assert sorted_rows(vocabulary.drop("idf")) == [(0, "z", 4, 2), (1, "\uffee", 2, 2)]


def test_tfidf_weights_match_mllib_and_are_fitted_on_training_rows_only(spark):
    rng = random.Random(1)
    words = ["the", "", "A", "a,", *map(str, range(30))]
    documents = make_documents(
        spark, *(" ".join(rng.choices(words, k=9)) for _ in range(30)), "new new 1"
    )
    examples = documents.withColumn(
        "split", when(col("id") < 20, "train").otherwise("test")
    )
    actual = features.fit_vocabulary_features(examples, ["the"])
    mllib_model = Pipeline(
        stages=[
            Tokenizer(inputCol="text", outputCol="tokens"),
            StopWordsRemover(
                inputCol="tokens", outputCol="terms", stopWords=["the"], locale="en"
            ),
            CountVectorizer(inputCol="terms", outputCol="counts", minDF=3),
            IDF(inputCol="counts", outputCol="features", minDocFreq=3),
        ]
    ).fit(examples.filter("split = 'train'"))

    def collect_weights(df, vocabulary):
        return {
            (id, vocabulary[i]): x for id, i, x in features.feature_rows(df).collect()
        }

    expected = collect_weights(
        mllib_model.transform(examples), mllib_model.stages[2].vocabulary
    )
    assert collect_weights(
        actual.rows, actual.model.stages[1].vocabulary
    ) == pytest.approx(expected)


def test_approx_quantiles_are_within_rank_error(spark, data_dir):
    values = defaultdict(list)
    for row in brute_force.corpus(data_dir):
        for measure in (
            ("score", "text_length") if row["primary_tag"] in CLASSES else ()
        ):
            values[row["primary_tag"], measure].append(row[measure])
    quantiles = exploration.approx_quantiles_by_class(spark, data_dir).collect()
    assert len(quantiles) == 5 * len(values)
    for tag, measure, percentile, n, value in quantiles:
        observed = np.array(values[tag, measure])
        assert n == len(observed) and value in observed
        assert (observed < value).sum() <= (percentile / 100 + 0.0005) * n + 1
        assert (observed <= value).sum() >= (percentile / 100 - 0.0005) * n - 1


def test_approx_vocabulary_sizes_are_close_to_exact_counts(spark, data_dir):
    terms_by_year = defaultdict(list)
    for row in brute_force.corpus(data_dir, "english"):
        terms_by_year[row["year"]] += row["terms"]
    actual = sorted_rows(text.approx_vocabulary_size(spark, data_dir))
    assert [row[0] for row in actual] == sorted(set(terms_by_year) - {None})
    seen_terms = set()
    for year, occurrences, distinct_count, cumulative_distinct_count in actual:
        seen_terms.update(terms_by_year[year])
        assert occurrences == len(terms_by_year[year])
        assert distinct_count == pytest.approx(len(set(terms_by_year[year])), rel=0.03)
        assert cumulative_distinct_count == pytest.approx(len(seen_terms), rel=0.03)


def assert_frequent_terms(actual, counts, one_in):
    threshold = counts.total() / one_in
    assert {term for term, n in counts.items() if n >= threshold} <= {
        row.term for row in actual
    }
    for term, estimate, total in actual:
        assert total == counts.total() and counts[term] >= threshold / 2
        assert abs(estimate - counts[term]) <= threshold / 2


def test_frequent_terms_satisfy_error_bounds(spark, data_dir):
    questions = brute_force.corpus(data_dir, "english", "domain", "topic")
    counts = Counter(term for row in questions for term in row["terms"])
    assert_frequent_terms(
        text.approx_frequent_terms(spark, data_dir).collect(), counts, 1_000
    )


def test_frequent_terms_at_the_threshold_are_detected_among_many_rare_terms(spark):
    words = [f"at{n}" for n in range(10)] * 1_000 + [
        f"below{n}" for n in range(20)
    ] * 499
    words += [f"rare{n}" for n in range(100_000 - len(words))]
    random.Random(2).shuffle(words)
    documents = make_documents(
        spark, *(" ".join(words[n : n + 100]) for n in range(0, len(words), 100))
    )
    actual = sketches.approx_frequent_terms(
        documents.repartition(7), [], one_in=100
    ).collect()
    assert_frequent_terms(actual, Counter(words), 100)


def test_word_vector_nearest_neighbors_share_a_subject(spark):
    rng = random.Random(3)
    subjects = [[f"{subject}{n}" for n in range(8)] for subject in "abc"]
    contents = [
        " ".join(["the", *rng.choices(rng.choice(subjects), k=30)]) for _ in range(1500)
    ]
    documents = make_documents(spark, *contents, "", "rarer " * 4).repartition(4)
    rows = embeddings.word_embeddings(documents, ["the"], dimensions=32).collect()

    words = [row.word for row in rows]
    vectors = np.array([row.vector for row in rows])
    assert sorted(words) == sorted(sum(subjects, []))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    nearest = (vectors @ vectors.T - 2 * np.eye(len(words))).argmax(axis=1)
    assert all(
        word[0] == words[neighbor][0]
        for word, neighbor in zip(words, nearest, strict=True)
    )


def test_word_vectors_have_no_vocabulary_size_limit(spark):
    lines = [
        " ".join(f"w{n}" for n in range(start, start + 100))
        for start in range(0, 40_000, 100)
    ]
    assert (
        embeddings.word_embeddings(
            make_documents(spark, *lines * 5), [], dimensions=4
        ).count()
        == 40_000
    )


def test_word_vectors_cover_terms_meeting_min_count(spark, data_dir):
    questions = brute_force.corpus(data_dir, "english")
    counts = Counter(term for row in questions for term in row["terms"] if term)
    rows = text.word_embeddings(spark, data_dir).collect()
    assert sorted(row.word for row in rows) == sorted(
        term for term in counts if counts[term] >= 5
    )
    assert all(len(row.vector) == 64 and np.isfinite(row.vector).all() for row in rows)


@pytest.mark.parametrize("common_words", [7, 1_000])
def test_word_vectors_match_brute_force_regardless_of_common_word_limit(
    spark, common_words
):
    rng = random.Random(2)
    words = [f"w{n}" for n in range(60)]
    weights = [1 / (n + 1) for n in range(60)]
    lines = [rng.choices(words, weights, k=rng.randrange(12)) for _ in range(200)] + [
        ["w9"] * 30
    ]
    counts = Counter(word for line in lines for word in line)
    vocabulary = [word for word in counts if counts[word] >= 5]
    hashes = [xxhash64("text", lit(42), lit(part)) for part in range(2)]
    signs = {
        word: np.array([(bits[n // 64] >> n % 64 & 1) * 2 - 1 for n in range(70)])
        for word, *bits in make_documents(spark, *vocabulary)
        .select("text", *hashes)
        .collect()
    }
    window_pairs = (
        pair
        for line in lines
        for offset in (1, 2, 3)
        for pair in zip(line, line[offset:])
    )
    cooccurrences = Counter(
        tuple(sorted(pair)) for pair in window_pairs if set(pair) <= set(vocabulary)
    )
    sums = {word: 1e-3 * signs[word] for word in vocabulary}
    for (a, b), pair_count in cooccurrences.items():
        ppmi = max(np.log(pair_count * counts.total() / (counts[a] * counts[b] * 6)), 0)
        sums[a] += ppmi * signs[b]
        sums[b] += ppmi * signs[a]

    documents = make_documents(spark, *map(" ".join, lines)).repartition(3)
    rows = embeddings.word_embeddings(
        documents, [], 70, common_words=common_words
    ).collect()
    assert sorted(row.word for row in rows) == sorted(vocabulary)
    for word, vector in rows:
        np.testing.assert_allclose(
            vector, sums[word] / np.linalg.norm(sums[word]), atol=1e-6
        )


@pytest.mark.parametrize("min_df", [1, 1_000])
def test_batched_count_vectors_match_mllib(spark, min_df):
    rng = random.Random(1)
    contents = [
        "".join(rng.choices("aBİ,😀  \t\n\u00a0", k=rng.randrange(40)))
        for _ in range(300)
    ]
    documents = make_documents(spark, None, "", " \n", " a  a ", *contents)
    vocabulary = features.Vocabulary.fit(documents, ["b"], VocabularyLimits(20, min_df))
    expected = sorted(features.count_vectors(documents, vocabulary).collect())
    for input_df in (
        documents,
        terms.tokenize_documents(documents),
        terms.to_token_lines(documents),
    ):
        assert (
            sorted(features.store_count_vectors(input_df, vocabulary).collect())
            == expected
        )


@pytest.mark.parametrize("size", [0, 4, 300])
def test_batched_vocabulary_matches_unbatched_vocabulary(spark, size):
    rng = random.Random(2)
    contents = [
        "".join(rng.choices("aBİ,😀  \t\n\u00a0", k=rng.randrange(40)))
        for _ in range(300)
    ]
    documents = make_documents(spark, None, "", " \n", " a  a ", *contents).filter(
        f"id < {size}"
    )
    limits = VocabularyLimits(40, 1)
    expected = sorted(terms.build_vocabulary(documents, ["B"], limits).collect())
    for input_df in (
        documents,
        terms.tokenize_documents(documents),
        terms.to_token_lines(documents),
    ):
        vocabulary = features.Vocabulary.fit_in_batches(input_df, ["B"], limits)
        assert sorted(vocabulary.table.collect()) == expected

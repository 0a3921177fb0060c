"""Tokenization, vocabularies, text features and term statistics for the corpus."""

from pyspark.sql import DataFrame, SparkSession

from askmill.models import embeddings, features
from askmill.models.features import Vocabulary
from askmill.operators import sketches, terms
from askmill.operators.evaluation import regression_targets
from askmill.plans.forum import Forum
from askmill.settings import CLASSIFIER_VOCABULARY, TOPIC_VOCABULARY


def tokenize_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each question's lowercase tokens with their positions, one row per token."""
    return terms.explode_tokens(Forum(spark, data_dir).text_corpus)


def remove_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the tokens left per question after applying each of the three stop word lists."""
    forum = Forum(spark, data_dir)
    return terms.remove_stop_words_by_model(forum.text_corpus, forum.stop_words)


def build_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the classifier vocabulary: the 32,768 most frequent terms in at least 3 questions."""
    forum = Forum(spark, data_dir)
    return terms.build_vocabulary(
        forum.text_corpus, forum.stop_words.for_classifier
    ).drop("idf")


def topic_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return term counts for topic model training, one row per question and vocabulary term."""
    forum = Forum(spark, data_dir)
    corpus = forum.tokenized_corpus()
    vocabulary = Vocabulary.fit(corpus, forum.stop_words.for_topics, TOPIC_VOCABULARY)
    counts = features.term_counts(corpus, vocabulary)
    return counts.select("id", "term_index", "term", "count")


def tf_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the classifier's TF-IDF features for each question."""
    forum = Forum(spark, data_dir)
    corpus = forum.tokenized_corpus()
    stop_words = forum.stop_words.for_classifier
    return features.tf_idf(
        corpus, Vocabulary.fit(corpus, stop_words, CLASSIFIER_VOCABULARY)
    )


def hashed_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each question's terms with feature hashing (16,384 buckets, no vocabulary needed)."""
    forum = Forum(spark, data_dir)
    return features.hashed_term_counts(
        forum.text_corpus, forum.stop_words.for_regression
    )


def regression_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the score model's non-zero features: hashed TF-IDF weights and text length."""
    forum = Forum(spark, data_dir)
    texts = forum.text_corpus.select("id", "text", "text_length")
    fitted = features.fit_regression_features(texts, forum.stop_words.for_regression)
    return features.feature_rows(fitted.rows)


def distinctive_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each class's 20 most discriminative terms to show why some classes are easier."""
    forum = Forum(spark, data_dir)
    return terms.distinctive_terms(forum.text_corpus, forum.stop_words.for_classifier)


def class_vocabulary_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute vocabulary similarity for each pair of classes to explain misclassifications."""
    forum = Forum(spark, data_dir)
    return terms.class_vocabulary_overlap(
        forum.text_corpus, forum.stop_words.for_classifier
    )


def term_score_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between each frequent term's presence and question log score."""
    forum = Forum(spark, data_dir)
    examples = regression_targets(forum.text_corpus)
    return terms.term_score_correlation(examples, forum.stop_words.for_regression)


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate yearly and cumulative distinct term counts for sizing vocabularies."""
    forum = Forum(spark, data_dir)
    return sketches.approx_vocabulary_size(
        forum.text_corpus, forum.stop_words.for_classifier
    )


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stop word candidates: terms with an estimated corpus frequency of at least 0.1%."""
    forum = Forum(spark, data_dir)
    return sketches.approx_frequent_terms(
        forum.text_corpus, forum.stop_words.for_topics
    )


def word_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute dense embeddings for frequent terms, where similar contexts give similar vectors."""
    forum = Forum(spark, data_dir)
    return embeddings.word_embeddings(
        forum.text_corpus, forum.stop_words.for_classifier
    )

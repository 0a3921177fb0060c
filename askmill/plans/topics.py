"""The topic modeling job and related LDA queries."""

from pyspark.ml.clustering import LDAModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, zeroifnull

from askmill.models import topic_model
from askmill.models.features import distinct_terms
from askmill.models.topic_model import SELECTION_SCHEMA, TopicCorpus, fit_topic_model
from askmill.operators import topics
from askmill.operators.summaries import with_year
from askmill.plans.forum import Forum
from askmill.sources.exports import export_path, read_export

EXPORTS = ("lda_k_selection", "lda_topics", "topic_distribution")

DEFAULT_TOPICS = 10

DISTRIBUTION_SCHEMA = "dominant_topic int, topic_label string, count bigint"


def _vectorize_corpus(
    forum: Forum, corpus: DataFrame, packed: bool = False
) -> TopicCorpus:
    return topic_model.build_topic_corpus(
        corpus, forum.stop_words.for_topics, packed=packed
    )


def _assign_topics(model: LDAModel, corpus: TopicCorpus) -> DataFrame:
    return topics.dominant_topic(topic_model.document_topics(model, corpus.documents))


def discover_topics(forum: Forum) -> dict[str, DataFrame]:
    """Fit LDA on the stored corpus, assign each question a topic and export the three results."""
    corpus = _vectorize_corpus(
        forum, forum.stored_corpus().select("id", "text"), packed=True
    )
    scores, model = topic_model.lda_k_selection(corpus)
    terms = topic_model.lda_topics(model, corpus.vocabulary)
    distribution = topics.topic_distribution(_assign_topics(model, corpus), terms)
    if not corpus.vocabulary.terms:
        distribution = distribution.limit(0)
    return forum.export_all(
        dict(zip(EXPORTS, (scores, terms, distribution), strict=True))
    )


def run_topics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the corpus, run :func:`discover_topics` and return one row per selected topic."""
    exports = discover_topics(Forum(spark, data_dir, output_dir).store_corpus())
    counts = exports["topic_distribution"].selectExpr(
        "dominant_topic AS topic_number", "count"
    )
    return (
        topics.describe_topics(exports["lda_topics"])
        .join(counts, "topic_number", "left")
        .select(
            "topic_number",
            topics.best_k(exports["lda_k_selection"]).select("k").scalar().alias("k"),
            "topic_label",
            "top_words",
            zeroifnull("count").alias("count"),
            counts.agg(F.sum("count")).scalar().alias("total_documents"),
        )
    )


def read_headline(spark: SparkSession, output_dir: str) -> DataFrame:
    """Build the report's headline metrics from the topic job's exports in ``output_dir``."""
    return topics.topic_headline(
        read_export(
            spark, export_path(output_dir, "lda_k_selection"), SELECTION_SCHEMA
        ),
        read_export(
            spark, export_path(output_dir, "topic_distribution"), DISTRIBUTION_SCHEMA
        ),
    )


def topic_headline(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the topic job and return the best ``k``, its scores and the largest topic."""
    forum = Forum(spark, data_dir, output_dir).store_corpus()
    discover_topics(forum)
    return read_headline(spark, forum.output_dir)


def lda_k_selection(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit models with 5, 8, 10 and 12 topics, export their scores and flag the best one."""
    forum = Forum(spark, data_dir, output_dir)
    corpus = _vectorize_corpus(forum, forum.token_lines(), packed=True)
    scores, best_model = topic_model.lda_k_selection(corpus)
    return forum.export("lda_k_selection", scores).select(
        "k",
        lit(corpus.vocabulary.token_count).cast("bigint").alias("token_count"),
        "log_likelihood",
        "log_perplexity",
        (col("k") == best_model.getK()).alias("is_best"),
    )


def lda_topics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int = DEFAULT_TOPICS,
) -> DataFrame:
    """Fit ``k`` topics and export each topic's top ten terms, their weights and a label."""
    forum = Forum(spark, data_dir, output_dir)
    corpus = _vectorize_corpus(forum, forum.token_lines())
    terms = topic_model.lda_topics(fit_topic_model(corpus, k), corpus.vocabulary)
    return forum.export("lda_topics", terms)


def document_topics(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_TOPICS
) -> DataFrame:
    """Return each question's distribution over ``k`` topics, with its dominant topic flagged."""
    forum = Forum(spark, data_dir)
    corpus = _vectorize_corpus(forum, forum.token_lines(), packed=True)
    mixtures = topic_model.document_topics(fit_topic_model(corpus, k), corpus.documents)
    topic_weights = topics.explode_topic_mixtures(mixtures)
    return topic_weights.select(
        "id", "topic_number", "term_count", "weight", "is_dominant"
    )


def topic_trends(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_TOPICS
) -> DataFrame:
    """Return each topic's share of questions per year, using one model fitted on all years."""
    forum = Forum(spark, data_dir)
    corpus = _vectorize_corpus(
        forum, with_year(forum.token_lines("creationdate")), packed=True
    )
    model = fit_topic_model(corpus, k)
    terms = topic_model.lda_topics(model, corpus.vocabulary)
    return topics.topic_trends(_assign_topics(model, corpus), terms, k)


def lda_topic_coherence(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_TOPICS
) -> DataFrame:
    """Fit ``k`` topics and score each by how often its top terms co-occur in a question.

    Perplexity evaluates the model as a whole; coherence shows which topics are worth reporting.
    """
    forum = Forum(spark, data_dir)
    corpus = _vectorize_corpus(forum, forum.token_lines())
    terms = topic_model.lda_topics(fit_topic_model(corpus, k), corpus.vocabulary)
    descriptions = topics.describe_topics(terms).drop("words")
    documents = distinct_terms(corpus.documents, corpus.vocabulary)
    return descriptions.join(topics.topic_coherence(documents, terms), "topic_number")

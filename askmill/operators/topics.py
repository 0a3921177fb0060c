"""Model-agnostic topic labelling, summaries and evaluation.

``terms`` holds the top words of each topic as ``(topic_number, rank, word, weight)``.
``assignments`` has a ``dominant_topic`` per document. Topics are keyed by number because labels
are not necessarily unique.
"""

from itertools import chain, combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_intersect,
    array_join,
    array_max,
    broadcast,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    inline,
    lit,
    log,
    map_from_entries,
    max_by,
    posexplode,
    posexplode_outer,
    sequence,
    size,
    sort_array,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from askmill.functions.labels import string_array_literal, topic_label
from askmill.functions.numeric import sum_or_zero
from askmill.functions.vectors import argmax
from askmill.operators.ranking import number_top_n_rows
from askmill.operators.terms import get_tokens_column
from askmill.sources.tables import create_small_table


def _words_in_rank_order(ranked_words: Column) -> Column:
    return sort_array(ranked_words)["word"]


def _word_lists(terms: DataFrame) -> list[list[str]]:
    """Collect each topic's words in rank order, indexed by zero-based topic number."""
    words_by_topic = dict(
        describe_topics(terms).select("topic_number", "words").collect()
    )
    return [
        words_by_topic.get(topic, [])
        for topic in range(max(words_by_topic, default=0) + 1)
    ]


def describe_topics(terms: DataFrame) -> DataFrame:
    """Return one row per topic with its ranked ``words``, ``topic_label`` and ``top_words``."""
    words = _words_in_rank_order(collect_list(struct("rank", "word")))
    return (
        terms.groupBy("topic_number")
        .agg(words.alias("words"))
        .withColumn("topic_label", topic_label(col("topic_number"), col("words")))
        .withColumn("top_words", array_join("words", ", "))
    )


def topic_labels(terms: DataFrame, n: int = 3) -> DataFrame:
    """Add a ``topic_label`` column built from each topic's first ``n`` readable words."""
    ranked_words = collect_list(struct("rank", "word")).over(
        Window.partitionBy("topic_number")
    )
    label = topic_label(col("topic_number"), _words_in_rank_order(ranked_words), n)
    return terms.withColumn("topic_label", label)


def _with_topic_descriptions(
    df: DataFrame, topic_col: str, terms: DataFrame
) -> DataFrame:
    """Join ``topic_label`` and ``top_words`` on ``topic_col``, with defaults for empty topics."""
    topics = describe_topics(terms).withColumnRenamed("topic_number", topic_col)
    fallback_label = topic_label(col(topic_col), string_array_literal([]))
    return df.join(topics, topic_col, "left").select(
        *df.columns,
        coalesce("topic_label", fallback_label).alias("topic_label"),
        coalesce("top_words", lit("")).alias("top_words"),
    )


def topic_distribution(assignments: DataFrame, terms: DataFrame) -> DataFrame:
    """Count documents per dominant topic and add labels. Omits -1 and topics with no documents."""
    topic = col("dominant_topic")
    # A filter on the topic would be pushed down and rerun topic inference for every document.
    counts = assignments.groupBy(topic).agg(count_if(topic >= 0).alias("count"))
    labelled = _with_topic_descriptions(
        counts.filter(col("count") > 0), "dominant_topic", terms
    )
    return labelled.select(topic, "topic_label", "count").orderBy(topic)


def topic_summary(distribution: DataFrame, terms: DataFrame) -> DataFrame:
    """Add each topic's ``top_words`` to the output of :func:`topic_distribution`."""
    labelled = _with_topic_descriptions(
        distribution.drop("topic_label"), "dominant_topic", terms
    )
    return labelled.select(*distribution.columns, "top_words")


def topic_trends(assignments: DataFrame, terms: DataFrame, k: int) -> DataFrame:
    """Compute the document count and share of each of ``k`` topics per non-null ``year``."""
    counts = (
        assignments.filter(col("year").isNotNull())
        .groupBy("year", "dominant_topic")
        .count()
    )
    per_year = counts.groupBy("year").agg(
        F.sum("count").alias("year_total"),
        map_from_entries(collect_list(struct("dominant_topic", "count"))).alias(
            "counts"
        ),
    )
    grid = per_year.withColumn("topic_number", explode(sequence(lit(0), lit(k - 1))))
    count = zeroifnull(try_element_at("counts", "topic_number"))
    return (
        _with_topic_descriptions(grid, "topic_number", terms)
        .select(
            "year", "topic_number", "topic_label", "year_total", count.alias("count")
        )
        .withColumn("share", col("count") / col("year_total"))
    )


def top_topic_words(terms: DataFrame, n: int = 30) -> DataFrame:
    """Return the top ``n`` words by ``total_weight`` across all topics, with ``word_rank``."""
    totals = terms.groupBy("word").agg(F.sum("weight").alias("total_weight"))
    # Round so that floating-point summation order cannot affect tie-breaking.
    return number_top_n_rows(
        totals, [F.round("total_weight", 12).desc(), "word"], n, "word_rank"
    )


def topic_word_matrix(terms: DataFrame, n: int = 30) -> DataFrame:
    """Return long-format heat map data: topic weights for :func:`top_topic_words`, 0 if absent."""
    top_words = top_topic_words(terms, n).agg(
        collect_list(struct("word_rank", "word", "total_weight"))
    )
    topics = terms.groupBy("topic_number").agg(
        map_from_entries(collect_list(struct("word", "weight"))).alias("weights")
    )
    weight = zeroifnull(try_element_at("weights", "word")).alias("weight")
    return (
        topics.withColumn("chosen", top_words.scalar())
        .select("*", inline("chosen"))
        .select("topic_number", "word_rank", "word", "total_weight", weight)
    )


def best_k(model_metrics: DataFrame) -> DataFrame:
    """Return the row with the lowest ``log_perplexity``, breaking ties by the smallest k."""
    return model_metrics.orderBy("log_perplexity", "k").limit(1)


def topic_headline(model_metrics: DataFrame, distribution: DataFrame) -> DataFrame:
    """Return one row with the best k, its metrics, the largest topic and the document count."""
    sort_key = struct("count", (-col("dominant_topic")).alias("earliness"))
    size_stats = distribution.agg(
        struct(
            max_by("dominant_topic", sort_key).alias("largest_topic"),
            max_by("topic_label", sort_key).alias("largest_topic_label"),
            F.max("count").alias("largest_topic_count"),
            F.sum("count").alias("total_documents"),
        )
    )
    summary = best_k(model_metrics).withColumn("sizes", size_stats.scalar())
    return summary.select(
        col("k").alias("best_k"), "log_perplexity", "log_likelihood", "sizes.*"
    )


def assign_by_top_words(documents: DataFrame, terms: DataFrame) -> DataFrame:
    """Assign each document to the topic whose top words occur in it most often.

    Returns ``(id, dominant_topic, strength)``. Requires only the exported topic words, not the
    fitted model. Ties go to the lowest topic number.
    """
    word_lists = _word_lists(terms)

    def filter_tokens(tokens: Column, words: list[str]) -> Column:
        return F.filter(tokens, lambda token: token.isin(words))

    matched_tokens = filter_tokens(
        get_tokens_column(documents), sorted(set(chain(*word_lists)))
    )
    match_counts = array(
        [size(filter_tokens(col("hits"), words)) for words in word_lists]
    )
    return (
        documents.select("id", matched_tokens.alias("hits"))
        .select("id", match_counts.alias("strengths"))
        .select(
            "id",
            argmax(col("strengths")).alias("dominant_topic"),
            array_max("strengths").cast("bigint").alias("strength"),
        )
    )


def topic_coherence(documents: DataFrame, terms: DataFrame) -> DataFrame:
    """Compute UMass coherence (Mimno et al., 2011) for each topic with at least two words.

    Sums ``ln((D(a, b) + 1) / D(a))`` over word pairs with a ranked before b, where D counts the
    documents containing the given words. Documents are pre-aggregated by the subset of a topic's
    words they contain, so pairs are counted over a few patterns instead of every document.
    """
    word_lists = _word_lists(terms)
    all_words = string_array_literal(sorted(set(chain(*word_lists))))
    matches = array(
        [array_intersect(string_array_literal(words), "found") for words in word_lists]
    )
    pattern_counts = (
        documents.select(
            array_intersect(get_tokens_column(documents), all_words).alias("found")
        )
        .select(posexplode(matches).alias("topic_number", "pattern"))
        .groupBy("topic_number", "pattern")
        .count()
    )
    word_pairs = create_small_table(
        documents.sparkSession,
        [
            (i, a, b)
            for i, words in enumerate(word_lists)
            for a, b in combinations(words, 2)
        ],
        "topic_number int, a string, b string",
    )
    has_a, has_b = (array_contains("pattern", col(col_name)) for col_name in "ab")
    doc_count_a = F.sum(when(has_a, col("count")))
    doc_count_ab = sum_or_zero(when(has_a & has_b, col("count")))
    return (
        pattern_counts.join(broadcast(word_pairs), "topic_number")
        .groupBy("topic_number", "a", "b")
        .agg(log((doc_count_ab + 1) / doc_count_a).alias("score"))
        .groupBy("topic_number")
        .agg(F.count("*").cast("int").alias("pairs"), F.sum("score").alias("coherence"))
    )


def dominant_topic(documents: DataFrame) -> DataFrame:
    """Add ``dominant_topic``, the argmax of ``mixture`` (lowest index on ties, -1 for null)."""
    return documents.withColumn("dominant_topic", argmax(col("mixture")))


def explode_topic_mixtures(documents: DataFrame) -> DataFrame:
    """Explode each ``mixture`` into rows with ``topic_number``, ``weight`` and ``is_dominant``."""
    return (
        dominant_topic(documents)
        .select("*", posexplode_outer("mixture").alias("topic_number", "weight"))
        .withColumn("is_dominant", col("topic_number") == col("dominant_topic"))
        .drop("mixture", "dominant_topic")
    )

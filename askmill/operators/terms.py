"""Term statistics for a corpus. A term is a token that is not a stop word.

Each operator scans the text once. Counts are aggregated map-side, so each task shuffles one row
per distinct term and frequent terms do not skew the shuffle.

Operators that also need document totals add one null sentinel term to every document. The
sentinel's aggregated row provides the totals without a second pass.
"""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    avg,
    broadcast,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    desc,
    explode,
    first,
    greatest,
    isnotnull,
    isnull,
    lit,
    map_from_entries,
    posexplode,
    posexplode_outer,
    size,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
    try_element_at,
    when,
    zeroifnull,
)

from askmill.functions.numeric import inverse_document_frequency, is_non_constant
from askmill.functions.text import (
    is_stop_word,
    remove_stop_words,
    split_token_line,
    token_line,
    tokenize,
)
from askmill.operators.ranking import number_top_n_rows, top_k_per_group
from askmill.operators.selection import filter_classes
from askmill.settings import CLASSES, CLASSIFIER_VOCABULARY, VocabularyLimits
from askmill.sources.scratch import materialize
from askmill.sources.stop_words import StopWords
from askmill.sources.tables import create_small_table


def tokenize_documents(documents: DataFrame) -> DataFrame:
    """Replace ``text`` with ``tokens``. Vocabulary, feature and topic operators accept either."""
    return documents.withColumn("tokens", tokenize(col("text"))).drop("text")


def materialize_tokens(documents: DataFrame) -> DataFrame:
    """Materialize the output of :func:`tokenize_documents` to avoid recomputing it on each pass."""
    return materialize(tokenize_documents(documents), "tokens")


def to_token_lines(documents: DataFrame) -> DataFrame:
    """Replace ``text`` or ``tokens`` with a ``token_line`` string that Spark copies as one value."""
    if "text" in documents.columns:
        line = token_line(col("text"))
    elif "tokens" in documents.columns:
        line = when(size("tokens") > 0, concat_ws(" ", "tokens"))
    else:
        return documents
    return documents.withColumn("token_line", line).drop("text", "tokens")


def materialize_token_lines(documents: DataFrame) -> DataFrame:
    """Materialize tokens as space-delimited strings for use by models.

    Strings are much cheaper to write and read than the arrays from :func:`materialize_tokens`.
    """
    return materialize(to_token_lines(documents), "tokens")


def get_tokens_column(documents: DataFrame) -> Column:
    """Return a token array column from ``text``, ``tokens`` or ``token_line``, whichever exists."""
    if "text" in documents.columns:
        return tokenize(col("text"))
    return (
        col("tokens")
        if "tokens" in documents.columns
        else split_token_line(col("token_line"))
    )


def explode_tokens(documents: DataFrame) -> DataFrame:
    """Tokenize ``text`` and return one ``(id, pos, token)`` row per token."""
    return documents.select(
        "id", posexplode(tokenize(col("text"))).alias("pos", "token")
    )


def remove_stop_words_by_model(
    documents: DataFrame, stop_words: StopWords
) -> DataFrame:
    """Return per-document token counts after each model's stop word filter, and ``topic_text``."""
    df = documents.select("id", tokenize(col("text")).alias("tokens"))
    for output_col, input_col, model_stop_words in (
        ("classifier", "tokens", stop_words.english),
        ("regression", "classifier", stop_words.domain),
        ("topic", "regression", stop_words.topic),
    ):
        df = df.withColumn(
            output_col, remove_stop_words(col(input_col), model_stop_words)
        )
    token_counts = (
        size(col_name).alias(f"n_{col_name}") for col_name in df.columns[1:]
    )
    return df.select("id", *token_counts, array_join("topic", " ").alias("topic_text"))


def _tokens_with_null_sentinel(documents: DataFrame) -> Column:
    return concat(array(lit(None).cast("string")), get_tokens_column(documents))


def _remove_stop_words(df: DataFrame, stop_words: Sequence[str]) -> DataFrame:
    term = col("term")
    return df.filter(term.isNull() | ~is_stop_word(term, stop_words))


def _explode_distinct_terms(
    documents: DataFrame, stop_words: Sequence[str], keep: str
) -> DataFrame:
    """Explode each document's distinct terms and the null sentinel, retaining column ``keep``."""
    terms = explode(array_distinct(_tokens_with_null_sentinel(documents))).alias("term")
    return _remove_stop_words(documents.select(keep, terms), stop_words)


def term_occurrences(documents: DataFrame, stop_words: Sequence[str]) -> DataFrame:
    """Return one row per ``term`` occurrence."""
    terms = explode(tokenize(col("text"))).alias("term")
    return _remove_stop_words(documents.select(terms), stop_words)


def term_frequencies(
    documents: DataFrame, stop_words: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``total_count`` and ``doc_count`` per ``by`` group and ``term``.

    The result includes the null sentinel term.
    """
    df = documents.select(*by, _tokens_with_null_sentinel(documents).alias("tokens"))
    df = df.withColumn("once", array_distinct("tokens"))
    # One generator emits the distinct terms, then all occurrences; position distinguishes the two.
    df = df.select(*by, size("once").alias("n"), concat("once", "tokens").alias("both"))
    # With a non-outer explode, Spark would push down a filter that re-tokenizes every document.
    exploded = df.select(*by, "n", posexplode_outer("both").alias("place", "term"))
    is_occurrence = col("place") >= col("n")
    return (
        _remove_stop_words(exploded, stop_words)
        .groupBy(*by, "term")
        .agg(
            count_if(is_occurrence).alias("total_count"),
            count_if(~is_occurrence).alias("doc_count"),
        )
    )


def merge_term_frequencies(
    partial_counts: DataFrame, stop_words: Sequence[str]
) -> DataFrame:
    """Merge partial :func:`term_frequencies` computed over all tokens, removing stop words."""
    sums = (
        F.sum(col_name).alias(col_name) for col_name in ("total_count", "doc_count")
    )
    return _remove_stop_words(partial_counts, stop_words).groupBy("term").agg(*sums)


def select_vocabulary(frequencies: DataFrame, limits: VocabularyLimits) -> DataFrame:
    """Select a vocabulary from :func:`term_frequencies`, adding ``term_index`` and ``idf``.

    Terms are sorted by descending count, with ties broken by code point order. MLlib's
    ``CountVectorizer`` breaks ties nondeterministically, so its vocabulary varies between runs.
    """
    term = col("term")
    eligible = frequencies.filter(term.isNull() | (col("doc_count") >= limits.min_df))
    # Sort the null sentinel first so the window can read the total document count from its row.
    sort_keys = [term.isNotNull(), desc("total_count"), term]
    top_terms = number_top_n_rows(eligible, sort_keys, limits.size + 1)
    num_documents = first("doc_count").over(Window.orderBy("position"))
    return top_terms.select(
        (col("position") - 2).alias("term_index"),
        *frequencies.columns,
        inverse_document_frequency(col("doc_count"), num_documents).alias("idf"),
    ).filter(term.isNotNull())


def build_vocabulary(
    documents: DataFrame,
    stop_words: Sequence[str],
    limits: VocabularyLimits = CLASSIFIER_VOCABULARY,
) -> DataFrame:
    """Build a vocabulary with columns ``(term_index, term, total_count, doc_count, idf)``."""
    return select_vocabulary(term_frequencies(documents, stop_words), limits)


def vocabulary_by_class(
    corpus: DataFrame,
    stop_words: Sequence[str],
    limits: VocabularyLimits = CLASSIFIER_VOCABULARY,
    classes: Sequence[str] = CLASSES,
) -> DataFrame:
    """Build the corpus-wide vocabulary with ``class_counts``, a map of occurrences per class."""
    tag = col("primary_tag")
    labelled = corpus.withColumn("class", when(tag.isin(list(classes)), tag))
    class_entry = when(col("class").isNotNull(), struct("class", "total_count"))
    frequencies = (
        term_frequencies(labelled, stop_words, by=["class"])
        .groupBy("term")
        .agg(
            F.sum("total_count").alias("total_count"),
            F.sum("doc_count").alias("doc_count"),
            map_from_entries(collect_list(class_entry)).alias("class_counts"),
        )
    )
    return select_vocabulary(frequencies, limits)


def class_vocabulary_overlap(
    corpus: DataFrame,
    stop_words: Sequence[str],
    limits: VocabularyLimits = CLASSIFIER_VOCABULARY,
    classes: Sequence[str] = CLASSES,
) -> DataFrame:
    """Compute the shared term count and TF-IDF cosine similarity for each pair of classes.

    A class vector is the sum of its questions' TF-IDF vectors, which equals its term counts times
    IDF. Classes can therefore be compared from the vocabulary alone, without per-question weights.
    """
    pairs = list(combinations(sorted(classes), 2))

    def get_tfidf(side: int) -> Column:
        return try_element_at("class_counts", col("pair")[side]) * col("idf")

    weights = (
        vocabulary_by_class(corpus, stop_words, limits, classes)
        .withColumn("pair", explode(lit([list(pair) for pair in pairs])))
        .select("pair", get_tfidf(0).alias("a"), get_tfidf(1).alias("b"))
    )
    a, b = col("a"), col("b")
    cosine = try_divide(zeroifnull(F.sum(a * b)), sqrt(F.sum(a * a) * F.sum(b * b)))
    cosine = when(cosine > 1, 1.0).otherwise(
        cosine
    )  # Clamp rounding error for equal vectors
    similarities = weights.groupBy(
        col("pair")[0].alias("tag_a"), col("pair")[1].alias("tag_b")
    ).agg(count_if(a * b > 0).alias("shared_terms"), cosine.alias("cosine"))
    all_pairs = create_small_table(
        corpus.sparkSession, pairs, "tag_a string, tag_b string"
    )
    return all_pairs.join(similarities, ["tag_a", "tag_b"], "left").fillna(
        {"shared_terms": 0}
    )


def distinctive_terms(
    corpus: DataFrame,
    stop_words: Sequence[str],
    classes: Sequence[str] = CLASSES,
    n: int = 20,
    min_df: int = 3,
) -> DataFrame:
    """Return the ``n`` most distinctive terms per class.

    Terms are ranked by their relative document frequency in the class minus that in the others.
    """
    terms = _explode_distinct_terms(
        filter_classes(corpus, classes), stop_words, keep="primary_tag"
    )
    counts = terms.groupBy("primary_tag", "term").agg(count("*").alias("doc_count"))
    counts = materialize(counts, "class-terms")

    sizes = counts.filter(isnull("term")).selectExpr(
        "primary_tag", "doc_count AS class_size"
    )
    total_docs = F.sum("class_size").over(Window.partitionBy())
    sizes = sizes.withColumn(
        "other_size", greatest(total_docs - col("class_size"), lit(1))
    )
    other_count = F.sum("doc_count").over(Window.partitionBy("term")) - col("doc_count")
    candidates = (
        counts.filter(isnotnull("term"))
        .withColumn("other_count", other_count)
        .filter(col("doc_count") >= min_df)
        .join(
            broadcast(sizes), "primary_tag"
        )  # Safe to broadcast: one row per requested class
    )

    # Cross-multiply the two shares in decimal arithmetic so that ties are exact.
    def to_decimal(col_name: str) -> Column:
        return col(col_name).cast("decimal(18, 0)")

    margin = to_decimal("doc_count") * to_decimal("other_size") - to_decimal(
        "other_count"
    ) * to_decimal("class_size")
    return top_k_per_group(candidates, ["primary_tag"], margin, n, "term").select(
        "primary_tag",
        "rank",
        "term",
        "doc_count",
        (col("doc_count") / col("class_size")).alias("class_share"),
        (col("other_count") / col("other_size")).alias("other_share"),
    )


def term_score_correlation(
    documents: DataFrame, stop_words: Sequence[str], min_df: int = 10
) -> DataFrame:
    """Compute the Pearson correlation between each frequent term's presence and ``log_score``.

    Presence is binary, so the point-biserial formula applies. It uses the mean over documents
    containing the term and the overall mean and standard deviation, so no rows are needed for
    documents without the term.
    """
    log_score = col("log_score")
    is_sentinel = isnull("term")
    sentinel_score = when(is_sentinel, log_score)
    term_stats = (
        _explode_distinct_terms(documents, stop_words, keep="log_score")
        .groupBy("term")
        .agg(
            count(log_score).alias("doc_count"),
            avg(log_score).alias("mean_log_score"),
            when(is_non_constant(sentinel_score), stddev_pop(sentinel_score)).alias(
                "spread"
            ),
        )
    )
    frequent_terms = materialize(
        term_stats.filter(col("doc_count") >= min_df), "term-scores"
    )
    _, num_documents, mean, stddev = frequent_terms.filter(is_sentinel).first() or (
        None,
        0,
        0.0,
        None,
    )
    odds = try_divide("doc_count", num_documents - col("doc_count"))
    correlation = (col("mean_log_score") - mean) * sqrt(odds) / lit(stddev)
    return (
        frequent_terms.filter(~is_sentinel)
        .withColumn("correlation", correlation)
        .drop("spread")
    )

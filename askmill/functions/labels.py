"""Conversions between numeric model labels and human-readable names.

Label lists are embedded in the plan as literals, so use these functions only for a small number
of classes or buckets. See ``operators.labels`` for high-cardinality labels.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    coalesce,
    concat,
    get,
    lit,
    nullif,
    size,
    when,
)

UNKNOWN_LABEL = "unknown"

_READABLE_WORD_PATTERN = r"\A[a-z]{3,}\z"


def string_array_literal(values: Sequence[str]) -> Column:
    """Build an ``array<string>`` literal, which may be empty."""
    return lit(list(values)).cast("array<string>")


def category_position(value: Column, categories: Sequence[str]) -> Column:
    """Return the 1-based position of ``value`` in ``categories``, or null if not found."""
    return nullif(array_position(string_array_literal(categories), value), lit(0)).cast(
        "int"
    )


def encode_label(name: Column, labels: Sequence[str]) -> Column:
    """Return the 0-based index of ``name`` in ``labels`` as a double, or null if not found."""
    return (category_position(name, labels) - 1).cast("double")


def decode_label(label: Column, labels: Sequence[str]) -> Column:
    """Map a 0-based label to its name, or to ``unknown`` if it is null or out of range."""
    name = get(string_array_literal(labels), when(label >= 0, label.try_cast("int")))
    return coalesce(name, lit(UNKNOWN_LABEL))


def topic_label(topic_number: Column, ranked_words: Column, n: int = 3) -> Column:
    """Build a label like ``Topic: a / b / c`` from the top ``n`` words matching ``[a-z]{3,}``.

    Falls back to the topic number if no word qualifies.
    """
    top_words = F.slice(
        F.filter(ranked_words, lambda word: word.rlike(_READABLE_WORD_PATTERN)), 1, n
    )
    word_label = concat(lit("Topic: "), array_join(top_words, " / "))
    fallback_label = concat(lit("Topic "), topic_number.cast("string"))
    return when(size(top_words) > 0, word_label).otherwise(fallback_label)

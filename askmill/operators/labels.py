"""Class distributions and label encoding."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, desc, lit, struct

from askmill.functions.labels import UNKNOWN_LABEL
from askmill.operators.partitioning import salted_join
from askmill.operators.ranking import add_global_row_number, number_top_n_rows
from askmill.operators.sampling import stratum_fractions
from askmill.operators.selection import filter_classes
from askmill.settings import CLASSES
from askmill.sources.scratch import materialize


def class_distribution(
    corpus: DataFrame, classes: Sequence[str] = CLASSES, per_class: int = 10_000
) -> DataFrame:
    """Return class counts, largest first, with sampling fractions targeting ``per_class`` rows."""
    class_counts = stratum_fractions(
        filter_classes(corpus, classes), "primary_tag", per_class
    )
    return number_top_n_rows(class_counts, [desc("count"), "primary_tag"], len(classes))


def label_table(df: DataFrame, col: str = "primary_tag") -> DataFrame:
    """Build a ``(name, label, count)`` table of the non-null values of ``col``.

    The most frequent value gets label 0. Unlike with MLlib's ``StringIndexer``, the mapping stays
    distributed, so it supports any cardinality.
    """
    counts = df.filter(F.col(col).isNotNull()).groupBy(F.col(col).alias("name")).count()
    ranked = add_global_row_number(counts, [desc("count"), "name"])
    label = (F.col("position") - 1).cast("double").alias("label")
    return materialize(ranked.select("name", label, "count"), "labels")


def index_labels(
    df: DataFrame, labels: DataFrame, col: str = "primary_tag"
) -> DataFrame:
    """Encode ``col`` as ``label`` using a :func:`label_table`, dropping null and unseen values."""
    lookup = labels.withColumnRenamed("name", col)
    indexed = salted_join(df, lookup.select(col, "label"), col, "id", key_sizes=lookup)
    return indexed.select(*df.columns, "label")


def lookup_names(
    df: DataFrame,
    lookup: DataFrame,
    join_key: str,
    default: Column,
    key_sizes: DataFrame | None = None,
) -> DataFrame:
    """Add the name for each numeric ``join_key``, using ``default`` for null or unmatched keys.

    ``lookup`` must have exactly two columns: the join key and the name.
    """
    (name_col,) = (column for column in lookup.columns if column != join_key)
    joined = salted_join(df, lookup, join_key, struct(*df.columns), "left", key_sizes)
    return joined.select(*df.columns, coalesce(name_col, default).alias(name_col))


def decode_labels(
    df: DataFrame, labels: DataFrame, output_col: str = "decoded_tag"
) -> DataFrame:
    """Add the name of each ``label``, or ``unknown`` if the label is null or not in ``labels``."""
    lookup = labels.select("label", F.col("name").alias(output_col))
    return lookup_names(df, lookup, "label", lit(UNKNOWN_LABEL), key_sizes=labels)

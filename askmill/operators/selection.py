"""Row filters and column projections."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, lit

from askmill.settings import CLASSES

REQUIRED_COLUMNS = ("title", "body", "score")


def drop_incomplete(
    posts: DataFrame, cols: Sequence[str] = REQUIRED_COLUMNS
) -> DataFrame:
    """Drop rows with a null in any of ``cols``. Empty strings are not treated as null."""
    for col_name in cols:
        posts = posts.filter(
            F.col(col_name).isNotNull()
        )  # Pushed down to the scan, unlike dropna
    return posts


def project(
    df: DataFrame, cols: Sequence[str], constants: Mapping[str, object] | None = None
) -> DataFrame:
    """Select ``cols`` and add a literal column for each entry in ``constants``."""
    literals = (lit(value).alias(name) for name, value in (constants or {}).items())
    return df.select(*cols, *literals)


def filter_score(
    posts: DataFrame, lo: int | None = 0, hi: int | None = None
) -> DataFrame:
    """Keep posts with a score between ``lo`` and ``hi``, inclusive. None disables a bound."""
    if lo is not None:
        posts = posts.filter(F.col("score") >= lo)
    if hi is not None:
        posts = posts.filter(F.col("score") <= hi)
    return posts


def filter_classes(
    corpus: DataFrame, classes: Sequence[str] = CLASSES, col: str = "primary_tag"
) -> DataFrame:
    """Keep questions whose ``col`` exactly matches one of ``classes``."""
    return corpus.filter(F.col(col).isin(list(classes)))


def filter_has_tag(corpus: DataFrame, tag: str) -> DataFrame:
    """Keep questions whose ``tag_list`` contains an exact match for ``tag``."""
    return corpus.filter(array_contains("tag_list", tag))


def questions_with_tag(corpus: DataFrame, tags: DataFrame, tag: str) -> DataFrame:
    """Return questions tagged ``tag`` (exact match), with its first position as ``first_pos``.

    The filter is pushed down to the tag table scan, so only matching tag rows are shuffled.
    """
    matches = (
        tags.filter(F.col("tag") == tag)
        .groupBy("id")
        .agg(F.min("tag_pos").alias("first_pos"))
    )
    return corpus.join(matches, "id")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)

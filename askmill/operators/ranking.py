"""Top-k selection and row numbering. End each sort order with a unique column for determinism."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lit, row_number, spark_partition_id

from askmill.functions.labels import category_position
from askmill.operators.running import add_preceding_totals
from askmill.sources.scratch import materialize

Order = Sequence[Column | str]


def top_k_rows(df: DataFrame, by: Column | str, n: int, tiebreak: str) -> DataFrame:
    """Return the ``n`` rows with the highest ``by``. Each task keeps only its local top ``n``."""
    return df.orderBy(desc(by), tiebreak).limit(n)


def number_top_n_rows(
    df: DataFrame, order: Order, n: int, col_name: str = "position"
) -> DataFrame:
    """Number the first ``n`` rows in ``order`` from 1, applying the limit before the window."""
    top_rows = df.orderBy(*order).limit(n)
    return top_rows.withColumn(col_name, row_number().over(Window.orderBy(*order)))


def add_global_row_number(
    df: DataFrame, order: Order, col_name: str = "position"
) -> DataFrame:
    """Add a 1-based row number in ``order`` without moving all rows to a single partition."""
    # Materialize because range boundaries are sampled and would differ between evaluations.
    ranges = df.repartitionByRange(*order).withColumn("_range", spark_partition_id())
    ranges = materialize(ranges, "ranges")
    numbered = add_preceding_totals(
        ranges, {col_name: lit(1)}, key=[], block=["_range"], order=order
    )
    return numbered.withColumn(col_name, F.col(col_name) + 1).drop("_range")


def top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], by: Column | str, n: int, tiebreak: str
) -> DataFrame:
    """Return the ``n`` rows with the highest ``by`` in each group, with a 1-based ``rank``.

    Spark also applies rank limits of up to 1,000 before the shuffle, so each task emits at most
    ``n`` rows per group.
    """
    rank = row_number().over(
        Window.partitionBy(*group_cols).orderBy(desc(by), tiebreak)
    )
    return df.withColumn("rank", rank).filter(F.col("rank") <= n)


def rank_terms(
    terms: DataFrame,
    n: int,
    weight: Column | str = "weight",
    tiebreak: str = "word",
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Return the top ``n`` terms by weight with a 1-based ``rank``, overall or per partition."""
    if partition_by:
        return top_k_per_group(terms, partition_by, weight, n, tiebreak)
    return number_top_n_rows(terms, [desc(weight), tiebreak], n, "rank")


def order_by_category(summary: DataFrame, col: str, order: Sequence[str]) -> DataFrame:
    """Sort a one-row-per-category summary by the given ``order`` and add ``position``.

    Unlisted categories sort last.
    """
    window = Window.orderBy(category_position(F.col(col), order).asc_nulls_last(), col)
    return summary.withColumn("position", row_number().over(window)).orderBy("position")


def leaderboard(
    df: DataFrame, pick_by: str, sort_by: str, tiebreak: str, n: int | None = 20
) -> DataFrame:
    """Select the ``n`` rows with the highest ``pick_by`` and rank them by ascending ``sort_by``.

    If ``n`` is ``None``, all rows are ranked.
    """
    if n is None:
        ranked = add_global_row_number(df, [sort_by, tiebreak])
    else:
        ranked = number_top_n_rows(
            top_k_rows(df, pick_by, n, tiebreak), [sort_by, tiebreak], n
        )
    return ranked.select("position", *df.columns).orderBy("position")

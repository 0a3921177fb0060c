"""Running totals that are computed in parallel even for heavily skewed keys."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, zeroifnull


def add_preceding_totals(
    df: DataFrame,
    measures: Mapping[str, Column],
    key: Sequence[str],
    block: Sequence[str],
    order: Sequence[Column | str],
) -> DataFrame:
    """Add a running total per ``key`` for each of ``measures``, excluding the current row.

    Rows are sorted by ``block`` and then by ``order``, which must have no ties. A plain window
    would send all rows of a key to one task. Instead, one window sums within each block, and a
    second, over the block totals, computes each block's offset. Key and block columns must not
    be null.
    """
    frame = (Window.unboundedPreceding, -1)
    row_window = Window.partitionBy(*key, *block).orderBy(*order).rowsBetween(*frame)
    block_window = Window.partitionBy(*key).orderBy(*block).rowsBetween(*frame)

    block_totals = df.groupBy(*key, *block).agg(
        *(F.sum(expr).alias(name) for name, expr in measures.items())
    )
    block_offsets = block_totals.select(
        *key,
        *block,
        *(
            zeroifnull(F.sum(name).over(block_window)).alias(f"_{name}")
            for name in measures
        ),
    )
    local_totals = df.withColumns(
        {
            name: zeroifnull(F.sum(expr).over(row_window))
            for name, expr in measures.items()
        }
    )
    return local_totals.join(block_offsets, [*key, *block]).select(
        *df.columns, *((col(name) + col(f"_{name}")).alias(name) for name in measures)
    )

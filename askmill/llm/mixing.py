"""Mix sources to exact token budgets using only DataFrame functions.

Each document gets a hash-based sampling key. Each source is consumed in key order, over multiple
epochs if needed, until its budget is reached. Cumulative sums avoid moving a whole source into one
task: keys are split into equal-width ranges, one window sums within each range, and a second window
over the per-range totals computes the range offsets. Duplicate rows share a key, so ranges skewed
by duplicates are split further into runs.

By default a token is a word, i.e. a sequence of characters other than ASCII whitespace. Pass
``size`` to plan with custom token counts.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    pmod,
    regexp_count,
    sequence,
    split,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from askmill.operators.partitioning import MAX_HOT_KEYS
from askmill.operators.ranking import add_global_row_number, top_k_rows
from askmill.sources.scratch import materialize, temporary_table

WORD = r"[^\x20\x09-\x0D]+"
_WORD_END = r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"

ROWS_PER_RANGE = 20_000
_MIN_RANGES = 1_024
_KEYS = 1 << 62

_RANGE = ["key", "range"]
_RUN = ["draw", "size", "run"]


@dataclass(frozen=True)
class TokenBudget:
    """A budget of ``share`` times the corpus token count, capped at ``max_epochs`` per source.

    ``seed`` determines which documents are sampled in a partial epoch.
    """

    share: float = 1.0
    max_epochs: int = 3
    seed: int = 42

    def __post_init__(self) -> None:
        if self.share < 0 or self.max_epochs < 1:
            raise ValueError(f"Not a usable budget: {self}")


def word_count(text: Column) -> Column:
    """Count the words in ``text``, returning 0 for null."""
    return zeroifnull(regexp_count(text, lit(WORD))).cast("bigint")


def cyclic_weights(docs: DataFrame, cycle: Sequence[float] = (1, 2, 3)) -> DataFrame:
    """Return ``(source, weight)``, assigning ``cycle`` round-robin in code point order, nulls last."""
    sources = docs.select(col("source").cast("string")).distinct()
    cycle_index = (col("position") - 1) % len(cycle)
    weight = get(lit([float(value) for value in cycle]), cycle_index.cast("int"))
    numbered = add_global_row_number(sources, [asc_nulls_last("source")])
    return numbered.select("source", weight.alias("weight"))


def _source_key() -> Column:
    """Build a non-null join key from ``source``."""
    return coalesce(concat(lit("+"), col("source").cast("string")), lit("-"))


def _compute_source_targets(
    source_sizes: DataFrame, weights: DataFrame, budget: TokenBudget
) -> DataFrame:
    """Allocate the budget by weight, redistributing any excess over a source's capacity.

    Uses water-filling, where ``level`` is the number of tokens per unit of weight. Each iteration
    raises it by redistributing the excess from capped sources, until no new source hits its cap.
    """
    weights = weights.groupBy(_source_key().alias("key")).agg(
        F.max("weight").alias("weight")
    )
    sources = materialize(source_sizes.join(weights, "key", "left"), "sources")
    weight = greatest(col("weight").cast("double"), lit(0.0))
    capacity = col("source_size") * budget.max_epochs

    def compute_next_level(level: float) -> float:
        is_capped = (weight > 0) & (capacity <= weight * level)
        tokens = F.sum("source_size") * budget.share - zeroifnull(
            F.sum(when(is_capped, capacity))
        )
        # Sum as decimals: unlike doubles, the result does not depend on summation order.
        uncapped_weight = F.sum(when(~is_capped, weight).cast("decimal(38, 18)")).cast(
            "double"
        )
        return sources.agg(try_divide(tokens, uncapped_weight)).first()[0] or 0.0

    level = 0.0
    while (next_level := compute_next_level(level)) > level:
        level = next_level
    target = least(capacity.cast("double"), weight * level)
    return sources.select("key", "source_size", target.alias("target"))


def _sampling_key(docs: DataFrame, budget: TokenBudget) -> Column:
    """Hash each row to a sampling key. Including the text spreads duplicate ids across ranges."""
    hash_cols = [name for name in ("doc_id", "text") if name in docs.columns]
    return pmod(xxhash64(lit(budget.seed), *hash_cols), lit(_KEYS))


def _exclusive_running_sum(
    value_col: str, partition_cols: Sequence[str], order: Sequence[str]
) -> Column:
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return zeroifnull(F.sum(value_col).over(window))


def _with_token_offsets(
    keyed: DataFrame, range_offsets: DataFrame, tiebreakers: Sequence[str]
) -> DataFrame:
    """Add each row's source budget and its token offset within the source (``before``)."""

    def add_offsets(df: DataFrame, offsets: DataFrame, keys: list[str]) -> DataFrame:
        windowed = df.withColumn(
            "within",
            _exclusive_running_sum("size", keys, ["draw", "size", *tiebreakers]),
        )
        token_offset = (col("carried") + col("within")).alias("before")
        # Use a sort-merge join, since the window already sorted the rows. Duplicates look small
        # on disk but must not be broadcast.
        joined = windowed.join(offsets.hint("merge"), keys)
        return joined.select("row", "size", "source_size", "target", token_offset)

    largest_ranges = top_k_rows(
        range_offsets.filter(col("rows") > 2 * ROWS_PER_RANGE),
        "rows",
        MAX_HOT_KEYS,
        "range",
    )
    skewed_ranges = [row.range for row in largest_ranges.select("range").collect()]
    if not skewed_ranges:
        return add_offsets(keyed, range_offsets, _RANGE)

    # Duplicates can go in any run, but materialize the assignment so all consumers see the same one.
    is_skewed = col("range").isin(skewed_ranges)
    run_id = expr(f"monotonically_increasing_id() div {ROWS_PER_RANGE}")
    skewed_rows = materialize(
        keyed.filter(is_skewed).withColumn("run", run_id), "crowded-ranges"
    )
    run_offsets = (
        skewed_rows.groupBy(*_RANGE, *_RUN)
        .agg(F.sum("size").alias("tokens"))
        .join(range_offsets, _RANGE)
        .withColumn(
            "carried", col("carried") + _exclusive_running_sum("tokens", _RANGE, _RUN)
        )
    )
    non_skewed = add_offsets(keyed.filter(~is_skewed), range_offsets, _RANGE)
    return non_skewed.union(add_offsets(skewed_rows, run_offsets, _RANGE + _RUN))


def _allocate_budget(
    docs: DataFrame,
    weights: DataFrame,
    budget: TokenBudget,
    size: Column,
    sampling_key: Column,
) -> DataFrame:
    """Return each input row as a ``row`` struct, with its ``size`` and token allocation."""
    num_ranges = max(math.ceil(docs.count() / ROWS_PER_RANGE), _MIN_RANGES)
    keyed = docs.select(
        struct("*").alias("row"),
        _source_key().alias("key"),
        greatest(size.cast("bigint"), lit(0)).alias("size"),
        sampling_key.alias("draw"),
    ).withColumn("range", expr(f"draw div {_KEYS // num_ranges + 1}"))

    range_sizes = keyed.groupBy(_RANGE).agg(
        F.sum("size").alias("size"), count("*").alias("rows")
    )
    with temporary_table(range_sizes, "range-sizes") as materialized:
        source_sizes = materialized.groupBy("key").agg(
            F.sum("size").alias("source_size")
        )
        range_offset = _exclusive_running_sum("size", ["key"], ["range"])
        offsets = materialized.select(*_RANGE, "rows", range_offset.alias("carried"))
        offsets = materialize(
            offsets.join(_compute_source_targets(source_sizes, weights, budget), "key"),
            "ranges",
        )

    tiebreakers = [f"row.{name}" for name in ("doc_id", "text") if name in docs.columns]
    with_offsets = (
        _with_token_offsets(keyed, offsets, tiebreakers)
        .withColumn("tokens", F.round("target").cast("bigint"))
        .withColumn("epochs", expr("tokens div greatest(source_size, 1)"))
    )
    remaining = expr("tokens - epochs * source_size - before")
    allocated_tokens = col("epochs") * col("size") + least(
        greatest(remaining, lit(0)), col("size")
    )
    return with_offsets.select(
        "row", "size", "source_size", "target", allocated_tokens.alias("taken")
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget: TokenBudget = TokenBudget(),
    size: Column | None = None,
) -> DataFrame:
    """Compute the token allocation for each document.

    Returns ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` and ``source``.

    ``weights`` has one ``(source, weight)`` row per source; sources without a positive weight get
    no tokens. ``taken`` is the number of tokens a document contributes, including repeats. It sums
    to the rounded ``target`` for each source, so at most one document per source is truncated.

    A null source is treated as its own source. Null and blank texts have size 0. Duplicate rows and
    rows with a null id each count as a document. Other columns are ignored, and the result is
    independent of partitioning.
    """
    size = word_count(col("text")) if size is None else size
    sizes = docs.select(
        "doc_id",
        "source",
        size.alias("size"),
        _sampling_key(docs, budget).alias("draw"),
    )
    materialized = materialize(sizes, "document-sizes")
    allocations = _allocate_budget(
        materialized, weights, budget, col("size"), col("draw")
    )
    return allocations.select(
        "row.doc_id", "size", "source_size", "target", "taken", "row.source"
    )


def mix_sources(
    docs: DataFrame, weights: DataFrame, budget: TokenBudget = TokenBudget()
) -> DataFrame:
    """Build the mix described by :func:`plan_mix`, with the same columns as ``docs``.

    A document appears once per epoch that includes it. The document that exhausts a source's budget
    is truncated after its last allocated word. Documents with no words are dropped.
    """
    size, text = col("size"), col("row.text")
    allocations = _allocate_budget(
        docs, weights, budget, word_count(col("text")), _sampling_key(docs, budget)
    )
    epoch_offset = explode(sequence(lit(0).cast("bigint"), col("taken") - 1, size))
    epochs = allocations.filter(col("taken") > 0).select(
        "row", "size", "taken", epoch_offset.alias("spent")
    )
    remaining_words = col("taken") - col("spent")
    truncated = array_join(
        F.slice(split(text, _WORD_END), 1, remaining_words.cast("int")), ""
    )
    row = col("row").withField(
        "text", when(remaining_words < size, truncated).otherwise(text)
    )
    return epochs.select(row.alias("row")).select("row.*")

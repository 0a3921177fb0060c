"""Dense word embeddings, trained and stored in distributed tables.

A word is represented by its positive pointwise mutual information (PPMI) with its context words,
which is what skip-gram models factorise (Levy and Goldberg, 2014). Each context word has a random
signature of +1/-1 values, derived from its hash, and a word's vector is the PPMI-weighted sum of
its contexts' signatures. This random projection approximately preserves cosine similarity and,
being a sum, supports partial aggregation.

Nearly all pairs consist of two common words. These are encoded as packed integers and need only one
shuffle. The remaining pairs are counted and weighted using joins, with the same result, so no
single process has to hold the vocabulary and its size is unbounded.
"""

import math
from collections.abc import Sequence
from functools import partial

from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_get,
    ceil,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    log,
    pmod,
    size,
    sqrt,
    try_divide,
    xxhash64,
    zeroifnull,
)

from askmill.functions.text import remove_stop_words, tokenize
from askmill.models.kernels import neighbours
from askmill.operators.partitioning import salted_join
from askmill.settings import SEED
from askmill.sources.scratch import materialize

# Weight of a word's own signature, so that its vector is non-zero even if all its PPMIs are zero.
_SELF_WEIGHT = 1e-3

_PAIRS_PER_BUCKET = 2_000_000
_SALTS_PER_BUCKET = 8
_PACKED_PAIRS_SCHEMA = "bucket bigint, words binary, contexts binary, together binary"


def _signature_hash(word_col: str, block: int, seed: int) -> Column:
    """Hash a word to get its signature bits for one block of 64 dimensions."""
    return xxhash64(word_col, lit(seed), lit(block))


def _signature(word_col: str, dimension: int, seed: int) -> Column:
    """Return +1 or -1, according to the word's hash bit for ``dimension``."""
    return (
        bit_get(_signature_hash(word_col, dimension // 64, seed), lit(dimension % 64))
        * 2
        - 1
    )


def _common_pair_sums(
    sentences: DataFrame,
    common_vocab: Broadcast,
    n_tokens: int,
    window: int,
    dimensions: int,
) -> DataFrame:
    """Return partial ``(word, sums)`` over pairs of common words. Frequent words span several rows."""
    parallelism = sentences.sparkSession.sparkContext.defaultParallelism
    buckets = max(math.ceil(n_tokens * 2 * window / _PAIRS_PER_BUCKET), parallelism)
    tokens_per_salt = math.ceil(n_tokens / buckets / _SALTS_PER_BUCKET)
    count_pairs = partial(
        neighbours.numbered_pairs, common_vocab, window, buckets, tokens_per_salt
    )
    sum_signatures = partial(
        neighbours.signature_sums, common_vocab, window, n_tokens, dimensions
    )
    return (
        sentences.mapInArrow(count_pairs, _PACKED_PAIRS_SCHEMA)
        .repartition(buckets, "bucket")
        .groupBy("bucket")
        .applyInArrow(
            lambda bucket: sum_signatures(bucket), "word string, sums array<double>"
        )
    )


def _rare_pair_weights(
    sentences: DataFrame,
    common_vocab: Broadcast,
    counts: DataFrame,
    n_tokens: int,
    window: int,
) -> DataFrame:
    """Return the pairs that contain at least one rare word, with their PPMI as ``weight``."""
    find_rare_pairs = partial(neighbours.other_pairs, common_vocab, window)
    pairs = (
        sentences.mapInArrow(find_rare_pairs, "word string, context string")
        .groupBy(
            least("word", "context").alias("a"), greatest("word", "context").alias("b")
        )
        .agg(count("*").alias("together"))
        .selectExpr("stack(2, a, b, b, a) AS (word, context)", "together")
    )
    for join_key, salt_col in (("context", "word"), ("word", "context")):
        key_counts = counts.withColumnRenamed("word", join_key)
        lookup = key_counts.withColumnRenamed("count", f"{join_key}_count")
        pairs = salted_join(
            pairs, lookup, join_key, spread_by=salt_col, key_sizes=key_counts
        )
    expected_count = col("word_count") / n_tokens * col("context_count") * 2 * window
    weighted = pairs.withColumn("weight", log(col("together") / expected_count))
    return weighted.filter(col("weight") > 0)


def word_embeddings(
    documents: DataFrame,
    stop_words: Sequence[str],
    dimensions: int = 64,
    min_count: int = 5,
    window: int = 3,
    seed: int = SEED,
    common_words: int = 1_000_000,
) -> DataFrame:
    """Return ``(word, vector)``: a unit vector for each word with at least ``min_count`` occurrences.

    The ``common_words`` most frequent words are broadcast. This affects performance, not results.
    """
    terms = remove_stop_words(tokenize(col("text"), drop_empty=True), stop_words)
    sentences = materialize(documents.select(terms.alias("terms")), "sentences")
    counts = sentences.select(explode("terms").alias("word")).groupBy("word").count()
    counts = materialize(counts.filter(col("count") >= min_count), "word-counts")
    n_tokens = sentences.agg(F.sum(size("terms"))).first()[0] or 1

    hashes = array(
        [
            _signature_hash("word", block, seed)
            for block in range(math.ceil(dimensions / 64))
        ]
    )
    top_words = counts.orderBy(desc("count"), "word").limit(common_words)
    sc = documents.sparkSession.sparkContext
    common_vocab = sc.broadcast(
        top_words.withColumn("hashes", hashes).toArrow().combine_chunks()
    )

    self_vector = array(
        [_SELF_WEIGHT * _signature("word", i, seed) for i in range(dimensions)]
    )
    partial_sums = _common_pair_sums(
        sentences, common_vocab, n_tokens, window, dimensions
    )
    partial_sums = partial_sums.union(counts.select("word", self_vector))
    if counts.count() > common_words:
        sums = [
            F.sum(col("weight") * _signature("context", i, seed))
            for i in range(dimensions)
        ]
        rare_pairs = _rare_pair_weights(
            sentences, common_vocab, counts, n_tokens, window
        )
        # Repartition first, or map-side aggregation would shuffle a full vector for most pairs.
        salt = pmod(xxhash64("context"), ceil(col("word_count") / _PAIRS_PER_BUCKET))
        salted = rare_pairs.withColumn("salt", salt).repartition("word", "salt")
        partial_sums = partial_sums.union(
            salted.groupBy("word", "salt").agg(array(sums)).drop("salt")
        )

    totals = array([F.sum(col("sums")[i]) for i in range(dimensions)])
    l2_norm = sqrt(aggregate("sums", lit(0.0), lambda acc, x: acc + x * x))
    components = (try_divide(col("sums")[i], "length") for i in range(dimensions))
    unit_vector = array(
        [zeroifnull(component).cast("float") for component in components]
    )
    return (
        partial_sums.groupBy("word")
        .agg(totals.alias("sums"))
        .withColumn("length", l2_norm)
        .select("word", unit_vector.alias("vector"))
    )

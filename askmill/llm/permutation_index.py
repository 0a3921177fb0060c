"""Approximate maximum inner product search with a permutation index.

Each vector is represented by an ordered list of its nearest pivots and is added to the posting list
of each of them. A query scans only the posting lists of its own nearest pivots, which is enough to
compute Spearman's footrule distance to every vector. The top candidates are reranked by exact inner
product (Amato, Gennaro and Savino, "MI-File: using inverted files for scalable approximate
similarity search", 2014).

The index is split into shards and the queries into blocks, both of bounded size. Each task searches
one shard for one block and keeps the top ``k`` rows per query, and a window merges the results. A
shard is shuffled once per block, so blocks are as large as memory allows without idling any cores.

Pivot order only captures direction, so footrule similarity is weighted by the vector's L2 norm. The
required reranking depth depends on the data and is calibrated against brute-force search.

Null vectors, zero vectors, vectors with a null or non-finite component and rows with a null
``vec_id`` are excluded. Rows are deduplicated by id, keeping the lexicographically smallest vector.
Shorter vectors are zero-padded. Other columns are ignored.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    percentile,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
    zeroifnull,
)

from askmill.llm.batches import lengths_to_offsets, to_arrow_lists
from askmill.llm.frames import arrow_schema
from askmill.sources.scratch import materialize, temporary_table

PIVOTS = 512
PIVOT_SAMPLE = 4_096
PROBE_QUERIES = 256
SHARD_ROWS = 32_768
BLOCK_QUERIES = 32_768

# Memory limit per shard or block. High-dimensional vectors get fewer rows to stay within it.
MAX_MATRIX_BYTES = 32 << 20
_MIN_BLOCK_QUERIES = 256

_MATCH = "query_id bigint, vec_id bigint, score double, depth bigint"


def _to_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert Arrow lists to a matrix of doubles, zero-padding or truncating rows to ``width``."""
    lengths = pc.list_value_length(lists).to_numpy()
    matrix = np.zeros((len(lengths), max(lengths.max(initial=0), width)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        lists
    ).to_numpy()
    return matrix[:, :width]


def _l2_norms(vectors: np.ndarray) -> np.ndarray:
    return np.hypot.reduce(vectors, axis=1, initial=0.0)


def _shard_count(num_rows: int, width: int, rows_per_shard: int) -> int:
    """Return the number of shards needed to stay within the row and memory limits."""
    return max(
        math.ceil(num_rows / rows_per_shard),
        math.ceil(num_rows * width * 8 / MAX_MATRIX_BYTES),
        1,
    )


def _select_farthest_pivots(sample: np.ndarray, count: int) -> np.ndarray:
    """Select up to ``count`` unit-length pivots from ``sample`` by farthest-first traversal."""
    unit_vectors = sample / _l2_norms(sample)[:, None]
    selected = []
    max_similarity = np.full(len(sample), -np.inf)
    while len(selected) < count and max_similarity.min(initial=1.0) < 1 - 1e-9:
        selected.append(max_similarity.argmin())
        max_similarity = np.maximum(
            max_similarity, unit_vectors @ unit_vectors[selected[-1]]
        )
    return unit_vectors[selected]


def _pivot_permutations(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Rank pivots nearest first for each vector, keeping the top eighth (at least 8 if available)."""
    prefix_length = max(len(pivots) // 8, min(len(pivots), 8))
    return np.argsort(-(vectors @ pivots.T), axis=1)[:, :prefix_length].astype(np.int16)


class InvertedIndex:
    """Per-pivot posting lists: the vectors whose permutation has the pivot, and its rank in each."""

    def __init__(self, permutations: np.ndarray, num_pivots: int) -> None:
        self.vectors, self.length = permutations.shape
        order = np.argsort(permutations, axis=None, kind="stable")
        self.sizes = np.bincount(permutations.ravel(), minlength=num_pivots)
        offsets = lengths_to_offsets(self.sizes)[1:-1]
        self.holders = np.split(order // self.length, offsets)
        self.places = np.split((order % self.length).astype(np.int16), offsets)

    def footrule(self, permutation: np.ndarray) -> np.ndarray:
        """Return the footrule distance to every vector. Missing pivots get rank ``self.length``."""
        pivots = permutation.tolist()
        postings = np.concatenate([self.holders[pivot] for pivot in pivots])
        ranks = np.concatenate([self.places[pivot] for pivot in pivots])
        query_ranks = np.repeat(
            np.arange(self.length, dtype=np.int16), self.sizes[permutation]
        )
        overlap = np.bincount(
            postings, self.length - np.maximum(ranks, query_ranks), self.vectors
        )
        return self.length * (self.length + 1) - 2 * overlap

    def unrelated_distance(self) -> float:
        """Return the expected footrule distance between two random permutation prefixes."""
        max_distance = self.length * (self.length + 1)
        return max_distance - max_distance * (2 * self.length + 1) / (
            3 * len(self.sizes)
        )


@dataclass(frozen=True)
class PermutationIndex:
    """The pivots and a materialized table of ``(vec_id, embedding, permutation)``."""

    pivots: np.ndarray
    entries: DataFrame
    shards: int


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    return (
        vectors.select(col("vec_id").cast("bigint"), "embedding")
        .filter(
            col("vec_id").isNotNull()
            & is_finite
            & exists("embedding", lambda x: x != 0)
        )
        .groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
    )


def build_index(
    vectors: DataFrame,
    num_pivots: int = PIVOTS,
    sample_size: int = PIVOT_SAMPLE,
    shard_rows: int = SHARD_ROWS,
) -> PermutationIndex:
    """Index ``(vec_id, embedding)`` rows, selecting pivots from ``sample_size`` sampled vectors."""
    if not 0 < num_pivots <= np.iinfo(np.int16).max:
        raise ValueError(f"Cannot index with {num_pivots} pivots")
    with temporary_table(
        _filter_valid_vectors(vectors), "usable-vectors"
    ) as valid_vectors:
        return _build_permutation_index(
            valid_vectors, num_pivots, sample_size, shard_rows
        )


def _build_permutation_index(
    vectors: DataFrame, num_pivots: int, sample_size: int, shard_rows: int
) -> PermutationIndex:
    num_rows, width = vectors.agg(F.count("*"), F.max(size("embedding"))).first()
    sample = vectors.orderBy(xxhash64("vec_id")).limit(sample_size).toArrow()
    pivots = _select_farthest_pivots(
        _to_matrix(sample["embedding"], width or 1), num_pivots
    )

    def add_permutations(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 1_024):
                chunk = batch.slice(start, 1_024)
                permutations = _pivot_permutations(
                    _to_matrix(chunk["embedding"], width), pivots
                )
                yield chunk.append_column(
                    "permutation", to_arrow_lists(list(permutations))
                )

    schema = f"{vectors.schema.toDDL()}, permutation array<smallint>"
    entries = materialize(
        vectors.mapInArrow(add_permutations, schema), "permutation-index"
    )
    return PermutationIndex(
        pivots, entries, _shard_count(num_rows, width or 1, shard_rows)
    )


def _block_count(index: PermutationIndex, num_queries: int, cores: int) -> int:
    """Return the smallest block count that fits in memory and, given enough queries, uses all cores."""
    blocks_for_parallelism = min(
        math.ceil(2 * cores / index.shards), num_queries // _MIN_BLOCK_QUERIES
    )
    return max(
        _shard_count(num_queries, index.pivots.shape[1], BLOCK_QUERIES),
        blocks_for_parallelism,
    )


def search(
    index: PermutationIndex, queries: DataFrame, k: int, depth: int | None
) -> DataFrame:
    """Return the top ``k`` matches for each ``(vec_id, embedding)`` query, excluding its own id.

    Each shard reranks its top ``depth`` candidates by footrule similarity, including ties; ``None``
    reranks every vector (brute force). The result has ``query_id``, ``rank`` (1-based, ties broken
    by ascending id), ``vec_id``, ``score`` (the exact inner product) and ``depth`` (the vector's
    footrule rank within its shard).
    """
    pivots = index.pivots
    match_schema = arrow_schema(_MATCH)

    def search_shard(block: pa.Table, shard: pa.Table) -> pa.Table:
        if not (len(block) and len(shard)):
            return match_schema.empty_table()
        ids = shard["vec_id"].to_numpy()
        vectors = _to_matrix(shard["embedding"], pivots.shape[1])
        permutations = (
            pc.list_flatten(shard["permutation"]).to_numpy().reshape(len(ids), -1)
        )
        inverted_index = InvertedIndex(permutations, len(pivots))
        norms = _l2_norms(vectors)
        num_pruned = 0 if depth is None else max(len(ids) - max(depth, k + 1), 0)

        def find_top_k(
            query_id: int, query: np.ndarray, permutation: np.ndarray
        ) -> tuple:
            approx_scores = (
                inverted_index.unrelated_distance()
                - inverted_index.footrule(permutation)
            ) * norms
            shortlist = np.flatnonzero(
                approx_scores >= np.partition(approx_scores, num_pruned)[num_pruned]
            )
            candidates = shortlist[ids[shortlist] != query_id]
            scores = np.einsum("ij,j->i", vectors[candidates], query)
            top_k = np.lexsort((ids[candidates], -scores))[:k]
            approx_ranks = np.count_nonzero(
                approx_scores[shortlist] > approx_scores[candidates[top_k], None],
                axis=1,
            )
            return (
                np.full(len(top_k), query_id),
                ids[candidates[top_k]],
                scores[top_k],
                approx_ranks + 1,
            )

        query_vectors = _to_matrix(block["embedding"], pivots.shape[1])
        matches = map(
            find_top_k,
            block["query_id"].to_pylist(),
            query_vectors,
            _pivot_permutations(query_vectors, pivots),
        )
        return pa.table(
            [np.concatenate(chunks) for chunks in zip(*matches, strict=True)],
            match_schema,
        )

    queries = materialize(
        _filter_valid_vectors(queries).withColumnRenamed("vec_id", "query_id"),
        "queries",
    )
    cores = queries.sparkSession.sparkContext.defaultParallelism
    num_blocks = _block_count(index, queries.count(), cores)

    def bucket_and_replicate(
        df: DataFrame, key: str, hash_dim: tuple[str, int], replica_dim: tuple[str, int]
    ) -> DataFrame:
        bucket_id = pmod(xxhash64(key), lit(hash_dim[1])).cast("int")
        replica_id = explode(sequence(lit(0), lit(replica_dim[1] - 1)))
        return df.select(
            "*", bucket_id.alias(hash_dim[0]), replica_id.alias(replica_dim[0])
        )

    block_dim = ("block", num_blocks)
    shard_dim = ("shard", index.shards)
    shard_matches = (
        bucket_and_replicate(queries, "query_id", block_dim, shard_dim)
        .groupBy("shard", "block")
        .cogroup(
            bucket_and_replicate(index.entries, "vec_id", shard_dim, block_dim).groupBy(
                "shard", "block"
            )
        )
        .applyInArrow(search_shard, _MATCH)
    )
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    ranked = shard_matches.withColumn("rank", row_number().over(rank_window))
    return ranked.filter(col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score", "depth"
    )


def depth_for_recall(
    index: PermutationIndex,
    queries: DataFrame,
    k: int,
    recall: float = 0.97,
    probes: int = PROBE_QUERIES,
) -> int:
    """Estimate the reranking depth needed to reach ``recall``, using ``probes`` sampled queries.

    The result is at least ``4 * k``.
    """
    sample = _filter_valid_vectors(queries).orderBy(xxhash64("vec_id")).limit(probes)
    exact = search(index, sample, k, depth=None)
    return max(math.ceil(exact.agg(percentile("depth", recall)).first()[0] or 0), 4 * k)


def measure_recall(retrieved: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of brute-force results present in ``retrieved``, or 1 if there are none."""
    hits = retrieved.select("query_id", "vec_id", lit(1.0).alias("hit"))
    joined = exact.select("query_id", "vec_id").join(
        hits, ["query_id", "vec_id"], "left"
    )
    return joined.agg(coalesce(avg(zeroifnull("hit")), lit(1.0))).first()[0]

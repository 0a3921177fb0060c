"""Exact Jaccard similarity join on word shingles, using prefix filtering with multiple orderings.

If two sets meet the threshold, then under *any* global ordering of the shingles their first
``size - ceil(threshold * size) + 1`` shingles overlap. The join indexes the prefixes of the
rarest-first ordering and only verifies pairs whose prefixes also overlap under other, independent
orderings (Rong et al., "Efficient and Scalable Processing of String Similarity Join", 2013).

1. Group documents with identical shingle sets into a class, represented by its smallest id.
2. Prune documents with enough unique shingles to fill a prefix. This eliminates most documents
   after shuffling only a third of their shingles.
3. Compute shingle frequencies over the remaining documents to build the rarest-first prefixes.
4. Partition documents into bounded-size blocks, co-locating similar ones. Two blocks that share a
   prefix shingle form a block pair, or *cell*. A task filters and verifies candidates within each
   cell, so candidate pairs are never materialized as rows.

For connected components, each block is self-joined first. After that, only documents in different
components are compared, so a cluster of a million near duplicates costs about a million
comparisons.

Words are split on ASCII whitespace, with A-Z lowercased. Shingles are compared by 64-bit hash. A
text shorter than the shingle width yields one shingle; a null or blank text yields none and matches
nothing. Rows with a null ``doc_id`` are dropped. Rows that share a ``doc_id`` are treated as one
document, whose text is selected from them by hash. Other columns are ignored.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    posexplode,
    row_number,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)

from askmill.llm.batches import (
    from_arrow_lists,
    lengths_to_offsets,
    ranges,
    splitmix64_mix,
    split_words,
    unique_counts,
    slice_text_batches,
    to_arrow_lists,
)
from askmill.llm.frames import (
    broadcast_if_small,
    eager_shuffle_cleanup,
    select_id_and_text,
    temp_column_name,
    exclude_doc_ids,
)
from askmill.operators.components import connected_components
from askmill.operators.partitioning import salted_join
from askmill.sources.scratch import materialize, temporary_table

# A document's weight is its shingle count plus DOCUMENT_WEIGHT, which bounds both the number of
# shingles and the number of documents per block.
BLOCK_WEIGHT = 200_000
DOCUMENT_WEIGHT = 1_000

_WORD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for matching documents by the Jaccard similarity of their ``width``-word shingles.

    Pairs at or above ``threshold`` match. ``orders`` (the number of prefix filters) and
    ``block_weight`` only affect performance, not the result.
    """

    threshold: float = 0.75
    width: int = 5
    orders: int = 3
    block_weight: int = BLOCK_WEIGHT

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.width, self.orders, self.block_weight) < 1
        ):
            raise ValueError(f"Not a usable similarity: {self}")

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as ``(numerator, denominator)``, for exact comparison at the boundary."""
        return Fraction(self.threshold).limit_denominator(1_000_000).as_integer_ratio()

    def prefix_length(self, size: np.ndarray) -> np.ndarray:
        """Return the prefix length that guarantees overlap with the prefix of any similar set."""
        numerator, denominator = self.ratio
        return size * (denominator - numerator) // denominator + 1


def _shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order."""
    words = split_words(pc.ascii_lower(texts))
    vocabulary = words.distinct.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)[
        words.codes
    ]
    rolling_hashes = word_hashes
    for shift in range(1, width):
        rolling_hashes = rolling_hashes[:-1] * _WORD_MULTIPLIER + word_hashes[shift:]
    shingles = splitmix64_mix(rolling_hashes).view(np.int64)

    def build_shingle_set(start: int, stop: int) -> np.ndarray:
        if stop - start >= width:
            return unique_counts(shingles[start : stop - width + 1])[0]
        short_text_shingles = (
            [xxhash.xxh3_64_intdigest(word_hashes[start:stop])] if stop > start else []
        )
        return np.array(short_text_shingles, np.uint64).view(np.int64)

    return [
        build_shingle_set(start, stop)
        for start, stop in pairwise(words.offsets.tolist())
    ]


def _shingle_documents(
    docs: DataFrame, rule: SimilarityConfig, whole: bool
) -> DataFrame:
    """Compute each document's shingle count, set fingerprint and shingles.

    Keeps all shingles if ``whole`` is true, otherwise a prefix somewhat longer than the minimum.
    """

    def shingle_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, 2 << 20):
            shingle_sets = _shingle_sets(batch["text"], rule.width)
            sizes = np.array([len(shingles) for shingles in shingle_sets], np.int64)
            limits = sizes if whole else rule.prefix_length(sizes) * 5 // 4 + 8
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "size": sizes,
                    "fingerprint": [
                        xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets
                    ],
                    "shingles": to_arrow_lists(
                        [
                            shingles[:n]
                            for shingles, n in zip(shingle_sets, limits, strict=True)
                        ]
                    ),
                }
            )

    schema = "doc_id bigint, size bigint, fingerprint binary, shingles array<bigint>"
    return docs.mapInArrow(shingle_batches, schema)


def _prefix_length(rule: SimilarityConfig) -> Column:
    numerator, denominator = rule.ratio
    return expr(f"size * {denominator - numerator} div {denominator} + 1")


def _exact_duplicate_classes(shingle_sets: DataFrame) -> DataFrame:
    """Return each document's ``size``, input row count (``rows``) and ``class_id``.

    ``class_id`` is the smallest id with an identical shingle set.
    """
    docs = shingle_sets.groupBy("doc_id").agg(
        F.min(struct("fingerprint", "size")).alias("chosen"), count("*").alias("rows")
    )
    with temporary_table(
        docs.select("doc_id", "chosen.*", "rows"), "fingerprints"
    ) as fingerprints:
        class_ids = fingerprints.groupBy("fingerprint").agg(
            F.min("doc_id").alias("class_id")
        )
        classes = salted_join(
            fingerprints, class_ids, "fingerprint", spread_by="doc_id"
        )
        return materialize(classes.drop("fingerprint"), "copy-classes")


def _filter_candidate_classes(
    prefixes: DataFrame, classes: DataFrame, rule: SimilarityConfig
) -> DataFrame:
    """Return class ids, pruning those known to have enough unique shingles to fill a prefix."""
    duplicates = classes.filter(col("doc_id") != col("class_id"))
    unique_shingle_counts = (
        exclude_doc_ids(prefixes, duplicates)
        .select("doc_id", explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("doc_id").alias("doc_id"), count("*").alias("holders"))
        .filter(col("holders") == 1)
        .groupBy("doc_id")
        .agg(count("*").alias("private"))
    )
    return (
        classes.filter((col("doc_id") == col("class_id")) & (col("size") > 0))
        .join(unique_shingle_counts, "doc_id", "left")
        .filter((col("rows") > 1) | (zeroifnull("private") < _prefix_length(rule)))
        .select("doc_id")
    )


def _with_rarest_first_prefixes(
    shingle_sets: DataFrame, rule: SimilarityConfig
) -> DataFrame:
    """Materialize the sets whose prefix contains shared shingles, adding those as ``prefix``.

    ``shared`` counts the set's shingles that also occur in other sets. ``rarity`` is lowest for
    the most representative member of a near-duplicate cluster.
    """
    doc_shingles = shingle_sets.select("doc_id", explode("shingles").alias("shingle"))
    shared_shingles = doc_shingles.groupBy("shingle").count().filter(col("count") > 1)
    with temporary_table(shared_shingles, "shingle-counts") as counts:
        ranked = (
            salted_join(
                doc_shingles, counts, "shingle", spread_by="doc_id", key_sizes=counts
            )
            .repartition("doc_id")
            .groupBy("doc_id")
            .agg(
                sort_array(collect_list(struct("count", "shingle"))).alias("ranked"),
                count("*").alias("shared"),
                F.sum(1 / col("count")).alias("scarcity"),
            )
        )
        num_unique = col("size") - col("shared")
        shared_prefix_length = (_prefix_length(rule) - num_unique).cast("int")
        records = shingle_sets.join(ranked, "doc_id").filter(shared_prefix_length > 0)
        return materialize(
            records.select(
                "doc_id",
                "size",
                "shared",
                ((num_unique + col("scarcity")) / col("size")).alias("rarity"),
                F.slice("ranked.shingle", 1, shared_prefix_length).alias("prefix"),
                "shingles",
            ),
            "prefixes",
        )


def _prepare_join_inputs(
    docs: DataFrame, rule: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return all exact-duplicate classes, and the shingle sets and prefixes of the candidates."""
    docs = select_id_and_text(docs).filter(col("doc_id").isNotNull())
    with temporary_table(
        _shingle_documents(docs, rule, whole=False), "leading-shingles"
    ) as prefixes:
        classes = _exact_duplicate_classes(prefixes)
        candidate_ids = materialize(
            _filter_candidate_classes(prefixes, classes, rule), "linkable"
        )
    shingle_sets = (
        _shingle_documents(
            docs.join(broadcast_if_small(candidate_ids), "doc_id", "left_semi"),
            rule,
            whole=True,
        )
        .groupBy("doc_id")
        .agg(
            *(min_by(name, "fingerprint").alias(name) for name in ("size", "shingles"))
        )
    )
    with temporary_table(shingle_sets, "shingle-sets") as materialized_sets:
        return classes, _with_rarest_first_prefixes(materialized_sets, rule)


def _build_postings(
    records: DataFrame, rule: SimilarityConfig, *extra_columns: str
) -> DataFrame:
    """Explode prefixes into one row per shingle, with the positional filter bound ``reach``.

    ``reach`` is the largest set size that can still match if this is the first shared shingle.
    """
    numerator, denominator = rule.ratio
    exploded = records.select("*", posexplode("prefix").alias("place", "shingle"))
    max_match_size = expr(
        f"(shared - place) * {numerator + denominator} div {numerator} - size"
    )
    return exploded.select(
        "shingle", "doc_id", "size", max_match_size.alias("reach"), *extra_columns
    )


def _select_anchors(records: DataFrame, rule: SimilarityConfig) -> DataFrame:
    """Select each document's anchor: the lowest-``rarity`` document sharing a prefix shingle."""
    postings = _build_postings(records, rule, "rarity")
    by_shingle = postings.groupBy("shingle").agg(
        F.min(struct("rarity", "doc_id")).alias("best"), count("*").alias("count")
    )
    with temporary_table(by_shingle, "typical-holders") as shingle_anchors:
        anchors = (
            salted_join(
                postings,
                shingle_anchors,
                "shingle",
                spread_by="doc_id",
                key_sizes=shingle_anchors,
            )
            .groupBy("doc_id", "size")
            .agg(F.min("best")["doc_id"].alias("anchor"))
        )
        return materialize(anchors, "anchors")


def _assign_blocks(
    members: DataFrame, family: Column, rule: SimilarityConfig
) -> DataFrame:
    """Add a ``block`` column, using ``family`` as the blocking key.

    Small groups share blocks, and large groups are split across several.
    """
    weight = F.sum(col("size") + DOCUMENT_WEIGHT)
    num_blocks = math.ceil((members.agg(weight).first()[0] or 1) / rule.block_weight)
    members = members.withColumn("family", xxhash64(family))
    split_counts = members.groupBy("family").agg(
        ceil(weight / rule.block_weight).alias("parts")
    )
    block = pmod("family", lit(num_blocks)) + pmod(
        xxhash64("family", "doc_id"), "parts"
    )
    joined = salted_join(members, split_counts, "family", spread_by="doc_id")
    return materialize(
        joined.withColumn("block", block % num_blocks).drop("family", "parts"), "blocks"
    )


def _find_candidate_blocks(
    records: DataFrame, members: DataFrame, rule: SimilarityConfig
) -> DataFrame:
    """Find the blocks in which each document may have a match with a different label.

    Returns ``(doc_id, label, block, other)``. For each shingle, documents with its most frequent
    label are only paired with the rest, so a large, already merged component adds no extra cost.
    """
    labelled = records.drop("shingles").join(
        members.select("doc_id", "label", "block"), "doc_id"
    )
    postings = _build_postings(labelled, rule, "label", "block")

    # Aggregate in two steps: ``mode`` would hold all labels of a shingle in one task's memory.
    by_label = postings.groupBy("shingle", "label").count()
    by_shingle = by_label.groupBy("shingle").agg(
        max_by("label", "count").alias("commonest"),
        (count("*") > 1).alias("contested"),
        F.sum("count").alias("count"),
    )
    with temporary_table(
        by_shingle.filter("contested"), "contested-shingles"
    ) as multi_label_shingles:
        candidate_postings = materialize(
            salted_join(
                postings,
                multi_label_shingles,
                "shingle",
                spread_by="doc_id",
                key_sizes=multi_label_shingles,
            )
            .withColumn("common", col("label") == col("commonest"))
            .select(*postings.columns, "common"),
            "contested-postings",
        )
    block_stats = candidate_postings.groupBy(
        "shingle", "common", col("block").alias("other")
    ).agg(
        F.min("size").alias("smallest"),
        F.max("reach").alias("farthest"),
        when(F.min("label") == F.max("label"), F.min("label")).alias("only_label"),
    )
    probe_flags = when(col("common"), lit([False])).otherwise(lit([False, True]))
    probes = candidate_postings.select(
        *postings.columns, explode(probe_flags).alias("common")
    )
    return (
        salted_join(probes, block_stats, ["shingle", "common"], spread_by="doc_id")
        .filter(~col("label").eqNullSafe(col("only_label")))
        .filter((col("smallest") <= col("reach")) & (col("size") <= col("farthest")))
        .select("doc_id", "label", "block", "other")
        .distinct()
    )


class _PrefixIndex:
    """Inverted index of a block pair's prefixes under one shingle ordering."""

    def __init__(self, prefixes: list[np.ndarray]) -> None:
        self.prefixes = prefixes
        shingles = np.concatenate(prefixes)
        order = np.argsort(shingles)
        self.shingles = shingles[order]
        self.holders = np.repeat(np.arange(len(prefixes)), [len(p) for p in prefixes])[
            order
        ]

    def overlapping(self, doc_index: int) -> np.ndarray:
        """Return a boolean mask of the documents whose prefix overlaps that of ``doc_index``."""
        starts = self.shingles.searchsorted(self.prefixes[doc_index], "left")
        stops = self.shingles.searchsorted(self.prefixes[doc_index], "right")
        mask = np.zeros(len(self.prefixes), bool)
        mask[self.holders[ranges(starts, stops - starts)]] = True
        return mask


class _BlockPair:
    """In-memory similarity join within one block or between two blocks."""

    def __init__(self, table: pa.Table, rule: SimilarityConfig) -> None:
        table = table.sort_by([("rarity", "ascending"), ("doc_id", "ascending")])
        self.over, self.under = rule.ratio
        self.labels = table["label"].to_numpy().copy()
        self.sizes = table["size"].to_numpy()
        self.starts = lengths_to_offsets(self.sizes)
        is_self_join = table["block"][0] == table["other"][0]
        self.sides = (
            np.arange(len(table)) if is_self_join else table["block"].to_numpy()
        )

        shingle_sets = from_arrow_lists(table["shingles"])
        distinct_shingles, self.codes = np.unique(
            np.concatenate(shingle_sets), return_inverse=True
        )
        self.marked = np.zeros(len(distinct_shingles), bool)
        self.filters = [_PrefixIndex(from_arrow_lists(table["prefix"]))]
        for seed in range(1, rule.orders):
            prefixes = [
                np.sort(splitmix64_mix(shingles.view(np.uint64) + np.uint64(seed)))[
                    :length
                ]
                for shingles, length in zip(
                    shingle_sets, rule.prefix_length(self.sizes), strict=True
                )
            ]
            self.filters.append(_PrefixIndex(prefixes))

    def _candidates(self, doc_index: int) -> np.ndarray:
        """Return later documents with a different label that pass the size and prefix filters."""
        size = self.sizes[doc_index]
        mask = (self.labels != self.labels[doc_index]) & (
            self.sides != self.sides[doc_index]
        )
        mask[:doc_index] = False
        mask &= np.minimum(self.sizes, size) * self.under >= (
            np.maximum(self.sizes, size) * self.over
        )
        for prefix_index in self.filters:
            if mask.any():
                mask &= prefix_index.overlapping(doc_index)
        return np.flatnonzero(mask)

    def links(self, doc_index: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidates that meet the threshold, and their Jaccard similarities."""
        candidates = self._candidates(doc_index)
        if not len(candidates):
            return candidates, np.empty(0)
        doc_codes = self.codes[self.starts[doc_index] : self.starts[doc_index + 1]]
        sizes = self.sizes[candidates]
        self.marked[doc_codes] = True
        is_shared = self.marked[self.codes[ranges(self.starts[candidates], sizes)]]
        self.marked[doc_codes] = False
        overlap = np.add.reduceat(
            is_shared, lengths_to_offsets(sizes)[:-1], dtype=np.int64
        )
        union = sizes + len(doc_codes) - overlap
        is_similar = overlap * self.under >= union * self.over
        return candidates[is_similar], (overlap / union)[is_similar]

    def all_links(self) -> pa.Table:
        """Return every matching pair as two labels and their Jaccard similarity."""
        matches, jaccard = zip(*map(self.links, range(len(self.labels))), strict=True)
        a = np.repeat(self.labels, [len(doc_matches) for doc_matches in matches])
        b = self.labels[np.concatenate(matches)]
        return pa.table(
            {
                "a": np.minimum(a, b),
                "b": np.maximum(a, b),
                "jaccard": np.concatenate(jaccard),
            }
        )

    def merges(self) -> pa.Table:
        """Merge connected labels and map each changed label to the smallest in its component.

        Documents whose labels have already been merged are not compared.
        """
        original_labels = self.labels.copy()
        for doc_index in range(len(original_labels)):
            matches, _ = self.links(doc_index)
            if len(matches):
                connected_labels = np.append(
                    self.labels[matches], self.labels[doc_index]
                )
                self.labels[np.isin(self.labels, connected_labels)] = (
                    connected_labels.min()
                )
        changed = original_labels != self.labels
        return pa.table({"a": original_labels[changed], "b": self.labels[changed]})


def _join_cells(
    meetings: DataFrame, records: DataFrame, rule: SimilarityConfig, all_links: bool
) -> DataFrame:
    def join_block_pair(table: pa.Table) -> pa.Table:
        block_pair = _BlockPair(table, rule)
        return block_pair.all_links() if all_links else block_pair.merges()

    block_pairs = (
        meetings.join(records, "doc_id")
        .withColumns(
            {"low": least("block", "other"), "high": greatest("block", "other")}
        )
        .groupBy("low", "high")
    )
    schema = "a bigint, b bigint" + (", jaccard double" if all_links else "")
    return materialize(block_pairs.applyInArrow(join_block_pair, schema), "links")


def _with_component_root(
    df: DataFrame, roots: DataFrame, node: str, output_col: str
) -> DataFrame:
    """Add ``output_col`` with the component root of the document in column ``node``."""
    lookup = roots.select(col("node").alias(node), col("root").alias(output_col))
    joined = salted_join(df, lookup, node, spread_by="doc_id", how="left")
    return joined.withColumn(output_col, coalesce(output_col, node))


def similar_pairs(
    docs: DataFrame, rule: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Find all similar pairs of distinct shingle sets, and map each document to its class.

    Returns ``(a, b, jaccard)`` for class ids ``a < b``, and ``(doc_id, n_shingles, class_id)``.
    A class groups documents with identical shingle sets, and its id is their smallest ``doc_id``.
    """
    with eager_shuffle_cleanup(docs.sparkSession):
        classes, records = _prepare_join_inputs(docs, rule)
        members = _select_anchors(records, rule).withColumn("label", col("doc_id"))
        candidate_blocks = _find_candidate_blocks(
            records, _assign_blocks(members, col("anchor"), rule), rule
        )
        return _join_cells(
            candidate_blocks, records, rule, all_links=True
        ), _class_membership(classes)


def _class_membership(classes: DataFrame) -> DataFrame:
    class_id = when(col("size") > 0, col("class_id")).otherwise(col("doc_id"))
    return classes.select(
        "doc_id", col("size").alias("n_shingles"), class_id.alias("class_id")
    )


def near_duplicate_components(
    docs: DataFrame, rule: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``class_id`` for each document.

    ``component_id`` is the smallest id in the document's connected component of the similarity
    graph, and ``class_id`` is the smallest id with an identical shingle set.
    """
    with eager_shuffle_cleanup(docs.sparkSession):
        classes, records = _prepare_join_inputs(docs, rule)
        anchors = _select_anchors(records, rule)

        # Replicate each anchor to every block of its group, so components can span those blocks.
        self_join_blocks = (
            _assign_blocks(anchors, col("anchor"), rule)
            .select(explode(array("doc_id", "anchor")).alias("doc_id"), "block")
            .distinct()
            .withColumns({"label": col("doc_id"), "other": col("block")})
        )
        roots = connected_components(
            _join_cells(self_join_blocks, records, rule, all_links=False)
        )

        # Partition documents outside their anchor's component separately, to limit block pairs.
        members = _with_component_root(
            _with_component_root(anchors, roots, "anchor", "home"),
            roots,
            "doc_id",
            "label",
        )
        with temporary_table(members, "first-components") as initial_components:
            blocking_key = struct("anchor", col("label") == col("home"))
            candidate_blocks = _find_candidate_blocks(
                records, _assign_blocks(initial_components, blocking_key, rule), rule
            )
        merges = _join_cells(candidate_blocks, records, rule, all_links=False)
        if not merges.isEmpty():
            roots = connected_components(merges.union(roots.select("node", "root")))

    components = _with_component_root(
        _class_membership(classes), roots, "class_id", "component_id"
    )
    return components.select("doc_id", "n_shingles", "component_id", "class_id")


def drop_near_duplicates(
    docs: DataFrame, rule: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row for the smallest ``doc_id`` in each component, preserving all columns."""
    components = near_duplicate_components(docs, rule)
    near_duplicate_ids = components.filter(col("doc_id") != col("component_id")).select(
        "doc_id"
    )
    deduplicated = exclude_doc_ids(
        docs, materialize(near_duplicate_ids, "near-duplicates")
    )

    row_counts = select_id_and_text(docs).groupBy("doc_id").count()
    repeated_ids = materialize(
        row_counts.filter(col("count") > 1).select("doc_id"), "repeated-ids"
    )
    if repeated_ids.isEmpty():
        return deduplicated
    row_number_col = temp_column_name("place")
    window = Window.partitionBy("doc_id").orderBy(to_json(struct("*")))
    first_rows = (
        deduplicated.join(broadcast_if_small(repeated_ids), "doc_id", "left_semi")
        .withColumn(row_number_col, row_number().over(window))
        .filter(col(row_number_col) == 1)
        .drop(row_number_col)
    )
    return exclude_doc_ids(deduplicated, repeated_ids).unionByName(first_rows)

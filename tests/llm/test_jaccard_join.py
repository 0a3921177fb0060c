"""Test the Jaccard join against a brute-force all-pairs comparison."""

import random
import re
from itertools import combinations

import pyarrow as pa
import pytest

from askmill.llm import jaccard_join, queries, queries_sql
from askmill.llm.jaccard_join import (
    SimilarityConfig,
    near_duplicate_components,
    similar_pairs,
)
from tests.llm.corpora import documents, generate_text, words
from tests.support import assert_query_matches_sql, sorted_rows


def shingles(text, width):
    tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    starts = range(max(len(tokens) - width + 1, 1)) if tokens else []
    return frozenset(tuple(tokens[start : start + width]) for start in starts)


def brute_force_jaccard_join(rows, rule):
    """Return each document's shingle set and equivalence class, and the edges between classes."""
    sets = {
        doc_id: shingles(text, rule.width)
        for doc_id, text in rows
        if doc_id is not None
    }
    classes = {
        a: min(b for b in sets if sets[b] == sets[a]) if sets[a] else a for a in sets
    }
    edges = {}
    for a, b in combinations(sorted(set(classes.values())), 2):
        overlap = len(sets[a] & sets[b])
        union_size = len(sets[a] | sets[b])
        if overlap and 100 * overlap >= round(100 * rule.threshold) * union_size:
            edges[a, b] = overlap / union_size
    return sets, classes, edges


@pytest.fixture(scope="module")
def rows():
    """Build near duplicates around the threshold, a chain, shared passages, ties and edge cases."""
    rng = random.Random(1)
    texts = [None, None, "", " \t\n", "One", "one ", "one two"]
    texts += ["É", "é", "a\u00a0b", "a b", "x " * 9]
    for size, copies in ((12, 8), (60, 70), (150, 30)):
        base = words(rng, size)
        for _ in range(copies):
            edited = list(base)
            for _ in range(rng.randrange(1 + size // 12 // 2 + 1)):
                position = rng.randrange(len(edited))
                edited[position : position + 1] = words(rng, rng.randrange(3))
            texts.append(" ".join(edited))
    chain = words(rng, 400)
    passage = generate_text(rng, 50)
    long_doc = words(rng, 60_000)
    texts += [" ".join(chain[start : start + 74]) for start in range(0, 300, 10)]
    texts += [f"{passage} {generate_text(rng, size)}" for size in range(3, 60, 2)]
    texts += [
        " ".join(long_doc),
        " ".join(long_doc[9_000:]),
        " ".join(long_doc[:30_000]),
    ]
    texts += ["q r s t u v w", "q r s t u v w x", "q r s t u v"]
    doc_rows = list(zip(rng.sample(range(-50, 1_000), len(texts)), texts, strict=True))
    return [*doc_rows, *doc_rows[20:30], (None, texts[30])]


@pytest.mark.parametrize(
    "rule",
    [
        SimilarityConfig(),
        SimilarityConfig(threshold=0.6, width=3, orders=2, block_weight=9_000),
    ],
)
def test_components_match_brute_force(spark, rows, rule):
    sets, classes, edges = brute_force_jaccard_join(rows, rule)
    components = dict(classes)
    for a, b in edges:
        low, high = sorted((components[a], components[b]))
        components = {
            doc_id: low if label == high else label
            for doc_id, label in components.items()
        }
    assert sorted_rows(near_duplicate_components(documents(spark, rows), rule)) == [
        (doc_id, len(sets[doc_id]), components[doc_id], classes[doc_id])
        for doc_id in sorted(sets)
    ]


def test_finds_each_pair_once_across_many_blocks(spark, rows):
    rule = SimilarityConfig(block_weight=12_000)
    sets, classes, expected = brute_force_jaccard_join(rows, rule)
    edges, members = similar_pairs(documents(spark, rows), rule)
    assert 0.75 in expected.values()
    assert sorted_rows(edges) == sorted(
        (*pair, jaccard) for pair, jaccard in expected.items()
    )
    assert sorted_rows(members) == [
        (doc_id, len(sets[doc_id]), classes[doc_id]) for doc_id in sorted(sets)
    ]


def test_additional_orderings_prune_more_candidates():
    rng = random.Random(2)
    sets = [[0, *sorted(rng.sample(range(1, 2**60), 39))] for _ in range(200)]
    cell = pa.Table.from_pylist(
        [
            {
                "doc_id": doc_id,
                "label": doc_id,
                "size": 40,
                "prefix": hashes[:11],
                "shingles": hashes,
            }
            | dict.fromkeys(["block", "other", "rarity"], 0)
            for doc_id, hashes in enumerate(sets)
        ]
    )

    def count_candidates(orders):
        block_pair = jaccard_join._BlockPair(cell, SimilarityConfig(orders=orders))
        return sum(len(block_pair._candidates(doc_index)) for doc_index in range(200))

    assert (
        count_candidates(1)
        == 200 * 199 // 2
        > 5 * count_candidates(2)
        > 25 * count_candidates(3)
    )


def test_large_group_is_joined_in_small_cells_with_linear_cost(spark, monkeypatch):
    rng = random.Random(3)
    base = generate_text(rng, 80)
    rows = [(doc_id, f"{base} tail{doc_id}") for doc_id in range(3_000)]
    rows += [(3_000, generate_text(rng, 30)), (3_000, generate_text(rng, 30))]
    original_join_cells = jaccard_join._join_cells
    cell_sizes = []

    def spy_join_cells(df, *args, **kwargs):
        cell_sizes.extend(
            row["count"] for row in df.groupBy("block", "other").count().collect()
        )
        return original_join_cells(df, *args, **kwargs)

    monkeypatch.setattr(jaccard_join, "_join_cells", spy_join_cells)
    component_sizes = (
        near_duplicate_components(documents(spark, rows))
        .groupBy("component_id")
        .count()
    )
    assert sorted_rows(component_sizes) == [(0, 3_000), (3_000, 1)]
    assert max(cell_sizes) < 300 and sum(cell_sizes) < 3_100


def test_rejects_invalid_threshold():
    with pytest.raises(ValueError, match="usable"):
        SimilarityConfig(threshold=0)


def test_query_matches_sql(spark, sample_dir, empty_corpus_dir):
    query = queries.near_duplicate_groups
    sql = queries_sql.NEAR_DUPLICATE_GROUPS_SQL
    assert_query_matches_sql(spark, query, sql, [sample_dir, empty_corpus_dir])

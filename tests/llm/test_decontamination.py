"""Test the q-gram filter and banded alignment against a full edit-distance table."""

import random
import re

import numpy as np
import pytest

from askmill.llm import decontamination, queries
from askmill.llm.decontamination import MatchConfig, find_contamination
from askmill.sources.tables import create_small_table
from tests.llm.corpora import (
    SCHEMAS,
    documents,
    generate_text,
    read_rows,
    with_conflicting_columns,
)
from tests.support import sorted_rows


def benchmark(spark, rows):
    return with_conflicting_columns(
        create_small_table(spark, rows, SCHEMAS["benchmark"])
    )


def folded(text):
    return " ".join(re.findall(r"[^\W_]+", text.lower()))


def find_all_leaks(item, text, rule):
    """Return (offset, length, edits) for each ``item`` passage of any length found in ``text``."""
    text_codes = np.array([*map(ord, text)])
    positions = np.arange(len(text) + 1, dtype=np.int16)
    item_codes, offsets = np.array([*map(ord, item)]), np.arange(len(item))
    budgets = rule.edit_budget(np.arange(len(item) + 1))
    dp_rows = np.zeros((len(item), len(text) + 1), np.int16)
    leaks = []
    for length in range(1, len(item) + 1):
        next_rows = dp_rows + 1
        mismatches = text_codes != item_codes[offsets + length - 1, None]
        next_rows[:, 1:] = np.minimum(next_rows[:, 1:], dp_rows[:, :-1] + mismatches)
        dp_rows = np.minimum.accumulate(next_rows - positions, axis=1) + positions
        edits = dp_rows.min(axis=1)
        if length >= max(min(len(item), rule.window), rule.min_length):
            within_budget = np.flatnonzero(edits <= budgets[length])
            leaks += [(offsets[row], length, edits[row]) for row in within_budget]
        can_extend = (offsets + length < len(item)) & (
            edits <= budgets[len(item) - offsets]
        )
        if not can_extend.any():
            break
        dp_rows, offsets = dp_rows[can_extend], offsets[can_extend]
    return leaks


def apply_random_edits(rng, text, n_edits):
    """Apply random insertions, deletions and substitutions, often all of the same type."""
    chars = list(text)
    edit_types = rng.choice([[""], ["z"], ["zz"], ["", "z", "zz"]])
    for _ in range(n_edits):
        position = rng.randrange(len(chars))
        edit_type = rng.choice(edit_types)
        chars[position] = chars[position] + "z" if edit_type == "zz" else edit_type
    return "".join(chars)


@pytest.mark.parametrize(
    ("rule", "index_characters"),
    [
        (MatchConfig(), 10**6),
        (MatchConfig(window=40, error_rate=0.2, min_length=12, q=4), 1_000),
    ],
)
def test_contamination_matches_brute_force(spark, monkeypatch, rule, index_characters):
    monkeypatch.setattr(decontamination, "_HITS_AT_ONCE", 500)
    rng = random.Random(1)
    items = [generate_text(rng, size) for size in (3, 7, 9, 14, 20, 45)]
    texts = []
    for _ in range(150):
        item = rng.choice(items)
        leak = apply_random_edits(
            rng, item, round(len(item) * rule.error_rate * rng.uniform(0.5, 1.6))
        )
        prefix, suffix = (
            generate_text(rng, rng.choice([0, 0, 1, 12])) for _ in range(2)
        )
        texts.append(prefix + leak[rng.choice([0, 0, 3, 60]) :] + suffix)

    expected = []
    for doc_id, text in enumerate(texts):
        for item_id, item in enumerate(items):
            if matches := find_all_leaks(item, folded(text), rule):
                windows = {
                    offset // rule.window
                    for offset, length, _ in matches
                    if length < 2 * rule.window
                }
                expected.append(
                    (doc_id, item_id, len(windows), min(n for *_, n in matches))
                )
    assert 30 < len(expected) < 140

    docs = documents(spark, list(enumerate(texts)))
    benchmark_df = benchmark(spark, enumerate(items))
    leaks = find_contamination(docs, benchmark_df, rule, index_characters)
    assert sorted_rows(leaks.drop("start", "end")) == expected


def test_detects_excerpts_at_any_offset(spark):
    rng = random.Random(3)
    item = generate_text(rng, 45, "bb")
    words = item.split()
    excerpts = [
        item[i : i + size] for size in (60, 100, 110) for i in range(len(item) - size)
    ]
    excerpts += [" ".join(words[i : i + 13]) for i in range(len(words) - 12)]
    texts = [
        f"{generate_text(rng, 20)} {excerpt} {generate_text(rng, 20)}"
        for excerpt in [*excerpts, item[9:49]]
    ]
    leaks = find_contamination(
        documents(spark, list(enumerate(texts))), benchmark(spark, [(1, item)])
    )
    assert sorted_rows(leaks.select("doc_id")) == [
        (doc_id,) for doc_id in range(len(excerpts))
    ]


def test_detects_long_passage_with_contiguous_edits(spark):
    item = generate_text(random.Random(4), 45, "bb").replace(" ", "")
    # Corrupt the middle of a 100-character passage: 10 edits fit the budget, 11 exceed it.
    texts = [item[20:65] + "x" * edits + item[65 + edits : 120] for edits in (10, 11)]
    leaks = find_contamination(
        documents(spark, list(enumerate(texts))), benchmark(spark, [(1, item)])
    )
    assert sorted_rows(leaks) == [(0, 1, 1, 10, 0, 100)]


def test_reports_leak_spans_for_edge_case_rows(spark):
    rng = random.Random(2)
    item = generate_text(rng, 14, "cc")[:70].strip()
    filler = generate_text(rng, 200_000)
    noisy_item = item.upper().replace(" ", "!!\n ")
    midpoint = len(item) // 2
    rows = [
        (1, None),
        (2, ""),
        (3, item),
        (3, item),
        (None, item),
        (4, f"😀 -- {noisy_item}."),
    ]
    rows += [
        (5, f"{filler} {item}"),
        (6, item[:midpoint]),
        (7, item[midpoint:]),
        (8, "too short"),
    ]
    items = [(1, item), (1, item), (None, item), (2, None), (3, ""), (4, "too short")]

    spans = {None: (0, len(item)), 3: (0, len(item)), 4: (5, 5 + len(noisy_item))}
    spans[5] = (len(filler) + 1, len(filler) + 1 + len(item))
    leaks = find_contamination(
        documents(spark, rows).coalesce(1), benchmark(spark, items)
    )
    assert sorted_rows(leaks) == [
        (doc_id, item_id, 1, 0, *span)
        for doc_id, span in spans.items()
        for item_id in (None, 1)
    ]
    assert find_contamination(documents(spark, rows), benchmark(spark, [])).isEmpty()


def test_rejects_error_rate_too_high_for_qgram_lemma():
    with pytest.raises(ValueError, match="error_rate"):
        MatchConfig(error_rate=0.2)


def test_query_returns_only_contaminated_documents(spark, sample_dir, empty_corpus_dir):
    items = {
        row["item_id"]: folded(row["text"])
        for row in read_rows(sample_dir, "benchmark")
    }
    texts = {
        row["doc_id"]: folded(row["text"]) for row in read_rows(sample_dir, "documents")
    }
    expected = sorted((d, i) for d in texts for i in items if items[i] in texts[d])
    actual = queries.benchmark_leaks(spark, sample_dir).select("doc_id", "item_id")
    assert expected and sorted_rows(actual) == expected
    assert queries.benchmark_leaks(spark, empty_corpus_dir).isEmpty()

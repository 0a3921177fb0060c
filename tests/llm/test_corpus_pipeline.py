"""Test each pipeline stage on seeded cases, edge-case rows and empty input."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from askmill.sources.scratch import materialize
from askmill.sources.tables import create_small_table
from tests.llm.corpora import (
    SCHEMAS,
    generate_text,
    with_conflicting_columns,
    write_tables,
)

CLEAN_DOC_IDS = [*range(60), 70]


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    """Return the input and each stage's output as lists of rows, keyed by stage name."""
    rng = random.Random(1)
    item = generate_text(rng, 40)
    texts = {
        doc_id: generate_text(rng, rng.randint(30, 90), "aa" if doc_id % 2 else "bb")
        for doc_id in range(60)
    }
    rows = [
        (doc_id, t, "aa" if doc_id % 2 else "bb", f"s{doc_id % 3}", len(t))
        for doc_id, t in texts.items()
    ]
    rows += [
        rows[0],
        (None, generate_text(rng, 50), "aa", "s0", None),
        (70, generate_text(rng, 30_000), None, None, None),
        (80, None, "aa", "s0", 0),
        (81, "", "aa", "s0", 0),
        (82, "これは日本語の文章です " * 20, None, "s0", 0),
        (90, texts[1].upper(), "aa", "s1", 0),
        (91, texts[1] + " ka", "aa", "s2", 0),
        (99, f"{generate_text(rng, 50)} {item[:90]}x{item[92:]}", "aa", "s0", 0),
    ]
    data_dir = write_tables(
        tmp_path_factory.mktemp("planted"), {"benchmark": [(1, item)]}
    )
    docs = with_conflicting_columns(
        create_small_table(spark, rows, SCHEMAS["documents"])
    )
    outputs = {"input": docs.collect()}
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, data_dir), name)
        outputs[name] = docs.collect()
    return outputs


def ids(rows):
    return Counter(row.doc_id for row in rows)


def test_filters_drop_seeded_rows_and_leave_others_unchanged(stages):
    assert ids(stages["input"]) - ids(stages["language_id"]) == Counter([80, 81, 82])
    assert ids(stages["near_duplicates"]) == Counter([*CLEAN_DOC_IDS, 99])
    assert ids(stages["decontamination"]) == Counter(CLEAN_DOC_IDS)
    for name in ("language_id", "near_duplicates", "decontamination"):
        assert set(stages[name]) <= set(stages["input"])


def test_source_mix_upsamples_small_sources_and_truncates_large_source(stages):
    before = stages["decontamination"]
    after = stages["source_mix"]
    assert ids(after) == Counter([*range(60)] * 3 + [70])
    assert sum(len(r.text.split()) for r in after) == sum(
        len(r.text.split()) for r in before
    )
    assert all(row.n_chars == len(row.text) for row in after)
    assert list(after[0].asDict()) == list(before[0].asDict())


def test_token_files_contain_all_mixed_rows_in_order(stages):
    packed = sorted(stages["token_ids"], key=lambda row: row.start)
    assert [row.doc_id for row in packed] == sorted(
        row.doc_id for row in stages["source_mix"]
    )
    assert [row.start for row in packed] == [
        0,
        *(r.start + r.n_tokens for r in packed[:-1]),
    ]


def test_empty_input_returns_no_rows(spark, empty_corpus_dir):
    result = corpus_pipeline.run(spark, empty_corpus_dir)
    assert (
        result.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
        and result.isEmpty()
    )

"""Test source mixing against targets computed by iterative redistribution in exact arithmetic."""

import math
import random
import re
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql.functions import spark_partition_id

from askmill.llm import mixing, queries
from askmill.llm.mixing import TokenBudget, cyclic_weights, mix_sources, plan_mix
from askmill.sources.tables import create_small_table
from tests.llm.corpora import generate_text, read_rows, with_conflicting_columns
from tests.support import sorted_rows


def count_tokens(text):
    return len((text or "").encode().split())


def round_robin_weights(sources):
    ordered = sorted(set(sources), key=lambda source: (source is None, source))
    return {source: 1 + i % 3 for i, source in enumerate(ordered)}


def targets(sizes, weights, budget):
    capped = {}
    while True:
        remaining = sizes.total() * Fraction(budget.share) - sum(capped.values())
        active_weights = {
            s: weights[s] for s in sizes if s not in capped and weights.get(s, 0) > 0
        }
        shares = {
            source: remaining * weight / sum(active_weights.values())
            for source, weight in active_weights.items()
        }
        caps = {s: budget.max_epochs * sizes[s] for s in shares}
        caps = {source: cap for source, cap in caps.items() if shares[source] > cap}
        if not caps:
            return dict.fromkeys(sizes, 0) | shares | capped
        capped |= caps


def assert_exact_plan(plan, rows, weights, budget=TokenBudget()):
    sizes, by_source = Counter(), defaultdict(list)
    for _, text, source in rows:
        sizes[source] += count_tokens(text)
    for row in plan:
        by_source[row.source].append(row)
    assert Counter((r.doc_id, r.size) for r in plan) == Counter(
        (i, count_tokens(t)) for i, t, _ in rows
    )

    for source, target in targets(sizes, weights, budget).items():
        source_rows = by_source[source]
        assert {row.source_size for row in source_rows} == {sizes[source]}
        assert source_rows[0].target == pytest.approx(target)
        assert abs(sum(row.taken for row in source_rows) - target) <= 0.5
        epochs = [Fraction(row.taken, row.size) for row in source_rows if row.size] or [
            0
        ]
        assert sum(n_epochs.denominator > 1 for n_epochs in epochs) <= 1
        assert max(epochs) <= min(math.floor(min(epochs)) + 1, budget.max_epochs)


@pytest.fixture(scope="module")
def rows():
    """Build one hot source, small sources that successively hit the epoch cap, and a blank one."""
    rng = random.Random(1)
    sources = (
        ["hot"] * 900
        + ["b"] * 300
        + ["B"] * 90
        + [None] * 50
        + ["", "\uffee", "😀"] * 20
    )
    rows = [
        (doc_id, generate_text(rng, rng.randrange(40)), source)
        for doc_id, source in enumerate(sources)
    ]
    edge_cases = [(-1, None, "blank"), (-2, " \n", "blank")]
    edge_cases += [(-3, " a\u00a0b\x0bc ", "b"), (None, "x y", "b")]
    return [*rows, *edge_cases, *rows[:20], (-4, generate_text(rng, 20_000), "hot")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return with_conflicting_columns(
        create_small_table(spark, rows, "doc_id bigint, text string, source string")
    )


@pytest.fixture(scope="module")
def plan(docs):
    return plan_mix(docs, cyclic_weights(docs))


def test_each_source_gets_exactly_its_target(plan, rows):
    assert_exact_plan(
        plan.collect(), rows, round_robin_weights(source for *_, source in rows)
    )


@pytest.mark.parametrize(
    "budget", [TokenBudget(share=0.25, seed=7), TokenBudget(share=9, max_epochs=2)]
)
def test_plan_respects_custom_weights_and_budgets(spark, docs, rows, budget):
    weights = {"hot": 1, None: 5, "b": 2, "B": 0, "absent": 9}
    weights_df = create_small_table(
        spark, weights.items(), "source string, weight bigint"
    )
    assert_exact_plan(
        plan_mix(docs, weights_df, budget).collect(), rows, weights, budget
    )


def test_plan_is_independent_of_partitioning(docs, plan):
    assert sorted_rows(
        plan_mix(docs.repartition(5), cyclic_weights(docs))
    ) == sorted_rows(plan)


def test_mix_matches_planned_token_counts_without_python_udfs(docs, rows, plan, capsys):
    mixed_df = mix_sources(docs, cyclic_weights(docs))
    originals = {doc_id: text for doc_id, text, _ in rows}
    remaining_tokens = Counter()
    for row in plan.collect():
        remaining_tokens[row.doc_id] += row.taken
    for row in mixed_df.collect():
        assert originals[row.doc_id].startswith(row.text) and row.taken == "extra"
        remaining_tokens[row.doc_id] -= count_tokens(row.text)
    assert mixed_df.columns == docs.columns and set(remaining_tokens.values()) == {0}

    mixed_df.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)


def test_query_mixes_all_documents(spark, sample_dir, empty_corpus_dir):
    rows = [
        (r["doc_id"], r["text"], r["source"])
        for r in read_rows(sample_dir, "documents")
    ]
    plan = queries.source_mix(spark, sample_dir).collect()
    assert_exact_plan(plan, rows, round_robin_weights(source for *_, source in rows))
    assert queries.source_mix(spark, empty_corpus_dir).isEmpty()


def test_rows_with_null_ids_get_distinct_sampling_keys(spark):
    docs = create_small_table(
        spark, [(None, f"text {n}") for n in range(99)], "doc_id int, text string"
    )
    assert (
        docs.select(mixing._sampling_key(docs, TokenBudget())).distinct().count() == 99
    )


@pytest.mark.parametrize("doc_id", [None, 7])
def test_mix_is_order_independent_for_rows_with_same_id_and_size(spark, doc_id):
    rows = [(doc_id, f"text {number}", "web") for number in range(40)]

    def run_mix(rows):
        docs = create_small_table(
            spark, rows, "doc_id bigint, text string, source string"
        )
        return sorted_rows(
            mix_sources(docs, cyclic_weights(docs), TokenBudget(share=0.5))
        )

    baseline = run_mix(rows)
    assert len(baseline) == 20 and baseline == run_mix(rows[::-1])


def test_duplicate_rows_are_split_across_partitions_without_changing_mix(
    spark, monkeypatch
):
    rows = [(7, "the same row", "web")] * 600 + [
        (doc_id, f"text {doc_id}", "web") for doc_id in range(100)
    ]
    docs = with_conflicting_columns(
        create_small_table(spark, rows, "doc_id bigint, text string, source string")
    )
    weights = cyclic_weights(docs)
    budget = TokenBudget(share=1.5)
    baseline = sorted_rows(mix_sources(docs, weights, budget))

    monkeypatch.setattr(mixing, "ROWS_PER_RANGE", 10)
    assert sorted_rows(mix_sources(docs.repartition(3), weights, budget)) == baseline

    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    docs = create_small_table(
        session, rows, "doc_id bigint, text string, source string"
    )
    plan = plan_mix(docs, cyclic_weights(docs), budget)
    plan = plan.withColumn("task", spark_partition_id()).collect()
    assert_exact_plan(plan, rows, {"web": 1}, budget)
    assert max(Counter(row.task for row in plan if row.doc_id == 7).values()) < 200


def test_caps_thousands_of_sources_over_multiple_passes(spark):
    rows = [
        (doc_id, "word " * (1 + 5_000 // (doc_id + 1)), f"site{doc_id}")
        for doc_id in range(3_000)
    ]
    docs = create_small_table(spark, rows, "doc_id bigint, text string, source string")
    plan = plan_mix(docs, cyclic_weights(docs)).collect()
    assert_exact_plan(plan, rows, round_robin_weights(source for *_, source in rows))

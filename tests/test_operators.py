"""Test general-purpose operators against brute-force results, with skewed keys where relevant."""

import random
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, spark_partition_id, when

from askmill.operators import (
    cleaning,
    history,
    labels,
    ranking,
    selection,
    sketches,
    summaries,
    tag_statistics,
)
from askmill.operators.components import connected_components
from askmill.operators.partitioning import salted_join
from askmill.operators.running import add_preceding_totals
from askmill.operators.tag_graph import tag_cooccurrence, cluster_tags
from askmill.plans.forum import Forum, store_corpus
from askmill.settings import TRACKED_TAGS
from askmill.sources.tables import create_small_table
from tests import brute_force
from tests.forums import make_question
from tests.support import (
    assert_same_table,
    make_forum_table,
    session_settings,
    sorted_rows,
)

FORCE_SHUFFLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.enabled": False,
}


@pytest.fixture
def forum(spark, odd_dir):
    return Forum(spark, odd_dir)


def max_partition_row_count(df):
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join_and_distributes_hot_key(spark, how):
    rng = random.Random(1)
    keys = [0] * 2000 + [None] * 2000 + [rng.randrange(1, 40) for _ in range(1000)]
    skewed_df = create_small_table(spark, enumerate(keys), "id int, key int")
    lookup_df = create_small_table(
        spark, [(key, str(key)) for key in range(30)], "key int, name string"
    )
    with session_settings(spark, FORCE_SHUFFLE_CONF):
        joined_df = salted_join(
            skewed_df, lookup_df, "key", "id", how, rows_per_salt=50
        )
        assert_same_table(joined_df, skewed_df.join(lookup_df, "key", how))
        assert max_partition_row_count(joined_df) < 1200


def test_tag_join_distributes_duplicate_tag_rows_across_partitions(spark, forum):
    rows = [(-2, 1, "a")] * 4001 + [(-2, 2, None), (5000, 1, "orphan")]
    tags = make_forum_table(spark, "question_tags", rows)
    questions = forum.questions.select("id", "title")
    with session_settings(spark, FORCE_SHUFFLE_CONF):
        pairs = cleaning.tag_question_pairs(tags, questions, run_length=50)
        assert_same_table(pairs, tags.join(questions, "id"))
        assert max_partition_row_count(pairs) < 1200


def test_store_corpus_distributes_duplicate_question_ids_across_tasks(spark, tmp_path):
    rng = random.Random(1)
    rows = [
        make_question(0 if n % 2 else n, body=rng.randbytes(99).hex())
        for n in range(8000)
    ]
    questions = make_forum_table(spark, "questions", rows).repartition(16)
    tags = make_forum_table(
        spark, "question_tags", [(id, 1, "a") for id in range(8000)]
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
    }
    with session_settings(spark, skew_join_conf):
        store_corpus(questions, tags, str(tmp_path))
    ids_per_file = [
        pq.read_table(part)["id"].to_pylist() for part in tmp_path.glob("part-*")
    ]
    assert (
        sum(map(len, ids_per_file)) == 8000
        and max(ids.count(0) for ids in ids_per_file) < 1000
    )


def test_preceding_totals_match_exclusive_running_sum(spark):
    rng = random.Random(2)
    rows = [
        (rng.choice("aaab"), time // 7, time, rng.randint(-5, 5)) for time in range(300)
    ]
    df = create_small_table(
        spark, rng.sample(rows, 300), "key string, block int, time int, x int"
    )
    totals, expected = Counter(), []
    for key, block, time, x in rows:
        expected.append((key, block, time, x, totals[key]))
        totals[key] += x
    totals_df = add_preceding_totals(
        df, {"before": col("x")}, ["key"], ["block"], ["time"]
    )
    assert sorted_rows(totals_df) == sorted(expected)


def test_global_row_numbers_are_contiguous_across_partitions(spark):
    values = random.Random(3).sample(range(2000), 2000)
    with session_settings(spark, FORCE_SHUFFLE_CONF):
        numbered_df = ranking.add_global_row_number(
            create_small_table(spark, zip(values), "x int"), [desc("x")]
        )
        assert sorted_rows(numbered_df) == [(x, 2000 - x) for x in range(2000)]


def test_rankings_break_ties_by_code_point_with_nulls_first(spark):
    rows = [("b", 2, 1.0), ("B", 2, 3.0), (None, 2, 2.0), ("z", 9, 2.0), ("a", 1, 0.0)]
    df = create_small_table(spark, rows, "tag string, n int, mean double")
    assert [row.tag for row in ranking.top_k_rows(df, "n", 3, "tag").collect()] == [
        "z",
        None,
        "B",
    ]
    for n, expected in ((3, [None, "z", "B"]), (None, ["a", "b", None, "z", "B"])):
        leaderboard_df = ranking.leaderboard(df, "n", "mean", "tag", n).select(
            "position", "tag"
        )
        assert leaderboard_df.collect() == list(enumerate(expected, start=1))
    ordered_rows = ranking.order_by_category(df, "tag", ["z", "absent", "a"]).collect()
    assert [row.tag for row in ordered_rows] == ["z", "a", None, "B", "b"]


def test_connected_components_on_chains_stars_and_random_graphs(spark):
    rng = random.Random(4)
    chain = rng.sample(range(200), 200)
    edges = list(zip(chain, chain[1:], strict=False)) + [
        (999, leaf) for leaf in range(900, 990)
    ]
    edges += [
        (rng.randrange(300, 500), rng.randrange(300, 500)) for _ in range(130)
    ] + [(7, 7)]
    components_df = connected_components(
        create_small_table(spark, edges + edges[:9], "a int, b int")
    )
    roots = brute_force.component_roots(edges)
    assert sorted_rows(components_df) == sorted(
        pair for pair in roots.items() if pair[0] != pair[1]
    )


def test_tag_cooccurrence_is_independent_of_stripe_size(forum):
    striped_df = tag_cooccurrence(forum.corpus, forum.tags, stripe=2)
    assert_same_table(striped_df, tag_cooccurrence(forum.corpus, forum.tags))


def test_single_use_tags_form_singleton_clusters_without_pairing(spark):
    tags = spark.range(50_000).selectExpr("0L AS id", "concat('t', id) AS tag")
    cluster_sizes = cluster_tags(spark.range(1), tags).groupBy("family_size").count()
    assert cluster_sizes.collect() == [(1, 50_000)]


def test_prior_history_distributes_skewed_owner_day_across_partitions(spark):
    questions = spark.range(8_000).selectExpr(
        "1 AS owner",
        "timestampadd(SECOND, id, TIMESTAMP_NTZ '2020-01-01') AS creationdate",
    )
    with session_settings(spark, FORCE_SHUFFLE_CONF):
        history_df = history._sum_prior_history(
            questions, "owner", {"questions": lit(1)}
        )
        assert max_partition_row_count(history_df) < 2_000
        assert sorted(row.questions for row in history_df.collect()) == list(
            range(8_000)
        )


def test_unseen_labels_are_dropped_and_invalid_indices_decode_as_unknown(spark):
    schema = "id int, primary_tag string"
    labels_df = labels.label_table(
        create_small_table(spark, enumerate(["b", "b", "", "a", None]), schema)
    )
    indexed_df = labels.index_labels(
        create_small_table(spark, enumerate(["a", "new", None]), schema), labels_df
    )
    assert indexed_df.collect() == [(0, "a", 2.0)]
    encoded_df = create_small_table(
        spark, enumerate([1.0, None, -1.0, 3.0]), "id int, label double"
    )
    decoded_rows = sorted_rows(labels.decode_labels(encoded_df, labels_df))
    assert [name for *_, name in decoded_rows] == ["", "unknown", "unknown", "unknown"]


def test_unparseable_score_is_kept_as_null_and_excluded_from_means_and_ranges(spark):
    rows = [
        (1, "t", "b", "NA", None),
        (2, "t", "b", None, None),
        (3, "t", "b", "4", None),
    ]
    schema = "id bigint, title string, body string, score string, closeddate string"
    tags = make_forum_table(spark, "question_tags", [(id, 1, "x") for id in (1, 2, 3)])
    corpus = cleaning.questions_clean(create_small_table(spark, rows, schema), tags)
    assert sorted_rows(corpus.select("id", "score")) == [(1, None), (3, 4)]
    assert tag_statistics.tag_scores(corpus, tags).collect() == [("x", 4.0, 2)]
    assert summaries.headline_counts(corpus).collect() == [(0, 0, 1, 0, 0, 2)]


def test_score_filter_bounds_are_inclusive(spark):
    scores = create_small_table(spark, zip([None, -1, 0, 10, 11]), "score int")
    assert sorted_rows(selection.filter_score(scores, 0, 10)) == [(0,), (10,)]
    assert sorted_rows(selection.filter_score(scores, None, 0)) == [(-1,), (0,)]


def test_top_tags_over_time_matches_union_of_per_tag_counts(forum):
    per_tag_dfs = (
        selection.project(
            summaries.questions_per_year(selection.filter_has_tag(forum.corpus, tag)),
            ["year", "count"],
            {"tag": tag},
        )
        for tag in TRACKED_TAGS
    )
    single_pass_df = tag_statistics.top_tags_over_time(forum.corpus, forum.tags)
    assert_same_table(
        single_pass_df, selection.union_all(per_tag_dfs).select(single_pass_df.columns)
    )


def test_quantile_sketches_merge_across_partitions_within_rank_error(
    spark, monkeypatch
):
    monkeypatch.setattr(sketches, "_MERGE_GROUPS", 4)
    df = spark.range(0, 1_000_000, numPartitions=16).select(
        lit(None).cast("string").alias("group"),
        when(col("id") % 2 == 1, col("id")).cast("int").alias("odd"),
        lit(None).cast("int").alias("missing"),
    )
    quantiles_df = sketches.approx_quantiles(df, "group", ["odd", "missing"])
    assert dict(quantiles_df.dtypes)["value"] == "int"
    quantiles = sorted_rows(quantiles_df)
    assert [row[:4] for row in quantiles] == [
        (None, "odd", p, 10**6) for p in (25, 50, 75, 90, 99)
    ]
    for _, _, percentile, _, value in quantiles:
        assert value % 2 == 1 and value == pytest.approx(percentile * 10_000, abs=500)

"""Edge case tests for column expressions."""

import random
import re
import time
from datetime import datetime
from functools import partial

import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from askmill.functions import labels, numeric, parsing, posts, text, vectors
from askmill.sources.tables import create_small_table
from tests import brute_force
from tests.forums import EDGE_CASE_TEXTS
from tests.support import session_settings


def evaluate(spark, column_fn, dtype, values):
    df = create_small_table(spark, enumerate(values), f"place int, value {dtype}")
    results = df.select("place", column_fn(col("value"))).orderBy("place").toArrow()
    return results.column(1).to_pylist()


CASES = {
    "strip_html": (
        text.strip_html,
        "string",
        [
            ("a<br>b", "ab"),
            ("&lt;x&gt;", "&lt;x&gt;"),
            ("1 < 2 > 0", "1  0"),
            ("<><b\n>$1", "<>$1"),
            ("a<<b>c<d<\\", "ac<d<\\"),
            (None, None),
        ],
    ),
    "text_length": (
        text.text_length,
        "string",
        [("", 0), ("e\u0301😀", 3), (None, None)],
    ),
    "tokenize": (
        text.tokenize,
        "string",
        [
            (" A  b,\nC#  ", ["", "a", "", "b,", "c#"]),
            (" \t", []),
            ("", []),
            (None, []),
        ],
    ),
    "tokenize without empty tokens": (
        partial(text.tokenize, drop_empty=True),
        "string",
        [(" A  b ", ["a", "b"])],
    ),
    "remove_stop_words": (
        partial(text.remove_stop_words, stop_words=["The"]),
        "array<string>",
        [(["", "the", "the,", "x", "x"], ["", "the,", "x", "x"]), ([], [])],
    ),
    "cast_numeric": (
        partial(numeric.cast_numeric, dtype="int"),
        "string",
        [("-7", -7), ("NA", None), ("2147483648", None)],
    ),
    "floor_power_of_two": (
        numeric.floor_power_of_two,
        "int",
        [
            (1, 1),
            (7, 4),
            (8, 8),
            (2**29 - 1, 2**28),
            (2**29, 2**29),
            (2**31 - 1, 2**30),
        ],
    ),
    "parse_integer": (
        parsing.parse_integer,
        "string",
        [
            ("+07", 7),
            ("1.0", None),
            (" 1", None),
            ("1\n", None),
            ("٣", None),
            ("9" * 19, None),
        ],
    ),
    "parse_utc_time": (
        parsing.parse_utc_time,
        "string",
        [
            ("2021-03-14T02:30:00Z", datetime(2021, 3, 14, 2, 30)),
            ("2021-02-29T00:00:00Z", None),
            ("2021-01-01T23:59:60Z", None),
            ("2021-01-01", None),
            ("now", None),
        ],
    ),
    "closed_status": (
        posts.closed_status,
        "string",
        [
            (None, "open"),
            ("NA", "open"),
            ("", "closed"),
            ("2012-12-26T03:45:49Z", "closed"),
        ],
    ),
    "closed_status of times": (
        posts.closed_status,
        "timestamp_ntz",
        [(None, "open"), (datetime(2020, 1, 1), "closed")],
    ),
    "creation_month": (
        posts.creation_month,
        "timestamp_ntz",
        [(datetime(2020, 1, 1), "2020-01"), (None, None)],
    ),
    "primary_tag": (
        posts.primary_tag,
        "array<string>",
        [(["b", "a"], "b"), ([], None)],
    ),
    "score_bucket": (
        posts.score_bucket,
        "int",
        [
            (-1, "negative"),
            (0, "zero"),
            (1, "low"),
            (10, "low"),
            (11, "high"),
            (None, "high"),
        ],
    ),
    "regression_bucket": (
        posts.regression_bucket,
        "int",
        [
            (0, "0"),
            (5, "1-5"),
            (6, "6-20"),
            (100, "21-100"),
            (101, "100+"),
            (-1, "100+"),
        ],
    ),
    "log_score": (posts.log_score, "int", [(0, 0.0), (-1, None), (None, None)]),
    "unlog_score": (
        lambda s: F.round(posts.unlog_score(posts.log_score(s)), 9),
        "int",
        [(41, 41)],
    ),
    "encode_label": (
        partial(labels.encode_label, labels=["b", "a"]),
        "string",
        [("a", 1.0), ("c", None), (None, None)],
    ),
    "decode_label": (
        partial(labels.decode_label, labels=["b", "a"]),
        "double",
        [
            (1.0, "a"),
            (None, "unknown"),
            (-0.5, "unknown"),
            (2.0, "unknown"),
            (1e30, "unknown"),
        ],
    ),
    "topic_label": (
        lambda words: labels.topic_label(lit(3), words),
        "array<string>",
        [
            ("= public if café var c++ void int".split(), "Topic: public / var / void"),
            (["", "only"], "Topic: only"),
            (["{", "=="], "Topic 3"),
        ],
    ),
    "argmax": (
        vectors.argmax,
        "array<double>",
        [([0.2, 0.4, 0.4], 1), ([0.0, 0.0], 0), ([], -1), (None, -1)],
    ),
}


@pytest.mark.parametrize("ansi", [True, False])
@pytest.mark.parametrize("name", CASES)
def test_edge_cases(spark, name, ansi):
    column_fn, dtype, cases = CASES[name]
    values, expected = zip(*cases, strict=True)
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert evaluate(spark, column_fn, dtype, values) == list(expected)


def random_texts(alphabet):
    rng = random.Random(1)
    return [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(alphabet, k=rng.randrange(12))) for _ in range(3000)),
    ]


def test_strip_html_matches_reference_regex(spark):
    pages = random_texts("<<>>a \n$\\")
    expected = [re.sub("<[^>]+>", "", page) for page in pages]
    assert evaluate(spark, text.strip_html, "string", pages) == expected


def test_strip_html_takes_linear_time_on_unclosed_brackets(spark):
    page = "<" * 1_000_000
    start_time = time.monotonic()
    assert evaluate(spark, text.strip_html, "string", [page]) == [page]
    assert time.monotonic() - start_time < 30


def test_tokenize_matches_brute_force(spark):
    documents = random_texts("aIÌİ,  \t\n\r\x0b\x0c\x1c\x85\u00a0\u2003😀")
    expected = [brute_force.tokens(document) for document in documents]
    assert evaluate(spark, text.tokenize, "string", documents) == expected


@pytest.mark.parametrize(("total", "mean"), [(393, 9.83), (-393, -9.83), (41, 1.03)])
def test_rounded_mean_rounds_half_away_from_zero(spark, total, mean):
    df = create_small_table(spark, [(total,), (None,)] + [(0,)] * 39, "x int")
    assert df.agg(numeric.rounded_mean(col("x"))).first()[0] == mean


@pytest.mark.parametrize(
    ("pairs", "r"),
    [
        ([(1.0, 3.0), (2.0, 1.0), (None, 50.0), (50.0, None)], -1.0),
        ([(0.1, 1.0), (0.1, 2.0), (0.1, 4.0)], None),
        ([(1.0, 1.0)], None),
    ],
)
def test_pearson_skips_incomplete_pairs_and_is_null_for_constants(spark, pairs, r):
    df = create_small_table(spark, pairs, "x double, y double")
    assert df.agg(numeric.pearson(col("x"), col("y"))).first()[0] == r


def test_vector_functions_accept_dense_and_sparse_vectors(spark):
    input_rows = [(Vectors.dense(1.0, 0.0),), (Vectors.sparse(9, {7: 2.0}),)]
    v = col("v")
    result_df = spark.createDataFrame(input_rows, ["v"]).select(
        vectors.vector_size(v), vectors.vector_sum(v), vectors.explode_vector(v)
    )
    assert sorted(result_df.collect()) == [
        (2, 1.0, 0, 1.0),
        (2, 1.0, 1, 0.0),
        (9, 2.0, 7, 2.0),
    ]

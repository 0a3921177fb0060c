"""Test that queries expressible in SQL match their reference SQL on sample, edge-case and empty data."""

from importlib import import_module

import pytest

from tests.support import assert_query_matches_sql

PLAN_MODULES = (
    "ingest",
    "exploration",
    "tags",
    "examples",
    "text",
    "updates",
    "streams",
    "publishing",
)


def iter_query_sql_pairs():
    for module_name in PLAN_MODULES:
        plan_module = import_module(f"askmill.plans.{module_name}")
        for attr_name, statement in vars(
            import_module(f"askmill.plans.{module_name}_sql")
        ).items():
            query = getattr(plan_module, attr_name.removesuffix("_SQL").lower(), None)
            if (
                attr_name.endswith("_SQL")
                and query
                and query.__module__ == plan_module.__name__
            ):
                yield pytest.param(query, statement, id=query.__name__)


@pytest.mark.parametrize(("query", "statement"), list(iter_query_sql_pairs()))
def test_query_matches_reference_sql(
    spark, sample_dir, odd_dir, empty_dir, query, statement
):
    assert_query_matches_sql(spark, query, statement, [sample_dir, odd_dir, empty_dir])

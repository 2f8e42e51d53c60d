"""Check that every plan with a reference SQL query returns the same columns and rows as that query."""

import importlib
import importlib.util

import pytest

from forumlens.plans import all_plans
from tests.support import PlanResults, assert_same_rows, run_sql


def get_reference_sql(plan) -> str | None:
    module = f"{plan.__module__}_sql"
    return importlib.util.find_spec(module) and getattr(
        importlib.import_module(module), plan.__name__.upper(), None
    )


PLANS = {
    name: (plan, statement)
    for name, plan in all_plans().items()
    if (statement := get_reference_sql(plan))
}


@pytest.fixture(scope="module")
def result(spark, awkward_dir, request):
    selected = (
        item for item in request.session.items if item.function is test_plan_matches_sql
    )
    return PlanResults(
        spark,
        awkward_dir,
        *(PLANS[item.callspec.params["name"]][0] for item in selected),
    )


def assert_matches_sql(actual, data_dir, sql):
    expected = run_sql(data_dir, sql)
    assert expected.num_rows > 0
    assert actual.columns == expected.column_names
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("name", PLANS)
def test_plan_matches_sql(result, awkward_dir, name):
    plan, sql = PLANS[name]
    assert_matches_sql(result[plan], awkward_dir, sql)


@pytest.mark.parametrize(
    "name",
    [
        "count_vectors",
        "embed_posts",
        "engagement_by_polarity",
        "engagement_growth",
        "word_cloud_terms",
    ],
)
def test_plan_matches_sql_on_large_input_path(spark, awkward_dir, as_if_large, name):
    plan, sql = PLANS[name]
    with as_if_large():
        assert_matches_sql(plan(spark, awkward_dir), awkward_dir, sql)

"""Check that each query with reference SQL returns the same schema and rows as that SQL."""

from functools import partial

import pytest

from cartloom.queries import sql
from cartloom.queries.catalog import all_queries
from tests import odd_shop
from tests.helpers import assert_results_equal, submit_concurrently, run_reference_sql

QUERIES = all_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if name in sql.names()]
ORDERED_QUERIES = (
    "dashboard_category_report",
    "dashboard_top_customers",
    "dashboard_prediction_report",
)


@pytest.fixture(scope="module", params=["supplied", "odd", "empty"])
def folder(request, data_dir, odd_folder, tmp_path_factory):
    if request.param == "empty":
        empty_dir = tmp_path_factory.mktemp("empty_shop")
        odd_shop.write(empty_dir, {name: [] for name in odd_shop.SCHEMAS})
        return empty_dir
    return odd_folder if request.param == "odd" else data_dir / "sf0.001"


@pytest.fixture(scope="module")
def results(request, spark, folder):
    """Run the queries for the selected tests concurrently and return their futures by name."""

    def run_query(name):
        return QUERIES[name](spark, str(folder)).toArrow()

    selected_tests = (
        item for item in request.session.items if item.path == request.path
    )
    query_names = [item.callspec.params["name"] for item in selected_tests]
    return submit_concurrently({name: partial(run_query, name) for name in query_names})


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(results, folder, name):
    assert_results_equal(
        results[name].result(),
        run_reference_sql(folder, name),
        ordered=name in ORDERED_QUERIES,
    )

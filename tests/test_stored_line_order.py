"""Non-incremental order lines are stored sorted by category and price to improve compression."""

import re

import pytest

from cartloom import tables
from cartloom.operators import categories, customers
from cartloom.queries.catalog import all_queries
from cartloom.session import materialize
from tests.helpers import (
    assert_results_equal,
    capture_plans,
    write_input_tables,
    get_shuffle_partition_sizes,
)


def make_join_partition_lines(spark):
    """Simulate one partition of the product join: lines for a subset of carts, sorted by cart."""
    return spark.range(60_000, numPartitions=1).selectExpr(
        "id * 30 + pmod(hash(id), 30) AS cart_id",
        "bigint(pmod(hash(id, 1), 1000000)) AS user_id",
        "DATE '2026-01-01' + int(id DIV 500) AS cart_date",
        "bigint(pmod(hash(id, 2), 500)) AS product_id",
        "left(md5(string(product_id % 8)), int(7 + product_id % 8)) AS category",
        "product_id + 0.99D AS unit_price",
        "bigint(pmod(hash(id, 3), 4)) AS quantity",
    )


@pytest.mark.parametrize("totals", [categories.totals, customers.user_totals])
def test_stored_sort_order_shuffles_fewer_bytes_than_cart_order(
    spark, warehouse, totals
):
    by_cart_df = materialize(make_join_partition_lines(spark))
    warehouse.replace(tables.ORDER_ITEMS, by_cart_df)
    stored_df = warehouse.read(tables.ORDER_ITEMS)
    # The last shuffle listed is the one directly downstream of the scan.
    stored_bytes, by_cart_bytes = (
        sum(get_shuffle_partition_sizes(totals(df))[-1])
        for df in (stored_df, by_cart_df)
    )
    assert stored_bytes < 0.9 * by_cart_bytes
    assert_results_equal(stored_df, by_cart_df)


@pytest.mark.parametrize(
    "name",
    [
        "data_test_suite",
        "check_not_null_rows",
        "revenue_reconciliation",
    ],
)
def test_one_off_builds_sort_order_lines_by_category_and_price(spark, tmp_path, name):
    plans = capture_plans(
        lambda: all_queries()[name](spark, write_input_tables(tmp_path))
    )
    assert re.search(r"Sort \[category#[^,]*, unit_price#[^,]*, cart_id#", plans)

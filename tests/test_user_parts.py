"""The final user totals shuffle must include per-category data only for high-volume users."""

import re

import pytest

from cartloom.operators import customers, line_totals
from cartloom.queries.catalog import all_queries
from tests.helpers import (
    assert_results_equal,
    capture_plans,
    write_input_tables,
    get_shuffle_partition_sizes,
)

# Captures the input operator of the shuffle that co-locates each user's partial aggregates.
LAST_SHUFFLE_INPUT_PATTERN = (
    r"hashpartitioning\(user_id#\w+, \d+\), REPARTITION_BY_COL.*\n(.*)"
)


def generate_order_lines(spark, num_categories, user_id_expr="pmod(hash(id), 3000)"):
    """Generate 120,000 order lines, with some null categories and null quantities in category 5."""
    return spark.range(120_000, numPartitions=8).selectExpr(
        "nullif(id DIV 4, 0) AS cart_id",
        f"bigint({user_id_expr}) AS user_id",
        "date_add(DATE '2026-01-01', pmod(hash(id, 1), 120)) AS cart_date",
        "id % 499 AS product_id",
        f"concat('category ', nullif(product_id % {num_categories}, 1)) AS category",
        "product_id / 4 AS unit_price",
        f"if(product_id % {num_categories} = 5, NULL, bigint(pmod(hash(id, 3), 9))) AS quantity",
    )


def test_final_shuffle_size_does_not_scale_with_category_count(spark):
    one_category_bytes, ten_category_bytes = (
        sum(
            get_shuffle_partition_sizes(
                customers.user_totals(generate_order_lines(spark, n))
            )[0]
        )
        for n in (1, 10)
    )
    assert ten_category_bytes < 1.5 * one_category_bytes


@pytest.mark.parametrize("categories", [4, 10])
def test_user_totals_match_line_totals_for_skewed_and_regular_users(spark, categories):
    user_id_expr = (
        "CASE id % 5 WHEN 0 THEN -1 WHEN 1 THEN NULL ELSE pmod(hash(id), 20000) END"
    )
    lines = generate_order_lines(spark, categories, user_id_expr)
    assert_results_equal(
        customers.user_totals(lines),
        customers.aggregate_user_totals(line_totals.of_lines(lines)),
    )


@pytest.mark.parametrize(
    "name",
    [
        "revenue_reconciliation",
        "dashboard_top_customers",
        "interest_model_class_metrics",
        "interest_model_confusion_matrix",
        "interest_model_feature_importance",
    ],
)
def test_favourite_category_is_selected_before_final_shuffle(spark, tmp_path, name):
    plans = capture_plans(
        lambda: all_queries()[name](spark, write_input_tables(tmp_path))
    )
    (shuffle_input,) = re.findall(LAST_SHUFFLE_INPUT_PATTERN, plans)
    assert "min(struct(fewer" in shuffle_input

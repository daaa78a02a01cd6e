"""The users table scales with the data, so neither the driver nor one task may hold all of it."""

import re

import pytest

from cartloom.queries.catalog import all_queries
from tests.helpers import cart, capture_plans, product, write_input_tables, user


@pytest.mark.parametrize(
    "name",
    [
        "prediction_global_metrics",
        "dashboard_prediction_report",
        "dashboard_top_customers",
        "interest_model_class_metrics",
        "interest_model_confusion_matrix",
        "interest_model_feature_importance",
    ],
)
def test_user_joins_use_sort_merge_instead_of_broadcast(spark, tmp_path, name):
    input_dir = write_input_tables(
        tmp_path,
        raw_products=[product(1)],
        raw_users=[user(5)],
        raw_carts=[cart(1, 5, [(1, 1)])],
    )
    plans = capture_plans(lambda: all_queries()[name](spark, input_dir))
    assert set(re.findall(r"(\w+Join) \[user_id", plans)) == {"SortMergeJoin"}

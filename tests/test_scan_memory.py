"""Cart scans must pipeline lines into a shuffle so task memory does not grow with split size."""

import re

import pytest

from cartloom.queries.catalog import all_queries
from tests.helpers import capture_plans

# Captures the first operator after the carts are exploded, skipping row-wise Project and Filter.
POST_SCAN_OPERATOR_PATTERN = (
    r"- (\w+) .*\n(?:.*- (?:Project|Filter) .*\n)*.*- Generate inline\(products"
)


@pytest.mark.parametrize(
    "name",
    [
        "data_test_suite",
        "check_not_null_rows",
        "dashboard_prediction_report",
        "revenue_reconciliation",
        "category_revenue_trend",
        "user_totals",
        "dashboard_top_customers",
        "interest_model_class_metrics",
        "interest_model_confusion_matrix",
        "interest_model_feature_importance",
    ],
)
def test_scanned_lines_feed_directly_into_shuffle(spark, odd_folder, name):
    plans = capture_plans(lambda: all_queries()[name](spark, str(odd_folder)))
    assert set(re.findall(POST_SCAN_OPERATOR_PATTERN, plans)) == {"Exchange"}

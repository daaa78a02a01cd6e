"""Sales aggregation tasks hold a buffer per cart and user, so those buffers must stay small."""

import re

from cartloom.operators import reports
from cartloom.session import materialize
from cartloom.sources.literals import create_literal_df
from tests.helpers import get_final_plan, collect_tuples

LINES_SCHEMA = "category string, cart_id bigint, user_id bigint, quantity bigint, unit_price double"


def test_partial_aggregate_by_cart_and_user_has_no_sums(spark):
    rows = [("a", 2, 2, 2, 1.5), ("a", 2, 3, 2, 1.5), ("a", None, 2, 3, None)]
    lines = materialize(
        create_literal_df(spark, LINES_SCHEMA, [*rows, (None, 2, None, None, 4.0)])
    )
    sales = reports.aggregate_sales(lines, "category")
    first_aggregate = re.findall(r"functions=\[(.*?)\]", get_final_plan(sales))[-1]
    assert "sum" not in first_aggregate
    assert collect_tuples(sales) == [(None, 1, 0, 1, None), ("a", 1, 2, 3, 6 * 10**18)]

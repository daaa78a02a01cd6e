"""Tests that a batch limits scans of the changes it propagates without losing rows."""

from cartloom import tables
from cartloom.operators.changes import compute_changes, to_signed_rows
from cartloom.plans.derivations import resolve_derivations
from cartloom.plans.refresh import apply_batch, full_refresh
from cartloom.session import materialize
from cartloom.sources.literals import create_literal_df
from tests.helpers import (
    cart,
    get_final_plan,
    landed,
    capture_plans,
    product,
    settings,
    collect_tuples,
)


def compute_stock_changes(spark, old, new):
    old, new = (
        create_literal_df(spark, "id bigint, level int", rows) for rows in (old, new)
    )
    return materialize(compute_changes(old, new, ["id"]))


def test_signed_rows_require_one_scan(spark):
    changes = compute_stock_changes(spark, [(1, 1), (2, 2)], [(2, 5), (3, 3)])
    assert get_final_plan(to_signed_rows(changes)).count("FileScan") == 1


def test_signed_rows_preserve_nulls_and_duplicates(spark):
    changes = compute_stock_changes(
        spark, [(None, None), (1, 1), (2, 2)], [(1, None), (2, 2), (3, None)]
    )
    expected = [(None, None, -1), (1, None, 1), (1, 1, -1), (3, None, 1)]
    assert collect_tuples(to_signed_rows(changes)) == expected
    assert collect_tuples(to_signed_rows(changes.union(changes))) == [
        r for r in expected for _ in range(2)
    ]
    assert collect_tuples(to_signed_rows(changes.limit(0))) == []


def test_batch_limits_change_scans_for_recategorized_order_lines(spark, warehouse):
    derivations = resolve_derivations(tables.REVENUE_BY_CATEGORY)
    toys = [product(product_id, 2.0, "toys") for product_id in (1, 2, 3)]
    carts = [cart(1, 7, [(1, 1), (2, 1), (3, 1)]), cart(2, 8, [(1, 1), (2, 1)])]
    carts += [cart(None, None, [(1, 1), (2, None)])]
    full_refresh(warehouse, landed(spark, products=toys, carts=carts), derivations)

    tools = [product(product_id, 3.0, "tools", file="x") for product_id in (1, 2, 2)]
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plans = capture_plans(
            lambda: apply_batch(warehouse, landed(spark, products=tools), derivations)
        )
    assert 0 < plans.count("order_items/changes") <= 5
    columns = ("category", "total_orders", "unique_customers", "total_revenue")
    assert collect_tuples(warehouse.read(tables.REVENUE_BY_CATEGORY), *columns) == [
        ("tools", 2, 2, 15.0),
        ("toys", 1, 1, 2.0),
    ]

import random
from dataclasses import replace
from pathlib import Path

import pytest

from cartloom import tables
from cartloom.errors import BadInput, BuildFailedError
from cartloom.plans.derivations import DERIVATIONS, ONE_OFF_DERIVATIONS, Derivation
from cartloom.plans.refresh import apply_batch, compute_control_totals, full_refresh
from cartloom.sources.warehouse import Warehouse
from tests import odd_shop
from tests.helpers import (
    assert_tables_match_reference,
    cart,
    crash_before_commit,
    landed,
    product,
    collect_tuples,
    user,
)


def make_shuffled_batches(spark, num_batches):
    """Shuffle the odd_shop records into batches so that source files and ties span batches."""
    raw_tables = odd_shop.tables(seed=1)
    records = {entity: raw_tables[f"raw_{entity}"] for entity in tables.ENTITIES}
    for rows in records.values():
        random.Random(5).shuffle(rows)
    return [
        landed(spark, **{e: r[i::num_batches] for e, r in records.items()})
        for i in range(num_batches)
    ]


def forbid_rebuilds(monkeypatch):
    def fail_on_rebuild(derivation, _):
        raise AssertionError(f"{derivation.table} was rebuilt in full")

    monkeypatch.setattr(Derivation, "rebuild", fail_on_rebuild)


def make_small_shop(spark):
    products = [product(1, 2.0, "toys"), product(2, 5.0, "tools")]
    carts = [cart(1, 7, [(1, 3), (9, 1)]), cart(2, 8, [(2, 1)])]
    return landed(spark, products=products, users=[user(7), user(8)], carts=carts)


def test_out_of_order_batches_match_full_refresh(
    spark, warehouse, odd_folder, monkeypatch
):
    first_batch, *remaining_batches = make_shuffled_batches(spark, 4)
    apply_batch(warehouse, first_batch)
    forbid_rebuilds(monkeypatch)
    for batch in remaining_batches:
        apply_batch(warehouse, batch)
    assert_tables_match_reference(warehouse, odd_folder)

    revisions = list(map(warehouse.revision, tables.CORE_TABLES))
    apply_batch(warehouse, remaining_batches[-1])
    apply_batch(warehouse, first_batch)
    assert list(map(warehouse.revision, tables.CORE_TABLES)) == revisions


def test_retry_completes_batch_after_repeated_partial_failures(
    spark, warehouse, odd_folder, monkeypatch
):
    initial_batch, batch = make_shuffled_batches(spark, 2)
    full_refresh(warehouse, initial_batch)
    forbid_rebuilds(monkeypatch)
    for table in (
        tables.STG_CARTS,
        tables.REVENUE_BY_CATEGORY,
        tables.USER_PURCHASE_SUMMARY,
    ):
        with crash_before_commit(table), pytest.raises(BuildFailedError) as exc_info:
            apply_batch(Warehouse(spark, warehouse.root, publish=False), batch)
        assert exc_info.value.statuses[str(table)] == "failed"
    apply_batch(Warehouse(spark, warehouse.root, publish=False), batch)
    assert_tables_match_reference(warehouse, odd_folder)


def test_reassigning_lines_deletes_empty_category_and_user_aggregates(spark, warehouse):
    full_refresh(warehouse, make_small_shop(spark))
    products = [product(1, 3.0, "tools", file="x"), product(9, 1.0, "tools", file="x")]
    apply_batch(
        warehouse,
        landed(spark, products=products, carts=[cart(2, 7, [(2, 1)], file="x")]),
    )
    assert collect_tuples(warehouse.read(tables.REVENUE_BY_CATEGORY)) == [
        ("tools", 2, 1, 5, 15.0, 3.0, 15.0, 3)
    ]
    assert collect_tuples(
        warehouse.read(tables.USER_FEATURES), "user_id", "total_spend"
    ) == [(7, 15.0)]


def test_order_date_range_shrinks_only_when_boundary_date_has_no_lines(
    spark, warehouse
):
    def make_order(cart_id, user_id, day, file="a"):
        return cart(cart_id, user_id, [(1, 1)], file=file, date=f"2026-01-0{day}")

    carts = [
        make_order(1, 7, 1),
        make_order(2, 7, 3),
        make_order(3, 7, 5),
        make_order(4, 7, 5),
    ]
    carts += [make_order(5, None, 2), make_order(6, None, 4)]
    full_refresh(warehouse, landed(spark, products=[product(1)], users=[], carts=carts))
    updated_carts = [
        make_order(1, 8, 1, "b"),
        make_order(4, 8, 5, "b"),
        make_order(6, None, 1, "b"),
    ]
    apply_batch(warehouse, landed(spark, carts=updated_carts))
    summary = warehouse.read(tables.USER_PURCHASE_SUMMARY)
    select_exprs = [
        "user_id",
        "total_orders",
        "day(first_order_date)",
        "day(last_order_date)",
    ]
    assert collect_tuples(summary.selectExpr(*select_exprs)) == [
        (None, 2, 1, 2),
        (7, 2, 3, 5),
        (8, 2, 1, 5),
    ]


def test_user_rename_updates_only_staging_and_one_summary_row(spark, warehouse):
    full_refresh(warehouse, make_small_shop(spark))
    apply_batch(warehouse, landed(spark, users=[user(8, first="Bo", file="x")]))
    changes = warehouse.changes_since(tables.USER_PURCHASE_SUMMARY, 1)
    assert collect_tuples(changes, "user_id", "full_name") == [(8, "Bo Lee")]
    changed_tables = [
        table for table in tables.CORE_TABLES if warehouse.revision(table) > 1
    ]
    assert changed_tables == [tables.STG_USERS, tables.USER_PURCHASE_SUMMARY]


def test_apply_batch_cleans_up_scratch_files(spark, warehouse):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    (checkpoint_dir / "someone else's").mkdir()
    full_refresh(warehouse, make_small_shop(spark))
    paths_before = set(checkpoint_dir.iterdir())
    batch = landed(
        spark, products=[product(1, 4.0, file="x")], carts=[cart(3, 8, [(2, 1)])]
    )
    apply_batch(warehouse, batch)
    assert set(checkpoint_dir.iterdir()) == paths_before


def test_table_is_rebuilt_after_missing_multiple_batches(spark, warehouse):
    full_refresh(warehouse, make_small_shop(spark))
    for cart_id in (3, 4):
        apply_batch(
            warehouse, landed(spark, carts=[cart(cart_id, 8, [(2, 1)])]), derived=()
        )
    apply_batch(warehouse, {})
    features = warehouse.read(tables.USER_FEATURES)
    assert collect_tuples(features, "user_id", "total_orders") == [(7, 1), (8, 3)]


def test_build_failure_skips_only_downstream_tables(spark, warehouse):
    def fail_build(*_):
        raise ValueError("made-up failure")

    summary_table = tables.USER_PURCHASE_SUMMARY
    derivations = [
        replace(d, build=fail_build) if d.table == summary_table else d
        for d in DERIVATIONS
    ]
    with pytest.raises(BuildFailedError) as exc_info:
        full_refresh(warehouse, make_small_shop(spark), derivations)
    unwritten = {
        t: status
        for t, status in exc_info.value.statuses.items()
        if status != "written"
    }
    assert unwritten == {str(summary_table): "failed", "ml.user_features": "skipped"}
    assert warehouse.exists(tables.REVENUE_BY_CATEGORY)


def test_one_off_build_skips_line_totals_and_supports_later_batches(spark, warehouse):
    full_refresh(warehouse, make_small_shop(spark), ONE_OFF_DERIVATIONS)
    assert not warehouse.exists(tables.LINE_TOTALS)
    apply_batch(warehouse, landed(spark, carts=[cart(3, 8, [(2, 1)])]))
    assert collect_tuples(warehouse.read(tables.USER_FEATURES), "total_orders") == [
        (1,),
        (2,),
    ]


def test_out_of_range_price_raises_descriptive_error_only_when_product_is_sold(
    spark, warehouse
):
    inputs = make_small_shop(spark) | landed(
        spark, products=[product(1, 2.0), product(5, 1e20)]
    )
    full_refresh(warehouse, inputs)
    totals = dict(
        collect_tuples(compute_control_totals(warehouse), "table_name", "control_total")
    )
    assert totals["stg_products"] == 1e20
    with pytest.raises(
        BuildFailedError, match=r"product 2 sells 1 at 1e\+17"
    ) as exc_info:
        apply_batch(warehouse, landed(spark, products=[product(2, 1e17)]))
    assert isinstance(exc_info.value.__cause__, BadInput)

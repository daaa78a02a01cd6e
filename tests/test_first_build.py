"""Shuffle and correctness tests for the initial build of incrementally updated tables."""

import pytest
from pyspark.sql import functions as F

from cartloom import tables
from cartloom.operators import line_totals, staging
from cartloom.plans.refresh import replace_staged
from cartloom.session import materialize
from tests.helpers import (
    LARGE_SCALE_CONF,
    assert_results_equal,
    get_final_plan,
    generate_shop,
    capture_plans,
    settings,
    get_shuffle_partition_sizes,
)


def make_sorted_lines(spark, user_id_expr="pmod(hash(id DIV 3), 3000)"):
    """Generate order lines sorted by cart ID, with occasional nulls in most columns."""
    return spark.range(60_000, numPartitions=16).selectExpr(
        "if(id % 101 = 0, NULL, id DIV 3 - 500) AS cart_id",
        f"bigint({user_id_expr}) AS user_id",
        "DATE '2026-01-01' + nullif(pmod(hash(id DIV 3, 1), 30), 0) AS cart_date",
        "bigint(pmod(hash(id, 2), 500)) AS product_id",
        "concat('category ', nullif(product_id % 5, 0)) AS category",
        "nullif(product_id, 7) / 4 AS unit_price",
        "bigint(nullif(pmod(hash(id, 3), 9), 8)) AS quantity",
        "quantity * unit_price AS revenue",
    )


def aggregate_as_single_batch(lines_df):
    return line_totals.compute_deltas(lines_df.withColumn("sign", F.lit(1)), lines_df)


def test_staging_range_partitions_carts_in_one_shuffle(spark, warehouse):
    carts_df = generate_shop(spark)["carts"]
    assert (
        capture_plans(lambda: replace_staged(warehouse, "carts", carts_df)).count(
            "Exchange"
        )
        == 1
    )
    num_ranges = len(warehouse.range_starts(tables.STG_CARTS)) + 1
    num_tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert (
        1
        < num_ranges
        <= len(warehouse.read(tables.STG_CARTS).inputFiles())
        < num_ranges + num_tasks
    )


@pytest.mark.parametrize("busy", ["-1", "NULL"])
def test_staging_avoids_partition_skew_on_hot_cart_id(spark, busy):
    carts_df = generate_shop(spark, f"if(id % 2 = 0, {busy}, id DIV 6)", "id DIV 4")[
        "carts"
    ]
    lines_df = staging.stage_cart_history(carts_df, in_id_ranges=True)
    assert all(
        max(shuffle) < sum(shuffle) / 4
        for shuffle in get_shuffle_partition_sizes(lines_df)
    )
    assert_results_equal(lines_df, staging.stage_entity("carts", carts_df))


def test_initial_totals_shuffle_bytes_per_line_are_bounded(spark):
    lines_df = make_sorted_lines(spark)
    assert (
        sum(map(sum, get_shuffle_partition_sizes(line_totals.of_lines(lines_df))))
        / lines_df.count()
        < 35
    )


@pytest.mark.parametrize("guest", ["-1", "NULL"])
def test_initial_totals_match_single_batch(spark, guest):
    lines_df = make_sorted_lines(
        spark, f"if(id % 4 = 0, {guest}, nullif(id DIV 6 % 300, 0))"
    )
    assert_results_equal(
        line_totals.of_lines(lines_df), aggregate_as_single_batch(lines_df)
    )


def test_initial_totals_scan_input_twice(spark):
    lines_df = materialize(make_sorted_lines(spark, "if(id % 4 = 0, -1, id % 300)"))
    assert get_final_plan(line_totals.of_lines(lines_df)).count("FileScan") == 2


def test_initial_totals_avoid_partition_skew_on_hot_user_id(spark):
    lines_df = make_sorted_lines(spark, "if(id % 2 = 0, -1, id % 3000)")
    with settings(spark, LARGE_SCALE_CONF):
        shuffles = get_shuffle_partition_sizes(line_totals.of_lines(lines_df))
    assert all(max(shuffle) < sum(shuffle) / 10 for shuffle in shuffles)


@pytest.mark.parametrize(
    "odd",
    [
        lambda df: df.union(df),
        lambda df: df.limit(0),
        lambda df: df.replace(3, None, "product_id").replace(2, -5, "quantity"),
        lambda df: df.withColumn("quantity", F.lit(None).cast("bigint")),
        lambda df: df.withColumn("unit_price", F.col("unit_price") / 7),
    ],
    ids=[
        "repeated",
        "empty",
        "null product and returns",
        "no quantities",
        "long prices",
    ],
)
def test_initial_totals_match_single_batch_on_edge_cases(spark, odd):
    lines_df = odd(
        make_sorted_lines(spark, "if(id % 4 < 2, nullif(id % 4, 0), id DIV 6 % 300)")
    )
    assert_results_equal(
        line_totals.of_lines(lines_df), aggregate_as_single_batch(lines_df)
    )

"""Tests for the shuffle and write volume of builds per order line."""

import pyarrow.parquet as pq
import pytest

from cartloom import tables
from cartloom.operators import categories, customers
from tests.helpers import (
    LARGE_SCALE_CONF,
    settings,
    get_shuffle_partition_sizes,
    collect_tuples,
)

NUM_LINES = 120_000


def make_scattered_lines(spark, user_id_expr="pmod(hash(id), 3000)"):
    """Generate order lines with few rows per user or cart in each partition, as at large scale."""
    return spark.range(NUM_LINES, numPartitions=16).selectExpr(
        "id AS cart_id",
        f"bigint({user_id_expr}) AS user_id",
        "date_add(DATE '2026-01-01', pmod(hash(id, 1), 120)) AS cart_date",
        "bigint(pmod(hash(id, 2), 500)) AS product_id",
        "concat('category ', product_id % 4) AS category",
        "product_id / 4 AS unit_price",
        "bigint(pmod(hash(id, 3), 9)) AS quantity",
    )


def shuffle_bytes_per_line(df):
    return sum(map(sum, get_shuffle_partition_sizes(df))) / NUM_LINES


def test_user_totals_shuffle_bytes_per_line_are_bounded(spark):
    assert (
        shuffle_bytes_per_line(customers.user_totals(make_scattered_lines(spark))) < 50
    )


def test_user_totals_shuffle_aggregates_once(spark):
    assert (
        len(
            get_shuffle_partition_sizes(
                customers.user_totals(make_scattered_lines(spark))
            )
        )
        == 2
    )


@pytest.mark.parametrize("guest", ["-1", "NULL"])
def test_user_totals_avoid_partition_skew_on_hot_user_id(spark, guest):
    lines_df = make_scattered_lines(spark, f"if(id % 3 = 0, {guest}, id % 3000)")
    with settings(spark, LARGE_SCALE_CONF):
        totals_df = customers.user_totals(lines_df)
        largest_shuffle = max(get_shuffle_partition_sizes(totals_df), key=sum)
    assert max(largest_shuffle) < sum(largest_shuffle) / 10
    assert collect_tuples(totals_df.filter(f"user_id <=> {guest}"), "total_orders") == [
        (NUM_LINES // 3,)
    ]


def test_distinct_count_ids_are_shuffled_without_sum_columns(spark):
    assert shuffle_bytes_per_line(categories.totals(make_scattered_lines(spark))) < 28


def test_tables_use_zstd_compression(spark, warehouse):
    warehouse.replace(tables.ORDER_ITEMS, make_scattered_lines(spark))
    file = warehouse.read(tables.ORDER_ITEMS).inputFiles()[0]
    assert pq.read_metadata(file).row_group(0).column(0).compression == "ZSTD"

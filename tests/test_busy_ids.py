"""Tests that hot keys are split across tasks even when they are a small fraction of the table."""

from cartloom.operators import customers, skew
from tests.helpers import LARGE_SCALE_CONF, settings, get_shuffle_partition_sizes


def make_skewed_table(spark, key_column):
    """Return 100 million rows, where 1 in 700 has key 7 and 1 in 7,000 has key 8."""
    return spark.range(100_000_000).selectExpr(
        f"CASE WHEN id % 700 = 0 THEN 7 WHEN id % 7000 = 1 THEN 8 ELSE 9 + id END AS {key_column}"
    )


def test_detects_hot_product_key_with_small_fraction_of_rows(spark):
    assert skew.find_hot_keys(make_skewed_table(spark, "product_id"), "product_id") == [
        [7]
    ]


def test_distributes_hot_user_key_with_small_fraction_of_rows(spark):
    lines_df = spark.range(140_000).selectExpr(
        "id AS cart_id",
        "7L AS user_id",
        "DATE '2026-01-01' AS cart_date",
        "string(id % 4) AS category",
        "1.5D AS unit_price",
        "1L AS quantity",
    )
    with settings(spark, LARGE_SCALE_CONF):
        totals_df = customers.user_totals(lines_df, make_skewed_table(spark, "user_id"))
        partition_sizes = max(get_shuffle_partition_sizes(totals_df), key=sum)
    assert max(partition_sizes) < sum(partition_sizes) / 10

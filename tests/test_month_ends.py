"""Tests for month-end category revenue: shuffles and correctness over a long history."""

import random
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from cartloom.operators import history
from cartloom.queries import reports
from tests.helpers import (
    LARGE_SCALE_CONF,
    assert_results_equal,
    cart,
    generate_shop,
    product,
    settings,
    write_input_tables,
    get_shuffle_partition_sizes,
    run_reference_sql,
    collect_tuples,
)


def with_load_month(month, record):
    return record | {"loaded_at": datetime(2010 + month // 12, month % 12 + 1, 5)}


def measure_month_end_shuffles(spark, shop):
    with settings(spark, LARGE_SCALE_CONF):
        return get_shuffle_partition_sizes(
            history.category_revenue_by_month_end(shop["products"], shop["carts"])
        )


def test_carts_and_users_are_counted_in_one_shuffle_after_staging_and_pricing(spark):
    sizes = [
        sum(shuffle)
        for shuffle in measure_month_end_shuffles(spark, generate_shop(spark))
    ]
    assert len([size for size in sizes if size > max(sizes) / 5]) == 3


@pytest.mark.parametrize("column", ["id", "user_id"])
def test_month_end_revenue_avoids_partition_skew_on_hot_key(spark, column):
    shop = generate_shop(spark)
    skewed_key = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col(column))
    shuffles = measure_month_end_shuffles(
        spark, shop | {"carts": shop["carts"].withColumn(column, skewed_key)}
    )
    assert max(map(max, shuffles)) < max(map(sum, shuffles)) / 10


def test_customer_is_not_counted_while_cart_is_reassigned(spark, tmp_path):
    carts = [
        with_load_month(month, cart(1, user_id, [(1, 2)], file=f"{month}"))
        for month, user_id in enumerate([7, None, 7])
    ]
    input_dir = write_input_tables(
        tmp_path, raw_products=[with_load_month(0, product(1))], raw_carts=carts * 2
    )
    assert collect_tuples(reports.rebuild_as_of(spark, input_dir)) == [
        (date(2010, 1, 31), "tools", 1, 1, 2, 2.0),
        (date(2010, 2, 28), "tools", 1, 0, 2, 2.0),
        (date(2010, 3, 31), "tools", 1, 1, 2, 2.0),
    ]


@pytest.mark.parametrize("month_count", [0, 1, 60, 61, 130])
def test_rebuild_matches_reference_with_gaps_nulls_and_duplicates(
    spark, tmp_path, month_count
):
    # Synthetic data; the randomized file names make many of the records late-arriving.
    rng = random.Random(month_count)
    products, carts = [], []
    for month in rng.sample(range(170), month_count) * 4:
        file_name = f"{month + rng.randrange(9):03}"
        price = rng.choice([None, 0.0, 0.335, 7.5])
        category = rng.choice([None, "a", "b"])
        product_id, cart_id, user_id = (
            rng.choice([None, *range(n)]) for n in (4, 30, 12)
        )
        lines = [
            (rng.choice([None, *range(5)]), rng.choice([None, -1, 0, 3]))
            for _ in range(3)
        ]
        products.append(
            with_load_month(month, product(product_id, price, category, file_name))
        )
        carts.append(
            with_load_month(
                month, cart(cart_id, user_id, lines[: rng.randrange(6)], file_name)
            )
        )
    input_dir = write_input_tables(
        tmp_path, raw_products=products * 2, raw_carts=carts + carts[::3]
    )
    assert_results_equal(
        reports.rebuild_as_of(spark, input_dir),
        run_reference_sql(input_dir, "rebuild_as_of"),
    )

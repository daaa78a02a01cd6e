"""Tests that order lines built directly from landed records use one shuffle, even with key skew."""

import pytest

from cartloom.operators import business, staging
from cartloom.plans import direct
from tests.helpers import (
    LARGE_SCALE_CONF,
    assert_results_equal,
    generate_shop,
    settings,
    get_shuffle_partition_sizes,
)


def test_order_lines_are_shuffled_once(spark):
    with settings(spark, LARGE_SCALE_CONF):
        sizes = [
            sum(shuffle)
            for shuffle in get_shuffle_partition_sizes(
                direct.build_order_lines(generate_shop(spark))
            )
        ]
    assert max(sizes) > 0.9 * sum(sizes)


@pytest.mark.parametrize(
    "ids",
    [
        {"product_id": "if(id % 3 = 0, 1, id % 900)"},
        {
            "product_id": "if(id % 3 = 0, 1, id % 900)",
            "cart_id": "if(id % 3 = 0, -1, id)",
        },
        {
            "product_id": "if(id % 3 = 0, 1, id % 900)",
            "cart_id": "if(id % 3 = 0, NULL, id)",
        },
    ],
)
def test_hot_key_does_not_skew_partitions_or_change_results(spark, ids):
    shop = generate_shop(spark, **ids)
    with settings(spark, LARGE_SCALE_CONF):
        lines_df = direct.build_order_lines(shop)
        largest_shuffle = max(get_shuffle_partition_sizes(lines_df), key=sum)
    assert max(largest_shuffle) < sum(largest_shuffle) / 10
    staged_df = staging.stage_entity("carts", shop["carts"])
    assert_results_equal(
        lines_df, business.order_items(staged_df, direct.build_product_catalogue(shop))
    )

import pytest
from cartloom.operators import business, categories, customers, staging
from cartloom.sources.literals import create_literal_df
from tests.helpers import cart, landed, product, collect_tuples, user

# Sample data: three products in two categories, purchased in two carts.
PRODUCTS = [
    product(10, 25.0, "clothing", title="T-shirt"),
    product(11, 50.0, "clothing", title="Jacket"),
    product(20, 100.0, "jewelery", title="Ring"),
]
CARTS = [cart(1, 1, [(10, 3), (20, 1)]), cart(2, 2, [(11, 1)])]


def build_order_lines(spark, products, carts):
    raw_dfs = landed(spark, carts=carts, products=products)
    return business.order_items(
        *(staging.stage_entity(entity, df) for entity, df in raw_dfs.items())
    )


def build_summary_and_users(spark, products, carts, users):
    users_df = staging.stage_entity("users", landed(spark, users=users)["users"])
    return (
        customers.user_purchase_summary(
            build_order_lines(spark, products, carts), users_df
        ),
        users_df,
    )


def test_revenue_is_quantity_times_price(spark):
    lines_df = build_order_lines(spark, PRODUCTS, CARTS)
    assert collect_tuples(
        lines_df, "cart_id", "product_name", "unit_price", "quantity", "revenue"
    ) == [
        (1, "Ring", 100.0, 1, 100.0),
        (1, "T-shirt", 25.0, 3, 75.0),
        (2, "Jacket", 50.0, 1, 50.0),
    ]


def test_revenue_by_category_metrics(spark):
    assert collect_tuples(
        categories.revenue_by_category(build_order_lines(spark, PRODUCTS, CARTS))
    ) == [
        ("clothing", 2, 2, 4, 125.0, 37.5, 62.5, 2),
        ("jewelery", 1, 1, 1, 100.0, 100.0, 100.0, 1),
    ]


def test_user_features_join_city_to_purchase_summary(spark):
    schema = (
        "user_id bigint, total_orders bigint, total_items_purchased bigint, total_spend double, "
        "avg_item_spend double, avg_order_value double, favorite_category string, "
        "unique_categories_bought bigint"
    )
    first_row = (1, 3, 7, 250.0, 35.71, 83.33, "electronics", 2)
    second_row = (2, 1, 2, 60.0, 30.0, 60.0, "clothing", 1)
    users_df = create_literal_df(
        spark, "user_id bigint, city string", [(1, "Oslo"), (2, "Stockholm")]
    )
    features_df = business.user_features(
        create_literal_df(spark, schema, [first_row, second_row]), users_df
    )
    assert collect_tuples(features_df) == [
        (*first_row, "Oslo"),
        (*second_row, "Stockholm"),
    ]


def test_drops_order_lines_with_null_or_unknown_products(spark):
    lines_df = build_order_lines(
        spark, [product(1), product(None)], [cart(1, 1, [(1, 1), (2, 1), None])]
    )
    assert collect_tuples(lines_df, "product_id") == [(1,)]


def test_avg_order_value_uses_rounded_spend_and_revenue_per_customer_uses_exact_sum(
    spark,
):
    one_user_carts = [cart(1, 1, [(1, 1)]), cart(2, 1, [(1, 0)])]
    two_user_carts = [cart(1, 1, [(1, 1)]), cart(2, 2, [(1, 0)])]
    totals_df = customers.user_totals(
        build_order_lines(spark, [product(1, 0.005)], one_user_carts)
    )
    revenue_df = categories.revenue_by_category(
        build_order_lines(spark, [product(1, 0.005)], two_user_carts)
    )
    assert collect_tuples(
        totals_df, "total_spend", "avg_item_spend", "avg_order_value"
    ) == [(0.01, 0.0, 0.01)]
    assert collect_tuples(revenue_df, "total_revenue", "revenue_per_customer") == [
        (0.01, 0.0)
    ]


def test_favorite_category_handles_ties_and_nulls(spark):
    products = [
        product(1, category="a"),
        product(2, category="B"),
        product(3, category=None),
    ]
    carts = [
        cart(1, 1, [(1, 2), (2, 2), (3, 2)]),
        cart(2, 2, [(1, None), (2, 9)]),
        cart(3, 3, [(1, 1), (3, 2)]),
        cart(4, None, [(1, 1)]),
    ]
    totals_df = customers.user_totals(build_order_lines(spark, products, carts))
    expected = [(None, None), (1, "B"), (2, "a"), (3, None)]
    assert collect_tuples(totals_df, "user_id", "favorite_category") == expected


def test_unknown_user_has_null_name_in_summary_and_no_features(spark):
    carts = [cart(user_id, user_id, [(1, 1)]) for user_id in (1, 2, 3)]
    users = [user(1), user(2, first=None), user(4)]
    summary_df, users_df = build_summary_and_users(spark, [product(1)], carts, users)
    assert collect_tuples(summary_df, "user_id", "full_name") == [
        (1, "Ann Lee"),
        (2, None),
        (3, None),
    ]
    assert collect_tuples(business.user_features(summary_df, users_df), "user_id") == [
        (1,),
        (2,),
    ]

"""Dashboard metrics and sales reports built on order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartloom.functions import money
from cartloom.operators.customers import category_sort_key, aggregate_with_favorite
from cartloom.operators.joins import join_dimension
from cartloom.operators.ranking import top_n_per_key

PREDICTION_REPORT_SCHEMA = (
    "user_id bigint, actual_category string, predicted_category string, "
    "prediction_confidence double, total_spend double, total_orders bigint"
)


def aggregate_sales(lines: DataFrame, *keys: str) -> DataFrame:
    """Aggregate orders, customers, lines and exact revenue ``amount`` per group, or overall.

    Each task keeps an aggregation buffer for every cart and user it sees. To keep wide sums out of
    those buffers, lines are counted per quantity and price, and revenue is computed post-shuffle.
    """
    is_sale, is_cart, is_user = (F.col("place") == position for position in range(3))
    values = F.posexplode(F.array("quantity", "cart_id", "user_id")).alias(
        "place", "value"
    )
    partial_counts = (
        lines.select(*keys, "unit_price", values)
        .withColumn("unit_price", F.when(is_sale, F.col("unit_price")))
        .groupBy("value", "unit_price", "place", *keys)
        .agg(F.count_if(is_sale).alias("lines"))
    )
    return partial_counts.groupBy(*keys).agg(
        F.count(F.when(is_cart, F.col("value"))).alias("total_orders"),
        F.count(F.when(is_user, F.col("value"))).alias("unique_customers"),
        F.zeroifnull(F.sum("lines")).alias("lines"),
        F.sum(F.col("lines") * money.line_amount("value")).alias("amount"),
    )


def build_overview(lines: DataFrame) -> DataFrame:
    """Return the overview metrics as one row. ``total_items_sold`` counts lines, not units."""
    return aggregate_sales(lines).select(
        F.col("unique_customers").alias("total_customers"),
        "total_orders",
        money.to_dollars(F.col("amount")).alias("total_revenue"),
        F.col("lines").alias("total_items_sold"),
        money.format_currency(F.col("amount")).alias("revenue_label"),
    )


def build_category_report(categories: DataFrame) -> DataFrame:
    """Return category metrics sorted by revenue descending, nulls first."""
    return categories.select(
        "category",
        "total_revenue",
        "unique_customers",
        "total_items_sold",
        "revenue_per_customer",
    ).orderBy(F.desc_nulls_first("total_revenue"), "category")


def get_top_customers(summary: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` customers by total spend, nulls first."""
    ranked = summary.orderBy(
        F.desc_nulls_first("total_spend"), F.asc_nulls_last("user_id")
    )
    return ranked.select(
        "user_id",
        "full_name",
        "total_orders",
        "total_items_purchased",
        "total_spend",
        "avg_order_value",
        "favorite_category",
    ).limit(n)


def compare_predictions_to_actuals(predictions: DataFrame) -> DataFrame:
    """Select each scored user's predicted and actual category, with spend and order count."""
    return predictions.select(
        "user_id",
        "actual_category",
        "predicted_category",
        "prediction_confidence",
        "total_spend",
        "total_orders",
    )


def build_prediction_report(predictions: DataFrame) -> DataFrame:
    """Sort ``compare_predictions_to_actuals`` by confidence descending, unscored users first.

    Including the user id in the sort key distributes users with equal confidence across tasks.
    """
    order_by = F.desc_nulls_first("prediction_confidence")
    return compare_predictions_to_actuals(predictions).orderBy(order_by, "user_id")


def compute_category_trend(lines: DataFrame) -> DataFrame:
    """Compute monthly sales per category, with previous-month and cumulative revenue."""
    dated_lines = lines.dropna(subset="cart_date").withColumn(
        "month_start", F.trunc("cart_date", "MM")
    )
    category_window = Window.partitionBy("category").orderBy("month_start")
    is_consecutive = F.lag("month_start").over(category_window) == F.add_months(
        "month_start", -1
    )
    revenue = money.round_to_cents(F.col("amount"))
    return aggregate_sales(dated_lines, "category", "month_start").select(
        "category",
        "month_start",
        "total_orders",
        "unique_customers",
        revenue.alias("total_revenue"),
        F.when(is_consecutive, F.lag(revenue).over(category_window)).alias(
            "previous_revenue"
        ),
        money.round_to_cents(F.sum("amount").over(category_window)).alias(
            "running_revenue"
        ),
    )


def compute_revenue_by_city(lines: DataFrame, users: DataFrame) -> DataFrame:
    """Compute sales and the top category per city, grouping customers without a city under null."""
    lines_with_city = join_dimension(
        lines, users.select("user_id", "city"), "user_id", "left"
    )
    distinct_columns = {"total_orders": "cart_id", "unique_customers": "user_id"}
    revenue = F.col("amount")
    return aggregate_with_favorite(lines_with_city, "city", distinct_columns).select(
        "city",
        *distinct_columns,
        money.round_to_cents(revenue).alias("total_revenue"),
        money.round_to_cents(revenue, per=F.col("unique_customers")).alias(
            "revenue_per_customer"
        ),
        F.col("favorite").alias("top_category"),
    )


def get_top_products(
    cart_lines: DataFrame, products: DataFrame, n: int = 10
) -> DataFrame:
    """Return the top ``n`` products by revenue in each category.

    Each product has a single price, so lines are aggregated to one row per product before the join.
    """
    product_sales = cart_lines.groupBy("product_id").agg(
        F.sum("quantity").alias("units_sold"),
        F.count_distinct("user_id").alias("unique_customers"),
    )
    product_revenue = (
        product_sales.join(
            products.select("product_id", "title", "category", "price"), "product_id"
        )
        .dropna(subset=["units_sold", "price"])
        .withColumn(
            "total_revenue",
            money.round_to_cents(money.line_amount("units_sold", "price")),
        )
    )
    order_by = [F.desc("total_revenue"), F.asc("product_id")]
    return top_n_per_key(
        product_revenue, ["category"], order_by, n, "product_rank"
    ).select(
        "category",
        "product_rank",
        "product_id",
        F.col("title").alias("product_name"),
        "total_revenue",
        "units_sold",
        "unique_customers",
    )


def rank_user_categories(lines: DataFrame) -> DataFrame:
    """Rank each user's categories by units purchased; rank 1 is the favourite."""
    category_totals = (
        lines.dropna(subset="user_id")
        .groupBy("user_id", "category")
        .agg(
            F.sum("quantity").alias("items_in_category"),
            money.round_to_cents(F.sum(money.line_amount())).alias("category_spend"),
        )
    )
    rank_window = Window.partitionBy("user_id").orderBy(
        category_sort_key(F.col("items_in_category"))
    )
    return category_totals.withColumn("category_rank", F.row_number().over(rank_window))

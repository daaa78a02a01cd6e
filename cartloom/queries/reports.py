"""Queries for dashboard panels and sales reports, both exact and approximate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartloom.operators import categories, customers, history, reports, sketches
from cartloom.plans import direct
from cartloom.queries.common import (
    load_product_catalogue,
    create_warehouse,
    load_order_lines,
    load_staged,
)
from cartloom.sources.inputs import read_input, read_landed
from cartloom.tables import DAILY_CATEGORY_REACH


def dashboard_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Return the overview KPIs: customers, orders, revenue and items."""
    return reports.build_overview(load_order_lines(spark, folder))


def dashboard_category_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return categories in descending order of revenue."""
    totals = categories.totals(
        load_order_lines(spark, folder), counted=["unique_customers"]
    )
    return reports.build_category_report(categories.compute_category_metrics(totals))


def dashboard_top_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten customers by total spend."""
    return reports.get_top_customers(
        direct.build_purchase_summary(read_landed(spark, folder))
    )


def category_revenue_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly revenue, order counts and customer counts per category."""
    return reports.compute_category_trend(load_order_lines(spark, folder))


def revenue_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """Return revenue, customer count and the best-selling category for each customer city."""
    users = load_staged(spark, folder, "users", through="city")
    return reports.compute_revenue_by_city(load_order_lines(spark, folder), users)


def top_products_per_category(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten products by revenue in each category."""
    return reports.get_top_products(
        load_staged(spark, folder, "carts"), load_product_catalogue(spark, folder)
    )


def user_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return only purchase metrics per customer, for consumers without access to user records."""
    return customers.user_totals(
        load_order_lines(spark, folder), read_input(spark, folder, "raw_carts")
    )


def favorite_category(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's favourite category and units purchased in it, without spend metrics."""
    return customers.find_favorite_categories(load_order_lines(spark, folder))


def user_category_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all categories each user has bought from by units purchased."""
    return reports.rank_user_categories(load_order_lines(spark, folder))


def product_price_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the validity periods of each product's price and category (SCD Type 2)."""
    return history.price_history(read_input(spark, folder, "raw_products"))


def revenue_at_order_date(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each category's revenue at order-date prices with its revenue at current prices."""
    cart_lines = load_staged(spark, folder, "carts")
    price_history = product_price_history(spark, folder)
    return history.revenue_at_order_date(
        cart_lines, load_product_catalogue(spark, folder), price_history
    )


def removed_line_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Return each category's revenue from lines that were later removed from their carts."""
    carts = read_input(spark, folder, "raw_carts")
    return history.removed_line_revenue(carts, load_product_catalogue(spark, folder))


def rebuild_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Recompute category revenue from the landed history as of each month end."""
    products, carts = (
        read_input(spark, folder, name) for name in ("raw_products", "raw_carts")
    )
    return history.category_revenue_by_month_end(products, carts)


def approx_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Return the overview KPIs using approximate distinct counts."""
    return sketches.build_approx_overview(load_order_lines(spark, folder))


def approx_category_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Persist daily sketches and use them to estimate customers and orders per category and month."""
    warehouse = create_warehouse(spark)
    warehouse.replace(
        DAILY_CATEGORY_REACH,
        sketches.build_daily_reach_sketches(load_order_lines(spark, folder)),
    )
    return sketches.estimate_reach_by_period(warehouse.read(DAILY_CATEGORY_REACH))


def approx_spend_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and upper percentiles of user spend for each favourite category."""
    return sketches.estimate_spend_quantiles(
        customers.compute_user_spend(load_order_lines(spark, folder))
    )


def approx_frequent_products(spark: SparkSession, folder: str) -> DataFrame:
    """Find the most frequent products in the landed cart lines without counting every product."""
    return sketches.find_frequent_products(read_input(spark, folder, "raw_carts"))

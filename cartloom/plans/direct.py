"""Compute warehouse tables directly from landed records, without storing intermediate tables.

Used for ad hoc and point-in-time queries. Each plan stages only the columns it needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartloom.operators import business, customers, skew, staging
from cartloom.operators.joins import join_one_to_one
from cartloom.operators.loads import LandedTables
from cartloom.tables import STG_CARTS


def build_product_catalogue(landed: LandedTables) -> DataFrame:
    """Return the title, price and category of each staged product."""
    return staging.stage_entity("products", landed["products"], through="category")


def build_order_lines(landed: LandedTables) -> DataFrame:
    """Build ``business.order_items``, deduplicating and pricing the lines in a single shuffle.

    All versions of a line share a product ID, so deduplication and the product join can use the
    same partitioning. Hot products are salted by cart ID. That cannot spread a hot cart's lines,
    so those are deduplicated separately before their join. Hot keys are detected eagerly.
    """
    line_versions = staging.flat_cart_lines(landed["carts"])
    products = build_product_catalogue(landed)
    hot_products, hot_carts = skew.find_hot_keys(line_versions, "product_id", "cart_id")
    in_hot_cart = skew.isin_null_safe("cart_id", hot_carts)
    # Include null so the salt is never a constant, which Spark would drop from the join keys.
    needs_salt = skew.isin_null_safe("product_id", [*hot_products, None])
    salted_lines = (
        line_versions.filter(~in_hot_cart)
        .withColumn("part", skew.assign_salt("cart_id", needs_salt))
        .repartition("product_id", "part")
    )
    latest_lines = staging.newest(salted_lines, [*STG_CARTS.keys, "part"])
    salted_products = products.withColumn("part", skew.explode_salts(needs_salt))
    order_lines = business.order_items(latest_lines, salted_products, "part")
    if not hot_carts:
        return order_lines
    hot_cart_lines = staging.newest(line_versions.filter(in_hot_cart), STG_CARTS.keys)
    return order_lines.union(business.order_items(hot_cart_lines, products))


def build_purchase_summary(landed: LandedTables) -> DataFrame:
    """The rows of ``business.user_purchase_summary``."""
    users = staging.stage_entity("users", landed["users"], through="last_name")
    return customers.user_purchase_summary(
        build_order_lines(landed), users, landed["carts"]
    )


def features(landed: LandedTables) -> DataFrame:
    """The rows of ``ml.user_features``."""
    users = staging.stage_entity("users", landed["users"], through="city")
    totals = customers.user_totals(build_order_lines(landed), landed["carts"])
    return business.user_features(totals, users)


def labels(landed: LandedTables) -> DataFrame:
    """Return ``user_id`` and ``favorite_category`` as in ``features``, skipping other metrics."""
    user_ids = landed["users"].select(F.col("id").alias("user_id")).distinct()
    favorites = customers.find_favorite_categories(build_order_lines(landed))
    return join_one_to_one(favorites, user_ids, "user_id").select(
        "user_id", "favorite_category"
    )

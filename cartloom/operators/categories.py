"""Revenue per category, computed from all order lines or updated incrementally from changes.

Metrics are derived from *totals*: exact sums and distinct counts before any rounding. Unlike the
rounded metrics, totals can be updated incrementally.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartloom.functions import money
from cartloom.operators.joins import union_by_name
from cartloom.operators.line_totals import when_kind

# Maps each distinct-count metric to the column it counts.
DISTINCT_COUNT_COLUMNS = {
    "total_orders": "cart_id",
    "unique_customers": "user_id",
    "unique_products_sold": "product_id",
}


def revenue_by_category(lines: DataFrame) -> DataFrame:
    """Aggregate orders, customers, units and revenue per category.

    ``avg_product_price`` is averaged over lines, and ``revenue_per_customer`` is computed from the
    unrounded revenue.
    """
    return compute_category_metrics(totals(lines)).drop("totals")


def compute_category_metrics(category_totals: DataFrame) -> DataFrame:
    """Derive the reported metrics, keeping the underlying totals in the ``totals`` column."""
    revenue = F.when(F.col("amount_values") > 0, F.col("amount"))
    return category_totals.select(
        "category",
        "total_orders",
        "unique_customers",
        F.when(F.col("item_values") > 0, F.col("items")).alias("total_items_sold"),
        money.round_to_cents(revenue).alias("total_revenue"),
        money.round_to_cents(F.col("prices"), per=F.col("price_values")).alias(
            "avg_product_price"
        ),
        money.round_to_cents(revenue, per=F.col("unique_customers")).alias(
            "revenue_per_customer"
        ),
        "unique_products_sold",
        F.struct(*category_totals.drop("category").columns).alias("totals"),
    )


def totals(
    lines: DataFrame, counted: Iterable[str] = DISTINCT_COUNT_COLUMNS
) -> DataFrame:
    """Compute category totals in one pass over the lines.

    Each distinct count adds cost, so only those in ``counted`` are computed; the rest are 0.
    The shuffle key includes both category and counted id to avoid skew from a dominant category.
    Only the price rows carry sums, which keeps the many id rows cheap to shuffle.
    """
    positions = {name: position for position, name in enumerate(counted, 1)}
    ids = F.array(
        F.lit(None).cast("bigint"), *map(DISTINCT_COUNT_COLUMNS.get, positions)
    )
    is_price_row = F.col("place") == 0
    exploded = lines.select(
        "*", F.posexplode(ids).alias("place", "counted_id")
    ).withColumns(
        {name: F.when(is_price_row, F.col(name)) for name in ("unit_price", "quantity")}
    )
    partial_totals = exploded.groupBy(
        "counted_id", "place", "category", "unit_price"
    ).agg(
        F.count_if(is_price_row).alias("lines"),
        F.sum("quantity").alias("items"),
        F.count("quantity").alias("item_values"),
    )
    distinct_counts = [
        F.count(
            F.when(F.col("place") == positions.get(name), F.col("counted_id"))
        ).alias(name)
        for name in DISTINCT_COUNT_COLUMNS
    ]
    return partial_totals.groupBy("category").agg(
        *_additive_aggregates(is_price_row), *distinct_counts
    )


def update_category_totals(
    signed_line_totals: DataFrame, *previous: DataFrame
) -> DataFrame:
    """Update the totals with added (``sign`` 1) and removed (-1) ``business.line_totals`` rows."""
    sum_columns = (
        "items",
        "item_values",
        "prices",
        "price_values",
        "amount",
        "amount_values",
    )
    terms = {
        "lines": when_kind("spend", "count"),
        **{name: F.col(name) for name in sum_columns},
        "total_orders": when_kind("category_orders", "count"),
        "unique_customers": when_kind(
            "spend", F.col("user_id").isNotNull().cast("bigint")
        ),
        "unique_products_sold": when_kind("product", F.lit(1)),
    }
    has_category = F.col("kind").isin("spend", "product", "category_orders")
    deltas = signed_line_totals.filter(has_category).select(
        "category",
        *[(F.col("sign") * F.zeroifnull(t)).alias(name) for name, t in terms.items()],
    )
    updated = (
        union_by_name([deltas, *previous])
        .groupBy("category")
        .agg(*[F.sum(n).alias(n) for n in terms])
    )
    return updated.filter(F.col("lines") > 0)


def _additive_aggregates(is_price_row: Column) -> list[Column]:
    """Build a category's additive aggregates from its line counts per unit price.

    This runs high-precision decimal arithmetic once per price rather than once per line. Each sum
    has a matching non-null count, which distinguishes a sum of 0 from a sum over no values.
    """
    price = money.to_amount("unit_price")
    has_price = F.col("unit_price").isNotNull().cast("int")
    terms = {
        "lines": F.col("lines"),
        "items": F.col("items"),
        "item_values": F.col("item_values"),
        "prices": F.col("lines") * price,
        "price_values": F.col("lines") * has_price,
        "amount": F.col("items") * price,
        "amount_values": F.col("item_values") * has_price,
    }
    return [
        F.sum(F.when(is_price_row, term)).alias(name) for name, term in terms.items()
    ]

"""Exact, additive order line aggregates from which user and category metrics are derived.

Rounded values, distinct counts and first dates are not additive, but these sums are. Each batch
applies its changed lines as deltas, so earlier purchases are never aggregated again.

| kind | grain | ``count`` holds |
| --- | --- | --- |
| spend | user and category | lines, alongside their units, amount and prices |
| day | user and cart date | lines |
| product | category and product | lines |
| user_orders | user | carts |
| category_orders | category | carts |
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartloom.functions import money
from cartloom.operators.joins import union_by_name
from cartloom.operators.skew import find_hot_keys, isin_null_safe
from cartloom.tables import LINE_TOTALS

_COUNT_KEYS_BY_KIND = {
    "day": ("user_id", "cart_date"),
    "product": ("category", "product_id"),
    "user_orders": ("user_id", "cart_id"),
    "category_orders": ("category", "cart_id"),
}


def of_lines(lines: DataFrame) -> DataFrame:
    """Compute totals for stored order lines in two passes, after an eager scan for hot users.

    At scale, a task sees few lines per user, so map-side partial aggregates would be larger than
    the lines themselves. Only hot users and categories are pre-aggregated before the shuffle.
    """
    (hot_user_ids,) = find_hot_keys(lines, "user_id")
    signed_lines = lines.withColumn("sign", F.lit(1))
    is_hot_key = isin_null_safe("user_id", hot_user_ids)
    preaggregated = _aggregate_sums(
        _compute_partial_counts(lines, is_hot_key), *LINE_TOTALS.keys
    )
    return _union_totals(
        preaggregated, _aggregate_by_user(signed_lines.filter(~is_hot_key))
    )


def compute_deltas(
    signed_lines: DataFrame, affected_cart_lines: DataFrame
) -> DataFrame:
    """Compute the change in totals from added (``sign`` 1) and removed (``sign`` -1) lines.

    ``affected_cart_lines`` holds all current lines of the carts in which a line was added, removed
    or assigned a new user or category. It determines whether a whole cart was added or removed.
    """
    current_lines = affected_cart_lines.withColumns(
        {"sign": F.lit(0), "held": F.lit(1)}
    )
    return _union_totals(
        _aggregate_spend(signed_lines),
        _aggregate_counts(union_by_name([signed_lines, current_lines])),
    )


def when_kind(kind: str, value: Column | str) -> Column:
    """Return ``value`` for rows of the given kind, and null otherwise."""
    return F.when(
        F.col("kind") == kind, F.col(value) if isinstance(value, str) else value
    )


def _aggregate_by_user(signed_lines: DataFrame) -> DataFrame:
    """Compute the three per-user kinds of totals in one shuffle. All lines must have sign 1."""
    cart_window = Window.partitionBy("user_id", "cart_id").orderBy("cart_id")
    is_first_line = (F.row_number().over(cart_window) == 1) & F.col(
        "cart_id"
    ).isNotNull()
    has_date = F.col("cart_date").isNotNull()
    kinds = F.array(
        F.lit("spend"), F.when(has_date, "day"), F.when(is_first_line, "user_orders")
    )
    exploded = (
        signed_lines.repartition("user_id")
        .withColumn("kinds", kinds)
        .withColumn("kind", F.explode("kinds"))
        .dropna(subset="kind")
        .withColumns(
            {c: when_kind("spend", c) for c in ("category", "quantity", "unit_price")}
        )
        .withColumn("cart_date", when_kind("day", "cart_date"))
    )
    return _aggregate_sums(exploded, "kind", "user_id", "category", "cart_date")


def _compute_partial_counts(lines: DataFrame, is_hot_key: Column) -> DataFrame:
    """Pre-aggregate all categories and hot users; each row represents ``sign`` lines or carts.

    Cart ids are packed into 64-bit bitmaps, so adjacent ids share a shuffled row. Spend lines are
    only counted here, per quantity and price, to avoid shuffling wide sum columns.
    """
    bitmap_bucket = F.shiftright("cart_id", 6)
    category_exprs = {"product": "product_id", "category_orders": bitmap_bucket}
    hot_user_exprs = category_exprs | {
        "spend": "quantity",
        "day": F.unix_date("cart_date"),
        "user_orders": bitmap_bucket,
    }
    values = F.when(is_hot_key, F.array(*hot_user_exprs.values())).otherwise(
        F.array(*category_exprs.values())
    )
    kinds = list(hot_user_exprs)
    kind_index = F.col("place")
    value = F.col("value")

    def is_kind(*names: str) -> Column:
        return kind_index.isin([kinds.index(name) for name in names])

    cart_bitmask = F.when(
        is_kind("category_orders", "user_orders"), F.expr("1L << int(cart_id & 63)")
    )
    partial_counts = (
        lines.select("*", F.posexplode(values).alias("place", "value"))
        .filter(value.isNotNull() | is_kind("spend"))
        .groupBy(
            "place",
            F.when(~is_kind(*category_exprs), F.col("user_id")).alias("user_id"),
            F.when(is_kind(*category_exprs, "spend"), F.col("category")).alias(
                "category"
            ),
            F.when(is_kind("spend"), F.col("unit_price")).alias("unit_price"),
            "value",
        )
        .agg(
            F.coalesce(F.bit_count(F.bit_or(cart_bitmask)), F.count("*")).alias("sign")
        )
    )
    return partial_counts.withColumn("kind", F.lit(kinds)[kind_index]).withColumns(
        {
            "product_id": when_kind("product", value),
            "quantity": when_kind("spend", value),
            "cart_date": F.date_from_unix_date(when_kind("day", value)),
        }
    )


def _aggregate_spend(signed_lines: DataFrame) -> DataFrame:
    return _aggregate_sums(signed_lines, "user_id", "category").withColumn(
        "kind", F.lit("spend")
    )


def _aggregate_sums(signed_lines: DataFrame, *keys: str) -> DataFrame:
    """Compute signed sums per key, with non-null counts to tell a zero sum from a null one."""
    sign = F.col("sign")
    has_units = F.col("units").isNotNull()
    has_price = F.col("unit_price").isNotNull()
    measures = {
        "count": sign,
        "items": F.col("units"),
        "item_values": F.when(has_units, sign),
        "amount": money.line_amount(quantity="units"),
        "amount_values": F.when(has_units & has_price, sign),
        "prices": money.line_amount(quantity="sign"),
        "price_values": F.when(has_price, sign),
    }
    return (
        signed_lines.withColumn("units", sign * F.col("quantity"))
        .groupBy(*keys)
        .agg(*[F.sum(measure).alias(name) for name, measure in measures.items()])
    )


def _aggregate_counts(signed_lines: DataFrame) -> DataFrame:
    """Compute count deltas, grouping by cart first to avoid skew from hot users or categories."""
    kinds = (
        F.when(F.grouping(group_key) + F.grouping(counted_key) == 0, kind)
        for kind, (group_key, counted_key) in _COUNT_KEYS_BY_KIND.items()
    )
    grouped = signed_lines.groupingSets(
        list(_COUNT_KEYS_BY_KIND.values()), *LINE_TOTALS.keys[1:], "cart_id"
    ).agg(
        F.coalesce(*kinds).alias("kind"),
        F.sum("sign").alias("gained"),
        F.count("held").alias("now"),
    )
    current_count = F.col("now")
    previous_count = F.col("now") - F.col("gained")
    cart_delta = F.when(
        F.col("cart_id").isNotNull(),
        (current_count > 0).cast("int") - (previous_count > 0).cast("int"),
    )
    return (
        grouped.dropna(how="all", subset=["cart_date", "product_id", "cart_id"])
        .groupBy(*LINE_TOTALS.keys)
        .agg(F.sum(cart_delta.otherwise(F.col("gained"))).alias("count"))
        .filter(F.col("count") != 0)
    )


def _union_totals(spend: DataFrame, *other_totals: DataFrame) -> DataFrame:
    sum_columns = spend.drop(*LINE_TOTALS.keys).columns
    zero_filled = (F.coalesce(name, F.lit(0)).alias(name) for name in sum_columns)
    return union_by_name([spend, *other_totals]).select(*LINE_TOTALS.keys, *zero_filled)

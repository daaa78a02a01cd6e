"""Per-user purchase metrics, computed from order lines or their stored aggregates.

To avoid skew, lines for hot keys such as the guest account are salted by cart or pre-aggregated
map-side, so they never all end up in one task.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartloom.functions import money
from cartloom.operators import skew
from cartloom.operators.joins import join_one_to_one
from cartloom.operators.line_totals import when_kind
from cartloom.operators.ranking import first_row_per_key


def user_purchase_summary(
    lines: DataFrame, users: DataFrame, carts: DataFrame | None = None
) -> DataFrame:
    """Return ``user_totals`` with each user's full name."""
    return with_names(user_totals(lines, carts), users)


def user_totals(lines: DataFrame, carts: DataFrame | None = None) -> DataFrame:
    """Aggregate purchases per user. Lines with a null user form one row with no favorite category.

    ``total_items_purchased`` counts lines rather than units, and ``avg_order_value`` divides the
    spend after it has been rounded to cents.

    At scale, each task sees few lines per user, so map-side partial aggregates would be larger than
    the input. Lines are therefore repartitioned first: by user, with hot keys salted by cart. Hot
    keys are detected eagerly in one scan of ``user_id``. If the lines are not materialized, pass
    their source ``carts`` for that scan; this does not affect the results.
    Each hot key has a fixed number of salt buckets, so one more shuffle completes the aggregation.
    Only salted users enter that shuffle per category; every other user is already a single row.
    """
    (hot_keys,) = skew.find_hot_keys(lines if carts is None else carts, "user_id")
    is_salted = skew.isin_null_safe("user_id", [*hot_keys, None])
    salt = skew.assign_salt("cart_id", is_salted)
    partitioned_df = lines.withColumn("spread", salt).repartition("user_id", "spread")
    cart_window = Window.partitionBy("user_id", "spread", "cart_id").orderBy("cart_id")
    is_first_line = (F.row_number().over(cart_window) == 1) & F.col(
        "cart_id"
    ).isNotNull()
    sum_aggs = [
        F.sum(c).alias(c) for c in ("total_orders", "lines", "amount", "amount_values")
    ]
    merge_aggs = [*sum_aggs, *_date_range_aggregates()]
    favorite_category = F.min(category_sort_key(F.col("items")))["category"]
    partials_df = (
        partitioned_df.withColumn("opens_order", is_first_line)
        .withColumn("amount", money.line_amount())
        .groupBy("user_id", "spread", "category")
        .agg(F.count_if("opens_order").alias("total_orders"), *_line_aggregates())
        .groupBy(
            "user_id",
            "spread",
            F.when(is_salted, F.col("category")).alias("unfinished"),
        )
        .agg(
            favorite_category.alias("category"),
            F.sum(F.when(is_salted, F.col("items"))).alias("items"),
            F.count("category").alias("categories"),
            *merge_aggs,
        )
    )
    totals_df = (
        partials_df.repartition("user_id")
        .groupBy("user_id", "category")
        .agg(
            F.sum("items").alias("items"),
            F.max("categories").alias("categories"),
            *merge_aggs,
        )
        .groupBy("user_id")
        .agg(
            favorite_category.alias("favorite"),
            F.sum("categories").alias("categories"),
            *merge_aggs,
        )
    )
    counts = {name: F.zeroifnull(name) for name in ("total_orders", "categories")}
    return _compute_user_metrics(totals_df.withColumns(counts))


def with_names(totals_df: DataFrame, users: DataFrame) -> DataFrame:
    """Add ``full_name``, which is null if the user or either part of the name is missing."""
    full_name = F.concat("first_name", F.lit(" "), "last_name").alias("full_name")
    joined_df = join_one_to_one(
        totals_df, users.select("user_id", full_name), "user_id", "left"
    )
    return joined_df.select("user_id", "full_name", *totals_df.columns[1:])


def compute_user_spend(lines: DataFrame) -> DataFrame:
    """Compute only the spend and favorite category of ``user_totals``, for non-null user ids."""
    return aggregate_with_favorite(
        lines.dropna(subset="user_id"), "user_id", {}
    ).select(
        "user_id",
        money.round_to_cents(F.col("amount")).alias("total_spend"),
        F.col("favorite").alias("favorite_category"),
    )


def find_favorite_categories(lines: DataFrame) -> DataFrame:
    """Return each user's top category by units purchased, with its unit count."""
    quantity = F.col("items_in_category")
    category_totals_df = (
        lines.dropna(subset="user_id")
        .groupBy("user_id", "category")
        .agg(F.sum("quantity").alias("items_in_category"))
    )
    favorites_df = first_row_per_key(
        category_totals_df, ["user_id"], [category_sort_key(quantity)]
    )
    return favorites_df.withColumnRenamed("category", "favorite_category")


def category_sort_key(quantity: Column) -> Column:
    """Build a sort key that ranks the favorite category first.

    Sorts by quantity descending (nulls first), then by category name ascending (nulls last).
    """
    category = F.col("category")
    return F.struct(
        (-quantity).alias("fewer"), category.isNull().alias("unnamed"), category
    )


def aggregate_with_favorite(
    lines: DataFrame, key: str, distinct_counts: Mapping[str, str]
) -> DataFrame:
    """Compute order line totals, the favorite category and the named distinct counts per key.

    One pass with grouping sets produces a row per category and a row per distinct value; a second
    aggregation merges those into one row per key. This avoids a self-join.
    """
    distinct_columns = list(distinct_counts.values())
    grouping_sets = [[key, column] for column in ("category", *distinct_columns)]
    partials_df = (
        lines.withColumn("amount", money.line_amount())
        .groupingSets(grouping_sets, key, "category", *distinct_columns)
        .agg((F.grouping("category") == 0).alias("is_category"), *_line_aggregates())
    )
    return _merge_partial_aggregates(
        partials_df,
        key,
        [F.count(column).alias(name) for name, column in distinct_counts.items()],
    )


def aggregate_user_totals(line_totals: DataFrame) -> DataFrame:
    """Compute ``user_totals`` from the per-user rows of ``business.line_totals``."""
    partials_df = line_totals.filter(
        F.col("kind").isin("spend", "day", "user_orders")
    ).withColumns(
        {
            "is_category": F.col("kind") == "spend",
            "lines": F.col("count"),
            "items": F.when(F.col("item_values") > 0, F.col("items")),
            "amount": F.when(F.col("amount_values") > 0, F.col("amount")),
            "first_date": F.col("cart_date"),
            "last_date": F.col("cart_date"),
        }
    )
    total_orders = F.zeroifnull(F.sum(when_kind("user_orders", "count"))).alias(
        "total_orders"
    )
    return _compute_user_metrics(
        _merge_partial_aggregates(partials_df, "user_id", [total_orders])
    )


def _date_range_aggregates() -> list[Column]:
    return [
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    ]


def _line_aggregates() -> list[Column]:
    return [
        F.count("*").alias("lines"),
        F.sum("quantity").alias("items"),
        F.sum("amount").alias("amount"),
        F.count("amount").alias("amount_values"),
        F.min("cart_date").alias("first_date"),
        F.max("cart_date").alias("last_date"),
    ]


def _merge_partial_aggregates(
    partials_df: DataFrame, key: str, distinct_counts: Iterable[Column]
) -> DataFrame:
    """Merge per-category sums, partial counts and date ranges into one row per key."""

    def when_category(column: Column) -> Column:
        return F.when(F.col("is_category"), column)

    return partials_df.groupBy(key).agg(
        *distinct_counts,
        *[
            F.sum(when_category(F.col(c))).alias(c)
            for c in ("lines", "amount", "amount_values")
        ],
        F.count("category").alias("categories"),
        F.min(when_category(category_sort_key(F.col("items"))))["category"].alias(
            "favorite"
        ),
        *_date_range_aggregates(),
    )


def _compute_user_metrics(totals_df: DataFrame) -> DataFrame:
    spend = F.col("amount")
    return totals_df.select(
        "user_id",
        "total_orders",
        F.col("lines").alias("total_items_purchased"),
        money.round_to_cents(spend).alias("total_spend"),
        money.round_to_cents(spend, per=F.col("amount_values")).alias("avg_item_spend"),
        money.round_to_cents_twice(spend, per=F.col("total_orders")).alias(
            "avg_order_value"
        ),
        F.col("categories").alias("unique_categories_bought"),
        F.when(F.col("user_id").isNotNull(), F.col("favorite")).alias(
            "favorite_category"
        ),
        F.col("first_date").alias("first_order_date"),
        F.col("last_date").alias("last_order_date"),
    )

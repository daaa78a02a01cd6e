"""Historical and point-in-time queries over all landed versions, not just the latest.

Every window function runs after rows are reduced to one per key and day or month, so partition
size is bounded by the date range regardless of key skew.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartloom.functions import money
from cartloom.functions.dates import load_day
from cartloom.functions.file_names import pull_day
from cartloom.operators import staging
from cartloom.operators.joins import join_dimension, union_by_name
from cartloom.tables import STAGING_TABLES

# Sets of month ends are stored as bigint bitmasks, so longer histories are split into periods.
_PERIOD_MONTHS = 60


def price_history(product_records: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each product's price and category, by pull day."""
    versions = staging.flat_products(
        product_records, pull_day(F.col("source_file")).alias("day")
    )
    keys = ["product_id", "day"]
    daily_df = staging.newest(versions.dropna(subset=keys), keys, through="category")
    product_window = Window.partitionBy("product_id").orderBy("day")
    tracked_values = F.struct("price", "category")
    flagged_df = daily_df.withColumn(
        "changed",
        ~tracked_values.eqNullSafe(F.lag(tracked_values).over(product_window)),
    )
    return flagged_df.filter("changed").select(
        "product_id",
        F.col("day").alias("valid_from"),
        F.lead("day").over(product_window).alias("valid_to"),
        "price",
        "category",
    )


def revenue_at_order_date(
    cart_lines: DataFrame, products: DataFrame, price_intervals: DataFrame
) -> DataFrame:
    """Compare each category's revenue at current prices and at prices as of the order date.

    The as-of join unions daily sales with price changes and forward-fills the latest price per
    product. This avoids joining every line to every price interval.
    """
    daily_sales_df = cart_lines.groupBy(
        "product_id", F.col("cart_date").alias("day")
    ).agg(
        F.count("*").alias("lines"),
        F.count("quantity").alias("counted_lines"),
        F.sum("quantity").alias("quantity"),
    )
    price_changes_df = price_intervals.select(
        "product_id",
        F.col("valid_from").alias("day"),
        F.struct("price").alias("change"),
    )
    product_window = Window.partitionBy("product_id").orderBy("day")
    last_change = F.last("change", ignorenulls=True).over(product_window)
    priced_df = (
        union_by_name([daily_sales_df, price_changes_df])
        .withColumn("price_then", last_change["price"])
        .dropna(subset="lines")
        .join(products.select("product_id", "category", "price"), "product_id")
    )
    has_both_prices = F.col("price").isNotNull() & F.col("price_then").isNotNull()

    def count_lines_where(condition):
        return F.sum(F.when(condition, F.col("counted_lines")).otherwise(0))

    def sum_revenue(price_column: str):
        return money.round_to_cents(
            F.sum(F.when(has_both_prices, money.line_amount(price=price_column)))
        )

    return priced_df.groupBy("category").agg(
        F.sum("lines").alias("line_count"),
        count_lines_where(has_both_prices).alias("comparable_lines"),
        count_lines_where(F.col("price") != F.col("price_then")).alias(
            "repriced_lines"
        ),
        sum_revenue("price").alias("revenue_now"),
        sum_revenue("price_then").alias("revenue_then"),
    )


def removed_line_revenue(cart_records: DataFrame, products: DataFrame) -> DataFrame:
    """Compute line counts and revenue per category, and the part removed by later cart versions."""
    lines_df = staging.stage_carts_with_removal_flag(cart_records)
    priced_df = join_dimension(
        lines_df, products.select("product_id", "category", "price"), "product_id"
    )
    revenue = money.line_amount(price="price")
    return priced_df.groupBy("category").agg(
        F.count("*").alias("line_count"),
        F.count_if("is_removed").alias("removed_lines"),
        money.round_to_cents(F.sum(revenue)).alias("total_revenue"),
        money.round_to_cents(F.sum(F.when(F.col("is_removed"), revenue))).alias(
            "removed_revenue"
        ),
    )


def category_revenue_by_month_end(
    product_records: DataFrame, cart_records: DataFrame
) -> DataFrame:
    """Compute category revenue as a full rebuild would at the end of each month with loads.

    Instead of rebuilding once per month, each order line version gets a validity interval of month
    ends, [since, until). Intervals are aggregated first, and only the few resulting rows are
    exploded into months. A line is therefore processed once per change in its product's price or
    category, or per five-year period, rather than once per month.
    """
    lines_df = build_monthly_intervals("carts", cart_records, ["user_id", "quantity"])
    products_df = build_monthly_intervals(
        "products", product_records, ["price", "category"]
    ).select(
        "product_id",
        "category",
        F.col("price").alias("unit_price"),
        F.col("since").alias("listed_since"),
        F.col("until").alias("listed_until"),
    )
    overlap_bounds = {
        "since": F.greatest("since", "listed_since"),
        "until": F.least("until", "listed_until"),
    }
    has_overlap = F.col("since") < F.col("until")
    order_lines_df = (
        join_dimension(lines_df, products_df, "product_id")
        .withColumns(overlap_bounds)
        .filter(has_overlap)
    )

    load_times_df = union_by_name(
        df.select("loaded_at") for df in (product_records, cart_records)
    )
    month_ends = load_times_df.agg(
        F.sort_array(F.collect_set(F.last_day(load_day())))
    ).scalar()
    month_index = F.col("number")
    return (
        _aggregate_by_month_set(_explode_periods(order_lines_df, month_ends))
        .withColumn("month_ends", month_ends)
        .select("*", F.posexplode("month_ends").alias("number", "as_of"))
        .filter(F.col("period") == _period_index(month_index))
        .filter(F.bit_get("months", month_index % _PERIOD_MONTHS) == 1)
        .groupBy("as_of", "category")
        .agg(
            F.sum("orders").alias("total_orders"),
            F.sum("customers").alias("unique_customers"),
            F.sum("items").alias("total_items_sold"),
            money.round_to_cents(F.sum("amount")).alias("total_revenue"),
        )
    )


def build_monthly_intervals(
    entity: str, records: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Build month-end validity intervals, [since, until), for the given staged columns.

    The columns must be in staging schema order. An interval ends when any of them changes.
    """
    versions = staging.FLATTENERS[entity](
        records, F.last_day(load_day()).alias("since")
    )
    build_intervals = partial(
        _build_validity_intervals, keys=STAGING_TABLES[entity].keys, columns=columns
    )
    return (
        staging.transform_per_cart(versions, build_intervals)
        if entity == "carts"
        else build_intervals(versions)
    )


def _explode_periods(intervals: DataFrame, month_ends: Column) -> DataFrame:
    """Explode each interval into one row per ``period`` it overlaps, with a ``months`` bitmask.

    Months are indexed by position in the sorted ``month_ends``. An interval whose ``until`` is not
    in that array is still current and extends through the last month end.
    """
    positions = {
        c: F.array_position(month_ends, F.col(c)) - 1 for c in ("since", "until")
    }
    end = F.when(positions["until"] >= 0, positions["until"]).otherwise(
        F.size(month_ends)
    )
    periods = F.sequence(_period_index(F.col("start")), _period_index(F.col("end") - 1))

    def build_mask_before(column: str) -> Column:
        month_count = F.greatest(
            F.col(column) - F.col("period") * _PERIOD_MONTHS, F.lit(0)
        )
        one = F.lit(1).cast("bigint")
        return (
            F.call_function(
                "shiftleft", one, F.least(month_count, F.lit(_PERIOD_MONTHS))
            )
            - 1
        )

    return (
        intervals.withColumns({"start": positions["since"], "end": end})
        .withColumn("period", F.explode(periods))
        .withColumn("months", build_mask_before("end") - build_mask_before("start"))
    )


def _period_index(month_index: Column) -> Column:
    return F.call_function("div", month_index, F.lit(_PERIOD_MONTHS))


def _aggregate_by_month_set(order_lines: DataFrame) -> DataFrame:
    """Aggregate cart counts, user counts and sales by category, period and month bitmask.

    A cart or user is counted under the bitwise OR of its lines' masks. Masks are combined map-side,
    so one shuffle is enough and hot keys stay distributed. Quantities are summed per price and mask
    and priced afterwards, so the many id rows carry no wide sums.
    """
    position, key = F.col("place"), F.col("key")
    exploded_keys = F.posexplode(F.array("months", "cart_id", "user_id")).alias(
        "place", "key"
    )
    unpivoted_df = order_lines.select("*", exploded_keys).withColumns(
        {
            name: F.when(position == 0, F.col(name))
            for name in ("unit_price", "quantity")
        }
    )
    partials_df = unpivoted_df.groupBy(
        "category", "period", "unit_price", "place", "key"
    ).agg(F.bit_or("months").alias("months"), F.sum("quantity").alias("quantity"))
    return partials_df.groupBy("category", "period", "months").agg(
        F.count(F.when(position == 1, key)).alias("orders"),
        F.count(F.when(position == 2, key)).alias("customers"),
        F.sum("quantity").alias("items"),
        F.sum(money.line_amount()).alias("amount"),
    )


def _build_validity_intervals(
    versions: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    monthly_df = staging.newest(versions, [*keys, "since"], through=columns[-1])
    key_window = Window.partitionBy(*keys).orderBy("since")
    version = F.struct(
        *staging.get_version_order_columns(monthly_df.columns, [*keys, "since"])
    )
    current_df = monthly_df.select(
        *keys, "since", F.max(version).over(key_window).alias("current")
    )
    tracked_values = F.struct(*[F.col("current")[name] for name in columns])
    flagged_df = current_df.withColumn(
        "changed", ~tracked_values.eqNullSafe(F.lag(tracked_values).over(key_window))
    )
    sentinel_end_date = F.lit("9999-12-31").cast("date") + 1
    return flagged_df.filter("changed").select(
        *keys,
        "since",
        F.coalesce(F.lead("since").over(key_window), sentinel_end_date).alias("until"),
        *[f"current.{name}" for name in columns],
    )

"""Approximate aggregations. Each task builds a fixed-size sketch; only sketches are shuffled."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartloom.functions import money

# 2^14 nominal entries give distinct counts a standard error of 0.8%.
SKETCH_LG_NOM_ENTRIES = 14
# Quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
SPEND_QUANTILES = {"spend_p50": 0.5, "spend_p90": 0.9, "spend_p99": 0.99}


def build_approx_overview(lines: DataFrame) -> DataFrame:
    """Return the overview metrics with approximate distinct counts.

    A theta sketch depends only on the set of values, so row order does not affect the estimates.
    """
    distinct_columns = {
        "total_customers": "user_id",
        "total_orders": "cart_id",
        "products_sold": "product_id",
    }
    return lines.agg(
        *[
            F.theta_sketch_estimate(
                F.theta_sketch_agg(column, SKETCH_LG_NOM_ENTRIES)
            ).alias(name)
            for name, column in distinct_columns.items()
        ],
        F.count("*").alias("total_items_sold"),
        money.to_dollars(F.sum(money.line_amount())).alias("total_revenue"),
    )


def build_daily_reach_sketches(lines: DataFrame) -> DataFrame:
    """Count lines and build HyperLogLog sketches of users and carts per category and cart date."""
    by_day = lines.dropna(subset="cart_date").groupBy("category", "cart_date")
    return by_day.agg(
        F.count("*").alias("line_count"),
        F.hll_sketch_agg("user_id", SKETCH_LG_NOM_ENTRIES).alias("users"),
        F.hll_sketch_agg("cart_id", SKETCH_LG_NOM_ENTRIES).alias("carts"),
    )


def estimate_reach_by_period(daily_sketches: DataFrame) -> DataFrame:
    """Estimate monthly and all-time distinct customers and orders per category.

    ``daily_sketches`` is the output of ``build_daily_reach_sketches``.
    """
    month = F.substring(F.col("cart_date").cast("string"), 1, 7)
    with_period = daily_sketches.withColumn(
        "period", F.explode(F.array(month, F.lit("all")))
    )
    return with_period.groupBy("category", "period").agg(
        F.sum("line_count").alias("line_count"),
        F.hll_sketch_estimate(F.hll_union_agg("users")).alias("unique_customers"),
        F.hll_sketch_estimate(F.hll_union_agg("carts")).alias("total_orders"),
    )


def estimate_spend_quantiles(summary: DataFrame) -> DataFrame:
    """Estimate the median and upper percentiles of customer spend per favourite category."""
    probabilities = list(SPEND_QUANTILES.values())
    quantiles = F.percentile_approx("total_spend", probabilities, QUANTILE_ACCURACY)
    users_with_spend = summary.dropna(subset=["user_id", "total_spend"])
    return users_with_spend.groupBy("favorite_category").agg(
        F.count("*").alias("user_count"),
        F.max("total_spend").alias("max_spend"),
        *[
            quantiles[position].alias(name)
            for position, name in enumerate(SPEND_QUANTILES)
        ],
    )


def find_frequent_products(
    cart_records: DataFrame, min_support: float = 0.002
) -> DataFrame:
    """Find all products in at least ``min_support`` of landed lines, and none below half of that.

    A frequent-items sketch with m counters has an error of at most 3.5 / m of the total. With the
    error below a quarter of ``min_support``, a cutoff at three quarters meets both guarantees.
    """
    num_counters = math.ceil(16 / min_support)
    num_candidates = math.ceil(2 / min_support)
    top_k = F.call_function(
        "approx_top_k", F.col("product_id"), F.lit(num_candidates), F.lit(num_counters)
    )
    return (
        cart_records.select(F.explode("products.product_id").alias("product_id"))
        .dropna()
        .agg(top_k.alias("top"), F.count("*").alias("total_lines"))
        .select(F.inline("top").alias("product_id", "line_count"), "total_lines")
        .filter(F.col("line_count") >= 0.75 * min_support * F.col("total_lines"))
    )

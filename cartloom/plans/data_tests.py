"""Build validation: twenty data quality checks and three fixture tests of the transformations."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartloom import tables
from cartloom.errors import ChecksFailed
from cartloom.operators import business
from cartloom.operators.categories import revenue_by_category
from cartloom.operators.checks import (
    Check,
    carts_with_several_users,
    compare_rows,
    not_null,
    foreign_key,
    run_checks,
    satisfies,
    unique,
)
from cartloom.operators.joins import union_by_name
from cartloom.session import run_concurrently
from cartloom.sources.literals import create_literal_df
from cartloom.sources.warehouse import Warehouse

CHECKS = (
    unique(tables.STG_PRODUCTS, "product_id"),
    not_null(tables.STG_PRODUCTS, "product_id"),
    unique(tables.STG_USERS, "user_id"),
    not_null(tables.STG_USERS, "user_id"),
    not_null(tables.STG_CARTS, "cart_id"),
    not_null(tables.STG_CARTS, "product_id"),
    not_null(tables.STG_CARTS, "user_id"),
    Check(tables.STG_CARTS, "cart_id", "one_user_per_cart", carts_with_several_users),
    not_null(tables.ORDER_ITEMS, "cart_id"),
    not_null(tables.ORDER_ITEMS, "product_id"),
    not_null(tables.ORDER_ITEMS, "revenue"),
    unique(tables.USER_PURCHASE_SUMMARY, "user_id"),
    not_null(tables.USER_PURCHASE_SUMMARY, "user_id"),
    not_null(tables.USER_PURCHASE_SUMMARY, "total_spend"),
    unique(tables.REVENUE_BY_CATEGORY, "category"),
    not_null(tables.REVENUE_BY_CATEGORY, "category"),
    not_null(tables.REVENUE_BY_CATEGORY, "total_revenue"),
    unique(tables.USER_FEATURES, "user_id"),
    not_null(tables.USER_FEATURES, "user_id"),
    not_null(tables.USER_FEATURES, "favorite_category"),
)


def _as_warnings(*checks: Check) -> tuple[Check, ...]:
    return tuple(replace(check, severity="warn") for check in checks)


RELATIONSHIP_CHECKS = _as_warnings(
    foreign_key(tables.STG_CARTS, "product_id", tables.STG_PRODUCTS),
    foreign_key(tables.STG_CARTS, "user_id", tables.STG_USERS),
)

# Violations of these checks distort the reports but should not fail the daily job.
ADVISORY_CHECKS = _as_warnings(
    *RELATIONSHIP_CHECKS,
    satisfies(tables.STG_PRODUCTS, "price", "positive", "price > 0"),
    satisfies(tables.STG_PRODUCTS, "rating", "zero_to_five", "rating BETWEEN 0 AND 5"),
    unique(tables.STG_USERS, "email"),
    unique(tables.STG_CARTS, "cart_id", "product_id"),
    satisfies(tables.STG_CARTS, "quantity", "positive", "quantity > 0"),
    not_null(tables.STG_CARTS, "cart_date"),
    satisfies(
        tables.STG_CARTS, "cart_date", "after_1970", "cart_date > DATE '1970-12-31'"
    ),
    unique(tables.ORDER_ITEMS, "cart_id", "product_id"),
)


@dataclass(frozen=True)
class ValidationResult:
    """The result rows of a validation, with one message per failure."""

    results: DataFrame
    failures: list[str]

    @property
    def passed(self) -> bool:
        """Whether the validation had no failures."""
        return not self.failures

    def raise_if_failed(self) -> None:
        """Raise ``ChecksFailed`` if there are any failures."""
        if self.failures:
            raise ChecksFailed("; ".join(self.failures))


def run_data_tests(
    warehouse: Warehouse, checks: tuple[Check, ...] = CHECKS, reuse: bool = False
) -> ValidationResult:
    """Run all checks and fixture tests, writing check results to ``monitoring.check_results``.

    With ``reuse``, stored results for the same checks are reused if no input table has changed.
    """
    input_tables = {
        table for check in checks for table in (check.table, *check.also_reads)
    }
    lineage = {str(table): warehouse.revision(table) for table in input_tables}
    lineage["checks"] = [
        f"{check.name} on {check.table}.{check.column}" for check in checks
    ]

    def check_tables() -> None:
        if not (reuse and warehouse.built_from(tables.CHECK_RESULTS) == lineage):
            warehouse.replace(
                tables.CHECK_RESULTS, run_checks(warehouse.read, checks), lineage
            )

    spark = warehouse.spark
    _, failed_fixtures = run_concurrently(
        spark, check_tables, lambda: run_fixture_tests(spark)
    )
    results = warehouse.read(tables.CHECK_RESULTS)
    failures = [
        f"{row.check_name} on {row.table_name}.{row.column_name}: {row.failures}"
        for row in results.filter(F.col("status") == "fail").collect()
    ]
    return ValidationResult(
        results,
        sorted(failures) + [f"fixture test of {name}" for name in failed_fixtures],
    )


def run_advisory_checks(warehouse: Warehouse) -> DataFrame:
    """Run the advisory checks and return one row per check, with status pass or warn."""
    return run_checks(warehouse.read, ADVISORY_CHECKS)


def run_fixture_tests(spark: SparkSession) -> list[str]:
    """Test transformations against hand-computed fixtures and return the failing table names."""
    cart_lines = create_literal_df(
        spark,
        "cart_id bigint, user_id bigint, cart_date date, product_id bigint, quantity bigint",
        [
            (71, 5, "2026-02-03", 1, 4),
            (71, 5, "2026-02-03", 3, 2),
            (72, 6, "2026-02-09", 2, 1),
        ],
    )
    products = create_literal_df(
        spark,
        "product_id bigint, title string, price double, category string",
        [
            (1, "Whisk", 6.5, "kitchen"),
            (2, "Pan", 30.25, "kitchen"),
            (3, "Lead", 8.0, "pets"),
        ],
    )
    order_lines = create_literal_df(
        spark,
        "cart_id bigint, user_id bigint, product_id bigint, product_name string, category string, "
        "unit_price double, quantity bigint, revenue double",
        [
            (71, 5, 1, "Whisk", "kitchen", 6.5, 4, 26.0),
            (71, 5, 3, "Lead", "pets", 8.0, 2, 16.0),
            (72, 6, 2, "Pan", "kitchen", 30.25, 1, 30.25),
        ],
    )
    expected_categories = create_literal_df(
        spark,
        "category string, total_orders bigint, unique_customers bigint, total_items_sold bigint, "
        "total_revenue double, avg_product_price double, revenue_per_customer double, "
        "unique_products_sold bigint",
        [
            ("kitchen", 2, 2, 5, 56.25, 18.38, 28.13, 2),
            ("pets", 1, 1, 2, 16.0, 8.0, 16.0, 1),
        ],
    )
    summary_schema = (
        "user_id bigint, total_orders bigint, total_items_purchased bigint, total_spend double, "
        "avg_item_spend double, avg_order_value double, favorite_category string, "
        "unique_categories_bought bigint"
    )
    known_buyer = (5, 1, 2, 42.0, 21.0, 42.0, "kitchen", 2)
    unknown_buyer = (6, 1, 1, 30.25, 30.25, 30.25, "kitchen", 1)
    summary = create_literal_df(spark, summary_schema, [known_buyer, unknown_buyer])
    users = create_literal_df(
        spark, "user_id bigint, city string", [(5, "Leeds"), (8, "York")]
    )
    expected_features = create_literal_df(
        spark, f"{summary_schema}, city string", [(*known_buyer, "Leeds")]
    )

    cases = {
        "order_items": (order_lines, business.order_items(cart_lines, products)),
        "revenue_by_category": (expected_categories, revenue_by_category(order_lines)),
        "user_features": (expected_features, business.user_features(summary, users)),
    }
    differences = union_by_name(
        compare_rows(expected, actual).select(F.lit(name).alias("table_name"))
        for name, (expected, actual) in cases.items()
    )
    return sorted({row.table_name for row in differences.collect()})

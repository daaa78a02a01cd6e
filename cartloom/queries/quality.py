"""Queries for data quality checks, reconciliation and monitoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartloom.operators import checks, loads, monitors, ownership
from cartloom.plans import data_tests, direct, monitoring, refresh
from cartloom.plans.derivations import ONE_OFF_DERIVATIONS, resolve_derivations
from cartloom.queries.common import (
    create_warehouse,
    load_order_lines,
    report_validation,
    create_scratch_warehouse,
    load_staged,
)
from cartloom.sources.inputs import read_input, read_landed
from cartloom.sources.warehouse import Warehouse
from cartloom.tables import INCIDENTS, ORDER_ITEMS, STAGING_TABLES


def data_test_suite(spark: SparkSession, folder: str, fail: bool = False) -> DataFrame:
    """Build the tables and run the twenty checks. If ``fail`` is set, raise on any failure."""
    return report_validation(
        data_tests.run_data_tests(_build_warehouse(create_warehouse(spark), folder)),
        fail,
    )


def advisory_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Return warnings for implausible prices, quantities and dates, and duplicate emails or lines."""
    warehouse = create_scratch_warehouse(spark)
    refresh.full_refresh(
        warehouse, read_landed(spark, folder), resolve_derivations(ORDER_ITEMS)
    )
    return data_tests.run_advisory_checks(warehouse)


def check_not_null_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rows that fail a not-null check so they can be fixed at the source."""
    return checks.find_rows_with_nulls(
        _build_warehouse(create_scratch_warehouse(spark), folder).read,
        data_tests.CHECKS,
    )


def check_unique_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate ids within a single delivered file, where the latest version is ambiguous."""
    return checks.find_duplicate_ids_per_file_load(read_landed(spark, folder))


def check_one_user_per_cart(spark: SparkSession, folder: str) -> DataFrame:
    """Find carts whose staged lines belong to more than one user."""
    return checks.carts_with_several_users(
        load_staged(spark, folder, "carts", through="user_id")
    )


def check_relationships(spark: SparkSession, folder: str) -> DataFrame:
    """Find product and user ids that are referenced by carts but missing from the staging tables."""
    landed = read_landed(spark, folder, "products", "users")
    parent_tables = {"product_id": landed["products"], "user_id": landed["users"]}
    return checks.find_orphaned_ids(
        load_staged(spark, folder, "carts", through="user_id"), parent_tables
    )


def check_spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Find categories and cities that are spelling variants of a more frequent value."""
    products = load_staged(spark, folder, "products", through="category")
    users = load_staged(spark, folder, "users", through="city")
    category_variants = checks.find_spelling_variants(products, "category")
    return category_variants.union(checks.find_spelling_variants(users, "city"))


def compare_table_builds(spark: SparkSession, folder: str) -> DataFrame:
    """Diff order lines on user, category and quantity before and after the latest day's loads."""
    landed = read_landed(spark, folder, "products", "carts")
    earlier_loads = loads.loaded_before(landed, loads.last_load_day(landed))
    columns = ["user_id", "category", "quantity"]
    return checks.compare_rows(
        direct.build_order_lines(earlier_loads),
        direct.build_order_lines(landed),
        columns,
    )


def revenue_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile line counts and revenue across layers to show what staging and the joins drop."""
    carts = read_input(spark, folder, "raw_carts")
    return checks.reconcile_revenue(
        carts, _build_warehouse(create_scratch_warehouse(spark), folder).read
    )


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return null and distinct counts for every column in the staging tables."""
    return checks.profile_columns(
        {t.name: load_staged(spark, folder, e) for e, t in STAGING_TABLES.items()}
    )


def linked_user_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group accounts connected by carts with multiple owners so they can be fixed together."""
    carts = read_input(spark, folder, "raw_carts")
    return ownership.find_linked_user_groups(ownership.first_sightings(carts))


def volume_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Return each entity's daily pull, flagged if empty, doubled or ten times its usual size."""
    return monitors.volume_anomalies(read_landed(spark, folder))


def freshness_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Return the end-of-day age of each entity's latest load, flagging days with no load."""
    return monitors.freshness_anomalies(read_landed(spark, folder))


def dimension_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily order line counts per category, flagging deviations from recent history."""
    return monitors.dimension_anomalies(load_order_lines(spark, folder))


def anomaly_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Run the three monitors and persist their anomalies as a single incident timeline."""
    warehouse = create_warehouse(spark)
    monitoring.record_incidents(
        warehouse, read_landed(spark, folder), load_order_lines(spark, folder)
    )
    return warehouse.read(INCIDENTS)


def _build_warehouse(warehouse: Warehouse, folder: str) -> Warehouse:
    refresh.full_refresh(
        warehouse, read_landed(warehouse.spark, folder), ONE_OFF_DERIVATIONS
    )
    return warehouse

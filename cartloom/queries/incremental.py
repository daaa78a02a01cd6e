"""Queries that build tables and then apply an incremental batch to them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartloom.operators import loads
from cartloom.operators.changes import BEFORE, CHANGE_COLUMN
from cartloom.operators.joins import join_null_safe
from cartloom.plans import landing, refresh
from cartloom.plans.derivations import resolve_derivations
from cartloom.queries.common import create_warehouse
from cartloom.sources.inputs import read_input, read_landed
from cartloom.tables import (
    ORDER_ITEMS,
    REVENUE_BY_CATEGORY,
    USER_PURCHASE_SUMMARY,
    Table,
)


def upsert_products(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the fetched files and return the staged products with each row's merge outcome."""
    return _upsert(spark, folder, "products")


def upsert_users(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the fetched files and return the staged users with each row's merge outcome."""
    return _upsert(spark, folder, "users")


def upsert_cart_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the fetched files and return the staged cart lines with each row's merge outcome."""
    return _upsert(spark, folder, "carts")


def incremental_order_items(spark: SparkSession, folder: str) -> DataFrame:
    """Return the order lines inserted or updated by the latest day's loads."""
    _, changes = _apply_last_day(
        read_landed(spark, folder, "products", "carts"), ORDER_ITEMS
    )
    return changes.drop(BEFORE).withColumnRenamed(CHANGE_COLUMN, "change_type")


def incremental_user_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the user summary after the latest day's loads, flagging the rows that changed."""
    table = USER_PURCHASE_SUMMARY
    summary, changes = _apply_last_day(read_landed(spark, folder), table)
    joined = join_null_safe(
        summary, changes.select(*table.keys, CHANGE_COLUMN), table.keys, "left"
    )
    return joined.select(
        *summary.columns, F.col(CHANGE_COLUMN).isNotNull().alias("is_changed")
    )


def incremental_category_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Return category revenue before and after the latest day's loads."""
    table = REVENUE_BY_CATEGORY
    categories, changes = _apply_last_day(
        read_landed(spark, folder, "products", "carts"), table
    )
    preimages = changes.select(*table.keys, CHANGE_COLUMN, BEFORE)
    previous_revenue = F.when(
        F.col(CHANGE_COLUMN).isNull(), F.col("total_revenue")
    ).otherwise(F.col(BEFORE)["total_revenue"])
    joined = join_null_safe(categories, preimages, table.keys, "left")
    return joined.select(
        *categories.columns, previous_revenue.alias("previous_revenue")
    )


def incremental_load_log(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the staging rows inserted, updated and ignored by each daily incremental load."""
    return loads.build_load_log(read_landed(spark, folder))


def _upsert(spark: SparkSession, folder: str, entity: str) -> DataFrame:
    warehouse = create_warehouse(spark, for_batches=True)
    refresh.replace_staged(
        warehouse, entity, read_input(spark, folder, f"raw_{entity}")
    )
    return landing.upsert_files(
        warehouse, entity, read_input(spark, folder, "fetched_files")
    )


def _apply_last_day(
    landed: loads.LandedTables, table: Table
) -> tuple[DataFrame, DataFrame]:
    """Build the table from earlier loads, apply the latest day, and return its rows and changes."""
    warehouse = create_warehouse(landed["carts"].sparkSession, for_batches=True)
    latest_day = loads.last_load_day(landed)
    derived = resolve_derivations(table)
    refresh.full_refresh(warehouse, loads.loaded_before(landed, latest_day), derived)
    revision = warehouse.revision(table)
    refresh.apply_batch(warehouse, loads.loaded_on(landed, latest_day), derived)
    return warehouse.read(table), warehouse.changes_since(table, revision)

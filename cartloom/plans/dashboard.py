"""Build and publish the four dashboard panels from the warehouse tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartloom import tables
from cartloom.operators import reports
from cartloom.operators.joins import union_by_name
from cartloom.plans.modelling import read_predictions
from cartloom.session import run_concurrently
from cartloom.sources.warehouse import Warehouse


def build_panels(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Return each panel's DataFrame by name. Predictions are empty until users are scored."""
    return {
        "overview": reports.build_overview(warehouse.read(tables.ORDER_ITEMS)),
        "categories": reports.build_category_report(
            warehouse.read(tables.REVENUE_BY_CATEGORY)
        ),
        "top_customers": reports.get_top_customers(
            warehouse.read(tables.USER_PURCHASE_SUMMARY)
        ),
        "predictions": reports.build_prediction_report(read_predictions(warehouse)),
    }


def publish(warehouse: Warehouse) -> None:
    """Write each panel to the table ``dashboard.<name>`` for SQL-only consumers."""
    writes = (
        partial(warehouse.replace, tables.PANELS[name], panel_df)
        for name, panel_df in build_panels(warehouse).items()
    )
    run_concurrently(warehouse.spark, *writes)


def read_published_panels(warehouse: Warehouse) -> DataFrame:
    """Union all published panels into a common schema, filling missing columns with null."""
    column_mapping = {
        **dict.fromkeys(("favorite_category", "actual_category"), "category"),
        **dict.fromkeys(("total_revenue", "total_spend"), "amount"),
    }
    return union_by_name(
        warehouse.read(table)
        .withColumnsRenamed(column_mapping)
        .withColumn("section", F.lit(name))
        for name, table in tables.PANELS.items()
    ).select(
        "section",
        "user_id",
        "category",
        "amount",
        "total_orders",
        "predicted_category",
        "prediction_confidence",
    )

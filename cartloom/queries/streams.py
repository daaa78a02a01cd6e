"""Streaming queries that process all available input and return the result."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from cartloom import tables
from cartloom.operators import reports
from cartloom.plans import direct, modelling, refresh
from cartloom.plans.derivations import DERIVATIONS, Derivation, resolve_derivations
from cartloom.queries.common import create_warehouse
from cartloom.session import materialize, run_concurrently
from cartloom.sources.inputs import read_landed, stream_input
from cartloom.sources.warehouse import Warehouse
from cartloom.streaming import ingest, monitors
from cartloom.streaming.tables import follow_files, start_merge_stream


def stream_file_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest each record of the fetched JSON files exactly once and return the records."""
    warehouse = create_warehouse(spark, for_batches=True)
    ingest.ingest_files(
        warehouse, stream_input(spark, folder, "fetched_files")
    ).awaitTermination()
    records_df = ingest.read_raw_records(warehouse)
    return records_df.select(
        "file_name", "record_index", "entity", "record_id", "loaded_at"
    )


def stream_json_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Update all seven tables directly from incoming JSON files and return the control totals."""
    warehouse = create_warehouse(spark, for_batches=True)
    files_df = stream_input(spark, folder, "fetched_files")
    follow_files(warehouse, files_df, DERIVATIONS).awaitTermination()
    return refresh.compute_control_totals(warehouse)


def stream_stage_products(spark: SparkSession, folder: str) -> DataFrame:
    """Merge incoming product records into staging and return the staged products."""
    warehouse = create_warehouse(spark, for_batches=True)
    _run_streams(warehouse, folder, ["products"])
    return warehouse.read(tables.STG_PRODUCTS, bookkeeping=True)


def stream_stage_carts(spark: SparkSession, folder: str) -> DataFrame:
    """Merge incoming cart records into staging and return the staged cart lines."""
    warehouse = create_warehouse(spark, for_batches=True)
    _run_streams(warehouse, folder, ["carts"])
    return warehouse.read(tables.STG_CARTS, bookkeeping=True)


def stream_order_items(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update the fact table from the cart and product streams and return it."""
    warehouse = create_warehouse(spark, for_batches=True)
    _run_streams(
        warehouse,
        folder,
        ["carts", "products"],
        resolve_derivations(tables.ORDER_ITEMS),
    )
    return warehouse.read(tables.ORDER_ITEMS)


def stream_category_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Return revenue by category, updated incrementally from streaming carts and static products."""
    warehouse = create_warehouse(spark, for_batches=True)
    refresh.full_refresh(warehouse, read_landed(spark, folder, "products"), derived=())
    _run_streams(
        warehouse, folder, ["carts"], resolve_derivations(tables.REVENUE_BY_CATEGORY)
    )
    return warehouse.read(tables.REVENUE_BY_CATEGORY)


def stream_volume_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily counts of incoming cart files, records and late arrivals."""
    warehouse = create_warehouse(spark, for_batches=True)
    monitors.count_arrivals(
        warehouse, stream_input(spark, folder, "raw_carts")
    ).awaitTermination()
    return warehouse.read(tables.DAILY_ARRIVALS)


def stream_cart_owner_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Emit an alert for each cart as soon as it appears with a second user."""
    warehouse = create_warehouse(spark, for_batches=True)
    carts_df = stream_input(spark, folder, "raw_carts")
    monitors.alert_on_second_owners(warehouse, carts_df).awaitTermination()
    return warehouse.read(tables.CART_OWNER_ALERTS)


def stream_interest_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Train and save a model, then update features and predictions as carts arrive."""
    warehouse = create_warehouse(spark, for_batches=True)
    features_df = direct.features(read_landed(spark, folder))
    static_inputs = read_landed(spark, folder, "products", "users")
    run_concurrently(
        spark,
        lambda: modelling.train_and_save(warehouse, materialize(features_df)),
        lambda: refresh.full_refresh(warehouse, static_inputs, derived=()),
    )
    derived = [*resolve_derivations(tables.USER_FEATURES), modelling.scoring(warehouse)]
    _run_streams(warehouse, folder, ["carts"], derived)
    return reports.compare_predictions_to_actuals(modelling.read_predictions(warehouse))


def _run_streams(
    warehouse: Warehouse,
    folder: str,
    entities: list[str],
    derived: Iterable[Derivation] = (),
) -> None:
    streams = {e: stream_input(warehouse.spark, folder, f"raw_{e}") for e in entities}
    start_merge_stream(warehouse, streams, derived).awaitTermination()

"""Queries that run the daily job to load API responses into an empty warehouse."""

from __future__ import annotations

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartloom import tables
from cartloom.errors import ChecksFailed
from cartloom.functions.dates import format_timestamp
from cartloom.operators import reports
from cartloom.plans import modelling, monitoring
from cartloom.plans.daily import DailyRun
from cartloom.plans.refresh import compute_control_totals
from cartloom.queries.common import create_warehouse
from cartloom.sources.inputs import read_input, read_landed
from cartloom.sources.warehouse import Warehouse


def daily_run(spark: SparkSession, folder: str) -> DataFrame:
    """Fetch, land, build and test; return each table's row count, control total and failed checks."""
    warehouse = create_warehouse(spark)
    _run(warehouse, "daily", read_input(spark, folder, "api_responses"))
    return _build_table_report(warehouse)


def daily_run_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Like ``daily_run``, but merge the latest pull into tables built from the earlier pulls."""
    warehouse = create_warehouse(spark, for_batches=True)
    earlier_pulls, latest_pull = _split_off_last_pull(
        read_input(spark, folder, "api_responses")
    )
    _run(
        warehouse,
        "earlier",
        earlier_pulls,
        stop_after="build_business",
        incremental=True,
    )
    _run(warehouse, "last", latest_pull, incremental=True)
    return _build_table_report(warehouse)


def daily_run_monitored(spark: SparkSession, folder: str) -> DataFrame:
    """Run the daily job with monitoring and return the alert status per entity and pull day."""
    warehouse = create_warehouse(spark)
    monitoring.backfill_volume_history(warehouse, read_landed(spark, folder))
    _run(warehouse, "daily", read_input(spark, folder, "api_responses"), monitored=True)
    return warehouse.read(tables.PULL_ALERTS)


def daily_run_resume(spark: SparkSession, folder: str) -> DataFrame:
    """Run two daily loads, stop the second after staging, resume it and return the user summary."""
    warehouse = create_warehouse(spark)
    earlier_pulls, latest_pull = _split_off_last_pull(
        read_input(spark, folder, "api_responses")
    )
    _run(warehouse, "earlier", earlier_pulls)
    _run(warehouse, "last", latest_pull, stop_after="build_staging")
    # Reopen the warehouse so the resumed run sees only the state persisted by the stopped run.
    reopened = Warehouse(spark, warehouse.root)
    _run(reopened, "last", latest_pull)
    return reopened.read(tables.USER_PURCHASE_SUMMARY)


def daily_run_with_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Run the daily job with scoring; return the predictions, or no rows if a data test failed."""
    warehouse = create_warehouse(spark)
    _run(warehouse, "daily", read_input(spark, folder, "api_responses"), scoring=True)
    return reports.compare_predictions_to_actuals(modelling.read_predictions(warehouse))


def _run(
    warehouse: Warehouse,
    run_id: str,
    responses: DataFrame,
    stop_after: str | None = None,
    **options: bool,
) -> None:
    """Run the daily job, suppressing ``ChecksFailed``.

    The job logs and records failed checks itself, and the tables remain readable.
    """
    landing_root = f"{warehouse.root}/landing"
    job = DailyRun(
        warehouse, landing_root, run_id, responses, retry_delay_seconds=0, **options
    )
    with suppress(ChecksFailed):
        job.run(stop_after)


def _split_off_last_pull(responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the responses into earlier pulls and the latest pull.

    A pull is identified by its start time at second precision, matching its file names.
    """
    started_at = format_timestamp(F.col("run_started_at"))
    is_latest = started_at == responses.agg(F.max(started_at)).first()[0]
    return responses.filter(~is_latest), responses.filter(is_latest)


def _build_table_report(warehouse: Warehouse) -> DataFrame:
    failed_check_counts = (
        warehouse.read(tables.CHECK_RESULTS)
        .groupBy("table_name")
        .agg(F.count_if(F.col("status") == "fail").alias("failed_checks"))
    )
    return (
        compute_control_totals(warehouse)
        .drop("layer")
        .join(failed_check_counts, "table_name")
    )

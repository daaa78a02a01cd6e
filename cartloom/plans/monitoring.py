"""Run the monitors and persist their incidents for alerting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartloom.operators import intake, monitors
from cartloom.operators.loads import LandedTables
from cartloom.session import ScratchSpace, run_concurrently
from cartloom.sources.warehouse import Warehouse
from cartloom.tables import (
    ENTITIES,
    INCIDENTS,
    LOST_PAGES,
    ORDER_ITEMS,
    PULL_ALERTS,
    PULL_INCIDENTS,
    PULL_VOLUMES,
)


def record_incidents(
    warehouse: Warehouse, landed: LandedTables, order_lines: DataFrame
) -> None:
    """Overwrite ``monitoring.incidents`` with the incident timeline for the full history.

    Late-arriving data can close, extend or merge incidents, so appending would be incorrect.
    """
    anomaly_dfs = run_concurrently(
        warehouse.spark,
        lambda: monitors.volume_anomalies(landed),
        lambda: monitors.freshness_anomalies(landed),
        lambda: monitors.dimension_anomalies(order_lines),
    )
    warehouse.replace(INCIDENTS, monitors.merge_into_incidents(*anomaly_dfs))


def backfill_volume_history(warehouse: Warehouse, landed: LandedTables) -> None:
    """Backfill volumes from previously landed data as a baseline for the daily job's first pulls."""
    history = monitors.daily_volumes(landed).dropna(subset="pull_day")
    null_started_at = F.lit(None).cast("timestamp_ntz").alias("run_started_at")
    zero_lost_pages = F.lit(0).cast("bigint").alias("lost_pages")
    volumes = history.select(
        "entity", "pull_day", null_started_at, "records", zero_lost_pages
    )
    warehouse.replace_part(
        PULL_VOLUMES, volumes, warehouse.spark.range(1).select(null_started_at)
    )


def record_pulls(warehouse: Warehouse, validated_responses: DataFrame) -> None:
    """Write each pull's record counts and lost pages, overwriting existing rows for that pull."""
    with ScratchSpace(warehouse.spark) as scratch:
        pages = scratch.materialize(intake.page_outcomes(validated_responses))
        pull_keys = pages.select("run_started_at").distinct()
        lost_pages = pages.filter(F.col("records").isNull()).drop("records", "failures")
        volumes = monitors.pull_volumes(pages, ENTITIES)
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.replace_part(PULL_VOLUMES, volumes, pull_keys),
            lambda: warehouse.replace_part(LOST_PAGES, lost_pages, pull_keys),
        )


def refresh_pull_alerts(warehouse: Warehouse) -> None:
    """Rebuild the pull alerts, then rebuild incidents from those alerts and order line anomalies."""
    _, dimension_anomalies = run_concurrently(
        warehouse.spark,
        lambda: warehouse.replace(
            PULL_ALERTS, monitors.pull_alerts(warehouse.read(PULL_VOLUMES))
        ),
        lambda: monitors.dimension_anomalies(warehouse.read(ORDER_ITEMS)),
    )
    alerts = warehouse.read(PULL_ALERTS)
    incidents = monitors.merge_into_incidents(
        alerts, monitors.days_without_pull(alerts), dimension_anomalies
    )
    warehouse.replace(PULL_INCIDENTS, incidents)


def count_lost_pages_on_pull_days(warehouse: Warehouse, responses: DataFrame) -> int:
    """Count the lost pages recorded on the pull days covered by ``responses``."""
    pull_days = responses.select(
        F.col("run_started_at").cast("date").alias("pull_day")
    ).distinct()
    return (
        warehouse.read(PULL_VOLUMES, only=pull_days).agg(F.sum("lost_pages")).first()[0]
        or 0
    )

"""Load landed records into the warehouse by full refresh or incremental batch."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartloom import tables
from cartloom.errors import BuildFailedError
from cartloom.functions import money
from cartloom.functions.ranges import range_starts
from cartloom.operators import staging
from cartloom.operators.business import naming_overflows
from cartloom.operators.checks import exact_sum
from cartloom.operators.joins import union_by_name
from cartloom.operators.loads import LandedTables
from cartloom.plans.derivations import DERIVATIONS, Derivation
from cartloom.session import ScratchSpace
from cartloom.sources.warehouse import Warehouse
from cartloom.tables import STAGING_TABLES, Table

log = logging.getLogger(__name__)


def full_refresh(
    warehouse: Warehouse,
    landed: LandedTables,
    derived: Iterable[Derivation] = DERIVATIONS,
) -> None:
    """Overwrite the staging tables for the given entities, then rebuild the derived tables."""
    staging_writers = {
        STAGING_TABLES[e]: partial(replace_staged, warehouse, e, df)
        for e, df in landed.items()
    }
    _write_in_dependency_order(warehouse, staging_writers, derived, Derivation.rebuild)


def apply_batch(
    warehouse: Warehouse,
    landed: LandedTables,
    derived: Iterable[Derivation] = DERIVATIONS,
) -> None:
    """Merge newly landed records, producing the same tables as a full refresh over all records.

    Batches are idempotent and can be applied in any order. Missing tables are created, and any
    pending updates from an interrupted call are completed first.
    """
    derived = list(derived)
    update_derived(warehouse, derived)
    staging_writers = {
        STAGING_TABLES[e]: partial(merge_staged, warehouse, e, df)
        for e, df in landed.items()
    }
    _write_in_dependency_order(warehouse, staging_writers, derived, Derivation.catch_up)


def rebuild_derived(
    warehouse: Warehouse, derived: Iterable[Derivation] = DERIVATIONS
) -> None:
    """Rebuild the derived tables from the current staging tables."""
    _write_in_dependency_order(warehouse, {}, derived, Derivation.rebuild)


def update_derived(
    warehouse: Warehouse, derived: Iterable[Derivation] = DERIVATIONS
) -> None:
    """Propagate staging table changes to the derived tables."""
    _write_in_dependency_order(warehouse, {}, derived, Derivation.catch_up)


def replace_staged(warehouse: Warehouse, entity: str, records: DataFrame) -> None:
    """Overwrite the entity's staging table with the latest version of each record."""
    table = STAGING_TABLES[entity]
    lower_bounds = (
        range_starts(records, "id") if table.sorted_by and warehouse.ranged else None
    )
    if entity == "carts":
        cart_lines = staging.stage_cart_history(
            records, in_id_ranges=bool(lower_bounds)
        )
        warehouse.replace(table, cart_lines, starts=lower_bounds, gathered=True)
    else:
        warehouse.replace(
            table, staging.stage_entity(entity, records), starts=lower_bounds
        )


def merge_staged(
    warehouse: Warehouse, entity: str, records: DataFrame, whole_files: bool = False
) -> None:
    """Upsert new records and newer versions of existing ones into the entity's staging table."""
    table = STAGING_TABLES[entity]
    if not warehouse.exists(table):
        return replace_staged(warehouse, entity, records)
    with ScratchSpace(warehouse.spark) as scratch:
        batch = scratch.materialize(staging.stage_entity(entity, records))
        existing = warehouse.read(
            table, only=batch.select(*table.keys), bookkeeping=True
        )
        warehouse.merge(
            table, staging.newer_versions(existing, batch, table.keys, whole_files)
        )


def _write_in_dependency_order(
    warehouse: Warehouse,
    staging_writers: Mapping[Table, Callable[[], None]],
    derived: Iterable[Derivation],
    write_derived: Callable[[Derivation, Warehouse], None],
) -> None:
    """Write each table after its upstream tables, skipping it if any failed or were skipped."""
    tasks = [(table, (), write) for table, write in staging_writers.items()]
    tasks += [
        (d.table, d.inputs, partial(write_derived, d, warehouse)) for d in derived
    ]
    errors: list[Exception] = []

    @inheritable_thread_target(warehouse.spark)
    def run_task(
        table: Table, upstream_futures: list[Future], write: Callable[[], None]
    ) -> str:
        if any(future.result() != "written" for future in upstream_futures):
            return "skipped"
        try:
            with naming_overflows(partial(warehouse.read, tables.ORDER_ITEMS)):
                write()
        except Exception as error:
            log.error("writing %s failed: %s", table, error)
            errors.append(error)
            return "failed"
        return "written"

    futures: dict[Table, Future] = {}
    with ThreadPoolExecutor(max(len(tasks), 1)) as pool:
        for table, inputs, write in tasks:
            upstream_futures = [
                futures[source] for source in inputs if source in futures
            ]
            futures[table] = pool.submit(run_task, table, upstream_futures, write)
    if errors:
        statuses = {str(table): future.result() for table, future in futures.items()}
        raise BuildFailedError(statuses, errors[0]) from errors[0]


def compute_control_totals(warehouse: Warehouse) -> DataFrame:
    """Return a row count and control total for each of the seven tables, to reconcile builds."""
    totals = {
        tables.STG_PRODUCTS: exact_sum("price"),
        tables.STG_USERS: F.sum(F.col("street_number").cast(money.AMOUNT_TYPE)),
        tables.STG_CARTS: F.sum("quantity"),
        tables.ORDER_ITEMS: money.to_dollars(F.sum(money.line_amount())),
        tables.USER_PURCHASE_SUMMARY: exact_sum("total_spend"),
        tables.REVENUE_BY_CATEGORY: exact_sum("total_revenue"),
        tables.USER_FEATURES: exact_sum("total_spend"),
    }
    return union_by_name(
        warehouse.read(table).agg(
            F.lit(table.name).alias("table_name"),
            F.lit(table.layer).alias("layer"),
            F.count("*").alias("row_count"),
            total.cast("double").alias("control_total"),
        )
        for table, total in totals.items()
    )

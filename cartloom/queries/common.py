"""Shared query helpers for building tables directly from input data and creating warehouses."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from cartloom.operators import staging
from cartloom.plans import direct
from cartloom.plans.data_tests import ValidationResult
from cartloom.session import ScratchSpace, new_work_folder
from cartloom.sources.inputs import read_input, read_landed
from cartloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def create_warehouse(spark: SparkSession, for_batches: bool = False) -> Warehouse:
    """Create an empty warehouse on shared storage that registers its tables in the session catalog."""
    return Warehouse(spark, new_work_folder(spark), ranged=for_batches)


def create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse for one query's intermediate tables, removed on application exit."""
    return Warehouse(spark, ScratchSpace(spark).folder, publish=False, ranged=False)


def load_staged(
    spark: SparkSession, folder: str, entity: str, through: str | None = None
) -> DataFrame:
    """Return the entity's staged rows, optionally limited to the columns up to ``through``."""
    records = read_input(spark, folder, f"raw_{entity}")
    return staging.stage_entity(entity, records, through).drop("source_file")


def load_product_catalogue(spark: SparkSession, folder: str) -> DataFrame:
    """Return the title, price and category of each staged product."""
    return direct.build_product_catalogue(read_landed(spark, folder, "products"))


def load_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the rows of ``business.order_items`` from the input data."""
    return direct.build_order_lines(read_landed(spark, folder, "products", "carts"))


def report_validation(validation: ValidationResult, fail: bool) -> DataFrame:
    """Return the validation results. Raise on failure if ``fail`` is set, otherwise log a warning."""
    if fail:
        validation.raise_if_failed()
    if not validation.passed:
        log.warning("validation failed: %s", "; ".join(validation.failures))
    return validation.results

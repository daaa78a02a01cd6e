"""Queries that ingest files into the landing zone and maintain it."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartloom.functions.file_names import pull_day
from cartloom.operators import intake, loads, staging
from cartloom.plans import landing
from cartloom.queries.common import create_warehouse
from cartloom.session import materialize, new_work_folder, run_concurrently
from cartloom.sources.inputs import read_input, read_landed
from cartloom.tables import ENTITIES, FILES_TO_ARCHIVE


def fetch_landing_write(spark: SparkSession, folder: str) -> DataFrame:
    """Save each page's latest valid response as timestamped JSON; return files and record counts."""
    responses = read_input(spark, folder, "api_responses")
    warehouse = create_warehouse(spark)
    return landing.save_responses(
        warehouse, responses, f"{warehouse.root}/landing/fetched"
    )


def fetch_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Count the pages per pull that failed, were recovered on retry, or are permanently missing."""
    responses = read_input(spark, folder, "api_responses")
    return intake.pull_completeness(intake.validate_responses(responses))


def landing_route(spark: SparkSession, folder: str) -> DataFrame:
    """Copy fetched files from a mixed directory into one landing directory per entity."""
    return landing.route_files(
        read_input(spark, folder, "fetched_files"), new_work_folder(spark)
    )


def landing_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each fetched file, count its records and quarantine invalid files."""
    files = read_input(spark, folder, "fetched_files")
    return landing.quarantine_files(create_warehouse(spark), files)


def landing_field_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the fields and JSON types returned by the API to detect schema drift."""
    return intake.profile_fields(read_input(spark, folder, "fetched_files"))


def landing_conversion_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Report fields with values that staging converts to null and strict mode would reject."""
    return intake.summarize_conversion_failures(
        read_input(spark, folder, "fetched_files")
    )


def landing_partition_by_date(spark: SparkSession, folder: str) -> DataFrame:
    """Write the landed records partitioned by entity and pull day, and summarize each partition."""
    root = new_work_folder(spark)

    def land_entity(entity: str) -> DataFrame:
        landing.land_by_day(read_input(spark, folder, f"raw_{entity}"), root, entity)
        return landing.read_day_partitions(spark, root, entity)

    landed_dfs = run_concurrently(
        spark, *(partial(land_entity, entity) for entity in ENTITIES)
    )
    return loads.summarize_date_partitions(dict(zip(ENTITIES, landed_dfs)))


def landing_load_one_day(
    spark: SparkSession, folder: str, day: date | None = None
) -> DataFrame:
    """Land the carts partitioned by pull day, then stage one partition (the latest by default)."""
    root = new_work_folder(spark)
    carts = read_input(spark, folder, "raw_carts")
    landing.land_by_day(carts, root, "carts")
    if day is None:
        source_files = carts.select("source_file").distinct()
        day = source_files.agg(F.max(pull_day(F.col("source_file")))).first()[0]
    records = landing.read_day_partitions(spark, root, "carts", day).filter(
        F.col("dt") == day
    )
    cart_lines = staging.stage_entity("carts", records).drop("source_file")
    return cart_lines.withColumn("dt", F.lit(day).cast("date"))


def landing_archive_superseded(spark: SparkSession, folder: str) -> DataFrame:
    """Find the landed files that staging no longer needs, and list them for archiving."""
    warehouse = create_warehouse(spark)
    files = materialize(loads.superseded_files(read_landed(spark, folder)))
    warehouse.replace(
        FILES_TO_ARCHIVE, files.filter("can_archive").select(*FILES_TO_ARCHIVE.keys)
    )
    return files

"""Jobs that populate the landing area and load its JSON files into the staging tables."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartloom import tables
from cartloom.errors import BadInput
from cartloom.functions.file_names import pull_day
from cartloom.operators import intake
from cartloom.operators.changes import CHANGE_COLUMN
from cartloom.operators.joins import union_by_name
from cartloom.plans.refresh import merge_staged, replace_staged
from cartloom.session import ScratchSpace, cached, materialize, run_concurrently
from cartloom.sources.files import read_files, write_files
from cartloom.sources.filesystem import path_exists
from cartloom.sources.inputs import SCHEMAS
from cartloom.sources.literals import create_literal_df
from cartloom.sources.warehouse import Warehouse


def save_responses(
    warehouse: Warehouse,
    responses: DataFrame,
    folder: str,
    validated: DataFrame | None = None,
) -> DataFrame:
    """Write each page's latest valid response to ``folder`` unchanged and return the file list.

    Failed responses are recorded in ``intake.failed_responses``. The few failed or superseded
    responses are excluded by ID to avoid shuffling the bodies. Pass a stored result of
    ``validate_responses`` as ``validated`` to reuse it.
    """
    with ScratchSpace(warehouse.spark) as scratch:
        validated = validated or scratch.materialize(
            intake.validate_responses(responses)
        )
        latest_valid = materialize(intake.get_latest_valid_responses(validated))
        excluded_ids = validated.join(latest_valid, "response_id", "left_anti").select(
            "response_id"
        )
        responses_to_save = responses.join(
            scratch.materialize(excluded_ids), "response_id", "left_anti"
        )
        run_concurrently(
            warehouse.spark,
            lambda: write_files(
                responses_to_save.select(intake.response_file_name(), "body"), folder
            ),
            lambda: warehouse.replace(
                tables.FAILED_RESPONSES, validated.dropna(subset="failure")
            ),
        )
    return latest_valid


def route_files(files: DataFrame, landing: str, by_day: bool = False) -> DataFrame:
    """Copy JSON files to ``<landing>/raw/<entity>/``, preserving names, and return the file list.

    With ``by_day``, files are partitioned into ``dt=<pull day>`` subfolders to keep folders small.
    """
    routed = intake.route(files, by_day)
    return write_files(routed, f"{landing}/raw", *intake.landing_folders(by_day))


def quarantine_files(warehouse: Warehouse, files: DataFrame) -> DataFrame:
    """Split files into the accepted and quarantined ``intake`` tables and return their statuses."""
    with cached(intake.validate_files(files)) as validated:
        is_valid = F.col("record_count").isNotNull()
        rejected = validated.filter(~is_valid).select(
            *files.columns, F.col("status").alias("reason")
        )
        warehouse.replace(tables.ACCEPTED_FILES, validated.filter(is_valid))
        warehouse.replace(tables.QUARANTINED_FILES, rejected)
    quarantined = warehouse.read(tables.QUARANTINED_FILES).withColumnRenamed(
        "reason", "status"
    )
    all_files = union_by_name([warehouse.read(tables.ACCEPTED_FILES), quarantined])
    return all_files.select("file_name", "status", "record_count", "records_without_id")


def stage_files(
    warehouse: Warehouse, entity: str, files: DataFrame, strict: bool = False
) -> None:
    """Overwrite the entity's staging table with the latest records from its JSON files.

    Unreadable files and type conversion failures are reported in the ``intake`` layer. With
    ``strict``, either raises ``BadInput`` and leaves the staging table unchanged.
    """
    _load_files(warehouse, entity, files, strict=strict, merge=False)


def stage_landing_area(
    warehouse: Warehouse, landing: str, strict: bool = False
) -> None:
    """Run ``stage_files`` for each entity on all files under ``<landing>/raw/<entity>/``."""

    def stage(entity: str) -> None:
        folder = f"{landing}/raw/{entity}"
        files = read_files(
            warehouse.spark, folder, subfolders=intake.DATE_PARTITION_PREFIX
        )
        stage_files(warehouse, entity, files, strict)

    run_concurrently(
        warehouse.spark, *(partial(stage, entity) for entity in tables.ENTITIES)
    )


def merge_files(
    warehouse: Warehouse, entity: str, files: DataFrame, strict: bool = False
) -> None:
    """Merge JSON files into the staging table, handling invalid input as ``stage_files`` does.

    Errors in these files are added to those already reported for earlier files.
    """
    _load_files(warehouse, entity, files, strict=strict, merge=True)


def upsert_files(warehouse: Warehouse, entity: str, files: DataFrame) -> DataFrame:
    """Run ``merge_files`` and return all rows with their ``action``: inserted, updated or kept."""
    table = tables.STAGING_TABLES[entity]
    previous_revision = warehouse.revision(table)
    merge_files(warehouse, entity, files)
    merged = warehouse.read(table, bookkeeping=True)
    changes = warehouse.changes_since(table, previous_revision)
    if changes is None:
        return merged.withColumn("action", F.lit("inserted"))
    # The change set contains full rows, so actions can be assigned without joining it to the table.
    has_changed = warehouse.revision(table) > previous_revision
    unchanged = warehouse.read(table, bookkeeping=True, without_last_merge=has_changed)
    changed = changes.select(*merged.columns, F.col(CHANGE_COLUMN).alias("action"))
    return union_by_name([unchanged.withColumn("action", F.lit("kept")), changed])


def _load_files(
    warehouse: Warehouse, entity: str, files: DataFrame, *, strict: bool, merge: bool
) -> None:
    write_staged = partial(merge_staged, whole_files=True) if merge else replace_staged
    with ScratchSpace(warehouse.spark) as scratch:
        converted = scratch.materialize(intake.convert_files(files, entity))

        def write_errors(table: tables.Table, df: DataFrame) -> None:
            if merge:
                warehouse.replace_part(
                    table, df, converted.select("file_name").distinct()
                )
            else:
                warehouse.replace(table, df)

        errors = {
            tables.unreadable_files(entity): intake.get_unreadable_files(converted),
            tables.conversion_failures(entity): intake.get_conversion_failures(
                converted
            ).distinct(),
        }
        writes = [partial(write_errors, table, df) for table, df in errors.items()]
        blocking_tables = [
            str(table) for table, df in errors.items() if strict and not df.isEmpty()
        ]
        if not blocking_tables:
            writes.append(
                partial(
                    write_staged, warehouse, entity, intake.typed_records(converted)
                )
            )
        run_concurrently(warehouse.spark, *writes)
    if blocking_tables:
        raise BadInput(
            f"the {entity} files have problems, listed in {' and '.join(blocking_tables)}"
        )


def land_by_day(records: DataFrame, landing: str, entity: str) -> None:
    """Append records to ``<landing>/raw/<entity>/dt=<pull day>/``.

    The landing area is append-only: records already in a partition are skipped, and late-arriving
    files are added without overwriting existing data. Only the affected partitions are read.
    """
    spark = records.sparkSession
    folder = f"{landing}/raw/{entity}"
    incoming = records.withColumn("dt", pull_day(F.col("source_file")))
    if path_exists(spark, folder):
        days = [row.dt for row in incoming.select("dt").distinct().collect()]
        partition_filter = F.col("dt").isin(days) | (
            F.col("dt").isNull() & F.lit(None in days)
        )
        existing = read_day_partitions(spark, landing, entity).filter(partition_filter)
        incoming = incoming.exceptAll(existing.select(incoming.columns))
    # Rebalance so a small partition is written as one file and a large one is split across tasks.
    incoming.hint("rebalance", "dt").write.partitionBy("dt").mode("append").parquet(
        folder
    )


def read_day_partitions(
    spark: SparkSession, landing: str, entity: str, day: date | None = None
) -> DataFrame:
    """Read the output of ``land_by_day``. With ``day``, only that partition is listed and read."""
    schema = f"{SCHEMAS[f'raw_{entity}']}, dt date"
    root = f"{landing}/raw/{entity}"
    folder = root if day is None else f"{root}/dt={day.isoformat()}"
    if not path_exists(spark, folder):
        return create_literal_df(spark, schema)
    return spark.read.schema(schema).option("basePath", root).parquet(folder)

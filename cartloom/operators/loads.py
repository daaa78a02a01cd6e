"""Load date filters and statistics on the source files and daily loads of landed data.

``landed`` maps each entity to its landed records.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartloom.functions.dates import load_day
from cartloom.operators.joins import union_by_name

LandedTables = Mapping[str, DataFrame]


def union_entities(
    landed: LandedTables, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Transform each entity's records and union the results with a leading ``entity`` column."""
    return union_by_name(
        transform(df).select(F.lit(entity).alias("entity"), "*")
        for entity, df in landed.items()
    )


def last_load_day(landed: LandedTables) -> date | None:
    """Return the latest load date across all entities, or None if there are no records."""
    load_times = union_by_name(
        records.select("loaded_at") for records in landed.values()
    )
    return load_times.agg(F.max("loaded_at").cast("date")).first()[0]


def loaded_before(landed: LandedTables, day: date | None) -> dict[str, DataFrame]:
    """Return each entity's records loaded before ``day``."""
    return _filter_entities(landed, load_day() < day)


def loaded_on(landed: LandedTables, day: date | None) -> dict[str, DataFrame]:
    """Return each entity's records loaded on ``day``."""
    return _filter_entities(landed, load_day() == day)


def loaded_through(landed: LandedTables, day: date | None) -> dict[str, DataFrame]:
    """Return each entity's records loaded on or before ``day``."""
    return _filter_entities(landed, load_day() <= day)


def _filter_entities(landed: LandedTables, condition: Column) -> dict[str, DataFrame]:
    return {entity: records.filter(condition) for entity, records in landed.items()}


def _explode_staging_keys(records: DataFrame) -> DataFrame:
    """Return one row per staging key in each record: its id, plus each product id for carts."""
    has_lines = "products" in records.columns
    product_id = (
        F.explode("products.product_id") if has_lines else F.lit(None).cast("bigint")
    )
    return records.select(
        "id", product_id.alias("product_id"), "source_file", "loaded_at"
    )


_STAGING_KEY_COLUMNS = ("entity", "id", "product_id")


def superseded_files(landed: LandedTables) -> DataFrame:
    """Count the staged rows sourced from each landed file; files with none can be archived."""
    live_key_counts = (
        union_entities(landed, _explode_staging_keys)
        .groupBy(*_STAGING_KEY_COLUMNS)
        .agg(F.max("source_file").alias("source_file"))
        .groupBy("entity", "source_file")
        .agg(F.count("*").alias("live_keys"))
    )
    record_counts = (
        union_entities(landed, lambda records: records.select("source_file"))
        .groupBy("entity", "source_file")
        .agg(F.count("*").alias("records"))
    )
    file_stats = record_counts.join(
        live_key_counts, ["entity", "source_file"], "left"
    ).fillna({"live_keys": 0})
    return file_stats.withColumn("can_archive", F.col("live_keys") == 0)


def build_load_log(landed: LandedTables) -> DataFrame:
    """Count the keys inserted, updated and ignored by each daily incremental load, per entity.

    All days are computed at once rather than replayed. Each key is first aggregated to one row
    per day, so its window partition is bounded by the number of days.
    """
    day = load_day().alias("load_day")
    by_key_and_day = union_entities(landed, _explode_staging_keys).groupBy(
        *_STAGING_KEY_COLUMNS, day
    )
    history_window = (
        Window.partitionBy(*_STAGING_KEY_COLUMNS)
        .orderBy("load_day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    incoming_file = F.col("offered")
    stored_file = F.col("stored")
    upsert_counts = (
        by_key_and_day.agg(F.max("source_file").alias("offered"))
        .withColumn("stored", F.max(incoming_file).over(history_window))
        .groupBy("entity", "load_day")
        .agg(
            F.count_if(stored_file.isNull()).alias("inserted"),
            F.count_if(incoming_file > stored_file).alias("updated"),
            F.count_if(incoming_file <= stored_file).alias("ignored"),
        )
    )
    record_counts = (
        union_entities(landed, lambda records: records.select(day))
        .groupBy("entity", "load_day")
        .agg(F.count("*").alias("records"))
    )
    return record_counts.join(upsert_counts, ["entity", "load_day"], "left").fillna(0)


def summarize_date_partitions(partitioned_tables: LandedTables) -> DataFrame:
    """Count files, records and late-arriving records per entity and pull day partition ``dt``."""
    records = union_entities(
        partitioned_tables, lambda df: df.select("dt", "source_file", "loaded_at")
    )
    return records.groupBy("entity", "dt").agg(
        F.count_distinct("source_file").alias("files"),
        F.count("*").alias("records"),
        F.count_if(load_day() > F.col("dt")).alias("late_records"),
    )

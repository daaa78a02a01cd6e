"""Staging: flatten landed records into typed rows and deduplicate to the latest version per key.

Files are ordered by name, so a late-arriving file never overrides files pulled after it. Ties
within a file are broken by the remaining columns in descending order, which makes the result
independent of row order, duplicates and batch boundaries.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartloom.functions.dates import written_day
from cartloom.functions.money import finite_or_null
from cartloom.operators.changes import compute_upsert_changes
from cartloom.operators.joins import semi_join, join_null_safe
from cartloom.operators.ranking import first_row_per_key
from cartloom.operators.skew import find_hot_keys, isin_null_safe
from cartloom.tables import STAGING_TABLES


def flat_products(records: DataFrame, *extra: str | Column) -> DataFrame:
    """Flatten all versions of the product records, appending any ``extra`` columns."""
    return records.select(
        F.col("id").alias("product_id"),
        "title",
        finite_or_null(F.col("price")).alias("price"),
        "category",
        "description",
        F.col("image").alias("image_url"),
        finite_or_null(F.col("rating.rate")).alias("rating"),
        F.col("rating.count").alias("rating_count"),
        "source_file",
        *extra,
    )


def flat_users(records: DataFrame, *extra: str | Column) -> DataFrame:
    """Flatten all versions of the user records, appending any ``extra`` columns."""
    return records.select(
        F.col("id").alias("user_id"),
        "email",
        "username",
        F.col("name.firstname").alias("first_name"),
        F.col("name.lastname").alias("last_name"),
        "phone",
        F.col("address.city").alias("city"),
        F.col("address.street").alias("street"),
        F.col("address.number").alias("street_number"),
        F.col("address.zipcode").alias("zipcode"),
        F.col("address.geolocation.lat").alias("geo_lat"),
        F.col("address.geolocation.long").alias("geo_long"),
        "source_file",
        *extra,
    )


def flat_cart_lines(records: DataFrame, *extra: str | Column) -> DataFrame:
    """Explode all cart versions into one row per line, appending any ``extra`` columns."""
    carts = records.select(
        F.col("id").alias("cart_id"),
        "user_id",
        written_day(F.col("date_text")).alias("cart_date"),
        "products",
        "source_file",
        *extra,
    )
    return carts.select(*[F.inline(c) if c == "products" else c for c in carts.columns])


FLATTENERS = {"products": flat_products, "users": flat_users, "carts": flat_cart_lines}


def get_version_order_columns(columns: Sequence[str], keys: Sequence[str]) -> list[str]:
    """Return the sort columns that determine a key's latest version, in order of precedence."""
    return ["source_file", *(c for c in columns if c not in (*keys, "source_file"))]


def newest(
    versions: DataFrame, keys: Sequence[str], through: str | None = None
) -> DataFrame:
    """Deduplicate to the latest version of each key.

    Each column only breaks ties left by the preceding ones. Columns after ``through`` can therefore
    be pruned, which avoids reading and shuffling them without changing the remaining values.
    """
    if through is not None:
        trailing_columns = versions.columns[versions.columns.index(through) + 1 :]
        versions = versions.drop(
            *(c for c in trailing_columns if c not in (*keys, "source_file"))
        )
    order_by = [
        F.desc_nulls_last(c) for c in get_version_order_columns(versions.columns, keys)
    ]
    return first_row_per_key(versions, keys, order_by)


def stage_entity(
    entity: str, records: DataFrame, through: str | None = None
) -> DataFrame:
    """Flatten and deduplicate an entity's records, keeping each row's ``source_file``.

    Carts are deduplicated per line: a product removed from a later cart version is retained from
    the older file, and a product listed twice yields one line without summing the quantities.
    """
    return newest(FLATTENERS[entity](records), STAGING_TABLES[entity].keys, through)


def stage_cart_history(records: DataFrame, in_id_ranges: bool = False) -> DataFrame:
    """Return the same cart rows as ``stage_entity``, using a plan suited to larger inputs."""
    deduplicate = partial(newest, keys=STAGING_TABLES["carts"].keys)
    return transform_per_cart(flat_cart_lines(records), deduplicate, in_id_ranges)


def transform_per_cart(
    versions: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    in_id_ranges: bool = False,
) -> DataFrame:
    """Partition by ``cart_id`` and apply ``transform``, which must treat each cart independently.

    Co-locating a cart's lines lets their shared user, date and file compress well in the shuffle.
    It also avoids a sort in the scan stage and another shuffle in the transform. Hot carts are
    detected eagerly and skip the repartition, so the transform can distribute them by line.
    ``in_id_ranges`` uses range partitioning to keep adjacent carts together, costing an extra scan.
    """
    (hot_cart_ids,) = find_hot_keys(versions, "cart_id")
    is_hot_key = isin_null_safe("cart_id", hot_cart_ids)
    non_hot_lines = versions.filter(~is_hot_key)
    repartition = (
        non_hot_lines.repartitionByRange if in_id_ranges else non_hot_lines.repartition
    )
    transformed = transform(repartition("cart_id"))
    return (
        transformed.union(transform(versions.filter(is_hot_key)))
        if hot_cart_ids
        else transformed
    )


def stage_whole_carts(records: DataFrame) -> DataFrame:
    """Stage cart lines from each cart's latest file only, so that removed lines are dropped."""
    return stage_entity("carts", semi_join(records, _get_latest_file_per_cart(records)))


def stage_carts_with_removal_flag(records: DataFrame) -> DataFrame:
    """Stage cart lines, setting ``is_removed`` on those missing from their cart's latest file."""
    latest_files = _get_latest_file_per_cart(records).toDF("cart_id", "newest_file")
    lines = join_null_safe(stage_entity("carts", records), latest_files, ["cart_id"])
    is_removed = F.col("source_file") < F.col("newest_file")
    return lines.withColumn("is_removed", is_removed).drop("newest_file")


def _get_latest_file_per_cart(records: DataFrame) -> DataFrame:
    return records.groupBy("id").agg(F.max("source_file").alias("source_file"))


def newer_versions(
    stored: DataFrame, staged: DataFrame, keys: Sequence[str], whole_files: bool = False
) -> DataFrame:
    """Compute the change set for upserting a staged batch into the stored rows.

    ``whole_files`` assumes that a file is never split across batches, so a previously seen file
    name produces no changes. Otherwise, the same tie-breakers apply across batches as within one.
    """
    version_columns = (
        ["source_file"]
        if whole_files
        else get_version_order_columns(staged.columns, keys)
    )
    return compute_upsert_changes(stored, staged, keys, version_columns)

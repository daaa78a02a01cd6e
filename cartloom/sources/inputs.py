"""Schemas and readers for the Parquet input tables, each at ``<folder>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from cartloom.session import allow_repeated_json_keys, tune_partitions_for_carts
from cartloom.sources.filesystem import path_exists, size_in_bytes
from cartloom.tables import ENTITIES

# Record schema for each entity, using the field names from the source API's JSON.
JSON_SCHEMAS = {
    "products": (
        "id bigint, title string, price double, category string, description string, "
        "image string, rating struct<rate: double, count: bigint>"
    ),
    "users": (
        "id bigint, email string, username string, "
        "name struct<firstname: string, lastname: string>, phone string, "
        "address struct<city: string, street: string, number: bigint, zipcode: string, "
        "geolocation: struct<lat: string, long: string>>"
    ),
    "carts": (
        "id bigint, userId bigint, date string, "
        "products array<struct<productId: bigint, quantity: bigint>>"
    ),
}

# Landed record schemas: the same fields in the same order, with snake_case column names.
RECORD_SCHEMAS = {
    **JSON_SCHEMAS,
    "carts": (
        "id bigint, user_id bigint, date_text string, "
        "products array<struct<product_id: bigint, quantity: bigint>>"
    ),
}

SCHEMAS = {
    **{
        f"raw_{entity}": f"{record_schema}, source_file string, loaded_at timestamp_ntz"
        for entity, record_schema in RECORD_SCHEMAS.items()
    },
    "fetched_files": "file_name string, saved_at timestamp_ntz, body string",
    "api_responses": (
        "response_id bigint, endpoint string, run_started_at timestamp_ntz, page int, "
        "http_status int, body string"
    ),
    "model_replies": (
        "reply_id bigint, user_id bigint, model_version string, scored_at timestamp_ntz, "
        "predictions string"
    ),
}

JSON_TEXT_TABLES = ("fetched_files", "api_responses", "model_replies")

FILES_PER_BATCH = 1000


def has_input(spark: SparkSession, folder: str, table_name: str) -> bool:
    """Return whether the input table exists in the folder."""
    return path_exists(spark, f"{folder}/{table_name}.parquet")


def read_input(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema, avoiding a schema inference job."""
    _prepare_session(spark, folder, table_name)
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{folder}/{table_name}.parquet"
    )


def read_landed(
    spark: SparkSession, folder: str, *entities: str
) -> dict[str, DataFrame]:
    """Read the landed records of the given entities (all three by default), keyed by entity."""
    return {e: read_input(spark, folder, f"raw_{e}") for e in entities or ENTITIES}


def stream_input(
    spark: SparkSession,
    folder: str,
    table_name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read an input table as a stream of its existing and newly arriving Parquet files."""
    _prepare_session(spark, folder, table_name)
    reader = file_stream(spark, SCHEMAS[table_name], files_per_batch)
    # The file stream source rejects a plain path to a single file, but accepts a matching glob.
    return reader.parquet(f"{folder}/{{{table_name}.parquet}}")


def file_stream(
    spark: SparkSession, schema: str, files_per_batch: int
) -> DataStreamReader:
    """Create a file stream reader that picks up every file, regardless of modification time.

    By default, Spark ignores files more than a week older than the newest one it has seen.
    """
    options = {"maxFilesPerTrigger": files_per_batch, "maxFileAge": "36500d"}
    return spark.readStream.schema(schema).options(**options)


def _prepare_session(spark: SparkSession, folder: str, table_name: str) -> None:
    if table_name in JSON_TEXT_TABLES:
        allow_repeated_json_keys(spark)
    if table_name == "raw_carts":
        path = f"{folder}/{table_name}.parquet"
        tune_partitions_for_carts(
            spark, size_in_bytes(spark, path) if path_exists(spark, path) else 0
        )

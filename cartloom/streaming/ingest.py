"""Exactly-once streaming ingestion of records from JSON files.

Records and rejected files share one file sink, partitioned into ``entity=products``,
``entity=users``, ``entity=carts`` and ``entity=quarantine``. Each file is therefore parsed once,
and the sink's commit log publishes a batch's records and rejected files atomically.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartloom.functions.file_names import extract_entity
from cartloom.operators import intake
from cartloom.sources.warehouse import Warehouse
from cartloom.streaming import runner

_QUARANTINE = "quarantine"
_SCHEMA = (
    "file_name string, record_index int, record_id bigint, record string, reason string, "
    "body string, loaded_at timestamp_ntz, entity string"
)


def ingest_files(
    warehouse: Warehouse, files: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Parse a stream of (file_name, saved_at, body) and append its records to the raw layer."""
    is_valid = F.col("reason").isNull()
    records_df = intake.split_records(files).select(
        "file_name",
        "record_index",
        intake.record_id(F.col("record")).alias("record_id"),
        F.to_json("record").alias("record"),
        "reason",
        "body",
        F.col("saved_at").alias("loaded_at"),
        F.when(is_valid, extract_entity(F.col("file_name")))
        .otherwise(_QUARANTINE)
        .alias("entity"),
    )
    writer = records_df.writeStream.format("parquet").partitionBy("entity")
    return runner.start(
        writer.option("path", _folder(warehouse)), warehouse, "ingest", every
    )


def read_raw_records(warehouse: Warehouse) -> DataFrame:
    """Read the ingested records. Filtering on ``entity`` enables partition pruning."""
    return (
        _read(warehouse).filter(F.col("entity") != _QUARANTINE).drop("reason", "body")
    )


def read_quarantined_files(warehouse: Warehouse) -> DataFrame:
    """Read the quarantined files with their bodies and rejection reasons."""
    return intake.get_unreadable_files(
        _read(warehouse).filter(F.col("entity") == _QUARANTINE)
    )


def _folder(warehouse: Warehouse) -> str:
    return f"{warehouse.root}/raw/records"


def _read(warehouse: Warehouse) -> DataFrame:
    return warehouse.spark.read.schema(_SCHEMA).parquet(_folder(warehouse))

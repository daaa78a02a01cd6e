"""Helpers for building small DataFrames and arrays from literal values."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType


def create_literal_df(
    spark: SparkSession, schema: str, rows: Iterable[Sequence] = ()
) -> DataFrame:
    """Embed a few flat rows in the query plan as a literal, so no Python worker is needed."""
    row_type = StructType.fromDDL(schema)
    rows_json = json.dumps(
        [dict(zip(row_type.names, row, strict=True)) for row in rows], default=str
    )
    single_row_df = spark.range(1, numPartitions=1)
    return single_row_df.select(
        F.inline(F.from_json(F.lit(rows_json), ArrayType(row_type)))
    )


def literal_array(values: Iterable, element_type: str) -> Column:
    """Build an array column from a single literal; ``F.lit`` would create one per element."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")

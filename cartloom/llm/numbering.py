"""Distributed row numbering for groups that are too large for a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartloom.llm.columns import make_unique_column_name
from cartloom.session import ScratchSpace

# ``monotonically_increasing_id`` stores the row number within a partition in this many low bits.
_ROW_BITS = 33


def with_group_index(
    df: DataFrame, group_col: str, order_cols: Sequence[Column], output_col: str
) -> DataFrame:
    """Add a contiguous, zero-based row index within each group as the new column ``output_col``.

    Rows are range-partitioned into roughly equal partitions, each offset by the group's row count
    in the preceding ones. Ties are broken by input partition id, so even a large number of
    identical rows is spread across several partitions.
    """
    id_col = make_unique_column_name(df, "_at")
    offset_col = make_unique_column_name(df, "_run")
    scratch = ScratchSpace(df.sparkSession)
    # Range boundaries are sampled, so materialize to give both consumers the same partitioning.
    partitioned = scratch.materialize(
        df.withColumn(id_col, F.spark_partition_id())
        .repartitionByRange(F.col(group_col), *order_cols, F.col(id_col))
        .sortWithinPartitions(F.col(group_col), *order_cols, F.col(id_col))
        .withColumn(id_col, F.monotonically_increasing_id())
    )

    partition_id = F.shiftright(id_col, _ROW_BITS)
    sizes = partitioned.groupBy(
        F.col(group_col).alias("group"), partition_id.alias("range")
    ).agg(F.max(id_col).alias("last"), F.count("*").alias("size"))
    cumulative_count = F.sum("size").over(Window.partitionBy("group").orderBy("range"))
    offset = (cumulative_count - 1 - F.col("last")).alias("shift")
    offsets = scratch.materialize(
        sizes.select(F.struct("group", "range", offset).alias(offset_col))
    )

    join_condition = F.col(group_col).eqNullSafe(F.col(offset_col)["group"]) & (
        partition_id == F.col(offset_col)["range"]
    )
    row_index = F.col(id_col) + F.col(offset_col)["shift"]
    return (
        partitioned.join(offsets, join_condition)
        .withColumn(output_col, row_index)
        .drop(id_col, offset_col)
    )

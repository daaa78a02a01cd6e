"""Top-N selection and running totals that avoid sending a skewed group to a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartloom.operators.joins import join_null_safe
from cartloom.session import materialize


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    n: int,
    rank_column: str,
) -> DataFrame:
    """Return the first ``n`` rows per key, numbered from 1 in ``rank_column``.

    Spark applies the limit in every task before the shuffle (``WindowGroupLimit``), so even a hot
    key shuffles at most ``n`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_column, row_number).filter(F.col(rank_column) <= n)


def first_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Return the first row per key. Null keys form their own group."""
    return top_n_per_key(df, keys, order_by, 1, "_rank").drop("_rank")


def with_exclusive_running_total(
    df: DataFrame, key: str, order_by: str, value_column: str, output_column: str
) -> DataFrame:
    """Add the sum of ``value_column`` over each key's preceding rows as ``output_column``.

    ``order_by`` must be unique within a key. Rows are split into range partitions of similar size.
    Each computes a local running total and adds the total of the preceding partitions, so a key
    of any size is distributed across the cluster.
    """
    partitioned = df.repartitionByRange(key, order_by).withColumn(
        "_range", F.spark_partition_id()
    )
    # Range boundaries are sampled, so materialize to give both branches below the same partitions.
    materialized = materialize(partitioned)

    def sum_preceding(window, column: str) -> Column:
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum(column).over(preceding_window), F.lit(0))

    partition_totals = materialized.groupBy(key, "_range").agg(
        F.sum(value_column).alias("_total")
    )
    offset = sum_preceding(Window.partitionBy(key).orderBy("_range"), "_total")
    offsets = partition_totals.select(key, "_range", offset.alias("_offset"))
    local_running_total = sum_preceding(
        Window.partitionBy(key, "_range").orderBy(order_by), value_column
    )
    return (
        join_null_safe(materialized, offsets, [key, "_range"])
        .withColumn(output_column, F.col("_offset") + local_running_total)
        .drop("_range", "_offset")
    )

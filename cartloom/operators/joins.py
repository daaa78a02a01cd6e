"""Joins that handle skewed keys, null keys and inputs of any size.

No broadcast hints are used because products, users and batches all grow with the shop. Spark
broadcasts a side only when its size is under the broadcast threshold, and shuffles otherwise.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_dimension(
    facts: DataFrame, dimension: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join facts to a dimension on an integer key that may be skewed, e.g. by a best seller.

    Adaptive query execution splits a skewed partition only if both sides are shuffled for the
    join itself and nothing downstream relies on that partitioning. Deduplicating on the key just
    before the join, or grouping by it afterwards, would silently disable this. Comparing the
    keys' bitwise complements matches the same rows but forces dedicated shuffles for the join.
    """
    renamed_dimension = dimension.withColumnRenamed(key, "_other")
    join_condition = F.bitwise_not(F.col(key)) == F.bitwise_not(F.col("_other"))
    return facts.join(renamed_dimension, join_condition, how).drop("_other")


def join_one_to_one(
    left: DataFrame, right: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Sort-merge join two tables with one row per key, without holding either in memory.

    Spark greatly underestimates the size of a narrow projection of a wide, compressed table.
    Without the merge hint, it would broadcast millions of rows through the driver.
    """
    return left.join(right.hint("merge"), key, how)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality. Skew is handled as in ``join_dimension``."""
    key_aliases = {key: f"_other_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    joined = left.join(right.withColumnsRenamed(key_aliases), join_conditions, how)
    if how == "full":
        joined = joined.withColumns(
            {key: F.coalesce(key, alias) for key, alias in key_aliases.items()}
        )
    return joined.drop(*key_aliases.values())


def semi_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows of ``df`` with a null-safe match on all columns of ``keys``."""
    return join_null_safe(df, keys, keys.columns, "left_semi")


def anti_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows of ``df`` without a null-safe match on all columns of ``keys``."""
    return join_null_safe(df, keys, keys.columns, "left_anti")


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)

"""Detection and salting of hot keys, which have too many rows to process in a single task."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A key is hot if its row count exceeds both total / NUM_SALT_BUCKETS and HOT_KEY_LOW_THRESHOLD.
NUM_SALT_BUCKETS = 500
HOT_KEY_LOW_THRESHOLD = 10_000
# Buckets grow with the table but task size must stay bounded, so keys above this are always hot.
HOT_KEY_HIGH_THRESHOLD = 100_000
# Number of keys tracked, enough to detect any key with 1/2,000 of the rows.
_MAX_CANDIDATES = 10_000
# Fraction of rows sampled. A hot key still has hundreds of rows in the sample.
_SAMPLE_FRACTION = 0.03


def find_hot_keys(df: DataFrame, *columns: str) -> list[list[int | None]]:
    """Eagerly find each column's hot keys in a single pass. Null is treated as a key.

    The counts are approximate, so the keys may be used to choose an execution strategy, but
    query results must not depend on them.
    """
    sketches = [
        F.struct(
            F.call_function("approx_top_k", F.col(c), F.lit(_MAX_CANDIDATES)),
            F.count(c),
        )
        for c in columns
    ]
    sample_size, *column_stats = (
        df.sample(_SAMPLE_FRACTION, seed=1).agg(F.count("*"), *sketches).first()
    )
    threshold = min(
        max(sample_size / NUM_SALT_BUCKETS, HOT_KEY_LOW_THRESHOLD * _SAMPLE_FRACTION),
        HOT_KEY_HIGH_THRESHOLD * _SAMPLE_FRACTION,
    )
    counts_by_column = [
        dict(top_k) | {None: sample_size - non_null_count}
        for top_k, non_null_count in column_stats
    ]
    return [
        [key for key, count in key_counts.items() if count > threshold]
        for key_counts in counts_by_column
    ]


def isin_null_safe(column: str, ids: Collection[int | None]) -> Column:
    """Test whether the column's value is in ``ids``. Null matches null; never returns null."""
    value = F.col(column)
    non_null_ids = [key for key in ids if key is not None]
    matches_non_null = value.isNotNull() & value.isin(non_null_ids)
    return matches_non_null | value.isNull() if None in ids else matches_non_null


def assign_salt(column: str, is_hot_key: Column) -> Column:
    """Hash ``column`` into a salt bucket for rows with a hot key; all other rows get salt 0."""
    return F.when(
        is_hot_key, F.pmod(F.xxhash64(column), F.lit(NUM_SALT_BUCKETS)).cast("int")
    ).otherwise(0)


def explode_salts(is_hot_key: Column) -> Column:
    """Generate one row per salt that ``assign_salt`` can return for the same condition."""
    return F.explode(
        F.sequence(F.lit(0), F.when(is_hot_key, NUM_SALT_BUCKETS - 1).otherwise(0))
    )

"""Change sets: row-level differences between consecutive snapshots of a keyed table.

A change set has the table's columns with the new values (only the keys for a deleted row), the
change type in ``_change``, and the old row as a struct in ``_before``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartloom.operators.joins import union_by_name

CHANGE_COLUMN = "_change"
BEFORE, AFTER = "_before", "_after"
INSERTED = "inserted"
UPDATED = "updated"
DELETED = "deleted"


def compute_changes(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the change set from ``old`` to ``new``, omitting unchanged rows."""
    return pairs_to_changes(_pair_by_key(old, new, keys), keys)


def compute_upsert_changes(
    old: DataFrame,
    incoming: DataFrame,
    keys: Sequence[str],
    version_cols: Sequence[str],
) -> DataFrame:
    """Compute the change set for incoming rows with a new key or greater ``version_cols`` values."""
    is_newer = F.col(BEFORE).isNull() | (
        _fields(AFTER, version_cols) > _fields(BEFORE, version_cols)
    )
    return pairs_to_changes(_pair_by_key(old, incoming, keys).filter(is_newer), keys)


def compute_additive_changes(
    old: DataFrame, deltas: DataFrame, keys: Sequence[str], count_col: str
) -> DataFrame:
    """Compute the change set that adds deltas to sums, deleting rows whose ``count_col`` reaches 0."""

    def add_delta(name: str) -> Column:
        return F.zeroifnull(F.col(BEFORE)[name]) + F.zeroifnull(F.col(AFTER)[name])

    updated = F.struct(
        *[
            name if name in keys else add_delta(name).alias(name)
            for name in deltas.columns
        ]
    )
    pairs = _pair_by_key(old, deltas, keys).withColumn(
        AFTER, F.when(add_delta(count_col) != 0, updated)
    )
    return pairs_to_changes(pairs, keys)


def changes_to_pairs(
    changes: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Convert changes to keys and before/after structs of ``columns``, null where no row exists."""
    before = F.when(F.col(CHANGE_COLUMN) != INSERTED, _fields(BEFORE, columns))
    after = F.when(F.col(CHANGE_COLUMN) != DELETED, F.struct(*columns))
    return changes.select(*keys, before.alias(BEFORE), after.alias(AFTER))


def pairs_to_changes(pairs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Convert pairs in the ``changes_to_pairs`` format to a change set, omitting unchanged rows."""
    before, after = F.col(BEFORE), F.col(AFTER)
    change_type = (
        F.when(before.isNull(), INSERTED)
        .when(after.isNull(), DELETED)
        .otherwise(UPDATED)
    )
    columns = [
        n if n in keys else after[n].alias(n)
        for n in pairs.schema[AFTER].dataType.names
    ]
    return pairs.filter(~before.eqNullSafe(after)).select(
        *columns, change_type.alias(CHANGE_COLUMN), BEFORE
    )


def affects_columns(columns: Sequence[str]) -> Column:
    """Return a predicate matching inserts, deletes, and updates that modify any of ``columns``."""
    return (F.col(CHANGE_COLUMN) != UPDATED) | (
        F.struct(*columns) != _fields(BEFORE, columns)
    )


def to_signed_rows(changes: DataFrame) -> DataFrame:
    """Emit new rows with ``sign`` 1 and old rows with ``sign`` -1, for incremental aggregation."""
    is_after = F.col("sign") == 1
    change_type = F.col(CHANGE_COLUMN)
    exploded = changes.withColumn("sign", F.explode(F.lit([1, -1])))
    signed_rows = exploded.filter(
        F.when(is_after, change_type != DELETED).otherwise(change_type != INSERTED)
    )
    columns = changes.drop(CHANGE_COLUMN, BEFORE).columns
    values = [
        F.when(is_after, F.col(c)).otherwise(F.col(BEFORE)[c]).alias(c) for c in columns
    ]
    return signed_rows.select(*values, "sign")


def _fields(struct_col: str, columns: Sequence[str]) -> Column:
    return F.struct(*[F.col(struct_col)[name].alias(name) for name in columns])


def _pair_by_key(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pair each key's old and new row. A union and groupBy needs one shuffle; a join needs two."""
    sides = {BEFORE: old, AFTER: new}
    unioned = union_by_name(
        df.select(*keys, F.struct(*new.columns).alias(s)) for s, df in sides.items()
    )
    return unioned.groupBy(*keys).agg(
        *[F.any_value(side, True).alias(side) for side in sides]
    )

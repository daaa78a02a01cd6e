"""Text and array column expressions shared by several operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(column: str = "text") -> Column:
    """Cast the column to string, replacing nulls with an empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def extract_words(text: Column, pattern: str = WORD_PATTERN) -> Column:
    """Extract all matches of ``pattern``, by default words separated by ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def drop_first(array_col: Column, n: int) -> Column:
    """Return the array without its first ``n`` elements."""
    return F.slice(array_col, n + 1, F.size(array_col))


def drop_last(array_col: Column, n: int) -> Column:
    """Return the array without its last ``n`` elements."""
    return F.slice(array_col, 1, F.greatest(F.size(array_col) - n, F.lit(0)))


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once per row.

    Spark re-evaluates an expression at every reference, and once per element inside a higher-order
    function, which would make the cost quadratic in the text length.
    """
    return F.transform(F.array(value), lambda x: func(x))[0]


def make_unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with an existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing existing columns with the same names.

    The struct goes through a single-element ``explode``. This blocks predicate pushdown, so a
    downstream filter on one of the fields does not recompute the struct.
    """
    temp_col = make_unique_column_name(df, "_fields")
    struct_df = df.withColumn(temp_col, F.explode_outer(F.array(struct_col)))
    field_names = struct_df.schema[temp_col].dataType.names
    return (
        struct_df.drop(*field_names)
        .withColumns({n: F.col(temp_col)[n] for n in field_names})
        .drop(temp_col)
    )

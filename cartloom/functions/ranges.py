"""Range partitioning of integer IDs into roughly equal-sized buckets, regardless of skew."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartloom.sources.literals import literal_array

MAX_RANGES = 1024
_MIN_RANGE_SIZE = 4096


def range_starts(df: DataFrame, column: str) -> list[int]:
    """Return the lower bound of every range except the first.

    The number of ranges grows with the square root of the row count.
    """
    probabilities = literal_array([n / MAX_RANGES for n in range(MAX_RANGES)], "double")
    quantiles_expr = F.percentile_approx(column, probabilities, accuracy=2 * MAX_RANGES)
    quantiles, count = df.agg(quantiles_expr, F.count(column)).first()
    num_ranges = min(math.ceil(math.sqrt(count / _MIN_RANGE_SIZE)), MAX_RANGES)
    return sorted(
        {quantiles[n * MAX_RANGES // num_ranges] for n in range(1, num_ranges)}
    )


def find_range_index(value: Column, lower_bounds: Sequence[int]) -> Column:
    """Count the ascending lower bounds that are <= value using binary search; return 0 for null."""
    bounds = literal_array(lower_bounds, "bigint")
    steps = literal_array(
        [2**bit for bit in reversed(range(len(lower_bounds).bit_length()))], "int"
    )

    def advance(index: Column, step: Column) -> Column:
        return index + F.when(F.get(bounds, index + step - 1) <= value, step).otherwise(
            0
        )

    return F.aggregate(steps, F.lit(0), advance)

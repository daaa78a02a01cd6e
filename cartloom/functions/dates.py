"""Date parsing and formatting, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def written_day(text: Column) -> Column:
    """Parse the leading yyyy-MM-dd of a string as a date, ignoring any time or offset."""
    has_date_prefix = text.rlike(r"\A(?!0000)\d{4}-\d{2}-\d{2}")
    return F.when(has_date_prefix, F.substring(text, 1, 10).try_cast("date"))


def load_day() -> Column:
    """Return the load date of a landed record."""
    return F.col("loaded_at").cast("date")


def format_timestamp(timestamp: Column) -> Column:
    """Format a timezone-naive timestamp as yyyy-MM-dd HH:mm:ss."""
    return F.substring_index(timestamp.cast("string"), ".", 1)

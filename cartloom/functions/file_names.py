"""Build and parse pull file names: ``<entity>_<yyyyMMdd>_<HHmmss>_<page>.json``.

Staging relies on newer files having lexicographically greater names.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartloom.functions.dates import format_timestamp, written_day

PAGE_DIGITS = 6


def pull_file_name(entity: Column, started_at: Column, page: Column) -> Column:
    """Build the file name for one page of a pull; ``started_at`` is timezone-naive UTC."""
    page_str = page.cast("string")
    padded_page = F.concat(
        F.repeat(F.lit("0"), PAGE_DIGITS - F.length(page_str)), page_str
    )
    stem = F.concat_ws(
        "_", entity, F.translate(format_timestamp(started_at), " -:", "_"), padded_page
    )
    return F.concat(stem, F.lit(".json"))


def extract_entity(file_name: Column) -> Column:
    """Return the prefix before the first underscore, or the whole name if there is none."""
    return F.substring_index(file_name, "_", 1)


def is_json(file_name: Column) -> Column:
    """Check for the ``.json`` extension, which marks a completed download."""
    return file_name.endswith(".json")


def is_entity_file(file_name: Column, entities: Iterable[str]) -> Column:
    """Check whether the name matches a JSON file for one of the given entities."""
    has_entity_prefix = F.lit(False)
    for entity in entities:
        has_entity_prefix = has_entity_prefix | file_name.startswith(f"{entity}_")
    return has_entity_prefix & is_json(file_name)


def pull_day(file_name: Column) -> Column:
    """Parse the yyyyMMdd date after the first underscore; return null if missing or invalid."""
    digits = F.regexp_extract(file_name, r"\A[^_]*_(\d{8})", 1)
    parts = (
        F.substring(digits, 1, 4),
        F.substring(digits, 5, 2),
        F.substring(digits, 7, 2),
    )
    return written_day(F.concat_ws("-", *parts))

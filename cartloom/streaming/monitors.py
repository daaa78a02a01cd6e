"""Streaming monitors for incoming cart records.

Late rows are never dropped, so monitor state can never expire. State is therefore stored in a
table instead of executor memory, and each micro-batch reads only the key range it touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartloom.operators import monitors, ownership
from cartloom.plans.derivations import Derivation
from cartloom.sources.warehouse import Warehouse
from cartloom.streaming.aggregates import StreamingAggregate
from cartloom.tables import (
    CART_OWNER_ALERTS,
    CART_SIGHTINGS,
    DAILY_ARRIVALS,
    FILE_ARRIVALS,
)


def count_arrivals(
    warehouse: Warehouse, records: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain ``monitoring.daily_arrivals``: file, record and late-record counts per load day."""
    report = Derivation(DAILY_ARRIVALS, (FILE_ARRIVALS,), monitors.daily_arrivals)
    aggregate = StreamingAggregate(
        FILE_ARRIVALS, monitors.file_arrivals, {"records": F.sum}, report
    )
    return aggregate.follow(warehouse, records, every)


def alert_on_second_owners(
    warehouse: Warehouse, cart_records: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain ``monitoring.cart_owner_alerts``: one row per cart seen with multiple users."""
    report = Derivation(CART_OWNER_ALERTS, (CART_SIGHTINGS,), ownership.owner_alerts)
    agg_funcs = {"first_seen": F.min}
    aggregate = StreamingAggregate(
        CART_SIGHTINGS, ownership.first_sightings, agg_funcs, report
    )
    return aggregate.follow(warehouse, cart_records, every)

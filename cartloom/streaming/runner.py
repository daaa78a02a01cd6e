"""Trigger and checkpoint setup for streaming queries that write to a warehouse."""

from __future__ import annotations

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cartloom.sources.warehouse import Warehouse


def start(
    writer: DataStreamWriter,
    warehouse: Warehouse,
    checkpoint_name: str,
    every: str | None,
) -> StreamingQuery:
    """Start a streaming query, checkpointed in the warehouse so it can resume after a restart.

    If ``every`` is a trigger interval such as "5 minutes", the query runs until stopped. Otherwise
    it processes all available data and terminates.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    checkpoint_path = f"{warehouse.root}/_streams/{checkpoint_name}"
    return (
        writer.option("checkpointLocation", checkpoint_path).trigger(**trigger).start()
    )

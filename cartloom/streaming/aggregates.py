"""A running aggregate over a stream, persisted in a warehouse table."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import StreamingQuery

from cartloom.operators.changes import compute_changes
from cartloom.plans.derivations import Derivation
from cartloom.session import ScratchSpace
from cartloom.sources.warehouse import Warehouse
from cartloom.streaming import runner
from cartloom.tables import Table


@dataclass(frozen=True)
class StreamingAggregate:
    """A state table with one row per key, and a derived ``report`` updated after each micro-batch.

    ``summarize`` aggregates a micro-batch to one row per key. ``combine`` maps each value column to
    the aggregate function that merges the batch's value with the stored one.
    """

    table: Table
    summarize: Callable[[DataFrame], DataFrame]
    combine: Mapping[str, Callable[[str], Column]]
    report: Derivation

    def follow(
        self, warehouse: Warehouse, stream_df: DataFrame, trigger_interval: str | None
    ) -> StreamingQuery:
        """Start or resume the streaming query that maintains the aggregate."""
        writer = stream_df.writeStream.foreachBatch(partial(self.take_in, warehouse))
        return runner.start(writer, warehouse, self.table.name, trigger_interval)

    def take_in(self, warehouse: Warehouse, batch_df: DataFrame, batch_id: int) -> None:
        """Merge a micro-batch, committing its id with its rows so that replays are idempotent."""
        batch_metadata = {"batch": batch_id}
        if not warehouse.exists(self.table):
            warehouse.replace(self.table, self.summarize(batch_df), batch_metadata)
        elif warehouse.built_from(self.table) != batch_metadata:
            keys = self.table.keys
            agg_exprs = [
                agg_func(name).alias(name) for name, agg_func in self.combine.items()
            ]
            with ScratchSpace(warehouse.spark) as scratch:
                batch_agg_df = scratch.materialize(self.summarize(batch_df))
                stored_df = scratch.materialize(
                    warehouse.read(self.table, only=batch_agg_df.select(*keys))
                )
                combined_df = (
                    stored_df.unionByName(batch_agg_df).groupBy(*keys).agg(*agg_exprs)
                )
                warehouse.merge(
                    self.table,
                    compute_changes(stored_df, combined_df, keys),
                    batch_metadata,
                )
        self.report.catch_up(warehouse)

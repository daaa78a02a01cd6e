"""Streaming updates to the staging tables and the tables derived from them.

The stored tables hold the stream's state, so no watermark is needed and late records are never
dropped. Merges are idempotent, so a micro-batch can safely be replayed after a restart.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartloom.operators.joins import union_by_name
from cartloom.plans.derivations import Derivation
from cartloom.plans.landing import merge_files
from cartloom.plans.refresh import apply_batch, update_derived
from cartloom.session import ScratchSpace, run_concurrently
from cartloom.sources.warehouse import Warehouse
from cartloom.streaming import runner
from cartloom.tables import ENTITIES


def start_merge_stream(
    warehouse: Warehouse,
    streams: Mapping[str, DataFrame],
    derived: Iterable[Derivation] = (),
    every: str | None = None,
) -> StreamingQuery:
    """Merge streams of raw records, keyed by entity, into the warehouse in micro-batches.

    The streams run as one query, so each derived table has a single writer that sees the changes
    to all of its inputs together.
    """
    entities, derived = sorted(streams), list(derived)

    def merge_batch(batch_df: DataFrame, _: int) -> None:
        with ScratchSpace(warehouse.spark) as scratch:
            df = scratch.materialize(batch_df) if len(entities) > 1 else batch_df
            entity_dfs = {
                e: df.filter(F.col(e).isNotNull()).select(f"{e}.*") for e in entities
            }
            apply_batch(warehouse, entity_dfs, derived)

    union_df = union_by_name(
        streams[e].select(F.struct("*").alias(e)) for e in entities
    )
    name = "tables-" + "-".join(entities)
    return runner.start(
        union_df.writeStream.foreachBatch(merge_batch), warehouse, name, every
    )


def follow_files(
    warehouse: Warehouse,
    files: DataFrame,
    derived: Iterable[Derivation] = (),
    every: str | None = None,
) -> StreamingQuery:
    """Merge a stream of JSON files, as (file_name, body), into the warehouse in micro-batches."""
    derived = list(derived)

    def merge_batch(batch_df: DataFrame, _: int) -> None:
        with ScratchSpace(warehouse.spark) as scratch:
            files_df = scratch.materialize(batch_df)
            merge_jobs = [
                partial(merge_files, warehouse, entity, files_df) for entity in ENTITIES
            ]
            run_concurrently(warehouse.spark, *merge_jobs)
        update_derived(warehouse, derived)

    return runner.start(
        files.writeStream.foreachBatch(merge_batch), warehouse, "tables-files", every
    )

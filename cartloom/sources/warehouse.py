"""Parquet tables under ``<root>/<layer>/<name>/`` with atomic overwrites and merges.

A table consists of a snapshot directory plus the change sets merged since (merge-on-read). A merge
therefore writes only changed rows, and its change set also feeds downstream tables. Every write
goes to a new directory and is committed by a single journal entry, so a failed job leaves the
table unchanged. Each table is also registered as a view ``<layer>.<name>`` in the session catalog.

Snapshots of the line tables are range-partitioned by cart id, so a batch lists and reads only the
partitions it affects.
"""

from __future__ import annotations

import json
import threading
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartloom.errors import NotStored
from cartloom.functions.ranges import find_range_index, range_starts
from cartloom.operators.changes import BEFORE, CHANGE_COLUMN, DELETED, compute_changes
from cartloom.operators.joins import semi_join, anti_join
from cartloom.operators.ranking import first_row_per_key
from cartloom.sources.filesystem import list_child_names, size_in_bytes
from cartloom.sources.journal import Journal
from cartloom.tables import Table

MAX_CHANGE_SETS = 8
# Compaction rewrites the snapshot once the change sets reach this fraction of its size.
REWRITE_THRESHOLD_RATIO = 0.2

_REVISION_COL = "_revision"
_ID_RANGE_COL = "id_range"
# Id columns have such high cardinality in a large shop that dictionary encoding does not pay off.
_NO_ID_DICTIONARY_OPTIONS = {
    f"parquet.enable.dictionary#{c}": False
    for c in ("cart_id", "user_id", "product_id")
}
# Tables are written from multiple threads, but replacing views is not thread-safe.
_CATALOG_LOCK = threading.Lock()


class Warehouse:
    """Reads and writes the tables under a root directory. Each table allows one writer at a time.

    If no batch will be merged into the tables, set ``ranged=False`` to avoid a shuffle.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        *,
        publish: bool = True,
        ranged: bool = True,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.publish = publish
        self.ranged = ranged
        self._journals: dict[str, Journal] = {}

    def journal(self, relative_path: str) -> Journal:
        """Return the journal at a path relative to the warehouse root."""
        if relative_path not in self._journals:
            self._journals[relative_path] = Journal(
                self.spark, f"{self.root}/{relative_path}"
            )
        return self._journals[relative_path]

    def exists(self, table: Table) -> bool:
        """Return whether the table has a committed version."""
        return len(self._versions(table)) > 0

    def revision(self, table: Table) -> int:
        """Return the number of overwrites and non-empty merges, or 0 if the table is missing."""
        return self._current(table)["revision"] if self.exists(table) else 0

    def built_from(self, table: Table) -> dict:
        """Return the input lineage recorded by the last write, or an empty dict."""
        return self._current(table)["built_from"] if self.exists(table) else {}

    def range_starts(self, table: Table) -> list[int] | None:
        """Return the lower bounds of the range partitions, or None for an unpartitioned table."""
        return self._current(table).get("range_starts")

    def read(
        self,
        table: Table,
        *,
        only: DataFrame | None = None,
        bookkeeping: bool = False,
        without_last_merge: bool = False,
    ) -> DataFrame:
        """Read the table, optionally semi-joined to ``only`` on all of that DataFrame's columns.

        If ``only`` contains the table's sort column, its values are used to prune partitions and
        push a min/max filter down to Parquet. ``without_last_merge`` excludes rows whose keys are
        in the last change set.
        """
        version = self._current(table)
        folders, range_filter = [version["snapshot"]], F.lit(True)
        if only is not None and table.sorted_by in only.columns:
            folders, range_filter = self._touched_by(only, table, version)

        def filter_by_keys(df: DataFrame) -> DataFrame:
            return df if only is None else semi_join(df.filter(range_filter), only)

        df = filter_by_keys(self._scan(table, _row_schema(version), *folders))
        change_sets = version["change_sets"]
        last_merge = version["last_merge"]
        if change_sets and not (without_last_merge and change_sets == [last_merge]):
            changes_df = self._scan(table, _change_schema(version), *change_sets)
            unchanged_df = anti_join(
                df, changes_df.filter(range_filter).select(*table.keys)
            )
            latest_df = (
                _get_latest_changes(table, changes_df)
                if len(change_sets) > 1
                else changes_df
            )
            upserts_df = latest_df.filter(F.col(CHANGE_COLUMN) != DELETED).select(
                df.columns
            )
            df = unchanged_df.union(filter_by_keys(upserts_df))
        if without_last_merge:
            df = anti_join(
                df,
                self._scan(table, _row_schema(version), last_merge).select(*table.keys),
            )
        return df if bookkeeping else df.drop(*table.bookkeeping)

    def changes_since(self, table: Table, revision: int) -> DataFrame | None:
        """Return the changes since ``revision``, or None after an overwrite or multiple merges."""
        version = self._current(table)
        schema = _change_schema(version)
        if version["revision"] == revision:
            return self._scan(table, schema).drop(_REVISION_COL)
        if version["revision"] == revision + 1 and version["last_merge"]:
            return self._scan(table, schema, version["last_merge"]).drop(_REVISION_COL)
        return None

    def replace(
        self,
        table: Table,
        df: DataFrame,
        built_from: dict | None = None,
        starts: list[int] | None = None,
        gathered: bool = False,
    ) -> None:
        """Overwrite the table with ``df``.

        If ``starts`` is given, range-partition on the ``sorted_by`` column with those lower bounds.
        This requires a shuffle unless ``gathered`` indicates each task already holds few ranges.
        """
        version = {
            "revision": self.revision(table) + 1,
            "schema": df.schema.toNullable().json(),
            **self._write_snapshot(table, df, starts, gathered),
            "change_sets": [],
            "last_merge": None,
            "built_from": built_from or {},
        }
        self._commit(table, version)

    def merge(
        self, table: Table, changes_df: DataFrame, built_from: dict | None = None
    ) -> None:
        """Apply a change set with at most one row per key. An empty set creates no new revision."""
        version = {**self._current(table), "built_from": built_from or {}}
        revision = version["revision"] + 1
        observation = Observation()
        observed_df = _sort_within_partitions(table, changes_df).observe(
            observation, F.count("*").alias("rows")
        )
        folder = self._write(
            table, "changes", observed_df.withColumn(_REVISION_COL, F.lit(revision))
        )
        if observation.get["rows"]:
            change_sets = [*version["change_sets"], folder]
            version |= {
                "revision": revision,
                "change_sets": change_sets,
                "last_merge": folder,
            }
        self._commit(table, version)
        if len(version["change_sets"]) >= MAX_CHANGE_SETS:
            self.compact(table, REWRITE_THRESHOLD_RATIO)

    def replace_part(self, table: Table, df: DataFrame, keys_df: DataFrame) -> None:
        """Replace the rows that match ``keys_df`` on all of its columns with ``df``."""
        if self.exists(table):
            self.merge(
                table, compute_changes(self.read(table, only=keys_df), df, table.keys)
            )
        else:
            self.replace(table, df)

    def compact(self, table: Table, rewrite_threshold_ratio: float = 0.0) -> None:
        """Compact the change sets into a new snapshot.

        If their total size is below ``rewrite_threshold_ratio`` times the snapshot size, combine
        them into a single change set instead.
        """
        version = self._current(table)
        snapshot = version["snapshot"]
        change_sets = version["change_sets"]
        if not change_sets:
            return
        sizes = [
            size_in_bytes(self.spark, self._location(table, f))
            for f in (snapshot, *change_sets)
        ]
        if sum(sizes[1:]) >= rewrite_threshold_ratio * sizes[0]:
            df = self.read(table, bookkeeping=True)
            is_partitioned = self.range_starts(table) is not None
            starts = range_starts(df, table.sorted_by) if is_partitioned else None
            version_updates = {
                **self._write_snapshot(table, df, starts),
                "change_sets": [],
            }
        else:
            changes_df = self._scan(table, _change_schema(version), *change_sets).drop(
                BEFORE
            )
            latest_df = _sort_within_partitions(
                table, _get_latest_changes(table, changes_df)
            )
            version_updates = {
                "change_sets": [self._write(table, "changes", latest_df)]
            }
        self._commit(table, version | version_updates)

    def unused_folders(self, table: Table) -> list[str]:
        """List directories orphaned by older versions and failed writes, for retention cleanup.

        Call only while no job is writing to the table, or its uncommitted directory is listed too.
        """
        version = self._current(table)
        referenced = {
            "_versions",
            version["snapshot"],
            version["last_merge"],
            *version["change_sets"],
        }
        existing = list_child_names(self.spark, self._location(table, ""))
        return [
            self._location(table, name)
            for name in sorted(existing)
            if name not in referenced
        ]

    def register(self, table: Table) -> None:
        """Create or replace the catalog view ``<layer>.<name>`` with the same rows as ``read``."""
        version = self._current(table)
        column_names = [
            name for name in _row_schema(version).names if name not in table.bookkeeping
        ]
        select_list = ", ".join(f"`{name}`" for name in column_names)
        query = f"SELECT {select_list} FROM parquet.`{self._location(table, version['snapshot'])}` s"
        if version["change_sets"]:
            changes_glob = self._location(
                table, "{" + ",".join(version["change_sets"]) + "}"
            )
            join_condition = " AND ".join(f"s.{key} <=> c.{key}" for key in table.keys)
            query = f"""
                WITH changes AS (SELECT * FROM parquet.`{changes_glob}`)
                {query} LEFT ANTI JOIN changes c ON {join_condition}
                UNION ALL
                SELECT {select_list} FROM (
                  SELECT *, max({_REVISION_COL}) OVER (PARTITION BY {", ".join(table.keys)}) AS _last
                  FROM changes)
                WHERE {_REVISION_COL} = _last AND {CHANGE_COLUMN} <> '{DELETED}'"""
        database_location = f"{self.root}/{table.layer}".replace("'", r"\'")
        with _CATALOG_LOCK:
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {table.layer} LOCATION '{database_location}'"
            )
            self.spark.sql(f"CREATE OR REPLACE VIEW {table} AS {query}")

    def _versions(self, table: Table) -> Journal:
        return self.journal(f"{table.layer}/{table.name}/_versions")

    def _current(self, table: Table) -> dict:
        version = self._versions(table).latest()
        if version is None:
            raise NotStored(f"table {table} has not been written under {self.root}")
        return version

    def _location(self, table: Table, folder: str) -> str:
        return f"{self.root}/{table.layer}/{table.name}/{folder}"

    def _scan(self, table: Table, schema: StructType, *folders: str) -> DataFrame:
        reader = self.spark.read.schema(schema).option("recursiveFileLookup", True)
        return reader.parquet(*(self._location(table, folder) for folder in folders))

    def _touched_by(
        self, keys: DataFrame, table: Table, version: dict
    ) -> tuple[list[str], Column]:
        """Return the snapshot directories that may contain ``keys``, and a pushdown predicate."""
        sort_col = F.col(table.sorted_by)
        starts = self.range_starts(table)
        observation = Observation()
        keys.observe(
            observation,
            F.min(sort_col).alias("least"),
            F.max(sort_col).alias("greatest"),
            (F.count(sort_col) < F.count("*")).alias("has_null"),
            F.collect_set(
                find_range_index(sort_col, starts) if starts else F.lit(0)
            ).alias("ranges"),
        ).write.format("noop").mode("append").save()
        key_stats = observation.get

        folders = [version["snapshot"]] if key_stats["ranges"] else []
        if starts:
            existing = set(
                list_child_names(self.spark, self._location(table, version["snapshot"]))
            )
            partitions = sorted(
                existing & {f"{_ID_RANGE_COL}={index}" for index in key_stats["ranges"]}
            )
            folders = [f"{version['snapshot']}/{name}" for name in partitions]
        range_filter = sort_col.between(key_stats["least"], key_stats["greatest"])
        return folders, range_filter | (
            sort_col.isNull() & F.lit(key_stats["has_null"])
        )

    def _write_snapshot(
        self,
        table: Table,
        df: DataFrame,
        starts: list[int] | None,
        gathered: bool = False,
    ) -> dict:
        if starts is None:
            folder = self._write(
                table, "snapshot", _sort_within_partitions(table, df, *table.grouped_by)
            )
        else:
            with_range_df = df.withColumn(
                _ID_RANGE_COL, find_range_index(F.col(table.sorted_by), starts)
            )
            clustered_df = (
                with_range_df
                if gathered
                else with_range_df.hint("rebalance", _ID_RANGE_COL)
            )
            sorted_df = clustered_df.sortWithinPartitions(
                _ID_RANGE_COL, table.sorted_by
            )
            folder = self._write(table, "snapshot", sorted_df, _ID_RANGE_COL)
            location = self._location(table, folder)
            # An empty DataFrame writes no partitions, but SQL needs a file to infer the schema.
            if not any(
                name.startswith(_ID_RANGE_COL)
                for name in list_child_names(self.spark, location)
            ):
                df.limit(0).write.parquet(f"{location}/{_ID_RANGE_COL}=0")
        return {"snapshot": folder, "range_starts": starts}

    def _write(
        self, table: Table, prefix: str, df: DataFrame, *partition_cols: str
    ) -> str:
        folder = f"{prefix}-{uuid.uuid4().hex}"
        writer = df.write.options(**_NO_ID_DICTIONARY_OPTIONS).partitionBy(
            *partition_cols
        )
        writer.parquet(self._location(table, folder), compression="zstd")
        return folder

    def _commit(self, table: Table, version: dict) -> None:
        self._versions(table).append(version)
        if self.publish:
            self.register(table)


def _sort_within_partitions(
    table: Table, df: DataFrame, *leading_cols: str
) -> DataFrame:
    return (
        df.sortWithinPartitions(*leading_cols, table.sorted_by)
        if table.sorted_by
        else df
    )


def _get_latest_changes(table: Table, changes_df: DataFrame) -> DataFrame:
    return first_row_per_key(changes_df, table.keys, [F.desc(_REVISION_COL)])


def _row_schema(version: dict) -> StructType:
    return StructType.fromJson(json.loads(version["schema"]))


def _change_schema(version: dict) -> StructType:
    before_schema = _row_schema(version)
    return (
        _row_schema(version)
        .add(CHANGE_COLUMN, "string")
        .add(BEFORE, before_schema)
        .add(_REVISION_COL, "integer")
    )

"""Write-audit-publish: build the seven tables in isolation and release them only if all pass.

Each attempt stores its tables and check results in its own warehouse. The latest release journal
entry points to the production attempt, so a release is a single atomic write: either all seven
tables are promoted or, if the job stops before that write, none are.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartloom.operators.checks import run_checks
from cartloom.operators.joins import union_by_name
from cartloom.plans.data_tests import CHECKS, RELATIONSHIP_CHECKS
from cartloom.plans.derivations import ONE_OFF_DERIVATIONS
from cartloom.plans.refresh import rebuild_derived
from cartloom.sources.journal import Journal
from cartloom.sources.literals import create_literal_df
from cartloom.sources.warehouse import Warehouse
from cartloom.tables import CHECK_RESULTS, CORE_TABLES, STAGING_TABLES, Table


@dataclass(frozen=True)
class ReleaseAttempt:
    """A build, its table statuses (passed, failed or skipped) and the resulting production state."""

    warehouse: Warehouse
    statuses: dict[Table, str]
    production: Warehouse | None

    @property
    def released(self) -> bool:
        """Whether all tables passed and were therefore promoted to production."""
        return set(self.statuses.values()) == {"passed"}

    def report(self) -> DataFrame:
        """Report status, failed checks, broken references and build/production row counts per table."""
        rows = [(table.name, status) for table, status in self.statuses.items()]
        report_dfs = [
            create_literal_df(
                self.warehouse.spark, "table_name string, status string", rows
            )
        ]
        row_count_sources = {
            "row_count": self.warehouse,
            "production_rows": self.production,
        }
        for column, source in row_count_sources.items():
            report_dfs.append(
                create_literal_df(self.warehouse.spark, f"{column} bigint")
            )
            report_dfs += [
                source.read(t).agg(
                    F.lit(t.name).alias("table_name"), F.count("*").alias(column)
                )
                for t in CORE_TABLES
                if source and source.exists(t)
            ]
        is_relationship_check = F.col("check_name") == "relationship"
        report_dfs.append(
            self.warehouse.read(CHECK_RESULTS).select(
                "table_name",
                (F.col("status") == "fail").cast("bigint").alias("failed_checks"),
                F.when(is_relationship_check, F.col("failures")).alias(
                    "broken_references"
                ),
            )
        )
        count_cols = (
            "row_count",
            "failed_checks",
            "broken_references",
            "production_rows",
        )
        by_table = union_by_name(report_dfs).groupBy("table_name")
        return by_table.agg(
            F.max("status").alias("status"), *[F.sum(c).alias(c) for c in count_cols]
        )


class ReleaseManager:
    """Manage build attempts and releases under a root directory."""

    def __init__(self, spark: SparkSession, root: str, *, publish: bool = True):
        self.spark = spark
        self.root = root.rstrip("/")
        self.publish = publish
        self._notes = Journal(spark, f"{self.root}/_releases")

    def production(self) -> Warehouse | None:
        """Return the production warehouse, or None before the first release."""
        entry = self._notes.latest()
        return entry and self._open(entry["attempt"])

    def attempt(self, write_staging: Callable[[Warehouse], None]) -> ReleaseAttempt:
        """Run ``write_staging``, validate and build layer by layer, and release if all tables pass.

        A table is built only after all its upstream tables have passed their checks. Referential
        integrity violations are only warnings.
        """
        attempt_id = uuid.uuid4().hex
        warehouse = self._open(attempt_id)
        statuses, results = dict.fromkeys(CORE_TABLES, "skipped"), []
        write_staging(warehouse)
        layer_tables = list(STAGING_TABLES.values())
        while layer_tables:
            suite = [
                check
                for check in (*CHECKS, *RELATIONSHIP_CHECKS)
                if check.table in layer_tables
            ]
            layer_results = run_checks(warehouse.read, suite)
            results += layer_results.collect()
            failed_tables = {row.table_name for row in results if row.status == "fail"}
            statuses |= {
                table: "failed" if table.name in failed_tables else "passed"
                for table in layer_tables
            }
            ready_derivations = [
                derivation
                for derivation in ONE_OFF_DERIVATIONS
                if statuses[derivation.table] == "skipped"
                and all(statuses[table] == "passed" for table in derivation.inputs)
            ]
            rebuild_derived(warehouse, ready_derivations)
            layer_tables = [derivation.table for derivation in ready_derivations]
        warehouse.replace(
            CHECK_RESULTS,
            create_literal_df(self.spark, layer_results.schema.toDDL(), results),
        )

        if ReleaseAttempt(warehouse, statuses, None).released:
            self._notes.append({"attempt": attempt_id})
            for table in CORE_TABLES if self.publish else ():
                warehouse.register(table)
        return ReleaseAttempt(warehouse, statuses, self.production())

    def _open(self, attempt_id: str) -> Warehouse:
        return Warehouse(
            self.spark,
            f"{self.root}/attempts/{attempt_id}",
            publish=False,
            ranged=False,
        )

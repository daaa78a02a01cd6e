"""Daily pipeline: save API responses, land them, build and test the tables, and score users.

Tasks are idempotent and their status is recorded in the warehouse, so rerunning with the same
``run_id`` resumes from the first task that has not succeeded.
"""

from __future__ import annotations

import logging
import re
import time
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartloom.functions.dates import format_timestamp
from cartloom.operators.intake import validate_responses
from cartloom.plans import landing, modelling, monitoring
from cartloom.plans.data_tests import run_data_tests
from cartloom.plans.derivations import ONE_OFF_DERIVATIONS
from cartloom.plans.refresh import rebuild_derived, update_derived
from cartloom.session import run_concurrently
from cartloom.sources.files import list_files, read_files
from cartloom.sources.journal import Journal
from cartloom.sources.literals import create_literal_df
from cartloom.sources.warehouse import Warehouse
from cartloom.tables import ENTITIES, STAGING_TABLES, USER_FEATURES

log = logging.getLogger(__name__)

MAX_ATTEMPTS = 2

# The landing log lists runs in landing order; the staging log tracks how many have been staged.
_LANDING_LOG_PATH = "monitoring/_landings"
_STAGING_LOG_PATH = "monitoring/_stagings"


@dataclass(frozen=True)
class DailyRun:
    """A pipeline run over one day's responses from the shop API.

    With ``incremental``, only files landed since the last staging are merged, with the same result
    as a full rebuild from the landing area. With ``monitored``, pull volumes, gaps and lost pages
    are recorded for alerting, and any lost page fails the test task.
    """

    warehouse: Warehouse
    landing_root: str
    run_id: str
    responses: DataFrame
    scoring: bool = False
    strict: bool = False
    incremental: bool = False
    monitored: bool = False
    by_day: bool = False
    retry_delay_seconds: float = 300

    def __post_init__(self) -> None:
        if not re.fullmatch(r"[A-Za-z0-9][\w.-]*", self.run_id):
            raise ValueError(f"run id {self.run_id!r} cannot be used as a folder name")

    def tasks(self) -> dict[str, Callable[[], object]]:
        """Return the tasks by name, in execution order. The build has two restart points."""
        tasks = {
            "fetch": self.fetch,
            "landing": self.land,
            "build_staging": self.build_staging,
            "build_business": self.build_business,
            **({"monitor": self.monitor} if self.monitored else {}),
            "test": self.test,
        }
        if self.scoring:
            tasks |= {"predict": self.predict, "validate": self.validate}
        return tasks

    def run(self, stop_after: str | None = None) -> None:
        """Run the unfinished tasks, re-raising the error if one fails ``MAX_ATTEMPTS`` times."""
        tasks = self.tasks()
        if stop_after not in (None, *tasks):
            raise ValueError(
                f"no task {stop_after!r}; the tasks are {', '.join(tasks)}"
            )
        statuses = self.statuses()
        for name, task in tasks.items():
            if statuses[name] != "succeeded":
                self._attempt(name, task)
            if name == stop_after:
                return

    def statuses(self) -> dict[str, str]:
        """Return each task's latest status: succeeded, failed or pending."""
        latest_statuses = {
            entry["task"]: entry["status"] for entry in self._journal.notes()
        }
        return {name: latest_statuses.get(name, "pending") for name in self.tasks()}

    def task_log(self) -> DataFrame:
        """Return one row per task attempt in this run."""
        schema = "task string, status string, started_at timestamp, seconds double, error string"
        rows = [list(entry.values()) for entry in self._journal.notes()]
        return create_literal_df(self.warehouse.spark, schema, rows)

    def fetch(self) -> None:
        """Record each response's validation result and save valid responses to the run's folder."""
        results_dir = uuid.uuid4().hex
        validate_responses(self.responses).write.parquet(
            f"{self._fetches.folder}/{results_dir}"
        )
        self._fetches.append({"outcomes": results_dir})
        folder = self._fetched_by(self.run_id)
        landing.save_responses(self.warehouse, self.responses, folder, self._judged())

    def land(self) -> None:
        """Copy this run's files to their entity folders and record the run in the landing log."""
        files = list_files(self.warehouse.spark, self._fetched_by(self.run_id))
        landing.route_files(files, self.landing_root, self.by_day)
        if self.monitored:
            monitoring.record_pulls(self.warehouse, self._judged())
        self.warehouse.journal(_LANDING_LOG_PATH).append({"run": self.run_id})

    def build_staging(self) -> None:
        """Refresh the staging tables from the landed files."""
        warehouse = self.warehouse
        spark = self.warehouse.spark
        landing_log = warehouse.journal(_LANDING_LOG_PATH)
        staging_log = warehouse.journal(_STAGING_LOG_PATH)
        staged_count = (staging_log.latest() or {"landings": 0})["landings"]
        pending_runs = [entry["run"] for entry in landing_log.notes(after=staged_count)]
        if self.incremental and all(map(warehouse.exists, STAGING_TABLES.values())):
            folders = sorted(set(map(self._fetched_by, pending_runs)))
            run_concurrently(
                spark, *(partial(self._merge, entity, folders) for entity in ENTITIES)
            )
        else:
            landing.stage_landing_area(warehouse, self.landing_root, self.strict)
        staging_log.append({"landings": staged_count + len(pending_runs)})

    def build_business(self) -> None:
        """Refresh the business and feature tables from the staging tables."""
        if self.incremental:
            update_derived(self.warehouse)
        else:
            rebuild_derived(self.warehouse, ONE_OFF_DERIVATIONS)

    def monitor(self) -> None:
        """Store volume, freshness and category alerts. Alerts do not fail the run."""
        monitoring.refresh_pull_alerts(self.warehouse)

    def test(self) -> None:
        """Raise if a data test fails or a page was lost. Tables are kept for inspection."""
        result = run_data_tests(self.warehouse, reuse=True)
        lost_pages = self.monitored and monitoring.count_lost_pages_on_pull_days(
            self.warehouse, self._judged()
        )
        if lost_pages:
            result.failures.append(f"pages without a good response: {lost_pages}")
        result.raise_if_failed()

    def predict(self) -> None:
        """Score all users with the saved model, training one only if none exists."""
        if not modelling.has_model(self.warehouse):
            modelling.train_and_save(self.warehouse, self.warehouse.read(USER_FEATURES))
        modelling.scoring(self.warehouse).rebuild(self.warehouse)

    def validate(self) -> None:
        """Raise if no prediction has a class."""
        modelling.validate_predictions(self.warehouse).raise_if_failed()

    def _fetched_by(self, run_id: str) -> str:
        return f"{self.landing_root}/fetched/{run_id}"

    @property
    def _journal(self) -> Journal:
        return self.warehouse.journal(f"monitoring/_runs/{self.run_id}")

    @property
    def _fetches(self) -> Journal:
        return self.warehouse.journal(f"intake/responses/{self.run_id}")

    def _judged(self) -> DataFrame:
        results_dir = self._fetches.latest()["outcomes"]
        return self.warehouse.spark.read.parquet(
            f"{self._fetches.folder}/{results_dir}"
        )

    def _merge(self, entity: str, folders: list[str]) -> None:
        files = read_files(self.warehouse.spark, *folders, prefix=f"{entity}_")
        landing.merge_files(self.warehouse, entity, files, self.strict)

    def _attempt(self, name: str, task: Callable[[], object]) -> None:
        for attempt in range(1, MAX_ATTEMPTS + 1):
            started_at = datetime.now(timezone.utc)
            try:
                task()
            except Exception as error:
                self._note(name, started_at, error)
                log.warning("task %s failed on attempt %d: %s", name, attempt, error)
                if attempt == MAX_ATTEMPTS:
                    raise
                time.sleep(self.retry_delay_seconds)
            else:
                return self._note(name, started_at, None)

    def _note(self, name: str, started_at: datetime, error: Exception | None) -> None:
        self._journal.append(
            {
                "task": name,
                "status": "succeeded" if error is None else "failed",
                "started_at": started_at.isoformat(),
                "seconds": (datetime.now(timezone.utc) - started_at).total_seconds(),
                "error": None if error is None else f"{type(error).__name__}: {error}",
            }
        )


def split_into_pulls(responses: DataFrame) -> dict[str, DataFrame]:
    """Return each pull's responses keyed by run ID, oldest pull first.

    The run ID combines the pull's start time and last response ID, so a second pull on the same day
    or a late retry within a pull gets a new run, while a completed run is never repeated.
    """
    started_at = format_timestamp(F.col("run_started_at"))
    pulls = sorted(responses.groupBy(started_at).agg(F.max("response_id")).collect())
    return {
        f"{re.sub('[-:]', '', start).replace(' ', '_')}-{last_id}": responses.filter(
            started_at == start
        )
        for start, last_id in pulls
    }

"""The command line: one command per job, for a scheduler to call. A failed job exits with 1."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartloom import tables
from cartloom.errors import BadInput, CartloomError, ChecksFailed, NotStored
from cartloom.ml.evaluation import Evaluation
from cartloom.operators import loads
from cartloom.operators.business import naming_overflows
from cartloom.plans import dashboard, landing, modelling, monitoring, refresh
from cartloom.plans.daily import DailyRun, split_into_pulls
from cartloom.plans.data_tests import run_advisory_checks, run_data_tests
from cartloom.plans.derivations import DERIVATIONS, Derivation
from cartloom.plans.releases import ReleaseManager
from cartloom.queries.catalog import all_queries
from cartloom.queries.common import load_order_lines
from cartloom.session import build_session
from cartloom.sources.files import Inbox, list_files
from cartloom.sources.filesystem import path_exists
from cartloom.sources.inputs import has_input, read_input, read_landed, stream_input
from cartloom.sources.warehouse import Warehouse
from cartloom.streaming import ingest, monitors
from cartloom.streaming.tables import follow_files, start_merge_stream

log = logging.getLogger("cartloom")

MAX_DISPLAY_ROWS = 25
POLL_INTERVAL_SECONDS = 30
DAILY_JOB_OPTIONS = (
    "scoring",
    "strict",
    "incremental",
    "monitored",
    "by_day",
    "retry_delay_seconds",
)
STREAM_MONITORS = {
    "arrivals": monitors.count_arrivals,
    "owners": monitors.alert_on_second_owners,
}


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    try:
        options.command(options)
    except CartloomError as error:
        log.error("%s: %s", type(error).__name__, error)
        return 1
    return 0


def _list(_: argparse.Namespace) -> None:
    """List the ready-made queries."""
    for name, query in all_queries().items():
        print(f"{name:35} {query.__doc__}")


def _query(options: argparse.Namespace) -> None:
    """Run a ready-made query, and show its first rows or write them all."""
    spark = build_session()
    with naming_overflows(lambda: load_order_lines(spark, options.input)):
        _write_or_show(
            all_queries()[options.name](spark, options.input), options.output
        )


def _daily(options: argparse.Namespace) -> None:
    """Run, or resume, the daily job for each pull of one day."""
    warehouse = _open_warehouse(options)
    spark, folder = warehouse.spark, options.input
    responses = read_input(spark, folder, "api_responses")
    pulls = split_into_pulls(
        responses.filter(F.col("run_started_at").cast("date") == options.day)
    )
    if not pulls:
        raise BadInput(f"there is no pull of {options.day}")
    history = [
        entity
        for entity in tables.ENTITIES
        if has_input(spark, folder, f"raw_{entity}")
    ]
    if options.monitored and history and not warehouse.exists(tables.PULL_VOLUMES):
        monitoring.backfill_volume_history(
            warehouse, read_landed(spark, folder, *history)
        )

    choices = {name: getattr(options, name) for name in DAILY_JOB_OPTIONS}
    jobs = [
        DailyRun(warehouse, options.landing, *pull, **choices) for pull in pulls.items()
    ]
    try:
        # A pull that fails its tests must not keep later pulls out of the tables and the alerts.
        for last_task in ("monitor" if options.monitored else "build_business", None):
            for job in jobs:
                job.run(last_task)
    finally:
        _show_sections({f"run {job.run_id}": job.task_log() for job in jobs})


def _land(options: argparse.Namespace) -> None:
    """Copy a folder of fetched JSON files into the landing area, by entity."""
    files = list_files(build_session(), _require_existing_dir(options.files))
    routed = landing.route_files(files, options.landing, options.by_day).groupBy(
        "entity"
    )
    routed.agg(F.count("*").alias("files"), F.sum("size_bytes").alias("bytes")).show(
        MAX_DISPLAY_ROWS
    )


def _build(options: argparse.Namespace) -> None:
    """Rebuild all tables from the JSON files in the landing area."""
    warehouse = _open_warehouse(options)
    _require_existing_dir(f"{options.landing}/raw")
    landing.stage_landing_area(warehouse, options.landing, options.strict)
    refresh.rebuild_derived(warehouse)
    refresh.compute_control_totals(warehouse).show(truncate=False)


def _refresh(options: argparse.Namespace) -> None:
    """Rebuild all tables from the landed records."""
    warehouse = _open_warehouse(options)
    landed = read_landed(warehouse.spark, options.input)
    if options.through:
        landed = loads.loaded_through(landed, options.through)
    refresh.full_refresh(warehouse, landed)
    refresh.compute_control_totals(warehouse).show(truncate=False)


def _release(options: argparse.Namespace) -> None:
    """Build and test all tables apart from production, and release them only if all pass."""
    spark = build_session()
    stage = partial(
        refresh.full_refresh, landed=read_landed(spark, options.input), derived=()
    )
    attempt = ReleaseManager(spark, options.releases).attempt(stage)
    _show_sections({attempt.warehouse.root: attempt.report()})
    if not attempt.released:
        raise ChecksFailed("nothing was released")


def _load(options: argparse.Namespace) -> None:
    """Merge the records that arrived on one day into all tables."""
    warehouse = _open_warehouse(options)
    landed = read_landed(warehouse.spark, options.input)
    refresh.apply_batch(warehouse, loads.loaded_on(landed, options.day))


def _stream(options: argparse.Namespace) -> None:
    """Keep all tables current as records arrive, and the predictions too if a model is saved."""
    warehouse = _open_warehouse(options)
    streams = {
        e: stream_input(warehouse.spark, options.input, f"raw_{e}")
        for e in tables.ENTITIES
    }
    derived = _with_predictions(warehouse)
    start_merge_stream(warehouse, streams, derived, options.every).awaitTermination()


def _follow(options: argparse.Namespace) -> None:
    """Do as the stream command does, but straight from a folder of arriving JSON files."""
    warehouse = _open_warehouse(options)
    _run_file_stream(
        options, partial(follow_files, warehouse, derived=_with_predictions(warehouse))
    )


def _ingest(options: argparse.Namespace) -> None:
    """Append the records of arriving JSON files to the raw layer, each once."""
    _run_file_stream(options, partial(ingest.ingest_files, _open_warehouse(options)))


def _watch(options: argparse.Namespace) -> None:
    """Count the arriving carts, or raise alerts for those seen with a second user."""
    warehouse = _open_warehouse(options)
    carts = stream_input(warehouse.spark, options.input, "raw_carts")
    STREAM_MONITORS[options.subject](warehouse, carts, options.every).awaitTermination()


def _test(options: argparse.Namespace) -> None:
    """Run the data tests, and the advisory checks that never fail the job."""
    warehouse = _open_warehouse(options)
    verdict = run_data_tests(warehouse)
    _show_sections(
        {
            "data tests": verdict.results,
            "advisory checks": run_advisory_checks(warehouse),
        }
    )
    verdict.raise_if_failed()


def _monitor(options: argparse.Namespace) -> None:
    """Run the volume, freshness and category monitors, and show the latest incidents."""
    warehouse = _open_warehouse(options)
    landed = read_landed(warehouse.spark, options.input)
    monitoring.record_incidents(warehouse, landed, warehouse.read(tables.ORDER_ITEMS))
    warehouse.read(tables.INCIDENTS).orderBy(F.desc("last_day")).show(MAX_DISPLAY_ROWS)


def _train(options: argparse.Namespace) -> None:
    """Train a model on the stored features and put it in use."""
    warehouse = _open_warehouse(options)
    modelling.train_and_save(warehouse, warehouse.read(tables.USER_FEATURES))
    modelling.read_training_log(warehouse).orderBy(F.desc("trained_at")).show(
        MAX_DISPLAY_ROWS
    )


def _evaluate(options: argparse.Namespace) -> None:
    """Show the saved model's quality on today's held-out users, and what it relies on."""
    warehouse = _open_warehouse_with_model(options)
    evaluation = Evaluation(
        modelling.load_model(warehouse), warehouse.read(tables.USER_FEATURES)
    )
    _show_sections(
        {
            "overall": evaluation.overall(),
            "by class": evaluation.by_class().orderBy(F.desc("support")),
            "confusion matrix": evaluation.confusion_matrix().orderBy(
                F.desc("user_count")
            ),
            "importances": evaluation.importances(),
        }
    )


def _score(options: argparse.Namespace) -> None:
    """Score the users whose features or model changed, and validate the predictions."""
    warehouse = _open_warehouse_with_model(options)
    modelling.scoring(warehouse).catch_up(warehouse)
    modelling.validate_predictions(warehouse).raise_if_failed()


def _dashboard(options: argparse.Namespace) -> None:
    """Show the dashboard's panels, and optionally store them whole as tables for SQL."""
    warehouse = _open_warehouse(options)
    if options.publish:
        dashboard.publish(warehouse)
    _show_sections(dashboard.build_panels(warehouse))


def _sql(options: argparse.Namespace) -> None:
    """Run a SQL query over the stored tables, such as business.order_items."""
    warehouse = _open_warehouse(options)
    for table in filter(warehouse.exists, tables.ALL_TABLES):
        warehouse.register(table)
    _write_or_show(warehouse.spark.sql(options.statement), options.output)


def _compact(options: argparse.Namespace) -> None:
    """Fold merged changes into the tables, and list the folders that no table needs any more."""
    warehouse = _open_warehouse(options)
    for table in filter(warehouse.exists, tables.ALL_TABLES):
        warehouse.compact(table)
        for folder in warehouse.unused_folders(table):
            print(folder)


def _run_file_stream(
    options: argparse.Namespace, start: Callable[..., StreamingQuery]
) -> None:
    """Run a stream over the files in a folder, looking for new ones for as long as it runs."""
    register = f"{options.warehouse}/intake/arrivals{options.command.__name__}"
    inbox = Inbox(build_session(), _require_existing_dir(options.files), register)
    inbox.look()
    stream = start(inbox.stream(), every=options.every)
    while not stream.awaitTermination(POLL_INTERVAL_SECONDS):
        inbox.look()


def _write_or_show(rows: DataFrame, output: str | None) -> None:
    if output:
        rows.write.parquet(output)
    else:
        rows.show(MAX_DISPLAY_ROWS, truncate=80)


def _require_existing_dir(folder: str) -> str:
    """A mistyped folder must not pass for an empty one and so empty the tables."""
    if not path_exists(build_session(), folder):
        raise BadInput(f"there is no folder {folder}")
    return folder


def _open_warehouse(options: argparse.Namespace) -> Warehouse:
    return Warehouse(build_session(), options.warehouse)


def _open_warehouse_with_model(options: argparse.Namespace) -> Warehouse:
    warehouse = _open_warehouse(options)
    if not modelling.has_model(warehouse):
        raise NotStored(f"no model has been trained under {warehouse.root}")
    return warehouse


def _with_predictions(warehouse: Warehouse) -> list[Derivation]:
    scoring = [modelling.scoring(warehouse)] if modelling.has_model(warehouse) else []
    return [*DERIVATIONS, *scoring]


def _show_sections(sections: Mapping[str, DataFrame]) -> None:
    for title, rows in sections.items():
        print(title)
        rows.show(MAX_DISPLAY_ROWS, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="cartloom", description="Retail analytics on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="command")
    folders = {
        "input": "the folder with the input tables",
        "warehouse": "the root folder of the tables",
        "landing": "the root folder of the raw JSON files",
        "files": "a folder of fetched JSON files",
        "releases": "the root folder of the attempted and released builds",
    }

    def command(run, *needed_folders: str) -> argparse.ArgumentParser:
        own = commands.add_parser(
            run.__name__[1:], help=run.__doc__, description=run.__doc__
        )
        own.set_defaults(command=run)
        for name in needed_folders:
            own.add_argument(f"--{name}", required=True, help=folders[name])
        return own

    command(_list)

    query = command(_query, "input")
    query.add_argument("name", choices=all_queries(), metavar="name")
    sql = command(_sql, "warehouse")
    sql.add_argument("statement")
    for question in (query, sql):
        question.add_argument(
            "--output", help="a new folder for the whole result as Parquet"
        )

    daily = command(_daily, "input", "warehouse", "landing")
    daily.add_argument(
        "--day", required=True, type=date.fromisoformat, help="the day of the pull"
    )
    daily.add_argument(
        "--scoring", action="store_true", help="score users if the tests pass"
    )
    daily.add_argument(
        "--incremental", action="store_true", help="read only this day's files"
    )
    daily.add_argument(
        "--monitored", action="store_true", help="store alerts; fail on lost pages"
    )
    daily.add_argument(
        "--retry-delay",
        dest="retry_delay_seconds",
        type=float,
        default=300,
        help="before a retry",
    )

    for routing in (daily, command(_land, "files", "landing")):
        routing.add_argument(
            "--by-day", action="store_true", help="land in dt=<pull day> folders"
        )
    for staging in (daily, command(_build, "landing", "warehouse")):
        staging.add_argument(
            "--strict", action="store_true", help="fail on bad files and values"
        )

    full = command(_refresh, "input", "warehouse")
    full.add_argument(
        "--through", type=date.fromisoformat, help="ignore later load days"
    )

    load = command(_load, "input", "warehouse")
    load.add_argument(
        "--day", required=True, type=date.fromisoformat, help="the load day"
    )

    streams = [command(_stream, "input", "warehouse")]
    streams += [command(run, "files", "warehouse") for run in (_follow, _ingest)]
    watch = command(_watch, "input", "warehouse")
    watch.add_argument("subject", choices=STREAM_MONITORS)
    for stream in (*streams, watch):
        stream.add_argument(
            "--every", help='keep running at an interval such as "5 minutes"'
        )

    command(_monitor, "input", "warehouse")
    command(_release, "input", "releases")
    for run in (_test, _train, _evaluate, _score, _compact):
        command(run, "warehouse")
    panels = command(_dashboard, "warehouse")
    panels.add_argument(
        "--publish", action="store_true", help="store the panels as tables"
    )
    return parser

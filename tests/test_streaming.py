"""Test streams with out-of-order rows across micro-batches and restarts after a stop or crash."""

import json
import random
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from cartloom import tables
from cartloom.plans.derivations import DERIVATIONS
from cartloom.plans.refresh import compute_control_totals, full_refresh
from cartloom.session import materialize
from cartloom.sources.inputs import stream_input
from cartloom.streaming import ingest, monitors
from cartloom.streaming.tables import start_merge_stream
from tests import odd_shop
from tests.helpers import (
    assert_results_equal,
    assert_tables_match_reference,
    cart,
    crash_before_commit,
    run_reference_sql,
    collect_tuples,
)

NUM_BATCHES = 3


@pytest.fixture
def inbox(tmp_path) -> Path:
    return tmp_path / "inbox"


def write_input_batches(input_dir: Path, *batch_ids: int) -> None:
    raw_tables = odd_shop.tables(seed=1)
    for rows in raw_tables.values():
        random.Random(9).shuffle(rows)
    for batch_id in batch_ids:
        odd_shop.write(
            input_dir,
            {name: rows[batch_id::NUM_BATCHES] for name, rows in raw_tables.items()},
            str(batch_id),
        )


def stream(spark, input_dir, table_name):
    return stream_input(spark, str(input_dir), table_name, files_per_batch=1)


def crash_and_resume(input_dir, start_query, failing_table) -> None:
    write_input_batches(input_dir, 0)
    start_query().awaitTermination()
    write_input_batches(input_dir, 1, 2)
    with crash_before_commit(failing_table), pytest.raises(StreamingQueryException):
        start_query().awaitTermination()
    resumed_query = start_query()
    resumed_query.awaitTermination()
    assert [progress.batchId for progress in resumed_query.recentProgress] == [1, 2]


def test_merge_stream_tables_match_reference_after_crash_recovery(
    spark, warehouse, inbox
):
    def start_query():
        streams = {
            entity: stream(spark, inbox, f"raw_{entity}") for entity in tables.ENTITIES
        }
        return start_merge_stream(warehouse, streams, DERIVATIONS)

    crash_and_resume(inbox, start_query, tables.LINE_TOTALS)
    assert_tables_match_reference(warehouse, inbox)


@pytest.mark.parametrize(
    ("monitor", "table", "statement"),
    [
        (monitors.count_arrivals, tables.DAILY_ARRIVALS, "stream_volume_monitor"),
        (
            monitors.alert_on_second_owners,
            tables.CART_OWNER_ALERTS,
            "stream_cart_owner_alerts",
        ),
    ],
)
def test_monitors_process_records_exactly_once(
    spark, warehouse, inbox, monitor, table, statement
):
    crash_and_resume(
        inbox, lambda: monitor(warehouse, stream(spark, inbox, "raw_carts")), table
    )
    assert_results_equal(warehouse.read(table), run_reference_sql(inbox, statement))


def test_file_ingestion_is_idempotent_on_batch_replay(spark, warehouse, inbox):
    def run_ingestion():
        ingest.ingest_files(
            warehouse, stream(spark, inbox, "fetched_files")
        ).awaitTermination()

    write_input_batches(inbox, 0, 1)
    run_ingestion()
    # Delete the last batch's commit marker to simulate a crash between the write and the commit.
    for marker in ("1", ".1.crc"):
        Path(warehouse.root, "_streams/ingest/commits", marker).unlink()
    write_input_batches(inbox, 2)
    run_ingestion()

    expected = run_reference_sql(inbox, "stream_file_ingest")
    records = ingest.read_raw_records(warehouse)
    assert_results_equal(records.select(expected.column_names), expected)
    bodies = {
        file["file_name"]: file["body"]
        for file in odd_shop.tables(seed=1)["fetched_files"]
    }
    for name, index, record in collect_tuples(
        records, "file_name", "record_index", "record"
    ):
        assert json.loads(record) == json.loads(bodies[name])[index]
    statuses = collect_tuples(
        run_reference_sql(inbox, "landing_quarantine"), "file_name", "status"
    )
    rejected = [
        (name, status, bodies[name])
        for name, status in statuses
        if status not in ("ok", "empty")
    ]
    assert collect_tuples(ingest.read_quarantined_files(warehouse)) == rejected
